"""DuckDB statements that state what the activity jobs return, used as test oracles.

They read the source tables as views named ``crm_<table>`` and follow the
definitions step by step with plain row-number windows, independently of the
Spark plans in ``activity.py``.
"""

HOURS = "((epoch_us({end}) - epoch_us({start})) / 3600000000.0)"


def hours(start: str, end: str) -> str:
    """DuckDB expression: signed hours from ``start`` to ``end``."""
    return HOURS.format(start=start, end=end)


ACTIVITY_ROWS = """
activity AS (
    SELECT l.id AS lead_id, d.id AS deal_id, t.id AS deal_task_id, c.id AS comment_id,
           t.task_id, t.task_status, t.status, t.group_id AS assigned_group, t.due_date,
           c.status AS comment_status, c.user_id AS comment_user_id,
           d.created_at AS deal_created_at, t.created_at AS task_created_at,
           t.updated_at AS task_updated_at, c.created_at AS comment_created_at
    FROM crm_lead l
    LEFT JOIN crm_deal d ON d.lead_id = l.id
    LEFT JOIN crm_deal_task t ON t.deal_id = d.id
    LEFT JOIN crm_deal_comment c ON c.deal_id = d.id AND c.deal_task_id IS NOT DISTINCT FROM t.id
)"""

ACTIVITY_TIMELINE = f"""
WITH {ACTIVITY_ROWS}
SELECT lead_id, deal_id, deal_task_id, comment_id, task_id, task_status, comment_status,
       deal_created_at, task_created_at, task_updated_at, comment_created_at
FROM activity
"""

FIRST_CLOSE_PER_DEAL = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
    FROM activity WHERE deal_id IS NOT NULL AND comment_status IN ('win', 'lose')
),
deals AS (SELECT DISTINCT lead_id, deal_id FROM activity WHERE deal_id IS NOT NULL)
SELECT d.lead_id, d.deal_id, r.comment_id AS close_comment_id, r.comment_status AS close_status,
       {hours('r.deal_created_at', 'r.comment_created_at')} AS deal_time_used
FROM deals d LEFT JOIN ranked r ON r.deal_id = d.deal_id AND r.rn = 1
"""

FIRST_ACTIVITY_PER_DEAL = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
    FROM activity WHERE deal_id IS NOT NULL
)
SELECT lead_id, deal_id, deal_task_id AS first_task_id, comment_id AS first_comment_id,
       CASE WHEN comment_id IS NOT NULL THEN {hours('deal_created_at', 'comment_created_at')}
            WHEN task_status = 'transfer' THEN {hours('deal_created_at', 'task_updated_at')} END AS time_first_activity
FROM ranked WHERE rn = 1
"""

FIRST_CONTACT_PER_DEAL = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
    FROM activity WHERE deal_id IS NOT NULL AND comment_status = 'contacted'
),
deals AS (SELECT DISTINCT lead_id, deal_id FROM activity WHERE deal_id IS NOT NULL)
SELECT d.lead_id, d.deal_id, r.comment_id AS contact_comment_id,
       {hours('r.deal_created_at', 'r.comment_created_at')} AS first_contacted_time_used
FROM deals d LEFT JOIN ranked r ON r.deal_id = d.deal_id AND r.rn = 1
"""

LAST_ROW_PER_PAIR = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, deal_id
                                 ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
    FROM activity
)
SELECT lead_id, deal_id, deal_task_id, task_id, status, task_status, due_date, task_updated_at,
       comment_id, comment_user_id, comment_status, comment_created_at
FROM ranked WHERE rn = 1
"""

TASKS_PER_DEAL = """
SELECT d.id AS deal_id, count(t.id) AS task_count, count(DISTINCT t.task_id) AS distinct_steps
FROM crm_deal d LEFT JOIN crm_deal_task t ON t.deal_id = d.id
GROUP BY d.id
"""

CLOSE_HOURS_PER_TASK_COMMENT = f"""
WITH {ACTIVITY_ROWS}
SELECT lead_id, deal_id, deal_task_id, comment_id,
       {hours('task_created_at', 'comment_created_at')} AS time_close_deal_task
FROM activity WHERE comment_status IN ('win', 'lose')
"""

FIRST_ACTIVITY_PER_TASK = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY deal_task_id ORDER BY comment_id NULLS FIRST) AS rn
    FROM activity WHERE deal_task_id IS NOT NULL
)
SELECT lead_id, deal_id, deal_task_id, comment_id AS first_comment_id,
       CASE WHEN comment_id IS NOT NULL THEN {hours('task_created_at', 'comment_created_at')}
            WHEN task_status = 'transfer' THEN {hours('task_created_at', 'task_updated_at')} END AS time_first_activity
FROM ranked WHERE rn = 1
"""

FIRST_CONTACT_PER_TASK = f"""
WITH {ACTIVITY_ROWS},
tasks AS (SELECT DISTINCT lead_id, deal_id, deal_task_id, task_created_at FROM activity WHERE deal_task_id IS NOT NULL),
firsts AS (
    SELECT deal_task_id, min(comment_id) AS contact_comment_id
    FROM activity WHERE deal_task_id IS NOT NULL AND comment_status = 'contacted' GROUP BY deal_task_id
)
SELECT t.lead_id, t.deal_id, t.deal_task_id, f.contact_comment_id,
       {hours('t.task_created_at', 'c.created_at')} AS time_first_contacted
FROM tasks t LEFT JOIN firsts f ON f.deal_task_id = t.deal_task_id
LEFT JOIN crm_deal_comment c ON c.id = f.contact_comment_id
"""

TIME_DOING_PER_ROW = f"""
WITH {ACTIVITY_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, deal_id, task_id
                                 ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
    FROM activity
)
SELECT lead_id, deal_id, deal_task_id, comment_id, task_id,
       CASE WHEN rn = 1 AND task_status IN ('transfer', 'expired') THEN {hours('task_created_at', 'task_updated_at')}
            WHEN comment_status IN ('win', 'lose') THEN {hours('task_created_at', 'comment_created_at')} END AS time_doing_task
FROM ranked
"""

LAST_ROWS = f"""
last_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lead_id, deal_id
                                     ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
        FROM activity
    ) WHERE rn = 1
)"""

RECENT_STEP_FLAG = f"""
WITH {ACTIVITY_ROWS}, {LAST_ROWS}
SELECT a.lead_id, a.deal_id, a.deal_task_id, a.comment_id, a.task_id,
       EXISTS (SELECT 1 FROM last_rows r WHERE r.task_id IS NOT DISTINCT FROM a.task_id) AS is_recent_task_on_deal
FROM activity a
"""

LATEST_TASK_ROWS = f"""
WITH {ACTIVITY_ROWS}, {LAST_ROWS}
SELECT a.lead_id, a.deal_id, a.deal_task_id, a.comment_id, a.task_id, a.task_status, a.comment_status
FROM activity a
WHERE EXISTS (SELECT 1 FROM last_rows r WHERE r.deal_task_id IS NOT DISTINCT FROM a.deal_task_id)
"""

ROSTER_ROWS = """
roster_rows AS (
    SELECT g.id AS group_id, g.name AS group_name, g.code, g.type,
           m.user_id, m.username, m.first_last, m.last_active_date, m.role, m.access_id
    FROM crm_group g
    LEFT JOIN (
        SELECT u.id AS user_id, u.username, u.first_name || ' ' || u.last_name AS first_last,
               u.last_active_date, u.role, a.id AS access_id, a.group_id
        FROM crm_user u JOIN crm_user_access a ON a.user_id = u.id
    ) m ON m.group_id = g.id
    WHERE NOT coalesce(g.type = 'mall' AND m.role IN ('hq_manager', 'area_manager', 'region_manager'), false)
      AND g.name IS NOT NULL AND g.code IS NOT NULL AND g.type IS NOT NULL
)"""

GROUP_MEMBER_COUNTS = f"""
WITH {ROSTER_ROWS}
SELECT group_id, group_name, code, type, count(user_id) AS member_count,
       list(user_id ORDER BY user_id NULLS LAST, access_id NULLS LAST) AS member_ids
FROM roster_rows GROUP BY group_id, group_name, code, type
"""

MEMBER_DIRECTORY = f"""
WITH {ROSTER_ROWS}
SELECT group_id, group_name, type,
       CAST(row_number() OVER (PARTITION BY group_id ORDER BY user_id NULLS LAST, access_id NULLS LAST) AS INTEGER) AS position,
       user_id, username, first_last, role, last_active_date
FROM roster_rows
"""

TEAM_AND_MALL_PER_ROW = f"""
WITH {ACTIVITY_ROWS}, {ROSTER_ROWS},
teams AS (SELECT DISTINCT group_id, group_name, code, type FROM roster_rows)
SELECT a.lead_id, a.deal_id, a.deal_task_id, a.comment_id, a.assigned_group,
       t.group_name, t.code, t.type, m.id AS mall_id, m.region, m.area_code, m.province
FROM activity a
LEFT JOIN teams t ON t.group_id = a.assigned_group
LEFT JOIN crm_mall m ON m.code IS NOT DISTINCT FROM t.code
"""

OPEN_TASK_CREDITS = f"""
WITH {ACTIVITY_ROWS}, {LAST_ROWS}, {ROSTER_ROWS},
latest AS (
    SELECT a.* FROM activity a
    WHERE EXISTS (SELECT 1 FROM last_rows r WHERE r.deal_task_id IS NOT DISTINCT FROM a.deal_task_id)
),
open_rows AS (SELECT * FROM latest WHERE status = 'new' AND task_status = 'active'),
other_rows AS (SELECT * FROM latest WHERE NOT coalesce(status = 'new' AND task_status = 'active', false))
SELECT lead_id, deal_id, deal_task_id, comment_id AS deal_comment_id, comment_user_id AS deal_comment_user_id
FROM other_rows
UNION ALL
SELECT o.lead_id, o.deal_id, o.deal_task_id, o.comment_id, r.user_id
FROM open_rows o LEFT JOIN roster_rows r ON r.group_id = o.assigned_group
"""

COMMENT_AUTHORS = """
SELECT c.id AS comment_id, c.user_id AS deal_comment_user_id, u.last_active_date AS user_comment_last_active_date,
       u.first_name, u.last_name, u.created_at AS user_comment_created_at,
       u.first_name || ' ' || u.last_name AS user_comment_first_last
FROM crm_deal_comment c LEFT JOIN crm_user u ON u.id = c.user_id
"""

PAIR_LOCATION = """
WITH pairs AS (
    SELECT l.id AS lead_id, d.id AS deal_id FROM crm_lead l LEFT JOIN crm_deal d ON d.lead_id = l.id
),
candidates AS (
    SELECT p.lead_id, p.deal_id, a.id AS area_id
    FROM pairs p
    JOIN crm_area a ON a.lead_id = p.lead_id
    LEFT JOIN crm_area_deal ad ON ad.area_id = a.id
    WHERE (p.deal_id IS NOT NULL AND ad.deal_id = p.deal_id)
       OR (p.deal_id IS NULL AND ad.deal_id IS NULL)
),
chosen AS (SELECT lead_id, deal_id, max(area_id) AS area_id FROM candidates GROUP BY lead_id, deal_id)
SELECT p.lead_id, p.deal_id, a.id AS area_id, a.type, a.mall_id, a.province AS area_province,
       m.name AS mall_name, m.province AS mall_province, m.type AS mall_type, m.region AS mall_region,
       m.district AS mall_district,
       coalesce(a.province, '') || coalesce(m.province, '') AS province
FROM pairs p
LEFT JOIN chosen c ON c.lead_id = p.lead_id AND c.deal_id IS NOT DISTINCT FROM p.deal_id
LEFT JOIN crm_area a ON a.id = c.area_id
LEFT JOIN crm_mall m ON m.id = a.mall_id
"""

LEAD_SENDER_AND_WEEKDAY = """
SELECT id AS lead_id, CASE WHEN user_id IS NULL THEN 'Tenant' ELSE 'Employee' END AS lead_sender,
       dayname(created_at) AS lead_created_day_of_week
FROM crm_lead
"""


def _label(col: str) -> str:
    return (
        f"CASE {col} WHEN 'hypermarket' THEN 'Hypermarket' WHEN 'all' THEN 'All' "
        f"WHEN 'mini_supermarket' THEN 'Mini_Supermarket' WHEN 'supermarket' THEN 'Supermarket' "
        f"WHEN 'cpfm' THEN 'CPFM' WHEN 'employee' THEN 'Employee' WHEN 'tenant' THEN 'Tenant' ELSE {col} END"
    )


LEAD_DISPLAY_LABELS = "SELECT id AS lead_id, " + ", ".join(
    f"{_label(c)} AS {c}" for c in ("category", "store_format", "source", "brand_type", "rent_type", "size_range")
) + " FROM crm_lead"
