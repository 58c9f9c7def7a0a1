"""DuckDB statements of the two marts, written in the order of their definitions, as test oracles."""

from leasefunnel.plans.activity_sql import ROSTER_ROWS, _label

MART_ACTIVITY = """
activity AS (
    SELECT l.id AS lead_id, l.user_id AS lead_user_id, l.category, l.store_format, l.source, l.brand_type,
           l.rent_type, l.size_range, l.created_at AS lead_created_at,
           d.id AS deal_id, d.code AS deal_code, d.group_id, d.state, d.loi_status,
           d.created_at AS deal_created_at, d.updated_at AS deal_updated_at,
           t.id AS deal_task_id, t.group_id AS assigned_group, t.task_id, t.task_group_id, t.due_date,
           t.status, t.task_status, t.created_at AS task_created_at, t.updated_at AS task_updated_at,
           c.id AS comment_id, c.user_id AS comment_user_id, c.text, c.status AS comment_status,
           c.loi_reference, c.created_at AS comment_created_at
    FROM crm_lead l
    LEFT JOIN crm_deal d ON d.lead_id = l.id
    LEFT JOIN crm_deal_task t ON t.deal_id = d.id
    LEFT JOIN crm_deal_comment c ON c.deal_id = d.id AND c.deal_task_id IS NOT DISTINCT FROM t.id
)"""


def mart_hours(start: str, end: str) -> str:
    """Hours rounded half-up to six decimals, NULL from 10,000 hours on (as a double)."""
    us = f"(epoch_us({end}) - epoch_us({start}))"
    mh = f"(sign({us}) * ((abs({us}) + 1800) // 3600))"
    return f"(CASE WHEN abs({mh}) < 10000000000 THEN {mh} / 1000000.0 END)"


def no_placeholder(col: str) -> str:
    return f"(CASE WHEN {col} IN ('NaN', 'NaT') THEN NULL ELSE {col} END)"


def _clean_label(col: str) -> str:
    return no_placeholder(_label(col))


LEAD_INSIGHT_MART = f"""
WITH {MART_ACTIVITY},
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY lead_id, deal_id ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn_last,
           row_number() OVER (PARTITION BY lead_id, deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn_first
    FROM activity
),
closes AS (
    SELECT deal_id, comment_created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
        FROM activity WHERE deal_id IS NOT NULL AND comment_status IN ('win', 'lose')) WHERE rn = 1
),
contacts AS (
    SELECT deal_id, comment_created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
        FROM activity WHERE deal_id IS NOT NULL AND comment_status = 'contacted') WHERE rn = 1
),
firsts AS (
    SELECT deal_id,
           CASE WHEN comment_id IS NOT NULL THEN comment_created_at
                WHEN task_status = 'transfer' THEN task_updated_at END AS first_end
    FROM ordered WHERE rn_first = 1 AND deal_id IS NOT NULL
),
pairs AS (SELECT l.id AS lead_id, d.id AS deal_id FROM crm_lead l LEFT JOIN crm_deal d ON d.lead_id = l.id),
candidates AS (
    SELECT p.lead_id, p.deal_id, a.id AS area_id
    FROM pairs p JOIN crm_area a ON a.lead_id = p.lead_id LEFT JOIN crm_area_deal ad ON ad.area_id = a.id
    WHERE (p.deal_id IS NOT NULL AND ad.deal_id = p.deal_id) OR (p.deal_id IS NULL AND ad.deal_id IS NULL)
),
chosen AS (SELECT lead_id, deal_id, max(area_id) AS area_id FROM candidates GROUP BY lead_id, deal_id),
loc AS (
    SELECT c.lead_id, c.deal_id, a.type, a.mall_id, a.province AS area_province, m.name AS mall_name,
           m.province AS mall_province, m.type AS mall_type, m.region AS mall_region, m.district AS mall_district
    FROM chosen c JOIN crm_area a ON a.id = c.area_id LEFT JOIN crm_mall m ON m.id = a.mall_id
),
body AS (
    SELECT o.lead_id, o.deal_id, o.state,
           CASE WHEN o.lead_user_id IS NULL THEN 'Tenant' ELSE 'Employee' END AS lead_sender,
           {_clean_label('o.category')} AS category, {_clean_label('o.store_format')} AS store_format,
           {_clean_label('o.source')} AS source, {_clean_label('o.brand_type')} AS brand_type,
           {_clean_label('o.rent_type')} AS rent_type, {_clean_label('o.size_range')} AS size_range,
           o.lead_created_at, o.deal_created_at,
           {_clean_label('loc.type')} AS type, loc.mall_id, {_clean_label('loc.area_province')} AS area_province,
           {_clean_label('loc.mall_name')} AS mall_name, {_clean_label('loc.mall_province')} AS mall_province,
           {_clean_label('loc.mall_type')} AS mall_type, {_clean_label('loc.mall_region')} AS mall_region,
           {_clean_label('loc.mall_district')} AS mall_district,
           {_clean_label("(coalesce(loc.area_province, '') || coalesce(loc.mall_province, ''))")} AS province,
           dayname(o.lead_created_at) AS lead_created_day_of_week,
           CAST(NULL AS VARCHAR) AS bin_size_range,
           o.deal_task_id, o.task_id, {_clean_label('o.status')} AS status, {_clean_label('o.task_status')} AS task_status,
           strftime(o.due_date, '%Y-%m-%d') AS deal_task_due_date, o.task_updated_at AS deal_task_updated_at,
           CAST(NULL AS BOOLEAN) AS is_expired,
           o.comment_id, o.comment_user_id AS user_id, {no_placeholder('o.text')} AS text,
           {no_placeholder('o.comment_status')} AS comment_status, {no_placeholder('o.loi_reference')} AS loi_reference,
           o.comment_created_at,
           CAST(NULL AS VARCHAR) AS deal_status_label,
           {mart_hours('o.deal_created_at', 'cl.comment_created_at')} AS deal_time_used,
           {mart_hours('o.deal_created_at', 'ct.comment_created_at')} AS first_contacted_time_used,
           CAST(NULL AS DOUBLE) AS contacted_time_used,
           {mart_hours('o.deal_created_at', 'f.first_end')} AS time_first_activity
    FROM ordered o
    LEFT JOIN closes cl ON cl.deal_id = o.deal_id
    LEFT JOIN contacts ct ON ct.deal_id = o.deal_id
    LEFT JOIN firsts f ON f.deal_id = o.deal_id
    LEFT JOIN loc ON loc.lead_id = o.lead_id AND loc.deal_id IS NOT DISTINCT FROM o.deal_id
    WHERE o.rn_last = 1
)
SELECT row_number() OVER (ORDER BY lead_id NULLS LAST, deal_id NULLS LAST) AS id, * FROM body
"""

USER_PERFORMANCE_MART = f"""
WITH {MART_ACTIVITY}, {ROSTER_ROWS},
marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY lead_id, deal_id, task_id ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn_step_last,
           min(comment_id) OVER (PARTITION BY deal_task_id) AS task_first_comment,
           min(CASE WHEN comment_status = 'contacted' THEN comment_id END) OVER (PARTITION BY deal_task_id) AS task_first_contact
    FROM activity
),
metrics AS (
    SELECT *,
           CASE WHEN comment_status IN ('win', 'lose') THEN {mart_hours('task_created_at', 'comment_created_at')} END AS time_close_deal_task,
           CASE WHEN deal_task_id IS NOT NULL AND comment_id IS NOT DISTINCT FROM task_first_comment THEN
                CASE WHEN comment_id IS NOT NULL THEN {mart_hours('task_created_at', 'comment_created_at')}
                     WHEN task_status = 'transfer' THEN {mart_hours('task_created_at', 'task_updated_at')} END
           END AS time_first_activity,
           CASE WHEN deal_task_id IS NOT NULL AND comment_id = task_first_contact THEN {mart_hours('task_created_at', 'comment_created_at')} END AS time_first_contacted,
           CASE WHEN rn_step_last = 1 AND task_status IN ('transfer', 'expired') THEN {mart_hours('task_created_at', 'task_updated_at')}
                WHEN comment_status IN ('win', 'lose') THEN {mart_hours('task_created_at', 'comment_created_at')} END AS time_doing_task
    FROM marked
),
last_rows AS (
    SELECT deal_task_id FROM (
        SELECT deal_task_id, row_number() OVER (PARTITION BY lead_id, deal_id ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
        FROM activity) WHERE rn = 1
),
latest AS (
    SELECT m.* FROM metrics m WHERE EXISTS (SELECT 1 FROM last_rows r WHERE r.deal_task_id IS NOT DISTINCT FROM m.deal_task_id)
),
teams AS (SELECT DISTINCT group_id, group_name, code, type FROM roster_rows),
owned AS (
    SELECT x.*, t.group_name, t.code, t.type, m.region, m.area_code, m.province
    FROM latest x LEFT JOIN teams t ON t.group_id = x.assigned_group
    LEFT JOIN crm_mall m ON m.code IS NOT DISTINCT FROM t.code
),
fanned AS (
    SELECT *, comment_user_id AS deal_comment_user_id FROM owned
    WHERE NOT coalesce(status = 'new' AND task_status = 'active', false)
    UNION ALL
    SELECT o.*, r.user_id AS deal_comment_user_id
    FROM owned o LEFT JOIN roster_rows r ON r.group_id = o.assigned_group
    WHERE o.status = 'new' AND o.task_status = 'active'
),
body AS (
    SELECT f.lead_id, f.lead_created_at, f.deal_id, {no_placeholder('f.deal_code')} AS deal_code, f.group_id, f.state,
           {no_placeholder('f.loi_status')} AS loi_status, f.deal_created_at, f.deal_updated_at,
           f.deal_task_id, f.assigned_group, f.task_id, f.task_group_id, f.due_date AS task_due_date,
           {no_placeholder('f.status')} AS deal_task_status, {no_placeholder('f.task_status')} AS task_status,
           f.task_created_at, f.task_updated_at,
           f.comment_id AS deal_comment_id, f.deal_comment_user_id, {no_placeholder('f.text')} AS text,
           {no_placeholder('f.comment_status')} AS status, f.comment_created_at,
           f.time_close_deal_task, f.time_first_activity, f.time_first_contacted, f.time_doing_task,
           true AS is_recent_task_on_deal,
           {no_placeholder('f.group_name')} AS group_name, {no_placeholder('f.code')} AS code, {no_placeholder('f.type')} AS type,
           {no_placeholder('f.region')} AS region, {no_placeholder('f.area_code')} AS area_code, {no_placeholder('f.province')} AS province,
           u.last_active_date AS user_comment_last_active_date, {no_placeholder('u.first_name')} AS first_name,
           {no_placeholder('u.last_name')} AS last_name, u.created_at AS user_comment_created_at,
           {no_placeholder("(u.first_name || ' ' || u.last_name)")} AS user_comment_first_last
    FROM fanned f LEFT JOIN crm_user u ON u.id = f.deal_comment_user_id
)
SELECT row_number() OVER (ORDER BY lead_id NULLS LAST, deal_id NULLS LAST, deal_task_id NULLS LAST,
                                   deal_comment_id NULLS LAST, deal_comment_user_id NULLS LAST, region NULLS LAST,
                                   area_code NULLS LAST, province NULLS LAST) AS id, *
FROM body
"""


def _overflow(start: str, end: str) -> str:
    us = f"(epoch_us({end}) - epoch_us({start}))"
    mh = f"(sign({us}) * ((abs({us}) + 1800) // 3600))"
    return f"count(*) FILTER (WHERE abs({mh}) >= 10000000000)"


HOUR_OVERFLOW_COUNTS = f"""
WITH {MART_ACTIVITY},
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
        FROM activity WHERE deal_id IS NOT NULL) WHERE rn = 1
),
closes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
        FROM activity WHERE deal_id IS NOT NULL AND comment_status IN ('win', 'lose')) WHERE rn = 1
),
contacts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) AS rn
        FROM activity WHERE deal_id IS NOT NULL AND comment_status = 'contacted') WHERE rn = 1
)
SELECT
    (SELECT {_overflow('deal_created_at', 'comment_created_at')} FROM closes) AS deal_time_used,
    (SELECT {_overflow('deal_created_at', 'comment_created_at')} FROM contacts) AS first_contacted_time_used,
    (SELECT {_overflow('deal_created_at', "CASE WHEN comment_id IS NOT NULL THEN comment_created_at WHEN task_status = 'transfer' THEN task_updated_at END")} FROM firsts) AS time_first_activity
"""
