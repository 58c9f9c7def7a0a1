"""DuckDB statements of the dashboard reports, used as test oracles."""

from leasefunnel.plans.activity_sql import ACTIVITY_ROWS, ROSTER_ROWS, hours

DEAL_OUTCOMES = f"""
{ACTIVITY_ROWS.strip()},
deal_rows AS (SELECT * FROM activity WHERE deal_id IS NOT NULL),
close_rows AS (
    SELECT deal_id, comment_status AS close_status, {hours('deal_created_at', 'comment_created_at')} AS deal_time_used
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) rn
          FROM deal_rows WHERE comment_status IN ('win', 'lose')) WHERE rn = 1
),
contact_rows AS (
    SELECT deal_id, {hours('deal_created_at', 'comment_created_at')} AS first_contacted_time_used
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) rn
          FROM deal_rows WHERE comment_status = 'contacted') WHERE rn = 1
),
first_rows AS (
    SELECT deal_id,
           CASE WHEN comment_id IS NOT NULL THEN {hours('deal_created_at', 'comment_created_at')}
                WHEN task_status = 'transfer' THEN {hours('deal_created_at', 'task_updated_at')} END AS time_first_activity
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY deal_task_id NULLS FIRST, comment_id NULLS FIRST) rn
          FROM deal_rows) WHERE rn = 1
),
outcomes AS (
    SELECT d.lead_id, d.deal_id, c.close_status, c.deal_time_used, k.first_contacted_time_used,
           k.deal_id IS NOT NULL AS contacted, f.time_first_activity
    FROM (SELECT DISTINCT lead_id, deal_id FROM deal_rows) d
    LEFT JOIN close_rows c ON c.deal_id = d.deal_id
    LEFT JOIN contact_rows k ON k.deal_id = d.deal_id
    LEFT JOIN first_rows f ON f.deal_id = d.deal_id
)"""

DEAL_LOCATIONS = """
deal_loc AS (
    SELECT p.deal_id, a.mall_id, m.type AS mall_type
    FROM (SELECT l.id AS lead_id, d.id AS deal_id FROM crm_lead l JOIN crm_deal d ON d.lead_id = l.id) p
    LEFT JOIN (
        SELECT a.lead_id, ad.deal_id, max(a.id) AS area_id
        FROM crm_area a JOIN crm_area_deal ad ON ad.area_id = a.id WHERE ad.deal_id IS NOT NULL
        GROUP BY a.lead_id, ad.deal_id
    ) c ON c.lead_id = p.lead_id AND c.deal_id = p.deal_id
    LEFT JOIN crm_area a ON a.id = c.area_id
    LEFT JOIN crm_mall m ON m.id = a.mall_id
)"""

FUNNEL_PER_SOURCE = f"""
WITH {DEAL_OUTCOMES}
SELECT l.source, count(DISTINCT l.id) AS leads, count(DISTINCT o.lead_id) AS leads_with_deal,
       count(o.deal_id) AS deals, count(*) FILTER (WHERE o.contacted) AS contacted_deals,
       count(*) FILTER (WHERE o.close_status = 'win') AS won_deals,
       count(*) FILTER (WHERE o.close_status = 'lose') AS lost_deals
FROM crm_lead l LEFT JOIN outcomes o ON o.lead_id = l.id
GROUP BY l.source
"""

WIN_RATE_PER_MALL = f"""
WITH {DEAL_OUTCOMES}, {DEAL_LOCATIONS.strip()}
SELECT d.mall_id, any_value(m.name) AS mall_name, count(*) AS deals,
       count(o.close_status) AS closed_deals, count(*) FILTER (WHERE o.close_status = 'win') AS won_deals,
       CASE WHEN count(o.close_status) > 0
            THEN (count(*) FILTER (WHERE o.close_status = 'win')) / count(o.close_status) END AS win_rate
FROM deal_loc d LEFT JOIN outcomes o ON o.deal_id = d.deal_id LEFT JOIN crm_mall m ON m.id = d.mall_id
GROUP BY d.mall_id
"""

CLOSE_TIME_PER_MALL_TYPE = f"""
WITH {DEAL_OUTCOMES}, {DEAL_LOCATIONS.strip()}
SELECT d.mall_type, count(o.deal_time_used) AS closed_deals, avg(o.deal_time_used) AS mean_hours,
       quantile_cont(o.deal_time_used, 0.5) AS median_hours, quantile_cont(o.deal_time_used, 0.9) AS p90_hours
FROM deal_loc d LEFT JOIN outcomes o ON o.deal_id = d.deal_id
GROUP BY d.mall_type
"""

STAFF_LEADERBOARD = """
WITH per_user AS (
    SELECT user_id, count(*) AS comments, count(*) FILTER (WHERE status = 'contacted') AS contacted,
           count(*) FILTER (WHERE status = 'win') AS wins, count(*) FILTER (WHERE status = 'lose') AS losses,
           count(DISTINCT deal_id) AS deals_touched, min(created_at) AS first_comment_at, max(created_at) AS last_comment_at
    FROM crm_deal_comment WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, u.first_name || ' ' || u.last_name AS full_name, p.comments, p.contacted, p.wins, p.losses,
       p.deals_touched, p.first_comment_at, p.last_comment_at,
       CAST(row_number() OVER (ORDER BY p.comments DESC, p.user_id) AS INTEGER) AS position
FROM per_user p LEFT JOIN crm_user u ON u.id = p.user_id
"""

OPEN_LATEST = f"""
{ACTIVITY_ROWS.strip()},
last_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_id, deal_id
                   ORDER BY deal_task_id DESC NULLS LAST, comment_id DESC NULLS LAST) rn FROM activity) WHERE rn = 1
),
open_latest AS (
    SELECT r.deal_id, r.deal_task_id, t.group_id, t.created_at, t.due_date
    FROM last_rows r JOIN crm_deal_task t ON t.id = r.deal_task_id
    WHERE r.status = 'new' AND r.task_status = 'active'
)"""

GROUP_OPEN_WORKLOAD = f"""
WITH {OPEN_LATEST}, {ROSTER_ROWS},
members AS (SELECT group_id, count(user_id) AS members FROM roster_rows GROUP BY group_id)
SELECT o.group_id, count(DISTINCT o.deal_task_id) AS open_tasks, min(o.created_at) AS oldest_open_created_at,
       any_value(m.members) AS members
FROM open_latest o LEFT JOIN members m ON m.group_id = o.group_id
GROUP BY o.group_id
"""

OVERDUE_OPEN_TASKS = f"""
WITH {OPEN_LATEST}
SELECT deal_task_id, deal_id, group_id, due_date, CAST(DATE '2025-10-01' - due_date AS INTEGER) AS days_overdue
FROM open_latest WHERE due_date < DATE '2025-10-01'
"""

WEEKDAY_LEAD_VOLUME = """
SELECT dayname(created_at) AS lead_created_day_of_week,
       CASE WHEN user_id IS NULL THEN 'Tenant' ELSE 'Employee' END AS lead_sender, count(*) AS leads
FROM crm_lead GROUP BY ALL
"""

LEAD_COHORTS = f"""
WITH {DEAL_OUTCOMES}
SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS cohort_month, count(DISTINCT l.id) AS leads,
       count(DISTINCT o.lead_id) AS leads_with_deal,
       count(DISTINCT CASE WHEN o.close_status = 'win' THEN o.lead_id END) AS leads_won,
       count(DISTINCT CASE WHEN o.close_status = 'win' THEN o.lead_id END) / count(DISTINCT l.id) AS conversion_rate
FROM crm_lead l LEFT JOIN outcomes o ON o.lead_id = l.id
GROUP BY 1
"""

MONTHLY_DEAL_TREND = f"""
WITH {DEAL_OUTCOMES}
SELECT CAST(date_trunc('month', d.created_at) AS DATE) AS month, d.group_id, count(*) AS deals,
       count(*) FILTER (WHERE o.close_status = 'win') AS won_deals,
       count(*) FILTER (WHERE o.close_status = 'lose') AS lost_deals
FROM crm_deal d JOIN crm_lead l ON l.id = d.lead_id LEFT JOIN outcomes o ON o.deal_id = d.id
GROUP BY 1, 2
"""

KPI_GAUGES = f"""
WITH {DEAL_OUTCOMES}
SELECT count(*) AS deals, count(deal_time_used) AS closed_deals, avg(deal_time_used) AS avg_time_to_close,
       count(first_contacted_time_used) AS contacted_deals, avg(first_contacted_time_used) AS avg_first_contact,
       count(time_first_activity) AS active_deals, avg(time_first_activity) AS avg_first_activity
FROM outcomes
"""

LOI_STATUS_PER_STATE = """
SELECT state, loi_status, count(*) AS deals,
       count(*) FILTER (WHERE loi_reference IS NOT NULL AND loi_reference <> 'NaN') AS with_reference
FROM crm_deal GROUP BY state, loi_status
"""

AREA_DEMAND_PER_MALL = """
SELECT a.mall_id, any_value(m.name) AS mall_name, any_value(m.id) IS NOT NULL AS known,
       count(DISTINCT a.id) AS areas, count(DISTINCT a.lead_id) AS leads, count(DISTINCT ad.deal_id) AS linked_deals
FROM crm_area a LEFT JOIN crm_area_deal ad ON ad.area_id = a.id LEFT JOIN crm_mall m ON m.id = a.mall_id
WHERE a.mall_id IS NOT NULL
GROUP BY a.mall_id
"""

STAFF_RESPONSE_TIMES = f"""
WITH {ACTIVITY_ROWS.strip()},
firsts AS (
    SELECT deal_task_id, min(comment_id) AS contact_comment_id, any_value(task_created_at) AS task_created_at
    FROM activity WHERE deal_task_id IS NOT NULL AND comment_status = 'contacted' GROUP BY deal_task_id
),
credited AS (
    SELECT c.user_id, {hours('f.task_created_at', 'c.created_at')} AS h
    FROM firsts f JOIN crm_deal_comment c ON c.id = f.contact_comment_id
)
SELECT user_id, count(*) AS tasks, avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours
FROM credited GROUP BY user_id
"""

PROVINCE_DEMAND = """
WITH pairs AS (
    SELECT l.id AS lead_id, d.id AS deal_id FROM crm_lead l LEFT JOIN crm_deal d ON d.lead_id = l.id
),
candidates AS (
    SELECT p.lead_id, p.deal_id, a.id AS area_id
    FROM pairs p JOIN crm_area a ON a.lead_id = p.lead_id LEFT JOIN crm_area_deal ad ON ad.area_id = a.id
    WHERE (p.deal_id IS NOT NULL AND ad.deal_id = p.deal_id) OR (p.deal_id IS NULL AND ad.deal_id IS NULL)
),
chosen AS (SELECT lead_id, deal_id, max(area_id) AS area_id FROM candidates GROUP BY lead_id, deal_id),
loc AS (
    SELECT p.lead_id, p.deal_id, coalesce(a.province, '') || coalesce(m.province, '') AS province
    FROM pairs p
    LEFT JOIN chosen c ON c.lead_id = p.lead_id AND c.deal_id IS NOT DISTINCT FROM p.deal_id
    LEFT JOIN crm_area a ON a.id = c.area_id LEFT JOIN crm_mall m ON m.id = a.mall_id
)
SELECT loc.province, l.category, count(*) AS pairs, count(DISTINCT loc.lead_id) AS leads
FROM loc JOIN crm_lead l ON l.id = loc.lead_id
GROUP BY loc.province, l.category
"""

MALL_FUNNEL_PER_REGION = f"""
WITH {DEAL_OUTCOMES},
pairs AS (SELECT l.id AS lead_id, d.id AS deal_id FROM crm_lead l LEFT JOIN crm_deal d ON d.lead_id = l.id),
candidates AS (
    SELECT p.lead_id, p.deal_id, a.id AS area_id
    FROM pairs p JOIN crm_area a ON a.lead_id = p.lead_id LEFT JOIN crm_area_deal ad ON ad.area_id = a.id
    WHERE (p.deal_id IS NOT NULL AND ad.deal_id = p.deal_id) OR (p.deal_id IS NULL AND ad.deal_id IS NULL)
),
chosen AS (SELECT lead_id, deal_id, max(area_id) AS area_id FROM candidates GROUP BY lead_id, deal_id),
located AS (
    SELECT p.lead_id, p.deal_id, m.region AS mall_region, m.type AS mall_type
    FROM pairs p
    LEFT JOIN chosen c ON c.lead_id = p.lead_id AND c.deal_id IS NOT DISTINCT FROM p.deal_id
    LEFT JOIN crm_area a ON a.id = c.area_id LEFT JOIN crm_mall m ON m.id = a.mall_id
)
SELECT x.mall_region, x.mall_type, count(DISTINCT x.lead_id) AS leads, count(x.deal_id) AS deals,
       count(*) FILTER (WHERE o.contacted) AS contacted_deals,
       count(*) FILTER (WHERE o.close_status = 'win') AS won_deals,
       count(*) FILTER (WHERE o.close_status = 'lose') AS lost_deals
FROM located x LEFT JOIN outcomes o ON o.deal_id = x.deal_id
GROUP BY x.mall_region, x.mall_type
"""
