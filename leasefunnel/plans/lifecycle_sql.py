"""DuckDB statements that state what the life-cycle reports return, written per deal and month rather than as sweeps."""

from leasefunnel.plans.activity_sql import ACTIVITY_ROWS, FIRST_ACTIVITY_PER_TASK, FIRST_CLOSE_PER_DEAL

CLOSED_DEALS = f"""
lives AS (
    SELECT d.id AS deal_id, l.source, d.group_id, d.created_at, c.created_at AS closed_at
    FROM ({FIRST_CLOSE_PER_DEAL}) f JOIN crm_deal d ON d.id = f.deal_id JOIN crm_lead l ON l.id = d.lead_id
    LEFT JOIN crm_deal_comment c ON c.id = f.close_comment_id
)"""

SURVIVAL_PER_SOURCE = f"""
WITH {CLOSED_DEALS},
observed AS (
    SELECT source, coalesce(closed_at < TIMESTAMP '2026-01-01', false) AS closed,
           greatest(0, floor((epoch_us(CASE WHEN closed_at < TIMESTAMP '2026-01-01' THEN closed_at ELSE TIMESTAMP '2026-01-01' END)
                              - epoch_us(created_at)) / 86400000000.0))::INT AS day
    FROM lives WHERE created_at < TIMESTAMP '2026-01-01'
),
days AS (SELECT source, day, count(*) AS closed FROM observed WHERE closed GROUP BY source, day),
risk AS (
    SELECT d.source, d.day, any_value(d.closed) AS closed, count(*) AS at_risk
    FROM days d JOIN observed o ON o.source IS NOT DISTINCT FROM d.source AND o.day >= d.day GROUP BY d.source, d.day
)
SELECT a.source, a.day, any_value(a.at_risk) AS at_risk, any_value(a.closed) AS closed, product(1 - b.closed / b.at_risk) AS survival
FROM risk a JOIN risk b ON a.source IS NOT DISTINCT FROM b.source AND b.day <= a.day GROUP BY a.source, a.day
"""

BACKLOG_PER_MONTH = f"""
WITH {CLOSED_DEALS},
months AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT month, group_id, count(*) AS open_deals,
       avg((epoch_us((month + INTERVAL 1 MONTH)::TIMESTAMP) - epoch_us(created_at)) / 86400000000.0) AS mean_age_days
FROM months JOIN lives ON created_at < month + INTERVAL 1 MONTH AND (closed_at IS NULL OR closed_at >= month + INTERVAL 1 MONTH)
    AND NOT coalesce(closed_at < created_at, false)
GROUP BY month, group_id
"""

STATE_HOURS_PER_DEAL = """
WITH changes AS (
    SELECT d.id AS deal_id, d.created_at, (c.value->>'from')::BIGINT AS from_state, (c.value->>'to')::INT AS to_state, (c.value->>'at')::BIGINT AS at_s,
           row_number() OVER (PARTITION BY d.id ORDER BY (c.value->>'at')::BIGINT, c.id) AS n
    FROM crm_deal d, json_each(d.state_flows) c WHERE json_array_length(d.state_flows) > 0
),
stays AS (
    SELECT deal_id, from_state::INT AS state, at_s * 1000000 - epoch_us(created_at) AS micros, 0 AS n FROM changes WHERE n = 1
    UNION ALL
    SELECT deal_id, to_state, (lead(at_s) OVER (PARTITION BY deal_id ORDER BY n) - at_s) * 1000000, n FROM changes
)
SELECT deal_id, state, count(*) AS stays, sum(micros) / 3600000000.0 AS hours, count(*) > count(micros) AS is_current
FROM stays GROUP BY deal_id, state
"""

STEP_SUCCESSORS = """
WITH steps AS (
    SELECT deal_id, task_id AS from_step, lead(task_id) OVER w AS to_step,
           (epoch_us(lead(created_at) OVER w) - epoch_us(created_at)) / 3600000000.0 AS hours
    FROM crm_deal_task WHERE deal_id IS NOT NULL WINDOW w AS (PARTITION BY deal_id ORDER BY id)
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT deal_id) AS deals,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM steps GROUP BY from_step, to_step
"""

FIRST_TOUCH_PER_TEAM = f"""
WITH {ACTIVITY_ROWS},
latest AS (SELECT deal_id, max(deal_task_id) AS deal_task_id FROM activity WHERE deal_task_id IS NOT NULL GROUP BY deal_id),
timed AS (
    SELECT t.group_id, date_trunc('month', t.created_at)::DATE AS month, f.time_first_activity AS hours
    FROM latest JOIN crm_deal_task t ON t.id = latest.deal_task_id JOIN ({FIRST_ACTIVITY_PER_TASK}) f ON f.deal_task_id = t.id
)
SELECT group_id, month, count(*) AS tasks, count(*) FILTER (hours <= 24) AS within_24h, count(*) FILTER (hours <= 72) AS within_72h,
       count(*) FILTER (hours <= 24) / count(*) AS share_24h, count(*) FILTER (hours <= 72) / count(*) AS share_72h
FROM timed GROUP BY group_id, month
"""
