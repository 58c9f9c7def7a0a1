"""DuckDB statements that state what the tenant reports return."""

from leasefunnel.plans.activity_sql import FIRST_CLOSE_PER_DEAL

BRANDS_WITH_SEVERAL_LEADS = f"""
WITH leads AS (
    SELECT *, trim(regexp_replace(lower(brand_name), '[ \\t\\n\\r]+', ' ', 'g')) AS brand FROM crm_lead
),
closed AS ({FIRST_CLOSE_PER_DEAL})
SELECT brand, count(DISTINCT l.id) AS leads, count(DISTINCT brand_name) AS spellings, min(created_at) AS first_lead_at,
       max(created_at) AS last_lead_at, count(c.deal_id) AS deals, count(*) FILTER (close_status = 'win') AS won_deals
FROM leads l LEFT JOIN closed c ON c.lead_id = l.id
WHERE brand <> '' GROUP BY brand HAVING count(DISTINCT l.id) >= 2
"""

DAILY_INTAKE_LEVELS = """
WITH leads AS (SELECT source, created_at::DATE AS day FROM crm_lead WHERE created_at IS NOT NULL),
days AS (
    SELECT source, min(day) AS first_day, unnest(generate_series(min(day), (SELECT max(day) FROM leads), INTERVAL 1 DAY))::DATE AS day
    FROM leads GROUP BY source
),
counted AS (
    SELECT d.source, d.day, any_value(first_day) AS first_day, count(l.day) AS leads
    FROM days d LEFT JOIN leads l ON l.source IS NOT DISTINCT FROM d.source AND l.day = d.day GROUP BY d.source, d.day
),
expected AS (
    SELECT a.source, a.day, any_value(a.leads) AS leads, CASE WHEN count(b.day) = 8 THEN avg(b.leads) END AS expected
    FROM counted a LEFT JOIN counted b
        ON b.source IS NOT DISTINCT FROM a.source AND a.day - b.day BETWEEN 7 AND 56 AND (a.day - b.day) % 7 = 0
    GROUP BY a.source, a.day
)
SELECT *, CASE WHEN expected IS NULL THEN NULL WHEN (leads - expected) ** 2 <= 9 * greatest(expected, 1) THEN 'usual'
               WHEN leads > expected THEN 'high' ELSE 'low' END AS level
FROM expected
"""
