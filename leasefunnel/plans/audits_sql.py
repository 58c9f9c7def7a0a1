"""DuckDB statements of the audits, used as test oracles."""

from leasefunnel.plans.activity_sql import hours

_TABLE_COLUMNS = {
    "lead": "id, user_id, brand_name, category, store_format, source, brand_type, rent_type, size_range, created_at, updated_at",
    "deal": "id, lead_id, user_id, code, group_id, state, state_flows, loi_status, loi_reference, created_at, updated_at",
    "deal_task": "id, deal_id, group_id, task_id, task_group_id, due_date, status, task_status, created_at, updated_at",
    "deal_comment": "id, deal_id, deal_task_id, user_id, text, status, loi_reference, created_at",
    "area": "id, lead_id, type, mall_id, province",
    "area_deal": "area_id, deal_id",
    "mall": "id, code, name, type, province, region, district, area_code",
    "group": "id, name, code, type",
    "user": "id, username, first_name, last_name, role, last_active_date, created_at",
    "user_access": "id, user_id, group_id",
}

_NULL_KEY = {
    "deal": "lead_id IS NULL",
    "deal_task": "deal_id IS NULL",
    "deal_comment": "deal_id IS NULL",
    "area": "lead_id IS NULL",
    "area_deal": "area_id IS NULL",
    "user_access": "user_id IS NULL",
}

_DANGLING = {
    "lead": ["user_id NOT IN (SELECT id FROM crm_user)"],
    "deal": [
        "lead_id NOT IN (SELECT id FROM crm_lead)",
        "group_id NOT IN (SELECT id FROM crm_group)",
        "user_id NOT IN (SELECT id FROM crm_user)",
    ],
    "deal_task": ["deal_id NOT IN (SELECT id FROM crm_deal)", "group_id NOT IN (SELECT id FROM crm_group)"],
    "deal_comment": [
        "deal_id NOT IN (SELECT id FROM crm_deal)",
        "deal_task_id NOT IN (SELECT id FROM crm_deal_task)",
        "user_id NOT IN (SELECT id FROM crm_user)",
    ],
    "area": ["lead_id NOT IN (SELECT id FROM crm_lead)", "mall_id NOT IN (SELECT id FROM crm_mall)"],
    "area_deal": ["deal_id NOT IN (SELECT id FROM crm_deal)", "area_id NOT IN (SELECT id FROM crm_area)"],
    "user_access": ["group_id NOT IN (SELECT id FROM crm_group)", "user_id NOT IN (SELECT id FROM crm_user)"],
}

_UNKNOWN = {
    "deal_task": "status NOT IN ('new', 'in_progress', 'done') OR task_status NOT IN ('active', 'transfer', 'expired', 'done')",
    "deal_comment": "status NOT IN ('contacted', 'win', 'lose', 'note')",
}


def _rule_counts() -> str:
    parts = []
    for t, cols in _TABLE_COLUMNS.items():
        name = f"crm_{t}"
        null_key = _NULL_KEY.get(t, "false")
        dangling = " OR ".join(f"coalesce({d}, false)" for d in _DANGLING.get(t, [])) or "false"
        unknown = f"coalesce({_UNKNOWN[t]}, false)" if t in _UNKNOWN else "false"
        parts.append(f"SELECT '{name}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {null_key}) AS bad_rows FROM {name}")
        parts.append(f"SELECT '{name}', 'dangling', count(*) FILTER (WHERE {dangling}) FROM {name}")
        parts.append(f"SELECT '{name}', 'unknown_code', count(*) FILTER (WHERE {unknown}) FROM {name}")
        parts.append(
            f"SELECT '{name}', 'repeated_row', coalesce(sum(n - 1), 0) FROM "
            f"(SELECT count(*) AS n FROM {name} GROUP BY {cols})"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_RULE_COUNTS = _rule_counts()

DURATION_OUTLIERS = f"""
WITH d AS (
    SELECT 'crm_deal_task' AS table_name, id AS row_id, {hours('created_at', 'updated_at')} AS hours FROM crm_deal_task
    UNION ALL
    SELECT 'crm_deal_comment', c.id, {hours('t.created_at', 'c.created_at')}
    FROM crm_deal_comment c JOIN crm_deal_task t ON t.id = c.deal_task_id
)
SELECT table_name, row_id, hours, CASE WHEN hours < 0 THEN 'negative' ELSE 'overflow' END AS problem
FROM d WHERE hours < 0 OR hours >= 10000
"""

LATE_COMMENTS = """
SELECT comment_id, deal_task_id, created_at, prev_comment_id, prev_created_at FROM (
    SELECT id AS comment_id, deal_task_id, created_at,
           lag(id) OVER (PARTITION BY deal_task_id ORDER BY id) AS prev_comment_id,
           lag(created_at) OVER (PARTITION BY deal_task_id ORDER BY id) AS prev_created_at
    FROM crm_deal_comment WHERE deal_task_id IS NOT NULL
) WHERE created_at < prev_created_at
"""

DUPLICATE_COMMENTS = """
SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids
FROM crm_deal_comment
GROUP BY deal_id, deal_task_id, user_id, text, status, loi_reference, created_at
HAVING count(*) > 1
"""

MEMBERSHIP_DUPLICATES = """
SELECT user_id, group_id, count(*) AS copies, list(id ORDER BY id) AS access_ids
FROM crm_user_access WHERE group_id IS NOT NULL
GROUP BY user_id, group_id HAVING count(*) > 1
"""

MALL_CODE_CONFLICTS = """
WITH codes AS (
    SELECT code FROM crm_mall WHERE code IS NOT NULL
    UNION SELECT code FROM crm_group WHERE code IS NOT NULL AND type = 'mall'
)
SELECT c.code, (SELECT count(*) FROM crm_mall m WHERE m.code = c.code) AS malls,
       (SELECT count(*) FROM crm_group g WHERE g.code = c.code AND g.type = 'mall') AS mall_teams
FROM codes c
WHERE (SELECT count(*) FROM crm_mall m WHERE m.code = c.code) <> 1
"""

def _label(col: str) -> str:
    return (
        f"CASE {col} WHEN 'hypermarket' THEN 'Hypermarket' WHEN 'all' THEN 'All' "
        f"WHEN 'mini_supermarket' THEN 'Mini_Supermarket' WHEN 'supermarket' THEN 'Supermarket' "
        f"WHEN 'cpfm' THEN 'CPFM' WHEN 'employee' THEN 'Employee' WHEN 'tenant' THEN 'Tenant' ELSE {col} END"
    )


LABEL_VALUE_PROFILE = "SELECT column_name, value, count(*) AS rows, " + _label("value") + " AS display, " + _label(
    "value"
) + " <> value AS recoded FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM crm_lead"
    for c in ("category", "store_format", "source", "brand_type", "rent_type", "size_range")
) + ") GROUP BY column_name, value"

UNKNOWN_TEAM_TASKS = """
SELECT group_id, count(*) AS tasks, count(DISTINCT deal_id) AS deals, max(created_at) AS last_task_at
FROM crm_deal_task WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM crm_group)
GROUP BY group_id
"""
