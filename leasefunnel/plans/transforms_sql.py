"""DuckDB statements of the sink-side transforms, used as test oracles."""

TASK_SLICE = """
SELECT id, id AS deal_task_id, task_id, strftime(due_date, '%Y-%m-%d') AS deal_task_due_date,
       CAST(NULL AS BOOLEAN) AS is_expired, task_status
FROM crm_deal_task
"""

COMMENT_ROW_NUMBERS = """
SELECT id AS comment_id,
       row_number() OVER (ORDER BY deal_id NULLS LAST, deal_task_id NULLS LAST, id NULLS LAST) AS row_id
FROM crm_deal_comment
"""

COMMENTS_WITHOUT_PLACEHOLDERS = """
SELECT id,
       CASE WHEN text IN ('NaN', 'NaT') THEN NULL ELSE text END AS text,
       CASE WHEN status IN ('NaN', 'NaT') THEN NULL ELSE status END AS status,
       CASE WHEN loi_reference IN ('NaN', 'NaT') THEN NULL ELSE loi_reference END AS loi_reference
FROM crm_deal_comment
"""

SNAPSHOT_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT 'crm_{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM crm_{t}"
    for t, n in (
        ("lead", 11), ("deal", 11), ("deal_task", 10), ("deal_comment", 8), ("area", 5), ("area_deal", 2),
        ("mall", 8), ("group", 4), ("user", 7), ("user_access", 3),
    )
)
