"""Activity rows: leads left-joined to deals, tasks and comments.

An activity row is one (lead, deal, task, comment) combination.  A lead with no
deal, a deal with no task and a task with no comment each keep one row with
NULLs to the right.  A comment attaches to the row of its own task; a comment
with no task attaches only to a deal that has no task.  Activity order within
a deal is task id, then comment id; "first" and "last" always refer to it.

For scale the rows of deals and the rows of deal-less leads are built apart,
so the many deal-less leads (all with a NULL ``deal_id``) never pile up in one
partition, and every join has a unique key on its parent side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAD_COLUMNS = {
    "lead_id": "id",
    "lead_user_id": "user_id",
    "category": "category",
    "store_format": "store_format",
    "source": "source",
    "brand_type": "brand_type",
    "rent_type": "rent_type",
    "size_range": "size_range",
    "lead_created_at": "created_at",
}

DEAL_COLUMNS = {
    "deal_id": "id",
    "deal_lead_id": "lead_id",
    "deal_user_id": "user_id",
    "deal_code": "code",
    "group_id": "group_id",
    "state": "state",
    "loi_status": "loi_status",
    "deal_created_at": "created_at",
    "deal_updated_at": "updated_at",
}

TASK_COLUMNS = {
    "deal_task_id": "id",
    "task_deal_id": "deal_id",
    "assigned_group": "group_id",
    "task_id": "task_id",
    "task_group_id": "task_group_id",
    "due_date": "due_date",
    "status": "status",
    "task_status": "task_status",
    "task_created_at": "created_at",
    "task_updated_at": "updated_at",
}

COMMENT_COLUMNS = {
    "comment_id": "id",
    "comment_deal_id": "deal_id",
    "comment_task_id": "deal_task_id",
    "comment_user_id": "user_id",
    "text": "text",
    "comment_status": "status",
    "loi_reference": "loi_reference",
    "comment_created_at": "created_at",
}

def _project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select([F.col(src).alias(dst) for dst, src in mapping.items()])


def lead_columns(lead: DataFrame) -> DataFrame:
    return _project(lead, LEAD_COLUMNS)


def deal_activity(lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame) -> DataFrame:
    """Activity rows of every deal whose lead exists, with lead, deal, task and comment columns.

    Children are joined to their parents with inner joins, the many side
    streamed and the parent side unique, so adaptive execution can split a
    parent that holds very many children.  Parents without children come from
    anti-joins against the children's distinct keys, which are reduced on the
    map side first.  Tasks and comments with a NULL ``deal_id`` match nothing;
    a task-less comment matches only the task-less row of its deal.
    """
    leads = lead_columns(lead)
    deals = _project(deal, DEAL_COLUMNS).join(leads, F.col("deal_lead_id") == F.col("lead_id"), "inner").drop(
        "deal_lead_id"
    )
    tasks = _project(task, TASK_COLUMNS).where(F.col("task_deal_id").isNotNull())
    comments = _project(comment, COMMENT_COLUMNS).where(F.col("comment_deal_id").isNotNull())

    with_task = tasks.join(deals, F.col("task_deal_id") == F.col("deal_id"), "inner").drop("task_deal_id")
    task_deals = tasks.select(F.col("task_deal_id").alias("td_id")).distinct()
    no_task = deals.join(task_deals, F.col("deal_id") == F.col("td_id"), "left_anti")
    task_rows = with_task.unionByName(with_null_columns(no_task, with_task))

    commented = comments.join(
        task_rows,
        (F.col("comment_deal_id") == F.col("deal_id")) & F.col("comment_task_id").eqNullSafe(F.col("deal_task_id")),
        "inner",
    ).drop("comment_deal_id", "comment_task_id")
    comment_keys = comments.select(F.col("comment_deal_id").alias("ck_deal"), F.col("comment_task_id").alias("ck_task")).distinct()
    uncommented = task_rows.join(
        comment_keys,
        (F.col("deal_id") == F.col("ck_deal")) & F.col("deal_task_id").eqNullSafe(F.col("ck_task")),
        "left_anti",
    )
    return commented.unionByName(with_null_columns(uncommented, commented))


def leads_without_deal(lead: DataFrame, deal: DataFrame) -> DataFrame:
    """Leads that have no deal, as lead columns only."""
    return lead_columns(lead).join(
        deal.select(F.col("lead_id").alias("deal_lead_id")), F.col("lead_id") == F.col("deal_lead_id"), "left_anti"
    )


def with_null_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Add the columns of ``like`` missing from ``df`` as typed NULLs, in ``like``'s order."""
    have = set(df.columns)
    return df.select(
        [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def activity_timeline(lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame) -> DataFrame:
    """All activity rows: those of deals plus one all-NULL row per lead without a deal."""
    rows = deal_activity(lead, deal, task, comment)
    return rows.unionByName(with_null_columns(leads_without_deal(lead, deal), rows))


ACTIVITY_TIMELINE_COLUMNS = [
    "lead_id",
    "deal_id",
    "deal_task_id",
    "comment_id",
    "task_id",
    "task_status",
    "comment_status",
    "deal_created_at",
    "task_created_at",
    "task_updated_at",
    "comment_created_at",
]
