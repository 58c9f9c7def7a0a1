"""Per-deal summaries built from pre-aggregated comments, safe under hot deals and tasks.

Comments are first reduced to one row per (deal, task) with partial
aggregation, so however many comments one deal or task holds, each task of
the scan ships at most one row per (deal, task) to the shuffle.  Tasks then
join those summaries on the task id (unique on both sides), are reduced to
one row per deal in the same pre-aggregated way, and deals join the result
one to one.  No join has a side with a hot key and no group is gathered whole.

The summary has the shape of ``deal_metric_rows``: per deal the first win or
lose row (``close``), the first contacted row (``contact``), the first row
(``first``) and the last row (``last``) in activity order (task id, then
comment id), each as a struct led by ``deal_task_id`` and ``comment_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasefunnel.operators.timeline import COMMENT_COLUMNS, DEAL_COLUMNS, TASK_COLUMNS, lead_columns

CLOSE_STATUSES = WIN, LOSE = ("win", "lose")
CONTACT_STATUS = "contacted"

# Comment columns a last row can carry, under their activity-row names.
COMMENT_FIELDS = ("comment_user_id", "text", "comment_status", "loi_reference", "comment_created_at")
TASK_FIELDS = ("task_id", "status", "task_status", "due_date", "task_updated_at", "task_created_at", "assigned_group", "task_group_id")


def _project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select([F.col(src).alias(dst) for dst, src in mapping.items()])


def comment_summary(comment: DataFrame, last_fields: Sequence[str] = ()) -> DataFrame:
    """One row per (deal, task) of comments with a deal: first, last, first contact and first close comment.

    Only the last comment carries ``last_fields``.  Without them all columns are numbers and times, which Spark
    reduces in a hash table without sorting.
    """
    c = _project(comment, COMMENT_COLUMNS).where(F.col("comment_deal_id").isNotNull())
    status, comment_id, created = F.col("comment_status"), F.col("comment_id"), F.col("comment_created_at")
    marks = {
        "first": comment_id,
        "contact": F.when(status == F.lit(CONTACT_STATUS), comment_id),
        "close": F.when(status.isin(list(CLOSE_STATUSES)), comment_id),
    }
    last = F.max(F.struct("comment_id", *last_fields)) if last_fields else F.max("comment_id")
    reduced = c.groupBy("comment_deal_id", "comment_task_id").agg(
        *[F.min(mark).alias(f"{name}_id") for name, mark in marks.items()],
        *[F.min_by(created, mark).alias(f"{name}_at") for name, mark in marks.items()],
        F.min_by(status == F.lit(WIN), marks["close"]).alias("won"),
        last.alias("last"),
    )

    def row(name: str, *more: Column) -> Column:
        fields = [F.col(f"{name}_id").alias("comment_id"), F.col(f"{name}_at").alias("comment_created_at"), *more]
        return F.when(F.col(f"{name}_id").isNotNull(), F.struct(*fields)).alias(f"c_{name}")

    outcome = F.when(F.col("won"), F.lit(WIN)).otherwise(F.lit(LOSE)).alias("comment_status")
    return reduced.select(
        "comment_deal_id",
        "comment_task_id",
        row("first"),
        row("contact"),
        row("close", outcome),
        (F.col("last") if last_fields else F.struct(F.col("last").alias("comment_id"))).alias("c_last"),
    )


def deal_summary(
    lead: DataFrame,
    deal: DataFrame,
    task: DataFrame,
    comment: DataFrame,
    last_row_columns: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per deal whose lead exists: ``lead_id``, ``deal_id``, ``deal_created_at``, ``close``,
    ``contact``, ``first``, ``last`` (carrying ``last_row_columns``) and the ``carry`` columns."""
    last_task = [c for c in last_row_columns if c in TASK_FIELDS]
    last_comment = [c for c in last_row_columns if c in COMMENT_FIELDS]
    summary = comment_summary(comment, last_comment)
    tasks = _project(task, TASK_COLUMNS).where(F.col("task_deal_id").isNotNull())
    on_task = summary.where(F.col("comment_task_id").isNotNull())
    task_rows = tasks.join(
        on_task,
        (F.col("deal_task_id") == F.col("comment_task_id")) & (F.col("task_deal_id") == F.col("comment_deal_id")),
        "left",
    )
    per_deal = task_rows.groupBy("task_deal_id").agg(
        F.min(
            F.when(
                F.col("c_close").isNotNull(),
                F.struct(
                    F.col("deal_task_id"),
                    F.col("c_close.comment_id").alias("comment_id"),
                    F.col("c_close.comment_created_at").alias("comment_created_at"),
                    F.col("c_close.comment_status").alias("comment_status"),
                ),
            )
        ).alias("t_close"),
        F.min(
            F.when(
                F.col("c_contact").isNotNull(),
                F.struct(
                    F.col("deal_task_id"),
                    F.col("c_contact.comment_id").alias("comment_id"),
                    F.col("c_contact.comment_created_at").alias("comment_created_at"),
                ),
            )
        ).alias("t_contact"),
        F.min(
            F.struct(
                F.col("deal_task_id"),
                F.col("c_first.comment_id").alias("comment_id"),
                F.col("c_first.comment_created_at").alias("comment_created_at"),
                F.col("task_status"),
                F.col("task_updated_at"),
            )
        ).alias("t_first"),
        F.max(
            F.struct(
                F.col("deal_task_id"),
                F.col("c_last.comment_id").alias("comment_id"),
                *[F.col(c) for c in last_task],
                *[F.col(f"c_last.{c}").alias(c) for c in last_comment],
            )
        ).alias("t_last"),
    )
    taskless = summary.where(F.col("comment_task_id").isNull()).drop("comment_task_id")
    leads = lead_columns(lead)
    deals = _project(deal, DEAL_COLUMNS).join(leads, F.col("deal_lead_id") == F.col("lead_id"), "inner")
    joined = deals.join(per_deal, F.col("deal_id") == F.col("task_deal_id"), "left").join(
        taskless, F.col("deal_id") == F.col("comment_deal_id"), "left"
    )
    has_tasks = F.col("task_deal_id").isNotNull()
    null_long = F.lit(None).cast("long")

    def taskless_struct(src: str, fields: list[tuple[str, Column]]) -> Column:
        return F.when(F.col(src).isNotNull(), F.struct(null_long.alias("deal_task_id"), *[c.alias(n) for n, c in fields]))

    close = F.when(has_tasks, F.col("t_close")).otherwise(
        taskless_struct(
            "c_close",
            [("comment_id", F.col("c_close.comment_id")), ("comment_created_at", F.col("c_close.comment_created_at")),
             ("comment_status", F.col("c_close.comment_status"))],
        )
    )
    contact = F.when(has_tasks, F.col("t_contact")).otherwise(
        taskless_struct(
            "c_contact",
            [("comment_id", F.col("c_contact.comment_id")), ("comment_created_at", F.col("c_contact.comment_created_at"))],
        )
    )
    no_task = {
        "task_status": F.lit(None).cast("string"),
        "task_updated_at": F.lit(None).cast("timestamp_ntz"),
    }
    first = F.when(has_tasks, F.col("t_first")).otherwise(
        F.struct(
            null_long.alias("deal_task_id"),
            F.col("c_first.comment_id").alias("comment_id"),
            F.col("c_first.comment_created_at").alias("comment_created_at"),
            no_task["task_status"].alias("task_status"),
            no_task["task_updated_at"].alias("task_updated_at"),
        )
    )
    task_types = dict(tasks.dtypes)
    last = F.when(has_tasks, F.col("t_last")).otherwise(
        F.struct(
            null_long.alias("deal_task_id"),
            F.col("c_last.comment_id").alias("comment_id"),
            *[F.lit(None).cast(task_types[c]).alias(c) for c in last_task],
            *[F.col(f"c_last.{c}").alias(c) for c in last_comment],
        )
    )
    carried = [c for c in carry if c not in ("lead_id", "deal_id", "deal_created_at")]
    return joined.select(
        "lead_id", "deal_id", "deal_created_at", *carried,
        close.alias("close"), contact.alias("contact"), first.alias("first"), last.alias("last"),
    )
