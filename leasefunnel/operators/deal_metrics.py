"""Per-deal metrics: time to close, to first activity and to first contact, and the current state.

They are read from the per-deal summary of ``operators.summaries``, whose
structs hold the first close, first contact, first and last activity rows of
each deal in activity order (task id, then comment id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasefunnel.functions import hours_between
from leasefunnel.operators.summaries import deal_summary

TRANSFER_STATUS = "transfer"

CURRENT_STATE_COLUMNS = (
    "task_id",
    "status",
    "task_status",
    "due_date",
    "task_updated_at",
    "comment_user_id",
    "comment_status",
    "comment_created_at",
)


def first_activity_end():
    """End of a deal's first activity: the first row's comment, else its task's transfer, else NULL."""
    return F.when(F.col("first.comment_id").isNotNull(), F.col("first.comment_created_at")).when(
        F.col("first.task_status") == F.lit(TRANSFER_STATUS), F.col("first.task_updated_at")
    )


def with_deal_hours(summary: DataFrame) -> DataFrame:
    """Add the three deal durations (double hours) and the rows they come from to a deal summary."""
    created = F.col("deal_created_at")
    end = first_activity_end()
    return summary.withColumns(
        {
            "close_comment_id": F.col("close.comment_id"),
            "close_status": F.col("close.comment_status"),
            "deal_time_used": hours_between(created, F.col("close.comment_created_at")),
            "contact_comment_id": F.col("contact.comment_id"),
            "first_contacted_time_used": hours_between(created, F.col("contact.comment_created_at")),
            "first_task_id": F.col("first.deal_task_id"),
            "first_comment_id": F.col("first.comment_id"),
            "time_first_activity": hours_between(created, end),
        }
    )


def deal_hours(lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame) -> DataFrame:
    """Every deal whose lead exists, with its close, contact and first-activity hours."""
    return with_deal_hours(deal_summary(lead, deal, task, comment))


def deal_time_to_close(hours: DataFrame) -> DataFrame:
    """Hours from each deal's creation to its first win or lose comment in activity order."""
    return hours.select("lead_id", "deal_id", "close_comment_id", "close_status", "deal_time_used")


def deal_time_to_first_activity(hours: DataFrame) -> DataFrame:
    """Hours to the deal's first activity, judged on its first activity row only."""
    return hours.select("lead_id", "deal_id", "first_task_id", "first_comment_id", "time_first_activity")


def deal_time_to_first_contact(hours: DataFrame) -> DataFrame:
    """Hours from each deal's creation to its first ``contacted`` comment in activity order."""
    return hours.select("lead_id", "deal_id", "contact_comment_id", "first_contacted_time_used")


def deal_current_state(lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame) -> DataFrame:
    """Each deal's last activity row: its highest task id, then that task's highest comment id."""
    m = deal_summary(lead, deal, task, comment, CURRENT_STATE_COLUMNS)
    return m.select(
        "lead_id",
        "deal_id",
        F.col("last.deal_task_id").alias("deal_task_id"),
        *[F.col(f"last.{c}").alias(c) for c in ("task_id", "status", "task_status", "due_date", "task_updated_at")],
        F.col("last.comment_id").alias("comment_id"),
        *[F.col(f"last.{c}").alias(c) for c in ("comment_user_id", "comment_status", "comment_created_at")],
    )
