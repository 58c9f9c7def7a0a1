"""Task-level metrics over activity rows.

Every metric here sits on specific rows (the task's first row, its first
contact row, the last row of a task step).  Those rows are found with
map-side reduced minimums and maximums per task or step, joined back on
their unique key, so a task with very many comments is never gathered in one
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasefunnel.functions import hours_between
from leasefunnel.operators.relational import spread_left_join

CLOSE_STATUSES = ("win", "lose")
CONTACT_STATUS = "contacted"
HANDOFF_STATUSES = ("transfer", "expired")
TRANSFER_STATUS = "transfer"
OPEN_STATUS = "new"
OPEN_TASK_STATUS = "active"

KEY = ["lead_id", "deal_id", "deal_task_id", "comment_id"]


def _is_close():
    return F.col("comment_status").isin(list(CLOSE_STATUSES))


def task_time_to_close(rows: DataFrame) -> DataFrame:
    """Hours from the task's creation to every win or lose comment (NULL for task-less comments)."""
    return rows.where(_is_close()).select(
        *KEY, hours_between("task_created_at", "comment_created_at").alias("time_close_deal_task")
    )


def task_first_comments(lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame) -> DataFrame:
    """Tasks of deals whose lead exists, each with its ``first`` comment and first ``contact`` comment (id, created_at).

    Comments are read once and reduced per task before the shuffle.
    """
    leads = lead.select(F.col("id").alias("lead_id"))
    deals = deal.select(F.col("id").alias("deal_id"), F.col("lead_id").alias("deal_lead_id"))
    tasks = task.select(
        F.col("id").alias("deal_task_id"),
        F.col("deal_id").alias("task_deal_id"),
        "task_status",
        F.col("created_at").alias("task_created_at"),
        F.col("updated_at").alias("task_updated_at"),
    )
    known = tasks.join(deals, F.col("task_deal_id") == F.col("deal_id")).join(leads, F.col("deal_lead_id") == F.col("lead_id"))
    row = F.struct("id", "created_at")
    firsts = (
        comment.where(F.col("deal_id").isNotNull() & F.col("deal_task_id").isNotNull())
        .groupBy(F.col("deal_id").alias("c_deal_id"), F.col("deal_task_id").alias("c_task_id"))
        .agg(F.min(row).alias("first"), F.min(F.when(F.col("status") == F.lit(CONTACT_STATUS), row)).alias("contact"))
    )
    on_task = (F.col("deal_id") == F.col("c_deal_id")) & (F.col("deal_task_id") == F.col("c_task_id"))
    return known.join(firsts, on_task, "left").drop("task_deal_id", "deal_lead_id", "c_deal_id", "c_task_id")


def task_time_to_first_activity(tasks: DataFrame) -> DataFrame:
    """One row per task of ``task_first_comments``: hours to its first comment, or to its transfer when it has none."""
    hours = F.when(F.col("first").isNotNull(), hours_between("task_created_at", "first.created_at")).when(
        F.col("task_status") == F.lit(TRANSFER_STATUS), hours_between("task_created_at", "task_updated_at")
    )
    return tasks.select(
        "lead_id", "deal_id", "deal_task_id", F.col("first.id").alias("first_comment_id"), hours.alias("time_first_activity")
    )


def task_time_to_first_contact(tasks: DataFrame) -> DataFrame:
    """One row per task of ``task_first_comments``: its lowest-id ``contacted`` comment and the hours to it."""
    return tasks.select(
        "lead_id",
        "deal_id",
        "deal_task_id",
        F.col("contact.id").alias("contact_comment_id"),
        hours_between("task_created_at", "contact.created_at").alias("time_first_contacted"),
    )


def with_time_doing(rows: DataFrame) -> DataFrame:
    """Add ``time_doing_task``: hand-off hours on a task step's last row, else close hours.

    Rows are grouped by (lead, deal, task step); the group's last row is the
    one with the highest task id and then comment id, found by a map-side
    reduced maximum joined back on (deal, step).  There, a ``transfer`` or
    ``expired`` task gets the hours to its last update, which beats a win or
    lose on the same row; elsewhere a win or lose comment gets the hours from
    the task's creation to the comment.
    """
    last = (
        rows.where(F.col("task_id").isNotNull())
        .groupBy("deal_id", "task_id")
        .agg(F.max(F.struct("deal_task_id", "comment_id")).alias("step_last"))
        .withColumnsRenamed({"deal_id": "step_deal_id", "task_id": "step_task_id"})
    )
    marked = rows.join(
        last, (F.col("deal_id") == F.col("step_deal_id")) & (F.col("task_id") == F.col("step_task_id")), "left"
    )
    is_last = F.col("deal_task_id").eqNullSafe(F.col("step_last.deal_task_id")) & F.col("comment_id").eqNullSafe(
        F.col("step_last.comment_id")
    )
    handoff = is_last & F.col("task_status").isin(list(HANDOFF_STATUSES))
    value = F.when(handoff, hours_between("task_created_at", "task_updated_at")).when(
        _is_close(), hours_between("task_created_at", "comment_created_at")
    )
    return marked.withColumn("time_doing_task", value).drop("step_deal_id", "step_task_id", "step_last")


def task_time_doing(rows: DataFrame) -> DataFrame:
    """Hours each task was worked on, per activity row."""
    return with_time_doing(rows).select(*KEY, "task_id", "time_doing_task")


def recent_task_flag(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Flag rows whose ``task_id`` is one of ``steps``, the distinct latest steps (``recent_step``), NULL matching NULL.

    There are few steps and very many rows of each, so the rows of a step are spread.
    """
    known = steps.withColumn("hit", F.lit(True))
    flagged = spread_left_join(rows, known, F.col("task_id").eqNullSafe(F.col("recent_step")), KEY)
    return flagged.select(*KEY, "task_id", F.coalesce(F.col("hit"), F.lit(False)).alias("is_recent_task_on_deal"))


def latest_steps(lead: DataFrame, deal: DataFrame, task: DataFrame) -> DataFrame:
    """Distinct steps of the latest tasks of all (lead, deal) pairs; NULL if some pair has no task."""
    latest = latest_tasks(task).select(F.col("deal_id").alias("t_deal_id"), "task_id")
    deals = deal.select(F.col("id").alias("d_id"), F.col("lead_id").alias("d_lead_id"))
    pairs = lead.select(F.col("id").alias("l_id")).join(deals, F.col("l_id") == F.col("d_lead_id"), "left")
    return pairs.join(latest, F.col("d_id") == F.col("t_deal_id"), "left").select(F.col("task_id").alias("recent_step")).distinct()


def tasks_with_lead(lead: DataFrame, deal: DataFrame, task: DataFrame) -> DataFrame:
    """Tasks of the deals whose lead exists."""
    deals = deal.join(lead.select(F.col("id").alias("l_id")), F.col("lead_id") == F.col("l_id"), "left_semi")
    return task.join(deals.select(F.col("id").alias("d_id")), F.col("deal_id") == F.col("d_id"), "left_semi")


def latest_tasks(task: DataFrame) -> DataFrame:
    """Each deal's highest-id task (tasks with a NULL ``deal_id`` excluded), from a map-side reduced maximum."""
    with_deal = task.where(F.col("deal_id").isNotNull())
    latest = with_deal.groupBy("deal_id").agg(F.max("id").alias("_latest")).select("_latest")
    return with_deal.join(latest, F.col("id") == F.col("_latest"), "left_semi")


def is_open_task():
    return (F.col("status") == F.lit(OPEN_STATUS)) & (F.col("task_status") == F.lit(OPEN_TASK_STATUS))
