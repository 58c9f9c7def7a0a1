"""Streaming jobs over source rows landing as Parquet files.

Each job reads a landing folder as a file stream with the table's declared
schema, keeps its progress and any aggregation state in its checkpoint
folder, and publishes through a file sink or, for aggregations, appends the
keys each micro-batch changed to an upsert log (update output mode), which
the ``read_*`` functions reduce to the current table.  Stopping a job and starting it again from the same checkpoint neither
repeats nor skips an input file.  ``available_now=True`` processes what has
landed and stops; otherwise the job keeps running on ``trigger_interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leasefunnel.functions import hours_between, label_by_null, recode_column, weekday_name
from leasefunnel.operators import roster as ro
from leasefunnel.operators.task_metrics import is_open_task
from leasefunnel.schemas import SOURCE_SCHEMAS
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import Snapshot
from leasefunnel.streaming.keyed import UpsertLog

CLOSE_STATUSES = ("win", "lose")
CONTACT_STATUS = "contacted"


def read_landing(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows landing as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool, trigger_interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


# --- lead intake -------------------------------------------------------------------------------

def intake_rows(leads: DataFrame) -> DataFrame:
    """Profile and display labels of arriving leads."""
    return leads.select(
        F.col("id").alias("lead_id"),
        label_by_null("user_id", "Tenant", "Employee").alias("lead_sender"),
        weekday_name("created_at").alias("lead_created_day_of_week"),
        recode_column("category").alias("category"),
        recode_column("store_format").alias("store_format"),
        recode_column("source").alias("source"),
        "created_at",
    )


def lead_intake_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each arriving lead once to a Parquet table (the file sink commits each batch exactly once)."""
    rows = intake_rows(read_landing(spark, landing_dir, "lead", max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now, trigger_interval)


# --- daily comment counts -------------------------------------------------------------------------

def daily_comment_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count comments per calendar day and status, rows of any lateness included.

    No watermark is set, so no late row is ever dropped; the state holds one
    count per (day, status), which the calendar bounds.
    """
    comments = read_landing(spark, landing_dir, "deal_comment", max_files_per_trigger)
    counts = comments.groupBy(F.to_date("created_at").alias("day"), "status").agg(F.count(F.lit(1)).alias("comments"))
    log = UpsertLog(spark, table_root, ["day", "status"])
    writer = counts.writeStream.outputMode("update").foreachBatch(log.append)
    return _start(writer, checkpoint_dir, available_now, trigger_interval)


def read_daily_comment_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Current comment counts per (day, status)."""
    return UpsertLog(spark, table_root, ["day", "status"]).read("day date, status string, comments long")


# --- per-deal contact and close metrics -----------------------------------------------------------

def attach_comments(comments: DataFrame, s: Snapshot) -> DataFrame:
    """Comments that land on activity rows: on a task of their own deal, or task-less on a deal without tasks.

    The deal and task tables are static sides of stream–static joins.
    """
    leads = s.lead.select(F.col("id").alias("l_id"))
    task_counts = s.deal_task.where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("n_tasks")
    ).withColumnRenamed("deal_id", "tc_deal_id")
    deals = (
        s.deal.join(leads, F.col("lead_id") == F.col("l_id"), "left_semi")
        .select(F.col("id").alias("d_id"), F.col("created_at").alias("deal_created_at"))
        .join(task_counts, F.col("d_id") == F.col("tc_deal_id"), "left")
        .select("d_id", "deal_created_at", F.coalesce(F.col("n_tasks"), F.lit(0)).alias("n_tasks"))
    )
    tasks = s.deal_task.select(F.col("id").alias("t_id"), F.col("deal_id").alias("t_deal_id"))
    on_deal = comments.join(deals, F.col("deal_id") == F.col("d_id"))
    with_task = on_deal.join(
        tasks, (F.col("deal_task_id") == F.col("t_id")) & (F.col("deal_id") == F.col("t_deal_id")), "left"
    )
    lands = (F.col("deal_task_id").isNull() & (F.col("n_tasks") == 0)) | F.col("t_id").isNotNull()
    return with_task.where(lands).select("id", "deal_id", "deal_task_id", "status", "created_at", "deal_created_at")


def deal_metric_state(attached: DataFrame) -> DataFrame:
    """First contact and first close per deal in activity order, as mergeable minimums."""
    order = [F.col("deal_task_id"), F.col("id")]
    return attached.groupBy("deal_id").agg(
        F.min(
            F.when(F.col("status") == F.lit(CONTACT_STATUS), F.struct(*order, F.col("created_at"), F.col("deal_created_at")))
        ).alias("contact"),
        F.min(
            F.when(
                F.col("status").isin(list(CLOSE_STATUSES)),
                F.struct(*order, F.col("created_at"), F.col("deal_created_at"), F.col("status")),
            )
        ).alias("close"),
    )


def deal_metrics_table(state: DataFrame, s: Snapshot) -> DataFrame:
    """One row per deal whose lead exists, with the current contact and close metrics (NULL if none)."""
    deals = s.deal.join(s.lead.select(F.col("id").alias("l_id")), F.col("lead_id") == F.col("l_id"), "left_semi").select(
        F.col("id").alias("deal_id")
    )
    m = deals.join(state, "deal_id", "left")
    return m.select(
        "deal_id",
        F.col("contact.id").alias("contact_comment_id"),
        hours_between("contact.deal_created_at", "contact.created_at").alias("first_contacted_time_used"),
        F.col("close.id").alias("close_comment_id"),
        F.col("close.status").alias("close_status"),
        hours_between("close.deal_created_at", "close.created_at").alias("deal_time_used"),
    )


def comment_stream_deal_metrics(
    spark: SparkSession,
    landing_dir: str,
    snapshot: Snapshot,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-deal first-contact and close metrics current as comments stream in, in any order.

    The per-deal minimums live in the streaming state; a later comment that
    comes earlier in activity order simply lowers the minimum.
    """
    tune_session(spark)
    comments = read_landing(spark, landing_dir, "deal_comment", max_files_per_trigger)
    state = deal_metric_state(attach_comments(comments, snapshot))
    log = UpsertLog(spark, table_root, ["deal_id"])
    writer = state.writeStream.outputMode("update").foreachBatch(log.append)
    return _start(writer, checkpoint_dir, available_now, trigger_interval)


def read_deal_metrics(spark: SparkSession, table_root: str, snapshot: Snapshot) -> DataFrame:
    """Current per-deal metrics: every deal whose lead exists, NULL metrics where no comment counts yet."""
    schema = (
        "deal_id long, contact struct<deal_task_id:long,id:long,created_at:timestamp_ntz,deal_created_at:timestamp_ntz>, "
        "close struct<deal_task_id:long,id:long,created_at:timestamp_ntz,deal_created_at:timestamp_ntz,status:string>"
    )
    return deal_metrics_table(UpsertLog(spark, table_root, ["deal_id"]).read(schema), snapshot)


# --- open workload per team -----------------------------------------------------------------------

def latest_task_state(tasks: DataFrame) -> DataFrame:
    """Each deal's highest-id task so far, with the columns that decide whether it is open."""
    return tasks.where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(
        F.max(F.struct("id", "group_id", "status", "task_status", "created_at")).alias("latest")
    )


def open_workload_table(state: DataFrame, s: Snapshot) -> DataFrame:
    """Open latest tasks per team, with the oldest one's creation time and the roster size."""
    deals = s.deal.join(s.lead.select(F.col("id").alias("l_id")), F.col("lead_id") == F.col("l_id"), "left_semi").select(
        F.col("id").alias("d_id")
    )
    latest = state.join(deals, F.col("deal_id") == F.col("d_id"), "left_semi").select(
        F.col("latest.id").alias("deal_task_id"),
        F.col("latest.group_id").alias("group_id"),
        F.col("latest.status").alias("status"),
        F.col("latest.task_status").alias("task_status"),
        F.col("latest.created_at").alias("created_at"),
    )
    open_tasks = latest.where(is_open_task()).groupBy("group_id").agg(
        F.count_distinct("deal_task_id").alias("open_tasks"), F.min("created_at").alias("oldest_open_created_at")
    )
    roster = ro.group_roster(s.group, s.user, s.user_access).select(
        F.col("group_id").alias("r_group_id"), F.col("member_count").alias("members")
    )
    return open_tasks.join(roster, F.col("group_id") == F.col("r_group_id"), "left").drop("r_group_id")


def task_stream_open_workload(
    spark: SparkSession,
    task_landing_dir: str,
    snapshot: Snapshot,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each team's count of open latest tasks current while tasks stream in.

    Which task is a deal's latest depends on task ids only, so comments never
    change this table; the stream state holds the latest task of each deal,
    and a team whose open count falls to zero leaves the table.
    """
    tune_session(spark)
    tasks = read_landing(spark, task_landing_dir, "deal_task", max_files_per_trigger)
    state = latest_task_state(tasks)
    log = UpsertLog(spark, table_root, ["deal_id"])
    writer = state.writeStream.outputMode("update").foreachBatch(log.append)
    return _start(writer, checkpoint_dir, available_now, trigger_interval)


def read_open_workload(spark: SparkSession, table_root: str, snapshot: Snapshot) -> DataFrame:
    """Current open latest tasks per team, from the newest latest task of every deal."""
    schema = (
        "deal_id long, latest struct<id:long,group_id:long,status:string,task_status:string,created_at:timestamp_ntz>"
    )
    return open_workload_table(UpsertLog(spark, table_root, ["deal_id"]).read(schema), snapshot)
