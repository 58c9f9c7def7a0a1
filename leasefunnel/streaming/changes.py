"""Streaming jobs whose later rows take back what earlier ones said: area links that come and go, and task alerts.

Both accept rows in any order and of any lateness, and both may be stopped and started again from their checkpoints.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leasefunnel.functions.scalar import MICROS_PER_HOUR, micros_between
from leasefunnel.operators.deal_metrics import TRANSFER_STATUS
from leasefunnel.operators.location import LOCATION_COLUMNS, lead_location
from leasefunnel.session import settle_compactly, tune_session
from leasefunnel.sources.snapshot import Snapshot
from leasefunnel.streaming.jobs import _start, read_landing
from leasefunnel.streaming.keyed import UpsertLog

LINK, UNLINK = "link", "unlink"
LINK_CHANGE_SCHEMA = "id long, area_id long, deal_id long, action string, changed_at timestamp_ntz"
BEFORE_ALL = -1
PAIR = ["lead_id", "deal_id"]


# --- locations under changing links ---------------------------------------------------------------

def current_links(links: DataFrame, changes: DataFrame) -> DataFrame:
    """``links`` (``area_id``, ``deal_id``) after ``changes``: the change with the highest id decides about its link."""
    last = changes.groupBy(F.col("area_id").alias("_area"), F.col("deal_id").alias("_deal")).agg(F.max_by("action", "id").alias("action"))
    same = F.col("area_id").eqNullSafe(F.col("_area")) & F.col("deal_id").eqNullSafe(F.col("_deal"))
    untouched = links.select("area_id", "deal_id").distinct().join(last, same, "left_anti")
    return untouched.unionByName(last.where(F.col("action") == LINK).select(F.col("_area").alias("area_id"), F.col("_deal").alias("deal_id")))


class LinkedLocations:
    """The location of every (lead, deal) pair, kept current while areas are linked to and unlinked from deals.

    Each batch recomputes only the leads whose areas it changes, from the snapshot's links and all changes so far.
    A batch writes to folders of its own, so one that is repeated after a failure replaces its first attempt.
    """

    def __init__(self, snapshot: Snapshot, root: str):
        self.s = snapshot
        self.spark = snapshot.lead.sparkSession
        self.changes = f"{root.rstrip('/')}/changes"
        self.log = UpsertLog(self.spark, root, PAIR)

    def _located(self, s: Snapshot, links: DataFrame) -> DataFrame:
        return lead_location(s.lead, s.deal, s.area, links, s.mall)

    def start(self) -> None:
        """Locate all pairs by the snapshot's own links, unless that is done already."""
        if not self.log.exists():
            self.log.append(self._located(self.s, self.s.area_deal.distinct()), BEFORE_ALL)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        known = changes.where(F.col("action").isin(LINK, UNLINK)).select("id", "area_id", "deal_id", "action")
        known.write.mode("overwrite").parquet(f"{self.changes}/batch={batch_id}")
        areas = self.spark.read.parquet(f"{self.changes}/batch={batch_id}").select(F.col("area_id").alias("id")).distinct()
        leads = settle_compactly(self.s.area.join(areas, "id", "left_semi").select("lead_id").distinct())
        area = self.s.area.join(leads, "lead_id", "left_semi").select(self.s.area.columns)
        own = area.select(F.col("id").alias("area_id"))
        touched = replace(
            self.s,
            lead=self.s.lead.join(leads, self.s.lead["id"] == leads["lead_id"], "left_semi"),
            deal=self.s.deal.join(leads, "lead_id", "left_semi"),
            area=area,
        )
        so_far = self.spark.read.parquet(self.changes).join(own, "area_id", "left_semi")
        links = current_links(self.s.area_deal.join(own, "area_id", "left_semi"), so_far)
        self.log.append(self._located(touched, links), batch_id)

    def read(self) -> DataFrame:
        return self.log.read().select(*PAIR, *LOCATION_COLUMNS)


def relink_lead_locations(
    spark: SparkSession,
    landing_dir: str,
    snapshot: Snapshot,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the location of every (lead, deal) pair current as link changes land.

    Only actions that are exactly ``link`` or ``unlink`` count.  For each area and deal the highest id decides,
    whatever order the changes arrive in.
    """
    tune_session(spark)
    table = LinkedLocations(snapshot, table_root)
    table.start()
    reader = spark.readStream.schema(LINK_CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _start(reader.parquet(landing_dir).writeStream.foreachBatch(table.apply), checkpoint_dir, available_now, trigger_interval)


# --- alerts on untouched tasks --------------------------------------------------------------------

TOUCH_KEY = ["deal_task_id", "deal_id"]
TASK_TYPE = "struct<created_at:timestamp_ntz,updated_at:timestamp_ntz,task_status:string,group_id:bigint>"
FIRST_TYPE = "struct<id:bigint,created_at:timestamp_ntz>"
TOUCH_SCHEMA = f"deal_task_id bigint, deal_id bigint, task {TASK_TYPE}, first {FIRST_TYPE}"


def touch_state(tasks: DataFrame, comments: DataFrame) -> DataFrame:
    """Each task's own row and its first comment, whichever has arrived, as mergeable extremes per task and deal."""
    task = F.struct("created_at", "updated_at", "task_status", "group_id")
    first = F.struct("id", "created_at")
    arrived = tasks.select(F.col("id").alias("deal_task_id"), "deal_id", task.alias("task"), F.lit(None).cast(FIRST_TYPE).alias("first")).unionByName(
        comments.select("deal_task_id", "deal_id", F.lit(None).cast(TASK_TYPE).alias("task"), first.alias("first"))
    )
    known = arrived.where("deal_task_id IS NOT NULL AND deal_id IS NOT NULL")
    return known.groupBy(*TOUCH_KEY).agg(F.max("task").alias("task"), F.min("first").alias("first"))


def untouched_task_alerts(
    spark: SparkSession,
    task_landing_dir: str,
    comment_landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow each task's first activity while tasks and comments stream in; ``read_alerts`` shows who is left waiting.

    The state holds one small row per task and no watermark drops late rows, so a comment can withdraw an alert
    however late it comes.  For very many tasks keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    tune_session(spark)
    tasks = read_landing(spark, task_landing_dir, "deal_task", max_files_per_trigger)
    comments = read_landing(spark, comment_landing_dir, "deal_comment", max_files_per_trigger)
    log = UpsertLog(spark, table_root, TOUCH_KEY)
    writer = touch_state(tasks, comments).writeStream.outputMode("update").foreachBatch(log.append)
    return _start(writer, checkpoint_dir, available_now, trigger_interval)


def read_alerts(spark: SparkSession, table_root: str, limit_hours: int = 24) -> DataFrame:
    """Tasks without activity, or whose first came more than ``limit_hours`` after their creation."""
    touched = F.when(F.col("first").isNotNull(), F.col("first.created_at")).when(
        F.col("task.task_status") == TRANSFER_STATUS, F.col("task.updated_at")
    )
    tasks = UpsertLog(spark, table_root, TOUCH_KEY).read(TOUCH_SCHEMA).where("task IS NOT NULL").withColumn("first_activity_at", touched)
    late = micros_between("task.created_at", "first_activity_at") > limit_hours * MICROS_PER_HOUR
    return tasks.where(F.col("first_activity_at").isNull() | late).select(
        "deal_task_id", "deal_id", "task.group_id", F.col("task.created_at").alias("task_created_at"), "first_activity_at"
    )
