"""History of where each deal stood, recorded from snapshot to snapshot."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.plans.incremental import current_state_rows

STATE = ("deal_task_id", "task_status", "comment_id", "comment_status")
COMMIT_SCHEMA = "folder string, valid_from timestamp_ntz"
CHANGE_SCHEMA = (
    "lead_id long, deal_id long, valid_from timestamp_ntz, present boolean, "
    "state struct<deal_task_id:long,task_status:string,comment_id:long,comment_status:string>"
)


class DealStateHistory:
    """Versions of each (lead, deal) pair's state, each with the time from which and up to which it held.

    Only changes are stored: a snapshot adds a row for every pair that is new, differs from its open version, or is
    gone.  A version ends where the pair's next change begins, so nothing written is ever changed.  Each attempt writes
    to a folder of its own, and one commit row makes it part of the history; an attempt that fails leaves no trace in it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()  # one row per snapshot
        except AnalysisException:  # nothing recorded yet
            return []

    def _changes(self) -> DataFrame:
        folders = [f"{self.root}/{commit.folder}" for commit in self._commits()]
        reader = self.spark.read.schema(CHANGE_SCHEMA)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], CHANGE_SCHEMA)

    def versions(self) -> DataFrame:
        """All versions: ``lead_id``, ``deal_id``, ``valid_from``, ``valid_to`` (NULL while open) and the state."""
        in_time = Window.partitionBy("lead_id", "deal_id").orderBy("valid_from")
        changes = self._changes().withColumn("valid_to", F.lead("valid_from").over(in_time))
        return changes.where("present").select("lead_id", "deal_id", "valid_from", "valid_to", "state.*")

    def record(self, states: DataFrame, at: dt.datetime) -> None:
        """Compare ``states`` (``lead_id``, ``deal_id`` and the state columns) as of ``at`` with the open versions.

        Recording the same snapshot again finds no difference.  Snapshots must come in order of time.
        """
        latest = max((commit.valid_from for commit in self._commits()), default=at)
        if at < latest:
            raise ValueError(f"the history already reaches {latest}")
        now = states.select("lead_id", "deal_id", F.struct(*STATE).alias("state"))
        before = self.versions().where("valid_to IS NULL").select(
            F.col("lead_id").alias("_lead"), F.col("deal_id").alias("_deal"), F.struct(*STATE).alias("_state")
        )
        same = F.col("lead_id").eqNullSafe(F.col("_lead")) & F.col("deal_id").eqNullSafe(F.col("_deal"))
        changed = now.join(before, same, "full_outer").where(~F.col("state").eqNullSafe(F.col("_state")))
        gone = F.col("state").isNull()
        rows = changed.select(
            F.when(gone, F.col("_lead")).otherwise(F.col("lead_id")).alias("lead_id"),
            F.when(gone, F.col("_deal")).otherwise(F.col("deal_id")).alias("deal_id"),
            F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz").alias("valid_from"),
            (~gone).alias("present"),
            "state",
        )
        folder = f"changes/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        commit = self.spark.createDataFrame([(folder, at)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


def record_snapshot(history: DealStateHistory, lead: DataFrame, deal: DataFrame, task: DataFrame, comment: DataFrame, at: dt.datetime) -> None:
    """Record where every deal stands in one snapshot of the four tables; leads without deals have a NULL ``deal_id``."""
    history.record(current_state_rows(lead, deal, task, comment), at)
