"""Approximate answers for large data: distinct authors per team and heavy comment authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot


def approx_distinct_commenters(s: Snapshot, rsd: float = 0.01) -> DataFrame:
    """Per assigned team: exact comment count and a HyperLogLog++ estimate of distinct authors."""
    tasks = s.deal_task.select(F.col("id").alias("t_id"), "group_id")
    comments = s.deal_comment.join(tasks, F.col("deal_task_id") == F.col("t_id"))
    return comments.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("comments"), F.approx_count_distinct("user_id", rsd).alias("approx_authors")
    )


TRACKED_AUTHORS = 10_000  # counters of the frequency summary, which keep its error below 0.0005 of all rows
HEAVY_SHARE, SHARE_ERROR = 0.01, 0.001


def approx_top_commenters(s: Snapshot) -> DataFrame:
    """Authors who wrote at least 1% of all comments, with estimated counts.

    Estimates are off by less than 0.1% of all comments, and nobody with a share below 0.9% is listed.
    """
    most = int(1 / (HEAVY_SHARE - SHARE_ERROR)) + 1  # no more authors can reach the lower bound
    summary = s.deal_comment.where(F.col("user_id").isNotNull()).agg(
        F.expr(f"approx_top_k(user_id, {most}, {TRACKED_AUTHORS})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        summary.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * (HEAVY_SHARE - SHARE_ERROR / 2))
        .select(F.col("item").alias("user_id"), F.col("count").alias("est_comments"))
    )


def run_approx_distinct_commenters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct comment authors per assigned team."""
    return approx_distinct_commenters(load_snapshot(tune_session(spark), source_dir))


def run_approx_top_commenters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy comment authors, found with an approximate frequency summary."""
    return approx_top_commenters(load_snapshot(tune_session(spark), source_dir))
