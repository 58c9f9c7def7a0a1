"""Teams linked by shared staff: connected components of the teams that share members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.operators.components import connected_components
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot


def shared_member_links(s: Snapshot) -> DataFrame:
    """Each team of a user linked to that user's smallest team: one link per membership, never one per pair of teams."""
    users = s.user.select(F.col("id").alias("u_id"))
    teams = s.group.select(F.col("id").alias("g_id"))
    known = (
        s.user_access.join(users, F.col("user_id") == F.col("u_id"), "left_semi")
        .join(teams, F.col("group_id") == F.col("g_id"), "left_semi")
        .select("user_id", "group_id")
    )
    smallest = known.groupBy("user_id").agg(F.min("group_id").alias("smallest"))
    return known.join(smallest, "user_id").select("group_id", "smallest")


def team_components(s: Snapshot) -> DataFrame:
    """Per team: ``component_id`` (smallest team id in its component) and ``component_size``."""
    found = connected_components(shared_member_links(s))
    labels = s.group.select(F.col("id").alias("group_id")).join(found, F.col("group_id") == F.col("node"), "left").select(
        "group_id", F.coalesce("component", "group_id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("group_id", "component_id", "component_size")


def run_group_overlap_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams grouped by shared staff, directly or through chains of shared members."""
    return team_components(load_snapshot(tune_session(spark), source_dir))
