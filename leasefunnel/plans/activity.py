"""Jobs over activity rows: the timeline, per-deal and per-task metrics, rosters and ownership.

Each ``run_*`` function takes a Spark session and the folder of a source
snapshot and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.operators import deal_metrics as dm
from leasefunnel.operators import location as loc
from leasefunnel.operators import roster as ro
from leasefunnel.operators import task_metrics as tm
from leasefunnel.operators.timeline import (
    ACTIVITY_TIMELINE_COLUMNS,
    activity_timeline,
    deal_activity,
    leads_without_deal,
    with_null_columns,
)
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot


def _snapshot(spark: SparkSession, source_dir: str) -> Snapshot:
    return load_snapshot(tune_session(spark), source_dir)


def _deal_rows(s: Snapshot) -> DataFrame:
    return deal_activity(s.lead, s.deal, s.deal_task, s.deal_comment)


def current_state_all_pairs(s: Snapshot) -> DataFrame:
    """``deal_current_state`` of every deal plus an all-NULL row for each lead without a deal."""
    deals = dm.deal_current_state(s.lead, s.deal, s.deal_task, s.deal_comment)
    return deals.unionByName(with_null_columns(leads_without_deal(s.lead, s.deal).select("lead_id"), deals))


def run_activity_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads joined to deals, tasks and comments, keeping parents without children."""
    s = _snapshot(spark, source_dir)
    return activity_timeline(s.lead, s.deal, s.deal_task, s.deal_comment).select(*ACTIVITY_TIMELINE_COLUMNS)


def run_lead_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last linked area, its mall and the combined province of every (lead, deal)."""
    s = _snapshot(spark, source_dir)
    return loc.lead_location(s.lead, s.deal, s.area, s.area_deal, s.mall)


def run_lead_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender type and creation weekday of every lead."""
    return loc.lead_profile(_snapshot(spark, source_dir).lead)


def run_display_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead codes as the dashboards display them."""
    return loc.display_labels(_snapshot(spark, source_dir).lead)


def run_deal_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from each deal's creation to its first win or lose comment."""
    s = _snapshot(spark, source_dir)
    return dm.deal_time_to_close(dm.deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment))


def run_deal_time_to_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from each deal's creation to its first activity, judged on its first task."""
    s = _snapshot(spark, source_dir)
    return dm.deal_time_to_first_activity(dm.deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment))


def run_deal_time_to_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from each deal's creation to its first contact comment."""
    s = _snapshot(spark, source_dir)
    return dm.deal_time_to_first_contact(dm.deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment))


def run_deal_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (lead, deal)'s last task and that task's last comment."""
    return current_state_all_pairs(_snapshot(spark, source_dir))


def run_tasks_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tasks and of distinct task steps of every deal."""
    s = _snapshot(spark, source_dir)
    counts = (
        s.deal_task.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(F.count(F.lit(1)).alias("task_count"), F.count_distinct("task_id").alias("distinct_steps"))
    )
    return (
        s.deal.select(F.col("id").alias("deal_id"))
        .join(counts, "deal_id", "left")
        .select("deal_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("task_count", "distinct_steps")])
    )


def run_task_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from a task's creation to each of its win or lose comments."""
    return tm.task_time_to_close(_deal_rows(_snapshot(spark, source_dir)))


def run_task_time_to_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from each task's creation to its first comment, or to its transfer."""
    s = _snapshot(spark, source_dir)
    return tm.task_time_to_first_activity(tm.task_first_comments(s.lead, s.deal, s.deal_task, s.deal_comment))


def run_task_time_to_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from each task's creation to its first contact comment."""
    s = _snapshot(spark, source_dir)
    return tm.task_time_to_first_contact(tm.task_first_comments(s.lead, s.deal, s.deal_task, s.deal_comment))


def run_task_time_doing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours each task was worked on, per activity row."""
    s = _snapshot(spark, source_dir)
    deals = tm.task_time_doing(_deal_rows(s))
    return deals.unionByName(with_null_columns(leads_without_deal(s.lead, s.deal).select("lead_id"), deals))


def run_recent_task_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag activity rows whose task step is the latest step of some deal."""
    s = _snapshot(spark, source_dir)
    rows = activity_timeline(s.lead, s.deal, s.deal_task, s.deal_comment)
    return tm.recent_task_flag(rows, tm.latest_steps(s.lead, s.deal, s.deal_task))


def latest_task_activity(s: Snapshot) -> DataFrame:
    """Activity rows of each deal's highest-id task, plus rows that have no task."""
    rows = deal_activity(s.lead, s.deal, tm.latest_tasks(s.deal_task), s.deal_comment)
    return rows.unionByName(with_null_columns(leads_without_deal(s.lead, s.deal), rows))


def run_latest_task_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity of each deal's latest task, plus rows without a task."""
    return latest_task_activity(_snapshot(spark, source_dir)).select(
        "lead_id", "deal_id", "deal_task_id", "comment_id", "task_id", "task_status", "comment_status"
    )


def run_group_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of every team, managers left out of mall teams."""
    s = _snapshot(spark, source_dir)
    return ro.group_roster(s.group, s.user, s.user_access)


def run_team_member_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat directory of every team's roster members."""
    s = _snapshot(spark, source_dir)
    return ro.team_member_directory(s.group, s.user, s.user_access)


def run_task_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned team of each activity row and the location of that team's mall."""
    s = _snapshot(spark, source_dir)
    rows = activity_timeline(s.lead, s.deal, s.deal_task, s.deal_comment)
    teams = ro.roster_teams(s.group, s.user, s.user_access)
    return ro.attach_team_and_mall(rows, teams, s.mall).select(
        "lead_id", "deal_id", "deal_task_id", "comment_id", "assigned_group", "group_name", "code", "type",
        "mall_id", "region", "area_code", "province",
    )


def run_open_task_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open latest tasks credited to every member of their team."""
    s = _snapshot(spark, source_dir)
    rows = latest_task_activity(s)
    members = ro.roster_members(s.group, s.user, s.user_access)
    return ro.fan_out_open_tasks(rows, members, tm.is_open_task()).select(
        "lead_id", "deal_id", "deal_task_id", F.col("comment_id").alias("deal_comment_id"), "deal_comment_user_id"
    )


def run_user_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names, last-active date and account creation time of each comment's author."""
    s = _snapshot(spark, source_dir)
    comments = s.deal_comment.select(F.col("id").alias("comment_id"), F.col("user_id").alias("deal_comment_user_id"))
    return ro.attach_user(comments, s.user)
