"""One responsible member for each open task, with the work spread evenly over the members of all teams.

Tasks of one team are alike, so only the number of tasks that each member gets from each team is balanced.  That takes
one row per membership, however many tasks there are.  The tasks are dealt out once, at the end.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.operators.relational import surrogate_id
from leasefunnel.operators.roster import roster_members
from leasefunnel.operators.task_metrics import is_open_task, latest_tasks, tasks_with_lead
from leasefunnel.session import settle_compactly, tune_session
from leasefunnel.sources.snapshot import Snapshot, load_snapshot

#: Two members of a team may differ by one task, or by this share of the busier one's tasks if that is more.
TOLERATED_PERCENT = 5

#: Tasks of a team are matched with its members in blocks of this many, so a team of any size is spread over tasks.
BLOCK = 256


def fill_evenly(members: DataFrame) -> DataFrame:
    """Share each team's ``pool`` of tasks among its members so that the least busy get them first.

    ``members`` has ``group_id``, ``user_id``, ``others`` (tasks from other teams) and ``pool``.  The result has
    ``group_id``, ``user_id`` and ``given``.  Members are filled up to one level, like vessels that stand on steps; those
    who start above it get nothing.  One task orders the people of a team, never its tasks.
    """
    team = Window.partitionBy("group_id")
    so_far = team.orderBy("others", "user_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = members.withColumns({"place": F.count(F.lit(1)).over(so_far), "below": F.sum("others").over(so_far)})
    reached = F.col("place") * F.col("others") - F.col("below") < F.col("pool")
    filled = ranked.withColumns(
        {
            "sharers": F.max(F.when(reached, F.col("place"))).over(team),
            "total": F.max(F.when(reached, F.col("below") + F.col("pool"))).over(team),
        }
    )
    level = F.expr("total div sharers - others") + F.when(F.col("place") <= F.col("total") % F.col("sharers"), 1).otherwise(0)
    given = F.when(F.col("place") <= F.col("sharers"), level).otherwise(0)
    return filled.select("group_id", "user_id", given.cast("long").alias("given"))


def balanced_shares(members: DataFrame, work: DataFrame) -> DataFrame:
    """How many tasks each member gets from each team: ``group_id``, ``user_id``, ``given``.

    ``members`` has one row per (``group_id``, ``user_id``), ``work`` the number of ``tasks`` per ``group_id``.  Each team
    first splits its tasks evenly.  While some team is uneven, each member joins one of their uneven teams, and each
    team evens out the tasks of those who joined it.  No member takes part in two teams at once, and one uneven team
    always has all its members, so the sum of squared loads falls each time and the loop ends.
    """
    start = members.join(work, "group_id").select("group_id", "user_id", F.lit(0).alias("others"), F.col("tasks").alias("pool"))
    shares = fill_evenly(start)
    team, user = Window.partitionBy("group_id"), Window.partitionBy("user_id")
    most, least = F.max(F.when(F.col("given") > 0, F.col("load"))).over(team), F.min("load").over(team)
    uneven = F.expr(f"coalesce(100 * (most - least) > greatest(100, {TOLERATED_PERCENT} * most), false)")
    for turn in count():
        loaded = shares.withColumn("load", F.sum("given").over(user)).withColumns({"most": most, "least": least})
        shares = settle_compactly(loaded.select("group_id", "user_id", "given", "load", uneven.alias("uneven")))
        if shares.where("uneven").isEmpty():
            return shares.select("group_id", "user_id", "given")
        draw = F.struct(F.xxhash64("group_id", F.lit(turn)).alias("draw"), F.col("group_id").alias("team"))
        joined = shares.withColumn("joined", F.max(F.when(F.col("uneven"), draw)).over(user)["team"])
        moves = F.col("group_id").eqNullSafe(F.col("joined"))
        movers = joined.where(moves).select(
            "group_id", "user_id", (F.col("load") - F.col("given")).alias("others"), F.sum("given").over(team).alias("pool")
        )
        shares = fill_evenly(movers).unionByName(joined.where(~moves).select("group_id", "user_id", "given"))


def deal_out(tasks: DataFrame, shares: DataFrame) -> DataFrame:
    """Give each task of a team to one member, as many to each as ``shares`` says; NULL where a team has no members."""
    numbered = surrogate_id(tasks, ["group_id", "deal_task_id"], id_column="number")
    firsts = numbered.groupBy(F.col("group_id").alias("team")).agg(F.min("number").alias("first"))
    placed = numbered.join(firsts, F.col("group_id").eqNullSafe(F.col("team")), "left").select(
        *tasks.columns, (F.col("number") - F.col("first")).alias("place")
    )
    so_far = Window.partitionBy("group_id").orderBy("user_id").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        shares.where(F.col("given") > 0)
        .withColumn("end", F.sum("given").over(so_far))
        .select(F.col("group_id").alias("g"), "user_id", (F.col("end") - F.col("given")).alias("begin"), "end")
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {BLOCK}, (end - 1) div {BLOCK})")))
    )
    same_block = (F.col("group_id") == F.col("g")) & (F.expr(f"place div {BLOCK}") == F.col("block"))
    within = (F.col("place") >= F.col("begin")) & (F.col("place") < F.col("end"))
    return placed.join(spans, same_block & within, "left").select(*tasks.columns, "user_id")


def open_task_assignment(s: Snapshot) -> DataFrame:
    """Each deal's latest task, if open, with one responsible member of its team.

    No other member of the team is less busy by more than the tolerated difference, all their teams counted.
    """
    latest = tasks_with_lead(s.lead, s.deal, latest_tasks(s.deal_task)).where(is_open_task())
    tasks = latest.select(F.col("id").alias("deal_task_id"), "deal_id", "group_id")
    members = roster_members(s.group, s.user, s.user_access).where("user_id IS NOT NULL").select("group_id", "user_id").distinct()
    work = tasks.groupBy("group_id").agg(F.count(F.lit(1)).alias("tasks"))
    return deal_out(tasks, balanced_shares(members, work))


def run_open_task_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One responsible member for each open latest task."""
    return open_task_assignment(load_snapshot(tune_session(spark), source_dir))
