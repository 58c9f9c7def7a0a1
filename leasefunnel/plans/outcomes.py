"""Reports on why deals end as they do: who worked on won deals, and which words staff write on lost ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.functions.scalar import normalize_null_strings
from leasefunnel.operators.deal_metrics import deal_hours
from leasefunnel.operators.summaries import LOSE, WIN
from leasefunnel.plans.activity import _snapshot
from leasefunnel.session import settle
from leasefunnel.sources.snapshot import Snapshot

WORD = r"[\p{L}\p{M}]+"


def closed_deals(s: Snapshot) -> DataFrame:
    """``deal_id``, ``close_status``, and the task and comment that closed it, of every won or lost deal."""
    hours = deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment).where("close IS NOT NULL")
    return hours.select("deal_id", "close_status", F.col("close.deal_task_id").alias("close_task_id"), "close_comment_id")


def on_deal_activity(comments: DataFrame, deals: DataFrame, task: DataFrame) -> DataFrame:
    """``comments`` (with ``deal_id`` and ``deal_task_id``) that belong to the activity of closed ``deals``, with the deals' columns.

    A comment counts on a task of its own deal.  One without a task counts on a deal without tasks, whose closing
    comment has no task either.
    """
    tasks = task.select("deal_id", F.col("id").alias("deal_task_id"), F.lit(True).alias("_known"))
    joined = comments.join(deals, "deal_id").join(tasks, ["deal_id", "deal_task_id"], "left")
    return joined.where("_known OR (deal_task_id IS NULL AND close_task_id IS NULL)").drop("_known")


def win_credit_by_staff(s: Snapshot) -> DataFrame:
    """Won deals shared equally among all staff who commented on them up to the winning comment.

    Comments are reduced to each author's first one per task before anything is joined.
    """
    won = settle(closed_deals(s).where(F.col("close_status") == WIN))
    firsts = s.deal_comment.where("user_id IS NOT NULL").groupBy("deal_id", "deal_task_id", "user_id").agg(F.min("id").alias("first_id"))
    by_close = F.struct("deal_task_id", "first_id") <= F.struct("close_task_id", "close_comment_id")
    staff = on_deal_activity(firsts, won, s.deal_task).where(by_close).select("deal_id", "user_id").distinct()
    shares = staff.groupBy("deal_id").agg((1 / F.count(F.lit(1))).alias("share"))
    closers = s.deal_comment.where(F.col("status") == WIN).select(F.col("id").alias("close_comment_id"), F.col("user_id").alias("closer"))
    deals = won.select("deal_id", "close_comment_id").join(closers, "close_comment_id").join(shares, "deal_id", "left")
    credits = deals.join(staff, "deal_id", "left")
    return credits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.sum(F.coalesce("share", F.lit(1.0))).alias("credit"),
        F.count_if(F.col("closer").eqNullSafe(F.col("user_id"))).alias("recorded_wins"),
    )


def lost_deal_words(s: Snapshot) -> DataFrame:
    """How many lost and won deals have each word in their comments, and how much more often it goes with a loss."""
    closed = settle(closed_deals(s))
    texts = s.deal_comment.select("deal_id", "deal_task_id", normalize_null_strings("text").alias("text")).where("text IS NOT NULL")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    per_deal = on_deal_activity(texts, closed, s.deal_task).select("deal_id", "close_status", F.explode(words).alias("word")).distinct()
    lost, won = (F.count_if(F.col("close_status") == status) for status in (LOSE, WIN))
    counts = per_deal.groupBy("word").agg(lost.alias("lost_deals"), won.alias("won_deals"))
    share = F.col("lost_deals") / (F.col("lost_deals") + F.col("won_deals"))
    usual = closed.agg(F.nullif(lost / F.count(F.lit(1)), F.lit(0.0))).scalar()
    return counts.select("word", "lost_deals", "won_deals", share.alias("lost_share"), (share / usual).alias("lift"))


def run_win_credit_by_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staff member's share in the won deals."""
    return win_credit_by_staff(_snapshot(spark, source_dir))


def run_lost_deal_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that go with lost deals."""
    return lost_deal_words(_snapshot(spark, source_dir))
