"""Dashboard reports over the funnel: conversion, win rates, close times, workload and volumes.

Every report is an aggregation whose partial (map-side) step runs before its
shuffle, so a hot key (one source, one team, one busy account) only ever
moves one pre-aggregated row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.functions import full_name
from leasefunnel.operators import location as loc
from leasefunnel.operators import roster as ro
from leasefunnel.operators import task_metrics as tm
from leasefunnel.operators.deal_metrics import deal_hours
from leasefunnel.operators.quantiles import exact_percentiles
from leasefunnel.operators.relational import surrogate_id
from leasefunnel.plans.activity import _snapshot
from leasefunnel.sources.snapshot import Snapshot

CONTACT_STATUS = "contacted"


def deal_outcomes(s: Snapshot) -> DataFrame:
    """Per deal whose lead exists: ``lead_id``, ``deal_id``, ``close_status``, ``deal_time_used``,
    ``contacted`` (has a contacted comment), and the contact and first-activity hours."""
    m = deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment)
    return m.select(
        "lead_id",
        "deal_id",
        "close_status",
        "deal_time_used",
        F.col("contact_comment_id").isNotNull().alias("contacted"),
        "first_contacted_time_used",
        "time_first_activity",
    )


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def funnel_by_source(s: Snapshot) -> DataFrame:
    per_lead = deal_outcomes(s).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("deals"),
        _count_if(F.col("contacted")).alias("contacted_deals"),
        _count_if(F.col("close_status") == "win").alias("won_deals"),
        _count_if(F.col("close_status") == "lose").alias("lost_deals"),
    )
    leads = s.lead.select(F.col("id").alias("lead_id"), "source").join(per_lead, "lead_id", "left")
    return leads.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("deals") > 0).alias("leads_with_deal"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("deals", "contacted_deals", "won_deals", "lost_deals")],
    )


def _deal_locations(s: Snapshot) -> DataFrame:
    pairs = loc.lead_pairs(s.lead, s.deal).where(F.col("deal_id").isNotNull())
    return loc.locate_pairs(pairs, s.area, s.area_deal, s.mall)


def win_rate_by_mall(s: Snapshot) -> DataFrame:
    deals = _deal_locations(s).select("deal_id", "mall_id").join(
        deal_outcomes(s).select("deal_id", "close_status"), "deal_id", "left"
    )
    per_mall = deals.groupBy("mall_id").agg(
        F.count(F.lit(1)).alias("deals"),
        _count_if(F.col("close_status").isNotNull()).alias("closed_deals"),
        _count_if(F.col("close_status") == "win").alias("won_deals"),
    )
    names = s.mall.select(F.col("id").alias("m_id"), F.col("name").alias("mall_name"))
    return per_mall.join(names, F.col("mall_id") == F.col("m_id"), "left").select(
        "mall_id",
        "mall_name",
        "deals",
        "closed_deals",
        "won_deals",
        F.when(F.col("closed_deals") > 0, F.col("won_deals") / F.col("closed_deals")).alias("win_rate"),
    )


def _close_times_by_mall_type(s: Snapshot) -> DataFrame:
    return _deal_locations(s).select("deal_id", "mall_type").join(
        deal_outcomes(s).select("deal_id", "deal_time_used"), "deal_id", "left"
    )


def close_time_by_mall_type(s: Snapshot) -> DataFrame:
    found = exact_percentiles(_close_times_by_mall_type(s), ["mall_type"], "deal_time_used", [0.5, 0.9])
    return found.select(
        "mall_type",
        F.col("n").alias("closed_deals"),
        F.col("mean").alias("mean_hours"),
        F.col("p50").alias("median_hours"),
        F.col("p90").alias("p90_hours"),
    )


def approx_close_time_quantiles(s: Snapshot, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per mall type (rank error ≤ n / accuracy)."""
    deals = _close_times_by_mall_type(s)
    return deals.groupBy("mall_type").agg(
        F.count("deal_time_used").alias("closed_deals"),
        F.percentile_approx("deal_time_used", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "mall_type",
        "closed_deals",
        F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_p90"),
    )


def staff_leaderboard(s: Snapshot) -> DataFrame:
    per_user = s.deal_comment.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"),
        _count_if(F.col("status") == "contacted").alias("contacted"),
        _count_if(F.col("status") == "win").alias("wins"),
        _count_if(F.col("status") == "lose").alias("losses"),
        F.count_distinct("deal_id").alias("deals_touched"),
        F.min("created_at").alias("first_comment_at"),
        F.max("created_at").alias("last_comment_at"),
    )
    names = s.user.select(F.col("id").alias("u_id"), full_name("first_name", "last_name").alias("full_name"))
    board = per_user.join(names, F.col("user_id") == F.col("u_id"), "left").drop("u_id")
    # Positions are numbered by range, so no single task sees every author.
    ranked = surrogate_id(board.withColumn("_fewer", -F.col("comments")), ["_fewer", "user_id"], "position")
    return ranked.select(
        "user_id", "full_name", "comments", "contacted", "wins", "losses", "deals_touched",
        "first_comment_at", "last_comment_at", F.col("position").cast("int").alias("position"),
    )


def _open_latest_tasks(s: Snapshot) -> DataFrame:
    """Open latest tasks of deals that have a lead.  Task ids alone decide which task is the latest."""
    latest = tm.latest_tasks(tm.tasks_with_lead(s.lead, s.deal, s.deal_task)).where(tm.is_open_task())
    return latest.select("deal_id", F.col("id").alias("deal_task_id"), "group_id", F.col("created_at").alias("t_created_at"), "due_date")


def group_open_workload(s: Snapshot) -> DataFrame:
    open_tasks = _open_latest_tasks(s).groupBy("group_id").agg(
        F.count_distinct("deal_task_id").alias("open_tasks"), F.min("t_created_at").alias("oldest_open_created_at")
    )
    roster = ro.group_roster(s.group, s.user, s.user_access).select(
        F.col("group_id").alias("r_group_id"), F.col("member_count").alias("members")
    )
    return open_tasks.join(roster, F.col("group_id") == F.col("r_group_id"), "left").drop("r_group_id")


def overdue_open_tasks(s: Snapshot, as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    as_of_lit = F.lit(as_of).cast("date")
    return _open_latest_tasks(s).where(F.col("due_date") < as_of_lit).select(
        "deal_task_id", "deal_id", "group_id", "due_date", F.datediff(as_of_lit, F.col("due_date")).cast("int").alias("days_overdue")
    )


def weekday_lead_volume(s: Snapshot) -> DataFrame:
    return loc.lead_profile(s.lead).groupBy("lead_created_day_of_week", "lead_sender").agg(
        F.count(F.lit(1)).alias("leads")
    )


def lead_cohort_conversion(s: Snapshot) -> DataFrame:
    per_lead = deal_outcomes(s).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("deals"), _count_if(F.col("close_status") == "win").alias("wins")
    )
    leads = s.lead.select(
        F.col("id").alias("lead_id"), F.trunc(F.col("created_at").cast("date"), "month").alias("cohort_month")
    ).join(per_lead, "lead_id", "left")
    return leads.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("deals") > 0).alias("leads_with_deal"),
        _count_if(F.col("wins") > 0).alias("leads_won"),
    ).withColumn("conversion_rate", F.col("leads_won") / F.col("leads"))


def monthly_deal_trend(s: Snapshot) -> DataFrame:
    deals = s.deal.join(s.lead.select(F.col("id").alias("l_id")), F.col("lead_id") == F.col("l_id"), "left_semi").select(
        F.col("id").alias("deal_id"), F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "group_id"
    )
    with_outcome = deals.join(deal_outcomes(s).select("deal_id", "close_status"), "deal_id", "left")
    return with_outcome.groupBy("month", "group_id").agg(
        F.count(F.lit(1)).alias("deals"),
        _count_if(F.col("close_status") == "win").alias("won_deals"),
        _count_if(F.col("close_status") == "lose").alias("lost_deals"),
    )


def province_demand(s: Snapshot) -> DataFrame:
    located = loc.lead_location(s.lead, s.deal, s.area, s.area_deal, s.mall).select("lead_id", "deal_id", "province")
    with_cat = located.join(s.lead.select(F.col("id").alias("lead_id"), "category"), "lead_id")
    return with_cat.groupBy("province", "category").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("lead_id").alias("leads")
    )


def kpi_gauges(s: Snapshot) -> DataFrame:
    o = deal_outcomes(s)
    return o.agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("deal_time_used").alias("closed_deals"),
        F.avg("deal_time_used").alias("avg_time_to_close"),
        F.count("first_contacted_time_used").alias("contacted_deals"),
        F.avg("first_contacted_time_used").alias("avg_first_contact"),
        F.count("time_first_activity").alias("active_deals"),
        F.avg("time_first_activity").alias("avg_first_activity"),
    )


def loi_status_by_state(s: Snapshot) -> DataFrame:
    has_ref = F.col("loi_reference").isNotNull() & (F.col("loi_reference") != F.lit("NaN"))
    return s.deal.groupBy("state", "loi_status").agg(
        F.count(F.lit(1)).alias("deals"), _count_if(has_ref).alias("with_reference")
    )


def area_demand_by_mall(s: Snapshot) -> DataFrame:
    areas = s.area.where(F.col("mall_id").isNotNull()).select(F.col("id").alias("area_id"), "lead_id", "mall_id")
    links = s.area_deal.where(F.col("deal_id").isNotNull()).select(F.col("area_id").alias("l_area_id"), "deal_id").distinct()
    per_mall = areas.groupBy("mall_id").agg(F.count(F.lit(1)).alias("areas"), F.count_distinct("lead_id").alias("leads"))
    linked = (
        areas.join(links, F.col("area_id") == F.col("l_area_id"))
        .groupBy("mall_id")
        .agg(F.count_distinct("deal_id").alias("linked_deals"))
        .withColumnRenamed("mall_id", "k_mall_id")
    )
    malls = s.mall.select(F.col("id").alias("m_id"), F.col("name").alias("mall_name"))
    return (
        per_mall.join(linked, F.col("mall_id") == F.col("k_mall_id"), "left")
        .join(malls, F.col("mall_id") == F.col("m_id"), "left")
        .select(
            "mall_id",
            "mall_name",
            F.col("m_id").isNotNull().alias("known"),
            "areas",
            "leads",
            F.coalesce(F.col("linked_deals"), F.lit(0)).cast("long").alias("linked_deals"),
        )
    )


def staff_response_times(s: Snapshot) -> DataFrame:
    tasks = tm.task_first_comments(s.lead, s.deal, s.deal_task, s.deal_comment)
    firsts = tm.task_time_to_first_contact(tasks).where(F.col("contact_comment_id").isNotNull())
    credited = firsts.join(
        s.deal_comment.select(F.col("id").alias("c_id"), "user_id"), F.col("contact_comment_id") == F.col("c_id")
    ).select("user_id", "time_first_contacted")
    found = exact_percentiles(credited, ["user_id"], "time_first_contacted", [0.5])
    return found.select(
        "user_id", F.col("rows").alias("tasks"), F.col("mean").alias("mean_hours"), F.col("p50").alias("median_hours")
    )


def mall_funnel_by_region(s: Snapshot) -> DataFrame:
    """Funnel per region and type of the requested mall: leads, deals, contacted, won and lost deals.

    Every (lead, deal) pair counts under the mall of its location (NULL region
    or type is a group of its own); a lead counts once per group it reaches.
    """
    located = loc.lead_location(s.lead, s.deal, s.area, s.area_deal, s.mall).select(
        "lead_id", "deal_id", "mall_region", "mall_type"
    )
    outcomes = deal_outcomes(s).select(F.col("deal_id").alias("o_deal_id"), "close_status", "contacted")
    rows = located.join(outcomes, F.col("deal_id") == F.col("o_deal_id"), "left")
    return rows.groupBy("mall_region", "mall_type").agg(
        F.count_distinct("lead_id").alias("leads"),
        F.count("deal_id").alias("deals"),
        _count_if(F.coalesce(F.col("contacted"), F.lit(False))).alias("contacted_deals"),
        _count_if(F.col("close_status") == "win").alias("won_deals"),
        _count_if(F.col("close_status") == "lose").alias("lost_deals"),
    )


def _job(report):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(_snapshot(spark, source_dir))

    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = report.__doc__
    return run


run_funnel_by_source = _job(funnel_by_source)
run_win_rate_by_mall = _job(win_rate_by_mall)
run_close_time_by_mall_type = _job(close_time_by_mall_type)
run_approx_close_time_quantiles = _job(approx_close_time_quantiles)
run_staff_leaderboard = _job(staff_leaderboard)
run_group_open_workload = _job(group_open_workload)
run_overdue_open_tasks = _job(overdue_open_tasks)
run_weekday_lead_volume = _job(weekday_lead_volume)
run_lead_cohort_conversion = _job(lead_cohort_conversion)
run_monthly_deal_trend = _job(monthly_deal_trend)
run_province_demand = _job(province_demand)
run_kpi_gauges = _job(kpi_gauges)
run_loi_status_by_state = _job(loi_status_by_state)
run_area_demand_by_mall = _job(area_demand_by_mall)
run_staff_response_times = _job(staff_response_times)
run_mall_funnel_by_region = _job(mall_funnel_by_region)
