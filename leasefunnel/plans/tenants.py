"""Reports on prospective tenants: who comes back, which leads repeat an earlier one, and unusual intake days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.functions import hours_between
from leasefunnel.functions.scalar import micros_between
from leasefunnel.operators.deal_metrics import deal_hours
from leasefunnel.operators.relational import with_next_row
from leasefunnel.operators.summaries import WIN
from leasefunnel.plans.activity import _snapshot
from leasefunnel.session import settle
from leasefunnel.sources.snapshot import Snapshot

REPEAT_DAYS = 30
MICROS_PER_DAY = 86_400_000_000
LONG_NAME = 200  # code points; a name has as many one-letter-less forms as it has letters, so long names use halves
USUAL_WEEKS = 8


def brand_key(name: Column | str) -> Column:
    """A brand name in lower case, with single spaces between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\n\r]+", " "))


def returning_tenants(s: Snapshot) -> DataFrame:
    """Brands with two or more leads, and what came of all their leads.

    Deals are counted per lead and leads per spelling first, so a brand with very many leads reaches the last step as
    one row per spelling.
    """
    per_lead = deal_hours(s.lead, s.deal, s.deal_task, s.deal_comment).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(F.col("close_status") == WIN).alias("won_deals")
    )
    named = s.lead.select(F.col("id").alias("lead_id"), "brand_name", "created_at").where(brand_key("brand_name") != "")
    per_spelling = named.join(per_lead, "lead_id", "left").groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("leads"),
        F.min("created_at").alias("first_lead_at"),
        F.max("created_at").alias("last_lead_at"),
        F.sum("deals").alias("deals"),
        F.sum("won_deals").alias("won_deals"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    brands = per_spelling.groupBy(brand_key("brand_name").alias("brand")).agg(
        total("leads"),
        F.count(F.lit(1)).alias("spellings"),
        F.min("first_lead_at").alias("first_lead_at"),
        F.max("last_lead_at").alias("last_lead_at"),
        total("deals"),
        total("won_deals"),
    )
    return brands.where("leads >= 2")


def one_edit_apart(brands: DataFrame) -> DataFrame:
    """Pairs ``brand``, ``other`` of different brands that one inserted, deleted or replaced code point turns into each other.

    ``brands`` holds each brand once.  Brands one edit apart have a form in common: the name itself or the name less one
    letter.  So only brands that share such a form are compared, and few can share one.  Two long names one edit apart
    agree in their first or in their second half instead.
    """
    length = F.char_length("brand")
    shorter = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.xxhash64(F.concat(F.substring("brand", F.lit(1), i - 1), F.substring("brand", i + 1, length))),
    )
    # A half is measured on the longer name's length, so a name offers the halves for its own length and for one more.
    halves = F.flatten(
        F.transform(
            F.array(length, length + 1),
            lambda n: F.array(
                F.xxhash64(F.lit("start"), n, F.substring("brand", F.lit(1), F.floor(n / 2).cast("int"))),
                F.xxhash64(F.lit("end"), n, F.right("brand", F.floor((n - 1) / 2).cast("int"))),
            ),
        )
    )
    none = F.array().cast("array<bigint>")
    forms = F.concat(
        F.when(length <= LONG_NAME + 1, F.concat(F.array(F.xxhash64("brand")), shorter)).otherwise(none),
        F.when(length >= LONG_NAME, halves).otherwise(none),
    )
    keyed = brands.select("brand", F.explode(F.array_distinct(forms)).alias("form"))
    others = keyed.withColumnRenamed("brand", "other")
    shared = keyed.join(others, "form").where((F.col("brand") != F.col("other")) & (F.levenshtein("brand", "other", 1) >= 0))
    return shared.select("brand", "other").distinct()


def duplicate_leads(lead: DataFrame) -> DataFrame:
    """Leads that repeat a lead of the same tenant from the 30 days before, typing errors in the name included.

    Each brand gets a line of leads: its own and those of brands one edit apart.  A lead repeats the one just before it
    in its brand's line, found over ranges of the line, so one brand may hold any share of all leads.  Of another
    brand's leads only the last of each day is in the line, and all of a day on which the brand itself has a lead.
    """
    leads = settle(
        lead.select(brand_key("brand_name").alias("brand"), F.col("created_at").alias("at"), "id")
        .where("brand <> '' AND at IS NOT NULL")
        .withColumn("day", F.to_date("at"))
    )
    days = settle(leads.groupBy("brand", "day").agg(F.max(F.struct("at", "id")).alias("last")))
    alike = settle(one_edit_apart(days.select("brand").distinct()))
    of_other = days.withColumnRenamed("brand", "other").join(alike, "other")
    same_day = of_other.join(days.select("brand", "day"), ["brand", "day"], "left_semi").select("brand", "other", "day")
    whole_days = leads.withColumnRenamed("brand", "other").join(same_day, ["other", "day"])
    line = (
        leads.select("brand", "at", "id", F.lit(True).alias("own"))
        .union(of_other.select("brand", "last.at", "last.id", F.lit(False)))
        .union(whole_days.select("brand", "at", "id", F.lit(False)))
    )
    pairs = with_next_row(line, ["brand", "at", "id"], "next").where(
        F.col("next.own") & (F.col("next.brand") == F.col("brand")) & (micros_between("at", "next.at") <= REPEAT_DAYS * MICROS_PER_DAY)
    )
    return pairs.select(
        F.col("next.id").alias("lead_id"),
        F.col("id").alias("repeats_lead_id"),
        F.col("own").alias("same_brand"),
        hours_between("at", "next.at").alias("hours_apart"),
    )


def lead_intake_anomalies(lead: DataFrame) -> DataFrame:
    """Each source's leads per day against the mean of the same weekday in the eight weeks before.

    Leads are reduced to counts per source and day.  Each count is then added to the days that it helps to predict, so
    no window over days is needed.
    """
    counts = settle(
        lead.where("created_at IS NOT NULL").groupBy("source", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("leads"))
    )
    last_day = counts.agg(F.max("day")).scalar()
    none = F.lit(0).cast("long")
    calendar = counts.groupBy("source").agg(F.min("day").alias("first_day")).select(
        "source", F.explode(F.sequence("first_day", last_day)).alias("day"), none.alias("leads"), none.alias("before"), "first_day"
    )
    no_day = F.lit(None).cast("date")
    weeks = F.explode(F.array(*[F.date_add("day", 7 * n) for n in range(1, USUAL_WEEKS + 1)]))
    per_day = (
        calendar.union(counts.select("source", "day", "leads", none, no_day))
        .union(counts.select("source", weeks, none, "leads", no_day))
        .groupBy("source", "day")
        .agg(F.sum("leads").alias("leads"), F.sum("before").alias("before"), F.max("first_day").alias("first_day"))
        .where("first_day IS NOT NULL")
    )
    known = F.date_sub("day", 7 * USUAL_WEEKS) >= F.col("first_day")
    off = F.col("leads") - F.col("expected")
    level = (
        F.when(F.col("expected").isNull(), F.lit(None))
        .when(off * off <= 9 * F.greatest("expected", F.lit(1.0)), "usual")
        .when(off > 0, "high")
        .otherwise("low")
    )
    expected = per_day.withColumn("expected", F.when(known, F.col("before") / USUAL_WEEKS))
    return expected.select("source", "day", "leads", "expected", level.alias("level"))


def run_returning_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands that sent more than one lead, with their deals and wins."""
    return returning_tenants(_snapshot(spark, source_dir))


def run_duplicate_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads that repeat a recent lead of the same tenant."""
    return duplicate_leads(_snapshot(spark, source_dir).lead)


def run_lead_intake_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily leads per source, and whether the day was usual."""
    return lead_intake_anomalies(_snapshot(spark, source_dir).lead)
