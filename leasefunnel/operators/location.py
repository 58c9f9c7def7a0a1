"""Lead location, profile and display labels.

A (lead, deal) pair asks for the areas of its lead that are linked to that
deal; a lead without a deal asks for its areas that are linked to no deal.
The pair's location is the candidate with the highest area id, with that
area's mall, and ``province`` joins the area's and the mall's province names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasefunnel.functions import concat_or_empty, label_by_null, recode_labels, weekday_name

LEAD_CODE_COLUMNS = ("category", "store_format", "source", "brand_type", "rent_type", "size_range")

LOCATION_COLUMNS = (
    "area_id",
    "type",
    "mall_id",
    "area_province",
    "mall_name",
    "mall_province",
    "mall_type",
    "mall_region",
    "mall_district",
    "province",
)


def last_area_per_link(area: DataFrame, area_deal: DataFrame) -> DataFrame:
    """Highest area id per (lead, linked deal); ``link_deal_id`` is NULL for unlinked areas.

    Repeated link rows collapse in the aggregation, which combines partially
    before its shuffle.
    """
    links = area.select(F.col("id").alias("area_id"), "lead_id").join(
        area_deal.select("area_id", F.col("deal_id").alias("link_deal_id")), "area_id", "left"
    )
    return links.groupBy("lead_id", "link_deal_id").agg(F.max("area_id").alias("area_id"))


def area_details(area: DataFrame, mall: DataFrame) -> DataFrame:
    """Area attributes with the area's mall and the combined ``province``."""
    areas = area.select(
        F.col("id").alias("area_id"), "type", "mall_id", F.col("province").alias("area_province")
    )
    malls = mall.select(
        F.col("id").alias("m_id"),
        F.col("name").alias("mall_name"),
        F.col("province").alias("mall_province"),
        F.col("type").alias("mall_type"),
        F.col("region").alias("mall_region"),
        F.col("district").alias("mall_district"),
    )
    joined = areas.join(malls, F.col("mall_id") == F.col("m_id"), "left").drop("m_id")
    return joined.withColumn("province", concat_or_empty("area_province", "mall_province"))


def _chosen_areas(area: DataFrame, area_deal: DataFrame, mall: DataFrame) -> DataFrame:
    best = last_area_per_link(area, area_deal)
    return best.join(area_details(area, mall), "area_id", "left").withColumnRenamed("lead_id", "a_lead_id")


def locate_deal_pairs(pairs: DataFrame, area: DataFrame, area_deal: DataFrame, mall: DataFrame) -> DataFrame:
    """Add ``LOCATION_COLUMNS`` to pairs that have a deal: the lead's last area linked to that deal."""
    chosen = _chosen_areas(area, area_deal, mall).where(F.col("link_deal_id").isNotNull())
    located = pairs.join(
        chosen, (F.col("lead_id") == F.col("a_lead_id")) & (F.col("deal_id") == F.col("link_deal_id")), "left"
    ).drop("a_lead_id", "link_deal_id")
    return located.withColumn("province", F.coalesce(F.col("province"), F.lit("")))


def locate_leads_without_deal(pairs: DataFrame, area: DataFrame, area_deal: DataFrame, mall: DataFrame) -> DataFrame:
    """Add ``LOCATION_COLUMNS`` to deal-less leads: the lead's last area linked to no deal."""
    chosen = _chosen_areas(area, area_deal, mall).where(F.col("link_deal_id").isNull())
    located = pairs.join(chosen, F.col("lead_id") == F.col("a_lead_id"), "left").drop("a_lead_id", "link_deal_id")
    return located.withColumn("province", F.coalesce(F.col("province"), F.lit("")))


def locate_pairs(pairs: DataFrame, area: DataFrame, area_deal: DataFrame, mall: DataFrame) -> DataFrame:
    """Add ``LOCATION_COLUMNS`` to ``pairs`` (columns ``lead_id``, ``deal_id``), one row per pair.

    Pairs with a deal match the link of that deal, pairs without a deal match
    the lead's unlinked areas; both are plain equi-joins.  ``province`` is ''
    when the pair has no area.  Callers that hold the two kinds of pairs
    apart should use ``locate_deal_pairs`` and ``locate_leads_without_deal``.
    """
    return locate_deal_pairs(pairs.where(F.col("deal_id").isNotNull()), area, area_deal, mall).unionByName(
        locate_leads_without_deal(pairs.where(F.col("deal_id").isNull()), area, area_deal, mall)
    )


def lead_pairs(lead: DataFrame, deal: DataFrame) -> DataFrame:
    """(lead_id, deal_id) pairs of leads left-joined to deals."""
    return lead.select(F.col("id").alias("lead_id")).join(
        deal.select(F.col("id").alias("deal_id"), F.col("lead_id").alias("d_lead_id")),
        F.col("lead_id") == F.col("d_lead_id"),
        "left",
    ).drop("d_lead_id")


def lead_location(lead: DataFrame, deal: DataFrame, area: DataFrame, area_deal: DataFrame, mall: DataFrame) -> DataFrame:
    """Location of every (lead, deal) pair; strings as stored."""
    return locate_pairs(lead_pairs(lead, deal), area, area_deal, mall).select("lead_id", "deal_id", *LOCATION_COLUMNS)


def lead_profile(lead: DataFrame) -> DataFrame:
    """Who sent each lead (``Tenant`` without a user, else ``Employee``) and its creation weekday."""
    return lead.select(
        F.col("id").alias("lead_id"),
        label_by_null("user_id", "Tenant", "Employee").alias("lead_sender"),
        weekday_name("created_at").alias("lead_created_day_of_week"),
    )


def display_labels(lead: DataFrame) -> DataFrame:
    """Lead code columns turned into their display labels by exact, whole-value match."""
    return recode_labels(lead.select(F.col("id").alias("lead_id"), *LEAD_CODE_COLUMNS), LEAD_CODE_COLUMNS)
