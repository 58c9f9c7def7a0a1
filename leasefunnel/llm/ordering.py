"""Helpers shared by the operators: row wrapping, row keys, and running totals in a shuffled order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasefunnel.session import settle_compactly

BLOCK_BITS = 10


def document_key(doc_id: Column, text: Column) -> Column:
    """One number for a document's id and text, to join on; rows equal in both share it."""
    return F.xxhash64(doc_id, text)


def packed(docs: DataFrame, results: list[str], columns: list[str] | None = None, **also: str) -> DataFrame:
    """Wrap each row's ``columns`` (all if None) into one struct ``row``, beside ``doc_id``, ``text`` and ``also``.

    No extra column can then clash with working columns.  Columns named like one of ``results`` are left out of
    ``row``: the results replace them.
    """
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in (docs.columns if columns is None else columns) if c.lower() not in taken]
    return docs.select(F.struct(*kept).alias("row"), "doc_id", "text", *[F.col(c).alias(name) for name, c in also.items()])


def shuffled(rows: DataFrame, group: Column, identity: list[Column], size: Column, seed: int) -> DataFrame:
    """Add ``group_key``, ``size``, a pseudo-random ``place`` that only the row's values decide, and its ``block``.

    The top bits of ``place`` give one of 1,024 blocks, so each group, however large, spreads over many tasks.
    """
    placed = rows.withColumns(
        {"group_key": group, "size": size, "place": F.xxhash64(F.lit(seed), *identity)}
    )
    return placed.withColumn("block", F.shiftrightunsigned("place", 64 - BLOCK_BITS).cast("int"))


def block_totals(placed: DataFrame) -> DataFrame:
    """Rows and size of each block of each group, and the group's size in earlier blocks (``block_start``)."""
    totals = settle_compactly(placed.groupBy("group_key", "block").agg(F.sum("size").alias("block_size")))
    earlier = Window.partitionBy("group_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))


def with_running_totals(placed: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``before``: the size of all rows of the group that come earlier in the shuffled order.

    Each window holds one block of a group.  Rows equal in ``place`` and ``size`` may swap their totals.
    """
    inside = Window.partitionBy("group_key", "block").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    starts = totals.select("group_key", "block", "block_start")
    return (
        within.join(starts, ["group_key", "block"])
        .withColumn("before", F.col("block_start") + F.col("inside"))
        .drop("inside", "block_start")
    )
