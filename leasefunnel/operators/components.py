"""Connected components of any number of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasefunnel.session import settle_compactly


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node that ``links`` (two columns of one ordered type) names to the smallest node it can reach.

    Returns ``node`` and ``component``.  The number of rounds grows with the logarithm of the longest chain.  Each
    round is written to the shared checkpoint folder, and only its size and checksum reach the driver.  Links of a
    node to itself and repeated links change nothing.
    """
    a, b = links.columns
    links = settle_compactly(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    seen = None
    while True:
        links = settle_compactly(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
