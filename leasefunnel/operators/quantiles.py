"""Exact percentiles per group without gathering a group's values in one place.

The percentile at p of n sorted values x1 ≤ … ≤ xn is the linear
interpolation at position 1 + (n − 1)·p.  All values are numbered once in the
order of group and value, over ranges that split a group of any size.  Each
percentile then needs at most two numbers, which are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasefunnel.operators.relational import surrogate_id
from leasefunnel.session import settle, settle_compactly


def percentile_name(p: float) -> str:
    return f"p{round(p * 100):d}" if abs(p * 100 - round(p * 100)) < 1e-9 else f"p{p}"


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group: ``rows``, ``n`` (non-NULL values), their ``mean``, and a column ``p<100·p>`` per percentile.

    NULL values only count in ``rows``; groups whose values are all NULL get ``n`` 0 and no mean or percentiles.
    """
    groups = list(group_cols)
    values = settle(df.select(*groups, F.col(value).cast("double").alias("_v")))
    # NULL values come last in their group, so the others are numbered from its first number on.
    numbered = surrogate_id(values, [*groups, "_v"], "_i")
    stats = settle_compactly(
        numbered.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("rows"), F.count("_v").alias("n"), F.avg("_v").alias("mean"), F.min("_i").alias("_g")
        )
    )
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array(
        *[
            F.struct(F.lit(i).alias("at"), F.lit(side).alias("side"), (F.col("_g") + end(place)).alias("rank"))
            for i, place in enumerate(places)
            for side, end in (("low", F.floor), ("high", F.ceil))
        ]
    )
    wanted = stats.where("n > 0").select("_g", F.inline(ranks))
    found = wanted.join(numbered.select("_i", "_v"), F.col("rank") == F.col("_i")).groupBy("_g").agg(
        *[
            F.max(F.when((F.col("at") == i) & (F.col("side") == side), F.col("_v"))).alias(f"_{side}{i}")
            for i in range(len(places))
            for side in ("low", "high")
        ]
    )
    result = stats.join(found, "_g", "left")
    return result.select(
        *groups,
        "rows",
        "n",
        "mean",
        *[
            (F.col(f"_low{i}") + (place - F.floor(place)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(percentile_name(p))
            for i, (p, place) in enumerate(zip(probs, places))
        ],
    )
