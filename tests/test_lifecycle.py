"""Life-cycle reports against DuckDB statements of their definitions, and against small cases worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leasefunnel.operators.relational import with_next_row
from leasefunnel.plans import lifecycle_sql as sql


def test_successors_cross_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("key"), "id").repartition(7)
    found = with_next_row(rows, ["key", "id"], "next").collect()
    ordered = sorted((r["key"], r["id"]) for r in found)
    following = dict(zip(ordered, [*ordered[1:], None]))
    assert len(found) == 1000 and all((r["next"] and tuple(r["next"])) == following[r["key"], r["id"]] for r in found)
    assert with_next_row(rows.where("false"), ["key", "id"], "next").count() == 0
