"""The marts stay right when one task holds a third of all comments and one author writes half of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leasefunnel.operators.relational import spread_left_join
from leasefunnel.schemas import SOURCE_SCHEMAS, stored_name
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("skewed")
    for table in SOURCE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{stored_name(table)}.parquet").write.parquet(
            str(folder / f"{stored_name(table)}.parquet.tmp")
        )
    tasks = spark.read.parquet(str(folder / "crm_deal_task.parquet.tmp"))
    hot = tasks.where(F.col("deal_id").isNotNull()).orderBy("id").first()
    comments = spark.read.parquet(str(folder / "crm_deal_comment.parquet.tmp"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(3))
    moved = comments.withColumns(
        {
            "deal_id": F.when(bucket == 0, F.lit(hot["deal_id"])).otherwise(F.col("deal_id")),
            "deal_task_id": F.when(bucket == 0, F.lit(hot["id"])).otherwise(F.col("deal_task_id")),
            "user_id": F.when(bucket != 2, F.lit(1)).otherwise(F.col("user_id")),
        }
    )
    for table in SOURCE_SCHEMAS:
        src = moved if table == "deal_comment" else spark.read.parquet(str(folder / f"{stored_name(table)}.parquet.tmp"))
        src.repartition(6).write.parquet(str(folder / f"{stored_name(table)}.parquet"))
    spark.read.parquet(f"{sf001}/crm_area_deal_change.parquet").write.parquet(str(folder / "crm_area_deal_change.parquet"))
    return str(folder)


def test_late_comments_on_hot_task(spark, skewed):
    from leasefunnel.plans import audits, audits_sql

    assert_matches_sql(audits.run_late_comment_audit(spark, skewed), audits_sql.LATE_COMMENTS, skewed)


def test_rows_of_one_team_or_none_are_spread(spark):
    # Half the rows belong to team 1, the others to no team.
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, F.lit(1)).alias("team"))
    teams = spark.createDataFrame([(1, "a"), (2, "b")], "g long, name string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_left_join(rows, teams, F.col("team") == F.col("g"), ["id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.where("name = 'a'").count() == 10_000
    finally:
        spark.conf.unset(threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 8_000
