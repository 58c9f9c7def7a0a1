"""Rewritten shard files are packed tightly: they hold whole texts a second time."""

from __future__ import annotations

from leasefunnel.llm.resharding import rewrite_affected_shards


def test_shard_files_are_packed_tightly(spark, tmp_path):
    placed = spark.createDataFrame([("a", 0, 1, 0), ("b", 1, 1, 1)], "text string, old_shard int, shard int, slot long")
    assert rewrite_affected_shards(placed, str(tmp_path / "shards")) == [0, 1]
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
