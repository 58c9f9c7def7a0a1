"""Keyed result tables kept as append-only logs of per-batch updates.

Streaming aggregations in update mode and incremental merges append only the
keys they changed; readers reduce the log to the newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertLog:
    """Keyed rows kept as an append-only log of per-batch updates; the newest row per key wins.

    Each micro-batch writes only the keys it changed, into its own batch
    folder (a replayed batch overwrites that folder), so the cost of a batch
    follows the batch, not the table.  Reading reduces the log to the newest
    row per key with a map-side combined aggregation.
    """

    BATCH = "_batch"

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_log"
        self.key = list(key)

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path)
        except AnalysisException:
            return False
        return True

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{self.BATCH}={batch_id}")

    def read(self, schema=None) -> DataFrame:
        """Newest row per key (an empty frame of ``schema`` before the first batch)."""
        try:
            log = self.spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
        values = [c for c in log.columns if c not in self.key and c != self.BATCH]
        newest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(self.BATCH)).alias("_v"))
        return newest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])
