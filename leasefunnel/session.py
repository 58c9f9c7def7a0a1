"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution sizes shuffle partitions,
# broadcasts small dimension tables once their measured size is known, and
# splits skewed partitions of joins.  Shuffles start with many partitions, of
# which a task gets about 16 MB, and a task scans at most 16 MB of a file, since
# what it shuffles or groups fills its memory.  So a task's memory does not grow
# with the tables.  Joins keyed on (deal_id, task id) may
# reuse an existing deal_id partitioning instead of shuffling again.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to ``spark`` and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse, which executors share as well."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")


def settle(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a table under the shared checkpoint folder and read it back.

    Used where a plan needs the same rows several times (range bounds, range
    counts and numbering; several percentile passes): the written table is
    computed once, survives the loss of executors and cuts the lineage.
    ``compression`` names another Parquet codec than the session's.
    """
    path = f"{checkpoint_root(df.sparkSession)}/settled/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def settle_compactly(df: DataFrame) -> DataFrame:
    """As ``settle``, in at most one file per core: for tables far smaller than what they are computed from."""
    return settle(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))
