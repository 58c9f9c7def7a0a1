"""Reading the CRM source tables as one snapshot with declared schemas.

A source folder holds one Parquet dataset per table, named ``crm_<table>``.
Each table is projected to its declared columns and cast to the declared
types, so extra source columns never reach the plans and a missing declared
column fails the load instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.schemas import SOURCE_SCHEMAS, stored_name


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def conform_source(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``table`` and project to it."""
    schema = SOURCE_SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{stored_name(table)} lacks declared columns {missing}")
    return df.select(
        [
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table (``crm_<table>.parquet`` under ``source_dir``) with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{stored_name(table)}.parquet"
    return conform_source(spark.read.parquet(path), table)


@dataclass(frozen=True)
class Snapshot:
    """The ten source tables of one CRM snapshot, shared by both marts."""

    lead: DataFrame
    deal: DataFrame
    deal_task: DataFrame
    deal_comment: DataFrame
    area: DataFrame
    area_deal: DataFrame
    mall: DataFrame
    group: DataFrame
    user: DataFrame
    user_access: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_snapshot(spark: SparkSession, source_dir: str) -> Snapshot:
    """Lazily read all ten source tables of ``source_dir`` with declared schemas."""
    return Snapshot(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def stage_snapshot(spark: SparkSession, source_dir: str, staging_dir: str) -> Snapshot:
    """Copy every source table once into ``staging_dir`` as Parquet and return the staged snapshot.

    Staging reads each source exactly once, so both marts (and any audit) see
    the same rows even if the source keeps changing; rows are copied as they
    are, with no cleaning or de-duplication.
    """
    staging_dir = staging_dir.rstrip("/")
    for name in SOURCE_SCHEMAS:
        read_source(spark, source_dir, name).write.mode("overwrite").parquet(f"{staging_dir}/{stored_name(name)}.parquet")
    return load_snapshot(spark, staging_dir)


def snapshot_summary(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``column_count`` of the declared schema."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stored_name(name)).alias("table_name"),
            F.col("row_count"),
            F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("column_count"),
        )
        for name, df in snapshot.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
