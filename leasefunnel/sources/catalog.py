"""Mart tables in a Spark catalog: create, empty and recreate them with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.schemas import MART_SCHEMAS


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def create_mart(spark: SparkSession, database: str, mart: str) -> bool:
    """Create ``mart`` with its declared schema unless it exists; return whether it was created."""
    if table_exists(spark, database, mart):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, mart)} ({_ddl(MART_SCHEMAS[mart])}) USING parquet")
    return True


def mart_status(spark: SparkSession, database: str, created: dict[str, bool] | None = None) -> DataFrame:
    """One row per mart: ``mart``, ``row_count``, ``column_count`` (and ``created`` when given)."""
    parts = []
    for mart in MART_SCHEMAS:
        t = spark.table(qualified(database, mart))
        row = t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(mart).alias("mart"), "row_count", F.lit(len(t.columns)).cast("int").alias("column_count")
        )
        if created is not None:
            row = row.withColumn("created", F.lit(created[mart]))
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_marts(spark: SparkSession, database: str) -> DataFrame:
    """Create every missing mart, leaving existing marts and their rows alone."""
    created = {mart: create_mart(spark, database, mart) for mart in MART_SCHEMAS}
    return mart_status(spark, database, created)


def truncate_marts(spark: SparkSession, database: str) -> DataFrame:
    """Remove all rows of every mart, keeping the schemas."""
    for mart in MART_SCHEMAS:
        spark.sql(f"TRUNCATE TABLE {qualified(database, mart)}")
    return mart_status(spark, database)


def recreate_marts(spark: SparkSession, database: str) -> DataFrame:
    """Drop every mart and create it again, empty, with exactly the declared schema."""
    for mart in MART_SCHEMAS:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, mart)}")
        create_mart(spark, database, mart)
    return mart_status(spark, database)


def replace_mart(spark: SparkSession, database: str, mart: str, rows: DataFrame) -> DataFrame:
    """Overwrite a mart table's rows with ``rows`` (already in the mart schema) and return the table."""
    create_mart(spark, database, mart)
    rows.write.mode("overwrite").insertInto(qualified(database, mart), overwrite=True)
    return spark.table(qualified(database, mart))


def import_csv(spark: SparkSession, csv_path: str, database: str, mart: str) -> DataFrame:
    """Replace ``mart`` with the rows of a cleaned CSV export of it and return the rewritten table.

    Empty fields and the usual missing-value tokens become NULL, columns are
    cast to the mart's types, extra columns are dropped and missing ones
    filled with NULL.
    """
    from leasefunnel.sources.csv import MART_IMPORT_NULL_TOKENS, scan_csv

    rows = scan_csv(spark, csv_path, MART_SCHEMAS[mart], MART_IMPORT_NULL_TOKENS)
    return replace_mart(spark, database, mart, rows)
