"""Sink-side transforms shown on source tables: schema conformance, surrogate keys, NULL clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.functions import normalize_nulls
from leasefunnel.operators.relational import conform_schema, surrogate_id
from leasefunnel.session import tune_session
from leasefunnel.sources.snapshot import read_source

# A slice of the lead mart's task columns, as a fixed target schema.
TASK_SLICE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("deal_task_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("deal_task_due_date", T.StringType()),
        T.StructField("is_expired", T.BooleanType()),
        T.StructField("task_status", T.StringType()),
    ]
)


def run_conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the task table to the task slice of the lead mart's schema."""
    tasks = read_source(tune_session(spark), source_dir, "deal_task")
    shaped = tasks.select("*", F.col("id").alias("deal_task_id"), F.col("due_date").alias("deal_task_due_date"))
    return conform_schema(shaped, TASK_SLICE)


def run_surrogate_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number comments 1..N by deal, task and comment id, NULLs last."""
    comments = read_source(tune_session(spark), source_dir, "deal_comment").select(
        F.col("id").alias("comment_id"), "deal_id", "deal_task_id"
    )
    numbered = surrogate_id(comments, ["deal_id", "deal_task_id", "comment_id"], id_column="row_id")
    return numbered.select("comment_id", "row_id")


def run_normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment strings with the placeholders NaN and NaT turned into NULL."""
    comments = read_source(tune_session(spark), source_dir, "deal_comment")
    return normalize_nulls(comments.select("id", "text", "status", "loi_reference"))
