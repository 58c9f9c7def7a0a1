"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of documents in a pseudo-random order.  A document's
virtual finish time is the number of words its source has sent by its end,
divided by the source's target.  Serving all queues by virtual finish time and
stopping when the total budget is spent, at virtual time 1, gives each source
its target.  A source whose target exceeds its size is sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import block_totals, packed, shuffled, with_running_totals

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
RESULTS = ["size", "source_size", "target", "times", "taken", "finish"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Words to take from each source: one row per source with ``source_key``, ``source_size`` and ``target``.

    Sources in code point order, NULL last, get ``weights`` in turn and share ``budget`` times all words.
    No target exceeds twice its source's size; what is cut there goes to the others by weight.  With sources
    sorted by size per weight, the full ones come first, so one pass of running sums finds the common level.
    """
    by_name = Window.orderBy(F.col("source_key").isNull(), "source_key")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * MOST_REPEATS
    fill = Window.orderBy("ratio", F.col("source_key").isNull(), "source_key")
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget))
    levels = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (total - F.col("full_before")) / F.col("open_weight"))
    )
    common = F.min_by(F.when(F.col("ratio") > F.col("level"), F.col("level")), F.when(F.col("ratio") > F.col("level"), F.col("ratio")))
    return levels.withColumn("common", common.over(Window.partitionBy())).select(
        "source_key",
        "source_size",
        F.when(F.col("ratio") <= F.coalesce("common", F.col("ratio")), cap.cast("double"))
        .otherwise(F.col("weight") * F.col("common"))
        .alias("target"),
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, seed: int = 17, columns: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``text``, ``source`` and any others).

    Returns ``columns`` of ``docs`` (all if None) with ``size`` (words), ``source_size`` and ``target`` of the source, ``times`` (0 to 2), ``taken``
    (``times`` x ``size``) and ``finish``, the virtual finish time of the first copy.  Whole documents are taken,
    and the last one of a source only if at least half of it fits, so a source misses its target by half a
    document at most.  Rows without text have size 0.  A NULL source is a source.  Equal rows share one place in
    the order and are counted one after the other.  Columns of ``docs`` with a result's name are replaced.
    """
    source = F.col("source_name").cast("string")
    # A prefix keeps the NULL source apart from a source of any name while its key can be joined.
    key = F.coalesce(F.concat(F.lit("="), source), F.lit("-"))
    rows = packed(docs, RESULTS, columns, source_name="source")
    identity = [F.col("doc_id"), F.xxhash64("text")]
    placed = shuffled(rows, key, identity, word_count(F.col("text")), seed).drop("doc_id", "text", "source_name")
    totals = block_totals(placed)
    sizes = totals.groupBy("group_key").agg(F.sum("block_size").alias("source_size")).select(
        F.when(F.col("group_key") != "-", F.expr("substr(group_key, 2)")).alias("source_key"), "source_size"
    )
    targets = source_targets(sizes, weights, budget).select(
        F.coalesce(F.concat(F.lit("="), "source_key"), F.lit("-")).alias("group_key"), "source_size", "target"
    )
    queued = with_running_totals(placed, totals).join(targets, "group_key")
    middle = F.col("before") + F.col("size") / 2
    times = sum(
        ((middle + F.col("source_size") * turn) <= F.col("target")).cast("int") for turn in range(MOST_REPEATS)
    )
    finish = F.try_divide(F.col("before") + F.col("size"), F.col("target"))
    return queued.withColumns({"times": times, "finish": finish}).select(
        "row.*", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"), "finish"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the documents taken, as often as they are taken, sorted by virtual finish time.

    The sort is a range partitioning over all sources, so every stretch of the output has the target proportions.
    """
    names = [F.col(f"row.`{c}`") for c in docs.columns]
    mixed = mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("row")), columns=["row"])
    copies = mixed.where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    served = F.col("finish") + F.try_divide(F.col("turn") * F.col("source_size"), F.col("target"))
    return copies.withColumn("served", served).orderBy("served").select(*names)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, columns=["doc_id"]).select("doc_id", "size", "source_size", "target", "taken", "times", "finish")
