"""Find benchmark passages in training documents.

A passage is a window of 13 consecutive words of a benchmark item.  Every such
window contains a whole 7-word gram that starts at a multiple of 7 in the
document, so it is enough to look up every seventh 7-gram of a document in the
set of all 7-grams of the benchmark.  Each hit names an item and an alignment,
which is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import document_key, packed
from leasefunnel.session import settle_compactly

WINDOW = 13
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_GRAMS = 2_000_000  # about 100 MB; larger benchmarks are joined with a shuffle
RESULTS = ["n_words", "n_hit", "n_items", "item_ids", "contaminated"]


def ascii_lower_words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case; other letters stay as they are.  NULL has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array())


def _folded_words(text: Column) -> Column:
    # Folds other alphabets' capitals too, which is fast and only adds candidates; it moves no word boundary.
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array())


def _grams(words: Column, length: int, step: int) -> Column:
    """Hashes of the grams of ``length`` words that start at every ``step``-th word."""
    last = F.size(words) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at + 1, F.lit(length))))


def _lookups(words: Column, length: int) -> Column:
    """The grams to look up for items with grams of this length, and where they start."""
    return F.transform(
        _grams(words, length, length),
        lambda gram, i: F.struct(F.lit(length).alias("length"), (i * length).alias("doc_at"), gram.alias("gram")),
    )


def _gram_length(n_words: Column) -> Column:
    """Half a window, rounded up, so that some aligned gram lies inside any occurrence of the window."""
    return F.floor((F.least(n_words, F.lit(WINDOW)) + 1) / 2).cast("int")


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        "item_id", ascii_lower_words(F.col("text")).alias("item_words"), _folded_words(F.col("text")).alias("folded")
    )
    items = items.where(F.size("item_words") > 0).withColumn("gram_length", _gram_length(F.size("item_words")))
    return settle_compactly(items.withColumn("item_key", F.xxhash64("item_id", "item_words")).dropDuplicates(["item_key"]))


def _alignments(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (document, item, shift) for which one gram of the document equals one of the item."""
    lengths = sorted(r[0] for r in items.select("gram_length").distinct().collect())  # at most 1 to 7
    words = rows.select("doc_key", _folded_words(F.col("text")).alias("words"))
    grams, chunks = [], []
    for n in lengths:
        places = F.posexplode(_grams(F.col("folded"), n, 1)).alias("item_at", "gram")
        grams.append(items.where(F.col("gram_length") == n).select("item_key", F.lit(n).alias("length"), places))
        chunks.append(_lookups(F.col("words"), n))
    if not lengths:
        return rows.select("doc_key", F.lit(0).cast("long").alias("item_key"), F.lit(0).alias("shift")).where("false")
    known = grams[0]
    for more in grams[1:]:
        known = known.union(more)
    known = settle_compactly(known)
    known = F.broadcast(known) if known.count() <= BROADCAST_GRAMS else known
    looked_up = words.select("doc_key", F.inline_outer(chunks[0] if len(chunks) == 1 else F.concat(*chunks)))
    hits = looked_up.join(known, ["length", "gram"])
    return hits.select("doc_key", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mark what each row of ``docs`` (``doc_id``, ``text`` and any others) shares with ``benchmark``.

    Returns ``columns`` of ``docs`` (all if None) with ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window), ``n_items`` and ``item_ids``
    (items with such windows, sorted as text), and ``contaminated``: at least one word is hit, and at least 5% are.
    An item shorter than 13 words is one window; an item or document without words matches nothing.  Equal rows
    get equal results.  Columns of ``docs`` with a result's name are replaced.
    """
    rows = packed(docs, RESULTS, columns).withColumn("doc_key", document_key(F.col("doc_id"), F.col("text")))
    items = _benchmark_items(benchmark)
    aligned = settle_compactly(_alignments(rows, items))
    suspects = rows.select("doc_key", "text").join(aligned.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    words = suspects.select("doc_key", ascii_lower_words(F.col("text")).alias("words"))
    pairs = words.join(aligned, "doc_key").join(items.select("item_key", "item_id", "item_words"), "item_key")
    width = F.least(F.size("item_words"), F.lit(WINDOW))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("item_words") - width, F.size("words") - width - F.col("shift"))
    occurs = F.filter(
        F.when(last >= first, F.sequence(first, last)),
        lambda at: F.slice("words", F.col("shift") + at + 1, width) == F.slice("item_words", at + 1, width),
    )
    covered = F.array_distinct(
        F.flatten(F.transform(occurs, lambda at: F.sequence(F.col("shift") + at, F.col("shift") + at + width - 1)))
    )
    verified = pairs.select("doc_key", F.col("item_id").cast("string").alias("item_id"), covered.alias("covered"))
    found = verified.where(F.size("covered") > 0).groupBy("doc_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    counted = rows.withColumn(
        "n_words", F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD.replace("\\x60", "\\x40\\x5B-\\x60"))), F.lit(0))
    ).drop("doc_id", "text")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found, "doc_key", "left").select(
        "row.*",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``, with their own columns."""
    marked = find_contamination(docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, columns=["row"])
    return marked.where("NOT contaminated").select(*[F.col(f"row.`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every row of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    marked = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), columns=["doc_id"])
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return marked.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
