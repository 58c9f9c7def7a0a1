"""Remove passages that an earlier document already has.

Texts are cut into units: lines, and the sentences of long lines.  Units are
normalised and hashed, and the earliest document with a hash keeps the unit.
Repeated units that follow each other form a passage; passages of enough words
are removed, and their offsets in the original text are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import document_key, packed
from leasefunnel.session import settle

UNIT = re.compile(r".+?(?:[.!?]+(?=\s)|\n|\Z)|\n", re.S)
PASSAGE_WORDS = 20  # leaves alone what is common by nature: short sentences, greetings, license lines
UNIT_SCHEMA = "doc_id long, doc_key long, unit int, start int, stop int, n_words int, digest long"
RESULTS = ["removed", "clean_text"]


def text_units(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, stop, number of words and hash of each unit with a word; case and white space don't count."""
    for found in UNIT.finditer(text):
        words = found[0].lower().split()
        if words:
            yield found.start(), found.end(), len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in UNIT_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            keys = zip(*(part.column(c).to_pylist() for c in ("doc_id", "doc_key", "text")))
            rows = [(doc_id, key, i, *unit) for doc_id, key, text in keys for i, unit in enumerate(text_units(text or ""))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``docs`` that occur earlier: ``doc_key``, ``start`` and ``stop`` in characters, and ``n_words``.

    Earlier means a smaller ``doc_id`` (NULL first), or a place further up in the same text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key(F.col("doc_id"), F.col("text")).alias("doc_key"), "text")
    units = settle(texts.mapInArrow(_units, UNIT_SCHEMA))
    place = F.struct("doc_id", "doc_key", "unit")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = units.join(first.select("digest", "first"), "digest").where(place != F.col("first"))
    by_text = Window.partitionBy("doc_key").orderBy("unit")
    runs = later.dropDuplicates(["doc_key", "unit"]).withColumn("run", F.col("unit") - F.row_number().over(by_text))
    passages = runs.groupBy("doc_key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words")
    )
    return passages.where(F.col("n_words") >= least_words).drop("run")


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the characters of ``spans``, which are sorted and apart."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, columns: list[str] | None = None) -> DataFrame:
    """Return ``columns`` (all if None) of every row of ``docs`` with what is left of its text.

    ``docs`` has ``doc_id``, ``text`` and any other columns.

    ``removed`` lists the passages taken out, with their offsets in ``text`` and words; ``clean_text`` is the rest.
    A copy of an earlier document becomes empty.  A NULL text stays NULL.  Rows equal in id and text are one
    document.  Columns of ``docs`` with a result's name are replaced.
    """
    rows = packed(docs, RESULTS, columns).withColumn("doc_key", document_key(F.col("doc_id"), F.col("text")))
    spans = repeated_passages(docs, least_words).groupBy("doc_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop", "n_words"))).alias("removed")
    )
    text = F.col("text")
    return rows.drop("doc_id").join(spans, "doc_key", "left").select(
        "row.*",
        F.coalesce("removed", F.array().cast("array<struct<start:int,stop:int,n_words:bigint>>")).alias("removed"),
        F.when(F.col("removed").isNull(), text).otherwise(_without(text, F.col("removed"))).alias("clean_text"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages removed from every row of the table ``documents``, and the text that is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs, columns=["doc_id"]).select("doc_id", "removed", "clean_text")
