"""CSV exports: typed reads with missing-value tokens, and writes that round-trip."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.operators.relational import conform_schema
from leasefunnel.session import settle

# Whole-field tokens that common CSV tooling writes for a missing value.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Tokens treated as missing when a cleaned mart export is imported back.
MART_IMPORT_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "NaT")

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def has_records_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether some record of a CSV may go on over a line end: then a line holds an odd number of quotes.

    Lines of white space only also count, since a reader that works line by line leaves them out.
    """
    value = F.col("value")
    odd_quotes = F.length(F.regexp_replace(value, '[^"]', "")) % 2 == 1
    return not spark.read.text(path).where(odd_quotes | value.rlike(r"^\s+$")).isEmpty()


PIECES = "value string, file int, part int, record long, torn boolean"


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record within a part of a file, in the order in which they are read.

    ``odd`` is 1 if the part begins inside quotes.  ``record`` counts from 1 in each part; 0 is what still belongs to an
    earlier part.  A piece is ``torn`` if its record began before its part or may go on after it.
    """
    at, record, quotes, held = None, 0, 0, []

    def pieces(values: list[str] | pa.Array, first: int, torn: bool) -> pa.RecordBatch:
        n = len(values)
        columns = [pa.array(values, pa.string()), *(pa.array(np.full(n, x, np.int32)) for x in at)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.arange(first, first + n)), pa.array(np.full(n, torn))], ["value", "file", "part", "record", "torn"]
        )

    for batch in batches:
        parts = batch["part"].to_numpy()
        edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
        for lo, hi in zip(edges, edges[1:]):
            if lo == hi:
                continue
            rows = batch.slice(lo, hi - lo)
            here = (rows["file"][0].as_py(), rows["part"][0].as_py())
            if here != at:
                if held:
                    yield pieces(["\n".join(held)], record, record == 0 or quotes % 2 == 1)
                at, record, quotes, held = here, 0, rows["odd"][0].as_py(), []
            lines = rows["value"]
            own = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
            so_far = quotes + np.cumsum(own)
            quotes = int(so_far[-1])
            inside = (so_far - own) % 2 == 1
            blank = pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(zero_copy_only=False)
            lines, begins = lines.filter(pa.array(inside | ~blank)), ~inside[inside | ~blank]
            starts = np.flatnonzero(begins)
            if not len(starts):
                held += lines.to_pylist()
                continue
            held += lines[: starts[0]].to_pylist()
            if held:
                yield pieces(["\n".join(held)], record, record == 0)
            if len(starts) > 1:
                grouped = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines.cast(pa.string()))
                yield pieces(pc.binary_join(grouped, "\n"), record + 1, False)
            record, held = record + len(starts), lines[starts[-1] :].to_pylist()
    if held:
        yield pieces(["\n".join(held)], record, record == 0 or quotes % 2 == 1)


def joined_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed CSV as text, one per row in ``value``, headers left out.

    Lines are read in parts of files.  A line begins a record if an even number of quotes stands before it in its file: the
    parts' own numbers of quotes, one row per part, tell how each part begins.  Lines of one record are joined where they
    are read; only the few records that go on in the next part are shuffled, to be completed.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")
    )
    quotes = F.sum(F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'))))
    parts, files, odd = [], {}, 0
    for name, start, n in sorted(tuple(r) for r in lines.groupBy("_file", "_start").agg(quotes).collect()):
        odd = odd if name in files else 0
        parts.append((name, start, files.setdefault(name, len(files)), len(parts), odd))
        odd = (odd + n) % 2
    begun = spark.createDataFrame(parts, "_file string, _start long, file int, part int, odd int")
    placed = lines.join(F.broadcast(begun), ["_file", "_start"]).select("value", "file", "part", "odd")
    pieces = settle(placed.mapInArrow(join_lines, PIECES))
    so_far = Window.partitionBy("file").orderBy("part", "record")
    ordered = F.sort_array(F.collect_list(F.struct("part", "value")))
    completed = (
        pieces.where("torn")
        .withColumn("chain", F.count(F.when(F.col("record") > 0, 1)).over(so_far))
        .groupBy("file", "chain")
        .agg(F.array_join(F.transform(ordered, lambda x: x["value"]), "\n").alias("value"), F.min(F.struct("part", "record")).alias("at"))
        .select("value", "file", "at.*")
    )
    records = pieces.where("NOT torn").select("value", "file", "part", "record").unionByName(completed)
    headers = [part for _, start, _, part, _ in parts if start == 0]
    first = spark.createDataFrame([(part, 1) for part in headers], "part int, record long")
    value = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return records.join(F.broadcast(first), ["part", "record"], "left_anti").select(value.alias("value"))


FIELD = r'(?:"(?:[^"]|"")*"|[^",\r]*)'


def stray_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = pc.match_substring_regex(batch["value"], rf"^{FIELD}(?:,{FIELD})*$")
        yield pa.RecordBatch.from_arrays([pc.invert(clean)], ["stray"])


def has_stray_quotes(records: DataFrame) -> bool:
    """Whether a quote stands inside an unquoted field, or a quoted one never ends: then quotes don't tell where records end.

    Single carriage returns outside of quotes also count, since they may end records too.
    """
    return not records.select("value").mapInArrow(stray_quotes, "stray boolean").where("stray").isEmpty()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with quoted fields, every column as a string.

    Files are split over tasks, also where fields hold line ends.  Only if quotes stand inside unquoted fields as well,
    each file is read by one task.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    over_lines = has_records_over_lines(spark, path)
    whole_files = spark.read.csv(path, header=True, multiLine=over_lines, inferSchema=False, encoding="UTF-8", **options)
    if not over_lines:
        return whole_files
    records = joined_records(spark, path)
    if has_stray_quotes(records):
        return whole_files
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in whole_files.columns)
    return records.select(F.from_csv("value", schema, options | {"multiLine": "true", "lineSep": "\n"}).alias("r")).select("r.*")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Iterable[str] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Read a CSV export into ``schema``: whole-field null tokens become NULL, then columns are cast.

    Extra CSV columns are dropped and declared columns missing from the file
    come back as typed NULLs.
    """
    tokens = list(null_tokens)
    text = read_csv_text(spark, path)
    cleaned = text.select(
        [F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in text.columns]
    )
    return conform_schema(cleaned, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed UTF-8 CSV: strings quoted (quotes doubled), NULL as an empty field."""
    df.write.mode("errorifexists").options(
        header="true",
        quoteAll="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        quote='"',
        escape='"',
        emptyValue='""',
        timestampNTZFormat=TIMESTAMP_FORMAT,
        encoding="UTF-8",
    ).csv(path)
