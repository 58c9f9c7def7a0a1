"""General relational helpers: schema conformance and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.session import settle, settle_compactly


def conform_schema(df: DataFrame, schema: T.StructType, dates_as_text: str = "yyyy-MM-dd") -> DataFrame:
    """Fit ``df`` to ``schema``: keep its columns in order, cast them, add missing ones as typed NULLs.

    Extra columns are dropped.  A date or timestamp cast to a string column is
    written with ``dates_as_text``; all else follows the session's cast rules.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = present[field.name]
        c = F.col(field.name)
        if source == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.StringType) and isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(c, dates_as_text).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(cols)


def _sort_key(name: str, descending: bool = False):
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


ROW_BITS = 33  # monotonically_increasing_id keeps the row's index within its partition in the low 33 bits


def ranged_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on the full ``order`` (ascending, NULLs last) and tag each row's place.

    Adds ``_pid`` (range number; ranges follow ``order``) and ``_local`` (0-based
    position within the range).  Range bounds are sampled on all order keys
    together, so even a first key that holds a third of the rows is split over
    many ranges.  The result is written once under the shared checkpoint folder
    so that every later read sees the same ranges.
    """
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [_sort_key(c) for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumns(
        {"_pid": F.shiftright(mid, ROW_BITS), "_local": mid.bitwiseAND(F.lit((1 << ROW_BITS) - 1))}
    )
    return settle(tagged)


def range_offsets(positions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Rows before each range, or the sum of their ``weight``: one row per range (a bounded table)."""
    per_range = positions.groupBy("_pid").agg(F.sum(F.lit(1) if weight is None else weight))
    counts = sorted((int(r[0]), int(r[1])) for r in per_range.collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    return positions.sparkSession.createDataFrame(offsets or [(0, 0)], "_pid long, _offset long")


def surrogate_id(df: DataFrame, order: Sequence[str], id_column: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..N in ``order`` (ascending, NULLs last), densely and without gaps.

    Rows are range-partitioned on the whole order and sorted within each range;
    a row's number is its position in the range plus the rows of all earlier
    ranges.  Only one count per range reaches the driver, no window or task
    ever holds more than one range, and the numbering depends only on the row
    values, never on the input's partitioning.  Rows tied on every order key
    may swap numbers.
    """
    positions = ranged_positions(df, order, partitions)
    numbered = positions.join(F.broadcast(range_offsets(positions)), "_pid").withColumn(
        id_column, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    )
    return numbered.drop("_pid", "_local", "_offset")


def running_sum(df: DataFrame, order: Sequence[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to this one in ``order`` (ascending, NULLs last)."""
    positions = ranged_positions(df, order)
    so_far = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    summed = positions.withColumn(name, F.sum(weight).over(so_far))
    return (
        summed.join(F.broadcast(range_offsets(positions, F.col(weight))), "_pid")
        .withColumn(name, (F.col("_offset") + F.col(name)).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def number_stored(stored: DataFrame, order: Sequence[str], row: str, id_column: str = "id") -> DataFrame:
    """Number the rows of a written table as ``surrogate_id`` does, sorting nothing but the order columns.

    ``row`` is a column with a different number in every row; it is used up by the join that brings the ids back.
    """
    numbers = surrogate_id(stored.select(row, *order), order, id_column).select(row, id_column)
    return stored.join(numbers, row).drop(row)


def with_next_row(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add the row that follows in ``order`` as a struct ``name``; NULL for the last row.

    Each range finds successors within itself; its last row takes the first row of the next range that has any, from a
    table with one row per range.  Rows of one key may thus spread over any number of ranges.
    """
    row = F.struct(*df.columns)
    positions = ranged_positions(df, order)
    within = positions.withColumn(name, F.lead(row).over(Window.partitionBy("_pid").orderBy("_local")))
    firsts = positions.groupBy("_pid").agg(F.min_by(row, "_local").alias("row")).orderBy("_pid").collect()
    schema = T.StructType().add("_pid", T.LongType()).add("_next", T.StructType(df.schema.fields))
    carried = df.sparkSession.createDataFrame([(a["_pid"], b["row"]) for a, b in zip(firsts, firsts[1:])], schema)
    joined = within.join(F.broadcast(carried), "_pid", "left")
    return joined.select(*df.columns, F.coalesce(name, "_next").alias(name))


#: Column of a packed table with what differs between the rows that are kept as one.
PACKED = "_each"


def unpacked(df: DataFrame) -> DataFrame:
    """All rows of a packed table; any other table is returned as it is.

    A packed table keeps rows that have most values in common as one.  ``PACKED`` is an array with a struct of columns for
    each of these rows; the other array columns hold a value for each of them, in the same order.
    """
    if PACKED not in df.columns:
        return df
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    rows = df.select("*", F.posexplode(PACKED).alias("_at", "_own"))
    columns = [F.col(c)[F.col("_at")].alias(c) if c in arrays else F.col(c) for c in df.columns if c != PACKED]
    return rows.select(*columns, "_own.*")


#: A small table of at most this many rows is sent whole to every executor.
BROADCAST_ROWS = 500_000


def spread_left_join(
    rows: DataFrame, small: DataFrame, on: Column, spread_by: Sequence[str], copies: int | None = None, weight: Column | None = None
) -> DataFrame:
    """Left join ``rows`` with a small table on ``on``, however many rows share one key.

    The small table is computed first.  With up to ``BROADCAST_ROWS`` rows it goes to every executor, and ``rows`` stay
    where they are.  A larger one, or any if ``copies`` is given, is repeated at ``copies`` places (default: as many as a
    shuffle has partitions), over which each key's rows are dealt by a hash of ``spread_by``.  A key that holds a third of
    all rows, or NULL in most of them, is thus shuffled to many tasks.  A row of the small table counts as ``weight`` rows
    if that is given.
    """
    small = settle_compactly(small)
    if copies is None and (small.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0) <= BROADCAST_ROWS:
        return rows.join(F.broadcast(small), on, "left")
    copies = copies or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_place", F.pmod(F.xxhash64(*spread_by), F.lit(copies)))
    repeated = small.withColumn("_at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return dealt.join(repeated, on & (F.col("_place") == F.col("_at")), "left").drop("_place", "_at")
