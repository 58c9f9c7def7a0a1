"""Scalar column functions: durations, labels, names and NULL clean-up.

All of them compose built-in ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; no Python UDF is involved.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasefunnel.schemas import HOURS

MICROS_PER_HOUR = 3_600_000_000

# Display labels of the stored lead codes, as the dashboards show them.
DISPLAY_LABELS: dict[str, str] = {
    "hypermarket": "Hypermarket",
    "all": "All",
    "mini_supermarket": "Mini_Supermarket",
    "supermarket": "Supermarket",
    "cpfm": "CPFM",
    "employee": "Employee",
    "tenant": "Tenant",
}

# Placeholder strings that stand for a missing value in the marts.
NULL_PLACEHOLDERS: tuple[str, ...] = ("NaN", "NaT")

# Mart hour columns are DECIMAL(10,6): magnitudes from 10,000 hours on do not fit.
HOURS_LIMIT = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed wall-clock microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def hours_for_mart(start: Column | str, end: Column | str, on_overflow: str = "null") -> Column:
    """Hours from ``start`` to ``end`` rounded half-up to six decimals as DECIMAL(10,6).

    The rounding is exact: a micro-hour is 3,600 microseconds, so the value is
    the integer microsecond difference divided by 3,600 and rounded half-up.
    Values of 10,000 hours or more in magnitude become NULL
    (``on_overflow="null"``) or raise (``on_overflow="error"``).
    """
    micro_hours = F.round(micros_between(start, end).cast("decimal(20,0)") / F.lit(3600), 0)
    fits = F.abs(micro_hours) < F.lit(HOURS_LIMIT * 1_000_000)
    value = (micro_hours / F.lit(1_000_000)).cast(HOURS)
    if on_overflow == "null":
        return F.when(fits, value)
    if on_overflow == "error":
        return F.when(fits | micro_hours.isNull(), value).otherwise(
            F.raise_error(F.lit("hour value does not fit DECIMAL(10,6)")).cast(HOURS)
        )
    raise ValueError(f"on_overflow must be 'null' or 'error', not {on_overflow!r}")


def hours_overflow(start: Column | str, end: Column | str) -> Column:
    """True where ``hours_for_mart`` turns a non-NULL duration into NULL for being too large."""
    micro_hours = F.round(micros_between(start, end).cast("decimal(20,0)") / F.lit(3600), 0)
    return F.coalesce(F.abs(micro_hours) >= F.lit(HOURS_LIMIT * 1_000_000), F.lit(False))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name (``Monday`` … ``Sunday``) of a timestamp's calendar date."""
    return F.date_format(_col(ts), "EEEE")


def label_by_null(c: Column | str, if_null: str, otherwise: str) -> Column:
    """Two-way label from whether a value is present."""
    return F.when(_col(c).isNull(), F.lit(if_null)).otherwise(F.lit(otherwise))


def concat_or_empty(*cols: Column | str) -> Column:
    """Concatenate with no separator, treating NULL as the empty string."""
    return F.concat_ws("", *[_col(c) for c in cols])


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first`` + one space + ``last``, exactly as stored; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def recode_column(c: Column | str, labels: Mapping[str, str] = DISPLAY_LABELS) -> Column:
    """Replace a whole value by its display label; exact, case-sensitive match, others unchanged."""
    c = _col(c)
    expr = None
    for stored, shown in labels.items():
        expr = (F.when(c == F.lit(stored), F.lit(shown)) if expr is None else expr.when(c == F.lit(stored), F.lit(shown)))
    return c if expr is None else expr.otherwise(c)


def recode_labels(df: DataFrame, columns: Iterable[str], labels: Mapping[str, str] = DISPLAY_LABELS) -> DataFrame:
    """Apply ``recode_column`` to each of ``columns``."""
    return df.withColumns({name: recode_column(name, labels) for name in columns})


def normalize_null_strings(c: Column | str, placeholders: Iterable[str] = NULL_PLACEHOLDERS) -> Column:
    """NULL where the value is exactly one of the placeholder strings."""
    c = _col(c)
    return F.when(c.isin(list(placeholders)), F.lit(None).cast("string")).otherwise(c)


def normalize_nulls(df: DataFrame, placeholders: Iterable[str] = NULL_PLACEHOLDERS) -> DataFrame:
    """Turn the placeholder strings ``NaN`` and ``NaT`` into NULL in every string column."""
    placeholders = list(placeholders)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    return df.withColumns({name: normalize_null_strings(name, placeholders) for name in strings})
