"""Column expressions shared by the jobs (all built-in, JVM-side functions)."""

from leasefunnel.functions.scalar import (
    DISPLAY_LABELS,
    MICROS_PER_HOUR,
    concat_or_empty,
    full_name,
    hours_between,
    hours_for_mart,
    label_by_null,
    micros_between,
    normalize_null_strings,
    normalize_nulls,
    recode_column,
    recode_labels,
    weekday_name,
)

__all__ = [
    "DISPLAY_LABELS",
    "MICROS_PER_HOUR",
    "concat_or_empty",
    "full_name",
    "hours_between",
    "hours_for_mart",
    "label_by_null",
    "micros_between",
    "normalize_null_strings",
    "normalize_nulls",
    "recode_column",
    "recode_labels",
    "weekday_name",
]
