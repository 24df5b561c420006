"""Scalar column functions: built-in Spark expressions only, so they stay in codegen."""

from lodgeline.functions.dates import date_offset_format, is_unparseable_date, parse_date, stay_days
from lodgeline.functions.labels import STATUS_LABELS, map_values, status_label
from lodgeline.functions.numbers import cast_int, ratio_or_null, rejection_time, safe_ratio

__all__ = [
    "STATUS_LABELS",
    "cast_int",
    "date_offset_format",
    "is_unparseable_date",
    "map_values",
    "parse_date",
    "ratio_or_null",
    "rejection_time",
    "safe_ratio",
    "stay_days",
    "status_label",
]
