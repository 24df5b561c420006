"""Code-to-label lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking status codes of the source system and their labels; 4 marks an invalid booking.
STATUS_LABELS = {
    1: "CONFIRMED",
    2: "CANCELLED",
    3: "PENDING",
    4: "INVALID",
}


def map_values(c: Column | str, mapping: Mapping[int, str]) -> Column:
    """Look a code up in a constant map; unknown codes and NULL give NULL.

    Built as a CASE chain so it never raises under ANSI mode and folds into codegen.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def status_label(c: Column | str = "booking_status") -> Column:
    """Label of a booking status code."""
    return map_values(c, STATUS_LABELS)
