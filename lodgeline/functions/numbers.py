"""Numeric helpers: casts, ratios and the rejection instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_int(c: Column | str) -> Column:
    """Cast to int, NULL where the value does not fit, instead of raising under ANSI mode."""
    return _col(c).try_cast("int")


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    return F.coalesce(ratio_or_null(numerator, denominator), F.lit(0.0))


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def rejection_time(run_ts: dt.datetime | None = None) -> Column:
    """The instant shared by every quarantine record of one run, fixed on the driver."""
    return F.lit(run_ts or now_utc()).cast("timestamp")
