"""Date functions for the source system's ``yyyyMMdd`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_DATE_FORMAT = "yyyyMMdd"

# A source date is exactly eight ASCII digits; anything else (spaces, separators,
# other digit scripts, seven or nine digits) is malformed before parsing is tried.
EIGHT_ASCII_DIGITS = "^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = SOURCE_DATE_FORMAT) -> Column:
    """Parse a ``yyyyMMdd`` string to a date; malformed or impossible dates give NULL.

    Safe under ANSI mode: ``try_to_date`` returns NULL instead of raising, and the digit
    guard rejects strings the pattern parser would otherwise accept leniently.
    """
    c = _col(c)
    return F.when(c.rlike(EIGHT_ASCII_DIGITS), F.try_to_date(c, fmt))


def is_unparseable_date(c: Column | str, fmt: str = SOURCE_DATE_FORMAT) -> Column:
    """TRUE for a non-NULL string that is not a valid date, FALSE for a valid one, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_date(c, fmt).isNull())


def stay_days(check_in: Column | str, check_out: Column | str) -> Column:
    """Signed number of days from check-in to check-out; NULL when either is NULL."""
    return F.datediff(_col(check_out), _col(check_in))


def date_offset_format(d: Column | str, days: Column | str | int, fmt: str = SOURCE_DATE_FORMAT) -> Column:
    """Add ``days`` to a date and render it as a source-format string."""
    n = F.lit(days) if isinstance(days, int) else _col(days)
    return F.date_format(F.date_add(_col(d), n), fmt)
