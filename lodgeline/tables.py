"""The three source tables as configuration: schemas, rules, conversions and gates.

The cleaning code is table-agnostic; everything specific to hotels, customers and
bookings lives in the :class:`TableSpec` objects below.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.dates import parse_date, stay_days
from lodgeline.functions.labels import status_label
from lodgeline.functions.numbers import cast_int
from lodgeline.operators.rules import MODE_ALL, MODE_FIRST, Rule, reject_null, reject_sentinel, reject_unparseable


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    return T.StructType([T.StructField(name, _TYPES[typ], True)
                         for name, typ in (part.split() for part in ddl.split(","))])


ERROR_COLUMNS = "error_reason string, error_timestamp timestamp"


@dataclass(frozen=True)
class TableSpec:
    """Everything the engine needs to know about one source table."""

    name: str
    key: str
    raw_schema: T.StructType
    clean_schema: T.StructType
    error_schema: T.StructType
    required: tuple[str, ...]
    min_rows: int
    mode: str
    rules: tuple[Rule, ...]
    unrouted_reason: str
    clean_projection: Callable[[], list[Column]]
    error_extras: Callable[[], list[Column]] = field(default=lambda: [])
    not_null: tuple[str, ...] = ()

    @property
    def error_table(self) -> str:
        return f"{self.name}_errors"


HOTELS_RAW = _schema("hotel_id bigint, name string, city string, country_code int, star_rating int")
CUSTOMERS_RAW = _schema("customer_id bigint, name string, email string, signup_date string")
BOOKINGS_RAW = _schema(
    "booking_id bigint, customer_id bigint, hotel_id bigint, check_in string, check_out string, "
    "price double, currency string, booking_status int")

HOTELS = TableSpec(
    name="hotels",
    key="hotel_id",
    raw_schema=HOTELS_RAW,
    clean_schema=_schema("hotel_id bigint, name string, city string, country_code int, star_rating int"),
    error_schema=_schema(
        "hotel_id bigint, name string, city string, country_code int, star_rating int, " + ERROR_COLUMNS),
    required=("hotel_id", "name", "city", "country_code", "star_rating"),
    min_rows=40,
    mode=MODE_ALL,
    rules=(reject_null("city", "null_city"), reject_sentinel("star_rating", 0, "invalid_star_rating")),
    unrouted_reason="null_star_rating",
    clean_projection=lambda: [
        F.col("hotel_id").cast("bigint"), F.col("name"), F.col("city"),
        cast_int("country_code").alias("country_code"), F.col("star_rating").cast("int")],
    not_null=("city",),
)

CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    raw_schema=CUSTOMERS_RAW,
    clean_schema=_schema("customer_id bigint, name string, email string, signup_date date"),
    error_schema=_schema("customer_id bigint, name string, email string, signup_date string, " + ERROR_COLUMNS),
    required=("customer_id", "name", "email", "signup_date"),
    min_rows=150,
    mode=MODE_ALL,
    rules=(reject_null("email", "null_email"), reject_unparseable("signup_date", "invalid_date_format")),
    unrouted_reason="null_signup_date",
    clean_projection=lambda: [
        F.col("customer_id").cast("bigint"), F.col("name"), F.col("email"),
        parse_date("signup_date").alias("signup_date")],
    not_null=("email",),
)

BOOKINGS = TableSpec(
    name="bookings",
    key="booking_id",
    raw_schema=BOOKINGS_RAW,
    clean_schema=_schema(
        "booking_id bigint, customer_id bigint, hotel_id bigint, check_in date, check_out date, "
        "price double, currency string, status_label string, stay_duration int"),
    error_schema=_schema(
        "booking_id bigint, customer_id bigint, hotel_id bigint, check_in string, check_out string, "
        "price double, currency string, booking_status int, status_label string, " + ERROR_COLUMNS),
    required=("booking_id", "customer_id", "hotel_id", "check_in", "check_out", "price", "currency",
              "booking_status"),
    min_rows=400,
    mode=MODE_FIRST,
    rules=(reject_sentinel("booking_status", 4, "invalid_status"), reject_null("price", "null_price")),
    unrouted_reason="null_status",
    clean_projection=lambda: [
        F.col("booking_id").cast("bigint"), F.col("customer_id").cast("bigint"), F.col("hotel_id").cast("bigint"),
        parse_date("check_in").alias("check_in"), parse_date("check_out").alias("check_out"),
        F.col("price").cast("double"), F.col("currency"), status_label("booking_status").alias("status_label"),
        stay_days(parse_date("check_in"), parse_date("check_out")).alias("stay_duration")],
    error_extras=lambda: [status_label("booking_status").alias("status_label")],
    not_null=("price",),
)

SPECS = {s.name: s for s in (HOTELS, CUSTOMERS, BOOKINGS)}
TABLE_ORDER = ("hotels", "customers", "bookings")

ENRICHED_SCHEMA = _schema(
    "booking_id bigint, check_in date, check_out date, stay_duration int, price double, currency string, "
    "status_label string, customer_id bigint, customer_name string, customer_email string, "
    "customer_signup_date date, hotel_id bigint, hotel_name string, hotel_city string, "
    "hotel_country_code int, hotel_star_rating int")


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SPECS)}") from None
