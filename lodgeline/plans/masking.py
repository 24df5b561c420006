"""Masked copies of a target, in which customers can't be recognised.

Pseudonyms depend on a secret of the caller's: equal values get equal ones in every table, layer and run
with the same secret, and nobody can compute them without it. The secret is part of Spark's query plans
while the copy is made; keep event logs of such runs as safe as the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lodgeline.sources.files import write_parquet
from lodgeline.sources.versions import Target, Version

ROUNDS = 4  # of the keyed permutation of ids
_HALF = 0xFFFFFFFF
_CUSTOMER_COLUMNS = {"name": "name", "email": "email", "customer_name": "name", "customer_email": "email"}


def _keyed_hash(secret: bytes, purpose: str, value: Column) -> Column:
    """HMAC-SHA256 of a value as hexadecimal text, with a key of its own for each purpose."""
    key = hashlib.sha256(secret + purpose.encode()).digest().ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), value.cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), F.unhex(inner)), 256)


def masked_text(secret: bytes, kind: str, value: Column) -> Column:
    """A pseudonym for a name or an email; NULL and empty text stay."""
    code = _keyed_hash(secret, kind, value)
    return F.when(value == "", value).otherwise(F.concat(code, F.lit("@masked.invalid")) if kind == "email" else F.concat(F.lit("Customer "), code))


def masked_id(secret: bytes, value: Column) -> Column:
    """A pseudonym for a 64-bit id. Ids are permuted, so no two of them ever share one."""
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(_HALF))
    for number in range(ROUNDS):
        code = F.conv(F.substring(_keyed_hash(secret, f"id {number}", right.cast("string")), 1, 8), 16, 10).cast("bigint")
        left, right = right, left.bitwiseXOR(code)
    return F.shiftleft(left, 32).bitwiseOR(right)


def mask_target(spark: SparkSession, version: Version, copy: Target, secret: bytes) -> Version:
    """Write a masked copy of all ten tables as the newest version of ``copy``; the original isn't changed."""
    layout = copy.new_layout()
    folders = {}
    for (layer, name), df in version.tables(spark).items():
        masked = {"customer_id": masked_id(secret, F.col("customer_id"))} if "customer_id" in df.columns else {}
        for column, kind in _CUSTOMER_COLUMNS.items():
            if column in df.columns and not name.startswith("hotels"):
                masked[column] = masked_text(secret, kind, F.col(column))
        path = f"{layout.root}/{layer}/{name}"
        write_parquet(df.withColumns(masked) if masked else df, path)
        folders[layer, name] = (path,)
    return copy.publish(spark, layout, folders)
