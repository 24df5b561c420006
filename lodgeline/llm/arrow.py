"""Running the package's Arrow functions on executors that have no copy of it."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE = Path(__file__).resolve().parent.parent
_sent: set[str] = set()  # Spark applications that have the package


def send_package(spark: SparkSession) -> None:
    """Hand the package to Spark once per application; Spark takes it to every executor."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    handle, path = tempfile.mkstemp(prefix=f"{PACKAGE.name}-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(os.path.realpath(path))
    _sent.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """df.mapInArrow with the package at hand."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)
