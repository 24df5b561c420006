"""Targets whose tables are replaced all at once.

Every finished run adds a version to its target: a list of the folders that hold each of the ten
tables. The list is written as one file after everything else, so readers see either the version
before or the whole new one, and a run that fails changes nothing. Folders are never written twice;
tables of which only a part changed share folders with the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.sources.files import path_exists
from lodgeline.sources.layers import LAYERS, Layout, declared_tables, switch_names

VERSION_SCHEMA = "version bigint, run string, layer string, table_name string, position int, folder string"

Table = tuple[str, str]  # layer and name


def table_schemas() -> dict[Table, object]:
    return {(t.layer, t.table_name): t.schema for t in declared_tables(Layout(""))}


@dataclass(frozen=True)
class Version:
    """One state of a target. ``layout`` belongs to the run that made it and holds its reports."""

    number: int
    layout: Layout
    folders: Mapping[Table, tuple[str, ...]]

    def read(self, spark: SparkSession, layer: str, table_name: str) -> DataFrame:
        """The rows of a table; fails if one of its folders is gone."""
        return spark.read.schema(table_schemas()[layer, table_name]).parquet(*self.folders[layer, table_name])

    def tables(self, spark: SparkSession) -> dict[Table, DataFrame]:
        return {table: self.read(spark, *table) for table in self.folders}


def written_folders(layout: Layout) -> dict[Table, tuple[str, ...]]:
    """The tables of a run that wrote each of them to its own folder."""
    return {(t.layer, t.table_name): (t.location,) for t in declared_tables(layout)}


@dataclass(frozen=True)
class Target:
    """A folder that keeps the versions of one migration."""

    root: str

    @property
    def _list(self) -> str:
        return f"{self.root}/_versions"

    def new_layout(self) -> Layout:
        """Unused locations for a run."""
        return Layout(f"{self.root}/runs/{uuid.uuid4().hex}")

    def current(self, spark: SparkSession) -> Version | None:
        """The newest version, None if no run has finished.

        A folder into which ``migrate`` wrote directly counts as a target with one version.
        """
        if not path_exists(spark, self._list):
            plain = Layout(self.root)
            return Version(0, plain, written_folders(plain)) if path_exists(spark, plain.analytics()) else None
        rows = spark.read.schema(VERSION_SCHEMA).parquet(self._list)
        newest = rows.agg(F.max(F.struct("version", "run")).alias("newest")).first()["newest"]
        folders: dict[Table, list[str]] = {}
        for row in rows.filter((F.col("version") == newest.version) & (F.col("run") == newest.run)).orderBy("position").collect():
            folders.setdefault((row.layer, row.table_name), []).append(row.folder)
        return Version(newest.version, Layout(newest.run), {table: tuple(paths) for table, paths in folders.items()})

    def publish(self, spark: SparkSession, layout: Layout, folders: Mapping[Table, tuple[str, ...]] | None = None,
                database_prefix: str | None = None) -> Version:
        """Make what a run wrote the newest version.

        With ``database_prefix`` the names ``<prefix><layer>.<table>`` show it too; if that fails, all of them
        show what they did before, and so does the target.
        """
        before = self.current(spark)
        version = Version(before.number + 1 if before else 1, layout, folders or written_folders(layout))
        rows = [(version.number, layout.root, *table, position, folder)
                for table, paths in version.folders.items() for position, folder in enumerate(paths)]

        def add() -> None:
            spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self._list)

        if database_prefix is None:
            add()
        else:
            databases = {f"{database_prefix}{layer}": f"{self.root}/_catalog/{database_prefix}{layer}.db" for layer in LAYERS}
            switch_names(spark, databases, {f"`{database_prefix}{layer}`.`{name}`": self._query(version, (layer, name))
                                            for layer, name in version.folders}, then=add)
        return version

    @staticmethod
    def _query(version: Version, table: Table) -> str:
        paths = version.folders[table]
        # Folders of one table may hold further columns, such as the name of the landed file.
        columns = "*" if len(paths) == 1 else ", ".join(f"`{c}`" for c in table_schemas()[table].names)
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in paths)
