"""Targets with versions: revisions, names, refreshes and what a failed run leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeline.jobs import targets
from lodgeline.operators.gates import GateFailed
from lodgeline.operators.multiset import multiset_changes
from lodgeline.operators.revise import changed_keys, revised
from lodgeline.plans import upkeep
from lodgeline.sources import layers
from lodgeline.sources.files import read_source, source_path, write_parquet
from lodgeline.sources.versions import Target
from lodgeline.streaming.landing import LANDING_SCHEMA
from lodgeline.tables import SPECS, TABLE_ORDER
from tests.compare import normalized_rows

FEW = {t: 1 for t in TABLE_ORDER}


def _contents(spark, version):
    return {table: normalized_rows(df.drop("error_timestamp").collect()) for table, df in version.tables(spark).items()}


def _sources(folder):
    return {t: source_path(folder, t) for t in TABLE_ORDER}


def _corrected(spark, folder, scratch, tables=TABLE_ORDER, more=None):
    """Sources after the corrections of some tables, in a folder of their own."""
    for table in TABLE_ORDER:
        rows = read_source(spark, folder, table)
        if table in tables:
            rows = revised(rows, read_source(spark, folder, targets.CHANGES[table]), SPECS[table].key)
        if more is not None and table == "bookings":
            rows = rows.unionByName(more)
        write_parquet(rows, source_path(f"{scratch}/corrected", table))
    return _sources(f"{scratch}/corrected")


def test_second_migration_equals_one_into_an_empty_target(spark, sf0001, scratch):
    target, other = Target(f"{scratch}/a"), Target(f"{scratch}/b")
    upkeep.migrate_into(spark, _sources(sf0001), target, min_rows=FEW)
    first = target.current(spark)
    sources = _corrected(spark, sf0001, scratch)
    upkeep.migrate_into(spark, sources, target, min_rows=FEW)
    upkeep.migrate_into(spark, sources, other, min_rows=FEW)
    second = target.current(spark)
    before, after = _contents(spark, first), _contents(spark, second)
    assert after == _contents(spark, other.current(spark)) and second.number == 2
    from collections import Counter
    found = upkeep.version_changes(spark, first, second).collect()
    assert len(found) == 10
    for row in found:
        table = row.layer, row.table_name + "_errors" * (row.layer == "quarantine")
        one, two = Counter(before[table]), Counter(after[table])
        assert tuple(row)[2:] == (one.total(), two.total(), (one - two).total(), (two - one).total())


def test_failed_run_changes_neither_target_nor_names(spark, sf0001, scratch, monkeypatch):
    target = Target(f"{scratch}/a")
    upkeep.migrate_into(spark, _sources(sf0001), target, "kept_", min_rows=FEW)
    names = [f"kept_{layer}.{name}" for layer, name in target.current(spark).folders]
    before = {name: spark.table(name).count() for name in names}
    sources = _corrected(spark, sf0001, scratch)

    def unchanged():
        return target.current(spark).number == 1 and {name: spark.table(name).count() for name in names} == before

    with pytest.raises(GateFailed):
        upkeep.migrate_into(spark, sources, target, "kept_", min_rows={"bookings": 10**9})
    assert unchanged()
    show, calls = layers._show, []

    def break_down(session, name, query):
        calls.append(name)
        if len(calls) == 5:
            raise RuntimeError("catalog is gone")  # made up for the test
        show(session, name, query)

    monkeypatch.setattr(layers, "_show", break_down)
    with pytest.raises(RuntimeError):
        upkeep.migrate_into(spark, sources, target, "kept_", min_rows=FEW)
    assert unchanged() and len(calls) == 15
    monkeypatch.undo()
    upkeep.migrate_into(spark, sources, target, "kept_", min_rows=FEW)
    assert {n: spark.table(n).count() for n in names} == {
        f"kept_{layer}.{name}": df.count() for (layer, name), df in target.current(spark).tables(spark).items()} != before


def test_columns_read_by_name(spark, sf001, scratch):
    rows = targets.migrate_named_target(spark, sf001, f"{scratch}/named", "seen_").collect()
    assert len({(r.layer, r.table_name) for r in rows}) == 10 and {r.data_type for r in rows} == {
        "bigint", "int", "double", "string", "date", "timestamp"}
    for row in rows:
        if row.layer == "raw":
            source = read_source(spark, sf001, row.table_name)
            assert (row.n_rows, row.n_nulls) == (source.count(), source.filter(F.col(row.column_name).isNull()).count())


def _land(spark, folder, name, rows):
    landed = rows.select(F.lit(name).alias("file_name"), F.lit(dt.datetime(2024, 6, 1)).alias("landed_at"), "*")
    landed.select(LANDING_SCHEMA.names).coalesce(1).write.parquet(f"{folder}/{name}")


def test_refresh_equals_a_migration_of_the_updated_sources(spark, sf0001, scratch):
    target, other = Target(f"{scratch}/a"), Target(f"{scratch}/b")
    upkeep.migrate_into(spark, _sources(sf0001), target, min_rows=FEW)
    changes = {t: read_source(spark, sf0001, targets.CHANGES[t]) for t in ("hotels", "customers")}
    new = read_source(spark, sf0001, "booking_landings").select(SPECS["bookings"].raw_schema.names)
    parts = new.filter("booking_id % 2 = 0"), new.filter("booking_id % 2 = 1")
    _land(spark, f"{scratch}/in", "one", parts[0])
    first = upkeep.refresh(spark, target, {"hotels": changes["hotels"]}, f"{scratch}/in")
    _land(spark, f"{scratch}/in", "two", parts[1])
    upkeep.refresh(spark, target, {}, f"{scratch}/in")
    last = upkeep.refresh(spark, target, changes, f"{scratch}/in", database_prefix="fresh_")
    upkeep.migrate_into(spark, _corrected(spark, sf0001, scratch, ("hotels", "customers"), new), other, min_rows=FEW)
    assert _contents(spark, last) == _contents(spark, other.current(spark))
    assert spark.table("fresh_raw.bookings").count() == last.read(spark, "raw", "bookings").count()
    assert upkeep.refresh(spark, target, changes, f"{scratch}/in") == last and first.number == 2 and last.number == 4
    report = {r.table_name: r for r in upkeep.report_now(spark, last).collect()}
    assert report["bookings"].source_rows == spark.table("fresh_raw.bookings").count()
    with pytest.raises(ValueError):
        upkeep.refresh(spark, Target(f"{scratch}/none"), changes)


def test_unloaded_files_leave_every_layer(spark, sf0001, scratch):
    target, other = Target(f"{scratch}/a"), Target(f"{scratch}/b")
    upkeep.migrate_into(spark, _sources(sf0001), target, min_rows=FEW)
    rows = read_source(spark, sf0001, "booking_landings").select(SPECS["bookings"].raw_schema.names)
    parts = rows.filter("booking_id % 2 = 0"), rows.filter("booking_id % 2 = 1")
    for name, part in (("one", parts[0]), ("second-one", parts[0]), ("two", parts[1])):
        _land(spark, f"{scratch}/in", name, part)
    doubled = upkeep.refresh(spark, target, {}, f"{scratch}/in")
    single = upkeep.unload(spark, target)
    upkeep.migrate_into(spark, _corrected(spark, sf0001, scratch, (), rows), other, min_rows=FEW)
    assert _contents(spark, single) == _contents(spark, other.current(spark)) != _contents(spark, doubled)
    assert upkeep.unload(spark, target) == single == upkeep.refresh(spark, target, {}, f"{scratch}/in")
    last = upkeep.unload(spark, target, spark.createDataFrame([("one",), ("two",), ("unknown",)], "file_name string"))
    first = Target(f"{scratch}/c")
    upkeep.migrate_into(spark, _sources(sf0001), first, min_rows=FEW)
    assert _contents(spark, last) == _contents(spark, first.current(spark))


def test_unloading_rewrites_only_what_landed(spark, sf0001, scratch):
    target, other = Target(f"{scratch}/a"), Target(f"{scratch}/b")
    upkeep.migrate_into(spark, _sources(sf0001), target, min_rows=FEW)
    rows = read_source(spark, sf0001, "booking_landings").select(SPECS["bookings"].raw_schema.names)
    for name in ("one", "second-one"):
        _land(spark, f"{scratch}/in", name, rows)
    # The changed hotels have the analytics table written as one, so there the files' bookings are joined again.
    doubled = upkeep.refresh(spark, target, {"hotels": read_source(spark, sf0001, "hotel_changes")}, f"{scratch}/in")
    single = upkeep.unload(spark, target)
    for table in upkeep.BOOKINGS_TABLES:
        assert single.folders[table][0] == doubled.folders[table][0] and single.folders[table][1] != doubled.folders[table][1]
    upkeep.migrate_into(spark, _corrected(spark, sf0001, scratch, ("hotels",), rows), other, min_rows=FEW)
    contents = [_contents(spark, version) for version in (doubled, single, other.current(spark))]
    assert contents[1] == contents[2]
    for row in upkeep.version_changes(spark, doubled, single).collect():
        table = row.layer, row.table_name + "_errors" * (row.layer == "quarantine")
        assert (row.rows_first, row.rows_second) == (len(contents[0][table]), len(contents[1][table]))
        assert (row.rows_removed, row.rows_added) == (row.rows_first - row.rows_second, 0)


def test_revisions_of_odd_rows(spark):
    schema = "k long, v string, x double"
    base = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (2, "a", float("nan")), (3, "", None), (4, "b", 0.0)], schema)
    changes = spark.createDataFrame([(1, None, 1.0), (2, "a", float("nan")), (3, None, None), (5, "new", None)], schema)
    assert {r.k for r in changed_keys(base, changes, "k").collect()} == {1, 3, 5}
    after = revised(base, changes, "k")
    assert sorted(r.k for r in after.collect()) == [1, 2, 3, 4, 5]
    assert tuple(multiset_changes(base, after).first()) == (5, 5, 2, 2)
    assert tuple(multiset_changes(base.limit(0), base.limit(0)).first()) == (0, 0, 0, 0)


def test_bookings_taken_in_several_runs(spark, sf001):
    from lodgeline.plans.reports import first_landings, latest_bookings

    landed = read_source(spark, sf001, "booking_landings")
    state = read_source(spark, sf001, "bookings").withColumn("landed_at", F.lit(None).cast("timestamp"))
    middle = landed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early = landed.filter(F.col("landed_at") <= middle)
    for part, taken in ((early, None), (landed.filter(F.col("landed_at") > middle), early)):
        state = latest_bookings(state, first_landings(part, taken))
    assert normalized_rows(state.collect()) == normalized_rows(targets.bookings_latest(spark, sf001).collect())
