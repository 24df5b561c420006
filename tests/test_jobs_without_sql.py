"""Jobs whose results carry run-time values (instants, wall times, paths), checked apart from them."""

import datetime as dt
import os

from lodgeline import jobs
from lodgeline.jobs import operators
from lodgeline.jobs.expected import expected_sql
from lodgeline.sources.files import read_source
from tests.compare import assert_same, duckdb_for


def _start():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def test_split_metrics(spark, sf001):
    out = {r["table_name"]: r for r in jobs.split_metrics(spark, sf001).collect()}
    summary = {r["table_name"]: r for r in jobs.routing_summary(spark, sf001).collect()}
    for t, r in out.items():
        s = summary[t]
        assert (r["input_rows"], r["clean_rows"], r["error_rows"]) == (s["input_rows"], s["clean_rows"],
                                                                       s["error_records"])
        assert r["elapsed_seconds"] > 0
    assert set(out) == {"hotels", "customers", "bookings"}


def test_tag_errors_and_write_quarantine(spark, sf001):
    con = duckdb_for(sf001)
    start = _start()
    tagged = operators.tag_errors(spark, sf001)
    assert tagged.select("error_timestamp").distinct().count() == 1
    assert tagged.filter(tagged.error_timestamp < start).count() == 0
    assert_same(tagged.drop("error_timestamp"), con,
                expected_sql("reject_first_match").replace(
                    "WHERE booking_status = 4 OR (booking_status IS NOT NULL AND price IS NULL)",
                    "WHERE booking_status = 4"))
    written = operators.write_quarantine(spark, sf001)
    assert written.select("error_timestamp").distinct().count() == 1
    assert written.count() == jobs.bookings_errors(spark, sf001).count()


def test_rejection_time(spark, sf001):
    start = _start()
    rows = operators.rejection_time(spark, sf001).collect()
    assert len({r["error_timestamp"] for r in rows}) == 1 and rows[0]["error_timestamp"] >= start
    summary = {r["table_name"]: r["error_records"] for r in jobs.routing_summary(spark, sf001).collect()}
    assert {r["table_name"]: r["error_records"] for r in rows} == summary


def test_gate_source_exists_and_gate_log(spark, sf001, scratch):
    rows = [tuple(r) for r in jobs.gate_source_exists(spark, sf001).collect()]
    assert rows == [(t, os.path.join(sf001, f"{t}.parquet"), True) for t in ("hotels", "customers", "bookings")]
    assert [tuple(r) for r in jobs.gate_source_exists(spark, scratch).collect()] == [
        (t, os.path.join(scratch, f"{t}.parquet"), False) for t in ("hotels", "customers", "bookings")]
    log = jobs.gate_log(spark, sf001).collect()
    assert len(log) == 12 and {r["gate"] for r in log} == {"QG1", "QG2", "QG3-ratio", "QG3-error"}
    ratio = {r["table_name"]: r["passed"] for r in jobs.gate_row_ratio(spark, sf001).collect()}
    assert {r["table_name"]: r["passed"] for r in log if r["gate"] == "QG3-ratio"} == ratio
    assert all(r["status"] == ("PASSED" if r["passed"] else "FAILED") and r["message"] for r in log)


def test_gates_answer_for_broken_sources(spark, sf001, scratch):
    """Hotels are missing, customers lack a column, bookings are a folder without files."""
    read_source(spark, sf001, "customers").drop("email").write.parquet(f"{scratch}/customers.parquet")
    os.makedirs(f"{scratch}/bookings.parquet")
    log = {(r.gate, r.table_name): r for r in jobs.gate_log(spark, scratch).collect()}
    assert len(log) == 12 and [key for key, r in log.items() if r.passed] == [("QG1", "customers")]
    assert all(r.message and r.status == ("PASSED" if r.passed else "FAILED") for r in log.values())
    rows = {r.table_name: (r.observed, r.passed, r.reason) for r in jobs.gate_min_rows(spark, scratch).collect()}
    assert rows == {"hotels": (None, False, "missing"), "customers": (5481, True, "ok"), "bookings": (0, False, "empty")}
    os.makedirs(f"{scratch}/empty/hotels.parquet")
    assert [tuple(r) for r in jobs.ingest_raw(spark, f"{scratch}/empty").collect()] == [("hotels", 0, 40, False, "empty")]
