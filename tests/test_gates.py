"""Gate decisions on hand-made counts, including the exact bounds."""

import pytest

from lodgeline.operators import gates
from lodgeline.plans import reconcile

COUNTS = "table_name string, source_rows bigint, staging_rows bigint, error_rows bigint"

CASES = [
    # source, staging, errors, ratio gate, error gate, verdict
    (50, 45, 5, True, True, "PASSED"),
    (50, 44, 5, False, True, "FAILED"),
    (50, 45, 6, True, False, "FAILED"),
    (10000, 8999, 1000, False, True, "FAILED"),
    (0, 0, 0, False, False, "FAILED"),
    (100, 270, 0, True, True, "PASSED"),
]


@pytest.mark.parametrize("src,stg,err,ratio_ok,err_ok,verdict", CASES)
def test_ratio_error_and_verdict(spark, src, stg, err, ratio_ok, err_ok, verdict):
    counts = spark.createDataFrame([("t", src, stg, err)], COUNTS)
    assert gates.gate_row_ratio(counts).first()["passed"] is ratio_ok
    assert gates.gate_error_rate(counts).first()["passed"] is err_ok
    v = gates.slo_verdict(counts).first()
    assert (v["ratio_passed"], v["error_passed"], v["slo"]) == (ratio_ok, err_ok, verdict)
    r = reconcile.table_report(counts).first()
    assert r["slo"] == verdict and r["unaccounted"] == src - stg - err
    if src == 0:
        assert r["row_ratio"] == 0.0 and gates.gate_row_ratio(counts).first()["observed"] is None


@pytest.mark.parametrize("n,passed,reason", [(0, False, "empty"), (39, False, "too_few"), (40, True, "ok")])
def test_min_rows(spark, n, passed, reason):
    observed = spark.createDataFrame([("hotels", n)], "table_name string, observed bigint")
    row = gates.gate_min_rows(observed, {"hotels": 40}).first()
    assert (row["passed"], row["reason"], row["threshold"]) == (passed, reason, 40)


def test_required_columns_are_case_sensitive(spark):
    required = {"hotels": ["hotel_id", "name", "city", "country_code", "star_rating"]}
    cases = {
        "missing": ["hotel_id", "name", "country_code", "star_rating"],
        "upper": ["hotel_id", "name", "CITY", "country_code", "star_rating"],
        "extra": ["star_rating", "hotel_id", "name", "city", "country_code", "note"],
    }
    for label, cols in cases.items():
        row = gates.gate_required_columns(spark, {"hotels": cols}, required).first()
        assert row["passed"] is (label == "extra")
        assert row["missing_columns"] == ([] if label == "extra" else ["city"])


def test_not_null_counts_and_enforce(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "city string")
    row = gates.gate_not_null({"hotels": df}, {"hotels": ["city"]}).first()
    assert row["null_count"] == 1 and row["passed"] is False
    with pytest.raises(gates.GateFailed):
        gates.enforce(gates.gate_not_null({"hotels": df}, {"hotels": ["city"]}), "not null")


def test_gate_log_has_every_gate_for_every_table(spark):
    counts = spark.createDataFrame([("hotels", 50, 44, 5), ("bookings", 0, 0, 0)], COUNTS)
    observed = spark.createDataFrame([("hotels", 50), ("bookings", 0)], "table_name string, observed bigint")
    required = gates.gate_required_columns(spark, {"hotels": ["city"], "bookings": ["price"]},
                                           {"hotels": ["city"], "bookings": ["price", "currency"]})
    log = gates.gate_log(gates.gate_min_rows(observed, {"hotels": 40, "bookings": 400}), required,
                         gates.gate_row_ratio(counts), gates.gate_error_rate(counts)).collect()
    assert len(log) == 8
    assert all(r["status"] == ("PASSED" if r["passed"] else "FAILED") for r in log)
    assert {(r["gate"], r["table_name"]) for r in log if not r["passed"]} == {
        ("QG1", "bookings"), ("QG2", "bookings"), ("QG3-ratio", "hotels"), ("QG3-ratio", "bookings"),
        ("QG3-error", "bookings")}
