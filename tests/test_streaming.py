"""The landing stream on hand-made landing files: once per name, restart, batching."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from lodgeline.streaming import landing

T0 = dt.datetime(2024, 6, 10, 8, 0, 0)


def booking(i, status=1, price=100.0):
    return (i, 1, 10001, "20240601", "20240603", price, "USD", status)


def write_landing_file(spark, root, name, landed_at, rows):
    data = [(name, landed_at) + r for r in rows]
    folder = os.path.join(root, name)
    spark.createDataFrame(data, landing.LANDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
    epoch = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
    for dirpath, _, files in os.walk(folder):
        for f in files:
            os.utime(os.path.join(dirpath, f), (epoch, epoch))


def counts_by_file(df):
    return {r[0]: r[1] for r in df.groupBy("file_name").count().collect()}


def test_each_name_once_restart_and_empty_rerun(spark, scratch):
    land, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    base = spark.createDataFrame([booking(1), booking(2)], landing.BOOKINGS.raw_schema)
    write_landing_file(spark, land, "a.parquet", T0, [booking(10), booking(10), booking(11, 4)])
    write_landing_file(spark, land, "b.parquet", T0 + dt.timedelta(hours=1), [booking(12, None)])
    args = (land, f"{run}/raw", f"{run}/ckpt", f"{run}/ledger")
    out = landing.load_incremental(spark, base, *args, max_files_per_trigger=1)
    assert counts_by_file(out) == {None: 2, "a.parquet": 3, "b.parquet": 1}
    # The same name arrives again later with other rows; a copy arrives under a new name.
    write_landing_file(spark, os.path.join(land, "again"), "a.parquet", T0 + dt.timedelta(days=1), [booking(99)])
    write_landing_file(spark, land, "a-copy.parquet", T0 + dt.timedelta(days=2),
                       [booking(10), booking(10), booking(11, 4)])
    time.sleep(0.01)
    out = landing.load_incremental(spark.newSession(), base, *args, max_files_per_trigger=1)
    assert counts_by_file(out) == {None: 2, "a.parquet": 3, "b.parquet": 1, "a-copy.parquet": 3}
    again = landing.load_incremental(spark, base, *args)
    assert again.count() == out.count()
    audit = {r["file_name"]: (r["rows_loaded"], r["status"]) for r in landing.load_audit(spark, f"{run}/ledger").collect()}
    assert audit == {"a.parquet": (3, "LOADED"), "b.parquet": (1, "LOADED"), "a-copy.parquet": (3, "LOADED")}


def test_stream_outputs_do_not_depend_on_batching(spark, scratch, sf0001):
    land = os.path.join(scratch, "landing")
    for i in range(4):
        write_landing_file(spark, land, f"f{i}.parquet", T0 + dt.timedelta(hours=i),
                           [booking(100 + i), booking(200 + i, 4), booking(300 + i, 2, None), booking(400 + i, None)])
    results = []
    for per_batch in (1, 64):
        run = os.path.join(scratch, f"run{per_batch}")
        t = landing.LandingTargets(ledger=f"{run}/ledger", clean=f"{run}/clean", errors=f"{run}/errors",
                                   metrics=f"{run}/metrics")
        batches = landing.run_landing_stream(spark, land, f"{run}/ckpt", t, max_files_per_trigger=per_batch)
        metrics = landing.read_folder(spark, t.metrics, landing.METRICS_SCHEMA).orderBy("file_name").collect()
        clean = landing.read_folder(spark, t.clean, "file_name string, booking_id bigint").count()
        errors = landing.read_folder(spark, t.errors, "file_name string, error_reason string")
        results.append(([tuple(r) for r in metrics], clean, sorted(r[0] for r in errors.select("error_reason").collect())))
        assert batches >= (4 if per_batch == 1 else 1)
    assert results[0] == results[1]
    metrics, clean, reasons = results[0]
    assert clean == 4 and reasons == ["invalid_status"] * 4 + ["null_price"] * 4
    assert all(m[2:] == (4, 1, 1, 1, 1) for m in metrics)


def test_many_small_files_are_one_batch(spark, scratch):
    files = spark.range(0, 70, 1, 70).select(F.concat(F.lit("f"), F.col("id")).alias("file_name"), F.lit(T0).alias("landed_at"),
                                             F.col("id").alias("booking_id"))
    files.write.parquet(f"{scratch}/landing")
    t = landing.LandingTargets(ledger=f"{scratch}/ledger", raw=f"{scratch}/raw")
    assert landing.run_landing_stream(spark, f"{scratch}/landing", f"{scratch}/ckpt", t) == 1
    assert counts_by_file(landing.read_folder(spark, t.raw, landing.RAW_WITH_FILE_SCHEMA)) == {f"f{i}": 1 for i in range(70)}


def test_crash_after_writes_before_commit_loads_each_file_once(spark, scratch, monkeypatch):
    land, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    for i in range(3):
        write_landing_file(spark, land, f"f{i}.parquet", T0 + dt.timedelta(hours=i), [booking(10 * i), booking(10 * i)])
    real = landing.process_landing_batch
    crashed = []

    def crash_once(batch, batch_id, targets, broadcast_hotels=True):
        real(batch, batch_id, targets, broadcast_hotels)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss of the application after the batch was written")

    monkeypatch.setattr(landing, "process_landing_batch", crash_once)
    args = (land, f"{run}/raw", f"{run}/ckpt", f"{run}/ledger")
    try:
        landing.load_incremental(spark, None, *args, max_files_per_trigger=1)
    except Exception:
        pass
    assert crashed == [1]
    out = landing.load_incremental(spark.newSession(), None, *args, max_files_per_trigger=1)
    assert counts_by_file(out) == {"f0.parquet": 2, "f1.parquet": 2, "f2.parquet": 2}


def test_names_of_many_batches_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "SPAN", 3)
    ledger = f"{scratch}/ledger"
    for batch_id in range(30):
        spans = landing.spans_before(batch_id)
        assert [i for first, width in spans for i in range(first, first + width)] == list(range(batch_id))
        assert len(spans) <= 2 * 4
        if batch_id in (0, 1, 8, 9, 29):
            names = {r.file_name for r in landing.loaded_names(spark, ledger, spans).collect()}
            assert names == {f"f{i}" for i in range(batch_id) if i != 4}
        if batch_id != 4:  # a batch that recorded nothing
            spark.createDataFrame([(f"f{batch_id}", T0, 1, "LOADED", batch_id)], landing.LEDGER_SCHEMA).coalesce(1).write.parquet(
                landing.batch_folder(ledger, batch_id))


def test_a_name_loaded_many_batches_ago_is_not_loaded_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "SPAN", 2)
    land, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    for i in range(5):
        write_landing_file(spark, land, f"f{i}.parquet", T0 + dt.timedelta(hours=i), [booking(i)])
    args = (land, f"{run}/raw", f"{run}/ckpt", f"{run}/ledger")
    landing.load_incremental(spark, None, *args, max_files_per_trigger=1)
    for i in range(6):
        write_landing_file(spark, f"{land}/again", f"f{i}.parquet", T0 + dt.timedelta(days=1 + i), [booking(90), booking(91)])
    out = landing.load_incremental(spark, None, *args, max_files_per_trigger=2)
    assert counts_by_file(out) == {f"f{i}.parquet": 1 for i in range(5)} | {"f5.parquet": 2}
