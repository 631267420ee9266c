"""Lab results arriving as a stream, and their daily counts by arrival time. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from cohortml.streaming import jobs as J

COLUMNS = [
    "result_id", "patient_id", "result_ts", "encounter_id", "order_code", "specimen", "status", "lab_name",
    "result_text", "panel", "loinc_code", "units", "ref_low", "ref_high", "value", "received_at",
]
SCHEMA = ", ".join(f"{c} {'bigint' if c == 'result_id' else 'timestamp' if c == 'received_at' else 'string'}" for c in COLUMNS)


def _rows(*results):
    """Rows from (id, day of the result, day of arrival), counted from 1 January 2014."""
    day = lambda n: dt.datetime(2014, 1, 1, 12) + dt.timedelta(days=n)
    out = []
    for key, taken, arrived in results:
        row = dict.fromkeys(COLUMNS) | {
            "result_id": key, "patient_id": "p", "result_ts": day(taken).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "lab_name": "sodium", "value": "1", "received_at": day(arrived),
        }
        out.append(tuple(row[c] for c in COLUMNS))
    return out


def _run(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/source")
        J.start_lab_window_counts(stream, f"{folder}/out", f"{folder}/checkpoint", available_now=True).awaitTermination()
    found = J.window_counts_at_end(spark, f"{folder}/out").collect()
    return {(r.window_start - dt.datetime(2014, 1, 1)).days: r.n for r in found}


def test_a_result_dated_in_the_future_closes_no_other_day(spark, scratch_dir):
    batches = [_rows((1, 0, 0), (2, 700, 0)), _rows((3, 0, 5), (4, 1, 6), (3, 0, 7))]
    assert _run(spark, scratch_dir, batches) == {0: 2, 1: 1, 700: 1}


def test_days_are_emitted_once_and_late_rows_are_left_out(spark, scratch_dir):
    batches = [_rows((1, 0, 0)), _rows((2, 0, 20), (3, 40, 40)), _rows((4, 0, 41), (1, 0, 42))]
    assert _run(spark, scratch_dir, batches) == {0: 2, 40: 1}
    emitted = J.read_table(spark, f"{scratch_dir}/out", "windows").collect()
    assert [(r.batch_id, r.n) for r in emitted] == [(1, 2)]


def test_each_result_is_kept_once_from_its_first_delivery(spark, scratch_dir):
    batches = [_rows((5, 0, 3), (5, 0, 1), (9, 0, 1)), _rows((9, 0, 4), (2, 1, 4), (7, 1, 5)), _rows((2, 1, 9), (5, 0, 9)), _rows((12, 2, 9))]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/source")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/source")
        J.start_lab_ingest(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    found = J.lab_ingest_result(spark, f"{scratch_dir}/out").collect()
    assert sorted((r.result_id, (r.received_at - dt.datetime(2014, 1, 1)).days) for r in found) == [(2, 4), (5, 1), (7, 5), (9, 1), (12, 9)]


def test_waiting_arrivals_have_no_folder_for_each_day(spark, scratch_dir):
    days = range(40)
    assert _run(spark, scratch_dir, [_rows(*[(n, n, n) for n in days])]) == {n: 1 for n in days}
    assert not list(Path(scratch_dir).glob("out/arrivals/*/day=*"))


def test_first_deliveries_take_one_sort(spark):
    rows = spark.createDataFrame(_rows((5, 0, 3), (5, 0, 1), (5, 0, 1), (9, 0, 2)), SCHEMA)
    first = J._first_deliveries(rows, "result_id")
    assert first._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted((r.result_id, (r.received_at - dt.datetime(2014, 1, 1)).days) for r in first.collect()) == [(5, 1), (9, 2)]


def test_a_batch_is_written_once_with_its_invalid_rows(spark, scratch_dir):
    # Made-up results: 5 comes twice, and so does 8, whose time is no time.
    rows = [r if r[0] != 8 else (*r[:2], "soon", *r[3:]) for r in _rows((5, 0, 3), (5, 0, 1), (8, 0, 1), (8, 0, 2))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/source")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/source")
    J.start_lab_ingest(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    assert {p.name for p in Path(scratch_dir, "out").iterdir()} == {"results", "quarantine"}
    assert [r.result_id for r in J.lab_ingest_result(spark, f"{scratch_dir}/out").collect()] == [5]
    assert [r.result_ts for r in J.read_table(spark, f"{scratch_dir}/out", "quarantine").collect()] == ["soon", "soon"]
