"""Loaders type and set aside the rows of an extract in one scan, and coefficients carry feature names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortml.ml.logistic import coefficient_table, fit_logistic, with_features
from cohortml.sources import extracts as X

LOADERS = {
    "encounter": (X.load_encounters, 1, 6),
    "medication_fulfillment": (X.load_medications, 0, 6),
    "lab_results": (X.load_labs, 0, 2),
    "vital_sign": (X.load_vitals, 0, 2),
}


@pytest.mark.parametrize("name", LOADERS)
def test_typed_and_set_aside_rows_make_up_the_extract(spark, odd_dir, scratch_dir, name):
    load, key, time = LOADERS[name]
    raw = spark.read.parquet(f"{odd_dir}/{name}.parquet")
    lazy = load(raw)
    assert lazy.table._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    stored = lazy.stored(f"{scratch_dir}/{name}")
    bad = stored.quarantine
    assert bad.columns == [*raw.columns, "reason"] and bad.count() > 0
    assert stored.rows.count() + bad.count() == raw.count() and stored.rows.where("ts is null").isEmpty()
    assert bad.drop("reason").exceptAll(raw).isEmpty()
    assert stored.rows.exceptAll(lazy.rows).isEmpty() and lazy.rows.exceptAll(stored.rows).isEmpty()
    slim = load(raw).stored(f"{scratch_dir}/{name}-slim", whole_rows=False).table.where(F.col("status") == X.QUARANTINED)
    expected = bad.select(F.col(f"`{raw.columns[key]}`").cast("string"), f"`{raw.columns[time]}`")
    assert slim.select("record_key", "raw_ts").exceptAll(expected).isEmpty() and slim.count() == bad.count()


def test_an_empty_extract(spark, odd_dir, scratch_dir):
    raw = spark.read.parquet(f"{odd_dir}/lab_results.parquet").limit(0)
    stored = X.load_labs(raw).stored(f"{scratch_dir}/labs")
    assert stored.rows.count() == 0 and stored.quarantine.columns == [*raw.columns, "reason"]


def test_coefficients_by_name(spark):
    rows = [(f"p{i}", float(i % 2), 3, [0, 2], [float(i % 2), float(i % 5)]) for i in range(60)]
    data = spark.createDataFrame(rows, "patient_id string, label double, size int, indices array<int>, values array<double>")
    vocabulary = spark.createDataFrame([("c", 2), ("a", 0), ("b", 1)], "feature string, feature_index int")
    model = fit_logistic(with_features(data))
    found = {r.feature: r.coefficient for r in coefficient_table(model, vocabulary).collect()}
    assert found == pytest.approx(dict(zip("abc", model.coefficients.toArray()))) and found["a"] > 0 and found["b"] == 0
