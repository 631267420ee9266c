"""How the refreshed feature table is laid out in files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortml.plans import refresh
from cohortml.plans.dataset import Cohort
from tests.compare import normalized

TABLES = ["encounter", "outpatient_lines", "encounter_dx", "medication_fulfillment", "lab_results", "vital_sign"]


def test_large_buckets_are_written_by_several_tasks(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_PER_FILE", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in TABLES}
        store = refresh.FeatureStore(spark, f"{scratch_dir}/store", buckets=2)
        store.apply(0, tables)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(store.features_path).select("bucket", F.input_file_name().alias("file")).distinct()
    counts = [row["count"] for row in files.groupBy("bucket").count().collect()]
    assert len(counts) == 2 and min(counts) > 1
    assert normalized(store.features().collect()) == normalized(Cohort(tables).features.collect())
