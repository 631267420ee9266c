"""Write jobs: outputs add up and a rerun replaces them instead of adding rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortml.plans import dataset as D
from cohortml.plans.ingest import LOADED, QUARANTINED, ingest_extracts, quarantine_table, typed_table
from cohortml.sources.extracts import read_extracts


def test_ingest_outputs_and_rerun(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/ingest"
    raw = read_extracts(spark, small_dir)
    first = {r.source: r for r in ingest_extracts(spark, raw, out).collect()}
    again = {r.source: r for r in ingest_extracts(spark, raw, out).collect()}
    assert first == again
    for r in first.values():
        assert r.loaded + r.quarantined == r.raw_rows
    labs = typed_table(spark, out, "lab", ["result_id", "patient_id", "ts", "value"])
    assert labs.count() == first["lab"].loaded and labs.filter(F.col("ts").isNull()).count() == 0
    bad = quarantine_table(spark, out, "lab")
    assert bad.count() == first["lab"].quarantined
    assert bad.filter(F.col("raw").isNull() | (F.col("reason") != "invalid_time")).count() == 0
    statuses = {r.status for r in spark.read.parquet(f"{out}/outpatient").select("status").distinct().collect()}
    assert statuses <= {LOADED, QUARANTINED}


def test_build_dataset_rerun_replaces(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/dataset"
    cohort = D.Cohort.from_folder(spark, small_dir)
    dataset, vocab = D.build_dataset(cohort, out)
    n, v = dataset.count(), vocab.count()
    dataset2, vocab2 = D.build_dataset(D.Cohort.from_folder(spark, small_dir), out)
    assert (dataset2.count(), vocab2.count()) == (n, v)
    assert dataset2.select("size").distinct().collect()[0][0] == v
