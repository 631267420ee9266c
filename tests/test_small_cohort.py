"""The small cohort's known answers, stage by stage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortml import catalog
from cohortml.operators import cohort as C
from cohortml.plans.dataset import Cohort, CohortSpec
from tests.cohort_fixture import raw_tables, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("cohort")))


def features_of(df, patient):
    return {r["feature"]: r["value"] for r in df.filter(F.col("patient_id") == patient).collect()}


def test_diagnoses_drop_orphans(spark, folder):
    assert catalog.build_diagnoses(spark, folder).count() == 11
    inpatient_only = Cohort(raw_tables(spark), CohortSpec(with_outpatient=False))
    assert inpatient_only.diagnoses.count() == 10


def test_profile_and_code_frequency(spark, folder):
    row = catalog.cohort_profile(spark, folder).first()
    assert (row.in_range_diagnoses, row.in_range_patients, row.all_patients) == (7, 4, 4)
    freq = {r.code: r.n for r in catalog.code_frequency(spark, folder).collect()}
    assert freq == {"401.9": 3, "428.0": 3, "428.00": 1}


def test_index_dates_and_labels(spark, folder):
    idx = {r.patient_id: r.index_ts for r in catalog.index_dates(spark, folder).collect()}
    assert idx == {"p1": dt.datetime(2012, 1, 1), "p3": dt.datetime(2012, 1, 1)}
    labels = {r.patient_id: r.label for r in catalog.patient_labels(spark, folder).collect()}
    assert labels == {"p1": 1, "p2": 0, "p3": 1, "p5": 0}


def test_features(spark, folder):
    ft = catalog.feature_table(spark, folder)
    assert features_of(ft, "p1") == {
        "dx:250.00": 1.0, "dx:401.9": 2.0, "lab:glucose": 50.0, "med:aspirin": 2.0, "vital:BMI": pytest.approx(20.0),
    }
    assert features_of(ft, "p2") == {
        "dx:390": 1.0, "dx:428.00": 1.0, "dx:495": 1.0, "lab:glucose": 90.0, "vital:BMI": pytest.approx(12.5),
    }
    assert features_of(ft, "p4") == {"med:aspirin": 1.0}
    assert features_of(ft, "p5") == {"dx:401.9": 1.0}


def test_vocabulary_and_dataset(spark, folder):
    vocab = [r.feature for r in catalog.feature_vocabulary(spark, folder).orderBy("feature_index").collect()]
    assert vocab == [
        "dx:250.00", "dx:390", "dx:401.9", "dx:428.00", "dx:495", "lab:glucose", "med:aspirin", "vital:BMI",
    ]
    rows = {r.patient_id: r for r in catalog.labelled_dataset(spark, folder).collect()}
    assert sorted(rows) == ["p1", "p2", "p5"]
    assert rows["p1"].size == 8 and rows["p1"].indices == [0, 2, 5, 6, 7]
    assert rows["p5"].label == 0.0 and rows["p1"].label == 1.0


def test_wrapped_gap_keeps_more_history(spark):
    c = Cohort(raw_tables(spark), CohortSpec(gap_ms=1_471_228_928))
    p1 = features_of(c.features, "p1")
    assert p1["dx:V45.81"] == 1.0 and p1["med:digoxin"] == 1.0


def test_invalid_values_can_be_skipped(spark):
    c = Cohort(raw_tables(spark), CohortSpec(invalid="null"))
    assert features_of(c.features, "p1")["lab:glucose"] == 100.0


def test_event_exactly_at_cutoff_is_dropped(spark):
    events = spark.createDataFrame(
        [("dx", "p1", dt.datetime(2011, 1, 1), "x", None), ("dx", "p1", dt.datetime(2010, 12, 31, 23, 59, 59), "y", None)],
        "source string, patient_id string, ts timestamp, name string, value double",
    )
    index = spark.createDataFrame([("p1", dt.datetime(2012, 1, 1))], "patient_id string, index_ts timestamp")
    kept = [r.name for r in C.censor_events(events, index, 365 * C.DAY_MS).collect()]
    assert kept == ["y"]


def test_allowlist_restricts_named_families_only(spark, folder):
    rows = catalog.candidate_features(spark, folder).collect()
    assert {(r.family, r.name) for r in rows} == {("dx", "401.9"), ("med", "aspirin"), ("lab", "glucose")}


def test_repaired_outpatient_record(spark, folder):
    records = catalog.repair_records(spark, folder).collect()
    assert [r.record for r in records] == ["ExactEHR,e8,p5,PRV1,OfficeVisit,2011-05-01T00:00:00Z"]
