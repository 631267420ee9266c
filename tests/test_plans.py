"""Physical plans: no Python evaluation, pushed-down filters and pruned scans."""

from __future__ import annotations

import pytest

from cohortml import catalog
from cohortml.ml.bagged import BaggedLogisticModel
from cohortml.operators.cohort import index_dates, mark_censored
from cohortml.plans.dataset import Cohort

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["feature_table", "censor_events", "cohort_profile", "repair_records", "event_time_quarantine", "rule_scores"]
)
def test_no_python_in_plans(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_bagged_scoring_stays_in_the_jvm(spark):
    data = spark.createDataFrame([("a", 1, [0], [1.0])], "patient_id string, size int, indices array<int>, values array<double>")
    coefs = spark.createDataFrame([(0, 0, 1.0)], "member int, feature_index int, coefficient double")
    plan = plan_of(BaggedLogisticModel(coefs, [0.0], 1).score(data, "vote"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lab_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(catalog.lab_features(spark, small_dir))
    scans = [line for line in plan.splitlines() if "lab_results" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        assert "result_text" not in line.split("ReadSchema")[1]


def test_code_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(index_dates(Cohort.from_folder(spark, small_dir).diagnoses))
    dx_scans = [line for line in plan.splitlines() if "encounter_dx" in line and "PushedFilters" in line]
    assert any("428.0" in line for line in dx_scans), plan


def test_censoring_does_not_shuffle_events(spark, small_dir):
    plan = plan_of(catalog.censor_events(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan, plan


def test_diagnoses_are_joined_once_for_all_stages(spark, small_dir):
    study = Cohort.from_folder(spark, small_dir)
    assert "Join" not in plan_of(study.status) and "Join" not in plan_of(study.shared_diagnoses)
    assert sorted(study.shared_diagnoses.collect(), key=str) == sorted(study.diagnoses.collect(), key=str)


def test_index_dates_are_broadcast_beyond_the_session_threshold(spark, small_dir):
    study = Cohort.from_folder(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(study.marked)
        shuffled = mark_censored(study.events, study.index_dates, study.spec.gap_ms)
        assert study.marked.exceptAll(shuffled.select(study.marked.columns)).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_training_vectors_are_built_once(spark, small_dir):
    experiment = catalog._experiment(spark, small_dir)
    assert "features" in experiment.train.columns and "from_json" not in plan_of(experiment.train)
