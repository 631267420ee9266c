"""Laws of the splits, weights and folds, checked on the small scale tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortml.operators.sampling import Split, bootstrap_weights, class_counts, fold_assignment
from cohortml.plans.dataset import Cohort


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return Cohort.from_folder(spark, small_dir).labelled.cache()


def ids(df):
    return {r.patient_id for r in df.select("patient_id").collect()}


def test_splits_are_disjoint_and_cover(labelled):
    s = Split(labelled)
    train, test = ids(s.train), ids(s.test_imbalanced)
    balanced = ids(s.test_balanced)
    assert not train & test and not train & balanced
    assert train | test == ids(labelled)
    assert balanced <= test


def test_split_sizes_within_allowed_error(labelled):
    s = Split(labelled)
    cases = labelled.filter("label = 1").count()
    controls = labelled.filter("label = 0").count()
    test_cases = s.holdout.filter("split = 'test'").count()
    assert abs(test_cases - 0.2 * cases) <= 3 * math.sqrt(0.16 * cases) + 1
    train_controls = s.train.filter("label = 0").count()
    p = s.p
    assert abs(train_controls - p * controls) <= 3 * math.sqrt(p * (1 - p) * controls) + 1


def test_splits_ignore_partitioning(labelled):
    a = ids(Split(labelled).train)
    b = ids(Split(labelled.repartition(13)).train)
    assert a == b


def test_class_counts_laws(labelled):
    counts = {(r.split, r.label): r.n for r in class_counts(Split(labelled)).collect()}
    assert len(counts) == 8
    for label in (0.0, 1.0):
        total = counts[("train", label)] + counts[("test_imbalanced", label)]
        assert total == counts[("all", label)]


def test_bootstrap_weights_law(labelled):
    train = Split(labelled).train
    w = bootstrap_weights(train, bags=5)
    n = train.count()
    stats = w.groupBy("bag").agg(F.avg("weight").alias("m"), F.avg((F.col("weight") == 0).cast("double")).alias("z"))
    for r in stats.collect():
        assert abs(r.m - 1) <= 4 / math.sqrt(n)
        assert abs(r.z - 0.3679) <= 4 * math.sqrt(0.233 / n)
    assert w.count() == 5 * n


def test_folds_balanced_within_label(labelled):
    folds = fold_assignment(Split(labelled).train)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0.0, 1.0):
        ns = [r["count"] for r in sizes if r.label == label]
        assert len(ns) == 3 and max(ns) - min(ns) <= 1


def test_approximate_counts_within_error(spark, small_dir):
    from cohortml import catalog

    exact = catalog.cohort_profile(spark, small_dir).first()
    approx = catalog.approx_cohort_profile(spark, small_dir).first()
    assert approx.in_range_diagnoses == exact.in_range_diagnoses
    for name in ("in_range_patients", "all_patients"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
    in_range = Cohort.from_folder(spark, small_dir).in_range
    truth = {r.code: r.p for r in in_range.groupBy("code").agg(F.countDistinct("patient_id").alias("p")).collect()}
    for r in catalog.approx_code_patients(spark, small_dir).collect():
        allowed = 1 if truth[r.code] < 20 else 0.05 * truth[r.code]
        assert abs(r.patients - truth[r.code]) <= allowed
