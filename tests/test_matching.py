"""Matched pairs: every promise checked by looping over all cases and controls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortml.operators.metrics import auroc
from cohortml.plans.dataset import Cohort
from cohortml.plans.matching import DAY_US, matched_pairs, matched_study, observed_patients


def check_pairs(patients, pairs, apart_us=90 * DAY_US):
    """Pairs fit, nobody is in two, and no free case and free control fit each other."""
    by_id = {p.patient_id: p for p in patients}

    def fit(case, control):
        return (abs(case.first_us - control.first_us) <= apart_us and control.last_us >= case.index_us
                and control.feature_us < case.cutoff_us)

    paired = [r.patient_id for r in pairs]
    assert len(paired) == len(set(paired))
    controls = {r.case_id: r.patient_id for r in pairs if r.label == 0.0}
    assert {r.patient_id for r in pairs if r.label == 1.0} == set(controls)
    assert all(fit(by_id[case], by_id[control]) for case, control in controls.items())
    free = [p for p in patients if p.patient_id not in set(paired)]
    assert not any(fit(a, b) for a in free if a.index_us is not None for b in free if b.index_us is None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pairs_of_the_extracts(spark, folder, request):
    patients = observed_patients(Cohort.from_folder(spark, request.getfixturevalue(folder)))
    check_pairs(patients.collect(), matched_pairs(patients).collect())


def test_blocks_miss_no_fit(spark):
    """Made-up patients, as many cases as controls, in blocks far smaller than the days they may be apart."""
    day = lambda name, most: (F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(most)) * DAY_US)
    case = F.col("id") % 2 == 0
    patients = spark.range(240).select(
        F.col("id").cast("string").alias("patient_id"), day("first", 600).alias("first_us"), "id"
    ).select(
        "patient_id", "first_us", (F.col("first_us") + day("last", 1500)).alias("last_us"), (F.col("first_us") + day("f", 200)).alias("feature_us"),
        F.when(case, F.col("first_us") + 565 * DAY_US + day("index", 400)).alias("index_us"),
    ).withColumn("cutoff_us", F.col("index_us") - 365 * DAY_US)
    pairs = matched_pairs(patients, block_rows=25).collect()
    assert len(pairs) > 60
    check_pairs(patients.collect(), pairs)


def test_study_scores_pairs_by_other_pairs(spark, small_dir):
    study = Cohort.from_folder(spark, small_dir)
    rows = matched_study(study).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows) and len({r.patient_id for r in rows}) == len(rows)
    assert {r.patient_id: r.label for r in rows}.items() <= {r.patient_id: float(r.label) for r in study.labels.collect()}.items()
    again = {r.patient_id: (r.case_id, r.score) for r in matched_study(study).collect()}
    assert again == {r.patient_id: (r.case_id, pytest.approx(r.score)) for r in rows}


def test_scores_beat_chance_without_the_length_of_histories(spark, small_dir):
    scored = matched_study(Cohort.from_folder(spark, small_dir.replace("sf0.001", "sf0.01")))
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    assert scored.count() < 200 or auroc(scored).first().auroc_score > 0.6


def test_without_cases_there_are_no_pairs(spark, small_dir):
    study = Cohort.from_folder(spark, small_dir)
    assert matched_study(study.sharing(study.spec.but(target="no such code"))).count() == 0
