"""Untuned models are scored on exactly the balanced test set, and ensemble counts add up."""

from __future__ import annotations

from cohortml import catalog


def test_baselines_cover_the_balanced_test_set(spark, small_dir):
    expected = {r.patient_id: r.label for r in catalog.balanced_test(spark, small_dir).collect()}
    logistic = catalog.baseline_logistic(spark, small_dir).collect()
    assert {r.patient_id: r.label for r in logistic} == expected and len(logistic) == len(expected)
    assert all(r.prediction == float(r.score > 0.5) for r in logistic)
    errors = {r.model: r for r in catalog.baseline_experiment(spark, small_dir).collect()}
    assert errors.keys() == {"logistic", "forest_3", "forest_9"}
    assert all(r.n_test == len(expected) and 0.0 <= r.test_error <= 1.0 for r in errors.values())
    wrong = sum(r.prediction != r.label for r in logistic)
    assert abs(errors["logistic"].test_error - wrong / len(logistic)) < 1e-9


def test_member_agreement_covers_every_labelled_patient(spark, small_dir):
    rows = catalog.bagged_member_agreement(spark, small_dir).collect()
    assert len(rows) == catalog.labelled_dataset(spark, small_dir).count()
    for r in rows:
        assert r.members == 10 and 0 <= r.agree_vote <= 10
        assert r.agree_vote >= 5
