"""A bagged ensemble is kept by feature names, so it can score datasets with another vocabulary."""

from __future__ import annotations

import pytest

from cohortml.ml.bagged import BaggedLogisticModel, fit_bagged
from cohortml.plans.dataset import Cohort, CohortSpec
from cohortml.plans.experiments import family_ablation

VOCABULARY = "feature string, feature_index int"
DATASET = "patient_id string, label double, size int, indices array<int>, values array<double>"


@pytest.fixture(scope="module")
def by_name(spark):
    """A made-up ensemble whose members have the margins 10, -1 and -1 for one unit of ``dx:1``."""
    rows = [(0, "dx:1", 10.0), (1, "dx:1", -1.0), (2, "dx:1", -1.0), (0, "dx:gone", 99.0)]
    return BaggedLogisticModel(spark.createDataFrame(rows, "member int, feature string, coefficient double"))


def test_combiners_with_coefficients_by_name(spark, by_name):
    vocabulary = spark.createDataFrame([("dx:0", 0), ("dx:1", 1)], VOCABULARY)
    data = spark.createDataFrame([("a", 1.0, 2, [1], [1.0]), ("b", 0.0, 2, [0], [5.0])], DATASET)
    model = by_name.numbered(vocabulary)
    assert model.intercepts == [0.0, 0.0, 0.0]
    margin, mean, vote = ({r.patient_id: r for r in model.score(data, how).collect()} for how in ("margin", "probability", "vote"))
    assert (margin["a"].raw, margin["a"].prediction) == (pytest.approx(8 / 3), 1.0)
    assert margin["a"].probability == pytest.approx(0.935031, abs=1e-6)
    assert (mean["a"].probability, mean["a"].prediction) == (pytest.approx(0.512613, abs=1e-5), 1.0)
    assert (vote["a"].votes, vote["a"].prediction) == (1, 0.0)
    assert margin["b"].raw == 0.0 and margin["b"].prediction == 0.0


def test_a_saved_ensemble_scores_another_vocabulary(spark, scratch_dir):
    rows = [(f"p{i}", float(i % 2), 2, [0, 1], [float(i % 2), float(i % 3)]) for i in range(60)]
    vocabulary = spark.createDataFrame([("lab:x", 0), ("med:y", 1)], VOCABULARY)
    model = fit_bagged(spark.createDataFrame(rows, DATASET), size=2, bags=2, max_iter=5)
    model.named(vocabulary).save(f"{scratch_dir}/model")
    again = BaggedLogisticModel.load(spark, f"{scratch_dir}/model")
    # The same patients, with a new feature in front and the old ones in the other order.
    moved = [(p, label, 3, [0, 1, 2], [7.0, values[1], values[0]]) for p, label, _, _, values in rows]
    other = spark.createDataFrame([("dx:new", 0), ("med:y", 1), ("lab:x", 2)], VOCABULARY)
    expected = {r.patient_id: r.raw for r in model.score(spark.createDataFrame(rows, DATASET)).collect()}
    found = {r.patient_id: r.raw for r in again.numbered(other).score(spark.createDataFrame(moved, DATASET)).collect()}
    assert found == pytest.approx(expected)


def test_a_family_without_features_has_a_row(spark, small_dir):
    cohort = Cohort.from_folder(spark, small_dir, CohortSpec(families=("dx", "lab")))
    found = {r.family: r for r in family_ablation(cohort, families=("lab", "med")).collect()}
    assert tuple(found["med"]) == ("med", 0, 0, None, None)
    assert found["lab"].n_features > 0 and found["all"].n_test > 0


def test_families_read_their_vectors_from_a_table(spark, small_dir, monkeypatch):
    monkeypatch.setattr("cohortml.ml.logistic.to_ml_vector", None)
    cohort = Cohort.from_folder(spark, small_dir, CohortSpec(families=("dx",)))
    found = {r.family: r for r in family_ablation(cohort, families=("dx",)).collect()}
    assert found["dx"].n_features == found["all"].n_features > 0 and found["dx"].test_auroc == found["all"].test_auroc
