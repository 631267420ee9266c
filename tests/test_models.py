"""Models learn a planted signal, and fitted models survive a save and reload."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortml.ml.bagged import BaggedLogisticModel, fit_bagged
from cohortml.ml.forest import fit_forest, load_forest, score_forest, tree_summary
from cohortml.ml.logistic import fit_logistic, score_logistic, stored_with_features, with_features
from cohortml.operators.metrics import auroc
from cohortml.plans.experiments import Experiment
from cohortml.session import layout_partitions, stable_layout


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up patients: feature 0 carries the label, features 1-5 are noise."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        label = float(i % 2)
        idx, vals = [0], [label * 2.0 + rng.gauss(0, 0.7)]
        for j in range(1, 6):
            if rng.random() < 0.5:
                idx.append(j)
                vals.append(rng.gauss(0, 1))
        rows.append((f"p{i:04d}", label, 6, idx, vals))
    return spark.createDataFrame(rows, "patient_id string, label double, size int, indices array<int>, values array<double>")


def test_logistic_learns_signal(planted):
    model = fit_logistic(with_features(planted), reg_param=0.01, max_iter=20)
    assert model.intercept == 0.0
    assert auroc(score_logistic(model, planted)).first().auroc_score > 0.9


def test_weighted_bag_of_ones_equals_plain_fit(spark, planted):
    data = with_features(planted).withColumn("w", F.lit(1.0))
    a = fit_logistic(data, 0.1, 10).coefficients.toArray()
    b = fit_logistic(data, 0.1, 10, weight_col="w").coefficients.toArray()
    assert a == pytest.approx(b, abs=1e-9)


def test_bagged_learns_and_reloads(spark, planted, scratch_dir):
    model = fit_bagged(planted, size=6, bags=3, reg_param=0.01, max_iter=20)
    assert model.members == 3 and model.intercepts == [0.0, 0.0, 0.0]
    scored = model.score(planted, "margin").join(planted.select("patient_id", "label"), "patient_id")
    assert auroc(scored.withColumnRenamed("probability", "score")).first().auroc_score > 0.9
    model.save(f"{scratch_dir}/bagged")
    again = BaggedLogisticModel.load(spark, f"{scratch_dir}/bagged")
    a = {r.patient_id: r.raw for r in model.score(planted).collect()}
    b = {r.patient_id: r.raw for r in again.score(planted).collect()}
    assert a == b


def test_bagged_results_repeat_for_the_seed(planted):
    a = fit_bagged(planted, size=6, bags=2, max_iter=5).coefficients.orderBy("member", "feature_index").collect()
    b = fit_bagged(planted, size=6, bags=2, max_iter=5).coefficients.orderBy("member", "feature_index").collect()
    assert a == b


def test_forest_hard_vote_and_reload(spark, planted, scratch_dir):
    model = fit_forest(planted, num_trees=3, seed=11)
    trees = tree_summary(spark, model).collect()
    assert len(trees) == 3 and all(t.depth <= 10 and t.nodes % 2 == 1 for t in trees)
    hard = score_forest(model, planted)
    assert hard.filter(F.col("probability") != F.col("prediction")).count() == 0
    assert hard.filter((F.col("votes") < 0) | (F.col("votes") > 3)).count() == 0
    assert auroc(hard.withColumn("score", F.col("probability"))).first().auroc_score > 0.85
    model.write().overwrite().save(f"{scratch_dir}/forest")
    again = load_forest(f"{scratch_dir}/forest")
    a = {r.patient_id: r.votes for r in hard.collect()}
    b = {r.patient_id: r.votes for r in score_forest(again, planted).collect()}
    assert a == b
    soft = score_forest(model, planted, "soft").collect()
    assert all(0.0 <= r.probability <= 1.0 for r in soft)


def test_tuning_picks_one_point(spark, planted):
    exp = Experiment(planted, size=6, nobag=True)
    search = exp.logistic_search
    assert len(search.mean_auroc) == 2 and all(0.0 <= m <= 1.0 for m in search.mean_auroc)
    report = {(r.model, r.split): r for r in exp.report().collect()}
    for r in report.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n
        assert r.accuracy == pytest.approx((r.tn + r.tp) / r.n)
    assert report[("logistic", "test")].auroc_score > 0.9


def test_feature_stage_passes_vectors_through(spark, planted, scratch_dir):
    from pyspark.ml import Pipeline, PipelineModel

    from cohortml.ml.stages import FeatureStage

    data = with_features(planted).withColumnRenamed("features", "vector")
    pipeline = Pipeline(stages=[FeatureStage(numFeatures=10)]).fit(data)
    out = pipeline.transform(data)
    assert out.filter(F.col("vector") != F.col("features")).count() == 0
    pipeline.write().overwrite().save(f"{scratch_dir}/stage")
    again = PipelineModel.load(f"{scratch_dir}/stage")
    assert again.stages[0].getOrDefault("numFeatures") == 10


def test_forest_vote_comparison_laws(spark, small_dir):
    from cohortml import catalog

    rows = catalog.forest_vote_comparison(spark, small_dir).collect()
    labelled = catalog.labelled_dataset(spark, small_dir).count()
    assert len(rows) == labelled == len({r.patient_id for r in rows})
    for r in rows:
        assert r.hard_prediction == (1.0 if r.votes * 2 > 3 else 0.0)
        assert r.soft_prediction == (1.0 if r.soft_probability > 0.5 else 0.0)
        assert r.differs == (r.hard_prediction != r.soft_prediction)


@pytest.fixture(scope="module")
def three_members(spark):
    """A made-up ensemble whose mean margin and majority disagree on patient a."""
    coefs = spark.createDataFrame(
        [(0, 0, 10.0), (1, 0, -1.0), (2, 0, -1.0), (0, 2, 0.5)], "member int, feature_index int, coefficient double"
    )
    return BaggedLogisticModel(coefs, [0.0, 0.0, 0.25], 3)


def test_margins_of_given_members(spark, three_members):
    data = spark.createDataFrame(
        [("a", 3, [0, 2], [1.0, 2.0]), ("no entries", 3, [], []), ("unknown name", 3, [1], [4.0])],
        "patient_id string, size int, indices array<int>, values array<double>",
    )
    margins = {r.patient_id: r.margins for r in three_members.margins(data).collect()}
    assert margins == {"a": [11.0, -1.0, -0.75], "no entries": [0.0, 0.0, 0.25], "unknown name": [0.0, 0.0, 0.25]}
    assert {r.patient_id: r.prediction for r in three_members.score(data).collect()}["a"] == 1.0
    assert {r.patient_id: r.prediction for r in three_members.score(data, "vote").collect()}["a"] == 0.0


def test_scoring_reuses_the_partitioning_by_patient(planted, three_members):
    placed = planted.repartition(4, "patient_id")
    plan = three_members.score(placed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(patient_id") == 1, plan


def test_layout_ignores_the_shuffle_setting(spark, planted):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    layouts = []
    try:
        for n in ("2", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            placed = stable_layout(planted, rows_per_partition=30).withColumn("part", F.spark_partition_id())
            layouts.append([(r.part, r.patient_id) for r in placed.collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert layouts[0] == layouts[1] and len({part for part, _ in layouts[0]}) > 8


def test_large_training_sets_get_fuller_partitions():
    rows = (0, 10_000, 160_000, 1_000_000, 3_000_000)
    assert [layout_partitions(n, 10_000) for n in rows] == [1, 1, 16, 16, 30]


def test_stored_vectors_are_read_and_not_built_again(planted):
    stored = stored_with_features(planted)
    built = {r.patient_id: r.features for r in with_features(planted).collect()}
    assert {r.patient_id: r.features for r in stored.collect()} == built
    experiment = Experiment(planted, 6, nobag=True)
    for rows in (experiment.train, experiment.split.test_imbalanced):
        assert "features" in rows.columns and "from_json" not in rows._jdf.queryExecution().toString()
