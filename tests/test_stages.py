"""The stage that hands feature vectors on, inside a tuned pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from cohortml.ml.stages import FeatureStage, vector_parts
from cohortml.plans.dataset import with_ml_features

VECTORS = [("p1", 1.0, 300, [0, 7, 299], [1.0, 0.0, 0.1]), ("p2", 0.0, 300, [], []), ("p3", 1.0, 300, [5], [-2.5e-300])]


def made_up_vectors(spark, rows=VECTORS):
    schema = "patient_id string, label double, size int, indices array<int>, values array<double>"
    return with_ml_features(spark.createDataFrame(rows, schema), "vector")


def test_vectors_pass_unchanged_whatever_the_parameter(spark):
    entered = made_up_vectors(spark)
    for count in (1, 10, 1 << 18):
        once = FeatureStage(numFeatures=count).transform(entered)
        twice = FeatureStage(inputCol="features", outputCol="again").transform(once)
        for left in (vector_parts(once, "features", ["patient_id"]), vector_parts(twice, "again", ["patient_id"])):
            assert sorted(tuple(r) for r in left.collect()) == [(p, size, i, v) for p, _, size, i, v in VECTORS]


def test_the_parameter_can_be_searched(spark):
    rows = [(f"p{i}", float(i % 2), 3, [i % 2], [1.0 + i]) for i in range(40)]
    stage = FeatureStage()
    search = CrossValidator(
        estimator=Pipeline(stages=[stage, LogisticRegression(maxIter=3)]),
        estimatorParamMaps=ParamGridBuilder().addGrid(stage.numFeatures, [10, 190]).build(),
        evaluator=BinaryClassificationEvaluator(),
        numFolds=2,
        seed=7,
    )
    first, second = search.fit(made_up_vectors(spark, rows)).avgMetrics
    assert first == second
