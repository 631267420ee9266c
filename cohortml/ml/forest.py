"""Random forests for the binary outcome, scored by hard or soft vote.

The forest is Spark ML's (Gini impurity, depth 10, 32 bins, bootstrap resampling,
``auto`` feature subsets: the square root of the feature count for more than one tree).
The study reports the hard majority vote of the trees, so ``score_forest`` counts each
tree's prediction; ``vote="soft"`` uses Spark's averaged class probabilities instead.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.ml.logistic import with_features

FOREST_SEED = 12345


def fit_forest(
    train: DataFrame,
    num_trees: int = 3,
    seed: int = FOREST_SEED,
    max_depth: int = 10,
    feature_subset: str = "auto",
    max_bins: int = 32,
) -> RandomForestClassificationModel:
    """Fit a binary forest on ``train`` (``label`` and ``indices``/``values`` or ``features``)."""
    data = train if "features" in train.columns else with_features(train)
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=feature_subset,
        bootstrap=True,
        seed=seed,
    )
    return forest.fit(data)


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """``tree, depth, nodes`` for each tree of the forest."""
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def score_forest(model: RandomForestClassificationModel, dataset: DataFrame, vote: str = "hard") -> DataFrame:
    """``patient_id, label, votes, probability, prediction``.

    votes counts trees predicting 1. Under ``hard`` the prediction is 1 when more than
    half of the trees vote 1 and the probability equals the prediction; under ``soft`` the
    probability is Spark's averaged class-1 probability, thresholded at 0.5.
    """
    if vote not in ("hard", "soft"):
        raise ValueError("vote must be 'hard' or 'soft'")
    out = dataset if "features" in dataset.columns else with_features(dataset)
    names = []
    for i, tree in enumerate(model.trees):
        member = tree.copy()
        member.setPredictionCol(f"_t{i}").setRawPredictionCol("").setProbabilityCol("")
        out = member.transform(out)
        names.append(f"_t{i}")
    votes = sum(F.col(n) for n in names).cast("int")
    if vote == "hard":
        prediction = F.when(votes * 2 > len(names), 1.0).otherwise(0.0)
        return out.select("patient_id", "label", votes.alias("votes"), prediction.alias("probability"), prediction.alias("prediction"))
    soft = model.copy()
    soft.setPredictionCol("_soft_pred").setRawPredictionCol("").setProbabilityCol("_soft_prob")
    scored = soft.transform(out)
    prob = vector_to_array("_soft_prob")[1]
    return scored.select(
        "patient_id", "label", votes.alias("votes"), prob.alias("probability"),
        F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)
