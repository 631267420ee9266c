"""Modelling experiments over a labelled dataset.

- ``tuned``: balanced training set, imbalanced test set; logistic regression (bagged
  unless ``nobag``) and a random forest, each tuned by 3-fold cross-validated AUROC and
  refitted on the whole training set; metrics per model and split.
- ``baseline``: balanced training and test sets; untuned logistic regression and forests
  of 3 and 9 trees; test error per model.
- ``family_ablation``: logistic regression on one feature family at a time.

The labelled dataset is written once with its vectors, so the many fits and scores read them from
the shared folder rather than building them again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.ml.bagged import BaggedLogisticModel, fit_bagged
from cohortml.ml.forest import FOREST_SEED, fit_forest, score_forest
from cohortml.ml.logistic import fit_logistic, score_logistic, stored_with_features
from cohortml.ml.tuning import Search, cross_validate
from cohortml.operators.metrics import evaluation_report
from cohortml.operators.sampling import SEED, Split, fold_assignment
from cohortml.session import cut_lineage, stable_layout

LOGISTIC_GRID = [{"reg_param": 0.1, "bag_size": 1}, {"reg_param": 0.01, "bag_size": 1}]
FOREST_GRID = [{"num_trees": 3}, {"num_trees": 9}]
TUNED_MAX_ITER = 10


@dataclass
class Experiment:
    """Splits, tuned models and scores for one labelled dataset and seed."""

    dataset: DataFrame
    size: int
    seed: int = SEED
    nobag: bool = False
    forest_seed: int = FOREST_SEED
    logistic_grid: list[dict] = field(default_factory=lambda: list(LOGISTIC_GRID))
    forest_grid: list[dict] = field(default_factory=lambda: list(FOREST_GRID))

    @cached_property
    def split(self) -> Split:
        return Split(stored_with_features(self.dataset), self.seed)

    @cached_property
    def train(self) -> DataFrame:
        return stable_layout(self.split.train, stored=True)

    @cached_property
    def folds(self) -> DataFrame:
        return fold_assignment(self.train.select("patient_id", "label"), 3, self.seed)

    # -- logistic ------------------------------------------------------------------------
    def _logistic_scorer(self, rows: DataFrame, params: dict):
        if self.nobag:
            model = fit_logistic(rows, params["reg_param"], TUNED_MAX_ITER)
            return lambda df: score_logistic(model, df)
        bagged = fit_bagged(
            rows, self.size, params["bag_size"], params["reg_param"], TUNED_MAX_ITER, seed=self.seed
        )
        return lambda df: bagged_scores(bagged, df)

    @cached_property
    def logistic_search(self) -> Search:
        return cross_validate(self.train, self.folds, self.logistic_grid, self._logistic_scorer)

    @cached_property
    def logistic(self):
        """Scorer of the chosen logistic model, refitted on the whole training set."""
        return self._logistic_scorer(self.train, self.logistic_search.best)

    # -- forest --------------------------------------------------------------------------
    def _forest_scorer(self, rows: DataFrame, params: dict):
        model = fit_forest(rows, params["num_trees"], self.forest_seed)
        return lambda df: forest_scores(model, df)

    @cached_property
    def forest_search(self) -> Search:
        return cross_validate(self.train, self.folds, self.forest_grid, self._forest_scorer)

    @cached_property
    def forest(self):
        return self._forest_scorer(self.train, self.forest_search.best)

    # -- results -------------------------------------------------------------------------
    def predictions(self) -> DataFrame:
        """``model, split, patient_id, label, score, prediction`` on train and test."""
        test = self.split.test_imbalanced
        parts = []
        for name, scorer in (("logistic", self.logistic), ("forest", self.forest)):
            for split_name, rows in (("train", self.train), ("test", test)):
                parts.append(
                    scorer(rows).select(
                        F.lit(name).alias("model"), F.lit(split_name).alias("split"),
                        "patient_id", "label", "score", "prediction",
                    )
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self) -> DataFrame:
        scored = cut_lineage(self.predictions())
        return evaluation_report(scored, ["model", "split"])


def bagged_scores(model: BaggedLogisticModel, rows: DataFrame) -> DataFrame:
    """``patient_id, label, score, prediction`` from the mean-margin combiner."""
    return model.score(rows, "margin", keep=("patient_id", "label")).select(
        "patient_id", "label", F.col("probability").alias("score"), "prediction"
    )


def forest_scores(model, rows: DataFrame) -> DataFrame:
    """``patient_id, label, score, prediction`` with the hard vote as the score."""
    return score_forest(model, rows, "hard").select(
        "patient_id", "label", F.col("probability").alias("score"), "prediction"
    )


def tuned_grid_rows(search: Search, keys: list[str]) -> list[tuple]:
    return [
        tuple(params[k] for k in keys) + (search.mean_auroc[i], i == search.chosen)
        for i, params in enumerate(search.grid)
    ]


@dataclass
class Baseline:
    """Untuned models on a balanced split, as a quick reference point."""

    dataset: DataFrame
    seed: int = SEED
    forest_seed: int = FOREST_SEED

    @cached_property
    def split(self) -> Split:
        return Split(stored_with_features(self.dataset), self.seed)

    @cached_property
    def train(self) -> DataFrame:
        return stable_layout(self.split.train, stored=True)

    @cached_property
    def test(self) -> DataFrame:
        return cut_lineage(self.split.test_balanced)

    def logistic(self) -> DataFrame:
        """No penalty, 20 iterations, no intercept; ``patient_id, label, score, prediction``."""
        model = fit_logistic(self.train, reg_param=0.0, max_iter=20)
        return score_logistic(model, self.test)

    def forests(self, sizes=(3, 9)) -> DataFrame:
        """``num_trees, patient_id, label, prediction`` for each forest size."""
        parts = []
        for n in sizes:
            model = fit_forest(self.train, n, self.forest_seed)
            parts.append(
                score_forest(model, self.test).select(
                    F.lit(n).cast("int").alias("num_trees"), "patient_id", "label", "prediction"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def errors(self) -> DataFrame:
        """``model, n_test, test_error`` for logistic, forest_3 and forest_9."""
        logistic = self.logistic().select(F.lit("logistic").alias("model"), "label", "prediction")
        forests = self.forests().select(
            F.concat(F.lit("forest_"), F.col("num_trees").cast("string")).alias("model"), "label", "prediction"
        )
        scored = logistic.unionByName(forests)
        return scored.groupBy("model").agg(
            F.count("*").cast("bigint").alias("n_test"),
            F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("test_error"),
        )


ABLATION = "family string, n_features bigint, n_test bigint, test_accuracy double, test_auroc double"


def family_ablation(cohort, seed: int = SEED, families=("dx", "med", "lab", "vital")) -> DataFrame:
    """Logistic regression on one feature family at a time, and on all of them.

    The feature table is built once and checkpointed; each family's dataset is that table
    restricted to the family's prefix, with its own vocabulary and vectors, so patients
    with no feature of the family drop out. One row per family: n_features, n_test,
    test_accuracy and test_auroc (from scores) on the imbalanced test set. A family without any training
    or test rows is not judged: its n_test is 0 and its metrics are null.
    """
    from cohortml.operators.cohort import labelled_dataset
    from cohortml.operators.features import feature_vocabulary, patient_vectors

    features = cut_lineage(cohort.features)
    labels = cut_lineage(cohort.labels)
    parts = []
    for family in (*families, "all"):
        chosen = features if family == "all" else features.filter(F.col("feature").startswith(family + ":"))
        vocab, size = feature_vocabulary(chosen)
        dataset = labelled_dataset(labels, patient_vectors(chosen, vocab, size))
        split = Split(stored_with_features(dataset), seed)
        if split.train.isEmpty() or split.test_imbalanced.isEmpty():
            parts.append(labels.sparkSession.createDataFrame([(family, size, 0, None, None)], ABLATION))
            continue
        model = fit_logistic(stable_layout(split.train, stored=True), 0.1, TUNED_MAX_ITER)
        scored = score_logistic(model, split.test_imbalanced).withColumn("family", F.lit(family))
        parts.append(
            evaluation_report(scored, ["family"]).select(
                "family",
                F.lit(size).cast("bigint").alias("n_features"),
                F.col("n").alias("n_test"),
                F.col("accuracy").alias("test_accuracy"),
                F.col("auroc_score").alias("test_auroc"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
