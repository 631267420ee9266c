"""Bagged logistic regression: one model per bootstrap bag, combined at scoring time.

Each member is a logistic regression fitted with a Poisson(1) weight per training
patient (``operators.sampling.bootstrap_weights``), which equals fitting on a bootstrap
resample but keeps the training rows and their partitions as they are.

Scoring works from a coefficient table ``member, feature_index, coefficient`` plus one
intercept per member, so a model can be saved as a table, reloaded, or given by hand.
Feature numbers belong to one dataset's vocabulary. To score another dataset, keep the model by feature
names (``named``) and give it that dataset's numbers (``numbered``); a name that either side lacks counts 0.
Three combiners are offered:

- ``margin`` (default): mean margin m; raw = m, probability = sigmoid(m);
- ``probability``: the mean of the members' sigmoids;
- ``vote``: 1 when more than half of the members' probabilities exceed the threshold.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.ml.logistic import fit_logistic, with_features
from cohortml.operators.sampling import SEED, bag_weight
from cohortml.session import job_folder

#: Largest model, in bytes of its coefficients, that is sent whole to every executor.
BROADCAST_BYTES = 256 << 20
COMBINERS = ("margin", "probability", "vote")


def sigmoid(x):
    return 1.0 / (1.0 + F.exp(-x))


@dataclass
class BaggedLogisticModel:
    """Members as a coefficient table, with intercepts (by default 0) and the decision threshold."""

    coefficients: DataFrame  # member, feature_index (or feature), coefficient
    intercepts: list[float] | None = None
    size: int = 0
    threshold: float = 0.5

    def __post_init__(self):
        if self.intercepts is None:
            last = self.coefficients.agg(F.max("member")).first()[0]
            self.intercepts = [0.0] * (0 if last is None else last + 1)

    def named(self, vocabulary: DataFrame) -> "BaggedLogisticModel":
        """This model with feature names for numbers, so that it no longer depends on the vocabulary."""
        table = self.coefficients.join(vocabulary, "feature_index").select("member", "feature", "coefficient")
        return replace(self, coefficients=table)

    def numbered(self, vocabulary: DataFrame) -> "BaggedLogisticModel":
        """A model by feature names with the numbers of ``vocabulary`` (``feature, feature_index``), ready to score its dataset."""
        table = self.coefficients.join(vocabulary, "feature").select("member", "feature_index", "coefficient")
        return replace(self, coefficients=table)

    @property
    def members(self) -> int:
        return len(self.intercepts)

    def margins(self, dataset: DataFrame, keep: tuple[str, ...] = ("patient_id",)) -> DataFrame:
        """``keep`` and ``margins`` (one margin per member) for each patient of ``dataset``.

        The coefficients, one row per feature, are broadcast up to ``BROADCAST_BYTES``. Then the
        products are summed in order where the patient's row lies, and at most one row of sums
        per patient is shuffled, or none if ``dataset`` is already partitioned by patient.
        Larger models are joined by feature; their sums can differ in the last digits.
        """
        by_member = [
            F.coalesce(F.sum(F.when(F.col("member") == b, F.col("coefficient"))), F.lit(0.0)) for b in range(self.members)
        ]
        weights = self.coefficients.groupBy("feature_index").agg(F.array(*by_member).alias("_w"))
        if 8 * self.size * (self.members + 1) <= BROADCAST_BYTES:
            weights = F.broadcast(weights)
        entries = dataset.select(*keep, F.explode_outer(F.arrays_zip("indices", "values")).alias("_e")).select(
            *keep, F.col("_e.indices").alias("feature_index"), F.col("_e.values").alias("_value")
        )
        products = entries.join(weights, "feature_index", "left")
        sums = [
            (F.coalesce(F.sum(F.get("_w", b) * F.col("_value")), F.lit(0.0)) + float(start)).alias(f"_m{b}")
            for b, start in enumerate(self.intercepts)
        ]
        summed = products.groupBy(*keep).agg(*sums)
        return summed.select(*keep, F.array(*[f"_m{b}" for b in range(self.members)]).alias("margins"))

    def score(self, dataset: DataFrame, combine: str = "margin", keep: tuple[str, ...] = ("patient_id",)) -> DataFrame:
        """``keep`` with the combiner's columns (see the module docstring)."""
        if combine not in COMBINERS:
            raise ValueError(f"combine must be one of {COMBINERS}")
        m = self.margins(dataset, keep)
        n = float(self.members)
        t = self.threshold
        if combine == "margin":
            mean = F.aggregate("margins", F.lit(0.0), lambda a, x: a + x) / n
            prob = sigmoid(mean)
            return m.select(
                *keep,
                mean.alias("raw"),
                prob.alias("probability"),
                F.when(prob > t, 1.0).otherwise(0.0).alias("prediction"),
            )
        if combine == "probability":
            prob = F.aggregate("margins", F.lit(0.0), lambda a, x: a + sigmoid(x)) / n
            return m.select(
                *keep, prob.alias("probability"), F.when(prob > t, 1.0).otherwise(0.0).alias("prediction")
            )
        votes = F.size(F.filter("margins", lambda x: sigmoid(x) > t))
        return m.select(
            *keep,
            votes.cast("int").alias("votes"),
            F.when(votes * 2 > self.members, 1.0).otherwise(0.0).alias("prediction"),
        )

    def agreement(self, dataset: DataFrame) -> DataFrame:
        """Per patient: each combiner's decision and how many members agree with it.

        ``patient_id, members, by_margin, by_probability, by_vote`` and, for each decision,
        the count of members whose own prediction matches it.
        """
        m = self.margins(dataset)
        n = float(self.members)
        t = self.threshold
        own = F.transform("margins", lambda x: F.when(sigmoid(x) > t, 1.0).otherwise(0.0))
        mean_margin = F.aggregate("margins", F.lit(0.0), lambda a, x: a + x) / n
        mean_prob = F.aggregate("margins", F.lit(0.0), lambda a, x: a + sigmoid(x)) / n
        votes = F.size(F.filter("margins", lambda x: sigmoid(x) > t))
        decided = m.select(
            "patient_id",
            own.alias("_own"),
            F.when(sigmoid(mean_margin) > t, 1.0).otherwise(0.0).alias("by_margin"),
            F.when(mean_prob > t, 1.0).otherwise(0.0).alias("by_probability"),
            F.when(votes * 2 > self.members, 1.0).otherwise(0.0).alias("by_vote"),
        )

        def agreeing(col: str):
            return F.size(F.filter("_own", lambda p: p == F.col(col))).cast("int").alias(f"agree_{col[3:]}")

        return decided.select(
            "patient_id",
            F.lit(self.members).cast("int").alias("members"),
            "by_margin",
            "by_probability",
            "by_vote",
            agreeing("by_margin"),
            agreeing("by_probability"),
            agreeing("by_vote"),
        )

    def save(self, path: str) -> None:
        """Write the coefficient table and the parameters (overwriting)."""
        spark = self.coefficients.sparkSession
        self.coefficients.write.mode("overwrite").parquet(f"{path}/coefficients")
        meta = {"intercepts": self.intercepts, "size": self.size, "threshold": self.threshold}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaggedLogisticModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(spark.read.parquet(f"{path}/coefficients"), meta["intercepts"], meta["size"], meta["threshold"])


def fit_bagged(
    train: DataFrame,
    size: int,
    bags: int = 10,
    reg_param: float = 0.1,
    max_iter: int = 100,
    threshold: float = 0.5,
    seed: int = SEED,
    parallelism: int = 4,
) -> BaggedLogisticModel:
    """Fit one weighted logistic regression per bag (concurrently, as separate jobs).

    Each member is written to the shared folder as soon as it is fitted, so only those being fitted are in memory.

    ``train`` has ``patient_id, label, size, indices, values``. Rows with weight 0 are
    left out of their bag, as they would be from a resample.
    """
    spark = train.sparkSession
    data = with_features(train)
    folder = job_folder(spark, "bagged-members")

    def one(bag: int) -> float:
        rows = data.withColumn("weight", bag_weight(F.lit(bag), seed)).filter(F.col("weight") > 0)
        model = fit_logistic(rows, reg_param, max_iter, weight_col="weight")
        table = spark.createDataFrame([(model.coefficients.toArray().tolist(),)], "w array<double>")
        table.coalesce(1).select(F.posexplode("w").alias("feature_index", "coefficient")).write.parquet(f"{folder}/member={bag}")
        return float(model.intercept)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, bags))) as pool:
        intercepts = list(pool.map(one, range(bags)))
    table = spark.read.schema("feature_index int, coefficient double, member int").parquet(folder)
    return BaggedLogisticModel(table, intercepts, size, threshold)


def member_coefficients(model: BaggedLogisticModel) -> DataFrame:
    """``member, feature, coefficient`` for every member and feature of a model by names."""
    return model.coefficients.select(F.col("member").cast("int"), "feature", "coefficient")
