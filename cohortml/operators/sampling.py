"""Reproducible, class-balanced splits of the labelled dataset.

Every draw is a key hash of ``patient_id`` and the seed (see ``functions.draws``), so a
patient's split does not depend on row order, partitioning or other patients. Train and
test controls come from one draw per control, which keeps the two sets disjoint:

- a control with ``u < p`` trains, ``p = min(1, train cases / controls)``;
- the imbalanced test set takes every other control (``u >= p``);
- the balanced test set takes ``p <= u < p + q``, ``q = min(1 - p, (test cases + 1) / controls)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.functions.draws import poisson_count, uniform
from cohortml.operators.ranking import running_totals

SEED = 7
TEST_FRACTION = 0.2


@dataclass
class Split:
    """Holdout and control draws over a labelled dataset (``patient_id, label, ...``)."""

    labelled: DataFrame
    seed: int = SEED
    test_fraction: float = TEST_FRACTION

    @cached_property
    def _drawn(self) -> DataFrame:
        u_case = uniform("patient_id", self.seed, "holdout")
        u_control = uniform("patient_id", self.seed, "control")
        return self.labelled.withColumn(
            "_u", F.when(F.col("label") == 1.0, u_case).otherwise(u_control)
        )

    @cached_property
    def holdout(self) -> DataFrame:
        """``patient_id, split`` for every case."""
        cases = self._drawn.filter(F.col("label") == 1.0)
        split = F.when(F.col("_u") < self.test_fraction, F.lit("test")).otherwise(F.lit("train"))
        return cases.select("patient_id", split.alias("split"))

    @cached_property
    def _counts(self) -> dict[str, int]:
        """Train cases, test cases and controls: one small aggregate on the driver."""
        row = self._drawn.agg(
            F.count_if((F.col("label") == 1.0) & (F.col("_u") >= self.test_fraction)).alias("train_cases"),
            F.count_if((F.col("label") == 1.0) & (F.col("_u") < self.test_fraction)).alias("test_cases"),
            F.count_if(F.col("label") == 0.0).alias("controls"),
        ).first()
        return row.asDict()

    @property
    def p(self) -> float:
        c = self._counts
        return min(1.0, c["train_cases"] / c["controls"]) if c["controls"] else 0.0

    @property
    def q(self) -> float:
        c = self._counts
        return min(1.0 - self.p, (c["test_cases"] + 1) / c["controls"]) if c["controls"] else 0.0

    def _rows(self, case_test: bool, lo: float, hi: float) -> DataFrame:
        d = self._drawn
        cases = (F.col("label") == 1.0) & (
            (F.col("_u") < self.test_fraction) if case_test else (F.col("_u") >= self.test_fraction)
        )
        controls = (F.col("label") == 0.0) & (F.col("_u") >= lo) & (F.col("_u") < hi)
        return d.filter(cases | controls).drop("_u")

    @property
    def train(self) -> DataFrame:
        """Training cases plus controls with ``u < p``."""
        return self._rows(False, 0.0, self.p)

    @property
    def test_imbalanced(self) -> DataFrame:
        """Held-out cases plus every control not drawn for training."""
        return self._rows(True, self.p, 2.0)

    @property
    def test_balanced(self) -> DataFrame:
        """Held-out cases plus about as many controls, none used for training."""
        return self._rows(True, self.p, self.p + self.q)


def class_counts(split: Split) -> DataFrame:
    """``split, label, n`` for all, train, test_imbalanced and test_balanced.

    Each set is counted in one aggregation over the drawn table; empty cells show as 0.
    """
    d = split._drawn
    tf, p, q = split.test_fraction, split.p, split.q
    is_case = F.col("label") == 1.0
    u = F.col("_u")
    member = {
        "all": F.lit(True),
        "train": F.when(is_case, u >= tf).otherwise(u < p),
        "test_imbalanced": F.when(is_case, u < tf).otherwise(u >= p),
        "test_balanced": F.when(is_case, u < tf).otherwise((u >= p) & (u < p + q)),
    }
    aggs = [
        F.count_if(cond & (F.col("label") == lab)).cast("bigint").alias(f"{name}|{lab}")
        for name, cond in member.items()
        for lab in (0.0, 1.0)
    ]
    wide = d.agg(*aggs)
    cells = [
        F.struct(F.lit(name).alias("split"), F.lit(lab).alias("label"), F.col(f"`{name}|{lab}`").alias("n"))
        for name in member
        for lab in (0.0, 1.0)
    ]
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.split", "c.label", "c.n")


def bag_weight(bag: Column, seed: int = SEED) -> Column:
    """How often a bag holds the row's ``patient_id``: a function of the two and the seed only."""
    key = F.concat(bag.cast("string"), F.lit(":"), F.col("patient_id"))
    return poisson_count(uniform(key, seed, "bag")).cast("int")


def bootstrap_weights(train: DataFrame, bags: int = 10, seed: int = SEED) -> DataFrame:
    """``bag, patient_id, weight``: a Poisson(1) count per patient and bag, zeros included.

    The sum of ten 10% draws with replacement is Poisson with mean 1; here the count is
    drawn directly from a key hash of (bag, patient_id), so it needs no extra partitions.
    """
    bagged = train.select("patient_id", F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("bag"))
    return bagged.select(F.col("bag").cast("int"), "patient_id", bag_weight(F.col("bag"), seed).alias("weight"))


def fold_assignment(train: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """``patient_id, label, fold``: within each label, a random order dealt round-robin.

    Fold sizes within a label differ by at most 1. The order is a key hash, and ranks
    come from distributed running counts rather than a single-task window.
    """
    drawn = train.select("patient_id", "label", uniform("patient_id", seed, "fold").alias("_u"), F.lit(1).alias("_one"))
    ranked = running_totals(drawn, ["label"], [F.col("_u"), F.col("patient_id")], ["_one"])
    return ranked.select(
        "patient_id", "label", ((F.col("cum__one") - 1) % folds).cast("int").alias("fold")
    )
