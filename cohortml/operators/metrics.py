"""Evaluation of scored tables: accuracy, confusion counts, ROC curve and AUROC.

A scored table has ``label`` (0.0 or 1.0), ``prediction`` (0.0 or 1.0) and, for curves,
``score``. Everything is an aggregation or a distributed running sum over distinct
scores; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.operators.ranking import running_totals

POSITIVE = 1.0


def accuracy(scored: DataFrame) -> DataFrame:
    """``n, accuracy``; accuracy is null when there are no rows."""
    return scored.agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def error_rate(scored: DataFrame) -> DataFrame:
    """``n, error_rate``, the share of wrong predictions (null when there are no rows)."""
    return scored.agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error_rate"),
    )


def _cells() -> list[Column]:
    pos, pred = F.col("label") == POSITIVE, F.col("prediction") == POSITIVE
    return [
        F.count_if(~pos & ~pred).cast("bigint").alias("tn"),
        F.count_if(~pos & pred).cast("bigint").alias("fp"),
        F.count_if(pos & ~pred).cast("bigint").alias("fn"),
        F.count_if(pos & pred).cast("bigint").alias("tp"),
    ]


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four rows ``actual, predicted, n``; empty cells have n 0."""
    wide = scored.agg(*_cells())
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
        for a, p, c in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))
    ]
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.actual", "c.predicted", "c.n")


def _score_counts(scored: DataFrame, groups: list[str], score: str) -> DataFrame:
    """Positives and negatives per group and distinct score, with running sums from the top."""
    counts = scored.groupBy(*groups, F.col(score).alias("_s")).agg(
        F.count_if(F.col("label") == POSITIVE).alias("pos"),
        F.count_if(F.col("label") != POSITIVE).alias("neg"),
        F.lit(1).alias("_one"),
    )
    return running_totals(counts, groups, [F.col("_s").desc()], ["pos", "neg", "_one"])


def auroc_by(scored: DataFrame, groups: list[str], score: str = "score") -> DataFrame:
    """``groups..., auroc`` by the trapezoid rule over distinct scores.

    Equals the probability that a random case scores above a random control, ties
    counting one half; null when a group lacks a class.
    """
    c = _score_counts(scored, groups, score)
    area = F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + 0.5 * F.col("pos")))
    per = c.groupBy(*groups).agg(
        area.alias("_area"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    )
    value = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p") * F.col("_n")))
    return per.select(*groups, value.cast("double").alias("auroc"))


def _hard_auroc(tn, fp, fn, tp) -> Column:
    p, n = fn + tp, tn + fp
    return F.when((p > 0) & (n > 0), 0.5 * (tp / p + tn / n)).cast("double")


def auroc(scored: DataFrame) -> DataFrame:
    """``auroc_hard`` from predictions ((TPR + TNR) / 2) and ``auroc_score`` from scores.

    Always one row; both are null unless both classes are present.
    """
    report = evaluation_report(scored.withColumn("_g", F.lit(0)), ["_g"])
    one = scored.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return one.join(report, "_g", "left").select("auroc_hard", "auroc_score")


def roc_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """``point, threshold, fpr, tpr``: (0, 0), one point per distinct score from the top, (1, 1).

    Returns no rows unless both classes are present. The last point is added even when
    the previous one is already (1, 1). Only the two class totals reach the driver.
    """
    spark = scored.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    totals = scored.agg(
        F.count_if(F.col("label") == POSITIVE).alias("P"), F.count_if(F.col("label") != POSITIVE).alias("N")
    ).first()
    if not totals["P"] or not totals["N"]:
        return spark.createDataFrame([], schema)
    c = _score_counts(scored, [], score)
    inner = c.select(
        F.col("cum__one").cast("int").alias("point"),
        F.col("_s").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(totals["N"]))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(totals["P"]))).alias("tpr"),
    )
    first = spark.createDataFrame([(0, None, 0.0, 0.0)], schema)
    last = c.agg((F.max("cum__one") + 1).cast("int").alias("point")).select(
        "point", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")
    )
    return first.unionByName(inner).unionByName(last)


def evaluation_report(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: n, tn, fp, fn, tp, accuracy, auroc_hard and auroc_score."""
    counts = scored.groupBy(*groups).agg(F.count("*").cast("bigint").alias("n"), *_cells())
    areas = auroc_by(scored, groups, "score").withColumnRenamed("auroc", "auroc_score")
    joined = counts.join(areas, groups, "left")
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return joined.select(
        *groups,
        "n",
        "tn",
        "fp",
        "fn",
        "tp",
        F.when(F.col("n") > 0, (tn + tp) / F.col("n")).cast("double").alias("accuracy"),
        _hard_auroc(tn, fp, fn, tp).alias("auroc_hard"),
        "auroc_score",
    )


def rule_scores(labelled: DataFrame, diagnosis_features: DataFrame, lo: float = 390.0, hi: float = 495.0) -> DataFrame:
    """A fixed-rule scored table: ``patient_id, label, score, prediction``.

    The score is the number of distinct in-range codes among a patient's kept diagnosis
    features (codes as exact strings); the prediction is 1.0 when the score is at least 2.
    It gives the metric operators inputs with exact, model-free answers.
    """
    from cohortml.operators.cohort import in_code_range

    per_patient = diagnosis_features.groupBy("patient_id").agg(
        F.count_if(in_code_range(F.col("code"), lo, hi)).cast("double").alias("score")
    )
    joined = labelled.select("patient_id", "label").join(per_patient, "patient_id", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return joined.select(
        "patient_id",
        "label",
        score.alias("score"),
        F.when(score >= 2.0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
