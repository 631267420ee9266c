"""Heart-failure risk as of a date: who will be diagnosed within a year, and what goes with it.

The study censors each case around its own diagnosis. A forecast can't, because nobody knows
who the cases are yet. Here every patient has the same bounds: features come from
the ``HISTORY_DAYS`` before a date, and the label says whether the first target diagnosis
falls in the ``AHEAD_DAYS`` from that date on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortml.ml.logistic import coefficient_table, fit_logistic, score_logistic, with_features
from cohortml.operators import features as FE
from cohortml.operators.cohort import DAY_MS
from cohortml.operators.ranking import dense_index
from cohortml.plans.dataset import Cohort
from cohortml.session import cut_lineage, job_folder, stable_layout

HISTORY_DAYS, AHEAD_DAYS = 1825, 365
DATE = "2013-01-01T00:00:00Z"
BACKTEST_DATES = tuple(f"{year}-01-01T00:00:00Z" for year in range(2010, 2014))


def days_from(date: str, days: int) -> Column:
    """The instant so many days of 86,400 seconds after (or before) a date given with its offset."""
    return F.timestamp_micros(F.unix_micros(F.lit(date).cast("timestamp")) + F.lit(days * DAY_MS * 1000))


def in_history(date: str, shift: int = 0) -> Column:
    """Whether ``ts`` lies in the history of the date ``shift`` days after ``date``."""
    return (F.col("ts") >= days_from(date, shift - HISTORY_DAYS)) & (F.col("ts") < days_from(date, shift))


def _free(date: str, shift: int) -> Column:
    """Whether the first target diagnosis, if any, is not before the date."""
    return F.col("index_ts").isNull() | (F.col("index_ts") >= days_from(date, shift))


def _label(date: str, shift: int) -> Column:
    """1.0 if the first target diagnosis is earlier than a year after the date, else 0.0."""
    soon = F.coalesce(F.col("index_ts") < days_from(date, shift + AHEAD_DAYS), F.lit(False))
    return soon.cast("double").alias("label")


def cohort_at(study: Cohort, date: str = DATE, shift: int = 0) -> DataFrame:
    """``patient_id, label`` of patients diagnosed with anything in the history but not with the target before."""
    is_target = F.col("code") == F.lit(study.spec.target)
    patients = study.shared_diagnoses.groupBy("patient_id").agg(
        F.max(in_history(date, shift)).alias("seen"), F.min(F.when(is_target, F.col("ts"))).alias("index_ts")
    )
    return patients.where(F.col("seen") & _free(date, shift)).select("patient_id", _label(date, shift))


def features_at(study: Cohort, date: str = DATE, shift: int = 0) -> DataFrame:
    """``patient_id, feature, value`` over the events in the history, of every patient."""
    return FE.feature_table(FE.family_features(study.events.where(in_history(date, shift))))


def _vectors(patients: DataFrame, features: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """One vector for each of ``patients``, empty for those with no feature of the vocabulary."""
    found = FE.patient_vectors(features, vocabulary, size).drop("size")
    return patients.join(found, "patient_id", "left").select(
        "patient_id",
        "label",
        F.lit(max(size, 1)).alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


REASONS = "patient_id string, rank int, feature string, score double, score_without double"


@dataclass
class RiskModel:
    """A fitted forecast with its vocabulary.

    ``model`` is None if all training labels were equal; ``only_label`` is then that label, or
    None if there were no training patients.
    """

    model: LogisticRegressionModel | None
    vocabulary: DataFrame
    size: int
    only_label: float | None = None

    def score(self, patients: DataFrame, features: DataFrame) -> DataFrame:
        """``patient_id, label, score``; features that the vocabulary lacks are ignored."""
        return self.score_vectors(patients if self.model is None else _vectors(patients, features, self.vocabulary, self.size))

    def score_vectors(self, rows: DataFrame) -> DataFrame:
        """``patient_id, label, score`` of patients with their vectors over this model's vocabulary."""
        if self.model is None:
            return rows.select("patient_id", "label", F.lit(None).cast("double").alias("score"))
        return score_logistic(self.model, rows).select("patient_id", "label", "score")

    def reasons(self, patients: DataFrame, features: DataFrame, most: int = 3) -> DataFrame:
        """The features without which a patient's score would fall furthest.

        ``patient_id, rank, feature, score, score_without``. A model adds up its coefficients times the
        feature values, so the score without a feature follows from the patient's own sum.
        """
        if self.model is None:
            return patients.sparkSession.createDataFrame([], REASONS)
        scored = self.model.transform(with_features(_vectors(patients, features, self.vocabulary, self.size))).select(
            "patient_id", vector_to_array("probability")[1].alias("score"), vector_to_array("rawPrediction")[1].alias("margin")
        )
        raising = features.join(coefficient_table(self.model, self.vocabulary), "feature").select(
            "patient_id", "feature", (F.col("coefficient") * F.col("value")).alias("share")
        ).where("share > 0")
        without = 1 / (1 + F.exp(F.col("share") - F.col("margin")))
        lower = raising.join(scored, "patient_id").withColumn("score_without", without).where("score_without < score")
        rank = F.row_number().over(Window.partitionBy("patient_id").orderBy("score_without", "feature"))
        return lower.withColumn("rank", rank).where(F.col("rank") <= most).select(
            "patient_id", "rank", "feature", "score", "score_without"
        )

    def save(self, folder: str) -> None:
        """Write the vocabulary and the model, if there is one, to a new folder."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        if self.model is not None:
            self.model.write().save(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """A saved model that was fitted on both labels."""
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(LogisticRegressionModel.load(f"{folder}/model"), vocabulary, vocabulary.count())


def fit_risk_model(study: Cohort, date: str = DATE, shift: int = -AHEAD_DAYS, reg_param: float = 0.1) -> RiskModel:
    """Learn from the cohort a year before ``date``, whose labels are all known at ``date``."""
    patients = cut_lineage(cohort_at(study, date, shift))
    features = cut_lineage(features_at(study, date, shift).join(patients.select("patient_id"), "patient_id", "left_semi"))
    vocabulary, size = FE.feature_vocabulary(features)
    return fit_vectors(_vectors(patients, features, vocabulary, size), vocabulary, size, reg_param)


def fit_vectors(rows: DataFrame, vocabulary: DataFrame, size: int, reg_param: float = 0.1, stored: bool = False) -> RiskModel:
    """Learn from patients with labels and vectors; ``stored`` if they come straight from a written table."""
    labels = rows.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if labels.low == labels.high:
        return RiskModel(None, vocabulary, size, labels.low)
    rows = with_features(stable_layout(rows, stored=stored))
    return RiskModel(fit_logistic(rows, reg_param, max_iter=50, fit_intercept=True), vocabulary, size)


def yearly_risk_forecast(study: Cohort, folder: str, date: str = DATE) -> DataFrame:
    """``patient_id, label, score`` for the cohort at ``date``; the fitted model is kept in ``folder``."""
    model = fit_risk_model(study, date)
    model.save(folder)
    return model.score(cohort_at(study, date), features_at(study, date))


def forecast_reasons(study: Cohort, date: str = DATE, most: int = 3) -> DataFrame:
    """For each patient of the cohort at ``date``, the findings that raise the forecast risk most (see ``RiskModel.reasons``)."""
    return fit_risk_model(study, date).reasons(cohort_at(study, date), cut_lineage(features_at(study, date)), most)


def in_bands(patients: DataFrame, bands: int = 10) -> DataFrame:
    """``patients`` with ``band``: 1 for the highest ``risk``, in sizes that differ by one at most, larger bands first.

    Equal to ``ntile`` over all rows, which would put them all into one task.
    """
    ranked, total = dense_index(patients, [F.desc("risk"), F.col("patient_id")], "_at")
    small, larger = divmod(total, bands)
    at, in_larger = F.col("_at"), larger * (small + 1)
    band = F.when(at < in_larger, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - in_larger) / max(small, 1)))
    return ranked.withColumn("band", (band + 1).cast("int")).drop("_at")


def history_vectors(study: Cohort, moments: list[tuple[str, int]]) -> tuple[DataFrame, DataFrame, int]:
    """Cohorts and feature vectors at several dates from one pass over the events, with their vocabulary and its size.

    One row per patient who was seen before any of the ``moments`` (date and shift): ``patient_id, seen, index_ts,
    entries``, written as a table. ``seen`` tells for each moment whether its history has a diagnosis, and each
    entry has a ``feature_index`` and the feature's value in each history (see ``vectors_at``).
    """
    histories = [in_history(date, shift) for date, shift in moments]
    is_target = F.col("code") == F.lit(study.spec.target)
    patients = study.shared_diagnoses.groupBy("patient_id").agg(
        *[F.max(h).alias(f"_seen{k}") for k, h in enumerate(histories)], F.min(F.when(is_target, F.col("ts"))).alias("index_ts")
    )
    seen = [F.coalesce(f"_seen{k}", F.lit(False)) for k in range(len(moments))]
    patients = patients.where(reduce(Column.__or__, seen)).select("patient_id", F.array(*seen).alias("seen"), "index_ts")
    events = study.events.where(reduce(Column.__or__, histories))
    vocabulary, size = FE.feature_vocabulary(
        FE.named_events(events).select(F.concat("source", F.lit(":"), "name").alias("feature"))
    )
    entries = FE.period_features(events, histories).withColumn("feature", F.concat("family", F.lit(":"), "name"))
    entries = entries.join(vocabulary, "feature").groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "by_period"))).alias("entries")
    )
    path = job_folder(study.spark, "histories")
    patients.join(entries, "patient_id", "left").write.parquet(path)
    return study.spark.read.parquet(path), vocabulary, size


def vectors_at(histories: DataFrame, size: int, k: int, date: str, shift: int = 0) -> DataFrame:
    """``patient_id, label, size, indices, values`` of the cohort at moment ``k`` of ``history_vectors``, which is this one."""
    found = F.filter(F.coalesce("entries", F.array()), lambda e: e["by_period"][k].isNotNull())
    return histories.where(F.col("seen")[k] & _free(date, shift)).select(
        "patient_id",
        _label(date, shift),
        F.lit(max(size, 1)).alias("size"),
        F.transform(found, lambda e: e["feature_index"]).alias("indices"),
        F.transform(found, lambda e: e["by_period"][k]).alias("values"),
    )


def forecast_backtest(study: Cohort, dates: tuple[str, ...] = BACKTEST_DATES) -> DataFrame:
    """Forecast risks against what happened in the year after each of ``dates``, by tenths of the cohort.

    ``date, band, patients, expected, cases``: band 1 has the highest risks, ``expected`` is their
    sum and ``cases`` counts those who did fall ill. Each model learns from the cohort a year before
    its date. If that had one label only, this is everyone's risk; if it had no patients, the date has no rows.
    All cohorts share one vocabulary; a feature that a model's training cohort lacks has the coefficient 0.
    """
    moments = [(date, shift) for date in dates for shift in (-AHEAD_DAYS, 0)]
    times = study.spark.range(1).select(F.array(*[F.unix_micros(days_from(*m)) for m in moments])).first()[0]
    distinct = {time: moment for time, moment in zip(times, moments)}
    histories, vocabulary, size = history_vectors(study, list(distinct.values()))
    place = {moment: list(distinct).index(time) for time, moment in zip(times, moments)}
    parts = []
    for date in dates:
        train, cohort = (vectors_at(histories, size, place[date, shift], date, shift) for shift in (-AHEAD_DAYS, 0))
        model = fit_vectors(train, vocabulary, size, stored=True)
        patients = model.score_vectors(cohort)
        if model.model is None:
            patients = patients.where(F.lit(model.only_label is not None))
        risk = F.coalesce("score", F.lit(model.only_label).cast("double"))
        parts.append(
            in_bands(patients.withColumn("risk", risk))
            .groupBy(days_from(date, 0).alias("date"), "band")
            .agg(F.count("*").alias("patients"), F.sum("risk").alias("expected"), F.count_if(F.col("label") == 1.0).alias("cases"))
        )
    return reduce(DataFrame.unionByName, parts)


def risk_factors(study: Cohort, date: str = DATE) -> DataFrame:
    """How often, and with what mean value, later cases and controls have each feature.

    ``feature, cases, controls, case_mean, control_mean, odds_ratio``. Patients without a feature
    count as lacking it. The odds ratio is null where its divisor is 0.
    """
    patients = cut_lineage(cohort_at(study, date))
    total = patients.agg(F.count_if(F.col("label") == 1.0).alias("cases"), F.count_if(F.col("label") == 0.0).alias("controls")).first()
    case, control = F.col("label") == 1.0, F.col("label") == 0.0
    counted = features_at(study, date).join(patients, "patient_id").groupBy("feature").agg(
        F.count_if(case).alias("cases"),
        F.count_if(control).alias("controls"),
        F.avg(F.when(case, F.col("value"))).alias("case_mean"),
        F.avg(F.when(control, F.col("value"))).alias("control_mean"),
    )
    cases, controls = F.col("cases").cast("double"), F.col("controls").cast("double")
    divisor = controls * (F.lit(total.cases) - cases)
    odds = F.when(divisor != 0, cases * (F.lit(total.controls) - controls) / divisor)
    return counted.withColumn("odds_ratio", odds)


def target_candidates(study: Cohort) -> DataFrame:
    """For every diagnosis code: patients who have it, and those with history before the gap.

    ``code, cases, usable_cases``. A case is usable if any named event (or vital sign) of the
    patient is earlier than the first diagnosis of the code minus the study's gap, so only each
    patient's earliest event matters.
    """
    named = F.col("name").isNotNull() & (F.col("name") != "")
    begins = study.events.where((F.col("source") == "vital") | named).groupBy("patient_id").agg(F.min("ts").alias("begins"))
    coded = study.shared_diagnoses.where(F.col("code").isNotNull() & (F.col("code") != ""))
    first = coded.groupBy("patient_id", "code").agg(F.min("ts").alias("index_ts"))
    usable = F.unix_micros("begins") < F.unix_micros("index_ts") - F.lit(study.spec.gap_ms * 1000)
    return first.join(begins, "patient_id").groupBy("code").agg(
        F.count("*").alias("cases"), F.count_if(usable).alias("usable_cases")
    )
