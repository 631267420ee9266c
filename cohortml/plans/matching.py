"""The study on matched pairs: each case beside a control observed over the same period.

In the standard study controls keep their whole history while cases lose the part before their diagnosis, so the
length of a history alone can tell them apart. Here both members of a pair are cut at the same time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.ml.logistic import fit_logistic, score_logistic, with_features
from cohortml.operators import features as FE
from cohortml.operators.cohort import DAY_MS
from cohortml.operators.ranking import dense_index
from cohortml.plans.dataset import Cohort
from cohortml.session import cut_lineage, job_folder, stable_layout

DAY_US = DAY_MS * 1000
PAIR = "patient_id string, case_id string, label double, cutoff_us long"


def observed_patients(study: Cohort) -> DataFrame:
    """When each diagnosed patient's events begin and end, with the first one that gives a feature.

    ``patient_id, first_us, last_us, feature_us, index_us, cutoff_us``, in microseconds; the last two are
    null for controls. Cases without a feature before their cutoff are left out.
    """
    us, is_dx = F.unix_micros("ts"), F.col("source") == "dx"
    named = (F.col("source") == "vital") | (F.col("name") != "")
    gives_feature = named & (F.col("source").isin(*FE.COUNTED) | F.col("value").isNotNull())
    patients = study.events.groupBy("patient_id").agg(
        F.min(us).alias("first_us"),
        F.max(us).alias("last_us"),
        F.min(F.when(gives_feature, us)).alias("feature_us"),
        F.min(F.when(is_dx & (F.col("name") == F.lit(study.spec.target)), us)).alias("index_us"),
        F.max(is_dx).alias("diagnosed"),
    )
    cutoff = F.col("index_us") - F.lit(study.spec.gap_ms * 1000)
    usable = F.col("index_us").isNull() | (F.col("feature_us") < F.col("cutoff_us"))
    return patients.where("diagnosed and feature_us is not null").withColumn("cutoff_us", cutoff).where(usable).drop("diagnosed")


def pair_up(cases: pd.DataFrame, controls: pd.DataFrame, apart_us: int) -> pd.DataFrame:
    """Give each case in turn the free control that fits it and began nearest to it, if there is one."""
    cases, controls = (d.sort_values(["first_us", "patient_id"]) for d in (cases, controls))
    first, last, feature = (controls[c].to_numpy() for c in ("first_us", "last_us", "feature_us"))
    free, pairs = np.ones(len(controls), dtype=bool), []
    for case in cases.itertuples():
        low = np.searchsorted(first, case.first_us - apart_us, "left")
        high = np.searchsorted(first, case.first_us + apart_us, "right")
        near = slice(low, high)
        fits = np.flatnonzero(free[near] & (last[near] >= case.index_us) & (feature[near] < case.cutoff_us)) + low
        if len(fits):
            at = fits[np.abs(first[fits] - case.first_us).argmin()]
            free[at] = False
            pairs.append((case.patient_id, case.patient_id, 1.0, int(case.cutoff_us)))
            pairs.append((controls["patient_id"].iat[at], case.patient_id, 0.0, int(case.cutoff_us)))
    return pd.DataFrame(pairs, columns=["patient_id", "case_id", "label", "cutoff_us"])


def matched_pairs(patients: DataFrame, apart_days: int = 90, block_rows: int = 100_000) -> DataFrame:
    """Pair cases with controls until no free case and free control fit each other.

    Returns ``patient_id, case_id, label, cutoff_us``. A control fits if it began within ``apart_days`` of the case,
    was still observed at the case's diagnosis and has a feature before the case's cutoff.

    Patients are cut into blocks of ``block_rows`` in the order in which they began. In each step every block
    of cases meets one block of controls: first its own, then those further off, as far as ``apart_days``
    reach. So no task holds more than two blocks, no two tasks offer the same control, and every case has
    met every control that could fit it. Only the bounds of the blocks reach the driver.
    """
    apart_us = apart_days * DAY_US
    ranked, _ = dense_index(patients, ["first_us", "patient_id"], "_at")
    blocks = cut_lineage(ranked.withColumn("block", F.floor(F.col("_at") / block_rows)).drop("_at"))
    bounds = blocks.groupBy("block").agg(F.min("first_us").alias("low"), F.max("first_us").alias("high")).orderBy("block").collect()
    lows, highs = (np.array([b[c] for b in bounds], dtype=np.int64) for c in ("low", "high"))
    reach = int((np.searchsorted(lows, highs + apart_us, "right") - 1 - np.arange(len(bounds))).max(initial=0))
    controls = blocks.where("index_us is null")
    # New columns, so that Spark can tell the two sides apart when they meet.
    cases = blocks.where("index_us is not null").select(*[F.col(c).alias(c) for c in blocks.columns])
    pairs = patients.sparkSession.createDataFrame([], PAIR)
    for step in sorted(range(-reach, reach + 1), key=abs):
        met = cases.withColumn("block", F.col("block") + step).groupBy("block").cogroup(controls.groupBy("block"))
        new = cut_lineage(met.applyInPandas(lambda left, right: pair_up(left, right, apart_us), PAIR))
        pairs = pairs.unionByName(new)
        cases = cut_lineage(cases.join(new, "patient_id", "left_anti"))
        if cases.isEmpty():
            break
        controls = controls.join(new, "patient_id", "left_anti")
    return pairs


def matched_study(study: Cohort, apart_days: int = 90, folds: int = 3, seed: int = 7) -> DataFrame:
    """``patient_id, case_id, label, cutoff, score`` for every patient of a matched pair.

    Features come from events before the pair's cutoff. Pairs are dealt into ``folds`` in an order set by
    ``seed``, and each fold is scored by a model that learned from the others; a lone pair has a null score.
    """
    spark, folder = study.spark, job_folder(study.spark, "matched_study")
    pairs = cut_lineage(matched_pairs(observed_patients(study), apart_days))
    order = F.md5(F.concat(F.lit(f"{seed}:"), "case_id"))
    dealt, count = dense_index(pairs.where("label = 1").select("case_id", order.alias("_order")), ["_order", "case_id"], "_at")
    pairs.join(dealt.select("case_id", (F.col("_at") % folds).alias("fold")), "case_id").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    result = pairs.withColumn("cutoff", F.timestamp_micros("cutoff_us"))
    if count < 2:
        return result.select("patient_id", "case_id", "label", "cutoff", F.lit(None).cast("double").alias("score"))

    events = study.events.join(pairs.select("patient_id", "cutoff_us"), "patient_id").where(F.unix_micros("ts") < F.col("cutoff_us"))
    features = cut_lineage(FE.feature_table(FE.family_features(events)))
    vocabulary, size = FE.feature_vocabulary(features)
    vectors = FE.patient_vectors(features, vocabulary, size).join(pairs.select("patient_id", "label", "fold"), "patient_id")
    rows = with_features(cut_lineage(vectors))
    scores = spark.createDataFrame([], "patient_id string, score double")
    for fold in range(min(folds, count)):
        model = fit_logistic(stable_layout(rows.where(F.col("fold") != fold)), max_iter=50, fit_intercept=True)
        scores = scores.unionByName(score_logistic(model, rows.where(F.col("fold") == fold)).select("patient_id", "score"))
    return result.join(scores, "patient_id").select("patient_id", "case_id", "label", "cutoff", "score")
