"""Cohort construction: diagnoses, index dates, labels and censoring.

A patient is a case when any diagnosis carries the target code (``428.0``, compared as an
exact string) and a control otherwise. The index date of a case is its first target
diagnosis. To predict the outcome ahead of time, a case keeps only events that precede
its index date by more than the prediction gap; controls keep everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.functions.parsing import numeric_value

TARGET_CODE = "428.0"
RANGE_LOW, RANGE_HIGH = 390.0, 495.0
DAY_MS = 86_400_000
GAP_MS = 365 * DAY_MS
# Parts over which one patient's events are dealt for the join with the index dates.
SALTS = 16
#: Index dates that are sent whole to every executor; each takes about 100 bytes there.
BROADCAST_CASES = 2_000_000


def build_diagnoses(encounters: DataFrame, codes: DataFrame) -> DataFrame:
    """Each diagnosis code with the patient and time of its encounter (inner join).

    Codes without a loaded encounter and encounters without codes drop out; an
    encounter loaded twice gives each of its codes twice.
    """
    return encounters.join(codes, "encounter_id", "inner").select("patient_id", "ts", "code")


def in_code_range(code, lo: float = RANGE_LOW, hi: float = RANGE_HIGH):
    """Whether a code read as a number (invalid text as 0) lies strictly inside (lo, hi)."""
    n = numeric_value(code)
    return (n > lo) & (n < hi)


def filter_code_range(diagnoses: DataFrame, lo: float = RANGE_LOW, hi: float = RANGE_HIGH) -> DataFrame:
    """Diagnoses whose code lies strictly inside the circulatory range."""
    return diagnoses.filter(in_code_range(F.col("code"), lo, hi))


def cohort_profile(diagnoses: DataFrame, lo: float = RANGE_LOW, hi: float = RANGE_HIGH) -> DataFrame:
    """in_range_diagnoses, in_range_patients and all_patients, in one row.

    One aggregation per patient (partially combined on the map side) followed by a
    global sum avoids the row expansion of several distinct counts in one aggregate.
    """
    per_patient = diagnoses.groupBy("patient_id").agg(
        F.count_if(in_code_range(F.col("code"), lo, hi)).alias("in_range")
    )
    return per_patient.agg(
        F.coalesce(F.sum("in_range"), F.lit(0)).cast("bigint").alias("in_range_diagnoses"),
        F.count_if(F.col("in_range") > 0).cast("bigint").alias("in_range_patients"),
        F.count("*").cast("bigint").alias("all_patients"),
    )


def approx_cohort_profile(
    diagnoses: DataFrame, lo: float = RANGE_LOW, hi: float = RANGE_HIGH, rsd: float = 0.01
) -> DataFrame:
    """``cohort_profile`` with HyperLogLog++ patient counts: one pass, no shuffle of ids."""
    in_range = in_code_range(F.col("code"), lo, hi)
    return diagnoses.agg(
        F.count_if(in_range).cast("bigint").alias("in_range_diagnoses"),
        F.approx_count_distinct(F.when(in_range, F.col("patient_id")), rsd).cast("bigint").alias(
            "in_range_patients"
        ),
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("all_patients"),
    )


def code_frequency(in_range: DataFrame) -> DataFrame:
    """Row count per exact code string."""
    return in_range.groupBy("code").agg(F.count("*").cast("bigint").alias("n"))


def approx_code_patients(in_range: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct patients per code, in one aggregation."""
    return in_range.groupBy("code").agg(
        F.count("*").cast("bigint").alias("n"),
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients"),
    )


def patient_status(diagnoses: DataFrame, target: str = TARGET_CODE) -> DataFrame:
    """One row per diagnosed patient: label (1 if any exact target code) and index_ts.

    Labels and index dates come from a single aggregation over the diagnoses, so they
    need no join with each other.
    """
    is_target = F.col("code") == F.lit(target)
    return diagnoses.groupBy("patient_id").agg(
        F.max(F.coalesce(is_target, F.lit(False))).cast("int").alias("label"),
        F.min(F.when(is_target, F.col("ts"))).alias("index_ts"),
    )


def index_dates(diagnoses: DataFrame, target: str = TARGET_CODE) -> DataFrame:
    """Each case's first target diagnosis time."""
    return (
        diagnoses.filter(F.col("code") == F.lit(target))
        .groupBy("patient_id")
        .agg(F.min("ts").alias("index_ts"))
    )


def patient_labels(diagnoses: DataFrame, target: str = TARGET_CODE) -> DataFrame:
    """Label 1 or 0 for every patient with any diagnosis, taken before censoring."""
    return patient_status(diagnoses, target).select("patient_id", "label")


def censor_events(events: DataFrame, index: DataFrame, gap_ms: int = GAP_MS, few: bool = False) -> DataFrame:
    """Keep events strictly earlier than index_ts minus the gap; controls keep all.

    ``index`` has ``patient_id, index_ts`` for cases only. With ``few`` it is broadcast, and the events
    stay where they are. Otherwise each patient's events are dealt over ``SALTS`` parts by their time and the
    index row goes to each part, so a patient with a large share of the rows is not one task.
    """
    return mark_censored(events, index, gap_ms, few).filter(F.col("kept")).drop("kept")


def mark_censored(events: DataFrame, index: DataFrame, gap_ms: int = GAP_MS, few: bool = False) -> DataFrame:
    """``events`` with ``kept``: whether censoring keeps the event (see ``censor_events``)."""
    if few:
        joined = events.join(F.broadcast(index.select("patient_id", "index_ts")), "patient_id", "left")
    else:
        parts = index.select("patient_id", "index_ts", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_part"))
        dealt = events.withColumn("_part", F.pmod(F.xxhash64("ts"), F.lit(SALTS)).cast("int"))
        joined = dealt.join(parts, ["patient_id", "_part"], "left").drop("_part")
    cutoff_us = F.unix_micros("index_ts") - F.lit(int(gap_ms) * 1000)
    keep = F.col("index_ts").isNull() | (F.unix_micros("ts") < cutoff_us)
    return joined.withColumn("kept", keep).drop("index_ts")


def labelled_dataset(labels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Patients with both a label and a feature vector; label as 0.0 or 1.0."""
    return labels.join(vectors, "patient_id", "inner").select(
        "patient_id",
        F.col("label").cast("double").alias("label"),
        "size",
        "indices",
        "values",
    )
