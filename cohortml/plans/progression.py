"""How patients come to heart failure: how soon after each diagnosis, and along which paths."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortml.operators.cohort import filter_code_range
from cohortml.plans.dataset import Cohort
from cohortml.session import cut_lineage

DAY_SECONDS = 86_400


def seconds_between(start: str, end: str):
    """Seconds from one timestamp column to another, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)


def time_to_heart_failure(study: Cohort) -> DataFrame:
    """The share of patients still free of heart failure, by days since each circulatory diagnosis.

    ``code, day, at_risk, failures, event_free``, one row per code and day with a failure (the
    Kaplan-Meier estimate). A patient starts at the first diagnosis with the code and is followed to the
    first target diagnosis, or else to the last event of any kind. Those who had the target by then are left out.

    Events are reduced to one row per patient, and follow-ups to one row per code and day,
    before anything is put in order, so no window holds more rows than the study has days.
    """
    is_target = (F.col("source") == "dx") & (F.col("name") == F.lit(study.spec.target))
    ends = study.events.groupBy("patient_id").agg(
        F.max("ts").alias("last_ts"), F.min(F.when(is_target, F.col("ts"))).alias("index_ts")
    )
    coded = filter_code_range(study.shared_diagnoses, study.spec.range_low, study.spec.range_high)
    starts = coded.where(F.col("code") != F.lit(study.spec.target)).groupBy("patient_id", "code").agg(F.min("ts").alias("start_ts"))
    followed = (
        starts.join(ends, "patient_id")
        .where(F.col("index_ts").isNull() | (F.col("index_ts") > F.col("start_ts")))
        .withColumn("end_ts", F.coalesce("index_ts", "last_ts"))
    )
    days = followed.groupBy("code", F.floor(seconds_between("start_ts", "end_ts") / DAY_SECONDS).cast("int").alias("day")).agg(
        F.count("*").alias("ending"), F.count("index_ts").alias("failures")
    )
    by_code = Window.partitionBy("code")
    at_risk = days.withColumn("at_risk", F.sum("ending").over(by_code.orderBy(F.desc("day")))).where("failures > 0")
    event_free = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_code.orderBy("day"))
    return at_risk.select("code", "day", "at_risk", "failures", event_free.alias("event_free"))


def heart_failure_pathways(study: Cohort, least_share: float = 0.02) -> DataFrame:
    """Sequences of diagnoses that at least ``least_share`` of the cases, and two, went through before the target.

    ``path, cases, mean_days``: the codes in order, how many cases follow the path, and the mean days from its
    last code to the first target diagnosis. A code counts from its first diagnosis, each strictly
    later than the one before, so a case follows a path in one way at most.

    Paths grow by one code at a time. A case follows a-b-c only if it follows a-b and b-c, and a path is
    common only if both of these are, so each step joins a case's common paths where they overlap.
    """
    total = study.index_dates.count()
    least = max(2, math.ceil(Decimal(str(least_share)) * total))
    first = study.shared_diagnoses.where("code <> ''").groupBy("patient_id", "code").agg(F.min("ts").alias("ts"))
    followed = first.join(study.index_dates, "patient_id").where("ts < index_ts").select(
        "patient_id", F.array("code").alias("path"), "ts", seconds_between("ts", "index_ts").alias("ahead")
    )
    found = []
    while True:
        followed = cut_lineage(followed)
        counted = followed.groupBy("path").agg(F.count("*").alias("cases"), (F.avg("ahead") / DAY_SECONDS).alias("mean_days"))
        common = cut_lineage(counted.where(F.col("cases") >= least))
        found.append(common)
        if common.isEmpty():
            return reduce(DataFrame.unionByName, found)
        followed = _longer(followed.join(common.select("path"), "path", "left_semi"))


def _longer(followed: DataFrame) -> DataFrame:
    """Paths with one more code, from pairs of a case's paths where one goes on from the other's second code."""
    overlap = F.size("path") - 1
    begun = followed.select("patient_id", F.slice("path", F.lit(2), overlap).alias("shared"), "path", F.col("ts").alias("before"))
    ended = followed.select(
        "patient_id", F.slice("path", F.lit(1), overlap).alias("shared"), F.slice("path", -1, 1).alias("next"), "ts", "ahead"
    )
    joined = begun.join(ended, ["patient_id", "shared"]).where("before < ts")
    return joined.select("patient_id", F.concat("path", "next").alias("path"), "ts", "ahead")
