"""A copy of the study's events that hides who the patients are, for use outside the hospital."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.operators.cohort import DAY_MS
from cohortml.plans.dataset import Cohort

FEWEST_PATIENTS = 11
MOST_DAYS = 365


def pseudonym(secret: bytes, patient_id: str) -> tuple[str, int]:
    """A patient's name in the release, and the days by which their events move: 1 to 365 either way."""
    name = hmac.new(secret, b"name:" + patient_id.encode(), hashlib.sha256).hexdigest()
    draw = int.from_bytes(hmac.new(secret, b"days:" + patient_id.encode(), hashlib.sha256).digest(), "big") % (2 * MOST_DAYS)
    return name, draw - MOST_DAYS if draw < MOST_DAYS else draw - MOST_DAYS + 1


def pseudonyms(secret: bytes):
    """``pseudonym`` for a column of patient ids, as ``patient, days``; null for a null id.

    This runs in Python so that the secret travels inside the function: as a literal of a built-in
    expression it would stand in query plans and event logs. Each id is hashed once a batch.
    """

    @F.pandas_udf("patient string, days int")
    def hidden(ids: pd.Series) -> pd.DataFrame:
        known = {i: pseudonym(secret, i) for i in ids.dropna().unique()}
        return pd.DataFrame([known.get(i, (None, None)) for i in ids], columns=["patient", "days"]).astype({"days": "Int32"})

    return hidden


def deidentified_events(study: Cohort, secret: bytes, folder: str, fewest: int = FEWEST_PATIENTS) -> DataFrame:
    """Write the events of all four families under pseudonyms to ``folder``/events; return them read back.

    ``source, patient, ts, name, value``, one row per event. All events of a patient move by the same
    number of whole days, so that the times between them stay. A code, medicine or lab name that fewer than ``fewest``
    patients have in its source could give one of them away and becomes null. Labels and
    features computed from the release are otherwise those of the study.

    The common names are written to ``folder``/names first: Spark then knows their size and broadcasts
    them while they are few, which leaves events with a frequent name where they are.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    spark, events = study.spark, study.events
    having = events.where("name is not null").select("source", "name", "patient_id").distinct().groupBy("source", "name")
    having.agg(F.count("patient_id").alias("patients")).where(F.col("patients") >= fewest).write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names").select("source", "name", F.col("name").alias("shown"))
    released = events.join(names, ["source", "name"], "left").withColumn("_hidden", pseudonyms(secret)("patient_id"))
    moved = F.timestamp_micros(F.unix_micros("ts") + F.col("_hidden.days") * F.lit(DAY_MS * 1000))
    released.select(
        "source", F.col("_hidden.patient").alias("patient"), moved.alias("ts"), F.col("shown").alias("name"), "value"
    ).write.parquet(f"{folder}/events")
    return spark.read.parquet(f"{folder}/events")
