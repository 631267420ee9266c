"""Data-quality reports over the raw extracts and the cohort stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.functions.parsing import HEIGHT_TO_METRES, WEIGHT_TO_KG, is_numeric_text, numeric_value
from cohortml.sources import extracts as X


def coerce_lab_values(labs_raw: DataFrame, invalid: str = "zero") -> DataFrame:
    """result_id, raw value text, whether it is a number, and the number (or 0.0/null)."""
    raw = X.at(labs_raw, 14)
    return labs_raw.select(
        X.at(labs_raw, 0).alias("result_id"),
        raw.alias("raw"),
        is_numeric_text(raw).alias("valid"),
        numeric_value(raw, invalid).alias("value"),
    )


def lab_value_profile(labs_raw: DataFrame) -> DataFrame:
    """Per stored lab name: rows, rows whose value is not a number, mean of the numbers."""
    raw = X.at(labs_raw, 14)
    valid = is_numeric_text(raw)
    return labs_raw.groupBy(X.at(labs_raw, 7).alias("lab_name")).agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_if(~valid).cast("bigint").alias("invalid"),
        F.avg(numeric_value(raw, "null")).alias("mean_valid"),
    )


def unit_profile(vitals_raw: DataFrame) -> DataFrame:
    """Rows per stored (height_unit, weight_unit) pair and whether both are understood."""
    h, w = X.at(vitals_raw, 4), X.at(vitals_raw, 6)
    counts = vitals_raw.groupBy(h.alias("height_unit"), w.alias("weight_unit")).agg(
        F.count("*").cast("bigint").alias("n_rows")
    )
    recognized = F.col("height_unit").isin(*HEIGHT_TO_METRES) & F.col("weight_unit").isin(*WEIGHT_TO_KG)
    return counts.withColumn("recognized", F.coalesce(recognized, F.lit(False)))


def source_counts(marked: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Rows per event source before and after censoring, in one pass over the events.

    ``marked`` holds every event with ``kept`` (see ``cohort.mark_censored``). Every one of
    ``sources`` has a row, with zeros if it has no events.
    """
    counts = marked.groupBy("source").agg(F.count("*").alias("before"), F.count_if("kept").alias("after"))
    named = marked.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    return named.join(counts, "source", "left").na.fill(0, ["before", "after"])


def history_length_profile(censored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per label: patients, mean kept events per patient and mean kept span in days."""
    per_patient = censored.groupBy("patient_id").agg(
        F.count("*").alias("events"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 86_400_000_000.0).alias("span"),
    )
    patients = labelled.select("patient_id", "label")
    joined = patients.join(per_patient, "patient_id", "left")
    return joined.groupBy("label").agg(
        F.count("*").cast("bigint").alias("patients"),
        F.avg(F.coalesce("events", F.lit(0))).alias("mean_events"),
        F.avg("span").alias("mean_span_days"),
    )


def orphan_codes(codes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Code rows whose encounter_id matches no loaded encounter (null ids included)."""
    ids = encounters.select("encounter_id")
    return codes.join(ids, "encounter_id", "left_anti").select("dx_id", "encounter_id", "code")


def _repeats(name: str, keyed: DataFrame) -> DataFrame:
    return keyed.agg(
        F.lit(name).alias("table_name"),
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_distinct("key").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).cast("bigint").alias("_null_keys"),
    ).select(
        "table_name",
        "n_rows",
        "distinct_keys",
        (F.col("n_rows") - F.col("distinct_keys") - F.col("_null_keys")).alias("repeated_rows"),
    )


def duplicate_record_report(cohort) -> DataFrame:
    """Rows, distinct keys and repeated rows per raw extract."""
    raw = cohort.raw
    keyed = [
        ("encounter", raw["encounter"].select(X.at(raw["encounter"], 1).alias("key"))),
        (
            "outpatient",
            X.outpatient_fields(cohort.outpatient_records).select(F.get("fields", 1).alias("key")),
        ),
        ("encounter_dx", raw["encounter_dx"].select(X.at(raw["encounter_dx"], 0).alias("key"))),
        (
            "medication_fulfillment",
            raw["medication_fulfillment"].select(X.at(raw["medication_fulfillment"], 0).alias("key")),
        ),
        ("lab_results", raw["lab_results"].select(X.at(raw["lab_results"], 0).alias("key"))),
        ("vital_sign", raw["vital_sign"].select(X.at(raw["vital_sign"], 0).alias("key"))),
    ]
    parts = [_repeats(name, df) for name, df in keyed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
