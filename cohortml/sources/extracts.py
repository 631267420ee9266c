"""Raw clinical extracts: reading by column position, typing and quarantine.

Each extract is read by zero-based column position, never by header name, because the
source files' headers are not reliable. A loader types every row in one plan and marks those
that it sets aside (``reason`` says why), so nothing is silently dropped and no extract
is scanned once for its good rows and once more for the others.

Positions:

=========================  ===============================================================
extract                    position -> field
=========================  ===============================================================
encounter                  1 encounter_id, 2 patient_id, 6 event time
outpatient record fields   1 encounter_id, 2 patient_id, 5 event time (after repair)
encounter_dx               0 dx_id, 1 code, 5 encounter_id
medication_fulfillment     0 fulfillment_id, 2 patient_id, 6 event time, 7 medicine
lab_results                0 result_id, 1 patient_id, 2 event time, 7 lab_name,
                           10 loinc_code, 14 value, 15 received_at
vital_sign                 0 vital_id, 1 patient_id, 2 event time, 3 height,
                           4 height unit, 5 weight, 6 weight unit, 7 systolic_bp,
                           8 diastolic_bp, 9 pulse, 10 respiration, 11 temperature
=========================  ===============================================================
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.functions.parsing import (
    body_mass_index,
    event_time,
    height_metres,
    numeric_value,
    weight_kg,
)
from cohortml.sources.repair import repair_records

EXTRACTS = (
    "encounter",
    "outpatient_lines",
    "encounter_dx",
    "medication_fulfillment",
    "lab_results",
    "vital_sign",
)

INVALID_TIME = "invalid_time"
MALFORMED = "malformed"


LOADED, QUARANTINED = "loaded", "quarantined"


@dataclass
class Loaded:
    """All rows of an extract in one table.

    ``table`` has the typed ``columns`` and, for a row that is set aside, its ``record_key``, ``raw_ts`` and whole
    ``raw`` row as text, and the ``reason``. ``status`` tells the two kinds apart.
    """

    table: DataFrame
    columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """The typed rows."""
        return self.table.where(F.col("status") == LOADED).select(*self.columns)

    @property
    def quarantine(self) -> DataFrame:
        """The raw rows set aside, with ``reason``."""
        return self.table.where(F.col("status") == QUARANTINED).select("raw.*", "reason")

    def stored(self, path: str, whole_rows: bool = True) -> Loaded:
        """Write the table to ``path``, with a folder for each status, and read it back from there.

        An earlier table is replaced. Without ``whole_rows``, rows set aside keep only their key and time, and
        columns that nothing else needs are never read.
        """
        table = self.table if whole_rows else self.table.drop("raw")
        table.write.mode("overwrite").partitionBy("status").parquet(path)
        return Loaded(table.sparkSession.read.schema(table.schema).parquet(path), self.columns)


def _marked(parsed: DataFrame, typed: dict[str, Column], ts: Column, key: Column, raw_ts: Column, raw: list, reason: Column) -> Loaded:
    """The table of ``Loaded`` from rows whose time ``ts`` is parsed already; it is null on rows to set aside."""
    bad = ts.isNull()
    table = parsed.select(
        *[column.alias(name) for name, column in typed.items()],
        F.when(bad, key.cast("string")).alias("record_key"),
        F.when(bad, raw_ts).alias("raw_ts"),
        F.when(bad, F.struct(*raw)).alias("raw"),
        F.when(bad, reason).alias("reason"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(LOADED)).alias("status"),
    )
    return Loaded(table, list(typed))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that is read by a single task over all cores.

    A small extract stored as one file with one row group is scanned by a single task, so
    all of its parsing would run on one core. Anything larger is returned unchanged, however many cores
    there are, so at scale this adds no shuffle. Column pruning
    and filters still reach the scan through the round-robin repartition.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


# Extracts whose rows are parsed before their first shuffle, where spreading pays off.
PARSED_BEFORE_SHUFFLE = ("encounter", "medication_fulfillment", "lab_results", "vital_sign")


def read_extracts(spark: SparkSession, data_dir: str, names=EXTRACTS) -> dict[str, DataFrame]:
    """Read the raw extract tables stored as ``<data_dir>/<name>.parquet``."""
    out = {}
    for name in names:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        out[name] = spread(df) if name in PARSED_BEFORE_SHUFFLE else df
    return out


# Options for extract CSV files: text columns, header skipped, doubled quotes unescaped,
# white space kept as stored.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "inferSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_extract_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a raw extract CSV file as all-text columns, header skipped.

    Columns keep their file order, so the loaders below can read them by position.
    Unquoted empty fields read as null, quoted empty fields as empty text. Set ``multi_line``
    where quoted fields hold line breaks; each file is then read by one task.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)


def table_name_of(path: str) -> str:
    """The view name for a CSV path: the word before ``.csv`` (``results`` for ``lab-results.csv``), else the path."""
    found = re.search(r"(\w+)\.csv$", path, re.I)
    return found[1] if found else path


def csv_table(spark: SparkSession, path: str, name: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a CSV extract and register it as a temporary view (named after the file)."""
    df = read_extract_csv(spark, path, multi_line)
    df.createOrReplaceTempView(name or table_name_of(path))
    return df


def at(df: DataFrame, position: int) -> Column:
    """The column at a zero-based position."""
    return F.col(f"`{df.columns[position]}`")


def parsed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` with ``name`` = ``expr``, evaluated once per row even when filtered on.

    A filter on a projected column is pushed below the projection with the expression
    copied into it, so an expensive parse would run twice per row. Producing the value
    from a one-element generator keeps the filter above it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _timed(raw: DataFrame, time_pos: int, typed: dict[str, Column], key_pos: int = 0) -> Loaded:
    """Typed columns in this order, ``ts`` standing for the event time at ``time_pos``; rows without a valid one are set aside."""
    parsed = parsed_once(raw, event_time(at(raw, time_pos)), "_ts")
    ts = F.col("_ts")
    typed = {name: ts if name == "ts" else column for name, column in typed.items()}
    whole = [F.col(f"`{c}`") for c in raw.columns]
    return _marked(parsed, typed, ts, at(raw, key_pos), at(raw, time_pos), whole, F.lit(INVALID_TIME))


def load_encounters(raw: DataFrame) -> Loaded:
    """Inpatient encounters: encounter_id, patient_id, ts, outpatient (false)."""
    typed = {"encounter_id": at(raw, 1), "patient_id": at(raw, 2), "ts": None, "outpatient": F.lit(False)}
    return _timed(raw, 6, typed, key_pos=1)


def outpatient_fields(records: DataFrame) -> DataFrame:
    """Split repaired outpatient records into fields, keeping the record's line."""
    return records.select(
        "line_id", "file_name", "line_no", "record", F.split("record", ",").alias("fields")
    )


def load_outpatient(records: DataFrame) -> Loaded:
    """Outpatient encounters from repaired records, without the lines that they come from."""
    loaded = load_encounter_records(records)
    return Loaded(loaded.table, [c for c in loaded.columns if c not in ("file_name", "line_no")])


def load_encounter_records(records: DataFrame, time_field: int = 5, outpatient: bool = True) -> Loaded:
    """Encounters from repaired records (see ``repair_records``), with file_name and line_no.

    Field 1 is the encounter id and field 2 the patient id; outpatient records have the time in
    field 5, inpatient ones in field 6. Records that end before it are quarantined as
    malformed, and those with an invalid time as invalid_time.
    """
    fielded = outpatient_fields(records)
    complete = F.size("fields") > time_field
    raw_ts = F.when(complete, F.get("fields", time_field))
    typed = {
        "encounter_id": F.get("fields", 1),
        "patient_id": F.get("fields", 2),
        "ts": F.col("_ts"),
        "outpatient": F.lit(outpatient),
        "file_name": F.col("file_name"),
        "line_no": F.col("line_no"),
    }
    whole = ["line_id", "file_name", "line_no", "record", raw_ts.alias("raw_ts")]
    reason = F.when(complete, F.lit(INVALID_TIME)).otherwise(F.lit(MALFORMED))
    return _marked(parsed_once(fielded, event_time(raw_ts), "_ts"), typed, F.col("_ts"), F.col("line_id"), raw_ts, whole, reason)


def merge_outpatient(
    encounters: DataFrame, outpatient_lines: DataFrame | None, marker: str = "Exact"
) -> DataFrame:
    """All encounters: inpatient rows plus repaired outpatient records, duplicates kept.

    Pass ``outpatient_lines=None`` to keep inpatient encounters only.
    """
    inpatient = load_encounters(encounters).rows
    if outpatient_lines is None:
        return inpatient
    outpatient = load_outpatient(repair_records(outpatient_lines, marker)).rows
    return inpatient.unionByName(outpatient)


def load_code_rows(raw: DataFrame) -> Loaded:
    """dx_id, encounter_id and code of the diagnosis extract, which has nothing to validate."""
    codes = load_encounter_codes(raw, with_dx_id=True)
    return Loaded(codes.withColumns({"raw": F.lit(None).cast("string"), "reason": F.lit(None).cast("string"), "status": F.lit(LOADED)}), codes.columns)


def load_encounter_codes(raw: DataFrame, with_dx_id: bool = False) -> DataFrame:
    """Encounter and diagnosis code pairs exactly as stored (no validation)."""
    cols = [at(raw, 5).alias("encounter_id"), at(raw, 1).alias("code")]
    if with_dx_id:
        cols = [at(raw, 0).alias("dx_id")] + cols
    return raw.select(*cols)


def load_medications(raw: DataFrame) -> Loaded:
    """fulfillment_id, patient_id, ts, medicine (as stored)."""
    typed = {"fulfillment_id": at(raw, 0), "patient_id": at(raw, 2), "ts": None, "medicine": at(raw, 7)}
    return _timed(raw, 6, typed)


def load_labs(raw: DataFrame, invalid: str = "zero", with_received_at: bool = False) -> Loaded:
    """result_id, patient_id, ts, lab_name, loinc_code, value (a double).

    Invalid numeric text becomes 0.0 (``invalid="zero"``) or null (``"null"``).
    """
    typed = {
        "result_id": at(raw, 0),
        "patient_id": at(raw, 1),
        "ts": None,
        "lab_name": at(raw, 7),
        "loinc_code": at(raw, 10),
        "value": numeric_value(at(raw, 14), invalid),
    }
    return _timed(raw, 2, typed | ({"received_at": at(raw, 15)} if with_received_at else {}))


VITAL_MEASURES = ("systolic_bp", "diastolic_bp", "pulse", "respiration", "temperature")


def vital_measure_exprs(raw: DataFrame) -> list[Column]:
    """Unnamed expressions for height_m, weight_kg, the five measurements and bmi."""
    height = height_metres(numeric_value(at(raw, 3)), at(raw, 4))
    weight = weight_kg(numeric_value(at(raw, 5)), at(raw, 6))
    measures = [numeric_value(at(raw, 7 + i)) for i in range(len(VITAL_MEASURES))]
    return [height, weight, *measures, body_mass_index(height, weight)]


def vital_measures(raw: DataFrame) -> list[Column]:
    """Typed measurement columns of the vital sign extract (invalid numbers give 0.0)."""
    names = ["height_m", "weight_kg", *VITAL_MEASURES, "bmi"]
    return [expr.alias(name) for name, expr in zip(names, vital_measure_exprs(raw))]


def load_vitals(raw: DataFrame) -> Loaded:
    """vital_id, patient_id, ts, height_m, weight_kg, five measurements and bmi."""
    measures = dict(zip(["height_m", "weight_kg", *VITAL_MEASURES, "bmi"], vital_measure_exprs(raw)))
    return _timed(raw, 2, {"vital_id": at(raw, 0), "patient_id": at(raw, 1), "ts": None} | measures)
