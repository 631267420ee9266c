"""Ingest job: every raw extract to a typed table plus a quarantine table.

Each source is scanned once. Typed and set-aside rows travel together with a ``status``, and one write
partitioned by it produces both tables. Raw columns are null on loaded
rows, which costs almost nothing in Parquet. Writes overwrite, so a rerun after a stop
replaces the outputs instead of appending twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.sources import extracts as X
from cohortml.sources.extracts import LOADED, QUARANTINED
from cohortml.sources.repair import repair_records


def loaded_sources(raw: dict[str, DataFrame], marker: str = "Exact") -> dict[str, X.Loaded]:
    """Every source with its typed and set-aside rows."""
    return {
        "encounter": X.load_encounters(raw["encounter"]),
        "outpatient": X.load_outpatient(repair_records(raw["outpatient_lines"], marker)),
        "encounter_dx": X.load_code_rows(raw["encounter_dx"]),
        "medication": X.load_medications(raw["medication_fulfillment"]),
        "lab": X.load_labs(raw["lab_results"]),
        "vital": X.load_vitals(raw["vital_sign"]),
    }


def ingest_extracts(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``<out_dir>/<source>`` partitioned by status; return the per-source report.

    Report columns: source, raw_rows, loaded, quarantined (loaded + quarantined = raw_rows). All are counted
    in what was written.
    """
    reports = []
    for source, loaded in loaded_sources(raw).items():
        written = loaded.stored(f"{out_dir}/{source}").table
        reports.append(
            written.agg(
                F.lit(source).alias("source"),
                F.count("*").alias("raw_rows"),
                F.count_if(F.col("status") == LOADED).alias("loaded"),
                F.count_if(F.col("status") == QUARANTINED).alias("quarantined"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def typed_table(spark: SparkSession, out_dir: str, source: str, columns: list[str]) -> DataFrame:
    """The loaded rows of one ingested source."""
    return spark.read.parquet(f"{out_dir}/{source}").filter(F.col("status") == LOADED).select(*columns)


def quarantine_table(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """The quarantined raw rows of one ingested source, with their reason."""
    return spark.read.parquet(f"{out_dir}/{source}").filter(F.col("status") == QUARANTINED).select("raw", "reason")
