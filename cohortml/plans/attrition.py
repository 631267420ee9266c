"""Cohort attrition: how many patients and events survive each stage, per parameter set.

The typed extracts are written once, and so are the diagnoses and index dates of each
outpatient setting. The gaps then reuse them, so the raw extracts are scanned once and codes
are joined to their encounters once per setting, however many gaps are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.operators.cohort import DAY_MS
from cohortml.plans.dataset import Cohort, store_sources
from cohortml.session import job_folder

# The gap the study intends (365 days) and the one it effectively applied: 365 days of
# milliseconds computed in 32-bit integer arithmetic wraps to 1,471,228,928 ms (about 17 days).
GAPS_MS = (365 * DAY_MS, 1_471_228_928)


def cohort_attrition(base: Cohort, gaps_ms=GAPS_MS, outpatient=(True, False)) -> DataFrame:
    """One row per (with_outpatient, gap_ms) with counts at each stage."""
    spec = base.spec.but(with_outpatient=True)
    full = base.sharing(spec)
    store_sources(full, job_folder(base.spark, "cohort_attrition"))
    shared = {name: getattr(full, name) for name in ("codes", "medications", "labs", "vitals")}
    rows = []
    for with_outpatient in outpatient:
        enc = full.encounters if with_outpatient else full.encounters.filter(~F.col("outpatient"))
        setting = base.sharing(spec.but(with_outpatient=with_outpatient), encounters=enc, **shared)
        found = {"diagnoses": setting.shared_diagnoses, "shared_diagnoses": setting.shared_diagnoses, "index_dates": setting.index_dates}
        for gap in gaps_ms:
            c = base.sharing(spec.but(with_outpatient=with_outpatient, gap_ms=gap), encounters=enc, **found, **shared)
            diag = c.diagnoses.agg(F.count("*").alias("n")).first()["n"]
            status = c.status.agg(F.count("*").alias("p"), F.sum("label").alias("c")).first()
            kept = c.censored.filter(F.col("source") == "dx").agg(F.count("*").alias("n")).first()["n"]
            labelled = c.labelled.agg(F.count("*").alias("p"), F.sum("label").alias("c")).first()
            rows.append(
                (
                    with_outpatient, gap, diag, status["p"], status["c"] or 0, kept,
                    labelled["p"], int(labelled["c"] or 0), c.vocabulary_size,
                )
            )
    schema = (
        "with_outpatient boolean, gap_ms bigint, diagnoses bigint, patients bigint, cases bigint, "
        "diagnoses_kept bigint, patients_kept bigint, cases_kept bigint, features bigint"
    )
    return base.spark.createDataFrame(rows, schema)
