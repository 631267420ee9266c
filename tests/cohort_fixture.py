"""A small cohort with known answers, written as raw extract tables.

The rows are made up for the tests. Patients p1 and p3 are cases (first ``428.0`` on
2012-01-01); p2 has only ``428.00`` and stays a control; p4 has no diagnosis; p5 has
one outpatient encounter, whose record is broken over two lines. Encounter e9 exists only
in the diagnosis extract. All times are midnight UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _t(day: str) -> str:
    return f"{day}T00:00:00Z"


ENCOUNTERS = [
    ("e1", "p1", "2010-01-01"),
    ("e2", "p1", "2010-06-01"),
    ("e3", "p1", "2011-01-01"),
    ("e4", "p1", "2012-01-01"),
    ("e5", "p1", "2012-06-01"),
    ("e6", "p2", "2011-03-01"),
    ("e7", "p3", "2012-01-01"),
]

OUTPATIENT_LINES = [
    "record_tag,encounter_id,patient_id,provider_id,visit_type,visit_ts",
    "ExactEHR,e8,p5,PRV1,Office",
    "  Visit,2011-05-01T00:00:00Z",
]

CODES = [
    ("e1", "401.9"), ("e1", "250.00"), ("e2", "401.9"), ("e3", "V45.81"), ("e4", "428.0"),
    ("e5", "428.0"), ("e6", "428.00"), ("e6", "390"), ("e6", "495"), ("e7", "428.0"),
    ("e8", "401.9"), ("e9", "410.0"),
]

MEDICATIONS = [
    ("p1", "2010-02-01", "aspirin"),
    ("p1", "2010-03-01", "aspirin"),
    ("p1", "2011-12-01", "digoxin"),
    ("p1", "2011-12-20", "furosemide"),
    ("p4", "2011-01-01", "aspirin"),
]

LABS = [("p1", "2010-02-01", "glucose", "100"), ("p1", "2010-03-01", "glucose", "n/a"), ("p2", "2011-03-01", "glucose", "90")]

VITALS = [
    ("p1", "2010-02-01", "200", "cm", "80", "kg"),
    ("p2", "2011-03-01", "78.74", "in", "220.462262185", "lbs"),
    ("p2", "2011-04-01", "1.8", "m", "80", "kg"),
]


def raw_tables(spark: SparkSession) -> dict:
    """The cohort as raw extract DataFrames, columns in their source positions."""
    received = dt.datetime(2015, 1, 1)
    return {
        "encounter": spark.createDataFrame(
            [("ExactEHR", e, p, "FAC1", "Inpatient", "Referral", _t(d), None) for e, p, d in ENCOUNTERS],
            "record_tag string, encounter_id string, patient_id string, facility_id string, encounter_type string, "
            "admit_source string, encounter_ts string, discharge_ts string",
        ),
        "outpatient_lines": spark.createDataFrame(
            [(i, "encounter_outpatient_0.csv", i + 1, text) for i, text in enumerate(OUTPATIENT_LINES)],
            "line_id bigint, file_name string, line_no bigint, text string",
        ),
        "encounter_dx": spark.createDataFrame(
            [(i, c, "ICD9", "1", "final", e) for i, (e, c) in enumerate(CODES)],
            "dx_id bigint, code string, code_system string, dx_sequence string, dx_type string, encounter_id string",
        ),
        "medication_fulfillment": spark.createDataFrame(
            [(i, None, p, "0000", "30", "7", _t(d), m) for i, (p, d, m) in enumerate(MEDICATIONS)],
            "fulfillment_id bigint, encounter_id string, patient_id string, ndc_code string, quantity string, "
            "days_supply string, fulfillment_ts string, medicine string",
        ),
        "lab_results": spark.createDataFrame(
            [
                (i, p, _t(d), None, "ORD", "Blood", "final", n, None, "BMP", "2345-7", "mg/dL", "70", "99", v, received)
                for i, (p, d, n, v) in enumerate(LABS)
            ],
            "result_id bigint, patient_id string, result_ts string, encounter_id string, order_code string, "
            "specimen string, status string, lab_name string, result_text string, panel string, loinc_code string, "
            "units string, ref_low string, ref_high string, value string, received_at timestamp",
        ),
        "vital_sign": spark.createDataFrame(
            [(i, p, _t(d), h, hu, w, wu, "120", "80", "60", "16", "98.6") for i, (p, d, h, hu, w, wu) in enumerate(VITALS)],
            "vital_id bigint, patient_id string, vital_ts string, height string, height_unit string, weight string, "
            "weight_unit string, systolic_bp string, diastolic_bp string, pulse string, respiration string, "
            "temperature string",
        ),
    }


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the cohort as ``<folder>/<table>.parquet``; return the folder."""
    for name, df in raw_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        [(1, "dx", "401.9"), (2, "dx", "401.9"), (3, "med", "aspirin")], "entry_id bigint, family string, name string"
    ).write.mode("overwrite").parquet(f"{folder}/feature_allowlist.parquet")
    return folder
