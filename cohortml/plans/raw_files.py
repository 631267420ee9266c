"""The study from raw deliveries: encounter text files with broken records, and CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators.metrics import evaluation_report
from cohortml.plans.dataset import Cohort, CohortSpec, build_dataset
from cohortml.plans.experiments import Experiment
from cohortml.session import cut_lineage
from cohortml.sources import extracts as X
from cohortml.sources.repair import repair_records
from cohortml.sources.text_files import numbered_lines

INPATIENT_FIELDS = 8
CSV_EXTRACTS = ("encounter_dx", "medication_fulfillment", "lab_results", "vital_sign")


def load_encounter_files(spark: SparkSession, inpatient: str, outpatient: str, out_dir: str, marker: str = "Exact") -> DataFrame:
    """Typed encounters of two folders of text files, each with its file and opening line.

    ``encounter_id, patient_id, ts, outpatient, file_name, line_no``. Malformed records and invalid
    times are set aside with file name and line number. Both kinds of rows are written to ``<out_dir>/inpatient``
    and ``<out_dir>/outpatient``.
    """
    kinds = [
        X.load_encounter_records(repair_records(numbered_lines(spark, path), marker), time_field, name == "outpatient").stored(f"{out_dir}/{name}")
        for name, path, time_field in (("inpatient", inpatient, 6), ("outpatient", outpatient, 5))
    ]
    return kinds[0].rows.unionByName(kinds[1].rows)


def read_raw_folder(spark: SparkSession, folder: str, marker: str = "Exact") -> dict[str, DataFrame]:
    """The extracts of a folder with one subfolder of files per table, ready for ``Cohort``.

    Encounter files are read as lines and repaired; the others are CSV with a header, where quoted
    fields may hold line breaks. Empty fields are empty text.
    """
    raw = {name: X.read_extract_csv(spark, f"{folder}/{name}", multi_line=True).na.fill("") for name in CSV_EXTRACTS}
    raw["encounter"] = repair_records(numbered_lines(spark, f"{folder}/encounter"), marker).select(
        *[F.get(F.split("record", ","), i).alias(f"field_{i}") for i in range(INPATIENT_FIELDS)]
    )
    raw["outpatient_lines"] = numbered_lines(spark, f"{folder}/outpatient_lines")
    return raw


def study_from_folder(spark: SparkSession, folder: str, out_dir: str, spec: CohortSpec | None = None) -> DataFrame:
    """Run the whole study on raw files; one row per patient of its dataset.

    ``patient_id, label, features, split, logistic, forest``: the number of features, the set that the
    patient was in, and each tuned model's prediction. The dataset, its vocabulary, the quarantine
    and the models' report are written to ``out_dir``.
    """
    study = Cohort(read_raw_folder(spark, folder), spec or CohortSpec())
    dataset, _ = build_dataset(study, out_dir)
    scored = cut_lineage(Experiment(dataset, study.vocabulary_size).predictions())
    evaluation_report(scored, ["model", "split"]).write.parquet(f"{out_dir}/report")
    predicted = scored.groupBy("patient_id", "split").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in ("logistic", "forest")]
    )
    sized = dataset.select("patient_id", "label", F.size("indices").alias("features"))
    return sized.join(predicted, "patient_id").select("patient_id", "label", "features", "split", "logistic", "forest")
