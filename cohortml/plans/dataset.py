"""The dataset job: raw extracts to one labelled sparse vector per patient.

``Cohort`` wires the loaders and operators into a single lazy plan, so every stage
(diagnoses, labels, censored events, features, vocabulary, vectors) is a DataFrame that
other jobs and reports reuse. ``build_dataset`` runs it and writes the labelled dataset
beside its feature vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators import cohort as C
from cohortml.operators import features as FE
from cohortml.session import cut_lineage, job_folder
from cohortml.sources import extracts as X
from cohortml.sources.repair import repair_records


@dataclass(frozen=True)
class CohortSpec:
    """Parameters of the cohort; the defaults reproduce the standard study."""

    with_outpatient: bool = True
    target: str = C.TARGET_CODE
    gap_ms: int = C.GAP_MS
    invalid: str = "zero"
    range_low: float = C.RANGE_LOW
    range_high: float = C.RANGE_HIGH
    marker: str = "Exact"
    families: tuple[str, ...] = FE.FAMILIES

    def but(self, **changes) -> "CohortSpec":
        return replace(self, **changes)


@dataclass
class Cohort:
    """Lazy DataFrames of every stage for one set of raw extracts and parameters."""

    raw: dict[str, DataFrame]
    spec: CohortSpec = field(default_factory=CohortSpec)
    allowlist: DataFrame | None = None
    sources: dict[str, X.Loaded] = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, spec: CohortSpec | None = None) -> "Cohort":
        return cls(X.read_extracts(spark, data_dir), spec or CohortSpec())

    def sharing(self, spec: CohortSpec, **loaded: DataFrame) -> "Cohort":
        """A cohort with other parameters that reuses already-loaded stages.

        ``loaded`` names stages (``encounters``, ``stored_encounters``, ``codes``,
        ``medications``, ``labs``, ``vitals``, ``shared_diagnoses``, ``index_dates``) whose DataFrames are taken as they are
        instead of being rebuilt.
        """
        other = Cohort(self.raw, spec, self.allowlist)
        for name, frame in loaded.items():
            other.__dict__[name] = frame
        return other

    @property
    def spark(self) -> SparkSession:
        """The session of the raw tables, or of the loaded stages where there are none."""
        frames = [*self.raw.values(), *self.__dict__.values()]
        return next(f.sparkSession for f in frames if isinstance(f, DataFrame))

    # -- loading ---------------------------------------------------------------------
    @cached_property
    def outpatient_records(self) -> DataFrame:
        return repair_records(self.raw["outpatient_lines"], self.spec.marker)

    def loaded(self, source: str) -> X.Loaded:
        """One source (see ``SOURCES``) with its typed rows and those set aside."""
        if source not in self.sources:
            self.sources[source] = SOURCES[source](self)
        return self.sources[source]

    @cached_property
    def encounters(self) -> DataFrame:
        inpatient = self.loaded("encounter").rows
        return inpatient.unionByName(self.loaded("outpatient").rows) if self.spec.with_outpatient else inpatient

    @cached_property
    def stored_encounters(self) -> DataFrame:
        """Typed encounters checkpointed once, for jobs that read them several times."""
        return cut_lineage(self.encounters)

    @cached_property
    def codes(self) -> DataFrame:
        return X.load_encounter_codes(self.raw["encounter_dx"])

    @cached_property
    def medications(self) -> DataFrame:
        return self.loaded("medication").rows

    @cached_property
    def labs(self) -> DataFrame:
        return self.loaded("lab").rows

    @cached_property
    def vitals(self) -> DataFrame:
        return self.loaded("vital").rows

    # -- cohort ----------------------------------------------------------------------
    @cached_property
    def diagnoses(self) -> DataFrame:
        """Diagnoses for single-pass reports (profiles, code counts)."""
        return C.build_diagnoses(self.encounters, self.codes)

    @cached_property
    def shared_diagnoses(self) -> DataFrame:
        """Diagnoses read by several stages (labels, index dates, diagnosis events), written as a table.

        So encounters are parsed and joined to their codes once, however many stages and dates follow.
        """
        encounters = self.__dict__.get("stored_encounters", self.__dict__.get("encounters"))
        path = job_folder(self.spark, "diagnoses")
        C.build_diagnoses(self.encounters if encounters is None else encounters, self.codes).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def in_range(self) -> DataFrame:
        return C.filter_code_range(self.diagnoses, self.spec.range_low, self.spec.range_high)

    @cached_property
    def status(self) -> DataFrame:
        return C.patient_status(self.shared_diagnoses, self.spec.target)

    @cached_property
    def labels(self) -> DataFrame:
        return self.status.select("patient_id", "label")

    @cached_property
    def index_dates(self) -> DataFrame:
        """One row per case, written as a table, so that Spark knows its size when it joins."""
        path = job_folder(self.spark, "index-dates")
        C.index_dates(self.shared_diagnoses, self.spec.target).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def marked(self) -> DataFrame:
        """Every event with ``kept``, whether censoring keeps it."""
        few = self.index_dates.count() <= C.BROADCAST_CASES
        return C.mark_censored(self.events, self.index_dates, self.spec.gap_ms, few)

    @cached_property
    def censored(self) -> DataFrame:
        """Events kept after censoring."""
        return self.marked.filter(F.col("kept")).drop("kept")

    @cached_property
    def events(self) -> DataFrame:
        """Uncensored events of the selected families."""
        parts = {
            "dx": lambda: FE.diagnosis_events(self.shared_diagnoses),
            "med": lambda: FE.medication_events(self.medications),
            "lab": lambda: FE.lab_events(self.labs),
            "vital": lambda: FE.vital_events(self.vitals),
        }
        chosen = [parts[f]() for f in self.spec.families]
        out = chosen[0]
        for p in chosen[1:]:
            out = out.unionByName(p)
        return out

    # -- features --------------------------------------------------------------------
    @cached_property
    def family_features(self) -> DataFrame:
        rows = FE.family_features(self.censored)
        if self.allowlist is not None:
            rows = FE.restrict_to_allowlist(rows, self.allowlist)
        return rows

    @cached_property
    def features(self) -> DataFrame:
        return FE.feature_table(self.family_features)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature table checkpointed once: vocabulary and vectors both read it.

        It is aggregated per patient and feature, so it is far smaller than the events
        it comes from, and reading it twice is cheaper than recomputing it.
        """
        return cut_lineage(self.features)

    @cached_property
    def _vocabulary(self) -> tuple[DataFrame, int]:
        return FE.feature_vocabulary(self.stored_features)

    @property
    def vocabulary(self) -> DataFrame:
        return self._vocabulary[0]

    @property
    def vocabulary_size(self) -> int:
        return self._vocabulary[1]

    @cached_property
    def vectors(self) -> DataFrame:
        return FE.patient_vectors(self.stored_features, self.vocabulary, self.vocabulary_size)

    @cached_property
    def labelled(self) -> DataFrame:
        return C.labelled_dataset(self.labels, self.vectors)


#: The sources with event times, in the order of the quarantine.
SOURCES = {
    "encounter": lambda cohort: X.load_encounters(cohort.raw["encounter"]),
    "outpatient": lambda cohort: X.load_outpatient(cohort.outpatient_records),
    "medication": lambda cohort: X.load_medications(cohort.raw["medication_fulfillment"]),
    "lab": lambda cohort: X.load_labs(cohort.raw["lab_results"], cohort.spec.invalid),
    "vital": lambda cohort: X.load_vitals(cohort.raw["vital_sign"]),
}


def store_sources(cohort: Cohort, out_dir: str, sources: tuple[str, ...] = tuple(SOURCES)) -> None:
    """Write typed and set-aside rows of each source to ``<out_dir>/typed/<source>``; the cohort then reads them from there.

    So each extract is scanned, parsed and repaired once. Do this before using any later stage.
    """
    for source in sources:
        cohort.sources[source] = cohort.loaded(source).stored(f"{out_dir}/typed/{source}", whole_rows=False)


def build_dataset(cohort: Cohort, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the labelled dataset and its vocabulary under ``out_dir``; return both.

    The typed extracts go to ``<out_dir>/typed``, and rows with invalid times and malformed records to
    ``<out_dir>/quarantine``.

    Outputs are written with overwrite, so a rerun after a stop replaces them instead of
    adding rows. The returned DataFrames read the written tables back.
    """
    spark = cohort.spark
    store_sources(cohort, out_dir)
    quarantine_times(cohort).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cohort.vocabulary.write.mode("overwrite").parquet(f"{out_dir}/feature_vocabulary")
    cohort.labelled.write.mode("overwrite").parquet(f"{out_dir}/labelled_dataset")
    return read_dataset(spark, out_dir)


def read_dataset(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.parquet(f"{out_dir}/labelled_dataset"),
        spark.read.parquet(f"{out_dir}/feature_vocabulary"),
    )


def with_ml_features(dataset: DataFrame, features_col: str = "features") -> DataFrame:
    """The dataset with a Spark ML vector column next to its arrays."""
    return dataset.withColumn(features_col, FE.to_ml_vector())


def quarantine_times(cohort: Cohort) -> DataFrame:
    """Rows of the timed extracts whose event time is invalid, with their raw text.

    ``source, record_key, raw_ts, reason``; outpatient records with fewer than six fields
    are ``malformed`` with a null raw_ts.
    """
    parts = [
        cohort.loaded(source).table.where(F.col("status") == X.QUARANTINED).select(F.lit(source).alias("source"), "record_key", "raw_ts", "reason")
        for source in SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)
