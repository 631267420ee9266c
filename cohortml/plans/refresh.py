"""Keeping the written long feature table current as extract rows arrive in batches.

A batch can change any patient it touches: new events add features, and a new ``428.0``
diagnosis can turn a control into a case or move an index date earlier, which removes
features. So each batch:

1. types its rows and writes them to a typed store under ``batch_id=<n>``, clustered by a
   hash bucket of the patient (of the encounter, for diagnosis codes). Rewriting a batch
   replaces its own folder, so applying a batch twice changes nothing;
2. finds the affected patients: those named by the batch's encounters, medications,
   labs and vital signs, plus the patients of any stored encounter that a new diagnosis
   code refers to;
3. recomputes the features of exactly those patients from the whole store (reads are
   pruned to their buckets; if very many patients are affected, the features are picked, not the
   events, which spares a shuffle of the whole store);
4. merges them into the feature table, which is partitioned by the same patient bucket:
   only the affected buckets are rewritten (dynamic partition overwrite), with the
   affected patients' old rows replaced and rows that no longer hold gone.

Every rewritten bucket also gets one placeholder row with a null patient, so that a
bucket left with no features is still overwritten; ``features`` filters it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.plans.dataset import Cohort, CohortSpec
from cohortml.session import cut_lineage
from cohortml.sources import extracts as X
from cohortml.sources.repair import repair_records

BUCKETS = 64
#: Feature rows that one task writes, on average; a bucket with more is written by several.
ROWS_PER_FILE = 2_000_000
#: Affected patients that are sent whole to every executor, to pick their events where they are stored.
BROADCAST_PATIENTS = 1_000_000


def bucket_of(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class FeatureStore:
    """A typed event store and the feature table derived from it, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: CohortSpec | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec or CohortSpec()
        self.buckets = buckets

    # -- layout ------------------------------------------------------------------------
    def _typed_path(self, table: str) -> str:
        return f"{self.root}/typed/{table}"

    @property
    def features_path(self) -> str:
        return f"{self.root}/features"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _typed(self, table: str) -> DataFrame | None:
        path = self._typed_path(table)
        return self.spark.read.parquet(path) if self._exists(path) else None

    # -- step 1 ------------------------------------------------------------------------
    def _type_batch(self, batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
        spec = self.spec
        parts: dict[str, DataFrame] = {}
        enc = []
        if "encounter" in batch:
            enc.append(X.load_encounters(batch["encounter"]).rows)
        if spec.with_outpatient and "outpatient_lines" in batch:
            enc.append(X.load_outpatient(repair_records(batch["outpatient_lines"], spec.marker)).rows)
        if enc:
            rows = enc[0]
            for e in enc[1:]:
                rows = rows.unionByName(e)
            parts["encounters"] = rows.withColumn("bucket", bucket_of("patient_id", self.buckets)).withColumn(
                "enc_bucket", bucket_of("encounter_id", self.buckets)
            )
        if "encounter_dx" in batch:
            parts["codes"] = X.load_encounter_codes(batch["encounter_dx"]).withColumn(
                "enc_bucket", bucket_of("encounter_id", self.buckets)
            )
        loaders = {
            "medications": ("medication_fulfillment", lambda df: X.load_medications(df).rows),
            "labs": ("lab_results", lambda df: X.load_labs(df, spec.invalid).rows),
            "vitals": ("vital_sign", lambda df: X.load_vitals(df).rows),
        }
        for name, (source, load) in loaders.items():
            if source in batch:
                parts[name] = load(batch[source]).withColumn("bucket", bucket_of("patient_id", self.buckets))
        return parts

    def _write_batch(self, batch_id: int, typed: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the batch's typed rows clustered by bucket and return them read back.

        Files hold contiguous bucket ranges, sorted, so a ``bucket IN (...)`` filter skips
        the row groups of other buckets by their statistics without a directory (and a
        small file) per bucket and batch.
        """
        written = {}
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        for name, df in typed.items():
            key = "enc_bucket" if name == "codes" else "bucket"
            path = f"{self._typed_path(name)}/batch_id={batch_id}"
            # Bucket numbers give the ranges, so the batch is parsed once, not first sampled for them.
            at = F.floor(F.col(key) * min(partitions, self.buckets) / self.buckets).cast("int")
            df.repartitionById(min(partitions, self.buckets), at).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
            written[name] = self.spark.read.parquet(path)
        return written

    # -- step 2 ------------------------------------------------------------------------
    def _affected(self, typed: dict[str, DataFrame]) -> DataFrame:
        ids = [typed[n].select("patient_id") for n in ("encounters", "medications", "labs", "vitals") if n in typed]
        stored_enc = self._typed("encounters")
        if "codes" in typed and stored_enc is not None:
            new_codes = typed["codes"].select("enc_bucket", "encounter_id").distinct()
            ids.append(stored_enc.join(new_codes, ["enc_bucket", "encounter_id"], "left_semi").select("patient_id"))
        if not ids:
            return self.spark.createDataFrame([], "patient_id string")
        out = ids[0]
        for i in ids[1:]:
            out = out.unionByName(i)
        return out.filter(F.col("patient_id").isNotNull()).distinct()

    # -- step 3 ------------------------------------------------------------------------
    def _recompute(self, affected: DataFrame, buckets: list[int]) -> DataFrame:
        few = affected.count() <= BROADCAST_PATIENTS

        def restrict(name: str, schema: str) -> DataFrame:
            df = self._typed(name)
            if df is None:
                return self.spark.createDataFrame([], schema)
            df = df.filter(F.col("bucket").isin(buckets))
            return df.join(F.broadcast(affected), "patient_id", "left_semi") if few else df

        encounters = restrict(
            "encounters", "encounter_id string, patient_id string, ts timestamp, outpatient boolean, bucket int, enc_bucket int"
        )
        codes = self._typed("codes")
        if codes is None:
            codes = self.spark.createDataFrame([], "encounter_id string, code string, enc_bucket int")
        loaded = {
            "encounters": encounters.select("encounter_id", "patient_id", "ts", "outpatient"),
            "codes": codes.select("encounter_id", "code"),
            "medications": restrict("medications", "fulfillment_id long, patient_id string, ts timestamp, medicine string, bucket int")
            .select("fulfillment_id", "patient_id", "ts", "medicine"),
            "labs": restrict(
                "labs",
                "result_id long, patient_id string, ts timestamp, lab_name string, loinc_code string, value double, bucket int",
            ).select("result_id", "patient_id", "ts", "lab_name", "loinc_code", "value"),
            "vitals": restrict(
                "vitals",
                "vital_id long, patient_id string, ts timestamp, height_m double, weight_kg double, systolic_bp double, "
                "diastolic_bp double, pulse double, respiration double, temperature double, bmi double, bucket int",
            ).drop("bucket"),
        }
        features = Cohort({}, self.spec).sharing(self.spec, **loaded).features
        return features if few else features.join(affected, "patient_id", "left_semi")

    # -- step 4 ------------------------------------------------------------------------
    def _merge(self, fresh: DataFrame, affected: DataFrame, buckets: list[int]) -> None:
        fresh = fresh.withColumn("bucket", bucket_of("patient_id", self.buckets))
        parts = [fresh]
        if self._exists(self.features_path):
            old = self.spark.read.parquet(self.features_path).filter(
                F.col("bucket").isin(buckets) & F.col("patient_id").isNotNull()
            )
            parts.append(old.join(affected, "patient_id", "left_anti").select(*fresh.columns))
        placeholders = self.spark.createDataFrame(
            [(None, None, None, b) for b in buckets], "patient_id string, feature string, value double, bucket int"
        )
        parts.append(placeholders)
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        merged = cut_lineage(merged)
        parts_each = -(-merged.count() // (len(buckets) * ROWS_PER_FILE))
        (
            merged.repartition("bucket", bucket_of("patient_id", self.buckets * parts_each))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.features_path)
        )

    # -- public ------------------------------------------------------------------------
    def apply(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Merge one batch of raw extract rows (keyed by extract table name)."""
        typed = self._write_batch(batch_id, self._type_batch(batch))
        affected = cut_lineage(self._affected(typed))
        buckets = sorted(
            r["b"] for r in affected.select(bucket_of("patient_id", self.buckets).alias("b")).distinct().collect()
        )
        if not buckets:
            return
        fresh = self._recompute(affected, buckets)
        self._merge(fresh, affected, buckets)

    def features(self) -> DataFrame:
        """The current feature table: ``patient_id, feature, value``."""
        if not self._exists(self.features_path):
            return self.spark.createDataFrame([], "patient_id string, feature string, value double")
        return (
            self.spark.read.parquet(self.features_path)
            .filter(F.col("patient_id").isNotNull())
            .select("patient_id", "feature", "value")
        )
