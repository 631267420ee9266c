"""Feature construction: events to per-patient features, vocabulary and sparse vectors.

All four event families (diagnoses, medications, labs, vital signs) travel as one long
event table ``source, patient_id, ts, name, value``. One join censors them all and one
aggregation by ``(source, patient_id, name)`` builds every family's features: a count
for diagnoses and medications, a mean for lab values and for BMI.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortml.operators.ranking import dense_index

FAMILIES = ("dx", "med", "lab", "vital")
COUNTED = ("dx", "med")
BMI_FEATURE = "BMI"

EVENT_COLUMNS = ["source", "patient_id", "ts", "name", "value"]


def diagnosis_events(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.select(
        F.lit("dx").alias("source"), "patient_id", "ts", F.col("code").alias("name"),
        F.lit(None).cast("double").alias("value"),
    )


def medication_events(medications: DataFrame) -> DataFrame:
    return medications.select(
        F.lit("med").alias("source"), "patient_id", "ts", F.col("medicine").alias("name"),
        F.lit(None).cast("double").alias("value"),
    )


def lab_events(labs: DataFrame) -> DataFrame:
    return labs.select(
        F.lit("lab").alias("source"), "patient_id", "ts", F.col("lab_name").alias("name"), "value"
    )


def vital_events(vitals: DataFrame) -> DataFrame:
    return vitals.select(
        F.lit("vital").alias("source"), "patient_id", "ts", F.lit(None).cast("string").alias("name"),
        F.col("bmi").alias("value"),
    )


def event_table(diagnoses, medications, labs, vitals) -> DataFrame:
    """The four event families appended into one long table."""
    parts = [
        diagnosis_events(diagnoses),
        medication_events(medications),
        lab_events(labs),
        vital_events(vitals),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def named_events(events: DataFrame) -> DataFrame:
    """Events that make features: vital signs, under the name ``BMI``, and others with a name."""
    return events.filter(
        (F.col("source") == "vital") | (F.col("name").isNotNull() & (F.col("name") != ""))
    ).withColumn(
        "name", F.when(F.col("source") == "vital", F.lit(BMI_FEATURE)).otherwise(F.col("name"))
    )


def family_features(events: DataFrame) -> DataFrame:
    """``family, patient_id, name, value`` for every family, in one aggregation.

    Diagnoses and medications count rows; labs average their values (null values, from
    ``invalid="null"``, are skipped and an all-null group gives no row); vital signs
    average BMI under the single name ``BMI``. Events with a null or empty name are
    dropped, except vital signs, which carry no name.
    """
    agg = named_events(events).groupBy("source", "patient_id", "name").agg(
        F.count("*").alias("_n"), F.avg("value").alias("_mean")
    )
    value = F.when(F.col("source").isin(*COUNTED), F.col("_n").cast("double")).otherwise(F.col("_mean"))
    return agg.select(F.col("source").alias("family"), "patient_id", "name", value.alias("value")).filter(
        F.col("value").isNotNull()
    )


def period_features(events: DataFrame, periods: list[Column]) -> DataFrame:
    """``family, patient_id, name, by_period``: the values of ``family_features`` for several periods at once.

    Each period is a condition on the events, and an event can be in several. ``by_period`` has one value for
    each, null where the period lacks the feature. The events are read and shuffled once for all of them.
    """
    counted = F.col("source").isin(*COUNTED)
    amount = F.when(counted, F.lit(1.0)).otherwise(F.col("value"))
    sums = [
        column
        for k, period in enumerate(periods)
        for column in (F.sum(F.when(period, amount)).alias(f"_sum{k}"), F.count(F.when(period, amount)).alias(f"_n{k}"))
    ]
    agg = named_events(events).groupBy("source", "patient_id", "name").agg(*sums)
    values = [F.when(counted, F.col(f"_sum{k}")).when(F.col(f"_n{k}") > 0, F.col(f"_sum{k}") / F.col(f"_n{k}")) for k in range(len(periods))]
    return agg.select(F.col("source").alias("family"), "patient_id", "name", F.array(*values).alias("by_period"))


def restrict_to_allowlist(features: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Keep features named in the allow-list of their family.

    A family with no allow-list entry keeps all its features; repeated entries count once.
    ``allowlist`` has ``family, name``.
    """
    pairs = allowlist.select("family", "name").distinct()
    restricted = pairs.select("family").distinct().withColumn("_restricted", F.lit(True))
    allowed = pairs.withColumn("_allowed", F.lit(True))
    return (
        features.join(F.broadcast(restricted), "family", "left")
        .join(allowed, ["family", "name"], "left")
        .filter(F.col("_restricted").isNull() | F.col("_allowed").isNotNull())
        .drop("_restricted", "_allowed")
    )


def feature_table(family_rows: DataFrame) -> DataFrame:
    """``patient_id, feature, value`` with the family as a name prefix (``dx:428.0``)."""
    return family_rows.select(
        "patient_id", F.concat("family", F.lit(":"), "name").alias("feature"), "value"
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Rows and distinct feature names per family (the text before the first colon)."""
    fam = F.substring_index("feature", ":", 1)
    per_feature = features.groupBy(fam.alias("family"), "feature").agg(F.count("*").alias("rows"))
    return per_feature.groupBy("family").agg(
        F.sum("rows").cast("bigint").alias("tuples"), F.count("*").cast("bigint").alias("features")
    )


def feature_vocabulary(features: DataFrame) -> tuple[DataFrame, int]:
    """Distinct feature names numbered 0..N-1 in binary string order, and N."""
    names = features.select("feature").distinct()
    vocab, size = dense_index(names, ["feature"], "feature_index")
    return vocab.select("feature", F.col("feature_index").cast("int")), size


def patient_vectors(features: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """One sparse vector per patient: ``patient_id, size, indices, values``.

    Indices ascend without repeats; zero values are kept as entries. A patient's entries
    are bounded by the vocabulary size, so collecting them per patient is safe. Spark
    broadcasts the vocabulary while it is small in bytes.
    """
    entries = features.join(vocabulary.select("feature", "feature_index"), "feature", "inner")
    grouped = entries.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "value"))).alias("_e")
    )
    return grouped.select(
        "patient_id",
        F.lit(size).cast("int").alias("size"),
        F.transform("_e", lambda e: e["feature_index"]).alias("indices"),
        F.transform("_e", lambda e: e["value"]).alias("values"),
    )


_VECTOR_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def vector_storage(size="size", indices="indices", values="values") -> Column:
    """The struct in which Spark ML stores a sparse vector (type 0)."""
    return F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.col(size).cast("int").alias("size"),
        F.col(indices).alias("indices"),
        F.col(values).alias("values"),
    )


def to_ml_vector(size="size", indices="indices", values="values"):
    """A Spark ML sparse vector column built from size, indices and values, in the JVM.

    The vector's storage struct is written as JSON and read back with a vector schema, which avoids a Python UDF.
    """
    storage = vector_storage(size, indices, values)
    return F.from_json(F.to_json(F.struct(storage.alias("v"))), _VECTOR_SCHEMA)["v"]
