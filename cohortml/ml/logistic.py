"""Binary logistic regression without intercept, as used throughout the study."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortml.operators.features import to_ml_vector, vector_storage
from cohortml.session import job_folder


def with_features(dataset: DataFrame) -> DataFrame:
    """The labelled dataset with a Spark ML ``features`` vector column, the one it has already or a new one."""
    return dataset if "features" in dataset.columns else dataset.withColumn("features", to_ml_vector())


def stored_with_features(dataset: DataFrame) -> DataFrame:
    """The labelled dataset with its ``features`` vectors, written once as a table and read back.

    The table holds the parts of each vector, which Spark reads as a vector. So no fit or score has to build
    vectors row by row, as ``with_features`` does each time that its rows are read.
    """
    spark, path = dataset.sparkSession, job_folder(dataset.sparkSession, "labelled-vectors")
    dataset.withColumn("features", vector_storage()).write.parquet(path)
    schema = T.StructType([*dataset.schema.fields, T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def fit_logistic(
    train: DataFrame,
    reg_param: float = 0.1,
    max_iter: int = 10,
    weight_col: str | None = None,
    fit_intercept: bool = False,
) -> LogisticRegressionModel:
    """L2-penalised logistic regression on standardized features (L-BFGS).

    ``train`` needs ``features`` and ``label``. A weight column counts each row like that
    many copies.
    """
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        fitIntercept=fit_intercept,
        standardization=True,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr.fit(train)


def coefficient_table(model: LogisticRegressionModel, vocabulary: DataFrame) -> DataFrame:
    """``feature, coefficient`` for every vocabulary feature (original feature scale)."""
    spark = vocabulary.sparkSession
    coefs = spark.createDataFrame([(model.coefficients.toArray().tolist(),)], "w array<double>")
    per_index = coefs.select(F.posexplode("w").alias("feature_index", "coefficient"))
    return vocabulary.join(per_index, "feature_index", "left").select(
        "feature", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient")
    )


def score_logistic(model: LogisticRegressionModel, dataset: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``patient_id, label, score, prediction``; score is the probability of class 1.

    The model's own JVM transform computes the margins, so scoring is a projection
    without a shuffle.
    """
    scored = model.transform(with_features(dataset))
    score = vector_to_array("probability")[1]
    return scored.select(
        "patient_id",
        "label",
        score.alias("score"),
        F.when(score > threshold, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
