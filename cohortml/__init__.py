"""cohortml: heart-failure prediction from longitudinal clinical extracts, on Spark.

The package turns raw extracts of encounters, diagnosis codes, medications, lab results
and vital signs into labelled sparse feature vectors, draws reproducible class-balanced
splits, trains logistic regression, bagged logistic regression and random forests with
Spark ML, and reports accuracy, confusion counts and ROC curves as DataFrames.

Subpackages:

- ``functions``: column expressions for the parsing rules (event times, numeric text,
  units, BMI) and for key-hashed pseudo-random draws.
- ``sources``: positional loaders for each extract, outpatient record repair and the
  quarantine of rows that fail validation.
- ``operators``: cohort, feature, sampling, metric and data-quality operators, each a
  ``DataFrame -> DataFrame`` function.
- ``ml``: logistic regression, the bagged logistic ensemble, random forests and
  cross-validated tuning.
- ``plans``: end-to-end jobs that write tables (dataset build, ingest, incremental
  refresh, experiments).
- ``streaming``: Structured Streaming versions of the ingest and counting jobs.
- ``catalog``: one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["catalog"]
