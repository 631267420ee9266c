"""One function per named query: ``fn(spark, data_dir) -> DataFrame``.

Each function reads the raw extract tables stored as ``<data_dir>/<table>.parquet``
(``encounter``, ``outpatient_lines``, ``encounter_dx``, ``medication_fulfillment``,
``lab_results``, ``vital_sign`` and ``feature_allowlist``) and returns its result as a
lazy DataFrame; jobs that must write tables write them below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

The functions use the default study parameters (outpatient encounters included, target
code ``428.0``, a 365-day gap, invalid numbers as 0.0, seed 7). The underlying operators
in ``cohortml.operators``, ``cohortml.ml`` and ``cohortml.plans`` take every parameter.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators import cohort as C
from cohortml.operators import features as FE
from cohortml.operators import metrics as M
from cohortml.operators import quality as Q
from cohortml.operators import sampling as S
from cohortml.plans.dataset import Cohort, CohortSpec, quarantine_times
from cohortml.ml import bagged as BG
from cohortml.ml import forest as RF
from cohortml.ml import logistic as LR
from cohortml.ml import stages as ST
from cohortml.plans import attrition as AT
from cohortml.plans import dataset as D
from cohortml.plans import ingest as IN
from cohortml.plans import experiments as E
from cohortml.plans import forecast as FO
from cohortml.plans import matching as MA
from cohortml.plans import progression as PR
from cohortml.plans import release as RE
from cohortml.session import cut_lineage, job_folder, stable_layout
from cohortml.sources import extracts as X

DEFAULT = CohortSpec()
#: Hides patients in releases made without a secret of their own; it ends with this process.
PASSING_SECRET = secrets.token_bytes(32)


def _run_key(data_dir: str) -> str:
    """A stable folder name per input folder, so reruns replace their own outputs."""
    return hashlib.sha1(data_dir.encode()).hexdigest()[:16]


def cohort(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT) -> Cohort:
    return Cohort.from_folder(spark, data_dir, spec)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# -- loading ---------------------------------------------------------------------------

def _stored(spark, job, loaded):
    """The typed rows of an extract, once they and its invalid rows are written to the job's folder."""
    return loaded.stored(job_folder(spark, job)).rows


def repair_records(spark, data_dir):
    """Outpatient records rejoined across lines, white space removed."""
    return cohort(spark, data_dir).outpatient_records


def load_encounters(spark, data_dir):
    """Inpatient encounters typed by position, with validated times."""
    return _stored(spark, "load_encounters", X.load_encounters(_raw(spark, data_dir, "encounter")))


def merge_outpatient(spark, data_dir):
    """Inpatient rows plus repaired outpatient records, duplicates kept."""
    c = cohort(spark, data_dir)
    D.store_sources(c, job_folder(spark, "merge_outpatient"), ("encounter", "outpatient"))
    return c.encounters


def load_encounter_codes(spark, data_dir):
    """Encounter and code pairs exactly as stored."""
    return X.load_encounter_codes(_raw(spark, data_dir, "encounter_dx"))


def load_medications(spark, data_dir):
    """Medication fulfilments typed by position, with validated times."""
    return _stored(spark, "load_medications", X.load_medications(_raw(spark, data_dir, "medication_fulfillment")))


def load_labs(spark, data_dir):
    """Lab results typed by position; invalid values as 0.0."""
    return _stored(spark, "load_labs", X.load_labs(_raw(spark, data_dir, "lab_results")))


def load_vitals(spark, data_dir):
    """Vital signs typed by position, units converted, BMI derived."""
    return _stored(spark, "load_vitals", X.load_vitals(_raw(spark, data_dir, "vital_sign")))


def normalize_units(spark, data_dir):
    """Height in metres and weight in kilograms for every vital sign row."""
    raw = _raw(spark, data_dir, "vital_sign")
    measures = X.vital_measures(raw)
    return raw.select(X.at(raw, 0).alias("vital_id"), measures[0], measures[1])


def derive_bmi(spark, data_dir):
    """BMI for every vital sign row."""
    raw = _raw(spark, data_dir, "vital_sign")
    return raw.select(X.at(raw, 0).alias("vital_id"), X.vital_measures(raw)[-1])


def coerce_lab_values(spark, data_dir):
    """Numeric value of every lab result and whether its text was a number."""
    return Q.coerce_lab_values(_raw(spark, data_dir, "lab_results"))


def event_time_quarantine(spark, data_dir):
    """Rows of the timed extracts with an invalid event time, with the raw text."""
    return quarantine_times(cohort(spark, data_dir))


# -- cohort ----------------------------------------------------------------------------

def build_diagnoses(spark, data_dir):
    """Each diagnosis code with its encounter's patient and time."""
    return cohort(spark, data_dir).diagnoses


def filter_code_range(spark, data_dir):
    """Diagnoses with a code strictly inside 390..495."""
    return cohort(spark, data_dir).in_range


def cohort_profile(spark, data_dir):
    """In-range diagnoses and patients against all diagnosed patients."""
    return C.cohort_profile(cohort(spark, data_dir).diagnoses)


def approx_cohort_profile(spark, data_dir):
    """cohort_profile with approximate distinct patient counts."""
    return C.approx_cohort_profile(cohort(spark, data_dir).diagnoses)


def code_frequency(spark, data_dir):
    """Rows per in-range code."""
    return C.code_frequency(cohort(spark, data_dir).in_range)


def approx_code_patients(spark, data_dir):
    """Rows and approximate distinct patients per in-range code."""
    return C.approx_code_patients(cohort(spark, data_dir).in_range)


def index_dates(spark, data_dir):
    """First target diagnosis time per case."""
    return cohort(spark, data_dir).index_dates


def patient_labels(spark, data_dir):
    """Case (1) or control (0) for every diagnosed patient."""
    return cohort(spark, data_dir).labels


def censor_events(spark, data_dir):
    """Events kept after censoring around each case's index date."""
    return cohort(spark, data_dir).censored.select("source", "patient_id", "ts", "name")


def source_counts(spark, data_dir):
    """Rows per event source before and after censoring."""
    return Q.source_counts(cohort(spark, data_dir).marked, FE.FAMILIES)


def history_length_profile(spark, data_dir):
    """Kept history length of cases against controls."""
    c = cohort(spark, data_dir)
    return Q.history_length_profile(c.censored, c.labelled)


def orphan_encounter_codes(spark, data_dir):
    """Code rows whose encounter was not loaded."""
    c = cohort(spark, data_dir)
    return Q.orphan_codes(X.load_encounter_codes(c.raw["encounter_dx"], with_dx_id=True), c.encounters)


def duplicate_record_report(spark, data_dir):
    """Repeated records per raw extract."""
    return Q.duplicate_record_report(cohort(spark, data_dir))


def unit_profile(spark, data_dir):
    """Rows per stored height and weight unit pair."""
    return Q.unit_profile(_raw(spark, data_dir, "vital_sign"))


def lab_value_profile(spark, data_dir):
    """Per lab name: rows, non-numeric values and the mean of numeric ones."""
    return Q.lab_value_profile(_raw(spark, data_dir, "lab_results"))


# -- features --------------------------------------------------------------------------

def _family(spark, data_dir, family, name_col):
    rows = cohort(spark, data_dir).family_features
    return rows.filter(F.col("family") == family).select(
        "patient_id", F.col("name").alias(name_col), "value"
    )


def diagnosis_features(spark, data_dir):
    """Kept diagnosis count per patient and code."""
    return _family(spark, data_dir, "dx", "code")


def medication_features(spark, data_dir):
    """Kept fulfilment count per patient and medicine."""
    return _family(spark, data_dir, "med", "medicine")


def lab_features(spark, data_dir):
    """Mean kept lab value per patient and lab name."""
    return _family(spark, data_dir, "lab", "lab_name")


def vital_features(spark, data_dir):
    """Mean kept BMI per patient."""
    return _family(spark, data_dir, "vital", "name").select("patient_id", "value")


def candidate_features(spark, data_dir):
    """Diagnosis, medication and lab features restricted to the allow-list."""
    c = cohort(spark, data_dir, DEFAULT.but(families=("dx", "med", "lab")))
    allow = _raw(spark, data_dir, "feature_allowlist")
    return FE.restrict_to_allowlist(c.family_features, allow.select("family", "name")).select(
        "family", "patient_id", "name", "value"
    )


def feature_table(spark, data_dir):
    """All feature families as one long table of prefixed names."""
    return cohort(spark, data_dir).features


def feature_profile(spark, data_dir):
    """Rows and distinct names per feature family."""
    return FE.feature_profile(cohort(spark, data_dir).features)


def feature_vocabulary(spark, data_dir):
    """Distinct feature names numbered from 0 in sorted order."""
    return cohort(spark, data_dir).vocabulary


def patient_vectors(spark, data_dir):
    """One sparse vector per patient over the vocabulary."""
    return cohort(spark, data_dir).vectors


def labelled_dataset(spark, data_dir):
    """Labels joined to vectors."""
    return cohort(spark, data_dir).labelled


def diagnosis_history_features(spark, data_dir):
    """Diagnosis counts before the gap, per patient, with the patient's label."""
    c = cohort(spark, data_dir, DEFAULT.but(families=("dx",)))
    return c.features.join(c.labels, "patient_id", "inner").select(
        "patient_id", "label", "feature", "value"
    )


def preview_examples(spark, data_dir):
    """The five labelled examples with the smallest patient ids."""
    return cohort(spark, data_dir).labelled.orderBy("patient_id").limit(5)


def build_dataset(spark, data_dir):
    """Write the labelled dataset and its vocabulary; return the dataset as written."""
    out = job_folder(spark, "build_dataset", _run_key(data_dir))
    dataset, _ = D.build_dataset(cohort(spark, data_dir), out)
    return dataset


# -- splits ----------------------------------------------------------------------------

def split(spark, data_dir, seed: int = S.SEED) -> S.Split:
    """Draws over the labelled dataset, checkpointed once so every split reads it alike."""
    return S.Split(cut_lineage(cohort(spark, data_dir).labelled), seed)


def holdout_cases(spark, data_dir):
    """A fifth of the cases to test, the rest to train."""
    return split(spark, data_dir).holdout


def balanced_train(spark, data_dir):
    """Training cases plus about as many controls."""
    return split(spark, data_dir).train.select("patient_id", "label")


def imbalanced_test(spark, data_dir):
    """Held-out cases plus every control not drawn for training."""
    return split(spark, data_dir).test_imbalanced.select("patient_id", "label")


def balanced_test(spark, data_dir):
    """Held-out cases plus about as many controls unused in training."""
    return split(spark, data_dir).test_balanced.select("patient_id", "label")


def class_counts(spark, data_dir):
    """Cases and controls overall and per split."""
    return S.class_counts(split(spark, data_dir))


def bootstrap_weights(spark, data_dir):
    """Poisson(1) weight per training patient and bag."""
    return S.bootstrap_weights(split(spark, data_dir).train)


def fold_assignment(spark, data_dir):
    """Three cross-validation folds, balanced within each label."""
    return S.fold_assignment(split(spark, data_dir).train)


# -- metrics over the fixed-rule scores ------------------------------------------------

def rule_scores(spark, data_dir):
    """Scores from a fixed rule: distinct in-range codes per patient."""
    c = cohort(spark, data_dir)
    dx = c.family_features.filter(F.col("family") == "dx").select("patient_id", F.col("name").alias("code"))
    return M.rule_scores(c.labelled, dx)


def _rule_scores(spark, data_dir):
    return cut_lineage(rule_scores(spark, data_dir))


def accuracy(spark, data_dir):
    """Share of correct rule predictions."""
    return M.accuracy(_rule_scores(spark, data_dir))


def error_rate(spark, data_dir):
    """Share of wrong rule predictions."""
    return M.error_rate(_rule_scores(spark, data_dir))


def confusion_matrix(spark, data_dir):
    """Actual against predicted counts of the rule."""
    return M.confusion_matrix(_rule_scores(spark, data_dir))


def auroc(spark, data_dir):
    """AUROC of the rule, from predictions and from scores."""
    return M.auroc(_rule_scores(spark, data_dir))


def roc_curve(spark, data_dir):
    """ROC points of the rule's scores."""
    return M.roc_curve(_rule_scores(spark, data_dir))


def evaluation_report(spark, data_dir):
    """Accuracy, confusion counts and AUROC of the rule as model `rule`, split `all`."""
    scored = _rule_scores(spark, data_dir).withColumn("model", F.lit("rule")).withColumn("split", F.lit("all"))
    return M.evaluation_report(scored, ["model", "split"])


# -- models ----------------------------------------------------------------------------

def _experiment(spark, data_dir, nobag: bool = False) -> E.Experiment:
    c = cohort(spark, data_dir)
    return E.Experiment(c.labelled, c.vocabulary_size, nobag=nobag)


def logistic_regression(spark, data_dir):
    """Coefficients of logistic regression on the balanced training set."""
    c = cohort(spark, data_dir)
    s = S.Split(cut_lineage(c.labelled))
    model = LR.fit_logistic(LR.with_features(stable_layout(s.train)), reg_param=0.1, max_iter=10)
    return LR.coefficient_table(model, c.vocabulary)


def _bagged(spark, data_dir):
    """The bagged ensemble fitted with its defaults, saved by feature names and reloaded, with its study.

    The labelled dataset is written once, for the fits and for the scores.
    """
    c = cohort(spark, data_dir)
    c.labelled = cut_lineage(c.labelled)
    model = BG.fit_bagged(stable_layout(LR.with_features(S.Split(c.labelled).train)), c.vocabulary_size)
    path = job_folder(spark, "bagged_lr_fit")
    model.named(c.vocabulary).save(path)
    return c, BG.BaggedLogisticModel.load(spark, path)


def bagged_lr_fit(spark, data_dir):
    """Member coefficients of the bagged logistic ensemble (after a save and reload)."""
    _, model = _bagged(spark, data_dir)
    return BG.member_coefficients(model)


def bagged_mean_margin(spark, data_dir):
    """Labelled patients scored by the ensemble's mean margin."""
    c, model = _bagged(spark, data_dir)
    return model.numbered(c.vocabulary).score(c.labelled, "margin")


def bagged_mean_probability(spark, data_dir):
    """Labelled patients scored by the ensemble's mean probability."""
    c, model = _bagged(spark, data_dir)
    return model.numbered(c.vocabulary).score(c.labelled, "probability")


def bagged_vote(spark, data_dir):
    """Labelled patients scored by the ensemble's majority vote."""
    c, model = _bagged(spark, data_dir)
    return model.numbered(c.vocabulary).score(c.labelled, "vote")


def _forest(spark, data_dir):
    """A 3-tree forest on the balanced training set, saved and reloaded."""
    c = cohort(spark, data_dir)
    c.labelled = cut_lineage(c.labelled)
    model = RF.fit_forest(stable_layout(S.Split(c.labelled).train), num_trees=3, seed=RF.FOREST_SEED)
    path = job_folder(spark, "random_forest_fit")
    model.write().overwrite().save(path)
    return c, RF.load_forest(path)


def random_forest_fit(spark, data_dir):
    """Depth and node count of each tree of the fitted forest."""
    _, model = _forest(spark, data_dir)
    return RF.tree_summary(spark, model)


def random_forest_score(spark, data_dir):
    """Labelled patients scored by the forest's hard vote."""
    c, model = _forest(spark, data_dir)
    return RF.score_forest(model, c.labelled, "hard").select("patient_id", "votes", "probability", "prediction")


def tune_logistic(spark, data_dir):
    """Cross-validated AUROC per penalty; the best is chosen and refitted on the whole training set."""
    experiment = _experiment(spark, data_dir)
    search, _ = experiment.logistic_search, experiment.logistic
    rows = E.tuned_grid_rows(search, ["reg_param", "bag_size"])
    return spark.createDataFrame(rows, "reg_param double, bag_size int, mean_auroc double, chosen boolean")


def tune_forest(spark, data_dir):
    """Cross-validated AUROC per forest size; the best is chosen and refitted on the whole training set."""
    experiment = _experiment(spark, data_dir)
    search, _ = experiment.forest_search, experiment.forest
    rows = E.tuned_grid_rows(search, ["num_trees"])
    return spark.createDataFrame(rows, "num_trees int, mean_auroc double, chosen boolean")


def tuned_experiment(spark, data_dir):
    """Metrics of the tuned logistic model and forest on train and test."""
    return _experiment(spark, data_dir).report()


def predictions_with_labels(spark, data_dir):
    """Scores of the tuned models on train and test, with labels."""
    return _experiment(spark, data_dir).predictions()


def _baseline(spark, data_dir) -> E.Baseline:
    return E.Baseline(cohort(spark, data_dir).labelled)


def baseline_logistic(spark, data_dir):
    """Untuned logistic regression scored on the balanced test set."""
    return _baseline(spark, data_dir).logistic()


def baseline_forests(spark, data_dir):
    """Untuned forests of 3 and 9 trees on the balanced test set."""
    return _baseline(spark, data_dir).forests()


def baseline_experiment(spark, data_dir):
    """Test error of the three untuned models."""
    return _baseline(spark, data_dir).errors()


def family_ablation(spark, data_dir):
    """Logistic regression per feature family and on all."""
    return E.family_ablation(cohort(spark, data_dir))


# -- write jobs ------------------------------------------------------------------------

def ingest_extracts(spark, data_dir):
    """Typed and quarantined tables per source, and their row counts."""
    out = job_folder(spark, "ingest_extracts", _run_key(data_dir))
    return IN.ingest_extracts(spark, X.read_extracts(spark, data_dir), out)


def cohort_attrition(spark, data_dir):
    """Cohort sizes per stage for each outpatient setting and gap."""
    return AT.cohort_attrition(cohort(spark, data_dir))


def tuned_experiment_nobag(spark, data_dir):
    """The tuned experiment with plain logistic regression in place of the bagged ensemble."""
    return _experiment(spark, data_dir, nobag=True).report()


def forest_vote_comparison(spark, data_dir):
    """Per labelled patient: the forest's hard majority vote beside its averaged-probability vote."""
    c, model = _forest(spark, data_dir)
    hard = RF.score_forest(model, c.labelled, "hard").select(
        "patient_id", "label", "votes", F.col("prediction").alias("hard_prediction")
    )
    soft = RF.score_forest(model, c.labelled, "soft").select(
        "patient_id", F.col("probability").alias("soft_probability"), F.col("prediction").alias("soft_prediction")
    )
    return hard.join(soft, "patient_id").withColumn(
        "differs", F.col("hard_prediction") != F.col("soft_prediction")
    )


def bagged_member_agreement(spark, data_dir):
    """Per labelled patient: the three combiners' decisions and how many members agree with each."""
    c, model = _bagged(spark, data_dir)
    return model.numbered(c.vocabulary).agreement(c.labelled)


def yearly_risk_forecast(spark, data_dir):
    """Risk of a first heart-failure diagnosis within a year, from a model trained a year earlier."""
    return FO.yearly_risk_forecast(cohort(spark, data_dir), job_folder(spark, "yearly_risk_forecast"))


def risk_factors(spark, data_dir):
    """Features of the past five years that go with a first heart-failure diagnosis in the next one."""
    return FO.risk_factors(cohort(spark, data_dir))


def target_candidates(spark, data_dir):
    """Per diagnosis code: possible cases, and those with enough history, if it were the study's target."""
    return FO.target_candidates(cohort(spark, data_dir))


def forecast_backtest(spark, data_dir):
    """Forecast risks against the heart failures of the following year, at four yearly dates."""
    return FO.forecast_backtest(_typed_once(spark, data_dir, "forecast_backtest"))


def forecast_reasons(spark, data_dir):
    """The three findings that raise each patient's forecast risk most."""
    return FO.forecast_reasons(_typed_once(spark, data_dir, "forecast_reasons"))


def matched_study(spark, data_dir):
    """Cases and controls observed over the same period, scored by models that learned from other pairs."""
    return MA.matched_study(_typed_once(spark, data_dir, "matched_study"))


def time_to_heart_failure(spark, data_dir):
    """Share of patients still free of heart failure, by days since each circulatory diagnosis."""
    return PR.time_to_heart_failure(cohort(spark, data_dir))


def heart_failure_pathways(spark, data_dir):
    """Sequences of diagnoses that commonly lead up to heart failure."""
    return PR.heart_failure_pathways(cohort(spark, data_dir))


def deidentified_events(spark, data_dir, secret: bytes = PASSING_SECRET):
    """The study's events under pseudonyms and moved dates; give a secret to get the same ones in a later process."""
    c = _typed_once(spark, data_dir, "typed_events")
    return RE.deidentified_events(c, secret, job_folder(spark, "deidentified_events"))


def feature_stage_passthrough(spark, data_dir):
    """Labelled patients' vectors after the pipeline stage that passes them on unchanged."""
    vectors = D.with_ml_features(cohort(spark, data_dir).labelled, "vector").select("patient_id", "vector")
    return ST.vector_parts(ST.FeatureStage().transform(vectors), "features", keep=["patient_id"])


def _typed_once(spark, data_dir, job) -> Cohort:
    """A cohort whose typed extracts are written first, for jobs that read the events several times."""
    c = cohort(spark, data_dir)
    D.store_sources(c, job_folder(spark, job))
    return c
