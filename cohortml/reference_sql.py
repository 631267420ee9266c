"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

Each constant is a complete query over views named like the raw extract tables
(``encounter``, ``outpatient_lines``, ``encounter_dx``, ``medication_fulfillment``,
``lab_results``, ``vital_sign``, ``feature_allowlist``). The tests run them in DuckDB and
compare with the Spark queries of the same name in ``cohortml.catalog``. They restate
the rules independently of the Spark code: window functions and ``string_agg`` here
where the Spark side uses blocked scans, distributed ranks and one-pass aggregations.

Queries with model fits or approximate counts have no constant here.
"""

from __future__ import annotations

from cohortml.functions.draws import poisson_cdf

TIME_SHAPE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?"
NUMBER_SHAPE = r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?"


def _ts(c: str) -> str:
    """UTC timestamp of event time text ``c``, or NULL when invalid."""
    suffix = f"substr({c}, 20)"
    hh = f"TRY_CAST(substr({suffix}, 2, 2) AS INT)"
    mm = (
        f"(CASE length({suffix}) WHEN 5 THEN TRY_CAST(substr({suffix}, 4, 2) AS INT) "
        f"WHEN 6 THEN TRY_CAST(substr({suffix}, 5, 2) AS INT) ELSE 0 END)"
    )
    sign = f"(CASE WHEN substr({suffix}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    offset = f"(CASE WHEN {suffix} IN ('', 'Z') THEN 0 ELSE {sign} * ({hh} * 60 + {mm}) END)"
    offset_ok = f"({suffix} IN ('', 'Z') OR ({mm} < 60 AND {hh} * 60 + {mm} <= 1080))"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TIME_SHAPE}') AND {offset_ok} THEN "
        f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CAST({offset} AS BIGINT)) END)"
    )


def _valid(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), '{NUMBER_SHAPE}'), false)"


def _num(c: str) -> str:
    """Number in text ``c``, NULL when not numeric text."""
    return f"(CASE WHEN {_valid(c)} THEN CAST(trim({c}) AS DOUBLE) END)"


def _num0(c: str) -> str:
    return f"coalesce({_num(c)}, 0.0)"


def _height(v: str, u: str) -> str:
    return f"(CASE WHEN {u} = 'cm' THEN {_num0(v)} / 100.0 WHEN {u} = 'in' THEN {_num0(v)} / 39.370 ELSE 0.0 END)"


def _weight(v: str, u: str) -> str:
    return f"(CASE WHEN {u} = 'kg' THEN {_num0(v)} WHEN {u} = 'lbs' THEN {_num0(v)} / 2.20462262185 ELSE 0.0 END)"


def _uniform(key: str, seed_text: str) -> str:
    return f"(('0x' || substr(md5('{seed_text}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


# -- shared steps ----------------------------------------------------------------------

_REPAIR = r"""
op_lines AS (
  SELECT line_id, file_name, line_no, text,
         max(CASE WHEN starts_with(text, 'Exact') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opener
  FROM outpatient_lines),
op_records AS (
  SELECT max(CASE WHEN line_no = opener THEN line_id END) AS line_id, file_name, opener AS line_no,
         regexp_replace(string_agg(text, '' ORDER BY line_no), '[ \t\n\x0B\f\r]', '', 'g') AS record
  FROM op_lines WHERE opener IS NOT NULL GROUP BY file_name, opener),
op_fields AS (
  SELECT line_id, record, string_split(record, ',') AS f FROM op_records)"""

_ENCOUNTERS = (
    _REPAIR
    + f""",
enc_in AS (
  SELECT encounter_id, patient_id, {_ts('encounter_ts')} AS ts, false AS outpatient FROM encounter),
enc_out AS (
  SELECT f[2] AS encounter_id, f[3] AS patient_id, {_ts('f[6]')} AS ts, true AS outpatient
  FROM op_fields WHERE len(f) >= 6),
enc AS (
  SELECT * FROM enc_in WHERE ts IS NOT NULL
  UNION ALL SELECT * FROM enc_out WHERE ts IS NOT NULL)"""
)

_DIAGNOSES = (
    _ENCOUNTERS
    + """,
diag AS (
  SELECT e.patient_id, e.ts, d.code FROM enc e JOIN encounter_dx d ON e.encounter_id = d.encounter_id),
status AS (
  SELECT patient_id, max(CASE WHEN code = '428.0' THEN 1 ELSE 0 END) AS label,
         min(CASE WHEN code = '428.0' THEN ts END) AS index_ts
  FROM diag GROUP BY patient_id)"""
)

_LABS = f"""
labs AS (
  SELECT result_id, patient_id, {_ts('result_ts')} AS ts, lab_name, loinc_code, {_num0('value')} AS value
  FROM lab_results)"""

_MEDS = f"""
meds AS (
  SELECT fulfillment_id, patient_id, {_ts('fulfillment_ts')} AS ts, medicine FROM medication_fulfillment)"""

_VITALS = f"""
vitals_all AS (
  SELECT vital_id, patient_id, {_ts('vital_ts')} AS ts,
         {_height('height', 'height_unit')} AS height_m, {_weight('weight', 'weight_unit')} AS weight_kg,
         {_num0('systolic_bp')} AS systolic_bp, {_num0('diastolic_bp')} AS diastolic_bp,
         {_num0('pulse')} AS pulse, {_num0('respiration')} AS respiration, {_num0('temperature')} AS temperature
  FROM vital_sign),
vitals AS (
  SELECT *, CASE WHEN height_m <> 0 THEN weight_kg / (height_m * height_m) ELSE 0.0 END AS bmi
  FROM vitals_all)"""


def _cohort(gap_ms: int = 31_536_000_000, with_outpatient: bool = True) -> str:
    """Diagnoses, labels, events, censoring, features, vocabulary and vectors."""
    enc = _DIAGNOSES if with_outpatient else _DIAGNOSES.replace(
        "UNION ALL SELECT * FROM enc_out WHERE ts IS NOT NULL", ""
    )
    return (
        enc
        + ","
        + _LABS
        + ","
        + _MEDS
        + ","
        + _VITALS
        + f""",
events AS (
  SELECT 'dx' AS source, patient_id, ts, code AS name, NULL::DOUBLE AS value FROM diag
  UNION ALL SELECT 'med', patient_id, ts, medicine, NULL FROM meds WHERE ts IS NOT NULL
  UNION ALL SELECT 'lab', patient_id, ts, lab_name, value FROM labs WHERE ts IS NOT NULL
  UNION ALL SELECT 'vital', patient_id, ts, NULL, bmi FROM vitals WHERE ts IS NOT NULL),
censored AS (
  SELECT e.* FROM events e LEFT JOIN status s ON e.patient_id = s.patient_id
  WHERE s.index_ts IS NULL OR epoch_us(e.ts) < epoch_us(s.index_ts) - {gap_ms}::BIGINT * 1000),
fam AS (
  SELECT source AS family, patient_id, name,
         CASE WHEN source IN ('dx', 'med') THEN count(*)::DOUBLE ELSE avg(value) END AS value
  FROM (SELECT source, patient_id, CASE WHEN source = 'vital' THEN 'BMI' ELSE name END AS name, value
        FROM censored WHERE source = 'vital' OR (name IS NOT NULL AND name <> ''))
  GROUP BY source, patient_id, name),
ft AS (
  SELECT patient_id, family || ':' || name AS feature, value FROM fam WHERE value IS NOT NULL),
vocab AS (
  SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_index
  FROM (SELECT DISTINCT feature FROM ft)),
vectors AS (
  SELECT patient_id, (SELECT count(*) FROM vocab)::INT AS size,
         list(v.feature_index ORDER BY v.feature_index) AS indices,
         list(ft.value ORDER BY v.feature_index) AS "values"
  FROM ft JOIN vocab v USING (feature) GROUP BY patient_id),
labelled AS (
  SELECT s.patient_id, s.label::DOUBLE AS label, v.size, v.indices, v."values"
  FROM status s JOIN vectors v USING (patient_id))"""
    )


_COHORT = _cohort()


def _with(body: str, select: str) -> str:
    return f"WITH {body.strip()}\n{select.strip()}\n"


# -- loading ---------------------------------------------------------------------------

REPAIR_RECORDS = _with(_REPAIR, "SELECT line_id, file_name, line_no, record FROM op_records")

LOAD_ENCOUNTERS = _with(
    _ENCOUNTERS, "SELECT encounter_id, patient_id, ts, outpatient FROM enc WHERE NOT outpatient"
)

MERGE_OUTPATIENT = _with(_ENCOUNTERS, "SELECT encounter_id, patient_id, ts, outpatient FROM enc")

LOAD_ENCOUNTER_CODES = "SELECT encounter_id, code FROM encounter_dx"

LOAD_MEDICATIONS = _with(
    _MEDS, "SELECT fulfillment_id, patient_id, ts, medicine FROM meds WHERE ts IS NOT NULL"
)

LOAD_LABS = _with(
    _LABS,
    "SELECT result_id, patient_id, ts, lab_name, loinc_code, value FROM labs WHERE ts IS NOT NULL",
)

LOAD_VITALS = _with(
    _VITALS,
    """SELECT vital_id, patient_id, ts, height_m, weight_kg, systolic_bp, diastolic_bp, pulse,
       respiration, temperature, bmi FROM vitals WHERE ts IS NOT NULL""",
)

NORMALIZE_UNITS = _with(_VITALS, "SELECT vital_id, height_m, weight_kg FROM vitals")

DERIVE_BMI = _with(_VITALS, "SELECT vital_id, bmi FROM vitals")

COERCE_LAB_VALUES = f"""
SELECT result_id, value AS raw, {_valid('value')} AS valid, {_num0('value')} AS value FROM lab_results
"""

EVENT_TIME_QUARANTINE = _with(
    _REPAIR,
    f"""
SELECT 'encounter' AS source, encounter_id AS record_key, encounter_ts AS raw_ts, 'invalid_time' AS reason
FROM encounter WHERE {_ts('encounter_ts')} IS NULL
UNION ALL
SELECT 'outpatient', CAST(line_id AS VARCHAR), CASE WHEN len(f) >= 6 THEN f[6] END,
       CASE WHEN len(f) >= 6 THEN 'invalid_time' ELSE 'malformed' END
FROM op_fields WHERE len(f) < 6 OR {_ts('f[6]')} IS NULL
UNION ALL
SELECT 'medication', CAST(fulfillment_id AS VARCHAR), fulfillment_ts, 'invalid_time'
FROM medication_fulfillment WHERE {_ts('fulfillment_ts')} IS NULL
UNION ALL
SELECT 'lab', CAST(result_id AS VARCHAR), result_ts, 'invalid_time'
FROM lab_results WHERE {_ts('result_ts')} IS NULL
UNION ALL
SELECT 'vital', CAST(vital_id AS VARCHAR), vital_ts, 'invalid_time'
FROM vital_sign WHERE {_ts('vital_ts')} IS NULL
""",
)

# -- cohort ----------------------------------------------------------------------------

_IN_RANGE = f"({_num0('code')} > 390 AND {_num0('code')} < 495)"

BUILD_DIAGNOSES = _with(_DIAGNOSES, "SELECT patient_id, ts, code FROM diag")

FILTER_CODE_RANGE = _with(_DIAGNOSES, f"SELECT patient_id, ts, code FROM diag WHERE {_IN_RANGE}")

COHORT_PROFILE = _with(
    _DIAGNOSES,
    f"""
SELECT count(*) FILTER (WHERE {_IN_RANGE}) AS in_range_diagnoses,
       count(DISTINCT CASE WHEN {_IN_RANGE} THEN patient_id END) AS in_range_patients,
       count(DISTINCT patient_id) AS all_patients
FROM diag""",
)

CODE_FREQUENCY = _with(
    _DIAGNOSES, f"SELECT code, count(*) AS n FROM diag WHERE {_IN_RANGE} GROUP BY code"
)

INDEX_DATES = _with(
    _DIAGNOSES, "SELECT patient_id, index_ts FROM status WHERE index_ts IS NOT NULL"
)

PATIENT_LABELS = _with(_DIAGNOSES, "SELECT patient_id, label FROM status")

CENSOR_EVENTS = _with(_COHORT, "SELECT source, patient_id, ts, name FROM censored")

SOURCE_COUNTS = _with(
    _COHORT,
    """
SELECT b.source, b.n AS before, coalesce(a.n, 0) AS after
FROM (SELECT source, count(*) AS n FROM events GROUP BY source) b
LEFT JOIN (SELECT source, count(*) AS n FROM censored GROUP BY source) a USING (source)""",
)

HISTORY_LENGTH_PROFILE = _with(
    _COHORT,
    """
SELECT l.label, count(*) AS patients, avg(coalesce(h.events, 0)) AS mean_events, avg(h.span) AS mean_span_days
FROM labelled l LEFT JOIN (
  SELECT patient_id, count(*) AS events, (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 AS span
  FROM censored GROUP BY patient_id) h USING (patient_id)
GROUP BY l.label""",
)

ORPHAN_ENCOUNTER_CODES = _with(
    _ENCOUNTERS,
    """
SELECT d.dx_id, d.encounter_id, d.code FROM encounter_dx d
WHERE d.encounter_id IS NULL OR NOT EXISTS (SELECT 1 FROM enc e WHERE e.encounter_id = d.encounter_id)""",
)

DUPLICATE_RECORD_REPORT = _with(
    _REPAIR,
    """
SELECT 'encounter' AS table_name, count(*) AS n_rows, count(DISTINCT encounter_id) AS distinct_keys,
       count(*) - count(DISTINCT encounter_id) - count(*) FILTER (WHERE encounter_id IS NULL) AS repeated_rows
FROM encounter
UNION ALL
SELECT 'outpatient', count(*), count(DISTINCT f[2]), count(*) - count(DISTINCT f[2]) - count(*) FILTER (WHERE f[2] IS NULL)
FROM op_fields
UNION ALL
SELECT 'encounter_dx', count(*), count(DISTINCT dx_id), count(*) - count(DISTINCT dx_id) - count(*) FILTER (WHERE dx_id IS NULL)
FROM encounter_dx
UNION ALL
SELECT 'medication_fulfillment', count(*), count(DISTINCT fulfillment_id),
       count(*) - count(DISTINCT fulfillment_id) - count(*) FILTER (WHERE fulfillment_id IS NULL)
FROM medication_fulfillment
UNION ALL
SELECT 'lab_results', count(*), count(DISTINCT result_id), count(*) - count(DISTINCT result_id) - count(*) FILTER (WHERE result_id IS NULL)
FROM lab_results
UNION ALL
SELECT 'vital_sign', count(*), count(DISTINCT vital_id), count(*) - count(DISTINCT vital_id) - count(*) FILTER (WHERE vital_id IS NULL)
FROM vital_sign""",
)

UNIT_PROFILE = """
SELECT height_unit, weight_unit, count(*) AS n_rows,
       coalesce(height_unit IN ('cm', 'in') AND weight_unit IN ('kg', 'lbs'), false) AS recognized
FROM vital_sign GROUP BY height_unit, weight_unit
"""

LAB_VALUE_PROFILE = f"""
SELECT lab_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT {_valid('value')}) AS invalid,
       avg({_num('value')}) AS mean_valid
FROM lab_results GROUP BY lab_name
"""

# -- features --------------------------------------------------------------------------

DIAGNOSIS_FEATURES = _with(_COHORT, "SELECT patient_id, name AS code, value FROM fam WHERE family = 'dx'")

MEDICATION_FEATURES = _with(
    _COHORT, "SELECT patient_id, name AS medicine, value FROM fam WHERE family = 'med'"
)

LAB_FEATURES = _with(
    _COHORT,
    "SELECT patient_id, name AS lab_name, value FROM fam WHERE family = 'lab' AND value IS NOT NULL",
)

VITAL_FEATURES = _with(_COHORT, "SELECT patient_id, value FROM fam WHERE family = 'vital'")

CANDIDATE_FEATURES = _with(
    _COHORT,
    """
SELECT f.family, f.patient_id, f.name, f.value FROM fam f
WHERE f.family IN ('dx', 'med', 'lab') AND f.value IS NOT NULL
  AND (f.family NOT IN (SELECT family FROM feature_allowlist)
       OR EXISTS (SELECT 1 FROM feature_allowlist a WHERE a.family = f.family AND a.name = f.name))""",
)

FEATURE_TABLE = _with(_COHORT, "SELECT patient_id, feature, value FROM ft")

FEATURE_PROFILE = _with(
    _COHORT,
    """
SELECT split_part(feature, ':', 1) AS family, count(*) AS tuples, count(DISTINCT feature) AS features
FROM ft GROUP BY 1""",
)

FEATURE_VOCABULARY = _with(_COHORT, "SELECT feature, feature_index FROM vocab")

PATIENT_VECTORS = _with(_COHORT, 'SELECT patient_id, size, indices, "values" FROM vectors')

LABELLED_DATASET = _with(_COHORT, 'SELECT patient_id, label, size, indices, "values" FROM labelled')

BUILD_DATASET = LABELLED_DATASET

PREVIEW_EXAMPLES = _with(
    _COHORT,
    'SELECT patient_id, label, size, indices, "values" FROM labelled ORDER BY patient_id LIMIT 5',
)

DIAGNOSIS_HISTORY_FEATURES = _with(
    _COHORT,
    """
SELECT f.patient_id, s.label, 'dx:' || f.name AS feature, f.value
FROM fam f JOIN status s USING (patient_id) WHERE f.family = 'dx'""",
)

# -- splits ----------------------------------------------------------------------------

_SEED = 7


def _split_steps(seed: int = _SEED, test_fraction: float = 0.2) -> str:
    return (
        _COHORT
        + f""",
drawn AS (
  SELECT patient_id, label,
         CASE WHEN label = 1.0 THEN {_uniform('patient_id', f'{seed}.holdout')}
              ELSE {_uniform('patient_id', f'{seed}.control')} END AS u
  FROM labelled),
rates0 AS (
  SELECT count(*) FILTER (WHERE label = 1.0 AND u >= {test_fraction!r}) AS train_cases,
         count(*) FILTER (WHERE label = 1.0 AND u < {test_fraction!r}) AS test_cases,
         count(*) FILTER (WHERE label = 0.0) AS controls
  FROM drawn),
rates1 AS (
  SELECT *, CASE WHEN controls > 0 THEN least(1.0, train_cases::DOUBLE / controls) ELSE 0.0 END AS p FROM rates0),
rates AS (
  SELECT *, CASE WHEN controls > 0 THEN least(1.0 - p, (test_cases + 1)::DOUBLE / controls) ELSE 0.0 END AS q FROM rates1),
member AS (
  SELECT d.patient_id, d.label, d.u,
         CASE WHEN d.label = 1.0 THEN d.u >= {test_fraction!r} ELSE d.u < r.p END AS in_train,
         CASE WHEN d.label = 1.0 THEN d.u < {test_fraction!r} ELSE d.u >= r.p END AS in_test_imbalanced,
         CASE WHEN d.label = 1.0 THEN d.u < {test_fraction!r} ELSE d.u >= r.p AND d.u < r.p + r.q END AS in_test_balanced
  FROM drawn d, rates r)"""
    )


_SPLITS = _split_steps()

HOLDOUT_CASES = _with(
    _SPLITS,
    "SELECT patient_id, CASE WHEN u < 0.2 THEN 'test' ELSE 'train' END AS split FROM drawn WHERE label = 1.0",
)

BALANCED_TRAIN = _with(_SPLITS, "SELECT patient_id, label FROM member WHERE in_train")

IMBALANCED_TEST = _with(_SPLITS, "SELECT patient_id, label FROM member WHERE in_test_imbalanced")

BALANCED_TEST = _with(_SPLITS, "SELECT patient_id, label FROM member WHERE in_test_balanced")

CLASS_COUNTS = _with(
    _SPLITS,
    """
SELECT s.split, l.label, count(m.patient_id) AS n
FROM (VALUES ('all'), ('train'), ('test_imbalanced'), ('test_balanced')) s(split)
CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) l(label)
LEFT JOIN member m ON m.label = l.label AND (
  s.split = 'all' OR (s.split = 'train' AND m.in_train)
  OR (s.split = 'test_imbalanced' AND m.in_test_imbalanced)
  OR (s.split = 'test_balanced' AND m.in_test_balanced))
GROUP BY s.split, l.label""",
)


def _poisson_case(u: str, upto: int = 12) -> str:
    whens = " ".join(f"WHEN {u} < {p!r} THEN {k}" for k, p in enumerate(poisson_cdf(1.0, upto)))
    return f"(CASE {whens} ELSE {upto + 1} END)"


BOOTSTRAP_WEIGHTS = _with(
    _SPLITS,
    f"""
SELECT b.bag::INT AS bag, m.patient_id,
       {_poisson_case(_uniform("CAST(b.bag AS VARCHAR) || ':' || m.patient_id", f'{_SEED}.bag'))}::INT AS weight
FROM member m CROSS JOIN range(0, 10) b(bag) WHERE m.in_train""",
)

FOLD_ASSIGNMENT = _with(
    _SPLITS,
    f"""
SELECT patient_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY {_uniform('patient_id', f'{_SEED}.fold')}, patient_id) - 1) % 3)::INT AS fold
FROM member WHERE in_train""",
)

# -- metrics over the fixed-rule scores ------------------------------------------------

_RULE = (
    _COHORT
    + f""",
rule AS (
  SELECT l.patient_id, l.label, coalesce(s.score, 0.0) AS score,
         CASE WHEN coalesce(s.score, 0.0) >= 2 THEN 1.0 ELSE 0.0 END AS prediction
  FROM labelled l LEFT JOIN (
    SELECT patient_id, (count(*) FILTER (WHERE {_IN_RANGE.replace('code', 'name')}))::DOUBLE AS score
    FROM fam WHERE family = 'dx' GROUP BY patient_id) s USING (patient_id)),
score_counts AS (
  SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label <> 1.0) AS neg
  FROM rule GROUP BY score),
score_cum AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
            sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
            row_number() OVER (ORDER BY score DESC) AS point
  FROM score_counts),
area AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(neg * (cum_pos - pos + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auroc_score
  FROM score_cum),
cells AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label <> 1.0 AND prediction <> 1.0) AS tn,
         count(*) FILTER (WHERE label <> 1.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction <> 1.0) AS fn,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp
  FROM rule)"""
)

RULE_SCORES = _with(_RULE, "SELECT patient_id, label, score, prediction FROM rule")

ACCURACY = _with(
    _RULE, "SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM rule"
)

ERROR_RATE = _with(
    _RULE, "SELECT count(*) AS n, avg(CASE WHEN label <> prediction THEN 1.0 ELSE 0.0 END) AS error_rate FROM rule"
)

CONFUSION_MATRIX = _with(
    _RULE,
    """
SELECT 0.0::DOUBLE AS actual, 0.0::DOUBLE AS predicted, tn AS n FROM cells
UNION ALL SELECT 0.0, 1.0, fp FROM cells
UNION ALL SELECT 1.0, 0.0, fn FROM cells
UNION ALL SELECT 1.0, 1.0, tp FROM cells""",
)

_HARD = (
    "CASE WHEN tp + fn > 0 AND tn + fp > 0 "
    "THEN 0.5 * (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) END"
)

AUROC = _with(_RULE, f"SELECT {_HARD} AS auroc_hard, a.auroc_score FROM cells, area a")

ROC_CURVE = _with(
    _RULE,
    """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT point::INT, score, cum_neg::DOUBLE / (SELECT sum(neg) FROM score_counts),
       cum_pos::DOUBLE / (SELECT sum(pos) FROM score_counts) FROM score_cum
UNION ALL
SELECT (count(*) + 1)::INT, NULL, 1.0, 1.0 FROM score_counts""",
)

EVALUATION_REPORT = _with(
    _RULE,
    f"""
SELECT 'rule' AS model, 'all' AS split, n, tn, fp, fn, tp,
       CASE WHEN n > 0 THEN (tn + tp)::DOUBLE / n END AS accuracy, {_HARD} AS auroc_hard, a.auroc_score
FROM cells, area a""",
)

# -- write jobs ------------------------------------------------------------------------

INGEST_EXTRACTS = _with(
    _REPAIR,
    f"""
SELECT 'encounter' AS source, count(*) AS raw_rows, count(*) FILTER (WHERE {_ts('encounter_ts')} IS NOT NULL) AS loaded,
       count(*) FILTER (WHERE {_ts('encounter_ts')} IS NULL) AS quarantined FROM encounter
UNION ALL
SELECT 'outpatient', count(*), count(*) FILTER (WHERE len(f) >= 6 AND {_ts('f[6]')} IS NOT NULL),
       count(*) FILTER (WHERE len(f) < 6 OR {_ts('f[6]')} IS NULL) FROM op_fields
UNION ALL
SELECT 'encounter_dx', count(*), count(*), 0 FROM encounter_dx
UNION ALL
SELECT 'medication', count(*), count(*) FILTER (WHERE {_ts('fulfillment_ts')} IS NOT NULL),
       count(*) FILTER (WHERE {_ts('fulfillment_ts')} IS NULL) FROM medication_fulfillment
UNION ALL
SELECT 'lab', count(*), count(*) FILTER (WHERE {_ts('result_ts')} IS NOT NULL),
       count(*) FILTER (WHERE {_ts('result_ts')} IS NULL) FROM lab_results
UNION ALL
SELECT 'vital', count(*), count(*) FILTER (WHERE {_ts('vital_ts')} IS NOT NULL),
       count(*) FILTER (WHERE {_ts('vital_ts')} IS NULL) FROM vital_sign""",
)


def _attrition_row(with_outpatient: bool, gap_ms: int) -> str:
    return _with(
        _cohort(gap_ms, with_outpatient),
        f"""
SELECT {str(with_outpatient).lower()} AS with_outpatient, {gap_ms}::BIGINT AS gap_ms,
       (SELECT count(*) FROM diag) AS diagnoses,
       (SELECT count(*) FROM status) AS patients,
       (SELECT count(*) FROM status WHERE label = 1) AS cases,
       (SELECT count(*) FROM censored WHERE source = 'dx') AS diagnoses_kept,
       (SELECT count(*) FROM labelled) AS patients_kept,
       (SELECT count(*) FROM labelled WHERE label = 1.0) AS cases_kept,
       (SELECT count(*) FROM vocab) AS features""",
    )


COHORT_ATTRITION = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_attrition_row(w, g)})"
    for w in (True, False)
    for g in (31_536_000_000, 1_471_228_928)
)


def event_time_sql(column: str) -> str:
    """DuckDB expression: the UTC timestamp of event time text, NULL when invalid."""
    return _ts(column)


def number_or_zero_sql(column: str) -> str:
    """DuckDB expression: the number in numeric text, 0.0 when the text is not a number."""
    return _num0(column)


def with_steps(select: str, steps: str = "encounters") -> str:
    """A query over the shared steps (``encounters`` or ``cohort``) followed by ``select``."""
    return _with(_ENCOUNTERS if steps == "encounters" else _COHORT, select)

TIME_TO_HEART_FAILURE = _with(
    _COHORT
    + f""",
last_events AS (SELECT patient_id, max(ts) AS last_ts FROM events GROUP BY patient_id),
starts AS (
  SELECT patient_id, code, min(ts) AS start_ts FROM diag
  WHERE {_num0('code')} > 390 AND {_num0('code')} < 495 AND code <> '428.0' GROUP BY patient_id, code),
follow_ups AS (
  SELECT code, s.index_ts IS NOT NULL AS failed,
         (epoch_us(coalesce(s.index_ts, l.last_ts)) - epoch_us(start_ts)) // 86400000000 AS day
  FROM starts JOIN status s USING (patient_id) JOIN last_events l USING (patient_id)
  WHERE s.index_ts IS NULL OR s.index_ts > start_ts),
failure_days AS (SELECT code, day, count(*) AS failures FROM follow_ups WHERE failed GROUP BY code, day),
risk_sets AS (
  SELECT d.code, d.day, d.failures, count(*) AS at_risk
  FROM failure_days d JOIN follow_ups f ON f.code = d.code AND f.day >= d.day GROUP BY d.code, d.day, d.failures)""",
    """SELECT code, day::INT AS day, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY code ORDER BY day) AS event_free
FROM risk_sets""",
)
