"""Forecasts as of a date, compared with plain loops over the same events."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortml import catalog
from cohortml.ml.logistic import coefficient_table
from cohortml.operators.metrics import auroc
from cohortml.plans import forecast
from cohortml.plans.dataset import Cohort

DATE = dt.datetime.fromtimestamp(1356998400)  # 1 January 2013 UTC, as collected times are shown


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return Cohort.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def events(study):
    return study.events.collect()


def expected_cohort(events):
    seen, first = set(), {}
    for e in (e for e in events if e.source == "dx"):
        if DATE - dt.timedelta(1825) <= e.ts < DATE:
            seen.add(e.patient_id)
        if e.name == "428.0":
            first[e.patient_id] = min(e.ts, first.get(e.patient_id, e.ts))
    late = DATE + dt.timedelta(365)
    return {p: float(p in first and first[p] < late) for p in seen if p not in first or first[p] >= DATE}


def test_forecast_covers_the_cohort_and_keeps_its_model(spark, study, events, scratch_dir):
    rows = forecast.yearly_risk_forecast(study, f"{scratch_dir}/risk").collect()
    assert {r.patient_id: r.label for r in rows} == expected_cohort(events) and len(rows) == len({r.patient_id for r in rows})
    again = forecast.RiskModel.load(spark, f"{scratch_dir}/risk")
    scored = again.score(forecast.cohort_at(study), forecast.features_at(study)).collect()
    assert {r.patient_id: r.score for r in scored} == pytest.approx({r.patient_id: r.score for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_later_events_change_labels_only(spark, small_dir, study):
    past = Cohort.from_folder(spark, small_dir)
    before = F.col("ts") < F.lit("2013-01-01T00:00:00Z").cast("timestamp")
    past = past.sharing(past.spec, **{n: getattr(study, n).where(before) for n in ("stored_encounters", "medications", "labs", "vitals")})
    full, cut = (forecast.fit_risk_model(s) for s in (study, past))
    assert full.model.coefficients.toArray() == pytest.approx(cut.model.coefficients.toArray())
    assert {r.patient_id for r in forecast.cohort_at(past).collect()} == {r.patient_id for r in forecast.cohort_at(study).collect()}
    assert forecast.cohort_at(past).where("label = 1").count() == 0


def test_forecast_beats_chance(spark, small_dir):
    scored = catalog.yearly_risk_forecast(spark, small_dir.replace("sf0.001", "sf0.01"))
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    assert scored.where("label = 1").count() < 100 or auroc(scored).first().auroc_score > 0.6


def test_risk_factors_equal_a_plain_count(study, events):
    labels, having = expected_cohort(events), defaultdict(lambda: defaultdict(set))
    for e in events:
        if e.patient_id in labels and DATE - dt.timedelta(1825) <= e.ts < DATE and (e.source == "vital" or e.name):
            having[f"{e.source}:{e.name or 'BMI'}"][labels[e.patient_id]].add(e.patient_id)
    rows = forecast.risk_factors(study).collect()
    assert {r.feature: (r.cases, r.controls) for r in rows} == {f: (len(h[1.0]), len(h[0.0])) for f, h in having.items()}
    cases = sum(labels.values())
    for r in rows:
        divisor = r.controls * (cases - r.cases)
        expected = r.cases * (len(labels) - cases - r.controls) / divisor if divisor else None
        assert r.odds_ratio == (None if expected is None else pytest.approx(expected))
        assert (r.case_mean is None) == (r.cases == 0)


def test_target_candidates_equal_a_plain_count(study, events):
    begins, first = {}, {}
    for e in (e for e in events if e.source == "vital" or e.name):
        begins[e.patient_id] = min(e.ts, begins.get(e.patient_id, e.ts))
        if e.source == "dx":
            first[e.name, e.patient_id] = min(e.ts, first.get((e.name, e.patient_id), e.ts))
    expected = defaultdict(lambda: [0, 0])
    for (code, patient), ts in first.items():
        expected[code][0] += 1
        expected[code][1] += begins[patient] < ts - dt.timedelta(365)
    assert {r.code: [r.cases, r.usable_cases] for r in forecast.target_candidates(study).collect()} == dict(expected)


def test_reasons_are_the_features_whose_absence_lowers_the_score_most(study):
    model = forecast.fit_risk_model(study)
    patients, features = forecast.cohort_at(study), forecast.features_at(study)
    coefficients = {r.feature: r.coefficient for r in coefficient_table(model.model, model.vocabulary).collect()}
    held = defaultdict(dict)
    for r in features.collect():
        if r.feature in coefficients:
            held[r.patient_id][r.feature] = coefficients[r.feature] * r.value
    expected = {}
    for r in model.score(patients, features).collect():
        margin = model.model.intercept + sum(held[r.patient_id].values())
        without = sorted((1 / (1 + math.exp(share - margin)), f) for f, share in held[r.patient_id].items() if share > 0)
        for rank, (score, feature) in enumerate(without[:3], 1):
            expected[r.patient_id, rank] = (feature, pytest.approx(r.score), pytest.approx(score))
    rows = forecast.forecast_reasons(study).collect()
    assert rows and {(r.patient_id, r.rank): (r.feature, r.score, r.score_without) for r in rows} == expected


def test_bands_equal_ntile(spark):
    for count in (0, 3, 10, 47):
        rows = spark.range(count).selectExpr("cast(id as string) as patient_id", "cast(id % 7 as double) as risk")
        tiles = rows.withColumn("band", F.ntile(10).over(Window.orderBy(F.desc("risk"), "patient_id")))
        assert sorted(map(tuple, forecast.in_bands(rows).collect())) == sorted(map(tuple, tiles.collect()))


def test_backtest_counts_each_cohort_once(study):
    dates = ("2004-01-01T00:00:00Z", "2005-06-01T00:00:00Z", "2013-01-01T00:00:00Z")
    rows = forecast.forecast_backtest(study, dates).collect()
    assert {r.date.year for r in rows} == {2013}  # the earlier dates have no training patients
    cohort = forecast.cohort_at(study).collect()
    assert sum(r.patients for r in rows) == len(cohort) and sum(r.cases for r in rows) == sum(r.label for r in cohort)
    risks = [r.expected / r.patients for r in sorted(rows, key=lambda r: r.band)]
    assert risks == sorted(risks, reverse=True)


def test_one_training_label_is_everyones_risk(study):
    """Without any target diagnosis all training labels are 0."""
    none = study.sharing(study.spec.but(target="no such code"))
    rows = forecast.forecast_backtest(none, ("2013-01-01T00:00:00Z",)).collect()
    assert len(rows) == 10 and all(r.expected == 0.0 and r.cases == 0 for r in rows)
    assert forecast.forecast_reasons(none).count() == 0


def test_vectors_of_several_dates_equal_those_of_each_date(study):
    moments = [("2013-01-01T00:00:00Z", -365), ("2013-01-01T00:00:00Z", 0), ("2011-07-01T00:00:00+02:00", 0)]
    histories, vocabulary, size = forecast.history_vectors(study, moments)
    names = {r.feature_index: r.feature for r in vocabulary.collect()}
    for k, (date, shift) in enumerate(moments):
        rows = forecast.vectors_at(histories, size, k, date, shift).collect()
        assert {r.patient_id: r.label for r in rows} == {r.patient_id: r.label for r in forecast.cohort_at(study, date, shift).collect()}
        found = {(r.patient_id, names[i]): v for r in rows for i, v in zip(r.indices, r["values"])}
        cohort = {r.patient_id for r in rows}
        expected = {(r.patient_id, r.feature): r.value for r in forecast.features_at(study, date, shift).collect() if r.patient_id in cohort}
        assert found == pytest.approx(expected) and all(list(r.indices) == sorted(r.indices) for r in rows)
