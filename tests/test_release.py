"""A release hides patients and rare names, and yields the same study."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortml.operators import cohort as C
from cohortml.operators import features as FE
from cohortml.plans.dataset import Cohort
from cohortml.plans.release import deidentified_events, pseudonym, pseudonyms

SECRET = b"made up for the test"


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def study(spark, request):
    return Cohort.from_folder(spark, request.getfixturevalue(request.param))


def rows_of(df):
    """Rows as comparable text, sorted."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_each_event_is_moved_and_named_as_promised(study, scratch_dir):
    released = deidentified_events(study, SECRET, f"{scratch_dir}/out")
    events = study.events.withColumn("us", F.unix_micros("ts")).collect()
    having = defaultdict(set)
    for e in events:
        having[e.source, e.name].add(e.patient_id)
    expected = []
    for e in events:
        name, days = pseudonym(SECRET, e.patient_id)
        assert 1 <= abs(days) <= 365
        shown = e.name if e.name is not None and len(having[e.source, e.name]) >= 11 else None
        expected.append(repr((e.source, name, e.us + days * 86_400_000_000, shown, e.value)))
    assert rows_of(released.withColumn("ts", F.unix_micros("ts"))) == sorted(expected)
    assert rows_of(deidentified_events(study, SECRET, f"{scratch_dir}/again")) == rows_of(released)
    other = deidentified_events(study, b"another", f"{scratch_dir}/other")
    assert not {r.patient for r in released.select("patient").distinct().collect()} & {r.patient for r in other.select("patient").distinct().collect()}


def test_the_release_yields_the_same_features_and_labels(study, scratch_dir):
    released = deidentified_events(study, SECRET, f"{scratch_dir}/out", fewest=1).withColumnRenamed("patient", "patient_id")
    diagnoses = released.where("source = 'dx'").withColumnRenamed("name", "code")
    features = FE.feature_table(FE.family_features(C.censor_events(released, C.index_dates(diagnoses))))
    hidden = {r.patient_id: pseudonym(SECRET, r.patient_id)[0] for r in study.events.select("patient_id").distinct().collect()}
    assert {(r.patient_id, r.feature): r.value for r in features.collect()} == pytest.approx(
        {(hidden[r.patient_id], r.feature): r.value for r in study.features.collect()}
    )
    assert {tuple(r) for r in C.patient_labels(diagnoses).collect()} == {(hidden[r.patient_id], r.label) for r in study.labels.collect()}


def test_a_secret_is_required_and_stays_out_of_plans(study, scratch_dir, capsys):
    with pytest.raises(ValueError):
        deidentified_events(study, b"", f"{scratch_dir}/none")
    study.events.select(pseudonyms(SECRET)("patient_id")).explain("extended")
    assert SECRET.decode() not in capsys.readouterr().out
