"""Paths to heart failure, compared with every subsequence of every history."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from cohortml.plans.dataset import Cohort
from cohortml.plans.progression import heart_failure_pathways, time_to_heart_failure

START = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)


def made_up_study(spark, diagnoses):
    """A study of ``(patient, day, code)`` rows made up for the test, one encounter each, with no other events."""
    encounters = spark.createDataFrame(
        [(f"e{i}", p, START + dt.timedelta(d)) for i, (p, d, _) in enumerate(diagnoses)], "encounter_id string, patient_id string, ts timestamp"
    )
    codes = spark.createDataFrame([(f"e{i}", c) for i, (_, _, c) in enumerate(diagnoses)], "encounter_id string, code string")
    spec = Cohort({}).spec.but(families=("dx",))
    return Cohort({}).sharing(spec, stored_encounters=encounters, codes=codes)


def expected_paths(diagnoses, least):
    first = defaultdict(dict)
    for patient, day, code in sorted(diagnoses, key=lambda d: d[1]):
        first[patient].setdefault(code, day)
    followed = defaultdict(list)
    for history in (h for h in first.values() if "428.0" in h):
        index = history["428.0"]
        before = sorted((day, code) for code, day in history.items() if code and day < index)
        for size in range(1, len(before) + 1):
            for path in combinations(before, size):
                if all(a[0] < b[0] for a, b in zip(path, path[1:])):
                    followed[tuple(c for _, c in path)].append(index - path[-1][0])
    return {path: (len(d), pytest.approx(sum(d) / len(d))) for path, d in followed.items() if len(d) >= least}


def found_paths(study, **options):
    rows = heart_failure_pathways(study, **options).collect()
    assert len({tuple(r.path) for r in rows}) == len(rows)
    return {tuple(r.path): (r.cases, r.mean_days) for r in rows}


MADE_UP = [
    ("p1", 0, "a"), ("p1", 5, "b"), ("p1", 9, "c"), ("p1", 9, "a"), ("p1", 20, "428.0"), ("p1", 30, "d"),
    ("p2", 1, "a"), ("p2", 3, "b"), ("p2", 8, "c"), ("p2", 10, "428.0"), ("p2", 3, ""), ("p2", 4, None),
    ("p3", 2, "b"), ("p3", 2, "a"), ("p3", 7, "c"), ("p3", 9, "428.0"), ("p3", 11, "428.0"),
    ("p4", 0, "a"), ("p4", 1, "b"), ("p5", 4, "428.0"), ("p5", 4, "a"),
]


def test_paths_of_a_made_up_study(spark):
    found = found_paths(made_up_study(spark, MADE_UP))
    assert found == expected_paths(MADE_UP, 2)
    assert found["a", "b", "c"][0] == 2 and found["a", "c"][0] == 3 and ("b", "a") not in found
    assert found_paths(made_up_study(spark, MADE_UP * 2)).keys() == found.keys()
    assert found_paths(made_up_study(spark, MADE_UP), least_share=0.6) == expected_paths(MADE_UP, 3)


def test_no_cases_give_no_paths_and_no_failures(spark):
    study = made_up_study(spark, [("p1", 0, "401.9")])
    assert found_paths(study) == {}
    assert time_to_heart_failure(study).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_paths_of_the_extracts(spark, folder, request):
    study = Cohort.from_folder(spark, request.getfixturevalue(folder))
    rows = study.shared_diagnoses.selectExpr("patient_id", "unix_micros(ts) / 86400e6 as day", "code").collect()
    cases = len({r.patient_id for r in rows if r.code == "428.0"})
    assert found_paths(study) == expected_paths(rows, max(2, -(-cases // 50)))


def test_event_free_share_by_hand(spark):
    rows = [("p1", 0, "401.9"), ("p1", 10, "428.0"), ("p2", 0, "401.9"), ("p2", 5, "x"), ("p3", 3, "401.9"), ("p3", 13, "428.0"),
            ("p4", 0, "401.9"), ("p4", 40, "428.0"), ("p5", 9, "401.9"), ("p5", 9, "428.0")]
    got = [tuple(r) for r in time_to_heart_failure(made_up_study(spark, rows)).orderBy("day").collect()]
    assert got == [("401.9", 10, 3, 2, pytest.approx(1 / 3)), ("401.9", 40, 1, 1, 0.0)]
