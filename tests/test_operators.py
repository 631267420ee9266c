"""Operator fixtures: parsing rules, record repair, key hashes, combiners and metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortml.functions.draws import poisson_cdf, uniform
from cohortml.functions.parsing import event_time, is_numeric_text, numeric_value
from cohortml.ml.bagged import BaggedLogisticModel
from cohortml.operators import metrics as M
from cohortml.operators.features import to_ml_vector
from cohortml.operators.ranking import dense_index, running_totals
from cohortml.sources.extracts import load_encounters, read_extract_csv
from cohortml.sources.repair import repair_records

# Confusion matrices (TN, FP, FN, TP) with their accuracy and AUROC to six decimals.
KNOWN = [
    (3723, 2, 88, 57, 0.976744, 0.696283),
    (5854, 2, 175, 70, 0.970988, 0.642686),
    (3881, 2, 19, 161, 0.994831, 0.946965),
    (5695, 3, 26, 218, 0.995119, 0.946458),
    (3756, 3, 21, 125, 0.993854, 0.927683),
    (5820, 2, 25, 253, 0.995574, 0.954864),
    (94, 3, 0, 97, 0.984536, 0.984536),
    (331, 3, 0, 327, 0.995461, 0.995509),
    (92, 4, 1, 87, 0.972826, 0.973485),
    (322, 1, 3, 333, 0.993930, 0.993988),
    (79, 0, 0, 73, 1.000000, 1.000000),
    (367, 3, 0, 351, 0.995839, 0.995946),
    (9114, 128, 0, 78, 0.986266, 0.993075),
    (319, 1, 0, 325, 0.998450, 0.998437),
    (8977, 265, 2, 76, 0.971352, 0.972843),
    (314, 6, 11, 314, 0.973643, 0.973702),
]


def test_event_time_rule(spark):
    cases = {
        "2012-01-01T10:00:00Z": dt.datetime(2012, 1, 1, 10),
        "2012-01-01T10:00:00": dt.datetime(2012, 1, 1, 10),
        "2012-01-01T10:00:00-05:00": dt.datetime(2012, 1, 1, 15),
        "2012-01-01T10:00:00+0130": dt.datetime(2012, 1, 1, 8, 30),
        "2012-01-01T10:00:00-08": dt.datetime(2012, 1, 1, 18),
        "2011-02-30T10:00:00Z": None,
        "2012-01-01T25:00:00Z": None,
        "2012-13-01T10:00:00Z": None,
        "2012-01-01 10:00:00": None,
        " 2012-01-01T10:00:00Z": None,
        "NULL": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", event_time("s").alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_numeric_text_rule(spark):
    cases = {
        "5": 5.0, " 4.2 ": 4.2, "-1.5": -1.5, "+3": 3.0, ".5": 0.5, "1e2": 100.0, "2.5E-1": 0.25,
        "NaN": None, "Infinity": None, "1,200": None, "<5": None, ">1000": None, "n/a": None, "": None, "+": None,
        "1d": None, "0x1p3": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    rows = df.select("s", is_numeric_text("s").alias("ok"), numeric_value("s", "null").alias("v"),
                     numeric_value("s").alias("z")).collect()
    for r in rows:
        want = cases.get(r.s) if r.s is not None else None
        assert r.v == want, r.s
        assert r.ok == (want is not None)
        assert r.z == (want if want is not None else 0.0)


def test_repair_fixture(spark):
    lines = ["h0,h1,h2", "ExactData,e1,a b", " c", "ExactData,e2,d"]
    df = spark.createDataFrame(
        [(i, "f.csv", i + 1, t) for i, t in enumerate(lines)], "line_id bigint, file_name string, line_no bigint, text string"
    )
    assert [r.record for r in repair_records(df).orderBy("line_no").collect()] == ["ExactData,e1,abc", "ExactData,e2,d"]


def test_repair_across_blocks_and_files(spark):
    # Made-up lines: records that straddle block boundaries, in two files, shuffled.
    rows, line_id = [], 0
    for f in ("a.csv", "b.csv"):
        texts = ["header"] + [("Exact," + str(i)) if i % 3 == 0 else f"\t{i} " for i in range(1, 40)]
        for no, t in enumerate(texts, start=1):
            rows.append((line_id, f, no, t))
            line_id += 1
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, text string").repartition(7)
    got = {(r.file_name, r.line_no): r.record for r in repair_records(df, block_lines=4).collect()}
    want = {}
    for f in ("a.csv", "b.csv"):
        for i in range(3, 40, 3):
            want[(f, i + 1)] = "Exact," + str(i) + "".join(str(j) for j in range(i + 1, min(i + 3, 40)))
    assert got == want


def test_key_hash_fixture(spark):
    df = spark.createDataFrame([("42",)], "k string")
    assert df.select(uniform("k", 7).alias("u")).first().u == pytest.approx(0.676139617105946, abs=1e-15)


def test_poisson_cdf_is_the_law():
    cdf = poisson_cdf(1.0, 3)
    assert cdf[0] == pytest.approx(math.exp(-1)) and cdf[3] == pytest.approx(0.9810118431238463)


def _fixed_model(spark, margins_by_member):
    coefs = spark.createDataFrame(
        [(m, 0, float(v)) for m, v in enumerate(margins_by_member)], "member int, feature_index int, coefficient double"
    )
    return BaggedLogisticModel(coefs, [0.0] * len(margins_by_member), size=1)


@pytest.mark.parametrize(
    "margins, by_margin, by_probability, vote",
    [
        ((10, -1, -1), (0.935031, 1.0), (0.512612, 1.0), 0.0),
        ((10, -2, -2), (0.880797, 1.0), (0.412787, 0.0), 0.0),
        ((2, -1), (0.622459, 1.0), (0.574869, 1.0), 0.0),
    ],
)
def test_bag_combiners(spark, margins, by_margin, by_probability, vote):
    data = spark.createDataFrame([("a", 1, [0], [1.0])], "patient_id string, size int, indices array<int>, values array<double>")
    model = _fixed_model(spark, margins)
    m = model.score(data, "margin").first()
    p = model.score(data, "probability").first()
    v = model.score(data, "vote").first()
    assert (round(m.probability, 6), m.prediction) == by_margin
    assert (round(p.probability, 6), p.prediction) == by_probability
    assert v.prediction == vote


def test_one_member_combiners_agree(spark):
    data = spark.createDataFrame(
        [("a", 2, [0, 1], [1.0, 2.0]), ("b", 2, [1], [-1.0])], "patient_id string, size int, indices array<int>, values array<double>"
    )
    coefs = spark.createDataFrame([(0, 0, 0.3), (0, 1, -0.4)], "member int, feature_index int, coefficient double")
    model = BaggedLogisticModel(coefs, [0.0], size=2)
    a = {r.patient_id: r.prediction for r in model.score(data, "margin").collect()}
    b = {r.patient_id: r.prediction for r in model.score(data, "probability").collect()}
    c = {r.patient_id: r.prediction for r in model.score(data, "vote").collect()}
    assert a == b == c


def _expanded(spark, tn, fp, fn, tp):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "label double, prediction double").withColumn("score", F.col("prediction"))


@pytest.mark.parametrize("tn, fp, fn, tp, acc, area", KNOWN[6:9])
def test_known_matrices(spark, tn, fp, fn, tp, acc, area):
    scored = _expanded(spark, tn, fp, fn, tp)
    a = M.accuracy(scored).first()
    assert a.n == tn + fp + fn + tp and round(a.accuracy, 6) == acc
    r = M.auroc(scored).first()
    assert round(r.auroc_hard, 6) == area and r.auroc_score == pytest.approx(r.auroc_hard)
    cells = {(c.actual, c.predicted): c.n for c in M.confusion_matrix(scored).collect()}
    assert cells == {(0.0, 0.0): tn, (0.0, 1.0): fp, (1.0, 0.0): fn, (1.0, 1.0): tp}


def test_all_known_matrices_in_one_report(spark):
    parts = None
    for i, (tn, fp, fn, tp, _, _) in enumerate(KNOWN):
        df = _expanded(spark, tn, fp, fn, tp).withColumn("model", F.lit(str(i))).withColumn("split", F.lit("x"))
        parts = df if parts is None else parts.unionByName(df)
    report = {r.model: r for r in M.evaluation_report(parts, ["model", "split"]).collect()}
    for i, (tn, fp, fn, tp, acc, area) in enumerate(KNOWN):
        r = report[str(i)]
        assert (r.tn, r.fp, r.fn, r.tp) == (tn, fp, fn, tp)
        assert round(r.accuracy, 6) == acc and round(r.auroc_hard, 6) == area


def test_roc_points_of_hard_predictions(spark):
    pts = M.roc_curve(_expanded(spark, 94, 3, 0, 97)).orderBy("point").collect()
    assert [(p.fpr, p.tpr) for p in pts] == [(0.0, 0.0), (0.030927835051546393, 1.0), (1.0, 1.0), (1.0, 1.0)]
    assert pts[0].threshold is None and pts[-1].threshold is None


def test_auroc_counts_ties_half(spark):
    rows = [(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1)]
    df = spark.createDataFrame(rows, "label double, score double").withColumn("prediction", F.lit(0.0))
    assert M.auroc(df).first().auroc_score == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def test_metrics_of_one_class_are_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0)], "label double, score double, prediction double")
    r = M.auroc(df).first()
    assert r.auroc_hard is None and r.auroc_score is None
    assert M.roc_curve(df).count() == 0


def test_dense_index_and_running_totals(spark):
    df = spark.createDataFrame([(f"k{i:03d}", i % 3) for i in range(200)], "k string, g int").repartition(9)
    ranked, total = dense_index(df, ["k"], "ix", partitions=5)
    assert total == 200
    assert [r.ix for r in ranked.orderBy("k").collect()] == list(range(200))
    sums = running_totals(df.withColumn("one", F.lit(1)), ["g"], [F.col("k")], ["one"], partitions=4)
    for g in range(3):
        got = [r.cum_one for r in sums.filter(F.col("g") == g).orderBy("k").collect()]
        assert got == list(range(1, len(got) + 1))


def test_sparse_vector_layout(spark):
    df = spark.createDataFrame([(4, [1, 3], [0.5, 0.0])], "size int, indices array<int>, values array<double>")
    v = df.select(to_ml_vector().alias("v")).first().v
    assert v.size == 4 and list(v.indices) == [1, 3] and list(v.values) == [0.5, 0.0]


def test_csv_extract_read_by_position(spark, scratch_dir):
    path = f"{scratch_dir}/encounter.csv"
    with open(path, "w") as fh:
        fh.write("tag,id,patient,f,t,s,time,d\n")
        fh.write('ExactEHR,e1,p1,F,"Inpatient, acute",S,2012-01-01T00:00:00Z,\n')
        fh.write("ExactEHR,e2,p2,F,T,S,2012-02-30T00:00:00Z,\n")
    rows = load_encounters(read_extract_csv(spark, path)).rows.collect()
    assert [(r.encounter_id, r.patient_id, r.ts) for r in rows] == [("e1", "p1", dt.datetime(2012, 1, 1))]


@pytest.mark.parametrize("margins, agree", [((10, -1, -1), (1, 1, 2)), ((2, -1), (1, 1, 1))])
def test_member_agreement(spark, margins, agree):
    data = spark.createDataFrame([("a", 1, [0], [1.0])], "patient_id string, size int, indices array<int>, values array<double>")
    r = _fixed_model(spark, margins).agreement(data).first()
    assert r.members == len(margins)
    assert (r.agree_margin, r.agree_probability, r.agree_vote) == agree
