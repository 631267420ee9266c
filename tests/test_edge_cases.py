"""Text rules, metrics and counts at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortml.functions.parsing import event_time, is_numeric_text, numeric_value
from cohortml.operators import cohort as C
from cohortml.operators.metrics import auroc
from cohortml.operators.quality import source_counts
from cohortml.sources.extracts import table_name_of


@pytest.mark.parametrize("text", ["2011-02-03T10:00:00\n", "2011-02-03T10:00:00Z\n", "2011-02-03T10:00:00+05:00\n"])
def test_a_time_does_not_end_in_a_line_break(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(event_time("t")).first()[0] is None


@pytest.mark.parametrize("text", ["12\n", "1e400", "-1e999"])
def test_text_that_is_no_finite_number(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(is_numeric_text("t"), numeric_value("t", "null")).first()
    assert tuple(row) == (False, None)


def test_auroc_of_an_empty_table_is_one_row_of_nulls(spark):
    scored = spark.createDataFrame([], "patient_id string, label double, score double, prediction double")
    assert [tuple(r) for r in auroc(scored).collect()] == [(None, None)]


def test_every_source_has_a_count(spark):
    marked = spark.createDataFrame([("lab", True), ("lab", False)], "source string, kept boolean")
    assert {tuple(r) for r in source_counts(marked, ("dx", "lab")).collect()} == {("dx", 0, 0), ("lab", 2, 1)}


def test_view_name_is_the_last_word_of_the_file():
    assert table_name_of("/data/lab-results.csv") == "results"
    assert table_name_of("encounter.csv") == "encounter"


def test_one_patient_is_spread_over_tasks_when_the_index_is_not_broadcast(spark):
    events = spark.range(1000).select(F.lit("p").alias("patient_id"), F.timestamp_seconds("id").alias("ts"))
    index = spark.createDataFrame([("p",)], "patient_id string").withColumn("index_ts", F.timestamp_seconds(F.lit(500)))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        marked = C.mark_censored(events, index, gap_ms=0).withColumn("task", F.spark_partition_id())
        rows = marked.groupBy("kept").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.kept: r.n for r in rows} == {True: 500, False: 500} and all(r.tasks > 3 for r in rows)


def test_times_are_cast_and_not_parsed_by_a_pattern(spark):
    plan = spark.createDataFrame([("2014-02-28T23:59:59+0530",)], "t string").select(event_time("t").alias("ts"))
    assert "gettimestamp" not in plan._jdf.queryExecution().toString().lower()
    assert plan.select(F.unix_seconds("ts")).first()[0] == 1393612199
