"""Search results equal the DuckDB statement of the same ranking, on stored and on odd small tables."""

from __future__ import annotations

import random

import duckdb
import pytest

from cohortml.llm import queries
from cohortml.llm.ranked_search import search
from cohortml.llm.reference_sql import RANKED_SEARCH


def expected(documents, benchmark) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return con.execute(f"SELECT * FROM ({RANKED_SEARCH}) ORDER BY item_id, rank").fetchall()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = [spark.read.parquet(f"{data_dir}/{name}.parquet").toArrow() for name in ("documents", "benchmark")]
    found = queries.ranked_documents(spark, data_dir).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in found] == expected(*tables) and found


@pytest.mark.parametrize("group_bytes", [100, 1 << 20])
def test_odd_rows_ties_and_groups_of_items(spark, group_bytes):
    draw = random.Random(3)
    words = ["The", "the", "tHe", "é", "É", "日本", "x1", "1", "a", "the-a", "a_b", "\x00", " ", "😀"]
    texts = [None, "", "-- !", "the", *["the a"] * 40, *(draw.choice(" ;\n").join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(150))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    asked = [(i, " ".join(draw.choices(words, k=i))) for i in range(12)]
    items = spark.createDataFrame([*asked, (20, None), (21, "missing")], "item_id long, text string")
    found = search(items.union(items), docs, group_bytes=group_bytes).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in found] == expected(docs.toArrow(), items.toArrow())


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "two one")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search(items, docs).orderBy("rank").collect()] == [("q", 1, 1), ("q", 2, 1)]
    assert search(items, docs.limit(0)).count() == 0 and search(items.limit(0), docs).columns == ["item_id", "rank", "doc_id", "score"]
