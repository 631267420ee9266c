"""Many pages of one template that are no copies cost work in proportion to their number."""

from __future__ import annotations

import random

import pytest

from cohortml.llm.near_duplicates import near_duplicates, spread_join


def template_pages(draw: random.Random, count: int, shared: int) -> list[tuple[int, str]]:
    """Made-up pages with the same first words, and others of their own."""
    frame = [f"w{draw.randrange(10**6)}" for _ in range(shared)]
    return [(i, " ".join(frame + [f"x{draw.randrange(10**9)}" for _ in range(200 - shared)])) for i in range(count)]


def test_pages_of_a_template_are_told_apart(spark, monkeypatch):
    from cohortml.llm import near_duplicates as module

    compared = []

    def counted(df, folder, name):
        out = stored(df, folder, name)
        if name.endswith("-pairs"):
            compared[-1] += out.count()
        return out

    stored = module.stored
    monkeypatch.setattr(module, "stored", counted)
    # 165 of 200 words in common are a similarity of about 0.7.
    pages = template_pages(random.Random(5), 900, 165)
    for count in (300, 900):
        rows = pages[:count] + [(1000 + i, pages[i][1] + " end") for i in range(20)]
        compared.append(0)
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert compared[1] < 1.5 * 3 * compared[0], compared


@pytest.mark.parametrize("rows", [0, 10, 20_000])
def test_spread_join_equals_a_join(spark, rows):
    many = spark.range(rows).selectExpr("if(id % 3 = 0, id, 7) as key", "id as node")
    one = spark.range(rows).selectExpr("id as key", "id * 2 as value").where("key % 2 = 1")
    counts = many.groupBy("key").count().withColumnRenamed("count", "rows")
    found = spread_join(many, one, "key", "node", counts).select("key", "node", "value")
    assert found.exceptAll(many.join(one, "key")).isEmpty() and found.count() == many.join(one, "key").count()
