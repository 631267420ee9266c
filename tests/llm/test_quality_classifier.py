"""The classifier learns junk signs, shouting and repetition from labelled texts and scores held-out ones."""

from __future__ import annotations

import random

from cohortml.llm import queries
from cohortml.llm.quality_classifier import score, train


def made_up_texts(draw: random.Random, rows: int) -> list[tuple[int, str, int]]:
    """Good prose, and bad texts of three kinds: junk signs, shouting, and one word over and over."""
    words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(3000)]
    out = []
    for i in range(rows):
        text = draw.choices(words, k=draw.randint(20, 200))
        kind = i % 6
        if kind == 1:
            text = [w + draw.choice(["%%%", "&&&"]) for w in text]
        elif kind == 2:
            text = [w.upper() + "!!" for w in text]
        elif kind == 3:
            text = text[:5] + text[5:6] * 60
        out.append((i, " ".join(text), int(kind not in (1, 2, 3))))
    return out


def test_held_out_texts(spark):
    rows = made_up_texts(random.Random(4), 900)
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows], "doc_id long, text string, Score string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, good int")
    weights = train(docs, labels.where("doc_id < 600"), "good")
    found = {r.doc_id: r for r in score(docs, weights).collect()}
    right = [found[i].predicted == y for i, _, y in rows if i >= 600]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    again = train(docs.repartition(5), labels.where("doc_id < 600"), "good")
    assert (again.values == weights.values).all() and again.constant == weights.constant


def test_held_out_labels_of_stored_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").distinct()
    rows = queries.quality_scores(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.85 * len(rows) > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "word"), (None, "word"), (4, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, None), (None, 1), (9, 1)], "doc_id long, good int")
    for weights in (train(docs, labels, "good"), train(docs, labels.limit(0), "good")):
        found = [(r.doc_id, r.score) for r in score(docs, weights).collect()]
        assert len(found) == 6 and len({s for i, s in found if i in (1, 2, 3)}) == 1 and all(0 < s < 1 for _, s in found)
    assert found[0][1] == 0.5
    assert score(docs.limit(0), train(docs.limit(0), labels, "good")).count() == 0
