"""Any label can name a language, and filters agree with exact sets of n-grams."""

from __future__ import annotations

import random

from cohortml.llm import language_filters


def test_labels_that_look_alike_or_name_columns(spark):
    draw = random.Random(3)
    letters = {"en": "abcdefgh ", "EN": "ghijklmn ", "gram": "opqrstuv ", "a`b.c": "éèàçnopq "}
    rows = [(i, lang, "".join(draw.choices(letters[lang], k=200))) for i, lang in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_filters.predict(docs, language_filters.train(docs.where("doc_id < 80")), keep=["doc_id"]).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, lang, _ in rows}


def test_share_equals_a_count_with_exact_sets(spark):
    """Without a filter: the part of a text's n-grams that are among those of its language."""
    draw = random.Random(4)
    rows = [(i, "xy"[i % 2], "".join(draw.choices(("abcde ", "defgh ")[i % 2], k=300))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")

    def grams(text):
        padded = f" {text}  "
        padded += " " * (len(text) + 4 - len(padded) + 3)
        return [padded[i : i + 4] for i in range(len(text) + 4)]

    counts = {lang: {} for lang in "xy"}
    for _, lang, text in rows:
        for gram in grams(text):
            counts[lang][gram] = counts[lang].get(gram, 0) + 1
    totals = {lang: sum(counts[lang].values()) for lang in "xy"}
    rate = lambda lang, gram: counts[lang].get(gram, 0) / totals[lang]
    for row in language_filters.predict(docs, language_filters.train(docs), keep=["doc_id"]).collect():
        _, lang, text = rows[row.doc_id]
        other = "yx"["xy".index(lang)]
        inside = [g for g in grams(text) if counts[lang].get(g, 0) > 1 and rate(lang, g) >= 0.25 * rate(other, g)]
        assert row.lang_pred == lang and abs(row.share - len(inside) / len(grams(text))) < 0.02
