"""Runs of repeating words equal those found by trying every period at every place."""

from __future__ import annotations

import hashlib
import random

from cohortml.llm.periodic_runs import periodic_runs, run_report


def brute_force(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by start, then period."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            size = end + p - start
            smaller = any(words[start : start + size - q] == words[start + q : start + size] for q in range(1, p))
            if size >= max(least, 3 * p) and not smaller:
                found.append((start, size, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(draw: random.Random, count: int) -> list[str | None]:
    """Texts of few different words, most of which begin to loop somewhere."""
    texts: list[str | None] = [None, "", " \t\n", "one", "x " * 24, "x " * 23, "a b " * 30 + "a", "a a b a a b a a b a a " * 9]
    for _ in range(count):
        words = [draw.choice("abcdefghij"[: draw.choice([1, 2, 3, 10])]) for _ in range(draw.randint(1, 160))]
        a = draw.randrange(len(words))
        p = 1 + draw.randrange(max(1, (len(words) - a) // 3))
        looped = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        texts.append(draw.choice([" ", "\n", " \v\f\r"]).join(looped + words[:40]))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts(random.Random(6), 200)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, Runs string").repartition(3)
    for least in (4, 24):
        for row in periodic_runs(docs, least).collect():
            words = (texts[row.doc_id] or "").split()
            expected = brute_force(words, least)
            assert [(r.start, r.length, r.period) for r in row.runs] == expected and row.n_words == len(words)
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_run_with_most_periods(spark):
    # Ten periods of 3 words, then twelve of 2, then twelve of 4.
    words = "a b c " * 10 + "- " + "d e " * 12 + "- " + "f g h i " * 12
    docs = spark.createDataFrame([(1, words), (2, "plain text"), (3, None)], "doc_id long, text string")
    one, two, three = run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 31, 24, 2, 12_000)
    assert one.runs_sha256 == hashlib.sha256(b"0,30,3\n31,24,2\n56,48,4\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c - d e - f g h i").hexdigest()
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert three.runs_sha256 == three.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_texts_and_empty_tables(spark):
    draw = random.Random(2)
    words = [str(draw.randrange(500)) for _ in range(70_000)]
    text = " ".join(words[:50_000] + words[:20_000] * 3)
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(r.start, r.length, r.period) for r in row.runs] == [(50_000, 60_000, 20_000)]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
