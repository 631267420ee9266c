"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from tests.llm.test_corpus_operators import LONG


def test_texts_between_two_like_languages_are_kept(spark):
    rows = [(i, LONG[i * 900 : i * 900 + 900], ("en", "en-GB")[i % 2], "a") for i in range(100)]
    # Random characters made up for the test, in no language.
    rows.append((100, "".join(random.Random(4).choices("bcdfgjklmpquvwxyz ", k=900)), None, "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100)) and kept.columns == docs.columns


def test_encoded_texts_have_offsets_and_decode(spark):
    docs = spark.createDataFrame([(1, LONG[:500], "a"), (2, "é 日本", "a")], "doc_id long, text string, source string")
    for row, text in zip(corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect(), (LONG[:500], "é 日本")):
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert len(row.starts) == len(row.ends) == row.n_tokens and row.ends[-1] == len(text)


def test_all_stages(spark, scratch_dir):
    rows = [(i, LONG[i * 900 : i * 900 + 900], "en", ("a", "b")[i % 2]) for i in range(60)]
    # Made up for the test: two near copies, an exact one, a looped text, a short one and none.
    rows += [(100, rows[0][1] + " end", "en", "a"), (101, rows[1][1] + " end", None, "b"), (102, rows[2][1], "en", "a")]
    rows += [(103, "spam words here " * 90, "en", "a"), (104, "too short", "en", "b"), (105, None, "en", "b"), (106, "", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(60), 100, 101, 102}
    single = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [*range(60)]
    mixed = corpus_pipeline.mix_sources(spark, single, "")
    copies = {source: mixed.where(f"source = '{source}'").count() for source in "ab"}
    # Source b weighs twice as much as a.
    assert mixed.columns == docs.columns and abs(copies["a"] - 20) <= 2 and abs(copies["b"] - 40) <= 2
    encoded = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, _, _ in rows}
    assert {r.doc_id for r in encoded} <= {*range(60)} and all(r.decoded_sha256 == texts[r.doc_id] for r in encoded)
    assert len(encoded) == mixed.count()
