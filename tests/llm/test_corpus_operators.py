"""Corpus operators on small made-up rows: nulls, empty texts, repeated rows, odd columns, empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortml.llm import byte_bpe, content_chunks, huffman_ids, language_filters, main_text, near_duplicates, ngram_scores, source_mix
from cohortml.llm.arrow_text import words
from cohortml.llm.compression_rules import compression_rules
from cohortml.llm.url_list_history import filter_captures

_draw = random.Random(5)
_WORDS = ["".join(_draw.choices("etaoinshr", k=_draw.randint(2, 8))) for _ in range(400)]
PROSE = " ".join(_draw.choices(_WORDS, k=300))
LONG = " ".join(_draw.choices(_WORDS, k=60_000))
TEXTS = [PROSE, None, "", " \n\t", "Ünïcode 日本語 😀\x1c<|endoftext|>  x\r\n", "word", PROSE, PROSE + " end", LONG, "spam " * 500]


@pytest.fixture(scope="module")
def docs(spark):
    """Ten documents; the clashing columns carry names that operators add."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], "old") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, N_Words string").repartition(3)


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def _tokens(text):
    return (text or "").encode().lower().split()


def test_words_are_split_at_ascii_white_space_only():
    hashes, offsets = words(pa.array(["Ab c\x0b\n", None, "c", "ab x ab"]))
    assert offsets.tolist() == [0, 2, 2, 3, 5] and hashes[0] == hashes[4] != hashes[3] and hashes[1] == hashes[2]


def test_compression_rules(docs):
    found = _by_id(compression_rules(docs))
    assert found[0].kept and found[8].kept and not any(found[i].kept for i in (1, 2, 3, 4, 5, 9))
    assert found[0].n_words == 300 and found[1].n_words == 0 and found[9].n_repeat_words == 500
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+-  ", k=8000))
    assert compression_rules(docs.limit(1).withColumn("text", F.lit(noise))).first().kept is False


def test_byte_bpe_round_trip_and_offsets(docs):
    found = _by_id(byte_bpe.decode(byte_bpe.encode(docs)))
    tokens = byte_bpe.read_ranks(byte_bpe.rank_file())
    for i, text in enumerate(TEXTS):
        row = found[i]
        assert bytes(row.decoded) == (text or "").encode() and len(row.starts) == len(row.ids)
        for token, a, b in list(zip(row.ids, row.starts, row.ends))[:50]:
            assert tokens[token] in text[a:b].encode()


def test_token_files_read_back(spark, docs, scratch_dir):
    path = huffman_ids.store_tokens(docs, f"{scratch_dir}/ids")
    found = _by_id(huffman_ids.read_ids(spark, path).withColumn("crc", F.crc32("ids")))
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(huffman_ids.word_tokenizer()), 0
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_huffman_lengths_fill_the_code_space_within_the_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free, limited = huffman_ids.code_lengths(counts, 20), huffman_ids.code_lengths(counts, 5)
    assert free.max() == 11 and limited.max() == 5 and sum(0.5**limited) == 1 and (np.diff(limited) <= 0).all()


def test_fingerprints(docs):
    found = _by_id(content_chunks.edit_robustness(docs))
    following = {9 - k: TEXTS[8 - k] if k < 9 else TEXTS[9] for k in range(10)}
    for i, text in enumerate(t or "" for t in TEXTS):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + (following[i] or "")[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[0].fingerprint == found[6].fingerprint != found[7].fingerprint
    assert found[8].near_edited > 0.6 and found[7].near_next > 0.9 and found[8].near_next < 0.2


def test_source_mix_meets_its_targets(spark):
    rows = [(i, ("a", "b", "c", None)[min(i % 7, 3)], i % 90) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mix_sources(docs)
    again = _by_id(source_mix.mix_sources(docs.repartition(5)))
    found = _by_id(mixed)
    assert len(found) == 4000 and all(found[i].copies == again[i].copies for i in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found.values() if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) < 270 and own[0].source_size == sum(r["size"] for r in own)
    assert max(r.copies for r in found.values()) <= 3


def test_the_mix_does_not_gather_long_documents(spark):
    """Tasks read thousands of rows at a time, so the longest texts must not lie side by side."""
    rows = spark.range(0, 4000, 1, 8).selectExpr("id AS doc_id", "'a' AS source", "1 + (id * 7919) % 4000 AS size")
    long = [r["size"] > 3600 for r in source_mix.mix_sources(rows).collect()]
    assert sum(long) == 400
    assert max(sum(long[at : at + 400]) for at in range(0, 4000, 100)) < 100


def test_shares_are_capped_and_the_excess_shared_again():
    assert source_mix.share_out({"a": 10, "b": 990}, {"a": 1, "b": 1}, 3) == {"a": 30.0, "b": 970.0}
    assert source_mix.share_out({"a": 0, None: 5}, {"a": 1, None: 2}, 3) == {"a": 0.0, None: 5.0}
    assert source_mix.cyclic_weights([None, "b", "a", "é"]) == {"a": 1, "b": 2, "é": 3, None: 1}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    letters = {"xa": "abcdefgh ", "xb": "ghijklmn ", "xc": "éèàçnopq "}
    rows = [(i, lang, "".join(draw.choices(letters[lang], k=200))) for i, lang in enumerate(sorted(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_filters.train(docs.where("doc_id < 120"))
    found = _by_id(language_filters.predict(docs, model))
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é"), (5, "a")], "doc_id long, text string")
    assert [_by_id(language_filters.predict(odd, model))[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert {_by_id(language_filters.predict(odd, model))[i].lang_pred for i in (4, 5)} <= set(letters)


PAGE = """<html><head><title>T</title><script>var a="</p><p>x";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie notice">We use cookies on this site, accept them all</div><ARTICLE><h1>The &amp; title</h1>
<p>First <b>bold</b>&nbsp;para with words<br>more words here<p>Second one, long enough to count<div class=ad>Buy this now</div>
<p>Last.</p></ARTICLE><div id="comments"><p>Nice post by a reader of the site</p></div><footer>&copy; me</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "a < b"), (5, "<p>")], "page_id long, html string")
    weights = main_text.train(pages)
    unlabelled = pages.withColumn("html", F.regexp_replace("html", "ARTICLE", "div"))
    for table in (pages, unlabelled):
        found = _by_id(main_text.extract_main_text(table, weights), "page_id")
        assert found[1].text == "The & title\nFirst bold para with words more words here\nSecond one, long enough to count\nLast."
        assert [found[i].text for i in (2, 3, 4, 5)] == ["", "", "a < b", ""] and found[1].n_chars == len(found[1].text)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    times = lambda df, c: df.withColumn(c, F.to_timestamp(c))
    entries = times(spark.createDataFrame([
        ("bad.com", "x", True, "2024-01-10"), ("bad.com", "x", True, "2024-01-12"), ("bad.com", "x", False, "2024-02-01"),
        ("ok.com/ads", "y", True, "2024-01-01"), ("ok.com/ads/fine", "z", False, "2024-01-01"), (None, "x", True, "2024-01-01"),
    ], "rule string, category string, listed boolean, changed_at string"), "changed_at")
    cases = [
        ("http://u:p@a.Bad.com.:80/x?q=/ads", "2024-01-10", "bad.com"), ("http://bad.com", "2024-01-09", None),
        ("http://bad.com", "2024-02-01", None), ("http://bad.com", "2024-01-31", "bad.com"), ("http://notbad.com", "2024-01-15", None),
        ("https://ok.com/ads/fine/1", "2024-03-01", "ok.com/ads"), ("https://ok.com/adsx", "2024-03-01", None), ("https://w.ok.com/ads", "2024-03-01", None),
        (None, "2024-01-15", None), ("http://bad.com", None, None), ("not a url", "2024-01-15", None), ("http://bad.com", "2024-01-31", "bad.com"),
    ]
    captures = times(spark.createDataFrame([(i, u, t, "mine") for i, (u, t, _) in enumerate(cases)], "id long, url string, fetched_at string, rule string"), "fetched_at")
    found = _by_id(filter_captures(captures, entries), "id")
    assert [found[i].rule for i in range(len(cases))] == [rule for _, _, rule in cases]
    assert all(found[i].blocked == (rule is not None) for i, (_, _, rule) in enumerate(cases))


def _groups(texts, size):
    """Smallest reachable id by comparing all pairs of full sets."""
    sets, root = {}, {}
    for i, text in texts.items():
        w = _tokens(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        root[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_brute_force(spark, size):
    draw = random.Random(9)
    texts = dict(enumerate(TEXTS))
    for i in range(10, 130):
        base = (texts[i - 1 - i % 7] or PROSE).split()[:200] if i % 4 else draw.choices(_WORDS, k=120)
        texts[i] = " ".join(w if draw.random() > 0.03 * (i % 3) else draw.choice(_WORDS) for w in base)
    docs = spark.createDataFrame([*texts.items(), (None, PROSE)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == _groups(texts, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None) and len(found) == len(texts) + 1


def test_ngram_scores(spark, docs):
    training = docs.where("doc_id != 6")
    found = _by_id(ngram_scores.score(docs, training, most_words=100))
    counts = Counter(w for i, t in enumerate(TEXTS) if i != 6 for w in [*_tokens(t), None])
    total = sum(counts.values())
    for i, text in enumerate(TEXTS):
        own = [*_tokens(text), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert found[6].score > found[6].base_score


def _pair_model_scores(texts, training):
    """Scores with exact counts of all words and pairs, and weights fitted on all training texts."""
    own = lambda text: [None, *_tokens(text), None]
    both = Counter(p for t in training for p in zip(own(t), own(t)[1:]))
    words = Counter(w for t in training for w in own(t)[1:])
    size = sum(words.values()) + len(words) + 1
    gains = np.zeros((64, len(ngram_scores.WEIGHTS)))
    for (a, b), n in both.items():
        after = min((n - 1) / max(words[a] - 1, 1), 1)
        gains[max(words[a] - 1, 1).bit_length() - 1] += n * np.log(ngram_scores.WEIGHTS * after + (1 - ngram_scores.WEIGHTS) * words[b] / size)
    weights = ngram_scores.WEIGHTS[gains.argmax(1)]

    def log10(a, b):
        w = weights[words[a].bit_length() - 1] if words[a] else 0
        return np.log10(w * both[a, b] / max(words[a], 1) + (1 - w) * (words[b] + 1) / size)

    return [sum(log10(a, b) for a, b in zip(own(t), own(t)[1:])) for t in texts]


@pytest.mark.parametrize("trained", [None, "doc_id != 6"])
@pytest.mark.parametrize("most_words", [0, 100, 1_000_000])
def test_pairs_outside_the_filter_count_in_full(docs, most_words, trained):
    known = None if trained is None else F.expr(trained)
    found = _by_id(ngram_scores.score(docs, docs.where("doc_id != 6"), most_bits=0, most_words=most_words, trained=known))
    expected = _pair_model_scores(TEXTS, [t for i, t in enumerate(TEXTS) if i != 6])
    assert [found[i].score for i in range(len(TEXTS))] == pytest.approx(expected)


def test_weights_are_fitted_on_all_training_texts(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(_WORDS[: 5 + i % 90], k=6)) for i in range(4000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = _by_id(ngram_scores.score(docs.where("doc_id < 50"), docs, most_bits=0))
    assert [found[i].score for i in range(50)] == pytest.approx(_pair_model_scores(texts[:50], texts))


@pytest.mark.parametrize("trained", [None, "doc_id != 6"])
def test_the_filter_changes_scores_little(docs, trained):
    known = None if trained is None else F.expr(trained)
    found = _by_id(ngram_scores.score(docs, docs.where("doc_id != 6"), trained=known))
    expected = _pair_model_scores(TEXTS, [t for i, t in enumerate(TEXTS) if i != 6])
    assert [found[i].score for i in range(len(TEXTS))] == pytest.approx(expected, rel=0.02)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, size long")
    assert compression_rules(docs).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(docs)).count() == 0
    assert content_chunks.edit_robustness(docs).count() == 0
    assert source_mix.mix_sources(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert language_filters.predict(docs, language_filters.train(docs)).count() == 0
    assert ngram_scores.score(docs, docs).count() == 0
    assert huffman_ids.read_ids(spark, huffman_ids.store_tokens(docs)).count() == 0
