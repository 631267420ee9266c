"""Language-model scores from a log-frequency Bloom filter of word n-grams.

Words and word pairs are counted over all training documents. The counts of frequent pairs are
quantised on a logarithmic scale and held in a filter, once per level up to their own, so probing
the levels one by one, until one is missing, gives back the quantised count. The filter is
broadcast, and so are the exact counts of frequent words. Both are bounded; whatever they
do not hold is joined to the stored counts, so no pair is left out however large the corpus.

Probabilities of pairs are interpolated with add-one probabilities of words, with a weight per
frequency of the first word that is fitted by leaving one out. As a sum over a text, that is
the words' own log probabilities, a discount per word for what may follow it, and a gain per
known pair. Each term depends on one word or one pair, so each can be looked up by itself.

Tokens are lower-cased (A-Z) words and one end per document; the end also opens the next one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import blocks, lists, mix, words
from cohortml.llm.components import stored
from cohortml.session import job_folder

END = np.uint64(0x5851F42D4C957F2C)
#: Each level's counts are this many times those of the level below.
BASE = 1.5
BITS_PER_ENTRY = 10
#: The level of the count 2: a filter from this level up holds all pairs that occur again.
ALL = 2
PROBES = 4
SEGMENTS = 256
#: Pairs that a task gathers before it counts them, and rows that it sends at a time.
GATHERED, SENT = 1 << 21, 1 << 17
WEIGHTS = np.array([0.0, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
_ONE = np.uint64(1)
PAIR = "((shiftleft(before, 32) | shiftrightunsigned(before, 32)) ^ word) | 1L"


def tokens(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lowest bit 0), ends included, and each value's offset in them."""
    hashes, offsets = words(values)
    return np.insert(hashes, offsets[1:], END) & ~_ONE, offsets + np.arange(len(offsets))


def before(found: np.ndarray) -> np.ndarray:
    """The token (or code) before each one of whole texts. These end with an end, which the first one follows."""
    return np.roll(found, 1)


def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key (lowest bit 1) of each pair of even codes, as ``PAIR`` computes it in Spark."""
    return (first << np.uint64(32) | first >> np.uint64(32)) ^ second | _ONE


@dataclass
class FrequentWords:
    """Sorted hashes of frequent words and their exact counts.

    A frequent word's code is twice its place, which packs much better than a hash; other words keep their hash.
    """

    hashes: np.ndarray
    counts: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """The place of the first hash with each value of the highest bits, which few hashes share."""
        bits = len(self.hashes).bit_length()
        return np.searchsorted(self.hashes >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)

    def codes(self, found: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return found
        last = len(self.hashes) - 1
        at = np.minimum(self.starts[(found >> np.uint64(64 - len(self.hashes).bit_length())).astype(np.int64)], last)
        low = np.flatnonzero(self.hashes[at] < found)
        while len(low):
            low = low[at[low] < last]
            at[low] += 1
            low = low[self.hashes[at[low]] < found[low]]
        return np.where(self.hashes[at] == found, at.astype(np.uint64) << _ONE, found)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Counts by code, 0 for words that are not frequent."""
        n, known = np.zeros(len(codes), np.int64), codes < np.uint64(2 * len(self.hashes))
        n[known] = self.counts[(codes[known] >> _ONE).astype(np.int64)]
        return n


def level(counts):
    """Quantised logarithm of counts from 1 up."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(BASE) + 1e-9).astype(np.int64)


def _level_column(count: str) -> Column:
    return (F.floor(F.log(F.col(count).cast("double")) / math.log(BASE) + 1e-9) + 1).cast("int")


def typical_counts(levels: int = 120) -> np.ndarray:
    """The count that stands for each level: the middle of the whole numbers in it; 0 for none."""
    lows = np.ceil(BASE ** np.arange(levels) - 1e-9)
    return np.concatenate([[0.0], (lows + np.maximum(np.ceil(BASE ** np.arange(1, levels + 1) - 1e-9) - 1, lows)) / 2])


def _bits(grams: np.ndarray, at: int, probe: int, segment_bits: int) -> np.ndarray:
    """Position of one probe inside the n-grams' segments."""
    return (mix(grams ^ np.uint64(at * 16 + probe + 1)) >> np.uint64(20)).astype(np.int64) & (segment_bits - 1)


def _segment(grams: np.ndarray) -> np.ndarray:
    return ((grams >> np.uint64(1) ^ grams >> np.uint64(33)) & np.uint64(SEGMENTS - 1)).astype(np.int64)


@dataclass
class CountFilter:
    """Quantised counts of n-grams; too high by a level about once in a hundred times, never too low.

    An n-gram below the level ``least`` is not in the filter.
    """

    data: np.ndarray
    segment_bits: int
    least: int

    def levels(self, grams: np.ndarray) -> np.ndarray:
        # Repeated n-grams have the highest levels, so each is probed once.
        grams, places = np.unique(grams, return_inverse=True)
        out, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        start, at = _segment(grams) * self.segment_bits, 0
        while len(left):
            at += 1
            for probe in range(PROBES):
                bit = start + _bits(grams, at, probe, self.segment_bits)
                found = np.flatnonzero(self.data[bit >> 3] & np.uint8(128) >> (bit & 7).astype(np.uint8))
                if len(found) < len(left):
                    left, grams, start = left[found], grams[found], start[found]
            out[left] = at
        return out[places]


def _sent(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns in batches of a few megabytes."""
    for i in range(0, len(next(iter(columns.values()))), SENT):
        yield pa.RecordBatch.from_pydict({name: pa.array(column[i : i + SENT]) for name, column in columns.items()})


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each token occurs in all of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            unique, n = np.unique(tokens(batch[text_col])[0], return_counts=True)
            yield from _sent(word=unique.view(np.int64), n=n)

    return docs.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs_of(docs: DataFrame, frequent: Broadcast, text_col: str, trained: bool) -> DataFrame:
    """``before, word, n, wanted`` of each pair in ``docs``, by codes: its count, or 0 with ``wanted`` = 1 if ``docs`` are only to be scored.

    A pair with a word that is not frequent is always wanted.
    """

    def rows(first: np.ndarray, second: np.ndarray, n: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
        return _sent(before=first.view(np.int64), word=second.view(np.int64), n=n * trained, wanted=np.full(len(n), wanted, np.int32))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(2 * len(frequent.value.hashes))

        def split(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Keys of the pairs of frequent words, and both words of the other pairs."""
            second = frequent.value.codes(tokens(batch[text_col])[0])
            first = before(second)
            plain = (first < limit) & (second < limit)
            return pairs(first[plain], second[plain]), first[~plain], second[~plain]

        held = []
        for batch in blocks(batches, text_col):
            keys, first, second = split(batch)
            _, at, n = np.unique(pairs(first, second), return_index=True, return_counts=True)
            yield from rows(first[at], second[at], n, True)
            held.append(keys)
            if sum(map(len, held)) >= GATHERED:
                yield from plain_rows(held)
                held = []
        yield from plain_rows(held)

    def plain_rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        # Codes of frequent words are so small that the key holds both.
        keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        return rows(keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFE), n, not trained)

    return docs.select(text_col).mapInArrow(run, "before long, word long, n long, wanted int")


def count_pairs(training: DataFrame, others: DataFrame, frequent: Broadcast, text_col: str = "text") -> DataFrame:
    """``before, word, n``: how often each token follows each other one in all of ``training``, by their codes.

    Most pairs occur once. Of these only the ones that some text has to look up are returned: those that texts
    outside the training (``others``) have as well, and those with a word that is not frequent. A training text knows
    of each other pair that it is there once.
    """
    found = _pairs_of(training, frequent, text_col, True).union(_pairs_of(others, frequent, text_col, False))
    counts = found.groupBy("before", "word").agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
    return counts.where("n > 1 or n = 1 and wanted = 1").drop("wanted")


def build_filter(counts: DataFrame, most_bits: int = 1 << 30) -> CountFilter:
    """A filter of the pairs in ``counts`` (``gram, n``) that occur at least twice, within ``most_bits``.

    If that would be too many entries, pairs need a higher count, as low as the size allows.
    """
    sizes = counts.where("n > 1").groupBy(_level_column("n").alias("level")).count().orderBy("level").collect()
    least, entries = ALL, sum(r["level"] * r["count"] for r in sizes)
    for r in sizes:
        if entries * BITS_PER_ENTRY <= most_bits:
            break
        entries -= r["level"] * r["count"]
        least = r["level"] + 1
    wanted = min(max(entries * BITS_PER_ENTRY, SEGMENTS * 1024), max(most_bits, SEGMENTS * 8))
    segment_bits = 1 << math.ceil(math.log2(wanted / SEGMENTS))

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        grams, tops = table["gram"].to_numpy().view(np.uint64), level(table["n"].to_numpy())
        bits = np.zeros(segment_bits, bool)
        for at in range(1, int(tops.max()) + 1):
            grams, tops = grams[tops >= at], tops[tops >= at]
            for probe in range(PROBES):
                bits[_bits(grams, at, probe, segment_bits)] = True
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    kept = counts.where((F.col("n") > 1) & (_level_column("n") >= least)).select("gram", "n", F.expr(f"cast((shiftrightunsigned(gram, 1) ^ shiftrightunsigned(gram, 33)) & {SEGMENTS - 1} as int)").alias("segment"))
    parts = kept.groupBy("segment").applyInArrow(fill, "segment int, bits binary")
    data = np.zeros((SEGMENTS, segment_bits // 8), np.uint8)
    for row in parts.toLocalIterator():
        data[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(data.reshape(-1), segment_bits, least)


def split_words(single: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The most frequent words of ``single`` (``word, n``), ``most`` at the most, and all others."""
    octile = F.floor(F.log2(F.col("n").cast("double")) * 8)
    left, lowest = most, 1 << 20
    for row in single.groupBy(octile.alias("k")).count().orderBy(F.desc("k")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["k"]
    return single.where(octile >= lowest), single.where(octile < lowest)


def with_word_counts(counts: DataFrame, frequent: Broadcast, others: DataFrame) -> DataFrame:
    """``gram, n, n_before, n_word, plain``: the key of each pair, its count, those of its two words, and whether both are frequent.

    Frequent words, which have many pairs each, are looked up in place. In the join with the others,
    pairs that have their count already get odd keys, which no word has, and so spread evenly.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {f"n_{side}": pa.array(frequent.value.count(batch[side].to_numpy().view(np.uint64))) for side in ("before", "word")}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("before", "word", "n")} | found)

    counts = counts.mapInArrow(run, "before long, word long, n long, n_before long, n_word long")
    done = counts.where("n_before > 0 and n_word > 0").withColumn("plain", F.lit(True))
    if not others.isEmpty():
        counts = counts.where("n_before = 0 or n_word = 0")
        for side in ("before", "word"):
            key = F.when(F.col(f"n_{side}") == 0, F.col(side)).otherwise(F.xxhash64("before", "word").bitwiseOR(1))
            rest = others.select(F.col("word").alias("key"), F.col("n").alias("found"))
            counts = counts.withColumn("key", key).join(rest, "key", "left")
            counts = counts.withColumn(f"n_{side}", F.coalesce("found", f"n_{side}")).drop("key", "found")
        done = done.unionByName(counts.withColumn("plain", F.lit(False)))
    return done.select(F.expr(PAIR).alias("gram"), "n", "n_before", "n_word", "plain")


def _class(counts):
    """Frequency class of counts from 1 up."""
    return np.floor(np.log2(np.maximum(counts, 1)) + 1e-9).astype(np.int64)


def _class_column(count: Column) -> Column:
    return F.floor(F.log2(F.greatest(count, F.lit(1)).cast("double")) + 1e-9).cast("int")


def fit_weights(counts: DataFrame, single: DataFrame, size: int) -> np.ndarray:
    """The best interpolation weight per frequency class of the first word, over all pairs of all training documents.

    Each occurrence is judged by the counts without it. ``size`` is the divisor of add-one probabilities.
    Without itself, a pair that occurs once is not there, so of these only the number per class matters: what
    the words of a class (``single``) have beyond the pairs in ``counts`` that occur more often.
    """
    again = counts.where("n > 1")
    after = F.least((F.col("n") - 1) / F.greatest(F.col("n_before") - 1, F.lit(1)), F.lit(1.0))
    parts = again.select("n", after.alias("after"), (F.col("n_word") / size).alias("alone"), _class_column(F.col("n_before") - 1).alias("class"))
    gains = [F.sum(F.col("n") * (F.log(float(w) * F.col("after") + float(1 - w) * F.col("alone")) - F.log("alone"))) for w in WEIGHTS]
    totals = single.groupBy(_class_column(F.col("n") - 1).alias("class")).agg(F.sum("n").alias("n")).collect()
    found = {row["class"]: row for row in parts.groupBy("class").agg(F.sum("n"), *gains).collect()}
    best = np.zeros(64)
    for row in totals:
        repeated, *sums = found[row["class"]][1:] if row["class"] in found else [0] * (1 + len(WEIGHTS))
        best[row["class"]] = WEIGHTS[int(np.argmax(np.array(sums) + (row["n"] - repeated) * np.log(1 - WEIGHTS)))]
    return best


def score(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_bits: int = 1 << 30,
    most_words: int = 1_000_000,
    trained: Column | None = None,
) -> DataFrame:
    """Score every whole text of ``docs`` with a model of the texts of ``training``.

    ``trained`` says which rows of ``docs`` are in ``training`` too (by default none is known to be). It changes no
    score, but saves looking up what such a text tells by itself: that each of its pairs occurs.

    Returns id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the exact
    add-one log10 probability of the tokens one by one) and ``score`` (that of the model).
    Null and empty texts are one end. Repeated rows are scored alike.

    Exact counts of the ``most_words`` most frequent words travel with a filter of frequent pairs, of
    ``most_bits`` at most. All other words and pairs of the documents are joined to the tables of counts.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "ngram-scores")
    single = stored(count_words(training, text_col), folder, "words")
    total, distinct = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1
    top, others = split_words(single, most_words)
    table = top.toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = spark.sparkContext.broadcast(FrequentWords(hashes[order], table["n"].to_numpy()[order]))
    trained = F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))
    counts = stored(with_word_counts(count_pairs(training, docs.where(~trained), frequent, text_col), frequent, others), folder, "pairs")
    weights = fit_weights(counts, single, size)
    shared = spark.sparkContext.broadcast(build_filter(counts, most_bits))
    discounts, odds = np.log10(1 - weights), weights / (1 - weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pair_counts, typical = frequent.value, shared.value, typical_counts()
        for batch in blocks(batches, text_col):
            found, offsets = tokens(batch[text_col])
            second = words.codes(found)
            n, both = words.count(second), pairs(before(second), second)
            n_before = before(n)
            levels = pair_counts.levels(both)
            known, sure = n > 0, (n > 0) & (n_before > 0) & (levels >= pair_counts.least)
            more = np.where(known, discounts[_class(n)], 0.0)
            after = np.minimum(typical[levels[sure]] / n_before[sure], 1.0)
            more[sure] += np.log10(1 + odds[_class(n_before[sure])] * after * size / (n[sure] + 1))
            # A pair of frequent words in a training text occurs at least once. What it gains by that is added here;
            # if the filter leaves out more than such pairs, the join adds the rest.
            once = known & (n_before > 0) & ~sure & np.repeat(batch["trained"].to_numpy(zero_copy_only=False), np.diff(offsets))
            more[once] += np.log10(1 + odds[_class(n_before[once])] / n_before[once] * size / (n[once] + 1))
            open_pairs = ~sure & ~once if pair_counts.least <= ALL else ~sure
            left = np.stack([~known, open_pairs], 1).reshape(-1)
            places = np.concatenate([[0], np.cumsum(left)])[2 * offsets]
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch[id_col],
                    "trained": batch["trained"],
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "known": pa.array(np.add.reduceat(known, offsets[:-1], dtype=np.int64)),
                    "gain": pa.array(np.add.reduceat(np.log10(n + 1.0), offsets[:-1])),
                    "more": pa.array(np.add.reduceat(more, offsets[:-1])),
                    "left": lists(np.stack([second, both], 1).reshape(-1)[left].view(np.int64), places),
                }
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, trained boolean, n_tokens long, known long, gain double, more double, left array<long>"
    scored = stored(docs.select(id_col, text_col, trained.alias("trained")).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), folder, "scored")
    by_class = lambda values, count: F.element_at(F.array(*[F.lit(float(v)) for v in values]), _class_column(F.col(count)) + 1)

    def pair_gain(count: Column) -> Column:
        after = F.least(count / F.col("n_before"), F.lit(1.0))
        return F.log10(1 + by_class(odds, "n_before") * after * size / (F.col("n_word") + 1))

    # Nobody asks for pairs of frequent words that the filter holds.
    asked = counts.where(~F.col("plain") | (_level_column("n") < shared.value.least))
    once = F.when(F.col("plain"), pair_gain(F.lit(1))).otherwise(0.0)
    terms = asked.select("gram", pair_gain(F.col("n")).alias("value"), once.alias("once"))
    terms = terms.union(others.select("word", F.col("n").cast("double"), F.lit(0.0)))
    is_word = F.col("gram").bitwiseAND(1) == 0
    gained = F.col("value") - F.when(F.col("trained"), F.col("once")).otherwise(0.0)
    joined = (
        scored.select("row", "trained", F.explode("left").alias("gram"))
        .join(terms, "gram")
        .groupBy("row")
        .agg(
            F.count_if(is_word).alias("joined_known"),
            F.sum(F.when(is_word, F.log10(F.col("value") + 1)).otherwise(0.0)).alias("joined_gain"),
            F.sum(F.when(is_word, by_class(discounts, "value")).otherwise(gained)).alias("joined_more"),
        )
    )
    base = F.col("gain") + F.coalesce("joined_gain", F.lit(0.0)) - F.col("n_tokens") * math.log10(size)
    return scored.join(joined, "row", "left").select(
        id_col,
        "n_tokens",
        (F.col("known") + F.coalesce("joined_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("more") + F.coalesce("joined_more", F.lit(0.0))).alias("score"),
    )
