"""Language identification with bit-sliced Bloom filters of n-grams.

Every slot of one table holds a bit per language, so a probe answers for all languages at
once: the languages that contain an n-gram are those whose bit is set in all its slots. A
text's n-grams are counted per language, the hits that each filter would give by chance
are taken off, and the language with most hits left is predicted.

An n-gram is four bytes of lower-cased text, in which runs of anything but letters count as
space. It belongs to the languages in which it is at least a quarter as frequent as in the
language where it is most frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import LOWER, add_columns, blocks, flat, sums_by_row

UNKNOWN = "und"
NGRAM = 4
PROBES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_TEXT = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]), LOWER, 32).astype(np.uint8)


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def build(cls, languages: list[str], ngrams: np.ndarray, members: np.ndarray, bits: int = 21) -> LanguageFilters:
        """Filters of 2**bits slots from n-grams and, for each, the bits of the languages it belongs to."""
        slots = np.zeros(1 << bits, np.uint8 if len(languages) <= 8 else np.uint64)
        for probe in PROBES:
            np.bitwise_or.at(slots, ngrams * probe >> np.uint32(32 - bits), members.astype(slots.dtype))
        fill = np.array([(slots >> slots.dtype.type(k) & slots.dtype.type(1)).mean() for k in range(len(languages))])
        return cls(languages, slots, fill ** len(PROBES))

    def members(self, ngrams: np.ndarray) -> np.ndarray:
        """Bits of all languages that contain each n-gram."""
        shift = np.uint32(32 - (len(self.slots).bit_length() - 1))
        found = self.slots[ngrams * PROBES[0] >> shift]
        for probe in PROBES[1:]:
            found &= self.slots[ngrams * probe >> shift]
        return found


def ngrams(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of all values, each value with a space on either side, and each value's offset in them."""
    data, offsets = flat(values)
    rows = len(offsets) - 1
    padded = np.full(len(data) + NGRAM * rows + NGRAM, 32, np.uint32)
    padded[np.arange(len(data)) + np.repeat(np.arange(rows) * NGRAM + 1, np.diff(offsets))] = _TEXT[data]
    grams = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    return grams, offsets + np.arange(rows + 1) * NGRAM


def _count(batches: Iterable[pa.RecordBatch], text_col: str, lang_col: str) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, text_col):
        grams, offsets = ngrams(batch[text_col])
        names, code = np.unique(np.array(batch[lang_col].to_pylist(), object).astype(str), return_inverse=True)
        key = grams[: offsets[-1]].astype(np.uint64) | np.repeat(code, np.diff(offsets)).astype(np.uint64) << np.uint64(32)
        found, n = np.unique(key, return_counts=True)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array(names[(found >> np.uint64(32)).astype(np.int64)].tolist(), pa.string()),
                "gram": pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                "n": pa.array(n.astype(np.int64)),
            }
        )


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 3000,
    most_ngrams: int = 500_000,
    least_share: float = 0.25,
) -> LanguageFilters:
    """Learn filters from a sample of labelled texts; rows without a label or text are left out.

    About ``texts_per_language`` texts per language are read, chosen by a hash of the text, and
    the ``most_ngrams`` most frequent n-grams kept. At most 64 languages can be told apart.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().orderBy(lang_col).limit(65).collect()}
    if len(sizes) > 64:
        raise ValueError("more than 64 languages")
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros(1 << 8, np.uint8), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    # Columns are told apart by number, since labels may differ in case only.
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    draw = F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) / float(1 << 30)
    counts = (
        labelled.where(draw < share[F.col(lang_col)])
        .mapInArrow(lambda batches: _count(batches, text_col, lang_col), "lang string, gram long, n long")
        .withColumn("number", number[F.col("lang")])
        .groupBy("gram")
        .pivot("number", list(range(len(languages))))
        .sum("n")
        .na.fill(0)
        .orderBy(F.desc(sum(F.col(str(i)) for i in range(len(languages)))), "gram")
        .limit(most_ngrams)
        .toArrow()
    )
    table = np.stack([counts[1 + k].to_numpy() for k in range(len(languages))], 1).astype(float)
    rates = table / np.maximum(table.sum(0), 1)
    belongs = (rates >= least_share * rates.max(1, keepdims=True)) & (table > 1)
    members = (belongs.astype(np.uint64) << np.arange(len(languages), dtype=np.uint64)).sum(1, dtype=np.uint64)
    return LanguageFilters.build(languages, counts["gram"].to_numpy().astype(np.uint32), members)


def _predict(values: pa.Array, model: LanguageFilters) -> dict:
    grams, offsets = ngrams(values)
    found, totals = model.members(grams), np.diff(offsets)
    hits = np.zeros((len(totals), max(2, len(model.languages))))
    for k, chance in enumerate(model.false_hits):
        bit = (found >> found.dtype.type(k) & found.dtype.type(1)).astype(bool)
        hits[:, k] = np.maximum(sums_by_row(bit, offsets) - chance * totals, 0) / (1 - chance)
    best = hits.argmax(1)
    top2 = np.sort(hits, 1)[:, -2:]
    score = np.where(top2[:, 1] > 0, top2[:, 1] / np.maximum(top2.sum(1), 1e-9), 0.0)
    data, edges = flat(values)
    has_letter = sums_by_row((_TEXT[data] != 32) & (data < 128), edges) > 0
    for i in np.flatnonzero(~has_letter):
        has_letter[i] = any(map(str.isalpha, values[i].as_py() or ""))
    known = has_letter & bool(model.languages)
    return {
        "lang_pred": pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
        "score": np.where(known, score, 0.0),
        "share": np.where(known, hits.max(1) / np.maximum(totals, 1), 0.0),
    }


def predict(docs: DataFrame, model: LanguageFilters, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``share`` to the columns ``keep`` (default: all but the text) for every whole text.

    The score is the best language's share of the hits of the best two: 0.5 is a tie, 1 is no
    doubt. The share is that of the text's n-grams which the best language contains. Null, empty and letterless texts are ``und`` with score 0. A text with letters but
    no known n-gram gets the first language with score 0.
    """
    return add_columns(docs, text_col, keep, "lang_pred string, score double, share double", lambda: lambda values: _predict(values, model))


def in_fold(id_col: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the crc32 of its id as text."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))
