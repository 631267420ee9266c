"""Ranked lexical search that reads documents instead of an index.

The terms of all search items form one Aho-Corasick automaton, which goes to every task. Documents stream
through it, so term frequencies come straight from their text, and each term found leads to
the items that ask for it. The first pass counts in how many documents each term occurs, the second
one scores. Every task keeps only the best documents of each item.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. In the
automaton they have a space on either side, as in the text, so that no term is found inside another.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortml.llm.arrow_text import LOWER, blocks, flat

_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_TEXT = np.where(_TERM, LOWER, 32).astype(np.uint8)
#: Pairs of a document and an item's term that are scored at a time.
PIECE = 4_000_000
DOCUMENTS, TERMS = -1, -2


@dataclass
class Items:
    """Search items and, for each term, the items that hold it and how often."""

    ids: pa.Array
    terms: list[str]
    starts: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, ids: pa.Array, texts: pa.Array) -> Items:
        """Rows that share an id are one item with the terms of all."""
        unique = {key: i for i, key in enumerate(dict.fromkeys(ids.to_pylist()))}
        found: dict[str, Counter] = {}
        for key, text in zip(ids.to_pylist(), texts.to_pylist()):
            for term in bytes(_TEXT[np.frombuffer((text or "").encode(), np.uint8)]).decode("latin-1").split(" "):
                if term:
                    found.setdefault(term, Counter())[unique[key]] += 1
        sizes = [len(items) for items in found.values()]
        return cls(
            pa.array(unique, ids.type),
            list(found),
            np.cumsum([0, *sizes]),
            np.array([i for items in found.values() for i in items], np.int64),
            np.array([n for items in found.values() for n in items.values()], np.int64),
        )

    def automaton(self):
        from ahocorasick import Automaton

        out = Automaton()
        for i, term in enumerate(self.terms):
            out.add_word(f" {term} ", i)
        out.make_automaton()
        return out


def count_terms(values: pa.Array, automaton, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, repeats included; then text, term and frequency of every term of the automaton found, by text."""
    data, offsets = flat(values)
    edges = offsets + np.arange(len(offsets))
    data = np.insert(_TEXT[data], offsets, 32)
    begins = np.flatnonzero((data[1:] != 32) & (data[:-1] == 32))
    sizes = np.diff(np.searchsorted(begins, edges))
    matches = np.fromiter(chain.from_iterable(automaton.iter(data.tobytes().decode("latin-1"))), np.int64).reshape(-1, 2)
    rows = np.searchsorted(edges, matches[:, 0]) - 1
    keys, frequency = np.unique(rows * n_terms + matches[:, 1], return_counts=True)
    return sizes, keys // n_terms, keys % n_terms, frequency


class Best:
    """The ``k`` best documents of each item so far, equal scores by ascending id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.rows = np.empty((3, 0), np.int64)
        self.score, self.id = np.zeros(n_items, np.int64), np.full(n_items, np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (one row per document, one column per item); 0 is no match."""
        doc, item = np.nonzero((scores > 0) & ((scores > self.score) | (scores == self.score) & (ids[:, None] < self.id)))
        if not len(doc):
            return
        rows = np.concatenate([self.rows, np.stack([item, scores[doc, item], ids[doc]])], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.score[last[0]], self.id[last[0]] = last[1], last[2]


def _count(batches: Iterable[pa.RecordBatch], text_col: str, items: Items) -> Iterator[pa.RecordBatch]:
    automaton, found, documents, total = items.automaton(), np.zeros(len(items.terms), np.int64), 0, 0
    for batch in blocks(batches, text_col):
        sizes, _, terms, _ = count_terms(batch[text_col], automaton, len(items.terms))
        found += np.bincount(terms, minlength=len(found))
        documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
    used = np.flatnonzero(found)
    columns = {"term": [DOCUMENTS, TERMS, *used.tolist()], "n": [documents, total, *found[used].tolist()]}
    yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in columns.items()})


def _score(
    batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, items: Items, weights: np.ndarray, documents: int, total: int, k: int
) -> Iterator[pa.RecordBatch]:
    automaton, best = items.automaton(), Best(len(items.ids), k)
    step = max(1, PIECE // max(len(items.holders), 1))
    for batch in blocks(batches, text_col):
        sizes, rows, terms, frequency = count_terms(batch[text_col], automaton, len(items.terms))
        length = 75 + 25 * sizes * documents // max(total, 1)
        gains = weights[terms] * (1_000_000_000 * frequency // (1000 * frequency + 12 * length[rows]))
        ids = batch[id_col].to_numpy()
        for low in range(0, len(sizes), step):
            a, b = np.searchsorted(rows, [low, low + step])
            n = items.starts[terms[a:b] + 1] - items.starts[terms[a:b]]
            at = np.repeat(items.starts[terms[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.zeros((min(step, len(sizes) - low), len(items.ids)), np.int64)
            np.add.at(scores, (np.repeat(rows[a:b] - low, n), items.holders[at]), np.repeat(gains[a:b], n) * items.times[at])
            best.add(scores, ids[low : low + step])
    item, score, found = best.rows
    yield pa.RecordBatch.from_pydict({"item_id": items.ids.take(pa.array(item)), "doc_id": pa.array(found), "score": pa.array(score)})


def _search_group(items: Items, docs: DataFrame, item_type: T.DataType, k: int, id_col: str, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    counted = docs.select(text_col).mapInArrow(lambda batches: _count(batches, text_col, shared.value), "term long, n long")
    found = dict(counted.groupBy("term").agg(F.sum("n")).collect())
    documents, total = found.get(DOCUMENTS, 0), found.get(TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(items.terms))])
    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias(id_col), text_col)
    return named.mapInArrow(lambda batches: _score(batches, id_col, text_col, shared.value, weights, documents, total, k), schema)


def search(
    items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", item_text: str = "text",
    id_col: str = "doc_id", text_col: str = "text", group_bytes: int = 2 << 20,
) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id, rank, doc_id, score``, ranked from 1, equal scores by ascending id.

    The score is a sum over the item's terms, repeats included, of the term's rarity times its saturated
    frequency in the document, in whole numbers, so that it is the same on every machine.

    All documents count and are scored by their whole text; ``docs`` is read twice. Their ids must be whole
    numbers; a document without an id counts in the statistics, but is not returned. Items and
    documents without terms match nothing. Rows of ``items`` that share an id are one item, an exact repeat is ignored.
    Items are sent to the tasks in groups of about ``group_bytes`` of text, each with its own passes.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).distinct()
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    groups = math.ceil(size / group_bytes)
    item_type, parts = items.schema["item_id"].dataType, []
    for group in range(groups):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        read = Items.read(*(table[c].combine_chunks() for c in ("item_id", "item_text")))
        if read.terms:
            parts.append(_search_group(read, docs, item_type, k, id_col, text_col))
    if not parts:
        schema = T.StructType([T.StructField("item_id", item_type), *T.StructType.fromDDL("rank int, doc_id long, score long")])
        return docs.sparkSession.createDataFrame([], schema)
    found = reduce(DataFrame.unionByName, parts)
    order = [F.desc("score"), F.asc("doc_id")]
    # Every task of the scan has candidates for every item; a first cut in parts keeps an item from being one large task.
    for keys in (["item_id", "part"], ["item_id"]):
        found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))) if "part" in keys else found
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
