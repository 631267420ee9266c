"""Text quality by logistic regression on hashed word n-grams.

Words are runs of letters and digits or of other signs, as they are written, so that junk signs, shouting and
markup have features of their own. Words and their pairs are hashed to a fixed number of weights,
which are learned one text at a time with follow-the-regularised-leader updates: each weight has
its own learning rate, and weights that few texts speak for stay exactly zero. A text's score is the sparse dot
product of its features and the weights that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import add_columns, blocks, flat, hash_spans, mix

BITS = 20
REPEAT = np.uint64(0xD1B54A32D192ED03)
_SPACE, _WORD, _SIGN = 0, 1, 2
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD


def features(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all words and word pairs of all texts, and each text's offset in them.

    A word that equals one of the two before it makes the pair ``REPEAT``, whichever word it is.
    """
    data, offsets = flat(values)
    kind = _KIND[data]
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(data))[: len(begins)]
    solid = kind[begins] != _SPACE
    begins, ends = begins[solid], ends[solid]
    edges = np.searchsorted(begins, offsets)
    hashes = hash_spans(data, begins, ends)
    place = np.arange(len(hashes)) - np.repeat(edges[:-1], np.diff(edges))
    before = np.where(place > 0, np.roll(hashes, 1), 0)
    again = (place > 0) & (hashes == before) | (place > 1) & (hashes == np.roll(hashes, 2))
    pairs = np.where(again, REPEAT, mix(before + np.uint64(1)) + hashes)
    return (mix(np.stack([hashes, pairs], 1).reshape(-1)) >> np.uint64(64 - BITS)).astype(np.int64), 2 * edges


@dataclass
class Weights:
    """Numbers and values of the weights that are not zero, and the constant term."""

    at: np.ndarray
    values: np.ndarray
    constant: float

    def scores(self, values: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        dense = np.zeros(1 << BITS)
        dense[self.at] = self.values
        found, offsets = features(values)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(dense[found])])[offsets])
        return 1 / (1 + np.exp(-np.clip(self.constant + sums / np.sqrt(np.maximum(np.diff(offsets), 1)), -35, 35)))


class Learner:
    """Follow-the-regularised-leader for logistic loss; the last place holds the constant term, which is not regularised."""

    def __init__(self, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull, free = self.pull[at], at == 1 << BITS
        held = np.where(free, 0.0, self.l1)
        return np.where(np.abs(pull) <= held, 0.0, (np.sign(pull) * held - pull) / ((1 + np.sqrt(self.squares[at])) / self.rate + np.where(free, 0.0, self.l2)))

    def learn(self, found: np.ndarray, label: float) -> None:
        at, n = np.unique(found, return_counts=True)
        at, x = np.append(at, 1 << BITS), np.append(n / np.sqrt(max(len(found), 1)), 1.0)
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ x, -35, 35))) - label) * x
        squares = self.squares[at]
        self.squares[at] = squares + slope * slope
        self.pull[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(squares)) / self.rate * weights


def train(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
    most_rows: int = 20_000, rate: float = 1.0, l1: float = 0.1, l2: float = 0.1,
) -> Weights:
    """Learn from the labelled documents: ``labels`` has ``id_col`` and ``label_col`` (0 or 1).

    At most ``most_rows`` labels are used, chosen by a hash of the id; their whole texts are read by one task,
    in that order, so the result repeats. Labels that are null or whose document is missing are left out.
    Without any labels every text scores 0.5.
    """
    order = F.xxhash64(id_col)
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = chosen.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"), order.alias("_order"))
    chosen = F.broadcast(chosen.orderBy("_order", "_id", "_label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(rate, l1, l2)
        for batch in blocks(batches, "_text"):
            found, offsets = features(batch["_text"])
            for a, b, label in zip(offsets[:-1], offsets[1:], batch["_label"].to_numpy()):
                learner.learn(found[a:b], label)
        at = np.flatnonzero(learner.weights(np.arange(1 << BITS)))
        at = np.append(at, 1 << BITS)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at), "value": pa.array(learner.weights(at))})

    ordered = texts.repartition(1).sortWithinPartitions("_order", "_id", "_label", "_text").select("_text", "_label")
    table = ordered.mapInArrow(run, "at long, value double").toArrow()
    at, values = table["at"].to_numpy(), table["value"].to_numpy()
    inside = at < 1 << BITS
    return Weights(at[inside], values[inside], float(values[~inside].sum()))


def score(docs: DataFrame, weights: Weights, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from 0.5 up) to the columns ``keep`` (default: all but the text).

    Whole texts are scored. Null and empty ones have no features and get the score of the constant term alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def derive(values: pa.Array) -> dict:
        found = shared.value.scores(values)
        return {"score": pa.array(found), "predicted": pa.array((found >= 0.5).astype(np.int32))}

    return add_columns(docs, text_col, keep, "score double, predicted int", lambda: derive)
