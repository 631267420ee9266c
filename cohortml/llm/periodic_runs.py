"""Stretches of text that repeat with a fixed period, such as looped phrases and copied menus.

A run is a stretch of consecutive words whose smallest period is p, which is at least three periods
long and which no neighbouring word continues. Runs are found with a dictionary of basic factors:
for each length that is a power of two, every stretch of that many words gets a name, equal
stretches the same one, made from the names of its two halves. In a run of period p, every stretch of
the first such length from p up occurs next exactly one period later, never sooner. So the places
whose next occurrence is equally far away form a progression that spans the whole run, and each
run is proposed by one length only.

Stretches that occur once in their text can't be part of longer ones that occur twice, so ordinary prose
leaves the dictionary after a few lengths. No text is compared with others, so nothing is shuffled.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import add_columns, flat, lists, mix, words

PERIODS = 3


def _named(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places ``at`` whose key occurs at another one too, their keys' numbers, and the next place with the same key (or -1)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    following = np.full(len(keys), -1)
    following[order[:-1][same]] = at[order[1:][same]]
    repeated = following >= 0
    repeated[order[1:][same]] = True
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate([[0], ~same])) if len(keys) else 0
    return at[repeated], names[repeated], following[repeated]


def find_runs(hashes: np.ndarray, owners: np.ndarray, least: int = 24) -> np.ndarray:
    """Start, length and period of all runs of ``least`` words or more, by start, then period.

    ``owners`` says which text each word belongs to, in ascending order. A run lies within one text.
    """
    found = [np.empty((0, 3), np.int64)]
    total, length = len(hashes), 1
    longest = int(np.bincount(owners).max()) if total else 0
    at, names, following = _named(mix(hashes) + mix(owners.astype(np.uint64)), np.arange(total))
    while len(at):
        distance = following - at
        near = (distance > length // 2) & (distance <= length) & (following >= 0)
        place, period = at[near], distance[near]
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(place) != 1) | (np.diff(period) != 0)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(place))[: len(starts)]
        sizes = place[ends - 1] - place[starts] + period[starts] + length
        kept = sizes >= np.maximum(least, PERIODS * period[starts])
        found.append(np.stack([place[starts], sizes, period[starts]], 1)[kept])
        if PERIODS * (length + 1) > longest:
            break
        # A stretch of twice the length has names for both halves, and so lies within one text.
        name_of = np.full(total + length, -1)
        name_of[at] = names
        whole = name_of[at + length] >= 0
        at = at[whole]
        at = at[owners[at] == owners[at + length]]
        at, names, following = _named(name_of[at] * (total + 1) + name_of[at + length], at)
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats(runs: np.ndarray, total: int) -> np.ndarray:
    """Whether each of ``total`` words lies in some run after the run's first period."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _derive(values: pa.Array, least: int) -> dict:
    hashes, offsets = words(values, lower=False)
    owners = np.repeat(np.arange(len(values)), np.diff(offsets))
    runs = find_runs(hashes, owners, least)
    kept = ~repeats(runs, len(hashes))
    data, edges = flat(values)
    data = data.tobytes()
    texts = []
    for a, b, first, past in zip(edges[:-1], edges[1:], offsets[:-1], offsets[1:]):
        own = data[a:b].split()
        texts.append(b" ".join(own if kept[first:past].all() else compress(own, kept[first:past].tolist())))
    bounds = np.searchsorted(runs[:, 0], offsets)
    columns = [runs[:, 0] - np.repeat(offsets[:-1], np.diff(bounds)), runs[:, 1], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    return {
        "n_words": pa.array(np.diff(offsets), pa.int64()),
        "runs": lists(rows, bounds),
        "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
    }


def periodic_runs(docs: DataFrame, least: int = 24, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find all runs of ``least`` words or more in every whole text.

    Adds to the columns ``keep`` (default: all but the text): ``n_words``; ``runs``, an array of (start, length, period) in
    words, by start, then period; and ``collapsed``, the text's words joined by one space without
    those that repeat an earlier period of a run. Words are separated by ASCII white space and compared as they stand.
    Null and empty texts have no words, no runs and the collapsed text ``''``. Repeated rows each get their result.
    """
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(docs, text_col, keep, added, lambda: lambda values: _derive(values, least))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of equally periodic runs the first counts, then that of the smaller period. Without runs, ``start``, ``length``, ``period``
    and ``exponent_milli`` (periods in the run, in thousandths) are null.
    """
    found = periodic_runs(docs, text_col=text_col, keep=[id_col])
    stronger = "runs.length * best.period > best.length * runs.period"
    best = f"aggregate(runs, runs[0], (best, runs) -> if({stronger}, runs, best))"
    lines = "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    return found.withColumn("best", F.when(F.size("runs") > 0, F.expr(best))).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join({lines}, '')"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
