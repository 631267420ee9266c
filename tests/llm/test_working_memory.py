"""Work on blocks of text takes little memory beside them, on made-up words."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from cohortml.llm import arrow_text
from cohortml.llm.near_duplicates import signatures


def peak(run) -> float:
    """The most megabytes held at a time by a call."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_signatures_of_many_shingles():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 1 << 63, 400, np.uint64)) for _ in range(100)]
    assert peak(lambda: signatures(sets)) < 20


def test_hashes_of_words(monkeypatch):
    monkeypatch.setattr(arrow_text, "_powers", {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)})
    texts = pa.array(["lorem ipsum dolor " * 1000] * 29)
    assert peak(lambda: arrow_text.words(texts)) < 20
