"""Content-defined chunks against a byte-by-byte version. The texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cohortml.llm import content_chunks as C


def _chunks(data: bytes) -> list[bytes]:
    """Cut after the first byte at which enough bits of the gear hash are zero, or at the greatest length."""
    out, start = [], 0
    while start < len(data):
        end = start + C.LEAST
        while end < min(len(data), start + C.MOST):
            rolling = sum(int(C.GEAR[data[end - 1 - age]]) << age for age in range(C.WINDOW)) % 2**32
            if not rolling & int(C.STRICT if end - start < C.NORMAL else C.LOOSE):
                break
            end += 1
        out.append(data[start:end])
        start = end
    return out


def _contained(a: bytes, b: bytes) -> float:
    mine, other = set(_chunks(a)), set(_chunks(b))
    return sum(map(len, mine & other)) / sum(map(len, mine)) if mine else float(not other)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["river", "stone", "är", "窓", "of", "the", "\n", "a" * 40]
    made = [" ".join(draw.choices(words, k=draw.randrange(120))) for _ in range(150)]
    return [*made, "", "x", "x" * 5000, made[0] + made[1], made[1]]


def test_chunks_equal_brute_force(texts):
    found, offsets = C.chunks(pa.array(texts, pa.string()))
    for text, begin, end in zip(texts, offsets[:-1], offsets[1:]):
        assert found["length"][begin:end].tolist() == [len(c) for c in _chunks(text.encode())]


def test_containment_equals_brute_force(texts):
    others = texts[1:] + texts[:1]
    got = C.contained(*C.chunks(pa.array(texts, pa.string())), *C.chunks(pa.array(others, pa.string())))
    assert got.tolist() == pytest.approx([_contained(a.encode(), b.encode()) for a, b in zip(texts, others)])


def test_neighbours_over_all_parts(spark):
    draw = random.Random(6)
    rows = [(i, f"text {i}") for i in draw.sample(range(10_000), 300)]
    found = C.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = sorted(rows, reverse=True)
    want = {a[0]: b[1] for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    assert {r.doc_id: r.next_text for r in found} == want and len(found) == len(rows)
