"""Vectorised access to text columns inside Arrow tasks.

``blocks`` cuts the record batches of a task into pieces of a few megabytes of text, so a
task's memory does not depend on how long the documents are (one document is never cut).
``words`` finds and hashes all words of such a piece at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20
#: For work that needs many times the memory of its text.
SMALL_BLOCK_BYTES = 1 << 19
#: Bytes that are hashed at a time: few enough for a processor's cache.
SEGMENT_BYTES = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A fixed random 64-bit value per byte, shared by all hashes of text.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 1 << 64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values and the offset of each value in them; null counts as empty."""
    values = values.fill_null("").cast(pa.large_string())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in batches of about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(flat(batch[column])[1][1:] - flat(batch[column])[1][:-1] + 64)
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _power(sign: int, length: int) -> np.ndarray:
    """Powers 0, 1, ... of the hash's odd multiplier, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < length:
        step = _STEP if sign == 1 else np.uint64(pow(int(_STEP), -1, 1 << 64))
        steps = np.full(max(length, SEGMENT_BYTES), step, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign]


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans begins[i]:ends[i], which must be in order and not overlap."""
    hashes = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        low = begins[at]
        stop = int(np.searchsorted(begins, low + SEGMENT_BYTES))
        size = ends[stop - 1] - low
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low : low + size]] * _power(1, size)[:size], out=sums[1:])
        a, b = begins[at:stop] - low, ends[at:stop] - low
        hashes[at:stop] = (sums[b] - sums[a]) * _power(-1, size)[a]
        at = stop
    return mix(hashes)


def words(values: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all values, in order, and the number of words before each value.

    A word is a run of characters other than the ASCII white space 0x20 and 0x09-0x0D.
    With ``lower``, A-Z count as a-z. The second array has one more entry than there are values.
    """
    data, offsets = flat(values)
    if lower:
        data = LOWER[data]
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return hash_spans(data, begins, ends), np.searchsorted(begins, offsets)


def sums_by_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the byte positions of each value are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def add_columns(
    docs: DataFrame, text_col: str, keep: list[str] | None, added: str, make: Callable[[], Callable[[pa.Array], dict]], limit: int = BLOCK_BYTES
) -> DataFrame:
    """The columns ``keep`` (default: all but the text) and those that tasks derive from whole texts.

    ``added`` is the schema of the new columns. ``make`` is called once per task and returns a
    function from a block of texts to the new columns. Columns of ``keep`` that are named
    like a new one, in upper or lower case, are left out. A block has about ``limit`` bytes of text.
    """
    new = T.StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    keep = [c for c in ([c for c in docs.columns if c != text_col] if keep is None else keep) if c.lower() not in taken]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = make()
        for batch in blocks(batches, text_col, limit):
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in keep} | derive(batch[text_col]))

    schema = T.StructType([*(docs.schema[c] for c in keep), *new])
    return docs.select(*[docs[c] for c in dict.fromkeys([*keep, text_col])]).mapInArrow(run, schema)
