"""Document fingerprints that survive insertions: digests of content-defined chunks.

A gear hash of the last few bytes decides where a chunk ends, so an edit changes only the
chunks around it, and the rest of the text is cut, and digested, as before. Chunk
lengths are normalised: a boundary needs more hash bits below the normal length and fewer
above it. A fingerprint lists a digest and length per chunk; how much of one document is
contained in another is the share of its length in chunks whose digest the other has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import BYTE_VALUES, add_columns, blocks, flat, hash_spans, mix

#: Least, normal and largest chunk in bytes, and the hash window, which must fit in the least chunk.
LEAST, NORMAL, MOST = 12, 32, 96
WINDOW = 8
#: Hash bits that must be zero at a boundary, below and above the normal length.
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xE0000000)
GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
CHUNK = np.dtype([("digest", ">u4"), ("length", "u1")])


def _next(flags: np.ndarray, beyond: int) -> np.ndarray:
    """For each position, the first flagged position from there on, or ``beyond``."""
    places = np.where(flags, np.arange(len(flags)), beyond)
    return np.append(np.minimum.accumulate(places[::-1])[::-1], [beyond] * (MOST + 1))


def chunks(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digest and length of every chunk of all values, and the offset of each value's chunks."""
    data, offsets = flat(values)
    size = len(data)
    rolling = GEAR[data]
    for shift in (1, 2, 4):
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    strict, loose = _next(rolling & STRICT == 0, size + MOST), _next(rolling & LOOSE == 0, size + MOST)
    at, ends = offsets[:-1].copy(), offsets[1:]
    row = np.flatnonzero(at < ends)
    rows, begins = [], []
    while len(row):
        start, end = at[row], ends[row]
        rows.append(row)
        begins.append(start)
        early, late = strict[np.minimum(start + LEAST - 1, size)], loose[np.minimum(start + NORMAL - 1, size)]
        cut = np.where(early < start + NORMAL - 1, early, np.minimum(late, start + MOST - 1)) + 1
        at[row] = np.minimum(cut, end)
        row = row[at[row] < end]
    if not rows:
        return np.empty(0, CHUNK), np.zeros(len(offsets), np.int64)
    begins = np.sort(np.concatenate(begins))
    found = np.empty(len(begins), CHUNK)
    stops = np.append(begins[1:], size)
    found["digest"] = hash_spans(data, begins, stops) >> np.uint64(32)
    found["length"] = stops - begins
    return found, np.searchsorted(begins, offsets)


def contained(a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray) -> np.ndarray:
    """Row by row, the share of a's distinct chunks, by length, that b has too. Two empty texts are alike."""
    owner = lambda offsets: np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    key = lambda found, of: mix(of.astype(np.uint64) << np.uint64(32) | found["digest"].astype(np.uint64))
    of = owner(a_offsets)
    mine, first = np.unique(key(a, of), return_index=True)
    shared = np.isin(mine, key(b, owner(b_offsets)))
    weight = a["length"][first].astype(float)
    total = np.bincount(of[first], weight, len(a_offsets) - 1)
    common = np.bincount(of[first], weight * shared, len(a_offsets) - 1)
    return np.where(total > 0, common / np.maximum(total, 1), np.diff(b_offsets) == 0)


def texts_of(found: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Fingerprints as text: ten hexadecimal digits per chunk, eight of the digest and two of the length."""
    return pa.array([found[a:b].tobytes().hex() for a, b in zip(offsets[:-1], offsets[1:])], pa.string())


def fingerprints(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The fingerprint of every whole text, beside the columns ``keep`` (default: all but the text).

    Equal texts have equal fingerprints; null and empty texts have the empty one.
    """
    return add_columns(
        docs, text_col, keep, "fingerprint string", lambda: lambda values: {"fingerprint": texts_of(*chunks(values))}
    )


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with ``next_text``, the text that follows in descending id order; the first follows the last.

    The rows are dealt out by id ranges whose upper ends are ids of the table. The row at such
    an end also goes to the range above, where it follows the last row, so neighbours
    meet without a total order in one task. Rows without an id come last; if no row has an
    id, the last one is followed by none. Rows with equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, text_col)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx(id_col, [i / parts for i in range(1, parts)] or [0.5]).alias("ends"), F.max(id_col).alias("last")).first()
    tops = sorted({*(ends["ends"] or []), ends["last"]}) if ends["last"] is not None else []
    if tops:
        bounds = F.array(*[F.lit(t) for t in tops])
        own = F.coalesce(F.size(F.filter(bounds, lambda top: top < F.col(id_col))), F.lit(0))
        own = F.when(F.col(id_col).isNull(), 0).otherwise(own)
        above = F.struct(((own + 1) % len(tops)).alias("part"), F.lit(True).alias("guest"))
        own = F.struct(own.alias("part"), F.lit(False).alias("guest"))
        places = F.when(F.col(id_col).isin(tops), F.array(own, above)).otherwise(F.array(own))
    else:
        places = F.array(F.struct(F.lit(0).alias("part"), F.lit(False).alias("guest")))
    order = Window.partitionBy("part").orderBy("guest", F.col(id_col).desc_nulls_last(), text_col)
    placed = docs.select("*", F.inline(places)).repartition(parts, "part")
    return placed.withColumn("next_text", F.lead(text_col).over(order)).where("not guest").select(id_col, text_col, "next_text")


def _compare(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, text_col):
        texts = batch[text_col].fill_null("")
        following = batch["next_text"].fill_null("")
        edited = []
        for text, other in zip(texts.to_pylist(), following.to_pylist()):
            cut = len(text) // 3
            edited.append(text[: len(text) - cut] + other[:cut])
        own, new, after = chunks(texts), chunks(pa.array(edited, pa.string())), chunks(following)
        yield pa.RecordBatch.from_pydict(
            {
                id_col: batch[id_col],
                "n_chars": pc.utf8_length(texts).cast(pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                "fingerprint": texts_of(*own),
                "edited_fingerprint": texts_of(*new),
                "near_edited": pa.array(contained(*own, *new).astype(float)),
                "near_next": pa.array(contained(*own, *after).astype(float)),
            }
        )


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its last third replaced.

    The last third of the characters gives way to the beginning of the next document in
    descending id order. ``near_edited`` is how much of the document its edited text still
    contains, ``near_next`` how much the unrelated next document does, both by fingerprint.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id_col, text_col).mapInArrow(lambda batches: _compare(batches, id_col, text_col), schema)
