"""Token ids on disk as canonical, length-limited Huffman codes.

Codes are made from the counts of all ids in the corpus. A written corpus is a folder of two
Parquet tables, so it can be in any store that Spark reaches, and a lost executor's files
are written again before the job ends:

``codebook``   one row per id in use: id, code length in bits. Canonical codes follow from these.
``documents``  one row per document in ascending id order: document id, part of the table, number of ids in
               this part before it, number of its own ids,
               its codes from the highest bit of the first byte on, and the bit offset of
               every ``STEP``-th id. Each document is a block that can be read alone, and
               decoding can start at each of these offsets.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.llm.arrow_text import blocks, lists
from cohortml.llm.cached_encoder import worker_encoder
from cohortml.session import job_folder

STEP = 256
#: Longest code. A code for n ids needs at least log2(n) bits; up to 24 can be decoded.
MAX_BITS = 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code lengths of at most ``max_bits`` for ids with these counts (package-merge)."""
    size = len(counts)
    if size < 2:
        return np.ones(size, np.int64)
    if size > 1 << max_bits:
        raise ValueError(f"{size} ids need codes of more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(size, bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, pairs])
        places = np.argsort(merged, kind="stable")
        level = merged[places]
        is_leaf.append(places < size)
    lengths, take = np.zeros(size, np.int64), 2 * size - 2
    for flags in reversed(is_leaf):
        used = int(flags[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


class Codebook:
    """Canonical codes: ordered by length, then id, each is one more than the one before."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.bits = int(self.lengths.max(initial=1))
        starts = np.concatenate([[0], np.cumsum(1 << (self.bits - self.lengths))])
        codes = starts[:-1] >> (self.bits - self.lengths)
        top = int(ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code_of[self.ids], self.length_of[self.ids] = codes, self.lengths

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Codes of many documents, each from a new byte; their byte offsets, and every id's bit in its document."""
        lengths = self.length_of[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts_of_docs = np.concatenate([[0], np.cumsum(-(-np.diff(ends[offsets]) // 8))])
        inside = ends[:-1] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
        at = inside + np.repeat(starts_of_docs[:-1] * 8, np.diff(offsets))
        words = np.zeros((int(starts_of_docs[-1]) + 3) // 4 + 2, np.uint64)
        if len(ids):
            values = self.code_of[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
            word = at >> 5
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            values = np.bitwise_or.reduceat(values, first)
            words[word[first]] |= values >> np.uint64(32)
            words[word[first] + 1] |= values & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), starts_of_docs, inside

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For each value of the next ``bits`` bits, the id whose code they begin with, and its length."""
        spans = 1 << (self.bits - self.lengths)
        missing = (1 << self.bits) - int(spans.sum())
        pad = lambda values: np.concatenate([np.repeat(values, spans), np.ones(missing, values.dtype)])
        return pad(self.ids), pad(self.lengths)


def unpack(data: bytes, starts: np.ndarray, counts: np.ndarray, codebook: Codebook, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of all runs that begin at the bits ``starts``; all runs advance together, one id at a time."""
    padded = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    symbols, lengths = table
    out = np.empty(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")
    at, place = starts[order], (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(1, int(counts.max(initial=0)) + 1), "right")
    mask = (1 << codebook.bits) - 1
    for step, n in enumerate(active):
        here = at[:n]
        code = windows[here >> 3] >> (32 - codebook.bits - (here & 7)).astype(np.uint32) & np.uint32(mask)
        out[place[:n] + step] = symbols[code]
        here += lengths[code]
    return out


def word_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text as little-endian 32-bit integers, with ``end_id`` after the last."""
    definition = Path(tokenizer or word_tokenizer()).read_text()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in blocks(batches, text_col):
            ids, offsets = encoder.ids(batch[text_col])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            rows = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_pydict({id_col: batch[id_col], "ids": pa.array(rows, pa.binary())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids binary")


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = column.fill_null(b"").to_pylist()
    return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *map(len, rows)]) // 4


def _slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of a binary column."""
    for batch in batches:
        size = np.cumsum([len(x or b"") + 64 for x in batch[column].to_pylist()])
        cuts = np.flatnonzero(np.diff(size // limit, prepend=0)).tolist() if len(size) else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in _slices(batches, "ids"):
        counts = np.bincount(_ids(batch["ids"])[0])
        total, counts = (counts, total) if len(counts) > len(total) else (total, counts)
        total[: len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def _range_starts(tokens: DataFrame, id_col: str, parts: int) -> list:
    """Where to cut the document ids into about ``parts`` ranges of equal size."""
    ranged = tokens.select(id_col).where(F.col(id_col).isNotNull()).repartitionByRange(parts, id_col)
    return sorted(r[1] for r in ranged.groupBy(F.spark_partition_id()).agg(F.min(id_col)).collect())[1:]


def _running_total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill ``before`` with the ids of all earlier documents of the task."""
    total = 0
    for batch in batches:
        ends = total + np.cumsum(batch["n_tokens"].to_numpy())
        before = pa.array(np.concatenate([[total], ends[:-1]])[: len(ends)], pa.int64())
        total = int(ends[-1]) if len(ends) else total
        yield pa.RecordBatch.from_pydict({c: before if c == "before" else batch[c] for c in batch.schema.names})


def write_ids(tokens: DataFrame, path: str, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> None:
    """Write documents with a binary column ``ids`` (see ``tokenize``) as Huffman codes to the folder ``path``.

    ``tokens`` is read three times, so it should be a stored table. Only the counts per id reach
    the driver, at most one row for each id of the vocabulary, and one document id per written part.
    Rows without a document id come first, and repeated ids stay next to each other.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").collect()
    ids, totals = (np.array([r[k] for r in counts], np.int64) for k in ("id", "n"))
    lengths = code_lengths(totals, max_bits)
    book = Codebook(ids, lengths)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts_of_parts = _range_starts(tokens, id_col, parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "ids"):
            flat_ids, offsets = _ids(batch["ids"])
            data, starts, bits = book.pack(flat_ids, offsets)
            marks = [bits[a:b:STEP] for a, b in zip(offsets[:-1], offsets[1:])]
            part = [0 if key is None else bisect_right(starts_of_parts, key) for key in batch[id_col].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch[id_col],
                    "part": pa.array(part, pa.int32()),
                    "before": pa.nulls(len(part), pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "codes": pa.array([data[a:b] for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                    "marks": lists(np.concatenate(marks).astype(np.int64), np.cumsum([0, *map(len, marks)])),
                }
            )

    kind = tokens.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, part int, before long, n_tokens long, codes binary, marks array<long>"
    coded = tokens.select(id_col, "ids").mapInArrow(run, schema)
    ordered = coded.repartitionById(parts, "part").sortWithinPartitions(id_col)
    ordered.mapInArrow(_running_total, schema).write.parquet(f"{path}/documents")


def read_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a written folder: id, ``start`` (ids of all documents before it), ``n_tokens``, binary ``ids``."""
    rows = spark.read.parquet(f"{path}/codebook").collect()
    book = Codebook(np.array([r["id"] for r in rows], np.int64), np.array([r["length"] for r in rows], np.int64))
    stored = spark.read.parquet(f"{path}/documents")
    sizes = dict(stored.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = np.concatenate([[0], np.cumsum([sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)])])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = book.table()
        for batch in _slices(batches, "codes"):
            codes = batch["codes"].to_pylist()
            first_bits = np.cumsum([0, *map(len, codes)])[:-1] * 8
            n = batch["n_tokens"].to_numpy()
            runs = -(-n // STEP)
            marks = batch["marks"].flatten().to_numpy() + np.repeat(first_bits, runs)
            counts = np.full(len(marks), STEP)
            last = np.cumsum(runs)[runs > 0] - 1
            counts[last] = ((n - 1) % STEP + 1)[runs > 0]
            ids, ends = unpack(b"".join(codes), marks, counts, book, table), np.cumsum(n)
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: batch[id_col],
                    "start": pa.array(starts[batch["part"].to_numpy()] + batch["before"].to_numpy()),
                    "n_tokens": batch["n_tokens"],
                    "ids": pa.array([ids[b - k : b].tobytes() for b, k in zip(ends, n)], pa.binary()),
                }
            )

    kind = stored.schema[id_col].dataType.simpleString()
    return stored.mapInArrow(run, f"`{id_col}` {kind}, start long, n_tokens long, ids binary")


def store_tokens(docs: DataFrame, path: str | None = None, tokenizer: str | None = None, end_id: int = 2) -> str:
    """Tokenize ``docs`` and write the ids as Huffman codes; returns the folder written."""
    spark = docs.sparkSession
    path = path or job_folder(spark, "token-ids")
    tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{path}/tokens")
    write_ids(spark.read.parquet(f"{path}/tokens"), path)
    return path
