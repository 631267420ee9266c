"""Quality rules from compression: text that packs far better or worse than prose is rejected.

Repetitive text (boilerplate, loops, shouting templates) compresses much better than prose,
and noise (encoded data, random characters) much worse. What is normal depends on length,
because short inputs leave the compressor little to refer back to, so each length band has
its own limits. Whole documents are measured once, and chunks again, so that a document is also
rejected when a good part of it is repetitive or noise. The chunks cover every byte: the last
one ends with the text, and short texts have smaller chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortml.llm.arrow_text import SMALL_BLOCK_BYTES, SPACE, add_columns, flat, mix, sums_by_row, words

#: (documents shorter than so many bytes, lowest and highest normal ratio at zstandard level 3)
LIMITS = (
    (128, 0.45, 9.0),
    (256, 0.40, 1.10),
    (512, 0.36, 0.95),
    (1024, 0.32, 0.85),
    (4096, 0.28, 0.78),
    (16384, 0.25, 0.75),
    (float("inf"), 0.20, 0.75),
)
#: (bytes of a chunk, its lowest and highest normal ratio); the largest that fits into a text is used.
#: Encoded noise packs to 0.77, 0.84 and 0.93 at these sizes, prose to 0.53, 0.72 and 0.84 at most.
CHUNKS = ((2048, 0.25, 0.75), (512, 0.32, 0.80), (256, 0.36, 0.90))
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside 3-word windows that occur twice or more, first occurrences included."""
    if len(hashes) < 4:
        return 0
    windows = mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(hashes), bool)
    first = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        covered[first + shift] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compressed share of the whole text, and the share of its chunks outside the chunk limits.

    A text shorter than the smallest chunk is only measured whole.
    """
    if not text:
        return 0.0, 0.0
    whole = len(compressor.compress(text)) / len(text)
    for size, low, high in CHUNKS:
        if len(text) >= size:
            starts = [*range(0, len(text) - size, size), len(text) - size]
            return whole, sum(not low <= len(compressor.compress(text[i : i + size])) / size <= high for i in starts) / len(starts)
    return whole, 0.0


def _measure(values: pa.Array, compressor: zstandard.ZstdCompressor) -> dict:
    data, offsets = flat(values)
    hashes, firsts = words(values, lower=False)
    n_words = np.diff(firsts)
    repeats, lines, whole, chunks = [], [], [], []
    for i in range(len(values)):
        text = data[offsets[i] : offsets[i + 1]].tobytes()
        repeats.append(repeated_words(hashes[firsts[i] : firsts[i + 1]]))
        lines.append(repeated_lines(text))
        ratio, bad = ratios(text, compressor)
        whole.append(ratio)
        chunks.append(bad)
    repeats, whole, chunks = np.array(repeats, np.int64), np.array(whole), np.array(chunks)
    band = np.searchsorted([limit for limit, _, _ in LIMITS], np.diff(offsets), "right")
    low, high = (np.array([limit[k] for limit in LIMITS])[band] for k in (1, 2))
    failed = (n_words < MIN_WORDS) | (repeats > MAX_REPEATED_WORDS * n_words)
    return {
        "n_words": n_words,
        "word_chars": sums_by_row(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums_by_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": repeats,
        "ratio": whole,
        "bad_chunks": chunks,
        "base_failed": failed,
        "kept": ~failed & (whole >= low) & (whole <= high) & (chunks <= MAX_BAD_CHUNKS),
    }


def compression_rules(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure every whole text and decide whether it is ordinary prose.

    Returns the columns ``keep`` (default: all but the text) and the measures in ``SCHEMA``.
    A null or empty text has no words and is rejected; columns of ``keep`` named like a
    measure are replaced by it. Repeated rows are measured alike.
    """

    def make():
        compressor = zstandard.ZstdCompressor(level=3)
        return lambda values: _measure(values, compressor)

    return add_columns(docs, text_col, keep, SCHEMA, make, SMALL_BLOCK_BYTES)
