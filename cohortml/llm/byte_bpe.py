"""Byte-level BPE encoding with character offsets, and exact decoding.

The vocabulary is a rank file: one base64 token and its rank per line. The tokenizers library
merges by these ranks over an alphabet that gives each byte a printable character. A token
may hold part of a character, so offsets are worked out from the tokens' bytes, and
decoding joins bytes before it reads them as text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortml.llm.arrow_text import SMALL_BLOCK_BYTES, add_columns, flat, lists
from cohortml.llm.cached_encoder import worker_encoder

#: Contractions, letters, numbers, other signs (each with a leading space), and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """The tokens' bytes in order of rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, Path(path).read_text().splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def byte_alphabet() -> list[str]:
    """A printable character for each byte: itself if it is printable in Latin-1, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def definition(tokens: list[bytes]) -> str:
    """A definition for the tokenizers library that merges any two neighbours whose join is a token, lowest rank first."""
    letters = byte_alphabet()
    names = ["".join(letters[b] for b in token) for token in tokens]
    known = set(names)
    merges = [
        [name[:i], name[i:]] for name in names for i in range(1, len(name)) if name[:i] in known and name[i:] in known
    ]
    split = {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Isolated", "invert": False}
    letters_of_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps(
        {
            "version": "1.0",
            "added_tokens": [],
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, letters_of_bytes]},
            "model": {"type": "BPE", "vocab": {name: i for i, name in enumerate(names)}, "merges": merges},
        }
    )


class TokenBytes:
    """The bytes of all tokens in a row, from which those of any ids are gathered."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The joined bytes of each run of ids between two offsets."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        found = self.data[np.repeat(self.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].astype(np.int32)), pa.py_buffer(found)])

    def spans(self, ids: np.ndarray, offsets: np.ndarray, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character in its text of each token; tokens that share a character all cover it."""
        data, edges = flat(values)
        character = np.cumsum(data & 0xC0 != 0x80)
        before = np.repeat(np.concatenate([[0], character])[edges[:-1]], np.diff(offsets))
        ends = np.cumsum(self.lengths[ids])
        return (character[ends - self.lengths[ids]] - 1 - before).astype(np.int32), (character[ends - 1] - before).astype(np.int32)


def encode(
    docs: DataFrame,
    ranks: str | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Token ids of every whole text, as column ``ids``, beside the columns ``keep`` (default: all but the text).

    With ``offsets``, arrays ``starts`` and ``ends`` give the characters that each token
    covers. With ``decoded``, the ids are decoded again where they were made, as by ``decode``. A null or empty text has
    no tokens. Strings that other vocabularies reserve are
    ordinary text. Columns of ``keep`` named like a result are replaced by it.
    The rank file is read where the job is started and sent along with it.
    """
    tokens = read_ranks(ranks or rank_file())
    model = definition(tokens)

    def make():
        encoder, token_bytes = worker_encoder(model), TokenBytes(tokens)

        def derive(values: pa.Array) -> dict:
            ids, edges = encoder.ids(values)
            columns = {"ids": lists(ids, edges)}
            if offsets:
                columns |= {name: lists(places, edges) for name, places in zip(("starts", "ends"), token_bytes.spans(ids, edges, values))}
            return columns | ({"decoded": token_bytes.join(ids, edges)} if decoded else {})

        return derive

    added = "ids array<int>" + ", starts array<int>, ends array<int>" * offsets + ", decoded binary" * decoded
    return add_columns(docs, text_col, keep, added, make, SMALL_BLOCK_BYTES)


#: Rows that are decoded at a time.
ROWS = 256


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for (none for null).

    The bytes of a whole text are valid UTF-8; cast them to string to read them. A part of
    the ids may begin or end inside a character, which the bytes keep as it is.
    """
    tokens = read_ranks(ranks or rank_file())
    others = encoded.drop("decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = TokenBytes(tokens)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                sizes = part["ids"].value_lengths().fill_null(0).to_numpy()
                found = token_bytes.join(part["ids"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_pydict({c: part[c] for c in part.schema.names} | {"decoded": found})

    return others.mapInArrow(run, T.StructType([*others.schema, T.StructField("decoded", T.BinaryType())]))
