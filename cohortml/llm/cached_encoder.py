"""Subword encoding with the tokenizers library, one look at each distinct piece of text.

Texts repeat their words, so a text is cut into pieces where no token can reach across, each
distinct piece is encoded once, and the ids of a whole block of texts are then gathered from
a table with array operations. The table outlives the task, so the tasks of a worker process
share what it learned. It is emptied when it is full, so its memory is
bounded however varied the texts are; that never changes a result.

The cuts hold for tokenizers that split text into runs of letters, of digits and of other
signs, each with at most one space before it, and runs of white space:
- before white space that follows an ASCII character which is not white space,
- before a space that is followed by something other than white space,
- after any other ASCII white space that stands alone between ASCII characters,
- between an ASCII letter and an ASCII digit or sign.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cohortml.llm.arrow_text import LOWER, SPACE, flat, hash_spans

_SOLID = ~SPACE & (np.arange(256) < 128)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: First bytes of characters that are never white space: the only others start with C2, E1, E2 or E3.
_OPENS = _SOLID | (np.arange(256) >= 0xC3) & ~np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])
GROUP = 10_000
#: Places, by the highest bits of a piece's hash, that remember the last piece found there.
RECENT_BITS = 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachedEncoder:
    """This process's encoder for a tokenizer definition."""
    return CachedEncoder(definition)


class CachedEncoder:
    """Encodes texts by a tokenizer definition; its table takes up to about ``limit`` bytes."""

    def __init__(self, definition: str, limit: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.tokenizer.encode_special_tokens = True
        upper, lower = (self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids for letters in (UPPER, UPPER.lower()))
        self.fold = LOWER if upper == lower else None
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.pool = np.empty(0, np.int32)
        self.recent = np.zeros(1 << RECENT_BITS, np.uint64)
        self.recent_starts, self.recent_lengths = np.zeros(1 << RECENT_BITS, np.int64), np.zeros(1 << RECENT_BITS, np.int32)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add new pieces to the table. Plain words are joined, which saves the library's cost per call."""
        starts, lengths = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int32)
        pools, size = [self.pool], len(self.pool)

        def add(places: list[int], ids: list[int], cuts: np.ndarray) -> None:
            nonlocal size
            starts[places], lengths[places] = size + cuts[:-1], np.diff(cuts)
            pools.append(np.array(ids, np.int32))
            size += len(ids)

        plain = [p[0] == " " and p[1:].isalnum() and p.isascii() for p in pieces]
        words = [i for i, w in enumerate(plain) if w]
        for at in range(0, len(words), GROUP):
            group = [pieces[i] for i in words[at : at + GROUP]]
            encoding = self.tokenizer.encode("".join(group), add_special_tokens=False)
            ends = np.cumsum([0, *map(len, group)])
            add(words[at : at + GROUP], encoding.ids, np.searchsorted([a for a, _ in encoding.offsets], ends))
        rest = [i for i, w in enumerate(plain) if not w]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)]
        add(rest, [i for row in ids for i in row], np.cumsum([0, *map(len, ids)]))

        self.pool = np.concatenate(pools)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)

    def find(self, unique: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in the table of pieces of ``data`` by their sorted hashes; new ones are learned first."""
        at = np.searchsorted(self.hashes, unique)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != unique) if len(self.hashes) else np.arange(len(unique))
        if len(new):
            raw = data.tobytes()
            self.learn(unique[new], [raw[begins[i] : ends[i]].decode() for i in new])
            at = np.searchsorted(self.hashes, unique)
        return at

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text in them; null counts as empty."""
        data, offsets = flat(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data), bool)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        before, here = data[:-1], data[1:]
        cut[1:] |= _SOLID[before] & SPACE[here]
        cut[2:] |= _SOLID[data[:-2]] & SPACE[before[1:]] & (before[1:] != 32) & _SOLID[here[1:]]
        cut[1:] |= _LETTER[before] & _SOLID[here] & ~_LETTER[here]
        cut[1:-1] |= (here[:-1] == 32) & _OPENS[data[2:]]
        begins = np.flatnonzero(cut)
        ends = np.append(begins[1:], len(data))
        hashes = hash_spans(data if self.fold is None else self.fold[data], begins, ends)
        if 20 * len(self.hashes) + self.pool.nbytes > self.limit:
            self.clear()
        places = (hashes >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        starts, lengths = self.recent_starts[places], self.recent_lengths[places].astype(np.int64)
        others = np.flatnonzero(self.recent[places] != hashes)
        if len(others):
            unique, first, piece = np.unique(hashes[others], return_index=True, return_inverse=True)
            at = self.find(unique, data, begins[others[first]], ends[others[first]])
            starts[others], lengths[others] = self.starts[at][piece], self.lengths[at][piece]
            places = places[others[first]]
            # Pieces may share a place; the last one written must fill all three columns.
            places, last = np.unique(places[::-1], return_index=True)
            last = len(at) - 1 - last
            self.recent[places], self.recent_starts[places], self.recent_lengths[places] = unique[last], self.starts[at[last]], self.lengths[at[last]]
        total = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])
        return self.pool[places], total[np.searchsorted(begins, offsets)]
