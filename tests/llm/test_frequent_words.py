"""Looking up word codes and pair counts, on made-up hashes."""

from __future__ import annotations

import numpy as np
import pytest

from cohortml.llm.ngram_scores import PROBES, SEGMENTS, CountFilter, FrequentWords, _bits, _segment, before


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_codes_equal_a_search(size):
    draw = np.random.default_rng(size)
    # Half of the hashes share their highest bits.
    hashes = draw.integers(0, 1 << 63, size, np.uint64) << np.uint64(1)
    hashes[::2] >>= np.uint64(20)
    hashes = np.unique(hashes & ~np.uint64(1))
    asked = np.concatenate([hashes, hashes + np.uint64(2), draw.integers(0, 1 << 63, 50, np.uint64) << np.uint64(1), np.array([0, 2**64 - 2], np.uint64)])
    place = {int(h): 2 * i for i, h in enumerate(hashes)}
    found = FrequentWords(hashes, np.ones(len(hashes), np.int64)).codes(asked)
    assert found.tolist() == [place.get(int(h), int(h)) for h in asked]


def test_each_pair_is_probed_once(monkeypatch):
    from cohortml.llm import ngram_scores as module

    grams = np.arange(1, 2001, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    levels, segment_bits, probed = np.arange(len(grams)) % 7, 1 << 12, []
    bits = np.zeros(SEGMENTS * segment_bits, bool)
    for at in range(1, 7):
        for probe in range(PROBES):
            held = grams[levels >= at]
            bits[_segment(held) * segment_bits + _bits(held, at, probe, segment_bits)] = True
    monkeypatch.setattr(module, "_bits", lambda asked, *rest: probed.append(len(asked)) or _bits(asked, *rest))
    asked = np.random.default_rng(1).permutation(np.repeat(np.arange(len(grams)), 20))
    assert (CountFilter(np.packbits(bits), segment_bits, 1).levels(grams[asked]) == levels[asked]).all()
    assert max(probed) == len(grams)


def test_the_first_word_follows_an_end():
    assert before(np.array([4, 6, 2, 8, 2])).tolist() == [2, 4, 6, 2, 8]
