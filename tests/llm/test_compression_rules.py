"""Every part of a text is tested for noise, whatever its length."""

from __future__ import annotations

import random

import pytest

from cohortml.llm.compression_rules import compression_rules
from tests.llm.test_corpus_operators import LONG


@pytest.mark.parametrize("prose, noise", [(2048, 1990), (700, 500), (300, 200)])
def test_noise_at_the_end_is_found(spark, prose, noise):
    # Random characters made up for the test, in place of encoded data.
    junk = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=noise))
    rows = [(1, LONG[: prose + noise]), (2, LONG[:prose] + junk)]
    found = {r.doc_id: r for r in compression_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].bad_chunks == 0
    assert found[2].bad_chunks > 0.25 and not found[2].kept
