"""Every deterministic query equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from cohortml import catalog, reference_sql
from tests.compare import assert_same

NAMES = sorted(
    name.lower()
    for name, value in vars(reference_sql).items()
    if name.isupper() and isinstance(value, str) and hasattr(catalog, name.lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    assert_same(getattr(catalog, name)(spark, small_dir), getattr(reference_sql, name.upper()), small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(catalog, name)(spark, odd_dir), getattr(reference_sql, name.upper()), odd_dir)
