"""Each query equals its independently written reference SQL (run in DuckDB)."""

from __future__ import annotations

import pytest

from hearthscope.plans import queries as q
from hearthscope.plans import reference_sql as r
from tests.conftest import assert_same

NAMES = sorted(
    n
    for n in dir(q)
    if not n.startswith("_")
    and callable(getattr(q, n))
    and getattr(getattr(q, n), "__module__", "") == q.__name__
    and hasattr(r, f"{n.upper()}_SQL")
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_small_tables(spark, sf001, name):
    assert_same(getattr(q, name)(spark, sf001), getattr(r, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_dirty_tables(spark, odd, name):
    assert_same(getattr(q, name)(spark, odd), getattr(r, f"{name.upper()}_SQL"), odd)
