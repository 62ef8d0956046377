"""Plan shape: no Python UDFs, no cartesian products, filters and projections reach the scan."""

from __future__ import annotations

import pytest

from hearthscope.plans import queries as q

BATCH_QUERIES = sorted(
    n for n in dir(q)
    if not n.startswith("_") and callable(getattr(q, n))
    and getattr(getattr(q, n), "__module__", "") == q.__name__
    and not n.startswith("streaming_") and n not in ("segment_deck", "household_device_clusters", "monthly_deck", "segment_history")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.dual_sim_devices(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "telco" in line][0]
    assert "device_vendor" not in scan and "received_at" not in scan
    assert "PushedFilters" in scan


def test_latest_affluence_limits_before_the_shuffle(spark, sf001):
    plan = _plan(q.latest_affluence(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")
