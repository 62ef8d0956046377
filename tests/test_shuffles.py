"""What travels in shuffles: member lists stay with their household, and shared stages are built once."""

from __future__ import annotations

import re

import pytest

from hearthscope.operators import reports as rp
from hearthscope.operators.skew import summed_by_device, with_device_columns
from hearthscope.plans import jobs
from hearthscope.plans import queries as q
from hearthscope.plans.audience import Audience
from tests.conftest import normalized


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def shuffled_columns(df, key: str) -> list[str]:
    """Input columns of every shuffle whose first key is ``key``."""
    return re.findall(rf"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({key}#", formatted(df))


@pytest.mark.parametrize("name", ["segment_households", "household_wifi_flags", "decision_makers"])
def test_member_lists_are_not_shuffled_by_device(spark, sf001, name):
    by_device = shuffled_columns(getattr(q, name)(spark, sf001), "ifa")
    assert not [columns for columns in by_device if "household_members" in columns]


@pytest.mark.parametrize("name", ["segment_table_checks", "household_targeting_profile", "segment_scorecard"])
def test_households_are_segmented_once(spark, sf001, name):
    assert "households.parquet" not in formatted(getattr(q, name)(spark, sf001))


def test_device_columns_reach_repeated_rows_and_rows_without_ids(spark):
    rows = spark.createDataFrame([("h", "a", 1), ("h", "a", 1), ("h", "b", 2), (None, "a", 3), ("g", None, 4)],
                                 "household_id string, ifa string, n int")
    devices = spark.createDataFrame([("a", 7), ("c", 8)], "ifa string, found int")
    expected = sorted([("h", "a", 1, 7), ("h", "a", 1, 7), ("h", "b", 2, None), (None, "a", 3, 7), ("g", None, 4, None)], key=repr)
    more = spark.createDataFrame([("h", "a"), ("h", "b"), (None, "a"), ("g", None), ("h", "c")], "household_id string, ifa string")
    for pairs in (None, more):
        got = with_device_columns(rows, devices, pairs=pairs).collect()
        assert sorted(map(tuple, got), key=repr) == expected


# Reports that read the connections or the app activity of devices.
DEVICE_REPORTS = ("dm_carriers", "member_device_age", "dm_platforms", "member_device_vendors", "home_isps", "connection_counts",
                  "traffic_by_connection_type", "no_wifi_connection_types", "dm_top_apps", "member_app_total")


def test_deck_reports_join_devices_without_a_shuffle(spark, sf001):
    reports = jobs.deck_reports(jobs.materialize(Audience(spark, sf001)))
    assert not {name for name in DEVICE_REPORTS if shuffled_columns(reports[name][0], "ifa")}


def test_device_rollup_gives_the_same_answers(spark, odd):
    a = Audience(spark, odd)
    rolled = rp.rollup_device_rows(a.decision_makers)
    for report, feed in ((rp.member_device_vendors, a.connections), (rp.dm_carriers, a.connections), (rp.member_top_apps, a.apps)):
        assert normalized(report(rolled, feed).collect()) == normalized(report(a.decision_makers, feed).collect())
    assert normalized(rp.dm_top_apps(rolled, rp.rollup_apps(a.apps)).collect()) == normalized(rp.dm_top_apps(rolled, a.apps).collect())


def test_device_sums_travel_once(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "y", None), ("b", "x", 4), ("b", "x", 5), (None, "x", 6)],
                                 "ifa string, app_l1_name string, brq_count long")
    for hot in ([], [("b",)]):
        summed = summed_by_device(rows, rp.rollup_apps, spark.createDataFrame(hot, "ifa string"))
        assert normalized(summed.collect()) == normalized([("a", "x", 3), ("a", "y", None), ("b", "x", 9)])
    # One shuffle by device for all rows; only what hot devices hold is summed up before, by all columns.
    plan = formatted(summed_by_device(rows, rp.rollup_apps, spark.createDataFrame([("b",)], "ifa string")))
    keys = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(re.sub(r"#\d+", "", k) for k in keys) == ["ifa", "ifa, app_l1_name"]


def test_segment_deck_shares_app_activity(spark, sf001):
    assert "app_usage.parquet" not in formatted(q.segment_deck(spark, sf001))


def test_age_model_reads_the_feeds_once(spark, sf001):
    plan = formatted(q.age_band_model(spark, sf001))
    assert "telco.parquet" not in plan and "app_usage.parquet" not in plan
