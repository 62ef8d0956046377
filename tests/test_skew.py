"""The salted join equals a plain join, and hot-key splitting never changes a result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthscope.operators.skew import SkewSettings, hot_keys, salted_join
from hearthscope.plans import queries as q
from hearthscope.plans.audience import Audience
from tests.conftest import normalized


@pytest.fixture()
def frames(spark):
    # Made-up rows: key "hot" holds most of the left side, as a placeholder device id would.
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(50)] + [(None, -1)], "ifa string, v int")
    right = spark.createDataFrame([("hot", "H"), ("k1", "a"), ("k2", "b"), ("k2", "c"), ("zz", "z")],
                                  "ifa string, w string")
    return left, right


def test_hot_keys_are_bounded(frames):
    left, _ = frames
    assert [r["ifa"] for r in hot_keys(left, "ifa", 100).collect()] == ["hot"]
    assert hot_keys(left, "ifa", 1, max_keys=5).count() == 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(frames, how):
    left, right = frames
    hot = hot_keys(left, "ifa", 100)
    plain = left.join(right, "ifa", how)
    salted = salted_join(left, right, "ifa", how, hot, buckets=8)
    assert salted.columns == plain.columns
    assert normalized(salted.collect()) == normalized(plain.collect())


def test_hot_rows_are_spread_over_buckets(spark, frames):
    left, right = frames
    hot = hot_keys(left, "ifa", 100)
    # Force a shuffle join so the output partitioning is the join's own.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = salted_join(left, right.hint("shuffle_hash"), "ifa", "inner", hot, buckets=8)
        parts = salted.where(F.col("ifa") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts > 1


@pytest.mark.parametrize("name", ["segment_households", "decision_makers", "top_states", "dual_sim_households",
                                  "household_device_clusters", "no_wifi_reach"])
def test_queries_unchanged_when_every_shared_device_is_hot(spark, odd, name):
    plain = getattr(q, name)(spark, odd).collect()
    spark.conf.set("hearthscope.skew.hotKeyRows", "2")
    spark.conf.set("hearthscope.skew.saltBuckets", "4")
    spark.conf.set("hearthscope.skew.sampleFraction", "1.0")
    try:
        assert Audience(spark, odd).hot.count() > 0
        salted = getattr(q, name)(spark, odd).collect()
    finally:
        spark.conf.unset("hearthscope.skew.hotKeyRows")
        spark.conf.unset("hearthscope.skew.saltBuckets")
        spark.conf.unset("hearthscope.skew.sampleFraction")
    assert normalized(salted) == normalized(plain)


def test_sampled_detection_finds_the_hot_key(frames):
    left, _ = frames
    assert [r["ifa"] for r in hot_keys(left, "ifa", 200, sample=0.5).collect()] == ["hot"]


def test_settings_read_from_session(spark):
    spark.conf.set("hearthscope.skew.hotKeyRows", "7")
    try:
        assert SkewSettings.from_session(spark).min_rows == 7
    finally:
        spark.conf.unset("hearthscope.skew.hotKeyRows")
