"""Lookalike scores on held-out devices, and main carriers on hand-built records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hearthscope.operators import carriers, insights, lookalikes
from hearthscope.plans import queries as q
from hearthscope.plans.audience import Audience
from tests.conftest import data_root, normalized


def test_held_out_seeds_outrank_others(spark):
    scored = q.empty_nester_lookalikes(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert scored.ifa.is_unique and scored.score.between(0, 1).all()
    assert scored[scored.is_seed].held_out.all()
    held = scored[scored.held_out]
    seeds, others = held[held.is_seed], held[~held.is_seed]
    assert len(seeds) >= 100
    ranks = held.score.rank()[held.is_seed]
    assert (ranks.sum() - len(seeds) * (len(seeds) + 1) / 2) / (len(seeds) * len(others)) >= 0.7


def test_equal_rows_score_the_same(spark, odd):
    a = Audience(spark, odd)
    twin = "made-up-twin-9"
    one = a.telco.join(a.affluence, "ifa", "left_semi").join(a.apps, "ifa", "left_semi") \
        .join(a.segments, "ifa", "left_anti").where("ifa NOT LIKE '00000000%'").agg(F.min("ifa")).first()[0]
    feeds = [f.unionByName(f.where(F.col("ifa") == one).withColumn("ifa", F.lit(twin))) for f in (a.telco, a.affluence, a.apps)]
    rows = lookalikes.lookalikes(a.segments, *feeds).where(F.col("ifa").isin(one, twin)).collect()
    assert len(rows) == 2 and rows[0].score == rows[1].score


def test_no_seed_to_learn_from(spark, odd):
    a = Audience(spark, odd)
    rows = lookalikes.lookalikes(a.segments.where("segment = 'couples'"), a.telco, a.affluence, a.apps)
    assert {r.score for r in rows.select("score").distinct().collect()} == {0.0}


def test_moves_skip_months_without_a_carrier_and_break_ties_by_name(spark):
    # made-up records: the device is unseen in May; in June two carriers tie
    entry = lambda carrier, brq, kind="CELLULAR": (carrier, kind, brq, None, None)
    rows = [
        ("d", "202404", [entry(" Alpha", 1.0), entry("ALPHA ", 1.0), entry("beta", 1.5), entry("gamma", 9.0, "WIFI")]),
        ("d", "202405", [entry(None, 5.0), entry(" ", 5.0)]),
        ("d", "202406", [entry("gamma", 2.0), entry("beta", 2.0), entry("alpha", None)]),
        ("e", "202404", [entry("beta", None)]),
        ("e", "202405", [entry("Beta", 1.0)]),
    ]
    telco = spark.createDataFrame(rows, "ifa string, month string, status_quintuples "
                                        "array<struct<carrier:string,carrier_con_type:string,connection_brq:double,mcc:string,mnc:string>>")
    assert normalized(carriers.carrier_moves(carriers.main_carriers(telco)).collect()) == normalized([
        ("d", "202406", "alpha", "beta"), ("e", "202405", "beta", "beta")])


def test_repeated_rows_add_no_votes(spark):
    # made-up households: the first has two versions, the second states its state in one of them
    schema = "household_id string, household_size int, home_state string, household_members array<string>"
    households = spark.createDataFrame([
        ("h1", 3, None, ["a", "b", "b", "c"]), ("h1", 3, " NONE", ["a", "b", "c"]), ("h2", 1, None, ["a"]),
        ("h2", 1, "Ohio", ["a"]), ("h3", 2, "", ["x", None])], schema)
    latest = spark.createDataFrame([("a", "Utah"), ("b", " ohio"), ("c", "OHIO ")], "ifa string, state_only string")
    assert normalized(insights.inferred_home_states(households.union(households), latest).collect()) == normalized([
        ("h1", "ohio", 2, 3), ("h3", None, 0, 0)])


def test_spellings_of_one_device_count_once_each(spark):
    segments = spark.createDataFrame([("couples", "Ab"), ("couples", "aB "), ("couples", "zz"), ("singles", "Ab")],
                                     "segment string, ifa string")
    feed = spark.createDataFrame([("Ab",), ("Ab",), (None,)], "ifa string")
    rows = {(r.segment, r.feed): tuple(r)[2:] for r in insights.feed_coverage(segments, {"f": feed, "g": feed.limit(0)}).collect()}
    assert len(rows) == 14
    assert rows["couples", "f"] == (3, 1, 2) and rows["singles", "f"] == (1, 1, 1)
    assert rows["couples", "g"] == (3, 0, 0) and rows["housemates", "f"] == (0, 0, 0)
