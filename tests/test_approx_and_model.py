"""Approximate sizing stays within its bounds, quartiles hit their ranks, and the age-band
model beats always guessing the most common band on held-out devices."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthscope.functions.columns import device_age
from hearthscope.operators import reports as rp
from hearthscope.operators.enrichment import CELLULAR
from hearthscope.plans import queries as q
from hearthscope.plans.audience import REPORT_AS_OF, Audience


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def _check(approx_df, exact_df, keys, cols):
    exact = {tuple(r[k] for k in keys): r for r in exact_df.collect()}
    got = {tuple(r[k] for k in keys): r for r in approx_df.collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        for c in cols:
            assert _within(r[c], exact[k][c]), (k, c, r[c], exact[k][c])


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_approx_segment_sizes(spark, request, data):
    d = request.getfixturevalue(data)
    _check(q.approx_segment_sizes(spark, d), q.segment_sizes(spark, d), ["segment"], ["households", "devices"])


def test_approx_carrier_and_app_reach(spark, sf01):
    a = Audience(spark, sf01)
    pairs = rp.segment_devices(a.segments).join(rp.entry_values(a.connections, "carrier", CELLULAR), "ifa")
    exact = pairs.groupBy("segment", "carrier").agg(F.count_distinct("ifa").alias("devices"))
    _check(q.approx_carrier_reach(spark, sf01), exact, ["segment", "carrier"], ["devices"])
    apps = rp.segment_devices(a.segments).join(a.apps.select("ifa", "app_l1_name"), "ifa")
    exact_apps = apps.groupBy("segment", "app_l1_name").agg(F.count_distinct("ifa").alias("devices"))
    _check(q.approx_app_reach(spark, sf01), exact_apps, ["segment", "app_l1_name"], ["devices"])


def test_quartiles_match_brute_force_ranks(spark, sf01):
    a = Audience(spark, sf01)
    entries = a.telco.select("ifa", "device_year_released", F.explode("status_quintuples"))
    pairs = a.segments.join(entries, "ifa").select(
        "segment", device_age("device_year_released", REPORT_AS_OF).alias("age")).where("age is not null")
    values = {}
    for r in pairs.collect():
        values.setdefault(r["segment"], []).append(r["age"])
    got = {r["segment"]: r for r in q.approx_device_age_quantiles(spark, sf01).collect()}
    assert got.keys() == values.keys()
    for seg, vals in values.items():
        vals.sort()
        n = len(vals)
        for name, target in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[seg][name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            slack = max(0.01 * n, 0.5)
            assert lo - slack <= target * n <= hi + slack


def test_age_band_model_beats_majority(spark, sf01):
    out = q.age_band_model(spark, sf01)
    assert out.columns == ["ifa", "held_out", "true_label", "predicted_label"]
    held = out.where("held_out").collect()
    assert held
    accuracy = sum(r["predicted_label"] == r["true_label"] for r in held) / len(held)
    counts = {}
    for r in held:
        counts[r["true_label"]] = counts.get(r["true_label"], 0) + 1
    assert accuracy >= max(counts.values()) / len(held) + 0.05
    assert all(r["ifa"][-1] in "08" for r in held)
    unlabelled = out.where("not held_out")
    assert unlabelled.where("true_label is not null").count() == 0
    assert out.where("predicted_label not in ('18-24','25-34','35-49','50+')").count() == 0
    assert out.where(F.col("ifa") == "00000000-0000-0000-0000-000000000000").count() == 0
