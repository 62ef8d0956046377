"""Control groups, media plans and churn scores: their rules on small, made-up and dirty tables."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from hearthscope.operators import campaigns, carriers
from hearthscope.plans import queries as q
from hearthscope.plans.audience import Audience
from tests.conftest import data_root, normalized

ZERO = "00000000-0000-0000-0000-000000000000"


def test_linked_households_stay_together(spark):
    rows = [("couples", f"h{i:04}", f"d{i // 3}") for i in range(3000)] + [("couples", f"h{i:04}", ZERO) for i in range(3000)]
    rows += [("couples", "alone", None)]
    segments = spark.createDataFrame(rows, "segment string, household_id string, ifa string")
    groups = {r.household_id: r.test_group for r in campaigns.campaign_test_groups(segments).collect()}
    assert len(groups) == 3001 and set(groups.values()) == {"campaign", "control"}
    assert all(len({groups[f"h{i + j:04}"] for j in range(3)}) == 1 for i in range(0, 3000, 3))
    assert 0.07 <= sum(g == "control" for g in groups.values()) / 3001 <= 0.13
    some = campaigns.campaign_test_groups(segments.where("household_id < 'h0300'").union(segments.where("household_id < 'h0300'")))
    assert all(groups[r.household_id] == r.test_group for r in some.collect())


def test_media_plan_takes_the_best_category_each_time(spark, odd):
    a = Audience(spark, odd)
    used, audience = defaultdict(set), defaultdict(set)
    for r in a.apps.select("ifa", F.lower(F.trim("app_l1_name")).alias("c")).distinct().collect():
        if r.ifa and r.c:
            used[r.ifa].add(r.c)
    for r in a.segments.select("segment", "ifa").distinct().collect():
        if r.ifa and r.ifa != ZERO:
            audience[r.segment].add(r.ifa)
    expected = []
    for segment, devices in audience.items():
        left, step, reached = {d for d in devices if used[d]}, 0, 0
        while left:
            gains = defaultdict(int)
            for d in left:
                for c in used[d]:
                    gains[c] += 1
            best = min(gains, key=lambda c: (-gains[c], c))
            step, reached = step + 1, reached + gains[best]
            expected.append((segment, step, best, gains[best], reached))
            left = {d for d in left if best not in used[d]}
    assert normalized(q.app_media_plan(spark, odd).collect()) == normalized(expected)


def test_devices_that_change_carrier_score_higher(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = q.carrier_churn_scores(spark, folder)
    later = carriers.main_carriers(Audience(spark, folder).telco).where("month = '202406'").select("ifa", F.col("carrier").alias("next"))
    pairs = scores.join(later, "ifa").toPandas()
    changed = pairs.carrier != pairs.next
    assert changed.sum() >= 50 and scores.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    n, m = changed.sum(), (~changed).sum()
    assert (pairs.score.rank()[changed].sum() - n * (n + 1) / 2) / (n * m) >= 0.75


def test_churn_without_a_past(spark, odd):
    telco = Audience(spark, odd).telco.where("month = '202405'")
    rows = carriers.carrier_churn_scores(telco, "202405").select("score").distinct().collect()
    assert 0.0 in {r.score for r in rows} and all(0 <= r.score < 1 for r in rows)
