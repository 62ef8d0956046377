"""Connection reports give the same answers on weighted entries and on their rollup."""

from __future__ import annotations

import pytest

from hearthscope.operators import approx as ap
from hearthscope.operators import enrichment as en
from hearthscope.operators import insights as ins
from hearthscope.operators import reports as rp
from hearthscope.plans.audience import Audience
from tests.conftest import normalized

REPORTS = {
    "dm_carriers": lambda a, c: rp.dm_carriers(a.decision_makers, c),
    "dm_device_age": lambda a, c: rp.dm_device_age(a.decision_makers, c, a.as_of),
    "member_device_categories": lambda a, c: rp.member_device_categories(a.decision_makers, c),
    "dm_device_vendors": lambda a, c: rp.dm_device_vendors(a.decision_makers, c),
    "connection_counts": lambda a, c: rp.connection_counts(a.wifi, c),
    "traffic_by_connection_type": lambda a, c: rp.traffic_by_connection_type(a.wifi, c),
    "home_isps": lambda a, c: rp.home_isps(a.wifi, c),
    "no_wifi_reach": lambda a, c: rp.no_wifi_reach(a.wifi, c),
    "carrier_reach_by_month": lambda a, c: ins.carrier_reach_by_month(a.segments, c),
    "dual_sim_devices": lambda a, c: en.dual_sim_devices(c),
    "wifi_flags": lambda a, c: en.household_wifi_flags(a.segments, c),
    "quartiles": lambda a, c: ap.device_age_quartiles(a.segments, c, a.as_of),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_rollup_gives_same_answers(spark, odd, name):
    a = Audience(spark, odd)
    raw = REPORTS[name](a, a.connections)
    rolled = REPORTS[name](a, en.rollup_connections(a.connections))
    assert normalized(rolled.collect()) == normalized(raw.collect())


def test_rollup_is_smaller(spark, odd):
    a = Audience(spark, odd)
    assert en.rollup_connections(a.connections).count() < a.connections.count()
