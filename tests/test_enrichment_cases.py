"""Hand-built enrichment cases: Wi-Fi flags, latest affluence, decision makers, dual SIM and
device age."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthscope.functions import columns as fx
from hearthscope.operators import enrichment as en
from hearthscope.operators import reports as rp
from hearthscope.operators import segmentation as sg
from hearthscope.schemas import AFFLUENCE, TELCO
from tests.test_segmentation_cases import AGE_ROWS, HOUSEHOLD_ROWS
from hearthscope.schemas import AGES, HOUSEHOLDS

# Made-up connection records for the test: (ifa, connection type, carrier).
CONNECTIONS = [("d1", "CELLULAR", "x"), ("d2", "WIFI", "w"), ("e1", "CELLULAR", "x"),
               ("e1", "CELLULAR", "y"), ("e2", "CELLULAR", "x")]
# Made-up affluence records for the test: (ifa, month, score).
AFFLUENCE_ROWS = [("d1", "202106", 50.0), ("d2", "202106", 50.0), ("e1", "202104", 90.0),
                  ("e1", "202106", 40.0), ("e2", "202105", 70.0)]


@pytest.fixture()
def stages(spark):
    households = spark.createDataFrame(HOUSEHOLD_ROWS, HOUSEHOLDS)
    ages = spark.createDataFrame([(i, b, None, None) for i, b in AGE_ROWS], AGES)
    telco_rows = [
        (ifa, "202104", dt.datetime(2021, 5, 2), "2019_march", "ANDROID", "v", "phone", "m", 3, 4,
         [(carrier, kind, 1.5, None, None)])
        for ifa, kind, carrier in CONNECTIONS
    ]
    telco = en.weighted_connections(spark.createDataFrame(telco_rows, TELCO))
    affluence = spark.createDataFrame([(i, m, s, "mid", "S") for i, m, s in AFFLUENCE_ROWS], AFFLUENCE)
    segments = sg.segment_households(households, ages)
    wifi = en.household_wifi_flags(segments, telco)
    latest = en.latest_affluence(affluence)
    dm = en.decision_makers(wifi, latest)
    return segments, telco, wifi, latest, dm


def test_wifi_flags(stages):
    segments, _, wifi, _, _ = stages
    flags = {r["household_id"]: r["has_wifi"] for r in wifi.collect()}
    assert flags["H05"] == 0
    assert flags["H04"] == 1
    assert all(v == 1 for k, v in flags.items() if k not in ("H05",))
    assert wifi.count() == segments.count()


def test_latest_affluence_takes_newest_month(stages):
    latest = {r["ifa"]: r["final_score"] for r in stages[3].collect()}
    assert latest["e1"] == 40.0


def test_decision_makers(stages):
    dm = stages[4].collect()
    roles = {(r["household_id"], r["segment"], r["ifa"]): r["role"] for r in dm}
    assert roles[("H04", "couples", "d1")] == "decision_maker"
    assert roles[("H04", "empty_nesters", "d2")] == "member"
    assert roles[("H05", "housemates", "e2")] == "decision_maker"
    assert roles[("H05", "nuclear_family", "e2")] == "member"
    assert roles[("H05", "nuclear_family", "e1")] == "member"
    assert not any(k[2] == "e3" for k in roles)
    per_household = {}
    for r in dm:
        per_household[r["household_id"]] = per_household.get(r["household_id"], 0) + r["decision_maker"]
    assert set(per_household.values()) == {1}


def test_dual_sim(stages):
    _, telco, wifi, _, _ = stages
    dual = en.dual_sim_devices(telco)
    assert [(r["ifa"], r["sims"], r["dual_sim"]) for r in dual.collect()] == [("e1", 2, 1)]
    counts = {r["segment"]: r["households"] for r in rp.dual_sim_households(wifi, dual).collect()}
    assert counts["nuclear_family"] == 1 and counts["singles"] == 0
    two = {r["segment"]: r["households"] for r in rp.dual_sim_households(wifi, dual, min_devices=2).collect()}
    assert two["nuclear_family"] == 0


def test_no_wifi_households_have_no_wifi_entries(stages):
    _, telco, wifi, _, _ = stages
    types = {r["carrier_con_type"] for r in rp.no_wifi_connection_types(wifi, telco).collect()}
    assert "WIFI" not in types


@pytest.mark.parametrize("text,as_of,expected", [
    ("2019_march", dt.date(2021, 10, 1), 31.0),
    ("2019_march", dt.date(2021, 10, 16), 31 + 15 / 31),
    ("2020 september", dt.date(2021, 10, 1), 13.0),
    ("2019_03", dt.date(2021, 10, 1), 31.0),
    ("2019-march", dt.date(2024, 10, 1), 67.0),
    ("2022_january", dt.date(2021, 10, 31), -3 + 30 / 31),
    ("2019_March", dt.date(2021, 10, 1), None),
    ("2019", dt.date(2021, 10, 1), None),
    ("2019_3", dt.date(2021, 10, 1), None),
    ("unknown", dt.date(2021, 10, 1), None),
    (None, dt.date(2021, 10, 1), None),
])
def test_device_age(spark, text, as_of, expected):
    value = spark.createDataFrame([(text,)], "t string").select(fx.device_age("t", as_of)).first()[0]
    assert value == pytest.approx(expected) if expected is not None else value is None


def test_lateness_and_state_folding(spark):
    rows = [("202404", dt.datetime(2024, 5, 31, 0, 0, 0), False, 30),
            ("202404", dt.datetime(2024, 5, 31, 0, 0, 1), True, 30),
            ("202412", dt.datetime(2025, 3, 2), True, 60),
            ("2024-04", dt.datetime(2025, 3, 2), False, None)]
    df = spark.createDataFrame(rows, "month string, received_at timestamp, late boolean, days int")
    got = df.select(fx.is_late("received_at", "month").alias("l"), fx.delay_days("received_at", "month").alias("d")).collect()
    assert [r["l"] for r in got] == [r[2] for r in rows]
    assert [r["d"] for r in got] == [r[3] for r in rows]
    states = spark.createDataFrame([(" Falkreach ",), ("NONE",), ("",), (None,), ("falkreach",)], "s string")
    assert [r[0] for r in states.select(fx.fold_state("s")).collect()] == ["falkreach", None, None, None, "falkreach"]


def test_connection_entries_keep_repeats_and_skip_empty_lists(spark):
    base = ("d", "202404", dt.datetime(2024, 5, 1), "2019_march", "IOS", "v", "phone", "m", 1, 1)
    rows = [base + ([("c", "CELLULAR", 1.0, "1", "2"), ("w", "WIFI", None, None, None)],),
            base + ([("c", "CELLULAR", 1.0, "1", "2"), ("w", "WIFI", None, None, None)],),
            base + ([],), base + (None,)]
    entries = en.connection_entries(spark.createDataFrame(rows, TELCO))
    assert entries.count() == 4
    assert entries.columns[-5:] == list(en.ENTRY_FIELDS)
    assert entries.where(F.col("carrier") == "w").count() == 2


def test_fanout_repeats_rows_of_households_without_wifi(stages):
    segments, telco, wifi, _, _ = stages
    fanned = en.household_wifi_flags(segments, telco, fanout=True)
    # H05 has four segment rows and four (segment row, entry) pairs: e1 has two entries and
    # sits in one row, e2 has one entry and sits in two rows, e3 has none. Each of its four
    # rows therefore appears four times.
    h05 = fanned.where(F.col("household_id") == "H05").count()
    assert h05 == 16
    assert fanned.count() == wifi.count() - 4 + 16


def test_month_parsing_helpers(spark):
    df = spark.createDataFrame([("2019-03",), ("2019-3",), ("2019-03-15",), (None,)], "t string")
    parsed = [r[0] for r in df.select(fx.parse_year_month("t")).collect()]
    assert parsed[0] == dt.datetime(2019, 3, 1) and parsed[1:] == [None, None, None]
    months = df.limit(1).select(fx.months_since(fx.parse_year_month("t"), dt.date(2021, 10, 1))).first()[0]
    assert months == pytest.approx(31.0)
    assert df.select(fx.path_component(F.lit("s3://b/MY/202104/x.parquet"), 4)).first()[0] == "202104"
