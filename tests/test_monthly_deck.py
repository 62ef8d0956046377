"""The monthly deck equals every report's own SQL over the chosen months, and opens no others."""

from __future__ import annotations

import os
import tempfile

from hearthscope.plans import jobs
from hearthscope.plans import queries as q
from hearthscope.plans import reference_sql as r
from hearthscope.plans.audience import Audience
from hearthscope.sources.sinks import write_months, write_table
from tests.conftest import duck, normalized

MONTHS = {"telco": ["202404", "202405"], "affluence": ["202405"], "app_usage": ["202404", "202406"]}
DIMENSIONS = {"role", "final_affluence", "home_state", "carrier", "device_category", "device_vendor", "platform",
              "app_l1_name", "carrier_con_type"}


def expected_rows(data_dir, reports):
    con = duck(data_dir)
    for feed, months in MONTHS.items():
        con.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM read_parquet('{data_dir}/{feed}.parquet') "
                    f"WHERE month IN ({', '.join(map(repr, months))})")
    rows = []
    for name in reports:
        found = con.sql(getattr(r, f"{name.upper()}_SQL"))
        for values in found.fetchall():
            row = dict(zip(found.columns, values, strict=True))
            item = next((row[c] for c in found.columns[1:2] if c in DIMENSIONS), None)
            measures = {c: v for c, v in row.items() if c != "segment" and c not in DIMENSIONS}
            for measure, value in (measures or {None: None}).items():
                is_mean = measure in ("avg_size", "avg_device_age")
                rows.append((name, row["segment"], item, measure, None if is_mean or value is None else int(value),
                             value if is_mean else None))
    return normalized(rows)


def test_reports_of_chosen_months(spark, odd):
    work = tempfile.mkdtemp(prefix="hs-deck-")
    a = Audience(spark, odd)
    write_table(a.segments, f"{work}/segments")
    for feed in MONTHS:
        write_months(a.table(feed), f"{work}/feeds/{feed}", ["202404", "202405", "202406"])
    # a month that is not chosen can't even be read: this file is deliberately no Parquet
    unread = f"{work}/feeds/telco/202406"
    for name in os.listdir(unread):
        if name.endswith((".parquet", ".crc")):
            os.remove(f"{unread}/{name}")
    with open(f"{unread}/part-0.parquet", "w") as broken:
        broken.write("not a Parquet file")
    deck = jobs.run_monthly_deck(spark, f"{work}/feeds", f"{work}/segments", MONTHS, f"{work}/deck")
    reports = sorted(jobs.deck_reports(a).keys() - {"segment_sizes"})
    assert deck.columns == ["report", "segment", "item", "measure", "total", "mean"]
    assert normalized(deck.collect()) == expected_rows(odd, reports)
    assert {*reports, "deck"} == set(os.listdir(f"{work}/deck"))


def test_long_table_keeps_every_digit(spark):
    report = spark.createDataFrame([("couples", "x", (1 << 62) + 1, 0.5)], "segment string, carrier string, devices long, share double")
    rows = jobs.to_measures("r", report, "carrier").collect()
    assert {(x.item, x.measure, x.total, x.mean) for x in rows} == {("x", "devices", (1 << 62) + 1, None), ("x", "share", None, 0.5)}


def test_query_runs_on_filed_months(spark, sf001):
    assert q.monthly_deck(spark, sf001).where("report = 'role_counts'").count() > 0
