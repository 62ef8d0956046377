"""Segments over household snapshots: the stored history and the moves between two snapshots."""

from __future__ import annotations

import shutil
import tempfile

from hearthscope.plans import history
from hearthscope.plans import queries as q
from hearthscope.plans import reference_sql as r
from hearthscope.sources.tables import read_table
from tests.conftest import assert_same, normalized


def load(spark, table, data_dir, *snapshots):
    rows, ages = read_table(spark, data_dir, "household_snapshots"), read_table(spark, data_dir, "ages")
    for s in snapshots:
        history.load_snapshot(spark, table, s, rows.where(f"snapshot = '{s}'"), ages)


def rows_of(spark, table):
    return normalized(history.read_history(spark, table).collect())


def test_history_does_not_depend_on_how_it_was_loaded(spark, odd):
    table = tempfile.mkdtemp(prefix="hs-history-") + "/table"
    load(spark, table, odd, "202404", "202405", "202406")
    assert_same(history.read_history(spark, table), r.SEGMENT_HISTORY_SQL, odd)
    whole = rows_of(spark, table)
    load(spark, table, odd, "202406")  # the newest again
    assert rows_of(spark, table) == whole
    load(spark, table, odd, "202404")  # the oldest again
    assert rows_of(spark, table) == whole
    late = tempfile.mkdtemp(prefix="hs-history-") + "/table"
    load(spark, late, odd, "202404", "202406", "202405")  # the middle one comes last
    assert rows_of(spark, late) == whole


def test_stopped_load_is_completed_by_the_next(spark, odd):
    table = tempfile.mkdtemp(prefix="hs-history-") + "/table"
    load(spark, table, odd, "202404", "202405")
    shutil.rmtree(f"{table}/runs/snapshot=202405")  # as if the load had stopped between its two writes
    load(spark, table, odd, "202406")
    assert_same(history.read_history(spark, table), r.SEGMENT_HISTORY_SQL, odd)


def test_runs_by_hand(spark):
    # made-up households: one stays, one leaves and returns, and in the third snapshot nobody is left
    ages = spark.createDataFrame([("a", "18-24"), ("b", "50+")], "ifa string, label string")
    schema = "household_id string, household_size int, home_state string, household_members array<string>"
    one, other = ("h1", 1, None, ["a"]), ("h2", 1, None, ["b"])
    table = tempfile.mkdtemp(prefix="hs-history-") + "/table"
    assert history.read_history(spark, table).collect() == []
    for snapshot, rows in {"1": [one, other, other], "2": [one], "3": [], "4": [one, other]}.items():
        history.load_snapshot(spark, table, snapshot, spark.createDataFrame(rows, schema), ages)
    assert rows_of(spark, table) == normalized([
        ("h1", "singles", "1", "2", 2, False), ("h1", "singles", "4", "4", 1, True),
        ("h2", "empty_nesters", "1", "1", 1, False), ("h2", "empty_nesters", "4", "4", 1, True)])


def test_exchanged_snapshots_exchange_the_columns(spark, sf001):
    there = q.segment_migration(spark, sf001, "202404", "202405")
    back = q.segment_migration(spark, sf001, "202405", "202404")
    assert there.count() > 0
    assert normalized(there.collect()) == normalized(back.select("household_id", "to_segments", "from_segments").collect())
