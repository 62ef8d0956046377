"""Jobs that write: segment table, quarantine, audience export, profile, table checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hearthscope.operators.quality import CheckFailed
from hearthscope.plans import jobs
from hearthscope.plans import queries as q
from hearthscope.schemas import MissingColumnsError
from hearthscope.sources.tables import read_table, scan_months, scan_with_month
from tests.conftest import normalized


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="hs-job-")


def test_segmentation_job_writes_and_replaces(spark, sf001):
    out = os.path.join(_fresh(), "segments")
    totals = jobs.run_segmentation(spark, sf001, out)
    again = jobs.run_segmentation(spark, sf001, out)
    assert totals == again
    written = spark.read.parquet(out)
    expected = q.segment_households(spark, sf001)
    assert normalized(written.collect()) == normalized(expected.collect())
    assert totals == q.segment_totals(spark, sf001).first().asDict()


def test_checks_pass_on_written_table_and_fail_on_a_broken_one(spark, sf001):
    out = os.path.join(_fresh(), "segments")
    jobs.run_segmentation(spark, sf001, out)
    checks = jobs.check_segment_tables(spark, sf001, out)
    assert {r["violations"] for r in checks.collect()} == {0}
    broken = os.path.join(_fresh(), "broken")
    seg = spark.read.parquet(out)
    # A deliberately corrupted copy: repeated rows and an impossible size.
    seg.unionByName(seg.limit(3)).unionByName(seg.limit(1).withColumn("household_size", F.lit(12))) \
        .write.parquet(broken)
    with pytest.raises(CheckFailed):
        jobs.check_segment_tables(spark, sf001, broken)


def test_quarantine_holds_exactly_the_failing_rows(spark, odd):
    out = _fresh()
    report = {(r["source"], r["check"]): r for r in jobs.run_input_quality(spark, odd, out).collect()}
    assert len(report) == 11
    for (source, check), r in report.items():
        folder = os.path.join(out, source, f"check={check}")
        stored = spark.read.parquet(folder).count() if os.path.isdir(folder) else 0
        assert stored == r["failing"]
    stored_rows = spark.read.parquet(os.path.join(out, "households", "check=size_out_of_range"))
    assert stored_rows.columns == read_table(spark, odd, "households").columns
    assert report[("households", "size_out_of_range")]["total"] == read_table(spark, odd, "households").count()


def test_audience_export_has_one_folder_per_segment(spark, sf001):
    out = os.path.join(_fresh(), "audience")
    written = jobs.export_audience(spark, sf001, out)
    folders = sorted(p for p in os.listdir(out) if p.startswith("segment="))
    assert folders == ["segment=nuclear_family", "segment=starting_family"]
    expected = q.segment_audience_export(spark, sf001)
    assert written.count() == expected.count()


def test_profile_job_writes_table(spark, sf001):
    out = os.path.join(_fresh(), "profile")
    written = jobs.write_targeting_profile(spark, sf001, out)
    assert written.count() == q.household_targeting_profile(spark, sf001).count()


def test_deck_job_writes_every_report(spark, sf001):
    out = _fresh()
    deck = jobs.run_deck(spark, sf001, out)
    reports = {r["report"] for r in deck.select("report").distinct().collect()}
    assert len(reports) == 26
    assert os.path.isdir(os.path.join(out, "dm_top_apps"))
    sizes = {(r["segment"], r["measure"]): r["value"] for r in deck.where("report = 'segment_sizes'").collect()}
    for row in q.segment_sizes(spark, sf001).collect():
        assert sizes[(row["segment"], "households")] == row["households"]


def test_missing_required_column_stops(spark):
    folder = _fresh()
    # A made-up households table lacking its member lists.
    spark.createDataFrame([("H1", 2, "X")], "household_id string, household_size int, home_state string") \
        .write.parquet(os.path.join(folder, "households.parquet"))
    with pytest.raises(MissingColumnsError):
        read_table(spark, folder, "households")


def test_month_folders_are_read_with_their_month(spark, sf001):
    root = _fresh()
    aff = read_table(spark, sf001, "affluence")
    for month in ("202404", "202405"):
        aff.where(F.col("month") == month).drop("month").write.parquet(os.path.join(root, "MY", month))
    got = scan_months(spark, root, "MY", ["2024{04,05}"], ["ifa", "final_score"])
    assert {r["month"] for r in got.select("month").distinct().collect()} == {"202404", "202405"}
    assert got.count() == aff.where(F.col("month").isin("202404", "202405")).count()


def test_month_is_null_for_folders_that_are_not_months(spark, sf001):
    root = _fresh()
    aff = read_table(spark, sf001, "affluence").limit(5)
    aff.write.parquet(os.path.join(root, "MY", "latest"))
    got = scan_with_month(spark, os.path.join(root, "MY", "latest"), ["ifa"])
    assert got.where("month is not null").count() == 0
    assert got.where("filename like '%/latest/%'").count() == 5
