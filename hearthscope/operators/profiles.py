"""Targeting outputs: one row per segmented household, one row per segmented device, and the
decision-maker audience list of chosen segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.columns import AGE_BANDS
from hearthscope.operators.enrichment import DECISION_MAKER
from hearthscope.operators.reports import device_app_totals
from hearthscope.operators.skew import salted_join

# Segments whose decision makers form the default activation audience.
AUDIENCE_SEGMENTS = ("nuclear_family", "starting_family")


def household_targeting_profile(wifi_rows: DataFrame, dm_rows: DataFrame, dual_sim: DataFrame,
                                hot: DataFrame | None = None, buckets: int = 1) -> DataFrame:
    """One row per segmented household: sorted segments, devices, Wi-Fi flag, decision-maker
    device and number of dual-SIM devices."""
    base = wifi_rows.groupBy("household_id").agg(
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.count_distinct("ifa").alias("devices"),
        F.max("has_wifi").alias("has_wifi"),
    )
    dms = dm_rows.where(F.col("role") == F.lit(DECISION_MAKER)).groupBy("household_id") \
        .agg(F.min("ifa").alias("decision_maker_ifa"))
    rows = wifi_rows.select("household_id", "ifa")
    dual = salted_join(rows, dual_sim.select("ifa"), "ifa", "left_semi", hot, buckets) \
        .groupBy("household_id").agg(F.count_distinct("ifa").alias("dual_sim_devices"))
    out = base.join(dms, "household_id", "left").join(dual, "household_id", "left")
    return out.select(
        "household_id", "segments", "devices", "has_wifi", "decision_maker_ifa",
        F.coalesce("dual_sim_devices", F.lit(0)).cast("long").alias("dual_sim_devices"),
    )


def device_profile(segments: DataFrame, ages: DataFrame, latest: DataFrame, dual_sim: DataFrame,
                   apps: DataFrame) -> DataFrame:
    """One row per segmented device: sorted segments and valid bands, latest affluence,
    dual-SIM flag and total app activity. Every side is one row per device before joining."""
    seg = segments.where(F.col("ifa").isNotNull()).groupBy("ifa") \
        .agg(F.array_sort(F.collect_set("segment")).alias("segments"))
    bands = ages.where(F.col("label").isin(list(AGE_BANDS))).groupBy("ifa") \
        .agg(F.array_sort(F.collect_set("label")).alias("bands"))
    totals = device_app_totals(apps, by_category=False).withColumnRenamed("brq", "total_brq")
    out = (
        seg.join(bands, "ifa", "left")
        .join(latest.select("ifa", "final_affluence", "final_score"), "ifa", "left")
        .join(dual_sim.select("ifa", "dual_sim"), "ifa", "left")
        .join(totals, "ifa", "left")
    )
    return out.select(
        "ifa", "segments",
        F.coalesce("bands", F.array().cast("array<string>")).alias("bands"),
        "final_affluence", "final_score",
        F.coalesce("dual_sim", F.lit(0)).alias("dual_sim"),
        "total_brq",
    )


def segment_audience_export(dm_rows: DataFrame, segments: Sequence[str] = AUDIENCE_SEGMENTS,
                            role: str = DECISION_MAKER) -> DataFrame:
    """Distinct (segment, device) of one role in the chosen segments, with the number of
    households behind each device and its affluence class."""
    chosen = dm_rows.where(F.col("segment").isin(list(segments)) & (F.col("role") == F.lit(role)))
    return chosen.groupBy("segment", "ifa").agg(
        F.count_distinct("household_id").alias("households"),
        F.max("final_affluence").alias("final_affluence"),
    )
