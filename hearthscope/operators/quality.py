"""Input and output checks: snapshot inventory, late arrivals, input quality (with quarantine
of failing rows) and the laws the written segment tables must satisfy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.columns import AGE_BANDS, delay_days, is_late
from hearthscope.functions.columns import device_age as device_age_expr
from hearthscope.operators.enrichment import WIFI, device_wifi_evidence
from hearthscope.operators.segmentation import FAMILY_SEGMENTS, SEGMENT_COLUMNS, SEGMENTS
from hearthscope.operators.skew import salted_join


def snapshot_inventory(ages: DataFrame, telco: DataFrame, affluence: DataFrame, apps: DataFrame) -> DataFrame:
    """Rows and distinct devices per source and period (month text, or run date for ages)."""
    parts = [
        ages.select(F.lit("ages").alias("source"), F.date_format("run_date", "yyyy-MM-dd").alias("period"), "ifa"),
        telco.select(F.lit("telco").alias("source"), F.col("month").alias("period"), "ifa"),
        affluence.select(F.lit("affluence").alias("source"), F.col("month").alias("period"), "ifa"),
        apps.select(F.lit("app_usage").alias("source"), F.col("month").alias("period"), "ifa"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return rows.groupBy("source", "period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ifa").alias("devices"),
    )


def late_arrivals_report(telco: DataFrame, apps: DataFrame, days: int = 30) -> DataFrame:
    """Per feed and month: rows, rows that arrived more than ``days`` days after the month
    ended, and the largest delay in whole days."""
    def feed(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("source"), "month",
            is_late("received_at", "month", days).alias("_late"),
            delay_days("received_at", "month").alias("_delay"),
        )

    rows = feed(telco, "telco").unionByName(feed(apps, "app_usage"))
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    )


def _not_in(c: Column, values) -> Column:
    return c.isNull() | ~c.isin(list(values))


def quality_checks() -> dict[str, dict[str, Column]]:
    """Per source, each check's failing-row predicate (true means the row breaks the check)."""
    entries = F.col("status_quintuples")
    return {
        "households": {
            "size_out_of_range": F.coalesce(~F.col("household_size").between(1, 9), F.lit(True)),
            "no_members": F.col("household_members").isNull() | (F.size("household_members") == 0),
            "size_mismatch": F.col("household_members").isNotNull() & F.col("household_size").isNotNull()
            & (F.size("household_members") != F.col("household_size")),
            "state_unknown": F.coalesce(F.col("home_state") == F.lit("None"), F.lit(True)),
        },
        "ages": {
            "bad_label": _not_in(F.col("label"), AGE_BANDS),
        },
        "telco": {
            "bad_release": device_age_expr("device_year_released").isNull(),
            "no_entries": entries.isNull() | (F.size(entries) == 0),
            "bad_connection_type": F.coalesce(
                F.exists(entries, lambda e: _not_in(e["carrier_con_type"], ("CELLULAR", WIFI))), F.lit(False)),
        },
        "affluence": {
            "no_score": F.col("final_score").isNull(),
        },
        "app_usage": {
            "bad_count": F.coalesce(F.col("brq_count") < 0, F.lit(True)),
            "no_category": F.col("app_l1_name").isNull(),
        },
    }


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing and total rows per (source, check); every check of every given source appears.

    Each source is scanned once: all of its checks are counted in a single aggregation.
    """
    out = None
    for source, checks in quality_checks().items():
        if source not in tables:
            continue
        counts = tables[source].agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(pred).alias(name) for name, pred in checks.items()],
        )
        stacked = counts.select(
            F.lit(source).alias("source"),
            F.explode(F.array(*[
                F.struct(F.lit(name).alias("check"), F.col(name).alias("failing")) for name in checks
            ])).alias("c"),
            "total",
        ).select("source", "c.check", "c.failing", "total")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def failing_rows(df: DataFrame, source: str, check: str) -> DataFrame:
    """Rows of ``source`` that break ``check``, unchanged."""
    return df.where(quality_checks()[source][check])


def tag_failures(df: DataFrame, source: str) -> DataFrame:
    """Every row of ``source`` once per check it breaks, with the check's name in ``check``.

    Lets one scan of a source feed the quarantine folders of all of its checks.
    """
    checks = quality_checks()[source]
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in checks.items()])
    return df.select("*", F.explode(F.array_compact(names)).alias("check"))


def segment_table_checks(segments: DataFrame, dm_rows: DataFrame, wifi_rows: DataFrame,
                         connections: DataFrame, hot: DataFrame | None = None, buckets: int = 1) -> DataFrame:
    """Violations per law of the segment, Wi-Fi and decision-maker tables (0 when it holds)."""
    seg = segments.select(*SEGMENT_COLUMNS)
    # shuffled by household, where equal member lists lie side by side and compress
    duplicates = seg.repartition("household_id").groupBy(*SEGMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    out_of_range = seg.agg(F.count_if(F.coalesce(~F.col("household_size").between(1, 9), F.lit(True))).alias("v"))
    unknown = seg.agg(F.count_if(_not_in(F.col("segment"), SEGMENTS)).alias("v"))
    family_ids = seg.where(F.col("segment").isin(list(FAMILY_SEGMENTS))).groupBy("household_id") \
        .agg(F.count_distinct("segment").alias("k")).where(F.col("k") > 1).select("household_id")
    overlap = seg.join(family_ids, "household_id", "left_semi").agg(F.count(F.lit(1)).alias("v"))
    dm_count = dm_rows.groupBy("household_id").agg(F.sum("decision_maker").alias("k")) \
        .agg(F.count_if(F.col("k") != 1).alias("v"))
    wifi_households = salted_join(wifi_rows, device_wifi_evidence(connections).where(F.col("wifi_seen") == 1), "ifa", "left_semi",
                                  hot, buckets) \
        .select("household_id").distinct()
    contradiction = wifi_rows.where(F.col("has_wifi") == 0).join(wifi_households, "household_id", "left_semi") \
        .agg(F.count(F.lit(1)).alias("v"))
    checks = [
        ("duplicate_rows", duplicates),
        ("size_out_of_range", out_of_range),
        ("family_overlap", overlap),
        ("unknown_segment", unknown),
        ("decision_maker_count", dm_count),
        ("wifi_contradiction", contradiction),
    ]
    frames = [df.select(F.lit(name).alias("check"), F.col("v").cast("long").alias("violations")) for name, df in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class CheckFailed(RuntimeError):
    """A law of the segment tables does not hold."""


def assert_checks_pass(checks: DataFrame) -> DataFrame:
    """Raise :class:`CheckFailed` when any check has violations; the table is six rows."""
    failed = [(r["check"], r["violations"]) for r in checks.where(F.col("violations") > 0).collect()]
    if failed:
        raise CheckFailed("segment table checks failed: " + ", ".join(f"{c}={v}" for c, v in failed))
    return checks
