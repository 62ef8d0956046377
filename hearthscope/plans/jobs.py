"""Batch jobs that write their results.

* :func:`run_segmentation` writes the segment table and reports its four totals.
* :func:`run_deck` materializes the enriched audience once and produces every per-segment
  statistic of the audience deck, one folder per report plus one long table;
  :func:`run_monthly_deck` does so from the stored segment table and chosen months of each feed.
* :func:`run_input_quality` counts failing rows per check and quarantines them.
* :func:`write_targeting_profile`, :func:`export_audience` write the targeting outputs.
* :func:`check_segment_tables` checks written tables and fails the run on any violation.

Stages reused by many reports are cut from their lineage: they are stored in the shared
``spark.checkpoint.dir``, so a lost executor recomputes at most one stage and the reports do not
re-run the segmentation. Household rows are stored as Parquet, of which each report reads the columns
it needs; what reports join by device is checkpointed with one partition per set of devices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.operators import enrichment as en
from hearthscope.operators import profiles as pf
from hearthscope.operators import quality as qa
from hearthscope.operators import reports as rp
from hearthscope.operators import segmentation as sg
from hearthscope.operators.skew import hot_keys, summed_by_device
from hearthscope.plans.audience import Audience
from hearthscope.schemas import SEGMENTS_TABLE
from hearthscope.session import checkpoint_by, stored
from hearthscope.sources.sinks import write_partitioned, write_table


def run_segmentation(spark: SparkSession, data_dir: str, output: str, age_column: str = sg.LABEL) -> dict[str, int]:
    """Segment the households of ``data_dir``, write the table to ``output`` (replacing earlier
    output) and return the four totals, computed from the written table. ``age_column`` chooses the
    column of the age feed that bands are read from."""
    a = Audience(spark, data_dir, age_column=age_column)
    write_table(a.segments, output)
    written = spark.read.parquet(output)
    totals = sg.segment_totals(a.members, written).first()
    return totals.asDict()


# The deck has no report by month.
DECK_CONNECTION_KEYS = tuple(c for c in en.CONNECTION_KEYS if c != "month")


def enrich_once(a: Audience) -> Audience:
    """Store the segment table and the enriched rows built on it, for results that read them several
    times, and return an audience built on both."""
    segments = a.segments if a.has_stored_segments else stored(a.segments, "segments")
    m = Audience(a.spark, a.data_dir, a.as_of, a.skew, segments=segments, months=a.months)
    m.__dict__["enriched"] = stored(m.enriched, "enriched")
    return m


def _by_device(a: Audience, rows: DataFrame, rollup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Checkpoint the rollup of a feed's rows with all rows of a device in one partition."""
    hot = hot_keys(rows, "ifa", a.skew.min_rows, a.skew.max_keys, a.skew.sample)
    return checkpoint_by(summed_by_device(rows, rollup, hot), "ifa")


def materialize(a: Audience) -> Audience:
    """Store the stages the reports share and return an audience built on them. The enriched rows hold
    the whole segment table, which is therefore not stored as well."""
    source = copy(a)
    source.__dict__["connections"] = _by_device(
        a, a.connections, lambda rows: en.rollup_connections(rows, DECK_CONNECTION_KEYS))
    enriched = stored(source.enriched, "enriched")
    m = Audience(a.spark, a.data_dir, a.as_of, a.skew, segments=enriched.select(*sg.SEGMENT_COLUMNS), months=a.months)
    m.__dict__["enriched"] = enriched
    m.__dict__["connections"] = source.connections
    m.__dict__["wifi"] = m.wifi_with_roles
    m.__dict__["roles"] = m.decision_makers
    m.__dict__["apps"] = _by_device(m, m.apps, rp.rollup_apps)
    m.__dict__["dual_sim"] = stored(m.dual_sim, "dual-sim")
    return m


def device_rows(a: Audience) -> tuple[DataFrame, DataFrame]:
    """The ranked rows and the Wi-Fi-flagged rows, each summed up per segment and device."""
    role = F.when(F.col("_scored"), F.when(F.col("affluence_rank") == 1, en.DECISION_MAKER).otherwise(en.MEMBER))
    each = a.enriched.withColumns({"role": role, "device_rows": F.lit(1).cast("long")})
    rows = checkpoint_by(summed_by_device(each, rp.rollup_device_rows, a.hot), "ifa")
    return rows.where(F.col("role").isNotNull()), rows


def deck_reports(a: Audience) -> dict[str, tuple[DataFrame, str | None]]:
    """Every deck statistic as ``name -> (report, dimension column or None)``."""
    wifi, dm, conn, apps = a.wifi, a.decision_makers, a.connections, a.apps
    roles, flags = device_rows(a)
    return {
        "segment_sizes": (sg.segment_sizes(a.segments), None),
        "role_counts": (rp.role_counts(dm), "role"),
        "avg_household_size": (rp.avg_household_size(wifi), None),
        "affluence_distribution": (rp.affluence_distribution(flags, roles), "final_affluence"),
        "top_states": (rp.top_states(flags, dm, hot=a.hot, buckets=a.buckets), "home_state"),
        "known_state_households": (rp.known_state_households(wifi), None),
        "dm_carriers": (rp.dm_carriers(roles, conn), "carrier"),
        "member_carriers": (rp.member_carriers(roles, conn), "carrier"),
        "dual_sim_households": (rp.dual_sim_households(wifi, a.dual_sim, 1, a.hot, a.buckets), None),
        "dm_device_age": (rp.dm_device_age(roles, conn, a.as_of), None),
        "dm_device_categories": (rp.dm_device_categories(roles, conn), "device_category"),
        "dm_device_vendors": (rp.dm_device_vendors(roles, conn), "device_vendor"),
        "dm_platforms": (rp.dm_platforms(roles, conn), "platform"),
        "member_device_age": (rp.member_device_age(roles, conn, a.as_of), None),
        "member_device_categories": (rp.member_device_categories(roles, conn), "device_category"),
        "member_platforms": (rp.member_platforms(roles, conn), "platform"),
        "member_device_vendors": (rp.member_device_vendors(roles, conn), "device_vendor"),
        "dm_top_apps": (rp.dm_top_apps(roles, apps), "app_l1_name"),
        "dm_app_total": (rp.dm_app_total(roles, apps), None),
        "member_top_apps": (rp.member_top_apps(roles, apps), "app_l1_name"),
        "member_app_total": (rp.member_app_total(roles, apps), None),
        "connection_counts": (rp.connection_counts(flags, conn), None),
        "traffic_by_connection_type": (rp.traffic_by_connection_type(flags, conn), "carrier_con_type"),
        "home_isps": (rp.home_isps(flags, conn), "carrier"),
        "no_wifi_connection_types": (rp.no_wifi_connection_types(flags, conn), "carrier_con_type"),
        "no_wifi_reach": (rp.no_wifi_reach(wifi, conn, a.hot, a.buckets), None),
    }


def to_long(name: str, report: DataFrame, dimension: str | None) -> DataFrame:
    """Flatten one report into ``report, segment, dimension, measure, value`` rows."""
    keys = {"segment"} | ({dimension} if dimension else set())
    measures = [c for c in report.columns if c not in keys]
    dim = F.col(dimension).cast("string") if dimension else F.lit(None).cast("string")
    if not measures:
        pairs = F.array(F.struct(F.lit("present").alias("measure"), F.lit(1.0).alias("value")))
    else:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), "segment", dim.alias("dimension"), F.explode(pairs).alias("p")) \
        .select("report", "segment", "dimension", "p.measure", "p.value")


def segment_deck(a: Audience) -> DataFrame:
    """All deck statistics as one long table (see :func:`to_long`)."""
    return _joined(deck_reports(a))


def _joined(reports: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    frames = [to_long(name, df, dim) for name, (df, dim) in reports.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def to_measures(name: str, report: DataFrame, dimension: str | None) -> DataFrame:
    """Flatten one report into ``report, segment, item, measure, total, mean`` rows.

    Counts and sums keep every digit in ``total``; averages stand in ``mean``. A report without a
    measure gives its rows with a null one.
    """
    kinds = {c: kind for c, kind in report.dtypes if c not in ("segment", dimension)}
    entries = [F.struct(
        F.lit(c).cast("string").alias("measure"),
        (F.lit(None) if kind == "double" else F.col(c)).cast("decimal(38,0)").alias("total"),
        (F.col(c) if kind == "double" else F.lit(None)).cast("double").alias("mean"),
    ) for c, kind in kinds.items()]
    nothing = F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("decimal(38,0)").alias("total"),
                       F.lit(None).cast("double").alias("mean"))
    item = F.col(dimension) if dimension else F.lit(None)
    return report.select(F.lit(name).alias("report"), "segment", item.cast("string").alias("item"),
                         F.inline(F.array(*(entries or [nothing]))))


def _write_reports(a: Audience, output: str, left_out: tuple[str, ...] = ()) -> dict[str, tuple[DataFrame, str | None]]:
    """Write every report but those left out to ``output/<report>`` and return them as written."""
    written = {}
    for name, (df, dimension) in deck_reports(a).items():
        if name not in left_out:
            path = write_table(df, f"{output.rstrip('/')}/{name}")
            written[name] = a.spark.read.schema(df.schema).parquet(path), dimension
    return written


def run_deck(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Materialize the enriched audience and write every report to ``output/<report>``, plus
    the long table to ``output/deck``; returns the long table as written."""
    written = _write_reports(materialize(Audience(spark, data_dir)), output)
    write_table(_joined(written), f"{output.rstrip('/')}/deck")
    return spark.read.parquet(f"{output.rstrip('/')}/deck")


def run_monthly_deck(spark: SparkSession, feeds: str, segments: str, months: Mapping[str, Sequence[str]],
                     output: str) -> DataFrame:
    """Every report on the stored segment table ``segments`` and the chosen months of each feed.

    ``feeds`` holds a folder per feed with a folder per month (see
    :func:`~hearthscope.sources.sinks.write_months`); only the months named in ``months`` are
    opened. Reports go to ``output/<report>`` and, as one long table (see :func:`to_measures`), to
    ``output/deck``, which is returned.
    """
    stored = spark.read.schema(SEGMENTS_TABLE).parquet(segments)
    a = materialize(Audience(spark, feeds, segments=stored, months=months))
    written = _write_reports(a, output, left_out=("segment_sizes",))
    rows = [to_measures(name, df, dimension) for name, (df, dimension) in written.items()]
    write_table(reduce(DataFrame.unionByName, rows), f"{output.rstrip('/')}/deck")
    return spark.read.parquet(f"{output.rstrip('/')}/deck")


def run_input_quality(spark: SparkSession, data_dir: str, quarantine: str) -> DataFrame:
    """Count failing rows per (source, check) and write each check's failing rows, unchanged,
    to ``quarantine/<source>/check=<check>`` (one scan per source). A missing required input
    column stops the run."""
    a = Audience(spark, data_dir)
    tables = {"households": a.households, "ages": a.ages, "telco": a.telco, "affluence": a.affluence,
              "app_usage": a.apps}
    for source in qa.quality_checks():
        write_partitioned(qa.tag_failures(tables[source], source), f"{quarantine.rstrip('/')}/{source}", ["check"])
    return qa.input_quality_report(tables)


def write_targeting_profile(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the household targeting profile as Parquet, replacing earlier output."""
    a = Audience(spark, data_dir)
    write_table(pf.household_targeting_profile(a.wifi_with_roles, a.decision_makers, a.dual_sim, a.hot, a.buckets),
                output)
    return spark.read.parquet(output)


def export_audience(spark: SparkSession, data_dir: str, output: str,
                    segments=pf.AUDIENCE_SEGMENTS) -> DataFrame:
    """Write the decision-maker audience of ``segments`` with one folder per segment."""
    a = Audience(spark, data_dir)
    write_partitioned(pf.segment_audience_export(a.roles, segments), output, ["segment"])
    return spark.read.parquet(output)


def check_segment_tables(spark: SparkSession, data_dir: str, segments_path: str) -> DataFrame:
    """Check a written segment table and the stages built on it; raise on any violation."""
    written = spark.read.parquet(segments_path)
    a = Audience(spark, data_dir, segments=written)
    checks = qa.segment_table_checks(written, a.decision_makers, a.wifi_with_roles, a.connections, a.hot, a.buckets)
    return qa.assert_checks_pass(checks)


__all__ = [
    "check_segment_tables",
    "deck_reports",
    "export_audience",
    "materialize",
    "run_deck",
    "run_input_quality",
    "run_monthly_deck",
    "run_segmentation",
    "segment_deck",
    "to_long",
    "to_measures",
    "write_targeting_profile",
]
