"""Enrichment of the segmented audience: connection entries, device age, Wi-Fi availability,
latest affluence, decision makers and dual-SIM devices.

Device-level inputs (telco rows, affluence rows) are reduced to one row per device *before*
they meet the segment rows, so a device id shared by many households or carrying many rows
never multiplies work in a join; the remaining joins on ``ifa`` go through
:func:`~hearthscope.operators.skew.salted_join`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import device_age as device_age_expr
from hearthscope.operators.segmentation import SEGMENT_COLUMNS
from hearthscope.operators.skew import salted_join, with_device_columns

DEVICE_COLUMNS = (
    "ifa",
    "month",
    "device_year_released",
    "platform",
    "device_vendor",
    "device_category",
    "device_model",
    "cel_connections_count",
    "wifi_connections_count",
)
ENTRY_FIELDS = ("carrier", "carrier_con_type", "connection_brq", "mcc", "mnc")
AFFLUENCE_COLUMNS = ("ifa", "month", "final_score", "final_affluence", "state_only")
WIFI = "WIFI"
CELLULAR = "CELLULAR"
DECISION_MAKER = "decision_maker"
MEMBER = "member"


def connection_entries(telco: DataFrame) -> DataFrame:
    """One row per connection entry of each telco row, with the device columns repeated.

    Null or empty entry lists give no row; repeated telco rows give repeated entries.
    """
    return telco.select(*DEVICE_COLUMNS, F.inline("status_quintuples"))


CONNECTION_KEYS = (
    "ifa",
    "month",
    "device_year_released",
    "platform",
    "device_vendor",
    "device_category",
    "carrier",
    "carrier_con_type",
)


def weighted_connections(telco: DataFrame) -> DataFrame:
    """Connection entries with additive weights, the input of every connection report.

    One row per entry: the device and entry columns the reports use, ``entries`` (1),
    ``brq`` (the entry's activity), and ``wifi_sum`` / ``cel_sum`` (the row's device counters,
    counted once per entry). :func:`rollup_connections` sums rows with equal keys into the same
    shape, so reports give the same answers on either.
    """
    flat = telco.select(
        "ifa", "month", "device_year_released", "platform", "device_vendor", "device_category",
        "cel_connections_count", "wifi_connections_count", F.inline("status_quintuples"),
    )
    return flat.select(
        *CONNECTION_KEYS,
        F.lit(1).cast("long").alias("entries"),
        F.col("connection_brq").alias("brq"),
        F.col("wifi_connections_count").alias("wifi_sum"),
        F.col("cel_connections_count").alias("cel_sum"),
    )


def rollup_connections(connections: DataFrame, keys: Sequence[str] = CONNECTION_KEYS) -> DataFrame:
    """Sum weighted connection entries with equal keys (per device, month, release text,
    device columns, carrier and type): a much smaller table with the same answers, which a job
    can materialize once and share between reports. ``keys`` may leave out columns that no report
    of the job reads."""
    return connections.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.sum("brq").alias("brq"),
        F.sum("wifi_sum").alias("wifi_sum"),
        F.sum("cel_sum").alias("cel_sum"),
    )


def device_age(telco: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Age in months of each distinct (device, release text), as of ``as_of`` (default today)."""
    pairs = telco.select("ifa", "device_year_released").distinct()
    return pairs.withColumn("device_age", device_age_expr("device_year_released", as_of))


def device_wifi_evidence(connections: DataFrame) -> DataFrame:
    """Per device with connection entries: ``wifi_seen`` is 1 if any entry is exactly ``WIFI``.

    Combined map-side per device.
    """
    is_wifi = F.coalesce(F.col("carrier_con_type") == F.lit(WIFI), F.lit(False))
    return connections.groupBy("ifa").agg(F.max(is_wifi.cast("int")).alias("wifi_seen"))


def household_wifi_flags(segments: DataFrame, connections: DataFrame, hot: DataFrame | None = None,
                         buckets: int = 1, fanout: bool = False, pairs: DataFrame | None = None) -> DataFrame:
    """Add ``has_wifi`` to every segment row.

    A household gets 0 when its segmented devices have connection entries and none of them is
    ``WIFI``; otherwise 1, including households whose devices have no entries. One output row
    per input row, unless ``fanout`` is set: then each row of a household flagged 0 is repeated
    once per joined (segment row, connection entry) pair of that household, reproducing the
    row counts of a flag table joined back without removing duplicates. ``pairs`` is as in
    :func:`enrich_households`.
    """
    if fanout:
        return _wifi_flags_fanned_out(segments, connections, hot, buckets)
    evidence = device_wifi_evidence(connections)
    rows = with_device_columns(segments.select(*SEGMENT_COLUMNS), evidence, hot, buckets, pairs)
    per_household = Window.partitionBy("household_id")
    any_entry = F.max(F.col("wifi_seen").isNotNull().cast("int")).over(per_household)
    any_wifi = F.max(F.coalesce(F.col("wifi_seen"), F.lit(0))).over(per_household)
    has_wifi = F.when((any_entry == 1) & (any_wifi == 0), F.lit(0)).otherwise(F.lit(1))
    return rows.select(*SEGMENT_COLUMNS, has_wifi.alias("has_wifi"))


def _wifi_flags_fanned_out(segments: DataFrame, connections: DataFrame, hot: DataFrame | None,
                           buckets: int) -> DataFrame:
    flags = household_wifi_flags(segments, connections, hot, buckets)
    entries = connections.groupBy("ifa").agg(F.sum("entries").alias("_entries"))
    pairs = salted_join(segments.select("household_id", "ifa"), entries, "ifa", "inner", hot, buckets) \
        .groupBy("household_id").agg(F.sum("_entries").alias("_pairs"))
    joined = flags.join(pairs, "household_id", "left")
    copies = F.when(F.col("has_wifi") == 0, F.col("_pairs")).otherwise(F.lit(1)).cast("int")
    return joined.select(*SEGMENT_COLUMNS, "has_wifi", F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy")) \
        .drop("_copy")


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order``.

    Planned as a window top-1, which Spark pre-filters on the map side before the shuffle, so a
    key with very many rows sends at most one row per input partition across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def affluence_order() -> list[Column]:
    """Preference among a device's affluence records: newest month, then highest score (null
    last), then class and state ascending (null last)."""
    return [
        F.col("month").desc_nulls_last(),
        F.col("final_score").desc_nulls_last(),
        F.col("final_affluence").asc_nulls_last(),
        F.col("state_only").asc_nulls_last(),
    ]


def latest_affluence(affluence: DataFrame) -> DataFrame:
    """Each device's newest monthly affluence record.

    Greatest month first; within it the highest score (null last), then class and state
    ascending (null last). The newest month wins even if its score is null or lower.
    """
    rows = affluence.where(F.col("ifa").isNotNull()).select(*AFFLUENCE_COLUMNS)
    return latest_per_key(rows, "ifa", affluence_order())


def _household_ranking(first: list[Column] | None = None) -> Window:
    """Affluence order within a household: score (high first, null last), then ``ifa``, then
    ``segment``; remaining ties (one device in two versions of a household) fall to size,
    state and member list so the ranking is deterministic."""
    return Window.partitionBy("household_id").orderBy(
        *(first or []),
        F.col("final_score").desc_nulls_last(),
        F.col("ifa").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
        F.col("household_size").asc_nulls_last(),
        F.col("home_state").asc_nulls_last(),
        F.col("household_members").asc_nulls_last(),
    )


def _with_roles(ranked: DataFrame) -> DataFrame:
    is_dm = F.col("affluence_rank") == 1
    wifi = ["has_wifi"] if "has_wifi" in ranked.columns else []
    return ranked.select(
        *SEGMENT_COLUMNS,
        *wifi,
        *AFFLUENCE_COLUMNS[1:],
        "affluence_rank",
        F.when(is_dm, F.lit(1)).otherwise(F.lit(0)).alias("decision_maker"),
        F.when(is_dm, F.lit(DECISION_MAKER)).otherwise(F.lit(MEMBER)).alias("role"),
    )


def decision_makers(wifi_rows: DataFrame, latest: DataFrame, hot: DataFrame | None = None,
                    buckets: int = 1, pairs: DataFrame | None = None) -> DataFrame:
    """Rank each household's segment rows by affluence and name the top one decision maker.

    Rows without a latest affluence record drop out. Ranking spans all segments of the
    household (see :func:`_household_ranking`). ``has_wifi`` is carried along when the input
    has it; reports that only need roles can pass plain segment rows. ``pairs`` is as in
    :func:`enrich_households`.
    """
    known = latest.select(*AFFLUENCE_COLUMNS).withColumn("_scored", F.lit(True))
    scored = with_device_columns(wifi_rows, known, hot, buckets, pairs).where(F.col("_scored"))
    ranked = scored.withColumn("affluence_rank", F.row_number().over(_household_ranking()).cast("int"))
    return _with_roles(ranked)


def enrich_households(segments: DataFrame, connections: DataFrame, latest: DataFrame,
                      hot: DataFrame | None = None, buckets: int = 1, pairs: DataFrame | None = None) -> DataFrame:
    """Segment rows with ``has_wifi`` and, where the device has a latest affluence record, its
    affluence columns and household rank (``_scored`` marks those rows).

    Wi-Fi evidence and latest affluence are both one row per device and already partitioned by
    ``ifa``, so they are combined without a shuffle and reach the segment rows in one join; one
    window over ``household_id`` then yields both the Wi-Fi flag and the ranking. ``pairs`` may list
    the rows' households and devices (see :func:`~hearthscope.operators.skew.with_device_columns`).
    """
    device = device_wifi_evidence(connections).join(
        latest.select(*AFFLUENCE_COLUMNS).withColumn("_scored", F.lit(True)), "ifa", "full")
    rows = with_device_columns(segments.select(*SEGMENT_COLUMNS), device, hot, buckets, pairs)
    scored = F.coalesce(F.col("_scored"), F.lit(False))
    per_household = Window.partitionBy("household_id")
    any_entry = F.max(F.col("wifi_seen").isNotNull().cast("int")).over(per_household)
    any_wifi = F.max(F.coalesce(F.col("wifi_seen"), F.lit(0))).over(per_household)
    has_wifi = F.when((any_entry == 1) & (any_wifi == 0), F.lit(0)).otherwise(F.lit(1))
    rank = F.row_number().over(_household_ranking([scored.desc()]))
    keep = [c for c in rows.columns if c not in ("_scored", "wifi_seen")]
    return rows.select(
        *keep,
        has_wifi.alias("has_wifi"),
        F.when(scored, rank).cast("int").alias("affluence_rank"),
        scored.alias("_scored"),
    )


def wifi_rows_of(enriched: DataFrame) -> DataFrame:
    """The Wi-Fi flags part of :func:`enrich_households` (every segment row)."""
    return enriched.select(*SEGMENT_COLUMNS, "has_wifi")


def decision_maker_rows_of(enriched: DataFrame) -> DataFrame:
    """The decision-maker part of :func:`enrich_households` (rows with affluence)."""
    return _with_roles(enriched.where(F.col("_scored")))


def dual_sim_devices(connections: DataFrame) -> DataFrame:
    """Devices seen on more than one mobile carrier over the whole period.

    ``sims`` counts distinct non-null carriers of ``CELLULAR`` entries (exact text), so a
    carrier switch between months counts. The distinct count is planned as a two-level
    aggregation on (ifa, carrier) then ifa, so a device with many rows is combined map-side.
    """
    cellular = connections.where((F.col("carrier_con_type") == F.lit(CELLULAR)) & F.col("carrier").isNotNull())
    per_device = cellular.groupBy("ifa").agg(F.count_distinct("carrier").alias("sims"))
    return per_device.where(F.col("sims") > 1).withColumn("dual_sim", F.lit(1))
