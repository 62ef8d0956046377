"""Per-segment audience reports.

Each report returns every segment at once with ``segment`` as its first column, instead of one
filtered query per segment. Connection reports read weighted connection entries
(:func:`~hearthscope.operators.enrichment.weighted_connections`, or their rollup), so a job can
materialize that table once for all of them. Device-level inputs are first reduced per ``ifa``
(distinct values for distinct-device counts; entry counts and sums for row-weighted measures),
and segment rows
are reduced per (segment, ifa) with their multiplicity, so every join on ``ifa`` is at most
one-to-few and sums stay exact: a measure over all (segment row, entry) pairs equals
``sum(rows x per-device total)``.

Reports that give one row per segment start from the fixed list of seven segments, so a segment
with no rows still appears (with 0 or null).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import device_age as device_age_expr
from hearthscope.functions.columns import to_whole_decimal
from hearthscope.operators.enrichment import CELLULAR, DECISION_MAKER, MEMBER, WIFI
from hearthscope.operators.segmentation import SEGMENTS
from hearthscope.operators.skew import salted_join

TOP_K = 20


# ---------------------------------------------------------------- helpers

def segment_list(df: DataFrame) -> DataFrame:
    """The seven segments as a one-column table (a fixed seven-row relation)."""
    return df.sparkSession.createDataFrame([(s,) for s in SEGMENTS], "segment string")


def per_segment(df: DataFrame, result: DataFrame, zero_fill: dict[str, int] | None = None) -> DataFrame:
    """One row for each of the seven segments; segments absent from ``result`` get nulls or
    the ``zero_fill`` values."""
    out = segment_list(df).join(F.broadcast(result), "segment", "left")
    return out.fillna(zero_fill) if zero_fill else out


def top_per_segment(df: DataFrame, measure: str, key: str, k: int = TOP_K) -> DataFrame:
    """Keep the ``k`` rows with the largest ``measure`` per segment (null last), ties by ``key``
    ascending, null last."""
    w = Window.partitionBy("segment").orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def rows_of_role(rows: DataFrame, role: str | None) -> DataFrame:
    return rows if role is None else rows.where(F.col("role") == F.lit(role))


def segment_devices(rows: DataFrame) -> DataFrame:
    """Distinct (segment, ifa) of segment rows, null ``ifa`` left out."""
    return rows.where(F.col("ifa").isNotNull()).select("segment", "ifa").distinct()


def segment_device_rows(rows: DataFrame) -> DataFrame:
    """(segment, ifa, n): how many segment rows each device has in each segment. ``rows`` are segment
    rows or their rollup (:func:`rollup_device_rows`)."""
    n = F.sum("device_rows") if "device_rows" in rows.columns else F.count(F.lit(1))
    return rows.where(F.col("ifa").isNotNull()).groupBy("segment", "ifa").agg(n.alias("n"))


def rollup_device_rows(rows: DataFrame) -> DataFrame:
    """Count segment rows with equal segment, device, role, Wi-Fi flag and affluence class in
    ``device_rows``: the input of every report that joins devices, which gives the same answers on it.
    ``rows`` may be such counts themselves."""
    n = F.sum("device_rows") if "device_rows" in rows.columns else F.count(F.lit(1))
    return rows.where(F.col("ifa").isNotNull()).groupBy("segment", "ifa", "role", "has_wifi", "final_affluence") \
        .agg(n.alias("device_rows"))


def entry_values(connections: DataFrame, field: str, con_type: str | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (ifa, ``extra`` columns, value of ``field``) over connection entries, optionally
    of one exact connection type; a null value is kept as a value."""
    rows = connections
    if con_type is not None:
        rows = rows.where(F.col("carrier_con_type") == F.lit(con_type))
    return rows.select("ifa", *extra, field).distinct()


def device_attribute(connections: DataFrame, column: str) -> DataFrame:
    """Distinct (ifa, device column) over devices' connection entries."""
    return connections.select("ifa", column).distinct()


def device_attribute_entries(connections: DataFrame, column: str) -> DataFrame:
    """(ifa, device column, entries): number of connection entries per device and value."""
    return connections.groupBy("ifa", column).agg(F.sum("entries").alias("entries"))


def device_age_totals(connections: DataFrame, as_of: dt.date | str | Column | None) -> DataFrame:
    """(ifa, age_sum, age_n): device age summed over a device's connection entries (null ages
    skipped) and the number of entries with an age."""
    age = device_age_expr("device_year_released", as_of)
    n = F.col("entries")
    return connections.groupBy("ifa").agg(
        F.sum(F.when(age.isNotNull(), age * n)).alias("age_sum"),
        F.sum(F.when(age.isNotNull(), n)).alias("age_n"),
    )


def device_app_totals(apps: DataFrame, by_category: bool = True) -> DataFrame:
    """Sum of ``brq_count`` per device (and app category), nulls skipped, null if all null.

    All deliveries count; the sum is combined map-side, so a device with a large share of the
    activity rows is reduced before the shuffle.
    """
    keys = ["ifa", "app_l1_name"] if by_category else ["ifa"]
    return apps.groupBy(*keys).agg(F.sum("brq_count").alias("brq"))


def rollup_apps(apps: DataFrame) -> DataFrame:
    """App activity summed per device and category, in the columns of the feed that reports read."""
    return device_app_totals(apps).withColumnRenamed("brq", "brq_count")


# ---------------------------------------------------------------- reports

def role_counts(dm_rows: DataFrame) -> DataFrame:
    """Distinct households and devices per (segment, role)."""
    return dm_rows.groupBy("segment", "role").agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("ifa").alias("devices"),
    )


def avg_household_size(wifi_rows: DataFrame) -> DataFrame:
    """Mean ``household_size`` over each segment's rows (a household weighs once per row)."""
    result = wifi_rows.groupBy("segment").agg(F.avg("household_size").alias("avg_size"))
    return per_segment(wifi_rows, result)


def affluence_distribution(wifi_rows: DataFrame, dm_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Distinct segment devices per latest affluence class, the ``k`` largest per segment."""
    classes = dm_rows.select("ifa", "final_affluence").distinct()
    joined = segment_devices(wifi_rows).join(classes, "ifa")
    counts = joined.groupBy("segment", "final_affluence").agg(F.count(F.lit(1)).alias("devices"))
    return top_per_segment(counts, "devices", "final_affluence", k)


def top_states(wifi_rows: DataFrame, dm_rows: DataFrame, k: int = TOP_K, hot: DataFrame | None = None,
               buckets: int = 1) -> DataFrame:
    """Households per state reached through each segment's devices that have affluence.

    The household and state come from the ranked rows of any segment, so a shared device
    brings in its other households.
    """
    # No duplicate removal before the join: the distinct count below removes repeats, and the
    # join is salted on the heavy device ids instead.
    reached = dm_rows.select("ifa", "household_id", "home_state")
    joined = salted_join(reached, segment_devices(wifi_rows), "ifa", "inner", hot, buckets)
    counts = joined.groupBy("segment", "home_state").agg(F.count_distinct("household_id").alias("households"))
    return top_per_segment(counts, "households", "home_state", k)


def known_state_households(wifi_rows: DataFrame) -> DataFrame:
    """Distinct households per segment whose state is neither null nor the text ``None``."""
    known = wifi_rows.where(F.col("home_state") != F.lit("None"))
    result = known.groupBy("segment").agg(F.count_distinct("household_id").alias("households"))
    return per_segment(wifi_rows, result, {"households": 0})


def carriers_by_role(dm_rows: DataFrame, connections: DataFrame, role: str, k: int = TOP_K) -> DataFrame:
    """Distinct devices per mobile carrier (``CELLULAR`` entries) for one role, top ``k``."""
    devices = segment_devices(rows_of_role(dm_rows, role))
    joined = devices.join(entry_values(connections, "carrier", CELLULAR), "ifa")
    counts = joined.groupBy("segment", "carrier").agg(F.count(F.lit(1)).alias("devices"))
    return top_per_segment(counts, "devices", "carrier", k)


def dm_carriers(dm_rows: DataFrame, connections: DataFrame, k: int = TOP_K) -> DataFrame:
    return carriers_by_role(dm_rows, connections, DECISION_MAKER, k)


def member_carriers(dm_rows: DataFrame, connections: DataFrame, k: int = TOP_K) -> DataFrame:
    return carriers_by_role(dm_rows, connections, MEMBER, k)


def dual_sim_households(wifi_rows: DataFrame, dual_sim: DataFrame, min_devices: int = 1,
                        hot: DataFrame | None = None, buckets: int = 1) -> DataFrame:
    """Households per segment with at least ``min_devices`` rows whose device is dual-SIM."""
    rows = wifi_rows.select("segment", "household_id", "ifa")
    matched = salted_join(rows, dual_sim.select("ifa"), "ifa", "left_semi", hot, buckets)
    per_household = matched.groupBy("segment", "household_id").agg(F.count(F.lit(1)).alias("_n"))
    qualifying = per_household.where(F.col("_n") >= F.lit(min_devices))
    result = qualifying.groupBy("segment").agg(F.count(F.lit(1)).alias("households"))
    return per_segment(wifi_rows, result, {"households": 0})


def device_age_by_role(dm_rows: DataFrame, connections: DataFrame, role: str,
                       as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Mean device age over all (role row, connection entry) pairs per segment."""
    rows = segment_device_rows(rows_of_role(dm_rows, role))
    joined = rows.join(device_age_totals(connections, as_of), "ifa")
    result = joined.groupBy("segment").agg(
        (F.sum(F.col("n") * F.col("age_sum")) / F.sum(F.col("n") * F.col("age_n"))).alias("avg_device_age")
    )
    return per_segment(dm_rows, result)


def dm_device_age(dm_rows: DataFrame, connections: DataFrame, as_of=None) -> DataFrame:
    return device_age_by_role(dm_rows, connections, DECISION_MAKER, as_of)


def member_device_age(dm_rows: DataFrame, connections: DataFrame, as_of=None) -> DataFrame:
    return device_age_by_role(dm_rows, connections, MEMBER, as_of)


def devices_by_attribute(dm_rows: DataFrame, connections: DataFrame, role: str, column: str,
                         k: int | None = None) -> DataFrame:
    """Distinct devices of a role per device column value (null a group); top ``k`` if given."""
    devices = segment_devices(rows_of_role(dm_rows, role))
    joined = devices.join(device_attribute(connections, column), "ifa")
    counts = joined.groupBy("segment", column).agg(F.count(F.lit(1)).alias("devices"))
    return top_per_segment(counts, "devices", column, k) if k else counts


def entries_by_attribute(dm_rows: DataFrame, connections: DataFrame, role: str, column: str,
                         k: int | None = None) -> DataFrame:
    """Joined (role row, connection entry) pairs per device column value; top ``k`` if given."""
    rows = segment_device_rows(rows_of_role(dm_rows, role))
    joined = rows.join(device_attribute_entries(connections, column), "ifa")
    counts = joined.groupBy("segment", column).agg(F.sum(F.col("n") * F.col("entries")).alias("connection_rows"))
    return top_per_segment(counts, "connection_rows", column, k) if k else counts


def dm_device_categories(dm_rows, connections):
    return devices_by_attribute(dm_rows, connections, DECISION_MAKER, "device_category")


def dm_device_vendors(dm_rows, connections, k: int = TOP_K):
    return devices_by_attribute(dm_rows, connections, DECISION_MAKER, "device_vendor", k)


def dm_platforms(dm_rows, connections):
    return devices_by_attribute(dm_rows, connections, DECISION_MAKER, "platform")


def member_device_categories(dm_rows, connections):
    return entries_by_attribute(dm_rows, connections, MEMBER, "device_category")


def member_platforms(dm_rows, connections):
    return entries_by_attribute(dm_rows, connections, MEMBER, "platform")


def member_device_vendors(dm_rows, connections, k: int = TOP_K):
    return entries_by_attribute(dm_rows, connections, MEMBER, "device_vendor", k)


def top_apps_by_role(dm_rows: DataFrame, apps: DataFrame, role: str, k: int = TOP_K) -> DataFrame:
    """App categories by total ``brq_count`` over (role row, app row) pairs, top ``k``."""
    rows = segment_device_rows(rows_of_role(dm_rows, role))
    joined = rows.join(device_app_totals(apps), "ifa")
    sums = joined.groupBy("segment", "app_l1_name").agg(F.sum(F.col("n") * F.col("brq")).alias("sum_brq"))
    return top_per_segment(sums, "sum_brq", "app_l1_name", k)


def app_total_by_role(dm_rows: DataFrame, apps: DataFrame, role: str) -> DataFrame:
    """Total ``brq_count`` over (role row, app row) pairs per segment, all categories."""
    rows = segment_device_rows(rows_of_role(dm_rows, role))
    joined = rows.join(device_app_totals(apps, by_category=False), "ifa")
    result = joined.groupBy("segment").agg(F.sum(F.col("n") * F.col("brq")).alias("sum_brq"))
    return per_segment(dm_rows, result)


def dm_top_apps(dm_rows, apps, k: int = TOP_K):
    return top_apps_by_role(dm_rows, apps, DECISION_MAKER, k)


def member_top_apps(dm_rows, apps, k: int = TOP_K):
    return top_apps_by_role(dm_rows, apps, MEMBER, k)


def dm_app_total(dm_rows, apps):
    return app_total_by_role(dm_rows, apps, DECISION_MAKER)


def member_app_total(dm_rows, apps):
    return app_total_by_role(dm_rows, apps, MEMBER)


def connection_counts(wifi_rows: DataFrame, connections: DataFrame) -> DataFrame:
    """Device counters summed once per (segment row, connection entry) pair."""
    counters = connections.groupBy("ifa").agg(
        F.sum("wifi_sum").alias("wifi_sum"),
        F.sum("cel_sum").alias("cel_sum"),
    )
    joined = segment_device_rows(wifi_rows).join(counters, "ifa")
    result = joined.groupBy("segment").agg(
        F.sum(F.col("n") * F.col("wifi_sum")).alias("wifi_connections_count"),
        F.sum(F.col("n") * F.col("cel_sum")).alias("cel_connections_count"),
    )
    return per_segment(wifi_rows, result)


def traffic_by_connection_type(wifi_rows: DataFrame, connections: DataFrame) -> DataFrame:
    """Total ``connection_brq`` per segment and connection type, as a whole ``decimal(20,0)``."""
    per_device = connections.groupBy("ifa", "carrier_con_type").agg(F.sum("brq").alias("brq"))
    joined = segment_device_rows(wifi_rows).join(per_device, "ifa")
    sums = joined.groupBy("segment", "carrier_con_type").agg(F.sum(F.col("n") * F.col("brq")).alias("_sum"))
    return sums.select("segment", "carrier_con_type", to_whole_decimal("_sum").alias("sum_brq"))


def home_isps(wifi_rows: DataFrame, connections: DataFrame, k: int = TOP_K) -> DataFrame:
    """Distinct devices per home internet provider (carrier of ``WIFI`` entries), top ``k``."""
    joined = segment_devices(wifi_rows).join(entry_values(connections, "carrier", WIFI), "ifa")
    counts = joined.groupBy("segment", "carrier").agg(F.count(F.lit(1)).alias("devices"))
    return top_per_segment(counts, "devices", "carrier", k)


def no_wifi_connection_types(wifi_rows: DataFrame, connections: DataFrame) -> DataFrame:
    """Distinct connection types seen on devices of households flagged ``has_wifi = 0``."""
    devices = segment_devices(wifi_rows.where(F.col("has_wifi") == 0))
    joined = devices.join(entry_values(connections, "carrier_con_type"), "ifa")
    return joined.select("segment", "carrier_con_type").distinct()


def no_wifi_reach(wifi_rows: DataFrame, connections: DataFrame, hot: DataFrame | None = None,
                  buckets: int = 1) -> DataFrame:
    """Distinct devices and households per segment without Wi-Fi, counting only devices that
    have connection entries."""
    with_entries = connections.select("ifa").distinct()
    rows = wifi_rows.where(F.col("has_wifi") == 0).select("segment", "household_id", "ifa")
    seen = salted_join(rows, with_entries, "ifa", "left_semi", hot, buckets)
    result = seen.groupBy("segment").agg(
        F.count_distinct("ifa").alias("devices"),
        F.count_distinct("household_id").alias("households"),
    )
    return per_segment(wifi_rows, result, {"devices": 0, "households": 0})
