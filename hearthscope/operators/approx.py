"""Approximate sizing for quick answers at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) per group, which needs no shuffle
of the counted values. Groups whose estimate is small are recounted exactly, restricted to
their own rows, so small counts are exact while large ones stay within the sketch's error.

Quartiles of device age are computed from the weighted distribution of distinct ages (ages are
whole months plus a fixed fraction, so a segment has few distinct values): each returned value
occurs in the data and sits at the nearest rank to its target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import device_age as device_age_expr

# Relative standard deviation of the sketches: a 5% bound is five standard deviations.
SKETCH_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 200


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str,
                    rsd: float = SKETCH_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct non-null ``value`` per group of ``keys``; exact for small groups."""
    keys = list(keys)
    estimate = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = estimate.where(F.col("_est") < F.lit(exact_below)).select(*keys)
    rows = df.select(*keys, value)
    in_small = rows.join(small, _null_safe_on(rows, small, keys), "left_semi")
    exact = in_small.groupBy(*keys).agg(F.count_distinct(value).alias("_exact"))
    joined = estimate.join(exact, _null_safe_on(estimate, exact, keys), "left")
    return joined.select(
        *[estimate[k] for k in keys],
        F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(name),
    )


def approx_segment_sizes(segments: DataFrame) -> DataFrame:
    """Estimated distinct households and devices per segment."""
    households = approx_distinct(segments, ["segment"], "household_id", "households")
    devices = approx_distinct(segments, ["segment"], "ifa", "devices")
    return households.join(devices, "segment")


def approx_reach(pairs: DataFrame, key: str) -> DataFrame:
    """Estimated distinct devices per (segment, ``key``) over joined pairs."""
    return approx_distinct(pairs, ["segment", key], "ifa", "devices")


def device_age_quartiles(segments: DataFrame, connections: DataFrame,
                         as_of: dt.date | str | Column | None = None,
                         quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Quartiles of device age over all (segment row, connection entry) pairs per segment.

    Pairs are never built: segment rows are counted per (segment, device), entries per
    (device, age), and their products give the weight of each (segment, age). A running sum over
    the distinct ages of a segment then locates each quantile's rank.
    """
    rows = segments.where(F.col("ifa").isNotNull()).groupBy("segment", "ifa").agg(F.count(F.lit(1)).alias("n"))
    age = device_age_expr("device_year_released", as_of)
    ages = connections.select("ifa", age.alias("age"), F.col("entries").alias("m")) \
        .where(F.col("age").isNotNull()).groupBy("ifa", "age").agg(F.sum("m").alias("m"))
    weights = rows.join(ages, "ifa").groupBy("segment", "age").agg(F.sum(F.col("n") * F.col("m")).alias("w"))
    running = Window.partitionBy("segment").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("segment")
    cum = weights.select("segment", "age", F.sum("w").over(running).alias("cum"), F.sum("w").over(total).alias("total"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    # Nearest rank: the first age whose running count reaches q x total - 1/2, so the share of
    # values at or below the answer is as close to q as the data allows.
    return cum.groupBy("segment").agg(*[
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total") - F.lit(0.5), F.col("age"))).alias(n)
        for q, n in zip(quantiles, names)
    ])
