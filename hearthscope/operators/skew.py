"""Joins that stay balanced when one key holds a large share of the rows.

Device ids are skewed: a placeholder id (all zeros) can be listed in a large share of
households and carry a large share of the activity rows. A plain shuffle join sends every row
of such a key to one task. :func:`hot_keys` finds the heavy keys from a seeded sample of the
rows (so finding them costs a small fraction of a full count, and a retried task sees the same
sample), keeping at most ``max_keys`` of them so the set has a proven size bound and can be
broadcast. Missing a borderline key only costs balance, never correctness.
:func:`salted_join` then spreads each hot key's rows over ``buckets`` tasks and replicates
only the other side's rows of those keys; cold keys join as usual.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthscope.functions.columns import sql_name
from hearthscope.session import (
    HOT_KEY_ROWS_CONF,
    HOT_KEY_ROWS_DEFAULT,
    HOT_KEY_SAMPLE_CONF,
    HOT_KEY_SAMPLE_DEFAULT,
    SALT_BUCKETS_CONF,
    SALT_BUCKETS_DEFAULT,
    float_conf,
    int_conf,
)

SALT = "_salt"
_HOT = "_hot"
_OWN = "_own"
MAX_HOT_KEYS = 10_000


class SkewSettings:
    """Thresholds for hot-key handling, read from the session configuration."""

    def __init__(self, min_rows: int = HOT_KEY_ROWS_DEFAULT, buckets: int = SALT_BUCKETS_DEFAULT,
                 max_keys: int = MAX_HOT_KEYS, sample: float = HOT_KEY_SAMPLE_DEFAULT):
        self.min_rows = min_rows
        self.buckets = buckets
        self.max_keys = max_keys
        self.sample = sample

    @classmethod
    def from_session(cls, spark: SparkSession) -> SkewSettings:
        return cls(int_conf(spark, HOT_KEY_ROWS_CONF, HOT_KEY_ROWS_DEFAULT),
                   int_conf(spark, SALT_BUCKETS_CONF, SALT_BUCKETS_DEFAULT),
                   sample=float_conf(spark, HOT_KEY_SAMPLE_CONF, HOT_KEY_SAMPLE_DEFAULT))


def hot_keys(df: DataFrame, key: str, min_rows: int, max_keys: int = MAX_HOT_KEYS,
             sample: float = 1.0, seed: int = 17) -> DataFrame:
    """Keys with about ``min_rows`` rows or more in ``df``, the heaviest ``max_keys`` of them.

    With ``sample`` below 1 the rows are Bernoulli-sampled with a fixed seed and a key counts
    as hot when its sampled count reaches ``min_rows x sample``. The result has at most
    ``max_keys`` rows, so broadcasting it is safe at any input size; keys beyond the cap take
    the ordinary join path (adaptive skew handling still applies).
    """
    rows = df.select(key).where(F.col(key).isNotNull())
    if sample < 1.0:
        rows = rows.sample(fraction=sample, seed=seed)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") >= F.lit(max(1.0, min_rows * min(sample, 1.0))))
    return heavy.orderBy(F.col("_rows").desc(), F.col(key)).limit(max_keys).select(key)


def salted_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner", hot: DataFrame | None = None,
                buckets: int = SALT_BUCKETS_DEFAULT) -> DataFrame:
    """Equi-join ``big`` to ``other`` on ``key``, splitting the hot keys of ``big``.

    ``how`` is a join type that keeps ``big`` on the left (inner, left, left_semi, left_anti).
    Rows of ``big`` with a hot key get a deterministic salt from a hash of the row (so a task
    retried after an executor loss sees the same split); ``other``'s rows of hot keys are
    replicated once per salt. Rows without a key match nothing and are spread the same way. The result equals ``big.join(other, key, how)``.
    """
    if hot is None:
        return big.join(other, key, how)
    flags = F.broadcast(hot.select(key).distinct().withColumn(_HOT, F.lit(True)))
    row = ", ".join(sql_name(c) for c in big.columns)
    salt = F.expr(f"CAST(CASE WHEN {_HOT} OR {sql_name(key)} IS NULL THEN pmod(xxhash64({row}), {int(buckets)}) ELSE 0 END AS INT)")
    salted_big = big.join(flags, key, "left").withColumn(SALT, salt).drop(_HOT)
    fan = F.expr(f"explode(CASE WHEN {_HOT} THEN sequence(0, {int(buckets) - 1}) ELSE array(0) END)")
    salted_other = other.join(flags, key, "left").withColumn(SALT, fan).drop(_HOT)
    return salted_big.join(salted_other, [key, SALT], how).drop(SALT)


def summed_by_device(rows: DataFrame, rollup: Callable[[DataFrame], DataFrame], hot: DataFrame) -> DataFrame:
    """``rollup(rows)`` after a single shuffle, with all rows of a device in one partition.

    ``rollup`` groups rows by ``ifa`` and other columns, and must accept its own result as input. A
    plain one is partitioned by all of its columns and has to travel again to be joined by device.
    Here each device's rows travel as one list, which carries the long id once; those of ``hot``
    devices are rolled up first, so no list grows with them. Rows without an id are left out.
    """
    heavy = F.broadcast(hot)
    heavy_rows = rollup(rows.join(heavy, "ifa", "left_semi"))
    others = rows.where(F.col("ifa").isNotNull()).join(heavy, "ifa", "left_anti").select(*heavy_rows.columns)
    values = [c for c in heavy_rows.columns if c != "ifa"]
    lists = others.unionByName(heavy_rows).groupBy("ifa").agg(F.collect_list(F.struct(*values)).alias("_rows"))
    return rollup(lists.select("ifa", F.inline("_rows")))


def with_device_columns(rows: DataFrame, devices: DataFrame, hot: DataFrame | None = None,
                        buckets: int = SALT_BUCKETS_DEFAULT, pairs: DataFrame | None = None) -> DataFrame:
    """Left join of ``devices`` (one row per ``ifa``) to household rows, which stay with their household.

    Household rows repeat the whole member list, so only their (household, device) pairs travel to the
    devices and bring back what is found. The rows themselves are shuffled by ``household_id`` alone,
    where the equal lists of a household lie side by side and compress well; windows over
    ``household_id`` then need no further shuffle. ``pairs`` may give the pairs from a cheaper source
    than ``rows``, with pairs that ``rows`` lacks.
    """
    keys = ["household_id", "ifa"]
    found = salted_join((rows if pairs is None else pairs).select(*keys), devices, "ifa", "inner", hot, buckets)
    both = rows.withColumn(_OWN, F.lit(True)).unionByName(found.withColumn(_OWN, F.lit(False)), allowMissingColumns=True)
    pair = Window.partitionBy(*keys)
    brought = {c: F.max(c).over(pair) for c in devices.columns if c != "ifa"}
    return both.repartition("household_id").withColumns(brought).where(F.col(_OWN)).drop(_OWN)
