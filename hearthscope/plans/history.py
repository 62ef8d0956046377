"""The stored history of household segments, to which monthly snapshots are added.

Below the table's folder, ``membership/snapshot=<s>`` keeps which household was in which segment,
and ``runs/snapshot=<s>`` the runs that reach that snapshot and those that it ended. A new snapshot
reads only the runs that reached the one before it, so adding a month costs as much as its
households, not as the history. Loading a snapshot again writes the same folders again. One that
comes late, between others, is put in its place and the later ones are worked out anew from their
stored membership; a load that was stopped is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.operators.history import MEMBERSHIP, RUNS, next_runs, snapshot_segments
from hearthscope.operators.skew import SkewSettings
from hearthscope.sources.sinks import write_partitioned, write_table
from hearthscope.sources.tables import read_written


def _membership(spark: SparkSession, table: str) -> DataFrame:
    return read_written(spark, f"{table}/membership", f"{MEMBERSHIP}, snapshot string")


def _runs(spark: SparkSession, table: str) -> DataFrame:
    return read_written(spark, f"{table}/runs", f"{RUNS}, snapshot string, ended boolean")


def _timeline(rows: DataFrame) -> list[str]:
    """The loaded snapshots in order: one value per month, known from the names of the folders."""
    return sorted(r.snapshot for r in rows.select("snapshot").distinct().collect())


def load_snapshot(spark: SparkSession, table: str, snapshot: str, households: DataFrame, ages: DataFrame,
                  skew: SkewSettings | None = None) -> None:
    """Add the households of one snapshot to the history in folder ``table``."""
    table = table.rstrip("/")
    found = snapshot_segments(households.withColumn("snapshot", F.lit(snapshot)), ages, skew).select("household_id", "segment")
    # the row without a household keeps a snapshot on the timeline in which nobody has a segment
    marker = spark.createDataFrame([(None, None)], MEMBERSHIP)
    write_table(found.unionByName(marker), f"{table}/membership/snapshot={snapshot}")
    timeline, worked_out = _timeline(_membership(spark, table)), _timeline(_runs(spark, table))
    first = min([snapshot, *(s for s in timeline if s not in worked_out)])
    for before, here in zip([None, *timeline], timeline):
        if here < first:
            continue
        reached = _runs(spark, table).where((F.col("snapshot") == F.lit(before)) & ~F.col("ended"))
        members = _membership(spark, table).where((F.col("snapshot") == here) & F.col("household_id").isNotNull())
        runs = next_runs(reached.drop("snapshot", "ended"), members, here)
        write_partitioned(runs, f"{table}/runs/snapshot={here}", ["ended"])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per household, segment and unbroken run of snapshots, with the run's first and last
    snapshot, its length, and whether it reaches the newest one."""
    table = table.rstrip("/")
    newest = max(_timeline(_membership(spark, table)), default=None)
    rows = _runs(spark, table).where(F.col("ended") | (F.col("snapshot") == F.lit(newest)))
    return rows.select("household_id", "segment", "valid_from", "valid_to", "snapshots", (~F.col("ended")).alias("is_current"))
