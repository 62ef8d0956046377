"""Segments of households over several snapshots of the household table.

A snapshot is segmented like the household table itself. Several snapshots are segmented in one
pass, in which a household of one snapshot never meets its other snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.operators.segmentation import segment_households
from hearthscope.operators.skew import SkewSettings

MEMBERSHIP = "household_id string, segment string"
RUNS = "household_id string, segment string, valid_from string, valid_to string, snapshots bigint"
_PAIR = ["household_id", "segment"]


def snapshot_segments(snapshots: DataFrame, ages: DataFrame, skew: SkewSettings | None = None) -> DataFrame:
    """Distinct ``snapshot, household_id, segment`` of household snapshots."""
    keyed = snapshots.where(F.col("household_id").isNotNull()).withColumn("household_id", F.struct("snapshot", "household_id"))
    return segment_households(keyed, ages, skew=skew).select("household_id.*", "segment").distinct()


def segment_migration(snapshots: DataFrame, ages: DataFrame, before: str, after: str,
                      skew: SkewSettings | None = None) -> DataFrame:
    """Households that are in both snapshots but not in the same segments: ``household_id,
    from_segments, to_segments``, each sorted and empty if the household has no segment there."""
    chosen = snapshots.where(F.col("snapshot").isin(before, after) & F.col("household_id").isNotNull())
    present = chosen.select("snapshot", "household_id", F.lit(None).cast("string").alias("segment"))
    rows = present.unionByName(snapshot_segments(chosen, ages, skew))

    def segments_in(snapshot: str):
        return F.array_sort(F.collect_set(F.when(F.col("snapshot") == snapshot, F.col("segment"))))

    sides = rows.groupBy("household_id").agg(
        segments_in(before).alias("from_segments"), segments_in(after).alias("to_segments"),
        F.bool_or(F.col("snapshot") == before).alias("_before"), F.bool_or(F.col("snapshot") == after).alias("_after"))
    return sides.where("_before AND _after AND from_segments != to_segments").drop("_before", "_after")


def next_runs(open_runs: DataFrame, membership: DataFrame, snapshot: str) -> DataFrame:
    """Runs after one more snapshot: those that reach it, and those that it ends.

    ``open_runs`` reach the snapshot before it; ``ended`` marks the runs that go no further.
    """
    now = membership.select(*_PAIR).distinct().withColumn("_now", F.lit(True))
    both = open_runs.join(now, _PAIR, "full")
    goes_on = F.col("_now").isNotNull()
    return both.select(
        *_PAIR,
        F.coalesce("valid_from", F.lit(snapshot)).alias("valid_from"),
        F.when(goes_on, F.lit(snapshot)).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.coalesce("snapshots", F.lit(0)) + goes_on.cast("int")).cast("long").alias("snapshots"),
        (~goes_on).alias("ended"),
    )
