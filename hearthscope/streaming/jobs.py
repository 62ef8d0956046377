"""Streaming jobs: running totals with a lateness cut, latest affluence per device, and
dual-SIM detection.

* Totals are streaming aggregations whose full (small) result is rewritten after each batch.
* Latest affluence is a table of one row per device, into which each batch is merged.
* Dual-SIM detection removes repeated (device, carrier) pairs in the state store and counts
  carriers per device in update mode, so a device is emitted the batch it first reaches two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.functions.columns import is_late
from hearthscope.operators.enrichment import AFFLUENCE_COLUMNS, CELLULAR, affluence_order, latest_per_key
from hearthscope.sources.sinks import write_table
from hearthscope.sources.tables import read_written

LATE_AFTER_DAYS = 30
_BATCH = "batch_id"
# Folders of the two versions of a table that is rewritten after each batch.
_SLOTS = ("a", "b")
_AFFLUENCE_SCHEMA = "ifa string, month string, final_score double, final_affluence string, state_only string"


def app_usage_totals(apps: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Running on-time rows, their activity sum and late rows per (month, app category)."""
    late = is_late("received_at", "month", days)
    return apps.groupBy("month", "app_l1_name").agg(
        F.count_if(~late).alias("rows"),
        F.sum(F.when(~late, F.col("brq_count"))).alias("sum_brq"),
        F.count_if(late).alias("late_rows"),
    )


def connection_type_totals(telco: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Running on-time entries, their activity sum and late entries per (month, type)."""
    entries = telco.select("month", is_late("received_at", "month", days).alias("_late"),
                           F.inline("status_quintuples"))
    late = F.col("_late")
    return entries.groupBy("month", "carrier_con_type").agg(
        F.count_if(~late).alias("entries"),
        F.sum(F.when(~late, F.col("connection_brq"))).alias("sum_brq"),
        F.count_if(late).alias("late_entries"),
    )


def _run(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True, name: str | None = None):
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_totals(totals: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Run a totals aggregation, rewriting the complete (small) result at ``output`` after each
    batch. Rewriting is idempotent, so a retried batch leaves the same table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _run(totals, "complete", sink, checkpoint, available_now)


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Batch and folder of the table's versions, the newest last. There are two at most."""
    found = []
    for slot in _SLOTS:
        folder = f"{table.rstrip('/')}/{slot}"
        first = read_written(spark, folder, f"{_BATCH} bigint").first()
        if first:
            found.append((first[_BATCH], folder))
    return sorted(found)


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The device-keyed latest affluence table as the last batch left it: one row per device."""
    newest = _versions(spark, table)[-1:]
    return read_written(spark, newest[0][1] if newest else table, _AFFLUENCE_SCHEMA).where(F.col("ifa").isNotNull())


def run_latest_affluence(affluence: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep each device's newest affluence record current as records stream in.

    Each batch merges into the table of one row per device. The result goes to the older of two
    folders below ``table``, so the last complete version stays readable and a reader never sees
    more than one row per device, however long the stream has run. A batch that is tried again
    starts from the version before it. An older month arriving late never wins.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [v for v in _versions(spark, table) if v[0] < batch_id][-1:]
        rows = batch.where(F.col("ifa").isNotNull()).select(*AFFLUENCE_COLUMNS)
        if before:
            stored = read_written(spark, before[0][1], _AFFLUENCE_SCHEMA).where(F.col("ifa").isNotNull())
            rows = rows.unionByName(stored)
        # a row without a device tells the version of a table that is still empty
        version = spark.createDataFrame([(None,) * len(AFFLUENCE_COLUMNS)], _AFFLUENCE_SCHEMA)
        merged = latest_per_key(rows, "ifa", affluence_order()).unionByName(version).withColumn(_BATCH, F.lit(batch_id).cast("long"))
        free = next(f for f in (f"{table.rstrip('/')}/{slot}" for slot in _SLOTS) if not before or f != before[0][1])
        write_table(merged, free)

    return _run(affluence, "append", upsert, checkpoint, available_now)


def dual_sim_stream(telco: DataFrame) -> DataFrame:
    """Streaming count of distinct non-null ``CELLULAR`` carriers per device."""
    entries = telco.select("ifa", F.inline("status_quintuples"))
    cellular = entries.where((F.col("carrier_con_type") == F.lit(CELLULAR)) & F.col("carrier").isNotNull())
    pairs = cellular.select("ifa", "carrier").dropDuplicates(["ifa", "carrier"])
    return pairs.groupBy("ifa").agg(F.count(F.lit(1)).alias("sims"))


def run_dual_sim(telco: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Emit devices as they reach two or more carriers; each batch's emissions are written to
    ``log/batch_id=<id>`` (rewritten as a whole if the batch is retried)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        dual = batch.where(F.col("sims") > 1).select("ifa", "sims", F.lit(1).alias("dual_sim"))
        dual.write.mode("overwrite").parquet(f"{log.rstrip('/')}/{_BATCH}={batch_id}")

    return _run(dual_sim_stream(telco), "update", sink, checkpoint, available_now)


def read_dual_sim_table(spark: SparkSession, log: str) -> DataFrame:
    """Dual-SIM devices with their latest carrier count."""
    return spark.read.parquet(log).groupBy("ifa").agg(F.max("sims").alias("sims"), F.max("dual_sim").alias("dual_sim"))
