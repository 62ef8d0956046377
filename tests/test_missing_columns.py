"""A source without a column that a query reads stops the run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthscope.operators.skew import salted_join
from hearthscope.plans import queries as q
from hearthscope.schemas import MissingColumnsError
from hearthscope.sources.tables import table_path
from hearthscope.streaming.sources import read_stream


@pytest.mark.parametrize(("table", "column", "query"), [
    ("telco", "device_year_released", q.input_quality_report),
    ("telco", "received_at", q.late_arrivals_report),
    ("app_usage", "received_at", q.late_arrivals_report),
])
def test_missing_column_stops_the_run(spark, sf001, tmp_path, table, column, query):
    for name in ("households", "ages", "telco", "affluence", "app_usage", "segment_rules"):
        df = spark.read.parquet(table_path(sf001, name))
        (df.drop(column) if name == table else df).write.parquet(table_path(str(tmp_path), name))
    with pytest.raises(MissingColumnsError, match=column):
        query(spark, str(tmp_path)).collect()
    with pytest.raises(MissingColumnsError, match=column):
        read_stream(spark, table_path(str(tmp_path), table), table)


def test_rows_without_a_key_are_spread(spark):
    big = spark.range(200).select(F.when(F.col("id") < 20, F.lit("k")).alias("ifa"), "id")
    other = spark.createDataFrame([("k", 1), (None, 2)], "ifa string, v int")
    hot = spark.createDataFrame([("k",)], "ifa string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(big, other, "ifa", "left", hot, 16).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((r.id, r.v) for r in joined if r.v) == [(i, 1) for i in range(20)]
    assert len(joined) == 200
    assert len({r.part for r in joined if r.ifa is None}) > 3
