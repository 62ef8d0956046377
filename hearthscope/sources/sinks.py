"""Table sinks.

Writes replace earlier output (``overwrite``), so rerunning a stopped job leaves exactly one
complete copy: the committer publishes files only when the whole job succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as unpartitioned Parquet at ``path``, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> str:
    """Write ``df`` as Parquet with one folder per value of ``by``, replacing earlier output."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return path


def write_months(df: DataFrame, folder: str, months: Sequence[str]) -> str:
    """File the rows of a monthly feed as one folder per month, ``<folder>/<yyyyMM>/``, replacing
    earlier deliveries of those months. The month is told by the folder alone."""
    for month in months:
        write_table(df.where(F.col("month") == F.lit(month)).drop("month"), f"{folder.rstrip('/')}/{month}")
    return folder
