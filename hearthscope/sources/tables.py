"""Parquet sources.

``read_table`` reads one input table with its declared schema. ``scan_months`` and
``scan_with_month`` read monthly snapshot folders laid out as ``<root>/<country>/<yyyyMM>/``
(plain folder names, not ``key=value`` partitions) and tag each row with its month.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthscope.schemas import REQUIRED, TABLES, conform

# Footer schemas of local inputs already read, keyed by path, modification time and size, so
# reading the same unchanged file again skips Spark's schema inference job.
_FILE_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a Parquet file or folder (inferred once per unchanged local file)."""
    key = None
    if os.path.exists(path):
        st = os.stat(path)
        key = (os.path.abspath(path), st.st_mtime_ns, st.st_size)
        if key in _FILE_SCHEMAS:
            return _FILE_SCHEMAS[key]
    schema = spark.read.parquet(path).schema
    if key is not None:
        _FILE_SCHEMAS[key] = schema
    return schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and conform it to its declared schema."""
    path = table_path(data_dir, name)
    df = spark.read.schema(file_schema(spark, path)).parquet(path)
    return conform(df, TABLES[name], REQUIRED.get(name, ()), name)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that a job of this library writes; empty as long as nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_months(spark: SparkSession, data_dir: str, name: str, months: Iterable[str]) -> DataFrame:
    """Read the chosen months of feed ``name``, delivered as ``<data_dir>/<name>/<yyyyMM>/``.

    A month that was not delivered stops the run.
    """
    return conform(scan_months(spark, data_dir, name, months), TABLES[name], REQUIRED.get(name, ()), name)


def scan_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet from one path or glob (or several) and keep the named columns."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def month_paths(root: str, country: str, months: Iterable[str]) -> list[str]:
    """Snapshot folders of one country (or feed); each month may be a Hadoop glob such as ``2024-09*``."""
    return [f"{root.rstrip('/')}/{country}/{m}" for m in months]


def scan_months(spark: SparkSession, root: str, country: str, months: Iterable[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read the chosen monthly snapshots of one country and add their ``month``.

    Only the listed folders are opened, which prunes months the way a partitioned layout would.
    """
    return scan_with_month(spark, month_paths(root, country, months), columns)


def scan_with_month(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet and tag each row with its source file and the month of its folder.

    The month is the name of the file's parent folder when it is six digits (``yyyyMM``),
    otherwise null, whatever the depth of the folder tree.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    keep = list(columns) if columns else [c for c in df.columns if c != "month"]
    filename = F.col("_metadata.file_path")
    parent = F.regexp_extract(filename, r"/([^/]+)/[^/]+$", 1)
    month = F.when(parent.rlike(r"^[0-9]{6}$"), parent)
    return df.select(*keep, filename.alias("filename"), month.alias("month"))
