"""Streaming sources: Parquet feeds read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hearthscope.schemas import REQUIRED, TABLES, conform


def file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``: the file source watches folders or globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from a landing folder (or one file) with its declared schema.

    ``max_files_per_trigger`` bounds each micro-batch, which bounds the rows any one key can
    bring into a batch.
    """
    # the declared schema would hide a column that the stored files lack
    conform(spark.read.parquet(path), TABLES[name], REQUIRED.get(name, ()), name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = file_glob(path) if os.path.isfile(path) else path
    return conform(reader.parquet(source), TABLES[name], REQUIRED.get(name, ()), name)
