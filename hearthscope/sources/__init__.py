"""Readers and writers: declared-schema Parquet scans, month snapshots and table sinks."""

from hearthscope.sources.tables import (
    read_table,
    scan_months,
    scan_parquet,
    scan_with_month,
    table_path,
)
from hearthscope.sources.sinks import write_partitioned, write_table

__all__ = [
    "read_table",
    "scan_months",
    "scan_parquet",
    "scan_with_month",
    "table_path",
    "write_partitioned",
    "write_table",
]
