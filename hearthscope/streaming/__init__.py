"""Structured Streaming versions of the incremental jobs.

Monthly feeds land as Parquet files; each job reads them with the file source, keeps its state
in Spark's checkpointed state store or in a result table, and resumes after a stop
from its checkpoint without losing or repeating rows.
"""

from hearthscope.streaming.jobs import (
    app_usage_totals,
    connection_type_totals,
    dual_sim_stream,
    read_dual_sim_table,
    read_latest_table,
    run_dual_sim,
    run_latest_affluence,
    run_totals,
)
from hearthscope.streaming.sources import file_glob, read_stream

__all__ = [
    "app_usage_totals",
    "connection_type_totals",
    "dual_sim_stream",
    "file_glob",
    "read_dual_sim_table",
    "read_latest_table",
    "read_stream",
    "run_dual_sim",
    "run_latest_affluence",
    "run_totals",
]
