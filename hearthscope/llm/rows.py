"""What the corpus operators share: row numbers, and parts of ordered work.

The operators identify a document by the place of its row in the input, so repeated and null
ids stay separate rows. The number depends only on how the input is split into tasks, which is
fixed for a stored table; pass operators a table read from storage (or a checkpoint), not the
output of a shuffle that may come back in another order after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.session import checkpoint_dir

ROW = "_row"


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` (all by default) and the row's number."""
    kept = docs.select(*columns) if columns else docs
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut off from its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_width(df: DataFrame) -> int:
    """Partitions of a shuffle whose rows must stay in the partition they are dealt to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, out of the way of other names, and its number."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")) \
        .withColumn(ROW, F.monotonically_increasing_id())


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose number is in ``rows`` (column ``_row``), with their own columns."""
    return whole_rows(docs).join(rows.select(ROW), ROW, "left_semi").select("doc.*")
