"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, is written as a table in the
shared checkpoint folder and read again by the next, so a lost executor repeats at most one
stage. All stages but the last return the columns of documents.

Defined results: a null text is an empty one; it is never toxic, and of all empty texts one stays. Of
equal or nearly equal texts the one with the smallest id stays, a null id last, and of rows with one id
the first in the input. Documents without words have no part in the mix. Without labels nothing is
toxic. An empty table gives no sequences. Columns
beside ``doc_id``, ``text`` and ``source`` go along unchanged until texts are packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hearthscope.llm import exact_dedup, mixing, packing, simhash, toxicity
from hearthscope.session import checkpoint_dir
from hearthscope.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier rejects go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the one with the smallest id stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are drawn to their target weights; documents drawn several times are repeated."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are tokenised and packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
