"""The corpus queries over a folder of tables: each reads its table and applies its operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.llm import (
    collocations,
    conversation_trie,
    exact_dedup,
    html_text,
    language_model,
    license_scan,
    mixing,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from hearthscope.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.license_report(documents(spark, data_dir)).drop("detections")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes of every document."""
    return mixing.mix_report(documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.simhash_report(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    return toxicity.toxicity_report(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences."""
    return packing.packing_report(documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group with equal text."""
    return exact_dedup.exact_dedup_report(documents(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier string."""
    return suffix_dedup.repeated_bytes_report(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier document."""
    return substring_dedup.repeated_words_report(documents(spark, data_dir))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversations share of their beginnings, as a trie."""
    return conversation_trie.shared_beginnings_report(spark.read.parquet(table_path(data_dir, "conversations")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text_report(spark.read.parquet(table_path(data_dir, "pages")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    return language_model.language_model_report(documents(spark, data_dir))
