"""Exact deduplication by naming blocks of text.

Every text is cut into blocks of a fixed number of characters. Equal blocks get the same
integer name, found by grouping the blocks themselves, so two names are equal only if the text
is. Then adjacent names are paired and the pairs are named in turn, halving their number each
time, until one name stands for the whole text. A block's name is the smallest number among its
occurrences, counted through all places of all rows, so two blocks of one text never share it. A
pair's name is the smallest row number among the rows that have the pair in the same place. Both
are the same on every run.

Text crosses the network once, after each task has merged its own equal blocks, so a text with
very many copies is never gathered in one place. Names travel back by a 64-bit hash of the
block; should two different blocks ever share a hash, their rows are joined by the text instead.

Defined results: null counts as empty text, and empty texts equal each other. White space
counts as one space per run. Of equal texts the row with the smallest id stays, a null id last,
and of repeated ids one row. Columns other than the id and the text are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.rows import ROW, keep_rows, numbered, settled

BLOCK_CHARS = 4096
# Leaves single spaces alone, so that most matches need no copying.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _named(parts: DataFrame, number: str, *key: str) -> DataFrame:
    """Replace ``key`` by ``name``, the smallest ``number`` that has it."""
    names = settled(parts.groupBy(*key).agg(F.min(number).alias("name")))
    return parts.join(names, list(key)).drop(*[k for k in key if k not in ("blocks", "place")])


def _block_names(blocks: DataFrame) -> DataFrame:
    """``_row, place, blocks, name`` for rows with a ``block`` of text and its ``number``."""
    names = settled(blocks.groupBy("block").agg(F.min("number").alias("name"))
                    .select(F.xxhash64("block").alias("code"), "name"))
    shared = names.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    coded = blocks.withColumn("code", F.xxhash64("block"))
    plain = coded.drop("block", "number").join(names, "code")
    if shared.isEmpty():
        return plain.drop("code")
    return plain.join(shared, "code", "left_anti").drop("code").unionByName(
        _named(coded.join(shared, "code", "left_semi").drop("code"), "number", "block").drop("number"))


def exact_groups(docs: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``_row, blocks, name`` for every row; texts are equal exactly if ``blocks, name`` are."""
    plain = numbered(docs, text).select(ROW, F.regexp_replace(F.coalesce(text, F.lit("")), _RUNS, " ").alias("_text"))
    cut = F.when(F.length("_text") <= block_chars, F.array("_text")).otherwise(
        F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = plain.select(ROW, cut.alias("_cut")).select(ROW, F.size("_cut").alias("blocks"),
                                                        F.posexplode("_cut").alias("place", "block")) \
        .withColumn("number", F.monotonically_increasing_id())
    names = settled(_block_names(blocks))
    done = names.where("blocks = 1").select(ROW, "blocks", "name")
    longest = names.agg(F.max("blocks")).first()[0] or 0
    level, width = names.where("blocks > 1"), longest
    while width > 1:
        pairs = level.groupBy(ROW, "blocks", F.expr("place div 2").alias("place")).agg(
            F.max(F.expr("IF(place % 2 = 0, name, NULL)")).alias("left"),
            F.coalesce(F.max(F.expr("IF(place % 2 = 1, name, NULL)")), F.lit(-1)).alias("right"))
        level, width = settled(_named(pairs, ROW, "blocks", "place", "left", "right")), (width + 1) // 2
    return done.unionByName(level.select(ROW, "blocks", "name"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and the row's number.
    """
    ids = numbered(docs, doc_id).withColumnRenamed(doc_id, "doc_id").join(exact_groups(docs, text), ROW)
    ids = settled(ids)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)).alias("first")
    groups = settled(ids.groupBy("blocks", "name").agg(first, F.count(F.lit(1)).alias("group_size")))
    return ids.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), ROW)


def exact_dedup_report(docs: DataFrame) -> DataFrame:
    """What happens to each document, with the SHA-256 of its text after white space is evened."""
    digests = numbered(docs, "text").select(
        ROW, F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), _RUNS, " "), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, ROW).drop(ROW)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
