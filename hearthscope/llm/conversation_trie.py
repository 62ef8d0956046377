"""Conversations as a trie of shared beginnings, summed up along its Euler tour.

Conversations that begin with the same turns share a path from the root, and a model that keeps what
it has read needs to read that path once. How much this saves below a node, and how many
different ways a beginning continues, are sums over subtrees. The Euler tour turns them into sums
over a list: every node has an arc that enters and one that leaves it, and an arc's successor is
known from the node's parent, first child and next sibling. Weighted list ranking gives each arc the
weight of all that follows; a subtree's sum is the difference between its two arcs.

Ranking shortens the list first: in every round, arcs that drew a zero take over a successor that
drew a one, which removes about a quarter. What is left is ranked directly once it is shorter than
``SHORT_LIST``, and the removed arcs return in reverse order. All rounds together move a few times
the list, however long it is and whatever the shape of the trie.

A beginning is known by its length and by two sums of hashes of its turns and their places, so long
conversations are cut into parts that are summed on their own.

Defined results: a null role or text is empty; turns are ordered by number (null first), then role
and text; repeated turns count each time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.llm.rows import shuffle_width
from hearthscope.session import checkpoint_dir

# Arcs that are ranked at once, when rounds have left no more of them.
SHORT_LIST = 1 << 14
# Siblings are lined up in so many lots for each shuffle partition, then lot after lot.
LOTS_PER_TASK = 4
# Conversations that begin with the same turns of another one, in groups of consecutive numbers.
GROUP = 20
_WORDS = r"'[^\\x20\\x09-\\x0D]+'"
_KEY = ["depth", "one", "two"]


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, computed once."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/trie-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running(df: DataFrame, group: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Running totals within groups, however large one group is: column names and what they sum.

    Rows are cut into ranges of group and order, summed there, and the ranges of a group are added up
    before they return to their rows.
    """
    placed = stored(df.repartitionByRange(shuffle_width(df), group, *order).withColumn("_part", F.spark_partition_id()))
    here = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "_part").agg(*[F.sum(F.expr(what)).alias(f"_{name}") for name, what in totals.items()])
    offsets = parts.select(group, "_part", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    local = placed.select("*", *[F.sum(F.expr(what)).over(here).alias(name) for name, what in totals.items()])
    return local.join(offsets, [group, "_part"]).select(
        *df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, words, content, other``: turns by their place from 1, with the number of words
    in their text and two hashes of role and text."""
    turns = conversations.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
    return running(turns, "conv_id", ["turn", "role", "text"], {"place": "1"}).selectExpr(
        "conv_id", "CAST(place AS INT) AS place", f"CAST(regexp_count(text, {_WORDS}) AS BIGINT) AS words",
        "xxhash64(role, text) AS content", "xxhash64(text, 1, role) AS other")


def with_shared_beginnings(turns: DataFrame, group: int = GROUP) -> DataFrame:
    """Conversations rebuilt to begin like the first of their group: of ``c``, the first ``h`` turns
    are those of ``c - c % group``, where ``h`` is the CRC-32 of its number modulo 4.

    A conversation that is left without turns keeps one row, with null in place of a turn.
    """
    turn = F.struct("place", "words", "content", "other")
    heads = turns.where("place <= 3").groupBy(F.col("conv_id").alias("first")).agg(F.array_sort(F.collect_list(turn)).alias("head"))
    convs = turns.select("conv_id").distinct().selectExpr(
        "conv_id", f"conv_id - conv_id % {group} AS first", "CAST(crc32(CAST(CAST(conv_id AS STRING) AS BINARY)) % 4 AS INT) AS h")
    taken = convs.join(heads, "first", "left").selectExpr(
        "conv_id", "h", "coalesce(slice(head, 1, h), array()) AS head")
    own = turns.join(taken.selectExpr("conv_id", "h", "size(head) AS borrowed"), "conv_id").where("place > h") \
        .selectExpr("conv_id", "place - h + borrowed AS place", "words", "content", "other")
    whole = taken.selectExpr("conv_id", "inline_outer(head)").unionByName(own)
    return whole.where("place IS NOT NULL").unionByName(
        whole.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in ("place", "words", "content", "other")]).where("place IS NULL"))


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and beginning of it, the empty one included: its key (length and two
    sums), the key of the beginning one turn shorter, the words of its last turn, and whether the
    conversation ends there."""
    known = turns.where("place IS NOT NULL").selectExpr(
        "conv_id", "place", "words", "CAST(xxhash64(place, content, other) AS DECIMAL(20,0)) AS a",
        "CAST(xxhash64(other, place, content, 7) AS DECIMAL(20,0)) AS b")
    summed = running(known, "conv_id", ["place"], {"one": "a", "two": "b"}).selectExpr(
        "conv_id", "place AS depth", "CAST(one AS DECIMAL(38,0)) AS one", "CAST(two AS DECIMAL(38,0)) AS two", "words",
        "CAST(one - a AS DECIMAL(38,0)) AS parent_one", "CAST(two - b AS DECIMAL(38,0)) AS parent_two")
    zero = "CAST(0 AS DECIMAL(38,0))"
    lengths = turns.groupBy("conv_id").agg(F.coalesce(F.max("place"), F.lit(0)).alias("_length"))
    root = lengths.selectExpr("conv_id", "0 AS depth", f"{zero} AS one", f"{zero} AS two", "0L AS words",
                              "CAST(NULL AS DECIMAL(38,0)) AS parent_one", "CAST(NULL AS DECIMAL(38,0)) AS parent_two")
    return summed.unionByName(root).join(lengths, "conv_id").withColumn("ends", F.expr("depth = _length")).drop("_length")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation numbers, joined by commas; rows come sorted by node."""
    node, digest, done = None, None, []
    for batch in batches:
        for here, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if here != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = here, sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pa.RecordBatch.from_pylist([{"id": n, "ends_sha256": d} for n, d in done], _DIGEST)
        done = []
    if digest:
        yield pa.RecordBatch.from_pylist([{"id": node, "ends_sha256": digest.hexdigest()}], _DIGEST)


_DIGEST = pa.schema([("id", pa.int64()), ("ends_sha256", pa.string())])


def euler_tour(nodes: DataFrame) -> DataFrame:
    """``arc, next, leaves, saved`` from nodes ``id, parent, leaves, saved``: node ``v`` is entered by
    arc ``2v``, which carries its weights, and left by ``2v + 1``."""
    lots = LOTS_PER_TASK * shuffle_width(nodes)
    siblings = nodes.where("parent IS NOT NULL").select("parent", "id", F.expr(f"pmod(hash(id), {lots})").alias("lot"))
    in_lot = Window.partitionBy("parent", "lot").orderBy("id")
    lined = siblings.withColumn("sibling", F.lead("id").over(in_lot))
    heads = siblings.groupBy("parent", "lot").agg(F.min("id").alias("head"))
    heads = heads.withColumn("next_lot", F.lead("head").over(Window.partitionBy("parent").orderBy("lot")))
    children = heads.groupBy(F.col("parent").alias("id")).agg(F.min_by("head", "lot").alias("child"))
    linked = lined.join(heads, ["parent", "lot"]).select("id", F.coalesce("sibling", "next_lot").alias("sibling"))
    around = nodes.join(children, "id", "left").join(linked, "id", "left")
    return around.selectExpr("inline(array("
                             "named_struct('arc', 2 * id, 'next', coalesce(2 * child, 2 * id + 1), 'leaves', leaves, 'saved', saved),"
                             "named_struct('arc', 2 * id + 1, 'next', coalesce(2 * sibling, 2 * parent + 1), 'leaves', 0L, 'saved', 0L)))")


def ranked(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """``arc, leaves, saved``: the weights of each arc and all that follow it in the list."""
    arcs, removed, number = stored(arcs), [], 0
    while arcs.count() > short:
        number += 1
        drawn = F.expr(f"pmod(xxhash64(arc, {number}), 2)")
        takes = arcs.where(drawn == 0)
        taken = arcs.where(drawn == 1).selectExpr("arc AS t_arc", "next AS t_next", "leaves AS t_leaves", "saved AS t_saved")
        met = stored(takes.join(taken, F.col("next") == F.col("t_arc"), "full"))
        both = "arc IS NOT NULL AND t_arc IS NOT NULL"
        removed.append(met.where(both).selectExpr("t_arc", "arc", "leaves AS before_leaves", "saved AS before_saved"))
        arcs = met.selectExpr("coalesce(arc, t_arc) AS arc", "IF(t_arc IS NULL, next, t_next) AS next",
                              "coalesce(leaves, 0L) + coalesce(t_leaves, 0L) AS leaves", "coalesce(saved, 0L) + coalesce(t_saved, 0L) AS saved")
    ranks = _ranked_directly(arcs)
    for gone in reversed(removed):
        back = gone.join(ranks, "arc").selectExpr("t_arc AS arc", "leaves - before_leaves AS leaves", "saved - before_saved AS saved")
        ranks = stored(ranks.unionByName(back))
    return ranks


def _ranked_directly(arcs: DataFrame) -> DataFrame:
    """The ranks of a list of bounded length, walked from its end."""
    rows = {r.next: r for r in arcs.collect()}
    out, leaves, saved, at = [], 0, 0, None
    while at in rows:
        row = rows[at]
        leaves, saved, at = leaves + row.leaves, saved + row.saved, row.arc
        out.append((row.arc, leaves, saved))
    return arcs.sparkSession.createDataFrame(out, "arc long, leaves long, saved long")


def conversation_trie(turns: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """One row per node of the trie of conversations given as numbered turns (see
    :func:`numbered_turns`; null in place of a turn for one without any).

    ``conv_id`` is the smallest conversation that begins with the node's turns, ``n_convs`` how many
    do, ``n_leaves`` counts the childless nodes of its subtree, and ``saved_tokens`` the words that are
    read once instead of once per conversation there. ``ends_sha256`` is a digest of the conversations
    that end at the node.
    """
    rows = stored(beginnings(turns))
    grouped = rows.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
        F.first("parent_one").alias("parent_one"), F.first("parent_two").alias("parent_two"))
    nodes = stored(grouped.withColumn("id", F.monotonically_increasing_id()))
    parents = nodes.selectExpr("depth + 1 AS depth", "one AS parent_one", "two AS parent_two", "id AS parent", "conv_id AS parent_conv_id")
    nodes = nodes.join(parents, ["depth", "parent_one", "parent_two"], "left")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").selectExpr(
        "id", *_KEY, "parent", "conv_id", "parent_conv_id", "n_convs", "coalesce(n_children, 0L) AS n_children",
        "(n_convs - 1) * words AS saved", "IF(n_children IS NULL, 1L, 0L) AS leaves"))
    ranks = ranked(euler_tour(nodes.select("id", "parent", "leaves", "saved")), short)
    sign = "IF(arc % 2 = 0, 1, -1)"
    subtrees = ranks.groupBy(F.expr("arc div 2").alias("id")).agg(
        F.sum(F.expr(f"{sign} * leaves")).alias("n_leaves"), F.sum(F.expr(f"{sign} * saved")).alias("saved_tokens"))
    ends = rows.where("ends").select(*_KEY, F.col("conv_id").alias("ending")).join(nodes.select("id", *_KEY), _KEY)
    digests = ends.repartition(shuffle_width(rows), "id").sortWithinPartitions("id", "ending").select("id", "ending") \
        .mapInArrow(_digests, "id long, ends_sha256 string")
    return nodes.join(subtrees, "id").join(digests, "id", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))


def shared_beginnings_report(conversations: DataFrame) -> DataFrame:
    """The trie of all conversations after each has taken over its group's beginning."""
    return conversation_trie(stored(with_shared_beginnings(stored(numbered_turns(conversations)))))
