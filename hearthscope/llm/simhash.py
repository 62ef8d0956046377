"""SimHash near-duplicates: fingerprints of word shingles, linked at a small bit distance.

Each text becomes a 64-bit fingerprint whose bits are set where most of its shingles' hashes
have them. Fingerprints that differ in at most ``MAX_BITS`` bits are linked, and documents
connected by links, directly or through others, form one component.

Candidates come from an inverted index over byte positions. Two fingerprints at most three bits
apart share at least five of their eight bytes in place. A posting list for one byte would hold
a share of all fingerprints, so the index is keyed by four bytes at a time: fourteen ways to
choose four positions suffice for any three differing bytes to miss one of them. Of each pair
that meets, the shared positional bytes are counted, pairs below the guaranteed five are
dropped, and the bit distance of the rest is checked.

Equal fingerprints enter the index once, so exact copies cost nothing. Many slightly different
copies of one text can still crowd one posting list; comparing all pairs there would grow with
the square. Long lists are therefore linked through neighbours: see :func:`_crowded_links`.

Defined results: null and empty texts have fingerprint zero and are linked like any other;
fewer words than a shingle make one shingle; repeated rows share a component; a component is
named by its smallest id, null ids never name one unless they are alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.rows import ROW, keep_rows, numbered, settled
from hearthscope.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Four of eight byte positions whose numbers cancel out under exclusive or: any three positions
# lie outside one of these sets.
POSITIONS = tuple(c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0)
# A posting list longer than this is linked through neighbours instead of pair by pair.
CROWDED = 1024
_COUNT_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    hashes = np.frombuffer(b"".join(map(digest, shingles)), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _COUNT_BLOCK):
        counts += np.unpackbits(hashes[at:at + _COUNT_BLOCK], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``_row, fingerprint`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, pa.int64())], [ROW, "fingerprint"])

    return numbered(docs, text).mapInArrow(run, f"{ROW} long, fingerprint long")


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _posted(prints: DataFrame) -> DataFrame:
    """``list, bytes, print``: each fingerprint under every choice of four positional bytes."""
    keys = ", ".join(f"struct({i} AS list, print & {_mask(p)}L AS bytes)" for i, p in enumerate(POSITIONS))
    return prints.select("print", F.expr(f"inline(array({keys}))"))


_SHARED_BYTES = " + ".join(f"CAST(((a.print ^ b.print) & {_mask((i,))}L) = 0 AS INT)" for i in range(8))


def _pair_links(posted: DataFrame, max_bits: int) -> DataFrame:
    """Links inside short posting lists, pair by pair."""
    return posted.alias("a").join(posted.alias("b"), F.expr(
        "a.list = b.list AND a.bytes = b.bytes AND a.print < b.print")).where(
        f"{_SHARED_BYTES} >= {8 - max_bits} AND bit_count(a.print ^ b.print) <= {max_bits}").select(
        F.col("a.print").alias("left"), F.col("b.print").alias("right"))


def _flips(max_bits: int) -> list[tuple[int, int, bool]]:
    """``list, flip, near``: every change of up to two bits outside a list's own bytes; ``near``
    marks those that may be one end of a link, the other end being any of them.
    """
    near_bits, far_bits = max_bits // 2, max_bits - max_bits // 2
    rows = []
    for i, positions in enumerate(POSITIONS):
        free = [b for b in range(64) if b // 8 not in positions]
        for n in range(far_bits + 1):
            for bits in combinations(free, n):
                flip = sum(1 << b for b in bits)
                rows.append((i, flip - (1 << 64) if flip >> 63 else flip, n <= near_bits))
    return rows


def _crowded_links(posted: DataFrame, max_bits: int) -> DataFrame:
    """Links inside long posting lists, without comparing pairs.

    Two fingerprints three bits apart have a value between them that is one bit from one and two
    bits from the other. So each member is filed under every value within two bits of it; where
    a value has a member within one bit, everything filed there is linked to that member. That
    takes a fixed number of rows per member and finds exactly the components of all pairs.
    """
    flips = F.broadcast(posted.sparkSession.createDataFrame(_flips(max_bits), "list int, flip long, near boolean"))
    filed = posted.join(flips, "list").select("list", F.expr("print ^ flip").alias("value"), "print", "near")
    hubs = filed.groupBy("list", "value").agg(F.min(F.expr("IF(near, print, NULL)")).alias("hub"),
                                              F.count(F.lit(1)).alias("n")).where("hub IS NOT NULL AND n > 1")
    return filed.join(hubs, ["list", "value"]).where("print <> hub").select(
        F.col("hub").alias("left"), F.col("print").alias("right")).distinct()


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """``node, component`` for the fingerprints (column ``print``, distinct) that have a link."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the positional index guarantees distances of 0 to 3 bits")
    posted = _posted(prints)
    lists = posted.groupBy("list", "bytes").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = settled(posted.join(lists, ["list", "bytes"]))
    links = _pair_links(met.where(F.col("members") <= crowded), max_bits)
    long_lists = met.where(F.col("members") > crowded)
    if not long_lists.isEmpty():
        links = links.union(_crowded_links(long_lists, max_bits))
    return connected_components(links, "left", "right")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (signed 64-bit number),
    ``component_id``, ``kept`` (true for one row of each component) and the row's number.
    """
    rows = settled(numbered(docs, doc_id).withColumnRenamed(doc_id, "doc_id")
                   .join(fingerprints(docs, text, shingle_words), ROW))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)).alias("smallest")
    prints = settled(rows.groupBy("fingerprint").agg(smallest))
    linked = link_fingerprints(prints.select(F.col("fingerprint").alias("print")), max_bits, crowded)
    rooted = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("component", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("smallest").alias("first"))
    named = settled(rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first"))
    return rows.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), ROW)


def simhash_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its component."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component."""
    return keep_rows(docs, near_duplicates(docs).where("kept"))
