"""Connected components, and household clusters built on them.

:func:`connected_components` alternates two local steps on the edge list. In the large-star
step every node links its larger neighbours to the smallest node it sees; in the small-star
step it links itself and its smaller neighbours to the smallest of them. Both keep
connectivity and never add edges, and the list settles into one star per component after
logarithmically many passes, whatever the order of the ids along a chain. Each step is one
map-side-combined minimum and one join, so a node with very many neighbours is never gathered
in one task: adaptive execution splits its side of the join. The edges are checkpointed to the
shared checkpoint folder every pass, so lineage stays short and a lost executor only repeats
the current pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.session import checkpoint_dir


def _linked_to_smallest(directed: DataFrame) -> DataFrame:
    """``u, v, m`` where ``m`` is the smallest of ``u`` and all its neighbours ``v``."""
    smallest = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return directed.join(smallest, "u")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame, left: str, right: str, stats: dict | None = None) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node reached.

    ``edges`` may repeat, run in either direction and hold self-loops; edges with a null end are
    ignored. ``stats`` receives the number of ``passes``.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    loops = pairs.where("u = v").select("u").distinct()
    # from here on u > v: every edge points to its smaller end
    stars = pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .distinct().checkpoint()
    before, passes = _fingerprint(stars), 0
    while before[0]:
        passes += 1
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _linked_to_smallest(large)
        stars = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(small.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    if stats is not None:
        stats["passes"] = passes
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(stars.select("v", "v")).union(loops.select("u", "u")) \
        .groupBy("node").agg(F.min("component").alias("component"))


def household_device_clusters(members: DataFrame, stats: dict | None = None) -> DataFrame:
    """``household_id, cluster_id, cluster_size``: cluster_id is the smallest household id of
    the connected component, cluster_size its number of distinct households.

    Households sharing a device are linked through the smallest household that lists it, which
    needs one edge per listing however many households share the device.
    """
    checkpoint_dir(members.sparkSession)
    known = members.where("household_id IS NOT NULL").select("household_id", "ifa").distinct().checkpoint()
    first = known.where("ifa IS NOT NULL").groupBy("ifa").agg(
        F.min("household_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("ifa", "first")
    links = known.join(first, "ifa").select("household_id", "first")
    components = connected_components(links, "household_id", "first", stats)
    labels = known.select("household_id").distinct().join(
        components.withColumnRenamed("node", "household_id"), "household_id", "left").select(
        "household_id", F.coalesce("component", "household_id").alias("cluster_id"))
    return labels.join(labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster_id").select(
        "household_id", "cluster_id", "cluster_size")
