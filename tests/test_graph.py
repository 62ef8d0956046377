"""Connected components on chains of every order, against union-find."""

from __future__ import annotations

import random

import pytest

from hearthscope.operators.graph import connected_components, household_device_clusters


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def chain(ids):
    return list(zip(ids, ids[1:], strict=False))


@pytest.mark.parametrize("ids", [list(range(200)), [0, *range(199, 0, -1)], random.Random(3).sample(range(1000), 400)],
                         ids=["ascending", "descending", "random"])
def test_long_chains_settle_in_few_passes(spark, ids):
    edges = chain(ids)
    stats = {}
    df = spark.createDataFrame(edges, "a long, b long").coalesce(1)
    got = {r.node: r.component for r in connected_components(df, "a", "b", stats).collect()}
    assert got == union_find(edges)
    assert stats["passes"] <= 12


def test_repeats_loops_and_nulls(spark):
    edges = [(5, 3), (3, 5), (5, 3), (7, 7), (None, 1), (2, None), (9, 8), (8, 4)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {5: 3, 3: 3, 7: 7, 9: 4, 8: 4, 4: 4}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_households_linked_through_others(spark):
    rows = [("h3", "d1"), ("h1", "d1"), ("h3", "d2"), ("h2", "d2"), ("h9", None), ("h8", "d9"), ("h8", "d9")]
    got = {tuple(r) for r in household_device_clusters(spark.createDataFrame(rows, "household_id string, ifa string")).collect()}
    assert got == {("h1", "h1", 3), ("h2", "h1", 3), ("h3", "h1", 3), ("h9", "h9", 1), ("h8", "h8", 1)}
