"""The conversation trie against one built turn by turn. All conversations are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from hearthscope.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, one string, _part string"


def made_up_conversations(seed, count=90):
    r = random.Random(seed)
    lines = ["", None, "hi", "hello there", "one  two\tthree", "ünï code\x0b", "same again"]
    rows = []
    for c in r.sample(range(count * 2), count):
        turns = [(r.choice([None, *range(6)]), r.choice(["user", "assistant", None]), r.choice(lines)) for _ in range(r.randint(1, 6))]
        rows += [(c, *t) for t in turns]
        if r.random() < 0.1:
            rows.append((c, *turns[0]))
    return rows + [(7 * count, 0, "user", "a longer conversation")] * 40


def rebuilt(rows):
    original = defaultdict(list)
    for c, turn, role, text in rows:
        original[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts, key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))] for c, ts in original.items()}
    out = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = turns.get(c - c % 20, [])[:h] + own[h:]
    return out


def brute_trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * words
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return rows


def order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_trie_built_turn_by_turn(spark, seed):
    rows = made_up_conversations(seed)
    table = spark.createDataFrame([(*r, "p", "o", "x") for r in rows], SCHEMA)
    assert order(trie.shared_beginnings_report(table).collect()) == order(brute_trie(rebuilt(rows)))


def test_long_lists_are_ranked_in_rounds(spark):
    rows = made_up_conversations(3)
    convs = rebuilt(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = trie.with_shared_beginnings(trie.stored(trie.numbered_turns(table)))
    assert order(trie.conversation_trie(turns, short=40).collect()) == order(brute_trie(convs))


def test_empty_table(spark):
    assert trie.shared_beginnings_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
