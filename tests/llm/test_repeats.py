"""Repeated words and bytes against a brute-force reading of the rules."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from hearthscope.llm import repeats
from hearthscope.llm.substring_dedup import drop_repeated_words, repeated_words_report
from hearthscope.llm.suffix_dedup import repeated_bytes_report, suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, _row long, doc string"


def texts(seed):
    """Made-up texts that share passages, with copies, repeats and patterns."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    common, passage = prose(70), prose(160)
    rows = [prose(30) + " " + common + " " + prose(r.randint(0, 60)) for _ in range(12)]
    rows += [prose(20) + "\n" + passage[r.randint(0, 300):] + prose(5) for _ in range(6)]
    rows += [rows[0], rows[0], rows[3] + " tail", passage + " " + passage, "a" * 700, "ab" * 400 + prose(60), "a" * 350,
             ("x y " * 200).strip(), "x y " * 90, "", None, "short", prose(49), common]
    r.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", 1, "clash") for i, t in rows], SCHEMA).repartition(3, "doc_id")


def brute_bytes(rows, n=100):
    seen, out = set(), {}
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - n + 1):
            if b[s:s + n] in seen:
                gone[s:s + n] = True
            seen.add(b[s:s + n])
        spans = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        out[i] = (len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def brute_words(rows, n=50):
    seen, out = set(), {}
    for i, t in rows:
        w = (t or "").encode().split()
        gone, own = [False] * len(w), set()
        for s in range(len(w) - n + 1):
            window = tuple(w[s:s + n])
            if window in seen:
                gone[s:s + n] = [True] * n
            own.add(window)
        seen |= own
        kept = [x for x, g in zip(w, gone, strict=True) if not g]
        out[i] = (len(w), sum(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed):
    rows = list(enumerate(texts(seed)))
    got = {r[0]: tuple(r[1:]) for r in repeated_bytes_report(frame(spark, rows)).collect()}
    assert got == brute_bytes(rows)
    assert sum(v[1] for v in got.values()) > 0


def test_short_patterns_match_brute_force(spark):
    r = random.Random(3)
    prose = lambda: "".join(r.choice("abcdefgh ") for _ in range(r.randint(0, 150)))
    units = ["a", "-", "=", "ab", "*-", "xyz", "0123456789", "".join(r.choice("jklm") for _ in range(50))]
    lines = [(unit * 168)[:n] for n in (101, 102, 120, 150, 168) for unit in units]
    rows = list(enumerate(["a" * 150, *(prose() + line + prose() for line in lines)]))
    for sample in (rows[:1], rows[1:9], rows[9:17], rows):
        got = {x[0]: tuple(x[1:]) for x in repeated_bytes_report(frame(spark, sample)).collect()}
        assert got == brute_bytes(sample)


@pytest.mark.parametrize("seed", [1, 2])
def test_words_match_brute_force(spark, seed):
    rows = list(enumerate(texts(seed)))
    got = {r[0]: tuple(r[1:]) for r in repeated_words_report(frame(spark, rows)).collect()}
    assert got == brute_words(rows)
    assert sum(v[1] for v in got.values()) > 0


def test_null_and_repeated_ids(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    df = spark.createDataFrame([(None, passage), (4, passage), (4, passage)], "doc_id long, text string").coalesce(1)
    got = sorted(((r.doc_id is None, r.n_removed) for r in drop_repeated_words(df).collect()))
    assert got == [(False, 0), (False, 60), (True, 60)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_words_report(df).collect() == []
    assert repeated_bytes_report(df).collect() == []


def test_texts_shorter_than_a_window(spark):
    short = [(i, t) for i, t in enumerate(["few words", "", None, "few words"])]
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes_report(frame(spark, short)).collect()} == brute_bytes(short)
    assert {r[0]: tuple(r[1:]) for r in repeated_words_report(frame(spark, short)).collect()} == brute_words(short)


def test_short_text_after_a_full_portion(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SETTLED_BYTES", 1)  # a portion is a single hashed lot
    monkeypatch.setattr(repeats, "_HASHED_BYTES", 1)
    rows = [(0, " ".join(f"w{i}" for i in range(90))), (1, "short"), (2, " ".join(f"w{i}" for i in range(90))), (3, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes_report(df).collect()} == brute_bytes(rows)
    assert {r[0]: tuple(r[1:]) for r in repeated_words_report(df).collect()} == brute_words(rows)


def test_suffix_order_is_sorted():
    r = np.random.default_rng(0)
    text = r.integers(97, 100, 3000).astype(np.uint8)
    data = text.tobytes() + bytes(40)
    order = suffix_order(text, 40)
    assert sorted(order.tolist()) == list(range(3000))
    heads = [data[i:i + 40] for i in order]
    assert heads == sorted(heads)
