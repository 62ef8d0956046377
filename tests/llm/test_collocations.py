"""Phrase counts and scores against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hearthscope.llm import collocations as co


def made_up_texts(seed):
    r = random.Random(seed)
    words = ["".join(r.choice("abcé") for _ in range(r.randint(1, 3))) for _ in range(25)]
    line = " ".join(words[:6])
    rows = []
    for i in range(150):
        parts = [r.choice(["New  York\tcity", "in order to", line.upper(), r.choice(words), r.choice(words), "and so on"])
                 for _ in range(r.randint(0, 40))]
        rows.append((i, "".join(p + r.choice([" ", " ", " ", ", ", ".", "\n", "!\r\n"]) for p in parts), r.choice(["en", "fr", None])))
    return [*rows, (150, None, "en"), (151, "", "xx"), (152, " \t. !", None), (153, "zero\x00 byte\x1f " * 40 + "zero zero\x01 byte " * 9, "en")]


def brute(rows, least, top):
    out = []
    for lang in {r[2] or "und" for r in rows}:
        f, n = Counter(), 0
        for _, text, row_lang in rows:
            if (row_lang or "und") != lang:
                continue
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            longer = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= 80 * a for b in longer):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("seed", "portion", "parts"), [(1, 1 << 22, 8), (2, 500, 8), (3, 2000, 1), (4, 500, 1000)])
def test_matches_plain_counting(spark, monkeypatch, seed, portion, parts):
    monkeypatch.setattr(co, "PORTION_BYTES", portion)  # small portions part the leaves of most nodes
    monkeypatch.setattr(co, "PARTS_OF_TASK", parts)
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, lang string, phrase string, n string")
    got = sorted(tuple(r) for r in co.collocations(docs, least=5, top=40).collect())
    assert got == brute(rows, 5, 40)
    assert len(got) > 40


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_scores_stay_exact_past_64_bits(spark, monkeypatch):
    big = 1 << 60
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)], "lang string, phrase string, length int, f long")
    words = spark.createDataFrame([("en", 4 * big - 1)], "lang string, n long")
    monkeypatch.setattr(co, "phrase_counts", lambda *_: (counts, words))
    assert [tuple(r) for r in co.collocations(None).collect()] == [("en", 1, "a b", big - 1, big, big, 4 * big - 1, 999_999)]
