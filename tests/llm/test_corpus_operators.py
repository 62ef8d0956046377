"""The corpus operators on small, odd tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthscope.llm import exact_dedup, fingerprints, language_model, license_scan, mixing, packing, simhash, toxicity

# Columns that clash with names used inside the operators.
SCHEMA = "doc_id long, text string, source string, _row string, score string, size string"


def table(spark, texts, sources=None):
    rows = [(i, t, (sources or [None] * len(texts))[i], "r", "s", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def odd_texts():
    r = random.Random(4)
    words = ["".join(r.choice("abcdefghé") for _ in range(r.randint(1, 8))) for _ in range(200)]
    prose = [" ".join(r.choice(words) for _ in range(r.randint(1, 120))) for _ in range(25)]
    return [*prose, prose[0], prose[0], prose[1] + " more", "", None, " \t\n", "one", "two words", "x" * 9000,
            (prose[3] + " ") * 60, "\x1ftab\x00null", "K KELVIN Ünder"]


# ------------------------------------------------------------------ licenses


def brute_licenses(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, label) for phrase, label in license_scan.PINNED_PHRASES for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))


def test_license_phrases_match_brute_force(spark):
    texts = [*odd_texts(), "Under the MIT license, under the mit-license! cc by nc cc by nc", "under the mit licensee",
             "(Apache License, Version 2.0)", "cc by ncx"]
    got = {r.doc_id: r for r in license_scan.license_report(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][1:6]) == brute_licenses(text), text
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))


@pytest.mark.parametrize(("text", "labels"), [
    ("SPDX-License-Identifier: GPL-3.0-only", "gpl-3"),
    ("This file is licensed under the terms of the GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
    ("Released under the Apache License, Version 2.0", "apache-2"),
    ("licensed under CC BY-NC-SA 4.0", "cc-by-nc,cc-by-nc-sa"),
    ("you need a driving license", ""),
    ("Covered under the Expat license.", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Neither the name of the author nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice appears", "isc"),
    ("This code is released into the public domain.", "public-domain"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("a library of source code in the public square", ""),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "gpl-3"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "gpl-3"),
    ("modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
     "version 2.1 of the License", "lgpl-2.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one.", "mpl-2"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "bsd"),
])
def test_covered_mentions_are_suppressed(spark, text, labels):
    assert license_scan.license_report(table(spark, [text])).first().labels == labels


# ------------------------------------------------------------- exact copies


def test_exact_groups_match_brute_force(spark):
    base = odd_texts()
    texts = [*base, *[t.replace(" ", "\n\t ") for t in base if t], "ab" * 40, "ab" * 41]
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(norm):
        groups[t].append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_dedup_report(table(spark, texts)).collect()}
    for i, t in enumerate(norm):
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (groups[t][0], len(groups[t]), groups[t][0] == i)
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_small_blocks_name_long_texts(spark):
    texts = ["abcdefghij", "abcdefghiX", "Xbcdefghij", "abcdefghij", "abcde", "abcdeabcde", "abcdeabcde"]
    names = {r._row: (r.blocks, r.name) for r in exact_dedup.exact_groups(table(spark, texts), block_chars=2).collect()}
    assert {i for i in names if list(names.values()).count(names[i]) > 1} == {0, 3, 5, 6}


@pytest.mark.parametrize("same_hash", [False, True])
def test_texts_made_of_the_same_blocks_differ(spark, monkeypatch, same_hash):
    if same_hash:
        monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda _: exact_dedup.F.lit(0).cast("long"))
    texts = ["abcdef", "ab", "cd", "ef", "cdabef", "efcdab", "abcd", "cdab", "ababcd", "cdab", "cd"]
    names = {r._row: (r.blocks, r.name) for r in exact_dedup.exact_groups(table(spark, texts), block_chars=2).collect()}
    assert {(i, j) for i in names for j in names if i < j and names[i] == names[j]} == {(2, 10), (7, 9)}


def test_a_long_text_and_its_blocks_all_stay(spark):
    first, second = "b" * exact_dedup.BLOCK_CHARS, "c" * exact_dedup.BLOCK_CHARS
    docs = table(spark, [first + second, first, second, second + first, second])
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [0, 1, 2, 3]


def test_dropping_copies_keeps_columns_and_one_null_id(spark):
    rows = [(None, "same", "s", "r1", "x", "y"), (None, "same", "s", "r2", "x", "y"), (7, "other", None, "r3", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted(r["_row"] for r in kept.collect()) == ["r1", "r3"]


# ------------------------------------------------------------------ simhash


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: r.fingerprint for r in simhash.simhash_report(table(spark, texts)).collect()}
    assert got == {i: f"{brute_fingerprint(t):016x}" for i, t in enumerate(texts)}


@pytest.mark.parametrize("crowded", [1, 1024], ids=["neighbours", "pairs"])
@pytest.mark.parametrize("max_bits", [3, 2])
def test_links_match_all_pairs(spark, crowded, max_bits):
    r = random.Random(9)
    prints = set()
    for _ in range(12):
        value = r.getrandbits(64)
        prints.add(value)
        for _ in range(12):
            value ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 4)))
            prints.add(value)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    component, changed = {p: p for p in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[a] < component[b] and bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                    component[b], changed = component[a], True
    df = spark.createDataFrame([(p,) for p in prints], "print long").coalesce(1)
    got = {x.node: x.component for x in simhash.link_fingerprints(df, max_bits, crowded).collect()}
    assert {p: got.get(p, p) for p in prints} == component


# ------------------------------------------------------------------- mixing


def test_mix_reaches_targets(spark):
    r = random.Random(2)
    sources = [r.choice(["a", "a", "a", "b", "c", "é", None]) for _ in range(400)]
    texts = ["w " * r.randint(0, 60) for _ in sources]
    rows = mixing.mix_report(table(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    size, taken, target = Counter(), Counter(), {}
    for x in rows:
        source = sources[x.doc_id]
        assert x.size == len((texts[x.doc_id] or "").split())
        assert x.taken <= 3 * x.size
        size[source] += x.size
        taken[source] += x.taken
        target[source] = x.target
    weights = dict(zip([*sorted(s for s in size if s), None], (5, 2, 1) * 9, strict=False))
    shares, free, capped = dict.fromkeys(size, 0.0), set(size), sum(size.values())
    while True:
        total = sum(weights[s] for s in free)
        shares |= {s: capped * weights[s] / total for s in free}
        over = {s for s in free if shares[s] > 3 * size[s]}
        if not over:
            break
        shares |= {s: 3 * size[s] for s in over}
        free -= over
        capped = sum(size.values()) - sum(shares[s] for s in size if s not in free)
    for s in size:
        assert target[s] == pytest.approx(shares[s])
        assert abs(taken[s] - target[s]) <= 0.02 * target[s] + 2
    again = mixing.mix_report(table(spark, texts, sources)).collect()
    assert sorted(rows) == sorted(again)


def test_mix_repeats_documents(spark):
    docs = table(spark, ["one two", "w " * 30], ["a", "b"])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(r.doc_id == 0 for r in mixed.collect()) == 3


# ------------------------------------------------------------------ packing


def test_pieces_rebuild_the_tokens(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts(), "a  b\n\n c  ", "a<|endoftext|>b don't 12½", "　wide space  ", " " * 1_000_000 + "a", "b" + "\n" * 1_000_000 + "c"]
    expected = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = packing.pack_documents(table(spark, texts), stretch_tokens=4000).collect()
    tokens, fill = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert (p.start, p.length, p.doc_tokens) == (len(tokens[p.doc_id]), len(ids), len(expected[p.doc_id]))
        tokens[p.doc_id] += ids
        fill[p.sequence_id].append((p.offset, p.length))
    assert tokens == expected
    for parts in fill.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


def test_packing_wastes_less_than_a_sequence_and_balances_cost():
    r = random.Random(1)
    lengths = [r.randint(1, 900) for _ in range(500)]
    used, cost = Counter(), Counter()
    for _, _, size, sequence, _ in packing.pack(lengths):
        used[sequence] += size
        cost[sequence] += size + size * size / 1024
    assert len(used) * packing.SEQUENCE_TOKENS - sum(lengths) < packing.SEQUENCE_TOKENS
    assert max(cost.values()) <= 2 * packing.SEQUENCE_TOKENS


# ----------------------------------------------------------- language model


def test_base_score_is_exact_and_the_model_normalised(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in language_model.language_model_report(table(spark, texts)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_model_scores_match_plain_reading(spark):
    r = random.Random(3)
    texts = [" ".join(r.choice("abcdefgh") * r.randint(1, 4) for _ in range(30)) + f" only{i}" for i in range(60)] + ["", "new words here"]
    docs = table(spark, texts)
    learnt = docs.where("doc_id < 60")
    counts = language_model.count_tokens(learnt)
    vocabulary = language_model.read_vocabulary(counts)
    model = language_model.train(learnt, vocabulary)
    times = Counter(w for t in texts[:60] for w in language_model.tokens_of(t))
    assert len(vocabulary.codes) == sum(n > 1 for n in times.values())  # a token seen once is rare
    units = language_model.Units(vocabulary)
    class_of = {w: vocabulary.unit_class[units[w]] for t in texts for w in language_model.tokens_of(t)}
    begins = vocabulary.shared()[1]

    def chance(far, near, word):
        guess = model.context[near] * model.places[0] + model.context[far] * model.places[1]
        shares = np.exp(model.target @ guess + model.bias)
        c = class_of[word]
        class_chance = shares[c] / shares.sum()
        if c < vocabulary.own:
            return class_chance
        mates = [w for w in times if class_of[w] == c]
        whole = sum(times[w] + 0.1 for w in mates) + 0.1
        if times[word] < 2:
            return class_chance * (times[word] + 0.1) / whole
        together = sum(times[w] + 0.1 for w in mates if times[w] > 1)
        scores = np.exp(model.tokens[begins[c]:begins[c + 1]] @ [*(model.context[near] * model.places[0]), 1])
        return class_chance * together / whole * scores[units[word] - vocabulary.own - begins[c]] / scores.sum()

    rows = {x.doc_id: x.score for x in language_model.score_texts(docs, F.col("doc_id") < 60).collect()}
    for i, text in enumerate(texts):
        words = language_model.tokens_of(text)
        c = [class_of[w] for w in (b"\n", b"\n", *words)]
        assert rows[i] == pytest.approx(sum(math.log10(chance(*c[k:k + 2], w)) for k, w in enumerate(words)), rel=1e-5)
    for far, near in ((0, 1), (3, vocabulary.classes - 1)):
        # what is missing from one is left for words never seen
        assert 0.99 < sum(chance(far, near, w) for w in times) < 1


def test_model_learns_order(spark):
    r = random.Random(5)
    texts = [" ".join(w for _ in range(60) for w in r.choice((("red", "fish"), ("blue", "bird"), ("old", "tree")))) for _ in range(400)]
    rows = language_model.language_model_report(table(spark, texts)).where("held_out").collect()
    assert sum(x.score for x in rows) > 0.85 * sum(x.base_score for x in rows)


# ----------------------------------------------------------------- toxicity


def test_insults_with_inserted_characters_are_found(spark):
    r = random.Random(6)
    plain = ["".join(r.choice(("the", "an", "or", "is", "ti", "on", "er", "ed")) for _ in range(r.randint(1, 4))) for _ in range(900)]
    insults = ["grumbolt", "snivex", "plockwit"]  # stand-ins for insults
    texts, labels = [], []
    for i in range(600):
        words = [r.choice(plain) for _ in range(40)]
        if i % 5 == 0:
            words[r.randrange(40)] = r.choice(insults)
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    texts += [" ".join(plain[:30]) + " grum-bolt", " ".join(plain[:30]) + " Snivexes", " ".join(plain[:30]), None, ""]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = {x.doc_id: x for x in toxicity.toxicity_report(table(spark, texts), labels).collect()}
    held = [rows[i] for i in range(600) if rows[i].held_out]
    assert sum(x.predicted == int(x.doc_id % 5 == 0) for x in held) >= 0.98 * len(held)
    assert [rows[i].predicted for i in range(600, 605)] == [1, 1, 0, 0, 0]


def made_up_lessons(insults, toxic, clean, seed=7):
    """Texts of made-up words, of which the toxic ones hold one of ``insults`` in turn."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(("the", "an", "or", "is", "ti", "on", "er", "ed")) for _ in range(r.randint(1, 4)))
    plain = [word() for _ in range(900)]
    lessons = [({w.encode() for w in r.sample(plain, 30)} | {insults[i % len(insults)].encode()}, 1) for i in range(toxic)]
    return lessons + [({w.encode() for w in r.sample(plain, 30)}, 0) for _ in range(clean)], " ".join(plain[:30])


def predicted(model, text):
    words = list(toxicity.words_of(text))
    return bool(model.score(toxicity.word_margins(words, model.table(), model.bias)).max() >= toxicity.THRESHOLD)


def test_many_rare_insults_are_learnt():
    r = random.Random(3)
    insults = ["".join(r.choice("bcfgjkmpquvwxyz") for _ in range(8)) for _ in range(60)]  # stand-ins for insults
    lessons, plain = made_up_lessons(insults, 480, 480)
    model = toxicity.fit_words(lessons)
    assert sum(predicted(model, f"{plain} {w}") for w in insults) >= 0.95 * len(insults)
    assert not predicted(model, plain)


@pytest.mark.parametrize("hidden", [
    "g r u m b o l t", "G. r. u. m. b. o. l. t.", "gxrxuxmxbxoxlxt", "gru\u200bmb\u200bolt", "g\u2022r\u2022u\u2022m\u2022b\u2022o\u2022l\u2022t",
    "zuq", "z u q", "z\u200bu\u200bq"])
def test_hidden_and_short_insults_are_found(hidden):
    lessons, plain = made_up_lessons(["grumbolt", "zuq"], 120, 480)  # stand-ins for insults
    model = toxicity.fit_words(lessons)
    assert predicted(model, f"{plain} {hidden}")
    assert not predicted(model, plain)


def test_toxicity_without_lessons(spark):
    docs = table(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity_report(docs, none).collect()] == [0, 0]
    assert toxicity.drop_toxic(docs, none).columns == docs.columns


# ------------------------------------------------------------- fingerprints


def test_fingerprints_survive_edits(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    texts = [" ".join(r.choice(words) for _ in range(200)) for _ in range(60)]
    texts += [texts[0], " ".join(texts[1].split()[:150]), None, ""]
    docs = table(spark, texts)
    rows = {x.doc_id: x.print for x in fingerprints.fingerprint_texts(docs, fingerprints.build_lexicon(docs), {"text": "print"}).collect()}
    assert rows[0] == rows[60] and rows[62] == rows[63]
    assert fingerprints.likeness_of(rows[0], rows[60]) == 1
    assert fingerprints.likeness_of(rows[1], rows[61]) > 0.3
    assert max(fingerprints.likeness_of(rows[i], rows[i + 1]) for i in range(2, 50)) < 0.3


# ------------------------------------------------------------- empty tables


@pytest.mark.parametrize("report", [
    license_scan.license_report, exact_dedup.exact_dedup_report, exact_dedup.drop_exact_duplicates, simhash.simhash_report,
    mixing.mix_report, mixing.mix_documents, packing.packing_report, language_model.language_model_report])
def test_empty_table(spark, report):
    assert report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fingerprints_match_plain_reading():
    r = random.Random(8)
    words = [f"t{i}" for i in range(400)]
    lexicon = np.sort(np.array([xxhash.xxh64_intdigest(w.encode()) >> 1 for w in words[:300]], np.int64))
    prints, seeds, whole = fingerprints.Fingerprinter(lexicon), [int(s) for s in fingerprints._SEEDS], (1 << 64) - 1
    for size in (0, 1, 2, 5, 80, 400):
        text = " ".join(r.choices([w.upper() for w in words], k=size))
        codes = {xxhash.xxh64_intdigest(w.lower().encode()) >> 1 for w in text.split()}
        known = codes & set(lexicon.tolist())
        codes = known if len(known) >= fingerprints.FEW_TERMS else codes
        expected = ""
        for part in fingerprints.SUBSET_SIZES:
            for seed in seeds:
                drawn = [c for c in codes if ((c * seed & whole) >> 40) % part == 0]
                expected += f"{sum((c * seeds[0] & whole) ^ (c >> 31) for c in drawn) % (1 << 64) % 65535 + 1:04x}" if drawn else "0000"
        # sparser subsets are left empty from the first size on that no term belongs to
        groups = [expected[i:i + 4 * len(seeds)] for i in range(0, len(expected), 4 * len(seeds))]
        first = next((i for i, g in enumerate(groups) if not g.strip("0")), len(groups))
        assert prints.of(text) == "".join(groups[:first]) + "0" * 4 * len(seeds) * (len(groups) - first)


def test_columns_named_like_working_columns_stay(spark):
    docs = spark.createDataFrame([(i, f"fine words {i}", "a", "b", "c") for i in range(4)],
                                 "doc_id long, text string, _words string, _found string, _toxicity string")
    scanned = license_scan.scan_licenses(docs)
    assert scanned.columns == [*docs.columns, "n_words", "detections"]
    assert {(r["_words"], r["_found"], r.n_words) for r in scanned.collect()} == {("a", "b", 3)}
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r["_toxicity"] for r in kept.collect()} == {"c"}
