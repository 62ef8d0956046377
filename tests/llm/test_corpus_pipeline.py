"""The corpus pipeline, stage by stage and as a whole, on small made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, size string"


def tables(spark, texts, labels=((0, 0),)):
    """A folder with documents and labels."""
    folder = tempfile.mkdtemp(prefix="hs-corpus-")
    rows = [(i, t, None, "web" if n % 2 else None, None, "r", "s") for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def odd_documents():
    r = random.Random(6)
    prose = [" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    return [*enumerate(prose), (20, prose[0]), (21, prose[1].replace(" ", "\n ")), (21, prose[2]), (None, prose[3]), (None, "only here " * 9),
            (30, None), (31, ""), (32, " \t"), (33, " " * 300_000 + "late word"), (34, "x" * 200_000)]


def test_stages_keep_columns_and_drop_copies(spark):
    folder = tables(spark, odd_documents())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        path = f"{folder}/{len(kept)}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(sorted((r.doc_id is None, r.doc_id or 0, len(r.text or "")) for r in docs.collect()))
    assert len(kept[0]) == len(odd_documents())
    # copies of 0 to 3 and two of the three empty texts go; a text of white space alone is one space
    ids = [(null, doc_id) for null, doc_id, _ in kept[1]]
    assert ids == [*((False, i) for i in range(6)), (False, 30), (False, 32), (False, 33), (False, 34), (True, 0)]


@pytest.mark.parametrize("texts", [odd_documents(), [], [(1, None)], [(None, "a few words")]])
def test_runs_on_odd_and_empty_tables(spark, texts):
    pieces = corpus_pipeline.run(spark, tables(spark, texts)).collect()
    assert bool(pieces) == any((text or "").strip() for _, text in texts)  # only words count in the mix
    assert all(p.offset + p.length <= 1024 for p in pieces)


def test_runs_without_labels(spark):
    assert corpus_pipeline.run(spark, tables(spark, [(1, "some words"), (2, "other ones")], labels=[])).count() > 0
