"""Repeated passages of words, found by comparing windows that share a winnowed anchor.

The anchor of a window of words is the smallest hash among its short runs of words. Documents
meet where they share an anchor; there the windows are compared by hashes of all their words, and
neighbouring repeated windows join into maximal repeats, none shorter than a window. A word is
removed if it lies in a repeat that also starts in a document with a smaller id.

Defined results: a null text has no words; repeats inside one document stay; of rows with equal
ids the later one in the input counts as the later document; a null id comes last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from hearthscope.llm.repeats import Windows, covered, repeated_windows, run_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _word_runs(run: int):
    def units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [text.split() for text in texts]
        sizes = np.array([len(w) for w in words])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
        return (run_hashes(hashes, 1, run) if len(hashes) >= run else hashes[:0]), sizes

    return units


def later_windows(places: np.ndarray, data: list[bytes]) -> np.ndarray:
    """Which windows, given as hashes per segment, an earlier document has as well."""
    sizes = places[:, 3]
    hashes = np.frombuffer(b"".join(data), np.uint64)
    segment = np.repeat(np.arange(len(places)), sizes)
    order = np.lexsort((places[segment, 1], places[segment, 0], hashes))
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(hashes), bool)
    later[order] = places[segment[order], 1] != places[segment[first], 1]
    return as_places(places, later)


def as_places(places: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Row, start and number of windows of every stretch of marked windows."""
    sizes = places[:, 3]
    segment = np.repeat(np.arange(len(places)), sizes)
    offset = np.arange(len(marked)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(marked)
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(segment[at]) != 0)))) if len(at) else at
    lengths = np.diff(begins, append=len(at))
    begins = at[begins]
    return np.column_stack([places[segment[begins], 1], places[segment[begins], 2] + offset[begins], lengths])


def drop_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
                        text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: the words that stay, joined by single spaces (UTF-8)."""
    windows = Windows(_word_runs(anchor), anchor, window, within=False)

    def hashes(data: bytes, places: np.ndarray) -> list[bytes]:
        whole = run_hashes(windows.units([data])[0], anchor, window)
        return [whole[start:start + size].tobytes() for start, size in places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc, data, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words = spread(data.as_py()).split()
                gone = covered(places, window, len(words))
                kept = words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "n_words", "n_removed", "kept"]) if rows else pa.RecordBatch.from_pylist([], _SCHEMA)

    found = repeated_windows(docs, windows, hashes, later_windows, text, doc_id)
    return found.select("doc_id", "packed", "places").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def repeated_words_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many go, and the SHA-256 of those that stay."""
    return drop_repeated_words(docs).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
