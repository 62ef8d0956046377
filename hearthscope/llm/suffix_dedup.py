"""Repeated byte strings, found with suffix arrays built by two-stage sorting.

Every byte covered by a string of fixed length that also starts earlier is removed. Strings that
can be equal are brought together first (see :mod:`hearthscope.llm.repeats`); each such lot of
text then gets a suffix array. Only suffixes that do not fall from their first byte to the next
are sorted directly. The others follow from them by scanning the buckets of first bytes in
order: the suffix one byte earlier joins its own bucket in the order in which its successor
comes. Neighbours in the array whose common prefix reaches the string length are equal strings,
and all but the earliest of them are repeats.

Defined results: null is an empty text; matches never cross documents; of rows with equal ids
the later one in the input counts as the later document; a null id comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hearthscope.llm.repeats import Windows, covered, mixed, repeated_windows, run_hashes
from hearthscope.llm.substring_dedup import as_places

STRING_BYTES = 100
ANCHOR_BYTES = 32
_COMPARE_ROWS = 1 << 17


def _byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ANCHOR_BYTES bytes, and the texts' sizes."""
    text, sizes = b"".join(texts), np.array([len(t) for t in texts])
    if len(text) < ANCHOR_BYTES:
        return np.zeros(0, np.uint64), sizes
    eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).copy()
    return run_hashes(mixed(eights, eights), 8, ANCHOR_BYTES), sizes


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in the order of their first ``depth`` bytes."""
    size = len(text)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    falls = text > padded[1:size + 1]
    rising = np.flatnonzero(~falls)
    heads = np.lib.stride_tricks.sliding_window_view(padded, depth)
    direct = rising[np.argsort(np.ascontiguousarray(heads[rising]).view(f"S{depth}").ravel(), kind="stable")]
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if falls[-1]:
        induced[text[-1]].append(np.array([size - 1]))
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[direct_ends[byte]:direct_ends[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[falls[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[before])) + 1
            for part in np.split(before, cuts):
                induced[text[part[0]]].append(part)
    return np.concatenate(order).astype(np.int64)


def later_strings(places: np.ndarray, data: list[bytes]) -> np.ndarray:
    """Which strings that start in these segments also start in an earlier place among them."""
    text = np.frombuffer(b"".join(data), np.uint8)
    begins = np.cumsum([0, *map(len, data)])[:-1]
    sizes = places[:, 3]
    segment = np.repeat(np.arange(len(places)), sizes)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    string = np.full(len(text), -1)
    string[begins[segment] + offset] = np.arange(len(segment))
    order = suffix_order(text, STRING_BYTES)
    order = order[string[order] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(text, STRING_BYTES)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), _COMPARE_ROWS):
        here = order[at:at + _COMPARE_ROWS]
        new[at:at + len(here)] = (strings[here] != strings[order[at - 1:at - 1 + len(here)]]).any(axis=1)
    group, which = np.cumsum(new), string[order]
    rank = np.lexsort((places[segment[which], 2] + offset[which], places[segment[which], 1], places[segment[which], 0], group))
    repeats = np.concatenate(([False], group[rank][1:] == group[rank][:-1]))
    later = np.zeros(len(segment), bool)
    later[which[rank]] = repeats
    return as_places(places, later)


def drop_repeated_bytes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: the removed stretches of bytes (start and end) and the
    bytes that stay.
    """
    windows = Windows(_byte_runs, ANCHOR_BYTES, STRING_BYTES, within=True)

    def chunks(data: bytes, places: np.ndarray) -> list[bytes]:
        return [data[start:start + size - 1 + STRING_BYTES] for start, size in places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, places in zip(batch.column(1), batch.column(2), strict=True):
                data = spread(packed.as_py())
                sizes.append(len(data))
                if not places.is_valid:
                    spans.append([])
                    kept.append(data)
                    continue
                gone = covered(places, STRING_BYTES, len(data))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    found = repeated_windows(docs, windows, chunks, later_strings, text, doc_id)
    return found.select("doc_id", "packed", "places").mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go, in how many stretches, and the SHA-256 of the rest."""
    return drop_repeated_bytes(docs).selectExpr(
        "doc_id", "n_bytes", "n_bytes - octet_length(kept) AS n_removed", "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256")
