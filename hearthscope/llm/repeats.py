"""Windows of text that occur earlier in the corpus, found without comparing documents in pairs.

A window is a fixed number of consecutive units (bytes or words) of one document. Its key is the
smallest hash among its short runs of units (winnowing), so equal windows have equal keys
wherever they stand, and neighbouring windows mostly share one. A document thus falls into
segments of windows with one key, and only segments whose key occurs again matter:

1. Each task reduces its documents to segments: key, a hash of the segment's content, and place.
   Copies within the task are settled there, so a passage with very many copies sends one
   segment per task.
2. Segments meet by key. Where a key comes back with equal content, all but the earliest
   segment repeat it. Where the content differs, some of the windows may still be equal: those
   segments are compared.
3. The compared segments are read from their documents and meet by key again; the operator's own
   method then finds which of their windows occur earlier.
4. The repeated windows return to their documents.

Documents are ordered by id, a null id last, and rows with one id by their place in the input.
Texts cross the network compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.rows import ROW, numbered, settled, shuffle_width

_LAST = (1 << 63) - 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SEGMENT = "key long, content long, doc long, _row long, start int, windows int, state int"
_NAMES = ["key", "content", "doc", ROW, "start", "windows", "state"]
_TYPES = [pa.int64()] * 4 + [pa.int32()] * 3
# PATTERN is open, and may hold one window twice.
OPEN, REPEATED, COMPARED, PATTERN = 0, 1, 2, 3
# Bytes of text that one task hashes at a time, and settles at a time.
_HASHED_BYTES, _SETTLED_BYTES = 1 << 18, 1 << 23


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two hashes, in order."""
    x = a * _A
    x += b
    x ^= x >> np.uint64(32)
    x *= _B
    x ^= x >> np.uint64(29)
    return x


def run_hashes(hashes: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of every run of ``wanted`` units, from those of every run of ``size`` units."""
    while size < wanted:
        step = min(size, wanted - size)
        hashes = mixed(hashes[:len(hashes) - step], hashes[step:])
        size += step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def close_repeats(runs: np.ndarray, keys: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal runs less than a window apart that are the smallest of a window, in pairs."""
    edge = np.full(reach - 1, ~np.uint64(0))
    # the largest key among the windows around a run is its own hash if it is the smallest of any
    smallest = np.flatnonzero(~sliding_min(np.concatenate((edge, ~keys, edge)), reach) == runs)
    same = (runs[smallest[1:]] == runs[smallest[:-1]]) & (np.diff(smallest) < reach)
    return smallest[:-1][same], smallest[1:][same]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` consecutive units. ``units`` gives the hashes of every run of
    ``run`` units over several texts laid end to end, and the number of units in each text.

    ``within`` says whether a window that occurs earlier in its own document counts too.
    """

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    run: int
    length: int
    within: bool

    @property
    def reach(self) -> int:
        """Runs in a window, which is also the longest segment."""
        return self.length - self.run + 1

    def segments(self, texts: list[bytes]) -> np.ndarray:
        """A row per segment: its text's number, key, content hash, first window, windows, state."""
        runs, sizes = self.units(texts)
        if len(runs) < self.reach:
            return np.zeros((0, 6), np.int64)
        keys = sliding_min(runs, self.reach)
        begin = np.cumsum(sizes) - sizes
        end = np.maximum(begin, begin + sizes - self.length + 1)  # after the last window
        change = np.concatenate(([True], keys[1:] != keys[:-1]))
        for edge in (begin, end):
            change[edge[edge < len(keys)]] = True
        start = np.flatnonzero(change)
        windows = np.diff(start, append=len(keys))
        owner = np.searchsorted(begin, start, "right") - 1
        inside = start < end[owner]
        start, windows, owner = start[inside], windows[inside], owner[inside]
        state = np.where(windows > self.reach, PATTERN, OPEN)
        if self.within:  # equal windows of one segment hold its key's run in two places
            one, other = close_repeats(runs, keys, self.reach)
            twice = np.searchsorted(other, start + windows + self.reach - 1) > np.searchsorted(one, start)
            state[twice & (windows > 1)] = PATTERN
        if (windows > self.reach).any():  # longer than one run of units can make it: cut it
            pieces = -(-windows // self.reach)
            inner = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * self.reach
            windows = np.minimum(np.repeat(windows, pieces) - inner, self.reach)
            start, owner, state = np.repeat(start, pieces) + inner, np.repeat(owner, pieces), np.repeat(state, pieces)
        content = windows.astype(np.uint64)
        for first in (start, start + windows - 1):
            for at in (*range(0, self.reach - 1, self.run), self.reach - 1):
                content = mixed(content, runs[first + at])
        return np.column_stack([owner, keys[start].view(np.int64), content.view(np.int64), start - begin[owner], windows, state])


def settle(rows: np.ndarray, windows: Windows) -> np.ndarray:
    """Decide what is known among segments that met: sets their state and returns them in order.

    ``rows`` has the columns of a segment; texts too short for a window give none.
    """
    if not len(rows):
        return rows
    order = np.lexsort((rows[:, 4], rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))
    rows = rows[order]
    new_key = np.concatenate(([True], rows[1:, 0] != rows[:-1, 0]))
    new_content = new_key | np.concatenate(([True], rows[1:, 1] != rows[:-1, 1]))
    first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    if windows.within:
        repeated = ~new_content
    else:
        repeated = rows[:, 3] != rows[first, 3]
    rows[repeated, 6] = REPEATED
    return rows


def _compared(rows: np.ndarray) -> np.ndarray:
    """Of segments that met by key, in order: those to compare and those that repeat others."""
    new_key = np.concatenate(([True], rows[1:, 0] != rows[:-1, 0]))
    group = np.cumsum(new_key) - 1
    new_content = new_key | np.concatenate(([True], rows[1:, 1] != rows[:-1, 1]))
    several = np.bincount(group, new_content)[group] > 1
    rows[(rows[:, 6] == OPEN) & several | (rows[:, 6] == PATTERN), 6] = COMPARED
    return rows[rows[:, 6] != OPEN]


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, i]).cast(t) for i, t in enumerate(_TYPES)], _NAMES)


def _segments(texts: DataFrame, windows: Windows) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, places, held, size, settled_size = [], [], [], 0, 0

        def hashed() -> None:
            rows = windows.segments(texts)
            held.append(np.column_stack([rows[:, 1:3], np.array(places, np.int64)[rows[:, 0]], rows[:, 3:]]))

        for batch in batches:
            for text, doc, row in zip(*(batch.column(i) for i in range(3)), strict=True):
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
                places.append((doc.as_py(), row.as_py()))
                size += len(texts[-1])
                if size >= _HASHED_BYTES:
                    hashed()
                    settled_size += size
                    texts, places, size = [], [], 0
                if settled_size >= _SETTLED_BYTES:
                    yield _batch(settle(np.concatenate(held), windows))
                    held, settled_size = [], 0
        if texts:
            hashed()
        if held:
            yield _batch(settle(np.concatenate(held), windows))

    return texts.mapInArrow(run, _SEGMENT)


def _met(segments: DataFrame, windows: Windows) -> DataFrame:
    """Segments that repeat another or must be compared, after all with one key have met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([c.to_numpy() for c in b.columns]).astype(np.int64) for b in batches if b.num_rows]
        if parts:
            rows = np.concatenate(parts)
            known = rows[:, 6] == REPEATED
            yield _batch(rows[known])
            if not known.all():
                yield _batch(_compared(settle(rows[~known], windows)))

    # what a task has settled needs no meeting and is dealt by document instead
    target = F.when(F.col("state") == REPEATED, F.col(ROW)).otherwise(F.col("key"))
    return segments.repartition(shuffle_width(segments), target).mapInArrow(run, _SEGMENT)


def _packed(docs: DataFrame, text: str) -> DataFrame:
    """``_row, doc, packed``: the texts compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data = [squeeze((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(data, pa.binary())], ["doc", ROW, "packed"])

    return docs.mapInArrow(run, f"doc long, {ROW} long, packed binary")


def _places(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ROW).agg(F.collect_list(F.struct("start", "windows", "key")).alias("places"))


def _pairs(column: pa.Array) -> np.ndarray:
    """Start and number of windows from one document's places."""
    values = column.values
    return np.column_stack([values.field("start").to_numpy(), values.field("windows").to_numpy()]).astype(np.int64)


def repeated_windows(docs: DataFrame, windows: Windows, payload: Callable[[bytes, np.ndarray], list[bytes]],
                     compare: Callable[[np.ndarray, list[bytes]], np.ndarray], text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, _row, packed, places``: every row with its compressed text and the places of its
    repeated windows (null without any).

    ``payload`` cuts from a text what has to be compared for each of its places;
    ``compare`` gets segments (document, row, first window, windows) and their payloads, of which
    equal windows are together, and returns row, start and number of windows that repeat.
    """
    texts = numbered(docs, text, doc_id).select(text, F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("doc"), ROW)
    met = settled(_met(_segments(texts, windows), windows))
    packed = _packed(texts, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                places = batch.column(3).slice(i, 1).flatten()
                starts = places.field("start").to_numpy()
                sizes = places.field("windows").to_numpy()
                data = payload(spread(batch.column(2)[i].as_py()), np.column_stack([starts, sizes]).astype(np.int64))
                same = np.full(len(starts), 1)
                yield pa.RecordBatch.from_arrays(
                    [places.field("key"), pa.array(same * batch.column(1)[i].as_py()), pa.array(same * batch.column(0)[i].as_py()),
                     pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(data, pa.binary())],
                    ["key", "doc", ROW, "start", "windows", "data"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts).sort_by("key")
            places = np.column_stack([table.column(c).to_numpy() for c in ("doc", ROW, "start", "windows")]).astype(np.int64)
            keys = table.column("key").to_numpy()
            ends = np.flatnonzero(np.concatenate((keys[1:] != keys[:-1], [True]))) + 1
            begin = 0
            for end in ends:  # keys are taken together up to a limit, and never divided
                if end - begin >= 8192 or end == len(keys):
                    found = compare(places[begin:end], table.column("data").slice(begin, end - begin).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[:, 0]), pa.array(found[:, 1], pa.int32()), pa.array(found[:, 2], pa.int32())],
                        [ROW, "start", "windows"])
                    begin = end

    open_places = _places(met.where(F.col("state") == COMPARED))
    chunks = packed.join(open_places, ROW).select(ROW, "doc", "packed", "places").mapInArrow(
        cut, f"key long, doc long, {ROW} long, start int, windows int, data binary")
    late = chunks.repartition(shuffle_width(docs), "key").mapInArrow(meet, f"{ROW} long, start int, windows int")
    repeated = met.where(F.col("state") == REPEATED).select(ROW, "start", "windows").union(late)
    places = repeated.groupBy(ROW).agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    ids = F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id")
    return packed.join(places, ROW, "left").select(ids, ROW, "packed", "places")


def covered(places: pa.Scalar, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a repeated window."""
    edges = np.zeros(size + 1, np.int64)
    if places.is_valid:
        start = places.values.field("start").to_numpy()
        np.add.at(edges, start, 1)
        np.add.at(edges, start + places.values.field("windows").to_numpy() - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0
