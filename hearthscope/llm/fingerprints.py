"""Document fingerprints from the terms that carry its topic (I-Match).

Terms that very few or very many documents use say little about a text. The lexicon keeps the
terms whose share of documents lies in a chosen band, so it has at most as many entries as a
document has distinct terms on average, divided by the band's lower edge, however large the
corpus. Of a text, the distinct terms in the lexicon are sorted and hashed. One such hash breaks
with a single changed term, so several are taken, each over a random subset of the lexicon.
Subsets come in several sizes: small ones survive many changes in a long text, large ones still
hold a term of a short one.

Likeness of two fingerprints is the share of equal hashes among the subsets that have a term of
either text, for the size of subset that tells most.

Defined results: equal texts have equal fingerprints; a text with fewer than ``FEW_TERMS``
lexicon terms is represented by all its terms; a null or empty text has no term, and is like
only another such text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWEST_SHARE = 0.001
HIGHEST_SHARE = 0.3
FEW_TERMS = 3
# One term in so many belongs to a subset, and how many subsets have that size.
SUBSET_SIZES = (4, 16, 64, 256, 1024)
SUBSETS = 24
# Terms that a task counts before it passes them on, and whose hashes it holds.
_KEPT_TERMS = 400_000
_HELD_TERMS = 200_000


def terms_of(text: str | None) -> set[bytes]:
    """The distinct words of a text, lower-cased."""
    return set((text or "").lower().encode("utf-8", "surrogatepass").split())


def _code(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term) >> 1


def build_lexicon(docs: DataFrame, text: str = "text", lowest: float = LOWEST_SHARE, highest: float = HIGHEST_SHARE) -> np.ndarray:
    """Hashes of the terms whose share of documents lies in the band, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        seen = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([-1, *map(_code, counts)], pa.int64()),
                                               pa.array([seen, *counts.values()], pa.int64())], ["term", "documents"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(terms_of(value.as_py()))
                seen += 1
                if len(counts) >= _KEPT_TERMS:
                    yield rows()
                    counts.clear()
                    seen = 0
        if seen:
            yield rows()

    counted = docs.select(text).mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    total = docs.count()
    kept = counted.where((F.col("term") >= 0) & F.col("documents").between(total * lowest, max(total * highest, 1)))
    return np.sort(kept.select("term").toArrow().column(0).to_numpy())


class Fingerprinter:
    """Fingerprints of texts under a lexicon. Holds the hashes of the terms it has met, up to a limit."""

    def __init__(self, lexicon: np.ndarray):
        self._lexicon = lexicon
        self._codes: dict[bytes, int] = {}

    def codes(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the terms that stand for a text."""
        terms, codes = terms_of(text), self._codes
        if len(codes) > _HELD_TERMS:
            codes.clear()
        for term in terms:
            if term not in codes:
                codes[term] = _code(term)
        found = np.sort(np.fromiter(map(codes.__getitem__, terms), np.int64, len(terms)))
        at = np.searchsorted(self._lexicon, found)
        known = found[np.append(self._lexicon, -1)[at] == found]
        return known if len(known) >= FEW_TERMS else found

    def of(self, text: str | None) -> str:
        """The fingerprint of a text."""
        return fingerprint(self.codes(text))


_SEEDS = np.random.default_rng(23).integers(1, 1 << 62, SUBSETS, np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(codes: np.ndarray) -> str:
    """Four hexadecimal digits per subset: a hash of its terms, or zeros without any. ``codes``
    are the hashes of the text's distinct terms, sorted.
    """
    codes = codes.astype(np.uint64)
    drawn = (codes * _SEEDS[:, None]) >> np.uint64(40)
    mixed = codes * _SEEDS[0] ^ (codes >> np.uint64(31))
    hashes = np.zeros((len(SUBSET_SIZES), SUBSETS), np.uint64)
    for level, size in enumerate(SUBSET_SIZES):  # sizes are powers of two
        subset, term = np.nonzero(drawn & np.uint64(size - 1) == 0)
        if not len(subset):
            break
        starts = np.flatnonzero(np.diff(subset, prepend=-1))
        hashes[level, subset[starts]] = np.add.reduceat(mixed[term], starts) % np.uint64(65535) + np.uint64(1)
    return hashes.astype(">u2").tobytes().hex()


def fingerprint_texts(docs: DataFrame, lexicon: np.ndarray, texts: dict[str, str]) -> DataFrame:
    """``docs`` with each text column in ``texts`` replaced by its fingerprint under a new name."""
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(name, T.StringType()) for name in texts.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(lexicon)
        for batch in batches:
            columns = [pa.array([prints.of(text.as_py()) for text in batch.column(i)], pa.string()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[len(texts):], *columns], schema.names)

    return docs.select(*texts, *kept).mapInArrow(run, schema)


def likeness_of(left: str, right: str) -> float:
    """0 to 1: the share of equal hashes among the sparsest subsets of which at least a quarter have
    a term of either text; equal fingerprints are alike.
    """
    if left == right:
        return 1.0
    a, b = (np.frombuffer(x.encode(), "S4").reshape(len(SUBSET_SIZES), SUBSETS) for x in (left, right))
    used = (a != b"0000") | (b != b"0000")
    enough = np.flatnonzero(used.sum(axis=1) * 4 >= SUBSETS)
    level = enough[-1] if len(enough) else 0
    return float(((a == b) & used)[level].sum() / max(1, used[level].sum()))


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints."""
    return pd.Series([likeness_of(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")
