"""Packing tokenised documents into training sequences of balanced cost.

Attention makes a piece of text cost its length plus a share of its length squared. Within a
stretch of documents, enough sequences are opened to hold every token; documents are dealt in
descending length, each to the sequence of lowest cost that still has room, and what does not
fit goes on to the next such sequence. A stretch therefore wastes less than one sequence, and
no sequence collects all the long pieces.

Each task packs its own share of the input, in stretches of a fixed number of tokens, so
nothing is shuffled and memory stays bounded however long the documents are. A sequence's id is
its task's number and a count, the same on every run over the same stored table.

Defined results: a null text is an empty one, and an empty text is its closing token alone;
repeated rows are packed once per row; an id may be of any type and is passed through.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
STRETCH_TOKENS = 1 << 22
# Cost of a piece: its length, and its length squared times this.
QUADRATIC = 1 / 1024
CLOSING_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The same vocabulary with its special tokens, for the texts that the ranks can't take.
TOKENIZER_FILE = "byte_bpe_50k.json"
# Its one special token, which counts as such where a text holds it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# The split pattern looks back over a run of white space, for which longer ones leave no room.
LONGEST_BLANK = 100_000
_BLANKS = re.compile(r"\s{64,}")
# How this vocabulary's tokeniser splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of tokens in base 64 and their ranks, which are the ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text, as the tokenizers library gives them for this vocabulary.

    The ranks do it several times as fast; texts with a very long run of white space go to the
    tokenizers library itself, whose file lies beside the ranks.
    """
    encoding, whole = load_encoding(ranks), None

    def encode(text: str) -> np.ndarray:
        nonlocal whole
        if len(text) >= LONGEST_BLANK and any(m.end() - m.start() >= LONGEST_BLANK for m in _BLANKS.finditer(text)):
            whole = whole or Tokenizer.from_file(os.path.join(os.path.dirname(ranks), TOKENIZER_FILE))
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS, quadratic: float = QUADRATIC) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``document, start, length, sequence, offset`` for documents of these lengths."""
    open_sequences = [(0.0, s, 0) for s in range(-(-sum(lengths) // capacity))]
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[doc]:
            cost, sequence, used = heapq.heappop(open_sequences)
            size = min(capacity - used, lengths[doc] - start)
            yield doc, start, size, sequence, used
            start += size
            if used + size < capacity:
                heapq.heappush(open_sequences, (cost + size + quadratic * size * size, sequence, used + size))


def padded_length(tokens: int, capacity: int = SEQUENCE_TOKENS) -> int:
    """A sequence is padded to ``capacity`` unless its length is a power of two."""
    return tokens if tokens & (tokens - 1) == 0 else capacity


def _stretches(batches: Iterable[pa.RecordBatch], encode: Callable[[str], np.ndarray], most: int) -> Iterator[tuple[list, list]]:
    """Document ids and their token ids, for about ``most`` tokens at a time."""
    ids, docs, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            tokens = np.append(encode(text.as_py() or ""), np.uint32(CLOSING_ID)).astype("<u4", copy=False)
            ids.append(doc_id)
            docs.append(tokens)
            held += len(tokens)
            if held >= most:
                yield ids, docs
                ids, docs, held = [], [], 0
    if docs:
        yield ids, docs


def pack_documents(docs: DataFrame, ranks: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, stretch_tokens: int = STRETCH_TOKENS) -> DataFrame:
    """One row per piece: its document, where it starts there and how long it is, the document's
    tokens, its sequence, where it lies there, the sequence's padded length, and ``ids``, the
    piece's token ids as little-endian unsigned 32-bit numbers.
    """
    path = ranks or default_ranks()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "padded_length", "ids"]
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType),
                           *(T.StructField(n, T.LongType()) for n in names[1:-1]), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = token_encoder(path), TaskContext.get().partitionId() << 33
        for ids, tokens in _stretches(batches, encode, stretch_tokens):
            lengths = [len(t) for t in tokens]
            pieces = np.array(list(pack(lengths, capacity)), np.int64).reshape(-1, 5)
            doc, start, size, sequence, offset = pieces.T
            filled = np.bincount(sequence, size).astype(np.int64)
            padded = np.array([padded_length(int(n), capacity) for n in filled])
            for at in range(0, len(pieces), 4096):
                s = slice(at, at + 4096)
                cut = [tokens[d][b:b + n].tobytes() for d, b, n in zip(doc[s], start[s], size[s], strict=True)]
                columns = [start[s], size[s], np.array(lengths)[doc[s]], first + sequence[s], offset[s], padded[sequence[s]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d].as_py() for d in doc[s]], ids[0].type), *map(pa.array, columns), pa.array(cut, pa.binary())], names)
            first += len(filled)

    return docs.select(doc_id, text).mapInArrow(run, schema)


def packing_report(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    return pack_documents(docs).selectExpr("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens",
                                           "sequence_id", "offset", "padded_length")
