"""Phrases whose words stand together more often than apart, counted in suffix subtrees.

Every place in a text begins a suffix, cut off after as many words as the longest phrase. In a tree
of all suffixes a node is a phrase, and the leaves below it add up to its count. The tree is never
built as a whole: it is divided at its top into groups of word prefixes, each small enough for one
task. A prefix that would take more than its share of a task is extended by one more word, and again
where that isn't enough, so the most frequent words and even whole frequent lines are spread out.
Each task gets its groups' suffixes in order, which is the order of the subtrees' leaves, and reads
off every node's count as the leaves go by, without keeping them.

Texts are read in portions, within which equal suffixes become one leaf with a count. A prefix that
takes its share of the corpus takes at least half that share of some portion, so counting those
finds every prefix that has to be extended.

Defined results: a null text is empty; a null language is ``und``; phrases never reach over
punctuation or a line's end; scores and their ties are exact integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.llm.rows import settled, shuffle_width

LONGEST_PHRASE = 4
LEAST_COUNT = 30
TOP_PHRASES = 2000
# A candidate goes if a longer one around it has this many hundredths of its count.
ABSORBED_PERCENT = 80
NO_LANGUAGE = "und"
# A prefix is extended if it takes more than one part in so many of a task's share of all suffixes.
PARTS_OF_TASK = 8
PORTION_BYTES = 1 << 22

_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Lower case for A to Z, a full stop for whatever ends a piece, a space for a tab. Words are joined by
# the lowest character, so that a node's leaves come one after another; where a word holds that
# character, a comma stands for it, which no word has.
_JOINT, _STAND_IN = "\0", ","
_PLAIN = bytes.maketrans(_BREAKS + b"\t\0" + bytes(range(65, 91)), b"." * len(_BREAKS) + b" ," + bytes(range(97, 123)))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and text of several documents at a time, pieces parted by lone full stops."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            plain = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
            held[lang].append(plain)
            size += len(plain)
            if size >= PORTION_BYTES:
                yield from ((lang, b".".join(texts)) for lang, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, b".".join(texts)) for lang, texts in held.items())


def suffixes(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """A row of word numbers per place, zeros after the end of its piece, and the words by number."""
    words = pa.array([b".", *text.replace(b".", b" . ").split()], pa.binary()).dictionary_encode()
    numbers = np.concatenate((words.indices.to_numpy()[1:].astype(np.int64), np.zeros(LONGEST_PHRASE, np.int64)))
    count = len(numbers) - LONGEST_PHRASE
    rows = np.column_stack([numbers[i:i + count] for i in range(LONGEST_PHRASE)])
    for i in range(1, LONGEST_PHRASE):
        rows[rows[:, i - 1] == 0, i] = 0
    return rows[rows[:, 0] > 0], words.dictionary


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and how often each stands."""
    numbers, columns = np.zeros(len(rows), np.int64), []
    for column in rows.T:  # the rows so far get numbers without gaps, so the next product stays small
        size = int(column.max(initial=0)) + 1
        known, numbers = np.unique(numbers * size + column, return_inverse=True)
        columns = [c[known // size] for c in columns] + [known % size]
    return np.column_stack(columns), np.bincount(numbers)


def _phrases(rows: np.ndarray, words: pa.Array) -> pa.Array:
    """Rows of word numbers as text."""
    parts = [words.take(pa.array(column, mask=column == 0)) for column in rows.T]
    return pc.binary_join_element_wise(*parts, _JOINT.encode(), null_handling="skip").cast(pa.string())


def _frequent_prefixes(share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per portion its number of words (without a prefix), and the prefixes with half of ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _portions(batches):
            rows, words = suffixes(text)
            prefixes, counts, least = [pa.array([None], pa.string())], [np.array([len(rows)])], share / 2 * len(rows)
            for depth in range(1, LONGEST_PHRASE):
                found, inverse, count = np.unique(_numbered(rows[:, :depth]), return_inverse=True, return_counts=True)
                if not len(found):
                    break
                first = np.zeros(len(found), np.int64)
                first[inverse] = np.arange(len(rows))
                often = count >= least
                prefixes.append(_phrases(rows[first[often], :depth], words))
                counts.append(count[often])
                rows = rows[often[inverse]]
                rows = rows[rows[:, depth] > 0]
            names = pa.concat_arrays(prefixes)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), names, pa.array(np.concatenate(counts), pa.int64())],
                                             ["lang", "prefix", "n"])

    return run


def _numbered(rows: np.ndarray) -> np.ndarray:
    """One number per row, equal for equal rows."""
    numbers = rows[:, 0]
    for column in rows.T[1:]:
        numbers = np.unique(numbers, return_inverse=True)[1] * (int(column.max(initial=0)) + 1) + column
    return numbers


def _leaves(frequent: dict[str, set[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per portion its distinct suffixes, their counts, and the words in the prefix that tells their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _portions(batches):
            rows, words = suffixes(text)
            if not len(rows):
                continue
            rows, counts = _distinct(rows)
            known, depth, extended = frequent.get(lang, set()), np.ones(len(rows), np.int32), np.arange(len(rows))
            for length in range(1, LONGEST_PHRASE):  # rows are sorted, so those with one prefix are together
                if not len(extended):
                    break
                heads = rows[extended, :length]
                new = np.concatenate(([True], (heads[1:] != heads[:-1]).any(axis=1)))
                often = np.array([p in known for p in _phrases(heads[new], words).to_pylist()])
                extended = extended[often[np.cumsum(new) - 1]]
                depth[extended] = length + 1  # also where the piece ends, to tell that others share the prefix
                extended = extended[rows[extended, length] > 0]
            for at in range(0, len(rows), 1 << 16):
                part = slice(at, at + (1 << 16))
                texts = _phrases(rows[part], words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(texts), pa.string()), texts, pa.array(depth[part]), pa.array(counts[part], pa.int64())],
                    ["lang", "suffix", "depth", "n"])

    return run


def _read_nodes(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the nodes above leaves that come in order.

    Nodes below ``least`` are left out, unless other leaves of theirs may lie in another batch or group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, suffix, depth, n = batch.columns
            split = pc.split_pattern(suffix, _JOINT)
            sizes = pc.list_value_length(split).to_numpy()
            numbers = np.full((len(sizes), LONGEST_PHRASE), -1)
            numbers[np.arange(LONGEST_PHRASE) < sizes[:, None]] = split.flatten().dictionary_encode().indices.to_numpy()
            lang_number = lang.dictionary_encode().indices.to_numpy()
            change = np.concatenate(([True], lang_number[1:] != lang_number[:-1]))
            n, depth = n.to_numpy(), depth.to_numpy()
            out = []
            for length in range(1, LONGEST_PHRASE + 1):
                change[1:] |= numbers[1:, length - 1] != numbers[:-1, length - 1]
                start = np.flatnonzero(change)
                total = np.add.reduceat(n, start)
                partial = depth[start] > length
                partial[[0, -1]] = True
                keep = (numbers[start, length - 1] >= 0) & ((total >= least) | partial)
                out += [(lang[i].as_py(), " ".join(split[i].as_py()[:length]).replace(_STAND_IN, _JOINT), length, t)
                        for i, t in zip(start[keep].tolist(), total[keep].tolist(), strict=True)]
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.int64())], ["lang", "phrase", "length", "n"])

    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, length, f`` for every phrase of up to four words that occurs ``least`` times,
    and ``lang, n``, the number of words of each language."""
    texts = docs.select(F.col(text), F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"))
    share = 1 / (PARTS_OF_TASK * shuffle_width(docs))
    seen = settled(texts.mapInArrow(_frequent_prefixes(share), "lang string, prefix string, n long")
                   .groupBy("lang", "prefix").agg(F.sum("n").alias("n")))
    words = seen.where("prefix IS NULL").select("lang", "n")
    # at most two in a share, for each length of prefix
    limit = share / 2 * (words.agg(F.sum("n")).first()[0] or 0)
    frequent = defaultdict(set)
    for row in seen.where(F.col("prefix").isNotNull() & (F.col("n") >= limit)).collect():
        frequent[row.lang].add(row.prefix)
    leaves = texts.mapInArrow(_leaves(dict(frequent)), "lang string, suffix string, depth int, n long")
    grouped = leaves.repartition(shuffle_width(docs), "lang", F.expr("substring_index(suffix, char(0), depth)"))
    nodes = grouped.sortWithinPartitions("lang", "suffix").mapInArrow(_read_nodes(least), "lang string, phrase string, length int, n long")
    return nodes.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("f")).where(F.col("f") >= least), words


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do at its weakest
    joint, and ``score`` is ``2,000,000 a / (l + r)``, a million for parts that only occur together.
    """
    counts, words = phrase_counts(docs, text, lang, least)
    counts = settled(counts)
    candidates = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", "f", "words", F.expr("explode(sequence(1, length - 1)) AS cut")).select(
        "lang", "phrase", "f", "cut", F.expr("array_join(slice(words, 1, cut), ' ') AS left_part"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ') AS right_part"))
    cuts = cuts.join(counts.selectExpr("lang", "phrase AS left_part", "f AS l"), ["lang", "left_part"]) \
        .join(counts.selectExpr("lang", "phrase AS right_part", "f AS r"), ["lang", "right_part"])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(f AS DECIMAL(19,0)) div (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("f").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    inside = candidates.where("length > 2").select("lang", F.col("f").alias("around"), "words", F.expr(
        "explode(flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), i -> struct(i, m))))) AS part")) \
        .groupBy("lang", F.expr("array_join(slice(words, part.i, part.m), ' ')").alias("phrase")).agg(F.max("around").alias("around"))
    absorbed = F.expr(f"CAST(around AS DECIMAL(19,0)) * 100 >= CAST(a AS DECIMAL(19,0)) * {ABSORBED_PERCENT}")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").selectExpr(
        "lang", "CAST(rank AS BIGINT) AS rank", "phrase", "a", "weakest.l AS l", "weakest.r AS r", "n", "weakest.score AS score")
