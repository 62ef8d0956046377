"""Scoring text with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token in two steps: its class from the two tokens before it, then the token
within the class from the token just before. The most frequent tokens are classes of their own; the others share classes by
their last letters. A context's classes have vectors that are weighted and added; the product with
the vector of a class, or of a frequent token among those of its class, plus a bias, is the score.
Rare tokens have no vector: within its class such a token is as likely as its smoothed count says.

Vectors and classes grow with the corpus. A token is frequent from a count that rises more slowly
than the corpus does, and there are about four times the square root of their number of classes.

Training compares each token with noise drawn from the classes' frequencies, so no step needs
the sum over all classes. Every task trains on its share of the text from the same start, and
the parameters are averaged by the number of tokens behind them. For scoring, batched matrix
products give every context's exact normaliser, so the probabilities sum to one.

Token counts are exact and cover all training text. Frequent tokens travel to every task: N tokens
of text have at most 3400 times the fourth root of N of them. The rest are looked up by a join, one
row per document and rare token.

Defined results: a null or empty text is its end token alone; null ids count as training text;
repeated rows are scored, and learnt from, once per row.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.rows import ROW, numbered, settled

VECTOR = 24
NOISE = 24
BATCH = 4096
RATE = 0.15
SMOOTHING = 0.1
FREQUENT = 3400
END = b"\n"
_KEPT_WORDS = 300_000
_SCORES = 1 << 21
_SCORED_TOKENS = 1 << 17
_LN10 = np.log(10)


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A to Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-2:]) >> 1


def frequent_times(total: int) -> float:
    """How often a token must occur among ``total`` to be frequent."""
    return max(2.0, total ** 0.75 / FREQUENT)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token, ending, times`` for every distinct token (by its hash) of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            codes = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
            endings = np.fromiter(map(_ending, counts), np.int32, len(counts))
            arrays = [pa.array(codes), pa.array(endings), pa.array(np.fromiter(counts.values(), np.int64, len(counts)))]
            return pa.RecordBatch.from_arrays(arrays, ["token", "ending", "times"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) >= _KEPT_WORDS:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    counted = texts.select("text").mapInArrow(run, "token long, ending int, times long")
    return counted.groupBy("token").agg(F.max("ending").alias("ending"), F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """What every task knows of the counts.

    Units are the frequent tokens in the order of their classes, then the endings that stand for
    rare tokens. The first ``own`` tokens are the classes of the same numbers.
    """

    total: int
    distinct: int
    codes: np.ndarray
    own: int
    unit_class: np.ndarray
    unit_times: np.ndarray
    class_times: np.ndarray
    class_distinct: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_times)

    def shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Smoothed counts of the frequent tokens that share classes, and where each class's begin."""
        tokens = slice(self.own, len(self.codes))
        return self.unit_times[tokens] + SMOOTHING, np.searchsorted(self.unit_class[tokens], np.arange(self.classes + 1))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, frequent tokens and classes from a table of counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("times") >= frequent_times(total)).toArrow()
    codes, ending, times = (frequent.column(c).to_numpy() for c in ("token", "ending", "times"))
    endings = max(1, 2 * math.isqrt(len(codes)))
    own = min(endings, len(codes))
    order = np.lexsort((codes, -times))
    classes = np.concatenate([np.arange(own), own + ending[order[own:]] % endings])
    by_class = np.argsort(classes, kind="stable")
    order, classes = order[by_class], classes[by_class]
    class_times, class_distinct = np.zeros(own + endings), np.zeros(own + endings)
    for number, t, n in counts.groupBy(F.col("ending") % endings).agg(F.sum("times"), F.count(F.lit(1))).collect():
        class_times[own + number], class_distinct[own + number] = t, n
    np.subtract.at(class_times, own + ending[order[:own]] % endings, times[order[:own]])
    np.subtract.at(class_distinct, own + ending[order[:own]] % endings, 1)
    class_times[:own], class_distinct[:own] = times[order[:own]], 1
    return Vocabulary(total, distinct, codes[order], own, np.concatenate([classes, own + np.arange(endings)]),
                      np.concatenate([times[order], np.zeros(endings, np.int64)]), class_times, class_distinct)


class Units(dict):
    """The unit of each word."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.frequent = {code: unit for unit, code in enumerate(vocabulary.codes.view(np.uint64).tolist())}
        self.endings = len(vocabulary.unit_class) - len(vocabulary.codes)

    def __missing__(self, word: bytes) -> int:
        unit = self.frequent.get(xxhash.xxh64_intdigest(word))
        if unit is None:
            unit = len(self.frequent) + _ending(word) % self.endings
        self[word] = unit
        return unit


class Lookup(Units):
    """Numbers words as they come; arrays hold each number's unit and hash."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.units, self.codes = array("q"), array("Q")

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        unit = self.frequent.get(code)
        self.units.append(len(self.frequent) + _ending(word) % self.endings if unit is None else unit)
        self.codes.append(code)
        self[word] = number = len(self.codes) - 1
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def trim(self) -> None:
        if len(self) > _KEPT_WORDS:
            self.clear()
            self.units, self.codes = array("q"), array("Q")


@dataclass
class LogBilinear:
    """Vectors of classes as context and as prediction, the two places' weights, biases, and the
    vectors of frequent tokens in shared classes, each with its bias at the end.
    """

    context: np.ndarray
    places: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    tokens: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, seed: int = 11) -> LogBilinear:
        """Before training every token is as likely as its count says."""
        r, size = np.random.default_rng(seed), (vocabulary.classes, VECTOR)
        times = vocabulary.shared()[0]
        tokens = np.column_stack([np.zeros((len(times), VECTOR)), np.log(times)])
        return cls(r.normal(0, 0.3, size), np.ones((2, VECTOR)), r.normal(0, 0.1, size), np.log(_noise(vocabulary)), tokens)

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.places, self.target, self.bias, self.tokens]

    def rows(self) -> np.ndarray:
        """All parameters as rows of one width."""
        plain = np.concatenate([self.context, self.places])
        return np.concatenate([np.column_stack([plain, np.zeros(len(plain))]), np.column_stack([self.target, self.bias]), self.tokens])

    @classmethod
    def from_rows(cls, rows: np.ndarray, classes: int) -> LogBilinear:
        context, places, target, tokens = np.split(rows, np.cumsum([classes, 2, classes]))
        return cls(context[:, :-1], places[:, :-1], target[:, :-1], target[:, -1], tokens)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of a class after another one place before, and two, and the log of each
        context's sum over classes (indexed by the nearer class, then the farther).
        """
        near = (self.context * self.places[0]) @ self.target.T + self.bias
        far = (self.context * self.places[1]) @ self.target.T
        normaliser = np.empty_like(near)
        grown = np.exp(far - far.max(axis=1, keepdims=True))
        for i in range(len(near)):
            top = near[i].max()
            normaliser[i] = np.log(grown @ np.exp(near[i] - top)) + top + far.max(axis=1)
        return near, far, normaliser

    def within_classes(self, begins: np.ndarray) -> np.ndarray:
        """After each class, the log of each class's sum over the frequent tokens that share it."""
        guess, tokens = (self.context * self.places[0]).astype(np.float32), self.tokens.astype(np.float32)
        sums = np.zeros((len(guess), len(guess)))
        for number in np.flatnonzero(np.diff(begins)):
            vectors = tokens[begins[number]:begins[number + 1]]
            step = max(1, _SCORES // len(vectors))
            for at in range(0, len(guess), step):
                scores = guess[at:at + step] @ vectors[:, :-1].T + vectors[:, -1]
                top = scores.max(axis=1, keepdims=True)
                sums[at:at + step, number] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
        return sums


def _summed(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by owner."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    out = np.zeros((size, values.shape[1]), values.dtype)
    out[owner[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


class Trainer:
    """Noise-contrastive steps with a step size per parameter."""

    def __init__(self, vocabulary: Vocabulary, seed: int):
        self._parts = [p.astype(np.float32) for p in LogBilinear.start(vocabulary).parts()]
        self._squares = [np.full_like(p, 1e-2) for p in self._parts[:-1]]
        self._noise = _noise(vocabulary)
        self._log_noise = np.log(NOISE * self._noise).astype(np.float32)
        self._random = np.random.default_rng(seed)
        times, begins = vocabulary.shared()
        self._class_of = vocabulary.unit_class[vocabulary.own:len(vocabulary.codes)].astype(np.uint16)
        share = np.log(times / np.bincount(self._class_of, times)[self._class_of]) if len(times) else times
        self._log_share = share.astype(np.float32)
        self._parts[-1][:, -1] = share  # noise-contrastive scores are log probabilities
        self._token_squares = np.ones_like(self._parts[-1])
        self.seen = np.zeros(len(times))

    def step(self, far: np.ndarray, near: np.ndarray, token: np.ndarray) -> None:
        """Learn to tell classes from noise."""
        context, places, target, bias, _ = self._parts
        size = len(context)
        drawn = self._random.choice(size, NOISE, p=self._noise)
        guess = (context * places[0])[near]
        guess += (context * places[1])[far]
        back, noise = target[token], target[drawn]
        right = 1 - _sigmoid(np.einsum("ij,ij->i", guess, back) + (bias - self._log_noise)[token])
        wrong = -_sigmoid(guess @ noise.T + (bias - self._log_noise)[drawn])
        back *= right[:, None]
        back += wrong @ noise
        to_near, to_far = _summed(back, near, size), _summed(back, far, size)
        away = wrong.T @ guess
        guess *= right[:, None]
        pull, lift = _summed(guess, token, size), np.bincount(token, right, size).astype(np.float32)
        np.add.at(pull, drawn, away)
        np.add.at(lift, drawn, wrong.sum(axis=0))
        moves = [to_near * places[0] + to_far * places[1],
                 np.stack([(to_near * context).sum(axis=0), (to_far * context).sum(axis=0)]), pull, lift]
        for part, square, move in zip(self._parts, self._squares, moves, strict=False):
            move = move / len(token)
            square += move * move
            part += RATE * move / np.sqrt(square)

    def step_within(self, near: np.ndarray, token: np.ndarray) -> None:
        """Learn to tell frequent tokens from others of their class.

        The tokens come in random order, so the one before from the same class serves as noise.
        """
        context, places, _, _, tokens = self._parts
        group = self._class_of[token]
        order = np.argsort(group, kind="stable")
        near, token, group = near[order], token[order], group[order]
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        before = np.arange(-1, len(token) - 1)
        before[first] = np.append(first[1:], len(token)) - 1
        guess = np.column_stack([context * places[0], np.ones(len(context), np.float32)])[near]
        other, vectors, share = guess[before], tokens[token], self._log_share[token]
        right = 1 - _sigmoid(np.einsum("ij,ij->i", guess, vectors) - share)
        wrong = _sigmoid(np.einsum("ij,ij->i", other, vectors) - share)
        guess *= right[:, None]
        other *= wrong[:, None]
        guess -= other
        order = np.argsort(token)
        token = token[order]
        first = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        move, moved = np.add.reduceat(guess[order], first, axis=0), token[first]
        self._token_squares[moved] += move * move
        tokens[moved] += RATE * move / np.sqrt(self._token_squares[moved])
        self.seen[moved] += np.diff(first, append=len(token))

    def result(self) -> LogBilinear:
        return LogBilinear(*(p.astype(np.float64) for p in self._parts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


def _noise(vocabulary: Vocabulary) -> np.ndarray:
    share = vocabulary.class_times + 1.0
    return share / share.sum()


def _contexts(classes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one before each token; a text starts as if after two ends."""
    before = np.concatenate([np.full(2, end, classes.dtype), classes])
    return before[:-2], before[1:-1]


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Fit the model to column ``text``. A task's parameters count by its tokens, the vector of a
    token by how often the task has seen it.
    """
    columns = [f"v{i}" for i in range(VECTOR + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, trainer, seen = Units(vocabulary), Trainer(vocabulary, 1), 0
        own, frequent = vocabulary.own, len(vocabulary.codes)
        held, size = [], 0

        def learn() -> None:
            rows = np.concatenate(held, axis=1)
            rows = rows[:, np.random.default_rng(seen).permutation(rows.shape[1])]
            classes = np.stack([*rows[:2], vocabulary.unit_class[rows[2]]]).astype(np.uint16)  # small types sort fast
            for at in range(0, rows.shape[1], BATCH):
                trainer.step(*classes[:, at:at + BATCH])
            rows = rows[:, (rows[2] >= own) & (rows[2] < frequent)]
            if rows.shape[1]:
                trainer.step_within(rows[1], rows[2] - own)

        for batch in batches:
            for text in batch.column(0):
                words = tokens_of(text.as_py())
                found = np.fromiter(map(units.__getitem__, words), np.int32, len(words))
                classes = vocabulary.unit_class[found]
                held.append(np.stack([*_contexts(classes, classes[-1]), found]).astype(np.int32))
                size += len(words)
                if len(units) > _KEPT_WORDS:
                    units.clear()
                if size >= 32 * BATCH:
                    seen += size
                    learn()
                    held, size = [], 0
        if held:
            seen += size
            learn()
        if seen:
            rows = trainer.result().rows()
            weight = np.concatenate([np.full(len(rows) - len(trainer.seen), float(seen)), trainer.seen])
            place = np.flatnonzero(weight)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(weight[place]), *map(pa.array, rows[place].T)],
                                             ["place", "tokens", *columns])

    parts = texts.select("text").mapInArrow(run, "place long, tokens double, " + ", ".join(f"{c} double" for c in columns))
    mean = parts.groupBy("place").agg(*((F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).alias(c) for c in columns)).toArrow()
    rows = LogBilinear.start(vocabulary).rows()
    rows[mean.column("place").to_numpy()] = np.column_stack([mean.column(c).to_numpy() for c in columns])
    return LogBilinear.from_rows(rows, vocabulary.classes)


_SCORED = f"{ROW} long, token long, times int, text struct<tokens:long,known:long,counts:double,model:double>"


def _scored(docs: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> DataFrame:
    """For each text one row with what frequent tokens give, and one per rare token in it."""
    own, frequent = vocabulary.own, len(vocabulary.codes)
    times, begins = vocabulary.shared()
    # log10 of what a unit adds to its class: frequent tokens share the class's part for them
    spread = np.log10(vocabulary.class_times + SMOOTHING * (vocabulary.class_distinct + 1))
    together = np.diff(np.concatenate([[0], np.cumsum(times)])[begins])
    part = -spread[vocabulary.unit_class]
    part[:own] = 0
    part[own:frequent] += np.log10(together[vocabulary.unit_class[own:frequent]])
    log_times = np.log10(vocabulary.unit_times + SMOOTHING)
    log_times[frequent:] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(vocabulary)
        near, far, normaliser, within = (t.astype(np.float32) for t in (*model.tables(), model.within_classes(begins)))
        guess, vectors = (np.column_stack([model.context * model.places[0], np.ones(len(near))]).astype(np.float32),
                          model.tokens.astype(np.float32))
        def scored(rows: list[int], numbers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            row_ids, sizes, ids = np.array(rows), np.array([len(n) for n in numbers]), np.concatenate(numbers)
            starts, unit = np.cumsum(sizes) - sizes, np.array(lookup.units)[ids]
            c = vocabulary.unit_class[unit]
            back1, back2 = np.roll(c, 1), np.empty_like(c)
            back1[starts] = c[-1]  # a text starts as if after two ends
            back2[1:] = back1[:-1]
            back2[starts] = c[-1]
            score = (near[back1, c] + far[back2, c] - normaliser[back1, back2]) / _LN10 + part[unit]
            known = unit < frequent
            inner = np.flatnonzero(known & (unit >= own))
            after = back1[inner]
            score[inner] += (np.einsum("ij,ij->i", guess[after], vectors[unit[inner] - own]) - within[after, c[inner]]) / _LN10
            sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64), log_times[unit], score)]
            whole = pa.StructArray.from_arrays([pa.array(x) for x in (sizes, *sums)], ["tokens", "known", "counts", "model"])
            yield _rows(row_ids, row_ids, np.zeros(len(row_ids)), whole)
            rare = np.flatnonzero(~known)
            text = np.repeat(np.arange(len(sizes)), sizes)[rare]
            pairs, often = np.unique(text * len(lookup.units) + ids[rare], return_counts=True)
            text, word = np.divmod(pairs, len(lookup.units))
            yield _rows(row_ids[text], np.array(lookup.codes).view(np.int64)[word], often, pa.nulls(len(pairs), whole.type))
            lookup.trim()

        rows, numbers, size = [], [], 0
        for batch in batches:
            for text, row in zip(*batch.columns, strict=True):
                rows.append(row.as_py())
                numbers.append(lookup.numbers(tokens_of(text.as_py())))
                size += len(numbers[-1])
                if size >= _SCORED_TOKENS:
                    yield from scored(rows, numbers)
                    rows, numbers, size = [], [], 0
        if rows:
            yield from scored(rows, numbers)

    return docs.mapInArrow(run, _SCORED)


def _rows(row: np.ndarray, token: np.ndarray, times: np.ndarray, text: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(token, pa.int64()), pa.array(times.astype(np.int32)), text],
                                      [ROW, "token", "times", "text"])


def score_texts(docs: DataFrame, learnt: F.Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs``, having learnt from those where ``learnt`` holds: its tokens,
    how many of them training has seen, training's size, and the text's log10 probability by
    smoothed counts alone (``base_score``) and by the model (``score``).
    """
    texts = docs.where(learnt).select(F.col(text).alias("text"))
    counts = settled(count_tokens(texts))
    vocabulary = read_vocabulary(counts)
    model = train(texts, vocabulary)
    rows = numbered(docs, text, doc_id)
    scored = _scored(rows.select(text, ROW), vocabulary, model)
    seen = counts.select("token", F.col("times").alias("seen")).where(F.col("seen") < frequent_times(vocabulary.total))
    rare = F.col("times") * F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)
    sums = scored.join(seen, "token", "left").groupBy(ROW).agg(
        F.sum("text.tokens").alias("n_tokens"),
        (F.sum("text.known") + F.sum(F.expr("IF(seen > 0, times, 0)"))).alias("n_known"),
        F.sum("text.counts").alias("counts"), F.sum("text.model").alias("model"), F.sum(rare).alias("rare"))
    whole = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return rows.select(ROW, F.col(doc_id).alias("doc_id")).join(sums, ROW).select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("counts") + F.col("rare") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + F.col("rare")).alias("score"))


def is_held_out(doc_id: str) -> F.Column:
    """Whether an id belongs to the tenth that is scored without having been learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def language_model_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of those that are not held out."""
    scores = score_texts(docs, ~is_held_out("doc_id"))
    return scores.select("doc_id", is_held_out("doc_id").alias("held_out"), *scores.columns[1:])
