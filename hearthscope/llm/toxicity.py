"""Toxicity: a string-kernel support vector machine over words.

Labels mark whole documents, yet a few words make a document toxic. The kernel compares two
words by the subsequences of four signs they share, allowing gaps, with less weight the wider the
gaps. The ends of a word count as signs, so words of two and three letters have subsequences too.
An insult with inserted characters, another ending or a swapped letter therefore stays close to
the insults seen in training. Letters spelt one by one are joined first, and invisible characters
and one character put between all letters are taken out.

Training alternates between choosing, in every toxic text, the word that best explains its
label, and fitting a linear support vector machine that separates those words from the words
of clean texts. Kernel values to a few hundred landmark words (Nyström's approximation) stand
for a word. The fitted machine is linear in subsequences too, so it is sent to the tasks as one
weight per subsequence, and scoring a word is a sum of table look-ups. A document scores as its
worst word does.

Fitting reads at most ``max_texts`` labelled texts, chosen by a hash of their id; scoring reads
every text whole.

Defined results: null and empty texts score as clean; null labels and labels without a text are
ignored; repeated rows score alike; if the labels have only one class, every score is 0 or 1.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS = 4
# Room for two characters between every two letters.
SPAN = 10
# Fewer letters make no subsequence, even with the ends of the word.
SHORTEST = 2
GAP_DECAY = 0.6
FEATURE_BITS = 20
LANDMARKS = 160
# Toxic words among the landmarks at most, where many different ones are known.
TOXIC_LANDMARKS = 400
MAX_TEXTS = 4000
FIT_WORDS = 8_000
ROUNDS = 3
# Chance of a clean word occurring in toxic texts alone, over all words, that counts as evidence.
CHANCE = 1e-6
THRESHOLD = 0.3
# How fast the score rises with the margin.
SLOPE = 4.0
_KEPT_WORDS = 400_000
_SCORED_WORDS = 1000
_FITTED_WORDS = 200
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Soft hyphens, combining marks, dots and everything in general punctuation that is no space.
_HIDDEN = re.compile("[\u00AD\u00B7\u0300-\u036F\u180E\u200B-\u2027\u202A-\u202E\u2030-\u205E\u2060-\u206F\uFE00-\uFE0F\uFEFF]+")
_LETTER = rb"(?:[^\s\x80-\xFF]|[\xC2-\xF4][\x80-\xBF]+)"
_SPELT = re.compile(rb"(?<!\S)" + _LETTER + rb"(?:\s+" + _LETTER + rb"(?!\S)){2,}")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def words_of(text: str | None) -> set[bytes]:
    """The distinct words of a text, lower-cased and without punctuation inside or around them.
    Three or more single letters in a row are one word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _HIDDEN.sub("", text)
    plain = text.encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION)
    return set(_SPELT.sub(lambda run: b"".join(run[0].split()), plain).split())


def _signs(word: bytes) -> bytes:
    """A word between marks for its ends, without a character that stands between all its letters."""
    if len(word) > 4 and len(word) % 2 and word[1::2] == word[1:2] * (len(word) // 2):
        word = word[::2]
    return b"\x02" + word + b"\x03"


def _without_copies(texts: list[tuple[set[bytes], int]]) -> list[tuple[set[bytes], int]]:
    """Leave out near copies, whose words would count as often as the copies: texts that share three
    of four smallest hashes of long words with one text before.
    """
    seen: set[tuple] = set()
    kept = []
    for words, label in texts:
        long_words = [w for w in words if len(w) > 7]
        marks = [(k, min(zlib.crc32(w, k) for w in long_words)) for k in range(1, 5)] if long_words else []
        shared = set(combinations(marks, 3))
        if not shared & seen:
            kept.append((words, label))
        seen |= shared
    return kept


def _each_pattern(words: list[bytes]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, float]]]:
    """The word number of every sign, and for each pattern of gaps the signs where it begins, their
    features and its weight.
    """
    words = [_signs(w) for w in words]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.uint32) + np.uint32(1)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))

    def mixed(code: np.ndarray | np.uint32, letter: np.ndarray, place: int) -> np.ndarray:
        code = (code ^ letter) * _MIX[place]
        code ^= code >> np.uint32(15)
        return code

    def patterns() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for last in range(LETTERS - 1, SPAN):
            at = np.flatnonzero(left > last)
            near = [letters[at + k] for k in range(last + 1)]
            one = mixed(np.uint32(0), near[0], 0)
            for second in range(1, last - 1):
                two = mixed(one, near[second], 1)
                for third in range(second + 1, last):
                    code = mixed(mixed(two, near[third], 2), near[last], 3)
                    yield at, code >> np.uint32(32 - FEATURE_BITS), GAP_DECAY ** (last - LETTERS + 1)

    return np.repeat(np.arange(len(words)), sizes), patterns()


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words together: word number, feature and weight of every subsequence. The weights
    of one word have length 1 if none of its subsequences repeats.
    """
    owner, patterns = _each_pattern(words)
    parts = [(owner[at], feature, np.full(len(at), weight, np.float32)) for at, feature, weight in patterns]
    owner, feature, weight = map(np.concatenate, zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(owner, weight * weight, len(words)))
    return owner, feature.astype(np.int64), weight / np.maximum(norm, 1e-9)[owner]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of subsequences, and where and how steeply margins turn into scores."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    cut: float
    slope: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table

    def score(self, margins: np.ndarray) -> np.ndarray:
        """0 to 1; a margin at the cut scores THRESHOLD."""
        odds = self.slope * (margins - self.cut) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def word_margins(words: list[bytes], table: np.ndarray, bias: float) -> np.ndarray:
    """How far each word lies on the toxic side."""
    margins = np.full(len(words), bias)
    for at in range(0, len(words), _SCORED_WORDS):
        part = words[at:at + _SCORED_WORDS]
        owner, patterns = _each_pattern(part)
        total, square = np.zeros((2, len(owner)))
        for begin, feature, weight in patterns:
            total[begin] += table[feature] * weight
            square[begin] += weight * weight
        norm = np.sqrt(np.bincount(owner, square, len(part)))
        margins[at:at + len(part)] += np.bincount(owner, total, len(part)) / np.maximum(norm, 1e-9)
    return margins


def _fit_machine(good: list[bytes], bad: list[bytes], landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray, float]:
    """Squared-hinge support vector machine on kernel values to the landmarks, by Newton steps."""
    owner, feature, weight = subsequences(landmarks)
    used, place = np.unique(feature, return_inverse=True)
    basis = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(basis, (place, owner), weight)
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    where = np.full(1 << FEATURE_BITS, -1)
    where[used] = np.arange(len(used))
    points = []
    words = bad + good
    for at in range(0, len(words), _FITTED_WORDS):
        part = words[at:at + _FITTED_WORDS]
        owner, feature, weight = subsequences(part)
        known = where[feature] >= 0
        kernel = np.zeros((len(part), len(landmarks)), np.float32)
        owner, rows, weight = owner[known], where[feature[known]], weight[known]
        order = np.argsort(owner, kind="stable")
        owner, rows, weight = owner[order], rows[order], weight[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(starts):
            kernel[owner[starts]] = np.add.reduceat(basis[rows] * weight[:, None], starts, axis=0)
        points.append(kernel @ whiten)
    x = np.hstack([np.vstack(points), np.ones((len(words), 1))])
    y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
    cost = np.where(y > 0, len(good) / len(bad), 1.0)
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * 0.5
    ridge[-1, -1] = 1e-6
    for _ in range(12):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost[active]
        step = np.linalg.solve((xa * ca[:, None]).T @ xa + ridge, xa.T @ (ca * y[active]))
        if np.allclose(step, w, atol=1e-5):
            break
        w = step
    return used, basis @ (whiten @ w[:-1]), float(w[-1])


def _constant(toxic: bool) -> ToxicityModel:
    """The same score for every text, for labels that teach nothing."""
    return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, -99.0 if toxic else 99.0, SLOPE)


def fit_words(texts: list[tuple[set[bytes], int]], seed: int = 5) -> ToxicityModel:
    """Learn from pairs of a text's words and its label."""
    distinct = _without_copies(texts)
    toxic = [w for w, label in distinct if label]
    clean = [w for w, label in distinct if not label]
    if not toxic or not clean:
        return _constant(bool(toxic))
    rng = np.random.default_rng(seed)
    in_clean = Counter(w for words in clean for w in words if len(w) >= SHORTEST)
    in_toxic = Counter(w for words in toxic for w in words if len(w) >= SHORTEST)
    share = len(toxic) / len(distinct)
    # A word is evidence if most texts with it are toxic, which chance alone would not explain.
    surprise = {}
    for w, n in in_toxic.items():
        rate = n / (n + in_clean[w])
        if rate > max(0.5, share):
            surprise[w] = n * np.log(rate / share) + in_clean[w] * np.log(max(1 - rate, 1e-9) / (1 - share))
    evident = {w for w, s in surprise.items() if s > -np.log(CHANCE)}
    ordinary = sorted(w for w in in_clean if w not in surprise)
    if not evident:  # many different words, each in few texts: the most telling one of every text
        evident = {max(known, key=lambda w: (surprise[w], w)) for words in toxic if (known := words & surprise.keys())}
    ordinary = ordinary or sorted(in_clean)
    if not evident or not ordinary:
        return _constant(False)
    unexplained = [[w for w in words if w in surprise] for words in toxic if not words & evident]
    drawn = [ordinary[i] for i in rng.permutation(len(ordinary))[:FIT_WORDS]]
    bad, good = sorted(evident, key=lambda w: (-surprise[w], w)), drawn
    known_toxic = max(LANDMARKS // 2, min(len(evident), TOXIC_LANDMARKS))
    for _ in range(ROUNDS):
        used, weights, bias = _fit_machine(good, bad, bad[:known_toxic] + good[-(LANDMARKS // 2):])
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[used] = weights
        rare = sorted({w for bag in unexplained for w in bag})
        margin = dict(zip(rare, word_margins(rare, table, bias), strict=True))
        best = {max(bag, key=lambda w: (margin[w], w)) for bag in unexplained if bag}
        bad = bad[:len(evident)] + sorted(w for w in best if margin[w] > 0)
        hardest = np.argsort(-word_margins(ordinary, table, bias), kind="stable")[:FIT_WORDS // 2]
        good = drawn[:FIT_WORDS // 2] + [ordinary[i] for i in hardest[::-1]]
    every = sorted(set().union(*(words for words, _ in texts)))
    margin = dict(zip(every, word_margins(every, table, bias), strict=True))
    worst = np.array([max(map(margin.__getitem__, words), default=bias) for words, _ in texts])
    order = np.argsort(-worst, kind="stable")
    labels = np.array([label for _, label in texts])[order]
    last = int(np.argmax(2 * np.cumsum(labels) / (np.arange(1, len(order) + 1) + labels.sum())))
    below = worst[order[min(last + 1, len(order) - 1)]]
    return ToxicityModel(used, weights.astype(np.float32), bias, float(worst[order[last]] + below) / 2, SLOPE)


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from the texts that ``labels`` (an id and a 0/1 label) names."""
    chosen = labels.select(doc_id, label).dropna().dropDuplicates([doc_id]).orderBy(F.xxhash64(doc_id), doc_id).limit(max_texts)
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(doc_id, text, label).toArrow().sort_by(doc_id)
    one: dict[bytes, bytes] = {}  # every distinct word is held once
    texts = []
    for value, toxic in zip(rows.column(1), rows.column(2).to_pylist(), strict=True):
        texts.append(({one.setdefault(w, w) for w in words_of(value.as_py())}, int(toxic)))
    return fit_words(texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", score: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the score, which replaces a column of its name."""
    kept = [c for c in keep if c != score]
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in kept), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = model.table(), {}
        for batch in batches:
            worst = []
            for at in range(0, batch.num_rows, 128):
                texts = [words_of(t.as_py()) for t in batch.column(0).slice(at, 128)]
                if len(known) > _KEPT_WORDS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, word_margins(new, table, model.bias).tolist(), strict=True))
                worst += [max(map(known.__getitem__, words), default=-99.0) for words in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(np.array(worst)), pa.float64())],
                                             [*kept, score])

    return docs.select(F.col(text).alias("_text"), *kept).mapInArrow(run, schema)


def is_held_out(doc_id: str) -> F.Column:
    """Whether an id belongs to the quarter whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's score and the label it predicts."""
    model = fit_toxicity(docs, labels.where(~is_held_out("doc_id")))
    scores = score_toxicity(docs, model, keep=["doc_id"])
    return scores.select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    model = fit_toxicity(docs, labels.where(~is_held_out("doc_id")))
    score = "_toxicity"
    while score in docs.columns:
        score = f"_{score}"
    return score_toxicity(docs, model, keep=docs.columns, score=score).where(F.col(score) < THRESHOLD).drop(score)
