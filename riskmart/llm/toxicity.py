"""Find toxic passages with a linear-chain conditional random field, and score documents by them.

Labels say which documents are toxic, not which words. The words to learn from are found first: word forms,
beginnings and endings that explain the toxic documents and hardly occur in others. Tokens with one of them are the labelled ones that the field is trained on. It knows a token by its form, its beginnings
and its ending, so it also finds inflections it has not seen. Forward-backward marginals give each token's
probability; a document's score follows from the likeliest token and the expected number of toxic ones.
"""

from __future__ import annotations

import heapq
import math
import re
import sys
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import REMEMBERED, held, slices, stored

WORD = re.compile(r"[^\W\d_]+")

#: Weights of the field; features are hashed to them.
DIMS = 2**18


def word_features(word: str) -> list[str]:
    """What the field knows of a token: its form, beginnings of three letters and more, and its ending."""
    word = word.lower()
    return ["=" + word, *(f"^{word[:k]}" for k in range(3, min(len(word), 7))), "$" + word[-3:]]


def _places(word: str) -> list[int]:
    return [0, *(1 + zlib.crc32(f.encode("utf-8", "replace")) % (DIMS - 1) for f in word_features(word))]


@dataclass
class Field:
    """Weights of the features for a toxic token, log potentials of the four transitions, and the document score's
    three coefficients. Scoring keeps the summed weights of words it has seen."""

    weights: np.ndarray
    moves: np.ndarray
    scale: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def emissions(self, words: list[str]) -> np.ndarray:
        """Log odds of each word alone."""
        known = self.known
        if len(known) > REMEMBERED:  # starting afresh only costs time
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = float(self.weights[_places(word)].sum())
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))


def _forward_backward(x: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of toxic to other by what lies before and at each step, and by what lies after it.

    ``x`` (step, sequence) has the odds of each token alone; sequences go from long to short.
    """
    a = np.exp(moves)
    forward, backward = np.ones_like(x), np.ones_like(x)
    active = [int((lengths > t).sum()) for t in range(len(x) + 1)]
    forward[0] = x[0]
    for t in range(1, len(x)):
        n, last = active[t], forward[t - 1, : active[t]]
        forward[t, :n] = x[t, :n] * (a[0, 1] + a[1, 1] * last) / (a[0, 0] + a[1, 0] * last)
    for t in range(len(x) - 2, -1, -1):
        n = active[t + 1]
        after = x[t + 1, :n] * backward[t + 1, :n]
        backward[t, :n] = (a[1, 0] + a[1, 1] * after) / (a[0, 0] + a[0, 1] * after)
    return forward, backward


def marginals(emissions: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """Probability of each token to be toxic, for sequences of any length."""
    order = sorted((i for i, e in enumerate(emissions) if len(e)), key=lambda i: -len(emissions[i]))
    out = [np.empty(0)] * len(emissions)
    start = 0
    while start < len(order):
        # long texts go in smaller groups, so a group's table stays within some tens of MB
        group = order[start : start + max(1, 1_000_000 // len(emissions[order[start]]))]
        start += len(group)
        lengths = np.array([len(emissions[i]) for i in group])
        x = np.ones((lengths[0], len(group)))
        for k, i in enumerate(group):
            x[: lengths[k], k] = np.exp(np.clip(emissions[i], -30, 30))
        forward, backward = _forward_backward(x, lengths, moves)
        odds = forward * backward
        for k, i in enumerate(group):
            out[i] = odds[: lengths[k], k] / (1 + odds[: lengths[k], k])
    return out


def telling_features(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features that tell toxic texts from others, and hardly ever occur outside them.

    Taken are those seen after so many different words in toxic texts that chance can't explain it; copies of a
    text don't add to that. Texts that none of these explains then get the fewest features that do, each
    next one being that of most such texts, and of three at least.
    """
    features = lambda words: {f for word in set(words) for f in word_features(word)}
    # counts first, so that only features that may tell something are kept track of
    times: Counter[str] = Counter()
    for i in np.flatnonzero(toxic):
        times.update(features(texts[i]))
    times = Counter({f: n for f, n in times.items() if n > 2})
    outside = dict.fromkeys(times, 0)
    for i in np.flatnonzero(~toxic):
        for f in features(texts[i]):
            if f in outside:
                outside[f] += 1
    ratio = toxic.sum() / max(1, (~toxic).sum())
    telling = {f for f, n in times.items() if outside[f] * ratio <= 0.02 * n}
    inside: dict[str, set[int]] = defaultdict(set)
    after: dict[str, set[str]] = defaultdict(set)
    for i in np.flatnonzero(toxic).tolist():
        found = {word: [f for f in word_features(word) if f in telling] for word in set(texts[i])}
        for last, word in zip(["", *texts[i]], texts[i], strict=False):
            for f in found[word]:
                inside[f].add(i)
                after[f].add(last)
    often = math.log(1e-6) / math.log(toxic.mean())
    chosen = {f for f in telling if min(len(inside[f]), len(after[f])) >= often}
    explained = set().union(*(inside[f] for f in chosen))
    heap = [(-len(inside[f]), -len(f), f) for f in telling - chosen]
    heapq.heapify(heap)
    while heap:
        gain, size, f = heapq.heappop(heap)
        now = len(inside[f] - explained)
        if now < 3:
            continue
        if -gain > now:
            heapq.heappush(heap, (-now, size, f))
            continue
        chosen.add(f)
        explained |= inside[f]
    return chosen


def _fit(texts: list[list[str]], toxic: np.ndarray, steps: int = 80, piece: int = 60, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that maximise the likelihood of the labelled tokens.

    Texts are cut into pieces: all that hold a toxic token, and three times as many others.
    """
    telling = telling_features(texts, toxic)
    is_telling: dict[str, bool] = {}
    index: dict[str, int] = {}
    marked, plain = [], []
    for i, words in enumerate(texts):
        for word in set(words) - is_telling.keys():
            is_telling[word] = any(f in telling for f in word_features(word))
        for start in range(0, len(words), piece):
            part = words[start : start + piece]
            labels = [toxic[i] and is_telling[w] for w in part]
            (marked if any(labels) else plain).append((part, labels))
    plain.sort(key=lambda p: zlib.crc32(" ".join(p[0]).encode("utf-8", "replace")))
    pieces = sorted(marked + plain[: 3 * len(marked) + 100], key=lambda p: -len(p[0]))
    weights, moves = np.zeros(DIMS), np.zeros((2, 2))
    if not marked:
        weights[0] = -10
        return weights, moves
    lengths = np.array([len(p[0]) for p in pieces])
    # Tokens refer to distinct words, and words to their features.
    used, cells, labels = array("i"), array("i"), np.zeros((lengths[0], len(pieces)))
    for k, (part, marks) in enumerate(pieces):
        labels[: len(part), k] = marks
        for t, word in enumerate(part):
            used.append(index.setdefault(word, len(index)))
            cells.append(t * len(pieces) + k)
    used, cells = np.frombuffer(used, np.int32), np.frombuffer(cells, np.int32)
    places = [np.array(_places(word), np.int32) for word in index]
    owner, at = np.repeat(np.arange(len(places), dtype=np.int32), list(map(len, places))), np.concatenate(places)
    inside = np.arange(lengths[0])[:, None] < lengths
    pairs = inside[1:]
    before, here = labels[:-1][pairs].astype(int), labels[1:][pairs].astype(int)
    seen = np.bincount(2 * before + here, minlength=4).reshape(2, 2)
    theta = np.zeros(DIMS + 4)
    theta[0] = math.log((labels.sum() + 1) / inside.sum())  # what is expected of a word never seen
    momentum, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):  # Adam on the whole sample
        weights, moves = theta[:DIMS], theta[DIMS:].reshape(2, 2)
        x = np.ones(labels.size)
        x[cells] = np.exp(np.clip(np.bincount(owner, weights[at], len(places)), -30, 30))[used]
        x = x.reshape(labels.shape)
        forward, backward = _forward_backward(x, lengths, moves)
        odds = forward * backward
        error = np.where(inside, labels - odds / (1 + odds), 0).ravel()
        grown = np.bincount(at, np.bincount(used, error[cells], len(places))[owner], DIMS)
        left, right, m = forward[:-1][pairs], (x[1:] * backward[1:])[pairs], np.exp(moves)
        every = m[0, 0] + m[0, 1] * right + left * (m[1, 0] + m[1, 1] * right)
        expected = m * [[(1 / every).sum(), (right / every).sum()], [(left / every).sum(), (left * right / every).sum()]]
        slope = np.concatenate([grown, (seen - expected).ravel()]) / len(pieces) - penalty * theta
        momentum = 0.9 * momentum + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:DIMS].copy(), theta[DIMS:].reshape(2, 2).copy()


def _summary(found: list[np.ndarray]) -> np.ndarray:
    """Per document: 1, log odds of the likeliest token, log of the expected number of toxic ones.

    Tokens below a tenth don't add to the number, or long texts of unknown words would gather one.
    """
    best = np.array([p.max() if len(p) else 0.0 for p in found])
    best = np.clip(best, 1e-6, 1 - 1e-6)
    total = np.array([p[p > 0.1].sum() for p in found])
    return np.stack([np.ones(len(found)), np.log(best / (1 - best)), np.log(total + 1e-2)], axis=1)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression with a small penalty, by Newton's method."""
    w, ridge = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, per_label: int = 1500) -> Field:
    """A field learned from ``labels`` (doc_id, toxic 0 or 1) of documents (doc_id, text).

    At most ``per_label`` of ``docs`` with each label are used, chosen by a hash of doc_id; only rows of ``labels``
    for which ``learn`` holds count. Null labels and texts are left out. Every fourth document is kept from
    the field to fit the score on. Without labels of both kinds, all documents get the same low score.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(F.lit(True) if learn is None else learn)
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    at_hand = docs.where("text is not null").select("doc_id")
    usable = stored(usable.join(at_hand, "doc_id", "left_semi"), "labels")
    picked = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sorted((zlib.crc32(str(r.doc_id).encode()), r.text, r.toxic) for r in sample.collect())
    share = usable.agg(F.avg("toxic")).first()[0] or 0.0
    texts, toxic = [list(map(sys.intern, WORD.findall(text))) for _, text, _ in rows], np.array([y == 1 for _, _, y in rows], bool)
    if toxic.all() or not toxic.any():
        return Field(np.zeros(DIMS), np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    aside = np.arange(len(texts)) % 4 == 3
    weights, moves = _fit([t for t, a in zip(texts, aside, strict=True) if not a], toxic[~aside])
    model = Field(weights, moves, np.zeros(3))
    x = _summary(marginals([model.emissions(texts[i]) for i in np.flatnonzero(aside)], moves))
    y = toxic[aside]
    # documents weigh as often as their label occurs, not as it was picked
    weight = np.where(y, share / max(1, y.sum()), (1 - share) / max(1, (~y).sum())) * len(y)
    model.scale = _calibrate(x, y, weight)
    model.known.clear()
    return model


def score_texts(texts: list[str], field: Field) -> tuple[np.ndarray, list[np.ndarray]]:
    """The score of each text, and the probability of each of its words to be toxic."""
    found = marginals([field.emissions(WORD.findall(text)) for text in texts], field.moves)
    return 1 / (1 + np.exp(-np.clip(_summary(found) @ field.scale, -30, 30))), found


def _spans(text: str, found: np.ndarray, least: float) -> list[dict]:
    """Character ranges of the toxic passages: tokens of at least that probability, neighbours joined."""
    out: list[dict] = []
    last = -2
    for k, match in enumerate(WORD.finditer(text)):
        if found[k] >= least:
            if last == k - 1:
                out[-1] |= {"end": match.end(), "probability": max(out[-1]["probability"], float(found[k]))}
            else:
                out.append({"start": match.start(), "end": match.end(), "probability": float(found[k])})
            last = k
    return out


def score(docs: DataFrame, model: Field, least: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end, probability) of toxic passages for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, and only the text counts. A null or
    empty text has no spans and the score of a text without any sign. Repeated rows score alike; an empty table
    gives an empty result. No row leaves its partition.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = held(sent, lambda: sent.value)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            scores, found = score_texts(texts, field)
            marked = [_spans(t, p, least) if len(p) and p.max() >= least else [] for t, p in zip(texts, found, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array(marked, spans)], ["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>")


def keep_clean(docs: DataFrame, model: Field, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with their columns. No row leaves its partition."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = held(sent, lambda: sent.value)
        for batch in slices(batches):
            scores, _ = score_texts([text or "" for text in batch.column("text").to_pylist()], field)
            yield batch.filter(pa.array(scores < least))

    return docs.mapInArrow(run, docs.schema)
