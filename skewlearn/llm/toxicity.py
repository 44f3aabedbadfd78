"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Training starts from documents marked toxic or clean. Within a toxic document,
a token is labelled toxic if its word, or the word's beginning, occurs in toxic
documents far more often than chance allows; all other tokens are labelled
clean. The field learns weights for words, word beginnings and the transitions
between labels. Its forward-backward marginals add up to the number of toxic
tokens that a text is expected to hold, and a logistic curve fitted on
documents kept apart turns that number into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import samples, textarrays

BITS = 19
#: Lengths in bytes of the word beginnings that are features.
PREFIXES = (4, 5, 6)
#: Most training documents: toxic, clean.
TOXIC, CLEAN = 2000, 4000
#: Evidence (in nats) that a feature belongs to toxic documents.
EVIDENCE = 8.0


@dataclass
class ToxicityModel:
    """Weights by feature, the label transitions as factors, and the curve from expected toxic tokens to a score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 + len(PREFIXES), 1 << BITS), np.float32))
    bias: float = -6.0
    transitions: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    curve: tuple[float, float] = (-4.0, 0.0)

    def odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(features.shape[1], self.bias)
        for own, at in zip(self.weights, features, strict=True):
            total += own[at]
        return np.exp(np.clip(total, -30, 30))

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.curve[0] - self.curve[1] * np.log1p(expected * 10)))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets (features x tokens), token offsets by text, and the bytes where tokens start and end."""
    data, offsets = textarrays.utf8(texts)
    hashes, offsets, at = textarrays.words(data, offsets, textarrays.PUNCTUATED, PREFIXES)
    return np.stack([(h >> np.uint64(64 - BITS)).astype(np.int32) for h in hashes]), offsets, at


def marginals(odds: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic label for each token, and the expected transition counts (2 x 2).

    Exact forward-backward over all texts at once. The chain of all tokens is
    laid out in columns. One pass multiplies the factors within each column,
    the column products carry the messages from column to column, and a second
    pass spreads them within. At a text's start every transition factor is one.
    """
    n = len(odds)
    if not n:
        return odds, np.zeros((2, 2))
    steps = max(1, int(np.sqrt(n)))
    columns = -(-n // steps)
    heads = np.zeros(n, bool)
    heads[offsets[:-1][np.diff(offsets) > 0]] = True
    factor = np.ones((2, 2, steps * columns))
    for i in (0, 1):
        for j in (0, 1):
            factor[i, j, :n] = np.where(heads, 1, transitions[i, j]) * (odds if j else 1)
    factor = np.ascontiguousarray(factor.reshape(2, 2, columns, steps).transpose(3, 0, 1, 2))
    product = np.zeros((2, 2, columns))
    product[0, 0] = product[1, 1] = 1
    for f in factor:
        product = product[:, :1] * f[0] + product[:, 1:] * f[1]
        product /= product.sum((0, 1))
    into, back = np.full((2, columns), 0.5), np.full((2, columns), 0.5)
    for k in range(1, columns):
        x = into[:, k - 1] @ product[:, :, k - 1]
        into[:, k] = x / x.sum()
        x = product[:, :, columns - k] @ back[:, columns - k]
        back[:, columns - k - 1] = x / x.sum()
    ahead, behind = np.empty((steps + 1, 2, columns)), np.empty((steps + 1, 2, columns))
    ahead[0], behind[steps] = into, back
    for t in range(steps):
        x = ahead[t, 0] * factor[t, 0] + ahead[t, 1] * factor[t, 1]
        ahead[t + 1] = x / x.sum(0)
        x = factor[steps - 1 - t, :, 0] * behind[steps - t, 0] + factor[steps - 1 - t, :, 1] * behind[steps - t, 1]
        behind[steps - 1 - t] = x / x.sum(0)
    both = ahead[1:] * behind[1:]
    toxic = (both[:, 1] / both.sum(1)).T.reshape(-1)[:n]
    pairs = ahead[:-1, :, None] * factor * behind[1:, None]
    pairs = (pairs / pairs.sum((1, 2), keepdims=True)).transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
    return toxic, pairs[:, :, ~heads].sum(2)


def _distinct(texts: pa.Array) -> np.ndarray:
    """Rows without those that are near copies of earlier ones, by four least shingle hashes."""
    data, offsets = textarrays.utf8(texts)
    (hashes,), offsets, _ = textarrays.words(data, offsets)
    seen: set[int] = set()
    kept = []
    for i, shingles in enumerate(textarrays.shingles(hashes, offsets, 5)):
        least = {int(textarrays.mix(shingles + np.uint64(k)).min()) for k in range(4)} if len(shingles) else set()
        if not least & seen:
            kept.append(i)
        seen |= least
    return np.array(kept, np.int64)


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of features found in so many toxic and clean texts against an even spread; 0 for those of clean texts."""
    both = np.maximum(toxic + clean, 1)
    part = toxic / both
    ratio = toxic * np.log(np.maximum(part, 1e-9) / share) + clean * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
    return np.where(part > 0.5 + share / 2, ratio, 0)


def _learn(rows: pa.Table, epochs: int = 6, rate: float = 1.0) -> ToxicityModel:
    model = ToxicityModel()
    if not len(rows):
        return model
    texts = rows.column("text").combine_chunks()
    kept = _distinct(texts)
    texts, marks = texts.take(pa.array(kept)), rows.column("toxic").to_numpy()[kept] == 1
    apart = np.arange(len(marks)) % 4 == 3 if min(marks.sum(), (~marks).sum()) >= 20 else np.zeros(len(marks), bool)
    own, own_marks = texts.filter(pa.array(~apart)), marks[~apart]
    if not own_marks.any() or own_marks.all():
        model.curve = (4.0, 0.0) if own_marks.all() and len(own_marks) else model.curve
        return model

    features, offsets, _ = tokens(own)
    text_of = np.repeat(np.arange(len(own)), np.diff(offsets))
    labels = np.zeros(features.shape[1], bool)
    for at in features:
        pairs = np.unique(text_of.astype(np.int64) << BITS | at)
        buckets, toxic = pairs & ((1 << BITS) - 1), own_marks[pairs >> BITS]
        counts = [np.bincount(buckets[toxic == x], minlength=1 << BITS) for x in (True, False)]
        labels |= (_evidence(*counts, own_marks.mean()) > EVIDENCE)[at]
    labels &= own_marks[text_of]

    weights, squares = model.weights.astype(float), np.full(model.weights.shape, 1e-2)
    moves, move_squares = np.zeros((2, 2)), np.full((2, 2), 1.0)
    step = max(1, len(own) // 12)
    for turn in range(epochs):
        for lo in range(0, len(own), step):
            ends = offsets[lo : lo + step + 1]
            part, truth = features[:, ends[0] : ends[-1]], labels[ends[0] : ends[-1]]
            model.weights = weights
            found, expected = marginals(model.odds(part), ends - ends[0], np.exp(moves))
            for k, at in enumerate(part):
                slope = np.bincount(at, truth - found, minlength=1 << BITS) - 1e-3 * weights[k]
                squares[k] += slope**2
                weights[k] += rate * slope / np.sqrt(squares[k])
            same = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            follows = same[1:] == same[:-1]
            seen = np.bincount(2 * truth[:-1][follows] + truth[1:][follows], minlength=4).reshape(2, 2)
            slope = seen - expected - 1e-2 * moves
            move_squares += slope**2
            moves += 0.3 * slope / np.sqrt(move_squares)
    model.weights, model.transitions = weights.astype(np.float32), np.exp(moves)

    judged, truth = (texts.filter(pa.array(apart)), marks[apart]) if apart.any() else (own, own_marks)
    x = np.log1p(10 * _expected(judged, model)[0])
    design, curve = np.stack((np.ones(len(x)), x)), np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-curve @ design))
        bend = (design * (p * (1 - p))) @ design.T + np.eye(2) * 0.05
        curve += np.clip(np.linalg.solve(bend, design @ (truth - p) - 0.05 * curve), -1, 1)
    model.curve = (float(curve[0]), float(curve[1]))
    return model


def _expected(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expected toxic tokens of each text; token marginals, offsets and places."""
    features, offsets, at = tokens(texts)
    found, _ = marginals(model.odds(features), offsets, model.transitions)
    sums = np.concatenate(([0], np.cumsum(found)))
    return np.maximum(sums[offsets[1:]] - sums[offsets[:-1]], 0), found, offsets, at


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Learns from the texts whose ``key`` has a ``toxic`` of 0 or 1 in ``labels``.

    The sample is bounded by ``TOXIC`` and ``CLEAN``, so its keys are sent to all
    executors and the texts need no shuffle. Without labelled texts, the model
    gives every text the same low score.
    """
    chosen = samples.by_class(labels.select(F.col(key).alias("key"), "toxic"), "toxic", "key", {1: TOXIC, 0: CLEAN})
    texts = documents.select(F.col(key).alias("key"), "text").where("text is not null")
    return samples.fit(texts.join(F.broadcast(chosen), "key").select("text", F.col("toxic").cast("long").alias("toxic")), _learn)


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """Returns ``key``, ``score`` and ``spans`` for every row, over its whole text.

    ``spans`` lists the toxic tokens as ``start`` and ``end`` in UTF-8 bytes. A
    null, empty or blank text has none, and the score of a text without toxic tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in textarrays.batches(batch.column(1), 4 << 20):
                texts = batch.column(1).slice(lo, hi - lo)
                expected, found, offsets, at = _expected(texts, shared.value)
                toxic = np.flatnonzero(found >= 0.5)
                begin = textarrays.utf8(texts)[1][np.searchsorted(offsets, toxic, "right") - 1]
                places = pa.StructArray.from_arrays([pa.array(x[toxic] - begin) for x in at], names=["start", "end"])
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(toxic, offsets).astype(np.int32)), places)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(shared.value.score(expected)), spans], names=["key", "score", "spans"])

    rows = documents.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double, spans array<struct<start: long, end: long>>").withColumnRenamed("key", key)
