"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its hashed character pairs and triples, weighted by term
frequency and inverse document frequency. The document frequencies come from
all training documents. The weights are learned from a bounded sample with
follow-the-regularised-leader and an elastic-net penalty, which leaves most of
them at zero, and part of the sample calibrates the temperature of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import samples, textarrays
from skewlearn.llm.bpe import LETTER, character_kinds

BITS = 16
UNKNOWN = "und"
#: Most training documents, over all languages.
SAMPLE = 6000


@dataclass
class LanguageModel:
    """Learned languages and their weights (buckets x languages), inverse document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, A-Z taken as a-z, and the offsets of each text."""
    values = texts.fill_null("").to_pylist()
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in values], dtype=np.int64)))
    chars = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
    return np.where((chars >= 65) & (chars <= 90), chars + 32, chars), offsets


def _ngrams(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the pairs and triples that start at each character; those past a text's end run into the next."""
    chars = np.append(chars, np.zeros(2, np.uint32))
    pair = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77)
    for code in (pair, (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)):
        yield ((code ^ (code >> np.uint32(13))) * np.uint32(0x165667B1)) >> np.uint32(32 - BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each bucket."""
    found = np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for lo, hi in textarrays.batches(batch.column(0), 2 << 20):
            chars, offsets = _characters(batch.column(0).slice(lo, hi - lo))
            if len(chars):
                text = np.repeat(np.arange(hi - lo, dtype=np.uint64) << np.uint64(BITS), np.diff(offsets))
                both = np.unique(np.concatenate([text + g for g in _ngrams(chars)]))
                found += np.bincount((both & np.uint64((1 << BITS) - 1)).astype(np.int64), minlength=1 << BITS)
    kept = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(kept), "n": pa.array(found[kept])})


def _learn(rows: pa.Table, languages: list[str], idf: np.ndarray, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Follow-the-regularised-leader over the sample in random order; every fifth text calibrates."""
    examples = []
    for text, language in zip(rows.column("text").combine_chunks() if len(rows) else [], rows.column("lang").to_pylist(), strict=True):
        chars, _ = _characters(pa.array([text.as_py()], pa.string()))
        if len(chars):
            buckets, counts = np.unique(np.concatenate(list(_ngrams(chars))), return_counts=True)
            examples.append((buckets, 10 * counts * idf[buckets] / len(chars), languages.index(language)))
    order = np.random.default_rng(7)
    order.shuffle(examples)
    z, squares = np.zeros((2, 1 << BITS, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    def softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=-1, keepdims=True))
        return x / x.sum(axis=-1, keepdims=True)

    training = [x for i, x in enumerate(examples) if i % 5 or len(examples) < 20]
    for _ in range(epochs):
        for at in order.permutation(len(training)):
            buckets, x, y = training[at]
            w = weights(buckets)
            error = softmax(x @ w)
            error[y] -= 1
            slope = x[:, None] * error
            z[buckets] += slope - (np.sqrt(squares[buckets] + slope**2) - np.sqrt(squares[buckets])) / rate * w
            squares[buckets] += slope**2
    final = weights(slice(None))
    held = [x for i, x in enumerate(examples) if i % 5 == 0] or examples
    temperature = 1.0
    if held:
        logits, truth = np.array([x @ final[b] for b, x, _ in held]), np.array([y for *_, y in held])
        tried = np.geomspace(0.05, 5, 60)
        losses = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(losses))])
    return LanguageModel(languages, (10 * final * idf[:, None]).astype(np.float32), temperature)


def train(labelled: DataFrame, key: str = "doc_id") -> LanguageModel:
    """Learns from the columns ``text`` and ``lang``; rows with a null in either, or an empty text, teach nothing."""
    labelled = labelled.where("text != '' and lang is not null").select(F.col(key).alias("key"), "text", "lang")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    counts = labelled.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << BITS)
    frequency[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log((1 + labelled.count()) / (1 + frequency)) + 1
    sample = samples.by_class(labelled, "lang", "key", {x: SAMPLE // len(languages) for x in languages})
    return samples.fit(sample.select("text", "lang"), lambda rows: _learn(rows, languages, idf))


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """Returns ``key``, ``lang_pred`` and ``score`` (the calibrated probability) for every row.

    A null text, one without a letter, and every text under a model that has
    learned no language get ``und`` with a score of 0. Texts count in full.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for lo, hi in textarrays.batches(batch.column(1), 2 << 20):
                chars, offsets = _characters(batch.column(1).slice(lo, hi - lo))
                filled = np.flatnonzero(np.diff(offsets))
                best, score = np.full(hi - lo, len(known.languages)), np.zeros(hi - lo)
                if len(filled) and known.languages:
                    starts, lengths = offsets[:-1][filled], np.diff(offsets)[filled]
                    logits = sum(np.add.reduceat(known.weights[g], starts, axis=0) for g in _ngrams(chars)) / lengths[:, None]
                    logits = np.exp((logits - logits.max(1, keepdims=True)) / known.temperature)
                    letters = np.add.reduceat(character_kinds()[chars] == LETTER, starts, dtype=np.int64) > 0
                    best[filled] = np.where(letters, logits.argmax(1), len(known.languages))
                    score[filled] = np.where(letters, logits.max(1) / logits.sum(1), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(names[best]), pa.array(score)], names=["key", "lang_pred", "score"])

    rows = documents.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
