"""Tokenization of a text column: ids in, ids out, texts back, on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import textarrays
from skewlearn.llm.bpe import PairEncoder

BYTE_LEVEL, WORD_LEVEL = "byte_bpe_50k.json", "word_bpe_49k.json"


def definition(file: str, folder: str | None = None) -> str:
    """The vocabulary file's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(text: str) -> PairEncoder:
    return PairEncoder(text)


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ``values`` as an Arrow column of bytes."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def encode_column(
    rows: DataFrame, vocabulary: str, keep: list[str], text: str = "text", decode: bool = False, end: int | None = None, short: bool = False
) -> DataFrame:
    """Encodes the whole texts of ``rows``; a null is an empty text and has no ids.

    Returns the columns ``keep``, ``n_tokens``, ``ids`` (little-endian unsigned
    integers of 32 bits, or with ``short`` of 16 where the vocabulary allows it)
    and, with ``decode``, ``decoded``: the text that the ids stand for. ``end``
    is an id to put behind every text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(shared.value)
        kind = "<u2" if short and pairs.vocab_size <= 1 << 16 else "<u4"
        for batch in batches:
            texts = batch.column(len(keep))
            for lo, hi in textarrays.batches(texts, 4 << 20):
                ids, offsets = pairs.encode(texts.slice(lo, hi - lo).fill_null("").to_pylist())
                back = [pa.array(pairs.decode(ids, offsets), pa.binary()).cast(pa.string())] if decode else []
                if end is not None:
                    ids, offsets = np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))
                own = [batch.column(i).slice(lo, hi - lo) for i in range(len(keep))]
                counts = pa.array(np.diff(offsets).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*own, counts, binary(ids.astype(kind), offsets), *back], names=names)

    names = [*keep, "n_tokens", "ids", *["decoded"] * decode]
    chosen = rows.select(*keep, F.col(text).cast("string").alias("text of the row"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]), "n_tokens long, ids binary", *["decoded string"] * decode])
    return chosen.mapInArrow(run, schema)
