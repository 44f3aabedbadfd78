"""Byte-level BPE by a local rank file: ids in, ids out, the very bytes back.

The tiktoken library splits a text by a pattern and merges the bytes of every
match. Long texts are cut first where no match can cross: in front of white
space behind anything else. The library's pattern matcher runs out of stack in
very long runs of white space, so these are told apart here: all of a run but
its last character is one match, or the whole run at the end of a text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import textarrays

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the library gets at once, more or less.
PART = 1 << 18
_LONG_BLANK = regex.compile(r"\p{White_Space}{2048,}")
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")


class RankEncoder:
    """Encodes texts of any length by the ranks of a vocabulary file, given as its text."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.matches = tiktoken.Encoding("matches", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str=r"[\s\S]+", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= PART and not _LONG_BLANK.search(text):
            return np.array(self.matches.encode_ordinary(text), np.int32)
        found = [(self.single if one else self.matches).encode_ordinary(part) for part, one in parts(text)]
        return np.concatenate([np.array(ids, np.int32) for ids in found])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.matches.decode_bytes(ids.tolist())


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cuts a text where no match of the pattern crosses, and says of each part whether it is a single match."""

    def cut(lo: int, hi: int) -> Iterator[tuple[str, bool]]:
        while lo < hi:
            boundary = _BOUNDARY.search(text, lo + PART, hi) if lo + PART < hi else None
            end = boundary.start() if boundary else hi
            yield text[lo:end], False
            lo = end

    at = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from cut(at, run.start())
        yield text[run.start() : end], True
        at = end
    yield from cut(at, len(text))


@lru_cache(maxsize=2)
def encoder(ranks: str) -> RankEncoder:
    return RankEncoder(ranks)


def encode_column(rows: DataFrame, ranks: str, keep: list[str], text: str = "text") -> DataFrame:
    """Encodes the whole texts of ``rows`` and decodes the ids again.

    A null is an empty text, and an empty text has no ids. Strings that other
    vocabularies reserve are ordinary text. Repeated rows stay repeated; no rows
    give no rows. Returns the columns ``keep``, ``n_tokens``, ``ids`` (integers)
    and ``decoded`` (the bytes that the ids stand for).
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for lo, hi in textarrays.batches(batch.column(len(keep)), 4 << 20):
                part = batch.slice(lo, hi - lo)
                ids = [own.encode(text or "") for text in part.column(len(keep)).to_pylist()]
                counts = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, counts.cumsum()].astype(np.int32)), pa.array(np.concatenate(ids)))
                decoded = pa.array([own.decode(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(counts), lists, decoded], names=names)

    names = [*keep, "n_tokens", "ids", "decoded"]
    chosen = rows.select(*keep, F.col(text).cast("string").alias("text of the row"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1]]
    return chosen.mapInArrow(run, ", ".join([*kept, "n_tokens long, ids array<int>, decoded binary"]))
