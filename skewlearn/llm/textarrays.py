"""NumPy views of a batch of texts: words and word shingles as 64-bit hashes.

The functions take the UTF-8 bytes of many documents back to back, as Arrow
stores a string column, and the offsets where each document starts. Bytes are
handled in blocks cut at white space, so the scratch memory stays the same for
one very long text as for many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once.
BLOCK = 1 << 20

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: White space and ASCII punctuation.
PUNCTUATED = SPACES + b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value for every byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers (SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


VALUES = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, 2 * BLOCK), _powers(_BASE_INVERSE, 2 * BLOCK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse."""
    if n <= 2 * BLOCK:
        up, down = _usual_powers()
        return up[:n], down[:n]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of an Arrow string column; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def batches(column: pa.Array, most: int = 8 * BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes; one longer text stands alone."""
    _, offsets = utf8(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, hi
        lo = hi


def _blocks(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK bytes that end behind a white space or with the text."""
    lo = 0
    while lo < len(space):
        hi = min(lo + BLOCK, len(space))
        if hi < len(space):
            back = np.flatnonzero(space[lo:hi])
            if len(back):
                hi = lo + int(back[-1]) + 1
            else:
                ahead = np.flatnonzero(space[hi:])
                hi = hi + int(ahead[0]) + 1 if len(ahead) else len(space)
        yield lo, hi
        lo = hi


def words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES, prefixes: tuple[int, ...] = ()
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z.

    Returns one array of hashes for whole words and one for each length in
    ``prefixes`` (a word's first so many bytes), the offsets of each document
    in them, and the bytes at which each word starts and ends.
    """
    is_space = np.zeros(256, bool)
    is_space[list(separators)] = True
    space = is_space[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    found: list[list[np.ndarray]] = [[] for _ in range(1 + len(prefixes))]
    places = [np.zeros((2, 0), np.int64)]
    for lo, hi in _blocks(space):
        gap, head = space[lo:hi], first[lo : hi + 1]
        inside = ~gap
        before = np.concatenate(([True], gap[:-1])) | head[:-1]
        after = np.concatenate((gap[1:], [True])) | head[1:]
        starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
        up, down = powers(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(VALUES[data[lo:hi]] * up, out=sums[1:])
        for k, length in enumerate((None, *prefixes)):
            stop = ends if length is None else np.minimum(ends, starts + length)
            found[k].append(mix((sums[stop] - sums[starts]) * down[starts]))
        places.append(np.stack((starts, ends)) + lo)
    at = np.concatenate(places, axis=1)
    return [np.concatenate([np.zeros(0, np.uint64), *x]) for x in found], np.searchsorted(at[0], offsets), at


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its ``size``-word shingles.

    A document of fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        joined = joined * _BASE + hashes[k : k + len(joined)]
    joined = mix(joined)
    for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
        if hi - lo >= size:
            yield np.unique(joined[lo : hi - size + 1])
        elif hi > lo:
            short = np.uint64(hi - lo)
            for word in hashes[lo:hi]:
                short = mix(np.array([short]) * _BASE + word)[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
