"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

All distinct pre-tokens of a batch of texts are encoded together. The ranks of
their adjacent pairs are the leaves of one segment tree per pre-token, all
trees side by side in an array. A tree's root names the leftmost pair of the
lowest rank; merging it changes two leaves and the logarithmic number of nodes
above them. That goes on until no root names a mergeable pair.

Two families of vocabulary files are read: byte-level BPE (white space belongs
to the tokens, decoding restores the text) and lower-cased BPE with word ends
(white space is dropped). The file is given as its text, so that only the
process that builds an encoder needs the path.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex

from skewlearn.llm import textarrays

#: No pair here, or none that merges.
_NEVER = np.int32(np.iinfo(np.int32).max)
_SLOT_BITS = 18
LETTER, NUMBER, SPACE, OTHER = range(4)
#: Pre-tokens encoded at once.
_TREES = 1 << 14


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    text = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            out[m.start() : m.end()] = kind
    return out


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates the ragged ``rows`` of ``values``; returns them with their offsets."""
    lengths = offsets[rows + 1] - offsets[rows]
    out = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(out[-1]) + np.repeat(offsets[rows] - out[:-1], lengths)
    return values[at], out


class PairEncoder:
    """Encodes and decodes texts as the vocabulary file prescribes."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab = model["model"]["vocab"]
        end = model["model"].get("end_of_word_suffix") or ""
        self.word_ends = bool(end)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.vocab_size = max([*vocab.values(), *self.special.values()]) + 1
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self._pairs = np.array([*(vocab[a] * self.vocab_size + vocab[b] for a, b in merges), -1], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._index()
        to_byte = {s: b for b, s in enumerate(symbols)}
        pieces = [b""] * self.vocab_size
        for token, i in vocab.items():
            word = token.removesuffix(end) if end else token
            pieces[i] = bytes(to_byte[c] for c in word) + b" " * (word != token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._byte_offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))

    # Pre-tokens

    def _starts(self, chars: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pre-tokens start, and which characters belong to one."""
        n = len(chars)
        kind = character_kinds()[chars]
        head = np.zeros(n + 1, bool)
        head[heads] = True
        changes = np.concatenate(([True], kind[1:] != kind[:-1])) | head[:-1]
        space = kind == SPACE
        if self.word_ends:
            start = changes | (kind == NUMBER)
            glued = np.zeros(n, bool)
        else:
            # The last white space of a run before other text stands alone, and a blank joins that text.
            last = space & ~np.concatenate((changes[1:], [True])) ^ space
            last[:-1] &= ~head[1:-1]
            last[-1:] = False
            glued = np.concatenate(([False], (last & (chars == 32))[:-1]))
            start = (changes & ~glued) | last
        # 's 't 'm 'd 're 've 'll behind anything but a blank or another sign
        quote = np.flatnonzero((chars == 39) & changes & ~glued)
        quote = quote[quote + 1 < n]
        quote = quote[~head[quote + 1]]
        one, two = chars[quote + 1], chars[np.minimum(quote + 2, n - 1)]
        two = np.where((quote + 2 < n) & ~head[np.minimum(quote + 2, n)], two, 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        pair = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        for where, length in ((quote[short], 2), (quote[pair], 3)):
            start[where + 1] = False
            after = where + length
            start[after[after < n]] = True
        return np.flatnonzero(start), space

    def _pretokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, the start and end of each pre-token in them, and pre-token offsets by text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        heads = np.concatenate(([0], np.cumsum(lengths)))
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        if not len(chars):
            return data, heads[:0], heads[:0], np.zeros(len(heads), np.int64)
        starts, space = self._starts(chars, heads)
        stops = np.append(starts[1:], len(chars))
        if self.word_ends:
            kept = ~space[starts]
            starts, stops = starts[kept], stops[kept]
        offsets = np.searchsorted(starts, heads)
        if len(data) != len(chars):
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            starts, stops = at[starts], at[stops]
        return data, starts, stops, offsets

    # Merging

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs; _NEVER for those that don't merge or have a missing side (below 0)."""
        pair = a.astype(np.int64) * self.vocab_size + b
        slot = self._slot(pair)
        found = self._slots[slot]
        for _ in range(self._probes):
            wrong = (self._pairs[found] != pair) & (found < len(self._merged))
            if not wrong.any():
                break
            slot = np.where(wrong, (slot + 1) & (len(self._slots) - 1), slot)
            found = self._slots[slot]
        return np.where((self._pairs[found] == pair) & (b >= 0), found, _NEVER)

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _index(self) -> None:
        """An open-addressing table from a pair to its rank; free slots hold one past the last rank."""
        self._slots = np.full(1 << _SLOT_BITS, len(self._merged), np.int32)
        waiting, slot, self._probes = np.arange(len(self._merged), dtype=np.int32), self._slot(self._pairs[:-1]), 0
        while len(waiting):
            free = self._slots[slot] == len(self._merged)
            self._slots[slot[free]] = waiting[free]
            left = self._slots[slot] != waiting
            waiting, slot = waiting[left], (slot[left] + 1) & (len(self._slots) - 1)
            self._probes += 1

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merges the rows of ``ids``, which -1 fills up to a power of two. Merged-away places become -1."""
        count, width = ids.shape
        kind = np.int32 if width * (len(self._merged) + 1) < _NEVER else np.int64
        never = np.iinfo(kind).max
        place = np.arange(width, dtype=kind)
        # A node holds rank * width + place: the least value is the lowest rank, and its leftmost place.
        tree = np.full((count, 2 * width), never, kind)
        rank = self._rank(ids[:, :-1], ids[:, 1:]).astype(kind)
        tree[:, width:-1] = np.where(rank < _NEVER, rank * kind(width) + place[:-1], never)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        # One row behind the other, with a place -1 and a place width that hold no id.
        stride = width + 2
        flat = np.full((count, stride), -1, np.int32)
        flat[:, 1:-1] = ids
        flat = flat.reshape(-1)
        after = np.arange(1, len(flat) + 1, dtype=np.int64)
        before = after - 2
        live = np.flatnonzero(tree[:, 1] < never)
        tree = tree.reshape(-1)
        while len(live):
            root = live * (2 * width)
            rank, i = np.divmod(tree[root + 1], kind(width))
            start = live * stride + 1
            at = start + i
            gone = after[at]
            merged = self._merged[rank]
            flat[at], flat[gone] = merged, -1
            right, left = after[gone], before[at]
            after[at], before[right] = right, at
            new = np.concatenate((self._rank(merged, flat[right]), self._rank(flat[left], merged), np.full(len(live), _NEVER))).astype(kind)
            # Left of the first place there is no pair; its update goes to the merged-away place instead.
            leaf = np.concatenate((i, np.where(left >= start, left - start, gone - start), gone - start)).astype(kind)
            new[len(live) : 2 * len(live)][left < start] = _NEVER
            base = np.tile(root, 3)
            node = leaf.astype(np.int64) + width
            tree[base + node] = np.where(new < _NEVER, new * kind(width) + leaf, never)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = base + 2 * node
                tree[base + node] = np.minimum(tree[below], tree[below + 1])
            live = live[tree[root + 1] < never]
        return flat.reshape(count, stride)[:, 1:-1]

    def _encode_distinct(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each pre-token and their offsets."""
        lengths = stops - starts
        order = np.argsort(lengths, kind="stable")
        counts, found = np.zeros(len(starts), np.int64), [np.zeros(0, np.int32)]
        lo = 0
        while lo < len(order):
            width = 1 << int(max(1, int(lengths[order[lo]] - 1).bit_length()))
            hi = min(int(np.searchsorted(lengths[order], width, "right")), lo + max(1, _TREES * 8 // width))
            rows = order[lo:hi]
            place = np.arange(width)
            inside = place < lengths[rows, None]
            raw = data[np.minimum(starts[rows, None] + place, len(data) - 1)]
            ids = np.where(inside, self.first[raw], np.int32(-1))
            ids[np.arange(len(rows)), lengths[rows] - 1] = self.last[raw[np.arange(len(rows)), lengths[rows] - 1]]
            ids = self._merge(ids)
            counts[rows] = (ids >= 0).sum(1)
            found.append(ids[ids >= 0])
            lo = hi
        by_length = np.concatenate(found)
        ends = np.concatenate(([0], np.cumsum(counts[order])))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return gather(by_length, ends, back)

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.word_ends:
            texts = [t if t.isascii() else unicodedata.normalize("NFC", t) for t in texts]
            # Character by character, so no sigma turns into its final form.
            texts = [t.replace("\u03a3", "\u03c3").lower() for t in texts]
        data, starts, stops, offsets = self._pretokens(texts)
        keys = self._keys(data, starts, stops)
        _, sample, inverse = np.unique(keys, return_index=True, return_inverse=True)
        ids, ends = self._encode_distinct(data, starts[sample], stops[sample])
        ids, ends = gather(ids, ends, inverse)
        return ids, ends[offsets]

    @staticmethod
    def _keys(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """One 64-bit key for each pre-token's bytes."""
        values = textarrays.mix(np.arange(1, 257, dtype=np.uint64))
        out = np.empty(len(starts), np.uint64)
        lo = 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(stops, starts[lo] + textarrays.BLOCK, "right")))
            a, b = int(starts[lo]), int(stops[hi - 1])
            up, down = textarrays.powers(b - a)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data[a:b]] * up, dtype=np.uint64)))
            out[lo:hi] = (sums[stops[lo:hi] - a] - sums[starts[lo:hi] - a]) * down[starts[lo:hi] - a]
            lo = hi
        return textarrays.mix(out) + (stops - starts).astype(np.uint64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offset of each text in them.

        The strings of special tokens stand for their own ids, wherever they occur.
        """
        if not self.special or not any(any(s in t for s in self.special) for t in texts):
            return self._encode_plain(texts)
        cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        parts = [cut.split(t) for t in texts]
        plain, offsets = self._encode_plain([p for row in parts for p in row[::2]])
        out, ends, k = [np.zeros(0, np.int64)], [0], 0
        for row in parts:
            for i, part in enumerate(row):
                if i % 2:
                    out.append(np.array([self.special[part]]))
                else:
                    out.append(plain[offsets[k] : offsets[k + 1]])
                    k += 1
            ends.append(ends[-1] + sum(len(x) for x in out[-len(row) :]))
        return np.concatenate(out), np.array(ends)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each run of ids in UTF-8, with U+FFFD for bytes that are none."""
        data, ends = gather(self._bytes, self._byte_offsets, ids)
        raw, at = data.tobytes(), ends[offsets]
        out = [raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        return [x if x.isascii() else x.decode("utf-8", "replace").encode() for x in out]
