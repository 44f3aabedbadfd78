"""Phrases whose words occur together more often than chance, by partitioned mining (SON).

1. Documents are dealt to shards. A phrase that reaches the support in all documents
   reaches, in at least one of two shards, half of it. Each shard is mined completely
   at that lowered support: first words and pairs, then the longer phrases whose pairs
   are frequent. Phrases are 64-bit hashes here; two that share one can only seem more
   frequent.
2. The locally frequent phrases of all shards are united in a bit filter of fixed
   size. It may let other phrases pass, but never stops one of these.
3. All phrases that pass are counted in all documents, as texts, and the sums are exact.
4. Cuts of each frequent phrase compare it with its parts, which are frequent too.

Tasks read documents in blocks of a fixed size. A shard consists of any number of
blocks and is counted by as many tasks as it needs, so its support does not shrink as
the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewlearn.llm import textarrays

#: Bytes of text that a task handles at once.
BLOCK = 8 << 20
#: Shards, a power of two; the lowest bits of a phrase's hash make room for the shard. More of them let more rare phrases through.
SHARDS = 2
#: Bits of the filter of locally frequent phrases.
BITS = 1 << 26
BREAKS, BLANKS = b".,;:!?\x0a\x0b\x0c\x0d", b"\x20\x09"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(BREAKS)] = 1, 2


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each distinct value, and the values."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


def _united(chunks: list[pa.DictionaryArray]) -> tuple[np.ndarray, pa.Array]:
    """Numbers for the values of all chunks, and the distinct values."""
    same = pa.chunked_array(chunks).unify_dictionaries().chunks
    return np.concatenate([c.indices.to_numpy() for c in same]), same[0].dictionary


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words, the text that each belongs to, and how many words behind it are in its piece (at most 255)."""
    data, offsets = textarrays.utf8(texts)
    kind = _KIND[data]
    inside = kind == 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | first[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.r_[np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    cuts = np.union1d(np.flatnonzero(kind == 2), offsets)
    piece = np.searchsorted(cuts, starts, "right")
    last = np.searchsorted(piece, piece, "right") - 1
    return words, np.searchsorted(offsets, starts, "right") - 1, np.minimum(last - np.arange(len(starts)), 255).astype(np.uint8)


class Block:
    """The words of some documents by number, with all phrases that they form."""

    def __init__(self, batches: list[pa.RecordBatch]):
        words, langs, behind = [], [], []
        for batch in batches:
            for lo, hi in textarrays.batches(batch.column("text"), 4 << 20):
                found, text, left = _words(batch.column("text").slice(lo, hi - lo))
                words.append(found.dictionary_encode())
                langs.append(batch.column("lang").slice(lo, hi - lo).dictionary_encode().take(pa.array(text)))
                behind.append(left)
        self.behind = np.concatenate(behind)
        word, self.words = _united(words)
        lang, self.langs = _united(langs)
        self.totals = np.bincount(lang, minlength=len(self.langs))
        own = lang.astype(np.int64) * max(1, len(self.words)) + word
        self.word, distinct = _numbered(own)
        self.lang_of, self.text_of = distinct // max(1, len(self.words)), distinct % max(1, len(self.words))
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.as_buffer()) for w in self.words), np.uint64, len(self.words))
        tongues = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in self.langs.to_pylist()], np.uint64)
        self.hashes = textarrays.mix(hashes[self.text_of] + textarrays.mix(tongues[self.lang_of])) if len(distinct) else hashes

    def levels(self, longest: int, passes: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the phrases that pass: length, a place where each occurs, counts and hashes.

        ``passes(length, hashes)`` sees only phrases whose two shorter parts have passed.
        """
        at, code, hashes = np.arange(len(self.word), dtype=np.int32), self.word, self.hashes
        for length in range(1, longest + 1):
            counts = np.bincount(code, minlength=len(hashes))
            kept = passes(length, hashes)
            place = np.zeros(len(hashes), np.int32)
            place[code] = at
            yield length, place[kept], counts[kept], hashes[kept]
            chosen = kept[code]
            name = np.full(len(self.word) + 1, -1, np.int32)
            name[at[chosen]] = code[chosen]
            at = at[chosen]
            at = at[(name[at + 1] >= 0) & (self.behind[at] >= length)]
            if length == longest:
                return
            own = np.zeros(len(at), np.uint64)
            for lo in range(0, len(at), 1 << 18):
                some = at[lo : lo + (1 << 18)]
                own[lo : lo + (1 << 18)] = textarrays.mix(hashes[name[some]] * np.uint64(0x9E3779B97F4A7C15) + hashes[name[some + 1]])
            passed = passes(length + 1, own)
            at, own = at[passed], own[passed]
            if not len(at):
                return
            code, pairs = _numbered(name[at].astype(np.int64) << 32 | name[at + 1])
            hashes = np.zeros(len(pairs), np.uint64)
            hashes[code] = own

    def phrases(self, length: int, places: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Language and text of the phrases at ``places``."""
        texts = [self.words.take(pa.array(self.text_of[self.word[places + i]])) for i in range(length)]
        joined = pc.binary_join_element_wise(*texts, b" ") if length > 1 else texts[0]
        return self.langs.take(pa.array(self.lang_of[self.word[places]])), joined.cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    kept, size = [], 0
    for batch in batches:
        for lo, hi in textarrays.batches(batch.column("text"), BLOCK // 4):
            part = batch.slice(lo, hi - lo)
            more = len(textarrays.utf8(part.column("text"))[0])
            if kept and size + more > BLOCK:
                block, kept, size = Block(kept), [], 0
                yield block
            kept.append(part)
            size += more
    if kept:
        block, kept = Block(kept), []
        yield block


def _everything(_: int, hashes: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes), bool)
    for lo in range(0, len(hashes), 1 << 18):
        some = hashes[lo : lo + (1 << 18)] // np.uint64(SHARDS)
        a, b = (x.astype(np.int64) for x in (some % np.uint64(BITS), (some >> np.uint64(32)) % np.uint64(BITS)))
        out[lo : lo + (1 << 18)] = (bits[a >> 6] >> (a & 63)) & (bits[b >> 6] >> (b & 63)) & 1
    return out


def _mined(documents: DataFrame, lengths: range, least: int, passes: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """A filter of the phrases of these lengths that occur ``least`` times in one shard."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.uint64(TaskContext.get().partitionId() % SHARDS)
        for block in _blocks(batches):
            for length, _, found, hashes in block.levels(lengths[-1], passes):
                if length in lengths:
                    keys = hashes // np.uint64(SHARDS) * np.uint64(SHARDS) + shard
                    yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": found.astype(np.int32)})

    # Blocks have summed up their phrases already; most of the rest are different.
    frequent = documents.mapInArrow(mine, "key long, n int").repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    name = F.shiftrightunsigned("key", SHARDS.bit_length() - 1)
    slots = F.array(F.pmod(name, F.lit(BITS)), F.pmod(F.shiftright(name, 32), F.lit(BITS)))
    slots = frequent.select(F.explode(slots).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits


def counts(documents: DataFrame, support: int, longest: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language, if at least ``support`` times.

    Returns ``lang``, ``phrase``, ``words`` and ``f``; the empty phrase counts all words.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    context, least = documents.sparkSession.sparkContext, -(-support // SHARDS)
    pairs = _mined(documents, range(1, 3), least, _everything)
    first = context.broadcast(pairs)
    longer = _mined(documents, range(3, longest + 1), least, lambda length, hashes: (_everything(length, hashes) if length > 2 else _in_filter(first.value, hashes)))
    shared = context.broadcast(pairs | longer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "words", "f"]
        for block in _blocks(batches):
            nothing = pa.array([""] * len(block.langs), pa.string())
            yield pa.RecordBatch.from_arrays([block.langs, nothing, pa.array([0] * len(block.langs), pa.int32()), pa.array(block.totals)], names=names)
            for length, places, found, _ in block.levels(longest, lambda _, hashes: _in_filter(shared.value, hashes)):
                for lo in range(0, len(places), 1 << 16):
                    lang, phrase = block.phrases(length, places[lo : lo + (1 << 16)])
                    yield pa.RecordBatch.from_arrays([lang, phrase, pa.array([length] * len(lang), pa.int32()), pa.array(found[lo : lo + (1 << 16)])], names=names)

    found = documents.mapInArrow(count, "lang string, phrase string, words int, f long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= support) | (F.col("words") == 0))


def collocations(documents: DataFrame, folder: str, support: int = 100, longest: int = 5, best: int = 2000, share: int = 100) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words in each language of ``documents``.

    Pieces of text end at ASCII sentence marks, commas, colons and line breaks;
    words are runs of anything but blanks and tabs, with A-Z taken as a-z. A
    phrase counts wherever it stands in a piece, overlaps included, and takes part
    from ``support`` occurrences on. Its score compares the occurrences with those
    expected of two independent parts, times 1000 and rounded down, for the cut
    that explains it best (of equal ones the first). Left out are phrases inside a
    longer one that has at least ``share`` per cent of their occurrences.

    A null text is empty, a null language is ``und``, repeated rows count as often
    as they occur, and further columns are ignored. No rows give no rows. The counts
    are stored in ``folder``. Returns ``lang``, ``rank`` (from 1, by score, then
    occurrences, then phrase), ``phrase``, ``a`` (occurrences), ``l`` and ``r``
    (those of the parts), ``n`` (all words of the language) and ``score``.
    """
    spark = documents.sparkSession
    counts(documents, support, longest).write.parquet(folder)
    known = spark.read.parquet(folder)

    def words_of(count: str) -> Column:
        """The first words of a phrase, or the last ones for a negative count."""
        return F.expr(f"substring_index(phrase, ' ', {count})")

    phrases = known.where("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", words_of("cut")).withColumn("right", words_of("cut - words"))
    part = known.where("words > 0")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # A longer phrase that covers another also does so one word at a time.
    inner = F.explode(F.array(words_of("words - 1"), words_of("1 - words")))
    covered = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    # One language may have most of the phrases, so its number of words is given to many tasks.
    turns = 64
    totals = known.where("words = 0").select("lang", F.col("f").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    cuts = cuts.withColumn("turn", F.pmod(F.xxhash64("phrase"), F.lit(turns)).cast("int")).join(totals, ["lang", "turn"])
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "alrn"}
    score = F.expr(f"(1000BD * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    least = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("c"))
    left = least.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("c.a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("c.a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "c.a", "c.l", "c.r", "c.n", "c.score")
