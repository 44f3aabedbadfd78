"""Sharding, tokenization and packing of small made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from skewlearn.llm import packing, sharding, tokens
from tokenizers import Tokenizer

# Made up for these tests; the odd rows are the point.
TEXTS = [
    None, "", " ", "a", "it's we'll 'x'reyes don''t 've\n's", "two  blanks \n\n and  tabs\t\t.", "<|endoftext|> inside <|endoftext|>",
    "Σίσυφος İstanbul é ½ 12345", "日本語 \U0001f642\U0001f642", "same text", "same text", "long " * 3000, "x" * 5000,
]


def documents(spark, texts=TEXTS):
    rows = [(i if i < 11 else 11, t, None if i % 5 == 0 else f"s{i % 3}", "mine", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, slot int")


@pytest.mark.parametrize("count", [0, 13])
def test_shards_hold_all_rows_evenly(spark, tmp_path, count):
    rows = documents(spark).limit(count)
    out = sharding.shuffle_into_shards(rows, 4, str(tmp_path / "a"), bucket_bytes=2000)
    found = out.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in rows.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert not count or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shuffle_repeats_with_its_seed_and_moves_rows(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    orders = []
    for name, seed in (("a", 1), ("b", 1), ("c", 2)):
        out = sharding.shuffle_into_shards(rows, 2, str(tmp_path / name), seed=seed, bucket_bytes=20_000)
        orders.append([r.doc_id for r in out.orderBy("shard", "slot").collect()])
    assert orders[0] == orders[1] != orders[2]
    assert abs(np.corrcoef(orders[0], range(2000))[0, 1]) < 0.1


def test_rows_of_one_id_spread_over_buckets(spark, tmp_path):
    rows = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        out = sharding.shuffle_into_shards(rows, 3, str(tmp_path / "a"), bucket_bytes=10_000)
    finally:
        spark.conf.unset(merging)
    assert sorted(out.groupBy("shard").count().collect()) == [(0, 1000), (1, 1000), (2, 1000)]
    # A single bucket would fill a single file.
    assert len(out.inputFiles()) > 1


@pytest.mark.parametrize("file", [tokens.BYTE_LEVEL, tokens.WORD_LEVEL])
def test_ids_equal_the_public_library(file):
    text = tokens.definition(file)
    pick = random.Random(5)
    drawn = ["".join(pick.choice("ab 's'tre\nvlmd  12é\U0001f642.,!\t　Σ") for _ in range(pick.randint(0, 60))) for _ in range(3000)]
    texts = [t or "" for t in TEXTS] + drawn
    ids, offsets = tokens.encoder(text).encode(texts)
    expected = [e.ids for e in Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected
    if file == tokens.BYTE_LEVEL:
        assert tokens.encoder(text).decode(ids, offsets) == [t.encode() for t in texts]


def test_decoding_half_a_character_gives_the_replacement_mark():
    text = tokens.definition(tokens.BYTE_LEVEL)
    ids, _ = tokens.encoder(text).encode(["\U0001f642"])
    assert tokens.encoder(text).decode(ids[:1], np.array([0, 1]))[0].decode() == Tokenizer.from_str(text).decode([int(ids[0])])


def test_encoding_keeps_every_row(spark):
    out = tokens.encode_column(documents(spark), tokens.definition(tokens.BYTE_LEVEL), ["doc_id"], decode=True).collect()
    assert [r.decoded for r in out] == [t or "" for t in TEXTS]
    assert [r.n_tokens for r in out] == [len(r.ids) // 4 for r in out]


@pytest.mark.parametrize("count", [0, 13])
def test_packed_sequences_are_full_and_complete(spark, tmp_path, count):
    vocabulary = tokens.definition(tokens.WORD_LEVEL)
    rows = documents(spark).limit(count)
    out = packing.pack(rows, vocabulary, str(tmp_path / "a"), end=2, length=256, packet=64).collect()
    used, found = defaultdict(list), defaultdict(dict)
    for r in out:
        used[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id, r.doc_tokens][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
    for i, places in used.items():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 256 or i == max(used)
    library = Tokenizer.from_str(vocabulary)
    expected = Counter(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS[:count])
    assert sum(r.length for r in out) == sum(n * k for n, k in expected.items())
    for text, i in ((TEXTS[11], 11), (TEXTS[5], 5)) if count else ():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        pieces = found[i, len(ids)]
        assert [x for start in sorted(pieces) for x in pieces[start]] == ids


def test_windows_keep_the_target_mixture(spark, tmp_path):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 2000, "large").when(F.col("id") < 2800, "middle").otherwise("small").alias("source"),
        F.expr("repeat('word ', cast(20 + id % 37 as int))").alias("text"),
    )
    out = packing.pack(rows, tokens.definition(tokens.WORD_LEVEL), str(tmp_path / "a"), end=2)
    mixture = out.groupBy("sequence_id").pivot("source").sum("length").orderBy("sequence_id").collect()
    total = out.groupBy("source").sum("length").collect()
    share = {r[0]: r[1] / sum(x[1] for x in total) for r in total}
    for r in mixture[:-1]:
        assert all(abs(r[s] / 4096 - share[s]) < 0.05 for s in share)


@pytest.mark.parametrize("large", [1, 8])
def test_windows_of_long_documents_keep_the_target_mixture(spark, tmp_path, large):
    """Documents of 2000 to 5000 tokens from 20 sources, of which one has ``large`` times the rows of another."""
    rows = spark.range(40 * (19 + large)).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("s"), F.greatest(F.lit(0), F.col("id") % (19 + large) - large + 1)).alias("source"),
        F.expr("repeat('word ', cast(2000 + id * 7919 % 3000 as int))").alias("text"),
    )
    out = packing.pack(rows, tokens.definition(tokens.WORD_LEVEL), str(tmp_path / "a"), end=2).cache()
    total = {r[0]: r[1] for r in out.groupBy("source").agg(F.sum("length")).collect()}
    windows = defaultdict(Counter)
    for r in out.groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).collect():
        windows[r.sequence_id][r.source] = r.n
    share = {s: n / sum(total.values()) for s, n in total.items()}
    # The part of a window that would have to come from other sources.
    moved = [sum(abs(windows[i][s] / 4096 - share[s]) for s in share) / 2 for i in range(max(windows))]
    assert np.mean(moved) < 0.08 and np.quantile(moved, 0.95) < 0.15


def test_neighbouring_packets_are_one_piece(spark, tmp_path):
    rows = spark.createDataFrame([(1, "word " * 9999, "s")], "doc_id long, text string, source string")
    out = packing.pack(rows, tokens.definition(tokens.WORD_LEVEL), str(tmp_path / "a"), end=2).orderBy("start")
    assert [(r.start, r.length, r.sequence_id, r.offset) for r in out.collect()] == [(0, 4096, 0, 0), (4096, 4096, 1, 0), (8192, 1808, 2, 0)]


def test_small_sources_of_equal_shares_take_turns(spark):
    """400 small sources have half of all tokens; if they all sent at once, windows would be without the large one."""
    queued = spark.range(8000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 2 == 0, "large").otherwise(F.expr("string(id % 800)")).alias("source"), F.lit(640).cast("long").alias("n_tokens")
    )
    pieces = packing.schedule(queued, 4096, 64)
    large = pieces.groupBy("sequence_id").agg(F.sum(F.expr("if(row % 2 = 0, length, 0)")).alias("large"), F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert sum(r.n for r in large) == 8000 * 640
    shares = [r.large / r.n for r in large[:-20]]
    assert min(shares) > 0.25 and max(shares) < 0.75
