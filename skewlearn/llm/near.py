"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

1. A text becomes the set of its word shingles. Documents of one set are a
   class, and only classes go on.
2. A first permutation scatters the shingles over 32-bit places, and a second
   one, shifted circularly by k, gives the k-th of 128 signature coordinates.
   Classes that agree on all four coordinates of one of 32 bands meet in a
   bucket; at a similarity of 0.8, one pair in 20 million never does.
3. Within a bucket, one byte of each coordinate estimates the similarity.
   Classes of 0.6 or more are chained into clusters; the estimate of a pair of
   0.8 falls below that once in a hundred million.
4. In every cluster the full sets decide. Large buckets and clusters are split
   into blocks, and only links that join groups are kept, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import textarrays
from skewlearn.llm.components import connected, label, whole_groups

BANDS, ROWS = 32, 4
#: Most classes compared in one group, and about the most shingles they hold; larger groups are split.
BLOCK, SHINGLES = 1024, 4_000_000
#: Classes that every block of a split cluster gets, to join the blocks.
SHARED = 8
ESTIMATE = 0.6


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set of 64-bit shingle hashes."""
    places = (textarrays.mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(places), 1024):
        np.minimum(out, _permute(places[None, lo : lo + 1024] + shifts).min(axis=1), out=out)
    return out


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    data, offsets = textarrays.utf8(texts)
    (hashes,), offsets, _ = textarrays.words(data, offsets)
    return textarrays.shingles(hashes, offsets, words)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    turns = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for lo, hi in textarrays.batches(batch.column("text"), 4 << 20):
            sizes, keys, bands, sketches = [], [], [], []
            for shingles in _sets(batch.column("text").slice(lo, hi - lo), words):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                own = signature(shingles) if len(shingles) else np.zeros(BANDS * ROWS, np.uint32)
                key = turns
                for column in own.reshape(BANDS, ROWS).T:
                    key = textarrays.mix(key + column)
                bands.append(key.view(np.int64))
                sketches.append(own.astype(np.uint8).tobytes())
            flat = pa.array(np.concatenate(bands))
            bands_column = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(lo, hi - lo), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), bands_column, pa.array(sketches, pa.binary())],
                names=["doc", "n_shingles", "set_key", "bands", "sketch"],
            )


def _links(rows: pa.Table, member: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    keys, other = rows.column("set_key").combine_chunks(), member != root
    return pa.RecordBatch.from_arrays([keys.take(pa.array(member[other])), keys.take(pa.array(root[other]))], names=["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains the rows of a bucket whose sketches agree."""
    for rows, offsets in whole_groups(batches, ["bucket", "block"]):
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(rows), -1)
        least = ESTIMATE * sketches.shape[1]
        root = np.repeat(offsets[:-1], np.diff(offsets))
        near = np.concatenate([(sketches[lo : lo + 8192] == sketches[root[lo : lo + 8192]]).sum(1) >= least for lo in range(0, len(rows), 8192)])
        # Most buckets agree with their first row throughout; the others are compared in full.
        for g in np.unique(np.searchsorted(offsets, np.flatnonzero(~near), "right") - 1):
            own = sketches[offsets[g] : offsets[g + 1]]
            root[offsets[g] : offsets[g + 1]] = offsets[g] + label(len(own), lambda i, own=own: (own == own[i]).sum(1) >= least)
        yield _links(rows, np.arange(len(rows)), root)


def _same(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links the rows of a cluster's block whose full sets reach the similarity."""
    for rows, offsets in whole_groups(batches, ["cluster", "block"]):
        column = rows.column("shingles").combine_chunks()
        root = np.arange(len(rows))
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in column.slice(lo, hi - lo)]
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)))
            distinct, at = np.unique(np.concatenate(sets), return_inverse=True)

            def similar(i: int, sizes=sizes, starts=starts, at=at, n=len(distinct)) -> np.ndarray:
                present = np.zeros(n, np.int32)
                present[at[starts[i] : starts[i + 1]]] = 1
                shared = np.add.reduceat(present[at], starts[:-1])
                return 100 * shared >= percent * (sizes + sizes[i] - shared)

            root[lo:hi] = lo + label(hi - lo, similar)
        yield _links(rows, np.arange(len(rows)), root)


def _blocks(shingles: Column) -> Column:
    """Into how many blocks a group has to be split, by its classes and by the size of their sets."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum(shingles) / SHINGLES))


def _blocked(rows: DataFrame, group: str, fields: list[str]) -> DataFrame:
    return rows.select(group, "block", *fields).repartition(group, "block").sortWithinPartitions(group, "block")


def near_duplicates(documents: DataFrame, folder: str, key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z. A
    text of fewer than ``words`` words is one shingle. A null, empty or blank
    text has no shingles and stays alone. Repeated rows are one component.
    A row without a key is only linked with others of the same shingles. Further
    columns are ignored; no rows give no rows. ``folder`` takes the
    tables that the job writes between its steps.

    Returns a row for each document: ``key``, ``n_shingles``, ``component_id``
    (the smallest key of the component) and ``kept`` (whether it is this one).
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("doc"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, n_shingles long, set_key binary, bands array<long>, sketch binary"
    rows.mapInArrow(lambda b: _sign(b, words), schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    # Documents of one set agree on everything but their key. All later steps read stored tables, which keeps plans short.
    classes = signed.where("set_key is not null").groupBy("set_key")
    classes.agg(F.min("doc").alias("doc"), *(F.any_value(c).alias(c) for c in ("n_shingles", "bands", "sketch"))).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    placed = classes.select("set_key", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("set_key").alias("hub")).where("size > 1")
    buckets.write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    parts = F.ceil(F.col("size") / BLOCK)
    members = placed.join(buckets, "bucket").select("bucket", "set_key", F.pmod(F.xxhash64("set_key"), parts).alias("block"))
    hubs = buckets.where(parts > 1).select("bucket", F.col("hub").alias("set_key"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("block"))
    met = members.union(hubs).join(classes.select("set_key", "sketch"), "set_key")
    clusters = connected(_blocked(met, "bucket", ["set_key", "sketch"]).mapInArrow(_alike, "a binary, b binary"), f"{folder}/clusters")

    # The full sets of all that belong to a cluster, from one document of each class.
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("set_key", "cluster")
    clusters.join(classes.select("set_key", "doc", "n_shingles"), "set_key").write.parquet(f"{folder}/clustered")
    clusters = spark.read.parquet(f"{folder}/clustered")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), _blocks(F.col("n_shingles")).alias("parts"))
    wanted = clusters.drop("n_shingles").join(sizes, "cluster")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["cluster", "size", "parts", "set_key"]
        seen = {None}  # repeated rows give their set once
        for batch in batches:
            for lo, hi in textarrays.batches(batch.column("text"), 4 << 20):
                part = batch.slice(lo, hi - lo)
                sets, new = list(_sets(part.column("text"), words)), np.zeros(hi - lo, bool)
                for i, key in enumerate(part.column("set_key").to_pylist()):
                    new[i] = key not in seen and _set_key(sets[i]) == key
                    if new[i]:
                        seen.add(key)
                columns = [*part.select(names).columns, pa.array([x.tobytes() for x in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "shingles"]).filter(pa.array(new))

    sets = rows.join(wanted, "doc").select("cluster", "size", "parts", "set_key", "text")
    sets.mapInArrow(full, "cluster binary, size long, parts long, set_key binary, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def compared(own: DataFrame, shared: DataFrame) -> DataFrame:
        """Links within all blocks of a cluster, each of which also meets the ``shared`` rows, in so many ``chunks``."""
        parts, chunks = F.col("parts"), F.col("chunks")
        block, chunk = F.pmod(F.xxhash64("set_key"), parts), F.pmod(F.xxhash64("set_key", F.lit(2)), chunks)
        own = own.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), chunks - 1), lambda c: block * chunks + c)))
        shared = shared.withColumn("block", F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda b: b * chunks + chunk)))
        every = _blocked(own.unionByName(shared), "cluster", ["set_key", "shingles"])
        return every.mapInArrow(lambda b: _same(b, percent), "a binary, b binary")

    once = sets.withColumn("chunks", F.lit(1).cast("long"))
    few = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("size")) < SHARED
    roots = connected(compared(once, once.where((F.col("parts") > 1) & few)), f"{folder}/roots")
    # In a split cluster, all outside the largest component still have to meet every block.
    split = sets.where("parts > 1")
    named = split.select("cluster", "set_key").join(roots, F.col("set_key") == F.col("node"), "left")
    named = named.select("cluster", "set_key", F.coalesce("root", "set_key").alias("root"))
    largest = named.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("largest"))
    outside = named.join(largest, "cluster").where("root != largest").select("set_key")
    if not outside.isEmpty():
        outside = split.join(outside, "set_key", "left_semi")
        chunks = outside.groupBy("cluster").agg(_blocks(F.octet_length("shingles") / 8).alias("chunks"))
        more = compared(split.join(chunks, "cluster"), outside.join(chunks, "cluster"))
        roots = connected(more.union(roots.select("node", "root")), f"{folder}/all-roots")

    signed = signed.select("doc", "n_shingles", "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    signed = signed.withColumn("root", F.coalesce("root", "set_key"))
    smallest = signed.where("root is not null").groupBy("root").agg(F.min("doc").alias("component_id"))
    component = F.coalesce("component_id", "doc")
    return signed.join(smallest, "root", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept")
    )
