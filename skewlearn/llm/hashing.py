"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of several tables projects the unit vectors on random Gaussian directions
and cuts every projection into slots; the slots of all directions are a bucket.
A neighbour that misses the query's bucket mostly lies in an adjoining one, so a
query also visits the buckets next to its own, in the order of the estimated
chance that they hold a near neighbour. All vectors found, from whichever
table, are then ranked by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import textarrays, vectors
from skewlearn.llm.components import whole_groups

DIRECTIONS, WIDTH = 8, 3.0
#: Most vectors of a bucket compared in one group; larger buckets are split.
PART = 8192


def _normal_share(x: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below ``x`` (logistic approximation; it only orders the probes)."""
    return 1 / (1 + np.exp(-1.5976 * x - 0.07056 * x**3))


class Tables:
    """Random projections, the same for one ``seed`` and dimension everywhere."""

    def __init__(self, tables: int, dimension: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.directions = draw.normal(size=(tables, dimension, DIRECTIONS))
        self.shifts = draw.uniform(0, WIDTH, (tables, DIRECTIONS))
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=DIRECTIONS)))

    def _keys(self, slots: np.ndarray, table: int) -> np.ndarray:
        key = np.full(slots.shape[:-1], table + 1, np.uint64)
        for i in range(DIRECTIONS):
            key = textarrays.mix(key + slots[..., i].astype(np.int64).view(np.uint64))
        return key.view(np.int64)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table (vectors x tables)."""
        return np.stack([self._keys(np.floor((units @ d + s) / WIDTH), t) for t, (d, s) in enumerate(zip(self.directions, self.shifts, strict=True))], axis=1)

    def probes(self, units: np.ndarray, count: int, spread: float) -> np.ndarray:
        """The ``count`` likeliest buckets of each query in each table, for neighbours at a distance of ``spread``."""
        out = []
        for t, (d, s) in enumerate(zip(self.directions, self.shifts, strict=True)):
            at = (units @ d + s) / WIDTH
            slots = np.floor(at)
            inside = (at - slots)[..., None] * WIDTH
            low = np.array([-1, 0, 1]) * WIDTH - inside
            chance = np.log(_normal_share((low + WIDTH) / spread) - _normal_share(low / spread) + 1e-12)
            total = sum(chance[:, i, self.steps[:, i] + 1] for i in range(DIRECTIONS))
            first = np.argsort(-total, axis=1, kind="stable")[:, :count]
            out.append(self._keys(slots[:, None] + self.steps[first], t))
        return np.concatenate(out, axis=1)


def _units(rows: pa.RecordBatch) -> np.ndarray:
    values = vectors.matrix(rows.column("v"))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _rank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compares the queries of a bucket's part with its vectors; keeps each query's best ``k``, ties included."""
    for rows, offsets in whole_groups(batches, ["bucket", "part"]):
        ids, asks, units = rows.column("id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False), _units(rows)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
            queries, others = lo + np.flatnonzero(asks[lo:hi]), lo + np.flatnonzero(~asks[lo:hi])
            for a in range(0, len(queries) if len(others) else 0, 256):
                some = queries[a : a + 256]
                scores = units[some] @ units[others].T
                scores[ids[some][:, None] == ids[others]] = -2
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(others) > k else -1.5
                q, o = np.nonzero((scores >= least - 1e-12) & (scores > -1.5))
                found.append((some[q], others[o]))
        q, o = (np.concatenate(x) for x in zip(*found, strict=True))
        values = vectors.matrix(rows.column("v"))
        norms = np.sqrt((values**2).sum(1))
        score = np.concatenate([np.zeros(0), *((values[q[i : i + 4096]] * values[o[i : i + 4096]]).sum(1) for i in range(0, len(q), 4096))])
        yield pa.RecordBatch.from_pydict({"query_id": ids[q], "vec_id": ids[o], "score": score / (norms[q] * norms[o])})


def nearest(candidates: DataFrame, queries: DataFrame, k: int, tables: int = 4, probes: int = 40, spread: float = 1.0) -> DataFrame:
    """About the ``k`` candidates of largest cosine for each query, other than itself.

    Both tables have ``id`` (integer) and ``v`` (equally long arrays of finite
    doubles); zero vectors take no part. Every candidate is in the index. A query
    whose buckets hold fewer than ``k`` candidates is compared with all of them,
    so it gets fewer rows only if there are no more. ``spread`` is the distance
    of the neighbours sought, between unit vectors. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``.
    """
    nonzero = F.exists("v", lambda x: x != 0)
    candidates, queries = vectors.first_copies(candidates.where(nonzero), k + 1), queries.where(nonzero)
    first = candidates.select(F.size("v")).first()
    hashes = Tables(tables, first[0] if first else 1)

    def keyed(batches: Iterator[pa.RecordBatch], ask: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = batch.slice(lo, 500)
                keys = hashes.probes(_units(rows), probes, spread) if ask else hashes.buckets(_units(rows))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=["id", "v", "buckets"])

    def compared(index: DataFrame, asked: DataFrame) -> DataFrame:
        """Both sides by bucket; the queries go to every part of a split bucket."""
        sizes = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
        index = index.join(sizes, "bucket").select("bucket", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "v", F.lit(False).alias("asks"))
        asked = asked.join(sizes, "bucket").select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "v", F.lit(True).alias("asks"))
        both = index.union(asked).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        return both.mapInArrow(lambda b: _rank(b, k), "query_id long, vec_id long, score double").distinct()

    schema = "id long, v array<double>, buckets array<long>"
    index = candidates.mapInArrow(lambda b: keyed(b, False), schema).select("id", "v", F.explode("buckets").alias("bucket"))
    asked = queries.mapInArrow(lambda b: keyed(b, True), schema).select("id", "v", F.explode("buckets").alias("bucket"))
    found = vectors.best(compared(index, asked), k)
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(enough, "id", "left_anti").withColumn("bucket", F.lit(0).cast("long"))
    rest = vectors.best(compared(candidates.withColumn("bucket", F.lit(0).cast("long")), short), k)
    return found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(rest)
