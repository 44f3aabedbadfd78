"""Exact top-k search by inner product in a forest of M-trees.

An extra component that fills every candidate up to the greatest length turns
the largest inner product into the smallest distance, for which the triangle
inequality holds. Candidates are sorted by their nearest pivot and the distance
to it, and each task packs its share into trees of pages. A page keeps its
routing object, covering radius and distance to the tree's root object, and
for every entry the distance to the routing object.

Trees are dealt into shares of a few trees, and each query visits a share once.
A search opens the share's pages in the order of the least distance they can hold.
The stored distances rule out pages before their routing object is compared,
and entries before they are.
"""

from __future__ import annotations

import heapq
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import vectors

PIVOTS, PAGE, TREE, QUERIES = 64, 512, 16384, 256
# Trees searched together, once there are more than so many shares.
TOGETHER, FEW_SHARES = 4, 16


@dataclass
class Page:
    """A leaf: entries with their distances to the routing object, the first entry."""

    ids: np.ndarray
    points: np.ndarray
    distances: np.ndarray
    radius: float
    to_root: float


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


def _filled(points: np.ndarray, longest: float) -> np.ndarray:
    """Adds the component that brings every point to the squared length ``longest``."""
    return np.column_stack((points, np.sqrt(np.maximum(longest - (points**2).sum(1), 0))))


def _tree(ids: np.ndarray, points: np.ndarray) -> bytes:
    pages = []
    for lo in range(0, len(ids), PAGE):
        own = points[lo : lo + PAGE]
        centre = int(_distance(own, own.mean(0)).argmin())
        order = np.r_[centre, np.delete(np.arange(len(own)), centre)]
        own = own[order]
        distances = _distance(own, own[0])
        pages.append(Page(ids[lo : lo + PAGE][order], own, distances, float(distances.max()), float(_distance(own[0], points[0]))))
    return pickle.dumps((points[0], pages))


def search(trees: list[tuple[np.ndarray, list[Page]]], query: np.ndarray, own: int, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best entries of all ``trees`` for one query, itself left out."""
    point = np.append(query, 0.0)
    length = float(query @ query) + longest
    slack = 1e-7 * (1 + np.sqrt(length))
    ids, scores, reach = np.zeros(0, np.int64), np.zeros(0), np.inf
    # (least distance, page, distance to the routing object once it is known)
    pages, queue = [], []
    for root, own_pages in trees:
        to_root = float(_distance(point, root))
        queue += [(max(0.0, abs(to_root - p.to_root) - p.radius), i, -1.0) for i, p in enumerate(own_pages, len(pages))]
        pages += own_pages
    heapq.heapify(queue)
    while queue and queue[0][0] <= reach:
        least, i, known = heapq.heappop(queue)
        page = pages[i]
        if known < 0:
            known = float(_distance(point, page.points[0]))
            heapq.heappush(queue, (max(least, known - page.radius), i, known))
            continue
        near = np.flatnonzero((np.abs(page.distances - known) <= reach) & (page.ids != own))
        # Copying rows out costs about as much as comparing twice as many.
        few = 2 * len(near) < len(page.ids)
        found = page.points[near, :-1] @ query if few else (page.points[:, :-1] @ query)[near]
        ids, scores = np.append(ids, page.ids[near]), np.append(scores, found)
        if len(ids) > k:
            least_score = np.partition(scores, -k)[-k]
            kept = scores >= least_score
            ids, scores = ids[kept], scores[kept]
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        if len(ids) == k:
            reach = float(np.sqrt(max(length - 2 * scores.min(), 0))) + slack
    return ids, scores


def top_inner_products(candidates: DataFrame, queries: DataFrame, folder: str, k: int) -> DataFrame:
    """The ``k`` candidates of largest inner product for each query, other than itself.

    Both tables have ``id`` (integer) and ``v`` (equally long arrays of whole
    numbers as doubles; inner products are exact up to 2^53). A query id counts
    once, with the smallest of its vectors; a repeated candidate is found as often as
    it occurs. Fewer candidates give fewer rows, none give none. The trees
    are stored in ``folder``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    spark = candidates.sparkSession
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(candidates.agg(F.max(squares)).first()[0] or 0)
    candidates = vectors.first_copies(candidates, k + 1)
    chosen = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = _filled(np.array([r["v"] for r in chosen]), longest) if chosen else np.zeros((1, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                rows = batch.slice(lo, 1000)
                points = _filled(vectors.matrix(rows.column("v")), longest)
                away = np.stack([_distance(points, p) for p in pivots], axis=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(away.argmin(1)), pa.array(away.min(1))], names=["id", "v", "pivot", "away"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, n = [], 0

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(kept)
            tree = _tree(rows.column("id").to_numpy(), _filled(vectors.matrix(rows.column("v")), longest))
            return pa.RecordBatch.from_pydict({"name": [uuid.uuid4().hex], "tree": pa.array([tree], pa.binary())})

        for batch in batches:
            for lo in range(0, len(batch), TREE // 4):
                kept.append(batch.slice(lo, TREE // 4))
                n += len(kept[-1])
                if n > TREE * 3 // 4:
                    yield packed()
                    kept, n = [], 0
        if n:
            yield packed()

    placed = candidates.mapInArrow(assign, "id long, v array<double>, pivot long, away double")
    placed = placed.repartitionByRange("pivot", "away", "id").sortWithinPartitions("pivot", "away", "id")
    placed.select("id", "v").mapInArrow(grow, "name string, tree binary").write.parquet(folder)

    # Only names come to the driver, one for some 12,000 candidates.
    trees = spark.read.parquet(folder)
    names = sorted(r["name"] for r in trees.select("name").collect())
    shares = max(-(-len(names) // TOGETHER), min(len(names), FEW_SHARES), 1)
    dealt = spark.createDataFrame([(name, i % shares) for i, name in enumerate(names)], "name string, share int")
    trees = trees.join(F.broadcast(dealt), "name").select("share", "tree", F.lit(None).cast("long").alias("id"), F.lit(None).cast("array<double>").alias("v"))
    # A tree is thousands of times larger than a query, so the queries travel and each tree moves once.
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(None).cast("binary").alias("tree"), "id", "v")
    visits = trees.union(asked).repartition(shares, "share").sortWithinPartitions("share", F.col("tree").isNull())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, own = -1, []
        for batch in batches:
            # Runs of rows that are all trees or all queries of one share.
            kind = 2 * batch.column("share").to_numpy() + batch.column("tree").is_null().to_numpy(zero_copy_only=False)
            edges = np.r_[0, np.flatnonzero(np.diff(kind)) + 1, len(batch)]
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                if lo < hi and kind[lo] // 2 != share:
                    share, own = kind[lo] // 2, []
                if lo < hi and kind[lo] % 2 == 0:
                    own += [pickle.loads(tree.as_buffer()) for tree in batch.column("tree").slice(lo, hi - lo)]
                    continue
                for at in range(lo, hi if own else lo, QUERIES):
                    rows = batch.slice(at, min(QUERIES, hi - at))
                    found = [(i, *search(own, v, i, longest, k)) for i, v in zip(rows.column("id").to_pylist(), vectors.matrix(rows.column("v")), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([np.full(len(a), i, np.int64) for i, a, _ in found])),
                            pa.array(np.concatenate([a for _, a, _ in found]).astype(np.int64)),
                            pa.array(np.rint(np.concatenate([s for *_, s in found])).astype(np.int64)),
                        ],
                        names=["query_id", "vec_id", "score"],
                    )

    return vectors.best(visits.mapInArrow(ask, "query_id long, vec_id long, score long"), k)
