"""Hard negatives by windows of similarity, in a geometric near-neighbour access tree (GNAT).

A node has several split points, and every vector belongs to the nearest one. Each
split point stores, for every sibling subtree, the least and the greatest distance
to its vectors. A window of scores is an annulus around the query; a subtree whose
range of distances cannot meet the annulus, seen from any split point, is ruled
out. Leaves are compared exactly.

The topmost node spans the cluster: its split points and ranges have a fixed size,
and its subtrees are split into trees that fit into a task. A query travels to the
trees whose subtree it cannot rule out.

An extra component that fills every vector up to the greatest length turns inner
products into distances, for which the triangle inequality holds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.llm import vectors
from skewlearn.llm.components import whole_groups

#: Subtrees of a node, most vectors of a leaf and of a stored tree, and queries that search a tree at once.
SPLITS, LEAF, TREE, ASKED = 16, 256, 16384, 256
#: Vectors from which the topmost split points and first bounds are taken.
SAMPLE = 2048
#: Rows of a tree are numbered by id; scores are ordered together with these numbers.
_PLACES = np.int64(2 * TREE)
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Split points, their distances to the vectors of each subtree (from, to), and the subtrees."""

    splits: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    children: list[Node | np.ndarray]


@dataclass
class Windows:
    """Queries with the scores they ask for, from ``low`` to ``high``, and whose rows count."""

    own: np.ndarray
    label: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of ``a`` and all of ``b``."""
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * (a @ b.T), 0))


def filled(points: np.ndarray, longest: float) -> np.ndarray:
    """Adds the component that brings every vector to the squared length ``longest``."""
    return np.column_stack((points, np.sqrt(np.maximum(longest - (points**2).sum(1), 0))))


def spread(points: np.ndarray, count: int) -> np.ndarray:
    """Picks split points far from each other: each next one is the farthest from those before."""
    picked, away = [0], np.full(len(points), np.inf)
    while len(picked) < min(count, len(points)):
        away = np.minimum(away, distances(points, points[picked[-1:]])[:, 0])
        if not away.max() > 0:
            break
        picked.append(int(away.argmax()))
    return points[picked]


def grow(points: np.ndarray, rows: np.ndarray) -> Node | np.ndarray:
    """The tree over ``rows`` of ``points``; leaves are arrays of rows."""
    if len(rows) <= LEAF:
        return rows
    splits = spread(points[rows[:: max(1, len(rows) // 1024)]], SPLITS)
    away = distances(points[rows], splits)
    nearest = away.argmin(1)
    parts = [nearest == i for i in range(len(splits))]
    parts = [p for p in parts if p.any()]
    if len(parts) == 1:
        return rows
    least = np.stack([away[p].min(0) for p in parts], axis=1)
    greatest = np.stack([away[p].max(0) for p in parts], axis=1)
    return Node(splits, least, greatest, [grow(points, rows[p]) for p in parts])


def annulus(asked: Windows, longest: float, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer radius of the scores from ``least`` to the window's end, with room for rounding."""
    length = (asked.points**2).sum(1) + longest
    slack = 1e-6 * (1 + np.sqrt(length))
    inner = np.sqrt(np.maximum(length - 2 * asked.high, 0)) - slack
    return inner, np.sqrt(np.maximum(length - 2 * np.maximum(asked.low, least), 0)) + slack


def reachable(away: np.ndarray, least: np.ndarray, greatest: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Which subtrees each query's annulus can meet, from the query's distances to the split points."""
    near = np.maximum(away[:, :, None] - greatest, least - away[:, :, None]).max(1)
    far = (away[:, :, None] + greatest).min(1)
    return (near <= outer[:, None]) & (far >= inner[:, None])


def search(tree: Node | np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, asked: Windows, longest: float, k: int, same: bool) -> np.ndarray:
    """For each query the ``k`` best rows in its window, as score and place in one number; ``_NONE`` where there are fewer.

    ``ids`` ascend. Rows count if their label is the query's (``same``) or another.
    """
    best = np.full((len(asked.own), k), _NONE)
    queries = np.column_stack((asked.points, np.zeros(len(asked.own))))
    stack = [(tree, np.arange(len(asked.own)))]
    while stack:
        node, some = stack.pop()
        if isinstance(node, np.ndarray):
            scores = np.rint(asked.points[some] @ points[node, :-1].T)
            counts = (labels[node] == asked.label[some, None]) == same
            counts &= (ids[node] != asked.own[some, None]) & (scores >= asked.low[some, None]) & (scores <= asked.high[some, None])
            keys = np.where(counts, scores.astype(np.int64) * _PLACES - node, _NONE)
            best[some] = np.partition(np.concatenate((best[some], keys), axis=1), -k, axis=1)[:, -k:]
            continue
        last = best[some].min(1)
        some_asked = Windows(*(x[some] for x in (asked.own, asked.label, asked.points, asked.low, asked.high)))
        inner, outer = annulus(some_asked, longest, np.where(last == _NONE, -np.inf, last / _PLACES))
        meets = reachable(distances(queries[some], node.splits), node.least, node.greatest, inner, outer)
        # The subtree that most queries need comes off the stack first.
        for i in np.argsort(meets.sum(0), kind="stable"):
            if meets[:, i].any():
                stack.append((node.children[i], some[meets[:, i]]))
    return best


class Forest:
    """All candidates in stored trees below one topmost node."""

    def __init__(self, candidates: DataFrame, folder: str, k: int):
        """Grows the trees in ``folder`` from ``id``, ``label`` and ``v``, for searches of up to ``k`` rows."""
        self.spark = candidates.sparkSession
        # Copies tie, and ties go to the smaller id.
        vectors.first_copies(candidates, k + 1, "label").write.parquet(f"{folder}/candidates")
        rows = self.spark.read.parquet(f"{folder}/candidates")
        squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
        self.longest = longest = float(rows.agg(F.max(squares)).first()[0] or 0)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
        self.ids, self.labels = (np.array([r[c] for r in sample], np.int64) for c in ("id", "label"))
        self.points = filled(np.array([r["v"] for r in sample]), longest) if sample else np.zeros((0, 2))
        self.splits = splits = spread(self.points, SPLITS) if sample else self.points

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = distances(filled(vectors.matrix(batch.column("v")), longest), splits).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], names=["id", "label", "v", "subtree"])

        def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, offsets in whole_groups(batches, ["subtree", "part"]):
                for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
                    own = table.slice(lo, hi - lo).sort_by("id")
                    points = filled(vectors.matrix(own.column("v")), longest)
                    away = distances(points, splits)
                    tree = pickle.dumps((grow(points, np.arange(len(points))), own.column("id").to_numpy(), own.column("label").to_numpy(), points))
                    row = {"subtree": [own.column("subtree")[0].as_py()], "part": [own.column("part")[0].as_py()], "tree": [tree]}
                    yield pa.RecordBatch.from_pydict({**row, "least": [away.min(0).tolist()], "greatest": [away.max(0).tolist()]})

        placed = rows.select("id", "label", "v").mapInArrow(place, "id long, label long, v array<double>, subtree long")
        # At most one row for each split point, so this stays small whatever the table.
        parts = {r["subtree"]: -(-r["count"] // (TREE * 3 // 4)) for r in placed.groupBy("subtree").count().collect()}
        self.parts = parts
        count = F.element_at(F.create_map(*(F.lit(int(x)) for pair in (parts or {0: 1}).items() for x in pair)), F.col("subtree").cast("int"))
        placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), count)).repartition("subtree", "part").sortWithinPartitions("subtree", "part")
        schema = "subtree long, part long, tree binary, least array<double>, greatest array<double>"
        placed.mapInArrow(plant, schema).write.parquet(f"{folder}/trees")
        self.trees = self.spark.read.parquet(f"{folder}/trees")
        ends = [f(F.col(c)[i]).alias(f"{c}{i}") for i in range(len(splits)) for c, f in (("least", F.min), ("greatest", F.max))]
        found = self.trees.groupBy("subtree").agg(*ends).orderBy("subtree").collect() if sample else []
        self.subtrees = np.array([r["subtree"] for r in found], np.int64)
        self.least, self.greatest = (np.array([[r[f"{c}{i}"] for r in found] for i in range(len(splits))]) for c in ("least", "greatest"))

    def ask(self, windows: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows in each window, ties to the smaller id.

        ``windows`` has ``id``, ``label``, ``v`` and ``asks``, a list of (``name``, ``low``, ``high``)
        for the windows of a query. Returns ``query_id``, ``name``, ``rank``, ``vec_id`` and ``score``.
        """
        longest, root = self.longest, (self.ids, self.labels, self.points, self.splits, self.least, self.greatest, self.subtrees)

        def read(batch: pa.RecordBatch) -> tuple[Windows, np.ndarray, np.ndarray]:
            asks = batch.column("asks")
            row, flat = np.repeat(np.arange(len(batch)), asks.value_lengths().to_numpy()), asks.flatten()
            name, low, high = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            own, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            return Windows(own[row], label[row], vectors.matrix(batch.column("v"))[row], low, high), name, row

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, points, splits, least, greatest, subtrees = root
            for batch in batches:
                for lo in range(0, len(batch) if len(subtrees) else 0, ASKED):
                    part = batch.slice(lo, ASKED)
                    asked, _, row = read(part)
                    # The sampled rows are candidates too: the k-th best of them is a first bound.
                    order = np.argsort(ids)
                    first = search(np.arange(len(ids)), ids[order], labels[order], points[order], asked, longest, k, same).min(1)
                    inner, outer = annulus(asked, longest, np.where(first == _NONE, -np.inf, first / _PLACES))
                    away = distances(np.column_stack((asked.points, np.zeros(len(row)))), splits)
                    meets = np.zeros((len(part), len(subtrees)), bool)
                    np.logical_or.at(meets, row, reachable(away, least, greatest, inner, outer))
                    query, subtree = np.nonzero(meets)
                    chosen = part.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(subtrees[subtree])], names=["id", "label", "v", "asks", "subtree"])

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree, group in zip(batch.column("tree"), batch.column("queries"), strict=True):
                    node, ids, labels, points = pickle.loads(tree.as_buffer())
                    asked, name, _ = read(pa.RecordBatch.from_struct_array(group.values))
                    best = search(node, ids, labels, points, asked, longest, k, same)
                    query, at = np.nonzero(best != _NONE)
                    # A place is less than _PLACES, so the score is the quotient rounded up.
                    score = -(-best[query, at] // _PLACES)
                    found = ids[score * _PLACES - best[query, at]]
                    yield pa.RecordBatch.from_pydict({"query_id": asked.own[query], "name": name[query], "vec_id": found, "score": score})

        kind = windows.schema["asks"].dataType.simpleString()
        sent = windows.select("id", "label", "v", "asks").mapInArrow(route, f"id long, label long, v array<double>, asks {kind}, subtree long")
        counts = F.element_at(F.create_map(*(F.lit(int(x)) for pair in (self.parts or {0: 1}).items() for x in pair)), F.col("subtree").cast("int"))
        sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), counts - F.lit(1).cast("long"))))
        # Many queries of one tree are searched in groups, by as many tasks.
        groups = F.ceil(F.lit(windows.count() / ASKED))
        sent = sent.withColumn("chunk", F.pmod(F.xxhash64("id"), groups))
        sent = sent.groupBy("subtree", "part", "chunk").agg(F.collect_list(F.struct("id", "label", "v", "asks")).alias("queries"))
        met = self.trees.select("subtree", "part", "tree").join(sent, ["subtree", "part"]).select("tree", "queries")
        return vectors.best(met.mapInArrow(look, "query_id long, name long, vec_id long, score long"), k, "name")


def hard_negatives(
    rows: DataFrame, anchors: str, folder: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Rows of other labels that are nearly as similar to an anchor as its own positives.

    ``rows`` has ``id`` (integer), ``label`` (integer) and ``v`` (equally long arrays of whole numbers
    as doubles; inner products are exact up to 2^47). ``anchors`` is a condition on ``id``. The
    positives of an anchor are the ``positives`` other rows of its label with the largest inner
    products. For each, the ``negatives`` best rows of other labels are returned whose inner product
    is ``low`` to ``high`` per cent of the positive's. Ties go to the smaller id.

    An id counts once: of rows that repeat it, the one with the smallest label, then vector.
    Rows with a null take no part. An anchor without positives, and a positive without negatives in
    its window, give no rows; no rows give none. The trees are stored in ``folder``.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = rows.select("id", F.col("label").cast("long").alias("label"), "v").dropna()
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")
    forest = Forest(rows, folder, max(positives, negatives))
    rows = rows.where(anchors)
    every = F.struct(F.lit(0).cast("long").alias("name"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = forest.ask(rows.withColumn("asks", F.array(every)), positives, same=True)
    near.select("query_id", "vec_id", "score").write.parquet(f"{folder}/positives")
    near = forest.spark.read.parquet(f"{folder}/positives")
    score = F.col("score").cast("decimal(20, 0)")
    window = F.struct(F.col("vec_id").alias("name"), F.ceil(score * low / 100).cast("double").alias("low"), F.floor(score * high / 100).cast("double").alias("high"))
    asks = near.groupBy(F.col("query_id").alias("id")).agg(F.collect_list(window).alias("asks"))
    found = forest.ask(rows.join(asks, "id"), negatives, same=False).withColumnRenamed("score", "negative_score")
    named = near.select("query_id", F.col("vec_id").alias("name"), F.col("score").alias("positive_score"))
    return found.join(named, ["query_id", "name"]).select(
        F.col("query_id").alias("anchor_id"), F.col("name").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", "negative_score"
    )
