"""Connected components of links between rows, and links within groups of similar rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Names each node's component by its smallest node.

    ``links`` has the columns ``a`` and ``b`` of one sortable type. Returns
    ``node`` and ``root`` for all nodes but the roots themselves. Each round
    links the larger neighbours, then the smaller ones, of every node to its
    smallest neighbour, until only stars are left; each round's links are
    stored in ``folder``.
    """
    spark = links.sparkSession
    a, b, m = F.col("a"), F.col("b"), F.col("m")

    def by_node(edges: DataFrame) -> DataFrame:
        """Each link once, with the smallest neighbour of its node ``a``; one shuffle serves both."""
        return edges.repartition("a").dropDuplicates(["a", "b"]).withColumn("m", F.min("b").over(Window.partitionBy("a")))

    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    state, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/round-{turn}")
        edges = spark.read.parquet(f"{folder}/round-{turn}")
        was, state = state, edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was or not state[0]:
            return edges.select(a.alias("node"), b.alias("root"))
        large = by_node(edges.union(edges.select(b, a))).where(b > a).select(b.alias("a"), F.least("a", "m").alias("b"))
        small = by_node(large)
        # The smallest neighbour of a node keeps the node; the others are linked to it instead.
        edges = small.select(F.when(b == m, a).otherwise(b).alias("a"), m.alias("b"))
        turn += 1


def label(n: int, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """Labels ``n`` items so that those linked, also through others, share one.

    ``similar(i)`` says which items are linked with item i. An item is compared
    with all others unless it already belongs to the largest group, whose
    members need no comparison among themselves.
    """
    labels, open_ = np.arange(n), np.ones(n, bool)
    i = 0
    while True:
        open_[i] = False
        near = similar(i)
        near[i] = True
        met = np.unique(labels[near])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
        rest = np.flatnonzero(open_ & (labels != np.bincount(labels).argmax()))
        if not len(rest):
            return labels
        i = rest[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroups sorted batches so that no group of equal ``keys`` is cut; yields rows and group offsets."""

    def heads(rows: pa.Table) -> np.ndarray:
        new = np.zeros(len(rows), bool)
        new[0] = True
        for k in keys:
            column = rows.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        last = heads(pa.Table.from_batches([batch]))[-1]
        rows = pa.Table.from_batches(kept)
        cut = len(rows) - len(batch) + int(last)
        starts = heads(rows)
        cut = int(starts[-1]) if last == 0 else cut
        if cut:
            yield rows.slice(0, cut), np.append(starts[starts < cut], cut)
            kept = rows.slice(cut).to_batches()
    if kept:
        rows = pa.Table.from_batches(kept)
        yield rows, np.append(heads(rows), len(rows))
