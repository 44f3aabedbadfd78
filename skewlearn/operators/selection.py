"""Mutual-information feature ranking (mRMR, difference form) over binned features.

Inputs are binned examples: (keys..., label, bins array<int>). Probabilities
are counts over a group's rows (keys, e.g. dataset). With I in bits,

    I(X;Y)   = sum over observed (x, y) of p(x,y) log2(p(x,y) / (p(x) p(y)))
    score(f) = I(f;label) - mean over chosen s of I(f;s)      (0 with none chosen)

Greedy selection picks the unchosen feature with the highest score (rounded
to 12 decimals, ties to the lower index) until k features are chosen.

Plan: relevance is one grouped count per (keys, feature, bin, label). Joint
bins of feature pairs are counted in passes: each task adds its rows, a chunk
at a time, to one set of per-pair histograms and emits their non-empty cells;
features with many bins have a bounded set of occurring cells instead. Spark
sums the cells.

A ranking needs only the pairs of features that it picks. It keeps the varying
features as columns, and each pass reads those still open and counts their
pairs with the newest pick and with the features that would follow it if no
score changed. So k picks cost at most k passes, mostly two to four, and never
more than the pairs of all features.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skewlearn.operators.saving import SavedModel

SCORE_DECIMALS = 12


def bin_class_counts(binned: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys..., feature, bin, label) with n > 0."""
    long = binned.select(*keys, "label", F.posexplode("bins").alias("feature", "bin"))
    return long.groupBy(*keys, "feature", "bin", "label").agg(F.count("*").alias("n")).select(
        *keys, F.col("feature").cast("int"), F.col("bin").cast("int"), "label", "n"
    )


def _mi_from_cells(cells: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """I(x;y) per ``group`` from joint cell counts (group..., x, y, n)."""
    px = cells.groupBy(*group, x).agg(F.sum("n").alias("nx"))
    py = cells.groupBy(*group, y).agg(F.sum("n").alias("ny"))
    tot = cells.groupBy(*group).agg(F.sum("n").alias("total"))
    j = cells.join(px, [*group, x]).join(py, [*group, y]).join(tot, group)
    term = (F.col("n") / F.col("total")) * F.log2(
        (F.col("n") / F.col("nx")) * (F.col("total") / F.col("ny"))
    )
    return j.groupBy(*group).agg(F.sum(term).alias("mi"))


def mutual_information(binned: DataFrame, keys: list[str]) -> DataFrame:
    """Relevance I(bin; label) per (keys..., feature)."""
    cells = bin_class_counts(binned, keys)
    return _mi_from_cells(cells, [*keys, "feature"], "bin", "label").select(
        *keys, "feature", F.col("mi").alias("relevance")
    )


#: Rows whose bins are counted at once.
CHUNK_ROWS = 8192
#: Features with a bin from here on are counted cell by cell, and how many such cells a task keeps.
WIDE, CELLS = 64, 4_000_000
#: Bits for a bin in the number of a cell.
_BIN_BITS = 20


class _JointCounts:
    """Joint bin counts of feature pairs of one group; ``pairs`` lists the partners of each first feature.

    Pairs of features with few bins have a dense table each. For the others only cells
    that occur are kept; when they are too many, ``add`` hands them out, and their counts
    are summed up later. So memory depends neither on the rows nor on the largest number
    of bins.
    """

    def __init__(self, width: int, pairs: dict[int, np.ndarray]):
        self.width, self.bins, self.pairs = width, 1, pairs
        self.counts = {f: np.zeros((len(partners), 1, 1), np.int64) for f, partners in pairs.items()}
        self.wide = np.zeros(width, bool)
        self.found, self.kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def add(self, rows: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Counts a chunk of rows (rows x width)."""
        self.wide |= rows.max(axis=0, initial=0) >= WIDE
        more = int(rows[:, ~self.wide].max(initial=0)) + 1 - self.bins
        if more > 0:
            self.bins += more
            self.counts = {f: np.pad(c, ((0, 0), (0, more), (0, more))) for f, c in self.counts.items()}
        b = self.bins
        for f, partners in self.pairs.items():
            wide = self.wide[partners] | self.wide[f]
            narrow = np.flatnonzero(~wide)
            if len(narrow):
                counts = self.counts[f]
                codes = rows[:, f : f + 1] * b + rows[:, partners[narrow]] + narrow * b * b
                counts += np.bincount(codes.ravel(), minlength=counts.size).reshape(counts.shape)
            for g in partners[wide]:
                cells = (((f * self.width + g) << _BIN_BITS | rows[:, f]) << _BIN_BITS) | rows[:, g]
                self.found.append(np.unique(cells, return_counts=True))
                self.kept += len(self.found[-1][0])
            if self.kept > CELLS:
                self._merge()
                if self.kept > CELLS // 2:
                    yield self._handed_out()

    def _merge(self) -> None:
        cells, counts = (np.concatenate(x) for x in zip(*self.found, strict=True))
        cells, where = np.unique(cells, return_inverse=True)
        self.found, self.kept = [(cells, np.bincount(where, counts, len(cells)).astype(np.int64))], len(cells)

    def _handed_out(self) -> list[np.ndarray]:
        """The cells of wide features so far, as columns f, g, bf, bg and n."""
        self._merge()
        cells, counts = self.found[0]
        self.found, self.kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        pair, last = cells >> 2 * _BIN_BITS, (1 << _BIN_BITS) - 1
        return [pair // self.width, pair % self.width, cells >> _BIN_BITS & last, cells & last, counts]

    def rest(self) -> Iterator[list[np.ndarray]]:
        """All cells that ``add`` has not handed out."""
        yield self._handed_out()
        for f, counts in self.counts.items():
            g, bf, bg = np.nonzero(counts)
            yield [np.full(len(g), f), self.pairs[f][g], bf, bg, counts[g, bf, bg]]


def _groups(batch: pa.RecordBatch, key_names: list[str]) -> Iterator[tuple[tuple, np.ndarray]]:
    """The key values of each group in a batch, nulls included, and its row numbers."""
    codes = np.zeros(batch.num_rows, np.int64)
    for k in key_names:
        own = batch.column(k).dictionary_encode(null_encoding="encode")
        codes = codes * len(own.dictionary) + own.indices.to_numpy()
    _, first, group = np.unique(codes, return_index=True, return_inverse=True)
    for i, row in enumerate(first.tolist()):
        yield tuple(batch.column(k)[row].as_py() for k in key_names), np.flatnonzero(group == i)


#: Feature pairs to count by group: for each first feature, its partners.
Pairs = dict[tuple, dict[int, np.ndarray]]


def _pair_cells_fn(schema: pa.Schema, key_names: list[str], pairs: Pairs | None):
    """Counts a whole partition into one set of histograms per group, then emits the non-empty cells."""

    def pairs_of(group: tuple, width: int) -> dict[int, np.ndarray]:
        if pairs is None:
            return {f: np.arange(f + 1, width) for f in range(width - 1)}
        return pairs.get(group, {})

    def batch_of(group: tuple, cells: list[np.ndarray]) -> pa.RecordBatch:
        values = [*([value] * len(cells[0]) for value in group), *cells]
        return pa.RecordBatch.from_arrays([pa.array(v, field.type) for v, field in zip(values, schema, strict=True)], schema=schema)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, _JointCounts] = {}
        for whole in batches:
            for lo in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(lo, CHUNK_ROWS)
                for group, rows in _groups(batch, key_names):
                    lists = batch.column("bins").take(pa.array(rows))
                    bins = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(rows), -1)
                    if group not in found:
                        found[group] = _JointCounts(bins.shape[1], pairs_of(group, bins.shape[1]))
                    for cells in found[group].add(bins):
                        yield batch_of(group, cells)
        for group, joint in found.items():
            for cells in joint.rest():
                yield batch_of(group, cells)

    return count_pairs


def pair_cell_counts(binned: DataFrame, keys: list[str], pairs: Pairs | None = None) -> DataFrame:
    """Joint bin counts (keys..., f, g, bf, bg, n) with n > 0 for every feature pair f < g, or only for ``pairs``."""
    key_fields = [binned.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("f", T.IntegerType()),
            T.StructField("g", T.IntegerType()),
            T.StructField("bf", T.IntegerType()),
            T.StructField("bg", T.IntegerType()),
            T.StructField("n", T.LongType()),
        ]
    )
    partial = binned.select(*keys, "bins").mapInArrow(_pair_cells_fn(to_arrow_schema(schema), keys, pairs), schema)
    return partial.groupBy(*keys, "f", "g", "bf", "bg").agg(F.sum("n").alias("n"))


def pairwise_redundancy(binned: DataFrame, keys: list[str]) -> DataFrame:
    """I(bin f; bin g) per (keys..., f, g) with f < g."""
    cells = pair_cell_counts(binned, keys)
    return _mi_from_cells(cells, [*keys, "f", "g"], "bf", "bg")


class _Greedy:
    """The mRMR picks of one group, made as far as the counted pairs allow.

    ``picks`` holds (rank, feature, relevance, redundancy, score), ranks from 1.
    """

    def __init__(self, relevance: dict[int, float], varying: set[int], k: int):
        self.relevance, self.varying, self.k = relevance, varying, min(k, len(relevance))
        self.picks: list[tuple] = []
        self.left = dict.fromkeys(relevance, 0.0)
        # A feature with a single bin shares no information with any other.
        self.counted = set(relevance) - varying
        self.shared: dict[tuple[int, int], float] = {}

    def _redundancy(self, f: int) -> float:
        return self.left[f] / len(self.picks) if self.picks else 0.0

    def _order(self, f: int) -> tuple[float, int]:
        return -round(self.relevance[f] - self._redundancy(f), SCORE_DECIMALS), f

    def advance(self) -> dict[int, list[int]]:
        """Picks features; returns the pairs to count before the next pick, and none at the end."""
        while len(self.picks) < self.k:
            if self.picks:
                last = self.picks[-1][1]
                if last not in self.counted:
                    return self._wanted(last)
                for g in self.left:
                    self.left[g] += self.shared.get((min(last, g), max(last, g)), 0.0)
            f = min(self.left, key=self._order)
            redundancy = self._redundancy(f)
            self.picks.append((len(self.picks) + 1, f, self.relevance[f], redundancy, self.relevance[f] - redundancy))
            del self.left[f]
        return {}

    def _wanted(self, last: int) -> dict[int, list[int]]:
        """Pairs of the last pick and of as many likely next ones as are still to be picked."""
        likely = sorted(self.left.keys() - self.counted, key=self._order)[: self.k - len(self.picks) - 1]
        wanted, open_features = {}, self.left.keys() - self.counted
        for f in [last, *likely]:
            open_features = open_features - {f}
            wanted[f] = sorted(open_features)
        self.counted |= wanted.keys()
        return wanted


def _count_shared(columns: DataFrame, keys: list[str], wanted: dict[tuple, dict[int, list[int]]], single: dict, ranks: dict) -> None:
    """One pass over the open features: adds I(f; g) of the ``wanted`` pairs to the groups' ``ranks``.

    With S the sum of n log2 n over the cells of a feature or a pair, and N rows,
    I(f; g) = log2 N + (S(f, g) - S(f) - S(g)) / N. ``single`` holds N and S by group and feature.
    """
    used = sorted({f for pairs in wanted.values() for first, others in pairs.items() for f in (first, *others)})
    at = {f: i for i, f in enumerate(used)}
    pairs = {
        group: {at[f]: np.array([at[g] for g in others]) for f, others in own.items() if others}
        for group, own in wanted.items()
    }
    rows = columns.select(*keys, F.array(*[F.coalesce(f"bin_{f}", F.lit(0)) for f in used]).alias("bins"))
    joint = pair_cell_counts(rows, keys, pairs).groupBy(*keys, "f", "g").agg(F.sum(F.col("n") * F.log2("n")).alias("s"))
    for r in joint.collect():
        group, f, g = tuple(r[c] for c in keys), used[r["f"]], used[r["g"]]
        (n, sf), (_, sg) = single[group][f], single[group][g]
        ranks[group].shared[min(f, g), max(f, g)] = math.log2(n) + (r["s"] - sf - sg) / n


def mrmr_rank(binned: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """Greedy mRMR ranking per group: (keys..., rank, feature, relevance, redundancy, score).

    A feature whose bin is the same on every row has mutual information exactly
    0 with the label and with every other feature, so only varying features are
    kept as columns and paired.
    """
    cells = bin_class_counts(binned, keys).persist()
    relevance: dict[tuple, dict[int, float]] = defaultdict(dict)
    single: dict[tuple, dict[int, tuple[int, float]]] = defaultdict(dict)
    varying: dict[tuple, set[int]] = defaultdict(set)
    try:
        for r in _mi_from_cells(cells, [*keys, "feature"], "bin", "label").collect():
            relevance[tuple(r[c] for c in keys)][r["feature"]] = float(r["mi"])
        by_bin = cells.groupBy(*keys, "feature", "bin").agg(F.sum("n").alias("n"))
        sums = F.sum("n").alias("n"), F.sum(F.col("n") * F.log2("n")).alias("s"), F.count("*").alias("bins")
        for r in by_bin.groupBy(*keys, "feature").agg(*sums).collect():
            group = tuple(r[c] for c in keys)
            single[group][r["feature"]] = r["n"], r["s"]
            if r["bins"] > 1:
                varying[group].add(r["feature"])
    finally:
        cells.unpersist()
    ranks = {group: _Greedy(own, varying[group], k) for group, own in relevance.items()}
    kept = sorted(set().union(*varying.values()))
    columns = binned.select(*keys, *[F.get("bins", F.lit(f)).alias(f"bin_{f}") for f in kept]).persist()
    try:
        while wanted := {group: pairs for group, rank in ranks.items() if (pairs := rank.advance())}:
            _count_shared(columns, keys, wanted, single, ranks)
    finally:
        columns.unpersist()
    rows = [
        (*group, *pick)
        for group in sorted(ranks, key=lambda t: tuple("" if v is None else str(v) for v in t))
        for pick in ranks[group].picks
    ]
    schema = T.StructType(
        [binned.schema[c] for c in keys]
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("feature", T.IntegerType()),
            T.StructField("relevance", T.DoubleType()),
            T.StructField("redundancy", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return binned.sparkSession.createDataFrame(rows, schema)


def select_bins(binned: DataFrame, ranking: DataFrame, keys: list[str], out: str = "bins") -> DataFrame:
    """Keep the ranked features' bins, in original feature order (not rank order)."""
    chosen = ranking.groupBy(*keys).agg(F.sort_array(F.collect_list("feature")).alias("chosen"))
    if keys:
        joined = binned.join(F.broadcast(chosen), keys, "left")
    else:
        joined = binned.crossJoin(F.broadcast(chosen))
    picked = F.transform(F.coalesce("chosen", F.array().cast("array<int>")), lambda i: F.get(F.col("bins"), i))
    return joined.withColumn(out, picked).drop("chosen")


class MRMRSelector(Estimator):
    """``pyspark.ml`` estimator: fits an mRMR ranking on binned examples; its model slices ``bins``."""

    def __init__(self, k: int = 10, keys: list[str] | None = None):
        super().__init__()
        self.k = k
        self.keys = list(keys or [])

    def _fit(self, dataset: DataFrame) -> "MRMRModel":
        fit = dataset.filter(F.col("label") >= 0)
        return MRMRModel(mrmr_rank(fit, self.keys, self.k), self.keys)


class MRMRModel(SavedModel):
    """Holds a ranking and keeps its features of ``bins``."""

    tables, values = ("ranking",), ("keys",)

    def __init__(self, ranking: DataFrame, keys: list[str] | None = None):
        super().__init__()
        self.ranking = ranking
        self.keys = list(keys or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_bins(dataset, self.ranking, self.keys)
