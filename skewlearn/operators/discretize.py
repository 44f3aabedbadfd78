"""Entropy-based (MDLP) discretization: learning cut points and binning values.

Fit (per group of keys, e.g. dataset, and per feature), after Fayyad and Irani:
for an interval S of N rows with k classes present, a candidate cut c splits S
into S1 (x <= c) and S2, with

    gain  = H(S) - (N1 H(S1) + N2 H(S2)) / N
    delta = log2(3^k - 2) - (k H(S) - k1 H(S1) - k2 H(S2))

The cut with the highest gain (rounded to 12 decimals, ties to the lower cut)
is accepted iff gain > (log2(N - 1) + delta) / N; accepted cuts split their
interval and the search recurses on both sides, level by level. A feature
keeps at most ``max_bins - 1`` cuts: when a level would exceed that, the cuts
with the largest N * gain are kept.

Plan: one aggregation counts classes per (keys, feature, value); a sort into
ranges, with totals carried from range to range, turns that into running class
counts over the distinct values and marks candidate cuts (midpoints of adjacent distinct values, dropping
those between two values pure in the same class, which can never be optimal).
The candidates are persisted. Each level then range-joins the candidates with
the open intervals of all features at once (a broadcast of at most
features x max_bins rows), scores every candidate with array arithmetic and
keeps the best per interval with ``max_by``. Only the accepted cuts (model
sized) return to the driver between levels, so at most ``max_bins - 1`` small
jobs run regardless of the number of features.

Binning: the bin of x is the number of cuts strictly below x (a value equal to
a cut goes to the lower bin; a feature without cuts is bin 0).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skewlearn.functions.info import classes_present, entropy_of_counts
from skewlearn.operators.saving import SavedModel

GAIN_DECIMALS = 12


def value_class_counts(long: DataFrame, keys: list[str], n_classes: int) -> DataFrame:
    """Class counts per (keys, feature, value) as an array of ``n_classes`` longs."""
    return long.groupBy(*keys, "feature", "value").agg(
        F.array(*[F.count_if(F.col("label") == float(c)) for c in range(n_classes)]).alias("counts"),
    ).select(*keys, "feature", F.col("value").alias("vmin"), F.col("value").alias("vmax"), "counts")


def _pure(counts: F.Column) -> F.Column:
    """1-based index of the only class present, NULL when several are."""
    return F.when(classes_present(counts) == 1, F.array_position(F.transform(counts, lambda c: c > 0), True))


def _in_ranges(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """``grouped`` sorted by (keys, feature, value) into ranges, with the number of each row's range as ``part``.

    Persisted, so that every reader sees the same ranges.
    """
    order = [*keys, "feature", "vmin"]
    # A stated number keeps small tables spread over all cores.
    tasks = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = grouped.withColumn("feature", F.col("feature").cast("int")).repartitionByRange(tasks, *order)
    return ranges.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).persist()


@dataclass
class _Carried:
    """What one range takes over from the others, for a feature that spans several."""

    size: int
    counts: list[int]
    #: The value after the range, and the only class at it (-1 when several are).
    after: tuple[float, int] | None = None


def _totals(ranges: DataFrame, keys: list[str], n_classes: int) -> tuple[dict[tuple, _Carried], dict[int, _Carried]]:
    """Distinct values and class counts of each (keys..., feature), and those that each range carries on.

    Reads one row per feature and range it lies in: at most as many as features and ranges.
    """
    pure = F.coalesce(_pure(F.col("counts")) - 1, F.lit(-1))
    parts = ranges.groupBy(*keys, "feature", "part").agg(
        F.count("*").alias("size"),
        F.array(*[F.sum(F.col("counts")[c]) for c in range(n_classes)]).alias("counts"),
        F.min(F.struct("vmin", pure.alias("pure"))).alias("first"),
    )
    whole: dict[tuple, _Carried] = {}
    carried: dict[int, _Carried] = defaultdict(lambda: _Carried(0, [0] * n_classes))
    latest: dict[tuple, int] = {}
    for row in sorted(parts.collect(), key=lambda row: row["part"]):
        group = (*[row[k] for k in keys], row["feature"])
        so_far = whole.setdefault(group, _Carried(0, [0] * n_classes))
        if group in latest:
            carried[latest[group]].after = tuple(row["first"])
            carried[row["part"]] = _Carried(so_far.size, so_far.counts)
        latest[group] = row["part"]
        so_far.size += row["size"]
        so_far.counts = [a + b for a, b in zip(so_far.counts, row["counts"], strict=True)]
    return whole, dict(carried)


def _range_cuts(group: list[str], n_classes: int, carried: dict[int, _Carried], prune: bool, schema: pa.Schema):
    """Candidate cuts of one sorted range; the last row of a batch waits for the value after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = [], None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            parts = held if batch is None else [*held, batch]
            if not parts:
                return
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            known = known or carried.get(rows.column("part")[0].as_py(), _Carried(0, [0] * n_classes))
            codes = [rows.column(c).dictionary_encode(null_encoding="encode").indices.to_numpy() for c in group]
            starts = np.append(False, np.any([c[1:] != c[:-1] for c in codes], axis=0))
            first = np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))
            counts = rows.column("counts").flatten().to_numpy().reshape(-1, n_classes)
            sums = np.vstack([np.zeros(n_classes, np.int64), counts.cumsum(axis=0)])
            cum = sums[1:] - sums[first] + (first == 0)[:, None] * np.array(known.counts)
            rank = np.arange(len(first)) - first + (first == 0) * known.size
            # The row after each: of the batch, or for the last of all the first of the next range.
            value, only = known.after if batch is None and known.after else (0.0, -1)
            pure = np.append(np.where((counts > 0).sum(axis=1) == 1, counts.argmax(axis=1), -1), only)
            following = np.append(rows.column("vmin").to_numpy()[1:], value)
            shown = np.append(~starts[1:], batch is None and known.after is not None)
            if prune:
                shown &= (pure[1:] != pure[:-1]) | (pure[1:] < 0)
            if batch is not None:
                held = [rows.slice(len(first) - 1)]
                known = _Carried(int(rank[-1]), (cum[-1] - counts[-1]).tolist(), known.after)
            at = np.flatnonzero(shown)
            cuts = (rows.column("vmax").to_numpy()[at] + following[at]) / 2.0
            lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * n_classes, cum[at].ravel())
            values = [*(rows.column(c).take(pa.array(at)) for c in group), rank[at], cuts, lists]
            yield pa.RecordBatch.from_arrays([pa.array(v).cast(f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    return run


def candidate_cuts(
    ranges: DataFrame, keys: list[str], n_classes: int, carried: dict[int, _Carried], prune: bool = True
) -> DataFrame:
    """The cut after each group of values of a feature, with the group's rank and running class counts.

    ``ranges`` has (keys, feature, vmin, vmax, counts, part): one row per distinct
    value (vmin = vmax) or per pre-binned bucket of values, sorted into ranges
    by :func:`_in_ranges`. The cut after rank r lies midway between its largest
    value and the next group's smallest.

    A feature with many values spans several ranges of like size. Each range is
    summed on its own, from the totals ``carried`` on to it by earlier ones.
    """
    schema = T.StructType(
        [ranges.schema[c] for c in (*keys, "feature")]
        + [
            T.StructField("r", T.LongType()),
            T.StructField("cut", T.DoubleType()),
            T.StructField("cum", T.ArrayType(T.LongType())),
        ]
    )
    cuts = _range_cuts([*keys, "feature"], n_classes, carried, prune, to_arrow_schema(schema))
    return ranges.mapInArrow(cuts, schema)


def _best_cuts(cands: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Best scoring candidate of every open interval with its acceptance test."""
    join_keys = [*keys, "feature"]
    iv = F.broadcast(intervals)
    cond = [cands[k] == iv[k] for k in join_keys] + [cands["r"] > iv["lo_r"], cands["r"] < iv["hi_r"]]
    j = cands.join(iv, cond).select(
        *[cands[k] for k in join_keys],
        iv["lo_r"], iv["hi_r"], iv["cum_lo"], iv["s"],
        cands["r"], cands["cut"], cands["cum"],
    )
    left = F.zip_with("cum", "cum_lo", lambda a, b: a - b)
    scored = j.select(
        *join_keys, "lo_r", "hi_r", "cum_lo", "s", "r", "cut", "cum",
        left.alias("s1"),
    ).select(
        "*", F.zip_with("s", "s1", lambda a, b: a - b).alias("s2"),
    )
    def total(c):
        return F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    n, n1, n2 = total(F.col("s")), total(F.col("s1")), total(F.col("s2"))
    h, h1, h2 = entropy_of_counts(F.col("s")), entropy_of_counts(F.col("s1")), entropy_of_counts(F.col("s2"))
    scored = scored.select(
        *join_keys, "lo_r", "hi_r", "cum_lo", "s", "r", "cut", "cum",
        n.alias("n"), n1.alias("n1"), n2.alias("n2"), h.alias("h"), h1.alias("h1"), h2.alias("h2"),
        classes_present(F.col("s")).alias("k"), classes_present(F.col("s1")).alias("k1"),
        classes_present(F.col("s2")).alias("k2"),
    )
    gain = F.col("h") - (F.col("n1") * F.col("h1") + F.col("n2") * F.col("h2")) / F.col("n")
    scored = scored.withColumn("gain", gain)
    best = scored.groupBy(*join_keys, "lo_r").agg(
        F.max_by(
            F.struct("hi_r", "cum_lo", "s", "r", "cut", "cum", "n", "h", "h1", "h2", "k", "k1", "k2", "gain"),
            F.struct(F.round("gain", GAIN_DECIMALS), -F.col("cut")),
        ).alias("b")
    ).select(*join_keys, "lo_r", "b.*")
    k, k1, k2 = F.col("k"), F.col("k1"), F.col("k2")
    delta = F.log2(F.pow(F.lit(3.0), k) - 2) - (k * F.col("h") - k1 * F.col("h1") - k2 * F.col("h2"))
    threshold = (F.log2(F.col("n") - 1) + delta) / F.col("n")
    return best.withColumn("accept", F.col("gain") > threshold)


def _interval_schema(keys_schema: list[T.StructField]) -> T.StructType:
    return T.StructType(
        keys_schema
        + [
            T.StructField("feature", T.IntegerType()),
            T.StructField("lo_r", T.LongType()),
            T.StructField("hi_r", T.LongType()),
            T.StructField("cum_lo", T.ArrayType(T.LongType())),
            T.StructField("s", T.ArrayType(T.LongType())),
        ]
    )


def fit_cuts(
    grouped: DataFrame,
    keys: list[str],
    n_classes: int,
    max_bins: int = 15,
    prune: bool = True,
) -> DataFrame:
    """Learn cuts from per-value (or per-bucket) class counts; returns (keys, feature, cut_index, cut)."""
    spark = grouped.sparkSession
    grouped = _in_ranges(grouped, keys)
    key_fields = [grouped.schema[k] for k in keys]
    whole, carried = _totals(grouped, keys, n_classes)
    cands = candidate_cuts(grouped, keys, n_classes, carried, prune).persist()
    max_cuts = max_bins - 1
    cuts: dict[tuple, list[tuple[float, float]]] = defaultdict(list)
    intervals = [
        (*group, -1, total.size - 1, [0] * n_classes, total.counts)
        for group, total in whole.items()
        if total.size > 1
    ]
    schema = _interval_schema([T.StructField(f.name, f.dataType) for f in key_fields])
    try:
        while intervals and max_cuts > 0:
            iv_df = spark.createDataFrame(intervals, schema)
            best = _best_cuts(cands, iv_df, keys).filter("accept").collect()
            by_feature: dict[tuple, list] = defaultdict(list)
            for b in best:
                by_feature[(*[b[k] for k in keys], b["feature"])].append(b)
            intervals = []
            for fkey, rows in by_feature.items():
                room = max_cuts - len(cuts[fkey])
                if room <= 0:
                    continue
                rows.sort(key=lambda b: (-(b["n"] * b["gain"]), b["cut"]))
                for b in rows[:room]:
                    cuts[fkey].append((b["cut"], b["n"] * b["gain"]))
                    left = [c - lo for c, lo in zip(b["cum"], b["cum_lo"])]
                    right = [s - l for s, l in zip(b["s"], left)]
                    if b["r"] - b["lo_r"] >= 2:
                        intervals.append((*fkey, b["lo_r"], b["r"], list(b["cum_lo"]), left))
                    if b["hi_r"] - b["r"] >= 2:
                        intervals.append((*fkey, b["r"], b["hi_r"], list(b["cum"]), right))
                if len(cuts[fkey]) >= max_cuts:
                    intervals = [iv for iv in intervals if tuple(iv[: len(fkey)]) != fkey]
    finally:
        cands.unpersist()
        grouped.unpersist()
    rows = []
    for fkey, cs in cuts.items():
        for i, c in enumerate(sorted(c for c, _ in cs)):
            rows.append((*fkey, i, float(c)))
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("feature", T.IntegerType()),
            T.StructField("cut_index", T.IntegerType()),
            T.StructField("cut", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, out_schema)


def mdlp_cuts(
    examples: DataFrame,
    keys: list[str] | None = None,
    max_bins: int = 15,
    n_classes: int | None = None,
    prune: bool = True,
    skip_features: DataFrame | None = None,
) -> DataFrame:
    """Exact MDLP cuts of every feature of ``examples`` (columns keys..., label, features).

    Rows with a negative label are ignored. The features listed in
    ``skip_features`` (keys..., feature) get no cuts. Returns (keys..., feature, cut_index, cut).
    """
    keys = list(keys or [])
    fit = examples.filter(F.col("label") >= 0)
    if n_classes is None:
        top = fit.agg(F.max("label")).first()[0]
        n_classes = int(top) + 1 if top is not None else 1
    long = fit.select(*keys, "label", F.posexplode("features").alias("feature", "value"))
    if skip_features is not None:
        # At most one row per declared attribute.
        long = long.join(F.broadcast(skip_features), [*keys, "feature"], "left_anti")
    return fit_cuts(value_class_counts(long, keys, n_classes), keys, n_classes, max_bins, prune)


def approx_mdlp_cuts(
    examples: DataFrame,
    keys: list[str] | None = None,
    max_bins: int = 15,
    n_buckets: int = 256,
    accuracy: int = 10000,
    n_classes: int | None = None,
) -> DataFrame:
    """MDLP restricted to candidate cuts at approximate quantile boundaries.

    Each feature's values are first bucketed by ``n_buckets`` approximate
    quantiles (a mergeable sketch, no sort of the values); class counts are
    then taken per bucket, so the per-feature candidate table has at most
    ``n_buckets`` rows however many distinct values the feature has. Cuts lie
    midway between the largest value of a bucket and the smallest of the next.
    """
    keys = list(keys or [])
    fit = examples.filter(F.col("label") >= 0)
    if n_classes is None:
        top = fit.agg(F.max("label")).first()[0]
        n_classes = int(top) + 1 if top is not None else 1
    long = fit.select(*keys, "label", F.posexplode("features").alias("feature", "value"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = long.groupBy(*keys, "feature").agg(
        F.array_distinct(F.percentile_approx("value", probs, accuracy)).alias("edges")
    )
    bucketed = long.join(F.broadcast(edges), [*keys, "feature"]).select(
        *keys, "feature", "label", "value",
        F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("bucket"),
    )
    grouped = bucketed.groupBy(*keys, "feature", "bucket").agg(
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.array(*[F.count_if(F.col("label") == float(c)) for c in range(n_classes)]).alias("counts"),
    ).drop("bucket")
    return fit_cuts(grouped, keys, n_classes, max_bins, prune=True)


def cut_arrays(cuts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., cuts) with ``cuts[i]`` the ascending cut list of feature i (empty when none)."""
    per_feature = cuts.groupBy(*keys, "feature").agg(F.sort_array(F.collect_list("cut")).alias("cs"))
    per_group = per_feature.groupBy(*keys).agg(
        F.max("feature").alias("width"),
        F.map_from_entries(F.collect_list(F.struct("feature", "cs"))).alias("m"),
    )
    return per_group.select(
        *keys,
        F.transform(
            F.sequence(F.lit(0), F.col("width")),
            lambda i: F.coalesce(F.try_element_at("m", i), F.array().cast("array<double>")),
        ).alias("cuts"),
    )


def apply_cuts(df: DataFrame, cuts: DataFrame, keys: list[str] | None = None, out: str = "bins") -> DataFrame:
    """Add ``out``: per feature, the number of cuts strictly below its value.

    The cut table is model sized (features x max_bins per group) and joins as a
    broadcast; with no keys it is a single row.
    """
    keys = list(keys or [])
    arrays = cut_arrays(cuts, keys)
    if keys:
        joined = df.join(F.broadcast(arrays), keys, "left")
    else:
        joined = df.crossJoin(F.broadcast(arrays))
    bins = F.transform(
        "features",
        lambda x, i: F.size(
            F.filter(F.coalesce(F.get(F.col("cuts"), i), F.array().cast("array<double>")), lambda c: c < x)
        ),
    )
    return joined.withColumn(out, bins).drop("cuts")


class MDLPDiscretizer(Estimator):
    """``pyspark.ml`` estimator wrapping :func:`mdlp_cuts`; its model adds a ``bins`` column."""

    def __init__(self, max_bins: int = 15, keys: list[str] | None = None, approximate: bool = False):
        super().__init__()
        self.max_bins = max_bins
        self.keys = list(keys or [])
        self.approximate = approximate

    def _fit(self, dataset: DataFrame) -> "MDLPModel":
        fit = approx_mdlp_cuts if self.approximate else mdlp_cuts
        return MDLPModel(fit(dataset, self.keys, self.max_bins), self.keys)


class MDLPModel(SavedModel):
    """Holds learned cuts (keys..., feature, cut_index, cut) and bins ``features`` into ``bins``."""

    tables, values = ("cuts",), ("keys",)

    def __init__(self, cuts: DataFrame, keys: list[str] | None = None):
        super().__init__()
        self.cuts = cuts
        self.keys = list(keys or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_cuts(dataset, self.cuts, self.keys)
