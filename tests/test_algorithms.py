"""MDLP, mRMR, sampling and metrics against known values and brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewlearn.operators import discretize, metrics, selection


def examples(spark, xs, ys):
    return spark.createDataFrame([(float(y), [float(x)]) for x, y in zip(xs, ys)], "label double, features array<double>")


def cut_list(df):
    return [r.cut for r in df.orderBy("feature", "cut_index").collect()]


def test_mdlp_known_cuts(spark):
    assert cut_list(discretize.mdlp_cuts(examples(spark, range(1, 9), [0] * 4 + [1] * 4))) == [4.5]
    assert cut_list(discretize.mdlp_cuts(examples(spark, range(1, 9), [0, 1] * 4))) == []
    three = examples(spark, range(1, 31), [0] * 10 + [1] * 10 + [2] * 10)
    assert cut_list(discretize.mdlp_cuts(three)) == [10.5, 20.5]
    assert cut_list(discretize.mdlp_cuts(three, max_bins=2)) == [10.5]


def test_apply_cuts_lower_bin_on_equality(spark):
    cuts = discretize.mdlp_cuts(examples(spark, range(1, 9), [0] * 4 + [1] * 4))
    df = spark.createDataFrame([([-1.0],), ([4.5],), ([4.6],)], "features array<double>")
    assert [r.bins for r in discretize.apply_cuts(df, cuts).collect()] == [[0], [0], [1]]


def _entropy(counts):
    n = sum(counts)
    return -sum(c / n * math.log2(c / n) for c in counts if c > 0)


def brute_mdlp(xs, ys, max_bins=15):
    """Level-by-level MDLP over all midpoints, written directly from the definition."""
    pairs = sorted(zip(xs, ys))
    k_all = max(ys) + 1

    def counts(sub):
        c = [0] * k_all
        for _, y in sub:
            c[y] += 1
        return c

    def best(sub):
        vals = sorted({x for x, _ in sub})
        if len(vals) < 2:
            return None
        s = counts(sub)
        n, h = len(sub), _entropy(s)
        top = None
        for a, b in zip(vals, vals[1:]):
            c = (a + b) / 2
            s1 = counts([p for p in sub if p[0] <= c])
            s2 = [u - v for u, v in zip(s, s1)]
            n1, n2 = sum(s1), sum(s2)
            g = h - (n1 * _entropy(s1) + n2 * _entropy(s2)) / n
            key = (round(g, 12), -c)
            if top is None or key > top[0]:
                k, k1, k2 = (sum(1 for v in z if v) for z in (s, s1, s2))
                delta = math.log2(3**k - 2) - (k * h - k1 * _entropy(s1) - k2 * _entropy(s2))
                top = (key, c, g, n, g > (math.log2(n - 1) + delta) / n)
        return top

    cuts, level = [], [pairs]
    while level and len(cuts) < max_bins - 1:
        accepted = []
        for sub in level:
            b = best(sub)
            if b and b[4]:
                accepted.append((b[3] * b[2], b[1], sub))
        accepted.sort(key=lambda t: (-t[0], t[1]))
        accepted = accepted[: max_bins - 1 - len(cuts)]
        level = []
        for _, c, sub in accepted:
            cuts.append(c)
            level += [[p for p in sub if p[0] <= c], [p for p in sub if p[0] > c]]
    return sorted(cuts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mdlp_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    xs = [rng.randint(0, 40) / 4 for _ in range(300)]
    ys = [(1 if (x > 6 and rng.random() < 0.8) or rng.random() < 0.05 else 0) + (1 if x > 9 else 0) for x in xs]
    got = cut_list(discretize.mdlp_cuts(examples(spark, xs, ys), prune=False))
    pruned = cut_list(discretize.mdlp_cuts(examples(spark, xs, ys)))
    want = brute_mdlp(xs, ys)
    assert got == pytest.approx(want) and pruned == pytest.approx(want)


def test_mdlp_ignores_partitioning(spark):
    rng = random.Random(7)
    xs = [rng.random() for _ in range(400)]
    ys = [1 if x > 0.7 else 0 for x in xs]
    df = examples(spark, xs, ys)
    assert cut_list(discretize.mdlp_cuts(df)) == cut_list(discretize.mdlp_cuts(df.repartition(7)))


MRMR = {
    "label": [0, 0, 0, 0, 1, 1, 1, 1],
    "f0": [0, 0, 0, 1, 1, 1, 1, 1],
    "f2": [0, 0, 1, 0, 1, 1, 1, 1],
    "f3": [0, 1, 0, 1, 0, 1, 0, 1],
}


def test_mrmr_known_ranking(spark):
    rows = [
        ("x", float(MRMR["label"][i]), [MRMR["f0"][i], MRMR["f0"][i], MRMR["f2"][i], MRMR["f3"][i]])
        for i in range(8)
    ]
    df = spark.createDataFrame(rows, "ds string, label double, bins array<int>")
    got = [(r.rank, r.feature, round(r.relevance, 6), round(r.score, 6)) for r in selection.mrmr_rank(df, ["ds"], 10).orderBy("rank").collect()]
    assert got == [(1, 0, 0.548795, 0.548795), (2, 2, 0.548795, 0.389927), (3, 1, 0.548795, -0.007856), (4, 3, 0.0, -0.048795)]


def _mi(a, b):
    n = len(a)
    joint, pa, pb = {}, {}, {}
    for x, y in zip(a, b):
        joint[(x, y)] = joint.get((x, y), 0) + 1
        pa[x] = pa.get(x, 0) + 1
        pb[y] = pb.get(y, 0) + 1
    return sum(c / n * math.log2(c * n / (pa[x] * pb[y])) for (x, y), c in joint.items())


def test_pairwise_mi_matches_numpy(spark):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 4, size=(200, 5))
    bins[:, 1] = bins[:, 0] // 2
    rows = [("d", float(i % 2), [int(v) for v in row]) for i, row in enumerate(bins)]
    df = spark.createDataFrame(rows, "ds string, label double, bins array<int>").repartition(3)
    got = {(r.f, r.g): r.mi for r in selection.pairwise_redundancy(df, ["ds"]).collect()}
    for f in range(5):
        for g in range(f + 1, 5):
            assert got[(f, g)] == pytest.approx(_mi(bins[:, f], bins[:, g]), abs=1e-12)
    rel = {r.feature: r.relevance for r in selection.mutual_information(df, ["ds"]).collect()}
    assert rel[2] == pytest.approx(_mi(bins[:, 2], [i % 2 for i in range(200)]), abs=1e-12)


def sample_frame(spark, n_major=100, n_minor=5):
    rows = [(f"id{i}", 0.0) for i in range(n_major)] + [(f"m{i}", 1.0) for i in range(n_minor)]
    return spark.createDataFrame(rows, "id string, label double")


def test_binary_report_values(spark):
    pairs = [(0.0, 0.0)] * 6 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] + [(1.0, 1.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    r = metrics.binary_report(df).collect()[0]
    assert (r.n00, r.n01, r.n10, r.n11) == (6, 2, 1, 1)
    assert r.recall_0 == 0.75 and r.recall_1 == 0.5 and r.tpr_tnr == 0.375
    assert r.accuracy == pytest.approx(0.7) and r.roc_auc == pytest.approx(0.625)


def test_confusion_zero_filled(spark):
    pairs = spark.createDataFrame([(1, 0.0, 0.0)] * 3, "s int, label double, prediction double")
    grid = spark.createDataFrame([(1, float(a), float(b)) for a in (0, 1) for b in (0, 1)], "s int, label double, prediction double")
    cm = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(pairs, ["s"], grid).collect()}
    assert cm == {(0.0, 0.0): 3, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 0}
    rec = {r.label: r.recall for r in metrics.class_recall(metrics.confusion_counts(pairs, ["s"], grid), ["s"]).collect()}
    assert rec == {0.0: 1.0, 1.0: None}


@pytest.mark.parametrize("seed", [4, 5])
def test_mdlp_totals_carry_over_ranges(spark, seed):
    """One feature spread over one, eight or forty ranges of values has the same cuts."""
    rng = random.Random(seed)
    xs = [rng.randint(0, 400) / 8 for _ in range(1500)]
    ys = [(1 if (x > 20 and rng.random() < 0.7) or rng.random() < 0.05 else 0) + (1 if x > 40 else 0) for x in xs]
    df = examples(spark, xs, ys).repartition(4)
    found = {}
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for ranges in (1, 8, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
            by_value = discretize.value_class_counts(df.select("label", F.lit(0).alias("feature"), F.col("features")[0].alias("value")), [], 3)
            sorted_values = discretize._in_ranges(by_value, [])
            assert sorted_values.select("part").distinct().count() > ranges // 2
            sorted_values.unpersist()
            found[ranges] = cut_list(discretize.mdlp_cuts(df))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found[1] and found[1] == found[8] == found[40]
    assert found[1] == pytest.approx(brute_mdlp(xs, ys))


def greedy_ranking(relevance, pair, k):
    """Plain greedy picks (rank, feature, score) from the table of all pairs."""
    chosen, out = [], []
    while len(out) < min(k, len(relevance)):
        scores = {
            f: r - (sum(pair[min(f, s), max(f, s)] for s in chosen) / len(chosen) if chosen else 0.0)
            for f, r in relevance.items() if f not in chosen
        }
        best = min(scores, key=lambda f: (-round(scores[f], 12), f))
        chosen.append(best)
        out.append((len(chosen), best, scores[best]))
    return out


@pytest.mark.parametrize("k", [1, 3, 12, 40])
def test_mrmr_passes_match_all_pairs(spark, monkeypatch, k):
    """Two groups of different width, repeated features, and features that lose their place once pairs are known."""
    rng = np.random.default_rng(k)
    passes = []
    count = selection.pair_cell_counts
    monkeypatch.setattr(selection, "pair_cell_counts", lambda *a: passes.append(1) or count(*a))
    rows, tables = [], {}
    for group, width in (("a", 9), ("b", 14)):
        label = rng.integers(0, 2, 500)
        near = [(label * (1 + i % 3) + (rng.random(500) < 0.05 * (i + 1))) % 4 for i in range(width - 3)]
        tables[group] = bins = np.stack([*near, near[0], near[2], rng.integers(0, 70, 500)], axis=1)
        rows += [(group, float(y), b.tolist()) for y, b in zip(label, bins)]
    df = spark.createDataFrame(rows, "ds string, label double, bins array<int>").repartition(3)
    found = selection.mrmr_rank(df, ["ds"], k).collect()
    for group, bins in tables.items():
        label = [int(y) for g, y, _ in rows if g == group]
        width = bins.shape[1]
        rel = {f: _mi(bins[:, f].tolist(), label) for f in range(width)}
        pair = {(f, g): _mi(bins[:, f].tolist(), bins[:, g].tolist()) for g in range(width) for f in range(g)}
        got = [(r["rank"], r.feature, pytest.approx(r.score, abs=1e-9)) for r in found if r.ds == group]
        assert greedy_ranking(rel, pair, k) == got
    assert len(passes) < max(k, 2)


def test_mrmr_with_constant_features_matches_full_pairs(spark):
    rng = np.random.default_rng(11)
    n = 300
    label = rng.integers(0, 2, size=n)
    cols = [np.zeros(n, dtype=int), (label + (rng.random(n) < 0.2)) % 2, np.zeros(n, dtype=int),
            rng.integers(0, 3, size=n), (label * 2 + rng.integers(0, 2, size=n)), np.zeros(n, dtype=int)]
    bins = np.stack(cols, axis=1)
    rows = [("d", float(label[i]), [int(v) for v in bins[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "ds string, label double, bins array<int>")
    got = [(r.rank, r.feature, round(r.score, 9)) for r in selection.mrmr_rank(df, ["ds"], 6).orderBy("rank").collect()]
    rel = {f: _mi(bins[:, f], label) for f in range(6)}
    pair = {(f, g): _mi(bins[:, f], bins[:, g]) for f in range(6) for g in range(f + 1, 6)}
    assert got == [(rk, f, round(sc, 9)) for rk, f, sc in greedy_ranking(rel, pair, 6)]


def test_mutual_information_of_billions_of_rows(spark):
    from skewlearn.operators import selection

    cells = spark.createDataFrame([(0, b, float(b), 4_000_000_000) for b in (0, 1)], "feature int, bin int, label double, n long")
    assert selection._mi_from_cells(cells, ["feature"], "bin", "label").first()["mi"] == 1.0
