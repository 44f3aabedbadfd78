"""Laws of the model jobs on the sf0.01 tables, and the approximate discretizer's limit case."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skewlearn.operators import discretize, metrics, models, selection
from skewlearn.plans import saved, workflows
from skewlearn.sources import decode, headers


def test_predict_law(spark, sf01):
    rows = workflows.predict(spark, sf01).collect()
    assert rows and len({r.line_id for r in rows}) == len(rows)
    share0 = sum(r.label == 0.0 for r in rows) / len(rows)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= share0 - 0.02
    assert {r.prediction for r in rows} <= {0.0, 1.0}


def test_forest_vote_law(spark, sf01):
    rows = workflows.forest_hard_vote(spark, sf01).collect()
    assert rows
    for r in rows:
        assert 0 <= r.votes_1 <= 10
        assert r.prediction == (1.0 if r.votes_1 > 5 else 0.0)


def test_eval_cells_sum_to_test_rows(spark, sf01):
    n_test = len(workflows.predict(spark, sf01).collect())
    r = workflows.tree_eval(spark, sf01).collect()[0]
    assert r.n00 + r.n01 + r.n10 + r.n11 == n_test


def test_approx_mdlp_equals_exact_when_every_value_has_a_bucket(spark):
    rng = random.Random(9)
    xs = [rng.randint(0, 60) / 2 for _ in range(500)]
    ys = [1 if x > 18 and rng.random() < 0.9 else 0 for x in xs]
    df = spark.createDataFrame([(float(y), [float(x)]) for x, y in zip(xs, ys)], "label double, features array<double>")
    exact = [r.cut for r in discretize.mdlp_cuts(df).orderBy("cut_index").collect()]
    approx = [r.cut for r in discretize.approx_mdlp_cuts(df, n_buckets=1024).orderBy("cut_index").collect()]
    assert exact and approx == exact


def made_up_examples(spark, n=3000):
    """Noisy examples of a rare class, so that trees disagree."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        x = [rng.gauss(0, 1) for _ in range(6)]
        rows.append((i, 1.0 if x[0] + x[1] + rng.gauss(0, 1) > 2 else 0.0, x))
    return spark.createDataFrame(rows, "line_id long, label double, features array<double>")


def test_forest_ignores_the_layout_of_its_rows(spark):
    rows = made_up_examples(spark)
    votes = []
    for layout in (rows.repartition(7, "label"), rows.orderBy(F.desc("line_id")).coalesce(2)):
        forest = models.fit_forest(layout, n_trees=5, max_depth=6)
        votes.append(sorted(map(tuple, models.hard_vote(forest, rows).collect())))
        soft = models.soft_vote(forest, rows).collect()
    assert votes[0] == votes[1]
    own = {r.line_id: r.prediction for r in models.predict(forest, rows).collect()}
    assert all(r.prediction == own[r.line_id] for r in soft if r.score != 0.5)


def test_roc_curve_equals_a_scan_of_all_thresholds(spark):
    rng = random.Random(1)
    rows = [(round(rng.random(), 2) if i % 3 else rng.random(), float(rng.random() < 0.2)) for i in range(400)]
    out = metrics.roc_curve(spark.createDataFrame(rows, "score double, label double")).orderBy(F.desc("threshold")).collect()
    assert [r.threshold for r in out] == sorted({s for s, _ in rows}, reverse=True)
    ones, area, before = sum(y for _, y in rows), 0.0, (0.0, 0.0)
    for r in out:
        found = Counter(y for s, y in rows if s >= r.threshold)
        at = (found[0.0] / (len(rows) - ones), found[1.0] / ones)
        area += (at[0] - before[0]) * (at[1] + before[1]) / 2
        before = at
        assert (r.n01, r.n11, r.false_alarm, r.recall_1) == (found[0.0], found[1.0], *at)
        assert r.area == pytest.approx(area) and r.precision == r.n11 / (r.n01 + r.n11)
    single = metrics.roc_curve(spark.createDataFrame([(0.5, 0.0)], "score double, label double")).collect()
    assert [tuple(r) for r in single] == [(0.5, 1, 0, 1.0, None, 0.0, None)]


def test_pairs_with_ten_thousand_values(spark, monkeypatch):
    rng = random.Random(5)
    rows = [([rng.randrange(4), i % 10_000, rng.randrange(3), rng.randrange(90)],) for i in range(12_000)]
    found = selection.pair_cell_counts(spark.createDataFrame(rows, "bins array<int>"), []).collect()
    expected = Counter((f, g, b[f], b[g]) for (b,) in rows for g in range(4) for f in range(g))
    assert {(r.f, r.g, r.bf, r.bg): r.n for r in found} == expected


def test_reduced_workflows_keep_their_laws(spark, sf001):
    """Cells count the resampled test rows; previews and reports show stored examples."""
    reduced = workflows.select_features(spark, sf001)
    contact = reduced.where("dataset = 'contact' and split = 'tst' and label >= 0")
    sizes = {r.label: r["count"] for r in contact.groupBy("label").count().collect()}
    few, many = sorted((sizes.get(0.0, 0), sizes.get(1.0, 0)))
    whole = workflows.select80_forest_eval(spark, sf001).first()
    assert whole.n00 + whole.n01 == sizes.get(0.0, 0) and whole.n10 + whole.n11 == sizes.get(1.0, 0)
    if few:
        doubled = workflows.ros_tree_eval(spark, sf001).first()
        assert doubled.n00 + doubled.n01 == many and abs(doubled.n10 + doubled.n11 - many) <= few
        thinned = workflows.rus_tree_eval(spark, sf001).first()
        assert thinned.n10 + thinned.n11 == few and 0.0 <= thinned.accuracy <= 1.0
    first = {(r.dataset, r.split): r.line_id for r in workflows.preview(spark, sf001).collect()}
    least = reduced.groupBy("dataset", "split").agg(F.min("line_id").alias("i")).collect()
    assert first == {(r.dataset, r.split): r.i for r in least}
    assert all(len(r.bins) <= 10 for r in reduced.limit(50).collect())


def test_saved_workflow_answers_raw_lines_as_before(spark, tmp_path):
    rng = random.Random(3)
    header = "@relation toy\n@attribute x real [0, 10]\n@attribute y real\n@attribute c {a, b}\n@attribute class {no, yes}\n@outputs class\n"
    files = spark.createDataFrame([(1, "toy", "toy.header", header)], "header_id long, dataset string, path string, text string")
    catalog = headers.current_catalog(files.withColumn("modified_at", F.current_timestamp()))
    rows = []
    for i in range(1500):
        x = round(rng.uniform(0, 10), 1)
        rows.append((i, "tst" if i % 5 == 0 else "tra", f"{x},{rng.random():.3f},{rng.choice('ab?')},{'yes' if x > 8 else 'no'}"))
    rows += [(2000, "tst", "9.5,0.5,a,?"), (2001, "tst", "9.5,none,a,no"), (2002, "tst", "")]
    lines = spark.createDataFrame(rows, "line_id long, split string, line string").select(
        "*", F.lit("toy").alias("dataset"), F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"),
        F.current_timestamp().alias("produced_at"), F.current_timestamp().alias("ingested_at"),
    )
    examples = decode.examples(decode.decode_lines(lines.where("split = 'tra'"), catalog))
    fitted = saved.fit_workflow(examples, catalog, str(tmp_path / "reduced"), k=2, n_trees=5, max_depth=5)
    fitted.save(str(tmp_path / "workflow"))
    test = lines.where("split = 'tst'")
    before, after = (sorted(map(tuple, m.transform(test).collect())) for m in (fitted, PipelineModel.load(str(tmp_path / "workflow"))))
    assert before == after and {r[0] for r in after} == {i for i, split, _ in rows if split == "tst"} - {2001, 2002}
    truth = {i: line.rsplit(",", 1)[1] for i, _, line in rows[:1500]} | {2000: "yes"}
    assert sum(truth[i] == found for i, _, found in after) > 0.97 * len(after)
    assert saved.fit_workflow(examples.where("label = 0"), catalog, str(tmp_path / "one-class"), k=2) is None
