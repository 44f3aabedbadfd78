"""Vector searches against brute force, token rollups and archive revisits, on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from skewlearn.llm import hashing, mtree, revisits, rollups, vectors


def points(spark, n=600):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(n, 8)).round(2)
    values[50:250] = values[50]
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(values)]
    odd = [(n, None, ""), (n + 1, [1.0, None] * 4, ""), (n + 2, [float("nan")] * 8, ""), (n + 3, [1.0], ""), (n + 4, [0.0] * 8, "")]
    return vectors.clean(spark.createDataFrame(rows + odd, "vec_id long, e array<double>, rank string"), "vec_id", "e"), values


def test_inner_product_search_is_exact(spark, tmp_path):
    table, values = points(spark)
    table = table.withColumn("v", F.transform("v", lambda x: F.floor(x * 64).cast("double")))
    whole = np.vstack((np.floor(values * 64), np.zeros((5, 8))))
    ids = np.r_[0:600, 604]
    out = mtree.top_inner_products(table, table.where("id % 50 = 0"), str(tmp_path / "a"), 7).orderBy("query_id", "rank").collect()
    for q in range(0, 600, 50):
        scores = whole[ids] @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        assert [(r.vec_id, r.score) for r in out if r.query_id == q] == [(ids[i], scores[i]) for i in best]
    assert mtree.top_inner_products(table.limit(0), table.limit(0), str(tmp_path / "b"), 7).count() == 0


def test_each_tree_moves_once_however_many_queries(spark, tmp_path, monkeypatch):
    # Small trees and shares, so that one search has several of both.
    for name, value in (("PAGE", 8), ("TREE", 32), ("QUERIES", 4), ("TOGETHER", 3), ("FEW_SHARES", 2)):
        monkeypatch.setattr(mtree, name, value, raising=False)
    draw = np.random.default_rng(5)
    values = np.floor(draw.normal(size=(400, 6)) * 64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, v array<double>")
    out = mtree.top_inner_products(table, table.where("id % 10 = 0"), str(tmp_path / "trees"), 4)
    # Pairing stored trees with blocks of queries would repeat every tree.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    repeated = plan[plan.index("Generate explode(") :].splitlines()
    below = [line for line in repeated[1:] if len(line) - len(line.lstrip(" :+-")) > 0]
    depth = plan[: plan.index("Generate explode(")].rsplit("\n", 1)[-1]
    ends = next((i for i, line in enumerate(below) if len(line) - len(line.lstrip(" :+-")) <= len(depth)), len(below))
    assert not any("tree#" in line for line in below[:ends])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in out.collect()}
    for q in range(0, 400, 10):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:4]
        assert [found[q, n + 1] for n in range(4)] == [(i, scores[i]) for i in best]


def test_a_repeated_query_gets_its_neighbours_once(spark, tmp_path):
    table, _ = points(spark)
    table = table.withColumn("v", F.transform("v", lambda x: F.floor(x * 64).cast("double")))
    query = table.where("id = 7")
    once, twice = (sorted(map(tuple, mtree.top_inner_products(table, q, str(tmp_path / n), 5).collect())) for n, q in (("a", query), ("b", query.union(query))))
    assert len(once) == 5 and once == twice


def test_hashing_finds_most_neighbours(spark):
    table, values = points(spark)
    out = hashing.nearest(table, table.where("id % 20 = 0"), 5).collect()
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 20):
        scores = (units @ units[q]).round(12)
        best = [i for i in np.lexsort((range(600), -scores)) if i != q][:5]
        hits += len({r.vec_id for r in out if r.query_id == q} & set(best))
    assert hits / 150 >= 0.9
    few = table.where("id < 4")
    assert hashing.nearest(few, few, 5).count() == 12
    assert hashing.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_rollup_counts_each_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long, change int"
    rollup = rollups.TokenRollup(spark, str(tmp_path / "a"))
    load = spark.createDataFrame([("a", None, "v1", 10, 1), ("a", None, "v1", 5, 1), ("b", "en", "v1", None, 1)], schema)
    revise = spark.createDataFrame([("a", None, "v1", 5, -1), ("a", None, "v2", 7, 1), ("b", "en", "v1", None, -1)], schema)
    assert [rollup.apply("1", load), rollup.apply("2", revise), rollup.apply("1", load), rollup.apply("3", load.limit(0))] == [True, True, False, True]
    assert sorted(map(tuple, rollup.totals().collect())) == [("a", None, "v1", 1, 10), ("a", None, "v2", 1, 7)]


def test_revisits_take_the_latest_earlier_response(spark, monkeypatch):
    monkeypatch.setattr(revisits, "SLICE", 2)
    tag = lambda t: [("ETag", t), ("Content-Type", "text/html")]
    rows = [
        (1, "http://www.A.example:80/p?b=2&a=1#x", 10, 200, tag("one")),
        (2, "https://a.example/p?a=1&b=2", 20, 200, tag("two")),
        (3, "//a.example/p?a=1&b=2", 500, 304, [("etag", "W/two"), ("Content-Type", "no"), ("Age", "5")]),
        (4, "http://a.example/p?a=1&b=2", 15, 304, tag("two")),
        (5, "http://a.example/p?a=1&b=2", 10, 304, None),
        (6, "http://b.example", 30, 304, None),
        (7, None, 30, 304, None),
        (8, "http://a.example/p?a=1&b=2", 900, 304, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers array<struct<name:string,value:string>>")
    out = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("t"))).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in out.items()} == {
        3: (2, "resolved"), 4: (1, "changed"), 5: (None, "missing"), 6: (None, "missing"), 8: (2, "resolved"),
    }
    assert [tuple(h) for h in out[3].headers] == [("Content-Type", "text/html"), ("etag", "W/two"), ("Age", "5")]
    assert revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("t")).limit(0)).count() == 0


def test_the_larger_record_is_the_later_of_two_at_one_time(spark):
    rows = [(1, 10, 200, [("ETag", "one")]), (2, 10, 200, [("ETag", "two")]), (3, 20, 304, None)]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame([("http://a.example/", *r) for r in order], "url string, record_id long, t long, status int, headers array<struct<name:string,value:string>>")
        out = revisits.resolve_revisits(table.coalesce(1).withColumn("captured_at", F.timestamp_seconds("t"))).collect()
        assert [(r.record_id, r.response_id) for r in out] == [(3, 2)]
