"""Text files as input, and the laws of the studies on small tables."""

from __future__ import annotations

from collections import Counter

import pytest

from skewlearn.operators import discretize, models, selection
from skewlearn.plans import scan, workflows


def test_text_files_decode_to_known_values(spark, tmp_path):
    header = tmp_path / "sizes.header"
    header.write_bytes(
        b"@relation sizes\r@attribute width real [0, 10]\r\n@ATTRIBUTE shade {a, b, c}\n"
        b"@attribute free integer\n@attribute kind {no, yes}\n@inputs width, shade, free\n@outputs kind\n@data\n"
    )
    first, second = tmp_path / "one.data", tmp_path / "two.data"
    first.write_bytes(b"@data\n5, b, 7, yes\r\n5, b, 7, yes\r20,c,-1,no\n\n?,a,2,?\n")
    second.write_bytes("1,é,2,no\n1,a\n1,a,nan,no".encode())
    entries = [("Sizes: é/1", "tra", str(first)), ("Sizes: é/1", "tst", str(second))]
    found = scan.scan_text_files(spark, {"Sizes: é/1": str(header)}, entries).collect()
    assert sorted((r.dataset, r.split, r.label, *r.features) for r in found) == [
        ("Sizes: é/1", "tra", -1.0, -1.0, 0.0, 2.0),
        ("Sizes: é/1", "tra", 0.0, 2.0, 1.0, -1.0),
        ("Sizes: é/1", "tra", 1.0, 0.5, 0.5, 7.0),
        ("Sizes: é/1", "tra", 1.0, 0.5, 0.5, 7.0),
    ]


def test_class_count_comes_from_the_header(spark):
    """Training rows of a single class still give a model of two."""
    rows = spark.createDataFrame([(0.0, [float(i)]) for i in range(9)], "label double, features array<double>")
    assert models.fit_tree(models.with_class_count(rows, 2)).numClasses == 2


def test_skipped_features_get_no_cuts(spark):
    rows = spark.createDataFrame([(float(i > 20), [float(i), float(i)]) for i in range(40)], "label double, features array<double>")
    skip = spark.createDataFrame([(0,)], "feature int")
    assert [(r.feature, r.cut) for r in discretize.mdlp_cuts(rows, skip_features=skip).collect()] == [(1, 20.5)]


@pytest.mark.parametrize("job", [workflows.train_tree, workflows.train_forest])
def test_importances_cover_all_features(spark, sf001, job):
    found = job(spark, sf001).collect()
    assert len(found) == 171 and sum(r.importance for r in found) == pytest.approx(1.0, abs=1e-6)


def test_pair_counts_of_several_chunks_equal_plain_counts(spark, monkeypatch):
    """Few rows a chunk, groups of different widths with a null key, and bins that grow on the way."""
    monkeypatch.setattr(selection, "CHUNK_ROWS", 7)
    rows = [(None if i % 3 else "x", [i // 9, i % 4, i % 2][: 3 if i % 3 else 2]) for i in range(60)]
    binned = spark.createDataFrame(rows, "k string, bins array<int>").coalesce(2)
    found = {(r.k, r.f, r.g, r.bf, r.bg): r.n for r in selection.pair_cell_counts(binned, ["k"]).collect()}
    pairs = ((k, f, g, b[f], b[g]) for k, b in rows for g in range(len(b)) for f in range(g))
    assert found == Counter(pairs)
