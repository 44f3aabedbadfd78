"""Near-duplicate components against a brute-force comparison of made-up documents."""

from __future__ import annotations

import random
import re

import pytest
from skewlearn.llm import near


def expected(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize(("block", "shingles"), [(1024, 4_000_000), (16, 4_000_000), (1024, 1500)])
def test_components_equal_brute_force(spark, tmp_path, monkeypatch, block, shingles):
    monkeypatch.setattr(near, "BLOCK", block)
    monkeypatch.setattr(near, "SHINGLES", shingles)
    pick = random.Random(3)
    word = lambda: pick.choice("abcdefgh") + pick.choice("xyz") + str(pick.randint(0, 60))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two", "Ünï ünï cödé x y z", "w " * 5000]
    for copies in (60, 12, 1, 1, 1, 5):
        base = [word() for _ in range(120)]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randint(0, 7)):
                at = pick.randrange(len(text))
                text[at : at + 1] = [] if pick.random() < 0.5 else [word()]
            texts.append(" ".join(text))
    shared = " ".join(word() for _ in range(60))
    texts += [" ".join(word() for _ in range(40)) + " " + shared for _ in range(40)]
    # Nearly alike, but not enough: one cluster of which no two are linked.
    form = " ".join(word() for _ in range(88))
    texts += [form + " " + " ".join(word() for _ in range(12)) for _ in range(50)]
    rows = list(enumerate(texts, 100))
    pick.shuffle(rows)
    documents = spark.createDataFrame([(*r, b"mine") for r in rows], "doc_id long, text string, set_key binary")
    out = near.near_duplicates(documents, str(tmp_path / "a"), words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out) == expected(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_no_rows_and_repeated_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    assert near.near_duplicates(rows.limit(0), str(tmp_path / "a")).count() == 0
    out = near.near_duplicates(rows, str(tmp_path / "b")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in out) == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True)]
