"""Phrase mining and hard negatives against brute force, and rank encoding against the public library."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from skewlearn.llm import gnat, jobs, phrases, ranks, tokens, vectors


def expected_phrases(rows, support, best):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in f.items() if a >= support and len(p) > 2}
    found = defaultdict(list)
    for (lang, *p), a in candidates.items():
        longer = [q for q in candidates if q[0] == lang and len(q) > len(p) + 1 and candidates[q] >= a]
        if any(tuple(p) == q[i : i + len(p)] for q in longer for i in range(1, len(q))):
            continue
        cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
        left, right = min(cuts, key=lambda c: 1000 * a * n[lang] // (c[0] * c[1]))
        found[lang].append((-(1000 * a * n[lang] // (left * right)), -a, " ".join(p).encode(), left, right, n[lang]))
    return sorted((lang, i, p.decode(), -a, l, r, n, -s) for lang, own in found.items() for i, (s, a, p, l, r, n) in enumerate(sorted(own)[:best], 1))


@pytest.mark.parametrize("tasks", [1, 7])
def test_phrases_equal_brute_force(spark, tmp_path, tasks):
    pick = random.Random(8)
    # Made-up words; a few are much more frequent than the others, and some phrases repeat.
    draw = lambda: pick.choice(["The", "of", "é", "x" * pick.randint(1, 9), f"w{pick.randint(0, 30)}", "a b c d e f", "new\tyork city"])
    rows = [(pick.choice(["en", "en", "de", None]), "".join(draw() + pick.choice(["  ", " ", " ", " ", ". ", ",", "\n"]) for _ in range(pick.randint(0, 150)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("en", " .,"), ("fr", "long words " * 4000), ("fr", "only once"), ("en", "same row"), ("en", "same row")]
    table = spark.createDataFrame([(i, *r, 5) for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase int").repartition(tasks)
    out = phrases.collocations(table, str(tmp_path / "a"), support=12, best=40).collect()
    assert sorted(map(tuple, out)) == expected_phrases(rows, 12, 40)
    assert phrases.collocations(table.limit(0), str(tmp_path / "b")).count() == 0


@pytest.fixture(scope="module")
def library():
    return ranks.encoder(tokens.definition(ranks.MULTILINGUAL))


def test_long_texts_get_the_ids_of_whole_ones(library, monkeypatch):
    monkeypatch.setattr(ranks, "PART", 40)
    pick = random.Random(2)
    parts = ["word ", "it's", "'s", " 12", "é", "日本語", "!!", "\n", " ", "\x1c", " ", " ", "\t", " " * 2500, "\n" * 2100 + " ", "'"]
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))
        ids = library.encode(text)
        assert ids.tolist() == library.matches.encode_ordinary(text)
        assert library.decode(ids) == text.encode()


def test_encoding_keeps_odd_rows(spark, library):
    texts = [None, "", "a", "a", "<|endoftext|>", " " * 1_500_000, "\t" * 1_000_000 + "x", "x" * 300_000, "ab c " * 200_000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    vocabulary = tokens.definition(ranks.MULTILINGUAL)
    out = ranks.encode_column(table, vocabulary, ["doc_id"]).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in out] == [t or "" for t in texts]
    assert [r.n_tokens for r in out] == [len(r.ids) for r in out]
    assert out[8].ids == library.matches.encode_ordinary(texts[8])
    assert ranks.encode_column(table.limit(0), vocabulary, ["doc_id"]).count() == 0


def expected_negatives(ids, labels, values):
    out = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            window = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(window[:10], 1)]
    return sorted(out)


def test_tree_search_equals_a_scan(monkeypatch):
    monkeypatch.setattr(gnat, "LEAF", 8)
    draw = np.random.default_rng(7)
    values, labels, ids = np.floor(50 * draw.normal(size=(700, 3))), draw.integers(0, 3, 700), np.arange(700) * 2
    values[:60] = values[0]
    longest = float((values**2).sum(1).max())
    points = gnat.filled(values, longest)
    low = draw.integers(-3000, 3000, 50).astype(float)
    asked = gnat.Windows(ids[:50], labels[:50], values[:50], low, low + draw.integers(0, 4000, 50))
    tree = gnat.grow(points, np.arange(700))
    assert isinstance(tree, gnat.Node)
    for same in (True, False):
        whole = gnat.search(np.arange(700), ids, labels, points, asked, longest, 6, same)
        assert (np.sort(gnat.search(tree, ids, labels, points, asked, longest, 6, same)) == np.sort(whole)).all()


@pytest.mark.parametrize("tree", [16384, 64])
def test_hard_negatives_equal_brute_force(spark, tmp_path, monkeypatch, tree):
    monkeypatch.setattr(gnat, "TREE", tree)
    draw = np.random.default_rng(6)
    values = np.floor(64 * (draw.normal(size=(900, 6)) + 2 * draw.integers(-1, 2, (900, 1))))
    values[100:350] = values[100]
    labels = draw.integers(0, 4, 900)
    rows = [(i, int(x), v.tolist(), "mine") for i, (x, v) in enumerate(zip(labels, values, strict=True))]
    odd = [rows[0], rows[40], (900, None, [1.0] * 6, ""), (901, 9, [50.0] * 6, ""), (None, 1, [1.0] * 6, ""), (920, 8, [0.0] * 6, "")]
    table = spark.createDataFrame(rows + odd, "id long, label int, v array<double>, subtree string")
    out = gnat.hard_negatives(table, "id % 20 = 0", str(tmp_path / "a"))
    ids = np.r_[0:900, 901, 920]
    whole = np.vstack((values, np.full((1, 6), 50.0), np.zeros((1, 6))))
    assert sorted(map(tuple, out.collect())) == expected_negatives(ids, np.r_[labels, 9, 8], whole)
    assert gnat.hard_negatives(table.limit(0), "id % 20 = 0", str(tmp_path / "b")).count() == 0
