"""Toxicity and language models on made-up documents, and exact marginals of the random field."""

from __future__ import annotations

import itertools
import random

import numpy as np
from skewlearn.llm import language, toxicity

SOUNDS = {"aa": ["ka", "ta", "na", "ra"], "bb": ["shle", "pfe", "gro", "dwi"]}


def drawn(pick, lang, n=40):
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(1, 4))) for _ in range(n))


def test_marginals_equal_enumeration():
    odds, offsets = np.array([0.5, 3.0, 0.2, 1.0, 7.0, 0.1, 2.0]), np.array([0, 4, 4, 7])
    factors = np.array([[1.0, 0.3], [0.6, 2.0]])
    found, moves = toxicity.marginals(odds, offsets, factors)
    expected, expected_moves = np.zeros(7), np.zeros((2, 2))
    for lo, hi in ((0, 4), (4, 7)):
        weights = {y: np.prod([odds[lo + i] ** v for i, v in enumerate(y)]) * np.prod([factors[a, b] for a, b in itertools.pairwise(y)]) for y in itertools.product((0, 1), repeat=hi - lo)}
        total = sum(weights.values())
        for y, w in weights.items():
            expected[lo:hi] += np.array(y) * w / total
            for a, b in itertools.pairwise(y):
                expected_moves[a, b] += w / total
    assert np.allclose(found, expected) and np.allclose(moves, expected_moves)


def test_toxic_words_are_found_in_held_out_texts(spark):
    pick = random.Random(1)
    rows = []
    for i in range(400):
        words = drawn(pick, "aa").split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), "vile" + pick.choice(["", "st", "ness"]))
        rows.append((i, " ".join(words), int(i % 4 == 0), "mine"))
    rows += [(400, None, 0, ""), (401, "", 0, ""), (402, "vilest " * 3000, 1, ""), (402, "vilest " * 3000, 1, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    out = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert np.mean([(out[i].score >= 0.3) == bool(t) for i, _, t, _ in rows if i >= 300]) > 0.95
    text = rows[300][1].encode()
    assert [text[s.start : s.end][:4] for s in out[300].spans] == [b"vile"] * 3
    assert out[400].spans == [] and len(out[402].spans) == 3000
    empty = toxicity.train(table.limit(0), table.select("doc_id", "toxic").limit(0))
    assert toxicity.score(table, empty).where("score < 0.3").count() == len(rows)


def test_languages_of_held_out_texts(spark):
    pick = random.Random(2)
    rows = [(i, drawn(pick, lang), lang, i) for i, lang in enumerate(["aa", "aa", "bb"] * 60)]
    rows += [(900, None, "aa", 0), (901, "", "bb", 0), (902, "12 34 !", "aa", 0), (903, drawn(pick, "bb", 20000), None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    out = {r.doc_id: r for r in language.identify(table, language.train(table.where("doc_id % 5 != 0"))).collect()}
    assert all(out[i].lang_pred == lang and out[i].score > 0.5 for i, _, lang, _ in rows[:180] if i % 5 == 0)
    assert [out[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    nothing = language.train(table.limit(0))
    assert {r.lang_pred for r in language.identify(table, nothing).collect()} == {"und"}
