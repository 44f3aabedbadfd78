"""The stages of the corpus pipeline on made-up documents with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, key string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which every third is toxic, by words made up for the test."""
    pick = random.Random(4)

    def text(toxic):
        words = ["w" + pick.choice("abcdefghij") + str(pick.randint(0, 99)) for _ in range(40)]
        return " ".join([*words, *["grobnar", "vexolt", "grobnar"] * toxic, *words[::-1]])

    rows = [(i, text(i % 3 == 0), "en", "s", "mine") for i in range(300)]
    labels = [(i, int(i % 3 == 0)) for i in range(300)]
    clean = text(False)
    rows += [
        (None, text(True), None, None, None),
        (None, clean, "en", "s", "no id"),
        (1, text(True), "en", "s", "toxic under a repeated id"),
        (1000, clean + " end", "en", "s", "named copy"),
        (1, clean, "en", "s", "copy under a repeated id"),
        (2000, None, "en", "s", None),
        (2001, "12 34", "en", "s", None),
        (2002, "", None, "s", None),
    ]
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_decisions_hold_for_single_rows(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, documents, folder)
    assert clean.columns == documents.columns
    assert clean.where("text like '%grobnar%'").isEmpty()
    assert clean.count() == documents.where("text is null or text not like '%grobnar%'").count()

    known = corpus_pipeline.drop_unknown_language(spark, clean, folder)
    assert known.columns == documents.columns
    assert known.count() == clean.count() - 3

    single = corpus_pipeline.drop_near_duplicates(spark, known, folder)
    assert single.columns == documents.columns
    # Of three copies, the one of the smallest id stays; the other text of that id is no copy.
    assert single.where("key in ('no id', 'named copy', 'copy under a repeated id')").select("doc_id", "key").collect() == [(1, "copy under a repeated id")]
    assert single.count() == known.count() - 2


def test_all_stages_pack_what_is_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("doc_id >= 1000 or doc_id is null").isEmpty()
    assert packed.select("doc_id").distinct().count() == 200


def test_texts_stay_where_no_language_is_labelled(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    known = corpus_pipeline.drop_unknown_language(spark, documents, folder)
    assert known.columns == documents.columns
    assert known.count() == documents.count() - 3
    assert known.where("doc_id in (2000, 2001, 2002)").isEmpty()


def test_texts_in_no_labelled_language_go(spark, sf01):
    """A fifth of the labels is held out; the Greek letters are drawn at random, made up for the test."""
    pick = random.Random(6)
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", F.expr("if(doc_id % 5 = 0, null, lang)").alias("lang"))
    greek = [(-i, " ".join("".join(pick.choices("αβγδεζηθικλμνξοπρστυφχψω", k=5)) for _ in range(60)), None) for i in range(1, 51)]
    known = corpus_pipeline.drop_unknown_language(spark, documents.unionByName(spark.createDataFrame(greek, documents.schema)), sf01)
    assert known.where("doc_id < 0").isEmpty()
    assert known.count() == documents.count()


def test_few_labels_tell_other_languages(spark, folder):
    """Three languages made up for the test, each with letters of its own, and texts in a fourth."""
    pick = random.Random(6)
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu", "other": "αβγδεζη"}
    text = lambda lang: " ".join("".join(pick.choices(letters[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang if lang != "other" and i % 5 else None, lang) for i, lang in enumerate([*letters] * 50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    known = corpus_pipeline.drop_unknown_language(spark, documents, folder)
    assert {r.truth: r["count"] for r in known.groupBy("truth").count().collect()} == {"aa": 50, "bb": 50, "cc": 50}
