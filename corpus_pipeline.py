"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, documents, folder of the input tables) and returns
what the next one works on. ``run`` stores every stage's result under
``spark.checkpoint.dir`` and reads it back for the next, so a stage that fails
never repeats an earlier one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.llm import language, near, packing, tokens, toxicity
from skewlearn.session import fresh_dir


JUDGED = "judged row"
#: How sure a language must be, from 0 for a guess to 1. Texts of 30 words in an unknown script stay below 0.15, ordinary ones reach 0.9.
SURE = 0.25


def _row() -> Column:
    """Names a document even where ids are missing or repeat with other texts; missing ids are the last in its order."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))


def _named(documents: DataFrame) -> DataFrame:
    return documents.select(_row().alias(JUDGED), "text")


def _matching(documents: DataFrame, judged: DataFrame, how: str) -> DataFrame:
    return documents.join(judged.select(JUDGED), _row() == F.col(JUDGED), how)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Removes documents whose toxicity score is 0.3 or more, by a model learned from the labelled ones."""
    model = toxicity.train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score(_named(documents), model, key=JUDGED)
    return _matching(documents, scored.where("score >= 0.3"), "left_anti")


def drop_unknown_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Removes null texts, those without a letter, and those in none of the labelled languages.

    A text is in none of them if its calibrated score is hardly above that of a
    guess: less than ``SURE`` of the way from there to 1. A language that shares
    many letter groups with a labelled one can pass. With a single labelled
    language there is nothing to tell apart, and with none nothing to learn from;
    then the letters alone decide.
    """
    model = language.train(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    guess = 1 / len(model.languages)
    # Calibrated on few texts without an error, scores are near 1 for any text; they are not sharpened here.
    model = replace(model, temperature=max(1.0, model.temperature))
    identified = language.identify(_named(documents), model, key=JUDGED)
    unknown = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < guess + SURE * (1 - guess))
    return _matching(documents, identified.where(unknown), "left_anti")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of the smallest id in each group of near duplicates, and one of repeated rows."""
    found = near.near_duplicates(_named(documents), fresh_dir(spark, "near-duplicates"), key=JUDGED)
    return _matching(documents, found.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens at the mixture of sources that is left."""
    return packing.pack(documents, tokens.definition(tokens.WORD_LEVEL), fresh_dir(spark, "packing"), end=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the table ``documents`` and returns the packed sequences."""
    documents, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{out}/{i}")
        documents = spark.read.parquet(f"{out}/{i}")
    return documents
