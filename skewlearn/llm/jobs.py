"""Whole jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame.

They apply the package's operators with production settings and reduce texts,
ids and files to sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.llm import gnat, hashing, language, mtree, near, packing, phrases, ranks, sharding, tokens, toxicity, vectors
from skewlearn.session import fresh_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 40 shards whose row counts differ by one at most."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    sharded = sharding.shuffle_into_shards(documents, 40, fresh_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level ids of every document and the text they decode to, as checksums."""
    documents = read(spark, folder, "documents")
    encoded = tokens.encode_column(documents, tokens.definition(tokens.BYTE_LEVEL), ["doc_id"], decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens at the corpus's own mixture of sources."""
    packed = packing.pack(read(spark, folder, "documents"), tokens.definition(tokens.WORD_LEVEL), fresh_dir(spark, "packing"), end=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles at a similarity of 0.8."""
    return near.near_duplicates(read(spark, folder, "documents"), fresh_dir(spark, "near-duplicates"), words=4)


def _fold(count: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; documents of one fold in four are held out from learning."""
    documents = read(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = toxicity.train(documents, read(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("spans").alias("toxic_tokens")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; documents of one fold in five are held out from learning."""
    documents = read(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products, in whole 64ths, for one embedding in 20 against all others."""
    points = vectors.clean(read(spark, folder, "embeddings"), "vec_id", "embedding")
    points = points.withColumn("v", F.transform("v", lambda x: F.floor(x * 64).cast("double")))
    return mtree.top_inner_products(points, points.where("id % 20 = 0"), fresh_dir(spark, "trees"), 20)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours by cosine for one embedding in 50 against all others."""
    points = vectors.clean(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return hashing.nearest(points, points.where("id % 50 = 0"), 5)


def encode_by_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Multilingual byte-level ids of every document and the bytes they decode to, as checksums."""
    encoded = ranks.encode_column(read(spark, folder, "documents"), tokens.definition(ranks.MULTILINGUAL), ["doc_id"])
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", "n_tokens", F.sha2(joined.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those that occur at least 100 times."""
    return phrases.collocations(read(spark, folder, "documents"), fresh_dir(spark, "phrases"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives for each of five positives of one embedding in 100.

    Inner products are in whole 256ths. Every seventh row gets the next label, so that
    labels differ among near vectors too.
    """
    points = vectors.clean(read(spark, folder, "embeddings").where("label is not null"), "vec_id", "embedding", "label")
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    points = points.select("id", label.alias("label"), F.transform("v", lambda x: F.floor(x * 256).cast("double")).alias("v"))
    return gnat.hard_negatives(points, "id % 100 = 0", fresh_dir(spark, "hard-negatives"))
