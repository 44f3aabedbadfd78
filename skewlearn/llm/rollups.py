"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A document that appears is a change of +1 with its token count, one that goes a
change of -1, and a revised count is one of each. Totals are sums of changes,
so a batch only adds its own sums and no earlier document is read again.

A batch writes its sums under a new attempt name and then commits the name. A
batch counts once: a repeated commit finds the batch committed, and what a
stopped attempt has left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.llm.tokens import encode_column
from skewlearn.streaming.commits import path_exists

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, vocabulary: str, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``source``, ``lang``, ``tokenizer`` (the given version name) and ``n_tokens`` of whole texts; a null text has 0."""
    counted = encode_column(documents, vocabulary, [key, "source", "lang"]).drop("ids")
    return counted.select(key, "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


class TokenRollup:
    """Committed sums under a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.sums, self.commits = spark, f"{folder}/sums", f"{folder}/commits"

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of changes: the columns of ``KEYS``, ``n_tokens`` and ``change`` (+1 or -1).

        Returns False, and reads nothing, if ``batch`` is already committed.
        Nulls in ``KEYS`` are a group of their own, a null count is 0, repeated
        rows count as often as they occur, and an empty batch is committed too.
        """
        if path_exists(self.spark, self.commits) and not self.spark.read.parquet(self.commits).where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(F.sum("change").alias("documents"), F.sum(F.col("change") * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
        sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self.sums)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by ``KEYS`` over all committed batches; groups without documents are left out."""
        # Two runs of one batch may both commit; either holds the same sums.
        committed = self.spark.read.parquet(self.commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = self.spark.read.parquet(self.sums).join(committed, "attempt", "left_semi")
        return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
