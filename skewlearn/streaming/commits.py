"""Commit bookkeeping for incremental jobs on plain Parquet folders.

Each unit of work (a batch) writes into its own new attempt folder and then
records a one-row commit entry. Readers only see committed attempts, so a job
stopped between the two steps leaves an orphaned attempt that nobody reads,
and the rerun writes a fresh attempt. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class CommitLog:
    """Committed (batch, attempt, path) entries under ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def entries(self) -> dict[str, str]:
        """batch -> committed data path (the first commit of a batch wins)."""
        if not path_exists(self.spark, self.log):
            return {}
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log).collect()
        out: dict[str, str] = {}
        for r in sorted(rows, key=lambda r: (r["batch"], r["attempt"])):
            out.setdefault(r["batch"], r["path"])
        return out

    def new_attempt(self, batch: str) -> str:
        # Letter prefixes keep partition values strings when the folders are discovered.
        return f"{self.root}/data/batch=b{batch}/attempt=a{uuid.uuid4().hex[:12]}"

    def attempt_of(self, path: str) -> str:
        return path.rsplit("=", 1)[-1][1:]

    def committed(self, batch: str) -> bool:
        """Whether this batch has a commit; reads no other entries."""
        if not path_exists(self.spark, self.log):
            return False
        return not self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log).where(F.col("batch") == batch).isEmpty()

    def attempts(self) -> DataFrame | None:
        """The attempt that counts for each committed batch, one small row each; None before the first commit."""
        if not path_exists(self.spark, self.log):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log).groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")

    def commit(self, batch: str, path: str) -> None:
        row = self.spark.createDataFrame([(batch, self.attempt_of(path), path)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log)

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """All committed attempts as one table (one listing; uncommitted attempts pruned)."""
        if not path_exists(self.spark, self.log):
            return None
        committed = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        committed = committed.select(F.concat(F.lit("b"), "batch").alias("batch"), F.concat(F.lit("a"), "attempt").alias("attempt"))
        reader = self.spark.read.option("basePath", f"{self.root}/data")
        if schema is not None:
            reader = reader.schema(schema)
        data = reader.parquet(f"{self.root}/data")
        return data.join(committed, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def latest_entry(log: CommitLog) -> str | None:
    """Path of the committed batch with the largest batch key."""
    entries = log.entries()
    if not entries:
        return None
    return entries[max(entries)]


def status_column() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed"))
