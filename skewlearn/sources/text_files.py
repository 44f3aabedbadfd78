"""Header and data files as plain text, in the shape the catalog and the line decoder take.

Files are UTF-8 and a line ends at LF, CR or CRLF. Dataset and split names
come from the caller, not from file names, so they may hold any character. A
path is anything Spark reads: one file, a folder of part files or a pattern.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.sources import headers


def read_catalog(spark: SparkSession, header_paths: dict[str, str]) -> DataFrame:
    """The attribute catalog of one header file per dataset (name -> path)."""
    files = [
        spark.read.text(path, wholetext=True).select(
            F.lit(i).cast("long").alias("header_id"),
            F.lit(dataset).alias("dataset"),
            F.regexp_replace("value", r"\r\n?", "\n").alias("text"),
        )
        for i, (dataset, path) in enumerate(header_paths.items())
    ]
    return headers.attribute_catalog(reduce(DataFrame.unionByName, files))


def read_lines(spark: SparkSession, data_paths: list[tuple[str, str, str]]) -> DataFrame:
    """Every line of the (dataset, split, path) entries, each counted as a line of its own.

    Large files are read in pieces by many tasks, so ``line_no`` is null and
    ``line_id`` only tells the lines of one read apart.
    """
    files = [
        spark.read.text(path).select(
            F.lit(dataset).alias("dataset"),
            F.lit(split).alias("split"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("produced_at"),
            F.col("value").alias("line"),
        )
        for dataset, split, path in data_paths
    ]
    return reduce(DataFrame.unionByName, files).select(
        F.monotonically_increasing_id().alias("line_id"),
        "*",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
