"""Declared schemas of the input tables, and readers that enforce them.

Reading with a declared schema (instead of inferring one) keeps the scan
plan stable and lets Spark prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADER_FILES = T.StructType(
    [
        T.StructField("header_id", T.LongType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

DATA_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("produced_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), False),
        T.StructField("team", T.StringType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("method_note", T.StringType(), True),
        T.StructField("upload_name", T.StringType(), False),
    ]
)

SUBMITTED_PREDS = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), False),
        T.StructField("line_id", T.LongType(), False),
        T.StructField("predicted", T.StringType(), True),
    ]
)

SCHEMAS = {
    "header_files": HEADER_FILES,
    "data_lines": DATA_LINES,
    "submissions": SUBMISSIONS,
    "submitted_preds": SUBMITTED_PREDS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, with the declared schema when there is one."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def header_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "header_files")


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "data_lines")


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submissions")


def submitted_preds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submitted_preds")
