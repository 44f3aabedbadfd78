"""Clean vector columns, and their exchange with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clean(rows: DataFrame, key: str, vector: str, *keep: str) -> DataFrame:
    """``id``, ``v`` (doubles) and the columns ``keep`` of the usable rows.

    Left out are null and empty vectors, those with a null or non-finite
    component, and those of another length than most.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(key).alias("id"), v.alias("v"), *keep).where((F.size("v") > 0) & sound & F.col("id").isNotNull())
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual[0] if usual else 0))


def first_copies(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows of each distinct vector (and ``keys``), those of the smallest ids.

    A search for k neighbours loses nothing with k + 1 of them: copies tie, ties
    go to the smaller id, and one copy may be the query itself.
    """
    copies = Window.partitionBy("v", *keys).orderBy("id")
    return rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def best(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` highest scores of each query (and ``keys``), ties to the smaller id, with their rank from 1."""
    order = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", *keys, "rank", "vec_id", "score")
