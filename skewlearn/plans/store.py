"""Writing job outputs as Parquet tables in the shared folder.

Tables are written once per run into a new folder and read back, which both
publishes the result and cuts the lineage: later steps start from stored
Parquet, not from the raw-text decode, and survive executor loss. Nothing is
ever deleted; a rerun writes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewlearn.session import fresh_dir


def write_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder ``path`` and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return fresh_dir(spark, job)
