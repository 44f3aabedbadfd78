"""The current-catalog table, kept up to date by dataset.

The table is a series of snapshots ``v=N`` under one root, each partitioned by
dataset. A run compares each dataset's newest header id with the latest
snapshot; when any changed it writes snapshot N+1 with the new rows of the
changed datasets and the untouched rows of the others. With no change it
writes nothing, so a rerun returns the same table. Old snapshots stay (time
travel); nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.plans.scan import CURRENT_CATALOG_SQL
from skewlearn.session import job_dir
from skewlearn.sources import headers, tables

CURRENT_COLUMNS = ["dataset", "position", "header_id", "name", "role", "kind", "lo", "hi", "domain"]


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """(version, rows) of the newest complete snapshot under ``root``, or (0, None)."""
    if not _hadoop_exists(spark, root):
        return 0, None
    snaps = spark.read.parquet(root)
    version = snaps.agg(F.max("v")).first()[0]
    if version is None:
        return 0, None
    rows = snaps.filter(F.col("v") == version).select(*CURRENT_COLUMNS)
    return int(version), rows


def merge_current_catalog(current: DataFrame, root: str) -> DataFrame:
    """Merge the current catalog into the snapshot table at ``root`` by dataset; return the table."""
    spark = current.sparkSession
    version, old = latest_snapshot(spark, root)
    new_ids = {r["dataset"]: r["header_id"] for r in current.select("dataset", "header_id").distinct().collect()}
    if old is None:
        changed = set(new_ids)
        kept = None
    else:
        old_ids = {r["dataset"]: r["header_id"] for r in old.select("dataset", "header_id").distinct().collect()}
        changed = {d for d, h in new_ids.items() if old_ids.get(d) != h}
        if not changed:
            return old
        kept = old.filter(~F.col("dataset").isin(sorted(changed)))
    fresh = current.filter(F.col("dataset").isin(sorted(changed))).select(*CURRENT_COLUMNS)
    rows = fresh if kept is None else kept.unionByName(fresh)
    rows.withColumn("v", F.lit(version + 1)).write.mode("append").partitionBy("v", "dataset").parquet(root)
    return latest_snapshot(spark, root)[1]


def current_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attributes of each dataset's newest header, kept as a table merged by dataset."""
    current = headers.current_catalog(tables.header_files(spark, sf_dir))
    return merge_current_catalog(current, job_dir(spark, "current_headers", sf_dir))


# DuckDB statement over the header table stating the current catalog; tests compare the job with it.
CURRENT_HEADERS_SQL = f"""
select dataset, position, header_id, name, role, kind, lo, hi, domain
from ({CURRENT_CATALOG_SQL})
"""
