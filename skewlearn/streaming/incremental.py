"""Incremental decoding: keep the example and quarantine tables current as lines arrive.

``IncrementalScan`` processes the lines that no committed batch has stored, in
batches of one UTC loading day (``ingested_at``), oldest first. Each batch
decodes its distinct lines once (a repeated delivery changes nothing), writes
examples and quarantined lines into a new attempt folder and commits it. A run
stopped at any point resumes after the last committed batch, and lines loaded
later on a day already processed are picked up by the next run. The stored
tables then equal a one-shot decode of all lines loaded so far.

``reencode_changed`` keeps examples following the current headers: the table
is a manifest of per-dataset folders, and when a dataset's header gets a newer
version only that dataset's stored lines are decoded again; other datasets
keep their files untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlearn.plans.scan import STORED_COLUMNS
from skewlearn.session import job_dir
from skewlearn.sources import decode, headers, tables
from skewlearn.streaming.commits import CommitLog, path_exists, status_column
from skewlearn.streaming.deliveries import Deliveries

EPOCH = dt.datetime(1970, 1, 1)
EXAMPLE_COLUMNS = ["line_id", "dataset", "split", "label", "features"]


class IncrementalScan:
    """Batch-by-day decoding into committed attempt folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.catalog = catalog
        self.deliveries = Deliveries(spark, self.log)

    def pending_batches(self, lines: DataFrame) -> list[str]:
        """UTC loading days that still have lines to decode, as yyyy-MM-dd."""
        new = self.deliveries.new(lines.filter(~decode.skip_line(F.col("line"))).select("line_id", "ingested_at"))
        days = new.select(F.expr("unix_micros(ingested_at) div 86400000000").alias("d")).distinct().collect()
        return [(EPOCH + dt.timedelta(days=d)).strftime("%Y-%m-%d") for d in sorted(r["d"] for r in days)]

    def run_batch(self, lines: DataFrame, day: str, commit: bool = True) -> str:
        # Plain timestamp bounds reach the scan, where they skip files and row groups.
        start = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
        batch = lines.filter((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(days=1))))
        dec = decode.decode_lines(self.deliveries.new(batch), self.catalog).select(*STORED_COLUMNS)
        # A day can have several batches, each of new lines only.
        key = f"{day}.{uuid.uuid4().hex[:12]}"
        path = self.log.new_attempt(key)
        dec.withColumn("status", status_column()).write.partitionBy("status").parquet(path)
        self.deliveries.add(batch, self.spark.read.parquet(path), path)
        if commit:
            self.log.commit(key, path)
        return path

    def run(self, lines: DataFrame, max_batches: int | None = None) -> int:
        """Process pending batches in loading order; returns how many were committed."""
        todo = self.pending_batches(lines)
        if max_batches is not None:
            todo = todo[:max_batches]
        for day in todo:
            self.run_batch(lines, day)
        return len(todo)

    def examples(self) -> DataFrame:
        stored = self.log.read()
        if stored is None:
            return self.spark.createDataFrame([], "line_id bigint, dataset string, split string, label double, features array<double>")
        return decode.examples(stored.filter(F.col("status") == "ok"))

    def quarantine(self) -> DataFrame:
        stored = self.log.read()
        if stored is None:
            return self.spark.createDataFrame(
                [], "line_id bigint, dataset string, file_name string, line_no bigint, reason string, position int"
            )
        return decode.quarantine(stored.filter(F.col("status") == "failed"))


def versioned_dir(spark: SparkSession, job: str, source: str, catalog: DataFrame) -> str:
    """A stable folder for tables of ``job`` that belong to the header versions in ``catalog``."""
    versions = sorted(r[0] for r in catalog.select("header_id").distinct().collect())
    return f"{job_dir(spark, job, source)}/{hashlib.sha1(repr(versions).encode()).hexdigest()[:12]}"


def incremental_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Example table kept current batch by batch (resumes after the last committed batch).

    The stored tables belong to one set of header versions; a newer header starts new ones.
    """
    catalog = headers.current_catalog(tables.header_files(spark, sf_dir))
    scanner = IncrementalScan(spark, versioned_dir(spark, "incremental_scan", sf_dir, catalog), catalog)
    scanner.run(tables.data_lines(spark, sf_dir))
    return scanner.examples().select(*EXAMPLE_COLUMNS)


MANIFEST = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("header_id", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


class DatasetTable:
    """Decoded lines stored per dataset, listed by a versioned manifest (dataset -> folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> tuple[int, list]:
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, path):
            return 0, []
        m = self.spark.read.parquet(path)
        version = m.agg(F.max("v")).first()[0]
        rows = m.filter(F.col("v") == version).select("dataset", "header_id", "path").collect()
        return int(version), rows

    def _publish(self, version: int, rows: list) -> None:
        df = self.spark.createDataFrame([tuple(r) for r in rows], MANIFEST).withColumn("v", F.lit(version))
        df.coalesce(1).write.mode("append").partitionBy("v").parquet(f"{self.root}/manifest")

    def decode_datasets(self, lines: DataFrame, catalog: DataFrame, datasets: list[str]) -> list:
        """Decode the lines of ``datasets`` under ``catalog`` into one new folder; manifest rows for them."""
        folder = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        part = lines.filter(F.col("dataset").isin(datasets))
        dec = decode.decode_lines(part, catalog.filter(F.col("dataset").isin(datasets))).select(*STORED_COLUMNS)
        dec.withColumn("status", status_column()).write.partitionBy("dataset", "status").parquet(folder)
        ids = {r["dataset"]: r["header_id"] for r in catalog.select("dataset", "header_id").distinct().collect()}
        return [(d, ids.get(d), folder) for d in datasets]

    def load(self, lines: DataFrame, catalog: DataFrame) -> None:
        """First load: decode every dataset of ``lines``."""
        datasets = sorted(r["dataset"] for r in lines.select("dataset").distinct().collect())
        self._publish(1, self.decode_datasets(lines, catalog, datasets))

    def reencode_changed(self, lines: DataFrame, catalog: DataFrame) -> list[str]:
        """Re-decode datasets whose header id differs from the stored one; returns them."""
        version, rows = self.manifest()
        current = {r["dataset"]: r["header_id"] for r in catalog.select("dataset", "header_id").distinct().collect()}
        changed = sorted(r["dataset"] for r in rows if current.get(r["dataset"]) != r["header_id"])
        if not changed:
            return []
        fresh = self.decode_datasets(lines, catalog, changed)
        kept = [tuple(r) for r in rows if r["dataset"] not in changed]
        self._publish(version + 1, kept + fresh)
        return changed

    def lines(self) -> DataFrame:
        """All stored lines; Spark reads the datasets' names back from the folders it wrote."""
        folders: dict[str, list[str]] = {}
        for r in self.manifest()[1]:
            folders.setdefault(r["path"], []).append(r["dataset"])
        frames = []
        for folder, datasets in folders.items():
            fields = self.spark.read.parquet(folder).schema.fields
            # A name like 01 stays a name.
            schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "dataset" else f for f in fields])
            frames.append(self.spark.read.schema(schema).parquet(folder).where(F.col("dataset").isin(datasets)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def examples(self) -> DataFrame:
        return decode.examples(self.lines().filter(F.col("status") == "ok"))


def header_change_reencode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode with each dataset's older header, then move changed datasets to their current header."""
    hf = tables.header_files(spark, sf_dir)
    lines = tables.data_lines(spark, sf_dir)
    table = DatasetTable(spark, f"{job_dir(spark, 'header_change_reencode', sf_dir)}/{uuid.uuid4().hex[:12]}")
    table.load(lines, headers.older_catalog(hf))
    table.reencode_changed(lines, headers.current_catalog(hf))
    return table.examples().select(*EXAMPLE_COLUMNS)
