"""Which lines have been delivered, how often and when first: a table bucketed by line id.

Jobs that take each line once ask this table about the lines of a batch. Both sides
meet by bucket, so only the batch is shuffled, however long the history is. Like all
tables of a job, it counts committed attempts only: rows of an attempt that never
committed stay unseen.

A copy may arrive before or after the delivery that was loaded first. ``changes``
therefore takes back what was counted for a line and counts it again at its earliest
time, so sums over all batches never depend on the order of arrival.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.sources import decode
from skewlearn.streaming.commits import CommitLog

BUCKETS = 16
FIRST = "struct<ingested_at: timestamp, produced_at: timestamp>"
#: What sums of ``changes`` are grouped by.
STATE = ["dataset", "ok", "ingested_at", "produced_at"]


class Deliveries:
    """The deliveries behind the committed attempts of ``log``, stored next to its data."""

    def __init__(self, spark: SparkSession, log: CommitLog):
        self.spark, self.log = spark, log
        path = f"{log.root}/deliveries"
        # The catalog entry only describes the files, so a new session makes it again.
        self.table = f"deliveries_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (line_id BIGINT, first {FIRST}, n BIGINT, dataset STRING, ok BOOLEAN, attempt STRING) "
            f"USING parquet CLUSTERED BY (line_id) SORTED BY (line_id) INTO {BUCKETS} BUCKETS LOCATION '{path}'"
        )

    def _rows(self) -> DataFrame:
        # A stream writes from a session of its own; this one would go on with the files it knows.
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def known(self) -> DataFrame:
        """The deliveries of all lines that committed attempts have stored, one row a line and attempt."""
        rows, committed = self._rows(), self.log.attempts()
        if committed is None:
            return rows.where("false")
        return rows.join(F.broadcast(committed), "attempt", "left_semi")

    def new(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose ids no committed attempt has stored."""
        return lines.join(self.known().select("line_id"), "line_id", "left_anti")

    def add(self, lines: DataFrame, decoded: DataFrame, path: str) -> None:
        """Stores the deliveries in ``lines`` for the attempt at ``path``, which holds ``decoded``, the new ones of them."""
        arrived = lines.where(~decode.skip_line(F.col("line"))).groupBy("line_id")
        arrived = arrived.agg(F.min(F.struct("ingested_at", "produced_at")).alias("first"), F.count(F.lit(1)).alias("n"))
        decoded = decoded.select("line_id", "dataset", F.col("reason").isNull().alias("ok"))
        rows = arrived.join(decoded, "line_id", "left").withColumn("attempt", F.lit(self.log.attempt_of(path)))
        rows.select("line_id", "first", "n", "dataset", "ok", "attempt").repartition(BUCKETS, "line_id").write.insertInto(self.table)

    def changes(self, path: str) -> DataFrame:
        """What the attempt at ``path``, not committed yet, adds to the sums over all lines.

        Returns ``STATE`` (whether a line decodes, and the times of its first delivery),
        ``n_lines`` and ``n_deliveries``; both are negative where lines move away.
        """
        now = self._rows().where(F.col("attempt") == self.log.attempt_of(path))
        touched = self.known().join(now.select("line_id"), "line_id", "left_semi")

        def state(rows: DataFrame, sign: int) -> DataFrame:
            lines = rows.groupBy("line_id").agg(*(F.max(c).alias(c) for c in ("dataset", "ok")), F.min("first").alias("first"), F.sum("n").alias("n"))
            return lines.select("dataset", "ok", "first.*", F.lit(sign).alias("lines"), (sign * F.col("n")).alias("n"))

        both = state(touched, -1).union(state(touched.unionByName(now), 1))
        sums = both.groupBy(*STATE).agg(F.sum("lines").alias("n_lines"), F.sum("n").alias("n_deliveries"))
        return sums.where("n_lines != 0 or n_deliveries != 0")
