"""Feature statistics that grow with the data, from one loading day to the next.

Every run takes in the lines that no earlier run has seen and stores what their
examples add to each feature: count, mean, sum of squared deviations, minimum and
maximum by UTC loading day. These parts can be merged in any order, so old lines are
never decoded again, and the statistics up to any day follow from stored parts alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlearn.plans import scan
from skewlearn.sources import decode, headers, tables
from skewlearn.streaming.commits import CommitLog, path_exists
from skewlearn.streaming.deliveries import Deliveries
from skewlearn.streaming.incremental import versioned_dir

FEATURE = ["dataset", "split", "feature"]
PARTS = "dataset string, split string, day date, feature int, n bigint, mean double, squares double, min double, max double, attempt string"


class StatisticsHistory:
    """Stored parts of the statistics below ``root``, all encoded by the headers of ``catalog``."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark, self.catalog, self.parts = spark, catalog, f"{root}/statistics"
        self.log = CommitLog(spark, f"{root}/lines")
        self.deliveries = Deliveries(spark, self.log)

    def take_in(self, lines: DataFrame) -> bool:
        """Adds the examples among ``lines`` that are new; False if there are no new lines.

        Repeated deliveries change nothing. A run that stops halfway leaves nothing that counts.
        """
        loaded = lines.where(~decode.skip_line(F.col("line"))).select("line_id", "ingested_at")
        first, last = self.deliveries.new(loaded).agg(F.min("ingested_at"), F.max("ingested_at")).first()
        if first is None:
            return False
        # Plain bounds reach the scan, where they skip files and row groups of earlier days.
        batch = lines.where(F.col("ingested_at").between(F.lit(first), F.lit(last)))
        path = self.log.new_attempt(uuid.uuid4().hex)
        decoded = decode.decode_lines(self.deliveries.new(batch), self.catalog)
        decoded.select("line_id", "dataset", "split", "ingested_at", "features", "reason").write.parquet(path)
        decoded = self.spark.read.parquet(path)
        self.deliveries.add(batch, decoded, path)
        day = F.date_from_unix_date(F.expr("unix_micros(ingested_at) div 86400000000").cast("int")).alias("day")
        values = decoded.where("reason is null").select("dataset", "split", day, F.posexplode("features").alias("feature", "value"))
        parts = values.groupBy("dataset", "split", "day", "feature").agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count("value")).alias("squares"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        parts.withColumn("attempt", F.lit(self.log.attempt_of(path))).write.mode("append").parquet(self.parts)
        self.log.commit(path.split("batch=b")[1].split("/")[0], path)
        return True

    def by_day(self) -> DataFrame:
        """Statistics of every feature over all examples up to each day on which its dataset and split gained some."""
        committed = self.log.attempts()
        if committed is None or not path_exists(self.spark, self.parts):
            parts = self.spark.createDataFrame([], PARTS)
        else:
            parts = self.spark.read.schema(PARTS).parquet(self.parts).join(committed, "attempt", "left_semi")
        # Deviations from one of the means keep digits that sums of plain squares would lose.
        parts = parts.withColumn("near", F.first("mean").over(Window.partitionBy(*FEATURE).orderBy("day", "attempt")))
        away = F.col("mean") - F.col("near")
        days = parts.groupBy(*FEATURE, "day", "near").agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * away).alias("away"),
            F.sum(F.col("squares") + F.col("n") * away * away).alias("squares"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
        so_far = Window.partitionBy(*FEATURE).orderBy("day")
        merged = {c: (F.min if c == "min" else F.max if c == "max" else F.sum)(c).over(so_far) for c in ("n", "away", "squares", "min", "max")}
        squares = F.greatest(F.col("squares") - F.col("away") * F.col("away") / F.col("n"), F.lit(0.0))
        return days.withColumns(merged).select(
            "dataset",
            "split",
            "day",
            "feature",
            "n",
            (F.col("near") + F.col("away") / F.col("n")).alias("mean"),
            F.when(F.col("n") > 1, squares / (F.col("n") - 1)).otherwise(0.0).alias("variance"),
            "min",
            "max",
        )


COLUMN_STATS_HISTORY_SQL = f"""
WITH examples AS ({scan.KEEL_SCAN_SQL}),
     loads AS (SELECT line_id, CAST(min(ingested_at) AS DATE) AS day FROM data_lines GROUP BY line_id),
     dated AS (SELECT dataset, split, day, features FROM examples JOIN loads USING (line_id)),
     days AS (SELECT DISTINCT dataset, split, day FROM dated),
     vals AS (SELECT dataset, split, day, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS value FROM dated)
SELECT d.dataset, d.split, d.day, CAST(feature AS INTEGER) AS feature, count(*) AS n, avg(value) AS mean,
       coalesce(var_samp(value), 0) AS variance, min(value) AS min, max(value) AS max
FROM days d JOIN vals v ON v.dataset = d.dataset AND v.split = d.split AND v.day <= d.day
GROUP BY ALL
"""


def column_stats_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature statistics as of every loading day; a later run decodes only lines that came since."""
    catalog = headers.current_catalog(tables.header_files(spark, sf_dir))
    history = StatisticsHistory(spark, versioned_dir(spark, "column_stats_history", sf_dir, catalog), catalog)
    history.take_in(tables.data_lines(spark, sf_dir))
    return history.by_day()
