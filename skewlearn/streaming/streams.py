"""Structured Streaming jobs over arriving data lines and predictions.

Sources are Parquet tables or landing folders read as streams. The jobs take up
to ``BATCH_BYTES`` of waiting files per micro-batch, so that a backlog of many
small files does not pay its fixed cost for each. Every query keeps a checkpoint, so a restart resumes
where the last committed micro-batch ended.

* ``scan_stream`` decodes lines as they arrive. Each micro-batch skips line ids
  that are already stored, so a line delivered again after any delay changes
  nothing, and lines that arrive out of order are never dropped. It writes a new
  attempt folder and commits it; a replayed micro-batch finds its commit.
* Running aggregates add up the sums of each micro-batch's new lines. Those that
  depend on when a line was first delivered also take back what an earlier copy,
  arriving later, has moved.
* The leaderboard keeps every distinct prediction row received so far (the
  conflict rule needs them all) and recomputes the ranking per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlearn.operators import discretize, models
from skewlearn.plans import scan
from skewlearn.plans import submissions as subs
from skewlearn.session import fresh_dir
from skewlearn.sources import decode, tables
from skewlearn.streaming.commits import CommitLog, latest_entry, status_column
from skewlearn.streaming.deliveries import STATE, Deliveries

EXAMPLE_COLUMNS = ["line_id", "dataset", "split", "label", "features"]
BATCH_BYTES = 512 << 20
TASKS_PER_CORE = 3


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of a table as they arrive: part files of ``{folder}/{name}.parquet``, or files in ``folder`` named like it.

    A micro-batch takes ``files_per_batch`` files, or ``BATCH_BYTES`` of them if None.
    """
    folder = folder.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def scan_stream(
    spark: SparkSession,
    folder: str,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    every: str | None = None,
    then: Callable[[DataFrame, str], None] | None = None,
    moved: Callable[[DataFrame, str], None] | None = None,
    files_per_batch: int | None = 1,
    where: str = "true",
):
    """Start the decoding stream over ``folder`` into the table ``out``; returns the running query.

    By default the query processes what has arrived and stops (``availableNow``);
    with ``every`` (e.g. "5 minutes") it keeps running on that processing-time trigger.
    ``then`` is called with each micro-batch's new decoded lines and its key,
    before they are committed; after a stop it may be called again for the same key.
    ``moved`` likewise gets the changes of ``Deliveries.changes``. A larger
    ``files_per_batch`` spreads the fixed cost of a micro-batch over more lines; None goes by size.
    ``where`` picks lines by ``dataset`` or ``split``, in which copies of a line agree; others are not decoded.
    Read the table with ``stored_lines``.
    """
    log = CommitLog(spark, out)
    deliveries = Deliveries(spark, log)

    def store(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if log.committed(key):
            return
        path = log.new_attempt(key)
        # Decoding takes far longer than moving the lines; several tasks a core keep all cores busy to the end.
        lines = deliveries.new(batch).repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "line_id")
        decoded = decode.decode_lines(lines, catalog).select(*scan.STORED_COLUMNS)
        decoded.withColumn("status", status_column()).write.parquet(path)
        new = spark.read.parquet(path)
        deliveries.add(batch, new, path)
        if then is not None:
            then(new, key)
        if moved is not None:
            moved(deliveries.changes(path), key)
        log.commit(key, path)

    writer = table_stream(spark, folder, "data_lines", tables.DATA_LINES, files_per_batch).where(where).writeStream
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def stored_lines(spark: SparkSession, out: str) -> DataFrame | None:
    """All committed lines of a decoding stream (``status`` ok or failed); None before the first."""
    return CommitLog(spark, out).read()


def _append(log: CommitLog, key: str, rows: DataFrame) -> None:
    path = log.new_attempt(key)
    rows.write.parquet(path)
    log.commit(key, path)


def _run_scan(
    spark: SparkSession, sf_dir: str, root: str, where: str = "true", **then: Callable[[DataFrame, str], None]
) -> DataFrame | None:
    lines, checkpoint = f"{root}/lines", f"{root}/_checkpoint"
    scan_stream(spark, sf_dir, scan.catalog(spark, sf_dir), lines, checkpoint, files_per_batch=None, where=where, **then).awaitTermination()
    return stored_lines(spark, f"{root}/lines")


def stream_scan_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Example table produced by the decoding stream (exactly once across restarts)."""
    stored = _run_scan(spark, sf_dir, fresh_dir(spark, "stream_scan_lines"))
    if stored is None:
        return spark.createDataFrame([], "line_id bigint, dataset string, split string, label double, features array<double>")
    return decode.examples(stored.filter(F.col("status") == "ok")).select(*EXAMPLE_COLUMNS)


def _utc(column: str, unit: int) -> F.Column:
    """Whole units of ``unit`` seconds since 1970 in UTC, whatever the session's time zone."""
    return F.expr(f"unix_micros({column}) div {unit * 1_000_000}L")


def daily_class_counts(dec: DataFrame) -> DataFrame:
    """Decoded lines per (UTC day of production, dataset, label)."""
    day = F.date_from_unix_date(_utc("produced_at", 86400).cast("int"))
    return dec.filter(F.col("status") == "ok").groupBy(day.alias("day"), "dataset", "label").agg(F.count("*").alias("n"))


def hourly_quarantine_rate(changes: DataFrame) -> DataFrame:
    """Non-skipped and failed lines per (UTC hour of first loading, dataset)."""
    hour = F.timestamp_seconds(_utc("ingested_at", 3600) * 3600)
    return changes.groupBy(hour.alias("hour"), "dataset").agg(
        F.sum("n_lines").alias("n_lines"), F.sum(F.when(F.col("ok"), 0).otherwise(F.col("n_lines"))).alias("n_failed")
    )


def _summed(log: CommitLog, keys: list[str]) -> DataFrame | None:
    """Adds up what the batches of ``log`` have counted."""
    found = log.read()
    return None if found is None else found.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in found.columns if c not in keys])


def stream_daily_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-day decoded example counts by dataset and label, late files counted in their own day."""
    root = fresh_dir(spark, "stream_daily_class_counts")
    sums = CommitLog(spark, f"{root}/sums")
    _run_scan(spark, sf_dir, root, then=lambda new, key: _append(sums, key, daily_class_counts(new)))
    found = _summed(sums, ["day", "dataset", "label"])
    if found is None:
        return spark.createDataFrame([], "day date, dataset string, label double, n bigint")
    return found.select("day", "dataset", "label", "n")


def stream_quarantine_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loading hour and dataset: lines, failed lines and the failure rate."""
    root = fresh_dir(spark, "stream_quarantine_rate")
    sums = CommitLog(spark, f"{root}/sums")
    _run_scan(spark, sf_dir, root, moved=lambda changes, key: _append(sums, key, hourly_quarantine_rate(changes)))
    found = _summed(sums, ["hour", "dataset"])
    if found is None:
        return spark.createDataFrame([], "hour timestamp, dataset string, n_lines bigint, n_failed bigint, fail_rate double")
    found = found.where("n_lines > 0")
    return found.select("hour", "dataset", "n_lines", "n_failed", (F.col("n_failed") / F.col("n_lines")).alias("fail_rate"))


def latest_before(times: DataFrame) -> DataFrame:
    """For each (dataset, ingested_at) the latest ``produced_at`` of all strictly earlier loading times.

    Loading times are compared within their hour, and hours among themselves, so no task
    has to sort a whole dataset.
    """
    hours = Window.partitionBy("dataset").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("dataset", "hour").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    times = times.groupBy("dataset", "ingested_at").agg(F.max("produced_at").alias("latest")).withColumn("hour", _utc("ingested_at", 3600))
    before = times.groupBy("dataset", "hour").agg(F.max("latest").alias("latest")).select("dataset", "hour", F.max("latest").over(hours).alias("before"))
    own = times.withColumn("own", F.max("latest").over(inside)).join(before, ["dataset", "hour"])
    return own.select("dataset", "ingested_at", F.greatest("own", "before").alias("latest"))


def lateness(counted: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Examples and repeated deliveries per dataset, and how many are behind the dataset's own watermark.

    ``counted`` sums up ``Deliveries.changes``. An example is behind by the time from its production to
    the latest one loaded before it; the watermark trails that one by ``delay_hours``.
    """
    examples = counted.where("ok and n_lines > 0")
    seconds = (F.unix_micros("latest") - F.unix_micros("produced_at")) / 1e6
    behind = F.greatest(F.coalesce(seconds, F.lit(0.0)), F.lit(0.0)) / 3600
    rows = examples.join(latest_before(examples), ["dataset", "ingested_at"]).withColumn("behind", behind)
    late, again = F.col("behind") > delay_hours, F.col("n_deliveries") - F.col("n_lines")
    return rows.groupBy("dataset").agg(
        F.sum("n_lines").alias("n_examples"),
        F.sum(F.when(late, F.col("n_lines")).otherwise(0)).alias("n_late"),
        F.sum(again).alias("n_redelivered"),
        F.sum(F.when(late, again).otherwise(0)).alias("n_late_redelivered"),
        F.max("behind").alias("max_behind_hours"),
    )


def examples_by_dataset(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stores arriving examples by dataset under ``root`` and reports on their lateness; a later call resumes."""
    examples, sums = CommitLog(spark, f"{root}/examples"), CommitLog(spark, f"{root}/sums")

    def store(new: DataFrame, key: str) -> None:
        path = examples.new_attempt(key)
        decode.examples(new).write.partitionBy("dataset").parquet(path)
        examples.commit(key, path)

    _run_scan(spark, folder, root, then=store, moved=lambda changes, key: _append(sums, key, changes))
    counted = _summed(sums, STATE)
    if counted is None:
        counted = spark.createDataFrame([], "dataset string, ok boolean, ingested_at timestamp, produced_at timestamp, n_lines long, n_deliveries long")
    return lateness(counted)


EXAMPLES_BY_DATASET_SQL = f"""
WITH examples AS ({scan.KEEL_SCAN_SQL}),
     copies AS (SELECT line_id, min(ingested_at) AS loaded, min(produced_at) AS produced, count(*) - 1 AS again FROM data_lines GROUP BY line_id),
     timed AS (SELECT dataset, loaded, produced, again FROM examples JOIN copies USING (line_id)),
     loads AS (SELECT dataset, loaded, max(produced) AS latest FROM timed GROUP BY dataset, loaded),
     marks AS (SELECT dataset, loaded, max(latest) OVER (PARTITION BY dataset ORDER BY loaded ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM loads),
     late AS (SELECT dataset, again, greatest(coalesce(epoch_us(mark) - epoch_us(produced), 0), 0) / 3.6e9 AS behind FROM timed JOIN marks USING (dataset, loaded))
SELECT dataset, count(*) AS n_examples, count(*) FILTER (behind > 24) AS n_late, CAST(sum(again) AS BIGINT) AS n_redelivered,
       CAST(coalesce(sum(again) FILTER (behind > 24), 0) AS BIGINT) AS n_late_redelivered, max(behind) AS max_behind_hours
FROM late GROUP BY dataset
"""


def stream_examples_by_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Examples stored by dataset as they stream in, with those behind their dataset's watermark counted."""
    return examples_by_dataset(spark, sf_dir, fresh_dir(spark, "stream_examples_by_dataset"))


def leaderboard_stream(spark: SparkSession, sf_dir: str, root: str):
    """Start ranking the predictions that arrive in ``sf_dir``; a later call with the same ``root`` resumes."""
    received, boards = CommitLog(spark, f"{root}/rows"), CommitLog(spark, f"{root}/board")
    inputs = subs.SubmissionInputs(spark, sf_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        _append(received, key, batch.distinct())
        inputs.preds = received.read()
        _append(boards, key, subs.rank_teams(subs.tpr_tnr_of(inputs), inputs.submissions))

    preds = table_stream(spark, sf_dir, "submitted_preds", tables.SUBMITTED_PREDS)
    writer = preds.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(update)
    return writer.trigger(availableNow=True).start()


def stream_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Team ranking updated as prediction rows stream in; equals the batch leaderboard at the end."""
    root = fresh_dir(spark, "stream_leaderboard")
    leaderboard_stream(spark, sf_dir, root).awaitTermination()
    latest = latest_entry(CommitLog(spark, f"{root}/board"))
    if latest is None:
        return spark.createDataFrame([], "team string, submission_id bigint, tpr_tnr double, rank int")
    return spark.read.parquet(latest).select("team", "submission_id", "tpr_tnr", "rank")


def _labelled(lines: DataFrame, split: str) -> DataFrame:
    return lines.filter((F.col("split") == split) & (F.col("label") >= 0))


def stream_score_lines(spark: SparkSession, sf_dir: str, dataset: str = "contact") -> DataFrame:
    """Score arriving test lines of ``dataset`` with a tree trained on the stored training examples."""
    root = fresh_dir(spark, "stream_score_lines")
    train = scan.decode_and_store(spark, sf_dir, "stream_score_lines", f"dataset = '{dataset}' and split = 'tra'").examples
    model = models.fit_tree(_labelled(train, "tra"), impurity="entropy", max_depth=10, max_bins=100)
    scores = CommitLog(spark, f"{root}/predictions")

    def score(new: DataFrame, key: str) -> None:
        test = _labelled(new.filter(F.col("status") == "ok"), "tst")
        _append(scores, key, model.transform(models.with_vector(test)).select("line_id", "label", F.col("prediction").cast("double")))

    _run_scan(spark, sf_dir, root, f"dataset = '{dataset}' and split = 'tst'", then=score)
    found = scores.read()
    return spark.createDataFrame([], "line_id bigint, label double, prediction double") if found is None else found


def stream_mdlp_refresh(spark: SparkSession, sf_dir: str, min_new_rows: int = 1000) -> DataFrame:
    """Refit MDLP cuts whenever at least ``min_new_rows`` training examples arrived since the last fit.

    Every published cut table holds the number of rows it was fitted on, so a
    restart knows how many are new. Returns the newest cuts.
    """
    root = fresh_dir(spark, "stream_mdlp_refresh")
    rows, cuts = CommitLog(spark, f"{root}/examples"), CommitLog(spark, f"{root}/cuts")

    def update(new: DataFrame, key: str) -> None:
        _append(rows, key, decode.examples(new.filter(F.col("status") == "ok")))
        fit = _labelled(rows.read(), "tra")
        n, latest = fit.count(), latest_entry(cuts)
        fitted = None if latest is None else spark.read.parquet(latest).agg(F.max("fitted_rows")).first()[0]
        if fitted is None or n - fitted >= min_new_rows:
            _append(cuts, key, discretize.mdlp_cuts(fit, ["dataset"], 15).withColumn("fitted_rows", F.lit(n)))

    _run_scan(spark, sf_dir, root, then=update)
    latest = latest_entry(cuts)
    if latest is None:
        return spark.createDataFrame([], "dataset string, feature int, cut_index int, cut double")
    return spark.read.parquet(latest).select("dataset", "feature", "cut_index", "cut")
