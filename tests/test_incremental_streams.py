"""Restart and duplicate-delivery behaviour of the incremental and streaming decoders.

All lines and headers here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skewlearn.operators import stats
from skewlearn.plans import scan
from skewlearn.sources import decode, headers, tables
from skewlearn.streaming import history, incremental, streams
from skewlearn.streaming.commits import CommitLog

HEADER_V1 = "@relation toy\n@attribute x real [0, 10]\n@attribute c {a, b}\n@attribute class {n, p}\n@outputs class\n"
HEADER_V2 = "@relation toy\n@attribute x real [0, 20]\n@attribute c {a, b, z}\n@attribute class {n, p}\n@outputs class\n"
T0 = dt.datetime(2026, 2, 1, 8, 0, 0)


def made_up_lines():
    """(line_id, day offset, line): three loading days, a copy delivered on a later day, bad rows."""
    rows = []
    for i in range(30):
        day = i // 10
        rows.append((i, day, f"{i % 11},{'ab'[i % 2]},{'np'[i % 3 == 0]}"))
    rows.append((5, 0, "5,b,n"))
    rows.append((7, 2, "7,b,n"))
    rows.append((100, 1, "3,z,p"))
    rows.append((101, 2, "x,a,n"))
    rows.append((102, 2, ""))
    return rows


def write_tables(folder, lines, header_text=HEADER_V1, extra_header=None):
    os.makedirs(folder, exist_ok=True)
    hrows = [(1, "toy", "toy/v1.header", T0 - dt.timedelta(days=30), header_text)]
    if extra_header:
        hrows.append((2, "toy", "toy/v2.header", T0 - dt.timedelta(days=1), extra_header))
    hf = pa.table(
        {
            "header_id": pa.array([r[0] for r in hrows], pa.int64()),
            "dataset": [r[1] for r in hrows],
            "path": [r[2] for r in hrows],
            "modified_at": pa.array([r[3] for r in hrows], pa.timestamp("us", tz="UTC")),
            "text": [r[4] for r in hrows],
        }
    )
    pq.write_table(hf, os.path.join(folder, "header_files.parquet"))
    write_lines(os.path.join(folder, "data_lines.parquet"), lines)


def write_lines(path, lines):
    ts = [T0 + dt.timedelta(days=d, minutes=lid % 7) for lid, d, _ in lines]
    t = pa.table(
        {
            "line_id": pa.array([l[0] for l in lines], pa.int64()),
            "dataset": ["toy"] * len(lines),
            "split": ["tra"] * len(lines),
            "file_name": ["toy/tra/a.dat"] * len(lines),
            "line_no": pa.array([l[0] + 1 for l in lines], pa.int64()),
            "produced_at": pa.array(ts, pa.timestamp("us", tz="UTC")),
            "ingested_at": pa.array(ts, pa.timestamp("us", tz="UTC")),
            "line": [l[2] for l in lines],
        }
    )
    pq.write_table(t, path)


def one_shot(spark, folder):
    cat = headers.current_catalog(tables.header_files(spark, folder))
    dec = decode.decode_lines(tables.data_lines(spark, folder), cat)
    return sorted(decode.examples(dec).collect()), sorted(decode.quarantine(dec).select("line_id", "reason").collect())


def test_incremental_resumes_after_crash(spark):
    folder = tempfile.mkdtemp(prefix="inc-")
    write_tables(folder, made_up_lines())
    cat = headers.current_catalog(tables.header_files(spark, folder))
    lines = tables.data_lines(spark, folder)
    root = os.path.join(folder, "state")
    scan = incremental.IncrementalScan(spark, root, cat)
    assert scan.run(lines, max_batches=1) == 1
    pending = scan.pending_batches(lines)
    scan.run_batch(lines, pending[0], commit=False)  # stopped before its commit
    again = incremental.IncrementalScan(spark, root, cat)
    assert again.run(lines) == 2
    assert again.run(lines) == 0
    want_ex, want_q = one_shot(spark, folder)
    assert sorted(again.examples().collect()) == want_ex
    assert sorted(again.quarantine().select("line_id", "reason").collect()) == want_q
    assert again.examples().count() == again.examples().select("line_id").distinct().count()


def test_header_change_reencodes_only_changed(spark):
    folder = tempfile.mkdtemp(prefix="hdr-")
    write_tables(folder, made_up_lines(), HEADER_V1, extra_header=HEADER_V2)
    hf = tables.header_files(spark, folder)
    lines = tables.data_lines(spark, folder)
    table = incremental.DatasetTable(spark, os.path.join(folder, "state"))
    table.load(lines, headers.older_catalog(hf))
    before = {r.line_id for r in table.examples().collect()}
    assert 100 not in before
    assert table.reencode_changed(lines, headers.current_catalog(hf)) == ["toy"]
    assert table.reencode_changed(lines, headers.current_catalog(hf)) == []
    want_ex, _ = one_shot(spark, folder)
    assert sorted(table.examples().collect()) == want_ex


def test_stream_scan_exactly_once_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    rows = made_up_lines()
    write_tables(folder, rows)
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    by_day = {}
    for r in rows:
        by_day.setdefault(r[1], []).append(r)
    cat = headers.current_catalog(tables.header_files(spark, folder))
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    write_lines(os.path.join(landing, "data_lines-0.parquet"), by_day[0])
    streams.scan_stream(spark, landing, cat, out, ck).awaitTermination()
    for d in (1, 2):
        write_lines(os.path.join(landing, f"data_lines-{d}.parquet"), by_day[d])
    streams.scan_stream(spark, landing, cat, out, ck).awaitTermination()
    streams.scan_stream(spark, landing, cat, out, ck).awaitTermination()
    stored = streams.stored_lines(spark, out)
    got_ex = sorted(decode.examples(stored.filter(F.col("status") == "ok")).collect())
    got_q = sorted(decode.quarantine(stored.filter(F.col("status") == "failed")).select("line_id", "reason").collect())
    want_ex, want_q = one_shot(spark, folder)
    assert got_ex == want_ex and got_q == want_q


def test_stream_results_equal_batch_results(spark, sf001):
    from skewlearn.plans import scan as scan_jobs
    from skewlearn.plans import submissions

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert rows(streams.stream_leaderboard(spark, sf001)) == rows(submissions.leaderboard(spark, sf001))
    dec = scan_jobs.decoded(spark, sf001)
    daily = dec.filter(F.col("reason").isNull()).groupBy(
        F.to_date("produced_at").alias("day"), "dataset", "label"
    ).agg(F.count("*").alias("n"))
    assert rows(streams.stream_daily_class_counts(spark, sf001)) == rows(daily)
    hourly = dec.groupBy(F.date_trunc("hour", "ingested_at").alias("hour"), "dataset").agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("reason").isNotNull()).alias("n_failed")
    ).select("hour", "dataset", "n_lines", "n_failed", (F.col("n_failed") / F.col("n_lines")).alias("fail_rate"))
    assert rows(streams.stream_quarantine_rate(spark, sf001)) == rows(hourly)
    assert rows(streams.stream_scan_lines(spark, sf001)) == rows(scan_jobs.keel_scan(spark, sf001))


def test_lines_out_of_order_and_late_copies(spark):
    """Older lines that arrive last are stored, and a copy 40 days later changes nothing."""
    folder = tempfile.mkdtemp(prefix="order-")
    rows = made_up_lines()
    late = [(3, 42, "3,b,p"), (200, 0, "4,a,n")]
    write_tables(folder, rows + late)
    landing = os.path.join(folder, "landing", "data_lines.parquet")  # a table stored as a folder of part files
    os.makedirs(landing)
    cat = headers.current_catalog(tables.header_files(spark, folder))
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    for name, part in (("a", [r for r in rows if r[1] == 2]), ("b", [r for r in rows if r[1] < 2]), ("c", late)):
        write_lines(os.path.join(landing, f"part-{name}.parquet"), part)
        streams.scan_stream(spark, os.path.dirname(landing), cat, out, ck).awaitTermination()
    stored = streams.stored_lines(spark, out)
    assert sorted(decode.examples(stored.filter(F.col("status") == "ok")).collect()) == one_shot(spark, folder)[0]


def test_incremental_takes_later_lines_of_a_day_and_new_headers(spark):
    folder = tempfile.mkdtemp(prefix="again-")
    rows = made_up_lines()
    write_tables(folder, rows[:15])
    incremental.incremental_scan(spark, folder).count()
    write_tables(folder, rows)
    spark.catalog.clearCache()
    assert sorted(incremental.incremental_scan(spark, folder).collect()) == one_shot(spark, folder)[0]
    write_tables(folder, rows, HEADER_V1, extra_header=HEADER_V2)
    assert sorted(incremental.incremental_scan(spark, folder).collect()) == one_shot(spark, folder)[0]


def test_known_lines_are_not_shuffled(spark):
    """A batch meets the history by bucket: only the batch is exchanged."""
    folder = tempfile.mkdtemp(prefix="bucket-")
    write_tables(folder, made_up_lines())
    lines = tables.data_lines(spark, folder)
    scan = incremental.IncrementalScan(spark, os.path.join(folder, "state"), headers.current_catalog(tables.header_files(spark, folder)))
    scan.run(lines, max_batches=2)
    for setting, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")):
        spark.conf.set(setting, value)
    try:
        new = scan.deliveries.new(lines)
        plan = new._jdf.queryExecution().executedPlan().toString()
        left = {r.line_id for r in new.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    stored = plan[plan.index("SortMergeJoin") :].split("Exchange hashpartitioning(line_id")
    assert len(stored) == 2 and "Bucketed: true" in plan
    assert left == {r[0] for r in made_up_lines() if r[1] == 2 and r[0] != 7} | {102}


def deliveries_at(folder, rows):
    """Part files of made-up lines: (line_id, dataset, hours until loaded, hours since produced, line)."""
    hour = lambda h: T0 + dt.timedelta(hours=h)
    ids, datasets, loaded, age, lines = zip(*rows, strict=True)
    table = pa.table(
        {
            "line_id": pa.array(ids, pa.int64()),
            "dataset": datasets,
            "split": ["tra"] * len(rows),
            "file_name": ["a.dat"] * len(rows),
            "line_no": pa.array(ids, pa.int64()),
            "produced_at": pa.array([hour(h - a) for h, a in zip(loaded, age, strict=True)], pa.timestamp("us", tz="UTC")),
            "ingested_at": pa.array([hour(h) for h in loaded], pa.timestamp("us", tz="UTC")),
            "line": lines,
        }
    )
    os.makedirs(f"{folder}/data_lines.parquet", exist_ok=True)
    pq.write_table(table, f"{folder}/data_lines.parquet/part-{len(os.listdir(f'{folder}/data_lines.parquet'))}.parquet")


ARRIVING = [
    [(1, "toy", 50, 1, "1,a,n"), (2, "toy", 50, 1, "x,a,n"), (3, "toy", 51, 1, "3,b,p")],
    [(1, "toy", 2, 1, "1,a,n"), (4, "toy", 3, 1, "4,b,p"), (2, "toy", 60, 11, "x,a,n")],
    [(3, "toy", 70, 20, "3,b,p"), (5, "toy", 71, 60, "5,a,n"), (5, "toy", 71, 60, "5,a,n"), (6, "other", 90, 80, "1,a,n")],
]


def test_sums_follow_the_first_delivery_in_any_order(spark):
    found = []
    for order in ((0, 1, 2), (2, 1, 0)):
        folder = tempfile.mkdtemp(prefix="first-")
        write_tables(folder, made_up_lines())
        os.rename(f"{folder}/data_lines.parquet", f"{folder}/unused")
        for i in order:
            deliveries_at(folder, ARRIVING[i])
            # Each part arrives before the next run, which resumes.
            late = streams.examples_by_dataset(spark, folder, f"{folder}/state")
        rates = streams.stream_quarantine_rate(spark, folder).collect()
        found.append((sorted(map(tuple, late.collect())), sorted((r.hour, r.dataset, r.n_lines, r.n_failed) for r in rates)))
    assert found[0] == found[1]
    hour = lambda h: (T0 + dt.timedelta(hours=h))
    assert [r[1:] for r in found[0][1]] == [("toy", 1, 0), ("toy", 1, 0), ("toy", 1, 1), ("toy", 1, 0), ("toy", 1, 0), ("other", 1, 1)]
    assert [r[0].replace(tzinfo=None) for r in found[0][1]] == [hour(h) for h in (2, 3, 50, 51, 71, 90)]
    # Line 5 was produced 39 hours before line 3, which was loaded earlier.
    assert found[0][0] == [("toy", 4, 1, 3, 1, 39.0)]


def test_datasets_with_odd_names_survive_a_new_header(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    write_tables(folder, made_up_lines())
    names = F.element_at(F.array(*map(F.lit, ["a:b", "01", "x=y/z"])), (F.col("line_id") % 3 + 1).cast("int"))
    lines = tables.data_lines(spark, folder).withColumn("dataset", names)
    catalog = headers.current_catalog(tables.header_files(spark, folder))
    catalogs = [catalog.drop("dataset").crossJoin(spark.createDataFrame([("a:b", v), ("01", 1), ("x=y/z", 1)], "dataset string, v long")) for v in (1, 2)]
    old, new = (c.withColumn("header_id", F.col("v")).select(catalog.columns) for c in catalogs)
    table = incremental.DatasetTable(spark, f"{folder}/state")
    table.load(lines, old)
    assert table.reencode_changed(lines, new) == ["a:b"]
    assert sorted(table.examples().collect()) == sorted(decode.examples(decode.decode_lines(lines, new)).collect())


def test_statistics_grow_by_new_lines_only(spark):
    folder = tempfile.mkdtemp(prefix="stats-")
    write_tables(folder, made_up_lines())
    lines = tables.data_lines(spark, folder)
    catalog = headers.current_catalog(tables.header_files(spark, folder))
    whole, steps = (history.StatisticsHistory(spark, f"{folder}/{name}", catalog) for name in ("whole", "steps"))
    assert steps.by_day().count() == 0
    days = [T0.replace(hour=0, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in range(4)]
    # Line 5 is the last to come of its day.
    assert steps.take_in(lines.where((F.col("ingested_at") < F.lit(days[1])) & (F.col("line_id") != 5)))
    for day in days[1:]:
        assert steps.take_in(lines.where(F.col("ingested_at") < F.lit(day)))
    assert whole.take_in(lines) and not whole.take_in(lines) and not steps.take_in(lines)

    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows.collect())

    assert rounded(steps.by_day()) == rounded(whole.by_day())
    last = whole.by_day().where(F.col("day") == F.lit(days[2].date())).drop("day")
    assert rounded(last) == rounded(stats.column_stats(decode.examples(decode.decode_lines(lines, catalog))))


def test_a_backlog_of_small_files_is_one_micro_batch(spark):
    folder = tempfile.mkdtemp(prefix="backlog-")
    write_tables(folder, made_up_lines())
    os.rename(f"{folder}/data_lines.parquet", f"{folder}/unused")
    for part in ARRIVING:
        deliveries_at(folder, part)
    found = streams.examples_by_dataset(spark, folder, f"{folder}/state").collect()
    assert [(r.dataset, r.n_examples, r.n_redelivered) for r in found] == [("toy", 4, 3)]
    assert len(CommitLog(spark, f"{folder}/state/lines").entries()) == 1


def test_tables_of_streams_hold_results_without_diagnostics(spark):
    folder = tempfile.mkdtemp(prefix="skewlearn-lean-")
    write_tables(folder, made_up_lines())
    cat = headers.current_catalog(tables.header_files(spark, folder))
    streams.scan_stream(spark, folder, cat, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert streams.stored_lines(spark, f"{folder}/out").columns == [*scan.STORED_COLUMNS, "status"]


def test_incremental_tables_hold_results_without_diagnostics(spark):
    folder = tempfile.mkdtemp(prefix="skewlearn-lean-")
    write_tables(folder, made_up_lines())
    cat, lines = headers.current_catalog(tables.header_files(spark, folder)), tables.data_lines(spark, folder)
    scanner = incremental.IncrementalScan(spark, f"{folder}/scan", cat)
    scanner.run(lines, max_batches=1)
    table = incremental.DatasetTable(spark, f"{folder}/table")
    table.load(lines, cat)
    for stored in (scanner.log.read(), table.lines()):
        assert set(stored.columns) == {*scan.STORED_COLUMNS, "status"}


def test_a_small_batch_is_decoded_by_more_tasks_than_cores(spark):
    folder = tempfile.mkdtemp(prefix="skewlearn-spread-")
    first = made_up_lines()[0]
    write_tables(folder, [(i, *first[1:]) for i in range(500)])
    cat = headers.current_catalog(tables.header_files(spark, folder))
    streams.scan_stream(spark, folder, cat, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert streams.stored_lines(spark, f"{folder}/out").count() == 500
    files = spark.read.parquet(f"{folder}/out/data")
    assert files.select(F.input_file_name()).distinct().count() > spark.sparkContext.defaultParallelism


def test_scoring_decodes_only_the_lines_it_scores(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="skewlearn-score-")
    write_tables(folder, [(i, 0, f"{i % 10},a,{'np'[i % 10 > 4]}") for i in range(60)])
    path = f"{folder}/data_lines.parquet"
    table = pq.read_table(path)
    split = pa.array(["tst" if i % 3 == 0 else "tra" for i in range(60)])
    pq.write_table(table.set_column(table.column_names.index("split"), "split", split), path)
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, job: f"{folder}/state")
    found = streams.stream_score_lines(spark, folder, "toy").collect()
    assert sorted((r.line_id, r.prediction) for r in found) == [(i, float(i % 10 > 4)) for i in range(0, 60, 3)]
    assert sorted(r.line_id for r in streams.stored_lines(spark, f"{folder}/state/lines").collect()) == list(range(0, 60, 3))
