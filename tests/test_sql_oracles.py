"""Jobs compared with their DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest

from skewlearn.plans import catalog_table, profile, scan, submissions, workflows
from skewlearn.streaming import history, streams

TABLES = ["header_files", "data_lines", "submissions", "submitted_preds"]


@pytest.fixture(scope="module")
def con(sf01):
    c = duckdb.connect()
    c.execute("set timezone = 'UTC'")
    for t in TABLES:
        c.execute(f"create view {t} as select * from read_parquet('{sf01}/{t}.parquet')")
    return c


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


@pytest.mark.parametrize(
    "job,sql",
    [
        (profile.duplicate_deliveries, profile.DUPLICATE_DELIVERIES_SQL),
        (profile.late_files, profile.LATE_FILES_SQL),
        (scan.attribute_catalog, scan.ATTRIBUTE_CATALOG_SQL),
        (scan.encoding_table, scan.ENCODING_TABLE_SQL),
        (scan.dataset_shape, scan.DATASET_SHAPE_SQL),
    ],
)
def test_job_matches_sql(spark, sf01, con, job, sql):
    got = job(spark, sf01)
    want = con.execute(sql).fetchall()
    assert rows(got.collect()) == rows(want)


@pytest.mark.parametrize(
    "job,sql",
    [
        (scan.keel_scan, scan.KEEL_SCAN_SQL),
        (scan.quarantine_lines, scan.QUARANTINE_LINES_SQL),
        (streams.stream_examples_by_dataset, streams.EXAMPLES_BY_DATASET_SQL),
    ],
)
def test_scan_matches_sql(spark, sf01, con, job, sql):
    got = rows(job(spark, sf01).collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want





@pytest.mark.parametrize(
    "job,sql",
    [
        (profile.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
        (profile.column_stats, profile.COLUMN_STATS_SQL),
        (profile.missing_value_profile, profile.MISSING_VALUE_PROFILE_SQL),
        (profile.unknown_nominal_values, profile.UNKNOWN_NOMINAL_VALUES_SQL),
        (profile.out_of_range_values, profile.OUT_OF_RANGE_VALUES_SQL),
        (profile.file_class_balance, profile.FILE_CLASS_BALANCE_SQL),
        (profile.label_conflicts, profile.LABEL_CONFLICTS_SQL),
        (submissions.confusion_matrix, submissions.CONFUSION_MATRIX_SQL),
        (submissions.class_recall, submissions.CLASS_RECALL_SQL),
        (submissions.tpr_tnr, submissions.TPR_TNR_SQL),
        (submissions.accuracy, submissions.ACCURACY_SQL),
        (submissions.roc_auc, submissions.ROC_AUC_SQL),
        (submissions.leaderboard, submissions.LEADERBOARD_SQL),
        (submissions.recall_by_file, submissions.RECALL_BY_FILE_SQL),
        (submissions.submission_history, submissions.SUBMISSION_HISTORY_SQL),
        (submissions.submission_coverage, submissions.SUBMISSION_COVERAGE_SQL),
        (workflows.undersample, workflows.UNDERSAMPLE_SQL),
        (workflows.oversample, workflows.OVERSAMPLE_SQL),
        (workflows.stage_counts, workflows.STAGE_COUNTS_SQL),
        (profile.train_test_drift, profile.TRAIN_TEST_DRIFT_SQL),
        (catalog_table.current_headers, catalog_table.CURRENT_HEADERS_SQL),
    ],
)
def test_report_matches_sql(spark, sf01, con, job, sql):
    got = rows(job(spark, sf01).collect())
    want = rows(con.execute(sql).fetchall())
    assert got == want


def test_approx_distinct_within_bounds(spark, sf01, con):
    exact_sql = f"""
    with ex as ({scan.KEEL_SCAN_SQL}),
    long as (select dataset, unnest(features) as v, generate_subscripts(features, 1) - 1 as feature
             from ex where split = 'tra' and label >= 0)
    select dataset, feature, count(distinct v) from long group by dataset, feature
    """
    exact = {(d, f): n for d, f, n in con.execute(exact_sql).fetchall()}
    got = {(r.dataset, r.feature): r.n_distinct for r in profile.approx_distinct_values(spark, sf01).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_statistics_by_day_match_sql(spark, sf01, con):
    got = rows(history.column_stats_history(spark, sf01).collect())
    want = rows(con.execute(history.COLUMN_STATS_HISTORY_SQL).fetchall())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(r[5:] == pytest.approx(w[5:], rel=1e-8, abs=1e-12) for r, w in zip(got, want, strict=True))
