"""Scoring uploaded prediction files against the decoded test split.

Validation rules: exact repeated rows count once; a (submission, line) with
two or more different rows is a conflict and is dropped; a pair is kept when
its line is a test example of the submission's dataset (split 'tst', label
>= 0) and its trimmed token is a declared class value (case-sensitive), which
gives the prediction's class index. Kept pairs feed every metric.

The joins are keyed: predictions meet test examples on ``line_id`` (a shuffle
on a uniform key); submissions and class values are dimension tables that
Spark broadcasts by its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewlearn.functions.text import strip_ws
from skewlearn.operators import metrics
from skewlearn.plans import scan
from skewlearn.plans.scan import CURRENT_CATALOG_SQL, KEEL_SCAN_SQL
from skewlearn.session import cut_lineage
from skewlearn.sources import headers, tables


class SubmissionInputs:
    """The tables every submission metric needs, built lazily from one input folder."""

    def __init__(self, spark: SparkSession, sf_dir: str, preds: DataFrame | None = None):
        self.spark = spark
        self.catalog = scan.catalog(spark, sf_dir)
        self.submissions = tables.submissions(spark, sf_dir)
        self.preds = preds if preds is not None else tables.submitted_preds(spark, sf_dir)
        self.decoded = scan.decoded(spark, sf_dir, self.catalog, "split = 'tst'")
        self.class_values = headers.class_values(self.catalog)
        self._test = None

    @property
    def test_examples(self) -> DataFrame:
        """Decoded test examples (line_id, dataset, label, file_name), materialized once per job."""
        if self._test is None:
            self._test = cut_lineage(
                self.decoded.filter(
                    F.col("reason").isNull() & (F.col("split") == "tst") & (F.col("label") >= 0)
                ).select("line_id", "dataset", "label", "file_name")
            )
        return self._test

    def pairs(self) -> DataFrame:
        """(submission_id, line_id, token, n_rows) after exact repeats are counted once."""
        distinct_rows = self.preds.select("submission_id", "line_id", "predicted").distinct()
        return distinct_rows.groupBy("submission_id", "line_id").agg(
            F.count("*").alias("n_rows"), F.first("predicted").alias("token")
        )

    def kept_pairs(self) -> DataFrame:
        """Valid pairs with dataset, label, prediction and file_name."""
        single = self.pairs().filter(F.col("n_rows") == 1)
        with_ds = single.join(self.submissions.select("submission_id", "dataset"), "submission_id")
        on_test = with_ds.join(self.test_examples, ["line_id", "dataset"])
        classes = self.class_values.select(
            "dataset", F.col("class").alias("tok"), F.col("class_index").alias("prediction")
        )
        return on_test.withColumn("tok", strip_ws(F.col("token"))).join(classes, ["dataset", "tok"]).select(
            "submission_id", "line_id", "dataset", "file_name", "label", "prediction"
        )

    def class_grid(self) -> DataFrame:
        """Every (submission, label, prediction) cell of the submission's declared classes."""
        cv = self.class_values
        cells = cv.select("dataset", F.col("class_index").alias("label")).join(
            cv.select("dataset", F.col("class_index").alias("prediction")), "dataset"
        )
        return self.submissions.select("submission_id", "dataset").join(cells, "dataset").select(
            "submission_id", "label", "prediction"
        )

    def n_classes(self) -> DataFrame:
        return self.class_values.groupBy("dataset").agg(F.count("*").alias("n_classes"))


KEY = ["submission_id"]


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per submission, zero-filled counts of test examples by (actual, predicted) class."""
    si = SubmissionInputs(spark, sf_dir)
    return metrics.confusion_counts(si.kept_pairs(), KEY, si.class_grid())


def _recalls(si: SubmissionInputs) -> DataFrame:
    cm = metrics.confusion_counts(si.kept_pairs(), KEY, si.class_grid())
    return metrics.class_recall(cm, KEY)


def class_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per submission and class: correct predictions over the class's test examples."""
    return _recalls(SubmissionInputs(spark, sf_dir))


def _tpr_tnr(si: SubmissionInputs) -> DataFrame:
    two_class = si.submissions.join(si.n_classes(), "dataset").filter(F.col("n_classes") == 2)
    rec = _recalls(si).join(two_class.select("submission_id"), "submission_id", "left_semi")
    return metrics.binary_recalls(rec, KEY)


def tpr_tnr_of(si: SubmissionInputs) -> DataFrame:
    """Recall product per two-class submission from prepared inputs."""
    return _tpr_tnr(si)


def tpr_tnr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per two-class submission: recall_0, recall_1 and their product."""
    return _tpr_tnr(SubmissionInputs(spark, sf_dir))


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per submission: evaluated examples and overall accuracy."""
    si = SubmissionInputs(spark, sf_dir)
    cm = metrics.confusion_counts(si.kept_pairs(), KEY, si.class_grid())
    return metrics.accuracy(cm, KEY)


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per two-class submission: ROC area of its hard predictions."""
    return metrics.roc_auc_from_recalls(_tpr_tnr(SubmissionInputs(spark, sf_dir)), KEY)


def submission_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per submission: test examples, valid predictions, misses, conflicts, bad tokens, unknown lines."""
    si = SubmissionInputs(spark, sf_dir)
    n_test = si.test_examples.groupBy("dataset").agg(F.count("*").alias("n_test"))
    pairs = si.pairs().join(si.submissions.select("submission_id", "dataset"), "submission_id")
    known = si.test_examples.select("line_id", "dataset", F.lit(True).alias("is_test"))
    classes = si.class_values.select("dataset", F.col("class").alias("tok"), F.lit(True).alias("is_class"))
    judged = (
        pairs.join(known, ["line_id", "dataset"], "left")
        .withColumn("tok", strip_ws(F.col("token")))
        .join(classes, ["dataset", "tok"], "left")
    )
    single = F.col("n_rows") == 1
    per_sub = judged.groupBy("submission_id").agg(
        F.count_if(F.col("n_rows") > 1).alias("n_conflicts"),
        F.count_if(single & F.col("is_class").isNull()).alias("n_bad_token"),
        F.count_if(single & F.col("is_test").isNull()).alias("n_unknown_line"),
        F.count_if(single & F.col("is_test").isNotNull() & F.col("is_class").isNotNull()).alias("n_valid"),
    )
    base = si.submissions.select("submission_id", "dataset").join(n_test, "dataset", "left")
    out = base.join(per_sub, "submission_id", "left").select(
        "submission_id",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"),
        F.coalesce("n_bad_token", F.lit(0)).cast("bigint").alias("n_bad_token"),
        F.coalesce("n_unknown_line", F.lit(0)).cast("bigint").alias("n_unknown_line"),
    )
    return out.select(
        "submission_id", "n_test", "n_valid",
        (F.col("n_test") - F.col("n_valid")).alias("n_missing"),
        "n_conflicts", "n_bad_token", "n_unknown_line",
    )


def rank_teams(scores: DataFrame, submissions: DataFrame, dataset: str = "contact") -> DataFrame:
    """Best submission per team for ``dataset`` and its rank (1 + teams with a strictly higher best)."""
    rows = scores.filter(F.col("tpr_tnr").isNotNull()).join(
        submissions.filter(F.col("dataset") == dataset).select("submission_id", "team", "submitted_at"),
        "submission_id",
    )
    best = rows.groupBy("team").agg(
        F.max_by(
            F.struct("submission_id", "tpr_tnr"),
            F.struct(F.col("tpr_tnr"), -F.unix_micros("submitted_at"), -F.col("submission_id")),
        ).alias("b")
    ).select("team", F.col("b.submission_id").alias("submission_id"), F.col("b.tpr_tnr").alias("tpr_tnr"))
    # One row per team: the ranking window is over teams, not over predictions.
    return best.withColumn("rank", F.rank().over(Window.orderBy(F.desc("tpr_tnr"))).cast("int"))


def leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Teams ranked by the best recall product of their contact submissions."""
    si = SubmissionInputs(spark, sf_dir)
    return rank_teams(_tpr_tnr(si), si.submissions)


def submission_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every two-class submission in its team's upload order, with its recall product and the best so far."""
    si = SubmissionInputs(spark, sf_dir)
    rows = _tpr_tnr(si).join(si.submissions.select("submission_id", "team", "dataset", "submitted_at"), "submission_id")
    uploads = Window.partitionBy("team", "dataset").orderBy("submitted_at", "submission_id")
    so_far = uploads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "submission_id", "team", "dataset",
        F.row_number().over(uploads).alias("upload"),
        "submitted_at", "tpr_tnr",
        F.max("tpr_tnr").over(so_far).alias("best_so_far"),
    )


def recall_by_file(spark: SparkSession, sf_dir: str, dataset: str = "contact") -> DataFrame:
    """Per contact submission and test file: label-1 pairs, hits and the file's minority recall."""
    si = SubmissionInputs(spark, sf_dir)
    kept = si.kept_pairs().filter(F.col("dataset") == dataset)
    per_file = kept.groupBy("submission_id", "file_name").agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).alias("n_hit"),
    )
    return per_file.filter(F.col("n_pos") > 0).select(
        "submission_id", "file_name", "n_pos", "n_hit", (F.col("n_hit") / F.col("n_pos")).alias("recall_1")
    )


# DuckDB statements over the input tables (registered as views by name) stating
# each submission report; tests compare the jobs with them.


_KEPT_PAIRS_CTE = rf"""
ex as ({KEEL_SCAN_SQL}),
cur as ({CURRENT_CATALOG_SQL}),
cls as (
  select dataset, unnest(domain) as class, cast(generate_subscripts(domain, 1) - 1 as double) as idx
  from cur where role = 'output'
),
rows_once as (select distinct submission_id, line_id, predicted from submitted_preds),
pairs as (
  select submission_id, line_id, count(*) as n_rows, min(predicted) as token
  from rows_once group by submission_id, line_id
),
test as (select line_id, dataset, label from ex where split = 'tst' and label >= 0),
kept as (
  select p.submission_id, p.line_id, s.dataset, t.label, c.idx as prediction
  from pairs p
  join submissions s using (submission_id)
  join test t on t.line_id = p.line_id and t.dataset = s.dataset
  join cls c on c.dataset = s.dataset and c.class = regexp_replace(p.token, '^\s+|\s+$', '', 'g')
  where p.n_rows = 1
),
grid as (
  select s.submission_id, a.idx as label, b.idx as prediction
  from submissions s join cls a on a.dataset = s.dataset join cls b on b.dataset = s.dataset
),
cm as (
  select g.submission_id, g.label, g.prediction, count(k.line_id) as n
  from grid g left join kept k
    on k.submission_id = g.submission_id and k.label = g.label and k.prediction = g.prediction
  group by g.submission_id, g.label, g.prediction
),
recall as (
  select submission_id, label,
         case when sum(n) > 0 then sum(n) filter (where label = prediction) / sum(n) end as recall
  from cm group by submission_id, label
),
two as (
  select submission_id from submissions join (select dataset, count(*) as k from cls group by dataset) using (dataset)
  where k = 2
),
bin_recall as (
  select r.submission_id,
         max(recall) filter (where label = 0) as recall_0,
         max(recall) filter (where label = 1) as recall_1
  from recall r join two using (submission_id) group by r.submission_id
)
"""

CONFUSION_MATRIX_SQL = f"with {_KEPT_PAIRS_CTE} select submission_id, label, prediction, n from cm"

CLASS_RECALL_SQL = f"with {_KEPT_PAIRS_CTE} select submission_id, label, recall from recall"

TPR_TNR_SQL = f"""
with {_KEPT_PAIRS_CTE}
select submission_id, recall_0, recall_1, recall_0 * recall_1 as tpr_tnr from bin_recall
"""

ACCURACY_SQL = f"""
with {_KEPT_PAIRS_CTE}
select submission_id, sum(n) as n,
       case when sum(n) > 0 then sum(n) filter (where label = prediction) / sum(n) end as accuracy
from cm group by submission_id
"""

ROC_AUC_SQL = f"""
with {_KEPT_PAIRS_CTE}
select submission_id, (recall_0 + recall_1) / 2 as roc_auc from bin_recall
"""

LEADERBOARD_SQL = f"""
with {_KEPT_PAIRS_CTE},
scored as (
  select b.submission_id, s.team, s.submitted_at, b.recall_0 * b.recall_1 as tpr_tnr
  from bin_recall b join submissions s using (submission_id)
  where s.dataset = 'contact' and b.recall_0 is not null and b.recall_1 is not null
),
best as (
  select team, arg_max(submission_id, (tpr_tnr, -epoch_us(submitted_at), -submission_id)) as submission_id,
         max(tpr_tnr) as tpr_tnr
  from scored group by team
)
select team, submission_id, tpr_tnr, cast(rank() over (order by tpr_tnr desc) as integer) as rank from best
"""

SUBMISSION_HISTORY_SQL = f"""
with scored as ({TPR_TNR_SQL})
select submission_id, team, dataset,
       cast(row_number() over uploads as integer) as upload, submitted_at, tpr_tnr,
       max(tpr_tnr) over (uploads rows between unbounded preceding and current row) as best_so_far
from scored join submissions using (submission_id)
window uploads as (partition by team, dataset order by submitted_at, submission_id)
"""

RECALL_BY_FILE_SQL = f"""
with {_KEPT_PAIRS_CTE},
files as (select distinct line_id, file_name from data_lines)
select k.submission_id, f.file_name,
       count(*) filter (where k.label = 1) as n_pos,
       count(*) filter (where k.label = 1 and k.prediction = 1) as n_hit,
       (count(*) filter (where k.label = 1 and k.prediction = 1)) / (count(*) filter (where k.label = 1)) as recall_1
from kept k join files f using (line_id)
where k.dataset = 'contact'
group by k.submission_id, f.file_name
having count(*) filter (where k.label = 1) > 0
"""

SUBMISSION_COVERAGE_SQL = rf"""
with {_KEPT_PAIRS_CTE},
n_test as (select dataset, count(*) as n_test from test group by dataset),
judged as (
  select p.submission_id, p.n_rows,
         t.line_id is not null as is_test,
         c.class is not null as is_class
  from pairs p join submissions s using (submission_id)
  left join test t on t.line_id = p.line_id and t.dataset = s.dataset
  left join cls c on c.dataset = s.dataset and c.class = regexp_replace(p.token, '^\s+|\s+$', '', 'g')
),
per as (
  select submission_id,
         count(*) filter (where n_rows > 1) as n_conflicts,
         count(*) filter (where n_rows = 1 and not is_class) as n_bad_token,
         count(*) filter (where n_rows = 1 and not is_test) as n_unknown_line,
         count(*) filter (where n_rows = 1 and is_test and is_class) as n_valid
  from judged group by submission_id
)
select s.submission_id, coalesce(n.n_test, 0) as n_test, coalesce(p.n_valid, 0) as n_valid,
       coalesce(n.n_test, 0) - coalesce(p.n_valid, 0) as n_missing,
       coalesce(p.n_conflicts, 0) as n_conflicts, coalesce(p.n_bad_token, 0) as n_bad_token,
       coalesce(p.n_unknown_line, 0) as n_unknown_line
from submissions s left join n_test n using (dataset) left join per p using (submission_id)
"""
