"""Whole classification jobs: decode, discretize, select, resample, learn and evaluate.

Every job starts from :func:`scan.decode_and_store`, which writes the example
and quarantine tables and hands back the stored examples, so the iterative
fits (MDLP levels, mRMR, tree growing) read Parquet rather than re-decoding
text. Fits see only training rows; test rows are transformed with the fitted
cuts and selection and never influence them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewlearn.operators import discretize, metrics, models, sampling, selection
from skewlearn.plans import scan
from skewlearn.plans.store import run_folder, write_read
from skewlearn.sources import headers

KEYS = ["dataset"]
CONTACT = "contact"
MAX_BINS = 15


def _fit_rows(examples: DataFrame) -> DataFrame:
    return examples.filter((F.col("split") == "tra") & (F.col("label") >= 0))


@dataclass
class Reduced:
    """Discretized and selected examples of one run, with the fitted cuts and ranking."""

    cuts: DataFrame
    binned: DataFrame
    ranking: DataFrame
    reduced: DataFrame


def discretize_and_select(examples: DataFrame, k: int, keys: list[str] | None = None) -> Reduced:
    """Fit MDLP cuts and an mRMR ranking of ``k`` features on training rows; apply both to all rows."""
    keys = KEYS if keys is None else keys
    fit = _fit_rows(examples)
    cuts = discretize.mdlp_cuts(fit, keys, MAX_BINS)
    binned = discretize.apply_cuts(examples, cuts, keys)
    ranking = selection.mrmr_rank(_fit_rows(binned), keys, k)
    reduced = selection.select_bins(binned, ranking, keys)
    return Reduced(cuts, binned, ranking, reduced)


def _contact(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    """Contact examples, whose labels carry the class count of the header."""
    found = scan.decode_and_store(spark, sf_dir, job, f"dataset = '{CONTACT}'")
    return models.with_class_count(found.examples, class_counts(found.catalog).get(CONTACT, 0))


def class_counts(catalog: DataFrame) -> dict[str, int]:
    """Declared classes by dataset."""
    return {r["dataset"]: r["n_classes"] for r in headers.dataset_shape(catalog).collect()}


def _examples(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    return scan.decode_and_store(spark, sf_dir, job).examples


def _split(df: DataFrame, split: str) -> DataFrame:
    return df.filter((F.col("split") == split) & (F.col("label") >= 0))


# ---- discretization and selection reports -------------------------------------------


def mdlp_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MDLP cut points (at most 15 bins) of every feature of every dataset, fitted on training rows."""
    return discretize.mdlp_cuts(_fit_rows(_examples(spark, sf_dir, "mdlp_cuts")), KEYS, MAX_BINS)


def approx_mdlp_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MDLP cuts from approximate-quantile candidate thresholds (for very many distinct values)."""
    return discretize.approx_mdlp_cuts(_fit_rows(_examples(spark, sf_dir, "approx_mdlp_cuts")), KEYS, MAX_BINS)


def mdlp_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every example (training and test, label -1 included) binned by the training cuts."""
    ex = _examples(spark, sf_dir, "mdlp_apply")
    cuts = discretize.mdlp_cuts(_fit_rows(ex), KEYS, MAX_BINS)
    return discretize.apply_cuts(ex, cuts, KEYS).select("line_id", "dataset", "split", "label", "bins")


def _binned_fit(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    ex = _examples(spark, sf_dir, job)
    fit = _fit_rows(ex)
    cuts = discretize.mdlp_cuts(fit, KEYS, MAX_BINS)
    return discretize.apply_cuts(fit, cuts, KEYS)


def bin_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training examples per (dataset, feature, bin, label): the tables behind feature ranking."""
    return selection.bin_class_counts(_binned_fit(spark, sf_dir, "bin_class_counts"), KEYS)


def mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relevance I(bin; label) in bits of every discretized feature."""
    return selection.mutual_information(_binned_fit(spark, sf_dir, "mutual_information"), KEYS)


def pairwise_redundancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """I(bin f; bin g) in bits for every feature pair f < g of each dataset."""
    return selection.pairwise_redundancy(_binned_fit(spark, sf_dir, "pairwise_redundancy"), KEYS)


def mrmr_rank(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` mRMR picks per dataset, with relevance, mean redundancy and score."""
    return selection.mrmr_rank(_binned_fit(spark, sf_dir, "mrmr_rank"), KEYS, k)


def select_features(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Every example reduced to the bins of its dataset's ``k`` selected features, in feature order."""
    red = discretize_and_select(_examples(spark, sf_dir, "select_features"), k)
    return red.reduced.select("line_id", "dataset", "split", "label", "bins")


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reduced example with the smallest line_id of each dataset and split (k = 10)."""
    red = discretize_and_select(_examples(spark, sf_dir, "preview"), 10).reduced
    first = red.groupBy("dataset", "split").agg(
        F.min_by(F.struct("line_id", "label", "bins"), F.col("line_id")).alias("r")
    )
    return first.select("dataset", "split", "r.line_id", "r.label", "r.bins")


# ---- reduced tables and stage counts ----------------------------------------------------


def _contact_reduced(spark: SparkSession, sf_dir: str, job: str, k: int) -> DataFrame:
    return discretize_and_select(_contact(spark, sf_dir, job), k).reduced


def _store_with_report(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Store ``rows`` by split, and beside them a ``report``: row count and first example of each split."""
    stored = write_read(rows, f"{folder}/{name}", ["split"]).select("line_id", "split", "label", "bins")
    first = F.min_by(F.struct("line_id", "label", "bins"), "line_id").alias("first_example")
    stored.groupBy("split").agg(F.count("*").alias("n"), first).write.parquet(f"{folder}/report")
    return stored


def discretize_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: contact examples discretized and cut to the ten best mRMR features; stored by split."""
    red = _contact_reduced(spark, sf_dir, "discretize_select", 10).select("line_id", "split", "label", "bins")
    return _store_with_report(red, run_folder(spark, "discretize_select"), "reduced")


def discretize_select_rus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: as discretize_select, then undersample each split on its own; stored by split."""
    red = _contact_reduced(spark, sf_dir, "discretize_select_rus", 10).filter(F.col("label") >= 0)
    rus = sampling.undersample(red, "line_id", ["split"], one_class=True).select("line_id", "split", "label", "bins")
    return _store_with_report(rus, run_folder(spark, "discretize_select_rus"), "undersampled")


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contact example counts per split after discretizing, selecting and each resampling."""
    ex = _contact(spark, sf_dir, "stage_counts").filter(F.col("label") >= 0)
    red = discretize_and_select(ex, 10)
    stages = [
        ("discretized", red.binned),
        ("selected", red.reduced),
        ("undersampled", sampling.undersample(red.reduced, "line_id", ["split"])),
        ("oversampled_100", sampling.oversample(red.reduced, "line_id", 100, ["split"])),
        ("oversampled_115", sampling.oversample(red.reduced, "line_id", 115, ["split"])),
    ]
    parts = [df.groupBy("split").agg(F.count("*").alias("n")).withColumn("stage", F.lit(name)) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    grid = spark.createDataFrame([(name, split) for name, _ in stages for split in ("tra", "tst")], "stage string, split string")
    return grid.join(out, ["stage", "split"], "left").select("stage", "split", F.coalesce("n", F.lit(0)).alias("n"))


# ---- models ----------------------------------------------------------------------------


def _report(pred: DataFrame, with_accuracy: bool = False) -> DataFrame:
    rep = metrics.binary_report(pred)
    if with_accuracy:
        return rep.select("n00", "n01", "n10", "n11", "accuracy", "roc_auc")
    return rep.select("n00", "n01", "n10", "n11", "recall_0", "recall_1", "tpr_tnr")


def _importance_frame(spark: SparkSession, model) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.IntegerType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(models.importances(model), schema)


def train_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the contact decision tree (entropy, depth 10, 100 bins); returns its feature importances."""
    train = _split(_contact(spark, sf_dir, "train_tree"), "tra")
    return _importance_frame(spark, models.fit_tree(train, impurity="entropy", max_depth=10, max_bins=100))


def train_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the contact forest (10 trees, entropy, depth 12, 32 bins, sqrt subsets); returns importances."""
    train = _split(_contact(spark, sf_dir, "train_forest"), "tra")
    forest = models.fit_forest(train, n_trees=10, impurity="entropy", max_depth=12, max_bins=32, subset="sqrt")
    return _importance_frame(spark, forest)


def _tree_predictions(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    ex = _contact(spark, sf_dir, job)
    model = models.fit_tree(_split(ex, "tra"), impurity="entropy", max_depth=10, max_bins=100)
    return models.predict(model, _split(ex, "tst"))


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every contact test example scored by the contact tree: (line_id, label, prediction)."""
    return _tree_predictions(spark, sf_dir, "predict")


def _contact_forest(train: DataFrame):
    return models.fit_forest(train, n_trees=10, impurity="entropy", max_depth=12, max_bins=32, subset="sqrt")


def _forest_votes(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    ex = _contact(spark, sf_dir, job)
    return models.hard_vote(_contact_forest(_split(ex, "tra")), _split(ex, "tst"))


def forest_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: score contact test lines by the forest's mean class shares; every threshold with its measures.

    The scores and soft votes are stored by line. Without training rows there is no curve.
    """
    ex = _contact(spark, sf_dir, "forest_roc_curve")
    train = _split(ex, "tra")
    if train.isEmpty():
        return metrics.roc_curve(spark.createDataFrame([], "score double, label double"))
    scored = models.soft_vote(_contact_forest(train), _split(ex, "tst"))
    return metrics.roc_curve(write_read(scored, f"{run_folder(spark, 'forest_roc_curve')}/scores"))


def forest_hard_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contact test examples scored by a ten-tree forest's majority vote: (line_id, label, votes_1, prediction)."""
    return _forest_votes(spark, sf_dir, "forest_hard_vote")


def tree_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: decode contact lines, fit a tree, report test confusion counts, recalls and product."""
    return _report(_tree_predictions(spark, sf_dir, "tree_eval"))


def forest_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: decode contact lines, fit a ten-tree forest, report test counts, recalls and product."""
    return _report(_forest_votes(spark, sf_dir, "forest_eval"))


def _reduced_splits(spark: SparkSession, sf_dir: str, job: str, k: int) -> tuple[DataFrame, DataFrame]:
    ex = _contact(spark, sf_dir, job).filter(F.col("label") >= 0)
    red = discretize_and_select(ex, k).reduced.select("line_id", "split", "label", "bins")
    # Learners pass over the training rows many times; stored ones are binned once.
    red = write_read(red, f"{run_folder(spark, job)}/reduced").withMetadata("label", ex.schema["label"].metadata)
    return _split(red, "tra"), _split(red, "tst")


def select80_forest_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: 15-bin MDLP, top-80 mRMR, ten-tree entropy forest (depth 20), hard vote, report."""
    train, test = _reduced_splits(spark, sf_dir, "select80_forest_eval", 80)
    forest = models.fit_forest(train, "bins", n_trees=10, impurity="entropy", max_depth=20, max_bins=32)
    return _report(models.hard_vote(forest, test, "bins"))


def rus_tree_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: MDLP, top-160 mRMR, undersample both splits, entropy tree; accuracy and ROC area."""
    train, test = _reduced_splits(spark, sf_dir, "rus_tree_eval", 160)
    train = sampling.undersample(train, "line_id")
    test = sampling.undersample(test, "line_id")
    model = models.fit_tree(train, "bins", impurity="entropy", max_depth=10, max_bins=100)
    return _report(models.predict(model, test, "bins"), with_accuracy=True)


def ros_tree_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: MDLP, top-160 mRMR, oversample both splits to 100%, entropy tree; accuracy and ROC area."""
    train, test = _reduced_splits(spark, sf_dir, "ros_tree_eval", 160)
    train = sampling.oversample(train, "line_id", 100)
    test = sampling.oversample(test, "line_id", 100)
    model = models.fit_tree(train, "bins", impurity="entropy", max_depth=10, max_bins=100)
    return _report(models.predict(model, test, "bins", keep=["line_id", "copy", "label"]), with_accuracy=True)


def rus_forest_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: MDLP, top-80 mRMR, undersample both splits, gini forest (depth 20), hard vote, report."""
    train, test = _reduced_splits(spark, sf_dir, "rus_forest_eval", 80)
    train = sampling.undersample(train, "line_id")
    test = sampling.undersample(test, "line_id")
    forest = models.fit_forest(train, "bins", n_trees=10, impurity="gini", max_depth=20, max_bins=32)
    return _report(models.hard_vote(forest, test, "bins"))


def ros_forest_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: MDLP, top-80 mRMR, oversample both splits to 115%, gini forest (depth 20), hard vote, report."""
    train, test = _reduced_splits(spark, sf_dir, "ros_forest_eval", 80)
    train = sampling.oversample(train, "line_id", 115)
    test = sampling.oversample(test, "line_id", 115)
    forest = models.fit_forest(train, "bins", n_trees=10, impurity="gini", max_depth=20, max_bins=32)
    return _report(models.hard_vote(forest, test, "bins", keep=["line_id", "copy", "label"]))


# ---- samplers on the decoded table -------------------------------------------------------


def _two_class_train(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    ex = _split(_examples(spark, sf_dir, job), "tra")
    shape = scan.dataset_shape(spark, sf_dir).filter(F.col("n_classes") == 2).select("dataset")
    return ex.join(F.broadcast(shape), "dataset", "left_semi")


def undersample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training rows of two-class datasets after reproducible majority undersampling."""
    rows = _two_class_train(spark, sf_dir, "undersample")
    return sampling.undersample(rows, "line_id", KEYS).select("line_id", "dataset", "label")


def oversample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training rows of two-class datasets with the minority replicated to 115% of the majority."""
    rows = _two_class_train(spark, sf_dir, "oversample")
    return sampling.oversample(rows, "line_id", 115, KEYS).select(
        "line_id", F.col("copy").cast("int"), "dataset", "label"
    )


def resampled_tree_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one estimator that undersamples only while fitting, then score every contact test row.

    Returns the scored test rows (line_id, label, prediction): their count
    equals the test example count, showing that scoring drops nothing.
    """
    ex = _contact(spark, sf_dir, "resampled_tree_model")
    est = sampling.ResampledClassifier(
        models.tree_learner(impurity="entropy", max_depth=10, max_bins=100),
        sampling.Undersampler("line_id"),
    )
    model = est.fit(models.with_vector(_split(ex, "tra")))
    scored = model.transform(models.with_vector(_split(ex, "tst")))
    return scored.select("line_id", "label", F.col("prediction").cast("double"))


# DuckDB statements over the input tables (registered as views by name) for the
# two samplers; tests compare the jobs with them.

_TRAIN_TWO_CLASS_CTE = f"""
ex as ({scan.KEEL_SCAN_SQL}),
cur as ({scan.CURRENT_CATALOG_SQL}),
two as (select dataset from cur where role = 'output' and len(domain) = 2),
rows as (select line_id, dataset, label from ex join two using (dataset) where split = 'tra' and label >= 0),
counts as (
  select dataset, count(*) filter (where label = 1) as n1, count(*) filter (where label = 0) as n0
  from rows group by dataset
)
"""


def _unit_hash_sql(salt: str, expr: str) -> str:
    return f"(cast('0x' || substr(md5('{salt}:' || {expr}), 1, 8) as bigint) / 4294967296.0)"


UNDERSAMPLE_SQL = f"""
with {_TRAIN_TWO_CLASS_CTE}
select r.line_id, r.dataset, r.label
from rows r join counts c using (dataset)
where c.n1 > 0 and c.n0 > 0
  and (r.label = 1 or {_unit_hash_sql('rus', 'cast(r.line_id as varchar)')} < c.n1 / c.n0)
"""

OVERSAMPLE_SQL = f"""
with {_TRAIN_TWO_CLASS_CTE},
f as (select dataset, n1, n0, 115 / 100.0 * n0 / n1 as f from counts where n1 > 0 and n0 > 0),
reps as (
  select r.line_id, r.dataset, r.label,
         case when r.label = 1 then cast(floor(f.f) as integer)
              + case when {_unit_hash_sql('ros', 'cast(r.line_id as varchar)')} < f.f - floor(f.f) then 1 else 0 end
         else 1 end as copies
  from rows r join f using (dataset)
)
select line_id, cast(copy as integer) as copy, dataset, label from reps, range(copies) as t(copy)
"""

_CONTACT_SPLITS_CTE = f"""
ex as ({scan.KEEL_SCAN_SQL}),
rows as (select line_id, split, label from ex where dataset = 'contact' and label >= 0),
counts as (
  select split, count(*) as n, count(*) filter (where label = 1) as n1, count(*) filter (where label = 0) as n0
  from rows group by split
)
"""


def _oversampled_count_sql(percent: int) -> str:
    f = f"({percent} / 100.0 * c.n0 / c.n1)"
    return f"""
  select r.split, sum(case when r.label = 1 then cast(floor({f}) as bigint)
             + case when {_unit_hash_sql('ros', 'cast(r.line_id as varchar)')} < {f} - floor({f}) then 1 else 0 end
             else 1 end) as n
  from rows r join counts c using (split) where c.n1 > 0 and c.n0 > 0 group by r.split
"""


STAGE_COUNTS_SQL = f"""
with {_CONTACT_SPLITS_CTE}
select 'discretized' as stage, split, n from counts
union all select 'selected', split, n from counts
union all
select 'undersampled', r.split, count(*) from rows r join counts c using (split)
where c.n1 > 0 and c.n0 > 0
  and (r.label = 1 or {_unit_hash_sql('rus', 'cast(r.line_id as varchar)')} < c.n1 / c.n0)
group by r.split
union all select 'oversampled_100', split, n from ({_oversampled_count_sql(100)})
union all select 'oversampled_115', split, n from ({_oversampled_count_sql(115)})
"""
