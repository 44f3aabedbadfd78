"""Profiling operators over decoded lines and example tables.

All are grouped aggregations with map-side partial aggregation; per-feature
work uses ``posexplode`` into long form so one aggregation covers every
feature of every dataset. Shares are computed by joining to per-group totals
(a second, tiny aggregation) instead of unbounded windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlearn.session import cut_lineage


def _long_features(examples: DataFrame, *keys: str) -> DataFrame:
    return examples.select(*keys, F.posexplode("features").alias("feature", "value"))


def column_stats(examples: DataFrame) -> DataFrame:
    """Per (dataset, split, feature): count, mean, sample variance (0.0 for one row), min, max."""
    long = _long_features(examples, "dataset", "split")
    return long.groupBy("dataset", "split", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select(
        "dataset", "split", F.col("feature").cast("int"), "n", "mean", "variance", "min", "max"
    )


def feature_summary(examples: DataFrame) -> DataFrame:
    """Per feature of one table: mean, sample variance, max and min (the label excluded)."""
    long = examples.select(F.posexplode("features").alias("feature", "value"))
    return long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
    ).select(F.col("feature").cast("int"), "mean", "variance", "max", "min")


def missing_value_profile(decoded_ok: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (dataset, split, attribute position): '?' tokens among decoded lines and their rate."""
    long = decoded_ok.select("dataset", "split", F.posexplode("missing").alias("position", "miss"))
    agg = long.groupBy("dataset", "split", "position").agg(
        F.count_if("miss").alias("n_missing"), F.count("*").alias("n_rows")
    )
    names = catalog.select("dataset", "position", "name")
    return agg.join(names, ["dataset", "position"]).select(
        "dataset",
        "split",
        F.col("position").cast("int"),
        "name",
        "n_missing",
        "n_rows",
        (F.col("n_missing") / F.col("n_rows")).alias("rate"),
    )


def out_of_range_values(decoded_ok: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per bounded input attribute: raw values below lo / above hi, with the raw extremes."""
    bounded = catalog.filter((F.col("kind") == "bounded") & (F.col("role") == "input")).select(
        "dataset", "position", "name", "lo", "hi"
    )
    long = decoded_ok.select("dataset", F.posexplode("raw").alias("position", "x")).filter(
        F.col("x").isNotNull()
    )
    agg = long.join(bounded, ["dataset", "position"]).groupBy("dataset", "position", "name").agg(
        F.count_if(F.col("x") < F.col("lo")).alias("n_below"),
        F.count_if(F.col("x") > F.col("hi")).alias("n_above"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
    )
    return agg.filter((F.col("n_below") > 0) | (F.col("n_above") > 0)).select(
        "dataset", F.col("position").cast("int"), "name", "n_below", "n_above", "min_value", "max_value"
    )


def unknown_nominal_values(decoded: DataFrame) -> DataFrame:
    """Tokens outside a nominal domain, per (dataset, position, token), over lines with enough fields."""
    eligible = decoded.filter(
        F.col("reason").isNull() | F.col("reason").isin("bad_number", "unknown_value")
    )
    long = eligible.select(
        "dataset", "line_id", F.posexplode("unknown_tokens").alias("position", "token")
    ).filter(F.col("token").isNotNull())
    return long.groupBy("dataset", "position", "token").agg(
        F.count_distinct("line_id").alias("n_lines")
    ).select("dataset", F.col("position").cast("int"), "token", "n_lines")


def label_conflicts(examples: DataFrame) -> DataFrame:
    """Training rows with identical features but different labels, grouped by (dataset, features)."""
    fit = examples.filter((F.col("split") == "tra") & (F.col("label") >= 0))
    groups = fit.groupBy("dataset", "features").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("label").cast("int").alias("n_labels"),
        F.min("line_id").alias("min_line_id"),
    )
    return groups.filter(F.col("n_labels") > 1)


def duplicate_deliveries(data_lines: DataFrame) -> DataFrame:
    """Per source file with a repeated line_id: rows, distinct line_ids and extra copies."""
    per_id = data_lines.groupBy("file_name", "line_id").agg(F.count("*").alias("copies"))
    per_file = per_id.groupBy("file_name").agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    return per_file.filter(F.col("n_rows") > F.col("n_distinct")).select(
        "file_name", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_extra")
    )


def late_files(data_lines: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Source files first loaded more than ``max_lag_hours`` after they were written."""
    per_id = data_lines.groupBy("file_name", "line_id").agg(
        F.first("dataset").alias("dataset"),
        F.min("produced_at").alias("produced_at"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    per_file = per_id.groupBy("file_name").agg(
        F.first("dataset").alias("dataset"),
        F.min("produced_at").alias("produced_at"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
        F.count("*").alias("n_lines"),
    )
    lag = (F.unix_micros("first_ingested") - F.unix_micros("produced_at")) / F.lit(3.6e9)
    return per_file.select(
        "file_name", "dataset", "produced_at", "first_ingested", "last_ingested",
        lag.alias("lag_hours"), "n_lines",
    ).filter(F.col("lag_hours") > F.lit(max_lag_hours))


def file_class_balance(decoded_ok: DataFrame) -> DataFrame:
    """Per (dataset, file): examples, label-1 and label -1 counts, and the file's share of its dataset."""
    per_file = cut_lineage(
        decoded_ok.groupBy("dataset", "file_name").agg(
            F.first("split").alias("split"),
            F.count("*").alias("n"),
            F.count_if(F.col("label") == 1.0).alias("n_minority"),
            F.count_if(F.col("label") == -1.0).alias("n_unknown"),
        )
    )
    totals = per_file.groupBy("dataset").agg(F.sum("n").alias("dataset_n"))
    return per_file.join(totals, "dataset").select(
        "dataset", "file_name", "split", "n", "n_minority", "n_unknown",
        (F.col("n") / F.col("dataset_n")).alias("share_of_dataset"),
    )


def class_distribution(examples: DataFrame, class_values: DataFrame) -> DataFrame:
    """Per (dataset, split, declared class): count, share and the group's imbalance ratio.

    Declared classes with no examples get n = 0; label -1 (missing class) gets
    a row with class NULL when present. ``class_values`` is (dataset, class, class_index).
    """
    # The per-class counts are tiny and used three times: materialize them once.
    counts = cut_lineage(examples.groupBy("dataset", "split", "label").agg(F.count("*").alias("n")))
    groups = counts.select("dataset", "split").distinct()
    grid = groups.join(class_values, "dataset")
    declared = grid.join(
        counts.withColumnRenamed("label", "class_index"), ["dataset", "split", "class_index"], "left"
    ).select("dataset", "split", "class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    unknown = counts.filter(F.col("label") == -1.0).select(
        "dataset", "split", F.lit(None).cast("string").alias("class"), "n"
    )
    rows = declared.unionByName(unknown)
    per_group = rows.groupBy("dataset", "split").agg(
        F.sum("n").alias("total"),
        F.max(F.when(F.col("class").isNotNull(), F.col("n"))).alias("max_n"),
        F.min(F.when(F.col("class").isNotNull(), F.col("n"))).alias("min_n"),
    )
    return rows.join(per_group, ["dataset", "split"]).select(
        "dataset", "split", "class", "n",
        (F.col("n") / F.col("total")).alias("share"),
        F.when(F.col("min_n") > 0, F.col("max_n") / F.col("min_n")).alias("imbalance"),
    )


def approx_distinct_values(examples: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct encoded values per (dataset, feature) over training rows, from HLL sketches.

    Sketches merge across partitions (map-side partial aggregation), so a
    feature with many distinct values costs a few kilobytes, not a shuffle of
    its values. Small cardinalities are counted exactly in the sketch's
    coupon mode.
    """
    fit = examples.filter((F.col("split") == "tra") & (F.col("label") >= 0))
    long = _long_features(fit, "dataset")
    return long.groupBy("dataset", "feature").agg(
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.col("value").cast("string"), lg_config_k)
        ).alias("n_distinct")
    ).select("dataset", F.col("feature").cast("int"), "n_distinct")


def train_test_drift(decoded_ok: DataFrame) -> DataFrame:
    """Per (dataset, feature): training vs test mean (over non-missing values) and missing rate."""
    long = decoded_ok.select(
        "dataset", "split",
        F.posexplode(F.arrays_zip(F.col("features").alias("v"), F.col("feature_missing").alias("m"))).alias("feature", "z"),
    )
    per_split = cut_lineage(
        long.groupBy("dataset", "feature", "split").agg(
            F.avg(F.when(~F.col("z.m"), F.col("z.v"))).alias("mean"),
            F.avg(F.col("z.m").cast("double")).alias("missing"),
        )
    )
    tra = per_split.filter(F.col("split") == "tra").select(
        "dataset", "feature", F.col("mean").alias("mean_tra"), F.col("missing").alias("missing_tra")
    )
    tst = per_split.filter(F.col("split") == "tst").select(
        "dataset", "feature", F.col("mean").alias("mean_tst"), F.col("missing").alias("missing_tst")
    )
    return tra.join(tst, ["dataset", "feature"]).select(
        "dataset", F.col("feature").cast("int"), "mean_tra", "mean_tst", "missing_tra", "missing_tst",
        (F.col("mean_tst") - F.col("mean_tra")).alias("mean_diff"),
    )
