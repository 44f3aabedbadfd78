"""Tree and forest learners on example tables, and scoring with a hard majority vote.

Learners are ``pyspark.ml`` classifiers on a vector built from the ``features``
(or ``bins``) array with ``array_to_vector``; no nominal metadata is attached,
so every feature is treated as ordered. All parameters are set explicitly,
seed included.

Forest scoring defaults to a hard vote: every tree predicts a class and the
majority wins, ties to the lower class. ``spark.ml`` forests instead add up
leaf probabilities; the two rules disagree on close calls. The vote chains
each tree's own ``transform`` (JVM-side, no Python UDF) and sums the votes.
``soft_vote`` gives the other rule, and the mean class share behind it.

Learners draw samples partition by partition, so the same rows laid out
differently would give another model. Training rows are therefore brought into a
layout that depends on nothing but the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = "_vec"
SEED = 42


def settled(rows: DataFrame, per_partition: int = 50_000) -> DataFrame:
    """The same rows in an order and partitioning that follow from their values alone."""
    keys = [c for c in ("line_id", "copy") if c in rows.columns]
    if not keys:
        return rows
    parts = max(1, -(-rows.count() // per_partition))
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys)


def with_vector(df: DataFrame, array_col: str = "features") -> DataFrame:
    return df.withColumn(VECTOR, array_to_vector(F.col(array_col).cast("array<double>")))


def with_class_count(df: DataFrame, n_classes: int) -> DataFrame:
    """Marks ``label`` as having the declared number of classes.

    Learners then need no pass over the labels to count them, and a class that
    has no training row is still part of the model.
    """
    nominal = {"ml_attr": {"type": "nominal", "num_vals": max(2, n_classes)}}
    return df.withMetadata("label", nominal)


def tree_learner(impurity: str = "entropy", max_depth: int = 10, max_bins: int = 100, seed: int = SEED):
    return DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, seed=seed, predictionCol="prediction",
    )


def forest_learner(
    n_trees: int = 10,
    impurity: str = "entropy",
    max_depth: int = 12,
    max_bins: int = 32,
    subset: str = "sqrt",
    seed: int = SEED,
):
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol="label", numTrees=n_trees, impurity=impurity,
        maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy=subset, seed=seed,
        predictionCol="prediction",
    )


def fit_tree(train: DataFrame, array_col: str = "features", **params) -> DecisionTreeClassificationModel:
    return tree_learner(**params).fit(with_vector(settled(train), array_col))


def fit_forest(train: DataFrame, array_col: str = "features", **params) -> RandomForestClassificationModel:
    return forest_learner(**params).fit(with_vector(settled(train), array_col))


def predict(model, df: DataFrame, array_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Hard predictions of a single model: keep columns plus ``prediction``."""
    keep = keep or ["line_id", "label"]
    scored = model.transform(with_vector(df, array_col))
    return scored.select(*keep, F.col("prediction").cast("double"))


def hard_vote(
    forest: RandomForestClassificationModel,
    df: DataFrame,
    array_col: str = "features",
    keep: list[str] | None = None,
) -> DataFrame:
    """Majority vote of the forest's trees for two classes: ``votes_1`` and ``prediction``.

    prediction is 1.0 iff more than half of the trees predict 1.0, so a tie
    goes to the lower class 0.0.
    """
    keep = keep or ["line_id", "label"]
    cur = with_vector(df, array_col)
    vote_cols = []
    for i, tree in enumerate(forest.trees):
        col = f"_vote{i}"
        tree = tree.copy()
        tree.setFeaturesCol(VECTOR).setPredictionCol(col).setRawPredictionCol("").setProbabilityCol("")
        cur = tree.transform(cur)
        vote_cols.append(col)
    votes = sum((F.col(c) for c in vote_cols), F.lit(0.0)).cast("int")
    n = len(vote_cols)
    return cur.select(
        *keep,
        votes.alias("votes_1"),
        F.when(votes * 2 > n, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def soft_vote(forest: RandomForestClassificationModel, df: DataFrame, array_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Mean share of class 1 in the leaves that a row reaches (``score``), and 1.0 where it exceeds a half."""
    scored = forest.transform(with_vector(df, array_col))
    score = F.round(F.get(vector_to_array("probability"), F.lit(1)), 12)
    return scored.select(*(keep or ["line_id", "label"]), score.alias("score"), (score > 0.5).cast("double").alias("prediction"))


def importances(model) -> list[tuple[int, float]]:
    """(feature, importance) pairs of a fitted tree or forest."""
    vec = model.featureImportances
    return [(int(i), float(v)) for i, v in enumerate(vec.toArray())]
