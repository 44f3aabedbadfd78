"""Bounded, repeatable training samples, and models fitted on them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_class(rows: DataFrame, label: str, key: str, most: dict[object, int]) -> DataFrame:
    """About ``most[value]`` rows of each value of ``label``, chosen by a hash of ``key``; all, where there are fewer."""
    steps = 1 << 30
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isin(list(most))).groupBy(label).count().collect()} if most else {}
    chance = F.lit(0)
    for value, n in counts.items():
        chance = F.when(F.col(label) == value, int(steps * min(1.0, most[value] / n))).otherwise(chance)
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < chance)


def fit(sample: DataFrame, learn: Callable[[pa.Table], object]) -> object:
    """Runs ``learn`` over the whole of a bounded ``sample`` on an executor and returns the model."""
    empty = pa.Table.from_pylist([], schema=pa.schema([(c, pa.string() if t == "string" else pa.int64()) for c, t in sample.dtypes]))

    def run(batches):
        found = list(batches)
        # Shuffled rows come in any order; sorting makes a repeated task learn the same model.
        model = learn(pa.Table.from_batches(found).sort_by("text") if found else empty)
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    rows = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(rows[0][0]) if rows else learn(empty)
