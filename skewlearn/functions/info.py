"""Information-theory expressions over count columns and count arrays (entropy in bits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plogp_bits(n: Column, total: Column) -> Column:
    """-(n/total) * log2(n/total), and 0 for an empty cell."""
    p = n.cast("double") / total.cast("double")
    return F.when(n > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def entropy_of_counts(counts: Column) -> Column:
    """Entropy in bits of a class-count array (NULL-free, non-negative longs)."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, c: acc + c)
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda acc, c: acc
        + F.when(c > 0, -(c / total) * F.log2(c / total)).otherwise(F.lit(0.0)),
    )


def classes_present(counts: Column) -> Column:
    """Number of non-zero entries of a class-count array."""
    return F.size(F.filter(counts, lambda c: c > 0))
