"""Portable, seedable row hashes.

``unit_hash(salt, id)`` reads the first 8 hex digits of md5("salt:id") as an
unsigned 32-bit integer and divides it by 2^32, giving a value in [0, 1) that
any engine with md5 can reproduce. Samplers use it instead of ``rand()`` so a
result never depends on partitioning, retries or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(salt: str, row_id: Column) -> Column:
    """First 8 hex digits of md5(salt || ':' || row_id) as a bigint in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(salt: str, row_id: Column) -> Column:
    """``hash32`` scaled to [0, 1) as a double."""
    return hash32(salt, row_id).cast("double") / F.lit(TWO_POW_32)
