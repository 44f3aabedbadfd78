"""Training shards in random order: a two-pass external shuffle in DataFrame operations.

Pass one scatters the records over buckets by a seeded hash; a bucket fits into
a task's memory whatever the size of the table. Pass two shuffles each bucket
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. Buckets stand
one behind the other, so a record's place in the whole order is its bucket's
start plus its place in the bucket, and equal ranges of that order are shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT = ("shard", "slot")


def shuffle_into_shards(
    records: DataFrame, shards: int, folder: str, seed: int = 0, bucket_bytes: int = 32 << 20, text: str = "text"
) -> DataFrame:
    """Writes ``records`` to ``folder`` in random order, dealt into ``shards`` of equal row count.

    Adds ``shard`` (from 0; row counts differ by one at most) and ``slot`` (the
    place in the shard, gapless from 0); input columns of these names are
    replaced. A hash of the whole record decides its bucket, so records that share
    an id or a text, or have none, are spread, and only those equal in every
    column meet. ``text`` is the column that makes up most of a record, of
    which ``bucket_bytes`` go to a bucket on average. Nulls, empty texts and
    repeated rows are kept as they are; no rows give an empty table. All columns
    must be of types that can be sorted.
    """
    spark = records.sparkSession
    records = records.select([c for c in records.columns if c.lower() not in OUTPUT])
    rows, size = records.agg(F.count(F.lit(1)), F.sum(F.octet_length(text) + 64)).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *records.columns), F.lit(buckets))

    behind = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        records.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(behind), F.lit(0)).alias("start"))
    )
    # Records meet in any order; sorting by a hash first makes the shuffle repeatable.
    row = F.struct(F.xxhash64(F.lit(seed + 1), *records.columns).alias("order"), F.struct(*records.columns).alias("record"))
    shuffled = (
        records.select(bucket.alias("bucket"), row.alias("row"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .join(starts, "bucket")
        .select("start", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
        .select("row.record", (F.col("start") + F.col("at")).alias("place"))
    )
    # Shard s holds the places from floor(s * rows / shards) on.
    shard = F.expr(f"((place + 1) * {shards}L - 1) div {max(rows, 1)}L")
    first = F.expr(f"shard * {rows}L div {shards}L")
    shuffled.withColumn("shard", shard).select(
        "record.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")
    ).write.parquet(folder)
    return spark.read.parquet(folder)
