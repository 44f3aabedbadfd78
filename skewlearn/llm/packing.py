"""Fixed-length training sequences with a steady mixture of sources.

Every source is a queue of documents. In each round a queue gets its share of
one window as credit. Once the credit covers a packet, the queue sends all that
it covers, and cuts a document there if need be; the rest is carried on to later
rounds (deficit round-robin). As packets are small beside a window, every window
keeps near the target mixture, and no window but the last has padding. Queues
with too little credit to send in every round take turns.

Credit only ever adds up, so the round of a token follows from the tokens before
it in its queue. Thus nothing has to be dealt out one by one. Running totals in
two levels (by part of the table, then over the parts) carry queues and deficits
from one partition to the next, and a source with most of the rows is spread
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewlearn.llm.tokens import encode_column

#: Rounds that share one running total.
ROUNDS = 1024
#: What places a piece of a document.
PIECE = ["start", "length", "sequence_id", "offset"]


def _before(value: str, *order: str, within: tuple[str, ...] = ()) -> F.Column:
    """Sum of ``value`` over the rows that stand before this one."""
    rows = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(rows), F.lit(0))


def schedule(queued: DataFrame, length: int, packet: int, targets: dict[str, float] | None = None) -> DataFrame:
    """Places documents in windows of ``length`` tokens.

    ``queued`` has ``row`` (unique; its upper bits name a part of the table, its
    order is the queue's), ``source`` and ``n_tokens`` (1 at least). Returns one
    row for each piece: ``row``, ``start`` in the document, ``length``,
    ``sequence_id`` and ``offset`` in that sequence.
    """
    total = queued.agg(F.sum("n_tokens")).first()[0] or 0
    queued = queued.withColumn("part", F.shiftright("row", 33))
    parts = queued.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    share = F.sum("n").over(Window.partitionBy("source")) / F.lit(max(total, 1))
    if targets:
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(F.try_element_at(given, F.col("source")), share)
    parts = parts.select("source", "part", _before("n", "part", within=("source",)).alias("queue_start"), (share * length).alias("credit"))
    first = F.col("queue_start") + _before("n_tokens", "row", within=("source", "part"))
    # A queue sends in every ``step``-th round from ``turn`` on, and gets the credit of the first time in advance.
    step = F.ceil(F.lit(packet) / F.col("credit"))
    parts = parts.withColumn("step", step).withColumn("turn", F.pmod(F.xxhash64("source"), F.col("step")))
    sends = F.col("step") * F.col("credit")
    last = F.col("first") + F.col("n_tokens")
    packets = (
        queued.join(parts, ["source", "part"])
        .select("row", "source", "n_tokens", "step", "turn", sends.alias("sends"), first.alias("first"))
        # The quotients are rounded, so one time more on both sides is tried; the limits alone decide.
        .select("*", F.explode(F.sequence(F.greatest(F.lit(0), F.floor(F.col("first") / F.col("sends")) - 1), F.floor(last / F.col("sends")) + 1)).alias("time"))
        .withColumn("from", F.greatest("first", F.ceil(F.col("time") * F.col("sends"))))
        .withColumn("n", F.least(last, F.ceil((F.col("time") + 1) * F.col("sends"))) - F.col("from"))
        .where("n > 0")
        .select("row", "source", (F.col("time") * F.col("step") + F.col("turn")).alias("round"), (F.col("from") - F.col("first")).alias("start"), "n", F.col("from").alias("first"))
    )
    sent = packets.groupBy("round", "source").agg(F.sum("n").alias("n"), F.min("first").alias("sent_from"))
    sent = sent.withColumn("rounds", F.expr(f"round div {ROUNDS}"))
    spans = sent.groupBy("rounds").agg(F.sum("n").alias("n")).select("rounds", _before("n", "rounds").alias("span_start"))
    sent = sent.join(spans, "rounds").select(
        "round", "source", "sent_from", (F.col("span_start") + _before("n", "round", "source", within=("rounds",))).alias("sent_at")
    )
    place = F.col("sent_at") + F.col("first") - F.col("sent_from")
    piece = F.greatest(F.col("place"), F.col("sequence_id") * length)
    return (
        packets.join(sent, ["round", "source"])
        .select("row", "start", "n", place.alias("place"))
        .select("*", F.explode(F.expr(f"sequence(place div {length}, (place + n - 1) div {length})")).alias("sequence_id"))
        .select(
            "row",
            (F.col("start") + piece - F.col("place")).alias("start"),
            (F.least(F.col("place") + F.col("n"), (F.col("sequence_id") + 1) * length) - piece).alias("length"),
            "sequence_id",
            (piece - F.col("sequence_id") * length).alias("offset"),
        )
    )


def _joined(pieces: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row and fields of each piece, those that continue the one before them in document and sequence added to it."""
    row = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
    start, length, sequence, offset = (field.to_numpy() for field in pieces.flatten().flatten())
    follows = (np.diff(row) == 0) & (np.diff(sequence) == 0) & (np.diff(start) == length[:-1]) & (np.diff(offset) == length[:-1])
    kept = np.flatnonzero(np.concatenate(([True], ~follows)))
    return row[kept], dict(zip(PIECE, (start[kept], np.add.reduceat(length, kept), sequence[kept], offset[kept]), strict=True))


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            rows = batch.slice(lo, 1000)
            taken, fields = _joined(rows.column("pieces"))
            values = [np.frombuffer(tokens.as_buffer(), f"<u{width}") for tokens in rows.column("ids")]
            ids = [values[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(taken, fields["start"], fields["length"], strict=True)]
            document = rows.select(["document", "source", "n_tokens"]).take(pa.array(taken))
            yield pa.RecordBatch.from_arrays([*document.columns, *map(pa.array, fields.values()), pa.array(ids, pa.binary())], names=[*document.schema.names, *fields, "ids"])


def pack(
    documents: DataFrame, vocabulary: str, folder: str, end: int, key: str = "doc_id", length: int = 4096, packet: int = 64, targets: dict[str, float] | None = None
) -> DataFrame:
    """Packs the tokens of all ``documents`` into sequences of ``length``.

    Uses the columns ``key``, ``text`` and ``source``; others are ignored.
    ``end`` is the id that closes each document, so a null or empty text is a
    document of one token. A null source is a queue of its own name, "". Repeated
    rows are packed as often as they occur; no rows give no sequences.
    ``targets`` maps sources to shares of a window; by default they are the
    shares of all tokens, with which all queues run dry together. The encoded
    documents are stored in ``folder``.

    Returns a row for each piece of a document: ``key``, ``source``,
    ``doc_tokens``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian, 32 bits each). Only the last sequence may be short.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("document"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    encoded = encode_column(rows, vocabulary, ["document", "source"], end=end, short=True)
    encoded.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    encoded = spark.read.parquet(folder)
    pieces = schedule(encoded.select("row", "source", "n_tokens"), length, packet, targets)
    pieces = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*PIECE))).alias("pieces"))
    width = F.octet_length("ids") / F.col("n_tokens")
    width = int(encoded.select(width).first()[0]) if encoded.take(1) else 4
    kind = documents.schema[key].dataType.simpleString()
    cut = encoded.join(pieces, "row").select("document", "source", "n_tokens", "ids", "pieces")
    cut = cut.mapInArrow(
        lambda batches: _cut(batches, width),
        f"document {kind}, source string, n_tokens long, start long, length long, sequence_id long, offset long, ids binary",
    )
    return cut.withColumnsRenamed({"document": key, "n_tokens": "doc_tokens"})
