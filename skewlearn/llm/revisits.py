"""Resolves "not modified" captures of a web archive to the responses that they stand for.

A revisit (status 304) has no body. It stands for the latest earlier full
response of the same canonical URL, if that response has the validator that the
revisit names. The resolved capture has the old response's headers, updated by
those that a revisit may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the body or the transfer, which a revisit can't change.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "trailer", "transfer-encoding", "upgrade"]
#: Captures for which the table's time range is cut once more, on average.
SLICE = 50_000


def canonical_url(url: Column) -> Column:
    """Host in lower case without "www." and default port, path, and sorted query; no scheme, user or fragment."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i:https?:)?//([^/?#@]*@)?", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_extract(rest, r"^[^/?]*(/[^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _header(headers: Column, name: str) -> Column:
    """The first value of a header; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def _merged(old: Column, new: Column) -> Column:
    """Old headers, with the new ones in place of those of the same name where they may change."""
    allowed = F.filter(F.coalesce(new, F.array().cast("array<struct<name:string,value:string>>")), lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(old, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), allowed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Finds the response behind every revisit.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``status`` and ``headers`` (array of ``name`` and ``value``); bodies and
    other columns are not read. Status 200 is a full response, 304 a revisit;
    other captures, and those without URL or time, take no part. Of captures at
    one time, none is earlier than another; of responses at one time, that of the
    largest ``record_id`` counts as the latest. Repeated revisits give repeated rows.

    Returns for each revisit ``record_id``, ``url_key``, ``response_id``,
    ``outcome`` and the merged ``headers``. ``outcome`` is ``resolved``,
    ``changed`` (the earlier response has another validator) or ``missing`` (there
    is none); only resolved ones have headers. ETags are compared weakly; dates
    decide only where the revisit has no ETag; without either, the response is taken.

    A URL with very many captures is cut into slices of time. Each slice finds
    earlier responses within itself, and takes the last one before it from the
    short list of slices.
    """
    full = F.when(F.col("status") == 200, F.struct("record_id", F.coalesce("headers", F.array()).alias("headers")))
    rows = captures.where("status in (200, 304) and url is not null and captured_at is not null").select(
        canonical_url(F.col("url")).alias("url_key"), F.unix_micros("captured_at").alias("at"), "record_id", "status", "headers", full.alias("response")
    )
    count, first, last = rows.agg(F.count(F.lit(1)), F.min("at"), F.max("at")).first()
    width = max(1, ((last or 0) - (first or 0)) // (count // SLICE + 1) + 1)
    rows = rows.withColumn("slice", F.expr(f"(at - {first or 0}L) div {width}L"))

    earlier = Window.partitionBy("url_key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("response").isNotNull(), F.struct("at", "record_id", "response")))
    slices = rows.groupBy("url_key", "slice").agg(latest.alias("latest"))
    slices = slices.select("url_key", "slice", F.last("latest", ignorenulls=True).over(before)["response"].alias("carried"))
    found = rows.withColumn("own", latest.over(earlier)["response"]).where("status = 304")
    found = found.join(slices, ["url_key", "slice"]).withColumn("response", F.coalesce("own", "carried"))

    old, new = F.col("response.headers"), F.col("headers")
    tag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    date = lambda h: _header(h, "last-modified")
    valid = F.when(tag(new).isNotNull(), tag(new).eqNullSafe(tag(old))).when(date(new).isNotNull(), date(new).eqNullSafe(date(old))).otherwise(True)
    outcome = F.when(F.col("response").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    return found.select(
        "record_id", "url_key", F.col("response.record_id").alias("response_id"), outcome.alias("outcome"), F.when(outcome == "resolved", _merged(old, new)).alias("headers")
    )
