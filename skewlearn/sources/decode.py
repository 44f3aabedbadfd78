"""Decode raw data lines into labeled numeric examples.

A data line holds one comma-separated token per declared attribute (class
included; extra trailing fields are ignored). Per token, by the attribute at
its position in the dataset's current header:

* ``?`` is missing and becomes -1.0 (the class too);
* a bounded number becomes ``(x - lo) / (hi - lo)``, unclipped, 0.0 when lo = hi;
* an unbounded number stays as it is;
* a nominal input value i of k becomes ``i * (1 / (k - 1))`` (0.0 when k = 1);
* the class value becomes its index in declared order.

Lines that are blank or start with ``@`` (after trimming) are skipped. A line
fails with fewer tokens than attributes ('too_few_fields'), a token that is
not a plain decimal in a numeric position ('bad_number') or a value outside a
nominal domain ('unknown_value'); the first failing position is reported.
Lines of a dataset without a header fail as 'no_header'.

Plan shape: repeated deliveries are removed by ``line_id`` (one shuffle on a
uniform key), then joined with the per-dataset decoding spec and decoded by a
single projection of array higher-order functions. The spec is one row per
dataset, bounded by the header width, and is broadcast after a size check.
Tokens are split once per line and paired with the specs by ``zip_with``; one
lambda pass computes the encoded values (NULL marks a failing token), and
cheap separate passes give the missing marks, raw numbers and unknown tokens
that only some jobs read (Catalyst prunes the others). A catalog above the limit switches to a long-form decode
(tokens joined to attributes on (dataset, position), then regrouped by line),
which ships no spec to executors at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlearn.functions.text import PLAIN_NUMBER
from skewlearn.sources.headers import catalog_entry_count, decoding_spec

# Largest catalog (attributes plus nominal values) shipped to executors as a
# broadcast; larger catalogs use the long-form join decode.
BROADCAST_SPEC_LIMIT = 2_000_000

# What the regex class of white space holds.
SPACE = " \t\n\x0b\f\r"

LINE_COLUMNS = [
    "line_id",
    "dataset",
    "split",
    "file_name",
    "line_no",
    "produced_at",
    "ingested_at",
]


def _tokens(line: Column) -> Column:
    """Comma-separated tokens with surrounding white space removed."""
    line = F.btrim(line, F.lit(SPACE))
    # Most lines hold no white space inside, and a search for a regex costs more than the rest of the split.
    spaced = reduce(lambda a, b: a | b, [line.contains(c) for c in SPACE])
    return F.split(F.when(spaced, F.regexp_replace(line, r"\s*,\s*", ",")).otherwise(line), ",")


def skip_line(line: Column) -> Column:
    """True for lines a decoder skips: blank, or a header line starting with '@'."""
    return line.rlike(r"^\s*(@|\z)")


def distinct_lines(data_lines: DataFrame) -> DataFrame:
    """Non-skipped lines, one row per line_id.

    De-duplicating by ``line_id`` (not by whole rows) also collapses a line
    delivered again later, whose load time differs from the first delivery.
    """
    return data_lines.filter(~skip_line(F.col("line"))).dropDuplicates(["line_id"])


def _scale(kind: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """What a number is reduced by and then divided by; the divisor is NULL for nominal values and one-point ranges."""
    bounded = kind == "bounded"
    base = F.when(bounded, lo).otherwise(F.lit(0.0))
    span = F.when(bounded, F.when(hi != lo, hi - lo)).when(kind != "nominal", F.lit(1.0))
    return base, span


def _token_value(tok: Column, role: Column, kind: Column, base: Column, span: Column, domain: Column) -> Column:
    """Encoded value of one token; NULL when the token fails (or is absent)."""
    idx = F.array_position(domain, tok)
    k = F.size(domain)
    nominal_code = (
        F.when(idx == 0, F.lit(None).cast("double"))
        .when(role == "output", (idx - 1).cast("double"))
        .when(k == 1, F.lit(0.0))
        .otherwise((idx - 1).cast("double") * (F.lit(1.0) / (k - 1).cast("double")))
    )
    # Most tokens are numbers. They come first and read as few fields of the attribute as
    # possible, since each read costs about as much as the arithmetic.
    return (
        F.when(span.isNotNull() & tok.rlike(PLAIN_NUMBER), (tok.try_cast("double") - base) / span)
        .when(tok == F.lit("?"), F.lit(-1.0))
        .when(kind == "nominal", nominal_code)
        .when(span.isNull() & tok.rlike(PLAIN_NUMBER), F.lit(0.0))
    )


def _token_raw(tok: Column, kind: Column) -> Column:
    """The token's number for numeric attributes (NULL for '?', nominal or unparseable)."""
    return F.when((kind != "nominal") & tok.rlike(PLAIN_NUMBER), tok.try_cast("double"))


def _token_unknown(tok: Column, kind: Column, domain: Column) -> Column:
    """The token when it is a nominal value outside the declared domain, else NULL."""
    return F.when(
        (kind == "nominal") & (tok != F.lit("?")) & (F.array_position(domain, tok) == 0), tok
    )


def _finish(df: DataFrame) -> DataFrame:
    """From per-position ``vals``/``miss``/``raw``/``bad`` arrays to label, features and failures.

    A value is NULL exactly when its token fails, so the first failure is the
    first NULL; its attribute kind tells a bad number from an unknown value.
    Each output is a separate array pass, and Catalyst drops the passes a job
    does not read.
    """
    out_pos = F.col("out_pos")
    n_attr = F.col("n_attr")
    enough = F.col("n_tokens") >= n_attr
    first_null = (F.array_position(F.transform("vals", lambda v: v.isNull()), True) - 1).cast("int")
    fail_kind = F.get(F.col("kinds"), first_null)
    reason = (
        F.when(n_attr.isNull(), F.lit("no_header"))
        .when(~enough, F.lit("too_few_fields"))
        .when(first_null >= 0, F.when(fail_kind == "nominal", F.lit("unknown_value")).otherwise(F.lit("bad_number")))
    )
    position = F.when(n_attr.isNotNull() & enough & (first_null >= 0), first_null)
    ok = reason.isNull()

    def inputs(arr: str) -> Column:
        # Drop the class position: slices before and after it (no lambda needed).
        before = F.slice(F.col(arr), 1, F.greatest(out_pos, F.lit(0)))
        after = F.slice(F.col(arr), out_pos + 2, F.greatest(n_attr - out_pos - 1, F.lit(0)))
        return F.when(out_pos >= 0, F.concat(before, after)).otherwise(F.col(arr))

    staged = df.select(
        *LINE_COLUMNS, "header_id", "out_pos", "n_attr", "vals", "miss", "raw", "bad",
        reason.alias("reason"),
        position.cast("int").alias("position"),
    )
    ok = F.col("reason").isNull()
    return staged.select(
        *LINE_COLUMNS,
        "header_id",
        "reason",
        "position",
        F.when(ok & (out_pos >= 0), F.get(F.col("vals"), out_pos)).alias("label"),
        F.when(ok, inputs("vals")).alias("features"),
        inputs("miss").alias("feature_missing"),
        F.col("miss").alias("missing"),
        F.col("raw").alias("raw"),
        F.col("bad").alias("unknown_tokens"),
        "out_pos",
    )


def _decode_broadcast(lines: DataFrame, spec: DataFrame) -> DataFrame:
    """Decode by pairing each line's tokens with its dataset's broadcast attribute specs."""
    # Tokens are computed once per line and paired with the attribute specs by
    # position (zip_with pads the shorter side with NULL; extra tokens are cut).
    tokenized = lines.select(*LINE_COLUMNS, _tokens(F.col("line")).alias("toks"))

    def scaled(a: Column) -> Column:
        base, span = _scale(a["kind"], a["lo"], a["hi"])
        return F.struct(span.alias("span"), base.alias("base"), *(a[c].alias(c) for c in ("kind", "role", "domain")))

    # What depends on the attribute alone is computed once per dataset, not once per line.
    spec = spec.select("*", F.transform("attrs", scaled).alias("scales"), F.col("attrs.kind").alias("kinds"))
    joined = tokenized.join(F.broadcast(spec), "dataset", "left").select(
        *LINE_COLUMNS, "header_id", "n_attr", "out_pos", "attrs", "scales", "kinds",
        F.size("toks").alias("n_tokens"),
        F.slice("toks", 1, F.coalesce(F.col("n_attr"), F.lit(0))).alias("toks"),
    )
    # Exploding one array of values keeps them computed once a line: filters on what
    # follows from them would otherwise be pushed below and compute them again.
    values = F.zip_with("toks", "scales", lambda t, a: _token_value(t, a["role"], a["kind"], a["base"], a["span"], a["domain"]))
    joined = joined.select("*", F.explode(F.array(values)).alias("vals"))
    decoded = joined.select(
        *LINE_COLUMNS, "header_id", "n_attr", "out_pos", "n_tokens",
        "kinds",
        "vals",
        F.transform("toks", lambda t: t == F.lit("?")).alias("miss"),
        F.zip_with("toks", "attrs", lambda t, a: _token_raw(t, a["kind"])).alias("raw"),
        F.zip_with("toks", "attrs", lambda t, a: _token_unknown(t, a["kind"], a["domain"])).alias("bad"),
    )
    return _finish(decoded)


def _decode_long(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode without broadcasting the catalog: join tokens to attributes on (dataset, position).

    Only the per-dataset counts (three numbers per dataset) are broadcast.
    Tokens past the attribute count are never exploded; a line with too few
    tokens fails before its values matter.
    """
    spec = catalog.groupBy("dataset").agg(
        F.max("header_id").alias("header_id"),
        F.count("*").cast("int").alias("n_attr"),
        F.coalesce(F.max(F.when(F.col("role") == "output", F.col("position"))), F.lit(-1))
        .cast("int")
        .alias("out_pos"),
    )
    base = lines.join(F.broadcast(spec), "dataset", "left").select(
        *LINE_COLUMNS, "line", "header_id", "n_attr", "out_pos",
        F.size(_tokens(F.col("line"))).alias("n_tokens"),
    )
    toks = base.filter(F.col("n_tokens") >= F.col("n_attr")).select(
        "line_id", "dataset", F.posexplode(F.slice(_tokens(F.col("line")), 1, F.col("n_attr"))).alias("position", "tok")
    )
    attrs = catalog.select("dataset", "position", "role", "kind", "lo", "hi", "domain")
    tok, a = F.col("tok"), F.col
    per_token = toks.join(attrs, ["dataset", "position"]).select(
        "line_id",
        "position",
        F.struct(
            F.col("kind").alias("kind"),
            _token_value(tok, a("role"), a("kind"), *_scale(a("kind"), a("lo"), a("hi")), a("domain")).alias("v"),
            (tok == F.lit("?")).alias("m"),
            _token_raw(tok, a("kind")).alias("x"),
            _token_unknown(tok, a("kind"), a("domain")).alias("b"),
        ).alias("d"),
    )
    regrouped = per_token.groupBy("line_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "d"))), lambda e: e["d"]).alias("dec")
    )
    out = base.drop("line").join(regrouped, "line_id", "left").select(
        *LINE_COLUMNS, "header_id", "n_attr", "out_pos", "n_tokens",
        F.coalesce(F.col("dec.kind"), F.array().cast("array<string>")).alias("kinds"),
        F.coalesce(F.col("dec.v"), F.array().cast("array<double>")).alias("vals"),
        F.coalesce(F.col("dec.m"), F.array().cast("array<boolean>")).alias("miss"),
        F.coalesce(F.col("dec.x"), F.array().cast("array<double>")).alias("raw"),
        F.coalesce(F.col("dec.b"), F.array().cast("array<string>")).alias("bad"),
    )
    return _finish(out)


def decode_lines(
    data_lines: DataFrame,
    catalog: DataFrame,
    *,
    broadcast_limit: int = BROADCAST_SPEC_LIMIT,
    deduplicate: bool = True,
) -> DataFrame:
    """Decode every non-skipped line once, with failure details.

    Returns one row per distinct ``line_id`` with the line's metadata, the
    header used, ``reason``/``position`` (NULL when the line decodes), ``label``,
    ``features`` (inputs in position order) with ``feature_missing`` (whether
    each came from ``?``), and per attribute position ``missing``, ``raw`` (the
    parsed number) and ``unknown_tokens`` (the token when it is outside a
    nominal domain).
    """
    lines = distinct_lines(data_lines) if deduplicate else data_lines.filter(~skip_line(F.col("line")))
    if catalog_entry_count(catalog) <= broadcast_limit:
        return _decode_broadcast(lines, decoding_spec(catalog))
    return _decode_long(lines, catalog)


def examples(decoded: DataFrame) -> DataFrame:
    """Decoded lines as the example table: line_id, dataset, split, label, features."""
    return decoded.filter(F.col("reason").isNull()).select(
        "line_id", "dataset", "split", "label", "features"
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Lines that failed to decode, with the first reason and its attribute position."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "line_id", "dataset", "file_name", "line_no", "reason", "position"
    )
