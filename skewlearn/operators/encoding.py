"""Column encoders for tables whose attributes already sit in their own columns.

The line decoder applies these rules to raw text lines; the functions here
apply the same rules to any DataFrame, with bounds, domains and class values
given by the caller or taken from an attribute catalog. All are plain column
expressions (no fitted state, no Python per row).

* ``scale_range``: (x - lo) / (hi - lo) by declared bounds, unclipped; 0.0 when lo = hi.
* ``cast_unbounded``: the number as a double.
* ``encode_nominal``: value i of k becomes i * (1 / (k - 1)); 0.0 when k = 1.
* ``index_label``: class value i becomes i, in declared order.
* ``fill_missing``: the missing token ``?`` becomes -1.0 (unscaled), for every kind.
* ``assemble_examples``: the label column plus an array of feature columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlearn.functions.text import PLAIN_NUMBER, strip_ws

MISSING = "?"


def _token(c: Column | str) -> Column:
    return strip_ws(F.col(c) if isinstance(c, str) else c.cast("string"))


def _number(tok: Column) -> Column:
    return F.when(tok.rlike(PLAIN_NUMBER), tok.try_cast("double"))


def fill_missing(encoded: Column, raw: Column | str, sentinel: float = -1.0) -> Column:
    """``encoded``, or ``sentinel`` where the raw token is the missing mark."""
    return F.when(_token(raw) == MISSING, F.lit(sentinel)).otherwise(encoded)


def scale_range(raw: Column | str, lo: float, hi: float) -> Column:
    """Min-max scaling by declared bounds (not learned ones), unclipped; NULL for a bad number."""
    x = _number(_token(raw))
    scaled = F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
    return fill_missing(F.when(x.isNotNull(), scaled), raw)


def cast_unbounded(raw: Column | str) -> Column:
    """An unbounded number as a double; NULL for a bad number."""
    return fill_missing(_number(_token(raw)), raw)


def encode_nominal(raw: Column | str, domain: Sequence[str]) -> Column:
    """Evenly spaced codes in [0, 1] by declared order; NULL outside the domain."""
    tok = _token(raw)
    k = len(domain)
    idx = F.array_position(F.array(*[F.lit(v) for v in domain]), tok)
    code = F.lit(0.0) if k == 1 else (idx - 1).cast("double") * F.lit(1.0 / (k - 1))
    return fill_missing(F.when(idx > 0, code), raw)


def index_label(raw: Column | str, classes: Sequence[str]) -> Column:
    """Class index in declared order (not by frequency); -1.0 for '?'; NULL for unknown values."""
    tok = _token(raw)
    idx = F.array_position(F.array(*[F.lit(v) for v in classes]), tok)
    return fill_missing(F.when(idx > 0, (idx - 1).cast("double")), raw)


def assemble_examples(df: DataFrame, label: Column, features: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Rows of (keep..., label, features array<double>)."""
    return df.select(*keep, label.alias("label"), F.array(*[f.cast("double") for f in features]).alias("features"))


def encode_with_catalog(df: DataFrame, catalog_rows: Sequence, keep: Sequence[str] = ()) -> DataFrame:
    """Encode a table with one string column per attribute name, following catalog rows.

    ``catalog_rows`` are rows of one dataset's catalog (name, role, kind, lo,
    hi, domain), e.g. collected from :func:`skewlearn.sources.headers.current_catalog`;
    a catalog is bounded by the header width.
    """
    label = F.lit(None).cast("double")
    feats = []
    for a in sorted(catalog_rows, key=lambda r: r["position"]):
        col = F.col(a["name"])
        if a["role"] == "output":
            label = index_label(col, a["domain"])
        elif a["kind"] == "nominal":
            feats.append(encode_nominal(col, a["domain"]))
        elif a["kind"] == "bounded":
            feats.append(scale_range(col, a["lo"], a["hi"]))
        else:
            feats.append(cast_unbounded(col))
    return assemble_examples(df, label, feats, keep)
