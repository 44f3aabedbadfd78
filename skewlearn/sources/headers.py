"""Header files: the attribute catalog and the per-dataset decoding spec.

A header file declares one attribute per ``@attribute NAME TYPE`` line, in
order. ``TYPE`` is a nominal domain ``{a, b, ...}``, a bounded number
``real|integer [lo, hi]`` or an unbounded ``real|integer``. ``@outputs NAME``
names the class attribute; without it the attribute named ``class`` is the
class. Keywords are case-insensitive; nominal values keep their case and lose
all blanks.

Parsing is a narrow projection over the header table: split the text into
lines, keep ``@attribute`` lines with their order, and extract the pieces with
regular expressions. No header ever travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewlearn.functions.text import EDGE_SPACE

CATALOG_COLUMNS = [
    "header_id",
    "dataset",
    "position",
    "name",
    "role",
    "kind",
    "lo",
    "hi",
    "domain",
]


def _keyword(line):
    return F.lower(F.regexp_extract(line, r"^(\S+)", 1))


def attribute_catalog(header_files: DataFrame) -> DataFrame:
    """One row per declared attribute of every header version.

    Columns: header_id, dataset, position (0-based order of ``@attribute``
    lines), name, role ('input' or 'output'), kind ('nominal', 'bounded' or
    'unbounded'), lo and hi (bounded only), domain (nominal only).
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda l: F.regexp_replace(l, EDGE_SPACE, "")),
        lambda l: l != "",
    )
    per_file = header_files.select(
        "header_id",
        "dataset",
        F.filter(lines, lambda l: _keyword(l) == "@attribute").alias("attrs"),
        F.get(F.filter(lines, lambda l: _keyword(l) == "@outputs"), 0).alias("outputs_line"),
    ).select(
        "header_id",
        "dataset",
        "attrs",
        F.lower(F.regexp_extract("outputs_line", r"^\S+\s+([^\s,]+)", 1)).alias("out_name"),
    )
    rows = per_file.select(
        "header_id",
        "dataset",
        "out_name",
        F.posexplode("attrs").alias("position", "line"),
    )
    name = F.regexp_extract("line", r"^\S+\s+([^\s{\[]+)", 1)
    # Role: the attribute named after @outputs, else the one named "class".
    out_target = F.when(
        F.col("out_name").isNotNull() & (F.col("out_name") != ""), F.col("out_name")
    ).otherwise(F.lit("class"))
    body = F.regexp_replace("line", r"^\S+\s+[^\s{\[]+", "")
    nominal_inner = F.regexp_extract(body, r"\{(.*)\}", 1)
    has_nominal = body.rlike(r"\{.*\}")
    range_re = r"\[\s*([^,\]]*?)\s*,\s*([^\]]*?)\s*\]"
    has_range = body.rlike(range_re)
    kind = (
        F.when(has_nominal, F.lit("nominal"))
        .when(has_range, F.lit("bounded"))
        .otherwise(F.lit("unbounded"))
    )
    return rows.select(
        "header_id",
        "dataset",
        F.col("position").cast("int").alias("position"),
        name.alias("name"),
        F.when(F.lower(name) == out_target, F.lit("output")).otherwise(F.lit("input")).alias("role"),
        kind.alias("kind"),
        F.when(~has_nominal & has_range, F.regexp_extract(body, range_re, 1).try_cast("double")).alias("lo"),
        F.when(~has_nominal & has_range, F.regexp_extract(body, range_re, 2).try_cast("double")).alias("hi"),
        F.when(
            has_nominal, F.split(F.regexp_replace(nominal_inner, r"\s", ""), ",")
        ).alias("domain"),
    )


def current_header_ids(header_files: DataFrame) -> DataFrame:
    """(dataset, header_id) of each dataset's newest header version.

    Newest is the latest ``modified_at``; ties go to the larger ``header_id``.
    ``max_by`` over a struct keeps this a plain aggregation (partial on the map
    side), so no header text is shuffled.
    """
    return header_files.groupBy("dataset").agg(
        F.max_by("header_id", F.struct("modified_at", "header_id")).alias("header_id")
    )


def current_catalog(header_files: DataFrame) -> DataFrame:
    """Catalog rows of current header versions only, keyed by (dataset, position)."""
    current = current_header_ids(header_files)
    cat = attribute_catalog(header_files)
    return cat.join(current, ["dataset", "header_id"], "left_semi").select(
        "dataset", "position", "header_id", "name", "role", "kind", "lo", "hi", "domain"
    )


def encoding_table(catalog: DataFrame) -> DataFrame:
    """Numeric code of every nominal value: i * (1 / (k - 1)) for inputs (0.0 when k = 1), i for the class."""
    rows = catalog.filter(F.col("kind") == "nominal").select(
        "dataset",
        "position",
        "role",
        F.size("domain").alias("k"),
        F.posexplode("domain").alias("i", "value"),
    )
    k = F.col("k")
    i = F.col("i")
    code = (
        F.when(F.col("role") == "output", i.cast("double"))
        .when(k == 1, F.lit(0.0))
        .otherwise(i.cast("double") * (F.lit(1.0) / (k - 1).cast("double")))
    )
    return rows.select("dataset", F.col("position").cast("int"), "value", code.alias("code"))


def dataset_shape(catalog: DataFrame) -> DataFrame:
    """Per dataset: current header id, number of input attributes and declared classes."""
    return catalog.groupBy("dataset").agg(
        F.max("header_id").alias("header_id"),
        F.count_if(F.col("role") == "input").cast("int").alias("n_features"),
        F.coalesce(
            F.max(F.when(F.col("role") == "output", F.size("domain"))), F.lit(0)
        ).cast("int").alias("n_classes"),
    )


def class_values(catalog: DataFrame) -> DataFrame:
    """(dataset, class, class_index) for the declared values of each class attribute."""
    return catalog.filter(F.col("role") == "output").select(
        "dataset", F.posexplode("domain").alias("class_index", "class")
    ).select("dataset", "class", F.col("class_index").cast("double").alias("class_index"))


def decoding_spec(catalog: DataFrame) -> DataFrame:
    """One row per dataset with its ordered attribute specs, for the line decoder.

    ``attrs`` is the array of (position, role, kind, lo, hi, domain) in position
    order; ``out_pos`` is the class position or -1. The row size is bounded by
    the header width, not by the data.
    """
    attrs = catalog.groupBy("dataset").agg(
        F.max("header_id").alias("header_id"),
        F.sort_array(
            F.collect_list(F.struct("position", "role", "kind", "lo", "hi", "domain"))
        ).alias("attrs"),
    )
    return attrs.select(
        "dataset",
        "header_id",
        "attrs",
        F.size("attrs").alias("n_attr"),
        (F.array_position(F.transform("attrs", lambda a: a["role"]), "output") - 1)
        .cast("int")
        .alias("out_pos"),
    )


def catalog_entry_count(catalog: DataFrame) -> int:
    """Attributes plus nominal values in a catalog: the size measure of the decoding spec."""
    row = catalog.agg(F.sum(1 + F.coalesce(F.size("domain"), F.lit(0)))).first()
    return int(row[0] or 0)


def older_catalog(header_files: DataFrame) -> DataFrame:
    """Catalog of each dataset's second-newest header version (its newest when it has one version)."""
    w = Window.partitionBy("dataset").orderBy(F.desc("modified_at"), F.desc("header_id"))
    ranked = header_files.select("dataset", "header_id", F.row_number().over(w).alias("rn"))
    n = ranked.groupBy("dataset").agg(F.max("rn").alias("versions"))
    chosen = ranked.join(n, "dataset").filter(
        F.col("rn") == F.when(F.col("versions") >= 2, F.lit(2)).otherwise(F.lit(1))
    ).select("dataset", "header_id")
    cat = attribute_catalog(header_files)
    return cat.join(chosen, ["dataset", "header_id"], "left_semi").select(
        "dataset", "position", "header_id", "name", "role", "kind", "lo", "hi", "domain"
    )
