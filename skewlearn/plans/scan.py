"""Scan jobs: header catalog, decoded examples and quarantined lines.

``decode_and_store`` is the entry of every whole job: it reads the header and
line tables by their declared schemas, decodes each distinct line once, and
writes the example and quarantine tables in one pass (a table partitioned by
outcome). Downstream steps read the stored examples.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.plans.store import run_folder, write_read
from skewlearn.session import cut_lineage
from skewlearn.sources import decode, headers, tables, text_files


def catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current attribute catalog of the header files in ``sf_dir``.

    The catalog is a few hundred rows; it is parsed once and checkpointed, so
    the decoder's size check, spec and joins read it instead of re-parsing
    header text.
    """
    return cut_lineage(headers.current_catalog(tables.header_files(spark, sf_dir)))


def decoded(spark: SparkSession, sf_dir: str, current: DataFrame | None = None, where: str = "true") -> DataFrame:
    """Every distinct, non-skipped line decoded under its dataset's current header (lazy).

    ``where`` picks lines by ``dataset`` or ``split``. Copies of a line agree in
    both, so the filter reaches the scan and other lines are never shuffled.
    """
    current = catalog(spark, sf_dir) if current is None else current
    return decode.decode_lines(tables.data_lines(spark, sf_dir).where(where), current)


STORED_COLUMNS = [
    "line_id", "dataset", "split", "file_name", "line_no", "produced_at", "ingested_at",
    "header_id", "reason", "position", "label", "features",
]


@dataclass
class ScanResult:
    """Stored outcome of a decode: all decoded lines, examples and quarantine."""

    lines: DataFrame
    folder: str
    catalog: DataFrame

    @property
    def examples(self) -> DataFrame:
        return decode.examples(self.lines)

    @property
    def quarantine(self) -> DataFrame:
        return decode.quarantine(self.lines)


def decode_and_store(spark: SparkSession, sf_dir: str, job: str = "scan", where: str = "true") -> ScanResult:
    """Decode the lines of ``sf_dir`` and store examples and quarantine under a new run folder.

    One write, partitioned by ``status`` ('ok' for examples, 'failed' for
    quarantined lines), so the decode runs once for both tables.
    """
    current = catalog(spark, sf_dir)
    return _store(decoded(spark, sf_dir, current, where), current, run_folder(spark, job))


def _store(lines: DataFrame, current: DataFrame, folder: str) -> ScanResult:
    # Only the example and quarantine columns are stored; the per-position
    # diagnostics (missing marks, raw numbers, unknown tokens) stay lazy.
    dec = lines.select(*STORED_COLUMNS).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed"))
    )
    stored = write_read(dec, f"{folder}/decoded", partition_by=["status"])
    return ScanResult(stored, folder, current)


def scan_text_files(
    spark: SparkSession, header_paths: dict[str, str], data_paths: list[tuple[str, str, str]]
) -> DataFrame:
    """Examples (dataset, split, label, features) from plain header and data text files.

    ``header_paths`` names one header file per dataset, ``data_paths`` lists
    (dataset, split, path). Equal lines each give an example. Rejected lines
    are stored beside the examples with their file and reason.
    """
    current = cut_lineage(text_files.read_catalog(spark, header_paths))
    lines = decode.decode_lines(text_files.read_lines(spark, data_paths), current, deduplicate=False)
    return _store(lines, current, run_folder(spark, "scan_text_files")).examples.drop("line_id")


def attribute_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every header version parsed into one row per declared attribute."""
    return headers.attribute_catalog(tables.header_files(spark, sf_dir))


def encoding_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric codes of nominal and class values under the current headers."""
    return headers.encoding_table(catalog(spark, sf_dir))


def dataset_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature and class counts per dataset from its current header."""
    return headers.dataset_shape(catalog(spark, sf_dir))


def keel_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The example table: one row per distinct decodable line (stored, then returned)."""
    return decode_and_store(spark, sf_dir, "keel_scan").examples


def quarantine_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quarantine table: lines that fail to decode, with the first reason."""
    return decode_and_store(spark, sf_dir, "quarantine_lines").quarantine


# DuckDB statements over the input tables (registered as views by name) that
# state the header catalog and its derived tables; tests compare the jobs with them.

ATTRIBUTE_CATALOG_SQL = r"""
with raw as (
  select header_id, dataset,
         unnest(string_split(text, chr(10))) as raw_line,
         generate_subscripts(string_split(text, chr(10)), 1) as ln
  from header_files
), lines as (
  select header_id, dataset, ln,
         regexp_replace(raw_line, '^\s+|\s+$', '', 'g') as line
  from raw
), kw as (
  select *, lower(regexp_extract(line, '^(\S+)', 1)) as keyword from lines where line <> ''
), outs as (
  select header_id,
         lower(regexp_extract(arg_min(line, ln), '^\S+\s+([^\s,]+)', 1)) as out_name
  from kw where keyword = '@outputs' group by header_id
), attrs as (
  select k.header_id, k.dataset, k.line,
         cast(row_number() over (partition by k.header_id order by k.ln) - 1 as integer) as position,
         regexp_extract(k.line, '^\S+\s+([^\s{\[]+)', 1) as name,
         regexp_replace(k.line, '^\S+\s+[^\s{\[]+', '') as body,
         coalesce(nullif(o.out_name, ''), 'class') as target
  from kw k left join outs o using (header_id)
  where k.keyword = '@attribute'
)
select header_id, dataset, position, name,
       case when lower(name) = target then 'output' else 'input' end as role,
       case when regexp_matches(body, '\{.*\}') then 'nominal'
            when regexp_matches(body, '\[\s*([^,\]]*?)\s*,\s*([^\]]*?)\s*\]') then 'bounded'
            else 'unbounded' end as kind,
       case when not regexp_matches(body, '\{.*\}')
            then try_cast(regexp_extract(body, '\[\s*([^,\]]*?)\s*,\s*([^\]]*?)\s*\]', 1) as double) end as lo,
       case when not regexp_matches(body, '\{.*\}')
            then try_cast(regexp_extract(body, '\[\s*([^,\]]*?)\s*,\s*([^\]]*?)\s*\]', 2) as double) end as hi,
       case when regexp_matches(body, '\{.*\}')
            then string_split(regexp_replace(regexp_extract(body, '\{(.*)\}', 1), '\s', '', 'g'), ',') end as domain
from attrs
"""

CURRENT_CATALOG_SQL = f"""
with cat as ({ATTRIBUTE_CATALOG_SQL}),
cur as (
  select dataset, arg_max(header_id, (modified_at, header_id)) as header_id
  from header_files group by dataset
)
select cat.* from cat join cur using (dataset, header_id)
"""

ENCODING_TABLE_SQL = f"""
with cat as ({CURRENT_CATALOG_SQL}),
vals as (
  select dataset, position, role, len(domain) as k,
         unnest(domain) as value, generate_subscripts(domain, 1) - 1 as i
  from cat where kind = 'nominal'
)
select dataset, position, value,
       case when role = 'output' then cast(i as double)
            when k = 1 then 0.0
            else cast(i as double) * (1.0 / cast(k - 1 as double)) end as code
from vals
"""

DATASET_SHAPE_SQL = f"""
with cat as ({CURRENT_CATALOG_SQL})
select dataset, max(header_id) as header_id,
       cast(count(*) filter (where role = 'input') as integer) as n_features,
       cast(coalesce(max(len(domain)) filter (where role = 'output'), 0) as integer) as n_classes
from cat group by dataset
"""

# The decoder written as one DuckDB statement: distinct non-skipped lines,
# tokens paired with the current header's attributes, NULL marking a failing
# token. ``DECODED_LINES_SQL`` keeps failures; the two statements below split it.
DECODED_LINES_SQL = rf"""
with cur as ({CURRENT_CATALOG_SQL}),
spec as (
  select dataset, max(header_id) as header_id,
         list(struct_pack(role := role, kind := kind, lo := lo, hi := hi, domain := domain) order by position) as attrs,
         count(*) as n_attr,
         coalesce(max(position) filter (where role = 'output'), -1) as out_pos
  from cur group by dataset
),
lines as (
  select * from data_lines qualify row_number() over (partition by line_id order by ingested_at) = 1
),
kept as (
  select *, regexp_replace(line, '^\s+|\s+$', '', 'g') as t from lines
),
tok as (
  select k.line_id, k.dataset, k.split, k.file_name, k.line_no, s.attrs, s.n_attr, s.out_pos,
         regexp_split_to_array(k.t, '\s*,\s*') as toks
  from kept k left join spec s using (dataset)
  where k.t <> '' and not starts_with(k.t, '@')
),
dec as (
  select *,
    list_transform(range(1, coalesce(n_attr, 0) + 1), lambda i:
      case when toks[i] = '?' then -1.0
           when attrs[i].kind = 'nominal' then
             case when coalesce(list_position(attrs[i].domain, toks[i]), 0) = 0 then null
                  when attrs[i].role = 'output' then cast(list_position(attrs[i].domain, toks[i]) - 1 as double)
                  when len(attrs[i].domain) = 1 then 0.0
                  else cast(list_position(attrs[i].domain, toks[i]) - 1 as double)
                       * (1.0 / cast(len(attrs[i].domain) - 1 as double)) end
           when not regexp_full_match(toks[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') then null
           when attrs[i].kind = 'bounded' then
             case when attrs[i].hi = attrs[i].lo then 0.0
                  else (cast(toks[i] as double) - attrs[i].lo) / (attrs[i].hi - attrs[i].lo) end
           else cast(toks[i] as double) end) as vals
  from tok
),
judged as (
  select *,
    coalesce(list_position(list_transform(vals, lambda v: v is null), true), 0) - 1 as first_null
  from dec
)
select line_id, dataset, split, file_name, line_no,
       case when n_attr is null then 'no_header'
            when len(toks) < n_attr then 'too_few_fields'
            when first_null >= 0 then case when attrs[first_null + 1].kind = 'nominal'
                                           then 'unknown_value' else 'bad_number' end end as reason,
       case when n_attr is not null and len(toks) >= n_attr and first_null >= 0
            then cast(first_null as integer) end as position,
       case when out_pos >= 0 then vals[out_pos + 1] end as label,
       list_transform(list_filter(range(1, coalesce(n_attr, 0) + 1), lambda i: i <> out_pos + 1), lambda i: vals[i]) as features,
       toks, attrs, n_attr, out_pos
from judged
"""

KEEL_SCAN_SQL = f"""
select line_id, dataset, split, label, features from ({DECODED_LINES_SQL}) where reason is null
"""

QUARANTINE_LINES_SQL = f"""
select line_id, dataset, file_name, line_no, reason, position from ({DECODED_LINES_SQL}) where reason is not null
"""
