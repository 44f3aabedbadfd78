"""Profiling jobs over the decoded data: one function per report, each taking (spark, input folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.operators import stats
from skewlearn.plans import scan
from skewlearn.sources import decode, headers, tables


def _ok(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan.decoded(spark, sf_dir).filter(F.col("reason").isNull())


def column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample variance, min and max of every encoded feature per dataset and split."""
    return stats.column_stats(decode.examples(scan.decoded(spark, sf_dir)))


def profile_train_features(spark: SparkSession, sf_dir: str, dataset: str = "contact") -> DataFrame:
    """Whole profiling job: decode (storing examples and quarantine), then summarize training features."""
    stored = scan.decode_and_store(spark, sf_dir, "profile_train_features")
    train = stored.examples.filter((F.col("dataset") == dataset) & (F.col("split") == "tra"))
    return stats.feature_summary(train)


def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing-value tokens per attribute and split over decoded lines."""
    return stats.missing_value_profile(_ok(spark, sf_dir), scan.catalog(spark, sf_dir))


def out_of_range_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw values of bounded attributes outside their declared range."""
    return stats.out_of_range_values(_ok(spark, sf_dir), scan.catalog(spark, sf_dir))


def unknown_nominal_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens in nominal positions that are not in the declared domain."""
    return stats.unknown_nominal_values(scan.decoded(spark, sf_dir))


def label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training examples with identical features and different labels."""
    return stats.label_conflicts(decode.examples(scan.decoded(spark, sf_dir)))


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files whose lines were delivered more than once."""
    return stats.duplicate_deliveries(tables.data_lines(spark, sf_dir))


def late_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files loaded more than a day after they were written."""
    return stats.late_files(tables.data_lines(spark, sf_dir))


def file_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Examples and class counts per data file, with each file's share of its dataset."""
    return stats.file_class_balance(_ok(spark, sf_dir))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Examples per dataset, split and class, with shares and the imbalance ratio."""
    return stats.class_distribution(
        decode.examples(scan.decoded(spark, sf_dir)), headers.class_values(scan.catalog(spark, sf_dir))
    )


def approx_distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values per training feature (sizes the discretizer's candidates)."""
    return stats.approx_distinct_values(decode.examples(scan.decoded(spark, sf_dir)))


def train_test_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training vs test mean and missing rate per feature."""
    return stats.train_test_drift(_ok(spark, sf_dir))


# DuckDB statements over the input tables (registered as views by name) that
# state what the plain-SQL reports return; tests compare the jobs with them.

DUPLICATE_DELIVERIES_SQL = """
select file_name,
       count(*) as n_rows,
       count(distinct line_id) as n_distinct,
       count(*) - count(distinct line_id) as n_extra
from data_lines
group by file_name
having count(*) > count(distinct line_id)
"""

LATE_FILES_SQL = """
select file_name,
       min(dataset) as dataset,
       min(produced_at) as produced_at,
       min(ingested_at) as first_ingested,
       max(ingested_at) as last_ingested,
       (epoch_us(min(ingested_at)) - epoch_us(min(produced_at))) / 3600000000.0 as lag_hours,
       count(distinct line_id) as n_lines
from data_lines
group by file_name
having (epoch_us(min(ingested_at)) - epoch_us(min(produced_at))) / 3600000000.0 > 24
"""

_EXAMPLES_CTE = f"ex as ({scan.KEEL_SCAN_SQL}), cur as ({scan.CURRENT_CATALOG_SQL})"

CLASS_DISTRIBUTION_SQL = f"""
with {_EXAMPLES_CTE},
cls as (
  select dataset, unnest(domain) as class, cast(generate_subscripts(domain, 1) - 1 as double) as idx
  from cur where role = 'output'
),
counts as (select dataset, split, label, count(*) as n from ex group by dataset, split, label),
groups as (select distinct dataset, split from counts),
declared as (
  select g.dataset, g.split, c.class, coalesce(k.n, 0) as n
  from groups g join cls c on c.dataset = g.dataset
  left join counts k on k.dataset = g.dataset and k.split = g.split and k.label = c.idx
),
all_rows as (
  select * from declared
  union all
  select dataset, split, null as class, n from counts where label = -1
),
per as (
  select dataset, split, sum(n) as total,
         max(n) filter (where class is not null) as mx, min(n) filter (where class is not null) as mn
  from all_rows group by dataset, split
)
select r.dataset, r.split, r.class, r.n, r.n / p.total as share,
       case when p.mn > 0 then p.mx / p.mn end as imbalance
from all_rows r join per p using (dataset, split)
"""

COLUMN_STATS_SQL = f"""
with {_EXAMPLES_CTE},
long as (
  select dataset, split, unnest(features) as v, generate_subscripts(features, 1) - 1 as feature from ex
)
select dataset, split, cast(feature as integer) as feature, count(v) as n, avg(v) as mean,
       coalesce(var_samp(v), 0.0) as variance, min(v) as min, max(v) as max
from long group by dataset, split, feature
"""

_TOKENS_CTE = f"""
dec as ({scan.DECODED_LINES_SQL}),
tok as (
  select d.dataset, d.split, d.line_id, d.reason, i - 1 as position, d.toks[i] as tok,
         d.attrs[i].kind as kind, d.attrs[i].role as role, d.attrs[i].lo as lo, d.attrs[i].hi as hi,
         d.attrs[i].domain as domain
  from dec d, range(1, coalesce(d.n_attr, 0) + 1) as r(i)
  where d.n_attr is not null and len(d.toks) >= d.n_attr
),
cur as ({scan.CURRENT_CATALOG_SQL})
"""

MISSING_VALUE_PROFILE_SQL = f"""
with {_TOKENS_CTE}
select t.dataset, t.split, cast(t.position as integer) as position, c.name,
       count(*) filter (where t.tok = '?') as n_missing, count(*) as n_rows,
       (count(*) filter (where t.tok = '?')) / count(*) as rate
from tok t join cur c on c.dataset = t.dataset and c.position = t.position
where t.reason is null
group by t.dataset, t.split, t.position, c.name
"""

UNKNOWN_NOMINAL_VALUES_SQL = f"""
with {_TOKENS_CTE}
select dataset, cast(position as integer) as position, tok as token, count(distinct line_id) as n_lines
from tok
where kind = 'nominal' and tok <> '?' and coalesce(list_position(domain, tok), 0) = 0
group by dataset, position, tok
"""

OUT_OF_RANGE_VALUES_SQL = rf"""
with {_TOKENS_CTE},
vals as (
  select t.dataset, t.position, c.name, t.lo, t.hi, cast(t.tok as double) as x
  from tok t join cur c on c.dataset = t.dataset and c.position = t.position
  where t.reason is null and t.kind = 'bounded' and t.role = 'input' and t.tok <> '?'
)
select dataset, cast(position as integer) as position, name,
       count(*) filter (where x < lo) as n_below, count(*) filter (where x > hi) as n_above,
       min(x) as min_value, max(x) as max_value
from vals group by dataset, position, name
having count(*) filter (where x < lo or x > hi) > 0
"""

FILE_CLASS_BALANCE_SQL = f"""
with dec as ({scan.DECODED_LINES_SQL}),
ok as (select * from dec where reason is null),
per as (
  select dataset, file_name, min(split) as split, count(*) as n,
         count(*) filter (where label = 1) as n_minority, count(*) filter (where label = -1) as n_unknown
  from ok group by dataset, file_name
)
select dataset, file_name, split, n, n_minority, n_unknown, n / sum(n) over (partition by dataset) as share_of_dataset
from per
"""

LABEL_CONFLICTS_SQL = f"""
with ex as ({scan.KEEL_SCAN_SQL})
select dataset, features, count(*) as n_rows, cast(count(distinct label) as integer) as n_labels,
       min(line_id) as min_line_id
from ex where split = 'tra' and label >= 0
group by dataset, features having count(distinct label) > 1
"""

TRAIN_TEST_DRIFT_SQL = f"""
with dec as ({scan.DECODED_LINES_SQL}),
ok as (select * from dec where reason is null),
long as (
  select o.dataset, o.split, i - 1 as feature, o.features[i] as v,
         o.toks[case when o.out_pos >= 0 and i - 1 >= o.out_pos then i + 1 else i end] = '?' as m
  from ok o, range(1, len(o.features) + 1) as r(i)
),
per as (
  select dataset, feature, split, avg(v) filter (where not m) as mean,
         avg(case when m then 1.0 else 0.0 end) as missing
  from long group by dataset, feature, split
)
select t.dataset, cast(t.feature as integer) as feature, t.mean as mean_tra, s.mean as mean_tst,
       t.missing as missing_tra, s.missing as missing_tst, s.mean - t.mean as mean_diff
from per t join per s on s.dataset = t.dataset and s.feature = t.feature
where t.split = 'tra' and s.split = 'tst'
"""
