"""Cleaning, profiling and class-balance jobs over the association export.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``associations``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.functions.missing import is_missing
from assocflow.operators import profile
from assocflow.operators.clean import (
    complete,
    distinct_rows,
    drop_incomplete,
    select_fields,
    strict_clean,
)
from assocflow.operators.split import split_class_report, split_column, subsample, three_way_column
from assocflow.plans.preparation import associations, cleaned
from assocflow.reporting import report
from assocflow.schema import KEY, LABEL, ROW_ID, SELECTED_FIELDS
from assocflow.workdir import cut_lineage, store

_FIELDS = ", ".join(SELECTED_FIELDS)
_REQUIRED_SQL = (
    "initial_sample_size IS NOT NULL AND or_or_beta IS NOT NULL AND ci_95_text IS NOT NULL "
    "AND context IS NOT NULL AND intergenic IS NOT NULL AND snp_id_current IS NOT NULL"
)
CLEANED_ROWS_SQL = f"""
SELECT min(association_id) AS row_id, {_FIELDS}
FROM associations WHERE {_REQUIRED_SQL}
GROUP BY {_FIELDS}
"""


def _missing_sql(name: str, kind: str) -> str:
    if kind == "text":
        return (
            f"({name} IS NULL OR {name} = '' OR contains({name}, 'Unknown') OR contains({name}, 'N/A') "
            f"OR lower(trim({name})) = 'nan')"
        )
    if kind == "double":
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


_KINDS = {
    "initial_sample_size": "text",
    "snps": "text",
    "p_value": "double",
    "pvalue_mlog": "double",
    "or_or_beta": "double",
    "ci_95_text": "text",
    "risk_allele_frequency": "text",
    "context": "text",
    "intergenic": "int",
    "snp_id_current": "text",
    "disease_trait": "text",
}
_MISSING_COUNTS_SQL = ", ".join(
    f"CAST(count_if({_missing_sql(c, _KINDS[c])}) AS BIGINT) AS {c}" for c in SELECTED_FIELDS
)

SELECT_FIELDS_SQL = f"SELECT association_id, {_FIELDS} FROM associations"
NUMERIC_COLUMNS_SQL = "SELECT association_id, p_value, pvalue_mlog, or_or_beta, intergenic FROM associations"
CATEGORICAL_COLUMNS_SQL = (
    "SELECT association_id, initial_sample_size, snps, ci_95_text, risk_allele_frequency, context, "
    "snp_id_current, disease_trait FROM associations"
)
MISSING_FLAG_SQL = "SELECT association_id, " + ", ".join(
    f"{_missing_sql(c, _KINDS[c])} AS {c}" for c in SELECTED_FIELDS
) + " FROM associations"
MISSING_PROFILE_SQL = f"SELECT {_MISSING_COUNTS_SQL} FROM associations"
MISSING_PROFILE_CLEANED_SQL = f"SELECT {_MISSING_COUNTS_SQL} FROM associations WHERE {_REQUIRED_SQL}"
MISSING_PROFILE_LONG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS field, CAST(count_if({_missing_sql(c, _KINDS[c])}) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS total_rows, count_if({_missing_sql(c, _KINDS[c])}) / count(*) AS missing_share FROM associations"
    for i, c in enumerate(SELECTED_FIELDS, start=1)
) + ")"
DROP_INCOMPLETE_SQL = f"SELECT association_id, {_FIELDS} FROM associations WHERE {_REQUIRED_SQL}"
DISTINCT_ROWS_SQL = f"SELECT min(association_id) AS row_id, {_FIELDS} FROM associations GROUP BY {_FIELDS}"
ASSOCIATION_CLEANING_SQL = CLEANED_ROWS_SQL
ROW_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count_if({_REQUIRED_SQL}) AS BIGINT) AS complete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({CLEANED_ROWS_SQL})) AS distinct_rows
FROM associations
"""
CLASS_COUNTS_SQL = f"SELECT disease_trait, CAST(count(*) AS BIGINT) AS count FROM ({CLEANED_ROWS_SQL}) GROUP BY disease_trait"
CLASS_CARDINALITY_SQL = f"SELECT CAST(count(*) AS BIGINT) AS classes FROM ({CLASS_COUNTS_SQL})"
CLASS_SHARE_SQL = """
SELECT disease_trait, CAST(count(*) AS BIGINT) AS count,
       count(*) / (SELECT count(*) FROM associations) * 100 AS percentage
FROM associations GROUP BY disease_trait
"""
TRAIT_SHARE_REPORT_SQL = f"""
WITH c AS ({CLEANED_ROWS_SQL})
SELECT disease_trait, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM c) * 100 AS percentage
FROM c GROUP BY disease_trait
"""
ELIGIBLE_TRAITS_SQL = f"""
SELECT disease_trait, CAST(count(*) AS BIGINT) AS count FROM ({CLEANED_ROWS_SQL})
WHERE disease_trait IS NOT NULL GROUP BY disease_trait HAVING count(*) >= 6
"""
STRICT_CLEAN_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE NOT (" + " OR ".join(
    _missing_sql(c, _KINDS[c]) for c in SELECTED_FIELDS
) + ")"
PREVIEW_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) ORDER BY row_id LIMIT 20"
_UNIT_HASH = "('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296.0"
TRAIN_TEST_SPLIT_SQL = (
    f"SELECT row_id, CASE WHEN {_UNIT_HASH.format(text=chr(39) + '42:' + chr(39) + ' || CAST(row_id AS VARCHAR)')} < 0.2 "
    f"THEN 'test' ELSE 'train' END AS split FROM ({CLEANED_ROWS_SQL})"
)
VALIDATION_SPLIT_SQL = (
    f"SELECT row_id, CASE WHEN {_UNIT_HASH.format(text=chr(39) + '42:' + chr(39) + ' || CAST(row_id AS VARCHAR)')} < 0.2 THEN 'test' "
    f"WHEN {_UNIT_HASH.format(text=chr(39) + 'val:42:' + chr(39) + ' || CAST(row_id AS VARCHAR)')} < 0.2 THEN 'validation' "
    f"ELSE 'fit' END AS split FROM ({CLEANED_ROWS_SQL})"
)
SUBSAMPLE_SQL = (
    f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE "
    f"{_UNIT_HASH.format(text=chr(39) + 'sub:42:' + chr(39) + ' || CAST(row_id AS VARCHAR)')} < 0.1"
)
SPLIT_CLASS_REPORT_SQL = f"""
WITH s AS (
  SELECT disease_trait, {_UNIT_HASH.format(text="'42:' || CAST(row_id AS VARCHAR)")} < 0.2 AS is_test
  FROM ({CLEANED_ROWS_SQL}))
SELECT disease_trait, CAST(count_if(NOT is_test) AS BIGINT) AS train_rows, CAST(count_if(is_test) AS BIGINT) AS test_rows,
       count_if(is_test) / count(*) AS test_share
FROM s GROUP BY disease_trait
"""


def select_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """association_id and the eleven modelling fields, every raw row."""
    return select_fields(associations(spark, folder))


def numeric_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """association_id and the selected fields whose type is numeric."""
    return profile.project_role(select_fields(associations(spark, folder)), "numeric")


def categorical_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """association_id and the selected fields whose type is text or boolean."""
    return profile.project_role(select_fields(associations(spark, folder)), "categorical")


def schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and role of every column of the export."""
    return profile.schema_report(spark, associations(spark, folder))


def missing_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per row and selected field: is the value missing under the project's rule?"""
    return profile.missing_flag_table(associations(spark, folder))


def missing_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per selected field over the raw rows."""
    return profile.missing_profile(associations(spark, folder))


def missing_profile_cleaned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per selected field after incomplete rows are dropped (placeholders survive)."""
    return profile.missing_profile(drop_incomplete(select_fields(associations(spark, folder))))


def missing_profile_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw missing profile, one row per field, with shares."""
    return profile.missing_profile_long(associations(spark, folder))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose six required fields are non-NULL."""
    return drop_incomplete(select_fields(associations(spark, folder)))


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the eleven fields, with the smallest id."""
    return distinct_rows(select_fields(associations(spark, folder)))


def association_cleaning_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the export and store the cleaned table; counts and profiles are reported on the way.

    One scan and one shuffle: raw rows are counted per (complete?, eleven-field combination)
    with the smallest id, and that table is written once.  The cleaned table (its complete
    combinations), the raw, complete and distinct counts and the missing profiles before and
    after the completeness filter are all read off it.  The stored cleaned table (parquet,
    under ``output`` or a fresh shared folder) is what is returned.
    """
    selected = select_fields(associations(spark, folder))
    combos = cut_lineage(
        selected.groupBy(complete().alias("_complete"), *SELECTED_FIELDS).agg(
            F.count(F.lit(1)).alias("_n"), F.min(KEY).alias(ROW_ID)
        ),
        "combinations",
    )
    ok, n = F.col("_complete"), F.col("_n")
    types = {f.name: f.dataType for f in combos.schema.fields}
    flags = {name: is_missing(name, types[name]) for name in SELECTED_FIELDS}
    stats = combos.agg(
        F.sum(n).alias("raw_rows"),
        F.sum(F.when(ok, n)).alias("complete_rows"),
        F.count_if(ok).alias("distinct_rows"),
        *[F.sum(F.when(flag, n)).alias(f"before_{name}") for name, flag in flags.items()],
        *[F.sum(F.when(ok & flag, n)).alias(f"after_{name}") for name, flag in flags.items()],
    ).first()
    rows = store(combos.filter(ok).select(ROW_ID, *SELECTED_FIELDS), "cleaned", output)
    before = {name: stats[f"before_{name}"] or 0 for name in SELECTED_FIELDS}
    after = {name: stats[f"after_{name}"] or 0 for name in SELECTED_FIELDS}
    report(
        f"cleaning: raw {stats['raw_rows'] or 0}, complete {stats['complete_rows'] or 0}, "
        f"distinct {stats['distinct_rows']}; missing before {before}; after {after}"
    )
    return rows


def row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, complete and distinct row counts of the cleaning job."""
    return profile.row_counts(select_fields(associations(spark, folder)))


def class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per trait (NULL a group)."""
    return profile.class_counts(cleaned(spark, folder))


def class_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of trait classes in the cleaned table, NULL counted."""
    return profile.class_cardinality(cleaned(spark, folder))


def class_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trait counts and percentages over the raw rows."""
    return profile.class_share(associations(spark, folder))


def trait_share_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class-imbalance report: trait counts and percentages over the cleaned rows."""
    shares = profile.class_share(cleaned(spark, folder))
    report(f"trait share report: {shares.count()} classes")
    return shares


def eligible_traits_job(spark: SparkSession, folder: str, min_rows: int = 6) -> DataFrame:
    """Traits with at least ``min_rows`` cleaned rows."""
    return profile.eligible_traits(cleaned(spark, folder), min_rows)


def approx_trait_cardinality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct traits and variants in one pass over the raw rows."""
    return profile.approx_cardinality(associations(spark, folder))


def strict_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with no placeholder in any selected field."""
    return strict_clean(cleaned(spark, folder))


def preview_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` cleaned rows with the smallest row ids."""
    return profile.preview(cleaned(spark, folder), n, ROW_ID)


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and 'train' or 'test' for every cleaned row (seed 42, 20% test)."""
    return cleaned(spark, folder).select(ROW_ID, split_column(42, 0.2).alias("split"))


def validation_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and 'fit', 'validation' or 'test' (64/16/20)."""
    return cleaned(spark, folder).select(ROW_ID, three_way_column(42, 0.2, 0.2).alias("split"))


def subsample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 10% of the cleaned rows."""
    return subsample(cleaned(spark, folder), 42, 0.1)


def split_class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trait: cleaned rows on the training and test sides."""
    return split_class_report(cleaned(spark, folder), 42, 0.2, LABEL)

