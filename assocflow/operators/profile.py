"""Row counts, missing-value profiles, class-balance reports and the schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assocflow.functions.missing import is_missing, missing_counts, missing_flags
from assocflow.operators.clean import complete
from assocflow.schema import KEY, LABEL, SELECTED_FIELDS
from assocflow.workdir import cut_lineage

_NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
_CATEGORICAL_TYPES = (T.StringType, T.BooleanType)


def column_role(dtype: T.DataType) -> str:
    """'numeric', 'categorical' or 'other', decided by type class (bigint and decimal are numeric)."""
    if isinstance(dtype, _NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, _CATEGORICAL_TYPES):
        return "categorical"
    return "other"


def columns_by_role(df: DataFrame, role: str, fields: list[str] = SELECTED_FIELDS) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [name for name in fields if column_role(types[name]) == role]


def project_role(df: DataFrame, role: str, fields: list[str] = SELECTED_FIELDS, key: str = KEY) -> DataFrame:
    """The key and the ``fields`` whose type has the given role, in field order."""
    return df.select(key, *columns_by_role(df, role, fields))


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, simple type name and role."""
    rows = [
        (i, f.name, f.dataType.simpleString(), column_role(f.dataType))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "position int, name string, type string, role string")


def missing_flag_table(df: DataFrame, fields: list[str] = SELECTED_FIELDS, key: str = KEY) -> DataFrame:
    return df.select(key, *missing_flags(df, fields))


def missing_profile(df: DataFrame, fields: list[str] = SELECTED_FIELDS) -> DataFrame:
    """One row, one bigint per field: how many rows are missing under the project's rule.

    All fields are counted in a single aggregate, so the table is scanned once and only
    partial counts are shuffled.
    """
    return df.agg(*missing_counts(df, fields))


def missing_profile_long(df: DataFrame, fields: list[str] = SELECTED_FIELDS) -> DataFrame:
    """The profile in long form: position, field, missing, total_rows and missing_share."""
    wide = df.agg(F.count(F.lit(1)).alias("__total"), *missing_counts(df, fields))
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).cast("int").alias("position"),
                    F.lit(name).alias("field"),
                    F.col(f"`{name}`").alias("missing"),
                )
                for i, name in enumerate(fields, start=1)
            ]
        )
    )
    return (
        wide.select(F.col("__total").alias("total_rows"), stacked)
        .select(
            "position",
            "field",
            "missing",
            "total_rows",
            (F.col("missing") / F.col("total_rows")).alias("missing_share"),
        )
    )


def cleaning_profile(selected: DataFrame, fields: list[str] = SELECTED_FIELDS) -> dict:
    """Raw and complete row counts and the missing profile before and after the completeness
    filter, all from one aggregate over the raw rows."""
    ok = complete()
    types = {f.name: f.dataType for f in selected.schema.fields}
    flags = {name: is_missing(name, types[name]) for name in fields}
    stats = selected.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("complete_rows"),
        *[F.count_if(flag).alias(f"before_{name}") for name, flag in flags.items()],
        *[F.count_if(ok & flag).alias(f"after_{name}") for name, flag in flags.items()],
    ).first()
    return {
        "raw_rows": stats["raw_rows"],
        "complete_rows": stats["complete_rows"],
        "before": {name: stats[f"before_{name}"] for name in fields},
        "after": {name: stats[f"after_{name}"] for name in fields},
    }


def row_counts(selected: DataFrame, fields: list[str] = SELECTED_FIELDS) -> DataFrame:
    """raw_rows, complete_rows and distinct_rows of the cleaning job, as one row.

    One scan: rows are counted per (complete?, field combination) with a partial aggregate, and
    the three totals are read off that table.  Completeness depends only on the fields, so each
    combination is either complete or not.
    """
    per_combination = selected.groupBy(complete().alias("_complete"), *[F.col(f"`{c}`") for c in fields]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ok = F.col("_complete")
    return per_combination.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("_n"))), F.lit(0)).cast("bigint").alias("complete_rows"),
        F.count_if(ok).alias("distinct_rows"),
    )


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label, NULL forming its own group (partial and final hash aggregate)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def class_cardinality(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Number of label groups, NULL counted as one (``count_distinct`` would omit it)."""
    return class_counts(df, label).agg(F.count(F.lit(1)).alias("classes"))


def class_share(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label and their percentage of all rows, unrounded.

    The per-label counts are computed once and written (one row per label); the total is a
    scalar subquery over that small table, so the input is scanned and shuffled only once.
    """
    counts = cut_lineage(class_counts(df, label), "class-counts")
    total = counts.select(F.sum("count")).scalar()
    return counts.select(label, "count", (F.col("count") / total * F.lit(100)).alias("percentage"))


def eligible_traits(df: DataFrame, min_rows: int = 6, label: str = LABEL) -> DataFrame:
    """Non-NULL labels with at least ``min_rows`` rows, with their counts."""
    return class_counts(df.filter(F.col(label).isNotNull()), label).filter(F.col("count") >= min_rows)


def approx_cardinality(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct traits and variants in one pass.

    With a relative standard deviation of 1%, a 5% error is five standard deviations away; the
    sketch is a fixed-size register array per partition, merged without shuffling rows.
    """
    return df.agg(
        F.approx_count_distinct(LABEL, relative_sd).alias("traits"),
        F.approx_count_distinct("snps", relative_sd).alias("variants"),
    )


def preview(df: DataFrame, n: int = 20, order: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` key (a per-partition top-n, then a merge)."""
    return df.orderBy(order).limit(n)
