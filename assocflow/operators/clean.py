"""Projection, completeness filter and de-duplication of the association export.

The cleaned modelling table keeps the eleven selected fields, drops rows with a NULL in any of
the six required fields, and keeps one row per distinct combination of the eleven values.  Its
``row_id`` is the smallest ``association_id`` of the combination, so a re-curated copy under a
new id, or a copy that arrives late, collapses into the row that was there first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assocflow.functions.missing import missing_flags
from assocflow.schema import KEY, REQUIRED_FIELDS, ROW_ID, SELECTED_FIELDS


def select_fields(raw: DataFrame, fields: list[str] = SELECTED_FIELDS, key: str | None = KEY) -> DataFrame:
    """The key (if any) followed by ``fields`` in their fixed order."""
    cols = ([key] if key else []) + list(fields)
    return raw.select(*[F.col(f"`{c}`") for c in cols])


def complete(required: list[str] = REQUIRED_FIELDS) -> Column:
    """True when every required field is non-NULL (placeholders and NaN still count as present)."""
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in required])


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose required fields are all non-NULL; unlike ``dropna`` NaN does not remove a row."""
    return df.filter(complete(required))


def distinct_rows(df: DataFrame, fields: list[str] = SELECTED_FIELDS, key: str = KEY) -> DataFrame:
    """One row per distinct combination of ``fields``; ``row_id`` is the smallest key of its rows.

    A hash aggregate with map-side partial aggregation: repeated and hot combinations collapse
    before the shuffle, so skewed duplicates never reach one reducer in bulk.  Grouping treats
    NULL as equal to NULL and NaN as equal to NaN, and compares text byte for byte.
    """
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in fields])
        .agg(F.min(key).alias(ROW_ID))
        .select(ROW_ID, *[F.col(f"`{c}`") for c in fields])
    )


def clean_associations(raw: DataFrame) -> DataFrame:
    """Select, drop incomplete rows, de-duplicate: the cleaned rows every modelling job starts from."""
    return distinct_rows(drop_incomplete(select_fields(raw)))


def number_rows(distinct: DataFrame, fields: list[str] = SELECTED_FIELDS) -> DataFrame:
    """Add a ``row_id`` made from the values of distinct rows, whatever their order or partitions.

    Rows are numbered within about a million hash buckets, so no two share an id and none of the
    windows grows large.
    """
    bucket = F.pmod(F.xxhash64(*fields), F.lit(1 << 20))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*fields))
    numbered = distinct.withColumn("_bucket", bucket).withColumn(ROW_ID, F.shiftleft("_bucket", 40) + place)
    return numbered.select(ROW_ID, *fields)


def strict_clean(cleaned: DataFrame, fields: list[str] = SELECTED_FIELDS) -> DataFrame:
    """Also drop rows holding a placeholder ('', 'Unknown', 'N/A', text NaN) or NaN in any field."""
    flags = missing_flags(cleaned, fields)
    return cleaned.filter(~reduce(lambda a, b: a | b, flags))
