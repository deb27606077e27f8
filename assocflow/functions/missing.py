"""The project's missing-value rule as a type-aware Column expression.

A text value is missing when it is NULL, empty, contains ``Unknown`` or ``N/A`` (case-sensitive),
or reads as the number NaN (any letter case, surrounding spaces ignored).  A number is missing
when NULL or NaN.  Nothing else is: ``unknown``, ``NR``, ``NA`` and ``[NR]`` are ordinary values.
The test is branched on the column type because ``isnan`` on text and ``number = ''`` raise
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return (
            c.isNull()
            | (c == F.lit(""))
            | c.contains("Unknown")
            | c.contains("N/A")
            | (F.lower(F.trim(c)) == F.lit("nan"))
        )
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame, fields: list[str]) -> list[Column]:
    """One boolean Column per field, named as the field; never NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [is_missing(name, types[name]).alias(name) for name in fields]


def missing_counts(df: DataFrame, fields: list[str]) -> list[Column]:
    """Aggregate expressions counting missing values per field, named as the field."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.count_if(is_missing(name, types[name])).alias(name) for name in fields]
