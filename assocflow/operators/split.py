"""Repeatable train/test, validation and subsample splits keyed on ``row_id``.

Membership is a threshold on an MD5-based hash of the row id, so it depends neither on
partitioning nor on row order, needs no shuffle, and is identical on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocflow.functions.hashing import keyed_unit_hash
from assocflow.schema import LABEL, ROW_ID


def is_test(seed: int = 42, test_fraction: float = 0.2, key: str = ROW_ID) -> Column:
    return keyed_unit_hash(f"{seed}:", F.col(key)) < F.lit(test_fraction)


def is_validation(seed: int = 42, fraction: float = 0.2, key: str = ROW_ID) -> Column:
    return keyed_unit_hash(f"val:{seed}:", F.col(key)) < F.lit(fraction)


def split_column(seed: int = 42, test_fraction: float = 0.2, key: str = ROW_ID) -> Column:
    return F.when(is_test(seed, test_fraction, key), F.lit("test")).otherwise(F.lit("train"))


def three_way_column(
    seed: int = 42, test_fraction: float = 0.2, validation_fraction: float = 0.2, key: str = ROW_ID
) -> Column:
    """'test', else 'validation' for a fifth of the training rows, else 'fit' (64/16/20)."""
    return (
        F.when(is_test(seed, test_fraction, key), F.lit("test"))
        .when(is_validation(seed, validation_fraction, key), F.lit("validation"))
        .otherwise(F.lit("fit"))
    )


def subsample(df: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """About ``fraction`` of the rows, the same ones on every run."""
    return df.filter(keyed_unit_hash(f"sub:{seed}:", F.col(ROW_ID)) < F.lit(fraction))


def split_class_report(df: DataFrame, seed: int = 42, test_fraction: float = 0.2, label: str = LABEL) -> DataFrame:
    """Per label: rows on each side of the split and the test share."""
    test = is_test(seed, test_fraction)
    return (
        df.groupBy(label)
        .agg(
            F.count_if(~test).alias("train_rows"),
            F.count_if(test).alias("test_rows"),
        )
        .withColumn("test_share", F.col("test_rows") / (F.col("train_rows") + F.col("test_rows")))
    )
