"""What the jobs of this subpackage share: their input tables and the calls into Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.sources.tables import read_table
from assocflow.workdir import ship_package

FOLDS = 5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def map_arrow(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels no classifier may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def about(rows: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """All rows up to ``limit``, or about that many of them, chosen by a hash of doc_id."""
    share = min(1.0, limit / max(1, rows.count()))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows if share == 1.0 else rows.where(place < share)
