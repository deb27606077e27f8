"""Numbering the rows of a table in a given order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocflow.workdir import cut_lineage


def number_rows(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add to ``rows`` a column ``name`` that counts 1, 2, 3, ... in the given order.

    Rows are dealt out by ranges of the order and counted within each range; the ranges' sizes,
    one number each, tell where counting starts.  ``rows`` should be a stored table, as Spark
    reads it once more to choose the ranges.
    """
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(sorted_rows.withColumns({"_range": F.spark_partition_id(), "_place": within}), "ordered-rows")
    before, total = [], 1
    for part, count in sorted(placed.groupBy("_range").count().collect()):
        before.append((part, total))
        total += count
    first = rows.sparkSession.createDataFrame(before, "_range int, _first long")
    return placed.join(F.broadcast(first), "_range").select(*rows.columns, (F.col("_first") + F.col("_place")).alias(name))
