"""A key for every row of a table whose identifiers may be missing or shared by several rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocflow.workdir import cut_lineage

#: New keys are taken from one unused block of so many (in bits): more blocks than a table has rows.
BLOCK_BITS = 32


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """The distinct rows of ``docs`` with a key that no two of them share, in the new column ``name``.

    A doc_id that one row alone holds is its key.  Other rows, those without doc_id included, are
    counted on from a number that is no doc_id.  Keys depend on the rows alone, so reruns agree.
    """
    ids = cut_lineage(docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").select("doc_id"), "shared-ids")
    own = docs.withColumn(name, F.col("doc_id"))
    if ids.isEmpty():
        return own
    missing = F.col("doc_id").isNull()
    shared = docs.where(~missing).join(ids, "doc_id", "left_semi").select(*docs.columns).union(docs.where(missing)).distinct()
    # Rows are ordered by their hash; the columns themselves order rows of equal hash.
    digest, part, place, start = (free_name(docs, f"{name}_{use}") for use in ("hash", "part", "place", "start"))
    shared = shared.withColumn(digest, F.xxhash64(*docs.columns))
    parts = docs.sparkSession.sparkContext.defaultParallelism
    ordered = shared.repartitionByRange(parts, digest).sortWithinPartitions(digest, *docs.columns)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = cut_lineage(ordered.withColumns({part: F.spark_partition_id(), place: within}), "shared-rows")
    # A row for each partition, whatever the number of documents.
    sizes = sorted(ordered.groupBy(part).agg(F.count("*")).collect())
    before, total = [], _unused_block(docs)
    for number, count in sizes:
        before.append((number, total))
        total += count
    first = docs.sparkSession.createDataFrame(before, f"{part} int, {start} long")
    numbered = ordered.join(F.broadcast(first), part).withColumn(name, F.col(start) + F.col(place))
    alone = own.where(~missing).join(ids, "doc_id", "left_anti").select(*own.columns)
    return cut_lineage(alone.union(numbered.select(*own.columns)), "keyed-rows")


def _unused_block(docs: DataFrame) -> int:
    """The first number of a block that holds no doc_id: the one after a used block, or before the first."""
    used = docs.where("doc_id IS NOT NULL").select(F.shiftright("doc_id", BLOCK_BITS).alias("block")).distinct()
    last = (1 << (63 - BLOCK_BITS)) - 1
    free = used.where(F.col("block") < last).select((F.col("block") + 1).alias("block")).join(used, "block", "left_anti")
    after = free.agg(F.min("block")).first()[0]
    if after is None:
        lowest = used.agg(F.min("block")).first()[0]
        after = 0 if lowest is None else lowest - 1
    return after << BLOCK_BITS
