"""Frequency-rank category dictionaries that scale with the number of distinct values.

A dictionary gives each distinct non-NULL value of a text field a double code: 0 for the most
frequent value, 1 for the next, ties ordered by the value itself (byte order, which is Unicode
code-point order).  Identifier-like fields such as ``snps`` have as many distinct values as the
table has rows, so the dictionary is never collected: values are counted with a partial
aggregate, range-partitioned by (field, count descending, value), numbered inside each
partition, and shifted by the sizes of the partitions before them.  Only that per-partition
size table (one row per partition and field) is small enough to broadcast.

Encoding joins the dictionary back.  Small dictionaries are broadcast.  A large one is split by
frequency: values held by at least ``total / limit`` rows for every started 256 bytes of their
length (so all of them together stay within ``limit`` such units) are broadcast, and the remaining
rare values go through a shuffle join in
which no key is hot; rows carrying a hot value are given one of 10,000 never-matching keys so they
spread evenly instead of piling onto one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assocflow.operators.joins import BROADCAST_LIMIT, units
from assocflow.workdir import cut_lineage


def value_counts(df: DataFrame, fields: list[str]) -> DataFrame:
    """(field, value, count) for every field and distinct non-NULL value, in one pass."""
    pairs = F.inline(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").cast("string").alias("value")) for f in fields])
    )
    return (
        df.select(pairs)
        .filter(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rank_codes(counts: DataFrame, small: int = BROADCAST_LIMIT) -> DataFrame:
    """Add ``code`` to a (field, value, count) table: the 0-based frequency rank within the field.

    Up to ``small`` entries in all, one sorted window per field is cheapest; beyond that the
    ranks come from range partitions and their offsets, so no task sees a whole field.
    """
    # The counts are read more than once below; they are cached only until the dictionary is written.
    counts = counts.persist()
    try:
        if counts.limit(small + 1).count() <= small:
            order = Window.partitionBy("field").orderBy(F.col("count").desc(), F.col("value"))
            ranked = counts.select("field", "value", "count", (F.row_number().over(order) - 1).cast("double").alias("code"))
            return cut_lineage(ranked, "dictionary")
        return _range_ranked(counts)
    finally:
        counts.unpersist()


def _range_ranked(counts: DataFrame) -> DataFrame:
    """Frequency ranks from range partitions and per-partition offsets (any number of values)."""
    ordered = counts.repartitionByRange("field", F.col("count").desc(), "value").sortWithinPartitions(
        "field", F.col("count").desc(), "value"
    )
    tagged = ordered.select(
        "field",
        "value",
        "count",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Freeze partition numbers and positions: every later read sees the same numbering.
    tagged = cut_lineage(tagged, "ranked-values")
    sizes = tagged.groupBy("field", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy("field").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "field",
        "_part",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # At most (partitions + fields) rows: safe to broadcast at any data size.
    ranked = tagged.join(F.broadcast(offsets), ["field", "_part"]).select(
        "field",
        "value",
        "count",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("double").alias("code"),
    )
    return cut_lineage(ranked, "dictionary")


def fit_dictionaries(df: DataFrame, fields: list[str], small: int = BROADCAST_LIMIT) -> DataFrame:
    """(field, value, count, code) for every field: all dictionaries fitted in one pass."""
    return rank_codes(value_counts(df, fields), small)


@dataclass
class DictionarySizes:
    entries: dict[str, int]
    units: dict[str, int]
    rows: dict[str, int]


def dictionary_sizes(dictionary: DataFrame) -> DictionarySizes:
    """Entries, their size and covered rows per field (one small row per field reaches the driver)."""
    sizes = F.count(F.lit(1)).alias("entries"), F.sum(units(F.col("value"))).alias("units"), F.sum("count").alias("rows")
    stats = dictionary.groupBy("field").agg(*sizes).collect()
    return DictionarySizes(*({r["field"]: r[name] for r in stats} for name in ("entries", "units", "rows")))


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    fields: list[str],
    *,
    suffix: str = "_index",
    reserve_unseen: bool = False,
    limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Add ``<field><suffix>`` codes to ``df``.

    A value missing from the dictionary, or NULL, gets NULL, or with ``reserve_unseen`` the
    reserved code n (the size of that field's dictionary).
    """
    sizes = dictionary_sizes(dictionary)
    out = df
    small, budget = [], limit
    for f in sorted(fields, key=lambda name: sizes.units.get(name, 0)):
        if sizes.units.get(f, 0) <= budget:
            small.append(f)
            budget -= sizes.units.get(f, 0)
    if small:
        # One broadcast of the small dictionaries, keyed by (field, value) and shared by every
        # field's lookup: the identical build side is exchanged once and reused.
        shared = F.broadcast(
            dictionary.filter(F.col("field").isin(small)).select(
                F.col("field").alias("_f"), F.col("value").alias("_v"), F.col("code").alias("_c")
            )
        )
    # Broadcast lookups come first and the longest texts next, so that shuffles carry as few texts as
    # possible: one that has its code is dropped, unless the caller goes on to read it.
    large = sorted((f for f in fields if f not in small), key=lambda name: -sizes.units[name])
    if large:
        # A short number, as it is shuffled in place of the value.
        out = out.withColumn("_spread", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(10_000)).cast("int"))
    for f in [f for f in fields if f in small] + large:
        n = sizes.entries.get(f, 0)
        entries = dictionary.filter(F.col("field") == f)
        code_col = f"{f}{suffix}"
        value = F.col(f"`{f}`").cast("string")
        if f in small:
            out = (
                out.join(shared, (F.lit(f) == F.col("_f")) & (value == F.col("_v")), "left")
                .withColumnRenamed("_c", code_col)
                .drop("_f", "_v")
            )
        else:
            threshold = max(1, -(-sizes.rows[f] // limit)) * units(F.col("value"))
            hot = F.broadcast(
                entries.filter(F.col("count") >= threshold).select(
                    F.col("value").alias("_hv"), F.col("code").alias("_hot")
                )
            )
            out = out.join(hot, value == F.col("_hv"), "left").drop("_hv")
            cold_row = F.col("_hot").isNull() & value.isNotNull()
            key = F.when(cold_row, value).otherwise(F.col("_spread").cast("string"))
            out = out.withColumn("_k", key).withColumn("_cold", cold_row)
            cold = entries.filter(F.col("count") < threshold).select(
                F.col("value").alias("_ck"), F.lit(True).alias("_cc"), F.col("code").alias("_cold_code")
            )
            out = (
                out.join(cold, (F.col("_k") == F.col("_ck")) & (F.col("_cold") == F.col("_cc")), "left")
                .withColumn(code_col, F.coalesce(F.col("_hot"), F.col("_cold_code")))
                .drop("_hot", "_k", "_cold", "_ck", "_cc", "_cold_code")
            )
        if reserve_unseen:
            out = out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(float(n))))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *[f"{f}{suffix}" for f in fields])
