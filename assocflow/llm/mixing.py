"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words.  All of its documents are taken as many whole times as
the target allows; the rest of the target is a sample in which every document has the same
inclusion probability, one that differs between sources.  Documents are ranked by random odds
divided by inclusion odds, and the first ones that fit are taken until the size is reached.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.llm.ragged import WHITE_SPACE, split_words, text_blocks
from assocflow.llm.row_keys import free_name
from assocflow.llm.tables import documents
from assocflow.operators.joins import lookup_join
from assocflow.workdir import cut_lineage, ship_package

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Weights that sources get in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
SEED = 42
#: Steps of the ranking in which sizes are summed before single documents are looked at.
STEPS = 4096
#: Passes over the ranking; each one fills what the documents picked before have left open.
ROUNDS = 3


def word_counter(spark: SparkSession) -> Callable[[Column], Column]:
    """A function that counts the white-space separated words of whole texts (null: 0)."""
    ship_package(spark)

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        sizes = np.zeros(len(text), np.int64)
        for block in text_blocks(text):
            row = split_words(block, WHITE_SPACE)[2]
            sizes[block.first : block.first + block.rows] = np.bincount(row, minlength=block.rows)
        return pa.array(sizes)

    return count


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target: all words shared out by weight, within the repeat limit.

    What a source cannot take is shared among the others by weight until no target is above its
    limit.  In the order of limit over weight, the limited sources come first; the first source
    whose share of the remainder stays within its limit settles the share of all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("most", MAX_REPEATS * F.col("source_size"))
    )
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    shares = (
        sources.withColumn("place", F.row_number().over(rising))
        .withColumn("left", F.sum("source_size").over(everything) - F.sum("most").over(rising) + F.col("most"))
        .withColumn("share", F.col("left") / (F.sum("weight").over(everything) - F.sum("weight").over(rising) + F.col("weight")))
        .withColumn("free", F.col("most") >= F.col("share") * F.col("weight"))
        .withColumn("level", F.min_by(F.when(F.col("free"), F.col("share")), F.when(F.col("free"), F.col("place"))).over(everything))
    )
    most = F.col("most").cast("double")
    return shares.select("source", "source_size", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))


@dataclass
class Mix:
    """How a mix draws from each source: a table with one row for each, and the seed.

    A document's copies follow from its source's row, its doc_id and its size, so they can be told
    where the document lies: whole texts need not be moved to meet their number of copies.
    """

    sources: DataFrame  # key, rule
    seed: int

    def join(self, docs: DataFrame, source: Column, rule: str) -> DataFrame:
        """``docs`` with the rule of their source in the new column ``rule``."""
        key = free_name(docs, "source_key")
        rules = self.sources.select(F.col("key").alias(key), F.col("rule").alias(rule))
        return lookup_join(docs.withColumn(key, _key(source)), rules, [key], "inner").drop(key)

    def copies(self, rule: Column, doc_id: Column, size: Column, nth: Column) -> Column:
        """How often a document stands in the mix, the ``nth`` of equal ones (from 1)."""
        return rule["whole"] + self.picked(rule, doc_id, size, nth).cast("long")

    def place(self, rule: Column, doc_id: Column, size: Column, nth: Column) -> Column:
        """Where a document stands in the ranking of its source."""
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), doc_id, size), 12) + 0.5) / 2.0**52
        chance = rule["chance"]
        # Random odds over inclusion odds.
        rank = F.when(chance > 0, drawn / (1 - drawn) * (1 - chance) / chance).otherwise(drawn)
        step = F.floor(rank / (1 + rank) * STEPS)
        return F.struct(step.alias("step"), rank.alias("rank"), doc_id.alias("doc_id"), size.alias("size"), nth.alias("nth"))

    def picked(self, rule: Column, doc_id: Column, size: Column, nth: Column) -> Column:
        """Whether a document was picked in one of the passes so far."""
        place = self.place(rule, doc_id, size, nth)
        return F.exists(rule["passes"], lambda p: (size > 0) & (size <= p["open"]) & (p["end"].isNull() | (place < p["end"])))


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def plan_mix(sizes: DataFrame, seed: int = SEED) -> Mix:
    """Decide how often each document of ``sizes`` (doc_id, source, size, nth) is taken.

    A source's taken words stay below its target by less than the smallest document that could be
    added.  Null is a source of its own, ranked last.  Empty documents are never drawn beyond their
    whole copies.  Choices depend on the seed, doc_id and size alone, so reruns agree.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    none = F.array().cast("array<struct<open: double, end: struct<step: bigint, rank: double, doc_id: bigint, size: bigint, nth: int>>>")
    targets = source_targets(sizes).withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.col("whole"))
    rule = F.struct("source_size", "target", "whole", "chance", none.alias("passes"))
    sources = targets.select(_key(F.col("source")).alias("key"), rule.alias("rule"), (F.col("chance") * F.col("source_size")).alias("open"))
    mix = Mix(cut_lineage(sources, "mix-sources"), seed)
    for _ in range(ROUNDS):
        mix = Mix(cut_lineage(_pick(sizes, mix), "mix-sources"), seed)
    return mix


def _pick(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Pick further documents in the order of their rank while they fit what their source has open.

    Sizes are first summed by steps of the ranking.  Only the documents of the step in which a
    source is filled are looked at one by one, so no source is ever sorted as a whole.
    """
    rule, doc_id, size, nth = F.col("rule"), F.col("doc_id"), F.col("size"), F.col("nth")
    ranked = lookup_join(sizes.select("doc_id", "size", "nth", _key(F.col("source")).alias("key")), mix.sources, ["key"], "inner")
    ranked = ranked.where((size > 0) & (size <= F.col("open")) & ~mix.picked(rule, doc_id, size, nth))
    ranked = ranked.select("key", "open", "size", mix.place(rule, doc_id, size, nth).alias("place")).withColumn("step", F.col("place.step"))
    steps = ranked.groupBy("key", "open", "step").agg(F.sum("size").alias("here"))
    steps = steps.withColumn("reached", F.sum("here").over(Window.partitionBy("key").orderBy("step")))
    filled = F.col("reached") > F.col("open")
    below = steps.groupBy("key").agg(F.sum(F.when(~filled, F.col("here")).otherwise(0)).alias("before"), F.min(F.when(filled, F.col("step"))).alias("step"))
    within = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = ranked.join(F.broadcast(below), ["key", "step"]).withColumn("beyond", F.col("before") + F.sum("size").over(within) > F.col("open"))
    last = last.groupBy("key").agg(
        F.min(F.when(F.col("beyond"), F.col("place"))).alias("end"), F.sum(F.when(~F.col("beyond"), F.col("size")).otherwise(0)).alias("more")
    )
    spent = F.coalesce("before", F.lit(0)) + F.coalesce("more", F.lit(0))
    passes = F.concat(rule["passes"], F.array(F.struct("open", "end")))
    found = mix.sources.join(below.select("key", "before"), "key", "left").join(last, "key", "left")
    return found.select("key", rule.withField("passes", passes).alias("rule"), (F.col("open") - spent).alias("open"))


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target, taken and copies for every row of ``docs``.

    ``docs`` has doc_id, source and text.  ``taken`` are the words that the mix takes of a
    document, its repeats counted, and ``copies`` how often it stands in the mix.
    """
    sizes = document_sizes(docs)
    mix = plan_mix(sizes, seed)
    copies = mix.copies(F.col("rule"), F.col("doc_id"), F.col("size"), F.col("nth"))
    found = mix.join(sizes, F.col("source"), "rule").withColumn("copies", copies)
    return found.select("doc_id", "size", "rule.source_size", "rule.target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words, of every row of ``docs``, stored.

    ``nth`` counts rows that are equal in these.
    """
    count = word_counter(docs.sparkSession)
    sizes = docs.select("doc_id", "source", count(F.col("text")).alias("size"))
    nth = F.row_number().over(Window.partitionBy(*sizes.columns).orderBy("doc_id"))
    return cut_lineage(sizes.withColumn("nth", nth), "document-sizes")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix that weighs its source."""
    return mix_sources(documents(spark, folder))
