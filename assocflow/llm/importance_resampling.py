"""Choosing documents that look like a target text, by bit-sliced importance weights.

Every word falls into one of 10,000 buckets, and a bucket's gain tells how much commoner it is in
the target than in the documents.  A document's weight is the sum of its words' gains.  It is
computed from bit planes: plane i of a document marks the buckets whose count has bit i set, plane
j of the gains those whose gain has bit j set.  The bits that both planes share are counted and
count 2**(i + j) each, so weights are exact whole numbers.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.ranks import number_rows
from assocflow.llm.tables import documents, map_arrow
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage

BUCKETS = 10_000
#: Documents whose bit planes are made together.
GROUP = 64
#: Words after lower-casing: runs of digits, letters a-z and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Draw:
    """How documents are drawn: ``percent`` of those with ``least_words`` words or more."""

    percent: int = 10
    least_words: int = 20
    longest_run: int = 1
    seed: int = 2024


def word_buckets(text: bytes | None, longest_run: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``longest_run`` words."""
    words = WORD.findall((text or b"").lower())
    runs = list(words)
    for length in range(2, longest_run + 1):
        runs += [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % BUCKETS


def _pack(marks: np.ndarray) -> np.ndarray:
    """Rows of one boolean for each bucket as rows of 64-bit integers."""
    packed = np.packbits(marks, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


@dataclass
class GainPlanes:
    """Gains as bit planes in two's complement; ``worth`` is what a bit of each plane counts."""

    planes: np.ndarray
    worth: np.ndarray

    @staticmethod
    def of(gains: np.ndarray) -> GainPlanes:
        bits = int(np.abs(gains).max()).bit_length() + 1
        worth = np.int64(1) << np.arange(bits, dtype=np.int64)
        worth[-1] = -worth[-1]
        return GainPlanes(_pack((gains[None, :] >> np.arange(bits)[:, None]) & 1 == 1), worth)

    def weights(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
        """The weight of each of ``rows`` documents, given the row and bucket of every feature."""
        total = np.zeros(rows, np.int64)
        cell, count = np.unique(row * BUCKETS + bucket, return_counts=True)
        for i in range(int(count.max(initial=0)).bit_length()):
            own, column = np.divmod(cell[(count >> i) & 1 == 1], BUCKETS)
            own, at = np.unique(own, return_inverse=True)
            marks = np.zeros((len(own), BUCKETS), bool)
            marks[at, column] = True
            shared = np.bitwise_count(_pack(marks)[:, None] & self.planes).sum(axis=2, dtype=np.int64)
            total[own] += (shared @ self.worth) << i
        return total


def bucket_counts(texts: DataFrame, longest_run: int = 1) -> np.ndarray:
    """How many features all rows of ``texts`` (text) have in each bucket.  Each task adds up its own first."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                count += np.bincount(word_buckets(text.as_py(), longest_run)[1], minlength=BUCKETS)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["bucket", "n"])

    counted = map_arrow(texts.select(F.col("text").cast("binary").alias("text")), step, "bucket long, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in the target and in the source."""
    of_source, of_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * of_source / ((s + 1.0) * of_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def chance(doc_id: int | None, seed: int) -> int:
    """The random part of a score: a Gumbel variate in thousandths, from a hash of the document's id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, draw: Draw) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(GainPlanes.of(gains))
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, GROUP):
                part = batch.slice(lo, GROUP)
                found = [word_buckets(text.as_py(), draw.longest_run) for text in part.column("text")]
                features = np.array([len(buckets) for _, buckets in found], np.int64)
                row = np.repeat(np.arange(len(found)), features)
                weight = planes.weights(row, np.concatenate([buckets for _, buckets in found]), len(found))
                luck = np.array([chance(i, draw.seed) for i in part.column("doc_id").to_pylist()], np.int64)
                columns = [[n for n, _ in found], features, weight, weight + luck]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_arrow(texts, step, ", ".join(f"{name} long" for name in names))


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text).

    ``target`` (text) holds the texts to come close to.  ``rank`` counts the drawn documents from
    the highest score down, ties going to the smaller doc_id, and is null for all others.  Null and
    empty texts have no words, weigh 0 and are drawn only if ``least_words`` is 0.  Rows without
    doc_id come last among ties; repeated rows are drawn each on its own.
    """
    gains = bucket_gains(bucket_counts(docs, draw.longest_run), bucket_counts(target, draw.longest_run))
    scored = cut_lineage(score_documents(docs, gains, draw), "importance-scores")
    long_enough = F.col("n_words") >= draw.least_words
    drawn = scored.where(long_enough).count() * draw.percent // 100
    order = [long_enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("weight")]
    ranked = number_rows(scored, "rank", *order)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def importance_resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents so that their words are distributed more like the benchmark's."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
