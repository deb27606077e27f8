"""Exact search for the vectors of highest inner product, by branch and bound over columns.

Candidates lie in vertical layout: one row of numbers for each dimension.  A query adds up its
products dimension block by dimension block, its largest components first.  What the remaining
dimensions can still add is at most the product of both remaining lengths, so candidates that
can't reach the best scores found so far are left out before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocflow.llm.tables import map_arrow
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage, spread

#: Vectors are compared as whole numbers: so many steps to one.
SCALE = 64
DIMENSIONS_AT_ONCE = 8
#: Queries that are sent to every task at once; more queries take further passes.
QUERY_BYTES = 32 << 20
#: One candidate in so many is searched first, to give every query a score to beat.
SCOUTS = 50


@dataclass
class Queries:
    """Queries with the order in which they take their dimensions, and the score each has to reach."""

    ids: np.ndarray
    values: np.ndarray
    floors: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(-np.abs(self.values), axis=1, kind="stable")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width; shorter lists end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def reachable(columns: np.ndarray, mass: np.ndarray, own: np.ndarray, query: np.ndarray, order: np.ndarray, floor: float, k: int):
    """Positions and scores of the candidates that may be among the query's best ``k``.

    ``columns`` has a row for each dimension, ``mass`` the squared length of each candidate.
    ``own`` are positions that may not be returned.
    """
    score = np.zeros(columns.shape[1])
    score[own] = -np.inf
    alive, left, rest = None, mass, float(query @ query)
    for lo in range(0, len(order), DIMENSIONS_AT_ONCE):
        dims = order[lo : lo + DIMENSIONS_AT_ONCE]
        part = columns[dims] if alive is None else columns[dims[:, None], alive]
        score = score + query[dims] @ part
        left = left - np.einsum("ij,ij->j", part, part)
        rest -= float(query[dims] @ query[dims])
        bound = np.sqrt(np.maximum(left, 0) * max(rest, 0))
        if floor == -np.inf and len(score) > k:
            floor = np.partition(score - bound, -k)[-k]
        # Scores are whole numbers, so half of one makes up for rounded roots.
        keep = np.flatnonzero(score + bound > floor - 0.5)
        if len(keep) < len(score):
            alive = keep if alive is None else alive[keep]
            score, left = score[keep], left[keep]
        if not len(score):
            break
    return np.arange(len(score)) if alive is None else alive, score


def _search(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """query_id, vec_id and score of the best ``k`` of every partition that reach the query's floor."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    width = queries.values.shape[1]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        floors = q.floors.copy()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            columns = np.ascontiguousarray(_matrix(batch.column("v"), width).T, np.float64)
            mass = np.einsum("ij,ij->j", columns, columns)
            by_id = np.argsort(ids, kind="stable")
            first, last = (np.searchsorted(ids, q.ids, side, sorter=by_id) for side in ("left", "right"))
            for i in range(len(q.ids)):
                at, score = reachable(columns, mass, by_id[first[i] : last[i]], q.values[i], q.order[i], floors[i], k)
                if not len(at):
                    continue
                found = ids[at]
                if i in best:
                    found, score = np.r_[best[i][0], found], np.r_[best[i][1], score]
                top = np.lexsort((found, -score))[:k]
                best[i] = found[top], score[top]
                if len(top) == k:
                    floors[i] = score[top[-1]]
        for part in np.array_split(np.array(sorted(best), np.int64), len(best) // 1000 + 1):
            if len(part):
                query = np.repeat(q.ids[part], [len(best[i][0]) for i in part])
                found, score = (np.concatenate([best[i][c] for i in part]) for c in (0, 1))
                real = score > -np.inf
                arrays = [pa.array(c[real]) for c in (query, found, score.astype(np.float64))]
                yield pa.RecordBatch.from_arrays([*arrays[:2], arrays[2].cast(pa.int64())], ["query_id", "vec_id", "score"])

    return map_arrow(vectors, step, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and the components of every usable vector as whole numbers, rounded down."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return rows.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole.alias("v"))


def find_nearest(rows: DataFrame, asked: str, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` rows of highest inner product for each query.

    ``rows`` has vec_id and embedding; those that the SQL condition ``asked`` names are the
    queries.  Ties go to the smaller vec_id.  Rows take no part without vec_id, and where the
    vector is null or has a null, infinite or NaN component.  Shorter vectors count as if they
    ended in zeros.  A query id on several rows is asked once, with its smallest vector, and none
    of its rows is its own result; other ids are returned once for each row.  Scores are exact up
    to 2**53.
    """
    vectors = spread(cut_lineage(whole_vectors(rows), "whole-vectors"))
    queries = vectors.where(asked).groupBy("vec_id").agg(F.min("v").alias("v"))
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    queries = cut_lineage(queries, "queries")
    passes = max(1, -(-queries.count() * width * 8 // QUERY_BYTES))
    found = None
    for i in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids = block["vec_id"].to_numpy()
        values = _matrix(pa.concat_arrays(block["v"].chunks), width).astype(np.float64) if len(ids) else np.zeros((0, width))
        asking = Queries(ids, values, np.full(len(ids), -np.inf))
        scouts = vectors.where(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(SCOUTS)) == 0)
        floors = _ranked(_search(scouts, asking, k), k).where(F.col("rank") == k).select("query_id", "score").toArrow()
        place = np.argsort(ids)
        asking.floors[place[np.searchsorted(ids, floors["query_id"].to_numpy(), sorter=place)]] = floors["score"].to_numpy()
        some = _search(vectors, asking, k)
        some = _ranked(some, k) if passes == 1 else cut_lineage(_ranked(some, k), "nearest")
        found = some if found is None else found.union(some)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, the yardstick for approximate indexes."""
    return find_nearest(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)
