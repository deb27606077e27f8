"""Feature vectors: assembly, min-max scaling and principal components.

Vectors are ``array<double>`` columns so every step stays a built-in, code-generated
expression.  Fitting reads only small aggregates on the driver (per-position minima and
maxima; an 11 x 11 covariance matrix); applying a fitted stage is a projection with the fitted
numbers as literals, so scoring never shuffles.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.operators.dictionary import encode
from assocflow.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from assocflow.workdir import ship_package

#: Vectors up to this width are multiplied in one built-in expression for each pair of positions.
NARROW = 32
RowsOf = Callable[[pa.RecordBatch, int], np.ndarray]


def assemble(
    df: DataFrame,
    numeric: list[str] = NUMERIC_FIELDS,
    codes: list[str] = [f"{c}_index" for c in CATEGORICAL_FIELDS],
    output: str = "features",
    drop_invalid: bool = True,
) -> DataFrame:
    """Pack numbers then codes into one array of doubles; rows with a NULL or NaN are left out."""
    vec = F.array(*[F.col(f"`{c}`").cast("double") for c in list(numeric) + list(codes)])
    out = df.withColumn(output, vec)
    if drop_invalid:
        out = out.filter(~F.exists(F.col(output), lambda x: x.isNull() | F.isnan(x)))
    return out


def assemble_associations(cleaned: DataFrame, dictionary: DataFrame, reserve_unseen: bool = False) -> DataFrame:
    """Encode the seven categorical fields and assemble the 11-value vector in the fixed order."""
    coded = encode(cleaned, dictionary, CATEGORICAL_FIELDS, reserve_unseen=reserve_unseen)
    return assemble(coded)


def element(col: str, i: int) -> Column:
    return F.col(col).getItem(i)


@dataclass
class MinMaxModel:
    mins: list[float]
    maxs: list[float]

    def transform(self, df: DataFrame, input_col: str = "features", output: str = "scaled") -> DataFrame:
        parts = []
        for i, (lo, hi) in enumerate(zip(self.mins, self.maxs)):
            value = element(input_col, i)
            if hi == lo:
                # A missing value stays missing where all others are equal.
                parts.append(F.when(value.isNull() | F.isnan(value), value).otherwise(0.5))
            else:
                parts.append((value - F.lit(lo)) / F.lit(hi - lo))
        return df.withColumn(output, F.array(*parts))

    def to_json(self) -> dict:
        return {"mins": self.mins, "maxs": self.maxs}


def fit_minmax(df: DataFrame, input_col: str = "features", size: int | None = None) -> MinMaxModel:
    """Per-position minimum and maximum in one aggregate."""
    size = size or len(df.select(input_col).first()[0])
    row = df.agg(
        *[F.min(element(input_col, i)).alias(f"lo{i}") for i in range(size)],
        *[F.max(element(input_col, i)).alias(f"hi{i}") for i in range(size)],
    ).first()
    if row["lo0"] is None:
        # No rows: nothing will be scaled, and equal ends keep the expression valid.
        return MinMaxModel([0.0] * size, [0.0] * size)
    return MinMaxModel([float(row[f"lo{i}"]) for i in range(size)], [float(row[f"hi{i}"]) for i in range(size)])


@dataclass
class PCAModel:
    """Unit eigenvectors (columns of ``components``), largest eigenvalue first, sign-fixed."""

    components: list[list[float]]
    eigenvalues: list[float]

    @property
    def k(self) -> int:
        return len(self.eigenvalues)

    def explained_ratios(self) -> list[float]:
        vals = np.clip(np.asarray(self.eigenvalues), 0.0, None)
        total = vals.sum()
        return (vals / total).tolist() if total > 0 else [0.0] * len(vals)

    def projection(self, input_col: str = "scaled", prefix: str = "pc_") -> list[Column]:
        """pc_i = s . v_i, without subtracting the mean."""
        comps = np.asarray(self.components)
        cols = []
        if len(comps) > NARROW:
            # An expression for each product would be too long to compile.
            for i in range(self.k):
                products = F.zip_with(input_col, F.lit(comps[:, i].tolist()), lambda x, v: x * v)
                cols.append(F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias(f"{prefix}{i + 1}"))
            return cols
        for i in range(self.k):
            terms = [element(input_col, j) * F.lit(float(comps[j, i])) for j in range(comps.shape[0])]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            cols.append(expr.alias(f"{prefix}{i + 1}"))
        return cols

    def to_json(self) -> dict:
        return {"components": self.components, "eigenvalues": self.eigenvalues}


def covariance(df: DataFrame, input_col: str, size: int) -> tuple[np.ndarray, int]:
    """Covariance matrix (divisor n) from two aggregates: means, then centred cross-products."""
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(element(input_col, i)).alias(f"m{i}") for i in range(size)]).first()
    n = int(first["n"])
    means = [float(first[f"m{i}"]) for i in range(size)]
    centred = [element(input_col, i) - F.lit(means[i]) for i in range(size)]
    exprs = []
    for i in range(size):
        for j in range(i, size):
            exprs.append(F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}"))
    row = df.agg(*exprs).first()
    cov = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"]) / max(n, 1)
    return cov, n


def _list_rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(df: DataFrame, size: int, rows_of: RowsOf, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices, ``size`` columns wide, that ``part`` makes of each batch of vectors.

    Every task adds up its own; the tasks' matrices are then added row by row on the cluster.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(rows_of(batch, size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "v"])

    def add(table: pa.Table) -> pa.Table:
        rows, at = np.unique(table["i"].to_numpy(), return_inverse=True)
        total = np.zeros((len(rows), size))
        np.add.at(total, at, table["v"].combine_chunks().flatten().to_numpy().reshape(-1, size))
        return pa.table({"i": pa.array(rows, pa.int32()), "v": pa.array(list(total), pa.list_(pa.float64()))})

    ship_package(df.sparkSession)
    schema = "i int, v array<double>"
    found = df.mapInArrow(step, schema).groupBy(F.pmod("i", F.lit(64))).applyInArrow(add, schema).toArrow().sort_by("i")
    return found["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)


def wide_covariance(df: DataFrame, size: int, rows_of: RowsOf = _list_rows) -> np.ndarray:
    """Covariance matrix (divisor n) of vectors of any width: the first column of ``df``, or what
    ``rows_of`` makes of a batch.  Only the finished matrix reaches the driver."""
    n = df.count()
    if not n:
        return np.zeros((size, size))
    means = _summed(df, size, rows_of, lambda rows: rows.sum(axis=0, keepdims=True)) / n
    return _summed(df, size, rows_of, lambda rows: (rows - means).T @ (rows - means)) / n


def fit_pca(df: DataFrame, input_col: str = "scaled", k: int | None = None, size: int | None = None) -> PCAModel:
    """Eigen-decomposition of the covariance matrix; the matrix is solved on the driver."""
    size = size or len(df.select(input_col).first()[0])
    cov = covariance(df, input_col, size)[0] if size <= NARROW else wide_covariance(df.select(input_col), size)
    return principal_components(cov, k or size)


def principal_components(cov: np.ndarray, k: int) -> PCAModel:
    """The ``k`` largest eigenvectors, each with a positive entry of largest absolute value."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for i in range(vecs.shape[1]):
        lead = int(np.argmax(np.abs(vecs[:, i])))
        if vecs[lead, i] < 0:
            vecs[:, i] = -vecs[:, i]
    return PCAModel(vecs.tolist(), vals.tolist())


def explained_variance(spark: SparkSession, model: PCAModel) -> DataFrame:
    """(component, ratio) for each fitted component."""
    rows = [(i + 1, float(r)) for i, r in enumerate(model.explained_ratios())]
    return spark.createDataFrame(rows, "component int, ratio double")


def vector_to_columns(df: DataFrame, input_col: str, names: list[str], keep: list[str]) -> DataFrame:
    """Widen an array column into one named double column per element (no Python, no RDD)."""
    return df.select(*keep, *[element(input_col, i).alias(n) for i, n in enumerate(names)])


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document next to the saved tables (through the cluster file system)."""
    spark.createDataFrame([(json.dumps(payload),)], "doc string").coalesce(1).write.mode("errorifexists").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
