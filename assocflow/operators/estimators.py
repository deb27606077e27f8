"""The library's regressors as Spark ML estimators, for use in a ``Pipeline``.

Features may be a vector or an array column.  A fitted model keeps its weights as parameters, so it
is saved, loaded and copied like any other stage.  Rows without features, or with a missing one, get
no prediction; training leaves them out, and rows without a label too.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocflow.operators import conv1d, svr


def _present(x: Column | str) -> Column:
    return F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False))


class _Columns(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def _features(self, df: DataFrame) -> Column:
        name = self.getFeaturesCol()
        return vector_to_array(name) if isinstance(df.schema[name].dataType, VectorUDT) else F.col(name).cast("array<double>")

    def _training_rows(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Columns x and y of the rows to learn from, and the number of features."""
        rows = df.select(self._features(df).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        rows = rows.where(_present("x") & F.col("y").isNotNull() & ~F.isnan("y"))
        first = rows.first()
        if first is None:
            raise ValueError(f"no row has both {self.getFeaturesCol()} and {self.getLabelCol()}")
        return rows, len(first["x"])


class _WeightsModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "the fitted weights, in one list", TypeConverters.toListFloat)

    def _fitted(self, estimator: _Columns, weights: list[float]) -> "_WeightsModel":
        columns = {name: estimator.getOrDefault(name) for name in ("featuresCol", "labelCol", "predictionCol")}
        return self._set(weights=weights, **columns)

    def _score(self, x: Column) -> Column:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        x = self._features(df)
        return df.withColumn(self.getPredictionCol(), F.when(_present(x), self._score(x)))


class LinearSVRegressor(Estimator, _Columns, HasMaxIter, DefaultParamsReadable, DefaultParamsWritable):
    """Linear support-vector regression: ``regularization`` weighs the loss beyond ``epsilon``."""

    regularization = Param(Params._dummy(), "regularization", "weight C of the loss", TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "error that costs nothing", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", regularization=1.0, epsilon=0.1, maxIter=20):
        super().__init__()
        self._setDefault(regularization=1.0, epsilon=0.1, maxIter=20)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "LinearSVRegressionModel":
        rows, d = self._training_rows(df)
        c, epsilon = self.getOrDefault("regularization"), self.getOrDefault("epsilon")
        fitted = svr.fit_linear_svr(rows, d, c, epsilon, max_iter=self.getMaxIter())
        return LinearSVRegressionModel()._fitted(self, [fitted.intercept, *fitted.weights])


class LinearSVRegressionModel(_WeightsModel):
    """``weights`` are the intercept and then one number for each feature."""

    def _score(self, x: Column) -> Column:
        intercept, *slopes = self.getOrDefault("weights")
        return F.aggregate(F.zip_with(x, F.lit(slopes), lambda v, w: v * w), F.lit(intercept), lambda total, v: total + v)


class ConvolutionalRegressor(Estimator, _Columns, HasMaxIter, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """The one-dimensional convolutional network; ``maxIter`` is the number of epochs."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=10, seed=42):
        super().__init__()
        self._setDefault(maxIter=10, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ConvolutionalRegressionModel":
        rows, d = self._training_rows(df)
        fitted = conv1d.fit_conv1d(rows.withColumn("role", F.lit("fit")), d, self.getMaxIter(), seed=self.getSeed())
        flat = np.concatenate([np.ravel(fitted.params[name]) for name in conv1d.parameter_shapes(d)])
        return ConvolutionalRegressionModel()._fitted(self, flat.tolist())._set(width=d)


class ConvolutionalRegressionModel(_WeightsModel):
    """``weights`` are those of all layers in order, for ``width`` features."""

    width = Param(Params._dummy(), "width", "number of features", TypeConverters.toInt)

    def _score(self, x: Column) -> Column:
        d = self.getOrDefault("width")
        params, at = {}, 0
        for name, shape in conv1d.parameter_shapes(d).items():
            size = int(np.prod(shape))
            params[name] = np.reshape(self.getOrDefault("weights")[at : at + size], shape)
            at += size
        # Rows without a prediction still pass through the network: zeros stand in for them.
        return conv1d.Conv1DModel(d, params, []).predict(F.when(_present(x), x).otherwise(F.array_repeat(F.lit(0.0), d)))
