"""Regressors as stages of a Spark ML pipeline: saved, loaded again, and equal in what they predict."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from assocflow.operators.estimators import ConvolutionalRegressor, LinearSVRegressor

FIELDS = [f"f{i}" for i in range(10)]


@pytest.fixture(scope="module")
def table(spark):
    """Made-up rows on a line, of which one has no label and one no first field."""
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(400, 10))
    y = 2 * x[:, 0] - x[:, 1] + 0.5
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(400)]
    rows += [(400, *[0.5] * 10, None), (401, None, *[0.5] * 9, 1.0)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in FIELDS) + ", effect double")


@pytest.mark.parametrize(
    "stage",
    [LinearSVRegressor(labelCol="effect", predictionCol="guess", epsilon=0.01), ConvolutionalRegressor(labelCol="effect", predictionCol="guess", maxIter=3)],
    ids=["support-vectors", "network"],
)
def test_pipeline_predicts_the_same_after_reloading(spark, table, tmp_path, stage):
    assembler = VectorAssembler(inputCols=FIELDS, outputCol="features", handleInvalid="keep")
    fitted = Pipeline(stages=[assembler, stage]).fit(table)
    fitted.save(str(tmp_path / "model"))
    want = {r["id"]: r["guess"] for r in fitted.transform(table).collect()}
    got = {r["id"]: r["guess"] for r in PipelineModel.load(str(tmp_path / "model")).transform(table).collect()}
    assert got == want
    assert want[400] is not None and want[401] is None
    actual = {r["id"]: r["effect"] for r in table.where("id < 400").collect()}
    error = np.mean([abs(want[i] - actual[i]) for i in actual])
    assert error < np.std(list(actual.values()))


def test_training_without_usable_rows_is_refused(table):
    with pytest.raises(ValueError, match="effect"):
        LinearSVRegressor(featuresCol="x", labelCol="effect").fit(table.where("id = 400").withColumn("x", F.array("f0")))
