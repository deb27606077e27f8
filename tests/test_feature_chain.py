"""The fitted feature chain against a row-by-row rebuild, and as a stage of a saved pipeline."""

from collections import Counter

import numpy as np
from pyspark.ml import Pipeline, PipelineModel

from assocflow.operators.estimators import LinearSVRegressor
from assocflow.operators.feature_chain import FeatureChain
from assocflow.operators.split import split_column
from assocflow.plans.featurization import fitted_feature_chain_job
from assocflow.plans.preparation import cleaned
from assocflow.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS


def _rebuilt(rows):
    """row_id and components of every row, learned from the training rows."""
    train = [r for r in rows if r["split"] == "train"]
    codes = {}
    for field in CATEGORICAL_FIELDS:
        counts = Counter(r[field] for r in train if r[field] is not None)
        codes[field] = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}

    def vectors(some):
        x = [[r[f] for f in NUMERIC_FIELDS] + [codes[f].get(r[f], len(codes[f])) for f in CATEGORICAL_FIELDS] for r in some]
        return np.array(x, float)

    x = vectors(train)
    x = x[~np.isnan(x).any(axis=1)]
    low, width = x.min(axis=0), np.ptp(x, axis=0)

    def scaled(x):
        return np.where(width > 0, (x - low) / np.where(width > 0, width, 1), 0.5)

    axes = np.linalg.eigh(np.cov(scaled(x), rowvar=False))[1][:, ::-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])
    every = vectors(rows)
    return {r["row_id"]: c for r, v, c in zip(rows, every, scaled(every) @ axes) if not np.isnan(v).any()}


def test_components_equal_a_rebuild(spark, sf0001):
    want = _rebuilt(cleaned(spark, sf0001).withColumn("split", split_column()).collect())
    found = fitted_feature_chain_job(spark, sf0001).collect()
    assert len(found) == len(want) > 0
    assert {r["split"] for r in found} == {"train", "test"}
    for r in found:
        assert np.allclose([r[f"pc_{i}"] for i in range(1, 12)], want[r["row_id"]], atol=1e-6)


def test_chain_is_a_pipeline_stage(spark, tmp_path):
    # Made-up rows; the last ones hold an unseen kind, no kind and no size.
    rows = [(i, float(i % 7), "abc"[i % 3], 2.0 * (i % 7) + i % 3) for i in range(90)]
    schema = "id long, size double, kind string, label double"
    chain = FeatureChain(numericCols=["size"], categoricalCols=["kind"])
    model = Pipeline(stages=[chain, LinearSVRegressor(featuresCol="scaled")]).fit(spark.createDataFrame(rows, schema))
    model.save(str(tmp_path / "model"))
    odd = spark.createDataFrame([*rows, (90, 1.0, "z", None), (91, 1.0, None, None), (92, None, "a", None)], schema)
    found = {r["id"]: r for r in PipelineModel.load(str(tmp_path / "model")).transform(odd).collect()}
    assert {i: r["prediction"] for i, r in found.items()} == {r["id"]: r["prediction"] for r in model.transform(odd).collect()}
    assert found[90]["kind_index"] == found[91]["kind_index"] == 3 and 92 not in found
    assert all(abs(found[i]["prediction"] - label) < 0.2 for i, _, _, label in rows)
