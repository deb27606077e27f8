"""Properties every model job must satisfy, checked on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assocflow.plans import cleaning, featurization, modelling


@pytest.fixture(scope="module")
def reg_rows(spark, sf0001):
    return modelling.regression_rows(spark, sf0001).toPandas()


def _train_range(reg_rows):
    train = reg_rows[reg_rows["split"] == "train"]
    return train["y"].min(), train["y"].max()


def _x_key(reg_rows):
    return {r.row_id: tuple(r.x) for r in reg_rows.itertuples()}


def test_least_squares_matches_dense_solution(spark, sf0001, reg_rows):
    train = reg_rows[reg_rows["split"] == "train"]
    x = np.hstack([np.ones((len(train), 1)), np.stack(train["x"].to_numpy())])
    coef, *_ = np.linalg.lstsq(x, train["y"].to_numpy(), rcond=None)
    test = reg_rows[reg_rows["split"] == "test"]
    xt = np.hstack([np.ones((len(test), 1)), np.stack(test["x"].to_numpy())])
    want = dict(zip(test["row_id"], xt @ coef))
    got = {r["row_id"]: r["predicted"] for r in modelling.batch_predict_job(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in got)


@pytest.mark.parametrize("job", ["tree_regression", "forest_regression"])
def test_tree_predictions_stay_in_training_range(spark, sf0001, reg_rows, job):
    lo, hi = _train_range(reg_rows)
    out = getattr(modelling, job + "_job")(spark, sf0001).toPandas()
    assert set(out["row_id"]) == set(reg_rows.loc[reg_rows["split"] == "test", "row_id"])
    assert ((out["predicted"] >= lo - 1e-12) & (out["predicted"] <= hi + 1e-12)).all()
    keys = _x_key(reg_rows)
    by_x = {}
    for r in out.itertuples():
        by_x.setdefault(keys[r.row_id], set()).add(r.predicted)
    assert all(len(v) == 1 for v in by_x.values())


def test_forest_is_repeatable(spark, sf0001):
    a = sorted(map(tuple, modelling.forest_regression_job(spark, sf0001).collect()))
    b = sorted(map(tuple, modelling.forest_regression_job(spark, sf0001).collect()))
    assert a == b


def test_svr_curve_and_objective(spark, sf0001):
    terms = {r["term"]: r["coefficient"] for r in modelling.linear_svr_job(spark, sf0001).collect()}
    curve = modelling.svr_training_curve_job(spark, sf0001).orderBy("step").toPandas()
    assert list(curve["step"]) == list(range(1, len(curve) + 1))
    assert (np.diff(curve["best_objective"]) <= 0).all()
    assert curve["best_objective"].iloc[-1] == pytest.approx(terms["objective"])
    assert np.isfinite(curve[["objective", "best_objective"]].to_numpy()).all()


def test_network_laws(spark, sf0001, reg_rows):
    losses = modelling.conv1d_epoch_losses_job(spark, sf0001).orderBy("epoch").toPandas()
    assert list(losses["epoch"]) == list(range(1, 11))
    assert (losses[["train_loss", "validation_loss"]] >= 0).all().all()
    assert losses["train_loss"].iloc[-1] < losses["train_loss"].iloc[0]
    out = modelling.conv1d_regression_job(spark, sf0001).toPandas()
    assert np.isfinite(out["predicted"]).all()
    train_mean = reg_rows.loc[reg_rows["split"] == "train", "y"].mean()
    baseline = ((out["actual"] - train_mean) ** 2).mean()
    assert ((out["actual"] - out["predicted"]) ** 2).mean() <= 1.1 * baseline


def test_kmeans_laws(spark, sf0001):
    centres = modelling.kmeans_job(spark, sf0001).orderBy("cluster").toPandas()
    assigned = modelling.cluster_assignments_job(spark, sf0001).toPandas()
    rows = featurization.features_and_label_job(spark, sf0001).toPandas()
    assert sorted(centres["cluster"]) == [0, 1, 2]
    assert centres["size"].sum() == len(rows) == len(assigned)
    sizes = assigned.groupby("cluster").size()
    for r in centres.itertuples():
        assert sizes.get(r.cluster, 0) == r.size
    feats = dict(zip(rows["row_id"], map(np.asarray, rows["features"])))
    c = np.stack(centres["center"].to_numpy())
    for r in assigned.itertuples():
        d = ((c - feats[r.row_id]) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-12
    for k in range(3):
        members = [feats[i] for i in assigned.loc[assigned["cluster"] == k, "row_id"]]
        if members:
            assert np.allclose(np.mean(members, axis=0), c[k], atol=1e-4)


@pytest.fixture(scope="module")
def class_rows(spark, sf0001):
    return modelling.classification_rows(spark, sf0001).toPandas()


@pytest.mark.parametrize("job", ["linear_svc", "tree_classification"])
def test_classifier_predicts_training_labels(spark, sf0001, class_rows, job):
    train = class_rows[class_rows["split"] == "train"]
    out = getattr(modelling, job + "_job")(spark, sf0001).toPandas()
    assert set(out["predicted"]) <= set(train["label"])
    assert len(out) == (class_rows["split"] == "test").sum()
    feats = {r.row_id: tuple(r.features) for r in class_rows.itertuples()}
    by_x = {}
    for r in out.itertuples():
        by_x.setdefault(feats[r.row_id], set()).add(r.predicted)
    assert all(len(v) == 1 for v in by_x.values())


def test_leaf_profile_laws(spark, sf0001, class_rows):
    prof = modelling.tree_leaf_profile_job(spark, sf0001).toPandas()
    train = class_rows[class_rows["split"] == "train"]
    assert prof["rows"].sum() == len(train)
    for leaf, grp in prof.groupby("leaf"):
        assert (grp["leaf_rows"] == grp["rows"].sum()).all()
        share = grp["rows"] / grp["rows"].sum()
        assert grp["gini"].iloc[0] == pytest.approx(1 - (share**2).sum())


def test_approx_cardinality_within_five_percent(spark, sf0001):
    import os

    raw = spark.read.parquet(os.path.join(sf0001, "associations.parquet"))
    exact = raw.agg(F.count_distinct("disease_trait").alias("t"), F.count_distinct("snps").alias("v")).first()
    est = cleaning.approx_trait_cardinality_job(spark, sf0001).first()
    assert abs(est["traits"] - exact["t"]) <= 0.05 * exact["t"]
    assert abs(est["variants"] - exact["v"]) <= 0.05 * exact["v"]


def test_variance_tables_agree(spark, sf0001):
    cum = featurization.cumulative_variance_job(spark, sf0001).orderBy("component").toPandas()
    assert (np.diff(cum["ratio"]) <= 1e-12).all() and cum["cumulative"].iloc[-1] == pytest.approx(1.0)
    comp = featurization.components_for_variance_job(spark, sf0001).first()
    assert comp["components"] == int(cum.loc[cum["cumulative"] >= 0.95, "component"].min())
