"""Predicted effects of associations reported without one, against a row-by-row rebuild."""

import math

import pytest

from assocflow.operators.features import MinMaxModel
from assocflow.plans.modelling import EffectModel, LinearFit, predict_missing_effects
from assocflow.plans.preparation import associations, prepare
from assocflow.schema import FEATURE_ORDER, NUMERIC_FIELDS, REGRESSION_POSITIONS


def _missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def test_missing_effects_match_a_rebuild(spark, sf0001):
    prepared = prepare(spark, sf0001)
    fit = LinearFit(0.5, [0.1 * (j + 1) for j in range(9)])
    codes = {(r["field"], r["value"]): r["code"] for r in prepared.dictionary.collect()}
    sizes = {f: sum(field == f for field, _ in codes) for f in FEATURE_ORDER}
    expected = {}
    for row in associations(spark, sf0001).collect():
        if not _missing(row["or_or_beta"]):
            continue
        total = fit.intercept
        for weight, i in zip(fit.weights, REGRESSION_POSITIONS):
            field, lo, hi = FEATURE_ORDER[i], prepared.minmax.mins[i], prepared.minmax.maxs[i]
            value = row[field] if field in NUMERIC_FIELDS else codes.get((field, row[field]), sizes[field])
            if total is None or _missing(value):
                total = None
            else:
                total += weight * (0.5 if lo == hi else (value - lo) / (hi - lo))
        expected[row["association_id"]] = total
    found = predict_missing_effects(associations(spark, sf0001), EffectModel(prepared.dictionary, prepared.minmax, fit)).collect()
    assert expected and len(found) == len(expected)
    for row in found:
        want = expected[row["association_id"]]
        assert row["predicted"] is None if want is None else row["predicted"] == pytest.approx(want, abs=1e-9)


def test_missing_values_stay_missing_in_constant_fields(spark):
    rows = [(1, [2.0, 5.0]), (2, [None, 5.0]), (3, [2.0, None]), (4, [float("nan"), 7.0])]
    scaled = MinMaxModel([2.0, 5.0], [2.0, 6.0]).transform(spark.createDataFrame(rows, "id long, features array<double>"))
    found = {r["id"]: r["scaled"] for r in scaled.collect()}
    assert found[1] == [0.5, 0.0] and found[2] == [None, 0.0] and found[3] == [0.5, None]
    assert math.isnan(found[4][0]) and found[4][1] == 2.0
