"""Hold-out evaluation jobs over stored prediction tables.

Prediction tables hold one row per association and model; exact repeats (a re-appended write)
are dropped first.  ``*_SQL`` constants state each result over views named
``effect_predictions`` and ``trait_predictions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assocflow.operators import diagnostics, metrics
from assocflow.sources.tables import read_table
from assocflow.workdir import cut_lineage


def effect_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_predictions(read_table(spark, folder, "effect_predictions"))


def trait_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.distinct_predictions(read_table(spark, folder, "trait_predictions"))


_EFFECT = (
    "(SELECT association_id, model, any_value(actual) AS actual, any_value(predicted) AS predicted "
    "FROM effect_predictions GROUP BY association_id, model)"
)
_TRAIT = "(SELECT DISTINCT * FROM trait_predictions)"

REGRESSION_METRICS_REPORT_SQL = f"""
SELECT model, CAST(count(*) AS BIGINT) AS rows,
       sum((actual - predicted) * (actual - predicted)) / count(*) AS mse,
       sqrt(sum((actual - predicted) * (actual - predicted)) / count(*)) AS rmse,
       sum(abs(actual - predicted)) / count(*) AS mae,
       CASE WHEN isnan(sum((actual - predicted) * (actual - predicted))) THEN 'NaN'::DOUBLE
            WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM {_EFFECT} GROUP BY model
"""
MSE_SQL = f"SELECT model, sum((actual - predicted) * (actual - predicted)) / count(*) AS mse FROM {_EFFECT} GROUP BY model"
RMSE_SQL = f"SELECT model, sqrt(sum((actual - predicted) * (actual - predicted)) / count(*)) AS rmse FROM {_EFFECT} GROUP BY model"
MAE_SQL = f"SELECT model, sum(abs(actual - predicted)) / count(*) AS mae FROM {_EFFECT} GROUP BY model"
TARGET_RANGE_SQL = f"SELECT model, min(actual) AS min_actual, max(actual) AS max_actual FROM {_EFFECT} GROUP BY model"
ACTUAL_VS_PREDICTED_SQL = f"""
WITH p AS {_EFFECT},
b AS (SELECT model, min(actual) AS lo, max(actual) AS hi FROM p GROUP BY model),
g AS (
  SELECT p.model,
    CASE WHEN hi = lo THEN 0 ELSE CAST(least(greatest(floor(20.0 * (actual - lo) / (hi - lo)), 0), 19) AS INTEGER) END AS actual_bucket,
    CASE WHEN hi = lo THEN 0 ELSE CAST(least(greatest(floor(20.0 * (predicted - lo) / (hi - lo)), 0), 19) AS INTEGER) END AS predicted_bucket
  FROM p JOIN b USING (model) WHERE NOT isnan(predicted))
SELECT model, actual_bucket, predicted_bucket, CAST(count(*) AS BIGINT) AS rows FROM g
GROUP BY model, actual_bucket, predicted_bucket
"""
CONFUSION_TABLE_SQL = f"SELECT model, actual, predicted, CAST(count(*) AS BIGINT) AS rows FROM {_TRAIT} GROUP BY model, actual, predicted"
PER_CLASS_METRICS_SQL = f"""
WITH c AS (SELECT model, actual, predicted, count(*) AS rows FROM {_TRAIT} GROUP BY ALL),
l AS (
  SELECT model, actual AS label, rows AS support, 0 AS predicted_count, CASE WHEN actual = predicted THEN rows ELSE 0 END AS tp FROM c
  UNION ALL
  SELECT model, predicted AS label, 0, rows, 0 FROM c),
s AS (SELECT model, label, CAST(sum(support) AS BIGINT) AS support, CAST(sum(predicted_count) AS BIGINT) AS predicted_count,
             CAST(sum(tp) AS BIGINT) AS tp FROM l GROUP BY model, label)
SELECT model, label, support, predicted_count, tp,
       CASE WHEN predicted_count = 0 THEN 1.0 ELSE tp / predicted_count END AS precision,
       CASE WHEN support = 0 THEN NULL ELSE tp / support END AS recall,
       2.0 * tp / (support + predicted_count) AS f1
FROM s
"""
CLASSIFICATION_METRICS_REPORT_SQL = f"""
WITH m AS ({PER_CLASS_METRICS_SQL})
SELECT model, CAST(sum(support) AS BIGINT) AS rows, CAST(count_if(support > 0) AS BIGINT) AS classes,
       sum(tp) / sum(support) AS accuracy,
       sum(CASE WHEN support > 0 THEN support * precision ELSE 0 END) / sum(support) AS precision,
       sum(CASE WHEN support > 0 THEN support * recall ELSE 0 END) / sum(support) AS recall,
       sum(CASE WHEN support > 0 THEN support * f1 ELSE 0 END) / sum(support) AS f1
FROM m GROUP BY model
"""
ACCURACY_SQL = f"SELECT model, accuracy FROM ({CLASSIFICATION_METRICS_REPORT_SQL})"
WEIGHTED_PRECISION_SQL = f"SELECT model, precision FROM ({CLASSIFICATION_METRICS_REPORT_SQL})"
WEIGHTED_RECALL_SQL = f"SELECT model, recall FROM ({CLASSIFICATION_METRICS_REPORT_SQL})"
WEIGHTED_F1_SQL = f"SELECT model, f1 FROM ({CLASSIFICATION_METRICS_REPORT_SQL})"


def regression_metrics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """rows, mse, rmse, mae, r2 and the actual range per regression model."""
    return metrics.regression_report(effect_predictions(spark, folder))


def mse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared hold-out error per regression model."""
    return metrics.regression_report(effect_predictions(spark, folder)).select("model", "mse")


def rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared hold-out error per regression model."""
    return metrics.regression_report(effect_predictions(spark, folder)).select("model", "rmse")


def mae_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute hold-out error per regression model."""
    return metrics.regression_report(effect_predictions(spark, folder)).select("model", "mae")


def target_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest actual effect per regression model."""
    return metrics.target_range(effect_predictions(spark, folder))


def actual_vs_predicted_job(spark: SparkSession, folder: str, buckets: int = 20) -> DataFrame:
    """Actual-versus-predicted counts on a 20 x 20 grid per regression model."""
    # Bounds and counts both read the de-duplicated predictions: de-duplicate once.
    return diagnostics.actual_vs_predicted(cut_lineage(effect_predictions(spark, folder), "predictions"), buckets)


def confusion_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows per classifier, actual and predicted trait."""
    return metrics.confusion_table(trait_predictions(spark, folder))


def per_class_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per classifier and trait."""
    return metrics.per_class(metrics.confusion_table(trait_predictions(spark, folder)))


def classification_metrics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """rows, classes, accuracy and weighted precision, recall and F1 per classifier."""
    return metrics.classification_report(trait_predictions(spark, folder))


def accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return classification_metrics_report_job(spark, folder).select("model", "accuracy")


def weighted_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    return classification_metrics_report_job(spark, folder).select("model", "precision")


def weighted_recall_job(spark: SparkSession, folder: str) -> DataFrame:
    return classification_metrics_report_job(spark, folder).select("model", "recall")


def weighted_f1_job(spark: SparkSession, folder: str) -> DataFrame:
    return classification_metrics_report_job(spark, folder).select("model", "f1")
