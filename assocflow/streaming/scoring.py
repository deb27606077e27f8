"""Scoring associations as they arrive, with a stored regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assocflow.plans.modelling import EffectModel, fit_effect_model
from assocflow.schema import FEATURE_ORDER, KEY
from assocflow.streaming.feeds import FeedSource, association_feed, run_batches
from assocflow.workdir import new_folder


def run_effect_scoring(spark: SparkSession, source: FeedSource, model_path: str, output: str) -> DataFrame:
    """Score what has arrived since the last run; returns all predictions so far.

    The stream remembers the ids that it has scored, so copies that arrive later add nothing, and
    a batch that is repeated after a failure replaces its own earlier output.
    """
    model = EffectModel.load(spark, model_path)
    arriving = source.read(spark).select(KEY, *FEATURE_ORDER).dropDuplicates([KEY])
    table = f"{output}/predictions"

    def score(batch: DataFrame, epoch: int) -> None:
        model.predict(batch).write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    run_batches(arriving.writeStream.outputMode("append"), f"{output}/_checkpoint", score)
    return spark.read.parquet(table).drop("epoch")


def streaming_effect_scoring_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit and store the least-squares model, then predict the effect of every association that a stream delivers."""
    output = output or new_folder(spark, "stream-effects")
    fit_effect_model(spark, folder).save(f"{output}/model")
    return run_effect_scoring(spark, association_feed(folder), f"{output}/model", output)
