"""CSV round trips and restartable streams over a landing folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from assocflow.operators.clean import clean_associations
from assocflow.operators.profile import missing_profile
from assocflow.schema import ASSOCIATIONS_SCHEMA
from assocflow.plans.modelling import fit_effect_model
from assocflow.streaming.feeds import FeedSource, run_clean_ingest, run_missing_profile, run_trait_share
from assocflow.streaming.scoring import run_effect_scoring


@pytest.fixture
def landing(spark, sf0001):
    """The smallest association table split into five feed files, delivered in two rounds."""
    raw = spark.read.parquet(os.path.join(sf0001, "associations.parquet"))
    parts = raw.withColumn("_p", F.pmod(F.col("association_id"), F.lit(5)))
    staging = os.path.join(tempfile.mkdtemp(prefix="feed-stage-"), "parts")
    parts.write.partitionBy("_p").parquet(staging)
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-"), "landing")
    os.makedirs(folder)
    return raw, staging, folder


def _deliver(spark, staging, folder, which):
    for p in which:
        spark.read.parquet(os.path.join(staging, f"_p={p}")).coalesce(1).write.parquet(os.path.join(folder, f"batch{p}"))


def test_streams_survive_restart_and_match_batch(spark, landing):
    raw, staging, folder = landing
    out = tempfile.mkdtemp(prefix="stream-out-")
    feed = FeedSource(folder + "/*", "*.parquet", files_per_batch=1)
    _deliver(spark, staging, folder, [0, 1])
    run_clean_ingest(spark, feed, out + "/clean")
    run_missing_profile(spark, feed, out + "/profile")
    run_trait_share(spark, feed, out + "/share")
    _deliver(spark, staging, folder, [2, 3, 4])
    cleaned = run_clean_ingest(spark, feed, out + "/clean")
    profile = run_missing_profile(spark, feed, out + "/profile")
    share = run_trait_share(spark, feed, out + "/share")
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, clean_associations(raw).collect()))
    assert tuple(profile.first()) == tuple(missing_profile(raw).first())
    want = {r["disease_trait"]: r["count"] for r in clean_associations(raw).groupBy("disease_trait").count().collect()}
    assert {r["disease_trait"]: r["count"] for r in share.collect()} == want


def test_effects_are_scored_once_across_restarts(spark, sf0001, landing):
    raw, staging, folder = landing
    out = tempfile.mkdtemp(prefix="stream-out-")
    model = fit_effect_model(spark, sf0001)
    model.save(out + "/model")
    feed = FeedSource(folder + "/*", "*.parquet", files_per_batch=1)
    _deliver(spark, staging, folder, [0, 1])
    first = run_effect_scoring(spark, feed, out + "/model", out).count()
    # One part is delivered a second time, under another name.
    spark.read.parquet(os.path.join(staging, "_p=0")).coalesce(1).write.parquet(os.path.join(folder, "again"))
    _deliver(spark, staging, folder, [2, 3, 4])
    found = run_effect_scoring(spark, feed, out + "/model", out).collect()
    want = {r["association_id"]: r for r in model.predict(raw.dropDuplicates(["association_id"])).collect()}
    assert 0 < first < len(found) == len(want)
    for row in found:
        other = want[row["association_id"]]
        assert row["actual"] == other["actual"] and row["predicted"] == pytest.approx(other["predicted"], abs=1e-9)
