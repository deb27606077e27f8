"""Incremental jobs over an association feed, restartable from their checkpoints.

The feed is a folder of parquet files read with ``readStream`` under the declared export
schema.  Each job writes its result through ``foreachBatch`` into a folder per micro-batch
(``epoch=<id>``, overwritten if the batch is replayed), so a restart after a failure neither
loses nor double-counts rows.  No watermark is used: late rows are never dropped, and the
state kept is exactly what the result needs (one running row for the profile, the set of
distinct combinations for de-duplication).  At scale, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so that state lives
on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assocflow.functions.missing import missing_flags
from assocflow.operators.clean import complete, distinct_rows, select_fields

from assocflow.schema import ASSOCIATIONS_SCHEMA, KEY, LABEL, ROW_ID, SELECTED_FIELDS
from assocflow.workdir import new_folder


@dataclass
class FeedSource:
    """Where the feed lands: a folder, the file name pattern and files per micro-batch."""

    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("parquet").schema(ASSOCIATIONS_SCHEMA).option("pathGlobFilter", self.pattern)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder)


def _snapshot_writer(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot of the highest micro-batch written under ``path``."""
    epochs = spark.read.parquet(path).select(F.max("epoch")).scalar()
    return spark.read.parquet(path).filter(F.col("epoch") == epochs).drop("epoch")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(writer: DataStreamWriter, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Pass everything that has arrived to ``write``, batch by batch, from where the checkpoint stands."""
    _run(writer.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())


def run_missing_profile(spark: SparkSession, source: FeedSource, output: str) -> DataFrame:
    """Keep the raw missing-value profile current; returns the latest profile."""
    stream = source.read(spark)
    flags = stream.select(*[f.cast("int").alias(f"m_{i}") for i, f in enumerate(missing_flags(stream, SELECTED_FIELDS))])
    profile = flags.agg(*[F.sum(f"m_{i}").cast("bigint").alias(name) for i, name in enumerate(SELECTED_FIELDS)])
    query = (
        profile.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .foreachBatch(_snapshot_writer(f"{output}/snapshots"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    snap = latest_snapshot(spark, f"{output}/snapshots")
    return snap.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in SELECTED_FIELDS])


def run_trait_share(spark: SparkSession, source: FeedSource, output: str) -> DataFrame:
    """Counts per trait of first-seen complete combinations; returns counts and percentages."""
    stream = select_fields(source.read(spark), key=None).filter(complete())
    counts = stream.dropDuplicates(SELECTED_FIELDS).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .foreachBatch(_snapshot_writer(f"{output}/snapshots"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    snap = latest_snapshot(spark, f"{output}/snapshots")
    total = snap.select(F.sum("count")).scalar()
    return snap.select(LABEL, "count", (F.col("count") / total * F.lit(100)).alias("percentage"))


def run_clean_ingest(spark: SparkSession, source: FeedSource, output: str) -> DataFrame:
    """Append the cleaned feed to a table keyed by the eleven-field combination.

    Complete rows feed a streaming ``min(association_id)`` per combination in update mode: each
    micro-batch emits the combinations it inserted or whose row_id it lowered, written as that
    batch's delta.  Incomplete rows go to a quarantine with their association_id.  Reading the
    table resolves the deltas (smallest row_id per combination).
    """
    stream = source.read(spark)
    cleaned = (
        select_fields(stream)
        .filter(complete())
        .groupBy(*SELECTED_FIELDS)
        .agg(F.min(KEY).alias(ROW_ID))
        .select(ROW_ID, *SELECTED_FIELDS)
    )
    upserts = (
        cleaned.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/_checkpoint/table")
        .foreachBatch(_snapshot_writer(f"{output}/table"))
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        select_fields(stream)
        .filter(~complete())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output}/_checkpoint/quarantine")
        .option("path", f"{output}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run(upserts)
    _run(quarantine)
    return read_cleaned_table(spark, output)


def read_cleaned_table(spark: SparkSession, output: str) -> DataFrame:
    """The current cleaned table: every micro-batch delta resolved to one row per combination."""
    deltas = spark.read.parquet(f"{output}/table").drop("epoch")
    return distinct_rows(deltas, SELECTED_FIELDS, ROW_ID)


def association_feed(folder: str) -> FeedSource:
    """The association table as a feed, whether it is one file or a folder of part files."""
    return FeedSource(f"{folder.rstrip('/')}/{{associations}}.parquet")


def streaming_missing_profile_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The raw missing-value profile maintained by a restartable stream over the feed."""
    return run_missing_profile(spark, association_feed(folder), output or new_folder(spark, "stream-profile"))


def streaming_trait_share_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The cleaned trait-share report maintained by a restartable stream over the feed."""
    return run_trait_share(spark, association_feed(folder), output or new_folder(spark, "stream-share"))


def streaming_clean_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The cleaned table built incrementally by a restartable stream over the feed."""
    return run_clean_ingest(spark, association_feed(folder), output or new_folder(spark, "stream-clean"))
