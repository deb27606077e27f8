"""Exact duplicates of texts, found by merging sorted runs of digests in binomial rounds.

Every task sorts the digests of its documents into one run, in which a digest stands once.  Then
partitions exchange pieces of their runs in rounds: in each round a partition cuts its run into
``FAN_IN`` stretches of the digest space, passes one to each partner and merges what it gets.
After log(partitions) rounds each partition owns one stretch, merged from all runs.  Copies
collapse at every level, so a text that makes up a third of the corpus moves as one entry a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocflow.llm.tables import documents, map_arrow
from assocflow.workdir import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Partners in one round of exchange.
FAN_IN = 16
#: Digests in the run that a partition owns after the last round.
RUN_LENGTH = 250_000
#: The length of a text stands behind its digest: entries merge only where both agree.
_ENTRY = np.dtype([("digest", "S40"), ("keep", "<i8"), ("copies", "<i8")])
_NO_ID = np.iinfo(np.int64).min


def _merge(runs: list[np.ndarray], best: np.ufunc) -> np.ndarray:
    """One sorted run from several: the stable sort merges the stretches already in order."""
    run = runs[0] if len(runs) == 1 else np.concatenate(runs)
    run = run[np.argsort(run["digest"], kind="stable")]
    if not len(run):
        return run
    first = np.flatnonzero(np.r_[True, run["digest"][1:] != run["digest"][:-1]])
    out = run[first]
    out["keep"] = best.reduceat(run["keep"], first)
    out["copies"] = np.add.reduceat(run["copies"], first)
    return out


def _pieces(run: np.ndarray, slot: int, level: int, levels: int) -> pa.RecordBatch:
    """The run cut by the digit that this round settles, each piece under its next partition."""
    step = FAN_IN ** (levels - 1 - level)
    # The first four bytes of a digest say which partition owns it in the end.  The digits above
    # this one are the same throughout the run, so the digit rises along it.
    prefix = np.frombuffer(run["digest"].tobytes(), ">u4").reshape(len(run), 10)[:, 0].astype(np.int64)
    digit = (prefix * FAN_IN**levels >> 32) // step % FAN_IN
    cuts = np.searchsorted(digit, np.arange(FAN_IN + 1))
    kept = [d for d in range(FAN_IN) if cuts[d] < cuts[d + 1]]
    slots = [slot + (d - slot // step % FAN_IN) * step for d in kept]
    runs = [run[cuts[d] : cuts[d + 1]].tobytes() for d in kept]
    return pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(runs, pa.binary())], ["slot", "run"])


def digest_groups(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """text_sha256, n_bytes, keep_id and group_size of every distinct digest.

    ``digests`` holds doc_id, text_sha256 and n_bytes.  ``keep`` names the identifier that a
    group retains, its "smallest" or "largest"; a null id only where all are null.
    """
    best = {"smallest": np.minimum, "largest": np.maximum}[keep]
    missing = _NO_ID if keep == "largest" else np.iinfo(np.int64).max
    levels = 1
    while FAN_IN**levels * RUN_LENGTH < digests.count():
        levels += 1

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = np.empty(0, _ENTRY)
        for batch in batches:
            new = np.empty(batch.num_rows, _ENTRY)
            sizes = batch.column("n_bytes").to_numpy(zero_copy_only=False).astype(">i8")
            both = np.empty((batch.num_rows, 40), np.uint8)
            both[:, :32] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
            both[:, 32:] = sizes.view(np.uint8).reshape(-1, 8)
            new["digest"] = both.view("S40").ravel()
            new["keep"] = batch.column("doc_id").fill_null(missing).to_numpy(zero_copy_only=False)
            new["copies"] = 1
            run = _merge([run, new], best)
            if len(run) >= RUN_LENGTH:
                yield _pieces(run, TaskContext.get().partitionId() % FAN_IN**levels, 0, levels)
                run = np.empty(0, _ENTRY)
        if len(run):
            yield _pieces(run, TaskContext.get().partitionId() % FAN_IN**levels, 0, levels)

    runs = map_arrow(
        digests.select("doc_id", "n_bytes", F.unhex("text_sha256").alias("digest")), first_runs, "slot long, run binary"
    )

    def exchange(level: int) -> Callable[[pa.Table], pa.Table]:
        def merge(received: pa.Table) -> pa.Table:
            merged = _merge([np.frombuffer(r, _ENTRY) for r in received.column("run").to_pylist()], best)
            slot = received.column("slot")[0].as_py()
            if level < levels:
                return pa.Table.from_batches([_pieces(merged, slot, level, levels)])
            return pa.table({"slot": pa.array([slot], pa.int64()), "run": pa.array([merged.tobytes()], pa.binary())})

        return merge

    for level in range(1, levels + 1):
        runs = runs.groupBy("slot").applyInArrow(exchange(level), "slot long, run binary")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("run"):
                run = np.frombuffer(blob.as_buffer(), _ENTRY)
                both = np.frombuffer(run["digest"].tobytes(), np.uint8).reshape(-1, 40)
                sizes = np.ascontiguousarray(both[:, 32:]).view(">i8").ravel().astype(np.int64)
                digest = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(run), [None, pa.py_buffer(both[:, :32].tobytes())])
                ids = pa.array(run["keep"], mask=run["keep"] == missing)
                yield pa.RecordBatch.from_arrays(
                    [digest.cast(pa.binary()), pa.array(sizes), ids, pa.array(run["copies"])],
                    ["digest", "n_bytes", "keep_id", "group_size"],
                )

    groups = map_arrow(runs, entries, "digest binary, n_bytes long, keep_id long, group_size long")
    return groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "n_bytes", "keep_id", "group_size")


def mark_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after lower-casing A-Z alone; a null text counts as
    an empty one.  ``kept`` marks the row whose doc_id its group retains.  Rows that repeat both
    doc_id and text are all returned, with equal marks; a null doc_id stays only in a group
    without other ids.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    digests = cut_lineage(
        docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"), F.octet_length(text).cast("long").alias("n_bytes")),
        "text-digests",
    )
    groups = digest_groups(digests, keep)
    return digests.join(groups, ["text_sha256", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents to drop because a later one has the same text."""
    return mark_exact_duplicates(documents(spark, folder), keep="largest")
