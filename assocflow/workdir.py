"""Where jobs keep the tables they write and the checkpoints that cut lineage.

On a cluster the shared folder comes from the session setting ``spark.checkpoint.dir``.  Only a
local session (tests, a laptop) may fall back to a fresh temporary folder, because a
machine-local folder is invisible to remote executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTING = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    The setting cannot be changed in a running session, so a local one without it gets a
    temporary folder through its context.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None) or sc.getConf().get(_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="assocflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared root for one job's output."""
    return f"{shared_root(spark)}/assocflow/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared folder and continue from it.

    Later jobs, retries after a lost executor and repeated reads all start from the written
    table instead of recomputing the plan that produced it.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    for tables in _COLLECTED[-1:]:
        tables.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


_COLLECTED: list[list[str]] = []


@contextmanager
def collected_tables() -> Iterator[list[str]]:
    """The folders of the stage tables that ``cut_lineage`` writes within the block, in order.

    Once a later table holds what is still needed, ``remove_tables`` frees the others.
    """
    _COLLECTED.append([])
    try:
        yield _COLLECTED[-1]
    finally:
        _COLLECTED.pop()


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Delete stage tables of this run, as listed by ``collected_tables``."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(settings).delete(path, True)


def store(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet (to ``path`` or a new shared folder) and return the re-read table."""
    spark = df.sparkSession
    target = path or new_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Arrow-batch functions defined here are pickled by reference, so executors must be able to
    import ``assocflow``; the package is zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="assocflow-py-"), "assocflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for CPU-heavy passes (small inputs often arrive as one file)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
