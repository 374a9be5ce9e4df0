"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and batched jobs repeatedly build the same plans. These settings reuse generated
    # code and Python workers across batches, and skip call-site capture for each expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows hold full response bodies and transcripts, so the default 4,096 can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Several copies of each Arrow batch for a Python worker are held outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Streams never drop late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving SQL settings configured by the cluster or caller."""
    builder = SparkSession.builder.appName("talkdex").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return with_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def with_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the jobs expect, without overriding explicit session settings."""
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when data size does not reflect processing cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="talkdex-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/talkdex-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so Spark has size statistics and can prune columns."""
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
