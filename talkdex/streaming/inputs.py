"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from talkdex.session import new_work_folder, task_count
from talkdex.sources.files import read_parquet_recursive, read_recordings
from talkdex.sources.filesystem import Location

# By default, Spark skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# A table copied for replay gets one file per batch for every this many bytes of its size,
# capped at one file per task in each batch.
_REPLAY_BYTES = 2 << 20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder`` or its subfolders."""
    reader = _create_stream_reader(spark, files_per_batch).schema(schema)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


def read_recordings_stream(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream recordings whose names match a glob as they arrive in ``folder`` or its subfolders."""
    return read_recordings(
        spark, folder, pattern, _create_stream_reader(spark, files_per_batch)
    )


def replay_table(
    spark: SparkSession, table_path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table unchanged as a stream of about ``n_batches`` batches, for backfills.

    The table is read in place unless it has too few files for that many batches, in which case a
    repartitioned copy is first written to the shared folder.
    """
    table = read_parquet_recursive(spark, table_path, schema)
    n_files = len(table.inputFiles())
    if n_files < n_batches:
        _, n_bytes = Location(spark, table_path).usage()
        n_files = n_batches * min(n_bytes // _REPLAY_BYTES + 1, task_count(spark))
        table_path = new_work_folder(spark, "replay")
        table.repartition(n_files).write.parquet(table_path)
    return read_parquet_stream(
        spark, table_path, schema, math.ceil(n_files / n_batches)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
