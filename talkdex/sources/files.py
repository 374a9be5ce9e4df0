"""I/O helpers for text files, landed Parquet files and directories of recordings."""

from __future__ import annotations

import fnmatch
import os
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from talkdex import schemas
from talkdex.operators.tasks import expand_rows
from talkdex.session import task_count
from talkdex.sources.filesystem import (
    Location,
    resolve_worker_filesystem,
    write_atomically,
)
from talkdex.sources.tables import empty_dataframe

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

_ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores only if ``path`` holds just a few small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = Location(df.sparkSession, path).usage()
    if n_files < parallelism and n_bytes <= _ROW_GROUP_BYTES:
        return df.repartition(parallelism, df.columns[0])
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``line`` and a ``line_id`` that sorts in input order.

    Files are ordered by name. The id is a struct because numbering lines across splits would
    require a second pass.
    """
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), col("value").alias("line")
    )


def read_parquet_recursive(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files under ``folder``, regardless of what wrote them."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, modification time and length of each file without opening it.

    A missing directory yields no rows. On a mounted filesystem, paths are streamed to tasks that
    stat them in parallel, so no process holds the full listing. Other stores do not support
    streaming a listing from a task, so they use Spark's file source.
    """
    location = Location(spark, folder)
    if not location.exists():
        return empty_dataframe(spark, schemas.FILES).drop("content")
    if not (root := location.qualified()).startswith("file:"):
        # Coalesce because Spark partitions by file size, although a listing reads no content.
        files = _read_binary_files(spark.read, folder, "*").drop("content")
        return files.coalesce(spark.sparkContext.defaultParallelism)
    root_df = spark.range(0, 1, 1, 1).select(lit(root).alias("path"))
    paths = expand_rows(root_df, lambda: _list_mounted_files, ["path"], "path STRING")
    rebalanced = paths.hint("rebalance", "path")
    return expand_rows(
        rebalanced, lambda: _stat_file, ["path"], "modified_at TIMESTAMP, length BIGINT"
    )


def _list_mounted_files(folder: str) -> Iterator[tuple[str]]:
    with os.scandir(folder.removeprefix("file:")) as entries:
        yield from ((f"{folder}/{entry.name}",) for entry in entries if entry.is_file())


def _stat_file(path: str) -> Iterator[tuple[int, int]]:
    """Yield mtime and size if the file still exists. Temp files may be renamed after listing."""
    with suppress(FileNotFoundError):
        file_stat = os.stat(path.removeprefix("file:"))
        yield file_stat.st_mtime_ns // 1_000, file_stat.st_size


def write_lines(lines: DataFrame, folder: str, stem: str, key: str) -> None:
    """Write the ``line`` column to ``stem-N.json`` files in ``folder``, replacing their content.

    A rerun overwrites every matching file and deletes none. Lines are hash-partitioned by ``key``,
    so even an interrupted rerun leaves no duplicates as long as the file count is unchanged.
    """
    spark = lines.sparkSession
    location = Location(spark, folder)
    name_matches = (
        re.fullmatch(rf"{re.escape(stem)}-(\d+)\.json", name)
        for name in location.child_names()
    )
    n_files = max(
        [task_count(spark), *(int(match[1]) + 1 for match in name_matches if match)]
    )
    location.make_folder()
    target_uri = location.for_tasks()

    def write_bucket(
        bucket_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = ("".join(batch["text"].to_pylist()).encode() for batch in batches)
        write_atomically(
            *resolve_worker_filesystem(target_uri),
            f"{stem}-{bucket_key[0].as_py():05d}.json",
            blocks,
        )
        yield pa.record_batch({"file": [bucket_key[0].as_py()]})

    bucketed_lines = lines.select(
        pmod(xxhash64(key), lit(n_files)), concat("line", lit("\n"))
    )
    all_buckets = spark.range(n_files).select(
        col("id").alias("file"), lit("").alias("text")
    )
    written_files = (
        all_buckets.union(bucketed_lines)
        .groupBy("file")
        .applyInArrow(write_bucket, "file BIGINT")
    )
    written_files.write.format("noop").mode("append").save()


def read_recordings(
    spark: SparkSession,
    folder: str,
    pattern: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Recursively read non-hidden, non-empty files whose names match a glob, including content."""
    files = _read_binary_files(reader or spark.read, folder, pattern)
    return select_files(files, "*", root=Location(spark, folder).qualified())


def recordings_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for large audio rows that checks Parquet page size every row, not every 100."""
    page_check_options = {
        f"parquet.page.size.row.check.{bound}": "1" for bound in ("min", "max")
    }
    return df.write.options(**page_check_options)


def select_files(files: DataFrame, pattern: str, root: str = "") -> DataFrame:
    """Filter a table of files to those that a recursive directory scan would read.

    The name must match the glob ``pattern``, the file must not be empty, and no path component
    below ``root`` may start with a dot or an underscore.
    """
    name_regex = rf"\A{fnmatch.translate(pattern)}\z"
    is_hidden = substr("path", lit(len(root) + 1)).rlike(r"(\A|/)[._]")
    matches_pattern = substring_index("path", "/", -1).rlike(name_regex)
    return files.filter((col("length") > 0) & matches_pattern & ~is_hidden)


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return files.withColumnRenamed("modificationTime", "modified_at")
