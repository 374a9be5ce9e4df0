"""Filesystem utilities for local disks, HDFS and object stores."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing, suppress
from urllib.parse import urlencode

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A path resolved through the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as it appears in file listings."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def for_tasks(self) -> str:
        """Return the URI for ``resolve_worker_filesystem``, with Spark's S3 endpoint and region."""
        path = self.qualified()
        if not path.startswith("s3a://"):
            return path
        endpoint, region = (
            self._settings.get(f"fs.s3a.endpoint{suffix}") for suffix in ("", ".region")
        )
        return to_arrow_s3_uri(path, endpoint, region)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Fetch all paths as a single string, since every JVM call is a round trip.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def usage(self) -> tuple[int, int]:
        """Return the number of files at or below this path and their total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove_folder(self) -> None:
        """Recursively delete this directory. Use only on a directory the caller just created."""
        self._files.delete(self._path, True)

    def create(self, content: bytes) -> None:
        """Write a small new file. Never overwrites an existing file."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def read(self) -> bytes:
        """Read a small file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def to_arrow_s3_uri(hadoop_path: str, endpoint: str | None, region: str | None) -> str:
    """Convert an ``s3a://`` path to an Arrow URI. Credentials come from the executor environment."""
    scheme, _, host = (endpoint or "").rpartition("://")
    options = {"scheme": scheme, "endpoint_override": host, "region": region}
    query = urlencode({name: value for name, value in options.items() if value})
    return f"s3://{hadoop_path.removeprefix('s3a://')}?{query}".removesuffix("?")


def resolve_worker_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Location.for_tasks`` URI to an Arrow filesystem and path on a Python worker."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(path)


def write_atomically(
    fs: arrow_fs.FileSystem, root: str, name: str, blocks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file, then rename it so readers never see a partial write."""
    temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
    try:
        with fs.open_output_stream(temp_path) as stream:
            for block in blocks:
                stream.write(block)
        fs.move(temp_path, f"{root}/{name}")
    except OSError:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
