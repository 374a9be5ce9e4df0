"""Persisted tables: plain folders in which each write creates a numbered subfolder.

A subfolder is committed once it has a ``_SUCCESS`` marker, so an interrupted job leaves the table
unchanged. Committed writes are never overwritten or deleted, so a job can replace the table it is
reading and concurrent readers are unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from talkdex.operators.keyed import last_per_key
from talkdex.sources.filesystem import Location

_FULL_SUFFIX = "-full"
_BATCH_FOLDER_PATTERN = re.compile(rf"batch-(\d+)(?:{_FULL_SUFFIX}|-since-(\d+))?")
_FOLDERS_PER_MERGE = 16
# An empty write produces one schema-only file, well below this size.
_NON_EMPTY_THRESHOLD_BYTES = 8_192


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


class LandingTable:
    """A Parquet table whose ``batch`` column identifies the write that added each row.

    Each appended row is stored in exactly one file, so streams and other tools can read the folder
    too. ``seed_path`` points to an existing Parquet table of initial rows, which is read in place
    and never modified. ``write_options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        seed_path: str | None = None,
        write_options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._seed = seed_path
        self._write_options = write_options or {}

    def exists(self) -> bool:
        """Return whether the table has a committed write or a seed."""
        return any(self._newest_first())

    def version(self) -> int:
        """Return the latest committed batch id, or 0 if there is none."""
        return next((batch_id for batch_id, _ in self._newest_first()), 0)

    def read(self, after: int = -1) -> DataFrame:
        """Return a snapshot of the table, optionally limited to rows written ``after`` a version."""
        newer_batches = takewhile(lambda entry: entry[0] > after, self._newest_first())
        df = self._load([folder for _, folder in newer_batches])
        return df if after < 0 else df.filter(col("batch") > after)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows read back from storage, to avoid recomputation."""
        return self._finish(self._write(df))

    def live_folders(self) -> dict[int, str]:
        """Return the table's active folders by batch id, newest first."""
        return dict(self._newest_first())

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield active batches newest first, checking markers lazily and skipping superseded ones."""
        min_covered_id = math.inf
        for batch_id, folder in sorted(self._folders().items(), reverse=True):
            if (
                batch_id < min_covered_id
                and Location(self.spark, f"{folder}/_SUCCESS").exists()
            ):
                yield batch_id, folder
                if folder.endswith(_FULL_SUFFIX):
                    return
                min_covered_id = _first_batch_id(folder)
        if self._seed:
            yield 0, self._seed

    def _folders(self) -> dict[int, str]:
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch,
            Location(self.spark, self.path).child_names(),
        )
        return {int(match[1]): f"{self.path}/{match[0]}" for match in matches if match}

    def _write(self, df: DataFrame, suffix: str = "", keep_batch: bool = False) -> str:
        """Write ``df`` to the next batch folder without committing it, and return the path."""
        batch_id = max(self._folders(), default=0) + 1
        folder = f"{self.path}/batch-{batch_id:06d}{suffix}"
        cast_exprs = [
            f"CAST({' AS '.join(column.split())})" for column in self._schema.split(",")
        ]
        writer = df.selectExpr(
            *cast_exprs, "batch" if keep_batch else f"{batch_id}L AS batch"
        ).write
        writer = writer.options(**self._write_options)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder)
        return folder

    def _finish(self, folder: str) -> DataFrame:
        marker = Location(self.spark, f"{folder}/_SUCCESS")
        if not marker.exists():
            marker.create(b"")
        return self._load([folder])

    def _load(self, folders: list[str]) -> DataFrame:
        schema = f"{self._schema}, batch BIGINT"
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)


class CompactingTable(LandingTable):
    """A table that supports full replacement and compacts appends to keep reads cheap.

    An empty append to an existing table adds no folder. Every 16 folders of the same tier are
    merged into one that supersedes them, so the number of active folders grows logarithmically.
    """

    def base_version(self) -> int:
        """Return the batch id of the latest full replacement, or 0 if there is none."""
        full_batch_ids = (
            batch_id
            for batch_id, folder in self.live_folders().items()
            if folder.endswith(_FULL_SUFFIX)
        )
        return next(full_batch_ids, 0)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows read back from storage, to avoid recomputation."""
        while to_compact := _select_folders_to_compact(
            active_folders := self.live_folders()
        ):
            suffix = f"-since-{_first_batch_id(to_compact[-1]):06d}"
            self._finish(self._write(self._load(to_compact), suffix, keep_batch=True))
        folder = self._write(df)
        location = Location(self.spark, folder)
        if (
            active_folders
            and location.usage()[1] < _NON_EMPTY_THRESHOLD_BYTES
            and self._load([folder]).isEmpty()
        ):
            location.remove_folder()
            return self._load([])
        return self._finish(folder)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._finish(self._write(df, _FULL_SUFFIX))

    def retired_folders(self) -> list[str]:
        """List superseded and abandoned folders, which may be deleted once no job reads them."""
        active_folders = self.live_folders()
        latest_id = max(active_folders, default=0)
        folders = sorted(self._folders().items())
        return [
            folder
            for batch_id, folder in folders
            if batch_id < latest_id and batch_id not in active_folders
        ]


class KeyedTable(CompactingTable):
    """A merge-on-read table: upserts are appended, and the latest row per key takes precedence."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self._key = key

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return last_per_key(self.read(), self._key, ["batch"]).drop("batch")

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.replace(self.current())


def _first_batch_id(folder: str) -> int:
    """Return the id of the earliest batch stored in ``folder``."""
    batch_id, since_id = _BATCH_FOLDER_PATTERN.fullmatch(
        folder.rpartition("/")[2]
    ).groups()
    return int(since_id or batch_id)


def _select_folders_to_compact(active_folders: dict[int, str]) -> list[str]:
    """Return the newest folders if enough share a tier, i.e. span a similar number of batches."""
    appended = [
        (batch_id, path)
        for batch_id, path in active_folders.items()
        if batch_id and not path.endswith(_FULL_SUFFIX)
    ]
    candidates = appended[:_FOLDERS_PER_MERGE]
    spans = (batch_id - _first_batch_id(path) + 1 for batch_id, path in candidates)
    tiers = {int(math.log(span, _FOLDERS_PER_MERGE)) for span in spans}
    should_compact = len(candidates) == _FOLDERS_PER_MERGE and len(tiers) == 1
    return [path for _, path in candidates] if should_compact else []
