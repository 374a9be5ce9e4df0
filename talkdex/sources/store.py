"""The audio store: a flat folder or bucket with one object per episode, named by its id."""

from __future__ import annotations

import copy
import hashlib
import re
from collections.abc import Iterator
from functools import partial

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from talkdex import schemas
from talkdex.operators.keyed import Transform, make_key_filter
from talkdex.operators.storage import OBJECT_NAME_PATTERN, select_stored_objects
from talkdex.operators.tasks import format_error, expand_rows
from talkdex.session import (
    checkpoint,
    new_work_folder,
    checkpoint_to_parquet,
    task_count,
)
from talkdex.sources.files import list_folder, recordings_writer
from talkdex.sources.filesystem import (
    Location,
    resolve_worker_filesystem,
    write_atomically,
)
from talkdex.sources.tables import empty_dataframe

_INVENTORY_COLUMNS = ("audio_id", "path", "length", "modified_at")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class AudioStore:
    """Lists, reads and writes episode audio.

    ``packed`` adds older objects stored as table rows instead of files, with the schema returned
    by ``select_stored_objects``. New objects are always written to ``folder`` and take precedence
    over packed objects with the same id.
    """

    def __init__(
        self, spark: SparkSession, folder: str, packed: DataFrame | None = None
    ):
        self.spark = spark
        self._location = Location(spark, folder)
        self.folder = self._location.qualified()
        self._has_packed = packed is not None
        if packed is None:
            packed = select_stored_objects(
                empty_dataframe(spark, schemas.FILES), self.folder
            )
        self._packed = packed
        self._listing: DataFrame | None = None

    def listed_once(self) -> AudioStore:
        """Return a store with its listing cached for one run, updated only by ``note_stored``."""
        if self._listing is not None:
            return self
        store, files = copy.copy(self), self._files()
        listing = self._with_packed(
            checkpoint_to_parquet(files, "listing")
            if self._location.exists()
            else files
        )
        store._listing = checkpoint(listing) if self._has_packed else listing
        return store

    def note_stored(self, results: DataFrame) -> None:
        """Upsert the persisted ``results`` of ``put`` into the cached listing, if there is one."""
        if self._listing is not None:
            stored = results.filter(col("error").isNull()).select(
                "audio_id",
                concat(lit(f"{self.folder}/"), "audio_id").alias("path"),
                current_timestamp().alias("modified_at"),
                col("n_bytes").alias("length"),
                lit(False).alias("is_packed"),
            )
            unchanged = self._listing.join(stored, "audio_id", "left_anti")
            self._listing = checkpoint(unchanged.unionByName(stored))

    def inventory(self) -> DataFrame:
        """List each object's id, path, length and modification time without reading any audio."""
        listing = (
            self._with_packed(self._files()) if self._listing is None else self._listing
        )
        return listing.select(*_INVENTORY_COLUMNS)

    def read(self, ids: DataFrame, transform: Transform = _identity) -> DataFrame:
        """Return the ``content`` and ``outcome`` (read, missing or archived) per ``audio_id``.

        An archived object is listed but unreadable. ``transform`` runs before the content is
        shuffled, so it can replace the content with derived columns.
        """
        packed, file_ids = self._locate(ids, transform)
        return packed.unionByName(transform(self._read_files(file_ids)))

    def read_all(self, transform: Transform = _identity) -> DataFrame:
        """Read every stored object. See ``read``."""
        files = self._files()
        packed = transform(self._read_packed()).join(files, "audio_id", "left_anti")
        return packed.unionByName(transform(self._read_files(files)))

    def read_in_batches(self, ids: DataFrame, n_batches: int) -> Iterator[DataFrame]:
        """Read objects in batches, each spread across all tasks, scanning packed objects once.

        Multiple batches are first staged in the shared folder, then read independently.
        """
        if not n_batches:
            return
        packed, file_ids = self._locate(ids, _identity)
        batches = [(packed, file_ids)]
        if n_batches > 1:
            located = packed.unionByName(file_ids, allowMissingColumns=True)
            is_file = col("outcome").isNull()
            staged = _stage_partitions(located, n_batches)
            batches = (
                (batch.filter(~is_file), batch.filter(is_file)) for batch in staged
            )
        for packed, file_ids in batches:
            repartitioned = packed.repartition(task_count(self.spark), "audio_id")
            yield repartitioned.unionByName(self._read_files(file_ids))

    def put(self, objects: DataFrame) -> DataFrame:
        """Store each ``content`` under its ``audio_id``, unless the row already has an ``error``.

        ``content`` is replaced by ``n_bytes`` and ``sha256``, or by an ``error``. Writes run when
        the result is evaluated, so persist it. Writes are idempotent.
        """
        self._location.make_folder()
        folder = self._location.for_tasks()
        return expand_rows(
            objects,
            lambda: partial(_put_object, *resolve_worker_filesystem(folder)),
            reads=["audio_id", "content", "error"],
            adds="n_bytes BIGINT, sha256 STRING, error STRING",
            drops=["content"],
        )

    def _files(self) -> DataFrame:
        if self._listing is not None:
            return self._listing.filter(~col("is_packed"))
        return select_stored_objects(list_folder(self.spark, self.folder), self.folder)

    def _with_packed(self, files: DataFrame) -> DataFrame:
        """Union ``files`` with the packed objects they don't supersede, adding ``is_packed``."""
        packed = self._packed.join(files, "audio_id", "left_anti")
        file_listing = files.select(*_INVENTORY_COLUMNS, lit(False).alias("is_packed"))
        return file_listing.unionByName(
            packed.select(*_INVENTORY_COLUMNS, lit(True).alias("is_packed"))
        )

    def _locate(
        self, ids: DataFrame, transform: Transform
    ) -> tuple[DataFrame, DataFrame]:
        """Return the requested packed objects and the remaining ids to read from files.

        A cached listing records which objects are packed, so a single join resolves both sets.
        """
        ids = ids.select("audio_id")
        if not self._has_packed:
            return transform(self._read_packed()), ids
        if self._listing is not None:
            packed_ids = self._listing.filter("is_packed").select(
                "audio_id", "is_packed"
            )
            located = checkpoint(ids.join(packed_ids, "audio_id", "left"))
            filter_requested = make_key_filter(
                located.filter("is_packed"), "audio_id", transform
            )
            file_ids = located.filter(isnull("is_packed")).select("audio_id")
            return filter_requested(self._read_packed()), file_ids
        files = self._files().select("audio_id")
        filter_requested = make_key_filter(
            ids.join(files, "audio_id", "left_anti"), "audio_id", transform
        )
        packed_ids = self._packed.select("audio_id").join(
            files, "audio_id", "left_anti"
        )
        return filter_requested(self._read_packed()), ids.join(
            packed_ids, "audio_id", "left_anti"
        )

    def _read_packed(self) -> DataFrame:
        outcome = when(col("content").isNull(), "archived").otherwise("read")
        return self._packed.select("audio_id", outcome.alias("outcome"), "content")

    def _read_files(self, requested: DataFrame) -> DataFrame:
        ids = requested.select("audio_id")
        if not self._location.exists():
            missing_result = {
                "outcome": lit("missing"),
                "content": lit(None).cast("binary"),
            }
            return ids.withColumns(missing_result)
        folder = self._location.for_tasks()
        return expand_rows(
            ids.repartition(task_count(self.spark), "audio_id"),
            lambda: partial(_read_object, *resolve_worker_filesystem(folder)),
            reads=["audio_id"],
            adds="outcome STRING, content BINARY",
        )


def _stage_partitions(objects: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Stage ``objects`` in one Parquet partition per batch and return a DataFrame for each.

    Write tasks sort their rows, so each gets only one task's portion of a single batch. Spark
    would size the tasks by compressed bytes, a poor estimate of audio size in memory.
    """
    spark = objects.sparkSession
    folder = new_work_folder(objects.sparkSession, "audio")
    batched = objects.withColumn("share", pmod(xxhash64("audio_id"), lit(n_batches)))
    n_partitions = n_batches * task_count(spark)
    partition_id = pmod(xxhash64("audio_id"), lit(n_partitions)).cast("int")
    recordings_writer(batched.repartitionById(n_partitions, partition_id)).partitionBy(
        "share"
    ).parquet(folder)
    staged = spark.read.schema(batched.schema).parquet(folder)
    return (
        staged.filter(col("share") == batch_id).drop("share")
        for batch_id in range(n_batches)
    )


def _read_object(files: arrow_fs.FileSystem, root: str, name: str) -> list[tuple]:
    path = f"{root}/{name}"
    if (
        not re.fullmatch(OBJECT_NAME_PATTERN, name)
        or not files.get_file_info(path).size
    ):
        return [("missing", None)]
    try:
        with files.open_input_file(path) as source:
            return [("read", source.read())]
    except OSError:
        return [("archived", None)]


def _put_object(
    files: arrow_fs.FileSystem,
    root: str,
    name: str,
    content: bytes | None,
    error: str | None,
) -> list[tuple]:
    if error is not None:
        return [(None, None, error)]
    if not re.fullmatch(OBJECT_NAME_PATTERN, name):
        return [(None, None, "the id cannot be the name of an object")]
    try:
        write_atomically(files, root, name, [content])
    except OSError as exc:
        return [(None, None, format_error(exc))]
    return [(len(content), hashlib.sha256(content).hexdigest(), None)]
