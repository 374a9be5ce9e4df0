"""Persisted inverted indexes: a transcript index for ranking and a positional one for all fields."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, lit, octet_length, rpad, xxhash64

from talkdex.functions.episodes import (
    finished_transcript,
    transcript_bytes,
    transcript_hash,
)
from talkdex.operators.field_search import build_field_postings, field_text_columns
from talkdex.operators.keyed import Transform, anti_join, keep_keys, prefilter_by_keys
from talkdex.operators.postings import (
    EPISODE_TERM,
    POSTINGS_PER_PAGE,
    build_postings,
    diff_postings,
    estimate_text_partitions,
)
from talkdex.session import checkpoint
from talkdex.sources.catalog import Catalog
from talkdex.sources.tables import CompactingTable

_METADATA_COLUMNS = ("text_hash", "replaces")


@dataclass(frozen=True)
class IndexUpdate:
    """The ids of the ``episodes`` that were indexed, and the ``changes`` to their postings."""

    episodes: DataFrame
    _list_changes: Callable[[], DataFrame]

    @cached_property
    def changes(self) -> DataFrame:
        """The postings diff, built lazily because planning it already reads the index."""
        return self._list_changes()


class TermIndex:
    """Postings stored in Parquet files sorted by term, so that a search skips most pages.

    Each new file holds a bounded partition of the episodes, so it is sorted in memory and stores
    each episode id once, regardless of catalog size.

    Updates append postings for changed episodes only. Each episode's ``EPISODE_TERM`` row records
    its text hash and the batch it replaces; reads filter out replaced postings.
    """

    def __init__(self, spark: SparkSession, path: str, columns_ddl: str):
        schema = f"term STRING, episode_id STRING, {columns_ddl}, text_hash BIGINT, replaces BIGINT"
        write_options = {"parquet.page.row.count.limit": POSTINGS_PER_PAGE}
        self._table = CompactingTable(spark, path, schema, write_options=write_options)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current postings."""
        postings = self._table.read()
        base_version = max(self._table.base_version(), 1)
        if self._table.version() <= base_version:
            return postings
        return anti_join(
            postings,
            _get_replaced_batches(self._table.read(after=base_version)),
            "episode_id",
        )

    def compact(self) -> None:
        """Rewrite the index without replaced postings, range-partitioned by term."""
        current = self.read().withColumn("replaces", lit(None))
        self._table.replace(
            _sort_by_term_prefix(current.repartitionByRange("term", "episode_id"))
        )

    def retired_folders(self) -> list[str]:
        """List folders left by compaction or an interrupted job, which the owner may delete."""
        return self._table.retired_folders()

    def _changed(
        self, episodes: DataFrame, hashes: DataFrame, fetch_episodes: Transform
    ) -> DataFrame:
        """Return episodes with a new ``text_hash``, each with the batch that it ``replaces``.

        Only hashes are compared; ``fetch_episodes`` then loads the changed episodes with their
        text. The partition count is estimated from the ``text_bytes`` column of ``hashes``.
        """
        if not self.exists():
            return _repartition_by_episode(
                episodes.withColumn("replaces", lit(None)),
                estimate_text_partitions(hashes),
            )
        hash_changed = col("text_hash") != coalesce("indexed_hash", xxhash64(lit("")))
        stale = hashes.join(self._indexed_hashes(), "episode_id", "left").filter(
            hash_changed
        )
        stale = checkpoint(stale.drop("text_hash", "indexed_hash"))
        n_partitions = estimate_text_partitions(stale, least=0)
        changed = fetch_episodes(stale) if n_partitions else episodes.limit(0)
        return _repartition_by_episode(changed.join(stale, "episode_id"), n_partitions)

    def _indexed_hashes(self) -> DataFrame:
        """Return each episode's ``indexed_hash`` and the batch that an update ``replaces``.

        That is always the episode's latest batch, so one scan suffices, with no lookup of
        replaced batches.
        """
        metadata = self._table.read().filter(col("term") == EPISODE_TERM)
        latest_batch = F.max("batch").over(Window.partitionBy("episode_id"))
        current = metadata.withColumn("replaces", latest_batch).filter(
            col("batch") == col("replaces")
        )
        return current.select(
            "episode_id", col("text_hash").alias("indexed_hash"), "replaces"
        )

    def _add(self, postings: DataFrame) -> DataFrame:
        return self._table.append(_sort_by_term_prefix(postings))


class SearchIndex(TermIndex):
    """An index of term frequencies per transcript."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "tf BIGINT, doc_len BIGINT")

    def update(self, episodes: DataFrame) -> IndexUpdate:
        """Index the current transcripts of ``episodes``, leaving other episodes unchanged.

        Already indexed text is neither tokenized nor shuffled, so reruns are idempotent.
        """
        hashes = episodes.select(
            "episode_id", transcript_hash().alias("text_hash"), transcript_bytes()
        )
        fetch_episodes = partial(keep_keys, episodes, key="episode_id")
        return self._index(self._changed(episodes, hashes, fetch_episodes))

    def follow(self, catalog: Catalog) -> IndexUpdate:
        """Like ``update``, but for a whole catalog. Its patches are also compared by hash."""
        episodes = catalog.read()
        hashes = catalog.transcript_hashes()
        return self._index(self._changed(episodes, hashes, catalog.read_some))

    def _index(self, changed: DataFrame) -> IndexUpdate:
        old_postings = self._table.read()
        index_existed = self.exists()
        text = coalesce(finished_transcript(), lit(""))
        transcripts = changed.filter(
            (text != "") | col("replaces").isNotNull()
        ).withColumns({"transcription": text, "text_hash": transcript_hash()})
        added = self._add(build_postings(transcripts, notes=_METADATA_COLUMNS))

        def compute_changes() -> DataFrame:
            replaced = _get_replaced_batches(added)
            candidates = (
                prefilter_by_keys(old_postings, replaced, "episode_id")
                if index_existed
                else old_postings
            )
            removed = candidates.join(replaced, ["episode_id", "batch"], "left_semi")
            return diff_postings(removed, added)

        return IndexUpdate(_get_episode_ids(added), compute_changes)


class FieldIndex(TermIndex):
    """A positional index of each episode's title, author, show notes and transcript."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "field STRING, positions ARRAY<INT>")

    def update(self, episodes: DataFrame) -> DataFrame:
        """Index new or changed ``episodes`` and return their ids."""
        text_hash = xxhash64(*field_text_columns().values()).alias("text_hash")
        text_bytes = sum(
            octet_length(text).cast("long") for text in field_text_columns().values()
        )
        hashes = episodes.select(
            "episode_id", text_hash, text_bytes.alias("text_bytes")
        )
        changed = self._changed(
            episodes, hashes, partial(keep_keys, episodes, key="episode_id")
        )
        return _get_episode_ids(
            self._add(
                build_field_postings(changed.select("*", text_hash), _METADATA_COLUMNS)
            )
        )


def _repartition_by_episode(episodes: DataFrame, n_partitions: int) -> DataFrame:
    return episodes.repartition(max(n_partitions, 1), "episode_id")


def _sort_by_term_prefix(postings: DataFrame) -> DataFrame:
    """Sort each partition by term prefix, encoded as a long to sort several times faster."""
    prefix = rpad(col("term").cast("binary"), 7, lit(b"\0"))
    return postings.sortWithinPartitions(conv(F.hex(prefix), 16, 10).cast("long"))


def _get_episode_ids(postings: DataFrame) -> DataFrame:
    return postings.filter(col("term") == EPISODE_TERM).select("episode_id")


def _get_replaced_batches(postings: DataFrame) -> DataFrame:
    metadata = postings.filter(
        (col("term") == EPISODE_TERM) & col("replaces").isNotNull()
    )
    return metadata.select("episode_id", col("replaces").alias("batch"))
