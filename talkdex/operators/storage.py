"""Operators for reconciling the catalog with the audio store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    octet_length,
    sha2,
    substr,
    substring,
    when,
)

from talkdex.operators.episodes import get_transcription_backlog

# Matches non-hidden file names at the store root. Incomplete copies have a leading dot.
OBJECT_NAME_PATTERN = r"[^/._][^/]*"

_RIFF_HEADER_BYTES = 8


def select_stored_objects(files: DataFrame, root: str) -> DataFrame:
    """Select non-empty, non-hidden files directly under ``root``, with the name as ``audio_id``."""
    prefix = f"{root.rstrip('/')}/"
    name = substr("path", lit(len(prefix) + 1))
    is_object = col("path").startswith(prefix) & name.rlike(
        rf"\A{OBJECT_NAME_PATTERN}\z"
    )
    return files.filter(is_object & (col("length") > 0)).select(
        name.alias("audio_id"), "*"
    )


def get_download_backlog(
    episodes: DataFrame, inventory: DataFrame, need_url: bool = True
) -> DataFrame:
    """Return episodes with an audio URL but no stored object, ignoring the ``downloaded`` flag.

    If ``need_url`` is false, also include episodes that have neither.
    """
    candidates = episodes.filter(col("audio_url").isNotNull()) if need_url else episodes
    return candidates.join(get_object_lengths(inventory), "episode_id", "left_anti")


def get_object_lengths(inventory: DataFrame) -> DataFrame:
    """Project the inventory to ``episode_id`` and ``length`` for joining with episodes."""
    return inventory.select(col("audio_id").alias("episode_id"), "length")


def get_pending_audio(episodes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the transcription backlog IDs with each object's ``length`` (null if not stored)."""
    backlog = get_transcription_backlog(episodes).select("episode_id")
    return backlog.join(get_object_lengths(inventory), "episode_id", "left")


def summarize_backlog(pending: DataFrame) -> DataFrame:
    """Aggregate ``get_pending_audio`` output into one row of episode, object and byte counts."""
    return pending.agg(
        count("*").alias("n_pending"),
        count("length").alias("n_stored"),
        coalesce(F.sum("length"), lit(0)).alias("stored_bytes"),
    )


def find_mismatches(episodes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return IDs that are inconsistent between catalog and store, classified by ``problem``."""
    flags = episodes.select(
        col("episode_id").alias("audio_id"),
        "feed_url",
        col("downloaded").eqNullSafe(True).alias("flagged"),
    )
    is_flagged = col("flagged")
    is_stored = col("length").isNotNull()
    problem = (
        when(is_flagged.isNull(), "orphan")
        .when(is_stored & ~is_flagged, "flag_lost")
        .when(is_flagged & ~is_stored, "object_missing")
    )
    return (
        flags.join(inventory, "audio_id", "full")
        .select("audio_id", problem.alias("problem"), "feed_url", "length")
        .filter(col("problem").isNotNull())
    )


def digested(objects: DataFrame) -> DataFrame:
    """Replace each object's ``content`` with its size (``n_bytes``) and ``sha256`` checksum."""
    digest_cols = {
        "n_bytes": octet_length("content").cast("long"),
        "sha256": sha2("content", 256),
    }
    return objects.withColumns(digest_cols).drop("content")


def bad_audio(objects: DataFrame) -> DataFrame:
    """Return ``audio_id``, ``problem`` and ``n_bytes`` for objects that fail audio validation."""
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    classified = objects.select(
        "audio_id", detect_audio_problem().alias("problem"), n_bytes
    )
    return classified.filter(col("problem").isNotNull())


def detect_audio_problem() -> Column:
    """Classify ``content`` as ``web_page``, ``cut_off`` (truncated WAV), or null if neither."""

    def slice_bytes(start: int, length: int) -> Column:
        return substring("content", start + 1, length)

    n_bytes = octet_length("content").cast("long")
    big_endian_size = concat(*(slice_bytes(offset, 1) for offset in (7, 6, 5, 4)))
    declared_size = _RIFF_HEADER_BYTES + conv(F.hex(big_endian_size), 16, 10).cast(
        "long"
    )
    is_truncated = (n_bytes < _RIFF_HEADER_BYTES) | (n_bytes < declared_size)
    return when(slice_bytes(0, 1) == lit(b"<"), "web_page").when(
        (slice_bytes(0, 4) == lit(b"RIFF")) & is_truncated, "cut_off"
    )
