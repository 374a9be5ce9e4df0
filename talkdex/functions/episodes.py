"""Column expressions for feed items and catalog rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    unix_seconds,
    when,
    xxhash64,
)

# Item fields that can identify an episode within its feed, in priority order.
IDENTIFYING_FIELDS = ("guid", "audio_url", "link", "title")

# Placeholder that legacy catalogs store for a pending transcript.
PENDING_TEXT = "null"

_UNIT_SEPARATOR = "\x1f"


def episode_id() -> Column:
    """Return the SHA-256 of the feed URL, first non-empty identifier and publish time in seconds.

    The ID is stable across polls of an unchanged item and is never shared between feeds.
    """
    identifiers = [when(col(name) != "", col(name)) for name in IDENTIFYING_FIELDS]
    epoch_seconds = unix_seconds("published").cast("string")
    parts = [
        coalesce(*cols, lit(""))
        for cols in (["feed_url"], identifiers, [epoch_seconds])
    ]
    return sha2(concat_ws(_UNIT_SEPARATOR, *parts), 256)


def id_source() -> Column:
    """Return the name of the identifying field used by ``episode_id``, or ``none``."""
    names = [when(col(name) != "", name) for name in IDENTIFYING_FIELDS]
    return coalesce(*names, lit("none"))


def is_pending() -> Column:
    """Return whether the transcript is pending. An empty transcript counts as finished."""
    return col("transcription").isNull() | (col("transcription") == PENDING_TEXT)


def finished_transcript() -> Column:
    """Return the transcript, or null if it is pending."""
    return nullif("transcription", lit(PENDING_TEXT))


def transcript_hash() -> Column:
    """Hash the transcript text, treating a pending transcript as empty."""
    return xxhash64(coalesce(finished_transcript(), lit("")))


def transcript_bytes() -> Column:
    """Return the transcript size in bytes, aliased as ``text_bytes``."""
    return octet_length(coalesce(finished_transcript(), lit(""))).alias("text_bytes")


def audio_host() -> Column:
    """Return the lowercase host of the audio URL, or an empty string if there is none."""
    return coalesce(lower(regexp_extract("audio_url", "://([^/:?#]*)", 1)), lit(""))
