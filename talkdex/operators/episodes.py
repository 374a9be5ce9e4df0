"""Convert feed items to catalog rows and query the episode catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bitwise_not, col, inline, lit, struct

from talkdex.functions.binding import evaluate_once
from talkdex.functions.episodes import episode_id, is_pending
from talkdex.operators.keyed import first_per_key, last_per_key
from talkdex.schemas import EPISODE_COLUMNS

# The fields that a publisher can edit without changing the episode's id.
EDITABLE_FIELDS = ("title", "link", "author", "message", "audio_url")


def with_episode_id(items: DataFrame) -> DataFrame:
    """Add each item's stable ``episode_id``."""
    return items.withColumn("episode_id", evaluate_once(episode_id()))


def as_new_episodes(items: DataFrame) -> DataFrame:
    """Add ``episode_id`` and the initial state: not downloaded, no transcript."""
    initial_state = {
        "downloaded": lit(False),
        "transcription": lit(None).cast("string"),
    }
    return with_episode_id(items).withColumns(initial_state)


def deduplicate_new_episodes(items: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return one new catalog row per episode, taking all columns from its earliest item.

    Ties on ``ingested_at`` are broken by the lowest position in the feed, then by the lowest
    ``tiebreak_col``.
    """
    candidates = as_new_episodes(items).select(
        *EPISODE_COLUMNS, "item_pos", tiebreak_col
    )
    earliest = first_per_key(
        candidates, ["episode_id"], ["ingested_at", "item_pos", tiebreak_col]
    )
    return earliest.select(*EPISODE_COLUMNS)


def find_missed_edits(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return one row per field where an episode's latest event differs from its catalog row."""
    order_by = ["ingested_at", bitwise_not("item_pos"), bitwise_not("event_id")]
    feed_values = struct(*EDITABLE_FIELDS).alias("feed")
    versions = with_episode_id(events).select(
        "episode_id", "ingested_at", "item_pos", "event_id", feed_values
    )
    latest = last_per_key(versions, ["episode_id"], order_by).withColumnRenamed(
        "ingested_at", "seen_at"
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).alias("catalog_value"),
            col("feed")[name].alias("feed_value"),
        )
        for name in EDITABLE_FIELDS
    ]
    return (
        latest.join(episodes.select("episode_id", *EDITABLE_FIELDS), "episode_id")
        .select("episode_id", inline(array(*comparisons)), "seen_at")
        .filter(~col("catalog_value").eqNullSafe(col("feed_value")))
    )


def get_transcription_backlog(episodes: DataFrame) -> DataFrame:
    """Return episodes that are downloaded but not yet transcribed."""
    return episodes.filter(col("downloaded") & is_pending())
