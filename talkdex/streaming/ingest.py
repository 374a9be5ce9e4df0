"""Streaming jobs that turn feed polls into item events, catalog rows and running counts.

None of them sets a watermark: a newly added feed delivers its entire back catalog, and no item
should be dropped as late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    stack,
)
from pyspark.sql.streaming import StreamingQuery

from talkdex.functions.times import MICROS_PER_HOUR, floor_time
from talkdex.operators.episodes import as_new_episodes, with_episode_id
from talkdex.operators.feeds import explode_items, parse_polls
from talkdex.plans.ingest import ingest_snapshots
from talkdex.schemas import EPISODE_COLUMNS
from talkdex.sources.catalog import Catalog
from talkdex.sources.tables import KeyedTable
from talkdex.streaming.running import Schedule

_HOURLY_KEY_COLUMNS = ("feed_url", "hour_start")
_COUNT_INCREMENTS_SCHEMA = (
    "feed_url STRING, hour_start TIMESTAMP, counted_at TIMESTAMP, "
    "n_events BIGINT, n_episodes BIGINT, n_unknown BIGINT"
)
_MAX_CONSOLE_ROWS = 2**31 - 1


def extract_item_events(snapshots: DataFrame) -> DataFrame:
    """Return one event per snapshot item, with its id and initial state, without deduplicating."""
    events = as_new_episodes(explode_items(parse_polls(snapshots)))
    return events.select("poll_id", "item_pos", *EPISODE_COLUMNS)


def write_item_events(
    snapshots: DataFrame, output_folder: str, schedule: Schedule
) -> StreamingQuery:
    """Append the item events to a Parquet folder, exactly once."""
    return (
        schedule.writer(extract_item_events(snapshots), "items")
        .format("parquet")
        .start(output_folder)
    )


def print_item_events(snapshots: DataFrame, schedule: Schedule) -> StreamingQuery:
    """Print every item event to the console, for monitoring a small feed list."""
    writer = schedule.writer(extract_item_events(snapshots), "printed_items").format(
        "console"
    )
    return writer.options(numRows=_MAX_CONSOLE_ROWS, truncate=False).start()


def add_new_episodes(
    snapshots: DataFrame, catalog: Catalog, schedule: Schedule
) -> StreamingQuery:
    """Insert each new episode when its first poll arrives, and record invalid polls.

    The catalog serves as the deduplication state, so ids never expire, rows from batch jobs are
    taken into account, and batch replays are idempotent.
    """
    return schedule.for_each_batch(
        snapshots, "new_episodes", lambda polls: ingest_snapshots(polls, catalog)
    )


def hourly_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``write_hourly_counts``. Read it with ``read_hourly_counts``."""
    return KeyedTable(
        spark, path, _COUNT_INCREMENTS_SCHEMA, key=[*_HOURLY_KEY_COLUMNS, "counted_at"]
    )


def write_hourly_counts(
    events: DataFrame, episodes: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count distinct events, episodes and episodes missing from the catalog, per feed and hour.

    Streams don't support distinct counts, so each event is unpivoted into two rows: one for its
    event id and one for its episode id. The state identifies ids first seen in the current batch,
    and their counts are upserted under the batch timestamp, which is stable across replays. An
    aggregation is used instead of ``dropDuplicates`` because it combines duplicates of a hot key
    before the shuffle.
    """
    stacked_ids = stack(lit(2), "event_id", lit(None), lit(None), "episode_id")
    hour = floor_time("ingested_at", MICROS_PER_HOUR).alias("hour_start")
    new_ids = (
        with_episode_id(events)
        .select("feed_url", hour, stacked_ids.alias("event_id", "episode_id"))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_HOURLY_KEY_COLUMNS, "event_id", "episode_id")
        .agg(
            F.min("batch_time").alias("counted_at"),
            F.max("batch_time").alias("last_seen_at"),
        )
        .filter(col("counted_at") == col("last_seen_at"))
    )
    known_ids = episodes.select(col("episode_id").alias("known_id"))
    # Event rows join on event_id to avoid skew from null join keys; any match is ignored.
    join_condition = coalesce("episode_id", col("event_id").cast("string")) == col(
        "known_id"
    )

    def write_batch(batch_df: DataFrame) -> None:
        increments = (
            batch_df.join(known_ids, join_condition, "left")
            .groupBy(*_HOURLY_KEY_COLUMNS, "counted_at")
            .agg(
                count("event_id").alias("n_events"),
                count("episode_id").alias("n_episodes"),
                count_if(isnotnull("episode_id") & isnull("known_id")).alias(
                    "n_unknown"
                ),
            )
        )
        table.append(increments)

    return schedule.for_each_batch(new_ids, "hourly_counts", write_batch)


def read_hourly_counts(table: KeyedTable) -> DataFrame:
    """Return the current ``n_events``, ``n_episodes`` and ``n_unknown`` totals per feed and hour."""
    totals = (
        F.sum(name).alias(name) for name in ("n_events", "n_episodes", "n_unknown")
    )
    return table.current().groupBy(*_HOURLY_KEY_COLUMNS).agg(*totals)
