"""Jobs that poll feeds and ingest new episodes into the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from talkdex import schemas
from talkdex.operators import feeds
from talkdex.operators.episodes import deduplicate_new_episodes
from talkdex.operators.polling import build_poll_schedule, build_round_report
from talkdex.plans.results import StageResult
from talkdex.session import cached, checkpoint
from talkdex.sources.catalog import Catalog
from talkdex.sources.filesystem import Location
from talkdex.sources.tables import KeyedTable, LandingTable, CompactingTable
from talkdex.sources.web import Web

_INVALID_POLLS_SCHEMA = (
    "poll_id BIGINT, feed_url STRING, fetched_at TIMESTAMP, status INT, reason STRING"
)
_BOOKMARKS_SCHEMA = "snapshot_folder STRING, ingested_version BIGINT"


def invalid_poll_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table of polls that yielded no valid feed, each with its reason."""
    return KeyedTable(spark, path, _INVALID_POLLS_SCHEMA, key=["poll_id"])


def registry_table(spark: SparkSession, path: str) -> CompactingTable:
    """Return the registry table of feeds and their poll intervals."""
    return CompactingTable(spark, path, schemas.REGISTRY)


def register_feeds(
    lines: DataFrame,
    registry_path: str,
    interval_s: int = feeds.POLL_INTERVAL_S,
    own_intervals: Sequence[tuple[str, int]] = (),
) -> DataFrame:
    """Save the feed list as the registry table, and return the registry. See ``feeds.registry``."""
    registry = feeds.registry(lines, interval_s, own_intervals)
    return (
        registry_table(lines.sparkSession, registry_path)
        .replace(registry)
        .drop("batch")
    )


def fetch_feeds(
    registry: DataFrame, client: Web, snapshot_folder: str, now: datetime
) -> StageResult:
    """Request each feed once and append every response or failure to the snapshot folder."""
    responses = client.get(registry.select(col("feed_url").alias("url")), key="url")
    table = LandingTable(registry.sparkSession, snapshot_folder, schemas.SNAPSHOTS)
    return StageResult(
        "fetch", table.append(feeds.to_snapshots(responses, now)).drop("batch")
    )


def validate_polls(snapshots: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify every distinct poll and write the invalid ones to a quarantine table."""
    polls = checkpoint(feeds.classify_polls(snapshots))
    quarantine_table = invalid_poll_table(snapshots.sparkSession, quarantine_path)
    quarantine_table.append(polls.filter(col("kind") == "invalid"))
    return polls


def ingest_snapshots(snapshots: DataFrame, catalog: Catalog) -> list[StageResult]:
    """Quarantine invalid polls and insert the first occurrence of each new episode."""
    quarantine_table = invalid_poll_table(
        catalog.spark, catalog.log_path("invalid_polls")
    )
    with cached(feeds.parse_distinct_bodies(snapshots)) as parsed:
        invalid = quarantine_table.append(feeds.invalid_polls(snapshots, parsed))
        inserted = catalog.insert_new(
            deduplicate_new_episodes(feeds.explode_items(parsed), "poll_id")
        )
    return [
        StageResult(
            "invalid_polls", invalid.drop("batch").withColumnRenamed("reason", "error")
        ),
        StageResult("insert", inserted),
    ]


def ingest_events(events: DataFrame, catalog: Catalog) -> StageResult:
    """Insert each new episode from its first event."""
    return StageResult(
        "insert", catalog.insert_new(deduplicate_new_episodes(events, "event_id"))
    )


def poll_feeds(
    registry: DataFrame,
    client: Web,
    snapshot_folder: str,
    catalog: Catalog,
    now: datetime,
    only_due: bool = False,
) -> list[StageResult]:
    """Poll the registered feeds (only those due, if ``only_due``) and ingest their new episodes.

    A bookmark stored alongside the catalog tracks the last ingested snapshot version, so the next
    run picks up polls saved by an interrupted run and does not reparse those already ingested.
    """
    spark = catalog.spark
    snapshots = LandingTable(spark, snapshot_folder, schemas.SNAPSHOTS)
    if only_due:
        registry = build_poll_schedule(registry, snapshots.read(), now).filter("due")
    fetch_result = fetch_feeds(registry, client, snapshot_folder, now)

    qualified_path = lit(Location(spark, snapshot_folder).qualified())
    bookmarks = CompactingTable(spark, catalog.log_path("bookmarks"), _BOOKMARKS_SCHEMA)
    folder_bookmarks = bookmarks.read().filter(col("snapshot_folder") == qualified_path)
    ingested_version = folder_bookmarks.agg(F.max("ingested_version")).first()[0] or 0
    new_bookmark = {
        "snapshot_folder": qualified_path,
        "ingested_version": lit(snapshots.version()),
    }
    ingest_results = ingest_snapshots(
        snapshots.read(after=ingested_version).drop("batch"), catalog
    )
    bookmarks.append(spark.sql("VALUES (1)").withColumns(new_bookmark))
    return [fetch_result, *ingest_results]


def poll_round(
    registry_path: str,
    client: Web,
    snapshot_folder: str,
    catalog: Catalog,
    now: datetime,
    earlier_polls: DataFrame | None = None,
) -> DataFrame:
    """Poll the feeds whose saved poll interval has elapsed and report on every registered feed.

    ``earlier_polls`` adds the ``fetched_at`` times of polls that are not in the snapshot folder.
    """
    table = registry_table(catalog.spark, registry_path)
    if not table.exists():
        raise FileNotFoundError(f"there is no registry at {registry_path}")
    poll_cols = ["feed_url", "fetched_at"]
    polls = (
        LandingTable(catalog.spark, snapshot_folder, schemas.SNAPSHOTS)
        .read()
        .select(poll_cols)
    )
    if earlier_polls is not None:
        polls = polls.union(earlier_polls.select(poll_cols))
    registry = table.read().drop("batch")
    schedule = checkpoint(
        registry.join(build_poll_schedule(registry, polls, now), "feed_url")
    )
    fetch_result, _, insert_result = poll_feeds(
        schedule.filter("due"), client, snapshot_folder, catalog, now
    )
    return build_round_report(schedule, fetch_result.rows, insert_result.rows)
