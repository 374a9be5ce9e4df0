"""Queries on the feed list and on polled feeds.

The ``feed_lines`` table replaces the text file read by ``talkdex register-feeds`` and ``talkdex
fetch-feeds``, and recorded HTTP responses replace their live requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkdex.operators import feeds, polling
from talkdex.plans import ingest
from talkdex.queries.dataset import NOW, DataSet

# Poll URLs ending in /rss every 15 minutes, and URLs with a query string every 2 hours.
INTERVAL_OVERRIDES = ((r"/rss\z", 900), (r"\?", 7_200))


def feed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the registry, with one hourly polling entry per listed feed URL."""
    dataset = DataSet(spark, data_dir)
    return ingest.register_feeds(
        dataset.table("feed_lines"), dataset.output("registry")
    )


def feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every registered feed once and return the saved snapshots, including failures."""
    dataset = DataSet(spark, data_dir)
    registry = feeds.registry(dataset.table("feed_lines"))
    fetched = ingest.fetch_feeds(
        registry, dataset.web(), dataset.output("snapshots"), NOW
    )
    return fetched.rows.drop("poll_id")


def feed_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll as RSS, Atom or invalid, and count its items."""
    dataset = DataSet(spark, data_dir)
    polls = ingest.validate_polls(
        dataset.table("feed_snapshots"), dataset.output("invalid_polls")
    )
    return polls.select("poll_id", "feed_url", "kind", "n_items")


def rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per item from each RSS snapshot."""
    snapshots = DataSet(spark, data_dir).table("feed_snapshots")
    return feeds.extract_feed_items(snapshots, only="rss").drop(
        "kind", "ingested_at", "updated"
    )


def atom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per entry from each Atom snapshot (metadata only, no audio)."""
    snapshots = DataSet(spark, data_dir).table("feed_snapshots")
    entries = feeds.extract_feed_items(snapshots, only="atom")
    return entries.drop("kind", "ingested_at", "description", "audio_url", "guid")


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the items of all RSS and Atom snapshots into a common schema."""
    return feeds.extract_feed_items(DataSet(spark, data_dir).table("feed_snapshots"))


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date string in the feeds with its parsed timestamp, if any."""
    return feeds.profile_date_strings(DataSet(spark, data_dir).table("feed_snapshots"))


def feeds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next poll time for each registered feed."""
    dataset = DataSet(spark, data_dir)
    registry = feeds.registry(dataset.table("feed_lines"))
    return polling.build_poll_schedule(registry, dataset.table("feed_snapshots"), NOW)


def scheduled_poll_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one polling round using the per-feed intervals saved in the registry.

    The result shows which feeds were polled, their outcomes and the next poll times.
    The ``feed_snapshots`` table is used only for previous poll times.
    """
    dataset = DataSet(spark, data_dir)
    registry_path = dataset.output("registry")
    snapshots_path = dataset.output("snapshots")
    ingest.register_feeds(
        dataset.table("feed_lines"), registry_path, own_intervals=INTERVAL_OVERRIDES
    )
    poll_history = dataset.table("feed_snapshots")
    return ingest.poll_round(
        registry_path,
        dataset.web(),
        snapshots_path,
        dataset.catalog(),
        NOW,
        poll_history,
    )


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls that started more than an hour after the feed's previous poll."""
    return polling.find_poll_gaps(DataSet(spark, data_dir).table("feed_snapshots"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are failing, never polled, or polled but unregistered."""
    dataset = DataSet(spark, data_dir)
    polls = feeds.classify_polls(dataset.table("feed_snapshots"))
    return polling.summarize_feed_health(
        feeds.registry(dataset.table("feed_lines")), polls
    )
