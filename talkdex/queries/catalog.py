"""Queries that populate, update, import, export and inspect the episode catalog.

To run the same jobs on files and directories, use ``talkdex poll-feeds``, ``ingest-snapshots``,
``ingest-events``, ``patch-catalog``, ``compact``, ``import-documents`` and ``export-documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, json_tuple, size

from talkdex.functions.episodes import episode_id, id_source
from talkdex.operators import episodes, feeds, patches
from talkdex.operators.keyed import salted_left_join
from talkdex.operators.reissues import find_reissue_groups
from talkdex.plans import exchange, ingest, updates
from talkdex.queries.dataset import NOW, DataSet
from talkdex.schemas import EPISODE_COLUMNS


def poll_feeds_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every listed feed once and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    registry = feeds.registry(dataset.table("feed_lines"))
    ingest.poll_feeds(
        registry, dataset.web(), dataset.output("snapshots"), catalog, NOW
    )
    return catalog.read_marking_new()


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the catalog from feed snapshots and return the inserted episodes."""
    dataset = DataSet(spark, data_dir)
    _, inserted = ingest.ingest_snapshots(
        dataset.table("feed_snapshots"), dataset.catalog()
    )
    return inserted.rows


def episode_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed event's episode ID and the field it is derived from."""
    events = DataSet(spark, data_dir).table("feed_events")
    id_columns = episode_id().alias("episode_id"), id_source().alias("id_source")
    return events.select("event_id", *id_columns).distinct()


def episode_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert feed events to catalog rows with default values: not downloaded, no transcript."""
    events = DataSet(spark, data_dir).table("feed_events").distinct()
    return episodes.as_new_episodes(events).select("event_id", *EPISODE_COLUMNS)


def catalog_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the feed events and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    ingest.ingest_events(dataset.table("feed_events"), catalog)
    return catalog.read_marking_new()


def catalog_mark_downloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the download patches and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    updates.patch_catalog(catalog, "downloaded", dataset.table("download_patches"))
    return catalog.read()


def catalog_set_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the transcript patches and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    updates.patch_catalog(catalog, "transcription", dataset.table("transcript_patches"))
    return catalog.read()


def catalog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the download and transcript patches, then compact and return the catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    catalog.patch("downloaded", dataset.table("download_patches"))
    catalog.patch("transcription", dataset.table("transcript_patches"))
    catalog.compact()
    return catalog.read()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and failed transcript writes."""
    dataset = DataSet(spark, data_dir)
    transcript_patches = dataset.table("transcript_patches")
    statuses = patches.compute_patch_statuses(
        transcript_patches, dataset.table("episodes"), "transcription"
    )
    return patches.summarize_statuses(statuses)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a legacy search index export into a typed table, rejecting invalid lines."""
    dataset = DataSet(spark, data_dir)
    return exchange.scan_export(
        dataset.table("index_export"), dataset.output("rejected_lines")
    )


def catalog_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the index export and return each episode's import action and resulting catalog state."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    id_map = exchange.import_export(dataset.table("index_export"), catalog)
    imported = salted_left_join(
        id_map, catalog.read(), ["episode_id"], spread_by="old_id"
    )
    return imported.select(
        "old_id", "episode_id", "action", "downloaded", "transcription"
    )


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as JSON documents and read them back from the output directory."""
    dataset = DataSet(spark, data_dir)
    lines = exchange.export_documents(
        dataset.table("episodes"), dataset.output("export")
    )
    parsed = lines.select(
        "line", json_tuple("line", "_id", "_source").alias("id", "source")
    )
    return parsed.select(
        col("id").alias("episode_id"),
        col("line").alias("document"),
        size(json_object_keys("source")).alias("n_fields"),
    )


def transcription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes that are downloaded but have no transcript yet."""
    catalog = DataSet(spark, data_dir).table("episodes")
    return episodes.get_transcription_backlog(catalog).select("episode_id", "feed_url")


def episode_missed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later publisher edits that the catalog's insert-only merge ignored."""
    dataset = DataSet(spark, data_dir)
    return episodes.find_missed_edits(
        dataset.table("feed_events"), dataset.table("episodes")
    )


def episode_reissue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each episode with its re-dated, rerun and syndicated duplicates."""
    return find_reissue_groups(DataSet(spark, data_dir).table("episodes"))
