"""Queries that replay a table through a streaming job and return the job's persisted output.

The ``talkdex stream-*`` commands run the same jobs on landing directories as new files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkdex import schemas
from talkdex.operators.postings import compute_term_totals
from talkdex.plans.transcribe import file_transcript_table
from talkdex.queries.dataset import RECORDING_PATTERN, STUB_TRANSCRIBER, DataSet
from talkdex.sources.files import select_files
from talkdex.streaming import ingest, transcripts, updates
from talkdex.streaming.running import await_streams


def stream_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per item in each feed poll, with its episode id and initial state."""
    dataset = DataSet(spark, data_dir)
    polls = dataset.spread_stream("feed_snapshots")
    output_path = dataset.output("events")
    ingest.write_item_events(polls, output_path, dataset.schedule()).awaitTermination()
    return spark.read.schema(
        f"poll_id BIGINT, item_pos INT, {schemas.EPISODES}"
    ).parquet(output_path)


def stream_new_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert deduplicated new episodes from the poll stream and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    polls = dataset.stream("feed_snapshots")
    ingest.add_new_episodes(polls, catalog, dataset.schedule()).awaitTermination()
    episodes = catalog.read_marking_new()
    return episodes.drop("link", "author", "updated", "message", "description", "guid")


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return hourly counts of emitted items and episodes not yet in the catalog."""
    dataset = DataSet(spark, data_dir)
    counts = ingest.hourly_count_table(spark, dataset.output("counts"))
    events = dataset.stream("feed_events")
    ingest.write_hourly_counts(
        events, dataset.table("episodes"), counts, dataset.schedule()
    ).awaitTermination()
    return ingest.read_hourly_counts(counts)


def stream_catalog_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the download and transcript patch streams and return the updated catalog."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    patch_streams = dataset.stream("download_patches"), dataset.stream(
        "transcript_patches"
    )
    await_streams(*updates.apply_patches(*patch_streams, catalog, dataset.schedule()))
    return catalog.read().select("episode_id", "title", "downloaded", "transcription")


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the search index from the transcript stream and return the totals for each term."""
    dataset = DataSet(spark, data_dir)
    index = dataset.index()
    patches = dataset.stream("transcript_patches")
    updates.sync_search_index(
        patches, dataset.catalog(), index, dataset.schedule()
    ).awaitTermination()
    return compute_term_totals(index.read())


def stream_transcribe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe incoming recordings that match the pattern and return the persisted results."""
    dataset = DataSet(spark, data_dir)
    files = select_files(dataset.spread_stream("audio_files"), RECORDING_PATTERN)
    output_path = dataset.output("file_transcripts")
    transcripts.transcribe_new_files(
        files, output_path, STUB_TRANSCRIBER, dataset.schedule()
    ).awaitTermination()
    return file_transcript_table(spark, output_path).read().drop("error", "batch")


def stream_transcript_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble streamed chunk results and return each recording's final persisted transcript."""
    dataset = DataSet(spark, data_dir)
    table = transcripts.live_transcript_table(spark, dataset.output("transcripts"))
    chunk_texts = dataset.stream("chunk_texts")
    transcripts.assemble_transcripts(
        chunk_texts, table, dataset.schedule()
    ).awaitTermination()
    return transcripts.read_live_transcripts(table).drop("n_failed")
