"""Subcommands for the streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from talkdex import schemas
from talkdex.cli import options
from talkdex.cli.options import (
    CATALOG_OPTION,
    OUTPUT_OPTION,
    SNAPSHOTS_OPTION,
    open_existing_catalog,
    option,
    required_option,
)
from talkdex.functions.pcm import FixedCuts
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import SearchIndex
from talkdex.streaming import ingest, transcripts, updates
from talkdex.streaming.inputs import read_parquet_stream, read_recordings_stream
from talkdex.streaming.running import Schedule, await_streams

command = options.CommandRegistry()

_STREAM_OPTIONS = (
    required_option(
        "--checkpoint", "the folder in which the stream keeps its progress"
    ),
    option(
        "--every",
        "run on at this interval, like '1 hour', instead of ending when caught up",
    ),
    option("--files-per-batch", "the most files to take at a time", type=int),
)
_TRANSCRIPTS_OPTION = required_option(
    "--transcripts", "the Parquet folder in which transcripts land"
)


@command(
    SNAPSHOTS_OPTION,
    OUTPUT_OPTION,
    option("--echo", "print every event", action="store_true"),
    *_STREAM_OPTIONS,
)
def stream_items(spark: SparkSession, args: Namespace) -> None:
    """Emit an event for every item in each incoming feed snapshot."""
    polls = read_parquet_stream(
        spark, args.snapshots, schemas.SNAPSHOTS, args.files_per_batch
    )
    console_queries = (
        [ingest.print_item_events(polls, _build_schedule(args))] if args.echo else []
    )
    await_streams(
        ingest.write_item_events(polls, args.output, _build_schedule(args)),
        *console_queries,
    )


@command(SNAPSHOTS_OPTION, CATALOG_OPTION, *_STREAM_OPTIONS)
def stream_episodes(spark: SparkSession, args: Namespace) -> None:
    """Add new episodes to the catalog as feed snapshots arrive."""
    polls = read_parquet_stream(
        spark, args.snapshots, schemas.SNAPSHOTS, args.files_per_batch
    )
    await_streams(
        ingest.add_new_episodes(
            polls, Catalog(spark, args.catalog), _build_schedule(args)
        )
    )


@command(options.EVENTS_OPTION, CATALOG_OPTION, OUTPUT_OPTION, *_STREAM_OPTIONS)
def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of feed item events and of episodes not in the catalog at startup."""
    events = read_parquet_stream(
        spark, args.events, schemas.FEED_EVENTS, args.files_per_batch
    )
    existing_ids = open_existing_catalog(spark, args).ids()
    counts = ingest.hourly_count_table(spark, args.output)
    await_streams(
        ingest.write_hourly_counts(events, existing_ids, counts, _build_schedule(args))
    )


@command(
    required_option("--downloads", "the Parquet folder in which download results land"),
    _TRANSCRIPTS_OPTION,
    CATALOG_OPTION,
    *_STREAM_OPTIONS,
)
def stream_patches(spark: SparkSession, args: Namespace) -> None:
    """Apply download results and transcripts to the catalog as they arrive."""
    download_patches = read_parquet_stream(
        spark, args.downloads, schemas.DOWNLOAD_PATCHES, args.files_per_batch
    )
    transcript_patches = read_parquet_stream(
        spark, args.transcripts, schemas.TRANSCRIPT_PATCHES, args.files_per_batch
    )
    await_streams(
        *updates.apply_patches(
            download_patches,
            transcript_patches,
            open_existing_catalog(spark, args),
            _build_schedule(args),
        )
    )


@command(_TRANSCRIPTS_OPTION, CATALOG_OPTION, options.INDEX_OPTION, *_STREAM_OPTIONS)
def stream_index(spark: SparkSession, args: Namespace) -> None:
    """Write incoming transcripts to the catalog and update the search index."""
    transcript_patches = read_parquet_stream(
        spark, args.transcripts, schemas.TRANSCRIPT_PATCHES, args.files_per_batch
    )
    catalog = open_existing_catalog(spark, args)
    index = SearchIndex(spark, args.index)
    await_streams(
        updates.sync_search_index(
            transcript_patches, catalog, index, _build_schedule(args)
        )
    )


@command(
    *options.RECORDING_OPTIONS,
    options.CHUNK_MS_OPTION,
    OUTPUT_OPTION,
    *options.SPEECH_OPTIONS,
    *_STREAM_OPTIONS,
)
def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Transcribe each new recording in a directory tree once."""
    files = read_recordings_stream(
        spark, args.folder, args.pattern, args.files_per_batch
    )
    transcriber = options.build_transcriber(args)
    chunker = FixedCuts(args.chunk_ms)
    await_streams(
        transcripts.transcribe_new_files(
            files, args.output, transcriber, _build_schedule(args), chunker
        )
    )


@command(
    required_option("--chunks", "the Parquet folder in which chunk results land"),
    OUTPUT_OPTION,
    *_STREAM_OPTIONS,
)
def stream_transcripts(spark: SparkSession, args: Namespace) -> None:
    """Update each recording's transcript as its chunk results arrive."""
    chunk_texts = read_parquet_stream(
        spark, args.chunks, schemas.CHUNK_TEXTS, args.files_per_batch
    )
    table = transcripts.live_transcript_table(spark, args.output)
    await_streams(
        transcripts.assemble_transcripts(chunk_texts, table, _build_schedule(args))
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.every)
