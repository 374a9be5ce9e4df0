"""Subcommands for the batch jobs."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from talkdex import schemas
from talkdex.cli import options
from talkdex.cli.options import (
    CATALOG_OPTION,
    RESULT_OPTIONS,
    FEED_OPTIONS,
    INDEX_OPTION,
    NOW_OPTION,
    OUTPUT_OPTION,
    SNAPSHOTS_OPTION,
    SPEECH_OPTIONS,
    STORE_OPTION,
    FETCHER_OPTIONS,
    open_existing_catalog,
    option,
    print_totals,
    required_option,
)
from talkdex.functions.pcm import FixedCuts, SilenceChunker
from talkdex.operators import feeds
from talkdex.plans import download, exchange, ingest, service, transcribe, updates
from talkdex.plans.results import StageResult
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_parquet_recursive, read_lines, read_recordings
from talkdex.sources.index import FieldIndex, SearchIndex
from talkdex.sources.store import AudioStore

command = options.CommandRegistry()


def _parse_interval_override(text: str) -> tuple[str, int]:
    pattern, seconds = text.rsplit("=", 1)
    return pattern, int(seconds)


@command(
    required_option("--feed-list", "a text file with one feed URL per line"),
    OUTPUT_OPTION,
    option(
        "--interval-s", "seconds between polls", type=int, default=feeds.POLL_INTERVAL_S
    ),
    option(
        "--own-interval",
        "pattern=seconds, for the feeds whose URL holds the regular expression; the first wins",
        type=_parse_interval_override,
        action="append",
        default=[],
    ),
)
def register_feeds(spark: SparkSession, args: Namespace) -> None:
    """Build a registry table from the feed list, with a poll interval per feed."""
    lines = read_lines(spark, args.feed_list)
    registry = ingest.register_feeds(
        lines, args.output, args.interval_s, args.own_interval
    )
    print_totals(StageResult("register", registry))


@command(*FEED_OPTIONS, SNAPSHOTS_OPTION, NOW_OPTION, *FETCHER_OPTIONS)
def fetch_feeds(spark: SparkSession, args: Namespace) -> None:
    """Poll every listed feed once and save the responses for streaming ingestion or backfill."""
    registry = options.registry(spark, args)
    client = options.web(spark, args)
    print_totals(ingest.fetch_feeds(registry, client, args.snapshots, args.now))


@command(
    *FEED_OPTIONS,
    SNAPSHOTS_OPTION,
    CATALOG_OPTION,
    option(
        "--only-due", "skip feeds whose interval has not run out", action="store_true"
    ),
    NOW_OPTION,
    *FETCHER_OPTIONS,
)
def poll_feeds(spark: SparkSession, args: Namespace) -> None:
    """Poll the listed feeds and add new episodes to the catalog."""
    registry = options.registry(spark, args)
    catalog = Catalog(spark, args.catalog)
    client = options.web(spark, args)
    print_totals(
        *ingest.poll_feeds(
            registry, client, args.snapshots, catalog, args.now, args.only_due
        )
    )


@command(
    required_option("--registry", "the saved registry"),
    SNAPSHOTS_OPTION,
    CATALOG_OPTION,
    NOW_OPTION,
    *FETCHER_OPTIONS,
    *RESULT_OPTIONS,
)
def poll_round(spark: SparkSession, args: Namespace) -> None:
    """Poll the feeds that are due, and show each feed's result and next poll time."""
    catalog = Catalog(spark, args.catalog)
    client = options.web(spark, args)
    options.output_result(
        ingest.poll_round(args.registry, client, args.snapshots, catalog, args.now),
        args,
    )


@command(SNAPSHOTS_OPTION, CATALOG_OPTION)
def ingest_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Backfill the catalog from saved feed snapshots."""
    snapshots = read_parquet_recursive(spark, args.snapshots, schemas.SNAPSHOTS)
    print_totals(*ingest.ingest_snapshots(snapshots, Catalog(spark, args.catalog)))


@command(options.EVENTS_OPTION, CATALOG_OPTION)
def ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Merge feed item events into the catalog, inserting only new episodes."""
    events = read_parquet_recursive(spark, args.events, schemas.FEED_EVENTS)
    print_totals(ingest.ingest_events(events, Catalog(spark, args.catalog)))


@command(CATALOG_OPTION, STORE_OPTION, *FETCHER_OPTIONS)
def download_audio(spark: SparkSession, args: Namespace) -> None:
    """Download audio missing from the store and update the catalog's download flags."""
    catalog = open_existing_catalog(spark, args)
    store = AudioStore(spark, args.store)
    print_totals(download.download_missing(catalog, store, options.web(spark, args)))


@command(CATALOG_OPTION, STORE_OPTION, *RESULT_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List mismatches between the catalog and the store, and repair missing download flags."""
    catalog = open_existing_catalog(spark, args)
    store = AudioStore(spark, args.store)
    options.output_result(download.reconcile(catalog, store), args)


@command(
    CATALOG_OPTION,
    STORE_OPTION,
    option("--refetch", "fetch them again", action="store_true"),
    *FETCHER_OPTIONS,
    *RESULT_OPTIONS,
)
def check_audio(spark: SparkSession, args: Namespace) -> None:
    """List the episodes whose stored audio is an error page or is truncated."""
    catalog = open_existing_catalog(spark, args)
    store = AudioStore(spark, args.store)
    if args.refetch:
        result_df = download.refetch_bad_audio(
            catalog, store, options.web(spark, args)
        ).rows
    else:
        result_df = download.find_bad_audio(catalog, store)
    options.output_result(result_df, args)


@command(
    CATALOG_OPTION,
    STORE_OPTION,
    *SPEECH_OPTIONS,
    option(
        "--pause-ms",
        "the shortest pause to cut at",
        type=int,
        default=SilenceChunker.pause_ms,
    ),
    option(
        "--below-db",
        "how much quieter a pause is",
        type=float,
        default=SilenceChunker.below_db,
    ),
    option(
        "--padding-ms",
        "silence kept around speech",
        type=int,
        default=SilenceChunker.padding_ms,
    ),
    option("--batch-bytes", "how much audio to transcribe between two saves", type=int),
)
def transcribe_backlog(spark: SparkSession, args: Namespace) -> None:
    """Transcribe the downloaded episodes that have no transcript yet."""
    catalog = open_existing_catalog(spark, args)
    store = AudioStore(spark, args.store)
    chunker = SilenceChunker(args.pause_ms, args.below_db, args.padding_ms)
    transcriber = options.build_transcriber(args)
    print_totals(
        transcribe.transcribe_backlog(
            catalog, store, transcriber, chunker, args.batch_bytes
        )
    )


@command(*options.RECORDING_OPTIONS, OUTPUT_OPTION, *options.DECODER_OPTIONS)
def convert_audio(spark: SparkSession, args: Namespace) -> None:
    """Decode the recordings in a directory tree into a new Parquet table of mono 16 kHz WAV."""
    files = read_recordings(spark, args.folder, args.pattern)
    print_totals(transcribe.convert_files(files, args.output, options.decoder(args)))


@command(
    *options.RECORDING_OPTIONS,
    options.CHUNK_MS_OPTION,
    OUTPUT_OPTION,
    option(
        "--mode",
        "what to do if it exists",
        choices=transcribe.WRITE_MODES,
        default="create",
    ),
    *SPEECH_OPTIONS,
)
def transcribe_files(spark: SparkSession, args: Namespace) -> None:
    """Transcribe standalone recordings in a directory tree and write the results to a table."""
    files = read_recordings(spark, args.folder, args.pattern)
    transcriber = options.build_transcriber(args)
    chunker = FixedCuts(args.chunk_ms)
    print_totals(
        transcribe.transcribe_files(files, args.output, transcriber, chunker, args.mode)
    )


@command(CATALOG_OPTION, STORE_OPTION, *FETCHER_OPTIONS, *SPEECH_OPTIONS)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Download missing audio, repair download flags, then transcribe all pending episodes."""
    catalog = open_existing_catalog(spark, args)
    store = AudioStore(spark, args.store)
    client = options.web(spark, args)
    print_totals(
        *service.process_backlogs(
            catalog, store, client, options.build_transcriber(args)
        )
    )


@command(CATALOG_OPTION, INDEX_OPTION)
def update_index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index, or incrementally update it with changed transcripts."""
    print_totals(
        service.sync_index(
            open_existing_catalog(spark, args), SearchIndex(spark, args.index)
        )
    )


@command(CATALOG_OPTION, required_option("--field-index", "the field index's folder"))
def update_field_index(spark: SparkSession, args: Namespace) -> None:
    """Index the titles, authors, show notes and transcripts of new and changed episodes."""
    indexed = FieldIndex(spark, args.field_index).update(
        open_existing_catalog(spark, args).read()
    )
    print_totals(StageResult("field_index", indexed))


@command(
    CATALOG_OPTION,
    required_option("--column", "the column to update", choices=schemas.PATCHES),
    required_option("--patches", "a Parquet folder of patches"),
)
def patch_catalog(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of download results or transcripts to the catalog by id."""
    patches = read_parquet_recursive(spark, args.patches, schemas.PATCHES[args.column])
    print_totals(
        updates.patch_catalog(open_existing_catalog(spark, args), args.column, patches)
    )


@command(CATALOG_OPTION, required_option("--episodes", "a Parquet table of episodes"))
def adopt_episodes(spark: SparkSession, args: Namespace) -> None:
    """Initialize a catalog from an existing episodes table without copying the data."""
    print_totals(
        StageResult("adopt", Catalog.adopt(spark, args.catalog, args.episodes).ids())
    )


@command(
    CATALOG_OPTION,
    required_option("--documents", "a file or folder of exported JSON lines"),
)
def import_documents(spark: SparkSession, args: Namespace) -> None:
    """Import a legacy search index's episodes into the catalog, preserving processing status."""
    id_map = exchange.import_export(
        read_lines(spark, args.documents), Catalog(spark, args.catalog)
    )
    print(json.dumps(dict(id_map.groupBy("action").count().collect())))


@command(CATALOG_OPTION, OUTPUT_OPTION)
def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Export the catalog as JSON lines, overwriting any previous export in the output directory."""
    lines = exchange.export_documents(
        open_existing_catalog(spark, args).read(), args.output
    )
    print_totals(StageResult("export", lines))


@command(
    CATALOG_OPTION,
    option("--index", "the search index's folder, to compact it too"),
    option("--field-index", "the field index's folder, to compact it too"),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables for faster reads, and print the obsolete directories that can be deleted."""
    index_paths = {SearchIndex: args.index, FieldIndex: args.field_index}
    indexes = [
        index_cls(spark, path) for index_cls, path in index_paths.items() if path
    ]
    for table in (open_existing_catalog(spark, args), *indexes):
        table.compact()
        for folder in table.retired_folders():
            print(json.dumps({"retired": folder}))
