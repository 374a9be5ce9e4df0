"""Subcommands for search and reporting."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from talkdex import schemas
from talkdex.cli import options
from talkdex.cli.options import (
    CATALOG_OPTION,
    RESULT_OPTIONS,
    NOW_OPTION,
    output_result,
    open_existing_catalog,
    option,
    required_option,
)
from talkdex.functions.text import tokenize_query
from talkdex.operators import (
    advertising,
    dashboard,
    feeds,
    polling,
    search_log,
    storage,
)
from talkdex.operators import search as searching
from talkdex.operators.episodes import find_missed_edits, get_transcription_backlog
from talkdex.operators.field_search import FIELDS, match_fields
from talkdex.operators.patches import count_failures_by_host
from talkdex.operators.postings import build_postings
from talkdex.operators.reissues import find_reissue_groups
from talkdex.operators.similar_shows import find_similar_shows
from talkdex.operators.topics import N_TOPICS
from talkdex.operators.transcripts import (
    find_chunks_to_retry,
    summarize_recognition_quality,
)
from talkdex.operators.word_errors import compute_word_errors
from talkdex.plans import download, service, topics
from talkdex.plans.ingest import invalid_poll_table
from talkdex.plans.transcribe import file_transcript_table, read_logged_chunk_texts
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_parquet_recursive
from talkdex.sources.index import FieldIndex, SearchIndex, TermIndex
from talkdex.sources.store import AudioStore
from talkdex.sources.tables import CompactingTable
from talkdex.streaming.ingest import hourly_count_table, read_hourly_counts
from talkdex.streaming.transcripts import live_transcript_table, read_live_transcripts

command = options.CommandRegistry()

_Table = TypeVar("_Table", bound=CompactingTable)

_MATCH_MODES = ("best", "any", "phrase", "moments", "fields")
_OPTIONAL_INDEX_OPTION = option(
    "--index", "a search index, to use instead of reading every transcript"
)
_CHUNKS_OPTION = option(
    "--chunks", "a Parquet folder of chunk results, instead of the catalog's own log"
)


class _Inputs:
    """Loads input tables on demand, so each option is required only by the queries that use it."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def need(self, name: str) -> str:
        value = getattr(self.args, name)
        if not value:
            raise SystemExit(f"this needs --{name.replace('_', '-')}")
        return value

    def catalog(self) -> Catalog:
        self.need("catalog")
        return open_existing_catalog(self.spark, self.args)

    def episodes(self) -> DataFrame:
        return self.catalog().read()

    def progress(self) -> DataFrame:
        return self.catalog().progress()

    def recent(self) -> DataFrame:
        return options.view(self.args).of(self.episodes())

    def countable(self) -> DataFrame:
        """Return episodes for aggregation, including transcripts only if ``--saying`` is set."""
        return self.episodes() if self.args.saying else self.progress()

    def candidates(self, every_term: bool) -> DataFrame:
        """Return candidate episodes, prefiltered by the query terms if an index is given."""
        if not self.args.index:
            return self.episodes()
        candidate_ids = searching.find_candidate_episodes(
            self.postings(), self.args.query, every_term
        )
        return self.catalog().read_some(candidate_ids)

    def inventory(self) -> DataFrame:
        return AudioStore(self.spark, self.need("store")).inventory()

    def missing_audio(self) -> DataFrame:
        return storage.get_download_backlog(self.progress(), self.inventory()).drop(
            "transcription"
        )

    def registry(self) -> DataFrame:
        return options.registry(self.spark, self.args)

    def snapshots(self) -> DataFrame:
        return self._landed("snapshots", schemas.SNAPSHOTS)

    def events(self) -> DataFrame:
        return self._landed("events", schemas.FEED_EVENTS)

    def requests(self) -> DataFrame:
        return self._landed("requests", schemas.SEARCH_REQUESTS)

    def transcripts(self) -> DataFrame:
        return self._landed("transcripts", schemas.TRANSCRIPT_PATCHES)

    def downloads(self) -> DataFrame:
        if self.args.downloads:
            return self._landed("downloads", schemas.DOWNLOAD_PATCHES)
        return download.read_download_attempts(self.catalog())

    def chunks(self) -> DataFrame:
        if self.args.chunks:
            return self._landed("chunks", schemas.CHUNK_TEXTS)
        return read_logged_chunk_texts(self.catalog())

    def postings(self) -> DataFrame:
        if not self.args.index:
            return build_postings(self.episodes())
        return self.indexed(SearchIndex, "index")

    def indexed(
        self, kind: Callable[[SparkSession, str], TermIndex], name: str
    ) -> DataFrame:
        index = kind(self.spark, self.need(name))
        if not index.exists():
            raise SystemExit(f"there is no search index at {self.need(name)}")
        return index.read()

    def table(self, table_factory: Callable[[SparkSession, str], _Table]) -> _Table:
        table = table_factory(self.spark, self.need("table"))
        if not table.exists():
            raise SystemExit(f"there is no table at {self.args.table}")
        return table

    def invalid_polls(self) -> DataFrame:
        return invalid_poll_table(
            self.spark, self.catalog().log_path("invalid_polls")
        ).current()

    def terms(self) -> list[str]:
        return tokenize_query(self.spark, " ".join(self.need("words")))

    def _landed(self, name: str, schema: str) -> DataFrame:
        return read_parquet_recursive(self.spark, self.need(name), schema)


REPORTS: dict[str, Callable[[_Inputs], DataFrame]] = {
    "episodes": lambda i: i.recent().drop("transcription"),
    "rollup": lambda i: dashboard.build_monthly_rollup(
        options.view(i.args).of(i.countable())
    ),
    "panels": lambda i: dashboard.build_panels(
        i.countable(), {"chosen": options.view(i.args)}
    ),
    "term-trend": lambda i: dashboard.compute_term_trend(i.recent(), i.terms()),
    "cardinalities": lambda i: dashboard.estimate_cardinalities(i.recent()),
    "ingest-lag": lambda i: dashboard.estimate_ingest_lag(i.episodes()),
    "top-terms": lambda i: dashboard.estimate_top_terms(i.episodes()),
    "brand-mentions": lambda i: advertising.brand_mentions(
        i.episodes(), i.need("words")
    ),
    "feed-keywords": lambda i: advertising.feed_keywords(i.episodes()),
    "similar-shows": lambda i: find_similar_shows(i.episodes()),
    "feed-profiles": lambda i: advertising.feed_profiles(i.recent()),
    "reissues": lambda i: find_reissue_groups(i.episodes()),
    "missed-edits": lambda i: find_missed_edits(i.events(), i.episodes()),
    "feeds-due": lambda i: polling.build_poll_schedule(
        i.registry(), i.snapshots(), i.args.now
    ),
    "poll-gaps": lambda i: polling.find_poll_gaps(i.snapshots()),
    "feed-health": lambda i: polling.summarize_feed_health(
        i.registry(), feeds.classify_polls(i.snapshots())
    ),
    "feed-dates": lambda i: feeds.profile_date_strings(i.snapshots()),
    "download-backlog": lambda i: i.missing_audio(),
    "audio-urls": lambda i: download.diagnose_urls(
        i.missing_audio(), options.web(i.spark, i.args)
    ),
    "host-failures": lambda i: count_failures_by_host(i.downloads(), i.episodes()),
    "transcription-backlog": lambda i: get_transcription_backlog(i.progress()),
    "backlog-size": lambda i: storage.summarize_backlog(
        storage.get_pending_audio(i.progress(), i.inventory())
    ),
    "chunk-retries": lambda i: find_chunks_to_retry(i.chunks()),
    "recognition-quality": lambda i: summarize_recognition_quality(
        i.chunks(), i.episodes()
    ),
    "word-errors": lambda i: compute_word_errors(i.episodes(), i.transcripts()),
    "invalid-polls": lambda i: i.invalid_polls(),
    "file-transcripts": lambda i: i.table(file_transcript_table).read(),
    "live-transcripts": lambda i: read_live_transcripts(i.table(live_transcript_table)),
    "hourly-counts": lambda i: read_hourly_counts(i.table(hourly_count_table)),
    "search-top-hits": lambda i: search_log.get_top_hits(i.requests(), i.postings()),
    "search-hit-counts": lambda i: search_log.count_hits(i.requests(), i.postings()),
}


@command(
    option("query", "the words to search for"),
    CATALOG_OPTION,
    option("--how", "how to match", choices=_MATCH_MODES, default="best"),
    option(
        "--hits", "how many best hits to give", type=int, default=searching.PAGE_SIZE
    ),
    _OPTIONAL_INDEX_OPTION,
    option("--field-index", "the field index's folder, for --how fields"),
    option(
        "--fields",
        "the fields to search then",
        nargs="+",
        choices=FIELDS,
        default=FIELDS,
    ),
    _CHUNKS_OPTION,
    *RESULT_OPTIONS,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Search the transcripts. Use --how fields to include episode metadata."""
    inputs = _Inputs(spark, args)
    episodes = inputs.episodes()
    if args.how == "any":
        hits = searching.match_any(inputs.candidates(every_term=False), args.query)
    elif args.how == "phrase":
        hits = searching.match_phrase(inputs.candidates(every_term=True), args.query)
    elif args.how == "moments":
        hits = searching.match_moments(inputs.chunks(), episodes, args.query)
    elif args.how == "fields":
        postings = inputs.indexed(FieldIndex, "field_index")
        hits = match_fields(postings, inputs.progress(), args.query, args.fields)
    else:
        hits = _get_top_hits(inputs, args.hits)
    output_result(hits, args)


@command(
    *options.FEED_OPTIONS,
    options.SNAPSHOTS_OPTION,
    CATALOG_OPTION,
    options.STORE_OPTION,
    options.INDEX_OPTION,
    option("--query", "words to search for at the end"),
    NOW_OPTION,
    *options.FETCHER_OPTIONS,
    *options.SPEECH_OPTIONS,
    *RESULT_OPTIONS,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline once: poll, download, transcribe, index, and optionally search."""
    results = service.refresh(
        options.registry(spark, args),
        args.snapshots,
        Catalog(spark, args.catalog),
        AudioStore(spark, args.store),
        SearchIndex(spark, args.index),
        options.web(spark, args),
        options.build_transcriber(args),
        args.now,
    )
    options.print_totals(*results)
    if args.query:
        output_result(_get_top_hits(_Inputs(spark, args), searching.PAGE_SIZE), args)


@command(
    option("name", f"one of {', '.join(REPORTS)}", choices=REPORTS, metavar="name"),
    option("--catalog", "the catalog's folder"),
    option("--store", "the audio store's folder"),
    *options.FEED_OPTIONS,
    option("--snapshots", "the folder of landed polls"),
    option("--events", "a Parquet folder of emitted items"),
    option("--requests", "a Parquet folder of logged searches"),
    option(
        "--downloads",
        "a Parquet folder of download results, instead of the catalog's own log",
    ),
    option(
        "--transcripts",
        "a Parquet folder of transcripts sent to replace the stored ones",
    ),
    option("--table", "the output folder of the job whose results to show"),
    option("--words", "the brands or terms to look for", nargs="+"),
    _CHUNKS_OPTION,
    _OPTIONAL_INDEX_OPTION,
    *options.VIEW_OPTIONS,
    *options.FETCHER_OPTIONS,
    *RESULT_OPTIONS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report. Dashboard reports are filtered by --start, --end, --feed and --saying."""
    output_result(REPORTS[args.name](_Inputs(spark, args)), args)


@command(
    CATALOG_OPTION,
    required_option("--model", "the new folder in which to save the model"),
    option("--topics", "how many subjects to learn", type=int, default=N_TOPICS),
    *RESULT_OPTIONS,
)
def train_topics(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model on the transcripts and label every transcribed episode."""
    output_result(
        topics.train_topics(_Inputs(spark, args).episodes(), args.model, args.topics),
        args,
    )


@command(
    CATALOG_OPTION,
    required_option("--model", "the folder of a saved model"),
    *RESULT_OPTIONS,
)
def label_topics(spark: SparkSession, args: Namespace) -> None:
    """Label every transcribed episode using a saved topic model."""
    output_result(
        topics.apply_topics(_Inputs(spark, args).episodes(), args.model), args
    )


def _get_top_hits(inputs: _Inputs, size: int) -> DataFrame:
    episodes = inputs.episodes()
    query = inputs.args.query
    if inputs.args.index:
        scores = searching.score_postings(inputs.postings(), query)
    else:
        scores = searching.score_episodes(episodes, query)
    return searching.build_result_page(scores, episodes, size).orderBy("rank")
