"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from talkdex import schemas
from talkdex.functions import decoders, recognizers
from talkdex.functions.pcm import FixedCuts
from talkdex.functions.times import as_utc
from talkdex.operators import feeds
from talkdex.operators.views import View
from talkdex.plans.ingest import registry_table
from talkdex.plans.results import StageResult
from talkdex.plans.transcribe import Transcriber
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_parquet_recursive, read_lines
from talkdex.sources.http import HttpFetcher
from talkdex.sources.web import LiveWeb, RecordedWeb, Web

Option = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, argparse.Namespace], None]

_RECOGNIZERS = {
    "sphinx": recognizers.SphinxRecognizer,
    "onnx": recognizers.OnnxRecognizer,
    "levels": recognizers.LevelRecognizer,
}
_DECODERS = {
    "any": decoders.decode_any,
    "wav": decoders.decode_wav,
    "ffmpeg": decoders.decode_with_ffmpeg,
}


class CommandRegistry:
    """Registers subcommands. A handler's name and docstring become the command's name and help."""

    def __init__(self) -> None:
        self._handlers: dict[Handler, tuple[Option, ...]] = {}

    def __call__(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._handlers[handler] = options
            return handler

        return register

    def add_to(self, subcommands: argparse._SubParsersAction) -> None:
        """Add a parser for each registered subcommand."""
        for handler, options in self._handlers.items():
            name = handler.__name__.replace("_", "-")
            parser = subcommands.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an optional or positional argument."""
    default_suffix = (
        "" if kwargs.get("default") in (None, []) else " (default: %(default)s)"
    )
    return flag, {"help": description + default_suffix, **kwargs}


def required_option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return option(flag, description, required=True, **kwargs)


def _make_plugin_loader(
    builtin_plugins: Mapping[str, Callable],
) -> Callable[[str], Callable]:
    def load(name: str) -> Callable:
        try:
            return builtin_plugins.get(name) or pkgutil.resolve_name(name)
        except (ImportError, AttributeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"cannot load {name!r}: {error}"
            ) from error

    return load


def _setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _time(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


CATALOG_OPTION = required_option("--catalog", "the catalog's folder")
STORE_OPTION = required_option("--store", "the audio store's folder")
INDEX_OPTION = required_option("--index", "the search index's folder")
FEED_OPTIONS = (
    option(
        "--feed-list",
        "a text file with one feed URL per line, each to be polled hourly",
    ),
    option(
        "--registry",
        "the folder that register-feeds saved, with each feed's own interval",
    ),
)
SNAPSHOTS_OPTION = required_option("--snapshots", "the folder of landed polls")
EVENTS_OPTION = required_option("--events", "a Parquet folder of emitted items")
OUTPUT_OPTION = required_option("--output", "the folder to write")
NOW_OPTION = option(
    "--now",
    "the ISO time to take as now; UTC without a zone",
    type=_time,
    default="now",
)
VIEW_OPTIONS = (
    option(
        "--start",
        "the earliest publication; ten years before the end by default",
        type=_time,
    ),
    option("--end", "the latest publication; --now by default", type=_time),
    option("--feed", "the URL of the only feed to show"),
    option("--saying", "words of which a transcript must hold at least one"),
    NOW_OPTION,
)
RECORDING_OPTIONS = (
    required_option("--folder", "a folder tree of recordings"),
    option("--pattern", "a glob for their file names", default="*"),
)
CHUNK_MS_OPTION = option(
    "--chunk-ms", "the length of a chunk", type=int, default=FixedCuts.chunk_ms
)
DECODER_OPTIONS = (
    option(
        "--decoder",
        "any, wav, ffmpeg or module:name",
        type=_make_plugin_loader(_DECODERS),
        default="any",
    ),
    option(
        "--decoder-setting", "name=value", type=_setting, action="append", default=[]
    ),
)
FETCHER_OPTIONS = (
    option(
        "--fetcher",
        "http or module:name",
        type=_make_plugin_loader({"http": HttpFetcher}),
        default="http",
    ),
    option(
        "--fetcher-setting", "name=value", type=_setting, action="append", default=[]
    ),
    option("--fetch-tasks", "how many tasks make requests", type=int),
    option(
        "--recorded-web",
        "a Parquet folder of recorded answers to use instead of the network",
    ),
)
SPEECH_OPTIONS = (
    required_option(
        "--recognizer",
        "sphinx, onnx, levels or module:name",
        type=_make_plugin_loader(_RECOGNIZERS),
    ),
    option(
        "--recognizer-setting", "name=value", type=_setting, action="append", default=[]
    ),
    *DECODER_OPTIONS,
    option(
        "--no-chunk-shuffle",
        "recognize chunks where they were cut",
        action="store_true",
    ),
)
RESULT_OPTIONS = (
    option(
        "--output",
        "save the whole result in this new Parquet folder instead of printing it",
    ),
    option("--rows", "print at most this many rows instead of all", type=int),
)


def open_existing_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    """Open ``--catalog``, exiting if it is missing so a typo is not read as an empty catalog."""
    catalog = Catalog(spark, args.catalog)
    if not catalog.exists():
        raise SystemExit(f"there is no catalog at {args.catalog}")
    return catalog


def registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the feeds and poll intervals specified by ``FEED_OPTIONS``."""
    if bool(args.registry) == bool(args.feed_list):
        raise SystemExit("this needs either --feed-list or --registry")
    if args.feed_list:
        return feeds.registry(read_lines(spark, args.feed_list))
    table = registry_table(spark, args.registry)
    if not table.exists():
        raise SystemExit(f"there is no registry at {args.registry}")
    return table.read().drop("batch")


def view(args: argparse.Namespace) -> View:
    """Build the dashboard view from ``VIEW_OPTIONS``."""
    return View(args.start, args.end or args.now, args.feed, args.saying)


def web(spark: SparkSession, args: argparse.Namespace) -> Web:
    """Build the web client from ``FETCHER_OPTIONS``."""
    if args.recorded_web:
        return RecordedWeb(
            read_parquet_recursive(spark, args.recorded_web, schemas.HTTP_RESPONSES)
        )
    return LiveWeb(
        partial(args.fetcher, **dict(args.fetcher_setting)), args.fetch_tasks
    )


def decoder(args: argparse.Namespace) -> decoders.Decoder:
    """Build the audio decoder from ``DECODER_OPTIONS``."""
    return partial(args.decoder, **dict(args.decoder_setting))


def build_transcriber(args: argparse.Namespace) -> Transcriber:
    """Build the transcriber from ``SPEECH_OPTIONS``."""
    recognizer = partial(args.recognizer, **dict(args.recognizer_setting))
    return Transcriber(
        recognizer, decoder(args), spread_chunks=not args.no_chunk_shuffle
    )


def print_totals(*results: StageResult) -> None:
    """Print each stage's success and failure counts."""
    for result in results:
        print(json.dumps(result.totals()))


def output_result(df: DataFrame, args: argparse.Namespace) -> None:
    """Write ``df`` to Parquet or print it as JSON lines, according to ``RESULT_OPTIONS``."""
    if args.output:
        df.write.parquet(args.output)
        return
    json_col = to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    lines = df.select(json_col)
    rows = lines.toLocalIterator() if args.rows is None else lines.take(args.rows + 1)
    for row_index, (line,) in enumerate(rows):
        if row_index == args.rows:
            print(f"there are more than these {args.rows} rows", file=sys.stderr)
        else:
            print(line)
