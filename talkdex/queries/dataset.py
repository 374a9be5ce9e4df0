"""Access to a dataset's tables, and the catalog, audio store and web client used by its jobs."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talkdex import schemas
from talkdex.functions.decoders import decode_wav
from talkdex.functions.recognizers import LevelRecognizer
from talkdex.operators.storage import select_stored_objects
from talkdex.plans.transcribe import Transcriber
from talkdex.session import new_work_folder, with_sql_defaults
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import repartition_if_small
from talkdex.sources.index import SearchIndex
from talkdex.sources.store import AudioStore
from talkdex.sources.web import RecordedWeb
from talkdex.streaming.inputs import replay_table
from talkdex.streaming.running import Schedule

TABLE_SCHEMAS = {
    "feed_lines": schemas.LINES,
    "feed_snapshots": schemas.SNAPSHOTS,
    "feed_events": schemas.FEED_EVENTS,
    "episodes": schemas.EPISODES,
    "index_export": schemas.LINES,
    "http_responses": schemas.HTTP_RESPONSES,
    "refetch_responses": schemas.HTTP_RESPONSES,
    "audio_objects": schemas.FILES,
    "audio_files": schemas.FILES,
    "chunk_texts": schemas.CHUNK_TEXTS,
    "download_patches": schemas.DOWNLOAD_PATCHES,
    "transcript_patches": schemas.TRANSCRIPT_PATCHES,
    "search_requests": schemas.SEARCH_REQUESTS,
}

# The dataset's as-of timestamp, audio store root and recording filename pattern.
NOW = datetime(2024, 1, 1, tzinfo=timezone.utc)
STORE_ROOT = "store://episode-audio"
RECORDING_PATTERN = "show*.wav"

# Skip repartitioning the chunks: the shuffle would cost more than running the stub recognizer.
STUB_TRANSCRIBER = Transcriber(LevelRecognizer, decode_wav, spread_chunks=False)


class DataSet:
    """Reads the tables in ``data_dir``. All job output goes to a new working directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = with_sql_defaults(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self._data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive per-row work."""
        return repartition_if_small(self.table(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Replay a table as a stream of several micro-batches."""
        return replay_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def spread_stream(self, name: str) -> DataFrame:
        """Stream a table, repartitioning it if small to parallelize expensive per-row work."""
        return repartition_if_small(self.stream(name), self.path(name))

    def output(self, name: str) -> str:
        """Return an output path in the working directory."""
        return f"{self._work_folder}/{name}"

    def schedule(self) -> Schedule:
        """Return a streaming schedule that stops once all available data is processed."""
        return Schedule(self.output("progress"))

    def catalog(self) -> Catalog:
        """Create a persistent catalog seeded from the ``episodes`` table."""
        return Catalog.adopt(self.spark, self.output("catalog"), self.path("episodes"))

    def index(self) -> SearchIndex:
        """Create an empty search index."""
        return SearchIndex(self.spark, self.output("index"))

    def store(self) -> AudioStore:
        """Create an audio store backed by ``audio_objects`` that writes new objects as files."""
        packed_objects = select_stored_objects(self.table("audio_objects"), STORE_ROOT)
        return AudioStore(self.spark, self.output("audio"), packed_objects)

    def web(self, responses_table: str = "http_responses") -> RecordedWeb:
        """Return a web client that replays recorded HTTP responses from a table."""
        return RecordedWeb(self.table(responses_table))

    @cached_property
    def _work_folder(self) -> str:
        return new_work_folder(self.spark, "query")
