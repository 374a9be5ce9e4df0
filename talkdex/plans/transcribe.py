"""Jobs that transcribe stored episodes and standalone audio files."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, when

from talkdex import schemas
from talkdex.functions.decoders import Decoder, decode_any
from talkdex.functions.pcm import FixedCuts, SilenceChunker
from talkdex.functions.recognizers import RecognizerFactory
from talkdex.operators import audio, storage, transcripts
from talkdex.operators.episodes import get_transcription_backlog
from talkdex.operators.keyed import keep_keys
from talkdex.plans.results import StageResult
from talkdex.session import checkpoint, task_count
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import recordings_writer
from talkdex.sources.store import AudioStore
from talkdex.sources.tables import CompactingTable

# Audio bytes per task between commits. Limits the work lost in a crash to a few hours of MP3.
BATCH_BYTES_PER_TASK = 256 << 20

WRITE_MODES = ("create", "replace", "resume")

_CHUNK_RESULTS_SCHEMA = (
    "audio_id STRING, chunk_idx INT, start_ms BIGINT, end_ms BIGINT, "
    "text STRING, ok BOOLEAN, error STRING, recognized_at TIMESTAMP"
)
_FILE_RESULTS_SCHEMA = "path STRING, ok BOOLEAN, n_chunks INT, n_failed INT, transcription STRING, error STRING"


@dataclass(frozen=True)
class Transcriber:
    """Splits recordings into chunks and runs speech recognition on them.

    With ``spread_chunks``, chunks are shuffled before recognition to parallelize long recordings
    across cores. The shuffle is worthwhile when the recognizer is much slower than the network.
    """

    recognizer: RecognizerFactory
    decoder: Decoder = decode_any
    spread_chunks: bool = True

    def chunk_results(self, recordings: DataFrame, chunker: audio.Chunker) -> DataFrame:
        """Return one row per chunk, or one with a null ``chunk_idx`` if a recording has none."""
        recordings = recordings.select("audio_id", "content")
        if self.spread_chunks:
            chunks = audio.split(recordings, chunker, self.decoder)
            repartitioned = chunks.repartition(
                task_count(chunks.sparkSession), "audio_id", "chunk_idx"
            )
            results = audio.recognize(repartitioned, self.recognizer)
        else:
            results = audio.split_and_recognize(
                recordings, chunker, self.recognizer, self.decoder
            )
        return results.withColumn("recognized_at", lit(datetime.now(timezone.utc)))


def chunk_table(spark: SparkSession, path: str) -> CompactingTable:
    """Return the table that stores chunk results."""
    return CompactingTable(spark, path, _CHUNK_RESULTS_SCHEMA)


def read_logged_chunk_texts(catalog: Catalog) -> DataFrame:
    """Read the chunk results of all backlog runs, numbering each chunk's attempts by batch."""
    log = (
        chunk_table(catalog.spark, catalog.log_path("chunks"))
        .read()
        .dropna(subset="chunk_idx")
    )
    attempt = row_number().over(
        Window.partitionBy("audio_id", "chunk_idx").orderBy("batch")
    )
    return log.withColumn("attempt", attempt).select(
        *schemas.column_names(schemas.CHUNK_TEXTS)
    )


def transcribe_backlog(
    catalog: Catalog,
    store: AudioStore,
    transcriber: Transcriber,
    chunker: audio.Chunker = SilenceChunker(),
    batch_bytes: int | None = None,
) -> StageResult:
    """Transcribe every pending episode, saving after each batch of about ``batch_bytes`` of audio.

    ``status`` is 0 on success, or 1 if the audio is missing or undecodable, in which case the
    episode stays pending. Chunk results are saved before transcripts, so a restart does not repeat
    their recognition.
    """
    log = chunk_table(catalog.spark, catalog.log_path("chunks"))
    start_version = log.version()
    if start_version:
        # The last run may have stopped between saving its chunks and saving their transcripts.
        backlog = get_transcription_backlog(catalog.progress())
        unapplied_patches = _build_transcript_patches(
            log.read(after=start_version - 1)
        ).join(backlog, "episode_id", "semi")
        catalog.patch("transcription", unapplied_patches, ids_known=True)

    store = store.listed_once()
    pending = checkpoint(
        storage.get_pending_audio(catalog.progress(), store.inventory())
    )
    backlog_stats = storage.summarize_backlog(pending).first()
    batch_bytes = batch_bytes or BATCH_BYTES_PER_TASK * task_count(catalog.spark)
    n_batches = min(
        backlog_stats.n_pending,
        max(1, math.ceil(backlog_stats.stored_bytes / batch_bytes)),
    )
    audio_ids = pending.select(col("episode_id").alias("audio_id"))
    for recordings in store.read_in_batches(audio_ids, n_batches):
        saved_chunks = log.append(transcriber.chunk_results(recordings, chunker))
        catalog.patch(
            "transcription", _build_transcript_patches(saved_chunks), ids_known=True
        )

    outcomes = _get_recording_errors(log.read(after=start_version)).select(
        col("audio_id").alias("episode_id"),
        col("error").isNotNull().cast("int").alias("status"),
        "error",
    )
    return StageResult("transcribe", outcomes)


def _build_transcript_patches(saved_chunks: DataFrame) -> DataFrame:
    """Build transcript patches for one saved batch, using the recognition time as ``sent_at``."""
    decoded = saved_chunks.filter(col("chunk_idx").isNotNull() | col("error").isNull())
    patch_metadata = _first_row_per_recording(decoded).select(
        "audio_id",
        col("recognized_at").alias("sent_at"),
        col("batch").alias("patch_id"),
    )
    patches = transcripts.assemble_episode_transcripts(decoded).join(
        patch_metadata, "audio_id"
    )
    return patches.withColumnRenamed("audio_id", "episode_id")


def _first_row_per_recording(chunk_results: DataFrame) -> DataFrame:
    return chunk_results.filter(col("chunk_idx").isNull() | (col("chunk_idx") == 0))


def _get_recording_errors(chunk_results: DataFrame) -> DataFrame:
    """Return each recording's decoding ``error``, or null if it was decoded."""
    error = when(col("chunk_idx").isNull(), col("error"))
    return _first_row_per_recording(chunk_results).select(
        "audio_id", error.alias("error")
    )


def file_transcript_table(spark: SparkSession, path: str) -> CompactingTable:
    """Return the table that stores the transcript or error for each standalone file."""
    return CompactingTable(spark, path, _FILE_RESULTS_SCHEMA)


def transcribe_files(
    files: DataFrame,
    output_path: str,
    transcriber: Transcriber,
    chunker: audio.Chunker = FixedCuts(),
    mode: str = "create",
) -> StageResult:
    """Transcribe standalone files into a table. A file without chunks gets a null transcript.

    ``mode`` controls what happens if the table exists: ``create`` raises an error, ``replace``
    overwrites it, and ``resume`` appends only the files not already in it.
    """
    table = file_transcript_table(files.sparkSession, output_path)
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "create" and table.exists():
        raise FileExistsError(f"there are file transcripts at {output_path} already")
    if mode == "resume" and table.exists():
        pending_paths = files.select("path").join(table.read(), "path", "left_anti")
        files = keep_keys(files, checkpoint(pending_paths), "path")

    recordings = files.withColumnRenamed("path", "audio_id")
    chunks = checkpoint(transcriber.chunk_results(recordings, chunker))
    results = transcripts.assemble_file_transcripts(chunks).join(
        _get_recording_errors(chunks), "audio_id"
    )
    results = results.withColumns(
        {
            "path": col("audio_id"),
            "ok": col("error").isNull(),
            "transcription": when(col("n_chunks") > 0, col("transcription")),
        }
    )
    saved = table.append(results) if mode == "resume" else table.replace(results)
    return StageResult("transcribe_files", saved.drop("batch"))


def convert_files(
    files: DataFrame, output_path: str, decoder: Decoder = decode_any
) -> StageResult:
    """Save recordings in the recognizers' format as a new Parquet table, for use by other tools."""
    recordings_writer(audio.normalize(files, decoder)).parquet(output_path)
    return StageResult("convert", files.sparkSession.read.parquet(output_path))
