"""Queries that decode, measure and split recordings.

These return audio metrics. The underlying operators also return the audio itself as WAV bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from talkdex.functions.decoders import decode_any, decode_wav
from talkdex.functions.pcm import FixedCuts, SilenceChunker
from talkdex.operators import audio
from talkdex.operators.storage import select_stored_objects
from talkdex.plans.transcribe import chunk_table, convert_files
from talkdex.queries.dataset import (
    RECORDING_PATTERN,
    STUB_TRANSCRIBER,
    STORE_ROOT,
    DataSet,
)
from talkdex.sources.files import select_files


def audio_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each standalone file is PCM WAV, and its duration and levels at mono 16 kHz."""
    normalized = audio.normalize(
        DataSet(spark, data_dir).spread_table("audio_files"), decode_wav
    )
    ok = col("error").isNull().alias("ok")
    return normalized.select("path", ok, "n_samples", "duration_ms", "peak", "mean_abs")


def audio_decode_mp3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every standalone file to mono 16 kHz WAV and return its output metadata or error.

    MP3 decoding requires ``ffmpeg`` on the executors; without it, MP3 files get an error that
    reports the missing dependency.
    """
    dataset = DataSet(spark, data_dir)
    converted = convert_files(
        dataset.spread_table("audio_files"), dataset.output("wav"), decode_any
    )
    return converted.rows.select(
        "path",
        col("error").isNull().alias("ok"),
        "duration_ms",
        octet_length("wav").cast("long").alias("wav_bytes"),
        sha2("wav", 256).alias("wav_sha256"),
        "error",
    )


def audio_split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the standalone files matching ``RECORDING_PATTERN`` into 30-second chunks."""
    files = select_files(
        DataSet(spark, data_dir).spread_table("audio_files"), RECORDING_PATTERN
    )
    chunks = audio.split(files, FixedCuts(), decode_wav).dropna(subset="chunk_idx")
    return chunks.select("path", "chunk_idx", "start_ms", "end_ms", "peak")


def audio_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loudness and silence threshold of each stored recording."""
    loudness = audio.measure_loudness(
        _readable_objects(DataSet(spark, data_dir)), decode_wav
    )
    return loudness.filter(col("error").isNull()).drop("error")


def audio_split_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored recording on silence and return the chunk boundaries."""
    chunks = audio.split(
        _readable_objects(DataSet(spark, data_dir)), SilenceChunker(), decode_wav
    )
    return chunks.dropna(subset="chunk_idx").select(
        "audio_id", "chunk_idx", "start_ms", "end_ms"
    )


def chunk_recognize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stub recognizer on the stored recordings and return the saved per-chunk results."""
    dataset = DataSet(spark, data_dir)
    results = STUB_TRANSCRIBER.chunk_results(
        _readable_objects(dataset), SilenceChunker()
    )
    saved_results = chunk_table(spark, dataset.output("chunks")).append(results)
    return saved_results.dropna(subset="chunk_idx").select(
        "audio_id", "chunk_idx", "text", "ok"
    )


def _readable_objects(dataset: DataSet) -> DataFrame:
    objects = select_stored_objects(dataset.spread_table("audio_objects"), STORE_ROOT)
    return objects.filter(col("content").isNotNull()).select("audio_id", "content")
