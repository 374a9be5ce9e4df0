"""Queries that transcribe recordings and assemble chunk results into transcripts.

With a real decoder and recognizer, the same jobs run as ``talkdex transcribe-backlog``,
``transcribe-files`` and ``catch-up``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from talkdex.functions.episodes import finished_transcript
from talkdex.operators import transcripts
from talkdex.plans import service, transcribe
from talkdex.plans.results import StageResult
from talkdex.queries.dataset import RECORDING_PATTERN, STUB_TRANSCRIBER, DataSet
from talkdex.sources.files import select_files
from talkdex.sources.models import distribute_onnx_recognizer


def transcribe_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transcription job with the stub recognizer and return its results."""
    return _run_backlog_transcription(DataSet(spark, data_dir), STUB_TRANSCRIBER)


def transcribe_with_model(
    spark: SparkSession,
    data_dir: str,
    model: str,
    vocabulary: str,
    standardize: bool = True,
) -> DataFrame:
    """Run the transcription job with a custom ONNX model from any path Spark can read."""
    recognizer = distribute_onnx_recognizer(spark, model, vocabulary, standardize)
    return _run_backlog_transcription(
        DataSet(spark, data_dir), transcribe.Transcriber(recognizer)
    )


def _run_backlog_transcription(
    dataset: DataSet, transcriber: transcribe.Transcriber
) -> DataFrame:
    """Transcribe pending episodes and return each one's status and persisted transcript."""
    catalog = dataset.catalog()
    outcomes = transcribe.transcribe_backlog(catalog, dataset.store(), transcriber).rows
    results = outcomes.join(catalog.read(), "episode_id")
    return results.select(
        "episode_id", "status", finished_transcript().alias("transcription")
    )


def transcribe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe matching standalone recordings and return the persisted transcripts."""
    dataset = DataSet(spark, data_dir)
    files = select_files(dataset.spread_table("audio_files"), RECORDING_PATTERN)
    results = transcribe.transcribe_files(
        files, dataset.output("file_transcripts"), STUB_TRANSCRIBER
    ).rows
    return results.filter(col("n_chunks") > 0).select("path", "transcription")


def catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlogs once and return the catalog with this run's per-episode success flags."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    downloaded, _, transcribed = service.process_backlogs(
        catalog, dataset.store(), dataset.web(), STUB_TRANSCRIBER
    )

    def flag_successes(result: StageResult, flag_col: str) -> DataFrame:
        succeeded = result.rows.filter(col("error").isNull())
        return succeeded.select("episode_id", lit(True).alias(flag_col))

    return (
        catalog.read()
        .select(
            "episode_id", "downloaded", finished_transcript().alias("transcription")
        )
        .join(flag_successes(downloaded, "fetched_now"), "episode_id", "left")
        .join(flag_successes(transcribed, "transcribed_now"), "episode_id", "left")
        .fillna(False, ["fetched_now", "transcribed_now"])
    )


def transcript_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one transcript per logged recording, in the ``transcribe-files`` format."""
    return transcripts.assemble_file_transcripts(
        _get_latest_chunk_texts(DataSet(spark, data_dir))
    )


def transcript_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one transcript per logged recording, in the catalog format."""
    assembled = transcripts.assemble_episode_transcripts(
        _get_latest_chunk_texts(DataSet(spark, data_dir))
    )
    return assembled.select("audio_id", "transcription")


def chunk_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or failed chunks that need to be retried."""
    return transcripts.find_chunks_to_retry(
        DataSet(spark, data_dir).table("chunk_texts")
    )


def recognition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each feed's audio failed speech recognition."""
    dataset = DataSet(spark, data_dir)
    return transcripts.summarize_recognition_quality(
        dataset.table("chunk_texts"), dataset.table("episodes")
    )


def _get_latest_chunk_texts(dataset: DataSet) -> DataFrame:
    results = dataset.table("chunk_texts").select(
        "audio_id", "chunk_idx", "attempt", "text", "ok"
    )
    return transcripts.get_latest_attempts(results)
