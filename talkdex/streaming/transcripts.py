"""Streaming jobs that transcribe incoming files and assemble transcripts from chunk results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkdex.functions.pcm import FixedCuts
from talkdex.operators.audio import Chunker
from talkdex.operators.transcripts import concat_sections, aggregate_running_sections
from talkdex.plans.transcribe import Transcriber, transcribe_files
from talkdex.session import cached
from talkdex.sources.tables import KeyedTable
from talkdex.streaming.running import Schedule

_SECTIONS_SCHEMA = (
    "audio_id STRING, section INT, text STRING, n_chunks INT, n_failed INT, "
    "n_from_zero INT, last_idx INT, updated_at TIMESTAMP"
)


def transcribe_new_files(
    files: DataFrame,
    output_path: str,
    transcriber: Transcriber,
    schedule: Schedule,
    chunker: Chunker = FixedCuts(),
) -> StreamingQuery:
    """Transcribe each incoming file once. A replayed batch skips files with saved results."""

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            transcribe_files(batch_df, output_path, transcriber, chunker, mode="resume")

    return schedule.for_each_batch(files, "file_transcripts", write_batch)


def live_transcript_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``assemble_transcripts``. Read it with ``read_live_transcripts``."""
    return KeyedTable(spark, path, _SECTIONS_SCHEMA, key=["audio_id", "section"])


def assemble_transcripts(
    chunk_texts: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Update transcripts incrementally, handling late, duplicate and retried chunk results.

    Transcripts are held in state and upserted by section; most recordings have only one. The cost
    of a batch depends only on the sections it changes.
    """
    return schedule.for_each_batch(
        aggregate_running_sections(chunk_texts), "transcripts", table.append
    )


def read_live_transcripts(table: KeyedTable) -> DataFrame:
    """Return each recording's current transcript, ``gapless`` flag and last update time."""
    is_gapless = F.sum("n_from_zero") > F.max("last_idx")
    aggregations = is_gapless.alias("gapless"), F.max("updated_at").alias("updated_at")
    return concat_sections(table.current(), "", *aggregations)
