"""Build transcripts, retry lists and quality metrics from the recognizer's chunk results.

Transcripts use a two-stage aggregation, starting with sections of ``SECTION_CHUNKS`` chunks. This
bounds the number of chunks per group and distributes very long recordings across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from talkdex.operators.keyed import last_per_key

# Placeholders for chunks that failed recognition, in catalog and file transcripts respectively.
EPISODE_FAILURE_MARKER = "<inaudible>"
FILE_FAILURE_MARKER = "no_transcription_available"

SECTION_CHUNKS = 1_024


def is_recognized() -> Column:
    """Return whether a chunk was recognized successfully. Empty text counts as a success."""
    return col("ok").eqNullSafe(True) & col("text").isNotNull()


def get_latest_attempts(chunk_texts: DataFrame) -> DataFrame:
    """Return the latest attempt for each chunk, even if an earlier one had a better result."""
    return last_per_key(chunk_texts, ["audio_id", "chunk_idx"], ["attempt"])


def assemble_episode_transcripts(chunks: DataFrame) -> DataFrame:
    """Build one transcript per recording in the catalog format.

    Recognized text is followed by a space; failure markers are not. ``chunks`` has one row per
    chunk. A null ``chunk_idx`` represents a recording with no chunks and yields an empty transcript.
    """
    return concat_sections(_aggregate_sections(chunks, _episode_chunk_text(), ""))


def assemble_file_transcripts(chunks: DataFrame) -> DataFrame:
    """Build one transcript per standalone file, joining texts and failure markers with spaces."""
    chunk_text = when(is_recognized(), col("text")).otherwise(FILE_FAILURE_MARKER)
    return concat_sections(_aggregate_sections(chunks, chunk_text, " "), " ")


def aggregate_running_sections(chunk_texts: DataFrame) -> DataFrame:
    """Build catalog-format sections from chunk results that may include duplicates and retries.

    Uses a single aggregation so a streaming query can keep one bounded state row per section.
    """
    result = struct(
        "chunk_idx",
        "attempt",
        _episode_chunk_text().alias("piece"),
        is_recognized().alias("ok"),
    )
    section_attempts = chunk_texts.groupBy("audio_id", _section_index()).agg(
        sort_array(collect_set(result)).alias("seen"),
        F.max("recognized_at").alias("updated_at"),
    )

    def is_last_attempt(result: Column, position: Column) -> Column:
        return ~result["chunk_idx"].eqNullSafe(get("seen", position + 1)["chunk_idx"])

    return section_attempts.withColumn(
        "best", F.filter("seen", is_last_attempt)
    ).select(
        "audio_id",
        "section",
        array_join("best.piece", "").alias("text"),
        size("best").alias("n_chunks"),
        size(array_remove("best.ok", True)).alias("n_failed"),
        size(F.filter("best.chunk_idx", lambda idx: idx >= 0)).alias("n_from_zero"),
        array_max("best.chunk_idx").alias("last_idx"),
        "updated_at",
    )


def concat_sections(
    sections: DataFrame, separator: str = "", *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``transcription``, ``n_chunks``, ``n_failed`` and ``extra_aggs`` per recording."""
    return sections.groupBy("audio_id").agg(
        _concat_ordered("section", col("text"), separator).alias("transcription"),
        F.sum("n_chunks").alias("n_chunks"),
        F.sum("n_failed").alias("n_failed"),
        *extra_aggs,
    )


def _episode_chunk_text() -> Column:
    return when(is_recognized(), concat("text", lit(" "))).otherwise(
        EPISODE_FAILURE_MARKER
    )


def _section_index(index_col: str = "chunk_idx") -> Column:
    return floor(col(index_col) / SECTION_CHUNKS).cast("int").alias("section")


def _aggregate_sections(
    chunks: DataFrame, chunk_text: Column, separator: str
) -> DataFrame:
    is_chunk = col("chunk_idx").isNotNull()
    return chunks.groupBy("audio_id", _section_index()).agg(
        _concat_ordered("chunk_idx", when(is_chunk, chunk_text), separator).alias(
            "text"
        ),
        count("chunk_idx").alias("n_chunks"),
        count_if(is_chunk & ~is_recognized()).alias("n_failed"),
    )


def _concat_ordered(order_col: str, text: Column, separator: str) -> Column:
    sorted_texts = sort_array(collect_list(struct(order_col, text.alias("piece"))))
    return array_join(sorted_texts["piece"], separator)


def find_chunks_to_retry(chunk_texts: DataFrame) -> DataFrame:
    """Return chunks that are missing or whose latest attempt failed.

    Checks every index from 0 to each recording's highest ``chunk_idx``.
    """
    results = chunk_texts.filter(col("chunk_idx") >= 0).select(
        "audio_id", "chunk_idx", "attempt", is_recognized().alias("ok")
    )
    first_idx = col("section") * SECTION_CHUNKS
    chunk_indices = sequence(
        first_idx, least(first_idx + (SECTION_CHUNKS - 1), col("last_idx"))
    )
    expected_chunks = (
        results.groupBy("audio_id")
        .agg(F.max("chunk_idx").alias("last_idx"))
        .withColumn("section", explode(sequence(lit(0), _section_index("last_idx"))))
        .repartition("audio_id", "section")
        .select("audio_id", explode(chunk_indices).alias("chunk_idx"))
    )
    return (
        expected_chunks.join(
            get_latest_attempts(results), ["audio_id", "chunk_idx"], "left"
        )
        .filter(~col("ok").eqNullSafe(True))
        .select(
            "audio_id",
            "chunk_idx",
            when(col("ok").isNull(), "missing").otherwise("failed").alias("reason"),
            coalesce("attempt", lit(0)).alias("last_attempt"),
        )
    )


def summarize_recognition_quality(
    chunk_texts: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Summarize recognition failures per feed, by chunk count and audio duration."""
    duration_ms = (col("end_ms") - col("start_ms")).alias("ms")
    results = chunk_texts.select(
        "audio_id", "chunk_idx", "attempt", duration_ms, is_recognized().alias("ok")
    )
    ok = col("ok")
    metrics = {
        "n_chunks": count("*"),
        "n_failed": count_if(~ok),
        "n_recovered": count_if(ok & (col("attempt") > 1)),
        "audio_ms": F.sum("ms"),
        "failed_ms": F.sum(when(ok, 0).otherwise(col("ms"))),
    }
    return (
        get_latest_attempts(results)
        .groupBy(col("audio_id").alias("episode_id"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(episodes.select("episode_id", "feed_url"), "episode_id")
        .groupBy("feed_url")
        .agg(
            count("*").alias("n_recordings"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("failed_share", try_divide("failed_ms", "audio_ms"))
    )
