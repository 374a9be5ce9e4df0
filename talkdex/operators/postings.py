"""Inverted index postings: the terms in each transcript and their frequencies.

Every episode also has one posting for the sentinel term ``EPISODE_TERM``. These rows provide the
corpus statistics, so a search can load them with the same filter it uses for its query terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from talkdex.functions.binding import evaluate_once
from talkdex.functions.episodes import is_pending
from talkdex.functions.text import extract_terms

EPISODE_TERM = ""
POSTING_COLUMNS = ("term", "episode_id", "tf", "doc_len")

# Terms are sorted or counted in memory, where they take 20 times the size of the raw text.
TEXT_BYTES_PER_TASK = 8 << 20
# Smaller inputs do not justify the overhead of a separate task or file.
_MIN_BYTES_PER_TASK = 128 << 10
# This many episode ids fill half of a Parquet dictionary. If the dictionary overflows, the file
# falls back to plain encoding and stores the full id in every posting.
_TEXTS_PER_TASK = 8_192
# A term lookup reads a full page from every file, so keep pages small. The first page must still
# contain repeated ids, or Parquet disables dictionary encoding for the rest of the file.
POSTINGS_PER_PAGE = _TEXTS_PER_TASK * 5 // 4


def estimate_text_partitions(sizes: DataFrame, least: int = 1) -> int:
    """Estimate a partition count that bounds the text per task, given each row's ``text_bytes``."""
    n_texts, n_bytes = sizes.agg(
        count("*"), coalesce(F.sum("text_bytes"), lit(0))
    ).first()
    parallelism = min(
        sizes.sparkSession.sparkContext.defaultParallelism,
        n_bytes / _MIN_BYTES_PER_TASK,
    )
    return math.ceil(
        max(
            least, parallelism, n_bytes / TEXT_BYTES_PER_TASK, n_texts / _TEXTS_PER_TASK
        )
    )


def with_terms(episodes: DataFrame) -> DataFrame:
    """Return transcribed episodes with the text replaced by a ``terms`` array and ``doc_len``."""
    tokenized = episodes.filter(~is_pending()).withColumn(
        "terms", evaluate_once(extract_terms("transcription"))
    )
    return tokenized.drop("transcription").withColumn(
        "doc_len", size("terms").cast("long")
    )


def build_postings(
    episodes: DataFrame, only: Iterable[str] | None = None, notes: Sequence[str] = ()
) -> DataFrame:
    """Build postings for all terms, or just for those in ``only``.

    The metadata columns named in ``notes`` are populated only on the ``EPISODE_TERM`` rows.

    Term frequencies come from sorting and run-length encoding the terms within each row. This
    avoids both a shuffle and a hash table that grows with the task's input.
    """
    terms = col("terms")
    if only is not None:
        terms = F.filter(terms, lambda term: term.isin(list(only)))

    def is_run_end(position: Column) -> Column:
        return ~get("sorted", position - 1).eqNullSafe(get("sorted", position))

    term = get("sorted", col("end") - 1)
    tf = col("end") - coalesce(get("ends", col("run") - 1), lit(0))
    metadata_cols = [
        when(term == EPISODE_TERM, col(name)).alias(name) for name in notes
    ]
    return (
        with_terms(episodes.select("episode_id", "transcription", *notes))
        .withColumn(
            "sorted", evaluate_once(sort_array(array_append(terms, EPISODE_TERM)))
        )
        .withColumn(
            "ends",
            evaluate_once(F.filter(sequence(lit(1), size("sorted")), is_run_end)),
        )
        .select("*", posexplode("ends").alias("run", "end"))
        .select(
            term.alias("term"),
            "episode_id",
            tf.cast("long").alias("tf"),
            "doc_len",
            *metadata_cols,
        )
    )


def filter_word_postings(postings: DataFrame) -> DataFrame:
    """Return the postings without the ``EPISODE_TERM`` sentinel rows."""
    return postings.filter(col("term") != EPISODE_TERM).select(*POSTING_COLUMNS)


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from ``old`` to ``new``, with an insert, update or delete ``action``."""
    old_postings = filter_word_postings(old).withColumnsRenamed(
        {"tf": "old_tf", "doc_len": "old_len"}
    )
    is_changed = (col("tf") != col("old_tf")) | (col("doc_len") != col("old_len"))
    action = (
        when(col("old_tf").isNull(), "insert")
        .when(col("tf").isNull(), "delete")
        .when(is_changed, "update")
    )
    return (
        old_postings.join(filter_word_postings(new), ["term", "episode_id"], "full")
        .select("term", "episode_id", action.alias("action"), "tf", "doc_len")
        .filter(col("action").isNotNull())
    )


def compute_term_totals(postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and total term frequency (``total_tf``)."""
    totals = count("*").alias("df"), F.sum("tf").alias("total_tf")
    return filter_word_postings(postings).groupBy("term").agg(*totals)
