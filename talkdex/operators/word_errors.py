"""Word error rate (WER) of stored transcripts, using their patches as the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, try_divide

from talkdex.functions.edit_distance import edit_distance
from talkdex.operators.keyed import prefilter_by_keys
from talkdex.operators.patches import get_latest_patches
from talkdex.operators.postings import with_terms
from talkdex.operators.tasks import expand_rows
from talkdex.session import task_count


def compute_word_errors(
    episodes: DataFrame, transcript_patches: DataFrame
) -> DataFrame:
    """Compute the WER for each episode whose transcript and latest patch are both complete.

    ``n_errors`` is the term-level edit distance between the two full texts. ``error_rate`` divides
    it by the new text's term count, and is null if that count is zero.
    """
    old = with_terms(prefilter_by_keys(episodes, transcript_patches, "episode_id"))
    old = old.select("episode_id", "feed_url", array_join("terms", " "), "doc_len")
    new = with_terms(get_latest_patches(transcript_patches, "transcription"))
    new = new.select("episode_id", array_join("terms", " "), "doc_len")
    pairs = (
        old.toDF("episode_id", "feed_url", "old", "n_old")
        .join(new.toDF("episode_id", "new", "n_new"), "episode_id")
        .repartition(task_count(episodes.sparkSession), "episode_id")
    )
    text_cols = ["old", "new"]
    error_counts = expand_rows(
        pairs, lambda: _count_errors, text_cols, "n_errors BIGINT", drops=text_cols
    )
    return error_counts.withColumn("error_rate", try_divide("n_errors", "n_new"))


def _count_errors(old: str, new: str) -> list[tuple[int]]:
    return [(0 if old == new else edit_distance(old.split(), new.split()),)]
