"""BM25 scoring (Robertson and Zaragoza, 2009), using the non-negative IDF variant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log

K1 = 1.2
B = 0.75

# Compare scores at this precision so ties don't depend on floating-point summation order.
SCORE_DECIMALS = 6


def inverse_document_frequency(doc_freq: Column, n_episodes: int) -> Column:
    """Return the IDF of a term that occurs in ``doc_freq`` out of ``n_episodes`` episodes."""
    return log(1 + (n_episodes - doc_freq + 0.5) / (doc_freq + 0.5))


def tf_saturation(tf: Column, doc_len: Column, avg_doc_len: float) -> Column:
    """Return the saturated, length-normalized term frequency for an episode, between 0 and 1."""
    return tf / (tf + K1 * (1 - B + B * doc_len / avg_doc_len))
