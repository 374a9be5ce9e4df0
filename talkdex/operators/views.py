"""User-selected catalog filters for the dashboard."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col

from talkdex.functions.episodes import is_pending
from talkdex.functions.text import (
    may_contain_any,
    tokenize_query,
    term_array,
    extract_terms,
)
from talkdex.functions.times import as_utc, timestamp_literal

DEFAULT_YEARS = 10


@dataclass(frozen=True)
class View:
    """Filter for episodes published from ``start`` to ``end`` inclusive (default: last 10 years).

    ``feed_url`` restricts it to one feed, and ``words`` to transcripts containing any query term.
    """

    start: datetime | None = None
    end: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    feed_url: str | None = None
    words: str | None = None

    def of(self, episodes: DataFrame) -> DataFrame:
        """Return the episodes that match this view."""
        return episodes.filter(self.condition(episodes.sparkSession))

    def condition(self, spark: SparkSession) -> Column:
        """Build the filter predicate. Only transcripts that pass a prefilter are tokenized."""
        start = self.start or _years_before(as_utc(self.end), DEFAULT_YEARS)
        predicate = col("published").between(
            timestamp_literal(start), timestamp_literal(self.end)
        )
        if self.feed_url is not None:
            predicate &= col("feed_url") == self.feed_url
        if self.words:
            query_terms = tokenize_query(spark, self.words)
            predicate &= ~is_pending() & may_contain_any("transcription", query_terms)
            predicate &= arrays_overlap(
                extract_terms("transcription"), term_array(query_terms)
            )
        return predicate


def _years_before(timestamp: datetime, years: int) -> datetime:
    year = timestamp.year - years
    return timestamp.replace(
        year, day=min(timestamp.day, calendar.monthrange(year, timestamp.month)[1])
    )
