"""Advertiser reports: brand mentions, feed keywords and feed profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    lit,
    log,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from talkdex.functions.episodes import is_pending
from talkdex.functions.text import may_contain_any, phrase_starts, tokenize_query
from talkdex.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_time
from talkdex.operators.keyed import fits_broadcast, top_per_key
from talkdex.operators.postings import (
    TEXT_BYTES_PER_TASK,
    estimate_text_partitions,
    with_terms,
)
from talkdex.session import checkpoint, task_count

KEYWORDS_PER_FEED = 10

# Feeds with more text than this are salted into parts, several of which fit in one task.
_PART_BYTES = TEXT_BYTES_PER_TASK // 4
# A term that occurs in more feeds than this is a hot key and would skew the join.
_HOT_REACH = 50_000


def brand_mentions(episodes: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Return exact-phrase mention counts, episode counts and date ranges per brand and feed."""
    if not brands:
        raise ValueError("name at least one brand")
    phrases = {brand: tokenize_query(episodes.sparkSession, brand) for brand in brands}
    prefilter_terms = {max(phrase, key=len) for phrase in phrases.values() if phrase}
    counts = [
        struct(
            lit(brand).alias("brand"),
            size(phrase_starts(col("terms"), phrase)).alias("n"),
        )
        for brand, phrase in phrases.items()
    ]
    return (
        with_terms(episodes.filter(may_contain_any("transcription", prefilter_terms)))
        .select("feed_url", "published", inline(array(*counts)))
        .filter(col("n") > 0)
        .groupBy("brand", "feed_url")
        .agg(
            F.sum("n").alias("n_mentions"),
            count("*").alias("n_episodes"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
    )


def feed_term_scores(episodes: DataFrame) -> DataFrame:
    """Compute term frequency ``n``, document frequency ``reaches`` and TF-IDF ``score``.

    Each feed is treated as one document, giving one row per feed and term.
    """
    counts, n_partitions = _term_counts(episodes)
    n_feeds = counts.agg(count_distinct("feed_url")).scalar()
    doc_freq = counts.groupBy("term").agg(count("*").alias("reaches"))
    doc_freq = checkpoint(doc_freq.withColumn("rarity", log(n_feeds / col("reaches"))))
    joined = _join_document_frequency(counts, doc_freq, n_partitions)
    return joined.withColumn("score", col("n") * col("rarity")).drop("rarity")


def _join_document_frequency(
    counts: DataFrame, doc_freq: DataFrame, n_partitions: int
) -> DataFrame:
    """Join on term, broadcasting all of ``doc_freq`` if it fits and only its hot keys otherwise."""
    if fits_broadcast(doc_freq, octet_length("term") + 16):
        return counts.join(broadcast(doc_freq), "term")
    hot_terms = broadcast(doc_freq.filter(col("reaches") > _HOT_REACH))
    n_partitions = max(n_partitions, task_count(counts.sparkSession))
    cold_counts = counts.join(hot_terms, "term", "left_anti").repartition(
        n_partitions, "term"
    )
    cold_joined = cold_counts.join(
        doc_freq.repartition(n_partitions, "term").hint("merge"), "term"
    )
    return cold_joined.unionByName(counts.join(hot_terms, "term"))


def _term_counts(episodes: DataFrame) -> tuple[DataFrame, int]:
    """Return the count ``n`` per feed and term, and a partition count that bounds task size.

    Transcripts are much smaller than their term counts, so they are shuffled before counting, by
    feed and, for large feeds, by salt. Only large feeds' counts are shuffled, to sum across salts.
    """
    texts = episodes.filter(~is_pending()).withColumn("feed", xxhash64("feed_url"))
    text_bytes = F.sum(octet_length("transcription")).alias("text_bytes")
    feed_sizes = checkpoint(texts.groupBy("feed").agg(text_bytes))
    n_partitions = estimate_text_partitions(feed_sizes)
    is_large = col("parts") > 1
    salt_counts = feed_sizes.select(
        "feed", ceil(col("text_bytes") / _PART_BYTES).alias("parts")
    )
    texts = texts.join(broadcast(salt_counts.filter(is_large)), "feed", "left").fillna(
        1, "parts"
    )

    def repartition_with_salt(df: DataFrame, salt_key: str) -> DataFrame:
        salted = df.withColumn("part", pmod(xxhash64(salt_key), "parts"))
        return salted.repartition(n_partitions, "feed_url", "part")

    tokens = with_terms(repartition_with_salt(texts, "episode_id")).withColumn(
        "term", explode("terms")
    )
    counts = tokens.groupBy("feed_url", "parts", "part", "term").agg(
        count("*").alias("n")
    )
    counts = checkpoint(counts.drop("part"))
    partial_counts = repartition_with_salt(counts.filter(is_large), "term").groupBy(
        "feed_url", "part", "term"
    )
    large_feed_counts = checkpoint(
        partial_counts.agg(F.sum("n").alias("n")).drop("part")
    )
    return (
        counts.filter(~is_large).drop("parts").unionByName(large_feed_counts),
        n_partitions,
    )


def feed_keywords(episodes: DataFrame, k: int = KEYWORDS_PER_FEED) -> DataFrame:
    """Return the top ``k`` terms by TF-IDF for each feed."""
    scored = feed_term_scores(episodes).withColumn("score", F.round("score", 6))
    top_terms = top_per_key(scored, "feed_url", [desc("score"), "term"], k)
    return top_terms.select("feed_url", "rank", "term", "n", "score")


def feed_profiles(episodes: DataFrame) -> DataFrame:
    """Summarize each feed's dated episodes: count, date range, latest title, median gap in days."""
    dated = episodes.filter(col("published").isNotNull())
    newest_first = struct(-unix_micros("published"), "episode_id")
    feed_stats = dated.groupBy("feed_url").agg(
        count("*").alias("n_episodes"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        min_by("title", newest_first).alias("latest_title"),
    )
    return feed_stats.join(_median_gaps(_publication_gaps(dated)), "feed_url", "left")


def _publication_gaps(episodes: DataFrame) -> DataFrame:
    """Return the microseconds between each feed's consecutive distinct publication times.

    Timestamps are sorted within hourly buckets, and only the first in each bucket is compared
    across buckets, so no window partition has to hold all of a feed's episodes.
    """
    timestamps = episodes.select(
        "feed_url",
        floor_time("published", MICROS_PER_HOUR).alias("hour"),
        unix_micros("published").alias("at"),
    ).distinct()
    hour_window = Window.partitionBy("feed_url", "hour")
    lagged = timestamps.withColumns(
        {
            "before": lag("at").over(hour_window.orderBy("at")),
            "hour_last": F.max("at").over(hour_window),
        }
    )
    cross_hour_window = Window.partitionBy(
        "feed_url", when(col("before").isNotNull(), col("hour"))
    )
    gap = col("at") - coalesce(
        "before", lag("hour_last").over(cross_hour_window.orderBy("at"))
    )
    return lagged.select("feed_url", gap.alias("gap")).dropna()


def _median_gaps(gaps: DataFrame) -> DataFrame:
    """Compute the exact median gap per feed from a histogram of distinct gaps.

    A feed's distinct gaps sum to at most its time span, so the histogram size is bounded by the
    square root of twice that span, regardless of the number of episodes.
    """
    feed_window = Window.partitionBy("feed_url")
    histogram = (
        gaps.groupBy("feed_url", "gap")
        .count()
        .withColumns(
            {
                "upto": F.sum("count").over(feed_window.orderBy("gap")),
                "half": F.sum("count").over(feed_window) / 2,
            }
        )
    )
    median_rows = histogram.filter(
        col("half").between(col("upto") - col("count"), col("upto"))
    )
    return median_rows.groupBy("feed_url").agg(
        (avg("gap") / MICROS_PER_DAY).alias("median_gap_days")
    )
