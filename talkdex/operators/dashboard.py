"""Exact and approximate catalog metrics for the dashboard."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    stack,
    unix_micros,
    when,
    xxhash64,
    year,
)

from talkdex.functions.binding import evaluate_once
from talkdex.functions.episodes import is_pending
from talkdex.functions.text import count_occurrences, term_array
from talkdex.functions.times import MICROS_PER_SECOND, utc_date, utc_month
from talkdex.operators.postings import with_terms
from talkdex.operators.views import View
from talkdex.session import checkpoint, task_count

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The percentile rank error is at most 1/2,000 of the row count.
_PERCENTILE_ACCURACY = 2_000
# Gives a sketch of 65,536 counters, bounding term count error at 0.0054% of all occurrences.
_MAX_TRACKED_TERMS = 49_152


def build_monthly_rollup(episodes: DataFrame) -> DataFrame:
    """Count episodes, downloads and transcripts per feed and publication month."""
    return episodes.groupBy("feed_url", utc_month("published").alias("month")).agg(
        *_progress_aggregates()
    )


def build_panels(episodes: DataFrame, views: Mapping[str, View]) -> DataFrame:
    """Count episodes, downloads and transcripts per view, panel and bucket in a single scan.

    The panels are month, feed, author and total. A view with no episodes still gets a total row.
    """
    spark = episodes.sparkSession
    month = utc_month("published")
    buckets = {
        "month": format_string("%04d-%02d", year(month), F.month(month)),
        "feed": col("feed_url"),
        "author": coalesce("author", lit("")),
        "total": lit("all"),
    }
    stack_args = [
        arg for name, bucket in buckets.items() for arg in (lit(name), bucket)
    ]
    matching_views = array(
        *(when(view.condition(spark), name) for name, view in views.items())
    )
    # Prefilter on time range and feed only, so the predicate can be pushed down to the scan.
    pushdown_filters = [
        replace(view, words=None).condition(spark) for view in views.values()
    ]
    counts = (
        episodes.filter(reduce(operator.or_, pushdown_filters))
        .withColumn("view_name", explode(array_compact(matching_views)))
        .select("*", stack(lit(len(buckets)), *stack_args).alias("panel", "bucket"))
        .groupBy("view_name", "panel", "bucket")
        .agg(*_progress_aggregates())
    )
    view_names = spark.sql("VALUES (1)").select(
        explode(lit(list(views))).alias("view_name")
    )
    total_keys = view_names.withColumns(
        {"panel": lit("total"), "bucket": buckets["total"]}
    )
    return counts.join(total_keys, total_keys.columns, "full").fillna(0)


def _progress_aggregates() -> list[Column]:
    return [
        count("*").alias("n_episodes"),
        count_if("downloaded").alias("n_downloaded"),
        count_if(~is_pending()).alias("n_transcribed"),
    ]


def compute_term_trend(episodes: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count matching episodes and occurrences per term and month, over non-empty transcripts."""
    term = explode(term_array(terms)).alias("term")
    tokenized = with_terms(episodes).filter(col("doc_len") > 0)
    return (
        tokenized.select(utc_month("published").alias("month"), "terms", term)
        .withColumn("hits", count_occurrences(col("terms"), col("term")))
        .groupBy("term", "month")
        .agg(
            count("*").alias("n_indexed"),
            count_if(col("hits") > 0).alias("n_matching"),
            F.sum("hits").alias("n_hits"),
        )
        .withColumn("share", col("n_matching") / col("n_indexed"))
    )


def estimate_cardinalities(episodes: DataFrame) -> DataFrame:
    """Count episodes and estimate distinct feeds, authors and terms per publication year.

    Only HyperLogLog sketches are shuffled. An overall ``all`` row merges the yearly sketches.
    """
    period = format_string("%04d", year(utc_date("published")))
    with_period = episodes.withColumn("period", evaluate_once(period))
    metadata_sketches = with_period.groupBy("period").agg(
        count("*").alias("n_episodes"),
        _distinct_sketch("feed_url").alias("n_feeds"),
        _distinct_sketch("author").alias("n_authors"),
    )
    tokens = with_terms(with_period).select("period", explode("terms").alias("term"))
    term_sketches = tokens.groupBy("period").agg(
        _distinct_sketch("term").alias("n_terms")
    )
    yearly = checkpoint(metadata_sketches.join(term_sketches, "period", "left"))
    sketch_cols = "n_feeds", "n_authors", "n_terms"
    overall = yearly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("n_episodes"), lit(0)).alias("n_episodes"),
        *(hll_union_agg(name).alias(name) for name in sketch_cols),
    )
    estimates = {
        name: coalesce(hll_sketch_estimate(name), lit(0)) for name in sketch_cols
    }
    return yearly.union(overall).withColumns(estimates)


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch skips empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LOG_REGISTERS)


def estimate_ingest_lag(
    episodes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of publication-to-ingestion lag, in seconds, per ingestion month."""
    lag = (unix_micros("ingested_at") - unix_micros("published")) / MICROS_PER_SECOND
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly = (
        episodes.filter(lag >= 0)
        .groupBy(utc_month("ingested_at").alias("month"))
        .agg(
            count("*").alias("n"),
            percentile_approx(lag, quantiles, _PERCENTILE_ACCURACY).alias("lags"),
        )
    )
    percentile_cols = (
        col("lags")[i].alias(f"p{p}_s") for i, p in enumerate(percentiles)
    )
    return monthly.select("month", "n", *percentile_cols)


def estimate_top_terms(episodes: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Return terms whose estimated count ``n`` is at least ``min_share`` of the exact ``total``.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no
    single task receives all of them.
    """
    tokens = with_terms(episodes).select(explode("terms").alias("term"))
    n_merge_groups = math.isqrt(task_count(episodes.sparkSession)) + 1
    sketches = tokens.groupBy(
        (spark_partition_id() % n_merge_groups).alias("merger")
    ).agg(
        expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so empty partitions skip the combine; Spark can't combine zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_terms = expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_TERMS})")
    counts = merged.select(inline(top_terms).alias("term", "n"), "total")
    return counts.filter(col("n") >= col("total") * min_share)
