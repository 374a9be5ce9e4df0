"""Feed polling schedules and health reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from talkdex.functions.times import MICROS_PER_SECOND, floor_time, timestamp_literal
from talkdex.operators.feeds import POLL_INTERVAL_S
from talkdex.operators.keyed import salted_left_join
from talkdex.session import checkpoint


def build_poll_schedule(
    registry: DataFrame, snapshots: DataFrame, now: datetime
) -> DataFrame:
    """Return each registered feed's last and next poll times, and whether it is ``due`` now.

    The interval is measured between poll start times, including those of failed polls.
    """
    past_polls = snapshots.filter(col("fetched_at") <= timestamp_literal(now))
    last_polls = past_polls.groupBy("feed_url").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    next_poll = greatest(
        _add_poll_interval(col("last_fetched_at")), timestamp_literal(now)
    )
    return registry.join(last_polls, "feed_url", "left").select(
        "feed_url",
        "last_fetched_at",
        next_poll.alias("next_poll_at"),
        (next_poll == timestamp_literal(now)).alias("due"),
    )


def build_round_report(
    schedule: DataFrame, snapshots: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Report whether each feed in ``schedule`` was polled, the outcome, and its next poll time."""
    new_counts = inserted.groupBy("feed_url").agg(count("*").alias("n_new"))
    return (
        schedule.join(snapshots, "feed_url", "left")
        .join(new_counts, "feed_url", "left")
        .select(
            "feed_url",
            "interval_s",
            "last_fetched_at",
            col("due").alias("polled"),
            "status",
            coalesce("n_new", lit(0)).alias("n_new"),
            _add_poll_interval(coalesce("fetched_at", "last_fetched_at")).alias(
                "next_poll_at"
            ),
        )
    )


def _add_poll_interval(start: Column) -> Column:
    interval_us = col("interval_s").cast("long") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(start) + interval_us)


def find_poll_gaps(
    snapshots: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Return polls that ran more than ``interval_s`` seconds after the feed's previous poll.

    Such a gap cannot fit within a time bucket of that length, so polls are first aggregated to one
    row per feed and bucket. Window partitions then scale with the time span, not the poll count.
    """
    interval_us = interval_s * MICROS_PER_SECOND
    buckets = snapshots.groupBy("feed_url", floor_time("fetched_at", interval_us)).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    previous_at = lag("last").over(Window.partitionBy("feed_url").orderBy("first"))
    poll_pairs = buckets.select(
        "feed_url", col("first").alias("fetched_at"), previous_at.alias("previous_at")
    )
    delay_us = unix_micros("fetched_at") - unix_micros("previous_at") - interval_us
    return poll_pairs.filter(delay_us > 0).withColumn(
        "late_s", delay_us / MICROS_PER_SECOND
    )


def summarize_feed_health(registry: DataFrame, classified: DataFrame) -> DataFrame:
    """Return poll counts, last valid poll and failures since, per registered or polled feed."""
    is_valid = (col("kind") != "invalid").alias("valid")
    polls = checkpoint(
        classified.select("poll_id", "feed_url", "fetched_at", "status", is_valid)
    )
    last_valid = (
        polls.filter("valid").groupBy("feed_url").agg(F.max("fetched_at").alias("last"))
    )
    since_last_valid = col("last").isNull() | (col("fetched_at") > col("last"))
    counts = (
        salted_left_join(polls, last_valid, ["feed_url"], spread_by="poll_id")
        .groupBy("feed_url")
        .agg(
            count("*").alias("n_polls"),
            count_if(col("status").isNull()).alias("n_unreachable"),
            count_if("valid").alias("n_valid"),
            F.max("last").alias("last_valid_at"),
            count_if(since_last_valid).alias("n_failed_since"),
        )
    )
    registered_feeds = registry.select("feed_url", lit(True).alias("listed"))
    return registered_feeds.join(counts, "feed_url", "full").fillna(False).fillna(0)
