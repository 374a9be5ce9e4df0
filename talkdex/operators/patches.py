"""Apply patches by episode id with last-write-wins semantics, ordered by send time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from talkdex.functions.episodes import audio_host
from talkdex.operators.keyed import last_per_key, salted_left_join

_PATCH_ORDER = ("sent_at", "patch_id")


def stamp_schema(column: str) -> str:
    """Return the DDL for the version columns that track which patch last set ``column``."""
    return f"{column}_sent_at TIMESTAMP, {column}_patch_id BIGINT"


def get_latest_patches(patches: DataFrame, column: str) -> DataFrame:
    """Return the latest patch with a non-null ``column`` for each episode."""
    non_null = patches.filter(col(column).isNotNull()).select(
        "episode_id", column, *_PATCH_ORDER
    )
    return last_per_key(non_null, ["episode_id"], _PATCH_ORDER)


def apply_patches(episodes: DataFrame, patches: DataFrame, column: str) -> DataFrame:
    """Update ``column`` from the latest patches, ignoring unknown episode ids.

    ``episodes`` must include the ``stamp_schema`` columns, which are used to ignore stale patches
    that arrive late.
    """
    column_mapping = {column: column} | {
        f"{column}_{name}": name for name in _PATCH_ORDER
    }
    latest = get_latest_patches(patches, column)
    latest = latest.select(
        "episode_id", struct(*column_mapping.values()).alias("patch")
    )
    patch = col("patch")
    # Nulls sort first in a struct, so a missing patch or stored version compares as the oldest.
    patch_version = struct(*(patch[name].alias(name) for name in _PATCH_ORDER))
    stored_version = struct(
        *(col(f"{column}_{name}").alias(name) for name in _PATCH_ORDER)
    )
    updates = {
        target: when(patch_version > stored_version, patch[source]).otherwise(
            col(target)
        )
        for target, source in column_mapping.items()
    }
    return (
        episodes.join(latest, "episode_id", "left").withColumns(updates).drop("patch")
    )


def compute_patch_statuses(
    patches: DataFrame, episodes: DataFrame, column: str
) -> DataFrame:
    """Return each distinct patch's ``status``: 0 on success, or 1 with an ``error`` on failure."""
    submitted = patches.select(
        "patch_id", "episode_id", col(column).isNull().alias("is_blank")
    )
    known_ids = episodes.select("episode_id", lit(True).alias("is_known"))
    error = when(isnull("is_known"), "unknown episode").when(
        col("is_blank"), "no value"
    )
    return salted_left_join(
        submitted.distinct(), known_ids, ["episode_id"], spread_by="patch_id"
    ).select(
        "patch_id",
        "episode_id",
        error.isNotNull().cast("int").alias("status"),
        error.alias("error"),
    )


def summarize_statuses(statuses: DataFrame) -> DataFrame:
    """Return one row with counts of writes, failed writes and successfully patched episodes."""
    return statuses.agg(
        count("*").alias("n_writes"),
        count_if(col("status") == 1).alias("n_failed"),
        count_distinct(when(col("status") == 0, col("episode_id"))).alias("n_episodes"),
    )


def count_failures_by_host(
    download_patches: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Count download attempts, failures and episodes whose last attempt failed, per media host."""
    attempts = download_patches.filter(col("downloaded").isNotNull())
    attempts = attempts.select("episode_id", "downloaded", *_PATCH_ORDER).distinct()
    per_episode = attempts.groupBy("episode_id").agg(
        count("*").alias("n_attempts"),
        count_if(~col("downloaded")).alias("n_failed"),
        max_by("downloaded", struct(*_PATCH_ORDER)).alias("last_worked"),
    )
    hosts = episodes.select("episode_id", audio_host().alias("host"))
    return (
        per_episode.join(hosts, "episode_id")
        .groupBy("host")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_failed").alias("n_failed"),
            count("*").alias("n_episodes"),
            count_if(~col("last_worked")).alias("n_still_failing"),
        )
    )
