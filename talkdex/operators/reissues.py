"""Group duplicate catalog episodes that were re-dated, rerun or syndicated across feeds."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    xxhash64,
)

from talkdex.operators.keyed import salted_left_join
from talkdex.session import checkpoint


def find_reissue_groups(episodes: DataFrame) -> DataFrame:
    """Return each episode's group id (the smallest member id), group size and feed count.

    Episodes are linked transitively by a shared audio URL, or by a shared guid within a feed. To
    avoid a pairwise self-join, each episode links to the smallest id with the same URL and the
    smallest id with the same guid. Only the few episodes that bridge two such sets contribute
    edges to the connected components computation.
    """
    match_keys = episodes.select(
        "episode_id",
        "feed_url",
        *(nullif(name, lit("")).alias(name) for name in ("audio_url", "guid")),
    )
    anchors = _link_by_key(match_keys, "audio_url").union(
        _link_by_key(match_keys, "feed_url", "guid")
    )
    edges = checkpoint(
        anchors.groupBy("episode_id", "feed_url").agg(
            F.min("anchor").alias("node"), F.max("anchor").alias("neighbour")
        )
    )
    members = checkpoint(_merge_connected_components(edges.drop("neighbour"), edges))
    groups = members.groupBy("node").agg(
        F.min("episode_id").alias("group_id"),
        F.count("*").alias("group_size"),
        count_distinct("feed_url").alias("n_feeds"),
    )
    episode_groups = salted_left_join(members, groups, ["node"], spread_by="episode_id")
    return episodes.join(episode_groups, "episode_id", "left").select(
        "episode_id",
        coalesce("group_id", "episode_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("n_feeds", lit(1)).alias("n_feeds"),
    )


def _link_by_key(episodes: DataFrame, *key: str) -> DataFrame:
    """Return episodes with a duplicate ``key``, with the smallest id for that key as ``anchor``."""
    non_null = episodes.dropna(subset=key)
    key_groups = non_null.groupBy(*key).agg(
        F.min("episode_id").alias("anchor"), F.count("*").alias("n")
    )
    joined = salted_left_join(
        non_null, key_groups.filter(col("n") > 1), key, spread_by="episode_id"
    )
    return joined.dropna(subset="anchor").select("episode_id", "feed_url", "anchor")


def _merge_connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``node`` so that all members of a connected component share the same value.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor in expectation, so
    even a long chain converges in a logarithmic number of iterations.
    """
    for iteration in count():
        endpoints = least("node", "neighbour"), greatest("node", "neighbour")
        edges = edges.filter(col("node") != col("neighbour")).select(*endpoints)
        edges = checkpoint(edges.toDF("node", "neighbour").distinct())
        if edges.isEmpty():
            return members
        min_priority = least(
            *(_node_priority(end, iteration) for end in ("node", "neighbour"))
        )
        candidates = edges.select(
            explode(array("node", "neighbour")).alias("node"),
            min_priority.alias("offer"),
        )
        node_mapping = checkpoint(
            candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))
        )
        members = _relabel_nodes(members, "node", node_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", node_mapping), "neighbour", node_mapping
        )


def _node_priority(end: str, iteration: int) -> Column:
    """Return a node's (hash, id) sort key, reseeded every two iterations.

    A hub adopts its lowest neighbour's id in the first and absorbs the others in the second.
    """
    return struct(
        xxhash64(lit(iteration // 2), end).alias("hash"), col(end).alias("id")
    )


def _relabel_nodes(rows: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their targets in ``node_mapping``, if any.

    The mapping is checkpointed and therefore reshuffled, which lets Spark split skewed partitions.
    """
    joined = rows.join(node_mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
