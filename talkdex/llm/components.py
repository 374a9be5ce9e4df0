"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from talkdex.session import checkpoint_to_parquet


def connected_components(links: DataFrame, max_local_links: int = 0) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    ``links`` is an edge list with two long columns. Each iteration contracts every node into the
    neighbour with the lowest hash, shrinking any graph by a constant factor in expectation
    (Bögeholz, Brand and Todor, 2020), until no edges remain. Set ``max_local_links`` to skip the
    final iterations: once at most that many edges remain, a single task finishes them in memory.
    """
    links = links.toDF("node", "other")
    merge_history = []
    for iteration in count():
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        links = checkpoint_to_parquet(
            links.filter("node != other").select(*endpoints).distinct(), "links"
        )
        if (n_links := links.count()) <= max_local_links:
            break
        min_priority = least(
            _priority("node", iteration), _priority("other", iteration)
        ).alias("offer")
        candidates = links.select(
            explode(array("node", "other")).alias("node"), min_priority
        )
        merges = checkpoint_to_parquet(
            candidates.groupBy("node").agg(F.min("offer")["id"].alias("into")), "merges"
        )
        links = _follow(_follow(links, "node", merges), "other", merges)
        merge_history.append(merges)

    is_contracted = bool(merge_history)
    if n_links:
        local_roots = links.groupBy(lit(True)).applyInArrow(
            _finish, "node BIGINT, into BIGINT"
        )
        merge_history.append(checkpoint_to_parquet(local_roots, "roots"))
    roots = merge_history.pop() if merge_history else links.toDF("node", "into")
    for merges in reversed(merge_history):
        roots = checkpoint_to_parquet(_follow(merges, "into", roots), "roots")
    if is_contracted:
        roots = _follow(
            roots,
            "into",
            checkpoint_to_parquet(roots.groupBy("into").agg(F.min("node")), "least"),
        )
    return roots.select("node", col("into").alias("component"))


def _priority(node_col: str, iteration: int) -> Column:
    """Return a node's merge priority as a (hash, id) struct.

    Each hash seed is used for two iterations: a high-degree node takes the id of its lowest-hash
    neighbour in the first, and its other neighbours merge into it in the second.
    """
    return struct(
        xxhash64(lit(iteration // 2), node_col).alias("hash"), col(node_col).alias("id")
    )


def _follow(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Remap ``col_name`` using ``mapping``, leaving unmatched values unchanged.

    ``mapping`` is checkpointed and reshuffled, so Spark can split the skewed join partitions of
    high-degree nodes.
    """
    joined = df.join(mapping.toDF(col_name, "moved"), col_name, "left")
    return joined.withColumn(col_name, coalesce("moved", col_name)).select(*df.columns)


def _finish(links: pa.Table) -> pa.Table:
    """Compute connected components in memory.

    Hooks each root to its smallest neighbouring root and compresses paths until convergence.
    """
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "into": nodes[parents]})
