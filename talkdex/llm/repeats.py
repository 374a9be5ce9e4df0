"""Remove duplicate passages using a compacted De Bruijn graph.

Every window of ``k`` words is an edge between the nodes of its first and last ``k - 1`` words.

1. Group edges by a short hash. Each repeated edge is identified by its first occurrence and
   assigned a colour: a fingerprint of the locations of all its occurrences relative to the first.
2. Join edges of the same colour on their nodes. Where one edge ends and the next begins, the two
   always occur together, so the node is nonbranching and is dropped. The remaining nodes are the
   endpoints of the repeated nonbranching paths.
3. Join paths to their occurrences and to the texts, then hash the words in each span. A span is
   confirmed as a duplicate only if another span has the same digest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    first,
    greatest,
    inline,
    lead,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from talkdex.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
)
from talkdex.llm.batches import Columns, map_slices
from talkdex.llm.columns import doc_id, sanitized_text
from talkdex.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    map_buckets,
    pack_records,
)
from talkdex.llm.words import WordSpans
from talkdex.session import checkpoint_to_parquet, task_count

_EDGE = np.dtype([("key", "<u4"), ("owner", "<i8"), ("position", "<i4")])

# Estimate used to size buckets. Shorter words make the buckets larger, by at most a factor of 3.
_BYTES_PER_WORD = 6


def remove_repeats(docs: DataFrame, k: int = 35) -> DataFrame:
    """Remove every word covered by a ``k``-word sequence that occurs more than once in the corpus.

    For each input row, return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open word
    index ranges) and ``kept_text`` (the remaining words joined by single spaces). All occurrences
    are removed, including those within one document, so duplicate rows of at least ``k`` words
    become empty. Shorter texts keep all their words, and null text is treated as empty. Duplicate
    or null ids do not affect the result, other columns are ignored, and empty input gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(doc_id(), sanitized_text())
    unique_ids_expr = count_distinct("doc_id") == count("*")
    n_bytes, has_unique_ids = texts.agg(
        F.sum(octet_length("text")), unique_ids_expr
    ).first()
    # "owner" is the join key for a text. Prefer ids if unique: they shuffle fewer bytes than hashes.
    owner = coalesce("doc_id", lit(0)) if has_unique_ids else xxhash64("doc_id", "text")
    texts = texts.withColumn("owner", owner)
    n_buckets = bucket_count(docs.sparkSession, (n_bytes or 0) // _BYTES_PER_WORD)
    spans = _find_path_occurrences(_find_repeated_edges(texts, k, n_buckets), k)
    texts_with_spans = texts.join(
        _group_spans_by_owner(
            _filter_duplicate_spans(_with_span_digests(texts, spans))
        ),
        "owner",
        "left",
    )
    schema = (
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, "
        "removed ARRAY<STRUCT<start: INT, end: INT>>, kept_text STRING"
    )
    return map_slices(texts_with_spans, _cut, schema)


def _group_spans_by_owner(spans: DataFrame) -> DataFrame:
    """Collect spans per owner. The merge hint lets both joins with the texts reuse one shuffle."""
    span_set = collect_set(struct("start", "end")).alias("spans")
    return spans.groupBy("owner").agg(span_set).hint("merge")


def _find_repeated_edges(texts: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """Return the ``colour`` and first ``position`` of each repeated edge.

    An edge occurs at ``position + shifts[i]`` in ``owners[i]``. These arrays are identical for all
    edges of a colour, so only some edges store them. Edges that repeat within a slice are grouped
    under a per-slice salt, and only the first occurrence is also emitted unsalted to match other
    slices. This limits skew: even the most frequent passage sends one record per slice to its task.
    """

    def emit_edges(batch: pa.RecordBatch) -> Columns:
        words = WordSpans(batch["text"])
        rows, first_words, hashes = words.windows(k)
        owners = batch["owner"].to_numpy()[rows]
        positions = first_words - words.firsts[rows]
        duplicate_indices, counts = _group_duplicates(hashes)
        first_occurrences = np.minimum.reduceat(
            duplicate_indices, lengths_to_offsets(counts)[:-1]
        )
        emit_indices = np.concatenate([np.arange(len(hashes)), first_occurrences])
        hashes = hashes[emit_indices]
        hashes[duplicate_indices] = mix64(
            hashes[duplicate_indices] + mix64(owners[:1]) + GOLDEN_GAMMA
        )
        keys = hashes.astype(np.uint32)
        owners = owners[emit_indices]
        positions = positions[emit_indices]
        return pack_records(
            _EDGE, hashes, n_buckets, key=keys, owner=owners, position=positions
        )

    # Sort so that a retried task produces the same slices, and therefore the same salts.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner", "text")
    schema = "colour BIGINT, position INT, owners ARRAY<BIGINT>, shifts ARRAY<INT>"
    packed_edges = map_slices(sorted_texts, emit_edges, PACKED_RECORDS_SCHEMA)
    return checkpoint_to_parquet(
        map_buckets(packed_edges, n_buckets, _EDGE, _colour_edges, schema), "edges"
    )


def _group_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate values, grouped by value, and the size of each group."""
    order = values.argsort()
    starts, counts = find_runs(values[order])
    return (
        order[concat_ranges(starts[counts > 1], counts[counts > 1])],
        counts[counts > 1],
    )


def _colour_edges(records: np.ndarray) -> Columns:
    duplicate_indices, counts = _group_duplicates(records["key"])
    owners = records["owner"][duplicate_indices]
    positions = records["position"][duplicate_indices]
    order = np.lexsort((positions, owners, segment_ids(counts)))
    owners = owners[order]
    positions = positions[order]
    group_starts = lengths_to_offsets(counts)[:-1]
    shifts = positions - np.repeat(positions[group_starts], counts)
    occurrence_hashes = mix64(
        mix64(owners) + (shifts + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    colours = np.add.reduceat(occurrence_hashes, group_starts).view(np.int64)
    edge_order = np.lexsort((positions[group_starts], colours))
    colour_starts, _ = find_runs(colours[edge_order])
    list_lengths = np.zeros(len(edge_order), np.int64)
    list_lengths[colour_starts] = counts[edge_order[colour_starts]]
    indices = concat_ranges(group_starts[edge_order], list_lengths)
    occurrence_lists = to_list_array(owners[indices], list_lengths), to_list_array(
        shifts[indices], list_lengths
    )
    return colours[edge_order], positions[group_starts[edge_order]], *occurrence_lists


def compact_nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Compact each colour's edges, by ``position``, into paths from ``first`` to ``last``."""
    outgoing = edges.selectExpr("colour", "position AS node", "true AS leaves")
    incoming = edges.selectExpr("colour", "position + 1 AS node", "true AS enters")
    nodes = outgoing.join(incoming, ["colour", "node"], "full")
    endpoints = nodes.filter(col("leaves").isNull() | col("enters").isNull())
    last = lead("node").over(Window.partitionBy("colour").orderBy("node")) - 1
    paths = endpoints.withColumn("last", last).filter("leaves AND last >= node")
    return paths.select("colour", col("node").alias("first"), "last")


def _find_path_occurrences(edges: DataFrame, k: int) -> DataFrame:
    """Return the ``owner`` and word range ``[start, end)`` of every occurrence of each path."""
    edges_with_lists = edges.filter(size("owners") > 0).groupBy("colour")
    occurrence_lists = edges_with_lists.agg(
        first(arrays_zip("owners", "shifts")).alias("listed")
    )
    occurrences = (
        compact_nonbranching_paths(edges)
        .join(occurrence_lists, "colour")
        .select("*", inline("listed"))
    )
    return occurrences.select(
        col("owners").alias("owner"),
        (col("first") + col("shifts")).alias("start"),
        (col("last") + col("shifts") + k).alias("end"),
    )


def _with_span_digests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span with a digest of its words, once per text row with the same owner."""

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        words = WordSpans(batch["text"])
        rows, starts, ends = _flatten_spans(batch)
        data, offsets = words.single_spaced()
        bounds = zip(
            offsets[words.firsts[rows] + starts], offsets[words.firsts[rows] + ends]
        )
        digests = [
            hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in bounds
        ]
        return batch["owner"].take(rows), starts, ends, digests

    texts_with_spans = texts.join(_group_spans_by_owner(spans), "owner")
    return map_slices(
        texts_with_spans,
        compute_digests,
        "owner BIGINT, start INT, end INT, digest BINARY",
    )


def _filter_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose digest occurs more than once.

    To limit skew, count within each salt first, then compare one span per salt across salts.
    """
    salt = pmod(F.hash("owner"), lit(task_count(spans.sparkSession)))
    salt_window = Window.partitionBy("digest", "salt")
    is_first = row_number().over(salt_window.orderBy("owner", "start")) == 1
    salted = spans.withColumn("salt", salt).withColumns(
        {
            "n_nearby": count("*").over(salt_window),
            "meets": when(~is_first, col("salt")),
        }
    )
    counted = salted.withColumn(
        "n_met", count("*").over(Window.partitionBy("digest", "meets"))
    )
    return counted.filter(greatest("n_nearby", "n_met") > 1)


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spans = batch["spans"].flatten()
    rows = segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
    return rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def _cut(batch: pa.RecordBatch) -> Columns:
    words = WordSpans(batch["text"])
    rows, starts, ends = _flatten_spans(batch)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(coverage_deltas, words.firsts[rows] + starts, 1)
    np.add.at(coverage_deltas, words.firsts[rows] + ends, -1)
    is_removed = coverage_deltas[:-1].cumsum() > 0
    row_of_word = segment_ids(words.counts)
    data, offsets = words.single_spaced()
    removed_ranges = [[] for _ in words.counts]
    kept_parts = [[] for _ in words.counts]
    for start, length in zip(*find_runs(row_of_word, is_removed)):
        row = row_of_word[start]
        if is_removed[start]:
            removed_ranges[row].append(
                (start - words.firsts[row], start + length - words.firsts[row])
            )
        else:
            kept_parts[row].append(data[offsets[start] : offsets[start + length] - 1])
    n_removed = np.bincount(row_of_word[is_removed], minlength=len(batch))
    return (
        batch["doc_id"],
        words.counts,
        n_removed,
        removed_ranges,
        [b" ".join(parts) for parts in kept_parts],
    )
