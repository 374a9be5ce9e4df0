"""Exact Jaccard self-join over word shingles, using size-banded tiles and bitmap signatures.

Sets are partitioned into blocks by family (the blocking key) and size band. A tile is a pair of
blocks whose sets are compared in one task. Popcounts of hashed bitmaps give an upper bound on each
overlap (Sandes, Teodoro and Melo, 2020), and sorted arrays are intersected only for pairs that pass
this filter.

Tiles are selected in up to three passes, so the cost of a large duplicate group stays linear:

1. Sets with the same anchor form a family, in which each block is compared with the next.
2. Prefix filtering: similar sets share one of their rarest tokens (Xiao et al., 2008). If such a
   token occurs in sets that are not yet connected, the first blocks of their families are compared.
3. If they are still not connected, all blocks containing the token are compared, so no link is
   missed.

``find_similar_groups`` needs only enough links to connect each group. ``find_similar_pairs``
returns all links by deduplicating identical sets and then running only the third pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from talkdex.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from talkdex.llm.batches import Columns, map_slices_with_state, map_slices
from talkdex.llm.columns import doc_id
from talkdex.llm.components import connected_components
from talkdex.llm.shingles import count_shingles
from talkdex.operators.keyed import first_per_key, salted_left_join, broadcast_if_small
from talkdex.session import checkpoint_to_parquet

# Fixed per-set overhead, in tokens. Bounds the number of sets in a block even if they are tiny.
_SET_OVERHEAD = 256
_SET_KEY_COLUMNS = ("doc_id", "n_shingles", "anchor")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of ``width``-word shingles have a similarity of at least
    ``threshold``. ``block_tokens`` bounds per-task memory and does not affect the result.
    """

    width: int = 5
    threshold: Fraction | float = Fraction(3, 4)
    block_tokens: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )


class SimilarityJoinResult(NamedTuple):
    """Self-join result in which identical sets are represented by their minimum id, ``class_id``.

    ``members`` contains ``doc_id`` and ``class_id``. ``links`` contains ``class_id``, the larger
    ``other_class_id``, ``n_shared``, ``n_union`` and their ratio ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for
    each input row.

    Null and blank texts have no shingles and are never linked. Rows with a null id are not linked
    either, and get a null component. Rows sharing an id are one document, which can link through
    any of its texts. Other columns are ignored, and empty input returns no rows. The threshold is
    inclusive. Shingles are compared by 56-bit hashes.
    """
    sizes, sets = _build_banded_sets(docs, config)
    links = _find_component_links(_assign_anchor_tiles(sets, config), config.threshold)
    components = connected_components(links)
    postings = _extract_prefix_tokens(sets, config.threshold)
    for block_filter in (col("part") == 0, lit(True)):
        postings = _refresh_candidates(postings, components)
        if postings.isEmpty():
            break
        block_members = _assign_family_blocks(postings, config)
        tile_members = _assign_candidate_tiles(
            postings.join(block_members.filter(block_filter), list(_SET_KEY_COLUMNS))
        )
        links = _find_component_links(
            sets.join(broadcast_if_small(tile_members, 48), list(_SET_KEY_COLUMNS)),
            config.threshold,
        )
        components = connected_components(components.union(links))
        if block_members.filter(~block_filter).isEmpty():
            break
    return _with_component(sizes, components).withColumnRenamed(
        "component", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return each similar pair of distinct sets once, and each document's equivalence class.

    Exact duplicates produce one row each. Near-duplicates produce one row per pair, distributed
    over bounded tiles, so ``find_similar_groups`` is much cheaper for very large groups of them.

    A document with no words forms its own class, and rows with a null id are excluded. Duplicate
    rows count once. An id with several texts belongs to the class of each text that has a
    duplicate, and each pair of ids is scored by its most similar texts. Other columns are ignored,
    and empty input returns no rows.
    """
    sizes, sets = _build_banded_sets(docs, config)
    # ``tokens`` lists only shared tokens. A set with unique tokens cannot equal another document's.
    unique_set_id = when(size("tokens") < col("n_shingles"), col("doc_id"))
    sets = sets.withColumn("content", xxhash64("n_shingles", "tokens", unique_set_id))
    distinct_sets = checkpoint_to_parquet(
        first_per_key(sets, ["content"], ["doc_id"]), "distinct-sets"
    )
    classes = distinct_sets.select("content", col("doc_id").alias("class_id"))
    doc_classes = salted_left_join(
        sets.select("doc_id", "content"), classes, ["content"], "doc_id"
    )
    members = (
        sizes.select("doc_id")
        .dropna()
        .distinct()
        .join(doc_classes.distinct(), "doc_id", "left")
    )
    members = members.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))

    prefixes = _extract_prefix_tokens(distinct_sets, config.threshold)
    postings = _filter_cross_component_tokens(
        prefixes.withColumn("component", col("doc_id"))
    )
    tile_members = _assign_candidate_tiles(
        postings.join(_assign_family_blocks(postings, config), list(_SET_KEY_COLUMNS))
    )
    pairs = _find_all_links(
        distinct_sets.join(
            broadcast_if_small(tile_members, 48), list(_SET_KEY_COLUMNS)
        ),
        config.threshold,
    )
    pairs = pairs.withColumn("jaccard", col("n_shared") / col("n_union"))
    links = first_per_key(
        pairs, ["class_id", "other_class_id"], [-col("jaccard"), "n_union"]
    )
    return SimilarityJoinResult(members.distinct(), links)


def deduplicate_similar(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the minimum id in each group.

    Ties on id are broken by the smallest text. All rows with a null id are kept, and the columns
    are unchanged.
    """
    groups = find_similar_groups(docs, config).dropna(subset="doc_id")
    id_counts = groups.groupBy(col("doc_id").alias("id"), "component_id").count()
    is_canonical = col("id") == col("component_id")
    duplicate_ids = checkpoint_to_parquet(
        id_counts.filter(~is_canonical | (col("count") > 1)), "duplicates"
    )
    rows = docs.select(struct("*").alias("row"), doc_id().alias("id"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("id"), 8), "id", "left_anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter(is_canonical).select("id"), 8),
        "id",
        "left_semi",
    )
    sort_key = struct("row.text", col("row").cast("string"))
    deduplicated = tied_rows.groupBy("id").agg(min_by("row", sort_key).alias("row"))
    return unique_rows.unionByName(deduplicated).select("row.*")


def build_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a row of 64-bit words per set, with at least two bits per token of the largest set."""
    n_bits = max(64, 2 << int(lengths.max()).bit_length())
    bits = np.zeros((len(lengths), n_bits), bool)
    bits[segment_ids(lengths), tokens & (n_bits - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_bounds(
    signatures: np.ndarray, lengths: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap of set ``probe`` with each of ``candidates``.

    Each bit that differs between two bitmaps implies a token that occurs in only one of the sets.
    """
    hamming = np.bitwise_count(signatures[candidates] ^ signatures[probe]).sum(
        axis=1, dtype=np.int64
    )
    min_lengths = np.minimum(lengths[probe], lengths[candidates])
    return np.minimum(
        (lengths[probe] + lengths[candidates] - hamming) // 2, min_lengths
    )


def _build_banded_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Run ``count_shingles`` and add a size ``band`` to each set.

    Sets more than one band apart differ too much in size to reach the threshold.
    """
    sizes, sets = count_shingles(docs, config.width, config.threshold)
    return sizes, sets.withColumn(
        "band", floor(log(1.01 / config.threshold, "n_shingles"))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components.toDF("doc_id", "component"), 16), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _set_weight() -> Column:
    return col("n_shingles") + _SET_OVERHEAD


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each ``family`` and ``band`` into ``n_parts`` blocks, indexed by ``part``."""
    n_parts = ceil(F.sum(_set_weight()) / config.block_tokens).alias("n_parts")
    large_families = checkpoint_to_parquet(
        sets.groupBy("family", "band").agg(n_parts).filter("n_parts > 1"), "families"
    )
    joined = sets.join(
        broadcast_if_small(large_families, 24), ["family", "band"], "left"
    ).fillna({"n_parts": 1})
    return joined.withColumn("part", pmod(xxhash64("doc_id"), "n_parts"))


def _assign_anchor_tiles(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Block sets by anchor and emit each once per ``tile`` pairing its block with an adjacent one."""
    singletons = sets.withColumns({"family": col("anchor"), "component": col("doc_id")})
    boundaries = col("part"), least(col("part") + 1, col("n_parts") - 1)
    inner_boundaries = array_distinct(
        array(*(greatest(boundary, lit(1)) for boundary in boundaries))
    )
    blocked_sets = _assign_blocks(singletons, config).withColumn(
        "seam", explode(inner_boundaries)
    )
    return blocked_sets.withColumn("tile", xxhash64("family", "band", "seam"))


def _extract_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one posting per token in each set's prefix (its rarest tokens).

    Similar sets always share a prefix token that is flagged ``early`` in the smaller set.
    """

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = ceil(
            col("n_shingles") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        return (size("tokens") - min_overlap + 1).cast("int")

    tokens = posexplode(F.slice("tokens", 1, prefix_length(threshold))).alias(
        "place", "token"
    )
    index_prefix_length = prefix_length(2 * threshold / (1 + threshold))
    postings = sets.withColumn("n_early", index_prefix_length).select(
        *_SET_KEY_COLUMNS, "band", "n_early", tokens
    )
    return postings.selectExpr(
        *_SET_KEY_COLUMNS, "band", "token", "place < n_early AS early"
    )


def _refresh_candidates(postings: DataFrame, components: DataFrame) -> DataFrame:
    return _filter_cross_component_tokens(
        _with_component(postings.drop("component"), components)
    )


def _filter_cross_component_tokens(postings: DataFrame) -> DataFrame:
    """Keep the postings of tokens that could link one ``component`` to another.

    Tokens with identical posting lists generate the same candidate pairs, so only one is kept.
    """
    posting_cols = (*_SET_KEY_COLUMNS, "early")
    is_candidate = bool_or("early") & (F.min("component") != F.max("component"))
    fingerprint = struct(
        bit_xor(xxhash64(*posting_cols)), F.sum(F.hash(*posting_cols))
    ).alias("held_by")
    tokens = (
        postings.groupBy("token")
        .agg(is_candidate.alias("is_open"), fingerprint)
        .filter("is_open")
    )
    tokens = (
        tokens.groupBy("held_by").agg(F.min("token").alias("token")).select("token")
    )
    return checkpoint_to_parquet(
        postings.join(
            broadcast_if_small(checkpoint_to_parquet(tokens, "tokens"), 8),
            "token",
            "semi",
        ),
        "holders",
    )


def _assign_family_blocks(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each set to a family and block.

    A component larger than one block becomes its own family, flagged ``settled`` because its sets
    are already connected.
    """
    sets = postings.select(*_SET_KEY_COLUMNS, "band", "component").distinct()
    is_large = F.sum(_set_weight()) > config.block_tokens
    large_components = (
        sets.groupBy("component").agg(is_large.alias("settled")).filter("settled")
    )
    flagged_sets = sets.join(
        broadcast_if_small(checkpoint_to_parquet(large_components, "components"), 16),
        "component",
        "left",
    )
    family = when(col("settled"), xxhash64("component")).otherwise(col("anchor"))
    blocked_sets = _assign_blocks(
        flagged_sets.fillna({"settled": False}).withColumn("family", family), config
    )
    return checkpoint_to_parquet(
        blocked_sets.select(*_SET_KEY_COLUMNS, "family", "settled", "part"), "members"
    )


def _assign_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Assign each set a tile for every block within one band that shares a prefix token with it.

    Families are joined before blocks, so a ``settled`` family never generates its internal pairs.
    """
    postings = postings.withColumn("ours", struct("family", "band", "settled", "early"))
    blocks = checkpoint_to_parquet(
        postings.select("token", "ours", "part").distinct(), "blocks"
    )
    families = blocks.select("token", "ours").distinct()
    left, right = col("ours"), col("theirs")
    candidate_pairs = (
        families.join(families.toDF("token", "theirs"), "token")
        .filter(
            (left["early"] | right["early"])
            & (F.abs(left["band"] - right["band"]) <= 1)
        )
        .filter((left["family"] != right["family"]) | ~left["settled"])
        .join(blocks.toDF("token", "theirs", "their_part"), ["token", "theirs"])
    )
    left_block = xxhash64(left["family"], left["band"], "part")
    right_block = xxhash64(right["family"], right["band"], "their_part")
    tile = xxhash64(least(left_block, right_block), greatest(left_block, right_block))
    tile_members = postings.join(candidate_pairs, ["token", "ours"]).withColumns(
        dict(block=left_block, tile=tile)
    )
    return checkpoint_to_parquet(
        tile_members.select(*_SET_KEY_COLUMNS, "component", "block", "tile").distinct(),
        "seats",
    )


def _collect_tiles(tiled_sets: DataFrame, *label_cols: str) -> DataFrame:
    """Collect each tile's ``sets`` and their ``label_cols`` into a row. Drop single-set tiles."""
    sets = collect_list(struct(*label_cols, "n_shingles", "tokens")).alias("sets")
    return tiled_sets.groupBy("tile").agg(sets).filter(size("sets") > 1).drop("tile")


def _find_component_links(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough links to connect all components that have similar sets in the same ``tile``."""

    def find_links(batch: pa.RecordBatch) -> Columns:
        tiles = (_Tile(sets.values, threshold) for sets in batch["sets"])
        links = [link for tile in tiles for link in tile.connecting_links()]
        return np.array(links, np.int64).reshape(-1, 2).T

    return map_slices(
        _collect_tiles(tiled_sets, "component"),
        find_links,
        "node BIGINT, other BIGINT",
        by="sets",
    )


def _find_all_links(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all similar pairs within each ``tile``, with their intersection and union sizes."""

    def find_links(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            for sets in batch["sets"]:
                if links := list(_Tile(sets.values, threshold).all_links()):
                    yield np.hstack(links)

    schema = "class_id BIGINT, other_class_id BIGINT, n_shared BIGINT, n_union BIGINT"
    return map_slices_with_state(
        _collect_tiles(tiled_sets, "doc_id", "block"), find_links, schema, by="sets"
    )


class _Tile:
    """The sets in one tile, stored as sorted token arrays with bitmap signatures."""

    def __init__(self, sets: pa.StructArray, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        self._sizes = sets.field("n_shingles").to_numpy()
        self._tokens = sets.field("tokens").flatten().to_numpy()
        self._lengths = sets.field("tokens").value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._signatures = build_bitmaps(self._tokens, self._lengths)

    def connecting_links(self) -> Iterator[tuple[int, int]]:
        """Yield the links of a spanning forest over the tile's components.

        Already connected pairs are skipped, so ``n`` duplicates take ``n - 1`` comparisons.
        """
        labels = self._sets.field("component").to_numpy().copy()
        for probe in range(len(labels) - 1):
            for candidate, min_overlap in zip(
                *self._candidates(probe, labels != labels[probe])
            ):
                if (
                    labels[candidate] != labels[probe]
                    and self._overlap(probe, candidate) >= min_overlap
                ):
                    yield labels[probe], labels[candidate]
                    labels[labels == labels[candidate]] = labels[probe]

    def all_links(self) -> Iterator[np.ndarray]:
        """Yield the ids, intersection sizes and union sizes of all similar pairs.

        Sets from the same block are compared only in the tile that pairs the block with itself.
        """
        ids, blocks = (
            self._sets.field(name).to_numpy() for name in ("doc_id", "block")
        )
        is_single_block = (blocks == blocks[0]).all()
        for probe in range(len(ids) - 1):
            is_eligible = (ids != ids[probe]) & (
                is_single_block | (blocks != blocks[probe])
            )
            candidates, min_overlaps = self._candidates(probe, is_eligible)
            lengths = self._lengths[candidates]
            is_shared = self._holds(
                probe, self._tokens[concat_ranges(self._offsets[candidates], lengths)]
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            if (is_match := overlaps >= min_overlaps).any():
                candidates = candidates[is_match]
                overlaps = overlaps[is_match]
                endpoints = np.minimum(ids[probe], ids[candidates]), np.maximum(
                    ids[probe], ids[candidates]
                )
                yield np.array(
                    [
                        *endpoints,
                        overlaps,
                        self._sizes[probe] + self._sizes[candidates] - overlaps,
                    ]
                )

    def _candidates(
        self, probe: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sets after ``probe`` that pass the bitmap filter, and their required overlaps."""
        candidates = probe + 1 + np.flatnonzero(is_eligible[probe + 1 :])
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlaps = -(
            -numerator
            * (self._sizes[probe] + self._sizes[candidates])
            // (numerator + denominator)
        )
        passes_filter = (
            overlap_bounds(self._signatures, self._lengths, probe, candidates)
            >= min_overlaps
        )
        return candidates[passes_filter], min_overlaps[passes_filter]

    def _overlap(self, probe: int, candidate: int) -> int:
        return np.count_nonzero(self._holds(probe, self._array(candidate)))

    def _holds(self, index: int, tokens: np.ndarray) -> np.ndarray:
        set_tokens = self._array(index)
        return set_tokens[set_tokens[:-1].searchsorted(tokens)] == tokens

    def _array(self, index: int) -> np.ndarray:
        return self._tokens[self._offsets[index] : self._offsets[index + 1]]
