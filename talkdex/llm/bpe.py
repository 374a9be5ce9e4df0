"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and decoding.

Instead of merging word by word, each task concatenates the distinct pieces of its texts and maps
every adjacent pair to its positions. It processes merge ranks in ascending order, applies each
merge at all positions at once, and indexes the resulting pairs. No shuffle is required. Large
partitions are indexed in size-bounded slices, skipping words that are already cached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from talkdex.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from talkdex.llm.batches import Columns, map_slices_with_state
from talkdex.llm.columns import doc_id, sanitized_text
from talkdex.llm.vocabulary import Vocabulary
from talkdex.llm.words import flatten_to_bytes

_SENTINEL = -1

# Each task caches token IDs for the first distinct words it sees, which include the most frequent.
REMEMBERED_BYTES = 4 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id`` and the token ``ids``.

    Special tokens are recognized in the text but never added. Null and blank texts yield no tokens.
    Rows are encoded independently, so duplicate rows and null document IDs are preserved.
    Other columns are ignored, and empty input produces no rows.
    """

    def encode_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _Encoder(vocabulary)
        for batch in slices:
            yield batch["doc_id"], encoder.encode(batch["text"])

    return map_slices_with_state(
        docs.select(doc_id(), sanitized_text()),
        encode_partition,
        "doc_id BIGINT, ids ARRAY<INT>",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Convert token IDs to space-separated vocabulary tokens, including special tokens.

    Null and unknown IDs are skipped. An empty list yields an empty string; a null list yields null.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(_SENTINEL).to_numpy()
        decoded = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(decoded.is_null()).to_numpy(), offsets
        )
        texts = pc.binary_join(
            to_list_array(decoded.drop_null(), np.diff(offsets)), " "
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    return arrow_udf(decode_batch, "string")(ids)


class _PairIndex:
    """Inverted index from merge rank to the start positions of its symbol pair.

    An entry goes stale when one of its symbols merges elsewhere. Stale entries are dropped on read.
    """

    def __init__(self, n_positions: int):
        self._rank_at = np.full(n_positions, _SENTINEL)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts, lengths = find_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank != _SENTINEL:
                if rank not in self._positions:
                    heapq.heappush(self._active, rank)
                self._positions.setdefault(rank, []).append(
                    positions[start : start + length]
                )

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _SENTINEL

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the heap is empty."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions


class _Encoder:
    """Encodes the slices of one partition, reusing encoded words from a size-limited cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_ids = _encode_words(dict_array.dictionary[n_cached:], self._vocabulary)
        ids = pa.concat_arrays([self._ids, new_ids])
        if dict_array.dictionary.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = dict_array.dictionary, ids
        return _concat_parts(ids.take(dict_array.indices[n_cached:]), words)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs of each word, encoding each distinct piece only once."""
    pieces = vocabulary.pieces(words)
    dict_array = pieces.flatten().dictionary_encode()
    return _concat_parts(
        _encode_pieces(dict_array.dictionary, vocabulary).take(dict_array.indices),
        pieces,
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs of each piece. Trailing separators prevent merges across pieces."""
    data, offsets = flatten_to_bytes(pieces, after=b" ")
    separators = offsets[1:] - 1
    symbols = vocabulary.byte_ids[data]
    symbols[separators - 1], symbols[separators] = (
        vocabulary.last_byte_ids[data[separators - 1]],
        _SENTINEL,
    )
    for token, token_id in vocabulary.special_ids.items():
        if (piece_index := pieces.index(token).as_py()) >= 0:
            symbols[offsets[piece_index] : separators[piece_index]] = _SENTINEL
            symbols[offsets[piece_index]] = token_id
    _merge_pairs(symbols, vocabulary)
    remaining = np.flatnonzero(symbols != _SENTINEL)
    return to_list_array(
        symbols[remaining].astype(np.int32), np.diff(remaining.searchsorted(offsets))
    )


def _merge_pairs(symbols: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply all merges in place, storing each merged symbol at the pair's left position."""
    before = np.arange(len(symbols)) - 1
    after = np.arange(len(symbols)) + 1
    index = _PairIndex(len(symbols))
    index.file(before[1:], vocabulary.ranks(symbols[:-1], symbols[1:]))
    for rank, left_pos in index.drain():
        if symbols[left_pos[0]] == symbols[after[left_pos[0]]]:
            left_pos = _drop_overlapping_pairs(left_pos, after)
        right_pos = after[left_pos]
        next_pos = after[right_pos]
        symbols[left_pos], symbols[right_pos] = vocabulary.merged_ids[rank], _SENTINEL
        prev_pos = before[left_pos]
        after[left_pos], before[next_pos] = next_pos, left_pos
        index.forget(right_pos)
        changed = np.concatenate([prev_pos[symbols[prev_pos] != _SENTINEL], left_pos])
        index.file(changed, vocabulary.ranks(symbols[changed], symbols[after[changed]]))


def _drop_overlapping_pairs(left_pos: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Resolve overlaps in runs of a repeated symbol by keeping every other pair from the left."""
    is_run_start = np.concatenate([[True], after[left_pos[:-1]] != left_pos[1:]])
    _, run_lengths = find_runs(np.cumsum(is_run_start))
    return left_pos[concat_ranges(0, run_lengths) % 2 == 0]


def _concat_parts(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive ``parts`` into one list per group, using one part per element."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)
