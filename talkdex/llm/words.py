"""Word spans for a batch of texts as flat arrays, with 64-bit hashes of words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talkdex.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``; return the joined UTF-8 bytes and offsets."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, separator
    )
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class WordSpans:
    """Byte offsets of the words in a batch of texts. Word indices run across the whole batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_to_bytes(texts, after=b"\n")
        self.is_blank = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        boundaries = np.flatnonzero(np.diff(self.is_blank, prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        word_offsets = np.searchsorted(self.starts, self.text_offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range ``[start, end)`` in eight-byte blocks."""
        blocks = sliding_uint64_view(self.data, "<")
        lengths = ends - starts
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks ^ mix64(offsets)), lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each ``width``-gram within a text."""
        hashes, hashed_width = self.hashes(), 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = mix64(hashes[:-step]) + hashes[step:] * GOLDEN_GAMMA
            hashed_width += step
        n_windows = np.maximum(self.counts - width + 1, 0)
        window_starts = concat_ranges(self.firsts, n_windows)
        return segment_ids(n_windows), window_starts, mix64(hashes[window_starts])

    def single_spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and each word's byte offset."""
        buffer = self.data.copy()
        keep_mask = ~self.is_blank
        buffer[self.ends], keep_mask[self.ends] = 32, True
        return buffer[keep_mask].data, lengths_to_offsets(self.ends - self.starts + 1)
