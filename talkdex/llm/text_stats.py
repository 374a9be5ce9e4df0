"""Text statistics for detecting short, repetitive or symbol-heavy documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from talkdex.llm.arrays import GOLDEN_GAMMA, segment_ids, find_runs
from talkdex.llm.batches import Columns
from talkdex.llm.words import WordSpans

STATS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, n_spelled_words BIGINT"
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_ALNUM_OR_NON_ASCII = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)
_REPEAT_WINDOW = 3


def text_stats(texts: pa.Array) -> Columns:
    """Compute the ``STATS_SCHEMA`` columns for each text.

    The columns count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, words covered by a trigram that repeats within the text, and words containing an
    alphanumeric or non-ASCII character.
    """
    words = WordSpans(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_offsets[:-1], dtype=np.int32)

    word_chars = count_per_text(~words.is_blank & (words.data & 0xC0 != 0x80))
    n_symbols = count_per_text(_IS_SYMBOL[words.data])
    has_word_char = np.logical_or.reduceat(
        _IS_ALNUM_OR_NON_ASCII[words.data], words.starts
    )
    repeat_counts = _count_duplicate_lines(words), _count_words(
        words, _flag_repeated_words(words)
    )
    return (
        words.counts,
        word_chars,
        n_symbols,
        *repeat_counts,
        _count_words(words, has_word_char),
    )


def _count_words(words: WordSpans, mask: np.ndarray) -> np.ndarray:
    return np.bincount(segment_ids(words.counts)[mask], minlength=len(words.counts))


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(words.starts.searchsorted(ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    rows = words.text_offsets.searchsorted(starts, "right") - 1
    keys = words.hash_bytes(starts, ends) ^ (rows.astype(np.uint64) * GOLDEN_GAMMA)
    _, first_occurrences = np.unique(keys, return_index=True)
    return np.bincount(np.delete(rows, first_occurrences), minlength=len(words.counts))


def _flag_repeated_words(words: WordSpans) -> np.ndarray:
    rows, first_words, hashes = words.windows(_REPEAT_WINDOW)
    keys = hashes ^ (rows.astype(np.uint64) * GOLDEN_GAMMA)
    order = keys.argsort()
    _, counts = find_runs(keys[order])
    repeat_starts = first_words[order[np.repeat(counts > 1, counts)]]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered
