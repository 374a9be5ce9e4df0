"""Vocabulary and pre-tokenization for a byte-level BPE tokenizer with an end-of-word suffix."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from talkdex.llm.arrays import to_list_array, find

# The normalizer and pre-tokenizer configuration that a supported tokenizer file must have.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Bytes that map to their own code point in a token. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Text in the Latin blocks is already in NFC and is handled the same in every Unicode version.
_NON_LATIN_PATTERN = "[^\x00-\u024f]"

# Fast path: most words are a single piece of letters that can be lowercased without Unicode tables.
_PLAIN_WORD_PATTERN = "^[A-Za-z\u00df-\u00f6\u00f8-\u00ff]+$"


class Vocabulary:
    """Tokens and ranked merges loaded from a file in the ``tokenizers`` JSON format.

    The file must define a lowercasing byte-level BPE tokenizer with an end-of-word suffix.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        _require_supported(config)
        model = config["model"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | self.special_ids
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = [
            chr(256 + unprintable.index(b) if b in unprintable else b)
            for b in range(256)
        ]
        self.byte_ids = np.array([ids[char] for char in alphabet])
        self.last_byte_ids = np.array(
            [ids[char + model["end_of_word_suffix"]] for char in alphabet]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        pair_keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

        special_patterns = [
            re.escape(token)
            for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = re.compile("|".join([_NON_LATIN_PATTERN, *special_patterns]))
        self._piece = regex.compile(_PIECE_PATTERN)
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        return find(self._pairs, self._ranks, left_ids << 32 | right_ids, -1)

    def pieces(self, words: pa.Array) -> pa.ListArray:
        """Split each word into special tokens and normalized pieces. Merges never span pieces."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        plain_pieces = to_list_array(
            pc.ascii_lower(words.take(plain_idx)), np.ones_like(plain_idx)
        )
        other_pieces = pa.array(
            map(self._cut, words.take(other_idx).to_pylist()), plain_pieces.type
        )
        return pa.concat_arrays([plain_pieces, other_pieces]).take(
            np.append(plain_idx, other_idx).argsort(kind="stable")
        )

    def _cut(self, word: str) -> list[str]:
        """Pre-tokenize a word, using the Unicode tables of ``tokenizers`` for non-Latin scripts."""
        if not self._unusual.search(word):
            return self._piece.findall(word.lower())
        pieces = []
        for part in self._special.split(word):
            if part in self.special_ids:
                pieces.append(part)
            else:
                normalized = self._normalizer.normalize_str(part)
                pieces += [
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pieces


def _require_supported(config: dict) -> None:
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(model.get(option) for option in model_options)
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
    if not is_supported:
        raise ValueError("only lower-casing byte-level BPE with word ends is supported")
