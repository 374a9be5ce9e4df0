"""Detect and redact credentials using known patterns and entropy thresholds.

A candidate is a long run of characters from one character class used to encode keys. Its Shannon
entropy is computed over a sliding window and updated incrementally for each character. A candidate
is reported as a secret if any window reaches the threshold for its class, unless it matches the
allow-list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8

from talkdex.llm.batches import Columns, map_slices
from talkdex.llm.columns import doc_id, sanitized_text

_KEY_NAME = "password|passwd|secret|token|api_?key"

# Known formats: a regex whose only group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (rf"""(?ai:{_KEY_NAME})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Strings that look random but are harmless.
ALLOW_LIST = (
    r"[0-9+/_-]+",  # numbers, dates and phone numbers
    r"[A-Z+/_-]+",  # upper-case words and constants
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:.*(example|placeholder|abcdefgh|01234567|xxxxxx).*)",  # placeholders and alphabets
    # Words, names, slugs and paths: lower-case or capitalized words, with numeric suffixes.
    r"(?:(?:[A-Z][a-z])?[a-z]+(?![a-z])|(?:[A-Z]+|[0-9]+)(?![A-Za-z0-9])|[+/_-])+",
)


class CharacterClass(NamedTuple):
    """A key alphabet, its sliding ``window`` size and entropy threshold in ``bits`` per character."""

    characters: str
    window: int
    bits: float


@dataclass(frozen=True)
class ScanRules:
    """Character classes to scan, broadest first, and allow-list patterns for whole candidates."""

    classes: tuple[CharacterClass, ...] = (
        CharacterClass("[A-Za-z0-9+/_-]", window=20, bits=3.8),  # base 64
        CharacterClass(
            "[a-z0-9]", window=20, bits=3.4
        ),  # base 36, and base 32 in lower case
        CharacterClass("[A-Z2-7]", window=20, bits=3.5),  # base 32
        CharacterClass("[0-9A-Fa-f]", window=20, bits=3.0),  # base 16
    )
    allow_list: tuple[str, ...] = ALLOW_LIST


class Span(NamedTuple):
    """A finding as a half-open range of code points. The secret starts at offset ``value``."""

    kind: str
    start: int
    end: int
    value: int


def find_secrets(docs: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start, then kind in definition order.

    Known patterns are always reported. High-entropy matches are added only if not already fully
    covered. Each row is scanned in full and independently, regardless of its id. Null and empty
    texts have no spans. Other columns are ignored, and empty input gives no rows.
    """
    scanner = _Scanner(rules)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans = [[]] * len(batch)
        for row, text in scanner.suspects(batch["text"]):
            spans[row] = scanner.spans(text)
        return batch["doc_id"], spans

    schema = "doc_id BIGINT, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value: INT>>"
    return map_slices(docs.select(doc_id(), sanitized_text()), scan_batch, schema)


def redact_secrets(
    text: Column | str, mask: str = "<SECRET>", rules: ScanRules = ScanRules()
) -> Column:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Nulls are preserved."""
    scanner = _Scanner(rules)

    def mask_secrets(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, candidate_text in scanner.suspects(texts):
            redacted[row] = _mask_spans(
                candidate_text, scanner.spans(candidate_text), mask
            )
        return pa.array(redacted, pa.string())

    return coalesce(arrow_udf(mask_secrets, "string")(make_valid_utf8(text)), text)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, in O(1) time per window."""
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(text):
        if position >= window:
            outgoing = text[position - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window - 1:
            yield (terms[window] - total) / window


class _Scanner:
    def __init__(self, rules: ScanRules):
        self._shapes = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        ]
        self._classes = [
            (char_class, re.compile(f"{char_class.characters}{{{char_class.window},}}"))
            for char_class in rules.classes
        ]
        self._allowed = [re.compile(pattern) for pattern in rules.allow_list]
        candidate_patterns = (regex.pattern for _, regex in self._classes)
        self._hint = "|".join(
            [
                f"(?i:{_KEY_NAME})",
                "AKIA",
                SECRET_PATTERNS["hex"][0],
                *candidate_patterns,
            ]
        )

    def suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Prefilter in one regex pass, returning ``(row, text)`` pairs that may contain secrets."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, self._hint))
        return zip(rows.to_pylist(), texts.take(rows).to_pylist())

    def spans(self, text: str) -> list[Span]:
        findings = [
            Span(kind, *match.span(), match.start(1))
            for kind, regex, min_length in self._shapes
            for match in regex.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for char_class, candidate_regex in self._classes:
            for span in findings:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
            findings += [
                Span("entropy", *match.span(), match.start())
                for match in candidate_regex.finditer(text)
                if covered.find(0, *match.span()) >= 0
                and self._is_key(match[0], char_class)
            ]
        return sorted(findings, key=lambda span: span.start)

    def _is_key(self, candidate: str, char_class: CharacterClass) -> bool:
        entropies = window_entropies(candidate, char_class.window)
        is_high_entropy = any(bits >= char_class.bits for bits in entropies)
        return is_high_entropy and not any(
            regex.fullmatch(candidate) for regex in self._allowed
        )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
