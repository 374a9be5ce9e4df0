"""Helpers for trimming text and tokenizing it into search terms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    btrim,
    exists,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from talkdex.functions.binding import let

# Letters, numbers and underscores, with apostrophes allowed inside a word ("rock'n'roll").
TERM_PATTERN = r"[\p{L}\p{N}_]++(?:['’]\p{L}++)*+"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    return btrim(text, lit(" \t\r\n"))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 of ``text`` as a compact comparison, grouping or join key."""
    return unhex(sha2(text, 256))


def extract_terms(text: Column | str) -> Column:
    """Return the lowercase terms in order, without stemming, stopword removal or accent folding."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def tokenize_query(spark: SparkSession, query: str) -> list[str]:
    """Tokenize a search query in Spark so that queries and transcripts are split identically."""
    return spark.sql("VALUES (1)").select(extract_terms(lit(query))).first()[0]


def term_array(terms: Iterable[str]) -> Column:
    """Return the distinct ``terms`` as an array literal."""
    return lit(sorted(set(terms))).cast("array<string>")


def count_occurrences(terms: Column, term: Column | str) -> Column:
    """Count the occurrences of ``term`` in the array ``terms``."""
    return (size(terms) - size(array_remove(terms, term))).cast("long")


def may_contain_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Prefilter for any of ``terms`` with a cheap substring check that has no false negatives."""

    def contains_any(lower_text: Column) -> Column:
        return exists(term_array(terms), lambda term: lower_text.contains(term))

    return let(lower(text), contains_any)


def phrase_starts(terms: Column, phrase: Sequence[str]) -> Column:
    """Return the zero-based start positions of ``phrase`` in ``terms``. Matches may overlap."""
    if not phrase:
        return array().cast("array<int>")
    phrase_array = lit(list(phrase))

    def position_if_match(term: Column, position: Column) -> Column:
        is_match = F.slice(terms, position + 1, len(phrase)) == phrase_array
        return when((term == phrase[0]) & is_match, position)

    starts = array_compact(transform(terms, position_if_match))
    return when(array_contains(terms, phrase[0]), starts).otherwise(array())
