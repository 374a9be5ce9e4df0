"""Helpers that bind an expensive expression so it is evaluated once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters use without recomputing it.

    Predicate pushdown inlines a computed column's expression into the filter, which would parse
    or split every text twice. The output of a generator such as ``explode`` is never inlined.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a nestable expression that evaluates ``value`` only once."""
    return transform(array(value), body)[0]
