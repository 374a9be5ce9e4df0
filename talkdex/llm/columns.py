"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, content: BIGINT>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def label_key(col_name: str) -> Column:
    """Build a non-null join key from a label. Keys sort by code point, with null labels last."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit("null"))


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key whose content hash distinguishes rows with duplicate or null ids."""
    return struct(doc_id(), xxhash64(*content_cols).alias("content"))
