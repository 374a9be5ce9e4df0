"""Convert between episodes and the JSON documents that search indexes export and import."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    nullif,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from talkdex.functions.binding import evaluate_once
from talkdex.functions.episodes import finished_transcript
from talkdex.functions.times import parse_rfc3339
from talkdex.operators.keyed import first_per_key, last_per_key
from talkdex.schemas import EPISODE_COLUMNS

# Maps catalog columns to document fields where the names differ.
_FIELD_RENAMES = {
    "feed_url": "Feed",
    "audio_url": "audiourl",
    "ingested_at": "@timestamp",
}
_COLUMN_TO_FIELD = {
    name: _FIELD_RENAMES.get(name, name)
    for name in EPISODE_COLUMNS
    if name != "episode_id"
}
_TIMESTAMP_COLUMNS = ("published", "updated", "ingested_at")

# Read the two required fields as VARIANT to distinguish JSON strings from numbers.
_SOURCE_SCHEMA = ", ".join(
    f"`{field}`: {'VARIANT' if field == 'Feed' else 'STRING'}"
    for field in _COLUMN_TO_FIELD.values()
)
# The sentinel name is random so that no input line can contain it.
_SENTINEL_FIELD = f"end_{uuid.uuid4().hex}"
_LINE_SCHEMA = f"ARRAY<STRUCT<_id: VARIANT, _source: STRUCT<{_SOURCE_SCHEMA}>, {_SENTINEL_FIELD}: BOOLEAN>>"
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``old_id`` and typed episode columns, or a rejection ``reason``."""
    # from_json ignores trailing content, so wrap the line in an array followed by a sentinel.
    # The sentinel is parsed as the second element only if the line is exactly one JSON value.
    wrapped = concat(lit("["), "line", lit(f', {{"{_SENTINEL_FIELD}": true}}]'))
    parsed = lines.withColumn(
        "values", evaluate_once(from_json(wrapped, _LINE_SCHEMA, _READ_OPTIONS))
    )
    document = get("values", 0)
    is_single_value = (array_size("values") == 2) & get("values", 1)[_SENTINEL_FIELD]
    flattened = parsed.select(
        "line_id",
        "line",
        (is_single_value & document.isNotNull()).alias("is_whole"),
        _non_empty_string(document["_id"]).alias("old_id"),
        *(
            document["_source"][field].alias(name)
            for name, field in _COLUMN_TO_FIELD.items()
        ),
    )
    downloaded_str = lower("downloaded")
    typed = flattened.withColumns(
        {name: parse_rfc3339(name) for name in _TIMESTAMP_COLUMNS}
        | {
            "feed_url": _non_empty_string(col("feed_url")),
            "downloaded": when(
                downloaded_str.isin("true", "false"), downloaded_str == "true"
            ),
            "transcription": finished_transcript(),
        }
    )
    reason = (
        when(~coalesce("is_whole", lit(False)), "not a complete JSON object")
        .when(col("old_id").isNull(), "no _id")
        .when(col("feed_url").isNull(), "no Feed in _source")
    )
    rejected_line = when(reason.isNotNull(), col("line"))
    return typed.withColumns({"reason": reason, "line": rejected_line}).drop("is_whole")


def _non_empty_string(value: Column) -> Column:
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return nullif(text, lit(""))


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the last exported valid document for each ``old_id``."""
    valid = parsed.filter(col("reason").isNull()).select(
        "old_id", "line_id", *_COLUMN_TO_FIELD
    )
    return last_per_key(valid, ["old_id"], ["line_id"]).drop("line_id")


def deduplicate_by_progress(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``episode_id``, preferring transcribed documents, then downloaded ones."""
    order_by = [
        col("transcription").isNull(),
        ~col("downloaded").eqNullSafe(True),
        "old_id",
    ]
    return first_per_key(documents, ["episode_id"], order_by)


def to_documents(episodes: DataFrame) -> DataFrame:
    """Serialize one JSON ``line`` per ``episode_id``, omitting nulls and pending transcripts."""
    source = struct(
        *(col(name).alias(field) for name, field in _COLUMN_TO_FIELD.items())
    )
    document = struct(col("episode_id").alias("_id"), source.alias("_source"))
    cleaned = episodes.withColumn("transcription", finished_transcript())
    return cleaned.select("episode_id", to_json(document, _WRITE_OPTIONS).alias("line"))
