"""Build the feed registry and parse polled response bodies into feed items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    when,
    xxhash64,
)

from talkdex.functions import feed_xml
from talkdex.functions.binding import evaluate_once
from talkdex.functions.charsets import decode_body
from talkdex.functions.text import digest, strip_whitespace
from talkdex.functions.times import timestamp_literal, parse_feed_date
from talkdex.operators.keyed import first_per_key, fits_broadcast, salted_left_join
from talkdex.session import checkpoint

POLL_INTERVAL_S = 3_600

_BODY_KEY = ("feed_url", "body_digest")
_ROOT_BY_KIND = {"rss": feed_xml.RSS_ROOT, "atom": feed_xml.ATOM_ROOT}
# Each poll fans out to all items in its body, so relatively few polls make a body a hot key.
_POLLS_PER_TASK = 5_000


def registry(
    lines: DataFrame,
    interval_s: int = POLL_INTERVAL_S,
    interval_overrides: Sequence[tuple[str, int]] = (),
) -> DataFrame:
    """Build one polling entry per distinct non-blank ``line`` of a manually maintained feed list.

    ``interval_overrides`` holds ``(regex, seconds)`` pairs. Each feed uses the first one that
    matches anywhere in its URL, defaulting to ``interval_s``.
    """
    urls = lines.select(strip_whitespace("line").alias("feed_url")).filter(
        col("feed_url") != ""
    )
    overrides = [
        when(col("feed_url").rlike(pattern), seconds)
        for pattern, seconds in interval_overrides
    ]
    return urls.distinct().withColumn(
        "interval_s", coalesce(*overrides, lit(interval_s))
    )


def to_snapshots(responses: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert HTTP responses to snapshots, decoding each body with its declared charset."""
    charset = regexp_extract(
        "content_type", r"""(?i)\bcharset\s*=\s*["']?([^\s;"']+)""", 1
    )
    return responses.select(
        xxhash64("url", timestamp_literal(fetched_at)).alias("poll_id"),
        col("url").alias("feed_url"),
        timestamp_literal(fetched_at).alias("fetched_at"),
        "status",
        decode_body(col("body"), charset).alias("body"),
        "error",
    )


def parse_polls(snapshots: DataFrame, only: str | None = None) -> DataFrame:
    """Replace ``body`` with ``kind`` (rss, atom or invalid), ``reason`` and an ``items`` array.

    This needs no shuffle, so it also works on streams. If ``only`` is set, bodies whose root
    element does not match that feed kind are dropped by a filter that Spark pushes below parsing.
    """
    polls = snapshots
    for columns in _parsing_steps():
        polls = polls.withColumns(columns)
    if only:
        polls = polls.filter(col("root") == _ROOT_BY_KIND[only])
    return polls.drop("body", "root", "document")


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Build the ``parse_polls`` expressions, cached because streams need them every micro-batch."""
    body, root, document, reason = map(col, ("body", "root", "document", "reason"))
    kind = when(reason.isNotNull(), "invalid").when(root == feed_xml.RSS_ROOT, "rss")
    items = when(reason.isNull(), feed_xml.extract_items(document))
    return [
        {"root": evaluate_once(feed_xml.root_name(body))},
        {"body": feed_xml.expand_doctype_entities(body)},
        {"document": evaluate_once(feed_xml.parse_document(body, root))},
        {"reason": feed_xml.invalid_reason(body, root, document)},
        {"kind": kind.otherwise("atom"), "items": evaluate_once(items)},
    ]


def explode_items(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per feed item, with dates parsed and the poll time as ``ingested_at``."""
    items = parsed_polls.select(
        "poll_id",
        "kind",
        "feed_url",
        col("fetched_at").alias("ingested_at"),
        posexplode("items").alias("item_pos", "item"),
    )
    flattened = items.select(
        "poll_id", "item_pos", "kind", "feed_url", "ingested_at", "item.*"
    )
    return flattened.withColumns(
        {name: parse_feed_date(name) for name in ("published", "updated")}
    )


def parse_distinct_bodies(snapshots: DataFrame, only: str | None = None) -> DataFrame:
    """Deduplicate bodies per feed, keeping the earliest poll, and parse each one once.

    Feeds change far less often than they are polled, and parsing costs much more than hashing.
    """
    polls = _with_digest(snapshots).select(*_BODY_KEY, "poll_id", "fetched_at", "body")
    return parse_polls(first_per_key(polls, _BODY_KEY, ["fetched_at", "poll_id"]), only)


def extract_feed_items(snapshots: DataFrame, only: str | None = None) -> DataFrame:
    """Return each distinct poll's items in a common RSS/Atom schema. ``only`` filters by kind."""
    bodies = parse_distinct_bodies(snapshots, only).select(*_BODY_KEY, "kind", "items")
    return explode_items(_join_body_results(snapshots, bodies))


def classify_polls(snapshots: DataFrame) -> DataFrame:
    """Return each distinct poll with its ``kind``, ``n_items`` and, if invalid, the ``reason``."""
    n_items = coalesce(array_size("items"), lit(0)).alias("n_items")
    parse_results = parse_distinct_bodies(snapshots).select(
        *_BODY_KEY, "kind", n_items, "reason"
    )
    return _with_fetch_error(_join_body_results(snapshots, parse_results))


def invalid_polls(snapshots: DataFrame, parsed_bodies: DataFrame) -> DataFrame:
    """Return distinct polls whose body ``parse_distinct_bodies`` rejected, with the reason."""
    invalid_bodies = parsed_bodies.filter(col("kind") == "invalid").select(
        *_BODY_KEY, "reason"
    )
    if not fits_broadcast(
        invalid_bodies, sum(map(octet_length, invalid_bodies.columns))
    ):
        return _with_fetch_error(
            _join_body_results(snapshots, invalid_bodies).dropna(subset="reason")
        )
    invalid_bodies = broadcast(invalid_bodies)
    candidates = snapshots.join(invalid_bodies, "feed_url", "left_semi")
    polls = _with_digest(candidates).join(invalid_bodies, list(_BODY_KEY))
    return _with_fetch_error(polls.drop("body", "body_digest")).distinct()


def profile_date_strings(snapshots: DataFrame) -> DataFrame:
    """Return each distinct date string in valid polls with its parsed value and frequency."""
    poll_counts = (
        _with_digest(snapshots)
        .groupBy(*_BODY_KEY)
        .agg(count_distinct("poll_id").alias("n"))
    )
    date_strings = array_compact(concat("items.published", "items.updated")).alias(
        "texts"
    )
    bodies = (
        parse_distinct_bodies(snapshots).select(*_BODY_KEY, date_strings).hint("merge")
    )
    dates = poll_counts.join(bodies, list(_BODY_KEY)).select(
        explode("texts").alias("text"), "n"
    )
    counts = dates.groupBy(strip_whitespace("text").alias("date_text")).agg(
        F.sum("n").alias("n")
    )
    return counts.select("date_text", parse_feed_date("date_text").alias("parsed"), "n")


def _with_digest(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("body_digest", digest(coalesce("body", lit(""))))


def _join_body_results(snapshots: DataFrame, bodies: DataFrame) -> DataFrame:
    """Left-join each distinct poll to the parse results for its body, dropping the raw body."""
    polls = checkpoint(_with_digest(snapshots).drop("body").distinct())
    joined = salted_left_join(
        polls, bodies, _BODY_KEY, "poll_id", _POLLS_PER_TASK, bulky=True
    )
    return joined.drop("body_digest")


def _with_fetch_error(polls: DataFrame) -> DataFrame:
    """Append any fetch error to ``reason``, since it is more informative than "no body" alone."""
    reason = when(col("reason").isNotNull(), concat_ws(": ", "reason", "error"))
    return polls.withColumn("reason", reason).drop("error")
