"""Feed date parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    split,
    substring,
    timestamp_micros,
    trunc,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from talkdex.functions.binding import let
from talkdex.functions.text import strip_whitespace

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English month names, accepted in RFC 822 dates in full or as three-letter abbreviations.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

# RFC 822 zone names and their fixed offsets in hours. "PST" is -8 even during daylight saving time.
_ZONE_OFFSET_HOURS = {
    "UT": 0,
    "UTC": 0,
    "GMT": 0,
    "Z": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_WEEKDAY = r"\p{L}[\p{L}\p{M}.]*"
_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_MONTH_NAME = "|".join(f"{name[:3]}|{name}" for name in _MONTHS)
_ZONE_NAME = "|".join(_ZONE_OFFSET_HOURS)

_RFC_3339 = (
    rf"(?i)\A({_YEAR})-(\d\d)-(\d\d)T({_HOUR}):({_MINUTE_OR_SECOND}):({_MINUTE_OR_SECOND})(?:(\.\d{{1,6}})\d*)?"
    rf"(Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})\z"
)
_RFC_822 = (
    rf"(?is)\A(?:{_WEEKDAY}\s*,\s*)?(\d\d?)\s+({_MONTH_NAME})\s+({_YEAR}|\d\d)\s+"
    rf"({_HOUR}):({_MINUTE_OR_SECOND})(?::({_MINUTE_OR_SECOND}))?\s+({_ZONE_NAME}|[+-]{_HOUR}{_MINUTE_OR_SECOND})(?:\s*\(.*\))?\z"
)


@cache
def parse_rfc3339(column: str) -> Column:
    """Parse an RFC 3339 string into a microsecond-precision timestamp, or null if invalid."""
    return let(_extract_rfc3339_fields(col(column)), _timestamp_from_fields)


@cache
def parse_feed_date(column: str) -> Column:
    """Parse an RFC 822 or RFC 3339 timestamp, or return null if it is invalid or has no zone."""
    stripped = strip_whitespace(column)
    return let(
        coalesce(_extract_rfc822_fields(stripped), _extract_rfc3339_fields(stripped)),
        _timestamp_from_fields,
    )


def _extract_rfc3339_fields(text: Column) -> Column:
    return _extract_fields(text, _RFC_3339, "$1 $2 $3 $4 $5 $6$7 $8")


def _extract_rfc822_fields(text: Column) -> Column:
    return _extract_fields(text, _RFC_822, "$3 $2 $1 $4 $5 0$6 $7")


def _extract_fields(text: Column, pattern: str, replacement: str) -> Column:
    """Extract year, month, day, hour, minute, second and zone as strings, or null if no match."""
    reordered = upper(regexp_replace(text, pattern, replacement))
    return when(text.rlike(pattern), split(reordered, " "))


def _timestamp_from_fields(fields: Column) -> Column:
    year, month, day, hour, minute, second, zone = (fields[i] for i in range(7))
    century = when(length(year) == 4, 0).when(year < "50", 2000).otherwise(1900)
    month_numbers = {name[:3].upper(): number for number, name in enumerate(_MONTHS, 1)}
    local_time = try_make_timestamp(
        century + year.cast("int"),
        coalesce(_map_lookup(month_numbers, substring(month, 1, 3)), month.cast("int")),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("decimal(8, 6)"),
        lit("UTC"),
    )
    hhmm = coalesce(
        _map_lookup(_ZONE_OFFSET_HOURS, zone) * 100, replace(zone, lit(":")).cast("int")
    )
    offset_minutes = (hhmm / 100).cast("long") * 60 + hhmm % 100
    return timestamp_micros(
        unix_micros(local_time) - offset_minutes * 60 * MICROS_PER_SECOND
    )


def _map_lookup(mapping: Mapping[str, int], lookup_key: Column) -> Column:
    entries = ", ".join(f"'{key}', {value}" for key, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), lookup_key)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(as_utc(dt))


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_date(timestamp), "month")
