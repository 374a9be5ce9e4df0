"""Decode response bodies using their declared charset. Common charsets are decoded in the JVM."""

from __future__ import annotations

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    decode,
    lit,
    lower,
    make_valid_utf8,
    substr,
    when,
)

from talkdex.functions.binding import let

_UTF_8_NAMES = ("", "utf-8", "utf8")
_LATIN_1_NAMES = ("iso-8859-1", "iso8859-1", "iso_8859-1", "latin1", "latin-1", "l1")

# Python text codecs that are not real charsets.
_NON_CHARSET_CODECS = (
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-8-sig",
)


def decode_body(body: Column, charset: Column) -> Column:
    """Decode ``body`` to text, falling back to UTF-8 if the charset is null or unknown.

    Invalid bytes become U+FFFD, and one leading byte-order mark is removed. Spark's ``decode``
    supports few charsets and fails on invalid bytes, so less common charsets use a Python UDF.
    """
    name = lower(coalesce(charset, lit("")))
    udf_input = when(~name.isin(*_UTF_8_NAMES, *_LATIN_1_NAMES), body)
    text = coalesce(
        when(name.isin(*_LATIN_1_NAMES), decode(body, "ISO-8859-1")),
        arrow_udf(_decode_other_charsets, "string")(udf_input, name),
        make_valid_utf8(body.cast("string")),
    )
    return let(text, _strip_bom)


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def _decode_other_charsets(bodies: pa.Array, names: pa.Array) -> pa.Array:
    return pa.array(map(_decode, bodies.to_pylist(), names.to_pylist()), pa.string())


def _decode(body: bytes | None, name: str) -> str | None:
    """Decode ``body``, returning None if it is null or the charset is unknown."""
    if body is None:
        return None
    try:
        codec = codecs.lookup(
            re.sub(r"^windows-(?=\d+$)", "cp", name.removeprefix("x-"))
        ).name
        text = body.decode(
            "utf-8" if codec in _NON_CHARSET_CODECS else codec, errors="replace"
        )
        text.encode()
    except (LookupError, ValueError):
        return None
    return text
