"""Column expressions that parse RSS and Atom bodies with Spark's built-in XML parser.

``from_xml`` is more lenient than the XML spec: it ignores the root name and any trailing content,
matches names case-insensitively, and accepts a stray ``]]>`` after a tag. The regexes here handle
those cases. It also does not expand entities, so the few bodies that declare them are preprocessed
with Expat.
"""

from __future__ import annotations

import io
import uuid
import xml.sax
from xml.sax.saxutils import XMLGenerator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    concat,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from talkdex.functions.text import strip_whitespace

RSS_ROOT = "rss"
ATOM_ROOT = "feed"

# Randomly generated so that it cannot collide with feed content.
_SENTINEL = f"x{uuid.uuid4().hex}"

# Declare every element as an array so that the first occurrence can be selected when it repeats.
_RSS_ITEM_SCHEMA = """STRUCT<
    title: ARRAY<STRING>, link: ARRAY<STRING>, author: ARRAY<STRING>, pubDate: ARRAY<STRING>,
    description: ARRAY<STRING>, guid: ARRAY<STRING>, enclosure: ARRAY<STRUCT<`@url`: STRING>>>"""
_ATOM_ENTRY_SCHEMA = """STRUCT<
    title: ARRAY<STRING>, link: ARRAY<STRUCT<`@href`: STRING>>,
    author: ARRAY<STRUCT<name: ARRAY<STRING>>>, published: ARRAY<STRING>, updated: ARRAY<STRING>,
    content: ARRAY<STRING>, summary: ARRAY<STRING>>"""
_DOCUMENT_SCHEMA = f"""
    rss ARRAY<STRUCT<channel: ARRAY<STRUCT<item: ARRAY<{_RSS_ITEM_SCHEMA}>>>>>,
    feed ARRAY<STRUCT<entry: ARRAY<{_ATOM_ENTRY_SCHEMA}>>>,
    malformed STRING"""
_XML_OPTIONS = {
    "attributePrefix": "@",
    "columnNameOfCorruptRecord": "malformed",
    "ignoreSurroundingSpaces": "false",
}

# XML grammar fragments. Unterminated constructs match to the end of input to avoid rescanning.
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_ATTRIBUTE = rf"\s++[^\s=<>]++\s*+=\s*+(?:{_QUOTED})"
_COMMENT_OR_PI = r"!--.*?(?:-->|\z)|\?.*?(?:\?>|\z)"
_LITERAL_TEXT = rf"(!\[CDATA\[.*?(?:\]\]>|\z)|{_COMMENT_OR_PI})"
_XML_MISC = rf"\s++|<(?:{_COMMENT_OR_PI})"
_DOCTYPE = rf"<!DOCTYPE(?:{_QUOTED}|\[.*?(?:\](?=\s*>)|\z)|[^>])*+>"

# Match the prolog before the root element, and the root's closing tag at the end of the body.
_PROLOG = rf"(?s)\A\uFEFF?((?:{_XML_MISC}|{_DOCTYPE})*+)"
_ROOT_END = rf"(?s)<(?:/rss|/feed|feed(?:{_ATTRIBUTE})*+\s*/)\s*>(?:{_XML_MISC})*+\z"

# Match tag and attribute names that differ from a schema field only by case.
_KNOWN_NAMES = (
    "channel|item|title|link|author|pubDate|description|guid|enclosure|url|"
    "entry|href|name|published|updated|content|summary"
)
_MISCASED_NAME = (
    rf"(/|(?:enclosure|link)(?:(?!\s++(?i:url|href)\b){_ATTRIBUTE})*+\s++)?"
    rf"(?=[a-z]*+[A-Z]|pubdate)(?!pubDate)((?i:{_KNOWN_NAMES}))(?=[\s/>=])"
)
_HAS_MISCASED_NAME = rf"\A(?:[^<]*+<(?!{_MISCASED_NAME}))*+[^<]*+<"

_NO_STRAY_CDATA_END = rf"""(?s)\A(?:[^<]*+<(?>{_LITERAL_TEXT}|(?:[^>"']++|{_QUOTED})*+>)(?!\]\]>))*+[^<]*+\z"""


def root_name(body: Column) -> Column:
    """Return the root element name, or an empty string if the body does not start like XML."""
    return regexp_extract(body, _PROLOG + r"<([^\s/<>]++)", 2)


def expand_doctype_entities(body: Column) -> Column:
    """Expand internal DOCTYPE entities. Only bodies that declare entities are sent to Python."""
    has_entities = body.contains("<!ENTITY")
    return coalesce(
        arrow_udf(_expand_entities_batch, "string")(when(has_entities, body)), body
    )


def _expand_entities_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [body and _rewritten(body) for body in bodies.to_pylist()], pa.string()
    )


def _rewritten(body: str) -> str | None:
    """Reserialize ``body`` with its entities expanded, or return None if it is malformed.

    Expat does not load external entities and rejects excessive entity expansion.
    """
    buffer = io.StringIO()
    try:
        xml.sax.parseString(body.removeprefix("\ufeff"), XMLGenerator(buffer, "utf-8"))
    except xml.sax.SAXException:
        return None
    return buffer.getvalue().replace("\r", "&#13;")


def parse_document(body: Column, root: Column) -> Column:
    """Parse the body if it starts and ends like a feed; otherwise skip parsing and return null."""
    # Wrap miscased names in sentinels so that they no longer match the schema.
    miscased_pattern = f"(?s)<(?:{_LITERAL_TEXT}|{_MISCASED_NAME})"
    marked = regexp_replace(body, miscased_pattern, f"<$1$2{_SENTINEL}$3{_SENTINEL}")
    renamed = replace(marked, lit(_SENTINEL * 2))
    masked = when(body.rlike(_HAS_MISCASED_NAME), renamed).otherwise(body)
    wrapped = concat(
        regexp_replace(masked, _PROLOG, f"$1<{_SENTINEL}>"), lit(f"</{_SENTINEL}>")
    )
    ends_with_root_tag = strip_whitespace(body).endswith(
        concat(lit("</"), root, lit(">"))
    )
    should_parse = (
        root.isin(RSS_ROOT, ATOM_ROOT)
        & (ends_with_root_tag | body.rlike(_ROOT_END))
        & (~body.contains(">]]>") | body.rlike(_NO_STRAY_CDATA_END))
    )
    return when(should_parse, from_xml(wrapped, _DOCUMENT_SCHEMA, _XML_OPTIONS))


def invalid_reason(body: Column, root: Column, document: Column) -> Column:
    """Return the reason the body is not a valid feed, or null if it is valid."""
    n_roots = sum(
        coalesce(array_size(document[n]), lit(0)) for n in (RSS_ROOT, ATOM_ROOT)
    )
    return (
        when(body.isNull() | (body == ""), "no body")
        .when(root == "", "not XML")
        .when(~root.isin(RSS_ROOT, ATOM_ROOT), "root element is neither rss nor feed")
        .when(document["malformed"].isNotNull() | (n_roots != 1), "malformed XML")
        .when((root == RSS_ROOT) & _channel(document).isNull(), "rss without a channel")
    )


def extract_items(document: Column) -> Column:
    """Return RSS items or Atom entries in a common schema, with dates unparsed; null if none."""
    return coalesce(
        transform(_channel(document)["item"], _normalize_rss_item),
        transform(_first_child(document, ATOM_ROOT)["entry"], _normalize_atom_entry),
    )


def _first_child(parent: Column, name: str) -> Column:
    return get(parent[name], 0)


def _channel(document: Column) -> Column:
    return _first_child(_first_child(document, RSS_ROOT), "channel")


def _normalize_rss_item(item: Column) -> Column:
    return struct(
        _first_child(item, "title").alias("title"),
        _first_child(item, "link").alias("link"),
        _first_child(item, "author").alias("author"),
        _first_child(item, "pubDate").alias("published"),
        lit(None).cast("string").alias("updated"),
        _first_child(item, "description").alias("message"),
        _first_child(item, "description").alias("description"),
        _first_child(item, "enclosure")["@url"].alias("audio_url"),
        strip_whitespace(_first_child(item, "guid")).alias("guid"),
    )


def _normalize_atom_entry(entry: Column) -> Column:
    """Map an Atom entry to the item schema. Entries are metadata only: no audio URL or guid."""
    null_string = lit(None).cast("string")
    return struct(
        _first_child(entry, "title").alias("title"),
        _first_child(entry, "link")["@href"].alias("link"),
        _first_child(_first_child(entry, "author"), "name").alias("author"),
        _first_child(entry, "published").alias("published"),
        _first_child(entry, "updated").alias("updated"),
        coalesce(_first_child(entry, "content"), _first_child(entry, "summary")).alias(
            "message"
        ),
        null_string.alias("description"),
        null_string.alias("audio_url"),
        null_string.alias("guid"),
    )
