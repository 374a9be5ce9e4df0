"""Sequential reference implementations of feed parsing and ingestion, using the stdlib XML parser."""

from __future__ import annotations

import calendar
import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from email.message import Message
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from talkdex.queries.dataset import NOW
from tests.support import read_table

WHITESPACE = " \t\r\n"
FIELDS = (
    "title link author published updated message description audio_url guid".split()
)
TIMEZONE_OFFSETS = dict(UT=0, UTC=0, GMT=0, Z=0, EST=-5, CST=-6, MST=-7, PST=-8)
TIMEZONE_OFFSETS |= dict(EDT=-4, CDT=-5, MDT=-6, PDT=-7)
MONTHS = {
    name.upper(): number
    for names in (calendar.month_abbr, calendar.month_name)
    for number, name in enumerate(names)
}


def parse_date(text: str | None) -> datetime | None:
    text = (text or "").strip(WHITESPACE).upper()
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", text, re.A
        ):
            return datetime.fromisoformat(text) if text[11:13] != "24" else None
        cleaned = re.sub(r"^[^\W\d_](?:[^\W\d_]|\.)*\s*,|\(.*\)$", "", text, flags=re.S)
        day, month, year, time_text, zone = cleaned.split()
        if not re.fullmatch(
            r"\d\d? (\d\d){1,2} \d\d(:\d\d){1,2}", f"{day} {year} {time_text}", re.A
        ):
            return None
        if re.fullmatch(r"[+-]\d\d[0-5]\d", zone):
            offset = datetime.strptime(zone, "%z").tzinfo
        else:
            offset = timezone(timedelta(hours=TIMEZONE_OFFSETS[zone]))
        if len(year) == 2:
            year = ("20" if int(year) < 50 else "19") + year
        time_parts = map(int, time_text.split(":"))
        return datetime(int(year), MONTHS[month], int(day), *time_parts, tzinfo=offset)
    except (ValueError, KeyError):
        return None


def parse_body(body: str | None) -> tuple[str, list[dict]]:
    """Return the feed type and items of a response body, leaving dates as strings."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")

    # XML 1.0 (fifth edition) allows emoji in names but Expat does not, so use a placeholder letter.
    def restore_emoji(text: str) -> str:
        return text.replace("龥", "🎧")

    def start_element(name: str, attributes: dict[str, str]) -> None:
        builder.start(
            name, {key: restore_emoji(value) for key, value in attributes.items()}
        )

    parser.StartElementHandler, parser.EndElementHandler = start_element, builder.end
    parser.CharacterDataHandler = lambda text: builder.data(restore_emoji(text))
    try:
        parser.Parse((body or "").replace("🎧", "龥").encode(), True)
    except expat.ExpatError:
        return "invalid", []
    root = builder.close()
    if root.tag == "feed":
        return "atom", [_parse_atom_entry(entry) for entry in root.findall("entry")]
    if root.tag == "rss" and root.find("channel") is not None:
        return "rss", [
            _parse_rss_item(item) for item in root.find("channel").findall("item")
        ]
    return "invalid", []


def _get_child_attribute(parent: Element, tag: str, attribute: str) -> str | None:
    return next((element.get(attribute) for element in parent.findall(tag)), None)


def _parse_rss_item(item: Element) -> dict:
    guid = item.findtext("guid")
    return dict.fromkeys(FIELDS) | {
        **{
            name: item.findtext(name)
            for name in ("title", "link", "author", "description")
        },
        "published": item.findtext("pubDate"),
        "message": item.findtext("description"),
        "audio_url": _get_child_attribute(item, "enclosure", "url"),
        "guid": guid and guid.strip(WHITESPACE),
    }


def _parse_atom_entry(entry: Element) -> dict:
    return dict.fromkeys(FIELDS) | {
        **{name: entry.findtext(name) for name in ("title", "published", "updated")},
        "link": _get_child_attribute(entry, "link", "href"),
        "author": next(
            (author.findtext("name") for author in entry.findall("author")), None
        ),
        "message": entry.findtext("content", entry.findtext("summary")),
    }


def extract_items(poll: dict) -> list[dict]:
    kind, items = parse_body(poll["body"])
    poll_metadata = {
        "poll_id": poll.get("poll_id"),
        "kind": kind,
        "feed_url": poll["feed_url"],
    }
    return [
        poll_metadata
        | item
        | {"item_pos": position, "ingested_at": poll["fetched_at"]}
        | {name: parse_date(item[name]) for name in ("published", "updated")}
        for position, item in enumerate(items)
    ]


def as_episode(item: dict) -> dict:
    item_key = item["guid"] or item["audio_url"] or item["link"] or item["title"] or ""
    epoch_seconds = (
        calendar.timegm(item["published"].utctimetuple()) if item["published"] else ""
    )
    digest = hashlib.sha256(
        f"{item['feed_url']}\x1f{item_key}\x1f{epoch_seconds}".encode()
    )
    columns = {name: item[name] for name in ("feed_url", *FIELDS, "ingested_at")}
    return columns | {
        "episode_id": digest.hexdigest(),
        "downloaded": False,
        "transcription": None,
    }


def distinct_polls(data_dir: str) -> list[dict]:
    return list(
        {
            poll["poll_id"]: poll for poll in read_table(data_dir, "feed_snapshots")
        }.values()
    )


def listed_feeds(data_dir: str) -> set[str]:
    return {
        row["line"].strip(WHITESPACE) for row in read_table(data_dir, "feed_lines")
    } - {""}


def feed_classify(data_dir: str) -> list[dict]:
    return [
        {
            "poll_id": poll["poll_id"],
            "feed_url": poll["feed_url"],
            "kind": kind,
            "n_items": len(items),
        }
        for poll in distinct_polls(data_dir)
        for kind, items in [parse_body(poll["body"])]
    ]


def feed_union(data_dir: str) -> list[dict]:
    return [item for poll in distinct_polls(data_dir) for item in extract_items(poll)]


def _filter_items_by_kind(
    data_dir: str, kind: str, *extra_drop_columns: str
) -> list[dict]:
    drop_columns = "kind", "ingested_at", *extra_drop_columns
    return [
        {name: value for name, value in item.items() if name not in drop_columns}
        for item in feed_union(data_dir)
        if item["kind"] == kind
    ]


def rss_items(data_dir: str) -> list[dict]:
    return _filter_items_by_kind(data_dir, "rss", "updated")


def atom_entries(data_dir: str) -> list[dict]:
    return _filter_items_by_kind(data_dir, "atom", "description", "audio_url", "guid")


def feed_dates(data_dir: str) -> list[dict]:
    counts = Counter(
        item[name].strip(WHITESPACE)
        for poll in distinct_polls(data_dir)
        for item in parse_body(poll["body"])[1]
        for name in ("published", "updated")
        if item[name] is not None
    )
    return [
        {"date_text": text, "parsed": parse_date(text), "n": n}
        for text, n in counts.items()
    ]


def feed_health(data_dir: str) -> list[dict]:
    listed_urls = listed_feeds(data_dir)
    polls = distinct_polls(data_dir)
    rows = []
    for url in listed_urls | {poll["feed_url"] for poll in polls}:
        feed_polls = [poll for poll in polls if poll["feed_url"] == url]
        invalid = [
            poll for poll in feed_polls if parse_body(poll["body"])[0] == "invalid"
        ]
        last_valid_at = max(
            (poll["fetched_at"] for poll in feed_polls if poll not in invalid),
            default=None,
        )
        rows.append(
            {
                "feed_url": url,
                "listed": url in listed_urls,
                "n_polls": len(feed_polls),
                "n_unreachable": sum(poll["status"] is None for poll in feed_polls),
                "n_valid": len(feed_polls) - len(invalid),
                "last_valid_at": last_valid_at,
                "n_failed_since": sum(
                    last_valid_at is None or poll["fetched_at"] > last_valid_at
                    for poll in invalid
                ),
            }
        )
    return rows


def feed_fetch(data_dir: str) -> list[dict]:
    """Return a snapshot for each listed feed, with ``error`` as a boolean flag."""
    responses = {
        r["url"]: r for r in read_table(data_dir, "http_responses") if r["status"]
    }
    return [
        {
            "feed_url": url,
            "fetched_at": NOW,
            "status": responses[url]["status"] if url in responses else None,
            "body": _decode(responses[url]) if url in responses else None,
            "error": url not in responses,
        }
        for url in listed_feeds(data_dir)
    ]


def _decode(response: dict) -> str | None:
    if response["body"] is None:
        return None
    headers = Message()
    headers["Content-Type"] = response["content_type"] or ""
    charset = headers.get_content_charset("utf-8")
    codec = {"windows-874": "cp874", "unicode_escape": "utf-8"}.get(charset, charset)
    try:
        text = response["body"].decode(codec, "replace")
    except LookupError:
        text = response["body"].decode("utf-8", "replace")
    return text.removeprefix("\ufeff")


def _find_new_episodes(data_dir: str, items: list[dict]) -> list[dict]:
    existing_ids = {row["episode_id"] for row in read_table(data_dir, "episodes")}
    episodes_by_id = {}
    for item in sorted(
        items, key=lambda i: (i["ingested_at"], i["item_pos"], i["poll_id"] or 0)
    ):
        episodes_by_id.setdefault(as_episode(item)["episode_id"], as_episode(item))
    return [
        row
        for episode_id, row in episodes_by_id.items()
        if episode_id not in existing_ids
    ]


def ingest_snapshots(data_dir: str) -> list[dict]:
    return _find_new_episodes(data_dir, feed_union(data_dir))


def poll_feeds_to_catalog(data_dir: str) -> list[dict]:
    new_rows = _find_new_episodes(
        data_dir,
        [item for poll in feed_fetch(data_dir) for item in extract_items(poll)],
    )
    existing_rows = read_table(data_dir, "episodes")
    return [row | {"is_new": False} for row in existing_rows] + [
        row | {"is_new": True} for row in new_rows
    ]


def stream_feed_items(data_dir: str) -> list[dict]:
    return [
        as_episode(item) | {"poll_id": item["poll_id"], "item_pos": item["item_pos"]}
        for poll in read_table(data_dir, "feed_snapshots")
        for item in extract_items(poll)
    ]


def scheduled_poll_round(data_dir: str) -> list[dict]:
    polls = [poll for poll in distinct_polls(data_dir) if poll["fetched_at"] <= NOW]
    new_counts = Counter(
        row["feed_url"] for row in poll_feeds_to_catalog(data_dir) if row["is_new"]
    )
    rows = []
    for snapshot in feed_fetch(data_dir):
        url = snapshot["feed_url"]
        interval_s = 900 if url.endswith("/rss") else 7_200 if "?" in url else 3_600
        last_fetched_at = max(
            (poll["fetched_at"] for poll in polls if poll["feed_url"] == url),
            default=None,
        )
        is_due = (
            last_fetched_at is None
            or (NOW - last_fetched_at).total_seconds() >= interval_s
        )
        rows.append(
            {
                "feed_url": url,
                "interval_s": interval_s,
                "last_fetched_at": last_fetched_at,
                "polled": is_due,
                "status": snapshot["status"] if is_due else None,
                "n_new": new_counts[url] if is_due else 0,
                "next_poll_at": (NOW if is_due else last_fetched_at)
                + timedelta(seconds=interval_s),
            }
        )
    return rows
