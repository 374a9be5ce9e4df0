"""A small edge-case dataset that every query is tested against.

All data is synthetic, including the deliberately malformed feeds, JSON and audio.
"""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import numpy as np

from talkdex.queries.dataset import NOW, TABLE_SCHEMAS
from tests.support import (
    FEED,
    time_ago,
    atom,
    episode,
    write_parquet,
    silence,
    make_rss,
    tone,
    utc,
    wav,
)

OTHER_FEED = "https://feeds.example/b.xml"
PUBLISHED = utc(2020, 10, 18, 10)
KNOWN_ID = hashlib.sha256(f"{FEED}\x1fg1\x1f1603015200".encode()).hexdigest()

DATE_TEXTS = [
    "Sun, 18 Oct 2020 10:00:00 +0000",
    "Sun, 4 Oct 2020 10:00:00 GMT",
    "18 Oct 2020 10:00 -0700",
    "Wed, 01 Jul 2020 10:00:00 PST",
    "mon, 01 JANUARY 49 00:00 edt",
    "1 May 50 23:59:59 UT",
    "Someday,29 Feb 2020 10:00:00 -0030 (half past)",
    "\n 18 Oct 2020  10:00:00 Z\t",
    "18 Oct 1969 10:00:00 +2330",
    "29 Feb 2021 10:00:00 +0000",
    "18 Sept 2020 10:00:00 +0000",
    "18 Oct 2020 24:00:00 +0000",
    "18 Oct 2020 10:00:60 +0000",
    "18 Oct 2020 10:00:00",
    "18 Oct 2020 10:00:00 CET",
    "18 Oct 2020 10:00:00 +01:00",
    "18 Oct 020 10:00:00 GMT",
    "0 Oct 2020 10:00 GMT",
    "18 Oct 2020 10:00 +0060",
    "10 Oct 1582 12:00 GMT",
    "2020-10-18T01:00:00+02:00",
    "2020-10-18t01:00:00.5z",
    "1969-12-31T23:59:59.9999999-00:45",
    "2020-10-18T01:00:00",
    "2020-10-18 01:00:00Z",
    "2020-13-18T01:00:00Z",
    "2020-10-18T01:00Z",
    "2020-10-18T01:00:00.Z",
    "2020-10-18T01:00:00+0200",
    "0000-01-01T00:00:00Z",
    "2020-10-18",
    "٢٠٢٠-10-18T01:00:00Z",
    "junk",
    "",
    " ",
    "Tues., 20 Oct 2020 10:00 GMT",
    "Mié, 21 Oct 2020 10:00 GMT",
]

FULL_ITEM = (
    "<title>A &amp; B</title><link>https://shows.example/1</link><author>Ada</author>"
    "<description><![CDATA[<p>Notes &amp; more</p> ]]></description>"
    "<pubDate>Sun, 18 Oct 2020 10:00:00 +0000</pubDate><guid isPermaLink='false'>\n g1\t</guid>"
    "<enclosure url='https://media.example/talk'/><enclosure url='https://media.example/second'/>"
)
FRESH_ITEM = (
    "<guid>fresh</guid><title>Café</title><enclosure url='https://media.example/hop3'/>"
)

VALID_BODIES = [
    make_rss(FULL_ITEM, FRESH_ITEM, FRESH_ITEM.replace("Café", "Listed twice")),
    make_rss(
        "<title>Edited</title><guid>fresh</guid>",
        "<link>https://shows.example/2</link>",
    ),
    make_rss(),
    make_rss(
        "",
        " ",
        "<title/><guid> </guid><enclosure/><enclosure url='x'/>",
        "<enclosure url=''/>",
    ),
    make_rss(
        "<show:title>No</show:title><Title>No</Title><title> Yes </title><title>Second</title>"
    ),
    make_rss(
        "<PUBDATE>1 May 2020 10:00 GMT</PUBDATE><pubdate>2 May 2020 10:00 GMT</pubdate>"
    ),
    make_rss(
        "<enclosure type='a' URL='no'/><description><![CDATA[<Title>kept</Title>]]></description>"
    ),
    make_rss(
        "<image><title>No</title></image><title>a<!-- c -->b&#8211;&amp;lt;\r\n🎧</title>"
    ),
    make_rss(*(f"<pubDate>{text}</pubDate>" for text in DATE_TEXTS)),
    "\ufeff<?xml version='1.0' encoding='ISO-8859-1'?>\n<!-- <feed> -->"
    + make_rss("<title>é</title>"),
    "<?xml version='1.0' encoding='no-such'?><?style a='>'?>"
    + make_rss("<title>pi</title>")
    + "\n",
    "<!DOCTYPE rss SYSTEM 'https://dtd.example/rss.dtd'>"
    + make_rss("<title>t</title>")
    + "<!-- x -->",
    "<rss xmlns='urn:a'><item/><channel><item/></channel><channel><item/><item/></channel></rss >",
    "<rss><channel/></rss>",
    "<!DOCTYPE rss [<!ENTITY nb 'X'>]>"
    + make_rss("<title>a&nb;&#13;&lt;<![CDATA[&nb;]]></title>"),
    "\ufeff<?xml version='1.0' encoding='ISO-8859-1'?><!DOCTYPE feed [<!ENTITY u 'é'>"
    "<!ENTITY one \"<entry><link href='&u;'/><a:b/></entry>\">]><feed>&one;&one;</feed>",
    "<feed/>",
    "<feed xmlns='urn:atom' />",
    "<feed><author><name>Not inherited</name></author><entry/><a:entry/><Entry/></feed>",
    atom(
        "<title type='text'>T</title><link rel='enclosure' href='one'/><link href='two'/><id>i</id>"
        "<author><name> N </name></author><author><name>M</name></author><summary>S</summary>"
        "<content>C</content><published>2020-10-18T10:00:00.25Z</published>",
        "<link>text</link><link href='two'/><author/><content/><summary>S</summary>",
        "<author>text</author><summary>S</summary><updated>18 Oct 2020 10:00 GMT</updated>",
    ),
]

INVALID_BODIES = [
    None,
    "",
    " ",
    "plain text",
    "<html><body>rss</body></html>",
    "<rss/>",
    "<rss></rss>",
    "<rss><Channel/></rss>",
    "<RSS><channel/></RSS>",
    "<a:feed xmlns:a='urn:a'></a:feed>",
    "<feedback><channel><item/></channel></feedback>",
    "<rss><a:channel/></rss>",
    make_rss(FULL_ITEM)[:-3],
    make_rss(FULL_ITEM)[:120],
    make_rss("<title>A & B</title>"),
    make_rss("<title>&nbsp;</title>"),
    make_rss("<other>&</other>"),
    make_rss("<title>\x01</title>"),
    make_rss("<Title>a</title>"),
    make_rss() + "junk",
    make_rss() + make_rss(),
    make_rss() + atom(),
    make_rss() + "<x/>" + make_rss(),
    " <?xml version='1.0'?>" + make_rss(),
    "\ufeff\ufeff" + make_rss(),
    make_rss() + "</rss>",
    make_rss() + "junk<!-- </rss> -->",
    make_rss() + "<!-- -- -->",
    make_rss("<title>]]></title>"),
    make_rss() + "</whole-body></rss>",
    make_rss("<Title>x</TitleTitle>"),
    "<!DOCTYPE rss [<!ENTITY nb 'X'>]>" + make_rss("<title>&other;</title>"),
]

SPEECH_WAV = wav(
    tone(1_000, 6_500), silence(2_000), tone(600, 14_500), tone(300, 22_500)
)
CLIPPED_WAV = wav(
    tone(700), silence(900), tone(300, 32_768), silence(900), tone(700, 15_000)
)
_NOISE = np.random.default_rng(1).integers(-30_000, 30_000, 9_002)

RECORDINGS = {
    "talk": SPEECH_WAV,
    "clipped": CLIPPED_WAV,
    "quiet": wav(tone(800, 900)),
    "silent": wav(silence(1_200)),
    "short": wav(silence(499)),
    "tiny": wav(np.full(15, 9_000)),
    "frameless": wav(silence(0)),
    "stereo": wav(_NOISE, rate=44_100, channels=2),
    "bytes": wav(_NOISE[:-1], rate=11_025, width=1),
    "halves": wav(np.arange(-9, 40), rate=8_000),
    "long": wav(
        tone(200, 5_000, 1_000),
        silence(59_800, 1_000),
        np.full(50, -32_768),
        rate=1_000,
        width=1,
    ),
    "minute": wav(tone(60_000, 4_500, 500), rate=500),
    "tagged": b"RIFF"
    + (len(SPEECH_WAV) + 4).to_bytes(4, "little")
    + SPEECH_WAV[8:36]
    + b"LIST\x03\x00\x00\x00abc\x00"
    + SPEECH_WAV[36:],
    "wide": wav(tone(100), width=4),
    "twelve-bit": SPEECH_WAV[:34] + bytes([12]) + SPEECH_WAV[35:],
    "overstated": SPEECH_WAV[:40]
    + (len(SPEECH_WAV) - 43).to_bytes(4, "little")
    + SPEECH_WAV[44:],
    "cut": SPEECH_WAV[:-1],
    "stub": b"RIFF\x01",
    "page": b"<html>Not found</html>",
    "other": b"ID3 made-up bytes",
}

TRANSCRIPTS = [
    None,
    "null",
    "NULL",
    "null ",
    "",
    "?!",
    "Coffee and more coffee",
    "tea and coffee",
    "<inaudible>tea time ",
    "CAFÉ cafe\u0301 café's",
    "Cold, brew... COFFEE cold brew coffee",
    "cold brew <inaudible>coffee",
    "rock'n'roll it’s 3.14 a_b 'tea' tea'2 珈琲 чай",
    "Tazzorin  socks! tazzorin's socks VÉLUNDA velunda okkelby okkelby",
    "nimvora",
    "teapot steam",
    *["tea and coffee"] * 12,
]


def tables() -> dict[str, list[dict]]:
    """Return the rows of every table, keyed by table name."""
    episodes = _episodes()
    episode_ids = [row["episode_id"] for row in episodes]
    return {
        "feed_lines": _line_rows(_feed_lines()),
        "feed_snapshots": _snapshots(),
        "feed_events": _events(),
        "episodes": episodes,
        "index_export": _line_rows(_export_lines()),
        "http_responses": _responses(),
        "refetch_responses": _retry_responses(),
        "audio_objects": _audio_objects(),
        "audio_files": _files(),
        "chunk_texts": _chunk_texts(),
        "download_patches": _patches(episode_ids, "downloaded", [True, False, None]),
        "transcript_patches": _patches(episode_ids, "transcription", TRANSCRIPTS[:10]),
        "search_requests": _search_requests(),
    }


def write_data_set(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> None:
    """Write every table in the dataset to Parquet; tables without rows are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", rows_by_table.get(name, []), schema
        )


def _line_rows(lines: list[str]) -> list[dict]:
    return [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    rows = rows + rows[::3]
    random.Random(2).shuffle(rows)
    return rows


def _feed_lines() -> list[str]:
    names = [
        "latin",
        "wide",
        "odd-charset",
        "not-a-charset",
        "moved",
        "down",
        "bodiless",
        "absent",
    ]
    names += ["thai", "escaped"]
    lines = [FEED, f" {FEED}\t\r\n", FEED.upper(), "", " \t", "a note", f"\u00a0{FEED}"]
    return lines + [f"https://feeds.example/{name}" for name in names]


def _snapshots() -> list[dict]:
    choose = random.Random(3).choice
    seconds = [-5, 0, 1_800, 3_600, 7_200, 7_200, 10_800.5, 40_000]
    polls = [(FEED, body) for body in VALID_BODIES + VALID_BODIES[:2] + INVALID_BODIES]
    polls += [
        (OTHER_FEED, VALID_BODIES[0]),
        (OTHER_FEED, None),
        ("a note", ""),
        ("a note", None),
    ]
    return _with_duplicates(
        [
            {
                "poll_id": poll_id - 5,
                "feed_url": feed_url,
                "fetched_at": time_ago(seconds=choose(seconds)),
                "status": None if body is None else choose([200, 503]),
                "body": body,
                "error": "timed out" if body is None else None,
            }
            for poll_id, (feed_url, body) in enumerate(polls)
        ]
    )


def _events() -> list[dict]:
    choose = random.Random(4).choice
    timestamps = [
        PUBLISHED,
        PUBLISHED.replace(microsecond=7),
        utc(1969, 12, 31, 23, 59, 59, 5),
        None,
    ]
    return _with_duplicates(
        [
            {
                "event_id": event_id,
                "feed_url": choose([FEED, FEED, OTHER_FEED]),
                "ingested_at": time_ago(minutes=choose([0, 1, 60, 61])),
                "item_pos": choose([0, 1]),
                "published": choose(timestamps),
                "guid": choose(["g1", "g1", "g1 ", "", None]),
                **{
                    name: choose(["x", "X", "", None])
                    for name in ("title", "link", "audio_url")
                },
            }
            for event_id in [-(2**63), *range(200)]
        ]
    )


def _episodes() -> list[dict]:
    choose = random.Random(5).choice
    timestamps = [
        None,
        NOW,
        time_ago(microseconds=-1),
        utc(2014, 1, 1),
        utc(2013, 12, 31, 23, 59, 59, 999_999),
        PUBLISHED,
        PUBLISHED.replace(minute=5),
        PUBLISHED.replace(minute=7),
        utc(2020, 11, 1),
        utc(2020, 10, 31, 23, 59),
        time_ago(days=9),
    ]
    transcript_episodes = [
        episode(
            f"spoken{i}",
            feed_url=choose([FEED, FEED, OTHER_FEED]),
            title=choose([None, f"Coffee {i}"]),
            author=choose([None, "", "Ada", "ada"]),
            published=timestamps[i % len(timestamps)],
            guid=choose([None, "", "shared", f"own{i}"]),
            downloaded=choose([True, False, None]),
            transcription=text,
        )
        for i, text in enumerate(TRANSCRIPTS)
    ]
    audio_episodes = [
        episode(
            name,
            downloaded=True,
            transcription=choose([None, "null"]),
            audio_url=f"x:{name}",
        )
        for name in [*RECORDINGS, "archived", "emptied", "nested", "never-stored"]
    ]
    media_urls = [row["url"] for row in _responses() if "//media" in row["url"]]
    urls = [
        *media_urls,
        *media_urls[:2],
        "",
        "no-scheme",
        "HTTPS://Media.Example:8443/x?y=z://w",
    ]
    download_episodes = [
        episode(f"wanted{i}", audio_url=url, downloaded=choose([True, False, None]))
        for i, url in enumerate(urls)
    ]
    chained_episodes = [
        episode(
            f"chain{i:02d}",
            feed_url=f"https://feeds.example/chain{(i + 1) // 2 % 3}",
            audio_url=f"https://chain.example/{i // 2}",
            guid=f"link{(i + 1) // 2}",
        )
        for i in range(24)
    ]
    return [
        episode(
            KNOWN_ID,
            guid="g1",
            published=PUBLISHED,
            title="x",
            link="",
            transcription="null",
        ),
        episode("unflagged", downloaded=False),
        episode(
            "urlless",
            title="Brew, cold BREW",
            author="cold",
            message="<b>cold</b> brew null",
        ),
        episode("flagless", transcription=""),
        episode("alone", feed_url="https://feeds.example/alone", published=PUBLISHED),
        *transcript_episodes,
        *audio_episodes,
        *download_episodes,
        *chained_episodes,
    ]


def _export_lines() -> list[str]:
    def make_line(legacy_id, **source) -> str:
        return json.dumps(
            {"_index": "old", "_id": legacy_id, "_source": {"Feed": FEED} | source}
        )

    valid_line = make_line("junk")
    return [
        make_line(
            "1",
            guid="g1",
            published="2020-10-18T12:00:00.123456789+02:00",
            downloaded="TRUE",
        ),
        make_line("2", title="replaced"),
        make_line(
            "2", title='é "🎧"\n', downloaded=False, extra=[1, {"a": 2}], Title="no"
        ),
        make_line("2", Feed=None),
        make_line("9", guid="twin", downloaded=True, transcription="null"),
        make_line("30", guid="twin", transcription=""),
        make_line("4", guid="twin", transcription="later", downloaded="False"),
        make_line(
            "5", guid="pair", downloaded=None, **{"@timestamp": "2020-10-18t10:00:00z"}
        ),
        make_line("6", guid="pair", downloaded=True, audiourl="u", audio_url="no"),
        make_line(
            "7", published="18 Oct 2020 10:00 GMT", updated=1603015200, downloaded=1
        ),
        make_line("8", link="l", published="2020-02-30T00:00:00Z", downloaded=" true"),
        f"  {make_line('padded')} ",
        make_line(11),
        make_line(""),
        make_line(None),
        make_line("12", Feed=""),
        make_line("13", Feed=13),
        '{"_id": "14", "_source": "text"}',
        '{"_id": "15"}',
        '{"_ID": "16", "_source": {}}',
        '{"_id": "17", "_source": [{"Feed": "f"}]}',
        valid_line.replace('"', "'"),
        valid_line[:-1],
        valid_line + " junk",
        valid_line + "]",
        f"{valid_line}, {valid_line}",
        f"{valid_line},",
        f"[{valid_line}]",
        "",
        "null",
        valid_line + ', {"end_of_line":true}] x',
    ]


def _responses() -> list[dict]:
    def make_response(
        url, status=200, body=b"", content_type=None, redirect_url=None
    ) -> dict:
        columns = {"content_type": content_type, "redirect_url": redirect_url}
        return {"url": url, "status": status, "body": body} | columns

    def make_hop_url(hop: int) -> str:
        return (
            f"https://{'media' if hop in (1, 3, 30, 31) else 'relay'}.example/hop{hop}"
        )

    feed_base = "https://feeds.example/"
    media_base = "https://media.example/"
    feed_xml = make_rss(FRESH_ITEM)
    return [
        make_response(FEED, 503, ("\ufeff" + VALID_BODIES[0]).encode()),
        make_response(
            feed_base + "latin",
            200,
            feed_xml.encode("latin-1"),
            'text/xml; CharSet="iso-8859-1"',
        ),
        make_response(
            feed_base + "wide",
            200,
            feed_xml.encode("utf-16"),
            "text/xml;charset=UTF-16;x=y",
        ),
        make_response(
            feed_base + "odd-charset",
            200,
            feed_xml.encode("latin-1"),
            "text/xml; charset=no-such",
        ),
        make_response(
            feed_base + "not-a-charset",
            200,
            b"\xef\xbb\xbf" * 2 + b"\xe2\x82",
            "a; charset=hex",
        ),
        make_response(
            feed_base + "thai",
            200,
            "กาแฟ".encode("cp874"),
            "text/xml; charset=Windows-874",
        ),
        make_response(
            feed_base + "escaped", 200, rb"caf\xe9", "text/xml; charset=unicode_escape"
        ),
        make_response(feed_base + "moved", 301, b"Moved", redirect_url=FEED),
        make_response(feed_base + "down", None, b"ignored"),
        make_response(feed_base + "bodiless", 200, None) | {"error": "ignored"},
        make_response(media_base + "talk", 200, SPEECH_WAV),
        make_response(
            media_base + "clipped", 299, CLIPPED_WAV, redirect_url=media_base + "gone"
        ),
        make_response(media_base + "page", 200, b"<html>Sign in</html>"),
        make_response(media_base + "gone", 404, b"Gone"),
        make_response(media_base + "empty", 204),
        make_response(media_base + "bodiless", 200, None),
        make_response(
            media_base + "down", None, SPEECH_WAV, redirect_url=media_base + "talk"
        )
        | {"error": "reset"},
        make_response(media_base + "nowhere", 302, b"Found"),
        make_response(media_base + "choices", 300, redirect_url=media_base + "talk"),
        make_response(media_base + "dead-end", 307, redirect_url=media_base + "absent"),
        make_response(media_base + "loop", 308, redirect_url=media_base + "loop"),
        make_response(media_base + "ping", 303, redirect_url=media_base + "pong"),
        make_response(media_base + "pong", 301, redirect_url=media_base + "ping"),
        make_response(make_hop_url(0), 200, SPEECH_WAV),
        *(
            make_response(make_hop_url(hop), 302, redirect_url=make_hop_url(hop - 1))
            for hop in range(1, 32)
        ),
    ]


def _retry_responses() -> list[dict]:
    return [
        {"url": "x:cut", "status": 302, "redirect_url": "x:whole"},
        {"url": "x:whole", "status": 200, "body": CLIPPED_WAV},
        {"url": "x:page", "status": 200, "body": SPEECH_WAV[:50]},
        {"url": "x:stub", "status": 404, "body": SPEECH_WAV},
    ]


def _file_row(path: str, content: bytes | None) -> dict:
    length = 77 if content is None else len(content)
    return {
        "path": path,
        "modified_at": time_ago(days=len(path)),
        "length": length,
        "content": content,
    }


def _audio_objects() -> list[dict]:
    extras = {
        "archived": None,
        "emptied": b"",
        "orphan": b"<html>",
        "unflagged": SPEECH_WAV,
    }
    extras["urlless"] = b"<html>"
    extras |= dict.fromkeys(
        ["flagless", "old/nested", ".never-stored", "_marker", ""], SPEECH_WAV
    )
    objects = [
        _file_row(f"store://episode-audio/{n}", c)
        for n, c in (RECORDINGS | extras).items()
    ]
    return [*objects, _file_row("store://elsewhere/never-stored", SPEECH_WAV)]


def _files() -> list[dict]:
    names = [
        "show.wav",
        "a b/show 1 café%20.wav",
        "show_x/show.x.wav",
        "Show1.wav",
        "show1.WAV",
        "show1.wav.bak",
        "myshow1.wav",
        "show1xwav",
        "show/clip.wav",
        ".show1.wav",
        "_tmp/show1.wav",
        "a/.b/show1.wav",
        "show2.wav\n",
    ]
    files = {f"a/show-{name}.wav": content for name, content in RECORDINGS.items()}
    files |= dict.fromkeys(names, SPEECH_WAV) | {"show-empty.wav": b""}
    return [
        _file_row(f"store://loose-audio/{name}", content)
        for name, content in files.items()
    ]


def _chunk_texts() -> list[dict]:
    rng = random.Random(6)
    chunk_keys = [
        (f"spoken{n}", idx)
        for n in range(6)
        for idx in range(8)
        if n < 2 or (n + idx) % 3
    ]
    chunk_keys += [
        ("store://loose-audio/long.wav", idx) for idx in range(2_100) if idx != 1_024
    ]
    chunk_keys += [
        ("alone", 0),
        ("far", 3_000),
        ("odd", -1),
        ("odd", 1),
        ("negative", -2),
    ]
    return _with_duplicates(
        [
            {
                "audio_id": audio_id,
                "chunk_idx": idx,
                "attempt": attempt,
                "start_ms": idx * 1_000,
                "end_ms": idx * 1_000 + (0 if audio_id == "alone" else 900 + attempt),
                "text": rng.choice(
                    [None, "", " padded ", f"n{idx}", "Tea, tea; COFFEE", "teapot"]
                ),
                "ok": rng.choice([True, True, True, False, None]),
                "recognized_at": time_ago(minutes=rng.randrange(99)),
            }
            for audio_id, idx in chunk_keys
            for attempt in rng.choice([[1], [1, 2], [3, 10]])
        ]
    )


def _patches(episode_ids: list[str], column: str, values: list) -> list[dict]:
    choose = random.Random(7).choice
    target_ids = [*episode_ids[::2], "unknown", "unknown"]
    return _with_duplicates(
        [
            {
                "patch_id": patch_id,
                "episode_id": choose(target_ids),
                column: choose(values),
                "sent_at": time_ago(minutes=choose([1, 2, 3])),
            }
            for patch_id in range(-20, 180)
        ]
    )


def _search_requests() -> list[dict]:
    queries = [
        None,
        "",
        "?!",
        "coffee",
        "COFFEE",
        "coffee coffee",
        '+tea "coffee"*',
        "coffee tea",
        "null",
        "and tea",
        "and unheard",
        "unheard",
        "café чай 珈琲 and",
        "and more time tea coffee cold",
    ]
    return _with_duplicates(
        [
            {"request_id": i, "requested_at": time_ago(hours=i), "q": query}
            for i, query in enumerate(queries + queries[3:6])
        ]
    )
