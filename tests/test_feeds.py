"""Tests for feed parsing, using hand-written cases and corrupted input, and for polling jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from talkdex import schemas
from talkdex.functions import charsets
from talkdex.functions.episodes import episode_id
from talkdex.functions.times import parse_feed_date
from talkdex.operators import feeds, keyed
from talkdex.plans import ingest
from talkdex.queries.dataset import NOW
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_parquet_recursive, read_lines
from tests import awkward
from tests.naive import feeds as naive
from tests.support import (
    FEED,
    Stopped,
    CallCounter,
    time_ago,
    assert_same_rows,
    collect_as_map,
    make_stub_web_client,
    make_df,
    collect_rows,
    make_rss,
    stop,
    utc,
)


def make_polls(*bodies: str) -> list[dict]:
    return [
        {"poll_id": poll_id, "feed_url": FEED, "fetched_at": NOW, "body": body}
        for poll_id, body in enumerate(bodies)
    ]


def corrupt_text(text: str, fragments: list[str], rng: random.Random) -> str:
    """Insert a random fragment at a random position, sometimes deleting a few characters there."""
    random_pos = rng.randrange(len(text) + 1)
    tag_end_pos = text.find(">", rng.randrange(len(text) + 1)) + 1
    pos = rng.choice([random_pos, tag_end_pos])
    return (
        text[:pos] + rng.choice(fragments) + text[pos + rng.choice([0, 0, 0, 1, 4]) :]
    )


def test_dates_are_parsed_with_fixed_utc_offsets(spark):
    expected = {
        "Sun, 18 Oct 2020 10:00:00 +0000": utc(2020, 10, 18, 10),
        "Sun, 4 Oct 2020 10:00:00 GMT": utc(2020, 10, 4, 10),
        "18 Oct 2020 10:00 -0700": utc(2020, 10, 18, 17),
        "Wed, 01 Jul 2020 10:00:00 PST": utc(2020, 7, 1, 18),
        "1 march 49 00:00 -0030 (comment)": utc(2049, 3, 1, 0, 30),
        "2020-10-18T01:00:00.1234567+02:00": utc(2020, 10, 17, 23, 0, 0, 123_456),
        "31 Feb 2020 10:00:00 +0000": None,
        "junk": None,
    }
    df = make_df(spark, [{"text": text} for text in expected], "text STRING")
    assert (
        collect_as_map(
            df.withColumn("parsed", parse_feed_date("text")), "text", "parsed"
        )
        == expected
    )


def test_corrupted_date_parsing_matches_naive_implementation(spark):
    rng = random.Random(1)
    fragments = ["", " ", "0", "3", "9", ":", "-", "+", ",", ".", "Z", "(x)", "é", "\n"]
    texts = {
        corrupt_text(rng.choice(awkward.DATE_TEXTS), fragments, rng)
        for _ in range(4_000)
    }
    df = make_df(spark, [{"text": text} for text in texts], "text STRING")
    parsed_df = df.withColumn("parsed", parse_feed_date("text"))
    assert_same_rows(
        parsed_df, [{"text": text, "parsed": naive.parse_date(text)} for text in texts]
    )


def test_extracts_all_item_fields(spark):
    items_df = feeds.extract_feed_items(
        make_df(spark, make_polls(make_rss(awkward.FULL_ITEM)), schemas.SNAPSHOTS)
    )
    (item,) = collect_rows(
        items_df.select(*schemas.ITEM_COLUMNS, episode_id().alias("episode_id"))
    )
    assert item == {
        "title": "A & B",
        "link": "https://shows.example/1",
        "author": "Ada",
        "published": utc(2020, 10, 18, 10),
        "updated": None,
        "message": "<p>Notes &amp; more</p> ",
        "description": "<p>Notes &amp; more</p> ",
        "audio_url": "https://media.example/talk",
        "guid": "g1",
        "episode_id": awkward.KNOWN_ID,
    }


def test_corrupted_body_parsing_matches_strict_parser(spark):
    rng = random.Random(2)
    fragments = [
        "",
        " ",
        "x",
        "X",
        "&",
        "&amp;",
        "&#0;",
        "<",
        ">",
        "/",
        "'",
        "]]>",
        "🎧",
        "\r",
        "<!-- c -->",
        "<![CDATA[<Link>]]>",
        "<?p i?>",
        "</item>",
        "</rss>",
        "</whole-body>",
    ]
    seed_bodies = [
        body
        for body in awkward.VALID_BODIES
        if "<?xml" not in body and "<!DOC" not in body
    ]
    polls = make_polls(
        *(corrupt_text(rng.choice(seed_bodies), fragments, rng) for _ in range(3_000))
    )
    snapshots_df = make_df(spark, polls, schemas.SNAPSHOTS)
    kinds = collect_as_map(feeds.classify_polls(snapshots_df), "poll_id", "kind")
    assert [
        p["body"]
        for p in polls
        if kinds[p["poll_id"]] != naive.parse_body(p["body"])[0]
    ] == []
    expected = [item for poll in polls for item in naive.extract_items(poll)]
    assert_same_rows(feeds.extract_feed_items(snapshots_df), expected)


def test_large_feed_is_not_truncated(spark):
    body = (
        make_rss(*[awkward.FULL_ITEM + "<Title>other</Title>"] * 20_000)
        + "<!-- cached -->"
    )
    classified_df = feeds.classify_polls(
        make_df(spark, make_polls(body), schemas.SNAPSHOTS)
    )
    assert collect_as_map(classified_df, "kind", "n_items") == {"rss": 20_000}


def test_malicious_xml_does_not_crash_or_hang_job(spark):
    # Synthetic attack payloads targeting the XML parser and the regexes used alongside it.
    n_repeats = 200_000
    nested_entities = "".join(
        f"<!ENTITY e{n + 1} '{f'&e{n};' * 9}'>" for n in range(12)
    )
    polls = make_polls(
        make_rss("<a>" * n_repeats),
        make_rss("<title>" * n_repeats),
        make_rss("<Title/>" + "<?" * n_repeats),
        make_rss("<link " + "a='1' " * n_repeats + "/>"),
        "<!DOCTYPE rss " + "[" * n_repeats,
        f"<!DOCTYPE rss [<!ENTITY e0 'ha'>{nested_entities}]>"
        + make_rss("<title>&e12;</title>"),
    )
    classified_df = feeds.classify_polls(make_df(spark, polls, schemas.SNAPSHOTS))
    assert list(collect_as_map(classified_df, "poll_id", "kind").values()) == [
        "invalid"
    ] * len(polls)


def test_external_entities_cannot_read_executor_files(spark, tmp_path):
    (tmp_path / "private").write_text("made-up private text")
    doctype = f"<!DOCTYPE rss [<!ENTITY x SYSTEM '{(tmp_path / 'private').as_uri()}'>]>"
    snapshots_df = make_df(
        spark, make_polls(doctype + make_rss("<title>&x;</title>")), schemas.SNAPSHOTS
    )
    assert "private text" not in str(
        collect_rows(feeds.extract_feed_items(snapshots_df))
    )


@pytest.fixture
def feed_list(spark, tmp_path):
    path = tmp_path / "feeds.txt"
    path.write_bytes(f"{FEED}\r\n\n {FEED}\t\nhttps://feeds.example/gone".encode())
    return read_lines(spark, str(path))


def test_register_feeds_overwrites_existing_registry(feed_list, tmp_path):
    ingest.register_feeds(feed_list, str(tmp_path / "registry"))
    registry_df = ingest.register_feeds(
        feed_list, str(tmp_path / "registry"), interval_s=60
    )
    intervals = collect_as_map(registry_df, "feed_url", "interval_s")
    assert intervals == {FEED: 60, "https://feeds.example/gone": 60}


@pytest.fixture
def registry(feed_list):
    return feeds.registry(feed_list)


def test_poll_round_respects_per_feed_intervals(spark, feed_list, tmp_path):
    registry_path = str(tmp_path / "registry")
    folder = str(tmp_path / "polls")
    request_counter = CallCounter(tmp_path)
    ingest.register_feeds(
        feed_list, registry_path, own_intervals=[("gone$", 600), ("gone", 1)]
    )
    client = make_stub_web_client(
        {FEED: make_rss(awkward.FULL_ITEM).encode()}, request_counter
    )
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    reports = [
        ingest.poll_round(registry_path, client, folder, catalog, time_ago(minutes=n))
        for n in (10, 0, 0)
    ]
    polled = [
        collect_as_map(report_df.filter("polled"), "status", "n_new")
        for report_df in reports
    ]
    assert polled == [{200: 1, 404: 0}, {404: 0}, {}]
    assert request_counter.counts() == {FEED: 1, "https://feeds.example/gone": 2}
    with pytest.raises(FileNotFoundError):
        ingest.poll_round(str(tmp_path / "typo"), client, folder, catalog, NOW)


def test_only_uncommon_charsets_fall_back_to_python(spark, tmp_path, monkeypatch):
    decode_counter = CallCounter(tmp_path)
    monkeypatch.setattr(
        charsets, "_decode", lambda body, name: body and decode_counter.add(name)
    )
    rows = [
        {"body": b"\xe9", "name": name}
        for name in (None, "", "UTF-8", "ISO-8859-1", "KOI8-R")
    ]
    bodies_df = make_df(spark, rows, "body BINARY, name STRING")
    bodies_df.select(charsets.decode_body(bodies_df.body, bodies_df.name)).collect()
    assert decode_counter.counts() == {"koi8-r": 1}


def test_polling_twice_saves_every_response_but_inserts_once(spark, registry, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    folder = str(tmp_path / "snapshots")
    client = make_stub_web_client(
        {FEED: make_rss(awkward.FULL_ITEM).encode()}, CallCounter(tmp_path)
    )
    runs = [
        ingest.poll_feeds(registry, client, folder, catalog, now)
        for now in (time_ago(hours=1), NOW)
    ]
    assert [run[-1].totals()["succeeded"] for run in runs] == [1, 0]
    assert collect_as_map(catalog.read(), "episode_id", "ingested_at") == {
        awkward.KNOWN_ID: time_ago(hours=1)
    }
    assert (
        read_parquet_recursive(spark, folder, schemas.SNAPSHOTS)
        .select("poll_id")
        .distinct()
        .count()
        == 4
    )
    invalid_df = ingest.invalid_poll_table(
        spark, catalog.log_path("invalid_polls")
    ).read()
    assert (
        collect_rows(invalid_df.select("status", "reason"))
        == [{"status": 404, "reason": "not XML"}] * 2
    )


def test_restart_ingests_saved_polls_without_refetching(spark, registry, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    folder = str(tmp_path / "snapshots")
    request_counter = CallCounter(tmp_path)
    client = make_stub_web_client(
        {FEED: make_rss(awkward.FULL_ITEM).encode()}, request_counter
    )
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(Catalog, "insert_new", stop)
        ingest.poll_feeds(
            registry, client, folder, catalog, time_ago(minutes=5), only_due=True
        )
    ingest.poll_feeds(registry, client, folder, catalog, NOW, only_due=True)
    assert (
        catalog.read().filter(col("ingested_at") == lit(time_ago(minutes=5))).count()
        == 1
    )
    assert set(request_counter.counts().values()) == {1}


def test_validation_saves_reason_for_each_invalid_poll(spark, tmp_path):
    polls = make_polls(make_rss(), None, "<html/>", make_rss()[:-1], "<rss></rss>")
    polls[1]["error"] = "timed out"
    ingest.validate_polls(make_df(spark, polls, schemas.SNAPSHOTS), str(tmp_path))
    invalid_df = ingest.invalid_poll_table(spark, str(tmp_path)).current()
    assert collect_as_map(invalid_df, "poll_id", "reason") == {
        1: "no body: timed out",
        2: "root element is neither rss nor feed",
        3: "malformed XML",
        4: "rss without a channel",
    }


@pytest.mark.parametrize("broadcast_limit", [keyed.BROADCAST_LIMIT_BYTES, -1])
def test_backfill_records_each_invalid_poll_once(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    catalog = Catalog(spark, str(tmp_path))
    polls = make_polls("<html/>", make_rss(), "<html/>", None, "") * 2
    validation_result, _ = ingest.ingest_snapshots(
        make_df(spark, polls, schemas.SNAPSHOTS), catalog
    )
    assert sorted(row.poll_id for row in validation_result.rows.collect()) == [
        0,
        2,
        3,
        4,
    ]
