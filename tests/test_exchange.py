"""Tests for JSON document import and export using real files."""

from __future__ import annotations

import json

from talkdex.plans import exchange
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_lines
from talkdex.sources.tables import CompactingTable
from tests.support import FEED, collect_as_map, make_catalog, episode, write_files


def make_export_line(old_id: str, **source) -> str:
    return json.dumps({"_id": old_id, "_source": {"Feed": FEED} | source})


def test_scan_export_keeps_last_record_per_id_and_quarantines_invalid_lines(
    spark, tmp_path
):
    newer_lines = [
        make_export_line("1", title=f"version {number}") for number in range(12)
    ]
    files = {
        "a.json": make_export_line("1", title="oldest"),
        "b.json": "\n".join([*newer_lines, "{cut", "{}"]),
    }
    folder = write_files(
        tmp_path / "export", {name: text.encode() for name, text in files.items()}
    )
    scanned_df = exchange.scan_export(
        read_lines(spark, folder), str(tmp_path / "rejects")
    )
    assert collect_as_map(scanned_df, "old_id", "title") == {"1": "version 11"}
    rejected_df = CompactingTable(
        spark, str(tmp_path / "rejects"), exchange.REJECTED_LINES_SCHEMA
    ).read()
    reasons = collect_as_map(rejected_df, "line", "reason")
    assert reasons == {"{cut": "not a complete JSON object", "{}": "no _id"}


def test_import_is_idempotent(spark, tmp_path):
    (tmp_path / "old.json").write_text(
        make_export_line("1", guid="g", transcription="kept")
    )
    catalog = Catalog(spark, str(tmp_path / "new"))
    lines_df = read_lines(spark, str(tmp_path / "old.json"))
    actions = [
        collect_as_map(exchange.import_export(lines_df, catalog), "old_id", "action")
        for _ in range(2)
    ]
    assert actions == [{"1": "inserted"}, {"1": "exists"}]
    assert collect_as_map(catalog.read(), "guid", "transcription") == {"g": "kept"}


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    episodes_df = make_catalog(spark, tmp_path, *map(episode, "abcdefgh")).read()
    existing_files = {
        "_notes.txt": b"kept",
        "episodes-00007.json": make_export_line("gone").encode(),
    }
    folder = write_files(tmp_path / "export", existing_files)
    for episode_ids in ("abcdefgh", "abcdefgh", "b"):
        exchange.export_documents(
            episodes_df.filter(episodes_df.episode_id.isin(*episode_ids)), folder
        )
        lines = spark.read.text(folder).collect()
        assert sorted(json.loads(row.value)["_id"] for row in lines) == list(
            episode_ids
        )
    assert (tmp_path / "export" / "_notes.txt").read_bytes() == b"kept"
