"""Test streaming jobs that crash after writing a batch, restart, and then process new files."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from talkdex import schemas
from talkdex.functions.recognizers import LevelRecognizer
from talkdex.operators.postings import compute_term_totals
from talkdex.plans.transcribe import Transcriber, file_transcript_table
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import SearchIndex
from talkdex.streaming import ingest, transcripts, updates
from talkdex.streaming.inputs import (
    replay_table,
    read_parquet_stream,
    read_recordings_stream,
)
from talkdex.streaming.running import Schedule, await_streams
from tests.support import (
    FEED,
    CallCounter,
    time_ago,
    collect_as_map,
    make_catalog,
    episode,
    make_df,
    write_parquet,
    patch,
    collect_rows,
    make_rss,
    stop,
    tone,
    wav,
    write_files,
)


class CrashBeforeCommitSchedule(Schedule):
    """Schedule that fails after a micro-batch is written but before it is committed."""

    def for_each_batch(self, stream, name, save):
        return super().for_each_batch(
            stream, name, lambda batch_df: stop(save(batch_df))
        )


def run_with_crash(start_query, base_dir: Path) -> None:
    with pytest.raises(StreamingQueryException, match="Stopped"):
        await_streams(
            start_query(CrashBeforeCommitSchedule(str(base_dir / "progress")))
        )
    run(start_query, base_dir)


def run(start_query, base_dir: Path) -> None:
    await_streams(start_query(Schedule(str(base_dir / "progress"))))


def make_poll(poll_id: int, *titles: str) -> dict:
    body = make_rss(
        *(f"<guid>{title[0]}</guid><title>{title}</title>" for title in titles)
    )
    return dict(
        poll_id=poll_id,
        feed_url=FEED,
        fetched_at=time_ago(days=poll_id * 99),
        body=body,
    )


def test_items_are_emitted_once_across_restarts(spark, tmp_path):
    def start_query(schedule):
        polls = read_parquet_stream(spark, str(tmp_path / "in"), schemas.SNAPSHOTS)
        return ingest.write_item_events(polls, str(tmp_path / "out"), schedule)

    for poll_id in (1, 2):
        write_parquet(
            tmp_path / "in" / f"day{poll_id}" / "a.parquet",
            [make_poll(poll_id, "a")],
            schemas.SNAPSHOTS,
        )
        run(start_query, tmp_path)
    assert collect_as_map(
        spark.read.parquet(str(tmp_path / "out")), "poll_id", "title"
    ) == {1: "a", 2: "a"}


def test_console_sink_prints_all_events_untruncated_including_duplicates(
    spark, tmp_path
):
    long_title = "b" * 99
    write_parquet(
        tmp_path / "in" / "1.parquet",
        [make_poll(1, "a first", long_title)] * 15,
        schemas.SNAPSHOTS,
    )
    polls = read_parquet_stream(spark, str(tmp_path / "in"), schemas.SNAPSHOTS)
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    console.setOutDirect(spark._jvm.java.io.PrintStream(str(tmp_path / "screen.txt")))
    try:
        run(lambda schedule: ingest.print_item_events(polls, schedule), tmp_path)
    finally:
        console.setOutDirect(original_stdout)
    output = (tmp_path / "screen.txt").read_text()
    assert output.count("a first") == output.count(long_title) == 15


def test_replayed_batch_does_not_duplicate_episodes(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))

    def start_query(schedule):
        polls = read_parquet_stream(spark, str(tmp_path / "in"), schemas.SNAPSHOTS)
        return ingest.add_new_episodes(polls, catalog, schedule)

    write_parquet(
        tmp_path / "in" / "1.parquet", [make_poll(1, "a first")], schemas.SNAPSHOTS
    )
    run_with_crash(start_query, tmp_path)
    write_parquet(
        tmp_path / "in" / "2.parquet",
        [make_poll(2, "a edited", "b late")],
        schemas.SNAPSHOTS,
    )
    run(start_query, tmp_path)
    assert collect_as_map(catalog.read(), "guid", "title") == {
        "a": "a first",
        "b": "b late",
    }


def test_hourly_counts_recover_from_crash_without_double_counting(spark, tmp_path):
    counts_table = ingest.hourly_count_table(spark, str(tmp_path / "counts"))

    def start_query(schedule):
        events = read_parquet_stream(spark, str(tmp_path / "in"), schemas.FEED_EVENTS)
        known_episodes = make_df(spark, [episode("other")], schemas.EPISODES)
        return ingest.write_hourly_counts(
            events, known_episodes, counts_table, schedule
        )

    def make_event(event_id: int, days_ago: int) -> dict:
        return {
            "event_id": event_id,
            "feed_url": FEED,
            "ingested_at": time_ago(days=days_ago),
            "guid": "g",
        }

    write_parquet(
        tmp_path / "in" / "1.parquet",
        [make_event(1, 900), make_event(2, 0)],
        schemas.FEED_EVENTS,
    )
    run_with_crash(start_query, tmp_path)
    write_parquet(
        tmp_path / "in" / "2.parquet",
        [make_event(1, 900), make_event(3, 900)],
        schemas.FEED_EVENTS,
    )
    run(start_query, tmp_path)
    counts_df = ingest.read_hourly_counts(counts_table)
    assert collect_as_map(counts_df, "hour_start", "n_events") == {
        time_ago(days=900): 2,
        time_ago(days=0): 1,
    }
    assert set(collect_as_map(counts_df, "hour_start", "n_unknown").values()) == {1}


def test_transcript_assembly_retains_earlier_chunks_after_crash(spark, tmp_path):
    table = transcripts.live_transcript_table(spark, str(tmp_path / "transcripts"))

    def start_query(schedule):
        chunk_texts = read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.CHUNK_TEXTS
        )
        return transcripts.assemble_transcripts(chunk_texts, table, schedule)

    def make_chunk(chunk_idx: int, attempt: int, text: str | None) -> dict:
        return dict(
            audio_id="a", chunk_idx=chunk_idx, attempt=attempt, text=text, ok=True
        )

    def read_transcripts() -> dict:
        return collect_as_map(
            transcripts.read_live_transcripts(table), "transcription", "gapless"
        )

    write_parquet(
        tmp_path / "in" / "1.parquet",
        [make_chunk(0, 2, "a"), make_chunk(2, 1, None)],
        schemas.CHUNK_TEXTS,
    )
    run_with_crash(start_query, tmp_path)
    assert read_transcripts() == {"a <inaudible>": False}
    late_chunks = [
        make_chunk(0, 1, "stale"),
        make_chunk(1, 1, "b"),
        make_chunk(2, 2, "c"),
    ]
    write_parquet(tmp_path / "in" / "2.parquet", late_chunks, schemas.CHUNK_TEXTS)
    run(start_query, tmp_path)
    assert read_transcripts() == {"a b c ": True}


def test_index_reflects_latest_transcript_after_crash(spark, tmp_path):
    catalog = make_catalog(
        spark, tmp_path, episode("a", transcription="original"), episode("b")
    )
    index = SearchIndex(spark, str(tmp_path / "index"))

    def start_query(schedule):
        patches = read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.TRANSCRIPT_PATCHES
        )
        return updates.sync_search_index(patches, catalog, index, schedule)

    initial_patches = [patch(1, "a", 5, transcription="newest words")]
    write_parquet(
        tmp_path / "in" / "1.parquet", initial_patches, schemas.TRANSCRIPT_PATCHES
    )
    run_with_crash(start_query, tmp_path)
    late_patches = [
        patch(2, "a", 9, transcription="stale"),
        patch(3, "b", 9, transcription="words"),
    ]
    write_parquet(
        tmp_path / "in" / "2.parquet", late_patches, schemas.TRANSCRIPT_PATCHES
    )
    run(start_query, tmp_path)
    assert collect_as_map(compute_term_totals(index.read()), "term", "total_tf") == {
        "newest": 1,
        "words": 2,
    }


def test_each_recording_is_transcribed_once_regardless_of_file_age(spark, tmp_path):
    recognizer_calls = CallCounter(tmp_path)
    output_path = str(tmp_path / "out")

    def recognize(chunk: bytes) -> str:
        recognizer_calls.add(text := LevelRecognizer()(chunk))
        return text

    def start_query(schedule):
        files = read_recordings_stream(spark, str(tmp_path / "in"), "show*.wav")
        transcriber = Transcriber(lambda: recognize)
        return transcripts.transcribe_new_files(
            files, output_path, transcriber, schedule
        )

    write_files(
        tmp_path / "in", {"show1.wav": wav(tone(99, 2_000)), "show-bad.wav": b"RIFF"}
    )
    run_with_crash(start_query, tmp_path)
    write_files(
        tmp_path / "in",
        dict.fromkeys(["é b/show 2.wav", "x.wav"], wav(tone(99, 4_000))),
    )
    os.utime(tmp_path / "in" / "é b" / "show 2.wav", (1e6, 1e6))
    run(start_query, tmp_path)
    saved_rows = collect_rows(
        file_transcript_table(spark, output_path).read().sort("path")
    )
    assert [row["transcription"] for row in saved_rows] == [None, "w1", "w2"]
    assert recognizer_calls.counts() == {"w1": 1, "w2": 1}


def test_patch_streams_stay_active_and_process_new_files(spark, tmp_path):
    catalog = make_catalog(spark, tmp_path, episode("a", title="kept"))
    streams = []
    for column, schema in schemas.PATCHES.items():
        (tmp_path / column).mkdir()
        streams.append(read_parquet_stream(spark, str(tmp_path / column), schema))
    schedule = Schedule(str(tmp_path / "progress"), every="200 milliseconds")
    queries = updates.apply_patches(*streams, catalog, schedule)
    try:
        for column, value in {"downloaded": True, "transcription": "said"}.items():
            patch_df = make_df(
                spark, [patch(1, "a", **{column: value})], schemas.PATCHES[column]
            )
            patch_df.write.mode("append").parquet(str(tmp_path / column))
        deadline = time.monotonic() + 120
        is_patched = "downloaded AND transcription = 'said' AND title = 'kept'"
        while catalog.read().filter(is_patched).isEmpty():
            assert time.monotonic() < deadline
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_replay_table_emits_all_rows_in_multiple_batches(spark, tmp_path):
    table_path = write_parquet(
        tmp_path / "table.parquet", [{"id": n} for n in range(10)], "id BIGINT"
    )
    batches = []

    def collect_batch(batch_df):
        batches.append([row.id for row in batch_df.collect()])

    schedule = Schedule(str(tmp_path / "progress"))
    await_streams(
        schedule.for_each_batch(
            replay_table(spark, table_path, "id BIGINT"), "ids", collect_batch
        )
    )
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(10))
