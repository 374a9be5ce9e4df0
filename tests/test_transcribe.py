"""Tests for the transcription jobs and scheduled backlog processing, including restart recovery."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import regexp_extract, udf

from talkdex import schemas
from talkdex.functions.recognizers import LevelRecognizer
from talkdex.plans import service, transcribe, updates
from talkdex.plans.transcribe import Transcriber
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import list_folder, read_recordings
from talkdex.sources.store import AudioStore
from tests.support import (
    Stopped,
    CallCounter,
    collect_as_map,
    make_stub_web_client,
    make_catalog,
    episode,
    make_df,
    make_parquet_audio_objects,
    collect_rows,
    tone,
    wav,
    write_files,
)

# WAV recordings keyed by the word that the stub recognizer returns for each.
WORD_RECORDINGS = {f"w{level}": wav(tone(200, level * 2_000)) for level in range(1, 7)}
TRANSCRIPTS = {name: f"{name} " for name in WORD_RECORDINGS}


def make_counting_transcriber(recognizer_calls: CallCounter) -> Transcriber:
    def recognize(chunk: bytes) -> str:
        text = LevelRecognizer()(chunk)
        recognizer_calls.add(text)
        return text

    return Transcriber(lambda: recognize)


def fail_before_catalog_write(patcher: pytest.MonkeyPatch, write_number: int) -> None:
    """Raise ``Stopped`` just before catalog write ``write_number`` (1-based)."""
    original_patch, calls = Catalog.patch, []

    def failing_patch(catalog, column, patches, **options):
        calls.append(column)
        if len(calls) == write_number:
            raise Stopped
        return original_patch(catalog, column, patches, **options)

    patcher.setattr(Catalog, "patch", failing_patch)


def test_interrupted_backlog_resumes_without_reprocessing_batches(spark, tmp_path):
    catalog = make_catalog(
        spark, tmp_path, *(episode(name, downloaded=True) for name in WORD_RECORDINGS)
    )
    store = AudioStore(spark, write_files(tmp_path / "store", WORD_RECORDINGS))
    recognizer_calls = CallCounter(tmp_path)
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(Stopped):
        fail_before_catalog_write(patcher, 2)
        batch_bytes = 2 * len(WORD_RECORDINGS["w1"])
        transcribe.transcribe_backlog(
            catalog,
            store,
            make_counting_transcriber(recognizer_calls),
            batch_bytes=batch_bytes,
        )
    assert (
        0
        < catalog.read().dropna(subset="transcription").count()
        < len(recognizer_calls.counts())
    )

    transcribe.transcribe_backlog(
        catalog, store, make_counting_transcriber(recognizer_calls)
    )
    assert collect_as_map(catalog.read(), "episode_id", "transcription") == TRANSCRIPTS
    assert recognizer_calls.counts() == dict.fromkeys(WORD_RECORDINGS, 1)


@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_parquet_audio_is_scanned_once_regardless_of_batch_count(
    spark, tmp_path, batch_bytes
):
    scans = CallCounter(tmp_path)

    @udf("binary")
    def count_scan(name, content):
        scans.add(name)
        return content

    *table_audio_ids, file_audio_id = WORD_RECORDINGS
    audio_df = make_parquet_audio_objects(
        spark, tmp_path, {name: WORD_RECORDINGS[name] for name in table_audio_ids}
    )
    folder = write_files(
        tmp_path / "store", {file_audio_id: WORD_RECORDINGS[file_audio_id]}
    )
    store = AudioStore(
        spark, folder, audio_df.withColumn("content", count_scan("audio_id", "content"))
    )
    catalog = make_catalog(
        spark, tmp_path, *(episode(name, downloaded=True) for name in WORD_RECORDINGS)
    )
    transcriber = Transcriber(LevelRecognizer)
    transcribe.transcribe_backlog(catalog, store, transcriber, batch_bytes=batch_bytes)
    assert collect_as_map(catalog.read(), "episode_id", "transcription") == TRANSCRIPTS
    assert scans.counts() == dict.fromkeys(table_audio_ids, 1)


def test_audio_batch_staging_is_distributed_across_tasks(spark, tmp_path):
    audio_df = make_parquet_audio_objects(
        spark, tmp_path, {f"e{n}": WORD_RECORDINGS["w1"] for n in range(400)}
    )
    store = AudioStore(spark, str(tmp_path / "store"), audio_df)
    batches = list(store.read_in_batches(audio_df.select("audio_id"), 2))
    files = {file for batch in batches for file in batch.inputFiles()}
    partition_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    rows_per_task = [
        row["count"]
        for row in spark.read.parquet(*files).groupBy(partition_id).count().collect()
    ]
    assert (
        sum(rows_per_task) == sum(batch.count() for batch in batches) == 400
        and max(rows_per_task) < 130
    )


def test_process_backlogs_lists_store_once(spark, tmp_path, monkeypatch):
    list_folder_spy = Mock(wraps=list_folder)
    monkeypatch.setattr("talkdex.sources.store.list_folder", list_folder_spy)
    catalog = make_catalog(
        spark, tmp_path, episode("w1"), episode("w2", audio_url="x://w2")
    )
    store = AudioStore(
        spark, write_files(tmp_path / "store", {"w1": WORD_RECORDINGS["w1"]})
    )
    web_client = make_stub_web_client(
        {"x://w2": WORD_RECORDINGS["w2"]}, CallCounter(tmp_path)
    )
    service.process_backlogs(catalog, store, web_client, Transcriber(LevelRecognizer))
    assert collect_as_map(catalog.read(), "episode_id", "transcription") == {
        "w1": "w1 ",
        "w2": "w2 ",
    }
    assert list_folder_spy.call_count == 1


def test_reset_transcript_is_regenerated_as_second_attempt(spark, tmp_path):
    catalog = make_catalog(spark, tmp_path, episode("w1", downloaded=True))
    store = AudioStore(spark, write_files(tmp_path / "store", WORD_RECORDINGS))
    transcribe.transcribe_backlog(catalog, store, Transcriber(LevelRecognizer))
    write_files(tmp_path / "store", {"w1": WORD_RECORDINGS["w5"]})
    reset_df = make_df(spark, [episode("w1", transcription="null")], schemas.EPISODES)
    updates.update_catalog_column(catalog, "transcription", reset_df)
    transcribe.transcribe_backlog(catalog, store, Transcriber(LevelRecognizer))
    assert collect_as_map(catalog.read(), "episode_id", "transcription") == {
        "w1": "w5 "
    }
    assert collect_as_map(
        transcribe.read_logged_chunk_texts(catalog), "attempt", "text"
    ) == {1: "w1", 2: "w5"}


def test_recognizer_init_error_fails_job_and_leaves_transcription_null(spark, tmp_path):
    def failing_recognizer_factory():
        raise FileNotFoundError("no such model")

    catalog = make_catalog(spark, tmp_path, episode("w1", downloaded=True))
    store = AudioStore(spark, write_files(tmp_path / "store", WORD_RECORDINGS))
    with pytest.raises(Exception, match="no such model"):
        transcribe.transcribe_backlog(
            catalog, store, Transcriber(failing_recognizer_factory)
        )
    assert collect_as_map(catalog.read(), "episode_id", "transcription") == {"w1": None}


@pytest.mark.parametrize("stopped_write", [1, 2, 3])
def test_process_backlogs_resumes_from_any_stage_without_reprocessing(
    spark, tmp_path, stopped_write
):
    catalog = make_catalog(
        spark, tmp_path, *(episode(n, audio_url=f"x://{n}") for n in WORD_RECORDINGS)
    )
    store = AudioStore(spark, str(tmp_path / "store"))
    calls = CallCounter(tmp_path)
    web_client = make_stub_web_client(
        {f"x://{name}": content for name, content in WORD_RECORDINGS.items()}, calls
    )
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(Stopped):
        fail_before_catalog_write(patcher, stopped_write)
        service.process_backlogs(
            catalog, store, web_client, make_counting_transcriber(calls)
        )
    service.process_backlogs(
        catalog, store, web_client, make_counting_transcriber(calls)
    )
    assert (
        collect_as_map(
            catalog.read().filter("downloaded"), "episode_id", "transcription"
        )
        == TRANSCRIPTS
    )
    assert list(calls.counts().values()) == [1] * 2 * len(WORD_RECORDINGS)


def test_transcribe_files_requires_resume_or_replace_when_output_exists(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "in",
        {"a/show1.wav": WORD_RECORDINGS["w1"], "show2.wav": b"RIFFjunk"},
    )
    output_path = str(tmp_path / "out")
    recognizer_calls = CallCounter(tmp_path)

    def run(**options) -> dict:
        recordings_df = read_recordings(spark, folder, "show*.wav")
        return transcribe.transcribe_files(
            recordings_df,
            output_path,
            make_counting_transcriber(recognizer_calls),
            **options,
        ).totals()

    assert run() == {
        "stage": "transcribe_files",
        "attempted": 2,
        "succeeded": 1,
        "failed": 1,
    }
    with pytest.raises(FileExistsError):
        run()
    write_files(tmp_path / "in", {"show3.wav": WORD_RECORDINGS["w3"]})
    assert run(mode="resume")["attempted"] == 1 and recognizer_calls.counts() == {
        "w1": 1,
        "w3": 1,
    }
    assert run(mode="replace")["attempted"] == 3
    saved_rows = collect_rows(
        transcribe.file_transcript_table(spark, output_path).read().sort("path")
    )
    assert [(row["transcription"], bool(row["error"])) for row in saved_rows] == [
        ("w1", False),
        (None, True),
        ("w3", False),
    ]
