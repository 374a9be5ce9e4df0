"""The command line, from a feed list in a text file to search results."""

from __future__ import annotations

import io
import json
import shlex
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from talkdex import cli, schemas
from talkdex.cli.answers import REPORTS
from talkdex.sources.http import HttpResponse
from tests import awkward
from tests.support import FEED, episode, write_parquet, patch, make_rss, write_files

FAKE_FETCHER_ARGS = "--fetcher tests.test_cli:made_up_fetcher"
JOB_OUTPUTS = {"file-transcripts", "live-transcripts", "hourly-counts"}
EXPECTED_EMPTY_OUTPUTS = {
    "transcription-backlog",
    "chunk-retries",
    "search-top-hits",
    "invalid-polls",
    "similar-shows",
}


def made_up_fetcher(status: int = 200):
    bodies = {FEED: make_rss(awkward.FULL_ITEM, awkward.FRESH_ITEM).encode()}
    bodies["https://media.example/talk"] = awkward.SPEECH_WAV
    return lambda url: HttpResponse(status, bodies[url])


class CliWorkspace:
    """A folder in which commands run. An argument ``@name`` stands for a path inside it."""

    def __init__(self, folder: Path):
        self.folder = folder
        (folder / "feeds.txt").write_text(f"{FEED}\n")

    def __call__(self, command: str) -> list[dict]:
        argv = [word.replace("@", f"{self.folder}/") for word in shlex.split(command)]
        with redirect_stdout(io.StringIO()) as output:
            cli.main(argv)
        return [json.loads(line) for line in output.getvalue().splitlines()]

    def successes(self, command: str) -> dict[str, int]:
        return {line["stage"]: line["succeeded"] for line in self(command)}


@pytest.fixture
def site(spark, tmp_path) -> CliWorkspace:
    return CliWorkspace(tmp_path)


RUN_COMMAND = (
    "run --feed-list @feeds.txt --snapshots @polls --catalog @catalog --store @audio "
    f"--index @index --recognizer levels {FAKE_FETCHER_ARGS} --now 2024-01-01 --query W7"
)


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory) -> CliWorkspace:
    """A site on which the whole service has run once."""
    site = CliWorkspace(tmp_path_factory.mktemp("served"))
    awkward.write_data_set(site.folder, awkward.tables())
    site(RUN_COMMAND)
    return site


def test_a_second_run_retries_only_the_failure_and_finds_the_same(served):
    *stages, hit = served(RUN_COMMAND)
    assert [(s["stage"], s["failed"]) for s in stages if s["attempted"]] == [
        ("download", 1)
    ]
    assert (hit["rank"], hit["episode_id"], hit["title"]) == (
        1,
        awkward.KNOWN_ID,
        "A & B",
    )
    assert served("search w7 --catalog @catalog") == [hit]


@pytest.mark.parametrize("how", ["any", "phrase", "moments"])
def test_other_ways_to_search(served, how):
    (match,) = served(f"search 'w7 w11' --catalog @catalog --how {how}")
    assert match["title"] == "A & B"
    assert served(f"search 'w7 w11' --catalog @catalog --how {how} --index @index") == [
        match
    ]


def test_metadata_is_searched_through_the_field_index(served):
    indexed = "--catalog @catalog --field-index @fields"
    assert served.successes(f"update-field-index {indexed}") == {"field_index": 2}
    (match,) = served(f"search 'CAFÉ w7' --how fields --fields title author {indexed}")
    assert (match["title"], match["field"]) == ("Café", "title")


def test_a_report_is_narrowed_to_a_span_a_feed_and_words(served):
    def n_shown(choices: str) -> int:
        return len(
            served(f"report episodes --catalog @catalog --now 2024-01-01 {choices}")
        )

    assert (
        n_shown(f"--start 2020-10-18 --end 2020-10-19 --feed {FEED} --saying 'tea W7'")
        == 1
    )
    assert not any(map(n_shown, ["--start 2020-10-19", "--feed other", "--saying tea"]))


def test_all_rows_are_printed_unless_fewer_are_asked_for(site, capsys):
    pending = [episode(str(number), downloaded=True) for number in range(150)]
    write_parquet(site.folder / "episodes.parquet", pending, schemas.EPISODES)
    site("adopt-episodes --catalog @catalog --episodes @episodes.parquet")
    assert len(site("report transcription-backlog --catalog @catalog")) == 150
    assert "more than" not in capsys.readouterr().err
    assert len(site("report transcription-backlog --catalog @catalog --rows 9")) == 9
    assert "more than these 9 rows" in capsys.readouterr().err


def test_polling_obeys_the_saved_intervals(site):
    site(
        "register-feeds --feed-list @feeds.txt --output @feeds --own-interval a.xml=60"
    )
    saved = f"--registry @feeds --snapshots @polls --catalog @catalog {FAKE_FETCHER_ARGS} --now 2024-01-01T00"
    polls = [
        site.successes(f"poll-feeds --only-due {saved}:{at}")
        for at in ("00", "00:59", "01")
    ]
    assert [poll["fetch"] for poll in polls] == [1, 0, 1]
    assert [feed["polled"] for feed in site(f"poll-round {saved}:01")] == [False]


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - JOB_OUTPUTS))
def test_every_report_runs_on_a_served_site(served, name):
    rows = served(
        f"report {name} --catalog @catalog --store @audio --index @index --feed-list @feeds.txt "
        "--snapshots @feed_snapshots.parquet --events @feed_events.parquet "
        "--transcripts @transcript_patches.parquet "
        f"--requests @search_requests.parquet --words w3 --now 2024-01-01 {FAKE_FETCHER_ARGS}"
    )
    assert bool(rows) != (name in EXPECTED_EMPTY_OUTPUTS)


def test_the_dashboard_range_ends_where_it_is_told_to(served, spark):
    served("report rollup --catalog @catalog --now 2028-02-29 --output @rollup")
    assert spark.read.parquet(str(served.folder / "rollup")).first().n_transcribed == 1
    assert served("report rollup --catalog @catalog --now 2020-10-18T11:59+02:00") == []


def test_mistakes_end_with_a_message(site):
    with pytest.raises(SystemExit, match="no catalog"):
        site("search tea --catalog @typo")
    with pytest.raises(SystemExit, match="--snapshots"):
        site("report poll-gaps")
    with pytest.raises(SystemExit):
        site("transcribe-backlog --catalog @catalog --store @audio")


def test_the_service_step_by_step(site):
    stored = "--catalog @catalog --store @audio"
    assert (
        site.successes("register-feeds --feed-list @feeds.txt --output @feeds")[
            "register"
        ]
        == 1
    )
    site(f"fetch-feeds --feed-list @feeds.txt --snapshots @polls {FAKE_FETCHER_ARGS}")
    assert (
        site.successes("ingest-snapshots --snapshots @polls --catalog @catalog")[
            "insert"
        ]
        == 2
    )
    poll = f"poll-feeds --feed-list @feeds.txt --snapshots @polls --catalog @catalog {FAKE_FETCHER_ARGS}"
    assert site.successes(poll)["insert"] == 0
    download = f"download-audio {stored} {FAKE_FETCHER_ARGS}"
    assert site.successes(f"{download} --fetcher-setting status=503") == {"download": 0}
    assert site.successes(download) == {"download": 1}
    assert site(f"reconcile {stored}") == site(f"check-audio {stored}") == []
    speech = "--recognizer levels --decoder wav"
    assert (
        site.successes(f"transcribe-backlog {stored} {speech} --pause-ms 99")[
            "transcribe"
        ]
        == 1
    )
    assert not any(
        site.successes(f"catch-up {stored} {speech} {FAKE_FETCHER_ARGS}").values()
    )
    assert site.successes("update-index --catalog @catalog --index @index") == {
        "index": 1
    }
    assert site("compact --catalog @catalog --index @index")
    assert len(site("search w3 --catalog @catalog --index @index")) == 1

    assert site.successes("export-documents --catalog @catalog --output @export") == {
        "export": 2
    }
    assert site("import-documents --catalog @copy --documents @export") == [
        {"inserted": 2}
    ]
    assert site("search w3 --catalog @copy") == site("search w3 --catalog @catalog")


def test_commands_on_an_adopted_catalog(site):
    awkward.write_data_set(site.folder, awkward.tables())
    site("adopt-episodes --catalog @catalog --episodes @episodes.parquet")
    events = "--events @feed_events.parquet"
    assert site.successes(f"ingest-events --catalog @catalog {events}")["insert"]
    patches = "--column downloaded --patches @download_patches.parquet"
    assert site.successes(f"patch-catalog --catalog @catalog {patches}")[
        "patch_downloaded"
    ]
    learned = site("train-topics --catalog @catalog --model @model --topics 3")
    labelled = site("label-topics --catalog @catalog --model @model")
    assert learned and sorted(learned, key=str) == sorted(labelled, key=str)


def test_loose_files_in_batch_and_as_a_stream(site):
    options = "--folder @in --pattern show*.wav --chunk-ms 2000 --recognizer levels --output @out"
    write_files(site.folder / "in", {"show1.wav": awkward.SPEECH_WAV})
    assert site.successes(f"transcribe-files {options}") == {"transcribe_files": 1}
    write_files(site.folder / "in", {"show2.wav": awkward.SPEECH_WAV})
    site(f"stream-files {options} --checkpoint @progress")
    assert [
        row["n_chunks"] for row in site("report file-transcripts --table @out")
    ] == [2, 2]


def test_converting_saves_wav_and_counts_the_failures(site, spark):
    write_files(
        site.folder / "in",
        {"talk.mp3": awkward.SPEECH_WAV, "cut.wav": awkward.SPEECH_WAV[:99]},
    )
    (totals,) = site("convert-audio --folder @in --output @out")
    assert (totals["succeeded"], totals["failed"]) == (1, 1)
    assert (
        spark.read.parquet(f"{site.folder}/out").dropna(subset="wav").first().wav
        == awkward.SPEECH_WAV
    )


def test_streams_stop_when_they_have_caught_up(site):
    tables = awkward.tables()
    write_parquet(
        site.folder / "events" / "1.parquet", tables["feed_events"], schemas.FEED_EVENTS
    )
    write_parquet(
        site.folder / "chunks" / "1.parquet", tables["chunk_texts"], schemas.CHUNK_TEXTS
    )
    sent = [patch(1, awkward.KNOWN_ID, downloaded=True, transcription="streamed")]
    for column, schema in schemas.PATCHES.items():
        write_parquet(site.folder / column / "1.parquet", sent, schema)
    site(f"fetch-feeds --feed-list @feeds.txt --snapshots @polls {FAKE_FETCHER_ARGS}")
    for command in (
        "stream-items --snapshots @polls --output @items --echo",
        "stream-episodes --snapshots @polls --catalog @catalog",
        "stream-counts --events @events --catalog @catalog --output @counts",
        "stream-patches --downloads @downloaded --transcripts @transcription --catalog @catalog",
        "stream-index --transcripts @transcription --catalog @catalog --index @index",
        "stream-transcripts --chunks @chunks --output @transcripts",
    ):
        site(f"{command} --checkpoint @progress")
    assert len(site("search streamed --catalog @catalog --index @index")) == 1
    assert list((site.folder / "items").glob("*.parquet"))
    assert (
        sum(row["n_events"] for row in site("report hourly-counts --table @counts"))
        == 201
    )
    assert len(site("report live-transcripts --table @transcripts")) == 11
