"""Test every query against an independent reference on sample, edge-case and empty tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, isnotnull

from talkdex.operators import keyed
from talkdex.queries import (
    audio,
    catalog,
    catalog_sql,
    feeds,
    feeds_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    transcripts,
    transcripts_sql,
)
from tests import awkward
from tests.naive import audio as naive_audio
from tests.naive import feeds as naive_feeds
from tests.support import assert_same_rows, read_table, collect_rows, run_sql

SQL_REFERENCES = {
    feeds.feed_registry: feeds_sql.FEED_REGISTRY,
    feeds.feeds_due: feeds_sql.FEEDS_DUE,
    feeds.feed_poll_gaps: feeds_sql.FEED_POLL_GAPS,
    catalog.episode_fingerprint: catalog_sql.EPISODE_FINGERPRINT,
    catalog.episode_defaults: catalog_sql.EPISODE_DEFAULTS,
    catalog.catalog_compact: catalog_sql.CATALOG_COMPACT,
    catalog.catalog_insert_new: catalog_sql.CATALOG_INSERT_NEW,
    catalog.catalog_mark_downloaded: catalog_sql.CATALOG_MARK_DOWNLOADED,
    catalog.catalog_set_transcript: catalog_sql.CATALOG_SET_TRANSCRIPT,
    catalog.catalog_scan: catalog_sql.CATALOG_SCAN,
    catalog.catalog_import: catalog_sql.CATALOG_IMPORT,
    catalog.run_summary: catalog_sql.RUN_SUMMARY,
    catalog.transcription_backlog: catalog_sql.TRANSCRIPTION_BACKLOG,
    catalog.episode_missed_edits: catalog_sql.EPISODE_MISSED_EDITS,
    catalog.episode_reissue_groups: catalog_sql.EPISODE_REISSUE_GROUPS,
    store.audio_inventory: store_sql.AUDIO_INVENTORY,
    store.audio_glob_scan: store_sql.AUDIO_GLOB_SCAN,
    store.audio_read_by_key: store_sql.AUDIO_READ_BY_KEY,
    store.audio_url_resolve: store_sql.AUDIO_URL_RESOLVE,
    store.backlog_count: store_sql.BACKLOG_COUNT,
    store.download_backlog: store_sql.DOWNLOAD_BACKLOG,
    store.download_missing_audio: store_sql.DOWNLOAD_MISSING_AUDIO,
    store.download_host_failures: store_sql.DOWNLOAD_HOST_FAILURES,
    store.store_refetch_bad_audio: store_sql.REFETCHED_BAD_AUDIO,
    store.store_reconcile: store_sql.STORE_RECONCILE,
    store.store_bad_audio: store_sql.STORE_BAD_AUDIO,
    transcripts.transcript_join: transcripts_sql.TRANSCRIPT_JOIN,
    transcripts.transcript_fold: transcripts_sql.TRANSCRIPT_FOLD,
    transcripts.chunk_retry_list: transcripts_sql.CHUNK_RETRY_LIST,
    transcripts.recognition_quality: transcripts_sql.RECOGNITION_QUALITY,
    search.search_results: search_sql.SEARCH_RESULTS,
    search.search_postings: search_sql.SEARCH_POSTINGS,
    search.search_match: search_sql.SEARCH_MATCH,
    search.catalog_search: search_sql.CATALOG_SEARCH,
    search.search_top_k: search_sql.SEARCH_TOP_K,
    search.search_phrase: search_sql.SEARCH_PHRASE,
    search.search_moments: search_sql.SEARCH_MOMENTS,
    search.search_hit_counts: search_sql.SEARCH_HIT_COUNTS,
    search.search_index_update: search_sql.SEARCH_INDEX_UPDATE,
    reports.catalog_time_range: reports_sql.CATALOG_TIME_RANGE,
    reports.catalog_rollup: reports_sql.CATALOG_ROLLUP,
    reports.dashboard_drilldown: reports_sql.DASHBOARD_PANELS,
    reports.term_trend: reports_sql.TERM_TREND,
    reports.brand_mentions: reports_sql.BRAND_MENTIONS,
    reports.feed_keywords: reports_sql.FEED_KEYWORDS,
    reports.feed_profile: reports_sql.FEED_PROFILE,
    streams.stream_catalog_patches: streams_sql.PATCHED_CATALOG,
    streams.stream_search_index: streams_sql.PATCHED_TERM_TOTALS,
    streams.stream_transcript_assembly: streams_sql.ASSEMBLED_TRANSCRIPTS,
    streams.stream_ingest_counts: streams_sql.HOURLY_INGEST_COUNTS,
}

PYTHON_REFERENCES = {
    feeds.feed_classify: naive_feeds.feed_classify,
    feeds.rss_items: naive_feeds.rss_items,
    feeds.atom_entries: naive_feeds.atom_entries,
    feeds.feed_union: naive_feeds.feed_union,
    feeds.feed_dates: naive_feeds.feed_dates,
    feeds.feed_health: naive_feeds.feed_health,
    feeds.scheduled_poll_round: naive_feeds.scheduled_poll_round,
    catalog.ingest_snapshots: naive_feeds.ingest_snapshots,
    catalog.poll_feeds_to_catalog: naive_feeds.poll_feeds_to_catalog,
    streams.stream_feed_items: naive_feeds.stream_feed_items,
    audio.audio_normalize: naive_audio.audio_normalize,
    audio.audio_split_fixed: naive_audio.audio_split_fixed,
    audio.audio_loudness: naive_audio.audio_loudness,
    audio.audio_split_silence: naive_audio.audio_split_silence,
    audio.chunk_recognize: naive_audio.chunk_recognize,
    transcripts.transcribe_files: naive_audio.transcribe_files,
    transcripts.transcribe_backlog: naive_audio.transcribe_backlog,
    transcripts.catch_up_run: naive_audio.catch_up_run,
    streams.stream_transcribe_files: naive_audio.stream_transcribe_files,
    reports.transcript_word_errors: naive_audio.transcript_word_errors,
    search.feeds_to_search: naive_audio.feeds_to_search,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request) -> dict[Callable, Future]:
    """Collect the selected queries' rows concurrently, since small queries mostly wait."""
    selected = (test for test in request.session.items if test.module is request.module)
    tests = [test for test in selected if "results" in test.fixturenames]
    queries = dict.fromkeys(test.callspec.params["query"] for test in reversed(tests))

    def run_query(query: Callable) -> list[dict]:
        return collect_rows(query(spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(results, data_dir, query):
    assert_same_rows(results[query].result(), run_sql(data_dir, SQL_REFERENCES[query]))


@pytest.mark.parametrize("query", PYTHON_REFERENCES)
def test_query_matches_python_reference(results, data_dir, query):
    assert_same_rows(results[query].result(), PYTHON_REFERENCES[query](data_dir))


def test_fetch_returns_body_or_error_for_every_feed(spark, data_dir):
    snapshots = feeds.feed_fetch(spark, data_dir).withColumn(
        "error", isnotnull("error")
    )
    assert_same_rows(snapshots, naive_feeds.feed_fetch(data_dir))


def test_download_returns_object_metadata_or_error(spark, data_dir):
    downloads = collect_rows(store.audio_download(spark, data_dir))
    assert all((row.pop("error") is None) == row["downloaded"] for row in downloads)
    assert_same_rows(downloads, run_sql(data_dir, store_sql.DOWNLOADED_OBJECTS))


def test_streamed_catalog_builds_each_new_episode_from_single_feed_item(
    spark, data_dir
):
    catalog_df = streams.stream_new_episodes(spark, data_dir)
    columns = catalog_df.drop("is_new").columns

    def project(rows):
        return [{name: row[name] for name in columns} for row in rows]

    old, new = (
        collect_rows(catalog_df.filter(col("is_new") == flag)) for flag in (False, True)
    )
    assert_same_rows(project(old), project(read_table(data_dir, "episodes")))
    expected_new_ids = [
        row["episode_id"] for row in naive_feeds.ingest_snapshots(data_dir)
    ]
    assert sorted(row["episode_id"] for row in new) == sorted(expected_new_ids)
    feed_items = project(naive_feeds.stream_feed_items(data_dir))
    assert all(row in feed_items for row in project(new))


def test_catalog_export_round_trips(spark, data_dir, tmp_path):
    exported = collect_rows(catalog.catalog_export(spark, data_dir))
    for row in exported:
        document = json.loads(row["document"])
        assert (
            document.keys() == {"_id", "_source"}
            and document["_id"] == row["episode_id"]
        )
        assert len(document["_source"]) == row["n_fields"]
        assert None not in document["_source"].values()
        assert document["_source"].get("transcription") != "null"
        assert document["_source"]["@timestamp"].endswith("Z")

    lines = [{"line_id": i, "line": row["document"]} for i, row in enumerate(exported)]
    awkward.write_data_set(tmp_path, {"index_export": lines})
    actual_df = catalog.catalog_scan(spark, tmp_path).withColumnRenamed(
        "old_id", "episode_id"
    )
    expected_sql = "SELECT * REPLACE (nullif(transcription, 'null') AS transcription) FROM episodes"
    assert_same_rows(actual_df, run_sql(data_dir, expected_sql))


def test_multi_format_decoding_matches_wav_reference_and_reports_errors(
    spark, data_dir
):
    decoded = {
        row["path"]: row
        for row in collect_rows(audio.audio_decode_mp3(spark, data_dir))
    }
    expected = naive_audio.audio_normalize(data_dir)
    assert len(decoded) == len(expected)
    assert all(row["ok"] == (row["error"] is None) for row in decoded.values())
    for row in (row for row in expected if row["ok"]):
        assert decoded[row["path"]]["wav_bytes"] == 44 + 2 * row["n_samples"]


def test_similar_shows_are_near_optimal_with_exact_cosine_similarity(spark, data_dir):
    exact = defaultdict(dict)
    actual = defaultdict(list)
    for row in run_sql(data_dir, reports_sql.ALL_SHOW_SIMILARITIES):
        exact[row["feed_url"]][row["similar_feed_url"]] = row["similarity"]
    for row in collect_rows(reports.feed_similar_shows(spark, data_dir).sort("rank")):
        assert row["similarity"] == pytest.approx(
            exact[row["feed_url"]][row["similar_feed_url"]]
        )
        actual[row["feed_url"]].append((-row["similarity"], row["similar_feed_url"]))
        assert row["rank"] == len(actual[row["feed_url"]])
    best = {feed: sorted(scores.values())[-5:] for feed, scores in exact.items()}
    assert {feed: len(top) for feed, top in actual.items()} == {
        f: len(b) for f, b in best.items()
    }
    assert all(top == sorted(set(top)) for top in actual.values())
    total_similarity = -sum(
        neg_score for top in actual.values() for neg_score, _ in top
    )
    assert total_similarity >= 0.95 * sum(map(sum, best.values()))


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    exact = {
        row["period"]: row for row in run_sql(data_dir, reports_sql.EXACT_CARDINALITIES)
    }
    estimates = collect_rows(reports.approx_catalog_cardinality(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(exact)
    for row in estimates:
        expected = exact[row["period"]]
        assert row["n_episodes"] == expected["n_episodes"]
        for name in ("n_feeds", "n_authors", "n_terms"):
            assert row[name] == pytest.approx(expected[name], rel=0.05)


def test_approx_lag_percentiles_have_rank_error_within_half_a_percent(spark, data_dir):
    exact = {
        row["month"]: row["lags"]
        for row in run_sql(data_dir, reports_sql.SORTED_INGEST_LAGS)
    }
    estimates = collect_rows(reports.approx_ingest_lag(spark, data_dir))
    assert sorted(row["month"] for row in estimates) == sorted(exact)
    for row in estimates:
        lags = exact[row["month"]]
        assert row["n"] == len(lags)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor(Fraction(2 * percentile - 1, 200) * len(lags)), 1)
            max_rank = math.ceil(Fraction(2 * percentile + 1, 200) * len(lags))
            assert lags[min_rank - 1] <= row[f"p{percentile}_s"] <= lags[max_rank - 1]


def test_approx_top_terms_include_all_frequent_terms_and_exclude_rare_terms(
    spark, data_dir
):
    exact = {
        row["term"]: row["n"]
        for row in run_sql(data_dir, reports_sql.EXACT_TERM_COUNTS)
    }
    total = sum(exact.values())
    reported = collect_rows(reports.approx_top_terms(spark, data_dir))
    assert {row["term"] for row in reported} >= {
        t for t, n in exact.items() if n >= total / 1_000
    }
    for row in reported:
        assert row["total"] == total
        assert exact[row["term"]] >= total / 2_000
        assert abs(row["n"] - exact[row["term"]]) <= total / 5_000


@pytest.mark.parametrize(
    "query",
    [
        store.audio_read_by_key,
        store.download_missing_audio,
        store.store_refetch_bad_audio,
        search.search_index_update,
        reports.transcript_word_errors,
        catalog.poll_feeds_to_catalog,
    ],
)
def test_query_matches_reference_above_broadcast_limit(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", -1)
    sql = SQL_REFERENCES.get(query)
    expected = (
        run_sql(awkward_dir, sql) if sql else PYTHON_REFERENCES[query](awkward_dir)
    )
    assert_same_rows(query(spark, awkward_dir), expected)
