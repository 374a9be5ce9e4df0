"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import wave
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from talkdex import schemas
from talkdex.operators.storage import select_stored_objects
from talkdex.queries.dataset import NOW, TABLE_SCHEMAS
from talkdex.sources.catalog import Catalog
from talkdex.sources.http import HttpResponse
from talkdex.sources.web import LiveWeb

FEED = "https://feeds.example/a.xml"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def time_ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Missing columns default to null."""
    columns = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path: Path, rows: list[dict], schema: str) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def episode(episode_id: str, **columns) -> dict:
    return {
        "episode_id": episode_id,
        "feed_url": FEED,
        "ingested_at": time_ago(days=9),
    } | columns


def make_rss(*items: str) -> str:
    return f"<rss><channel>{''.join(f'<item>{item}</item>' for item in items)}</channel></rss>"


def atom(*entries: str) -> str:
    return f"<feed>{''.join(f'<entry>{entry}</entry>' for entry in entries)}</feed>"


def tone(duration_ms: int, amplitude: int = 10_000, rate: int = 16_000) -> np.ndarray:
    """Generate a square wave, whose RMS exactly equals its amplitude."""
    return np.resize([amplitude, -amplitude], duration_ms * rate // 1_000).clip(
        -32_768, 32_767
    )


def silence(duration_ms: int, rate: int = 16_000) -> np.ndarray:
    return tone(duration_ms, 0, rate)


def wav(
    *segments: np.ndarray, rate: int = 16_000, channels: int = 1, width: int = 2
) -> bytes:
    """Concatenate segments into a PCM WAV file. Multichannel samples must already be interleaved."""
    samples = np.concatenate(segments).astype(np.int64)
    samples_by_width = {
        1: (samples // 256 + 128).astype("u1"),
        2: samples.astype("<i2"),
    }
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((channels, width, rate, 0, "NONE", ""))
        writer.writeframes(samples_by_width.get(width, samples.astype("<i4")).tobytes())
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns as a key-value dict, asserting that the keys are unique."""
    pairs = [(row[key], row[value]) for row in collect_rows(df.select(key, value))]
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against a dataset's tables and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and float rounding error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row!r:.900}\n{expected_row!r:.900}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> list[str]:
    values = (value for _, value in sorted(row.items()) if not isinstance(value, float))
    return [
        repr(v.astimezone(timezone.utc) if isinstance(v, datetime) else v)
        for v in values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


class CallCounter:
    """File-backed counter for calls made in Python workers."""

    def __init__(self, folder: Path):
        self._path = folder / "tally.txt"
        self._path.touch()

    def add(self, label: str) -> None:
        with self._path.open("a") as file:
            file.write(f"{label}\n")

    def counts(self) -> Counter:
        return Counter(self._path.read_text().splitlines())


def make_stub_web_client(
    bodies: dict[str, bytes], call_counter: CallCounter
) -> LiveWeb:
    """Build a web client that serves responses from a dict and returns 404 for unknown URLs."""

    def fetch(url: str) -> HttpResponse:
        call_counter.add(url)
        return (
            HttpResponse(200, bodies[url])
            if url in bodies
            else HttpResponse(404, b"Not found")
        )

    return LiveWeb(lambda: fetch)


def make_catalog(spark, folder: Path, *episodes: dict) -> Catalog:
    seed_path = write_parquet(folder / "seed.parquet", list(episodes), schemas.EPISODES)
    return Catalog.adopt(spark, str(folder / "catalog"), seed_path)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_parquet_audio_objects(
    spark, folder: Path, files: dict[str, bytes]
) -> DataFrame:
    """Build a DataFrame of audio objects backed by a Parquet table."""
    rows = [
        {"path": f"x/{name}", "length": len(data), "content": data}
        for name, data in files.items()
    ]
    table_path = write_parquet(folder / "packed.parquet", rows, schemas.FILES)
    return select_stored_objects(spark.read.parquet(table_path), "x")


def patch(patch_id: int, episode_id: str, minutes_ago: int = 0, **columns) -> dict:
    sent_at = time_ago(minutes=minutes_ago)
    return {
        "patch_id": patch_id,
        "episode_id": episode_id,
        "sent_at": sent_at,
    } | columns


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    raise Stopped
