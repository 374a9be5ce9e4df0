"""Operators that decode, measure, chunk and transcribe DataFrames of audio recordings.

Each operator replaces the audio column with its results and preserves the other columns, so any key
works. None shuffles. A bad recording or chunk yields an ``error`` row instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log10, when

from talkdex.functions import pcm
from talkdex.functions.decoders import Decoder, decode_any
from talkdex.functions.recognizers import Recognizer, RecognizerFactory
from talkdex.operators.tasks import Step, format_error, expand_rows
from talkdex.schemas import column_names

Chunker = Callable[[np.ndarray], Sequence[tuple[int, int]]]

_CHUNK_SCHEMA = "chunk_idx INT, start_ms BIGINT, end_ms BIGINT, peak INT"
_CHUNK_WITH_AUDIO_SCHEMA = f"{_CHUNK_SCHEMA}, wav BINARY"
_RECOGNITION_SCHEMA = "text STRING, ok BOOLEAN"


def normalize(recordings: DataFrame, decoder: Decoder = decode_any) -> DataFrame:
    """Replace ``content`` with ``wav`` (mono, 16 kHz, 16-bit), its length and amplitude levels."""

    def convert(samples: np.ndarray) -> Iterator[tuple]:
        levels = pcm.peak(samples), pcm.mean_abs(samples)
        yield pcm.to_wav(samples), len(samples), pcm.duration_ms(samples), *levels

    schema = (
        "wav BINARY, n_samples BIGINT, duration_ms BIGINT, peak INT, mean_abs DOUBLE"
    )
    return _replace_content(
        recordings, lambda: _make_decode_step(decoder, convert, schema), schema
    )


def measure_loudness(
    recordings: DataFrame,
    decoder: Decoder = decode_any,
    below_db: float = pcm.SilenceChunker.below_db,
) -> DataFrame:
    """Replace ``content`` with its loudness and the derived silence threshold."""

    def measure(samples: np.ndarray) -> Iterator[tuple]:
        yield pcm.duration_ms(samples), pcm.rms(samples)

    schema = "duration_ms BIGINT, rms INT"
    measured = _replace_content(
        recordings, lambda: _make_decode_step(decoder, measure, schema), schema
    )
    dbfs = when(col("rms") > 0, 20 * log10(col("rms") / pcm.FULL_SCALE))
    return measured.withColumns({"dbfs": dbfs, "threshold_dbfs": dbfs - below_db})


def split(
    recordings: DataFrame, chunker: Chunker, decoder: Decoder = decode_any
) -> DataFrame:
    """Replace ``content`` with one row per chunk, holding its time range and audio as ``wav``.

    A recording with no chunks yields a single row with a null ``chunk_idx``.
    """
    return _replace_content(
        recordings, lambda: _make_chunk_step(decoder, chunker), _CHUNK_WITH_AUDIO_SCHEMA
    )


def recognize(chunks: DataFrame, recognizer_factory: RecognizerFactory) -> DataFrame:
    """Transcribe the chunks from ``split``, replacing ``wav`` with ``text`` and ``ok``.

    A recognizer initialization error fails the job, since every chunk would otherwise fail.
    """

    def make_step() -> Step:
        recognizer = recognizer_factory()
        return lambda wav, error: [_recognize_chunk(recognizer, wav, error)]

    schema = f"{_RECOGNITION_SCHEMA}, error STRING"
    return expand_rows(chunks, make_step, ["wav", "error"], schema, drops=["wav"])


def split_and_recognize(
    recordings: DataFrame,
    chunker: Chunker,
    recognizer_factory: RecognizerFactory,
    decoder: Decoder = decode_any,
) -> DataFrame:
    """Run ``split`` and ``recognize`` in one step, so chunk audio never leaves the worker."""

    def make_step() -> Step:
        chunk_step = _make_chunk_step(decoder, chunker)
        recognizer = recognizer_factory()

        def step(content: bytes | None) -> Iterator[tuple]:
            for *metadata, wav, error in chunk_step(content):
                yield *metadata, *_recognize_chunk(recognizer, wav, error)

        return step

    return _replace_content(
        recordings, make_step, f"{_CHUNK_SCHEMA}, {_RECOGNITION_SCHEMA}"
    )


def _replace_content(
    df: DataFrame, make_step: Callable[[], Step], schema: str
) -> DataFrame:
    return expand_rows(
        df, make_step, ["content"], f"{schema}, error STRING", drops=["content"]
    )


def _make_decode_step(
    decoder: Decoder, process: Callable[[np.ndarray], Iterator[tuple]], schema: str
) -> Step:
    """Build a step that decodes a recording into one or more rows of ``schema`` plus ``error``."""
    null_row = (None,) * len(column_names(schema))

    def step(content: bytes | None) -> Iterator[tuple]:
        try:
            if content is None:
                raise ValueError("the recording could not be read")
            samples = pcm.to_mono_16k(*decoder(content))
        except Exception as error:
            yield *null_row, format_error(error)
            return
        rows = process(samples)
        yield *next(rows, null_row), None
        yield from ((*row, None) for row in rows)

    return step


def _make_chunk_step(decoder: Decoder, chunker: Chunker) -> Step:
    def iter_chunks(samples: np.ndarray) -> Iterator[tuple]:
        for chunk_idx, (start_ms, end_ms) in enumerate(chunker(samples)):
            chunk = samples[start_ms * pcm.SAMPLES_PER_MS : end_ms * pcm.SAMPLES_PER_MS]
            yield chunk_idx, start_ms, end_ms, pcm.peak(chunk), pcm.to_wav(chunk)

    return _make_decode_step(decoder, iter_chunks, _CHUNK_WITH_AUDIO_SCHEMA)


def _recognize_chunk(
    recognizer: Recognizer, wav: bytes | None, decoding_error: str | None
) -> tuple:
    """Transcribe one chunk and return ``(text, ok, error)``."""
    if wav is None:
        return None, None, decoding_error
    try:
        text = recognizer(wav)
        if not isinstance(text, str):
            raise TypeError(f"the recognizer returned {type(text).__name__}, not text")
    except Exception as error:
        return None, False, format_error(error)
    return text, True, None
