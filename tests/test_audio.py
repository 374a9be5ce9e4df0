"""Tests for audio decoding, resampling, chunking and speech recognition."""

from __future__ import annotations

import json
import subprocess
import sys
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkdex.functions import pcm
from talkdex.functions.decoders import decode_any, decode_wav
from talkdex.functions.pcm import FixedCuts, SilenceChunker
from talkdex.functions.recognizers import (
    LevelRecognizer,
    OnnxRecognizer,
    SphinxRecognizer,
)
from talkdex.operators import audio
from talkdex.sources.models import distribute_onnx_recognizer
from tests.naive import audio as naive
from tests.support import (
    CallCounter,
    collect_as_map,
    make_df,
    silence,
    collect_rows,
    tone,
    wav,
    write_files,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def make_recordings_df(spark, **contents: bytes | None):
    rows = [{"name": name, "content": content} for name, content in contents.items()]
    return make_df(spark, rows, "name STRING, content BINARY")


@pytest.mark.parametrize(
    "first_ms, pause_ms, second_ms, chunks",
    [
        (1_000, 2_000, 1_000, [(0, 1_491), (2_509, 4_000)]),
        (1_000, 600, 1_000, [(0, 1_300), (1_300, 2_600)]),
        (1_000, 300, 1_000, [(0, 2_300)]),
        (0, 1_500, 1_000, [(1_007, 2_500)]),
        (200, 0, 0, [(0, 200)]),
        (0, 2_000, 0, []),
        (0, 0, 0, []),
    ],
)
def test_chunk_boundaries_around_single_pause(first_ms, pause_ms, second_ms, chunks):
    samples = np.concatenate(
        [tone(first_ms), silence(pause_ms), tone(second_ms)]
    ).astype(np.int16)
    assert SilenceChunker()(samples) == chunks


@hypothesis_settings
@given(
    bursts=st.lists(
        st.tuples(st.integers(0, 300), st.sampled_from([0, 1, 900, 9_000, -32_768]))
    ),
    pause_ms=st.integers(1, 12),
    below_db=st.integers(0, 30),
    padding_ms=st.integers(0, 12),
)
def test_silence_chunker_matches_naive_implementation(
    bursts, pause_ms, below_db, padding_ms
):
    samples = [level for length, level in bursts for _ in range(length)]
    chunks = SilenceChunker(pause_ms, below_db, padding_ms)(np.array(samples, np.int16))
    assert chunks == naive.speech_ranges(samples, pause_ms, below_db, padding_ms)


@hypothesis_settings
@given(
    values=st.lists(st.integers(-32_768, 32_767), max_size=120),
    rate=st.sampled_from([37, 8_000, 11_025, 16_000, 44_100, 48_000]),
    channels=st.integers(1, 3),
    width=st.integers(1, 2),
)
def test_resampling_matches_exact_integer_arithmetic(values, rate, channels, width):
    complete_frames = np.array(values[: len(values) // channels * channels])
    content = wav(complete_frames, rate=rate, channels=channels, width=width)
    assert pcm.to_mono_16k(*decode_wav(content)).tolist() == naive.normalized(content)


def test_chunkers_reject_invalid_settings():
    with pytest.raises(ValueError):
        FixedCuts(0)
    with pytest.raises(ValueError):
        SilenceChunker(padding_ms=-1)


def test_normalize_returns_wav_or_error(spark):
    stereo = wav(np.tile([1_000, 3_000], 44_100), rate=44_100, channels=2)
    normalized_df = audio.normalize(
        make_recordings_df(spark, good=stereo, bad=b"junk", none=None), decode_wav
    )
    assert collect_as_map(normalized_df, "name", "wav") == {
        "good": wav(np.full(16_000, 2_000)),
        "bad": None,
        "none": None,
    }
    assert normalized_df.filter("(error IS NULL) = (wav IS NULL)").count() == 0


def test_measure_loudness_uses_custom_decoder(spark):
    def decoder(content):
        return np.full((8_000, 1), len(content), np.int16), 8_000

    (row,) = collect_rows(
        audio.measure_loudness(make_recordings_df(spark, a=b"abc"), decoder, below_db=6)
    )
    assert (row["duration_ms"], row["rms"]) == (1_000, 3)
    assert row["dbfs"] - row["threshold_dbfs"] == pytest.approx(6)


def test_fixed_chunks_round_trip_recording_larger_than_one_batch(spark):
    samples = np.random.default_rng(1).integers(-32_768, 32_768, 16_000 * 185 + 7)
    chunks = collect_rows(
        audio.split(make_recordings_df(spark, a=wav(samples)), FixedCuts()).sort(
            "chunk_idx"
        )
    )
    assert [chunk["end_ms"] - chunk["start_ms"] for chunk in chunks] == [30_000] * 6 + [
        5_000
    ]
    reassembled = np.concatenate(
        [decode_wav(chunk["wav"])[0][:, 0] for chunk in chunks]
    )
    assert np.array_equal(reassembled, samples[:-7])


def test_recognizer_is_initialized_once_per_task_and_failures_become_rows(
    spark, tmp_path
):
    init_counter = CallCounter(tmp_path)

    def make_recognizer():
        init_counter.add("built")
        return lambda chunk: LevelRecognizer()(chunk) or None

    content = wav(tone(250, 6_000), tone(250, 32_768), silence(250))
    chunks_df = audio.split(make_recordings_df(spark, a=content), FixedCuts(250))
    results = collect_rows(
        audio.recognize(chunks_df, make_recognizer).select("text", "ok")
    )
    assert [tuple(row.values()) for row in results] == [
        ("w3", True),
        (None, False),
        (None, False),
    ]
    assert init_counter.counts() == {"built": 1}


def test_non_wav_formats_are_decoded_with_ffmpeg(monkeypatch, tmp_path):
    # The fake ffmpeg treats the bytes after an "ID3" prefix as samples and rejects any other input.
    fake_ffmpeg = tmp_path / "ffmpeg"
    fake_ffmpeg.write_text(
        f"#!{sys.executable}\n"
        "import sys\n"
        "data = sys.stdin.buffer.read()\n"
        "sys.stderr.write('Header missing' if data.endswith(b'??') else '')\n"
        "sys.stdout.buffer.write(data[3:]) if data[:3] == b'ID3' else sys.exit('Invalid data')\n"
    )
    monkeypatch.setenv("PATH", str(tmp_path))
    with pytest.raises(RuntimeError, match="not installed"):
        decode_any(b"ID3")
    fake_ffmpeg.chmod(0o755)
    frames, rate = decode_any(b"ID3\x01\x00\xff\xff")
    assert (frames.tolist(), rate) == ([[1], [-1]], 16_000)
    with pytest.raises(ValueError, match="Invalid data"):
        decode_any(b"junk")
    with pytest.raises(ValueError, match="Header missing"):
        decode_any(b"ID3\x01\x00??")
    with pytest.raises(subprocess.TimeoutExpired):
        decode_any(b"ID3\x01\x00", time_limit_s=0)
    with pytest.raises(ValueError, match="web page"):
        decode_any(b"<html>")


def test_ctc_decoding_merges_repeats_and_drops_blanks(monkeypatch, tmp_path):
    tokens = ["<pad>", "|", "t", "o", "▁go", "[UNK]"]
    predicted_ids = [1, 2, 2, 3, 0, 3, 3, 1, 1, 5, 4, 0]
    (tmp_path / "tokens.json").write_text(
        json.dumps({t: index for index, t in enumerate(tokens)})
    )
    runtime = Mock()
    session = runtime.InferenceSession.return_value
    session.get_inputs.return_value = [Mock()]
    session.run.return_value = [np.eye(len(tokens))[None, predicted_ids]]
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)

    recognize = OnnxRecognizer(str(tmp_path), str(tmp_path / "tokens.json"))
    assert recognize(wav(tone(10))) == "too go"
    (signal,) = session.run.call_args.args[1].values()
    assert signal.shape == (1, 160) and signal.dtype == np.float32
    assert signal.std() == pytest.approx(1, abs=1e-3)


def test_windowed_inference_on_long_audio_drops_no_frames(monkeypatch, tmp_path):
    (tmp_path / "tokens.json").write_text(json.dumps({f"w{n}|": n for n in range(9)}))
    runtime, input_lengths = Mock(), []

    def predict_level_per_100ms(_, inputs):
        (signal,) = inputs.values()
        input_lengths.append(signal.shape[1])
        return [np.eye(9)[np.rint(signal[:, ::1_600] * 32.768).astype(int)]]

    session = runtime.InferenceSession.return_value
    session.get_inputs.return_value, session.run = [Mock()], predict_level_per_100ms
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
    recognize = OnnxRecognizer(
        ".", str(tmp_path / "tokens.json"), False, window_s=2, context_s=1
    )
    levels = [1, 2, 3, 4, 5, 6, 7] * 5
    text = recognize(wav(*(tone(300, level * 1_000) for level in levels)))
    assert (
        text.split() == [f"w{level}" for level in levels]
        and max(input_lengths) == 4 * 16_000
    )


def test_distributed_model_is_loaded_from_spark_files(spark, monkeypatch, tmp_path):
    folder = write_files(
        tmp_path, {"shipped.onnx": b"made-up model", "shipped.json": b"{}"}
    )
    runtime = Mock()
    monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
    distribute_onnx_recognizer(
        spark, f"{folder}/shipped.onnx", f"{folder}/shipped.json"
    )()
    model_path = runtime.InferenceSession.call_args.args[0]
    assert model_path.parent != tmp_path and model_path.read_bytes() == b"made-up model"


def test_sphinx_receives_raw_samples_and_raises_without_hypothesis(monkeypatch):
    mock_pocketsphinx = Mock()
    decoder = mock_pocketsphinx.Decoder.return_value
    decoder.hyp.side_effect = [Mock(hypstr="hello"), None]
    monkeypatch.setitem(sys.modules, "pocketsphinx", mock_pocketsphinx)
    recognize = SphinxRecognizer()
    assert recognize(wav(np.array([1, -1]))) == "hello"
    decoder.process_raw.assert_called_once_with(b"\x01\x00\xff\xff", full_utt=True)
    with pytest.raises(ValueError):
        recognize(wav(silence(10)))
