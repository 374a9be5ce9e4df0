"""Speech recognizers.

A recognizer transcribes one chunk of mono 16 kHz WAV bytes and raises on failure. Jobs take a
recognizer factory and call it once per task, so the model is loaded on the executors and reused
across chunks. There is no default recognizer; the caller must specify one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
from pyspark import SparkFiles

from talkdex.functions.decoders import decode_wav
from talkdex.functions.pcm import FULL_SCALE, SAMPLE_RATE

Recognizer = Callable[[bytes], str]
RecognizerFactory = Callable[[], Recognizer]


def _decode_samples(wav: bytes) -> np.ndarray:
    return decode_wav(wav)[0][:, 0]


class SphinxRecognizer:
    """Transcribes English with ``pocketsphinx``, which must be installed on the executors."""

    def __init__(self, **settings: str) -> None:
        try:
            import pocketsphinx
        except ImportError as error:
            raise RuntimeError(
                "SphinxRecognizer needs the pocketsphinx package"
            ) from error
        self._decoder = pocketsphinx.Decoder(**settings)

    def __call__(self, wav: bytes) -> str:
        self._decoder.start_utt()
        try:
            self._decoder.process_raw(_decode_samples(wav).tobytes(), full_utt=True)
        finally:
            self._decoder.end_utt()
        hypothesis = self._decoder.hyp()
        if hypothesis is None:
            raise ValueError("no speech recognized")
        return hypothesis.hypstr


class OnnxRecognizer:
    """Runs any ONNX CTC speech model that takes raw samples, such as an exported wav2vec 2.0.

    The model maps floats of shape ``[1, samples]`` to scores of shape ``[1, frames, tokens]``.
    ``vocabulary`` is a JSON token-to-index mapping, in which ``|`` or ``▁`` separates words and
    bracketed tokens such as ``<pad>`` produce no text. Both are executor-local paths or the names
    of files distributed with ``spark-submit --files``. ``standardize`` scales each chunk to zero
    mean and unit variance, for models trained on standardized input.

    Inference runs on windows of at most ``window_s`` seconds, plus ``context_s`` on either side
    whose output frames are discarded. This bounds inference memory for speech without pauses.
    """

    def __init__(
        self,
        model: str,
        vocabulary: str,
        standardize: bool = True,
        window_s: int = 30,
        context_s: int = 2,
    ) -> None:
        try:
            import onnxruntime
        except ImportError as error:
            raise RuntimeError(
                "OnnxRecognizer needs the onnxruntime package"
            ) from error
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            _resolve_executor_file(model), options
        )
        self._standardize = standardize
        self._window = window_s * SAMPLE_RATE
        self._context = context_s * SAMPLE_RATE
        self._spelling = {
            index: (
                ""
                if re.fullmatch(r"<.+>|\[.+\]", token)
                else re.sub("[|▁]", " ", token)
            )
            for token, index in json.loads(
                _resolve_executor_file(vocabulary).read_bytes()
            ).items()
        }

    def __call__(self, wav: bytes) -> str:
        signal = _decode_samples(wav).astype(np.float32) / FULL_SCALE
        if self._standardize:
            signal = (signal - signal.mean()) / np.sqrt(signal.var() + np.float32(1e-7))
        token_ids = (index for index, _ in groupby(self._best_per_frame(signal)))
        return " ".join("".join(self._spelling[index] for index in token_ids).split())

    def _best_per_frame(self, signal: np.ndarray) -> Iterator[int]:
        for start in range(0, len(signal), self._window):
            left_context = min(start, self._context)
            segment = signal[
                start - left_context : start + self._window + self._context
            ]
            scores = self._session.run(
                None, {self._session.get_inputs()[0].name: segment[None]}
            )[0]
            ids = scores[0].argmax(axis=-1).tolist()
            lo, hi = (
                round(i * len(ids) / len(segment))
                for i in (left_context, left_context + self._window)
            )
            yield from ids[lo:hi]


def _resolve_executor_file(name: str) -> Path:
    return Path(name) if Path(name).exists() else Path(SparkFiles.get(name))


class LevelRecognizer:
    """Fake recognizer for testing jobs without a speech model.

    Emits one word per non-silent quarter second, from ``w1`` to ``w15`` by peak amplitude, and
    raises on clipped audio.
    """

    FRAME_SAMPLES = 4_000
    LEVEL_STEP = 2_000
    CLIPPED_LEVEL = 16

    def __call__(self, wav: bytes) -> str:
        amplitudes = np.abs(_decode_samples(wav), dtype=np.int32)
        peaks = np.maximum.reduceat(
            amplitudes, np.arange(0, len(amplitudes), self.FRAME_SAMPLES)
        )
        levels = (peaks // self.LEVEL_STEP).tolist()
        if self.CLIPPED_LEVEL in levels:
            raise ValueError("the audio is clipped")
        return " ".join(f"w{level}" for level in levels if level)
