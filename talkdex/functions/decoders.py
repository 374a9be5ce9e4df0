"""Audio decoders.

A decoder takes a file's bytes and returns its 16-bit frames, one column per channel, and the
sample rate. It raises an exception if the input is not audio in a supported format.
"""

from __future__ import annotations

import io
import shutil
import struct
import subprocess
import wave
from collections.abc import Callable

import numpy as np

from talkdex.functions.pcm import SAMPLE_RATE

Decoder = Callable[[bytes], tuple[np.ndarray, int]]

FFMPEG_TIME_LIMIT_S = 1_800


def decode_wav(content: bytes) -> tuple[np.ndarray, int]:
    """Decode 8- or 16-bit PCM WAV. Raise ``ValueError`` if the audio data is truncated."""
    with wave.open(io.BytesIO(content)) as reader:
        channels, sample_width, rate, n_frames, *_ = reader.getparams()
        bits, data_end = _parse_wav_header(content)
        if bits not in (8, 16) or rate < 1:
            raise ValueError(f"unsupported WAV format: {bits} bits at {rate} Hz")
        data = reader.readframes(n_frames)
    if len(content) < data_end or len(data) < n_frames * channels * sample_width:
        raise ValueError("WAV data is cut off")
    if sample_width == 1:
        samples = (np.frombuffer(data, np.uint8).astype(np.int16) - 128) * 256
    else:
        samples = np.frombuffer(data, np.int16)
    return samples.reshape(-1, channels), rate


def _parse_wav_header(content: bytes) -> tuple[int, int]:
    """Return a valid header's exact bit depth and data end offset, as ``wave`` rounds both."""
    offset, bits = len(b"RIFF....WAVE"), 0
    while True:
        chunk_id, chunk_size = struct.unpack_from("<4sI", content, offset)
        offset += 8
        if chunk_id == b"data":
            return bits, offset + chunk_size
        if chunk_id == b"fmt ":
            *_, bits = struct.unpack_from("<HHIIHH", content, offset)
        offset += chunk_size + chunk_size % 2


def decode_with_ffmpeg(
    content: bytes, time_limit_s: float = FFMPEG_TIME_LIMIT_S
) -> tuple[np.ndarray, int]:
    """Decode MP3, or any other format that the executor's ``ffmpeg`` can read from a pipe.

    ``ffmpeg`` skips corrupt frames and still exits with 0, so any error output counts as a failure.
    """
    ffmpeg_path = shutil.which("ffmpeg")
    if ffmpeg_path is None:
        raise RuntimeError("ffmpeg is not installed on this executor")
    arguments = f"-v error -protocol_whitelist pipe -i pipe:0 -vn -ac 1 -ar {SAMPLE_RATE} -f s16le pipe:1"
    result = subprocess.run(
        [ffmpeg_path, *arguments.split()],
        input=content,
        capture_output=True,
        timeout=time_limit_s,
    )
    if result.returncode or result.stderr.strip() or not result.stdout:
        raise ValueError(
            result.stderr.decode(errors="replace").strip() or "ffmpeg found no audio"
        )
    return np.frombuffer(result.stdout, "<i2").reshape(-1, 1), SAMPLE_RATE


def decode_any(
    content: bytes, time_limit_s: float = FFMPEG_TIME_LIMIT_S
) -> tuple[np.ndarray, int]:
    """Decode audio based on its magic bytes, since file names and content types are unreliable."""
    if content[:1] in (b"", b"<"):
        raise ValueError("this is an empty file or a web page, not audio")
    if content.startswith(b"RIFF"):
        return decode_wav(content)
    return decode_with_ffmpeg(content, time_limit_s)
