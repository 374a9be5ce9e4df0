"""NumPy helpers for a single recording in the recognizers' format: mono, 16 kHz, 16-bit PCM."""

from __future__ import annotations

import io
import math
import wave
from dataclasses import dataclass

import numpy as np

SAMPLE_RATE = 16_000
SAMPLES_PER_MS = SAMPLE_RATE // 1_000
FULL_SCALE = 32_768


def to_mono_16k(frames: np.ndarray, rate: int) -> np.ndarray:
    """Downmix to mono and resample by linear interpolation, rounding once (half to even).

    Interpolation positions repeat every second, so they are precomputed. Processing one second at
    a time also keeps the 64-bit intermediate arrays small regardless of the recording's length.
    """
    n_frames, n_channels = frames.shape
    if frames.dtype != np.int16:
        raise TypeError(f"a decoder must give 16-bit frames, not {frames.dtype}")
    if n_channels == 1 and rate == SAMPLE_RATE:
        return frames[:, 0]
    samples = np.empty(n_frames * SAMPLE_RATE // rate, np.int16)
    positions = np.arange(SAMPLE_RATE, dtype=np.int64) * rate
    left = positions // SAMPLE_RATE
    right = left + 1
    weights = (positions - left * SAMPLE_RATE).astype(np.float64)
    for second in range(math.ceil(len(samples) / SAMPLE_RATE)):
        source = frames[second * rate : (second + 1) * rate + 1]
        summed = sum(channel.astype(np.float64) for channel in source.T)
        y_left = summed.take(left, mode="clip")
        y_right = summed.take(right, mode="clip")
        values = np.rint(
            (y_left * SAMPLE_RATE + (y_right - y_left) * weights)
            / (SAMPLE_RATE * n_channels)
        )
        target = samples[second * SAMPLE_RATE : (second + 1) * SAMPLE_RATE]
        target[:] = values[: len(target)]
    return samples


def to_wav(samples: np.ndarray) -> bytes:
    """Encode the samples as WAV bytes."""
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((1, 2, SAMPLE_RATE, len(samples), "NONE", ""))
        writer.writeframes(samples.tobytes())
    return buffer.getvalue()


def duration_ms(samples: np.ndarray) -> int:
    """Return the duration in milliseconds, rounded down."""
    return len(samples) // SAMPLES_PER_MS


def peak(samples: np.ndarray) -> int | None:
    """Return the peak absolute amplitude, or None for empty input."""
    return max(int(samples.max()), -int(samples.min())) if len(samples) else None


def mean_abs(samples: np.ndarray) -> float | None:
    """Return the mean absolute amplitude, or None for empty input."""
    return float(np.abs(samples, dtype=np.int32).mean()) if len(samples) else None


def rms(samples: np.ndarray) -> int:
    """Return the root mean square, rounded down, or 0 for empty input."""
    energy = int(np.einsum("i,i", samples, samples, dtype=np.int64))
    return math.isqrt(energy // max(len(samples), 1))


@dataclass(frozen=True)
class FixedCuts:
    """Splits a recording into consecutive fixed-length chunks; the last may be shorter."""

    chunk_ms: int = 30_000

    def __post_init__(self) -> None:
        if self.chunk_ms < 1:
            raise ValueError("chunk_ms must be positive")

    def __call__(self, samples: np.ndarray) -> list[tuple[int, int]]:
        end = duration_ms(samples)
        return [
            (start, min(start + self.chunk_ms, end))
            for start in range(0, end, self.chunk_ms)
        ]


@dataclass(frozen=True)
class SilenceChunker:
    """Splits a recording on silence.

    A pause lasts at least ``pause_ms`` and is ``below_db`` below the recording's overall RMS level.
    Speech is padded by ``padding_ms`` on both sides; overlapping chunks are split at the midpoint.
    """

    pause_ms: int = 500
    below_db: float = 14.0
    padding_ms: int = 500

    def __post_init__(self) -> None:
        if self.pause_ms < 1 or self.padding_ms < 0:
            raise ValueError(
                "pause_ms must be positive and padding_ms must not be negative"
            )

    def __call__(self, samples: np.ndarray) -> list[tuple[int, int]]:
        end = duration_ms(samples)
        pauses = self._pause_starts(samples)
        starts = np.append(0, pauses + self.pause_ms)
        ends = np.append(pauses, end)
        starts, ends = starts[starts < ends], ends[starts < ends]
        midpoints = (ends[:-1] + starts[1:]) // 2
        starts = np.maximum(starts - self.padding_ms, np.append(0, midpoints))
        ends = np.minimum(ends + self.padding_ms, np.append(midpoints, end))
        return list(zip(starts.tolist(), ends.tolist()))

    def _pause_starts(self, samples: np.ndarray) -> np.ndarray:
        """Return the start offset, in milliseconds, of every silent window of ``pause_ms``."""
        by_ms = samples[: duration_ms(samples) * SAMPLES_PER_MS].reshape(
            -1, SAMPLES_PER_MS
        )
        cumulative_energy = np.append(
            0, np.einsum("ij,ij->i", by_ms, by_ms, dtype=np.int64).cumsum()
        )
        energies = (
            cumulative_energy[self.pause_ms :] - cumulative_energy[: -self.pause_ms]
        )
        # Compare energies to use integer arithmetic: floor(sqrt(e / n)) <= t iff e < (t + 1)^2 * n.
        threshold = math.floor(rms(samples) * 10 ** (-self.below_db / 20))
        return np.flatnonzero(
            energies < (threshold + 1) ** 2 * self.pause_ms * SAMPLES_PER_MS
        )
