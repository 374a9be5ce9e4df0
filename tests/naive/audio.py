"""Reference implementations of audio processing and its jobs, using per-sample integer math."""

from __future__ import annotations

import math
import re
import struct
from collections import Counter
from functools import lru_cache
from itertools import accumulate, groupby

import regex

from tests.naive import feeds
from tests.support import read_table


@lru_cache(maxsize=None)
def normalized(content: bytes | None) -> list[int] | None:
    """Decode a PCM WAV file to mono 16 kHz samples, or return None if invalid or truncated."""
    if content is None or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    riff_chunks, offset = {}, 12
    while offset + 8 <= len(content):
        chunk_id, size = struct.unpack_from("<4sI", content, offset)
        riff_chunks[chunk_id] = content[offset + 8 : offset + 8 + size]
        if len(riff_chunks[chunk_id]) < size:
            return None
        offset += 8 + size + size % 2
    if b"data" not in riff_chunks:
        return None
    encoding, channels, sample_rate, _, _, bit_depth = struct.unpack_from(
        "<HHIIHH", riff_chunks[b"fmt "]
    )
    if encoding != 1 or bit_depth not in (8, 16):
        return None
    data = riff_chunks[b"data"]
    values = (
        [(v - 128) * 256 for v in data]
        if bit_depth == 8
        else memoryview(data).cast("h")
    )
    frames = [sum(values[i : i + channels]) for i in range(0, len(values), channels)]
    samples, scale = [], 16_000 * channels
    for i in range(len(frames) * 16_000 // sample_rate):
        left, weight = divmod(i * sample_rate, 16_000)
        right = min(left + 1, len(frames) - 1)
        quotient, remainder = divmod(
            frames[left] * (16_000 - weight) + frames[right] * weight, scale
        )
        samples.append(
            quotient
            + (2 * remainder > scale or (2 * remainder == scale and quotient % 2))
        )
    return samples


def rms(samples: list[int]) -> int:
    return math.isqrt(sum(s * s for s in samples) // len(samples)) if samples else 0


def speech_ranges(
    samples, min_silence_ms=500, margin_db=14, padding_ms=500
) -> list[tuple[int, int]]:
    duration_ms = len(samples) // 16
    threshold = rms(samples) * 10 ** (-margin_db / 20)
    cumulative_energy = [0, *accumulate(s * s for s in samples)]
    silence_mask = bytearray(duration_ms)
    for start in range(duration_ms - min_silence_ms + 1):
        window_energy = (
            cumulative_energy[(start + min_silence_ms) * 16]
            - cumulative_energy[start * 16]
        )
        if math.isqrt(window_energy // (min_silence_ms * 16)) <= threshold:
            silence_mask[start : start + min_silence_ms] = b"\1" * min_silence_ms
    runs = [
        list(run)
        for is_silent, run in groupby(range(duration_ms), silence_mask.__getitem__)
        if not is_silent
    ]
    ranges = [[run[0] - padding_ms, run[-1] + 1 + padding_ms] for run in runs]
    for previous, current in zip(ranges, ranges[1:]):
        if current[0] < previous[1]:
            previous[1] = current[0] = (previous[1] + current[0]) // 2
    return [(max(start, 0), min(end, duration_ms)) for start, end in ranges]


def fixed_ranges(samples: list[int]) -> list[tuple[int, int]]:
    duration_ms = len(samples) // 16
    return [
        (i * 30_000, min((i + 1) * 30_000, duration_ms))
        for i in range(-(-duration_ms // 30_000))
    ]


def transcribe_range(samples: list[int], start_ms: int, end_ms: int) -> str | None:
    chunk = samples[start_ms * 16 : end_ms * 16]
    levels = [
        max(map(abs, chunk[i : i + 4_000])) // 2_000
        for i in range(0, len(chunk), 4_000)
    ]
    return (
        None if 16 in levels else " ".join(f"w{level}" for level in levels if level > 0)
    )


def episode_transcript(content: bytes | None) -> str | None:
    samples = normalized(content)
    if samples is None:
        return None
    texts = [transcribe_range(samples, *bounds) for bounds in speech_ranges(samples)]
    return "".join("<inaudible>" if text is None else f"{text} " for text in texts)


def store(data_dir: str) -> dict[str, bytes | None]:
    return {
        match[1]: row["content"]
        for row in read_table(data_dir, "audio_objects")
        if row["length"]
        and (match := re.fullmatch(r"store://episode-audio/([^/._][^/]*)", row["path"]))
    }


def _decodable_objects(data_dir: str) -> list[tuple[str, list[int]]]:
    decoded = (
        (audio_id, normalized(content)) for audio_id, content in store(data_dir).items()
    )
    return [(audio_id, samples) for audio_id, samples in decoded if samples is not None]


def _load_audio_files(data_dir: str) -> list[tuple[str, list[int] | None]]:
    def matches_path_filter(parts: list[str]) -> bool:
        is_visible = not any(part.startswith((".", "_")) for part in parts)
        return (
            is_visible and parts[-1].startswith("show") and parts[-1].endswith(".wav")
        )

    return [
        (row["path"], normalized(row["content"]))
        for row in read_table(data_dir, "audio_files")
        if row["length"] and matches_path_filter(row["path"].split("/"))
    ]


def audio_normalize(data_dir: str) -> list[dict]:
    return [
        {
            "path": row["path"],
            "ok": samples is not None,
            "n_samples": None if samples is None else len(samples),
            "duration_ms": None if samples is None else len(samples) // 16,
            "peak": max(map(abs, samples)) if samples else None,
            "mean_abs": sum(map(abs, samples)) / len(samples) if samples else None,
        }
        for row in read_table(data_dir, "audio_files")
        for samples in [normalized(row["content"])]
    ]


def audio_split_fixed(data_dir: str) -> list[dict]:
    return [
        {"path": path, "chunk_idx": idx, "start_ms": start, "end_ms": end}
        | {"peak": max(map(abs, samples[start * 16 : end * 16]))}
        for path, samples in _load_audio_files(data_dir)
        for idx, (start, end) in enumerate(fixed_ranges(samples or []))
    ]


def audio_loudness(data_dir: str) -> list[dict]:
    return [
        {
            "audio_id": audio_id,
            "duration_ms": len(samples) // 16,
            "rms": level,
            "dbfs": 20 * math.log10(level / 32_768) if level else None,
            "threshold_dbfs": 20 * math.log10(level / 32_768) - 14 if level else None,
        }
        for audio_id, samples in _decodable_objects(data_dir)
        for level in [rms(samples)]
    ]


def audio_split_silence(data_dir: str) -> list[dict]:
    return [
        {"audio_id": audio_id, "chunk_idx": idx, "start_ms": start, "end_ms": end}
        for audio_id, samples in _decodable_objects(data_dir)
        for idx, (start, end) in enumerate(speech_ranges(samples))
    ]


def chunk_recognize(data_dir: str) -> list[dict]:
    return [
        {"audio_id": audio_id, "chunk_idx": idx, "text": text, "ok": text is not None}
        for audio_id, samples in _decodable_objects(data_dir)
        for idx, bounds in enumerate(speech_ranges(samples))
        for text in [transcribe_range(samples, *bounds)]
    ]


def stream_transcribe_files(data_dir: str) -> list[dict]:
    rows = []
    for path, samples in _load_audio_files(data_dir):
        texts = [
            transcribe_range(samples, *bounds) for bounds in fixed_ranges(samples or [])
        ]
        transcript = " ".join(
            "no_transcription_available" if t is None else t for t in texts
        )
        rows.append(
            {
                "path": path,
                "ok": samples is not None,
                "n_chunks": len(texts),
                "n_failed": texts.count(None),
                "transcription": transcript if texts else None,
            }
        )
    return rows


def transcribe_files(data_dir: str) -> list[dict]:
    return [
        {"path": row["path"], "transcription": row["transcription"]}
        for row in stream_transcribe_files(data_dir)
        if row["n_chunks"]
    ]


def transcribe_backlog(data_dir: str) -> list[dict]:
    objects = store(data_dir)
    return [
        {
            "episode_id": row["episode_id"],
            "status": int(text is None),
            "transcription": text,
        }
        for row in read_table(data_dir, "episodes")
        if row["downloaded"] and row["transcription"] in (None, "null")
        for text in [episode_transcript(objects.get(row["episode_id"]))]
    ]


def _download(responses: dict[str, dict], url: str) -> bytes | None:
    for _ in range(31):
        response = responses.get(url, {"status": None})
        if (
            response["status"] not in (301, 302, 303, 307, 308)
            or response["redirect_url"] is None
        ):
            return (
                response["body"] or None
                if response["status"] in range(200, 300)
                else None
            )
        url = response["redirect_url"]
    return None


def _process_backlog(data_dir: str, episodes: list[dict]) -> list[dict]:
    objects = store(data_dir)
    responses = {row["url"]: row for row in read_table(data_dir, "http_responses")}
    for row in episodes:
        episode_id = row["episode_id"]
        row["fetched_now"] = row["transcribed_now"] = False
        if row["audio_url"] is not None and episode_id not in objects:
            body = _download(responses, row["audio_url"])
            row["downloaded"] = row["fetched_now"] = body is not None
            if body is not None:
                objects[episode_id] = body
        if episode_id in objects:
            row["downloaded"] = True
        if row["transcription"] in (None, "null"):
            row["transcription"] = episode_transcript(objects.get(episode_id))
            row["transcribed_now"] = row["transcription"] is not None
    return episodes


def catch_up_run(data_dir: str) -> list[dict]:
    columns = (
        "episode_id",
        "downloaded",
        "transcription",
        "fetched_now",
        "transcribed_now",
    )
    episodes = _process_backlog(data_dir, read_table(data_dir, "episodes"))
    return [{name: row[name] for name in columns} for row in episodes]


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]+(?:['’]\p{L}+)*", (text or "").lower())


def feeds_to_search(data_dir: str) -> list[dict]:
    episodes = _process_backlog(data_dir, feeds.poll_feeds_to_catalog(data_dir))
    docs = [
        (row, Counter(words))
        for row in episodes
        if (words := terms(row["transcription"]))
    ]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    rows = []
    for row, tf in docs:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / (total_terms / len(docs)))
        bm25_scores = [
            math.log(1 + (len(docs) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            * tf[t]
            / (tf[t] + length_norm)
            for t in ("w3", "w7", "w11")
            if t in tf
        ]
        if bm25_scores:
            columns = "episode_id", "feed_url", "title", "transcription", "is_new"
            rows.append(
                {name: row[name] for name in columns}
                | {"score": round(sum(bm25_scores), 6)}
            )
    return rows


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def transcript_word_errors(data_dir: str) -> list[dict]:
    patches = read_table(data_dir, "transcript_patches")
    patches.sort(key=lambda patch: (patch["sent_at"], patch["patch_id"]))
    latest_transcripts = {
        p["episode_id"]: p["transcription"]
        for p in patches
        if p["transcription"] is not None
    }
    rows = []
    for episode in read_table(data_dir, "episodes"):
        texts = episode["transcription"], latest_transcripts.get(episode["episode_id"])
        if None not in texts and "null" not in texts:
            old_terms, new_terms = map(terms, texts)
            n_errors = edit_distance(old_terms, new_terms)
            rows.append(
                {
                    "episode_id": episode["episode_id"],
                    "feed_url": episode["feed_url"],
                    "n_old": len(old_terms),
                    "n_new": len(new_terms),
                    "n_errors": n_errors,
                    "error_rate": n_errors / len(new_terms) if new_terms else None,
                }
            )
    return rows
