"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language model is a suffix automaton built from labelled text. A document is greedily split
into the longest phrases the automaton matches. The phrase count, weighted by the bits needed to
encode an offset into the training text, estimates the cross entropy. The language with the lowest
estimate is predicted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from talkdex.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from talkdex.llm.batches import Columns, map_slices
from talkdex.llm.columns import doc_id, sanitized_text
from talkdex.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from talkdex.llm.totals import hash_to_fraction
from talkdex.llm.words import flatten_to_bytes
from talkdex.operators.keyed import fits_broadcast, broadcast_if_small, top_per_key
from talkdex.session import checkpoint_to_parquet

UNDETERMINED = "und"

# Texts are split into passages of this length for vectorized parsing, so the cost per byte does
# not grow with text length.
PASSAGE_BYTES = 256

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A language label and the suffix automaton built from ``n_bytes`` of its training text."""

    lang: str
    n_bytes: int
    automaton: bytes


def train_language_models(
    labelled_docs: DataFrame, sample_rows: int = 512, sample_bytes: int = 1 << 17
) -> list[LanguageModel]:
    """Build one automaton per ``lang`` on the executors from a bounded, deterministic sample.

    The ``sample_rows`` distinct texts with the lowest hashes are sampled, and their passages are
    interleaved up to ``sample_bytes``. Rows with no label or no letters are ignored, and empty
    input returns no models. Each automaton takes at most 27 times ``sample_bytes``. Raises
    ``ValueError`` if the automata together are too large to broadcast.
    """
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), sanitized_text()
    ).dropna()
    valid_docs = valid_docs.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", xxhash64("text")
    )
    sample = valid_docs.join(
        _sample_lowest_hashes(valid_docs, sample_rows), ["lang", "draw"], "semi"
    ).distinct()

    def train_model(rows: pa.Table) -> pa.Table:
        text = _interleave_passages(rows.sort_by("draw")["text"].combine_chunks())[
            :sample_bytes
        ]
        model = LanguageModel(rows["lang"][0].as_py(), len(text), build_automaton(text))
        return pa.Table.from_pylist([model._asdict()])

    schema = "lang STRING, n_bytes BIGINT, automaton BINARY"
    models = checkpoint_to_parquet(
        sample.groupBy("lang").applyInArrow(train_model, schema), "languages"
    )
    if not fits_broadcast(models, octet_length("automaton")):
        raise ValueError("the automata of so many languages need a lower sample_bytes")
    return sorted(
        LanguageModel(lang, n_bytes, bytes(automaton))
        for lang, n_bytes, automaton in models.collect()
    )


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``bits_per_byte`` for each row.

    The prediction uses the full text and no other columns. The score is the predicted language's
    normalized likelihood, where each extra phrase halves a language's likelihood. Ties go to the
    first model listed. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if ``models`` is empty. Duplicate rows and null ids are preserved.
    """
    labels = np.array([*(model.lang for model in models), UNDETERMINED], object)
    phrase_bits = np.array([math.log2(model.n_bytes + 256) for model in models])
    automata = docs.sparkSession.sparkContext.broadcast(
        [model.automaton for model in models]
    )

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        label_indices, scores, entropies = np.full(len(batch), -1), *np.zeros(
            (2, len(batch))
        )
        rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], _LETTER)
        ).to_numpy()
        if len(rows) and len(phrase_bits):
            data, lengths = _normalize_texts(batch["text"].take(rows))
            passages, text_indices = _to_passage_matrix(data, lengths)
            phrase_counts = [
                np.bincount(text_indices, count_phrases(automaton, passages))
                for automaton in automata.value
            ]
            bits = np.array(phrase_counts) * phrase_bits[:, None]
            label_indices[rows], entropies[rows] = (
                bits.argmin(axis=0),
                bits.min(axis=0) / lengths,
            )
            scores[rows] = 1 / np.exp2(
                (bits.min(axis=0) - bits) / phrase_bits.mean()
            ).sum(axis=0)
        return (
            batch["doc_id"],
            labels[label_indices],
            scores,
            pa.array(entropies, mask=label_indices < 0),
        )

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    return map_slices(docs.select(doc_id(), sanitized_text()), predict_batch, schema)


def _sample_lowest_hashes(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` lowest distinct hashes per language.

    A prefilter limits the rows ranked in one task to about twice the sample size.
    """
    row_bytes = octet_length("lang") + 8
    hashes = checkpoint_to_parquet(docs.select("lang", "draw").distinct(), "draws")
    with_counts = hashes.join(
        broadcast_if_small(hashes.groupBy("lang").count(), row_bytes), "lang"
    )
    candidates = with_counts.filter(
        hash_to_fraction(col("draw")) * col("count") < 2 * sample_size + 64
    )
    sample = top_per_key(candidates, "lang", ["draw"], sample_size).select(
        "lang", "draw"
    )
    return broadcast_if_small(checkpoint_to_parquet(sample, "sample"), row_bytes)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, collapse ASCII non-letter runs to one space, and return bytes and lengths.

    Each text is padded with spaces so that its first and last words have word boundaries.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts), before=b" ", after=b" ")
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return np.where(is_letter, data, np.uint8(32))[keep_mask], lengths


def _to_passage_matrix(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per passage, and each passage's text index."""
    n_passages = -(-lengths // PASSAGE_BYTES)
    offsets = lengths_to_offsets(n_passages) * PASSAGE_BYTES
    padded = np.full(offsets[-1], PADDING, np.uint8)
    padded[concat_ranges(offsets[:-1], lengths)] = data
    return padded.reshape(-1, PASSAGE_BYTES).T.copy(), segment_ids(n_passages)


def _interleave_passages(texts: pa.Array) -> bytes:
    """Concatenate distinct passages round-robin across texts so that no text dominates.

    Each text's passages are sorted by hash to avoid a bias towards its start. The hash is salted
    per text; otherwise a passage shared by many texts could sort first in all of them.
    """
    data, lengths = _normalize_texts(texts)
    passages_by_text = [
        [
            bytes(text[start : start + PASSAGE_BYTES])
            for start in range(0, len(text), PASSAGE_BYTES)
        ]
        for text in np.split(data, np.cumsum(lengths)[:-1])
    ]
    for text_index, passages in enumerate(passages_by_text):
        passages.sort(
            key=lambda passage: hashlib.sha256(b"%d" % text_index + passage).digest()
        )
    return b"".join(
        dict.fromkeys(
            chain.from_iterable(zip_longest(*passages_by_text, fillvalue=b""))
        )
    )
