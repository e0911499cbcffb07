"""Byte-trigram language profiles, fitted on labeled documents and used to score texts under each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, lower

from orderloom.llm.batches import (
    block_ranges,
    to_bytes_and_offsets,
    prepare_workers,
    decodable_text,
)
from orderloom.llm.words import LETTERS

MAX_LANGUAGES = 256
BUCKET_BITS = 16
_NUM_BUCKETS = 1 << BUCKET_BITS
_LETTER_OR_ZERO = np.where(LETTERS, np.arange(256), 0).astype(np.uint32)
# Each byte appears in three trigrams, which would otherwise count as three independent observations.
_OVERLAP = 3
# Assumed fraction of foreign words and noise in any language's text.
_NOISE = 0.01


def hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each byte, and the text offsets. Bucket 0 means no letters."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    letters = _LETTER_OR_ZERO[data]
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    text_starts = offsets[offsets < len(data)]
    prev_letters[text_starts] = next_letters[text_starts - 1] = 0
    return (
        (prev_letters << 16 | letters << 8 | next_letters) * np.uint32(0x9E3779B1)
    ) >> (32 - BUCKET_BITS), offsets


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _NUM_BUCKETS, np.int64)
    for block in (
        batch[rows] for batch in batches for rows in block_ranges(batch["text"])
    ):
        buckets, offsets = hash_trigrams(block["text"])
        np.add.at(
            counts,
            np.repeat(block["language"].to_numpy() * _NUM_BUCKETS, np.diff(offsets))
            + buckets,
            1,
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "count"])


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language codes, with each language's share of the documents and per-bucket log probabilities."""

    languages: list[str]
    shares: list[float]
    log_probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> list:
        """Return each text's log likelihood per language, or all zeros for a text without letters."""
        buckets, offsets = hash_trigrams(texts)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for language_idx, log_probs in enumerate(self.log_probabilities):
            log_likelihoods[nonempty_rows, language_idx] = np.add.reduceat(
                log_probs[buckets], offsets[nonempty_rows], dtype=np.float64
            )
        return [list(log_likelihoods / _OVERLAP)]


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles from the trigram counts of all texts with a non-null ``lang``.

    Counts are pre-aggregated per partition, and the result has a fixed size per language. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct codes.
    """
    language_code = lower("lang").alias("lang")
    labeled_df = docs.filter(col("lang").isNotNull())
    doc_counts = dict(
        labeled_df.groupBy(language_code)
        .count()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    counts = np.zeros((len(doc_counts), _NUM_BUCKETS))
    if doc_counts:
        prepare_workers(docs.sparkSession)
        language_idx = array_position(lit(list(doc_counts)), language_code) - 1
        texts_df = labeled_df.select(
            language_idx.alias("language"), decodable_text().alias("text")
        )
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_trigrams, languages=len(doc_counts)), "cell long, count long"
        )
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts[:, 0] = 0
    trigram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background_probs = (trigram_probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (
        len(doc_counts) + 1
    )
    log_probabilities = np.log(
        (1 - _NOISE) * trigram_probs + _NOISE * background_probs
    ).astype(np.float32)
    log_probabilities[:, 0] = 0
    return LanguageProfiles(
        list(doc_counts),
        [count / sum(doc_counts.values()) for count in doc_counts.values()],
        log_probabilities,
    )
