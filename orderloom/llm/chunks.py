"""Chunk-level caching to avoid tokenizing the same word repeatedly.

A chunk is a word with its leading whitespace. If a tokenizer never merges a word with trailing whitespace,
tokenizing the chunks gives the same tokens as tokenizing the whole text. Most chunks in a corpus are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

# Per-worker cache limits on entry count and chunk size, which keep it under 100 MB for typical words.
CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 40

TOKEN_ID_DTYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_chunks(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each separator unless it might follow whitespace. Return the chunks and per-text offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[:-1] |= data == separator
    boundaries = np.flatnonzero(is_boundary)
    prev_bytes = data[boundaries - 1]
    after_multibyte = boundaries[prev_bytes >= 0x80]
    is_boundary[boundaries[prev_bytes <= 0x20]] = False
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Caches per-chunk results and combines them per text. ``compute`` maps a list of chunks to their results."""

    def __init__(self, compute: Callable[[list[str]], Sequence], separators: bytes):
        self._compute = compute
        self._separators = separators
        self._known = {}
        self._misses = 0

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Sum the chunk results for each text. ``compute`` must return counts."""
        results, indices, offsets = self._results(texts)
        return np.diff(
            lengths_to_offsets(np.array(results, np.int64)[indices.to_numpy()])[offsets]
        )

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets. ``compute`` must return packed ``TOKEN_ID_DTYPE`` values."""
        results, indices, offsets = self._results(texts)
        data, byte_offsets = to_bytes_and_offsets(
            pa.array(results, pa.large_binary()).take(indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _results(self, texts: pa.Array) -> tuple[list, pa.Array, np.ndarray]:
        chunks, offsets = split_chunks(texts, self._separators)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        missing = [idx for idx, result in enumerate(results) if result is None]

        # Frequent chunks appear early, so a full cache admits no new entries. Periodic resets handle data drift.
        self._misses += len(missing)
        if self._misses > 10 * CACHED_CHUNKS:
            self._known, self._misses = {}, 0
        cache = self._known
        for idx, result in zip(
            missing,
            self._compute([distinct[idx].decode() for idx in missing]),
            strict=True,
        ):
            results[idx] = result
            if (
                len(cache) < CACHED_CHUNKS
                and len(distinct[idx]) <= MAX_CACHED_CHUNK_BYTES
            ):
                cache[distinct[idx]] = result
        return results, encoded.indices, offsets
