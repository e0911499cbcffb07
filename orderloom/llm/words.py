"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Lookup tables of the UTF-8 bytes that belong to a word. All non-ASCII bytes count as letters.
NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
LETTERS = np.array([bytes([value]).isalpha() or value >= 0x80 for value in range(256)])

PREFIX_BYTES = 8
PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(PREFIX_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 multipliers. The high bits are the best mixed."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Per-text offsets into the word arrays, plus each word's start offset, byte length, prefix and hash."""

    bounds: np.ndarray
    start: np.ndarray
    size: np.ndarray
    head: np.ndarray
    key: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    """Split each text into runs of word bytes. Each word is hashed on its length and its first and last eight bytes."""
    in_word = is_word_byte[data]
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    start = np.flatnonzero(in_word & ~continues_word[:-1])
    end = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    size = end - start

    padded = np.concatenate([data, np.zeros(PREFIX_BYTES, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    mask = PREFIX_MASKS[np.minimum(size, PREFIX_BYTES)]
    prefix = byte_windows[start] & mask
    suffix = byte_windows[np.maximum(end - PREFIX_BYTES, start)] & mask
    return Words(
        np.searchsorted(start, offsets),
        start,
        size,
        prefix,
        mix64(mix64(prefix) + suffix + size.view(np.uint64)),
    )
