"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.batches import add_columns, decodable_text
from orderloom.llm.byte_level import BYTE_ALPHABET, TokenizerFile
from orderloom.llm.chunks import MAX_CACHED_CHUNK_BYTES, ChunkCache

# Maximum words cached per worker. Chunks that differ only in case or punctuation share the same words.
_WORD_CACHE_SIZE = 400_000


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges in O(n log n), merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap with lazy deletion. An entry made stale
    by an earlier merge is skipped because its rank no longer matches the pair at its position.
    """
    get_rank = ranks.get
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # The empty string never merges. It is the sentinel for both ends of the list and marks deleted symbols.
    symbols = [*symbols, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        num_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer file. The tokenizer normalizes and splits; this class merges."""

    def __init__(self, path: str):
        self._file = TokenizerFile(path)
        settings = self._file.settings()
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        self._word_end = model.get("end_of_word_suffix") or ""
        alphabet = {
            char + suffix for char in BYTE_ALPHABET for suffix in ("", self._word_end)
        }
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or not alphabet <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}

    def __call__(self, texts: pa.Array) -> list:
        return [self._cache.sums(texts)]

    @cached_property
    def _cache(self) -> ChunkCache:
        split_words = self._file.splitter()
        split_on_special_tokens = self._file.added_tokens().split
        word_cache = {}

        def count_word_tokens(word: str) -> int:
            num_tokens = len(word) - count_merges(
                [*word[:-1], word[-1] + self._word_end], self._ranks
            )
            if (
                len(word_cache) < _WORD_CACHE_SIZE
                and len(word) <= MAX_CACHED_CHUNK_BYTES
            ):
                word_cache[word] = num_tokens
            return num_tokens

        def count_chunk_tokens(chunk: str) -> int:
            parts = split_on_special_tokens(chunk)
            num_tokens = len(parts) - 1
            for part in parts:
                for word in split_words(part):
                    num_tokens += word_cache.get(word) or count_word_tokens(word)
            return num_tokens

        return ChunkCache(
            lambda chunks: list(map(count_chunk_tokens, chunks)),
            self._file.separators(),
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of token IDs the tokenizer produces for the full text. Does not shuffle.

    No BOS or EOS tokens are added, and a special token within a text counts as one token. Null and empty
    texts have 0 tokens, and texts are never truncated. Pairs of equal rank merge left to right.
    Rows are processed independently, including duplicates; empty input gives empty output. Other columns
    are preserved, including nulls, but an existing ``n_tokens`` column is overwritten.
    """
    return add_columns(
        docs, decodable_text(), "n_tokens long", TokenCounter(tokenizer_path)
    )
