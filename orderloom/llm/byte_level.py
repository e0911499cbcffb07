"""Loader for byte-level BPE tokenizer files, with fast paths for the common text that makes up most corpora.

The ``tokenizers`` package spends most of its time tracking character offsets, which are not needed here. A fast path
is used only if it matches that package on probe texts, and only for characters that are stable across Unicode versions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from orderloom.llm.chunks import TOKEN_ID_DTYPE, split_chunks

# Byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary character for each byte: printable bytes map to themselves, the rest to successive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
# Sentinel that terminates each text's token ids in a batch. It is larger than any vocabulary id.
END_MARK = 2**31

# The fast paths accept length-limited Latin-1 text, which normalisation never composes. Without a normaliser,
# the stable European and East Asian Unicode blocks and common punctuation are also accepted.
_LATIN1_PATTERN = re.compile(r"[\x00-\xff]{1,20000}")
_STABLE_UNICODE_PATTERN = re.compile(
    r"[\x00-\u0377\u0384-\u0523\u2000-\u20b5\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]{1,20000}"
)
_NONCHARACTER = "\uffff"
_WHITESPACE_PROBE = "One two,  three's\nfour \n\n 56 six.\n Seven\t eight \n"
_PROBE_TEXTS = [
    _WHITESPACE_PROBE,
    *(f"{char}a{char}{char}1 {char}!" for char in map(chr, range(256))),
]


class TokenizerFile:
    """Serialisable wrapper around a ``tokenizers`` JSON file. Workers parse it lazily on first use."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def settings(self) -> dict:
        return json.loads(self._definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _ids(self, texts: Sequence[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return np.fromiter(
            (
                token_id
                for encoding in encodings
                for token_id in (*encoding.ids, END_MARK)
            ),
            TOKEN_ID_DTYPE,
        )

    def separators(self) -> bytes:
        """Return space and newline if the tokenizer already splits on them, or empty bytes to disable chunking."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        ):
            return b""
        chunks, _ = split_chunks(pa.array([_WHITESPACE_PROBE]), b" \n")
        chunk_words = [
            word for chunk in chunks.to_pylist() for word in self._words(chunk.decode())
        ]
        return b" \n" if chunk_words == self._words(_WHITESPACE_PROBE) else b""

    def added_tokens(self) -> re.Pattern:
        """Return a regex that matches any added token, including special tokens."""
        strings = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return re.compile(
            "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
        )

    def splitter(self) -> Callable[[str], list[str]]:
        """Return a function that splits text without added tokens into normalised words in ``BYTE_ALPHABET``."""
        steps = (self.settings()["pre_tokenizer"] or {}).get("pretokenizers", [])
        custom_patterns = [
            step["pattern"]["Regex"]
            for step in steps
            if "Regex" in step.get("pattern", {})
        ]
        find_words = regex.compile([*custom_patterns, DEFAULT_SPLIT_PATTERN][0]).findall
        fold_case = str.lower if self._words("A") == self._words("a") else str

        def fast_split(text: str) -> list[str]:
            return [
                word.encode().decode("latin-1").translate(BYTE_ALPHABET)
                for word in find_words(fold_case(text))
            ]

        if any(fast_split(probe) != self._words(probe) for probe in _PROBE_TEXTS):
            return self._words
        return lambda text: (
            fast_split(text) if _LATIN1_PATTERN.fullmatch(text) else self._words(text)
        )

    def encoder(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function that encodes texts to concatenated token ids, adding only ``END_MARK`` after each text."""
        fast_encoder = self._by_rank()
        has_added_token = self.added_tokens().search

        def encode(texts: Sequence[str]) -> np.ndarray:
            joined = "".join(texts)
            if _STABLE_UNICODE_PATTERN.fullmatch(joined) and not has_added_token(
                joined
            ):
                return fast_encoder.encode_to_numpy(
                    _NONCHARACTER.join([*texts, ""]), allowed_special="all"
                )
            middle = len(texts) // 2
            return (
                np.concatenate([encode(texts[:middle]), encode(texts[middle:])])
                if middle
                else self._ids(texts)
            )

        return (
            encode
            if fast_encoder
            and np.array_equal(encode(_PROBE_TEXTS), self._ids(_PROBE_TEXTS))
            else self._ids
        )

    def _by_rank(self) -> tiktoken.Encoding | None:
        """Build a ``tiktoken`` encoding if the model is byte-level BPE with no normaliser and ids in merge order."""
        model = self.settings()["model"]
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        if model["type"] != "BPE" or self._tokenizer.normalizer:
            return None
        tokens = [
            *BYTE_ALPHABET,
            *("".join(pair).replace(" ", "") for pair in model["merges"]),
        ]
        ids = list(map(model["vocab"].get, tokens))
        if (
            None in ids
            or ids[256:] != sorted(set(ids[256:]))
            or set("".join(tokens)) != set(BYTE_ALPHABET)
        ):
            return None
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in zip(tokens, ids)
        }
        special_tokens = {_NONCHARACTER: END_MARK}
        return tiktoken.Encoding(
            "ranks",
            pat_str=DEFAULT_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
