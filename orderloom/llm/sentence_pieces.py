"""Encode and decode text with a SentencePiece model."""

from __future__ import annotations

import re
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, transform
from sentencepiece import SentencePieceProcessor

from orderloom.llm.batches import (
    add_columns,
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    decodable_text,
    to_values_and_offsets,
)
from orderloom.llm.chunks import TOKEN_ID_DTYPE, ChunkCache
from orderloom.llm.piece_lattice import Segmenter

SPACE_MARK = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _pack_ids(*ids: int) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model without user-defined symbols.

    The ``sentencepiece`` package is used only to load the model and apply its character normalisation.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()

    def encode(self, texts: pa.Array) -> list:
        normalized = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._cache.token_ids(pa.array(normalized, pa.large_string()))
        return [to_list_array(ids.view("<i4"), offsets)]

    def decode(self, id_lists: pa.Array) -> list:
        ids, offsets = to_values_and_offsets(id_lists)
        vocab_size = len(self._model)
        ids = np.where((ids < 0) | (ids >= vocab_size), self._model.unk_id(), ids)
        surfaces, has_surface = self._surfaces
        nonempty_idx = np.append(np.flatnonzero(has_surface[ids]), len(ids))
        first_nonempty = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
        data, byte_offsets = to_bytes_and_offsets(surfaces.take(ids))
        return [
            list(
                map(
                    _decode_utf8,
                    to_binary_array(data, byte_offsets[offsets]).to_pylist(),
                )
            )
        ]

    def round_trip(self, texts: pa.Array) -> list:
        (ids,) = self.encode(texts)
        return [ids, *self.decode(ids)]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """The piece-to-id mapping for pieces that can match text, with space markers replaced by plain spaces."""
        model = self._model
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        )
        return {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The piece id of each byte value, or an empty list if the model has no byte fallback."""
        ids = [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self._model.is_byte(ids[0]) else []

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """The surface bytes of all ids followed by their start-of-text variants, and a mask of non-empty surfaces."""
        model = self._model
        surfaces = [b""] * len(model)
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.encode()
        dummy_prefix = b" " if model.normalize("a").startswith(SPACE_MARK) else b""
        initial_surfaces = [surface.removeprefix(dummy_prefix) for surface in surfaces]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = initial_surfaces[piece_id] = bytes([byte])
        surfaces[model.unk_id()] = initial_surfaces[model.unk_id()] = model.decode(
            [model.unk_id()]
        ).encode()
        return pa.array(surfaces + initial_surfaces, pa.large_binary()), np.array(
            [surface != b"" for surface in surfaces]
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE models store merge ranks as scores, whereas unigram models store log probabilities.
        segmenter = Segmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )
        packed_ids = {
            piece: _pack_ids(piece_id) for piece, piece_id in self._ids.items()
        }

        def encode_unknown(characters: str) -> bytes:
            if not self._byte_ids:
                return _pack_ids(self._model.unk_id())
            return _pack_ids(*(self._byte_ids[byte] for byte in characters.encode()))

        def pack_pieces(pieces: list[str]) -> bytes:
            ids = list(map(packed_ids.get, pieces))
            if not all(ids):
                runs = groupby(pieces, packed_ids.__contains__)
                ids = [
                    (
                        b"".join(map(packed_ids.get, run))
                        if in_vocab
                        else encode_unknown("".join(run))
                    )
                    for in_vocab, run in runs
                ]
            return b"".join(ids)

        def encode_chunks(chunks: list[str]) -> list[bytes]:
            encoded = {
                chunk: pack_pieces(segmenter.cut(chunk)) for chunk in sorted(chunks)
            }
            return list(map(encoded.get, chunks))

        separators = [
            sep for sep in " \n" if not any(map(re.compile(rf"\S{sep}").search, scores))
        ]
        encodable_separators = [
            sep for sep in separators if sep in scores or self._byte_ids
        ]
        return ChunkCache(encode_chunks, "".join(encodable_separators).encode())


def encode_pieces(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the piece ids of the full text without BOS or EOS tokens. No shuffle is required.

    ``with_decoded`` also adds ``decoded``, as ``decode_pieces`` would, in the same pass. Null and empty texts
    produce no ids, and runtime is linear in text length. Unknown characters become byte pieces, or the unknown
    piece if the model has no byte fallback. Segmentation ties go to the longer final piece. Rows are encoded
    independently, including duplicates, and empty input yields empty output. Other columns are preserved,
    including nulls, unless an output column overwrites them.
    """
    codec = PieceCodec(model_path)
    if with_decoded:
        return add_columns(
            docs, decodable_text(), "ids array<int>, decoded string", codec.round_trip
        )
    return add_columns(docs, decodable_text(), "ids array<int>", codec.encode)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``decoded``, overwriting any existing column of that name.

    A null or empty list decodes to an empty string. Control ids produce no text, null or out-of-range ids are
    treated as the unknown piece, and each byte piece that is not part of valid UTF-8 becomes U+FFFD.
    """
    ids = transform("ids", lambda piece_id: coalesce(piece_id.try_cast("int"), lit(-1)))
    return add_columns(encoded, ids, "decoded string", PieceCodec(model_path).decode)
