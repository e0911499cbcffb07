"""Test sequence packing against a naive best fit and by reconstructing every document from the sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import packing, queries
from orderloom.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import make_edge_case_documents, documents, read_table
from tests.support import assert_same_rows, make_df, rows


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_pieces(path: str, docs, window: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {
            start: ids[start : start + window] for start in range(0, len(ids), window)
        }
        pieces += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]
    return pieces


def assert_contiguous_sequences(pieces, window: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= window
    return sequences


@pytest.mark.parametrize("window", [1, 2, 37, 64])
def test_place_selects_best_fit_window(window):
    rng = random.Random(window)
    windows = packing.OpenWindows(window)
    used_by_window = {}
    for length in (rng.randint(1, window) for _ in range(600)):
        expected_offset = max(
            (used for used in used_by_window.values() if used + length <= window),
            default=0,
        )
        window_id, offset = windows.place(length)
        assert offset == used_by_window.get(window_id, 0) == expected_offset
        used_by_window[window_id] = offset + length


def test_place_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="9 tokens"):
        packing.OpenWindows(8).place(9)


def test_packs_longest_pieces_first_and_breaks_ties_by_doc_id(spark):
    lengths = {1: 2, 2: 6, 3: 3, 4: 6, 5: 4, 6: 7}
    schema = "doc_id long, start long, length long, shard string, Offset string"
    pieces_df = make_df(
        spark,
        [(n, 0, length, "mine", "earlier") for n, length in lengths.items()],
        schema,
    )
    packed_df = packing.best_fit_decreasing(pieces_df, 1, window=10).select(
        "doc_id", "sequence_id", "offset", "shard"
    )
    expected = [(6, 0, 0), (2, 1, 0), (4, 2, 0), (5, 2, 6), (3, 0, 7), (1, 1, 6)]
    assert_same_rows(rows(packed_df), [(*row, "mine") for row in expected])


def test_edge_case_documents_are_packed_losslessly_and_padded(spark, path):
    data = make_edge_case_documents()
    packed_df = packing.pack_documents(
        documents(spark, data, ["start", "ids", "shard"]), path, window=96
    )
    pieces = packed_df.collect()
    assert_same_rows([piece[:5] for piece in pieces], reference_pieces(path, data, 96))
    sequences = assert_contiguous_sequences(pieces, 96)
    for sequence in packing.assemble_sequences(packed_df, window=96).collect():
        sequence_pieces = sequences.pop(sequence.sequence_id)
        padded_length = sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 96
        assert sequence.ids == b"".join(piece.ids for piece in sequence_pieces).ljust(
            4 * padded_length, b"\0"
        )
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]
    assert not sequences
    assert rows(packing.pack_documents(documents(spark, []), path)) == []


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    schema = "sequence_id long, doc_id long, offset long, length long, ids binary"
    pieces_df = make_df(spark, [(n, n, 0, n, b"\1\0\0\0" * n) for n in (3, 4)], schema)
    sequences = packing.assemble_sequences(pieces_df, window=8, pad_id=7).collect()
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in sequences) == [
        [1] * 4,
        [1] * 3 + [7] * 5,
    ]


def test_sharded_packing_has_unique_sequence_ids_and_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(3)
    pieces_df = make_df(
        spark,
        [(n, 0, rng.randint(1, 50)) for n in range(900)],
        "doc_id long, start long, length long",
    )
    first, second = (
        packing.best_fit_decreasing(pieces_df.repartition(n), 5, window=50).collect()
        for n in (1, 7)
    )
    assert sorted(first) == sorted(second)
    assert (
        len(assert_contiguous_sequences(first, 50))
        < 1.06 * sum(piece.length for piece in first) / 50
    )


def test_sample_corpus_has_low_padding_overhead(spark, sample, path):
    plan = queries.packing_plan(spark, sample).collect()
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    expected = [
        (*span, zlib.crc32(ids), doc_length)
        for *span, doc_length, ids in reference_pieces(path, docs, 1024)
    ]
    assert_same_rows([piece[:5] for piece in plan], expected)
    assert (
        len(assert_contiguous_sequences(plan, 1024))
        < 1.005 * sum(piece.length for piece in plan) / 1024
    )
