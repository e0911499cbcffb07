"""Test SentencePiece encoding and token counting against the tokenizer libraries and brute-force references."""

from __future__ import annotations

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderloom.llm import chunks, queries
from orderloom.llm.batches import block_ranges
from orderloom.llm.byte_level import END_MARK, TokenizerFile
from orderloom.llm.corpus import resolve_tokenizer_path
from orderloom.llm.piece_lattice import UNKNOWN_PENALTY, Segmenter
from orderloom.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from orderloom.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
    read_table,
)
from tests.support import assert_same_rows, executed_plan, make_df, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    " ",
    " ",
    "▁",
    "'s",
    "the",
    "A",
    "é",
    "́",
    "1",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
        "".join
    ),
    max_size=4,
)
hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)


@cache
def piece_models() -> tuple[PieceCodec, SentencePieceProcessor]:
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    return PieceCodec(path), SentencePieceProcessor(model_file=path)


@cache
def counters(name: str = queries.COUNTING_TOKENIZER) -> tuple[TokenCounter, Tokenizer]:
    return TokenCounter(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_token_count(
    text: str | None, name: str = queries.COUNTING_TOKENIZER
) -> int:
    return len(counters(name)[1].encode(text or "", add_special_tokens=False))


@hypothesis_settings
@given(TEXTS)
def test_round_trip_matches_sentencepiece(texts):
    codec, reference = piece_models()
    ids, decoded = codec.round_trip(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert decoded == [text.replace("▁", " ") for text in texts]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    codec, reference = piece_models()
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32())))[0] == [
        reference.decode(ids) for ids in id_lists
    ]


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(1)
    scores = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.uniform(1, 6)
        for _ in range(40)
    }
    all_scores = dict.fromkeys("abc?", min(scores.values()) - UNKNOWN_PENALTY) | scores

    def compute_best_score(text: str) -> float:
        prefixes = [
            text[:size] for size in range(1, len(text) + 1) if text[:size] in all_scores
        ]
        return max(
            (
                all_scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    segmenter = Segmenter(scores, by_merges=False)
    for text in (
        "".join(rng.choices("aabbcc?", k=rng.randint(0, 11))) for _ in range(200)
    ):
        pieces = segmenter.cut(text)
        assert "".join(pieces) == text and sum(
            map(all_scores.get, pieces)
        ) == pytest.approx(compute_best_score(text))


def test_segmentation_ties_prefer_longer_final_piece():
    assert Segmenter({"a": -1.5, "aa": -2.5}, by_merges=False).cut("aaa") == ["a", "aa"]


def test_edge_case_documents_round_trip(spark):
    data = make_edge_case_documents()
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, data, ["IDS", "decoded"]), path), path
    )
    assert decoded_df.columns == ["doc_id", "text", "odd.name", "ids", "decoded"]
    assert_same_rows(
        rows(decoded_df),
        [(n, t, None, piece_models()[1].encode(t or ""), t or "") for n, t in data],
    )
    assert rows(decode_pieces(encode_pieces(documents(spark, []), path), path)) == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = make_df(
        spark, [(None,), ([],), ([None],), ([2**40, -5],)], "ids array<long>"
    )
    decoded_df = decode_pieces(ids_df, resolve_tokenizer_path(queries.PIECE_MODEL))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", " ⁇ ", " ⁇  ⁇ "]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@hypothesis_settings
@given(TEXTS)
def test_token_counts_match_reference_tokenizer(name, texts):
    (counts,) = counters(name)[0](pa.array(texts, pa.string()))
    assert counts.tolist() == [reference_token_count(text, name) for text in texts]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_fast_paths_match_reference_tokenizer(name):
    rng, (counter, reference) = random.Random(2), counters(name)
    parts = [
        *map(chr, range(256)),
        *FRAGMENTS * 8,
        *prose(1, 300).split(),
        *(char * 9 for char in "=-.0a "),
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(10_000)]
    texts += [
        "".join(f"a{chr(code)}'s {chr(code)}1" for code in range(n, n + 32))
        for n in range(0, 0x3200, 32)
    ]
    texts += ["", "\uffff", " " * 30_000]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = TokenizerFile(resolve_tokenizer_path(name)).encoder()(texts)
    assert encoded.tolist() == [
        token_id for ids in expected for token_id in (*ids, END_MARK)
    ]
    assert counter(pa.array(texts))[0].tolist() == list(map(len, expected))


def test_pairs_of_equal_rank_merge_from_the_left():
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_very_long_word_is_counted_and_encoded_without_truncation():
    word = "".join(filter(str.isalpha, prose(4, 25_000)))[:100_000]
    codec, reference = piece_models()
    assert counters()[0](pa.array([word]))[0].tolist() == [reference_token_count(word)]
    assert codec.encode(pa.array([word]))[0].to_pylist() == [reference.encode(word)]


def test_count_tokens_handles_edge_case_documents(spark):
    data = make_edge_case_documents()
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    counts_df = count_tokens(documents(spark, data, ["N_Tokens"]), path)
    assert_same_rows(
        rows(counts_df),
        [(doc_id, text, None, reference_token_count(text)) for doc_id, text in data],
    )
    assert rows(count_tokens(documents(spark, []), path)) == []


def test_cache_overflow_does_not_affect_token_counts(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 7)
    counter = TokenCounter(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    for text in map(prose, [1, 2, 1, 3]):
        assert counter(pa.array([text]))[0].tolist() == [reference_token_count(text)]


def test_texts_are_not_chunked_when_tokenizer_adds_prefix_space(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    reference = Tokenizer.from_file(str(tmp_path / "spaced.json"))
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer_file = TokenizerFile(str(tmp_path / "spaced.json"))
    assert tokenizer_file.separators() == b""
    assert tokenizer_file.encoder()(texts).tolist() == [
        n for text in texts for n in (*reference.encode(text).ids, END_MARK)
    ]
    (counts,) = TokenCounter(str(tmp_path / "spaced.json"))(pa.array(texts))
    assert counts.tolist() == [len(reference.encode(text)) for text in texts]


def test_block_ranges_cover_all_rows_without_splitting_any():
    texts = pa.array(["x" * size for size in (10, 10, 500, 0, 10)])
    assert [(block.start, block.stop) for block in block_ranges(texts, 100)] == [
        (0, 3),
        (3, 5),
    ]
    assert list(block_ranges(texts[:0])) == []


def test_queries_process_sample_corpus_in_a_single_pass(spark, small_sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_table(small_sample, "documents")
    }
    counts = {n: reference_token_count(text) for n, text in texts.items()}
    counts_df = queries.token_counts(spark, small_sample)
    assert_same_rows(
        rows(counts_df),
        [
            (n, len(texts[n].encode()), count, count > 2048)
            for n, count in counts.items()
        ],
    )
    plan = executed_plan(counts_df.filter("over_limit"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "source" not in plan
    )

    encoded_df = queries.piece_encoding(spark, small_sample).select(
        "doc_id", "ids", "round_trip"
    )
    assert_same_rows(
        rows(encoded_df),
        [(n, piece_models()[1].encode(text), True) for n, text in texts.items()],
    )
