"""Test the corpus pipeline per stage and end to end. The low-quality texts and the email address are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.corpus import table, resolve_tokenizer_path
from orderloom.sources.scratch import staged
from tests.llm.samples import replace_random_words, prose, write_corpus

CLEAN_DOCS = {n: prose(n) for n in range(40)} | {
    40: prose(40, 30_000),
    41: prose(41) + " ann@example.org",
    42: " ",
}
LOW_QUALITY_DOCS = {n: prose(n).upper().replace(" ", "!! ") for n in range(100, 115)}
EXACT_DUPLICATES = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2].replace(" ", "", 1),
    202: None,
    203: "",
}
NEAR_DUPLICATES = {
    300: replace_random_words(CLEAN_DOCS[40], 1),
    301: CLEAN_DOCS[3].replace("So", "so"),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_DOCS)) for doc_id in texts]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*texts.items(), (5, CLEAN_DOCS[5])],
        labels=labels,
    )


def test_each_stage_retains_expected_documents_and_preserves_schema(spark, corpus):
    conflicting_columns = [
        "accepted",
        "kept",
        "text_key",
        "fingerprint",
        "masked",
        "length",
    ]
    docs_df = table(spark, corpus, "documents").withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    expected_ids = {
        "quality": [*CLEAN_DOCS, 5, *EXACT_DUPLICATES, *NEAR_DUPLICATES],
        "exact_dedup": [*CLEAN_DOCS, *NEAR_DUPLICATES],
        "simhash_near_dedup": CLEAN_DOCS,
        "pii": CLEAN_DOCS,
    }
    *cleaning_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    assert [name for name, _ in cleaning_stages] == list(expected_ids)
    for name, stage in cleaning_stages:
        input_dtypes, docs_df = docs_df.dtypes, staged(stage(spark, docs_df, corpus))
        actual = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and sorted(
            row.doc_id for row in actual
        ) == sorted(expected_ids[name])
        assert {row[column] for row in actual for column in conflicting_columns} == {
            "mine"
        }
    assert {row.doc_id for row in pack(spark, docs_df, corpus).collect()} == set(
        CLEAN_DOCS
    )


def test_packed_pieces_decode_to_clean_masked_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + piece.ids
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {41: prose(41) + " <EMAIL>"}


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
