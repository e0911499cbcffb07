"""Queries that run the corpus operators with production settings on the full tables of a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from orderloom.llm import (
    exact_dedup,
    language,
    packing,
    pii,
    quality,
    sentence_pieces,
    simhash,
    toxicity,
)
from orderloom.llm.corpus import text_or_empty, table, resolve_tokenizer_path
from orderloom.llm.gated_attention import AttentionNetwork
from orderloom.llm.language_profiles import fit_profiles
from orderloom.llm.pii_patterns import BASE_KINDS
from orderloom.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Flag the test split: one fifth of the documents, selected by id checksum. No model trains on their labels."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def _load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return table(spark, corpus_dir, "labels").filter(~is_held_out())


def quality_network(spark: SparkSession, corpus_dir: str) -> AttentionNetwork:
    """Fit the quality classifier on the labelled documents that are not held out."""
    return quality.fit_quality_model(
        table(spark, corpus_dir, "documents"), _load_training_labels(spark, corpus_dir)
    )


def piece_encoding(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = table(spark, corpus_dir, "documents")
    encoded = sentence_pieces.encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and a toxicity flag."""
    docs = table(spark, corpus_dir, "documents")
    scored = toxicity.score_severity(
        docs, toxicity.fit_severity(docs, _load_training_labels(spark, corpus_dir))
    )
    return scored.select("doc_id", "severity", "grade", "score", "toxic")


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 2,048-token context window."""
    docs = table(spark, corpus_dir, "documents").withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each web page and document, using the documents' language labels as candidates.

    Each row has either a ``doc_id`` or a ``page_id``. Documents have no declared language and use their source
    as the host.
    """
    docs = table(spark, corpus_dir, "documents")
    doc_texts = docs.select("doc_id", col("source").alias("url"), "text")
    all_texts = doc_texts.unionByName(
        language.parse_pages(table(spark, corpus_dir, "pages")),
        allowMissingColumns=True,
    )
    return language.identify_languages(
        all_texts, fit_profiles(docs), ["doc_id", "page_id"]
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans as a string, with counts and a digest of the pattern-matched spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_personal_data(table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias("n_added"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    result = simhash.find_near_duplicates(table(spark, corpus_dir, "documents"))
    return result.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    result = exact_dedup.find_exact_duplicates(table(spark, corpus_dir, "documents"))
    return result.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    scored = quality.score_quality(
        table(spark, corpus_dir, "documents"), quality_network(spark, corpus_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "focus_passage",
    )


def packing_plan(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 1,024-token sequences, with a checksum instead of its token ids."""
    docs = table(spark, corpus_dir, "documents")
    chunks = packing.split_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    chunk_metadata = packing.with_checksums(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    return packing.best_fit_decreasing(chunk_metadata, packing.compute_num_shards(docs))
