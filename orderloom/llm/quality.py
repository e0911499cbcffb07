"""An attention-based multiple-instance quality classifier: documents are bags of passages with one label each."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from orderloom.llm.batches import (
    add_columns,
    to_list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_ids,
    segment_positions,
    to_values_and_offsets,
)
from orderloom.llm.corpus import (
    text_or_empty,
    sample_labelled_documents,
    unique_column_name,
)
from orderloom.llm.gated_attention import AttentionNetwork, fit_network
from orderloom.llm.words import NON_SPACE, Words, mix64, split_words
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.scratch import checkpoint_with_metrics

PASSAGE_WORDS = 64
THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 10_000
PASSAGE_BUDGET = 320_000

# Byte classes whose frequencies are used as passage features. One extra class covers all remaining bytes.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_BUCKET_BITS = 5
_MAX_WORD_LENGTH = 12
FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + 2**_WORD_BUCKET_BITS + 4


def _class_fractions(
    class_ids: np.ndarray, offsets: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of each segment's elements that fall in each class."""
    lengths = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(lengths)) * num_classes, lengths)
    bin_ids += class_ids
    return (
        np.bincount(bin_ids, minlength=len(lengths) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(lengths, 1)[:, None]
    )


def _flag_repeated_keys(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that already occurred earlier in the same segment."""
    is_repeated = np.ones(len(keys), bool)
    is_repeated[
        np.unique(
            keys + mix64(segment_ids(offsets).view(np.uint64)), return_index=True
        )[1]
    ] = False
    return is_repeated


def _repetition_flags(words: Words, passages: np.ndarray) -> list[np.ndarray]:
    """Return three word masks: repeats the previous word, repeats within its passage, ends a repeated bigram of its text."""
    previous_keys = np.where(
        segment_positions(words.bounds) > 0, np.roll(words.key, 1), 0
    )
    bigram_keys = mix64(previous_keys) + words.key
    return [
        words.key == previous_keys,
        _flag_repeated_keys(words.key, passages),
        _flag_repeated_keys(bigram_keys, words.bounds),
    ]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``FEATURE_COUNT`` features in [0, 1] per passage, and each text's row offsets.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words is one passage.
    The features cover character classes, word lengths, hashed words, repetition and passage length.
    """
    data, byte_offsets = to_bytes_and_offsets(texts)
    words = split_words(data, byte_offsets, NON_SPACE)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_idx = segment_ids(bag_offsets)
    passage_idx = segment_positions(bag_offsets)
    first_word = (
        words.bounds[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx]
    )
    first_byte = np.where(
        passage_idx == 0, byte_offsets[text_idx], np.append(words.start, 0)[first_word]
    )
    passage_word_offsets = np.append(first_word, len(words.key))
    passage_byte_offsets = np.append(first_byte, len(data))
    fractions = [
        _class_fractions(
            _BYTE_TO_CLASS[data], passage_byte_offsets, len(_BYTE_CLASSES) + 1
        ),
        _class_fractions(
            np.minimum(words.size, _MAX_WORD_LENGTH) - 1,
            passage_word_offsets,
            _MAX_WORD_LENGTH,
        ),
        _class_fractions(
            (words.key >> (64 - _WORD_BUCKET_BITS)).view(np.int64),
            passage_word_offsets,
            2**_WORD_BUCKET_BITS,
        ),
        *(
            _class_fractions(flags, passage_word_offsets, 2)[:, 1:]
            for flags in _repetition_flags(words, passage_word_offsets)
        ),
        np.diff(passage_word_offsets)[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(fractions)), bag_offsets


def _extract_training_features(texts: pa.Array) -> list:
    features, bag_offsets = extract_passage_features(texts)
    return [
        to_list_array(features.astype(np.float32).ravel(), bag_offsets * FEATURE_COUNT),
        np.diff(bag_offsets),
    ]


def _sample_within_budget(bags: DataFrame, passage_budget: int) -> DataFrame:
    """Sample document ids in hash order until their cumulative passage count reaches the budget."""
    running_total = F.sum("passages").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    preceding_totals = bags.select(
        "doc_id", (running_total - col("passages")).alias("earlier")
    )
    return preceding_totals.filter(col("earlier") < passage_budget).select("doc_id")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = SAMPLE_DOCUMENTS,
    passage_budget: int = PASSAGE_BUDGET,
) -> AttentionNetwork:
    """Fit the classifier on ``labels[label_col]``, where 1 is good and 0 is bad. Null labels are ignored.

    Training uses every passage of at most ``max_documents`` documents. Sampling stops once it reaches
    ``passage_budget`` passages, about 100 MB by default; the document that reaches the budget is included in full.
    With no labels, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_documents)
    bags = add_columns(
        sample,
        text_or_empty(),
        "features array<float>, passages long",
        _extract_training_features,
    ).drop("text")
    bags, metrics = checkpoint_with_metrics(bags, passages=F.sum("passages"))
    if (metrics["passages"] or 0) > passage_budget:
        bags = bags.join(
            broadcast_if_small(
                _sample_within_budget(bags, passage_budget), max_documents
            ),
            "doc_id",
        )
    bags = bags.select("doc_id", "label", "features").toArrow().sort_by("doc_id")
    values, offsets = to_values_and_offsets(bags["features"])
    return fit_network(
        values.reshape(-1, FEATURE_COUNT),
        offsets // FEATURE_COUNT,
        bags["label"].to_numpy() > 0,
    )


def _score_batch(texts: pa.Array, network: AttentionNetwork, threshold: float) -> list:
    features, bag_offsets = extract_passage_features(texts)
    result = network.forward(features, bag_offsets)
    focus_idx = np.lexsort((-result.attention, segment_ids(bag_offsets)))[
        bag_offsets[:-1]
    ]
    return [
        result.score,
        (result.score >= threshold).astype(np.int32),
        np.diff(bag_offsets),
        focus_idx - bag_offsets[:-1],
    ]


def _predict_batch(
    texts: pa.Array, network: AttentionNetwork, threshold: float
) -> list:
    return [network.forward(*extract_passage_features(texts)).score >= threshold]


def score_quality(
    docs: DataFrame, network: AttentionNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``), ``n_passages`` and ``focus_passage``.

    The score depends only on the text and uses all its passages, without truncation. No shuffle is required.
    Null and empty texts are scored as one empty passage. ``focus_passage`` is the passage with the highest
    attention weight; ties go to the first. Rows are scored independently, including duplicates, and empty input
    yields empty output. Other columns are preserved, including nulls, unless an output column overwrites them.
    """
    schema = "score double, predicted int, n_passages long, focus_passage long"
    return add_columns(
        docs,
        text_or_empty(),
        schema,
        partial(_score_batch, network=network, threshold=threshold),
    )


def drop_low_quality(
    docs: DataFrame, network: AttentionNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, preserving the input schema."""
    flag_col = unique_column_name(docs, "accepted")
    flagged = add_columns(
        docs,
        text_or_empty(),
        f"{flag_col} boolean",
        partial(_predict_batch, network=network, threshold=threshold),
    )
    return flagged.filter(flag_col).drop(flag_col)
