"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

``P(grade > k) = sigmoid(weights . features - thresholds[k])``, with shared weights and increasing thresholds.
Each text is split into overlapping fixed-size passages and graded on its highest-scoring passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, log, when

from orderloom.llm.batches import (
    add_columns,
    to_list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_ids,
    segment_positions,
    decodable_text,
    to_values_and_offsets,
)
from orderloom.llm.corpus import sample_labelled_documents
from orderloom.llm.descent import Adam, sigmoid
from orderloom.llm.words import (
    PREFIX_MASKS,
    PREFIX_BYTES,
    LETTERS,
    Words,
    mix64,
    split_words,
)
from orderloom.sources.scratch import checkpoint_with_metrics

SAMPLE_DOCUMENTS = 20_000
MAX_FEATURES = 2_048
STEM_BYTES = range(4, PREFIX_BYTES + 1)
# Minimum log-likelihood ratio in favour of toxic documents for selecting a feature. At this minimum the L1 penalty
# is WEIGHT_PENALTY; it decreases with the square of the ratio, as in the adaptive lasso (Zou, 2006).
MIN_EVIDENCE = 5.0
WEIGHT_PENALTY = 0.5
WEIGHT_DECAY = 0.02
PASSAGE_WORDS = 256
# A feature is ambiguous if more than this fraction of the documents containing it are clean.
AMBIGUOUS_SHARE = 0.1
# Ambiguous features also occur by chance, so their value is halved in a passage with this many features.
CHANCE_SIZE = 500
# A feature is a toxicity marker if at least this fraction of the documents containing it are toxic.
MARKER_PRECISION = 0.9
_FEATURE_HASH_BITS = 44
_PASSAGE_BATCH_SIZE = 2_048
_TRAINING_STEPS = 500


def _words(texts: pa.Array) -> Words:
    return split_words(*to_bytes_and_offsets(pc.utf8_lower(texts)), LETTERS)


def _extract_span_features(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for each span of words, with per-span offsets. Spans may overlap."""
    span_offsets = lengths_to_offsets(lengths)
    word_idx = np.repeat(starts, lengths) + segment_positions(span_offsets)
    span_bits = segment_ids(span_offsets).astype(np.uint64) << _FEATURE_HASH_BITS
    word_keys, unique_idx = np.unique(
        span_bits | words.key[word_idx] >> (64 - _FEATURE_HASH_BITS), return_index=True
    )
    key_arrays = [word_keys]
    for stem_size in STEM_BYTES:
        unique_idx = unique_idx[words.size[word_idx[unique_idx]] >= stem_size]
        stem_hashes = mix64(
            words.head[word_idx[unique_idx]] & PREFIX_MASKS[stem_size]
        ) >> (64 - _FEATURE_HASH_BITS)
        stem_keys, suffix_counts = np.unique(
            span_bits[unique_idx] | stem_hashes, return_counts=True
        )
        key_arrays += [stem_keys, stem_keys[suffix_counts > 1] ^ 1]
    packed_keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    return packed_keys & ((1 << _FEATURE_HASH_BITS) - 1), np.searchsorted(
        packed_keys >> _FEATURE_HASH_BITS, np.arange(len(span_offsets))
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes for each text, with per-text offsets.

    The features are words, their stems, and stems that occur with multiple suffixes, so the model
    generalizes to inflections of a toxic word that are absent from the labelled data.
    """
    words = _words(texts)
    return _extract_span_features(words, words.bounds[:-1], np.diff(words.bounds))


def _extract_vocabulary_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split texts into passages and look up their features in a sorted vocabulary.

    Returns the vocabulary indices, per-passage offsets into them, each passage's feature count (including
    out-of-vocabulary features), and per-text offsets into the passages. Passages overlap by half, and the
    last is aligned to the end of the text. A text of up to ``PASSAGE_WORDS`` words is a single passage.
    """
    words, stride = _words(texts), PASSAGE_WORDS // 2
    word_counts = np.diff(words.bounds)
    last_start = np.maximum(word_counts - PASSAGE_WORDS, 0)
    bag_offsets = lengths_to_offsets(-(-last_start // stride) + 1)
    text_ids = segment_ids(bag_offsets)
    starts = words.bounds[text_ids] + np.minimum(
        segment_positions(bag_offsets) * stride, last_start[text_ids]
    )
    lengths = (word_counts - last_start)[text_ids]

    def featurize_batch(passage_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, offsets = _extract_span_features(
            words, starts[passage_ids], lengths[passage_ids]
        )
        vocab_idx = np.searchsorted(vocabulary, hashes)
        matched_idx = np.flatnonzero(np.append(vocabulary, -1)[vocab_idx] == hashes)
        return (
            vocab_idx[matched_idx],
            np.diff(np.searchsorted(matched_idx, offsets)),
            np.diff(offsets),
        )

    batches = np.array_split(
        np.arange(len(text_ids)), len(text_ids) // _PASSAGE_BATCH_SIZE + 1
    )
    feature_ids, matched_counts, passage_sizes = map(
        np.concatenate, zip(*map(featurize_batch, batches))
    )
    return feature_ids, lengths_to_offsets(matched_counts), passage_sizes, bag_offsets


def _text_feature_arrays(texts: pa.Array) -> list:
    return [to_list_array(*extract_text_features(texts))]


def _vocabulary_feature_arrays(texts: pa.Array, vocabulary: np.ndarray) -> list:
    feature_ids, offsets, passage_sizes, bag_offsets = _extract_vocabulary_features(
        texts, vocabulary
    )
    return [
        to_list_array(feature_ids, offsets[bag_offsets]),
        to_list_array(np.diff(offsets), bag_offsets),
        to_list_array(passage_sizes, bag_offsets),
    ]


def _compute_feature_values(
    is_ambiguous: np.ndarray, offsets: np.ndarray, passage_sizes: np.ndarray
) -> np.ndarray:
    return np.where(
        is_ambiguous,
        CHANCE_SIZE / (CHANCE_SIZE + passage_sizes[segment_ids(offsets)]),
        1.0,
    )


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal model: sorted feature hashes, ambiguity flags, weights, and thresholds between adjacent grades."""

    vocabulary: np.ndarray
    is_ambiguous: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def __call__(self, texts: pa.Array) -> list:
        feature_ids, offsets, passage_sizes, bag_offsets = _extract_vocabulary_features(
            texts, self.vocabulary
        )
        feature_values = _compute_feature_values(
            self.is_ambiguous[feature_ids], offsets, passage_sizes
        )
        passage_scores = np.bincount(
            segment_ids(offsets),
            self.weights[feature_ids] * feature_values,
            len(passage_sizes),
        )
        prob_above = sigmoid(
            np.maximum.reduceat(passage_scores, bag_offsets[:-1])[:, None]
            - self.thresholds
        )
        return [
            prob_above.sum(axis=1),
            (prob_above > 0.5).sum(axis=1),
            prob_above[:, 0],
            prob_above[:, 0] > 0.5,
        ]


def fit_ordinal(
    feature_ids: np.ndarray,
    feature_values: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    l1_penalties: np.ndarray,
    bag_offsets: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood on sparse rows in CSR format.

    Each grade labels one row or, if ``bag_offsets`` is given, the highest-scoring row in a bag of rows
    (multiple-instance learning). Weights are non-negative so that clean text cannot offset toxic text, and
    ``l1_penalties`` shrink most of them to 0. Each threshold is fitted as a positive gap above the previous one.
    """
    bag_offsets = np.arange(len(offsets)) if bag_offsets is None else bag_offsets
    row_ids = segment_ids(offsets)
    bag_ids = segment_ids(bag_offsets)
    num_levels = max(int(grades.max(initial=0)), 1)
    weights = np.zeros(len(l1_penalties))
    gaps = np.zeros(num_levels)
    gaps[0] = np.log((np.sum(grades == 0) + 2) / (np.sum(grades > 0) + 1))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([gaps[0], *np.exp(gaps[1:])])

    optimizer = Adam([weights, gaps], 0.2, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        row_scores = np.bincount(
            row_ids, weights[feature_ids] * feature_values, len(bag_ids)
        )
        bag_scores = np.maximum.reduceat(row_scores, bag_offsets[:-1])
        is_bag_max = row_scores == bag_scores[bag_ids]
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        prob_at_least = sigmoid(bag_scores - cutpoints[grades])
        prob_above = sigmoid(bag_scores - cutpoints[grades + 1])
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
        cutpoint_grad = np.bincount(
            grades, 1 - prob_at_least + gap_term, num_levels + 2
        )
        cutpoint_grad = cutpoint_grad - np.bincount(
            grades + 1, prob_above + gap_term, num_levels + 2
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.array(
            [1, *np.exp(gaps[1:])]
        )
        row_grad = (
            is_bag_max
            * (
                (prob_at_least + prob_above - 1)
                / np.bincount(bag_ids, is_bag_max, len(grades))
            )[bag_ids]
        )
        weight_grad = np.bincount(
            feature_ids, row_grad[row_ids] * feature_values, len(weights)
        )
        optimizer.step([weight_grad + l1_penalties + WEIGHT_DECAY * weights, gap_grad])
        np.maximum(weights, 0, out=weights)
    return weights, compute_thresholds()


def flags_to_grades(
    feature_ids: np.ndarray, offsets: np.ndarray, flags: np.ndarray, num_levels: int
) -> np.ndarray:
    """Bin flagged rows into up to ``num_levels`` grades by quantiles of their toxicity marker counts."""
    row_ids = segment_ids(offsets)
    is_marker = np.bincount(feature_ids, flags[row_ids]) >= MARKER_PRECISION * (
        np.bincount(feature_ids) + 1
    )
    marker_counts = np.bincount(row_ids, is_marker[feature_ids], len(flags))[flags > 0]
    bin_ids = np.searchsorted(
        np.quantile(marker_counts, np.arange(1, num_levels) / num_levels), marker_counts
    )
    grades = flags.copy()
    grades[flags > 0] += np.unique(bin_ids, return_inverse=True)[1]
    return grades


def _select_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> dict[int, float]:
    """Return the features most associated with toxic documents and their log-likelihood ratios, sorted by hash."""

    def llr_term(count: Column, base_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (F.count("*") * base_rate))
        ).otherwise(0.0)

    toxic_count = count_if(col("label") > 0)
    clean_count = count_if(col("label") <= 0)
    llr = when(
        toxic_count > F.count("*") * toxic_rate,
        llr_term(toxic_count, toxic_rate) + llr_term(clean_count, 1 - toxic_rate),
    )
    features_df = add_columns(
        sample, decodable_text(), "features array<long>", _text_feature_arrays
    )
    ranked_df = (
        features_df.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(llr.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
    )
    return dict(sorted(ranked_df.take(max_features)))


def _fit_from_features(
    table: pa.Table, vocabulary: np.ndarray, llr: np.ndarray, num_levels: int
) -> SeverityModel:
    """Fit on each text's ``label``, its vocabulary indices (``known``), and its per-passage ``counts`` and ``sizes``."""
    feature_ids, text_offsets = to_values_and_offsets(table["known"])
    passage_sizes, bag_offsets = to_values_and_offsets(table["sizes"])
    offsets = lengths_to_offsets(to_values_and_offsets(table["counts"])[0])
    vocab_size = len(vocabulary)
    text_ids, text_feature_ids = np.divmod(
        np.unique(segment_ids(text_offsets) * vocab_size + feature_ids), vocab_size
    )

    grades = np.maximum(table["label"].to_numpy(), 0).astype(np.int64)
    if grades.max(initial=0) == 1:
        grades = flags_to_grades(
            text_feature_ids,
            np.searchsorted(text_ids, np.arange(len(bag_offsets))),
            grades,
            num_levels,
        )
    clean_counts = np.bincount(text_feature_ids, grades[text_ids] == 0, vocab_size)
    is_ambiguous = clean_counts > AMBIGUOUS_SHARE * np.bincount(
        text_feature_ids, minlength=vocab_size
    )
    feature_values = _compute_feature_values(
        is_ambiguous[feature_ids], offsets, passage_sizes
    )
    l1_penalties = WEIGHT_PENALTY * (MIN_EVIDENCE / llr) ** 2
    return SeverityModel(
        vocabulary,
        is_ambiguous,
        *fit_ordinal(
            feature_ids, feature_values, offsets, grades, l1_penalties, bag_offsets
        ),
    )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_levels: int = 3,
    sample_size: int = SAMPLE_DOCUMENTS,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a severity model on up to ``sample_size`` documents, graded from 0 (clean) upward in ``labels[label_col]``.

    Spark selects up to ``max_features`` features, and only their indices are collected to the driver. Binary
    labels are first expanded into ``num_levels`` toxic grades by ``flags_to_grades``. Null labels are ignored.
    If either clean or toxic examples are missing, every text gets the same score; if both are, every text is clean.
    """
    sample, counts = checkpoint_with_metrics(
        sample_labelled_documents(docs, labels, label_col, sample_size),
        all=F.count("*"),
        toxic=count_if(col("label") > 0),
    )
    has_both_classes = 0 < counts["toxic"] < counts["all"]
    selected_features = (
        _select_features(sample, counts["toxic"] / counts["all"], max_features)
        if has_both_classes
        else {}
    )
    vocabulary = np.fromiter(selected_features, np.int64)
    llr = np.fromiter(selected_features.values(), float)
    featurize = partial(_vocabulary_feature_arrays, vocabulary=vocabulary)
    features_df = add_columns(
        sample,
        decodable_text(),
        "known array<int>, counts array<int>, sizes array<int>",
        featurize,
    )
    return _fit_from_features(
        features_df.drop("text").toArrow().sort_by("doc_id"),
        vocabulary,
        llr,
        num_levels,
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``score`` (toxicity probability) and ``toxic``.

    Does not shuffle. Each text is graded on its highest-scoring passage, so clean text cannot dilute toxic
    content. Null and empty texts have no features and get the lowest score, and a probability of exactly 0.5
    is not toxic. Rows are processed independently, including duplicates; empty input gives empty output.
    Other columns are preserved, including nulls, unless an output column overwrites them.
    """
    return add_columns(
        docs,
        decodable_text(),
        "severity double, grade int, score double, toxic boolean",
        model,
    )
