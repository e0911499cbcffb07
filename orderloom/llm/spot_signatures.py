"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

A spot signature is a stopword (the anchor) plus a chain of the content words that follow it. Stopwords are
common in prose and rare in menus, so the signatures capture a page's main content and little of its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.corpus import text_or_empty, columns_except

SIMILARITY_THRESHOLD = 0.8
# Articles, conjunctions, prepositions and auxiliary verbs of English, French, German and Spanish.
STOPWORDS = (
    "a an and are as at be by for from has have in is it of on that the this to was were with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las lo los no para por se su una y"
).split()

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Guards against floating-point error when a set size falls exactly on a partition boundary.
EPSILON = 1e-9


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return transform(array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class SpotRule:
    """Signature rule: after each anchor, take every ``spacing``-th non-anchor word, up to ``chain_length`` words."""

    anchors: Sequence[str] = tuple(STOPWORDS)
    chain_length: int = 2
    spacing: int = 1

    def signatures(self, text: Column) -> Column:
        """Return a non-empty, sorted array of distinct 64-bit signature hashes. Linear in the text length.

        Case and punctuation are ignored, and chains are truncated at the end of the text. If no anchor is
        followed by a content word, every word is used as an anchor. A text with no words is hashed as a whole.
        """

        def hash_words(words: Column) -> Column:
            fallback = transform(
                words, lambda word, pos: self._signature(word, words, pos + 1)
            )
            hashes = _let(
                self._spots(words),
                lambda spots: when(F.size(spots) > 0, spots).otherwise(fallback),
            )
            return when(F.size(words) > 0, hashes).otherwise(array(xxhash64(text)))

        return sort_array(
            array_distinct(
                _let(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), hash_words)
            )
        )

    def _signature(
        self, anchor: Column, content_words: Column, start: Column
    ) -> Column:
        offsets = range(
            self.spacing - 1, self.spacing * self.chain_length, self.spacing
        )
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def _spots(self, words: Column) -> Column:
        """Hash each anchor with its chain. The chain of the n-th anchor, at position p, starts at content word p - n."""

        def hash_chains(anchor_positions: Column, content_words: Column) -> Column:
            def hash_chain(pos: Column, anchor_idx: Column) -> Column:
                return when(
                    pos - anchor_idx < F.size(content_words),
                    self._signature(words[pos], content_words, pos - anchor_idx),
                )

            return array_compact(transform(array_compact(anchor_positions), hash_chain))

        def build_signatures(anchor_positions: Column) -> Column:
            content_words = F.filter(
                words, lambda word, pos: anchor_positions[pos].isNull()
            )
            return _let(
                content_words,
                lambda content_words: hash_chains(anchor_positions, content_words),
            )

        return _let(
            transform(words, lambda word, pos: when(word.isin(*self.anchors), pos)),
            build_signatures,
        )


def serialize_signatures(signatures: Column | str) -> Column:
    """Serialize a signature array as a string of comma-separated hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), ",")


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    total_size = F.size(left) + F.size(right)
    return _let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def length_partition(size: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Partition by set size so that sets with similarity >= ``threshold`` are in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(size) / (EPSILON - math.log(threshold)))


def pruned_jaccard(
    left: Column, right: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Return the Jaccard similarity, or null if the set sizes alone rule out reaching ``threshold``."""
    sizes = F.size(left), F.size(right)
    same_or_adjacent = (
        F.abs(
            length_partition(sizes[0], threshold)
            - length_partition(sizes[1], threshold)
        )
        <= 1
    )
    return when(
        same_or_adjacent & (least(*sizes) / greatest(*sizes) >= threshold),
        jaccard(left, right),
    )


def _with_columns_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns through a generator, so the optimizer does not recompute them for each reference."""
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*columns_except(df, columns), inline(array(record)))


def add_signatures(docs: DataFrame, rule: SpotRule = SpotRule()) -> DataFrame:
    """Add a ``signatures`` column that fingerprints the full, untruncated text. Does not shuffle.

    Identical texts get identical fingerprints, and null is treated as an empty string. Rows are processed
    independently, including duplicates; empty input gives empty output. Other columns are preserved,
    including nulls, but an existing ``signatures`` column is overwritten.
    """
    return _with_columns_computed_once(
        docs, {"signatures": rule.signatures(text_or_empty())}
    )


def compare_texts(
    docs: DataFrame,
    other_cols: Sequence[str],
    threshold: float = SIMILARITY_THRESHOLD,
    rule: SpotRule = SpotRule(),
) -> DataFrame:
    """Apply ``add_signatures`` and compare each text with other text columns in its row, such as earlier versions.

    Adds ``length_partition`` and, for each column ``x`` in ``other_cols``, ``x_signatures``, the exact Jaccard
    similarity ``near_x``, and ``duplicates_x``, which is true when the similarity is at least ``threshold``.
    """
    signatures = col("signatures")
    signature_cols = {name: f"{name}_signatures" for name in other_cols}
    signatures_df = _with_columns_computed_once(
        add_signatures(docs, rule),
        {
            signature_cols[name]: rule.signatures(text_or_empty(name))
            for name in other_cols
        },
    )
    comparisons = {"length_partition": length_partition(F.size(signatures), threshold)}
    for name, signature_col in signature_cols.items():
        is_duplicate = (
            pruned_jaccard(signatures, col(signature_col), threshold) >= threshold
        )
        comparisons[f"near_{name}"] = jaccard(signatures, col(signature_col))
        comparisons[f"duplicates_{name}"] = coalesce(is_duplicate, lit(False))
    return signatures_df.withColumns(comparisons)
