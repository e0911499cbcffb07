"""Detect and mask personal data (PII) by combining rule-based matches with span model predictions."""

from __future__ import annotations

from bisect import bisect_right
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from orderloom.llm.batches import add_columns, decodable_text
from orderloom.llm.corpus import unique_column_name
from orderloom.llm.pii_model import TRIGGER_PATTERN, default_span_model, predict_spans
from orderloom.llm.pii_patterns import KINDS, Span, find_base_spans
from orderloom.llm.semi_crf import SemiCrf


def detect_spans(text: str, model: SemiCrf) -> tuple[list[Span], list[Span]]:
    """Return the rule-based (base) spans and the model spans that are not contained in any of them."""
    base_spans = find_base_spans(text)
    sorted_spans = sorted(base_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [0, *accumulate((span.end for span in sorted_spans), max)]
    return base_spans, [
        span
        for span in predict_spans(text, model)
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _list_spans(text: str, model: SemiCrf) -> list[tuple]:
    base_spans, model_spans = detect_spans(text, model)
    spans = [(*span, True) for span in base_spans] + [
        (*span, False) for span in model_spans
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _mask_text(text: str, model: SemiCrf) -> str | None:
    base_spans, model_spans = detect_spans(text, model)
    parts, cursor = [], 0
    for kind, start, end in sorted(
        base_spans + model_spans, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _map_candidate_texts(texts: pa.Array, examine, otherwise) -> list:
    """Apply ``examine`` to texts that pass a vectorized regex prefilter, and use ``otherwise`` for the rest."""
    results = [otherwise] * len(texts)
    for row_idx in np.flatnonzero(
        pc.match_substring_regex(texts, TRIGGER_PATTERN).to_numpy(zero_copy_only=False)
    ):
        results[row_idx] = examine(texts[row_idx].as_py())
    return [results]


def find_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, is_base)`` sorted by ``KINDS`` order and then by start.

    Offsets are in code points. The model never removes or alters a base span, so spans may overlap. No shuffle is
    required. Null and empty texts have no spans, and long texts are scanned in full in linear time. Ties between
    segments go to the longest. Rows are processed independently, including duplicates; empty input gives empty
    output. Other columns pass through, nulls included, but an existing ``spans`` column is replaced.
    """
    find_spans = partial(
        _map_candidate_texts,
        examine=partial(_list_spans, model=model or default_span_model()),
        otherwise=[],
    )
    schema = (
        "spans array<struct<kind: string, start: long, end: long, is_base: boolean>>"
    )
    return add_columns(docs, decodable_text(), schema, find_spans)


def mask_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a tag such as ``<EMAIL>``; overlapping spans share one tag.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged. If an ``n_chars``
    column exists, it is recomputed for masked texts.
    """
    masked_column = unique_column_name(docs, "masked")
    mask_texts = partial(
        _map_candidate_texts,
        examine=partial(_mask_text, model=model or default_span_model()),
        otherwise=None,
    )
    dtypes = dict(docs.dtypes)
    new_values = {"text": col(masked_column), "n_chars": length(masked_column)}
    updates = {
        name: coalesce(value.cast(dtypes[name]), name)
        for name, value in new_values.items()
        if name in dtypes
    }
    return (
        add_columns(docs, decodable_text(), f"{masked_column} string", mask_texts)
        .withColumns(updates)
        .drop(masked_column)
    )
