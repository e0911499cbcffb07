"""PII detection with a semi-Markov CRF: candidate segment generation and span-level features.

An entity contains a marker (a digit, an at sign, a spelled-out email address or a known key prefix) or follows a cue
such as ``password:``. The CRF therefore only runs on candidate regions: runs of such words, plus the short uppercase
groups that follow them in account numbers. Words between regions are never part of an entity.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cache

from orderloom.llm.pii_examples import generate_synthetic_phrases
from orderloom.llm.pii_patterns import (
    KINDS,
    Span,
    match_base_kind,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from orderloom.llm.semi_crf import Candidate, Example, SemiCrf, fit_semi_crf

# Entity size limits. A token is a run of letters and digits, or any other single non-whitespace character.
MAX_SPAN_TOKENS = 16
FEWEST_CHARACTERS, MOST_CHARACTERS = 6, 128
TRAINING_PHRASES = 3_000
MAX_TRAINING_TOKENS = 48

_KEY_PREFIX = "AKIA|ghp_|GHP_"
_PII_MARKER = rf"[0-9@]|{_KEY_PREFIX}| [\[(]?(?:dot|DOT)[\])]? "
_SECRET_NAME = (
    "pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[ _-]?key"
)
_SECRET_CUE = rf"""(?i:(?:{_SECRET_NAME})["']?[ \t]*[:=]|bearer )[ \t]*["']?"""
# Prefilter: a text that does not match has no entities. The pattern is compatible with both Python and RE2.
TRIGGER_PATTERN = f"{_PII_MARKER}|{_SECRET_CUE}"
_MARKED_WORD = rf"\S+ [\[(]?(?:at|AT)[\])]? \S+(?: [\[(]?(?:dot|DOT)[\])]? \S+)+|[^\s0-9@]*(?:[0-9@]|{_KEY_PREFIX})\S*"
_LETTER_GROUP = r"[A-Z]{1,4}(?!\w)"
_CANDIDATE_REGION = re.compile(
    rf"(?<!\S)(?:{_MARKED_WORD})(?: (?:{_MARKED_WORD}|{_LETTER_GROUP}))*"
)
_CUE = re.compile(_SECRET_CUE)
_REST_OF_WORD = re.compile(r"\S*")
_HAS_PII_MARKER = re.compile(_PII_MARKER).search
_TOKEN = re.compile(r"[^\W_]+|\S")
_LETTERS = re.compile(r"[^\W\d_]+")
_FORMAT_PATTERNS = {
    "address": re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+"),
    "spelled": re.compile(r"(?i)[\w.]+ [\[(]?at[\])]? \w+( [\[(]?dot[\])]? \w+)+"),
    "ip6": re.compile(r"(?i)(?=.*::|(.*:){7})[0-9a-f]{1,4}(:[0-9a-f]{0,4}){2,7}"),
}
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){11,30}")
_CUE_WINDOW = 16
# Generated keys have at least this many characters; ordinary words rarely do.
_KEY_LENGTH = 16


def _token_shape(token: str) -> str:
    if token.isdigit():
        return f"<{min(len(token), 24)}>"
    return "a" if token.isalpha() else "x" if token.isalnum() else token


def _context_shape(characters: str) -> str:
    """Map two context characters, nearest first, to character classes. Text boundaries count as whitespace."""
    classes = (
        "9" if c.isdigit() else "a" if c.isalpha() else " " if c.isspace() else c
        for c in characters.ljust(2)
    )
    return "".join(c if c in "9a .,:-_@+=/()\"'" else "!" for c in classes)


def _classify_format(span: str, digits: str) -> str:
    if 13 <= len(digits) <= 19 and span.replace(" ", "").replace("-", "") == digits:
        return "luhn" if passes_luhn(digits) else "failed"
    if _IBAN_PATTERN.fullmatch(span) and iban_remainder(span.replace(" ", "")) == 1:
        return "iban"
    return match_base_kind(span) or next(
        (name for name, pattern in _FORMAT_PATTERNS.items() if pattern.fullmatch(span)),
        "none",
    )


def _features(
    span: str, shape: str, cue: str, left_context: str, right_context: str
) -> tuple[str, ...]:
    digits = extract_digits(span)
    span_format = _classify_format(span, digits)
    shape_symbols = "".join(
        sorted({character for character in shape if character not in "<0123456789"})
    )
    return (
        "entity",
        f"form {span_format}",
        f"shape {shape}",
        f"form and shape {span_format} {shape}",
        f"marks {shape_symbols}",
        f"marks and digits {shape_symbols} {min(len(digits), 24)}",
        f"marks and length {shape_symbols} {len(span) // 6}",
        f"opening {span[:4].lower() if span[:3].isalpha() else span[0]}",
        f"ending {span[-3:].lower() if span[-3:].isalpha() else ''}",
        f"cue {cue}",
        f"cue and marks {cue} {shape_symbols}",
        f"cue and length {cue} {len(span) >= _KEY_LENGTH}",
        f"before {left_context[0]}",
        f"before {left_context}",
        f"after {right_context[0]}",
        f"after {right_context}",
    )


def candidates(
    text: str, tokens: Sequence[tuple[int, int]], cue_offsets: Collection[int] = ()
) -> Iterator[Candidate]:
    """Yield token spans that contain a PII marker or start at a cue offset, ordered by end and then longest first."""
    shapes, span_starts = [], {}
    for last, (token_start, end) in enumerate(tokens):
        shapes.append(
            " " * (last > 0 and tokens[last - 1][1] < token_start)
            + _token_shape(text[token_start:end])
        )
        span_starts.pop(last - MAX_SPAN_TOKENS, None)
        if (
            text[token_start].isalnum()
            or text[token_start] in "+("
            or token_start in cue_offsets
        ):
            preceding_text = text[max(token_start - _CUE_WINDOW, 0) : token_start]
            span_starts[last] = (
                token_start,
                "".join(_LETTERS.findall(preceding_text)[-1:]).lower(),
                _context_shape(preceding_text[:-3:-1]),
            )
        if not text[token_start].isalnum():
            continue
        right_context = _context_shape(text[end : end + 2])
        for first, (start, cue, left_context) in span_starts.items():
            if FEWEST_CHARACTERS <= end - start <= MOST_CHARACTERS and (
                start in cue_offsets or _HAS_PII_MARKER(text, start, end)
            ):
                shape = "".join(shapes[first:]).lstrip()
                yield Candidate(
                    first,
                    last + 1,
                    _features(text[start:end], shape, cue, left_context, right_context),
                )


def _find_cue_offsets(text: str) -> set[int]:
    return {cue.end() for cue in _CUE.finditer(text)}


def _tokenize_candidate_regions(
    text: str, cue_offsets: Collection[int]
) -> Iterator[list[tuple[int, int]]]:
    """Yield the token offsets of each region: a run of words that contain a PII marker or start at a cue offset."""
    regions = []
    for start, end in sorted(
        [
            *(match.span() for match in _CANDIDATE_REGION.finditer(text)),
            *zip(cue_offsets, cue_offsets),
        ]
    ):
        if regions and end < regions[-1][1]:
            continue
        end = _REST_OF_WORD.match(text, end).end()
        if regions and text[regions[-1][1] : start] in ("", " "):
            start = regions.pop()[0]
        if start < end:
            regions.append((start, end))
    for region in regions:
        yield [token.span() for token in _TOKEN.finditer(text, *region)]


def predict_spans(text: str, model: SemiCrf) -> list[Span]:
    """Return the non-overlapping entity spans of the best segmentation, from left to right."""
    cue_offsets = _find_cue_offsets(text)
    return [
        Span(KINDS[label - 1], tokens[first][0], tokens[end - 1][1])
        for tokens in _tokenize_candidate_regions(text, cue_offsets)
        if tokens[-1][1] - tokens[0][0] >= FEWEST_CHARACTERS
        for first, end, label in model.decode(
            len(tokens), candidates(text, tokens, cue_offsets)
        )
    ]


def fit_span_model(phrases: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    """Fit the model on texts and their ground-truth spans, which must not overlap and must have a kind in ``KINDS``.

    Regions longer than ``MAX_TRAINING_TOKENS`` tokens are skipped during training; decoding has no such limit.
    """
    examples = []
    for text, spans in phrases:
        labels = {(start, end): KINDS.index(kind) + 1 for kind, start, end in spans}
        cue_offsets = _find_cue_offsets(text)
        for tokens in (
            tokens
            for tokens in _tokenize_candidate_regions(text, cue_offsets)
            if len(tokens) <= MAX_TRAINING_TOKENS
        ):
            candidate_segments = list(candidates(text, tokens, cue_offsets))
            segment_labels = {
                (first, end): labels.get((tokens[first][0], tokens[end - 1][1]))
                for first, end, _ in candidate_segments
            }
            examples.append(
                Example(
                    len(tokens),
                    candidate_segments,
                    {
                        segment: label
                        for segment, label in segment_labels.items()
                        if label
                    },
                )
            )
    return fit_semi_crf(examples, len(KINDS) + 1)


@cache
def default_span_model() -> SemiCrf:
    """Return the model fitted on ``TRAINING_PHRASES`` synthetic phrases. It is deterministic and a few MB in size."""
    return fit_span_model(generate_synthetic_phrases(TRAINING_PHRASES))
