"""Column expressions for cleaning and normalizing free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    upper,
    when,
)

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Missing-value markers written by spreadsheets, databases and dataframe libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(
    text: Column, markers: Sequence[str | Column] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null. Matching is case- and whitespace-sensitive."""
    return when(~text.isin(*markers), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def upper_code(text: Column) -> Column:
    """Trim and uppercase a code, such as a state abbreviation."""
    return upper(strip(text))


def title_case(text: Column) -> Column:
    """Trim and capitalise each sequence of letters: ``olho d'água`` becomes ``Olho D'Água``.

    ``initcap`` alone would start a new word only after a space, not after a hyphen or apostrophe.
    """
    tokens = regexp_extract_all(strip(text), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def slug(text: Column) -> Column:
    """Lowercase, join words with ``_`` and remove characters outside ``[a-z_]``, including accented letters."""
    joined = regexp_replace(lower(strip(text)), f"[{WHITE_SPACE}]+", "_")
    return regexp_replace(joined, "[^a-z_]+", "")


def remove_underscores(name: Column) -> Column:
    """Remove underscores so that slug comparisons ignore word boundaries."""
    return replace(name, lit("_"))


def match_vocabulary(name: Column, vocabulary: Sequence[str]) -> Column:
    """Return the vocabulary entry matching ``name``, ignoring underscores, or null if none matches."""
    lookup_keys = [entry.replace("_", "") for entry in vocabulary]
    if len(set(lookup_keys)) < len(lookup_keys):
        raise ValueError(
            "vocabulary entries must differ in more than their underscores"
        )
    lookup_map = map_from_arrays(lit(lookup_keys), lit(list(vocabulary)))
    return try_element_at(lookup_map, remove_underscores(name))
