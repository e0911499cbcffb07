"""Language identification for web pages and documents, by Bayesian fusion of text, markup and URL signals.

``P(language | page)`` is proportional to ``P(text | language) P(declared | language) P(language | URL)``.
The last two factors are estimated from the input pages by aggregating their text-based predictions.
Probabilities are array columns with one element per language.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from orderloom.llm.batches import add_columns, decodable_text
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.language_profiles import LanguageProfiles
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import checkpoint

UNDETERMINED = "und"
# Weight, in pseudo-counts, of the prior that a host, domain or suffix inherits from its parent level.
SMOOTHING = 5.0
# Prior assumptions for how often a country suffix or a language declaration identifies the page's language.
SUFFIX_TRUST = 0.7
DECLARATION_TRUST = 0.8
# Country-code TLDs, keyed by their primary language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z)|[^<>]*+>)|&#?\w{1,10};"
_LANGUAGE_CODE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
# The registered domain: the last two labels of a host, or three under a second-level suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles, comments and character references from HTML."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Extract the primary language code from the root element, falling back to a meta element; null if absent."""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _DECLARATION_PATTERNS
            )
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``(page_id, url, html)`` into ``(page_id, url, text, declared)`` for ``identify_languages``."""
    html = text_or_empty("html")
    return pages.select(
        "page_id",
        "url",
        extract_visible_text(html).alias("text"),
        extract_declared_language(html).alias("declared"),
    )


def _normalize_weights(weights: Column) -> Column:
    """Scale the weights to sum to 1, or return all zeros if their sum is 0."""

    def divide_by_total(total: Column) -> Column:
        return transform(
            weights, lambda weight: coalesce(try_divide(weight, total), lit(0.0))
        )

    return aggregate(
        weights, lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _aggregate_votes(df: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Compute each group's summed ``votes`` and the normalized ``vote`` it contributes to its parent level."""
    votes = array(
        *(F.sum(col("vote")[language_idx]) for language_idx in range(languages))
    )
    return (
        df.groupBy(*keys)
        .agg(votes.alias("votes"))
        .withColumn("vote", _normalize_weights(col("votes")))
    )


def _propagate_prior(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Add a leave-one-out ``prior`` to each child row: its siblings' votes, smoothed toward the parent's prior."""
    smoothed_votes = zip_with(
        "votes", "prior", lambda votes, prior: votes + SMOOTHING * prior
    )
    joined_df = join_lookup(
        child_df, parent_df.select(join_key, smoothed_votes.alias("pool")), join_key
    )
    sibling_votes = zip_with(
        "pool", "vote", lambda total, vote: greatest(total - vote, lit(1e-12))
    )
    return joined_df.withColumn("prior", _normalize_weights(sibling_votes)).drop("pool")


def _suffix_prior(profiles: LanguageProfiles) -> Column:
    base_prior = np.array(profiles.shares)
    prior = lit(profiles.shares)
    for language, one_hot in zip(profiles.languages, np.eye(len(base_prior))):
        if language in COUNTRY_SUFFIXES:
            country_prior = SUFFIX_TRUST * one_hot + (1 - SUFFIX_TRUST) * base_prior
            matches_suffix = col("suffix").isin(COUNTRY_SUFFIXES[language].split())
            prior = when(matches_suffix, lit(country_prior.tolist())).otherwise(prior)
    return prior


def _with_address_priors(
    evidence_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Add a URL-based ``prior`` by rolling votes up to hosts, domains and suffixes, then propagating priors down.

    Each host gets one vote in its domain regardless of page count, so a large host cannot skew its siblings' priors.
    """
    num_languages = len(profiles.languages)
    hosts_df = checkpoint(
        _aggregate_votes(
            evidence_df.filter(col("host").isNotNull()),
            ["suffix", "domain", "host"],
            num_languages,
        )
    )
    domains_df = _aggregate_votes(hosts_df, ["suffix", "domain"], num_languages)
    suffixes_df = _aggregate_votes(domains_df, ["suffix"], num_languages).withColumn(
        "prior", _suffix_prior(profiles)
    )
    hosts_df = _propagate_prior(
        hosts_df, _propagate_prior(domains_df, suffixes_df, "suffix"), "domain"
    )
    with_host_df = _propagate_prior(
        evidence_df.filter(col("host").isNotNull()), hosts_df, "host"
    )
    return with_host_df.unionByName(
        evidence_df.filter(col("host").isNull()).withColumn(
            "prior", lit(profiles.shares)
        )
    )


def _declaration_likelihood(evidence_df: DataFrame, languages: list[str]) -> Column:
    """Estimate ``P(declared | language)`` from text-based votes. Missing or unknown declarations are uninformative."""
    num_languages = len(languages)
    counts = SMOOTHING * (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    for row in _aggregate_votes(
        evidence_df.filter(col("declared").isin(languages)), ["declared"], num_languages
    ).collect():
        counts[languages.index(row.declared)] += row.votes
    likelihood_map = map_from_arrays(
        lit(languages), lit((counts / counts.sum(axis=0)).tolist())
    )
    return coalesce(
        try_element_at(likelihood_map, col("declared")), lit([1.0] * num_languages)
    )


def _evidence(
    pages: DataFrame, profiles: LanguageProfiles, keys: Sequence[str]
) -> DataFrame:
    """Reduce each page to a narrow row of language signals, so its text is read once and never shuffled."""
    pages = pages.select(struct(*keys).alias("key"), "url", "text", "declared")
    scored_df = add_columns(pages, decodable_text(), "logs array<double>", profiles)
    host = nullif(
        rtrim(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(".")), lit("")
    )
    likelihood = transform(
        "logs", lambda log_likelihood: exp(log_likelihood - col("top"))
    )
    vote = _normalize_weights(_elementwise_product("likelihood", lit(profiles.shares)))
    return (
        scored_df.select("key", host.alias("host"), "declared", "logs")
        .withColumn("top", array_max("logs"))
        .withColumn("likelihood", likelihood)
        .withColumn(
            "vote",
            when(col("top") < 0, vote).otherwise(lit([0.0] * len(profiles.languages))),
        )
        .withColumns(
            {
                "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
                "suffix": substring_index("host", ".", -1),
            }
        )
        .withColumn("domain", coalesce(nullif("domain", lit("")), "host"))
        .drop("logs", "top")
    )


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Predict each page's language from ``(*keys, url, text, declared)``.

    Returns ``(*keys, host, lang, confidence)`` plus ``text_lang``, ``declared_lang`` and ``address_lang``, which hold
    the prediction from each signal alone and are null if that signal is missing. A null or empty page falls back to
    its URL prior, or to the overall language distribution if it has no URL. Long pages are not truncated. Ties go to
    the first code in alphabetical order, and with empty profiles every page is ``und``. Duplicate rows each vote and
    are each returned, empty input gives empty output, and other columns are ignored.
    """
    if not profiles.languages:
        profiles = LanguageProfiles(
            [UNDETERMINED], [1.0], np.zeros((1, profiles.log_probabilities.shape[1]))
        )

    def argmax_language(weights_column: str) -> Column:
        return get(
            lit(profiles.languages),
            array_position(weights_column, array_max(weights_column)).cast("int") - 1,
        )

    evidence_df = checkpoint(_evidence(pages, profiles, keys))
    joint_scores = _elementwise_product(
        _elementwise_product(
            "likelihood", _declaration_likelihood(evidence_df, profiles.languages)
        ),
        "prior",
    )
    posterior_df = _with_address_priors(evidence_df, profiles).withColumn(
        "posterior", _normalize_weights(joint_scores)
    )
    return posterior_df.select(
        "key.*",
        "host",
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        when(array_max("vote") > 0, argmax_language("likelihood")).alias("text_lang"),
        col("declared").alias("declared_lang"),
        when(col("host").isNotNull(), argmax_language("prior")).alias("address_lang"),
    )
