"""Test language identification: individual signals, their combination and accuracy. The pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from orderloom.llm import language, queries
from orderloom.llm.corpus import table
from orderloom.llm.language_profiles import LanguageProfiles, fit_profiles
from tests.llm.samples import read_table
from tests.support import make_df, rows

ENGLISH = "the weather was bright and they walked through the town with their thoughts "
GERMAN = (
    "über die brücke gehen sie nicht zurück und schließlich zieht ein schiff vorbei "
)
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        (ENGLISH, "en"),
        (GERMAN, "DE"),
        (None, "en"),
        ("", "de"),
        ("unlabelled", None),
    ]
    return fit_profiles(make_df(spark, texts, "text string, lang string"))


def identify_page_languages(
    pages_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    conflicting_columns = dict.fromkeys(
        ["key", "host", "vote", "lang", "logs"], lit("clash")
    )
    return language.identify_languages(
        language.parse_pages(pages_df).withColumns(conflicting_columns), profiles
    )


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = {
        '<HTML class=x LANG="de-AT"><p>a&amp;b</p>': ("a b", "de"),
        "<html xml:lang=fr><script>if (a</b>) x</script>a<!-- <p>no --><style>p{}": (
            "a",
            "fr",
        ),
        '<meta content="es_MX" property="og:locale">1 < 2 <b lang="it">a': (
            "1 < 2 a",
            "es",
        ),
        '<html lang="">' + "<script" * 20_000: ("", None),
    }
    html = col("html")
    parsed_df = make_df(spark, zip(pages), "html string").select(
        language.extract_visible_text(html), language.extract_declared_language(html)
    )
    assert [
        (" ".join(text.split()), declared) for text, declared in rows(parsed_df)
    ] == list(pages.values())


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, profiles):
    known_pages = [(f"https://blog.firm.com/{n}", GERMAN) for n in range(20)]
    known_pages += [(f"http://www.other.com/{n}", ENGLISH) for n in range(300)]
    cases = [
        ("https://blog.firm.com/x", f'<html lang="de">{ENGLISH * 5_000}', "en"),
        ("https://user@BLOG.firm.com.:8080/y", "<p>2024</p>", "de"),
        ("https://shop.firm.com", None, "de"),
        ("https://shop.other.com", "", "en"),
        ("https://unseen.co.uk/", "", "en"),
        ("unseen.at", "", "de"),
        (None, '<html lang="en">', "en"),
        ("", '<html lang="xx">', "de"),
    ]
    data = [(-1, *page) for page in known_pages] + [
        (n, url, html) for n, (url, html, _) in enumerate(cases)
    ]
    pages_df = make_df(spark, data, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["text", "declared"], lit("clash"))
    )
    actual = identify_page_languages(pages_df, profiles).orderBy("page_id").collect()
    assert [row.lang for row in actual[len(known_pages) :]] == [
        expected for *_, expected in cases
    ]

    by_text, by_host, *_, by_declaration, tied = actual[len(known_pages) :]
    assert (by_text.text_lang, by_text.declared_lang, by_text.address_lang) == (
        "en",
        "de",
        "de",
    )
    assert (by_host.host, by_host.text_lang) == ("blog.firm.com", None)
    assert (by_declaration.host, by_declaration.address_lang, tied.confidence) == (
        None,
        None,
        0.5,
    )


def test_priors_use_hierarchical_smoothing_and_exclude_the_current_page(
    spark, profiles
):
    data = [
        (1, "http://a.x.org", None),
        *[(2, "http://a.x.org", GERMAN * 9)] * 2,
        (None, "http://b.x.org", GERMAN * 9),
    ]
    actual = identify_page_languages(
        make_df(spark, data, PAGES_SCHEMA), profiles
    ).collect()
    host_prior = (1 + language.SMOOTHING * 0.5) / (1 + language.SMOOTHING)
    page_prior = (2 + language.SMOOTHING * host_prior) / (2 + language.SMOOTHING)
    assert [row.lang for row in actual] == ["de"] * 4
    assert [row.confidence for row in actual if row.page_id == 1] == [
        pytest.approx(page_prior)
    ]


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    assert (
        rows(identify_page_languages(make_df(spark, [], PAGES_SCHEMA), profiles)) == []
    )
    empty_profiles = fit_profiles(make_df(spark, [], "text string, lang string"))
    actual_df = identify_page_languages(
        make_df(spark, [(1, "http://a.de", GERMAN)], PAGES_SCHEMA), empty_profiles
    )
    assert rows(actual_df.select("page_id", "lang")) == [(1, "und")]


def test_accuracy_on_sample_pages_with_and_without_declared_language(spark, sample):
    expected = {
        page["page_id"]: page["url"].split("/")[3]
        for page in read_table(sample, "pages")
    }
    undeclared_df = table(spark, sample, "pages").withColumn(
        "html", regexp_replace("html", ' lang="..?"', "")
    )
    predicted_df = identify_page_languages(
        undeclared_df, fit_profiles(table(spark, sample, "documents"))
    )
    assert sum(
        expected[row.page_id] == row.lang for row in predicted_df.collect()
    ) >= 0.97 * len(expected)

    actual = queries.languages(spark, sample).collect()
    assert sum(expected.get(row.page_id) == row.lang for row in actual) >= 0.98 * len(
        expected
    )
    assert len(actual) == len(expected) + len(read_table(sample, "documents"))


def test_text_only_accuracy_on_held_out_documents(spark, sample):
    docs_df = table(spark, sample, "documents").withColumns(
        dict.fromkeys(["url", "declared"], lit(None).cast("string"))
    )
    held_out_df = docs_df.filter(queries.is_held_out()).withColumnRenamed(
        "lang", "truth"
    )
    actual = language.identify_languages(
        held_out_df, fit_profiles(docs_df.filter(~queries.is_held_out())), ["truth"]
    ).collect()
    assert sum(row.truth == row.lang for row in actual) >= 0.97 * len(actual) > 0
