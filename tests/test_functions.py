"""Test column expressions on hand-picked strings. The malformed inputs are synthetic."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from orderloom.functions import display, numbers, text, times
from tests.support import make_df, rows

FIELDS = ("0", "2", "02", "12", "13", "29", "31")


def assert_maps(spark, column_fn, cases: dict, dtype: str = "string") -> None:
    input_df = make_df(spark, [(value,) for value in cases], f"value {dtype}")
    assert dict(rows(input_df.select("value", column_fn(col("value"))))) == cases


def test_null_if_missing_matches_only_exact_markers(spark):
    assert_maps(
        spark,
        text.null_if_missing,
        {"": None, "#N/A N/A": None, " NA": " NA", "none": "none", None: None},
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        " SÃO PAULO\xa0": "São Paulo",
        "MOGI-GUAÇU": "Mogi-Guaçu",
        "olho d'água": "Olho D'Água",
        "3rd  st\nx": "3Rd  St\nX",
        "\t": "",
        None: None,
    }
    assert_maps(spark, text.title_case, cases)


def test_upper_code_trims_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.upper_code,
        {" sp\t": "SP", "\u2003r j\u3000": "R J", "\u200bmg": "\u200bMG"},
    )


def test_slug_removes_accented_characters_and_digits(spark):
    cases = {
        "Beauty & Health ": "beauty__health",
        "Eletrônicos": "eletrnicos",
        "Office\xa0 2": "office_",
        " ": "",
    }
    assert_maps(spark, text.slug, cases)


def test_match_vocabulary_ignores_underscores(spark):
    cases = {"autoparts": "auto_parts", "_t_o_y_s": "toys", "toy": None, None: None}
    assert_maps(
        spark, lambda name: text.match_vocabulary(name, ["auto_parts", "toys"]), cases
    )


def test_match_vocabulary_rejects_ambiguous_terms(spark):
    with pytest.raises(ValueError, match="underscores"):
        text.match_vocabulary(col("name"), ["car_pets", "carpets"])


def test_parses_whole_numbers(spark):
    cases = {
        "01234": 1234,
        "1234.0": 1234,
        "\xa0-7 ": -7,
        "1.5": None,
        "1.00": None,
        "1e3": None,
        "9" * 20: None,
    }
    assert_maps(spark, numbers.whole_number, cases)


def test_parses_finite_numbers(spark):
    valid = {"15.5": 15.5, "1e3": 1000.0, " -.5": -0.5, "5.": 5.0}
    invalid = dict.fromkeys(
        ["12d", "9f", "nan", "Infinity", "1e999", "15,5", "0x10", "1_000", ".", "١٢"]
    )
    assert_maps(spark, numbers.finite_number, valid | invalid)


def test_parses_currency(spark):
    valid = {
        "R$ 1.234,56": "1234.56",
        "39,7": "39.70",
        "R$ -5,00": "-5.00",
        "1,234.56": "1.23",
        "R$ 1.234": "1.23",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "0.00499999999999999999999": "0.00",
        "5R$": "5.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = dict.fromkeys(
        [
            "7,5,0",
            "nan",
            "R$",
            "r$ 5",
            "- 5",
            "1e16",
            "9999999999999999.995",
            "1e999999999",
        ]
    )
    assert_maps(
        spark,
        numbers.currency,
        {raw: Decimal(price) for raw, price in valid.items()} | invalid,
    )


def test_parse_timestamp_uses_first_valid_format(spark):
    valid = {
        "2024-03-04 05:06:07": ("iso", datetime(2024, 3, 4, 5, 6, 7)),
        "\t2024-3-4T5:6:7.25 ": ("iso", datetime(2024, 3, 4, 5, 6, 7, 250_000)),
        "0001-01-01": ("iso", datetime(1, 1, 1)),
        "1582-10-10": ("iso", datetime(1582, 10, 10)),
        "2025-03-09 02:30": ("iso", datetime(2025, 3, 9, 2, 30)),
        "3/4/2024 5:06": ("day_first", datetime(2024, 4, 3, 5, 6)),
        "03/04/2024": ("fallback", datetime(2024, 3, 4)),
        "03/04/2024 05:06:07": ("fallback", datetime(2024, 3, 4, 5, 6, 7)),
        "04/13/2024 05:06": ("fallback", datetime(2024, 4, 13, 5, 6)),
        "13/04/2024": ("fallback", datetime(2024, 4, 13)),
    }
    invalid = [
        "31/02/2024 10:00",
        "2024-03-04 05:06:60",
        "2024-03-04 05",
        "2024-03",
        "2024-03-04 05:06:07.1234567",
        "2024-03-04 05:06:07Z",
        "0000-01-01",
        "1/1/0000",
        "1/1/24",
        "05:06",
        "today",
        "",
        None,
    ]
    assert_maps(
        spark,
        lambda raw: struct(
            times.detect_timestamp_format(raw), times.parse_timestamp(raw)
        ),
        valid | dict.fromkeys(invalid, ("unreadable", None)),
    )


def text_set_strategy(*segment_choices: list[str]):
    return st.sets(
        st.tuples(*map(st.sampled_from, segment_choices)).map("".join),
        min_size=150,
        max_size=150,
    )


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    text_set_strategy(
        ["", "\xa0"],
        [
            f"{year}-{a}-{b}"
            for year in ("2024", "2023", "0000")
            for a in FIELDS
            for b in FIELDS
        ]
        + [
            f"{a}/{b}/{year}"
            for year in ("2024", "1900", "24")
            for a in FIELDS
            for b in FIELDS
        ],
        [
            "",
            " 5:6",
            " 23:59",
            " 24:00",
            "T05:06",
            " 5:06:7",
            " 05:06:07.25",
            " 5:60",
            " 5",
        ],
        ["", "\n"],
    )
)
def test_parse_timestamp_matches_strptime(spark, raw_values):
    time_fmts = ["%H:%M", "%H:%M:%S", "%H:%M:%S.%f"]
    formats = [
        "%Y-%m-%d",
        *(f"%Y-%m-%d{sep}{time}" for sep in " T" for time in time_fmts),
        "%d/%m/%Y %H:%M",
    ]
    formats += [
        f"{date} {time}".strip()
        for date in ("%m/%d/%Y", "%d/%m/%Y")
        for time in ("", *time_fmts[:2])
    ]

    def parse_with_strptime(raw: str) -> datetime | None:
        for pattern in formats:
            with suppress(ValueError):
                return datetime.strptime(raw.strip(), pattern)
        return None

    assert_maps(
        spark,
        times.parse_timestamp,
        {raw: parse_with_strptime(raw) for raw in raw_values},
    )


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.sets(st.text("aBçÔéÑßЖя '-3_.\t\xa0🙂", max_size=9), min_size=150, max_size=150)
)
def test_title_case_matches_str_title(spark, raw_values):
    assert_maps(
        spark, text.title_case, {raw: raw.strip().title() for raw in raw_values}
    )


def test_day_arithmetic_ignores_dst_transitions(spark):
    df = make_df(
        spark,
        [(datetime(2025, 3, 8, 12), datetime(2025, 3, 10))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert rows(df.select(times.days_between("a", "b"), times.days_before("b", 2))) == [
        (1.5, datetime(2025, 3, 8))
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**18), 10**18)),
        min_size=30,
        max_size=30,
    )
)
@example([(1, 2), (-1, 2), (5, -2), (7, 0), (0, 3), (10**18 - 1, 2 * 10**18)])
def test_rounded_ratio_rounds_half_away_from_zero_exactly(spark, pairs):
    def compute_expected_ratio(cents: int, divisor: int) -> Decimal | None:
        if divisor == 0:
            return None
        ratio = Fraction(cents, divisor)
        return Decimal(
            int(abs(ratio) + Fraction(1, 2)) * (1 if ratio > 0 else -1)
        ).scaleb(-2)

    amounts_df = make_df(
        spark,
        [(Decimal(cents).scaleb(-2), n) for cents, n in pairs],
        "amount decimal(28,2), n long",
    )
    ratios_df = amounts_df.select(numbers.rounded_ratio(col("amount"), col("n"), 2))
    assert rows(ratios_df) == [(compute_expected_ratio(*pair),) for pair in pairs]


def test_display_formats(spark):
    amounts = {Decimal("12344.50"): "$12,345", Decimal("0.49"): "$0", None: None}
    assert_maps(
        spark,
        lambda amount: display.format_money(amount, 0, "$"),
        amounts,
        "decimal(18,2)",
    )
    changes = {
        Decimal("4.2"): "+4.2%",
        Decimal("-7.0"): "-7%",
        Decimal("0.0"): "+0%",
        Decimal("1200.0"): "+1200%",
    }
    assert_maps(spark, display.change_text, changes | {None: None}, "decimal(18,1)")
