"""Column expressions for parsing numbers and computing exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substring_index,
    try_divide,
    try_mod,
    when,
)

from orderloom.functions.text import strip
from orderloom.schema import MONEY, DOUBLE, LONG

# Validate with a regex before casting, because Spark also accepts strings such as 'NaN', 'inf' and '12d'.
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++(?:\.0)?\z"

_DECIMAL_TYPE = "decimal(38,6)"


def whole_number(text: Column) -> Column:
    """Parse an integer such as ``01234`` or ``1234.0``. Return null for any other format."""
    text = strip(text)
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(LONG)
    )


def finite_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent. Commas and units yield null."""
    text = strip(text)
    number = text.try_cast(DOUBLE)
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def currency(text: Column, symbol: str = "R$") -> Column:
    """Parse ``1234.56``, ``1234,56`` or ``R$ 1.234,56`` as an amount rounded to cents.

    If a comma is present, it is the decimal separator and dots are thousands separators. Otherwise the
    dot is the decimal separator. Invalid strings and amounts that overflow the money type yield null.
    """
    stripped = strip(replace(text, lit(symbol)))
    comma_converted = replace(replace(stripped, lit(".")), lit(","), lit("."))
    normalized = when(stripped.contains(","), comma_converted).otherwise(stripped)
    # Check the magnitude as a double first, because a decimal cast would expand every digit of '1e-999999999'.
    magnitude = when(
        normalized.rlike(_NUMBER_PATTERN), F.abs(normalized.try_cast(DOUBLE))
    )
    return when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e17, normalized.try_cast(MONEY)
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide integers or decimals, rounding half away from zero. Return null for a zero denominator.

    Decimal division rounds its last digit, which can cause double rounding just below a midpoint.
    Truncating the quotient to ``places + 1`` decimals keeps the result exact at any magnitude.
    """
    scale_factor = 10 ** (places + 1)
    scaled = numerator.cast(_DECIMAL_TYPE) * scale_factor
    divisor = denominator.cast(_DECIMAL_TYPE)
    truncated_quotient = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated_quotient / scale_factor, places)


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``whole``, or null if ``whole`` is zero."""
    return rounded_ratio(part.cast(_DECIMAL_TYPE) * 100, whole, places)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is null or zero."""
    return percent(current - previous, previous)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
