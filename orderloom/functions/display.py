"""Column expressions that format values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    format_number,
    lit,
    regexp_replace,
    when,
)


def format_money(amount: Column, places: int, symbol: str) -> Column:
    """Format an amount like ``$12,346``. Rounds first because ``format_number`` uses half-even rounding."""
    return concat(lit(symbol), format_number(F.round(amount, places), places))


def format_percent(percentage: Column) -> Column:
    """Format a one-decimal percentage like ``4.2%`` or ``7%``, dropping a trailing ``.0``."""
    return concat(regexp_replace(percentage.cast("string"), r"\.0$", ""), lit("%"))


def change_text(percentage: Column) -> Column:
    """Format a percentage with an explicit sign, like ``+4.2%``, ``-7%`` or ``+0%``."""
    return concat(when(percentage >= 0, "+").otherwise(""), format_percent(percentage))


def direction(change: Column) -> Column:
    """Return ``up`` for a non-negative change, ``down`` for a negative change and null for null."""
    return when(change >= 0, "up").when(change < 0, "down")


def format_month(month: Column) -> Column:
    """Format a month like ``Sep 25``."""
    return date_format(month, "MMM yy")
