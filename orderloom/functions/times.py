"""Column expressions for parsing and comparing order timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

from orderloom.functions.text import strip
from orderloom.schema import DOUBLE, TIMESTAMP

SECONDS_PER_DAY = 86_400

# Supported timestamp formats. The patterns check the syntax; the cast validates the field values.
_ISO_PATTERN = (
    r"^(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d{1,6})?)?)?\z"
)
_SLASH_DATE_PATTERN = (
    r"^(\d\d?)/(\d\d?)/((?!0000)\d{4})((?: \d\d?:\d\d?(?::\d\d?)?)?)\z"
)
_SLASH_DATE_MINUTE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?\z"


def _parse_candidates(text: Column) -> dict[str, Column]:
    """Return a parse expression per format, in priority order. Each yields null if parsing fails."""
    text = strip(text)
    day_first = regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$2-$1$4").try_cast(
        TIMESTAMP
    )
    month_first = regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2$4").try_cast(
        TIMESTAMP
    )
    return {
        "iso": when(text.rlike(_ISO_PATTERN), text.try_cast(TIMESTAMP)),
        "day_first": when(text.rlike(_SLASH_DATE_MINUTE_PATTERN), day_first),
        "fallback": when(
            text.rlike(_SLASH_DATE_PATTERN), coalesce(month_first, day_first)
        ),
    }


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in any supported export format, or return null.

    The source systems write ISO timestamps and ``day/month/year hour:minute``. Other slash-separated
    dates are parsed month-first when valid, so ``03/04/2025 05:06`` is in April but
    ``03/04/2025`` is in March.
    """
    return coalesce(*_parse_candidates(text).values())


def detect_timestamp_format(text: Column) -> Column:
    """Return the format that ``parse_timestamp`` matches: iso, day_first, fallback or unreadable."""
    formats = [
        when(parsed.isNotNull(), name)
        for name, parsed in _parse_candidates(text).items()
    ]
    return coalesce(*formats, lit("unreadable"))


def _to_column(timestamp: Column | str) -> Column:
    return col(timestamp) if isinstance(timestamp, str) else timestamp


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``. ``datediff`` would count date boundaries instead."""
    return seconds_between(start, end).cast(DOUBLE) / SECONDS_PER_DAY


def days_before(timestamp: Column | str, days: int) -> Column:
    """Subtract ``days`` 24-hour periods from a timestamp."""
    return _to_column(timestamp) - make_dt_interval(lit(days))
