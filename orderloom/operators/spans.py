"""Daily counts of active date spans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    some,
    when,
)

from orderloom.functions.numbers import total
from orderloom.operators.frames import scalar_aggregate, explode_rows
from orderloom.sources.scratch import checkpoint


class Span(NamedTuple):
    """A half-open date interval ``[start, end)``. It is empty if ``start`` is null, and unbounded if ``end`` is."""

    start: Column
    end: Column


def daily_counts(
    df: DataFrame,
    spans: Mapping[str, Span],
    calendar_from: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the active spans for each group and ``day``, with one column per entry in ``spans``.

    A group's dates run from its earliest date to the latest ``calendar_from`` across all rows. Spans are not
    exploded into days: each emits +1 at its start and -1 at its end, and the running sum of these
    deltas gives the count. A group's window is bounded by the number of calendar days.
    """
    day = col("day")
    events = [(calendar_from, None, 0)]
    for span_index, (start, end) in enumerate(spans.values()):
        is_non_empty = start.isNotNull() & (end.isNull() | (start < end))
        events += [
            (when(is_non_empty, start), span_index, 1),
            (when(is_non_empty, end), span_index, -1),
        ]
    daily_deltas = checkpoint(
        df.select(*by, explode_rows(["day", "kind", "step"], events))
        .filter(day.isNotNull())
        .groupBy(*by, day)
        .agg(
            some(col("kind").isNull()).alias("in_calendar"),
            *(
                total(when(col("kind") == span_index, col("step"))).alias(name)
                for span_index, name in enumerate(spans)
            ),
        )
    )
    last_day = scalar_aggregate(daily_deltas.filter("in_calendar"), F.max(day))
    day_window = Window.partitionBy(*by).orderBy(day)
    return (
        daily_deltas.filter(day <= last_day)
        .withColumns({name: F.sum(name).over(day_window) for name in spans})
        .withColumn(
            "holds_until", coalesce(date_sub(lead(day).over(day_window), 1), last_day)
        )
        .select(explode(sequence(day, "holds_until")).alias("day"), *by, *spans)
    )
