"""Exact medians and quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory.
This module first builds a histogram of value bands and uses cumulative counts to find the band containing
each target rank. That band is subdivided until it has few distinct values, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    lit,
    ln,
    when,
)

from orderloom.operators.joins import join_lookup
from orderloom.schema import DOUBLE, LONG
from orderloom.sources.scratch import checkpoint_with_metrics

VALUE_COUNT = "value_count"

# Number of equal-width bands per unit of ln|x| in each pass. Ten orders of magnitude span about 3,000 bands
# in the first pass. Each later pass splits a band into 4,096, and the last approaches double precision.
_RESOLUTIONS = (2**7, 2**19, 2**31, 2**43)
_LOG_OF_SMALLEST_DOUBLE = -746
_MAX_VALUES_TO_SORT = 10_000


def _band(value: Column, resolution: int) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in ``value``."""
    double_value = value.cast(DOUBLE)
    band_index = floor((ln(F.abs(double_value)) - _LOG_OF_SMALLEST_DOUBLE) * resolution)
    return (
        when(double_value > 0, band_index)
        .when(double_value < 0, -band_index)
        .otherwise(0)
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in the rank range of a band or value, ``[_below, _below + _rows)``."""
    return (col("_below") <= rank) & (rank < col("_below") + col("_rows"))


def _rows_below(by: Sequence[str], order_by: str) -> Column:
    """Count the group's rows preceding each sub-band or value, starting from the band's ``_below`` offset."""
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*by, "_band").orderBy(order_by)
    )
    return col("_below") + cumulative_count - col("_rows")


def _refine_bands(
    value_counts: DataFrame, ranks: Iterable[Column], by: Sequence[str], resolution: int
) -> DataFrame:
    """Subdivide each band and keep only the values in sub-bands that contain a target rank."""
    banded = value_counts.withColumn("_finer", _band(col("_value"), resolution))
    group_size = coalesce(
        VALUE_COUNT, F.sum("_rows").over(Window.partitionBy(*by, "_band"))
    )
    target_bands = (
        banded.groupBy(*by, "_band", "_finer", "_below", VALUE_COUNT)
        .agg(F.sum("_rows").alias("_rows"), count("*").alias("_width"))
        .withColumns({VALUE_COUNT: group_size, "_below": _rows_below(by, "_finer")})
        .filter(reduce(or_, map(_contains_rank, ranks)))
        .drop("_band", "_rows")
    )
    if not by:
        # Safe to broadcast: a single group has at most one target band per rank.
        target_bands = broadcast(target_bands)
    candidates = join_lookup(
        banded.select(*by, "_value", "_rows", "_finer"), target_bands, [*by, "_finer"]
    )
    return candidates.withColumnRenamed("_finer", "_band")


def order_statistics(
    df: DataFrame, column: str, ranks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and the values at the given ascending ranks for each group.

    ``ranks`` maps each output column to its zero-based rank, expressed in terms of
    ``value_count``. Nulls and NaNs are ignored, and groups with no other values are omitted. Without
    ``by``, the result always has one row.
    """
    value_counts = (
        df.filter(col(column).isNotNull() & ~isnan(column))
        .groupBy(*by, col(column).alias("_value"))
        .agg(count("*").alias("_rows"))
        .withColumns(
            {"_band": lit(0), "_below": lit(0), VALUE_COUNT: lit(None).cast(LONG)}
        )
    )
    for resolution in _RESOLUTIONS:
        value_counts, metrics = checkpoint_with_metrics(
            _refine_bands(value_counts, ranks.values(), by, resolution),
            widest=F.max("_width"),
        )
        if (metrics["widest"] or 0) <= _MAX_VALUES_TO_SORT:
            break
    return (
        value_counts.withColumn("_below", _rows_below(by, "_value"))
        .groupBy(*by)
        .agg(
            coalesce(F.max(VALUE_COUNT), lit(0)).alias(VALUE_COUNT),
            *(
                F.max(when(_contains_rank(rank), col("_value"))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_count`` and the named quantiles for each group, using linear interpolation."""
    ranks, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        position = (col(VALUE_COUNT) - 1) * probability
        ranks |= {f"_{name}_low": floor(position), f"_{name}_high": ceil(position)}
        low = col(f"_{name}_low").cast(DOUBLE)
        high = col(f"_{name}_high").cast(DOUBLE)
        weight = position - floor(position)
        quantile_exprs.append(
            when(low == high, low)
            .otherwise(low * (1 - weight) + high * weight)
            .alias(name)
        )
    return order_statistics(df, column, ranks, by).select(
        *by, VALUE_COUNT, *quantile_exprs
    )


def fill_with_median(df: DataFrame, column: str) -> DataFrame:
    """Impute nulls in ``column`` with its exact median. Reads ``df`` twice."""
    median = quantiles(df, column, {"median": 0.5}).select("median").scalar()
    return df.withColumn(column, coalesce(column, median))
