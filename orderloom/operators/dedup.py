"""Deduplication to one row per key.

These operators use aggregations rather than windows, so partial aggregation reduces rows before the shuffle
and a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct


def count_duplicates(df: DataFrame, ignored_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``.

    ``ignored_cols`` are excluded from the comparison; each keeps its minimum value across the duplicates.
    """
    group_cols = [name for name in df.columns if name not in ignored_cols]
    return df.groupBy(group_cols).agg(
        *(F.min(name).alias(name) for name in ignored_cols), count("*").alias("copies")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``aggregates`` computed over all rows for that key.

    ``dropDuplicates`` would keep an arbitrary row.
    """
    return _deduplicate_by_key(min_by, df, keys, order_by, aggregates)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(max_by, df, keys, order_by, {})


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_kept"), *agg_exprs
    )
    return deduplicated.select(*keys, "_kept.*", *aggregates).select(
        *df.columns, *aggregates
    )
