"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)


def sample_values(df: DataFrame, column: str, size: int, seed: int) -> DataFrame:
    """Sample ``column`` from ``size`` rows without replacement and return ``(draw, value)``.

    Sampling is uniform over rows and depends only on the values and the seed, not on partitioning
    or row order. Each row gets a random arrival time, and the earliest arrivals are selected.
    Duplicate values are aggregated to a count: with ``k`` of them remaining, the next inter-arrival
    time is exponentially distributed with rate ``k`` and is derived from a hash.
    """
    value, row_count = col("value"), col("count")

    def sample_interarrival_time(arrival_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), value, arrival_index), 11) + 1
        ) / 2.0**53
        return -ln(uniform) / (row_count - arrival_index + 1)

    arrival_time = aggregate(
        sequence(lit(1), "arrival"),
        lit(0.0),
        lambda acc, i: acc + sample_interarrival_time(i),
    )
    return (
        df.groupBy(col(column).alias("value"))
        .count()
        .withColumn("arrival", explode(sequence(lit(1), least(row_count, lit(size)))))
        .select(arrival_time.alias("due"), value)
        .orderBy("due", value)
        .limit(size)
        .select(row_number().over(Window.orderBy("due", value)).alias("draw"), value)
    )
