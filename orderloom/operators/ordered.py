"""Row numbers, running totals and lag values over groups too large for one task.

A window function processes each group in a single task, or the whole table if it is unpartitioned. These
operators range-partition the rows into slices instead. Each slice is processed independently and gets
its carry-over values from earlier slices through a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderloom.sources.scratch import checkpoint

_SLICE = "_slice"
_GROUP = "_group"
_MAX_HASH_BITS = 18


@dataclass(frozen=True)
class SlicedWindow:
    """A window whose groups may span many tasks.

    ``order_by`` is ascending and must be unique within a group. Call ``slice`` once, then ``scan``
    as often as needed; rows may be filtered in between.
    """

    order_by: Sequence[Column | str]
    partition_by: Sequence[str] = ()

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into slices of roughly equal size.

        Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
        """
        partitioned = df.repartitionByRange(*self.partition_by, *self.order_by)
        return checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))

    def scan(
        self,
        sliced: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add a per-group running total for each entry in ``totals`` and a lag column for each in ``previous``.

        The values in ``totals`` must not be null. A running total of ``lit(1)`` gives row numbers.
        """
        totals, previous = totals or {}, previous or {}
        carry_columns = {name: f"_carried_{name}" for name in (*totals, *previous)}
        keyed_df = sliced.withColumn(_GROUP, struct(lit(0), *self.partition_by))

        slice_window = Window.partitionBy(_SLICE, *self.partition_by).orderBy(
            *self.order_by
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_first_row = row_number().over(slice_window) == 1
        columns = {
            name: F.sum(value).over(running_window)
            + coalesce(carry_columns[name], lit(0))
            for name, value in totals.items()
        } | {
            name: when(is_first_row, col(carry_columns[name])).otherwise(
                lag(value).over(slice_window)
            )
            for name, value in previous.items()
        }
        carryovers = self._handovers(
            keyed_df,
            {carry_columns[name]: value for name, value in totals.items()},
            {carry_columns[name]: value for name, value in previous.items()},
        )
        # Safe to broadcast: one row per slice, bounded by the number of shuffle partitions.
        joined = keyed_df.join(broadcast(carryovers), [_SLICE, _GROUP], "left")
        return joined.withColumns(columns).drop(_GROUP, *carry_columns.values())

    def _handovers(
        self,
        df: DataFrame,
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the carry-over values for each slice. Only the previous slice's last group can extend into it."""
        if self.partition_by:
            last_groups = df.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP))
            df = df.join(broadcast(last_groups), [_SLICE, _GROUP], "left_semi")
        slice_summaries = df.groupBy(_SLICE, _GROUP).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, struct(*self.order_by)).alias(name)
                for name, value in previous.items()
            ),
        )
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        return (
            slice_summaries.withColumn(
                "_next", lead(_SLICE).over(Window.orderBy(_SLICE))
            )
            .withColumns({name: F.sum(name).over(group_window) for name in totals})
            .select(col("_next").alias(_SLICE), _GROUP, *totals, *previous)
        )


def add_row_numbers(df: DataFrame, name: str = "id") -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1. Reads ``df`` twice.

    Rows are numbered in hash order. This distributes them evenly without sampling and makes the
    numbering deterministic, regardless of input partitioning or order.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_bits = min((16 * num_partitions).bit_length(), _MAX_HASH_BITS)
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns)).withColumn(
        _SLICE, shiftright("_hash", 64 - hash_bits)
    )
    preceding_count = F.sum("count").over(Window.orderBy(_SLICE)) - col("count")
    # Safe to broadcast: at most 2 ** _MAX_HASH_BITS rows of two numbers, regardless of table size.
    offsets = (
        hashed_df.groupBy(_SLICE)
        .count()
        .select(_SLICE, preceding_count.alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(_SLICE).orderBy("_hash", *df.columns)
    )
    return (
        hashed_df.withColumn("_place", local_row_number)
        .join(broadcast(offsets), _SLICE)
        .select((col("_offset") + col("_place")).alias(name), *df.columns)
    )
