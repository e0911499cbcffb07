"""Parquet layout for orders and items that reduces I/O for filters, joins and lookups, in place of indexes.

* Both tables are bucketed by ``order_id``, so they join without a shuffle and each order is in one bucket.
* Orders are partitioned by purchase ``month``, so date filters benefit from partition pruning.
* Files are sorted by customer or product and have Bloom filters, so lookups skip most row groups.
* Items of an order large enough to skew its bucket go to the ``oversized=true`` partition, which is
  written and read by many tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when

from orderloom.functions.numbers import total
from orderloom.functions.times import month_of
from orderloom.reporting.facts import order_totals
from orderloom.schema import PURCHASED_AT, Tables
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.store import Store
from orderloom.sources.warehouse import quote_identifier

# Target lines per bucket: the minimum applies when there are spare cores, the maximum when there are not.
MIN_LINES_PER_BUCKET = 100_000
MAX_LINES_PER_BUCKET = 50_000_000
MAX_BUCKETS = 100_000


class _Layout(NamedTuple):
    partition: str
    lookups: tuple[str, ...]


_LAYOUTS = {
    "orders": _Layout("month", ("customer_id",)),
    "order_items": _Layout("oversized", ("product_id", "seller_id")),
}


def _bucket_count(spark: SparkSession, line_count: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(line_count / MIN_LINES_PER_BUCKET),
    )
    return min(
        max(parallelism, math.ceil(line_count / MAX_LINES_PER_BUCKET), 2), MAX_BUCKETS
    )


def _catalog_name(path: str) -> str:
    """Return a distinct catalog name for each stored copy, since bucket metadata exists only in the catalog."""
    release, table = path.split("/")[-2:]
    return re.sub(r"\W", "_", f"{table}_{release}")


def _save_bucketed_table(
    layout: _Layout, buckets: int, writer: DataFrameWriter, path: str
) -> None:
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in layout.lookups
    }
    writer = (
        writer.partitionBy(layout.partition)
        .bucketBy(buckets, "order_id")
        .sortBy(*layout.lookups)
    )
    writer = writer.options(path=path, **bloom_options).option(
        "parquet.bloom.filter.adaptive.enabled", True
    )
    writer.saveAsTable(_catalog_name(path), "parquet")


def write_layout(tables: Tables, target: str, buckets: int | None = None) -> None:
    """Overwrite the bucketed orders and items in ``target``. By default ``buckets`` is derived from the line count."""
    spark = tables.orders.sparkSession
    items = tables.order_items
    line_count = items.count()
    buckets = buckets or _bucket_count(spark, line_count)

    # Safe to broadcast: each oversized order fills more than half a bucket, so there are fewer than 2 * buckets.
    oversized_orders = order_totals(items).filter(
        col("lines") > line_count / buckets / 2
    )
    oversized_flags = broadcast(
        oversized_orders.select("order_id", lit(True).alias("oversized"))
    )
    flagged_items = (
        items.join(oversized_flags, "order_id", "left")
        .select(*items.columns, "oversized")
        .fillna(False, "oversized")
    )
    repartition_key = when(col("oversized"), col("id").cast("string")).otherwise(
        col("order_id")
    )
    repartitioned = {
        "orders": tables.orders.withColumn("month", month_of(PURCHASED_AT)).repartition(
            buckets, "order_id"
        ),
        "order_items": flagged_items.repartition(buckets, repartition_key),
    }
    with Store(spark, target).release() as release:
        release.notes["buckets"] = buckets
        writes = [
            partial(
                release.replace,
                table,
                df,
                partial(_save_bucketed_table, _LAYOUTS[table], buckets),
            )
            for table, df in repartitioned.items()
        ]
        run_concurrently(spark, *writes)


class BucketedTables(Tables):
    """Tables backed by bucketed orders and items, so that every report uses a bucketed join."""

    def __init__(
        self, open_table: Callable[[str], DataFrame], oversized_lines: DataFrame
    ):
        super().__init__(open_table)
        self._oversized_lines = oversized_lines

    def with_orders(self, orders: DataFrame) -> BucketedTables:
        """Return a copy with ``orders`` replaced by a filtered or extended version."""
        return BucketedTables(
            lambda table: orders if table == "orders" else self[table],
            self._oversized_lines,
        )

    def join_lines(
        self,
        orders: DataFrame,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        one_per_order: bool = False,
    ) -> DataFrame:
        line_subsets = self.order_items.filter(~col("oversized")), self._oversized_lines
        regular, oversized = (
            reduce(lines) if reduce else lines for lines in line_subsets
        )
        # Safe to broadcast: the number of oversized orders is less than twice the bucket count.
        oversized_ids = broadcast(oversized.select("order_id").distinct())
        oversized_orders = broadcast(
            orders.join(oversized_ids, "order_id", "left_semi")
        )
        return regular.join(orders, "order_id").unionByName(
            oversized.join(oversized_orders, "order_id")
        )


def _oversized_lines(store: Store) -> DataFrame:
    """Read the lines of oversized orders as unbucketed files, so that one order can be split across tasks."""
    lines = store.read("order_items").filter("oversized")
    return (
        lines
        if files.list_matching_names(
            store.spark, *store.parts("order_items"), "oversized=true"
        )
        else lines.limit(0)
    )


def open_layout(
    store: Store, dimension_tables: Mapping[str, DataFrame] | None = None
) -> BucketedTables:
    """Open the bucketed orders and items, registering them in the session's catalog if needed.

    Any customers, sellers and products that a report needs are read from ``dimension_tables``.
    """
    spark = store.spark

    def open_table(table: str) -> DataFrame:
        if table not in _LAYOUTS:
            return (dimension_tables or {})[table]
        (path,) = store.parts(table)
        name = _catalog_name(path)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {quote_identifier(name)} ({store.read(table).schema.toDDL()}) USING parquet"
                f" PARTITIONED BY ({_LAYOUTS[table].partition})"
                f" CLUSTERED BY (order_id) INTO {store.notes['buckets']} BUCKETS LOCATION {{path}}",
                path=path,
            )
            spark.catalog.recoverPartitions(name)
        return spark.table(name)

    return BucketedTables(open_table, _oversized_lines(store))


def monthly_volumes(store: Store) -> DataFrame:
    """Return the order count, line count and line value per purchase month, using a bucketed join."""
    tables = open_layout(store)
    regular_totals = order_totals(tables.order_items.filter(~col("oversized")))
    oversized_totals = order_totals(_oversized_lines(store)).withColumnsRenamed(
        {"order_value": "oversized_value", "lines": "oversized_lines"}
    )
    return (
        tables.orders.join(regular_totals, "order_id", "left")
        .join(broadcast(oversized_totals), "order_id", "left")
        .groupBy("month")
        .agg(
            count("*").alias("orders"),
            total(coalesce("lines", "oversized_lines")).alias("item_rows"),
            total(coalesce("order_value", "oversized_value")).alias("item_value"),
        )
    )
