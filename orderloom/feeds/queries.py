"""Change feed jobs that run on a snapshot folder.

Given the ``target`` of a previous run, a job resumes from the tables stored there. Otherwise it
initializes new tables in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.feeds import monthly, orders
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.sources import snapshot
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.store import Store


def merge_order_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the warehouse orders and return the result.

    If ``target`` is a loaded warehouse, the changes are merged into its orders table instead.
    """
    store = Store(spark, target or create_scratch_folder(spark, "orders"))
    if orders.CURRENT_ORDERS.name not in store.tables:
        orders.initialize_orders(store, snapshot.warehouse(spark, folder).orders)
    orders.merge_changes(store, snapshot.table(spark, folder, "order_feed"))
    return orders.read_current_orders(store).drop("changed_at")


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time intervals that each order in the feed spent in each status."""
    return orders.build_status_history(snapshot.table(spark, folder, "order_feed"))


def incremental_monthly_trend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the order and order item feeds in two increments and return the updated monthly metrics."""
    store = Store(spark, target or create_scratch_folder(spark, "monthly"))
    tables = snapshot.warehouse(spark, folder)
    feeds = snapshot.table(spark, folder, "order_feed"), snapshot.table(
        spark, folder, "order_item_feed"
    )
    monthly.initialize_metrics(store, tables)
    for end_time in monthly.get_increment_end_times(*feeds, increments=2):
        monthly.apply_increment(store, *feeds, tables.customers, end_time)
    return cast_decimals_to_double(monthly.read_monthly_metrics(store))
