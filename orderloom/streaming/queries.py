"""Run the streaming jobs over a snapshot folder until all available files are processed.

Given the ``target`` of an earlier run, a job resumes from its checkpoint and processes only new files.
Without one, it starts from the beginning in a scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds.orders import read_current_orders
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.sources import snapshot
from orderloom.sources.csv_exports import replace_null_markers
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.store import Store
from orderloom.streaming import orders, sales


def _run_streaming_job(
    start_job: Callable[..., StreamingQuery],
    inputs: list[DataFrame],
    target: str | None,
) -> Store:
    spark = inputs[0].sparkSession
    target = target or create_scratch_folder(spark, "stream")
    start_job(*inputs, target).awaitTermination()
    return Store(spark, target)


def stream_clean_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean the raw order stream and return the valid orders. The result matches the batch job's."""
    raw_orders = replace_null_markers(snapshot.stream(spark, folder, "orders_raw"))
    customers = snapshot.export(spark, folder).customers
    return orders.read_cleaned_orders(
        _run_streaming_job(orders.start_cleaning, [raw_orders, customers], target)
    )


def stream_order_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the change stream and return the latest state of each order."""
    changes = snapshot.stream(spark, folder, "order_feed")
    return read_current_orders(
        _run_streaming_job(orders.start_upsert, [changes], target)
    )


def stream_daily_status_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count order changes per day and status, and how many arrived too late for a daily refresh."""
    changes = snapshot.stream(spark, folder, "order_feed")
    return orders.status_counts(
        _run_streaming_job(orders.start_status_counts, [changes], target)
    )


def stream_overdue_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the open orders that are past their estimated delivery date when the change stream ends."""
    changes = snapshot.stream(spark, folder, "order_feed")
    return orders.overdue_orders(
        _run_streaming_job(orders.start_overdue_watch, [changes], target)
    )


def stream_monthly_trend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Compute monthly metrics incrementally from the order line stream."""
    tables = snapshot.warehouse(spark, folder)
    inputs = [
        snapshot.stream(spark, folder, "wh_order_items"),
        tables.orders,
        tables.customers,
    ]
    return cast_decimals_to_double(
        sales.monthly_trend(
            _run_streaming_job(sales.start_monthly_trend, inputs, target)
        )
    )


def stream_customer_churn(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Compute each unique customer's activity and 90-day churn flags from the order stream."""
    tables = snapshot.warehouse(spark, folder)
    inputs = [
        snapshot.stream(spark, folder, "wh_orders"),
        tables.order_items,
        tables.customers,
    ]
    return sales.customer_churn(
        _run_streaming_job(sales.start_customer_activity, inputs, target)
    )


def stream_delivered_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the streamed order lines whose order is marked as delivered in the change stream."""
    feeds = [
        snapshot.stream(spark, folder, feed)
        for feed in ("order_feed", "order_item_feed")
    ]
    return cast_decimals_to_double(
        sales.delivered_lines(
            _run_streaming_job(sales.start_delivered_lines, feeds, target)
        )
    )
