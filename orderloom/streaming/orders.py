"""Streaming jobs over order exports and order changes.

Each ``start_`` function incrementally updates tables in ``target`` and has a companion function that
reads the result. See ``runner.start`` for the ``every`` trigger interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.cleaning.tables import filter_valid_orders, has_valid_status
from orderloom.feeds.orders import CHANGE_ORDER, newest_changes, upsert_changes
from orderloom.functions.times import day_of, days_between, seconds_between
from orderloom.operators.frames import sum_by
from orderloom.operators.joins import prune_lookup_for_batch
from orderloom.reporting.facts import is_open
from orderloom.schema import ESTIMATED_DELIVERY_AT, TIMESTAMP
from orderloom.session import run_concurrently
from orderloom.sources.store import Release, Store
from orderloom.sources.warehouse import VIEWS_NOTE
from orderloom.streaming.runner import deduplicate_stream, start


def start_cleaning(
    raw: DataFrame, customers: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Clean raw orders as they arrive. Duplicate rows are dropped no matter how late they arrive."""
    if VIEWS_NOTE in Store(raw.sparkSession, target).notes:
        raise ValueError(
            f"{target} is a loaded warehouse, whose orders would be repeated by appending to them"
        )

    def append_valid_orders(release: Release, batch_df: DataFrame) -> None:
        release.append_batch(
            "orders",
            filter_valid_orders(
                batch_df, prune_lookup_for_batch(customers, batch_df, "customer_id")
            ),
        )

    return start(
        deduplicate_stream(raw.filter(has_valid_status())),
        target,
        append_valid_orders,
        stateful=True,
        every=every,
    )


def read_cleaned_orders(store: Store) -> DataFrame:
    """Read the orders that ``start_cleaning`` has accepted so far."""
    return store.read("orders")


def start_upsert(
    changes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each order. Read the result with ``feeds.orders.read_current_orders``."""
    return start(changes, target, upsert_changes, every=every)


def start_status_counts(
    changes: DataFrame, target: str, every: str | None = None, late_hours: int = 24
) -> StreamingQuery:
    """Count changes by event date and status, and how many arrived more than ``late_hours`` after the event."""
    events = changes.select(
        "change_id",
        day_of("changed_at").alias("day"),
        "order_status",
        (seconds_between("changed_at", "received_at") > late_hours * 3600).alias(
            "late"
        ),
    )

    def update_counts(release: Release, batch_df: DataFrame) -> None:
        increments_df = batch_df.select(
            "day",
            "order_status",
            lit(1).cast("long").alias("changes"),
            col("late").cast("long").alias("late_changes"),
        )
        counts_df = release.read_or_empty(
            "status_counts", increments_df.schema
        ).unionByName(increments_df)
        release.replace("status_counts", sum_by(counts_df, ["day", "order_status"]))

    return start(
        deduplicate_stream(events), target, update_counts, stateful=True, every=every
    )


def status_counts(store: Store) -> DataFrame:
    """Read the total and late change counts per day and status written by ``start_status_counts``."""
    return store.read("status_counts")


def start_overdue_watch(
    changes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of open orders that are past their estimated delivery date.

    The cutoff is the maximum event time across all orders, so an order can become overdue without an event
    of its own, and replaying the feed gives the same result. Closed orders stay in the streaming state so
    that an older, late-arriving change cannot reopen them; only open orders are rewritten in each batch.
    """
    tracked_columns = ["order_id", "customer_id", "order_status", ESTIMATED_DELIVERY_AT]

    def update_overdue_orders(release: Release, batch_df: DataFrame) -> None:
        batch_open_df = batch_df.filter(is_open()).select(tracked_columns)
        unchanged_df = release.read_or_empty("open_orders", batch_open_df.schema).join(
            batch_df, "order_id", "left_anti"
        )
        max_time_expr = greatest(
            F.max("changed_at"), lit(release.notes.get("clock")).cast(TIMESTAMP)
        )
        open_orders, (max_event_time,) = run_concurrently(
            release.spark,
            partial(
                release.replace, "open_orders", unchanged_df.unionByName(batch_open_df)
            ),
            batch_df.agg(max_time_expr.cast("string")).first,
        )
        cutoff = lit(max_event_time).cast(TIMESTAMP)
        overdue_df = open_orders.filter(col(ESTIMATED_DELIVERY_AT) < cutoff)
        release.replace(
            "overdue_orders",
            overdue_df.withColumn(
                "days_overdue", days_between(ESTIMATED_DELIVERY_AT, cutoff)
            ),
        )
        release.notes["clock"] = max_event_time

    latest_changes = newest_changes(changes.select(*tracked_columns, *CHANGE_ORDER))
    return start(
        latest_changes, target, update_overdue_orders, stateful=True, every=every
    )


def overdue_orders(store: Store) -> DataFrame:
    """Read the overdue orders as of the latest change processed by ``start_overdue_watch``."""
    return store.read("overdue_orders")
