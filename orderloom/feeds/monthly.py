"""Incrementally maintain monthly revenue, order counts and active customers without recomputing history.

For each order affected by an increment, its previous contribution is subtracted from the metrics and
its new contribution is added. Returns, corrected purchase times and late-arriving lines therefore restate
past months. The store tracks each order's state and each person's monthly order count, which keeps
the distinct counts exact.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderloom.feeds.orders import CHANGE_ORDER, to_baseline_changes
from orderloom.functions.times import month_of
from orderloom.operators.frames import sum_by
from orderloom.operators.joins import (
    join_lookup,
    prune_lookup_for_batch,
    filter_by_batch_keys,
)
from orderloom.reporting.facts import filter_known_customers, is_delivered, order_totals
from orderloom.schema import PERSON_ID, PURCHASED_AT, TIMESTAMP, LONG, Tables
from orderloom.session import run_concurrently
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Release, Store

_METRICS_TABLE = "monthly"
_APPLIED_UNTIL = "applied_until"


def _aggregate_order_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.max("header").alias("header"), F.sum("order_value").alias("order_value")
    )


_ORDER_STATE = KeyedTable("order_standing", ["order_id"], _aggregate_order_state)
_BUYER_MONTHS = KeyedTable(
    "buyer_months", [PERSON_ID, "month"], partial(sum_by, keys=["month", PERSON_ID])
)
_PROCESSED_LINES = KeyedTable("booked_lines", ["id"], lambda ids: ids.distinct())


def _build_order_headers(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a header struct for each change, ordered so that the latest change sorts last.

    The month is set only for delivered orders with a matching customer.
    """
    customer_lookup = customers.select(
        "customer_id", PERSON_ID, lit(True).alias("known")
    )
    month = when(is_delivered() & col("known"), month_of(PURCHASED_AT))
    header = struct(*CHANGE_ORDER, month.alias("month"), PERSON_ID)
    return join_lookup(changes, customer_lookup, "customer_id", "left").select(
        "order_id", header.alias("header")
    )


def _compute_order_values(lines: DataFrame) -> DataFrame:
    return order_totals(lines).select("order_id", "order_value")


def _signed_contributions(orders: DataFrame, sign: int) -> DataFrame:
    sales = orders.filter(
        col("header.month").isNotNull() & col("order_value").isNotNull()
    )
    revenue = col("order_value") if sign > 0 else -col("order_value")
    return sales.select(
        "header.month",
        f"header.{PERSON_ID}",
        revenue.alias("revenue"),
        lit(sign).alias("orders"),
    )


def _compute_deltas(release: Release, updates: DataFrame) -> DataFrame:
    """Compute the revenue and order count deltas per person and month for the given updates."""
    if _ORDER_STATE.name in release.tables:
        old_state = checkpoint(_ORDER_STATE.lookup(release, updates))
        new_state = _aggregate_order_state(old_state.unionByName(updates))
        deltas = _signed_contributions(new_state, +1).unionByName(
            _signed_contributions(old_state, -1)
        )
    else:
        deltas = _signed_contributions(updates, +1)
    return sum_by(deltas, ["month", PERSON_ID])


def _apply_order_updates(release: Release, updates: DataFrame) -> None:
    """Apply ``(order_id, header, order_value)`` updates, each with a newer header, a value to add, or both."""
    updates = checkpoint(_aggregate_order_state(updates))
    deltas = checkpoint(_compute_deltas(release, updates))
    buyer_deltas = (
        filter_known_customers(deltas).filter(col("orders") != 0).drop("revenue")
    )
    previous_buyer_months = _BUYER_MONTHS.lookup(
        release, buyer_deltas
    ).withColumnRenamed("orders", "had")
    previous_count = coalesce("had", lit(0))
    active_delta = (previous_count + col("orders") > 0).cast(LONG) - (
        previous_count > 0
    ).cast(LONG)
    metric_deltas = deltas.join(
        previous_buyer_months, ["month", PERSON_ID], "left"
    ).select(
        "month",
        "revenue",
        "orders",
        when(col(PERSON_ID).isNotNull(), active_delta)
        .otherwise(0)
        .alias("active_customers"),
    )
    metrics = sum_by(
        release.read_or_empty(_METRICS_TABLE, metric_deltas.schema).unionByName(
            metric_deltas
        ),
        ["month"],
    )
    run_concurrently(
        release.spark,
        partial(_ORDER_STATE.upsert, release, updates),
        partial(_BUYER_MONTHS.upsert, release, buyer_deltas),
        partial(release.replace, _METRICS_TABLE, metrics.filter(col("orders") > 0)),
    )


def _apply_batch(
    release: Release, changes: DataFrame, lines: DataFrame, customers: DataFrame
) -> None:
    updates = _build_order_headers(changes, customers).unionByName(
        _compute_order_values(lines), allowMissingColumns=True
    )
    run_concurrently(
        release.spark,
        partial(_apply_order_updates, release, updates),
        partial(_PROCESSED_LINES.upsert, release, lines.select("id")),
    )


def initialize_metrics(store: Store, tables: Tables) -> None:
    """Build the monthly metrics from the warehouse tables, unless they already exist in the store."""
    if _METRICS_TABLE not in store.tables:
        with store.release() as release:
            _apply_batch(
                release,
                to_baseline_changes(tables.orders),
                tables.order_items,
                tables.customers,
            )


def add_lines(
    release: Release, lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> None:
    """Add order lines to the metrics, assuming the lines are new and their orders are unchanged."""
    order_values = checkpoint(_compute_order_values(lines))
    sales = checkpoint(
        filter_by_batch_keys(orders.filter(is_delivered()), order_values, "order_id")
    )
    headers = _build_order_headers(
        to_baseline_changes(sales),
        prune_lookup_for_batch(customers, sales, "customer_id"),
    )
    _apply_order_updates(
        release, headers.unionByName(order_values, allowMissingColumns=True)
    )


def apply_increment(
    store: Store,
    order_feed: DataFrame,
    item_feed: DataFrame,
    customers: DataFrame,
    until: datetime,
) -> None:
    """Apply the feed rows received since the last increment, up to and including ``until``.

    Increments that were already applied are skipped, so the whole schedule is safe to rerun after an interruption.
    """
    watermark = store.notes.get(_APPLIED_UNTIL, datetime.min.isoformat())
    if datetime.fromisoformat(watermark) >= until:
        return
    # The lower bound is inclusive: more rows may have arrived exactly at the watermark, and reapplying is idempotent.
    in_range = col("received_at").between(
        lit(watermark).cast(TIMESTAMP), lit(until.isoformat()).cast(TIMESTAMP)
    )
    changes = order_feed.filter(in_range)
    incoming_lines = item_feed.filter(in_range & (col("price") > 0)).select(
        "id", "order_id", "price"
    )
    with store.release() as release:
        processed_ids = _PROCESSED_LINES.lookup(release, incoming_lines.select("id"))
        new_lines = checkpoint(
            incoming_lines.distinct().join(processed_ids, "id", "left_anti")
        )
        _apply_batch(
            release,
            changes,
            new_lines,
            prune_lookup_for_batch(customers, changes, "customer_id"),
        )
        release.notes[_APPLIED_UNTIL] = until.isoformat()


def get_increment_end_times(
    order_feed: DataFrame, item_feed: DataFrame, increments: int
) -> list[datetime]:
    """Split the feeds' ``received_at`` range into equal increments and return their end times."""
    received_times = order_feed.select("received_at").union(
        item_feed.select("received_at")
    )
    start, end = received_times.agg(F.min("received_at"), F.max("received_at")).first()
    if start is None:
        return []
    return [
        end - (end - start) * remaining / increments
        for remaining in reversed(range(increments))
    ]


def read_monthly_metrics(store: Store) -> DataFrame:
    """Return the revenue, order count and active customer count for each month with sales."""
    return store.read(_METRICS_TABLE)
