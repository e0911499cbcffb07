"""Streaming jobs that maintain revenue and customer metrics.

Each ``start_`` function incrementally updates tables in ``target`` and has a companion function that
reads the result. See ``runner.start`` for the ``every`` trigger interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.feeds import monthly
from orderloom.functions.numbers import rounded_ratio
from orderloom.operators.joins import (
    join_lookup,
    keep_referenced,
    prune_lookup_for_batch,
    find_orphans,
    filter_by_batch_keys,
)
from orderloom.reporting import facts, kpis
from orderloom.schema import PERSON_ID
from orderloom.session import run_concurrently
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Release, Store
from orderloom.streaming.runner import deduplicate_stream, start


def start_monthly_trend(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming order lines by month. An order or unique customer seen in several batches counts once."""
    return start(
        lines,
        target,
        partial(monthly.add_lines, orders=orders, customers=customers),
        every=every,
    )


def monthly_trend(store: Store) -> DataFrame:
    """Return the current revenue, order count, active customer count and average order value per month."""
    return monthly.read_monthly_metrics(store).withColumn(
        "aov", rounded_ratio(col("revenue"), col("orders"), 2)
    )


def _merge_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy(PERSON_ID).agg(
        F.sum("orders").alias("orders"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


_ACTIVITY = KeyedTable("buyer_activity", [PERSON_ID], _merge_activity)


def start_customer_activity(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update each unique customer's order count and first and last purchase as orders arrive."""
    return start(
        orders,
        target,
        partial(add_activity, items=items, customers=customers),
        every=every,
    )


def add_activity(
    release: Release, orders: DataFrame, items: DataFrame, customers: DataFrame
) -> None:
    """Upsert customer activity for a batch of new orders, looking up only their order lines and customers."""
    delivered_df = facts.delivered_orders(orders)
    orders_with_lines = filter_by_batch_keys(
        items.select("order_id"), delivered_df, "order_id"
    ).distinct()
    batch_customers = prune_lookup_for_batch(customers, delivered_df, "customer_id")
    purchases = join_lookup(
        delivered_df.join(orders_with_lines, "order_id"), batch_customers, "customer_id"
    )
    _ACTIVITY.upsert(release, kpis.buyer_activity(purchases))


def customer_churn(store: Store, churn_days: int = kpis.CHURN_DAYS) -> DataFrame:
    """Return each unique customer's stored activity with churn flags.

    The flags are computed at read time because one new purchase moves the cutoff for all customers.
    """
    return kpis.churn_flags(_ACTIVITY.read(store), churn_days)


_LINE_COLUMNS = ("id", "order_id", "product_id", "seller_id", "price", "created_at")


def start_delivered_lines(
    changes: DataFrame, lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Join the two streams, emitting each order line once, as soon as its order is marked as delivered.

    Either side may arrive months before the other. Spark's stream-stream join would keep every line in
    state indefinitely and send all lines of a bulk order to one task. Instead, lines are buffered in a
    table only until they are matched, using a batch join that can split a skewed order key.
    """
    deliveries = changes.filter(facts.is_delivered()).select("order_id")
    events = lines.select(*_LINE_COLUMNS).unionByName(
        deliveries, allowMissingColumns=True
    )
    return start(
        deduplicate_stream(events), target, match_lines, stateful=True, every=every
    )


def match_lines(release: Release, events: DataFrame) -> None:
    """Match new order lines against all deliveries, and buffered lines against new deliveries.

    An order appears as a new delivery only once, so a matched line cannot be emitted again and can
    stay in the buffer table until its next compaction.
    """
    new_lines = events.filter("id IS NOT NULL")
    new_deliveries = events.filter("id IS NULL").select("order_id")
    all_deliveries = release.read_or_empty(
        "delivered_orders", new_deliveries.schema
    ).union(new_deliveries)
    buffered_lines = release.read_or_empty("waiting_lines", events.schema)

    matched_keys = checkpoint(
        filter_by_batch_keys(all_deliveries, new_lines, "order_id")
    )
    matched_lines = keep_referenced(new_lines, matched_keys, "order_id").union(
        filter_by_batch_keys(buffered_lines, new_deliveries, "order_id")
    )
    if release.is_fragmented("waiting_lines"):
        write_unmatched = partial(
            release.replace,
            df=find_orphans(
                buffered_lines.union(new_lines), all_deliveries, "order_id"
            ),
        )
    else:
        write_unmatched = partial(
            release.append, df=find_orphans(new_lines, matched_keys, "order_id")
        )
    run_concurrently(
        release.spark,
        partial(write_unmatched, "waiting_lines", lookup_key="order_id"),
        partial(release.append_batch, "delivered_lines", matched_lines),
        partial(
            release.append_batch,
            "delivered_orders",
            new_deliveries,
            lookup_key="order_id",
        ),
    )


def delivered_lines(store: Store) -> DataFrame:
    """Read the order lines that ``start_delivered_lines`` has matched so far."""
    return store.read("delivered_lines")
