"""Derive the current state and status history of orders from the order change feed.

Changes can arrive late, out of order or duplicated. They are ordered only by ``changed_at``, with
``change_id`` as the tiebreaker, so arrival order and duplicates do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import explode_rows
from orderloom.operators.ordered import SlicedWindow
from orderloom.schema import ORDER_FEED_SCHEMA, TIMESTAMP, WAREHOUSE_SCHEMAS, LONG
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Release, Store
from orderloom.sources.warehouse import refresh_views

CHANGE_ORDER = ("changed_at", "change_id")
_VERSIONED_COLUMNS = (*WAREHOUSE_SCHEMAS["orders"].names, "change_id", "changed_at")


def newest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Rows with a null ``changed_at`` are treated as oldest."""
    return keep_last(changes, ["order_id"], CHANGE_ORDER)


CURRENT_ORDERS = KeyedTable("orders", ["order_id"], newest_changes)


def to_baseline_changes(orders: DataFrame) -> DataFrame:
    """Convert loaded orders to change records with null version columns, so any change supersedes them."""
    null_version_columns = {
        "change_id": lit(None).cast(LONG),
        "changed_at": lit(None).cast(TIMESTAMP),
    }
    return orders.withColumns(null_version_columns).select(*_VERSIONED_COLUMNS)


def initialize_orders(store: Store, orders: DataFrame) -> None:
    """Initialize the orders table from a full load if it does not already exist in the store."""
    if CURRENT_ORDERS.name not in store.tables:
        with store.release() as release:
            release.replace(
                CURRENT_ORDERS.name, to_baseline_changes(orders), lookup_key="order_id"
            )


def upsert_changes(release: Release, changes: DataFrame) -> None:
    """Upsert a batch of changes into an uncommitted release.

    Existing rows from a full load are treated as older than any change. All readers of the store see
    one row per order.
    """
    table = CURRENT_ORDERS.name
    if table in release.tables:
        release.add_columns(
            table,
            StructType(
                [ORDER_FEED_SCHEMA[name] for name in ("change_id", "changed_at")]
            ),
        )
    CURRENT_ORDERS.upsert(release, newest_changes(changes.select(*_VERSIONED_COLUMNS)))
    release.keep_newest(table, CURRENT_ORDERS.keys, CHANGE_ORDER)


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Upsert a batch of changes. The merge is idempotent, and batches may be applied in any order."""
    with store.release() as release:
        upsert_changes(release, changes)
    refresh_views(store)


def read_current_orders(store: Store) -> DataFrame:
    """Return the current state of each stored order, with the id and timestamp of its latest change."""
    return store.read(CURRENT_ORDERS.name)


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period that an order spent in one status.

    A period is valid from its first change until the next period starts; the last has a null ``valid_to``.
    """
    status = col("order_status")
    changed_at = col("changed_at")
    period = col("period_number")
    window = SlicedWindow(order_by=CHANGE_ORDER, partition_by=["order_id"])
    distinct_changes = changes.select(
        "order_id", "order_status", *CHANGE_ORDER
    ).distinct()

    # Wrap the status in a struct to distinguish a null previous status from having no previous row.
    with_previous = window.scan(
        window.slice(distinct_changes), previous={"before": struct(status)}
    )
    flagged_changes = with_previous.withColumn(
        "opens", ~col("before").eqNullSafe(struct(status))
    ).drop("before")
    numbered_changes = window.scan(
        checkpoint(flagged_changes), totals={"period_number": col("opens").cast("int")}
    )

    # Each change contributes to its own period. A change that starts a period also sets the previous one's valid_to.
    period_bounds = explode_rows(
        ["period_number", "order_status", "valid_from", "valid_to"],
        [
            (period, status, changed_at, None),
            (when(col("opens"), period - 1), None, None, changed_at),
        ],
    )
    return (
        numbered_changes.select("order_id", period_bounds)
        .filter(period > 0)
        .groupBy("order_id", period.cast("int").alias("period_number"))
        .agg(
            F.max(status).alias("order_status"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            count("valid_from").alias("changes"),
        )
    )
