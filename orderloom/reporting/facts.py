"""Fact tables shared by the reports.

All reports use the same three definitions. Revenue is the sum of item prices on delivered orders,
excluding freight. A customer is a unique person across all their accounts. Orders are attributed to
their purchase month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.functions.times import days_between, month_of
from orderloom.operators.joins import join_lookup
from orderloom.schema import (
    DELIVERED_AT,
    CATEGORY,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Tables,
)

OPEN_STATUSES = ("processing", "shipped")


def is_delivered() -> Column:
    """Return whether an order is delivered and therefore counts as a sale."""
    return col("order_status") == "delivered"


def is_open() -> Column:
    """Return whether an order is still open (processing or shipped)."""
    return col("order_status").isin(*OPEN_STATUSES)


def is_late() -> Column:
    """Return whether an order was delivered strictly after its estimate; null if either timestamp is null."""
    return col(DELIVERED_AT) > col(ESTIMATED_DELIVERY_AT)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders and add their purchase ``month``."""
    return orders.filter(is_delivered()).withColumn("month", month_of(PURCHASED_AT))


def arrived_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with a non-null delivery timestamp."""
    return orders.filter(is_delivered() & col(DELIVERED_AT).isNotNull())


def delivery_facts(orders: DataFrame) -> DataFrame:
    """Return a late flag and the actual and promised days from purchase to delivery for ``arrived_orders``."""
    return arrived_orders(orders).select(
        "order_id",
        "customer_id",
        is_late().alias("is_late"),
        days_between(PURCHASED_AT, DELIVERED_AT).alias("actual_days"),
        days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised_days"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate order items into a total value and item count per order.

    Pre-aggregating before a join reduces the data shuffled, especially for bulk orders.
    """
    return items.groupBy("order_id").agg(
        F.sum("price").alias("order_value"), count("*").alias("lines")
    )


def shipments(items: DataFrame) -> DataFrame:
    """Return one row per order and seller, with the total value of that seller's items."""
    return items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("shipment_value")
    )


def valued_orders(tables: Tables) -> DataFrame:
    """Return delivered orders that have at least one item, with their ``order_value``."""
    return tables.join_lines(
        delivered_orders(tables.orders), order_totals, one_per_order=True
    )


def orders_fact(tables: Tables) -> DataFrame:
    """Build the orders fact table: one row per delivered order with items and a matching customer account."""
    return join_lookup(valued_orders(tables), tables.customers, "customer_id").select(
        "order_id", PURCHASED_AT, PERSON_ID, "customer_state", "order_value", "month"
    )


def filter_dated_orders(df: DataFrame) -> DataFrame:
    """Filter to orders with a non-null purchase timestamp."""
    return df.filter(col(PURCHASED_AT).isNotNull())


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``customer_unique_id``."""
    return df.filter(col(PERSON_ID).isNotNull())


def delivered_lines(tables: Tables) -> DataFrame:
    """Return the items of delivered orders, joined to their order columns."""
    return tables.join_lines(delivered_orders(tables.orders))


def product_sales(tables: Tables, group_columns: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue and units sold per product with delivered sales. Each item row is one unit."""
    return (
        delivered_lines(tables)
        .groupBy(*group_columns, "product_id")
        .agg(F.sum("price").alias("revenue"), count("*").alias("units_sold"))
    )


def sales_lines(tables: Tables) -> DataFrame:
    """Return delivered order items denormalized with their month, customer, state and category."""
    items_with_products = join_lookup(
        delivered_lines(tables), tables.products, "product_id"
    )
    return join_lookup(items_with_products, tables.customers, "customer_id").select(
        "id",
        "order_id",
        "month",
        PERSON_ID,
        "customer_state",
        "product_id",
        CATEGORY,
        "seller_id",
        "price",
        "freight_value",
    )
