"""Queries for the eight standard business questions, all based on delivered orders.

A null month, state, seller or person forms its own group here, so every sale is counted.
The KPIs in ``kpis`` exclude these null groups. Pass columns of the orders table as ``by`` to
answer a question independently for each group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    lag,
)

from orderloom.functions.numbers import growth_percent, percent, rounded_ratio
from orderloom.functions.times import SECONDS_PER_DAY, seconds_between
from orderloom.operators.joins import join_lookup
from orderloom.reporting import facts
from orderloom.schema import (
    DELIVERED_AT,
    CATEGORY,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Tables,
)


def with_monthly_growth(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``mom_growth_pct`` relative to the previous month present in the data, and sort by month.

    The input has one row per month, so the window size is bounded by the number of months, not orders.
    """
    month_order = asc_nulls_last("month")
    previous_revenue = lag("revenue").over(Window.partitionBy(*by).orderBy(month_order))
    return (
        monthly_df.withColumn("previous", previous_revenue)
        .withColumn("mom_growth_pct", growth_percent(col("revenue"), col("previous")))
        .drop("previous")
        .orderBy(month_order)
    )


def repeat_share(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute customer counts and the repeat purchase rate from one row per customer with an ``orders`` count."""
    repeat_customers = count_if(col("orders") > 1)
    total_customers = count("*")
    return customers.groupBy(*by).agg(
        repeat_customers.alias("repeat_customers"),
        total_customers.alias("total_customers"),
        percent(repeat_customers, total_customers).alias("repeat_rate_pct"),
    )


def _best(
    df: DataFrame, order_by: list[Column], top: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``top`` rows per group. With or without ``by``, each task limits its rows before the shuffle."""
    if not by:
        return df.orderBy(order_by).limit(top)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top).drop("place")


def _sales_by_month(tables: Tables, by: Sequence[str]) -> DataFrame:
    return (
        facts.valued_orders(tables)
        .groupBy(*by, "month")
        .agg(F.sum("order_value").alias("revenue"), count("*").alias("orders"))
    )


def monthly_revenue(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue and order count per purchase month, with the null month last."""
    return _sales_by_month(tables, by).orderBy(asc_nulls_last("month"))


def revenue_growth(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue per purchase month with its month-over-month growth percentage."""
    return with_monthly_growth(_sales_by_month(tables, by).drop("orders"), by)


def top_products(tables: Tables, top: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the top catalog products by revenue, breaking ties by ascending product ID."""
    sales = facts.product_sales(tables, by).join(tables.products, "product_id")
    sales = sales.select(*by, "product_id", CATEGORY, "revenue", "units_sold")
    return _best(sales, [desc("revenue"), asc("product_id")], top, by)


def category_sales(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, order count and average line price per category. An order counts in each of its categories."""
    lines = join_lookup(facts.delivered_lines(tables), tables.products, "product_id")
    return lines.groupBy(*by, CATEGORY).agg(
        F.sum("price").alias("revenue"),
        count_distinct("order_id").alias("orders"),
        rounded_ratio(F.sum("price"), count("*"), 2).alias("avg_item_price"),
    )


def top_categories(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return all ``category_sales`` rows, sorted by descending revenue."""
    return category_sales(tables, by).orderBy(desc("revenue"), CATEGORY)


def customer_retention(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of people with more than one delivered order, including orders without lines."""
    account_order_counts = (
        facts.delivered_orders(tables.orders).groupBy(*by, "customer_id").count()
    )
    grouped_by_person = account_order_counts.join(
        tables.customers, "customer_id"
    ).groupBy(*by, PERSON_ID)
    return repeat_share(grouped_by_person.agg(F.sum("count").alias("orders")), by)


def aov_by_state(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return order count and average order value (AOV) per customer state, sorted by descending AOV."""
    order_count = count("*")
    return (
        join_lookup(facts.valued_orders(tables), tables.customers, "customer_id")
        .groupBy(*by, "customer_state")
        .agg(
            order_count.alias("orders"),
            rounded_ratio(F.sum("order_value"), order_count, 2).alias(
                "avg_order_value"
            ),
        )
        .orderBy(desc("avg_order_value"), asc_nulls_last("customer_state"))
    )


def late_sellers(
    tables: Tables, min_orders: int = 20, top: int = 15, by: Sequence[str] = ()
) -> DataFrame:
    """Return the sellers with the highest late delivery rate, among those with at least ``min_orders`` orders.

    Lateness is determined per order, so a late order counts against every seller on it.
    """
    order_count = count("*")
    late_count = count_if("is_late")
    deliveries = facts.arrived_orders(tables.orders).select(
        *by, "order_id", facts.is_late().alias("is_late")
    )
    sellers = (
        tables.join_lines(deliveries, facts.shipments)
        .groupBy(*by, "seller_id")
        .agg(
            order_count.alias("delivered_orders"),
            late_count.alias("late_orders"),
            percent(late_count, order_count).alias("late_rate_pct"),
        )
        .filter(col("delivered_orders") >= min_orders)
    )
    return _best(sellers, [desc("late_rate_pct"), asc_nulls_last("seller_id")], top, by)


def delivery_by_state(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return the average days from purchase to actual and promised delivery per customer state, slowest first."""

    def avg_days_from_purchase(end_column: str) -> Column:
        seconds = seconds_between(PURCHASED_AT, end_column)
        return rounded_ratio(F.sum(seconds), count(seconds) * SECONDS_PER_DAY, 1)

    return (
        join_lookup(
            facts.arrived_orders(tables.orders), tables.customers, "customer_id"
        )
        .groupBy(*by, "customer_state")
        .agg(
            avg_days_from_purchase(DELIVERED_AT).alias("avg_actual_delivery_days"),
            avg_days_from_purchase(ESTIMATED_DELIVERY_AT).alias(
                "avg_promised_delivery_days"
            ),
        )
        .orderBy(
            desc_nulls_first("avg_actual_delivery_days"),
            asc_nulls_last("customer_state"),
        )
    )


class Question(NamedTuple):
    """A business question's query function, with the key column and numeric measure columns of its result."""

    answer: Callable[..., DataFrame]
    key: str | None
    measures: tuple[str, ...]


QUESTIONS = {
    "monthly_revenue": Question(monthly_revenue, "month", ("revenue", "orders")),
    "revenue_growth": Question(revenue_growth, "month", ("revenue", "mom_growth_pct")),
    "top_products": Question(top_products, "product_id", ("revenue", "units_sold")),
    "top_categories": Question(
        top_categories, CATEGORY, ("revenue", "orders", "avg_item_price")
    ),
    "customer_retention": Question(
        customer_retention,
        None,
        ("repeat_customers", "total_customers", "repeat_rate_pct"),
    ),
    "aov_by_state": Question(
        aov_by_state, "customer_state", ("orders", "avg_order_value")
    ),
    "late_sellers": Question(
        late_sellers, "seller_id", ("delivered_orders", "late_orders", "late_rate_pct")
    ),
    "delivery_by_state": Question(
        delivery_by_state,
        "customer_state",
        ("avg_actual_delivery_days", "avg_promised_delivery_days"),
    ),
}
