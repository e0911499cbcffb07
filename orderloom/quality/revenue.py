"""Data quality checks on the loaded warehouse for issues that distort reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    floor,
    get,
    lit,
    sqrt,
    weekday,
    when,
)

from orderloom.functions.numbers import total
from orderloom.functions.times import day_of
from orderloom.operators.frames import explode_rows
from orderloom.operators.joins import join_lookup
from orderloom.operators.quantiles import VALUE_COUNT, order_statistics
from orderloom.operators.spans import Span, daily_counts
from orderloom.reporting.facts import delivered_orders
from orderloom.schema import PERSON_ID, PURCHASED_AT, Tables


def revenue_reconciliation(tables: Tables) -> DataFrame:
    """Return the delivered revenue that each breakdown includes and excludes.

    The dashboard's totals differ because each breakdown drops the sales that are missing its dimension.
    """
    products = tables.products.select("product_id", lit(True).alias("known_product"))
    customers = tables.customers.withColumn("known_customer", lit(True))
    orders = (
        join_lookup(tables.order_items, products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("value"),
            F.sum(when(col("known_product"), col("price"))).alias("catalogued_value"),
        )
        .join(delivered_orders(tables.orders), "order_id")
    )
    order_value = col("value")
    included_revenue = {
        "all": order_value,
        "category": col("catalogued_value"),
        "monthly": when(
            col("known_customer") & col(PURCHASED_AT).isNotNull(), order_value
        ),
        "region": when(col("customer_state").isNotNull(), order_value),
        "person": when(col(PERSON_ID).isNotNull(), order_value),
    }
    rows = [
        (name, total(amount), count(amount), total(order_value) - total(amount))
        for name, amount in included_revenue.items()
    ]
    return join_lookup(orders, customers, "customer_id", "left").select(
        explode_rows(["breakdown", "revenue", "orders", "missing_revenue"], rows)
    )


def double_counted_lines(tables: Tables) -> DataFrame:
    """Find delivered lines duplicated under different IDs, with the excess revenue they add."""
    dedup_keys = ["order_id", "order_item_id", "product_id", "seller_id", "price"]
    duplicates = (
        tables.order_items.groupBy(dedup_keys)
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return join_lookup(duplicates, delivered_orders(tables.orders), "order_id").select(
        "first_id",
        *dedup_keys,
        "copies",
        (col("price") * (col("copies") - 1)).alias("surplus_revenue"),
    )


def unusual_order_days(
    orders: DataFrame,
    lookback_weeks: int = 7,
    z_threshold: float = 4.0,
    relative_threshold: float = 0.25,
) -> DataFrame:
    """Find days with anomalous order counts, such as those caused by a missing or duplicated export or a promotion.

    The baseline is the median count for the same weekday over the preceding ``lookback_weeks``. ``deviation`` is a
    z-score assuming Poisson arrivals, where the square root of the count has a standard deviation of about 0.5 at any rate.
    A day is returned if its absolute z-score exceeds ``z_threshold`` and its relative difference from the
    baseline exceeds ``relative_threshold``.
    """
    day = day_of(PURCHASED_AT)
    daily_orders = daily_counts(
        orders, {"orders": Span(day, date_add(day, 1))}, calendar_from=day
    )
    lookback_window = (
        Window.partitionBy(weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    median_orders = get(
        array_sort(collect_list("orders").over(lookback_window)), lookback_weeks // 2
    )
    return (
        daily_orders.withColumn(
            "usual_orders",
            when(count("*").over(lookback_window) == lookback_weeks, median_orders),
        )
        .withColumn("deviation", 2 * (sqrt("orders") - sqrt("usual_orders")))
        .filter(F.abs("deviation") > z_threshold)
        .filter(
            F.abs(col("orders") - col("usual_orders"))
            > relative_threshold * col("usual_orders")
        )
    )


def price_outliers(items: DataFrame, factor: int = 5) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's exact median price."""
    median_index = (col(VALUE_COUNT) - 1) / 2
    medians = order_statistics(
        items,
        "price",
        {"low": floor(median_index), "high": ceil(median_index)},
        by=["product_id"],
    ).select("product_id", ((col("low") + col("high")) / 2).alias("median_price"))
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookup(items, medians, "product_id")
        .select(
            "id", "order_id", "product_id", price, median, direction.alias("direction")
        )
        .filter(col("direction").isNotNull())
    )
