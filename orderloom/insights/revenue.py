"""Revenue breakdowns and trends. ``orders_fact`` is the output of ``facts.orders_fact``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    make_ym_interval,
    min_by,
    nullif,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from orderloom.functions.numbers import growth_percent, percent, rounded_ratio
from orderloom.insights.customers import buyer_months
from orderloom.operators.frames import scalar_aggregate, explode_rows, sum_by
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import SlicedWindow
from orderloom.reporting import facts
from orderloom.schema import CATEGORY, DOUBLE, PERSON_ID, PURCHASED_AT, Tables
from orderloom.sources.scratch import checkpoint


def revenue_drilldown(tables: Tables) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by month, state and category, with all subtotals.

    A plain cube with two distinct counts would expand each order item 24 times. An order has only one month
    and state, so pre-aggregating its items per category and overall lets a plain count replace the distinct one.
    Each customer is counted only in their first cell within each subtotal. That makes customer counts additive
    too, so only the aggregated cells are expanded for the subtotals.
    """
    items = join_lookup(
        tables.order_items, tables.products, "product_id"
    ).withColumnRenamed(CATEGORY, "category")
    order_subtotals = items.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        F.sum("price").alias("revenue"),
        (grouping("category") == 0).alias("by_category"),
    )
    orders = join_lookup(
        facts.delivered_orders(tables.orders), tables.customers, "customer_id"
    )
    category_cols = ["by_category", "category"]
    grouping_sets = [
        [*category_cols, *dims]
        for dims in (["month", "customer_state"], ["month"], ["customer_state"], [])
    ]
    purchases = (
        join_lookup(order_subtotals, orders, "order_id")
        .groupBy(PERSON_ID, *grouping_sets[0])
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("orders"))
    )

    def is_first(*group_cols: str) -> Column:
        customer_window = Window.partitionBy(PERSON_ID, *category_cols).orderBy(
            *group_cols or ["month"]
        )
        return row_number().over(customer_window) == (
            rank().over(customer_window) if group_cols else 1
        )

    first_flags = {
        "cell": True,
        "month": is_first("month"),
        "state": is_first("customer_state"),
        "all": is_first(),
    }
    indicators = {
        f"in_{name}": (col(PERSON_ID).isNotNull() & flag).cast("int")
        for name, flag in first_flags.items()
    }
    by_month = grouping("month") == 0
    by_state = grouping("customer_state") == 0
    customer_count = (
        when(by_month & by_state, F.sum("in_cell"))
        .when(by_month, F.sum("in_month"))
        .when(by_state, F.sum("in_state"))
        .otherwise(F.sum("in_all"))
    )
    return (
        sum_by(purchases.withColumns(indicators).drop(PERSON_ID), grouping_sets[0])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            by_month.alias("by_month"),
            by_state.alias("by_state"),
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            customer_count.alias("customers"),
        )
        .select(
            "by_month",
            "by_state",
            "by_category",
            "month",
            "customer_state",
            "category",
            "revenue",
            "orders",
            "customers",
        )
    )


def revenue_moving_average(orders_fact: DataFrame) -> DataFrame:
    """Compute monthly revenue per state with its three-month moving average and year-over-year growth.

    Months without sales are filled with zero, so the windows span calendar months, not rows.
    """
    revenue = col("revenue")
    sales = checkpoint(
        orders_fact.dropna(subset=["customer_state", "month"])
        .groupBy("customer_state", "month")
        .agg(F.sum("order_value").alias("revenue"))
    )
    calendar = scalar_aggregate(
        sales, sequence(F.min("month"), F.max("month"), make_ym_interval(months=lit(1)))
    )
    date_spine = (
        sales.select("customer_state").distinct().withColumn("month", explode(calendar))
    )
    state_window = Window.partitionBy("customer_state").orderBy("month")
    return (
        date_spine.join(sales, ["customer_state", "month"], "left")
        .withColumn("revenue", coalesce(revenue, lit(0)))
        .withColumns(
            {
                "three_months": revenue
                + lag(revenue, 1).over(state_window)
                + lag(revenue, 2).over(state_window),
                "year_before": lag(revenue, 12).over(state_window),
            }
        )
        .select(
            "customer_state",
            "month",
            revenue,
            rounded_ratio(col("three_months"), lit(3), 2).alias("avg_3_months"),
            growth_percent(revenue, col("year_before")).alias("yoy_growth_pct"),
        )
    )


def new_and_returning_revenue(orders_fact: DataFrame) -> DataFrame:
    """Split monthly orders and revenue into first orders, repeat orders and orders with no known customer.

    Orders are pre-aggregated by customer and month, so even a high-volume reseller contributes only one row
    per month to the window that finds the first order.
    """
    customer_months = (
        facts.filter_dated_orders(orders_fact)
        .groupBy(PERSON_ID, "month")
        .agg(
            count("*").alias("orders"),
            F.sum("order_value").alias("revenue"),
            min_by("order_value", struct(PURCHASED_AT, "order_id")).alias(
                "opening_value"
            ),
        )
    )
    is_identified = col(PERSON_ID).isNotNull()
    is_first_month = is_identified & (
        col("month") == F.min("month").over(Window.partitionBy(PERSON_ID))
    )
    new_orders = col("debut").cast("long")
    new_revenue = when(col("debut"), col("opening_value")).otherwise(0)
    other_kind = when(is_identified, "returning").otherwise("unidentified")
    rows_by_kind = explode_rows(
        ["kind", "orders", "revenue"],
        [
            ("new", new_orders, new_revenue),
            (other_kind, col("orders") - new_orders, col("revenue") - new_revenue),
        ],
    )
    return (
        customer_months.withColumn("debut", is_first_month)
        .select("month", rows_by_kind)
        .filter(col("orders") > 0)
        .groupBy("month", "kind")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def revenue_bridge(orders_fact: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change by movement in customer spend.

    Relative to the previous calendar month, a customer is ``new``, ``reactivated`` after a gap, ``expanded``,
    ``steady``, ``contracted`` or ``lapsed``. Orders with no known customer are ``unidentified``. A month's
    movements sum to its change in revenue.
    """
    month = col("month")
    revenue = col("revenue")
    is_identified = col(PERSON_ID).isNotNull()
    customer_window = Window.partitionBy(PERSON_ID).orderBy(month)
    is_consecutive = col("last_month") == add_months(month, -1)
    change = when(is_consecutive, revenue - col("last_revenue")).otherwise(revenue)
    movement = (
        when(~is_identified, "unidentified")
        .when(col("last_month").isNull(), "new")
        .when(~is_consecutive, "reactivated")
        .when(change > 0, "expanded")
        .when(change < 0, "contracted")
        .otherwise("steady")
    )
    lapse_month = nullif(add_months(month, 1), col("next_month"))
    lapse_label = when(is_identified, "lapsed").otherwise("unidentified")
    movement_rows = explode_rows(
        ["month", "movement", "change"],
        [(month, movement, change), (lapse_month, lapse_label, -revenue)],
    )
    return (
        buyer_months(orders_fact)
        .withColumns(
            {
                "last_month": lag(month).over(customer_window),
                "last_revenue": lag(revenue).over(customer_window),
                "next_month": lead(month).over(customer_window),
            }
        )
        .select(PERSON_ID, movement_rows)
        .groupBy(month, "movement")
        .agg(
            count(PERSON_ID).alias("customers"), F.sum("change").alias("revenue_change")
        )
        # Drop the month after the data ends, where every customer from the latest month would appear lapsed.
        .withColumn("future", F.max(month).over(Window.partitionBy()))
        .filter(month < col("future"))
        .drop("future")
    )


def top_products_per_category(tables: Tables, top_k: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue.

    Category totals come from a separate aggregation instead of the window. The window is then a plain top-k,
    which Spark optimises by shuffling only each task's local top rows.
    """
    sales = checkpoint(
        facts.product_sales(tables).join(
            tables.products.select("product_id", CATEGORY), "product_id"
        )
    )
    position = row_number().over(
        Window.partitionBy(CATEGORY).orderBy(desc("revenue"), "product_id")
    )
    top_products = sales.withColumn("position", position).filter(
        col("position") <= top_k
    )
    category_totals = sales.groupBy(CATEGORY).agg(
        F.sum("revenue").alias("category_revenue")
    )
    share = percent(col("revenue"), col("category_revenue"))
    return top_products.join(category_totals, CATEGORY).select(
        CATEGORY,
        "position",
        "product_id",
        "revenue",
        "units_sold",
        share.alias("share_pct"),
    )


def product_revenue_concentration(tables: Tables) -> DataFrame:
    """Rank all sold products by revenue, with cumulative revenue and its share of the total."""
    revenue = col("revenue")
    window = SlicedWindow(order_by=[-revenue, "product_id"])
    sales = window.slice(facts.product_sales(tables).drop("units_sold"))
    ranked = window.scan(
        sales, totals={"position": lit(1), "cumulative_revenue": revenue}
    )
    share = try_divide(
        col("cumulative_revenue").cast(DOUBLE),
        scalar_aggregate(sales, F.sum(revenue).cast(DOUBLE)),
    )
    return ranked.select(
        "product_id",
        "position",
        revenue,
        "cumulative_revenue",
        share.alias("cumulative_share"),
    )
