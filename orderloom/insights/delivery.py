"""Delivery analytics: order status funnel, seller performance, shipping lanes and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lit,
    sqrt,
    when,
)

from orderloom.functions.numbers import percent, total
from orderloom.functions.times import day_of, days_between, month_of
from orderloom.operators.frames import scalar_aggregate
from orderloom.operators.joins import join_lookup
from orderloom.operators.linear_system import solve_coupled
from orderloom.operators.quantiles import quantiles
from orderloom.operators.spans import Span, daily_counts
from orderloom.reporting import facts
from orderloom.schema import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Tables,
)
from orderloom.sources.scratch import checkpoint


def order_status_funnel(tables: Tables) -> DataFrame:
    """Aggregate order count, value, stages reached and out-of-sequence orders by purchase month and status."""
    out_of_sequence = (
        (col(APPROVED_AT) < col(PURCHASED_AT))
        | (col(SHIPPED_AT) < greatest(PURCHASED_AT, APPROVED_AT))
        | (col(DELIVERED_AT) < greatest(PURCHASED_AT, APPROVED_AT, SHIPPED_AT))
    )
    return (
        tables.orders.join(facts.order_totals(tables.order_items), "order_id", "left")
        .groupBy(month_of(PURCHASED_AT).alias("month"), "order_status")
        .agg(
            count("*").alias("orders"),
            total("order_value").alias("order_value"),
            count(APPROVED_AT).alias("approved"),
            count(SHIPPED_AT).alias("handed_over"),
            count(DELIVERED_AT).alias("arrived"),
            count_if(out_of_sequence).alias("out_of_sequence"),
        )
    )


def _seller_shipments(tables: Tables) -> DataFrame:
    return facts.shipments(tables.order_items.filter(col("seller_id").isNotNull()))


def seller_scorecard(tables: Tables) -> DataFrame:
    """Compute each seller's delivered revenue, order count, late rate and median days from approval to dispatch."""
    shipments = checkpoint(
        join_lookup(
            _seller_shipments(tables), facts.delivered_orders(tables.orders), "order_id"
        ).select(
            "seller_id",
            "shipment_value",
            col(DELIVERED_AT).isNotNull().alias("arrived"),
            facts.is_late().alias("is_late"),
            days_between(APPROVED_AT, SHIPPED_AT).alias("dispatch_days"),
        )
    )
    aggregations = {
        "revenue": F.sum("shipment_value"),
        "orders": count("*"),
        "dated_orders": count_if("arrived"),
        "late_orders": count_if("is_late"),
    }
    sales = shipments.groupBy("seller_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    dispatch_medians = quantiles(
        shipments, "dispatch_days", {"median_dispatch_days": 0.5}, by=["seller_id"]
    )
    return (
        tables.sellers.join(sales, "seller_id", "left")
        .join(dispatch_medians, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            *(coalesce(name, lit(0)).alias(name) for name in aggregations),
            percent(col("late_orders"), col("dated_orders")).alias("late_rate_pct"),
            "median_dispatch_days",
        )
    )


def _delivery_durations(tables: Tables) -> DataFrame:
    deliveries = facts.delivery_facts(facts.filter_dated_orders(tables.orders))
    return join_lookup(deliveries, tables.customers, "customer_id")


def delivery_lanes(tables: Tables) -> DataFrame:
    """Compute order count, late order count and median and 90th percentile delivery days per lane.

    A lane is a (seller state, customer state) pair. An order is counted once in each of its lanes.
    """
    lane_keys = ["seller_state", "customer_state"]
    origins = (
        join_lookup(tables.order_items, tables.sellers, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = checkpoint(
        join_lookup(origins, _delivery_durations(tables), "order_id").select(
            *lane_keys, "is_late", "actual_days"
        )
    )
    counts = deliveries.groupBy(lane_keys).agg(
        count("*").alias("orders"), count_if("is_late").alias("late_orders")
    )
    duration_quantiles = quantiles(
        deliveries, "actual_days", {"median_days": 0.5, "p90_days": 0.9}, by=lane_keys
    )
    return join_lookup(
        counts,
        duration_quantiles.select(*lane_keys, "median_days", "p90_days"),
        lane_keys,
    )


def daily_delivery_backlog(tables: Tables) -> DataFrame:
    """Count open orders and those past their estimated delivery date, by day and customer state."""
    tracked_orders = facts.filter_dated_orders(tables.orders).filter(
        facts.is_open() | (facts.is_delivered() & col(DELIVERED_AT).isNotNull())
    )
    open_date = day_of(PURCHASED_AT)
    close_date = when(facts.is_delivered(), day_of(DELIVERED_AT))
    overdue_from = when(
        col(ESTIMATED_DELIVERY_AT).isNotNull(),
        greatest(open_date, date_add(day_of(ESTIMATED_DELIVERY_AT), 1)),
    )
    backlog = daily_counts(
        join_lookup(tracked_orders, tables.customers, "customer_id"),
        {
            "open_orders": Span(open_date, close_date),
            "overdue_orders": Span(overdue_from, close_date),
        },
        calendar_from=open_date,
        by=["customer_state"],
    )
    return backlog.filter(col("open_orders") > 0)


def seller_adjusted_delivery(tables: Tables, l2_penalty: float = 20.0) -> DataFrame:
    """Compute each seller's mean delivery days, both raw and adjusted for customer state.

    Days are modelled as the global mean plus a seller effect plus a state effect, fitted by ridge
    regression. ``l2_penalty`` shrinks sellers with few orders toward the mean. Given the state effects,
    each seller effect is a regularized average, so only the state equations need to be solved.
    """
    orders = col("orders")
    residual = col("excess")
    deliveries = _delivery_durations(tables).filter(col("customer_state").isNotNull())
    seller_state_totals = checkpoint(
        join_lookup(_seller_shipments(tables), deliveries, "order_id")
        .groupBy("seller_id", col("customer_state").alias("node"))
        .agg(count("*").alias("orders"), F.sum("actual_days").alias("days"))
    )
    global_mean = scalar_aggregate(seller_state_totals, F.sum("days") / F.sum(orders))
    seller_state_totals = seller_state_totals.withColumn(
        "excess", col("days") - orders * global_mean
    )

    seller_totals = seller_state_totals.groupBy("seller_id").agg(
        (F.sum(orders) + l2_penalty).alias("seller_weight"),
        F.sum(residual).alias("seller_excess"),
    )
    weighted_totals = checkpoint(
        join_lookup(seller_state_totals, seller_totals, "seller_id")
    )
    state_equations = weighted_totals.groupBy("node").agg(
        (F.sum(orders) + l2_penalty).alias("diagonal"),
        F.sum(residual - orders * col("seller_excess") / col("seller_weight")).alias(
            "target"
        ),
    )
    links = weighted_totals.select(
        col("seller_id").alias("group"),
        "node",
        (orders / sqrt("seller_weight")).alias("weight"),
    )
    state_effects = solve_coupled(state_equations, links)

    return (
        join_lookup(seller_state_totals, state_effects, "node")
        .groupBy("seller_id")
        .agg(
            F.sum(orders).alias("orders"),
            (F.sum("days") / F.sum(orders)).alias("mean_days"),
            (
                F.sum(residual - orders * col("solution"))
                / (F.sum(orders) + l2_penalty)
            ).alias("effect"),
        )
        .select(
            "seller_id",
            orders,
            "mean_days",
            (global_mean + col("effect")).alias("adjusted_days"),
        )
    )
