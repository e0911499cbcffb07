"""Entry points that run the follow-up analyses on the warehouse tables of a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.insights import baskets, customers, delivery, estimates, revenue
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.reporting.facts import orders_fact
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.snapshot import warehouse
from orderloom.sources.store import Store


def _load_orders_fact(spark: SparkSession, folder: str) -> DataFrame:
    return orders_fact(warehouse(spark, folder))


def revenue_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, orders and customers by month, state and category, with all subtotals."""
    return cast_decimals_to_double(revenue.revenue_drilldown(warehouse(spark, folder)))


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue by state, with a three-month moving average and year-over-year comparison."""
    return cast_decimals_to_double(
        revenue.revenue_moving_average(_load_orders_fact(spark, folder))
    )


def new_and_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Split monthly revenue between first orders and repeat orders."""
    return cast_decimals_to_double(
        revenue.new_and_returning_revenue(_load_orders_fact(spark, folder))
    )


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, expanding, contracting and lapsed customers."""
    return cast_decimals_to_double(
        revenue.revenue_bridge(_load_orders_fact(spark, folder))
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products in each category and their share of category revenue."""
    return cast_decimals_to_double(
        revenue.top_products_per_category(warehouse(spark, folder))
    )


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue to measure revenue concentration."""
    return cast_decimals_to_double(
        revenue.product_revenue_concentration(warehouse(spark, folder))
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        customers.cohort_retention(_load_orders_fact(spark, folder))
    )


def churn_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 90-day churn rate as of the end of each month."""
    return cast_decimals_to_double(
        customers.churn_history(_load_orders_fact(spark, folder))
    )


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct active customers per day over trailing 1-, 30- and 90-day windows."""
    return customers.rolling_active_customers(_load_orders_fact(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders and compute days since the previous order and cumulative spend."""
    return cast_decimals_to_double(
        customers.repurchase_intervals(_load_orders_fact(spark, folder))
    )


def second_order_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative reorder rate by days since the first order, accounting for right-censoring."""
    return customers.second_order_curve(_load_orders_fact(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        customers.rfm_scores(_load_orders_fact(spark, folder))
    )


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order count, value, stages reached and out-of-sequence orders by purchase month and status."""
    return cast_decimals_to_double(
        delivery.order_status_funnel(warehouse(spark, folder))
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each seller's revenue, late delivery rate and median dispatch time."""
    return cast_decimals_to_double(delivery.seller_scorecard(warehouse(spark, folder)))


def delivery_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median and 90th percentile delivery days by seller state and customer state."""
    return delivery.delivery_lanes(warehouse(spark, folder))


def daily_delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue orders by day and customer state."""
    return delivery.daily_delivery_backlog(warehouse(spark, folder))


def seller_adjusted_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each seller's mean delivery days, adjusted for customer state."""
    return delivery.seller_adjusted_delivery(warehouse(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.products_bought_together(warehouse(spark, folder))


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all itemsets of two or more products that appear in at least five orders."""
    return baskets.frequent_bundles(warehouse(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into families using connected components of the co-purchase graph."""
    return baskets.product_families(warehouse(spark, folder))


def cross_sell_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each product's cross-sell centrality using PageRank on the co-purchase graph."""
    return baskets.cross_sell_rank(warehouse(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers by month and state, rolled up from stored sketches."""
    store = Store(spark, create_scratch_folder(spark, "sketches"))
    estimates.store_buyer_sketches(store, _load_orders_fact(spark, folder))
    return estimates.active_customers(store)


def approx_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of customers common to each pair of months."""
    return estimates.buyer_overlap(_load_orders_fact(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price and freight quartiles per category."""
    return estimates.price_quantiles(warehouse(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent sellers and products in the order lines, with estimated counts."""
    return estimates.heavy_hitters(warehouse(spark, folder).order_items)
