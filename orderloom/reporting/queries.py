"""Standard report queries over the warehouse tables in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import cast_decimals_to_double
from orderloom.reporting import business, dashboard, facts, kpis
from orderloom.sources.scratch import checkpoint
from orderloom.sources.snapshot import warehouse


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts.orders_fact(warehouse(spark, folder))


def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered orders with their purchase month."""
    return facts.delivered_orders(warehouse(spark, folder).orders)


def delivery_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a late flag and actual and promised delivery days per delivered order with a delivery timestamp."""
    return facts.delivery_facts(warehouse(spark, folder).orders)


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered items joined to their order, product and customer, for ad hoc analysis."""
    return cast_decimals_to_double(facts.sales_lines(warehouse(spark, folder)))


def orders_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivered order with its customer, state, month and value."""
    return cast_decimals_to_double(_fact(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered revenue and order count per purchase month."""
    return cast_decimals_to_double(business.monthly_revenue(warehouse(spark, folder)))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month growth in delivered revenue."""
    return cast_decimals_to_double(business.revenue_growth(warehouse(spark, folder)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return cast_decimals_to_double(business.top_products(warehouse(spark, folder)))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and average item price for every category, highest revenue first."""
    return cast_decimals_to_double(business.top_categories(warehouse(spark, folder)))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of customers with more than one delivered order."""
    return cast_decimals_to_double(
        business.customer_retention(warehouse(spark, folder))
    )


def aov_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return average order value per customer state, highest first."""
    return cast_decimals_to_double(business.aov_by_state(warehouse(spark, folder)))


def late_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen sellers most often late, among those with at least twenty deliveries."""
    return cast_decimals_to_double(business.late_sellers(warehouse(spark, folder)))


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual versus promised delivery days per customer state, slowest first."""
    return cast_decimals_to_double(business.delivery_by_state(warehouse(spark, folder)))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count, active customers, average order value and growth per month."""
    return cast_decimals_to_double(kpis.monthly_trend(_fact(spark, folder)))


def latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent row of the monthly trend."""
    return kpis.latest_month(monthly_trend(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count and first and last purchase timestamps."""
    return facts.filter_known_customers(kpis.buyer_activity(_fact(spark, folder)))


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repeat purchase rate: the share of customers with more than one order that has items."""
    return cast_decimals_to_double(
        kpis.repeat_rate(kpis.buyer_activity(_fact(spark, folder)))
    )


def repeat_rate_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repeat purchase rate by person and by account."""
    return cast_decimals_to_double(
        kpis.repeat_rate_by_identity(warehouse(spark, folder))
    )


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of eligible customers with no purchase in the last 90 days of data."""
    return cast_decimals_to_double(
        kpis.churn_rate(checkpoint(kpis.buyer_activity(_fact(spark, folder))))
    )


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's category table: revenue, order count and average item price."""
    return cast_decimals_to_double(kpis.category_breakdown(warehouse(spark, folder)))


def region_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's state table: order count, revenue and average order value."""
    return cast_decimals_to_double(kpis.region_breakdown(_fact(spark, folder)))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten headline KPIs, one row per metric."""
    return kpis.metric_rows(
        kpis.compute_headline_kpis(warehouse(spark, folder)).summary
    )


def revenue_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's revenue relative to the peak month, with its growth direction."""
    return cast_decimals_to_double(
        dashboard.revenue_momentum(kpis.monthly_trend(_fact(spark, folder)))
    )


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's five KPI cards, formatted for display."""
    return dashboard.kpi_cards(
        kpis.compute_headline_kpis(warehouse(spark, folder)).summary
    )


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten states by revenue."""
    return cast_decimals_to_double(
        dashboard.top_regions(kpis.region_breakdown(_fact(spark, folder)))
    )


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's revenue rank, display name and revenue relative to the top category."""
    return cast_decimals_to_double(
        dashboard.category_ranking(kpis.category_breakdown(warehouse(spark, folder)))
    )
