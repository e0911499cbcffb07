"""Queries that run the models and their backtests on the warehouse tables of a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import churn, delivery, demand, recommendations, segments
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.reporting.facts import orders_fact
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.snapshot import warehouse


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-delivery risk at checkout and the actual outcome for each order in the last 90 days."""
    return delivery.backtest_lateness(
        warehouse(spark, folder), create_scratch_folder(spark, "model")
    )


def delivery_promise_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted, promised (90th percentile) and actual delivery days for each order in the last 90 days."""
    return delivery.backtest_promises(
        warehouse(spark, folder), create_scratch_folder(spark, "model")
    )


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted risk of churn (no purchase in the last 90 days) and the actual outcome."""
    return churn.backtest_churn(
        orders_fact(warehouse(spark, folder)), create_scratch_folder(spark, "model")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of five recency, frequency and monetary value (RFM) segments."""
    return cast_decimals_to_double(
        segments.customer_segments(orders_fact(warehouse(spark, folder)))
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days."""
    return recommendations.backtest_recommendations(warehouse(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast and actual daily order value per category for the last four weeks."""
    return cast_decimals_to_double(
        demand.backtest_category_forecast(warehouse(spark, folder))
    )


def product_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's reorder point and actual demand for the last four weeks."""
    return demand.backtest_reorder_points(warehouse(spark, folder))
