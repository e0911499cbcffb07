"""Executive KPIs. ``fact_df`` always refers to the output of ``facts.orders_fact``."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from orderloom.functions.numbers import percent, rounded_ratio, total
from orderloom.functions.times import days_before
from orderloom.operators.frames import (
    scalar_struct,
    scalar_aggregate,
    explode_rows,
    union_with_label,
)
from orderloom.reporting import facts
from orderloom.reporting.business import (
    category_sales,
    repeat_share,
    with_monthly_growth,
)
from orderloom.schema import CATEGORY, PERSON_ID, PURCHASED_AT, Tables
from orderloom.session import run_concurrently
from orderloom.sources.scratch import checkpoint

CHURN_DAYS = 90


def monthly_trend(fact_df: DataFrame) -> DataFrame:
    """Compute revenue, orders, active customers, average order value and growth for each month with sales."""
    revenue = F.sum("order_value")
    order_count = count("*")
    monthly_df = (
        facts.filter_dated_orders(fact_df)
        .groupBy("month")
        .agg(
            revenue.alias("revenue"),
            order_count.alias("orders"),
            count_distinct(PERSON_ID).alias("active_customers"),
            rounded_ratio(revenue, order_count, 2).alias("aov"),
        )
    )
    return with_monthly_growth(monthly_df)


def latest_month(monthly_df: DataFrame) -> DataFrame:
    """Return the most recent row of the monthly trend, even if that month is incomplete."""
    return monthly_df.orderBy(desc("month")).limit(1)


def buyer_activity(fact_df: DataFrame) -> DataFrame:
    """Compute each customer's order count and first and last purchase timestamps.

    Orders with a null ``customer_unique_id`` are grouped into one row. That row is not a customer,
    but is retained because its last purchase may determine the churn cutoff.
    """
    return fact_df.groupBy(PERSON_ID).agg(
        count("*").alias("orders"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def repeat_rate(activity_df: DataFrame) -> DataFrame:
    """Compute the share of known customers in ``buyer_activity`` with more than one order."""
    return repeat_share(facts.filter_known_customers(activity_df))


def repeat_rate_by_identity(tables: Tables) -> DataFrame:
    """Compute the repeat purchase rate by person and by account. The account-level rate understates loyalty."""
    account_orders_df = checkpoint(
        facts.valued_orders(tables)
        .groupBy("customer_id")
        .agg(count("*").alias("orders"))
        .join(tables.customers, "customer_id")
        .select(PERSON_ID, "orders")
    )
    person_orders_df = account_orders_df.groupBy(PERSON_ID).agg(
        F.sum("orders").alias("orders")
    )
    return union_with_label(
        "identity",
        {
            "person": repeat_rate(person_orders_df),
            "account": repeat_share(account_orders_df),
        },
    )


def _churn_cutoff(activity_df: DataFrame, churn_days: int) -> Column:
    """Return the cutoff relative to the latest purchase rather than today, so results are reproducible."""
    return scalar_aggregate(
        activity_df, days_before(F.max("last_purchase"), churn_days)
    )


def churn_flags(activity_df: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add churn flags to the known customers in ``buyer_activity``. The input is scanned twice.

    A customer is ``eligible`` once their first purchase is at least ``churn_days`` days old, and has
    ``churned`` if their last purchase is strictly older than that.
    """
    cutoff = _churn_cutoff(activity_df, churn_days)
    flags = {
        "eligible": col("first_purchase") <= cutoff,
        "churned": col("last_purchase") < cutoff,
    }
    return (
        facts.filter_known_customers(activity_df)
        .withColumns(flags)
        .fillna(False, list(flags))
    )


def churn_rate(activity_df: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return a single row with the cutoff and the share of eligible customers who have churned."""
    eligible_count = count_if("eligible")
    churned_count = count_if("churned")
    counts_df = churn_flags(activity_df, churn_days).agg(
        eligible_count.alias("eligible_customers"),
        churned_count.alias("churned_customers"),
        percent(churned_count, eligible_count).alias("churn_rate_pct"),
    )
    return counts_df.select(_churn_cutoff(activity_df, churn_days).alias("cutoff"), "*")


def category_breakdown(tables: Tables) -> DataFrame:
    """Compute revenue, order count and average item price per ``category``."""
    return category_sales(tables).withColumnRenamed(CATEGORY, "category")


def region_breakdown(fact_df: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per non-null customer state."""
    revenue = F.sum("order_value")
    order_count = count("*")
    return (
        fact_df.filter(col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            order_count.alias("orders"),
            revenue.alias("revenue"),
            rounded_ratio(revenue, order_count, 2).alias("avg_order_value"),
        )
    )


def kpi_summary(monthly_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Compute the ten headline KPIs as a single typed row from ``monthly_trend`` and ``buyer_activity``."""
    revenue = col("total_revenue")
    order_count = col("total_orders")
    kpi_dfs = {
        "repeat": repeat_rate(activity_df),
        "churn": churn_rate(activity_df),
        "latest": latest_month(monthly_df),
    }
    return (
        monthly_df.agg(
            total("revenue").alias("total_revenue"),
            total("orders").alias("total_orders"),
        )
        .withColumns({name: scalar_struct(df) for name, df in kpi_dfs.items()})
        .select(
            revenue,
            order_count,
            col("repeat.total_customers"),
            col("repeat.repeat_rate_pct").alias("repeat_purchase_rate_pct"),
            col("churn.churn_rate_pct").alias("churn_rate_pct_90d"),
            rounded_ratio(revenue, order_count, 2).alias("overall_aov"),
            col("latest.month").alias("latest_month"),
            col("latest.revenue").alias("latest_month_revenue"),
            col("latest.mom_growth_pct").alias("latest_month_mom_growth_pct"),
            col("latest.active_customers").alias("latest_month_active_customers"),
        )
    )


def metric_rows(summary_df: DataFrame) -> DataFrame:
    """Unpivot the summary into ``(metric, value)`` string rows, preserving column order."""
    rows = [(metric, col(metric).cast("string")) for metric in summary_df.columns]
    return summary_df.select(explode_rows(["metric", "value"], rows))


class HeadlineKpis(NamedTuple):
    """The materialized orders fact table, with the monthly trend and KPI summary derived from it."""

    fact: DataFrame
    monthly: DataFrame
    summary: DataFrame


def compute_headline_kpis(tables: Tables) -> HeadlineKpis:
    """Compute the monthly trend and KPI summary in a single pass over the warehouse."""
    fact_df = checkpoint(facts.orders_fact(tables).drop("order_id"))
    monthly_df, activity_df = run_concurrently(
        fact_df.sparkSession,
        partial(checkpoint, monthly_trend(fact_df)),
        partial(checkpoint, buyer_activity(fact_df)),
    )
    return HeadlineKpis(
        fact_df, monthly_df, checkpoint(kpi_summary(monthly_df, activity_df))
    )
