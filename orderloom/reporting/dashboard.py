"""Display-ready tables for the dashboard panels, so that results are consistent across BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    row_number,
    translate,
    try_divide,
    when,
)

from orderloom.functions.display import (
    change_text,
    direction,
    format_money,
    format_month,
    format_percent,
)
from orderloom.functions.numbers import percent
from orderloom.operators.frames import scalar_aggregate, explode_rows
from orderloom.operators.ordered import SlicedWindow
from orderloom.schema import DOUBLE


def revenue_momentum(monthly_df: DataFrame) -> DataFrame:
    """Build the monthly trend panel: each month's revenue as a share of the peak month, and its growth direction."""
    month = col("month")
    revenue = col("revenue").cast(DOUBLE)
    growth = col("mom_growth_pct")
    global_window = Window.partitionBy()
    return monthly_df.select(
        month,
        format_month(month).alias("label"),
        "revenue",
        try_divide(revenue, F.max(revenue).over(global_window)).alias("peak_share"),
        direction(growth).alias("direction"),
        coalesce(change_text(growth), lit("—")).alias("growth_text"),
        F.min(month).over(global_window).alias("first_month"),
        F.max(month).over(global_window).alias("last_month"),
    )


def kpi_cards(summary: DataFrame, currency_symbol: str = "$") -> DataFrame:
    """Build the five headline KPI cards from the ``kpis.kpi_summary`` row. No currency conversion is applied."""
    growth = col("latest_month_mom_growth_pct")
    # Card definitions with fixed wording, as (label, value, direction, note).
    cards = [
        (
            "Total Revenue (24mo)",
            format_money(col("total_revenue"), 0, currency_symbol),
            None,
            None,
        ),
        (
            "Repeat Purchase Rate",
            format_percent(col("repeat_purchase_rate_pct")),
            "up",
            "of customers buy again",
        ),
        (
            "90-Day Churn (proxy)",
            format_percent(col("churn_rate_pct_90d")),
            "down",
            "of eligible base inactive",
        ),
        (
            "Overall AOV",
            format_money(col("overall_aov"), 2, currency_symbol),
            None,
            None,
        ),
        (
            concat(format_month(col("latest_month")), lit(" Revenue")),
            format_money(col("latest_month_revenue"), 0, currency_symbol),
            direction(growth),
            concat(change_text(growth), lit(" vs prior month")),
        ),
    ]
    rows = [(position, *card) for position, card in enumerate(cards, 1)]
    return summary.select(
        explode_rows(["position", "label", "value", "direction", "note"], rows)
    )


def top_regions(regions: DataFrame, top: int = 10) -> DataFrame:
    """Return the top ``kpis.region_breakdown`` rows by revenue, numbered from 1."""
    order_by = [desc("revenue"), "customer_state"]
    position = row_number().over(Window.orderBy(*order_by))
    return regions.orderBy(*order_by).limit(top).select(position.alias("position"), "*")


def category_ranking(categories: DataFrame) -> DataFrame:
    """Rank and label all ``kpis.category_breakdown`` rows, adding revenue as a percentage of the top category's.

    Every misspelling is a separate category, so cardinality grows with the catalog and the
    ranking is distributed across tasks.
    """
    revenue = col("revenue")
    window = SlicedWindow(order_by=[-revenue, "category"])
    sliced = window.slice(categories)
    pct_of_leader = when(
        revenue > 0,
        percent(revenue, scalar_aggregate(sliced, F.max(revenue)), places=0),
    ).otherwise(0)
    return window.scan(sliced, totals={"position": lit(1)}).select(
        col("position").cast("int"),
        "category",
        translate("category", "_", " ").alias("label"),
        revenue,
        "orders",
        "avg_item_price",
        pct_of_leader.cast("int").alias("pct_of_leader"),
    )
