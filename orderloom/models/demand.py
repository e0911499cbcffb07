"""Forecast demand for the coming weeks, by category and by product.

Sales of a single category or product are too noisy to forecast directly. Both models therefore smooth the
marketplace-wide level with a short half-life, and each category's or product's share with a much longer one.
All order statuses are included, since recent orders are not delivered yet. Data after ``as_of`` is never used.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from orderloom.functions.numbers import total
from orderloom.functions.times import day_of
from orderloom.models.holdout import checkpoint_with_latest_time
from orderloom.operators.frames import scalar_struct, scalar_aggregate
from orderloom.operators.joins import join_lookup
from orderloom.reporting.facts import filter_dated_orders
from orderloom.schema import CATEGORY, DOUBLE, PURCHASED_AT, Tables
from orderloom.sources.scratch import checkpoint

HORIZON_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 14
SHARE_HALF_LIFE_DAYS = 180

# Per-product smoothing priors: a pseudo-count of orders, and the weight (in orders) of the global mean order size.
_PRIOR_ORDERS = 0.5
_PRIOR_SIZES = 20.0


def _decay_weight(as_of: Column, half_life: int) -> Column:
    return F.pow(0.5, datediff(as_of, "day") / half_life)


def _daily_market_totals(
    history: DataFrame, amount: Column, as_of: Column
) -> DataFrame:
    """Sum ``amount`` across the marketplace for each day through ``as_of``, filling missing days with zero."""
    date_spine = history.agg(explode(sequence(F.min("day"), as_of)).alias("day"))
    return date_spine.join(
        history.groupBy("day").agg(F.sum(amount).alias("amount")), "day", "left"
    ).fillna(0, "amount")


def forecast_categories(
    daily: DataFrame, as_of: Column, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each category's ``forecast_value`` for the days after ``as_of``: level x weekday seasonality x share.

    ``daily`` contains the ``value`` ordered per category and ``day``, and is scanned multiple times.
    """
    history = daily.filter(col("day") <= as_of)
    value = greatest(col("value").cast(DOUBLE), lit(0.0))
    amount = col("amount")
    level_weight = _decay_weight(as_of, LEVEL_HALF_LIFE_DAYS)
    share_weight = _decay_weight(as_of, SHARE_HALF_LIFE_DAYS)

    weekday_window = Window.partitionBy(F.weekday("day"))
    global_window = Window.partitionBy()
    weekday_mean = try_divide(
        F.sum(amount * share_weight).over(weekday_window),
        F.sum(share_weight).over(weekday_window),
    )
    level = try_divide(
        F.sum(amount * level_weight).over(global_window),
        F.sum(col("usual") * level_weight).over(global_window),
    )
    # Expected daily value per unit of a category's exponentially weighted volume.
    expected_rate = try_divide(
        col("usual") * level, F.sum(amount * share_weight).over(global_window)
    )
    market_daily = (
        _daily_market_totals(history, value, as_of)
        .withColumn("usual", weekday_mean)
        .withColumn("expected", expected_rate)
    )
    weekday_rates = [
        avg(when(F.weekday("day") == weekday, col("expected"))) for weekday in range(7)
    ]
    weekday_profile = scalar_aggregate(
        market_daily,
        array(*(coalesce(rate, avg("expected"), lit(0.0)) for rate in weekday_rates)),
    )
    return (
        history.groupBy(CATEGORY)
        .agg(F.sum(value * share_weight).alias("volume"))
        .withColumn(
            "day", explode(sequence(date_add(as_of, 1), date_add(as_of, horizon)))
        )
        .select(
            CATEGORY,
            "day",
            (col("volume") * get(weekday_profile, F.weekday("day"))).alias(
                "forecast_value"
            ),
        )
    )


def reorder_points(
    daily: DataFrame,
    as_of: Column,
    horizon: int = HORIZON_DAYS,
    service_level: float = 0.95,
) -> DataFrame:
    """Return the stock per product that covers ``horizon`` days after ``as_of`` with probability ``service_level``.

    Demand is modelled as a compound Poisson process. Its variance follows from the order rate, the
    distribution of order sizes and the uncertainty in the estimated rate.
    ``daily`` is the output of ``product_days``, and is scanned multiple times.
    """
    history = daily.filter(col("day") <= as_of)
    level_weight = _decay_weight(as_of, LEVEL_HALF_LIFE_DAYS)
    share_weight = _decay_weight(as_of, SHARE_HALF_LIFE_DAYS)
    moment_cols = ("orders", "units", "squared_units")
    weighted_sums = [
        F.sum(col(name) * share_weight).alias(name) for name in moment_cols
    ]
    product_totals = checkpoint(history.groupBy("product_id").agg(*weighted_sums))

    smoothed_orders = col("orders") + _PRIOR_ORDERS
    market_totals = scalar_struct(
        product_totals.agg(
            F.sum(smoothed_orders).alias("evidence"),
            *(F.sum(name).alias(name) for name in moment_cols),
        )
    )
    market_daily = _daily_market_totals(history, col("orders"), as_of)
    orders_per_day = scalar_aggregate(
        market_daily, F.sum(col("amount") * level_weight) / F.sum(level_weight)
    )
    expected_orders = (
        horizon * orders_per_day * smoothed_orders / market_totals["evidence"]
    )

    def estimate_per_order(moment_col: str) -> Column:
        global_mean = coalesce(
            try_divide(market_totals[moment_col], market_totals["orders"]), lit(1.0)
        )
        return (col(moment_col) + _PRIOR_SIZES * global_mean) / (
            col("orders") + _PRIOR_SIZES
        )

    mean = expected_orders * estimate_per_order("units")
    stddev = sqrt(
        expected_orders * estimate_per_order("squared_units")
        + mean * mean / smoothed_orders
    )
    reorder_point = F.round(mean + NormalDist().inv_cdf(service_level) * stddev).cast(
        "long"
    )
    return product_totals.select(
        "product_id", greatest(reorder_point, lit(0)).alias("reorder_point")
    )


def _order_days(tables: Tables) -> DataFrame:
    return filter_dated_orders(tables.orders).select(
        "order_id", day_of(PURCHASED_AT).alias("day")
    )


def category_days(tables: Tables) -> DataFrame:
    """Return the total ``value`` ordered per category and ``day``."""
    order_lines = join_lookup(
        join_lookup(tables.order_items, _order_days(tables), "order_id"),
        tables.products,
        "product_id",
    )
    return order_lines.groupBy(CATEGORY, "day").agg(F.sum("price").alias("value"))


def product_days(tables: Tables) -> DataFrame:
    """Count ``orders`` per product and ``day``, and sum their quantities as ``units`` and ``squared_units``."""
    quantity = col("count")
    return (
        join_lookup(
            tables.order_items.groupBy("order_id", "product_id").count(),
            _order_days(tables),
            "order_id",
        )
        .groupBy("product_id", "day")
        .agg(
            count("*").alias("orders"),
            F.sum(quantity).alias("units"),
            F.sum(F.pow(quantity, 2)).alias("squared_units"),
        )
    )


def backtest_category_forecast(tables: Tables) -> DataFrame:
    """Return each category's actual daily value in the holdout period and the forecast made before it began."""
    daily, last_day = checkpoint_with_latest_time(category_days(tables), "day")
    forecast = forecast_categories(daily, date_sub(last_day, HORIZON_DAYS))
    return forecast.join(daily, [CATEGORY, "day"], "left").select(
        CATEGORY,
        "day",
        coalesce("value", lit(0)).alias("actual_value"),
        "forecast_value",
    )


def backtest_reorder_points(tables: Tables) -> DataFrame:
    """Return each product's units sold in the holdout and previous periods, and its reorder point at the cutoff."""
    daily, last_day = checkpoint_with_latest_time(product_days(tables), "day")
    periods_ago = floor(datediff(last_day, "day") / HORIZON_DAYS)
    units_sold = daily.groupBy("product_id").agg(
        total(when(periods_ago == 1, col("units"))).alias("previous_units"),
        total(when(periods_ago == 0, col("units"))).alias("actual_units"),
    )
    return units_sold.join(
        reorder_points(daily, date_sub(last_day, HORIZON_DAYS)), "product_id"
    )
