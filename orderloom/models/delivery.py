"""Predict an order's delivery time at checkout, and whether it will miss its estimated delivery date.

Delivery time depends on an order's slowest shipment. Per-seller dispatch times and per-route transit times
are estimated from past orders, and a new order takes the features of its slowest seller and route. There
are too many sellers to fit a coefficient for each, so these effects are target-encoded in stored lookup
tables, joined to the orders, and combined by a small linear model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    some,
    struct,
    when,
)

from orderloom.functions.times import days_before, days_between
from orderloom.models.holdout import HOLDOUT_DAYS, checkpoint_with_latest_time
from orderloom.models.linear import LinearModel, fit_least_squares, fit_logistic
from orderloom.operators.frames import scalar_aggregate
from orderloom.operators.joins import join_lookup, broadcast_if_small
from orderloom.reporting import facts
from orderloom.schema import (
    DELIVERED_AT,
    SHIPPED_AT,
    DOUBLE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    Tables,
)
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import ReleaseManifest, Release, Store

# Smoothing prior, in orders, that shrinks each effect toward the global mean.
_PRIOR_ORDERS = 2.0
# Calendar months need a stronger prior, since all orders in a month share one year's weather and strikes.
_PRIOR_ORDERS_PER_MONTH = 100
# Shorter or negative durations come from clock errors and are clipped to this value.
_MIN_DAYS = 0.25
# Larger or negative weights are data entry errors and are ignored.
_MAX_WEIGHT_GRAMS = 1e9

_ROUTE_KEYS = ["seller_state", "customer_state"]
# Maps each fitted effect to the delivery leg it explains.
_EFFECTS = {
    "seller": "dispatch",
    "origin": "transit",
    "destination": "transit",
    "route": "transit",
}
_FEATURES = (*_EFFECTS, "sellers", "weight", "crosses_states", "season")


def _log_days(start_col: str, end_col: str) -> Column:
    days = days_between(start_col, end_col)
    return ln(when(days < _MIN_DAYS, _MIN_DAYS).otherwise(days))


def _build_shipments(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return one row per order and seller, with its route and weight in grams."""
    grams = col("product_weight_g")
    destinations = join_lookup(orders, tables.customers, "customer_id", "left").select(
        "order_id", "customer_state"
    )
    shipments = (
        join_lookup(
            join_lookup(tables.order_items, destinations, "order_id"),
            tables.products,
            "product_id",
            "left",
        )
        .groupBy("order_id", "customer_state", "seller_id")
        .agg(F.sum(when(grams.between(0, _MAX_WEIGHT_GRAMS), grams)).alias("grams"))
    )
    return join_lookup(
        shipments,
        tables.sellers.select("seller_id", "seller_state"),
        "seller_id",
        "left",
    )


def _features(
    model: ReleaseManifest,
    orders: DataFrame,
    shipments: DataFrame,
    leave_own_out: bool = False,
) -> DataFrame:
    """Build order features from the slowest seller, origin and route, plus destination, size and season."""

    def smoothed_effect(name: str) -> Column:
        delay_sum = col(f"{name}_delay")
        weight_sum = col(f"{name}_evidence")
        if leave_own_out:
            delay_sum = delay_sum - col(f"{_EFFECTS[name]}_delay")
            weight_sum = weight_sum - col(f"{_EFFECTS[name]}_evidence")
        return coalesce(delay_sum / (weight_sum + _PRIOR_ORDERS), lit(0.0))

    routes = broadcast_if_small(model.read("routes"), model.notes["routes"])
    shipments = join_lookup(
        join_lookup(shipments, model.read("sellers"), "seller_id", "left"),
        routes,
        _ROUTE_KEYS,
        "left",
    )
    order_features = shipments.groupBy("order_id").agg(
        *(F.max(smoothed_effect(name)).alias(name) for name in _EFFECTS),
        ln(F.count("*")).alias("sellers"),
        log1p(F.sum("grams") / 1000).alias("weight"),
        some(col("seller_state") != col("customer_state"))
        .cast(DOUBLE)
        .alias("crosses_states"),
    )
    return (
        orders.join(order_features, "order_id", "left")
        .withColumn(
            "season", element_at(lit(model.notes["seasons"]), F.month(PURCHASED_AT))
        )
        .fillna(dict.fromkeys(_FEATURES, 0.0) | {"crosses_states": 1.0})
    )


def _compute_seasonal_effects(history: DataFrame) -> list[float]:
    """Return each calendar month's smoothed deviation from the global mean log delivery time."""
    log_days = _log_days(PURCHASED_AT, DELIVERED_AT)
    monthly_totals = (
        history.groupBy(F.month(PURCHASED_AT))
        .agg(F.sum(log_days), F.count(log_days))
        .collect()
    )
    global_mean = sum(row[1] for row in monthly_totals) / max(
        sum(row[2] for row in monthly_totals), 1
    )
    effects = {
        month: (log_days_sum - global_mean * count) / (count + _PRIOR_ORDERS_PER_MONTH)
        for month, log_days_sum, count in monthly_totals
    }
    return [round(effects.get(month, 0.0), 9) for month in range(1, 13)]


def _fit_effects(release: Release, tables: Tables, history: DataFrame) -> DataFrame:
    """Fit and store the effects, then return the features for ``history``.

    The features use leave-one-out encoding to prevent target leakage. Otherwise the linear model would
    overfit to low-volume sellers, whose effects would mostly reflect the order's own outcome.
    """
    log_days_by_leg = {
        "dispatch": _log_days(PURCHASED_AT, SHIPPED_AT),
        "transit": _log_days(SHIPPED_AT, DELIVERED_AT),
    }
    leg_means = scalar_aggregate(
        history,
        struct(
            *(avg(log_days).alias(leg) for leg, log_days in log_days_by_leg.items())
        ),
    )
    outcome_cols = []
    for leg, log_days in log_days_by_leg.items():
        # Downweight multi-seller orders, whose delay cannot be attributed to a single seller.
        sample_weight = when(log_days.isNotNull(), F.pow("count", -2.0)).otherwise(0.0)
        weighted_delay = coalesce(sample_weight * (log_days - leg_means[leg]), lit(0.0))
        outcome_cols += [
            sample_weight.alias(f"{leg}_evidence"),
            weighted_delay.alias(f"{leg}_delay"),
        ]
    shipments = checkpoint(_build_shipments(tables, history))
    order_outcomes = history.join(
        shipments.groupBy("order_id").count(), "order_id"
    ).select("order_id", *outcome_cols)
    shipments = checkpoint(join_lookup(shipments, order_outcomes, "order_id"))

    def build_sum_exprs(
        input_prefix: str, output_prefix: str, window: WindowSpec | None = None
    ) -> list[Column]:
        totals = {
            metric: F.sum(f"{input_prefix}_{metric}")
            for metric in ("evidence", "delay")
        }
        return [
            (expr.over(window) if window else expr).alias(f"{output_prefix}_{metric}")
            for metric, expr in totals.items()
        ]

    release.replace(
        "sellers",
        shipments.groupBy("seller_id").agg(*build_sum_exprs("dispatch", "seller")),
    )
    routes = shipments.groupBy(_ROUTE_KEYS).agg(*build_sum_exprs("transit", "route"))
    origin_window, destination_window = map(Window.partitionBy, _ROUTE_KEYS)
    routes = routes.select(
        "*",
        *build_sum_exprs("route", "origin", origin_window),
        *build_sum_exprs("route", "destination", destination_window),
    )
    release.notes |= {
        "routes": release.replace("routes", routes).count(),
        "seasons": _compute_seasonal_effects(history),
    }
    return _features(release, history, shipments, leave_own_out=True)


def _with_allowance(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "allowance", _log_days(PURCHASED_AT, ESTIMATED_DELIVERY_AT)
    )


def train_lateness(store: Store, tables: Tables, history: DataFrame) -> None:
    """Train and save the late-delivery classifier on delivered orders with a purchase time and delivery estimate."""
    with store.release() as release:
        features = _with_allowance(_fit_effects(release, tables, history))
        release.notes["lateness"] = fit_logistic(
            features, facts.is_late(), [*_FEATURES, "allowance"]
        )


def predict_lateness(store: Store, tables: Tables, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` to orders that have a purchase time and a delivery estimate."""
    features = _with_allowance(
        _features(store, orders, _build_shipments(tables, orders))
    )
    probability = LinearModel(*store.notes["lateness"]).probability()
    return features.select(*orders.columns, probability.alias("late_probability"))


def train_promises(
    store: Store, tables: Tables, history: DataFrame, reliability: float = 0.9
) -> None:
    """Train and save the delivery time model on delivered orders with a purchase time.

    The model predicts log days. Residual quantiles convert the prediction into a median delivery time and
    a promised time that is met with probability ``reliability``.
    """
    log_days = _log_days(PURCHASED_AT, DELIVERED_AT)
    with store.release() as release:
        features = checkpoint(
            _fit_effects(release, tables, history).select(
                PURCHASED_AT, DELIVERED_AT, *_FEATURES
            )
        )
        model = fit_least_squares(features, log_days, _FEATURES)
        (margins,) = features.agg(
            percentile_approx(log_days - model.score(), [0.5, reliability])
        ).first()
        release.notes |= {"log_days": model, "margins": margins or [0.0, 0.0]}


def predict_promises(store: Store, tables: Tables, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` and ``promise_days`` to orders that have a purchase time."""
    log_days = LinearModel(*store.notes["log_days"]).score()
    median_days, promise_days = (
        exp(log_days + margin) for margin in store.notes["margins"]
    )
    return _features(store, orders, _build_shipments(tables, orders)).select(
        *orders.columns,
        median_days.alias("predicted_days"),
        promise_days.alias("promise_days"),
    )


def _backtest(
    tables: Tables,
    orders: DataFrame,
    store_path: str,
    train: Callable[..., None],
    predict: Callable[..., DataFrame],
) -> DataFrame:
    """Train on orders delivered by the holdout cutoff, then score later purchases with the saved model."""
    spark = orders.sparkSession
    orders, latest_time = checkpoint_with_latest_time(
        facts.arrived_orders(facts.filter_dated_orders(orders)), PURCHASED_AT
    )
    cutoff = days_before(latest_time, HOLDOUT_DAYS)
    train(
        Store(spark, store_path),
        tables,
        orders.filter(greatest(PURCHASED_AT, DELIVERED_AT) <= cutoff),
    )
    return predict(
        Store(spark, store_path), tables, orders.filter(col(PURCHASED_AT) > cutoff)
    )


def backtest_lateness(tables: Tables, store_path: str) -> DataFrame:
    """Return the late-delivery label and predicted probability for each holdout order."""
    orders_with_estimate = tables.orders.filter(col(ESTIMATED_DELIVERY_AT).isNotNull())
    predictions = _backtest(
        tables, orders_with_estimate, store_path, train_lateness, predict_lateness
    )
    return predictions.select(
        "order_id", facts.is_late().alias("is_late"), "late_probability"
    )


def backtest_promises(tables: Tables, store_path: str) -> DataFrame:
    """Return the actual, predicted and promised delivery days for each holdout order."""
    predictions = _backtest(
        tables, tables.orders, store_path, train_promises, predict_promises
    )
    actual_days = days_between(PURCHASED_AT, DELIVERED_AT)
    return predictions.select(
        "order_id", actual_days.alias("actual_days"), "predicted_days", "promise_days"
    )
