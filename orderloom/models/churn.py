"""Predict customer churn, defined as no purchase in the next 90 days.

``purchases`` contains the dated rows of ``facts.orders_fact``, and ``as_of`` is the prediction time.
Purchases at or after ``as_of`` are never used for training or prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    greatest,
    lit,
    log1p,
    when,
)

from orderloom.functions.times import days_before, days_between
from orderloom.models.holdout import checkpoint_with_latest_time
from orderloom.models.linear import LinearModel, fit_logistic
from orderloom.reporting.facts import filter_dated_orders, filter_known_customers
from orderloom.reporting.kpis import CHURN_DAYS
from orderloom.schema import DOUBLE, PERSON_ID, PURCHASED_AT
from orderloom.sources.store import Store

_FEATURES = (
    "recency",
    "tenure",
    "frequency",
    "last_period",
    "last_two_periods",
    "spend",
)


def _build_customer_features(purchases: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time features for customers who bought before ``as_of``; ``churned`` means no purchase since."""
    is_prior = col(PURCHASED_AT) < as_of
    age_days = col("age")
    feature_exprs = (
        F.min(age_days),
        F.max(age_days),
        count(age_days),
        count_if(age_days <= CHURN_DAYS),
        count_if(age_days <= 2 * CHURN_DAYS),
        greatest(F.sum(when(is_prior, col("order_value"))).cast(DOUBLE), lit(0.0)),
    )
    return (
        filter_known_customers(purchases)
        .withColumn("age", when(is_prior, days_between(PURCHASED_AT, as_of)))
        .groupBy(PERSON_ID)
        .agg(
            count(age_days).alias("prior_orders"),
            every(is_prior).alias("churned"),
            *(log1p(expr).alias(name) for name, expr in zip(_FEATURES, feature_exprs)),
        )
        .filter(col("prior_orders") > 0)
    )


def train_churn(store: Store, purchases: DataFrame, as_of: Column) -> None:
    """Train and save the churn model on the period ending at ``as_of``, the latest with known labels."""
    train_df = _build_customer_features(
        purchases.filter(col(PURCHASED_AT) < as_of), days_before(as_of, CHURN_DAYS)
    )
    with store.release() as release:
        release.notes["churn"] = fit_logistic(train_df, col("churned"), _FEATURES)


def _churn_probability(store: Store) -> Column:
    return LinearModel(*store.notes["churn"]).probability().alias("churn_probability")


def predict_churn(store: Store, purchases: DataFrame, as_of: Column) -> DataFrame:
    """Return each known customer's prior order count and churn probability for the period starting at ``as_of``."""
    return _build_customer_features(purchases, as_of).select(
        PERSON_ID, "prior_orders", _churn_probability(store)
    )


def backtest_churn(orders_fact: DataFrame, store_path: str) -> DataFrame:
    """Return each customer's churn label for the latest period and the probability predicted at its start."""
    spark = orders_fact.sparkSession
    purchases, latest_time = checkpoint_with_latest_time(
        filter_dated_orders(orders_fact).select(PERSON_ID, PURCHASED_AT, "order_value"),
        PURCHASED_AT,
    )
    cutoff = days_before(latest_time, CHURN_DAYS)
    train_churn(Store(spark, store_path), purchases, cutoff)
    return _build_customer_features(purchases, cutoff).select(
        PERSON_ID,
        "prior_orders",
        "churned",
        _churn_probability(Store(spark, store_path)),
    )
