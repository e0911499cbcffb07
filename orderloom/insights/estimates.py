"""Approximate aggregations that use fixed-size sketches for metrics that are expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nanvl,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from orderloom.operators.frames import explode_rows
from orderloom.operators.joins import join_lookup
from orderloom.reporting.facts import filter_dated_orders, filter_known_customers
from orderloom.schema import CATEGORY, DOUBLE, PERSON_ID, Tables
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Store

# HyperLogLog with 2^14 registers has a standard error of 0.8% and uses 16 KB.
_COUNT_SKETCH_BITS = 14
# A theta sketch of 2^16 hashes estimates an intersection with a standard error below 0.4% of the union.
_OVERLAP_SKETCH_BITS = 16
# The count error of a frequent-items sketch is at most this factor times rows / counters.
_FREQUENT_ITEMS_ERROR = 3.5

_SKETCH_TABLE_NAME = "buyer_sketches"


def store_buyer_sketches(store: Store, orders_fact: DataFrame) -> None:
    """Store the order count and a mergeable HyperLogLog sketch of customers for each month and state."""
    sketches = (
        filter_known_customers(filter_dated_orders(orders_fact))
        .groupBy("month", "customer_state")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(PERSON_ID, _COUNT_SKETCH_BITS).alias("buyers"),
        )
    )
    with store.release() as release:
        release.replace(_SKETCH_TABLE_NAME, sketches)


def active_customers(store: Store) -> DataFrame:
    """Roll up stored sketches to order counts and estimated distinct customers by month, state, both and overall."""
    dimensions = ["month", "customer_state"]
    grouping_sets = {
        "month_state": dimensions,
        "month": ["month"],
        "state": ["customer_state"],
        "all": [],
    }
    return (
        store.read(_SKETCH_TABLE_NAME)
        .groupingSets(list(grouping_sets.values()), *dimensions)
        .agg(
            get(lit(list(grouping_sets)), grouping_id().cast("int")).alias("level"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
        .select("level", *dimensions, "orders", "active_customers")
    )


def buyer_overlap(orders_fact: DataFrame) -> DataFrame:
    """For each pair of months, estimate the distinct customers in each month and in their intersection.

    Orders are first aggregated to one sketch per month, so later steps scale only with the number of months.
    """
    sketches = checkpoint(
        filter_known_customers(filter_dated_orders(orders_fact))
        .groupBy("month")
        .agg(theta_sketch_agg(PERSON_ID, _OVERLAP_SKETCH_BITS).alias("buyers"))
        .withColumn("customers", theta_sketch_estimate("buyers"))
    )
    later_months = collect_list("month").over(
        Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    )
    month_pairs = sketches.select(
        col("month").alias("month_a"), later_months.alias("later")
    )
    month_pairs = month_pairs.select("month_a", explode("later").alias("month_b"))
    for side in ("a", "b"):
        month_pairs = month_pairs.join(
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"month_{side}",
        )
    overlap = theta_sketch_estimate(theta_intersection("buyers_a", "buyers_b"))
    return month_pairs.select(
        "month_a",
        "month_b",
        "customers_a",
        "customers_b",
        overlap.alias("customers_both"),
    )


def price_quantiles(
    tables: Tables,
    columns: Sequence[str] = ("price", "freight_value"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles of order item columns per category, with a relative rank error of about ``1 / accuracy``."""

    def summarize_column(name: str) -> tuple[str, Column, Column]:
        value = nanvl(col(name).cast(DOUBLE), lit(None))
        return name, count(value), percentile_approx(value, [0.25, 0.5, 0.75], accuracy)

    quartiles = [
        col("quartiles")[index].alias(name)
        for index, name in enumerate(["p25", "p50", "p75"])
    ]
    return (
        join_lookup(tables.order_items, tables.products, "product_id")
        .groupBy(CATEGORY)
        .agg(
            explode_rows(
                ["column_name", "value_count", "quartiles"],
                map(summarize_column, columns),
            )
        )
        .filter(col("value_count") > 0)
        .select(CATEGORY, "column_name", "value_count", *quartiles)
    )


def heavy_hitters(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find sellers and products on more than ``min_share`` of all order lines, in one pass and fixed memory.

    The estimation error is below ``min_share / 8``, so ids slightly below ``min_share`` may appear as
    false positives, but ids below ``min_share / 2`` never do.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_share)

    def estimate_top_k(dimension: str) -> tuple[str, Column]:
        id_col = col(f"{dimension}_id")
        return dimension, call_function(
            "approx_top_k", id_col, lit(top_k), lit(num_counters)
        )

    top_k_estimates = items.agg(
        count("*").alias("total_lines"),
        explode_rows(
            ["dimension", "leaders"], map(estimate_top_k, ["seller", "product"])
        ),
    )
    return (
        top_k_estimates.select(
            "dimension",
            inline("leaders").alias("member_id", "estimated_lines"),
            "total_lines",
        )
        .filter(col("member_id").isNotNull())
        .filter(col("estimated_lines") > threshold * col("total_lines"))
    )
