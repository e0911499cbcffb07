"""Market basket analysis. A basket is the set of products in one delivered order, with no size limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
)

from orderloom.operators import cooccurrence
from orderloom.operators.components import connected_components
from orderloom.operators.frames import scalar_aggregate
from orderloom.operators.joins import join_lookup
from orderloom.operators.linear_system import solve_coupled
from orderloom.reporting.facts import delivered_lines
from orderloom.schema import Tables
from orderloom.sources.scratch import checkpoint


def _basket_items(tables: Tables) -> DataFrame:
    return (
        delivered_lines(tables)
        .select("order_id", "product_id")
        .distinct()
        .toDF("basket", "item")
    )


def products_bought_together(tables: Tables, min_orders: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_orders`` baskets, with lift and confidence in both directions.

    A lift above 1 means that the products co-occur more often than expected if they were independent.
    """
    basket_items = checkpoint(_basket_items(tables))
    orders_both = col("both")
    orders_a = col("baskets_a")
    orders_b = col("baskets_b")
    basket_count = scalar_aggregate(basket_items, count_distinct("basket"))
    return cooccurrence.frequent_pairs(basket_items, min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        orders_both.alias("orders_both"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (orders_both / orders_a).alias("confidence_a_to_b"),
        (orders_both / orders_b).alias("confidence_b_to_a"),
        (
            orders_both.cast("double")
            * basket_count
            / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def frequent_bundles(tables: Tables, min_orders: int = 5) -> DataFrame:
    """Find all itemsets of two or more products that appear in at least ``min_orders`` baskets."""
    return (
        cooccurrence.frequent_itemsets(_basket_items(tables), min_orders)
        .select(array_join("item", ","), size("item"), "baskets")
        .toDF("bundle", "size", "orders")
        .filter(col("size") > 1)
    )


def product_families(
    tables: Tables, min_orders: int = 3, confidence_denominator: int = 10
) -> DataFrame:
    """Return each sold product's family id (the lowest product id in the family) and family size.

    A family is a connected component of the co-purchase graph. An edge requires at least ``min_orders``
    shared baskets and a confidence of at least ``1 / confidence_denominator`` in both directions. The
    confidence threshold prevents a best seller from merging the whole catalog into one component.
    """
    basket_items = checkpoint(_basket_items(tables))
    components = connected_components(
        cooccurrence.build_spanning_edges(
            basket_items, min_orders, confidence_denominator
        )
    )
    non_root_counts = components.groupBy(col("root").alias("family_id")).agg(
        count("*").alias("relatives")
    )
    products = (
        basket_items.select(col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("family_id")
        )
    )
    return join_lookup(products, non_root_counts, "family_id", "left").select(
        "product_id",
        "family_id",
        (coalesce("relatives", lit(0)) + 1).alias("family_size"),
    )


def cross_sell_rank(
    tables: Tables, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank for each product bought with at least one other product. Scores average 1.

    Edges are weighted by shared basket count but are never materialized. If x is a product's score
    divided by its weighted degree, each of its baskets contributes the basket's sum of x minus the
    product's own x. This gives a symmetric linear system over basket membership.
    """
    basket_items = checkpoint(
        cooccurrence.with_basket_size(_basket_items(tables)).filter(col("size") > 1)
    )
    products = checkpoint(
        basket_items.groupBy(col("item").alias("node")).agg(
            F.sum(col("size") - 1).alias("link_weight"), count("*").alias("baskets")
        )
    )
    link_weight = col("link_weight")
    equations = {
        "diagonal": link_weight + damping * col("baskets"),
        "target": lit(1 - damping),
    }
    links = basket_items.select("basket", "item", lit(math.sqrt(damping))).toDF(
        "group", "node", "weight"
    )
    scores_per_weight = solve_coupled(products.withColumns(equations), links, tolerance)
    return (
        products.join(scores_per_weight, "node")
        .join(
            cooccurrence.neighbour_counts(basket_items).withColumnRenamed(
                "item", "node"
            ),
            "node",
        )
        .select(
            col("node").alias("product_id"),
            "neighbours",
            (col("solution") * link_weight).alias("score"),
        )
    )
