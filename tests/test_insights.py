"""Test iterative algorithms against dense linear algebra solutions, and estimates against their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, lit, when

from orderloom.insights import estimates, queries
from orderloom.schema import PERSON_ID, PURCHASED_AT, Tables
from orderloom.sources.store import Store
from orderloom.sql_specs import sql_spec
from tests.support import make_df, rows, sql_rows


@pytest.fixture(params=["small_sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_cross_sell_rank_matches_pagerank_solution(spark, folder):
    basket_items_pdf = pd.DataFrame(sql_rows(folder, sql_spec("basket_members")))
    incidence = pd.crosstab(basket_items_pdf[0], basket_items_pdf[1])
    weights = incidence.T @ incidence - np.diag(incidence.sum())
    weights = weights.loc[weights.sum() > 0, weights.sum() > 0]
    scores = np.linalg.solve(
        np.eye(len(weights)) - 0.85 * weights / weights.sum(),
        np.full(len(weights), 0.15),
    )

    ranked_pdf = (
        queries.cross_sell_rank(spark, folder).toPandas().set_index("product_id")
    )
    assert ranked_pdf["neighbours"].to_dict() == (weights > 0).sum().to_dict()
    assert ranked_pdf["score"].to_dict() == pytest.approx(
        dict(zip(weights.index, scores)), rel=1e-7
    )


def test_adjusted_delivery_matches_ridge_regression(spark, folder):
    observations_sql = f"""
        SELECT DISTINCT order_id, seller_id, customer_state, actual_days
        FROM ({sql_spec("delivery_facts")}) JOIN wh_order_items USING (order_id) JOIN wh_customers USING (customer_id)
    """
    obs_pdf = pd.DataFrame(
        sql_rows(folder, observations_sql), columns=["order", "seller", "state", "days"]
    ).dropna()
    design = pd.get_dummies(obs_pdf[["seller", "state"]], dtype=float).to_numpy()
    mean = obs_pdf["days"].mean()
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (obs_pdf["days"] - mean),
    )
    raw_stats = obs_pdf.groupby("seller")["days"].agg(["size", "mean"])

    sellers_pdf = (
        queries.seller_adjusted_delivery(spark, folder)
        .toPandas()
        .set_index("seller_id")
    )
    assert sellers_pdf["orders"].to_dict() == raw_stats["size"].to_dict()
    assert sellers_pdf["mean_days"].to_dict() == pytest.approx(
        raw_stats["mean"].to_dict(), abs=1e-9
    )
    assert sellers_pdf["adjusted_days"].to_dict() == pytest.approx(
        dict(zip(raw_stats.index, mean + effects)), abs=1e-6
    )


def query_purchases(folder: str) -> list[tuple]:
    return sql_rows(
        folder,
        f"SELECT person, month, customer_state FROM ({sql_spec('personal_orders')})",
    )


def test_approx_active_customers_within_error_bounds(spark, folder):
    groups = defaultdict(list)
    for person_id, month, state in query_purchases(folder):
        for key in [
            ("month_state", month, state),
            ("month", month, None),
            ("state", None, state),
            ("all", None, None),
        ]:
            groups[key].append(person_id)
    estimated = {
        row[:3]: row[3:] for row in rows(queries.approx_active_customers(spark, folder))
    }
    assert estimated == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in groups.items()
    }


def test_approx_buyer_overlap_within_error_bounds(spark, folder):
    buyers = defaultdict(set)
    for person_id, month, _ in query_purchases(folder):
        buyers[month].add(person_id)
    expected = {
        (a, b): (
            pytest.approx(len(buyers[a]), rel=0.05, abs=2),
            pytest.approx(len(buyers[b]), rel=0.05, abs=2),
            pytest.approx(
                len(buyers[a] & buyers[b]),
                abs=max(2, 0.02 * len(buyers[a] | buyers[b])),
            ),
        )
        for a, b in combinations(sorted(buyers), 2)
    }
    assert {
        row[:2]: row[2:] for row in rows(queries.approx_buyer_overlap(spark, folder))
    } == expected


def test_approx_price_quantiles_within_error_bounds(spark, folder):
    values = defaultdict(list)
    sql = "SELECT product_category_name, price::DOUBLE, freight_value FROM wh_order_items NATURAL JOIN wh_products"
    for category, *amounts in sql_rows(folder, sql):
        for column, amount in zip(("price", "freight_value"), amounts):
            if amount is not None:
                values[category, column].append(amount)
    estimated = {
        row[:2]: row[2:] for row in rows(queries.approx_price_quantiles(spark, folder))
    }
    assert estimated.keys() == values.keys()
    for key, (count, *quartiles) in estimated.items():
        sorted_values = sorted(values[key])
        assert count == len(sorted_values)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in sorted_values
            assert (
                bisect_left(sorted_values, value) <= (probability + 0.001) * count + 1
            )
            assert (
                bisect_right(sorted_values, value) >= (probability - 0.001) * count - 1
            )


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    lines = sql_rows(folder, "SELECT seller_id, product_id FROM wh_order_items")
    exact_counts = Counter(
        key
        for line in lines
        for key in zip(("seller", "product"), line)
        if key[1] is not None
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_hitters(spark, folder))
    }
    assert {
        key for key, n in exact_counts.items() if n > 0.002 * len(lines)
    } <= heavy_hitters.keys()
    for key, (estimate, total_lines) in heavy_hitters.items():
        assert total_lines == len(lines)
        assert (
            exact_counts[key] >= 0.001 * len(lines) >= abs(estimate - exact_counts[key])
        )


def test_buyer_sketches_within_error_bounds_at_high_cardinality(spark, tmp_path):
    """Exceed sketch capacity with two months of 600,000 buyers each, 200,000 of whom appear in both."""
    month_offset = (col("id") >= 600_000).cast("int")
    month = add_months(lit("2025-01-01"), month_offset)
    person_id = (col("id") - 200_000 * month_offset).cast("string")
    fact_df = spark.range(1_200_000).withColumns(
        {
            PERSON_ID: person_id,
            "month": month,
            PURCHASED_AT: month,
            "customer_state": lit("SP"),
        }
    )
    ((_, _, *buyer_counts, overlap),) = rows(estimates.buyer_overlap(fact_df))
    assert buyer_counts == pytest.approx(
        [600_000] * 2, rel=0.05
    ) and overlap == pytest.approx(200_000, abs=20_000)
    store = Store(spark, str(tmp_path))
    estimates.store_buyer_sketches(store, fact_df)
    overall = estimates.active_customers(store).where("level = 'all'").first()
    assert overall.active_customers == pytest.approx(1_000_000, rel=0.05)


def test_line_item_sketches_within_error_bounds_at_high_cardinality(spark):
    """Exceed sketch capacity with a million distinct prices; put sellers just above and below the count thresholds."""
    rank = col("id") * 7919 % 1_000_000
    seller_id = (
        when(rank < 2001, "above")
        .when(rank < 3000, "below")
        .otherwise(rank.cast("string"))
    )
    items_df = (
        spark.range(1_000_000)
        .select(seller_id, lit("p"), rank)
        .toDF("seller_id", "product_id", "price")
    )
    heavy_hitters = dict(
        rows(estimates.heavy_hitters(items_df).select("member_id", "estimated_lines"))
    )
    assert heavy_hitters == pytest.approx({"above": 2001, "p": 1_000_000}, abs=1000)
    products_df = make_df(
        spark, [("p", "toys")], "product_id string, product_category_name string"
    )
    quartiles = estimates.price_quantiles(
        Tables.of(order_items=items_df, products=products_df), ["price"]
    ).first()[3:]
    assert quartiles == pytest.approx((250_000, 500_000, 750_000), abs=1000)
