"""Model tests: holdout accuracy, no temporal leakage, and valid output on edge-case data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from orderloom.models import churn, delivery, demand, queries
from orderloom.models.linear import fit_logistic
from orderloom.models.recommendations import recommend
from orderloom.models.segments import customer_segments
from orderloom.reporting.facts import filter_dated_orders, orders_fact
from orderloom.schema import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PERSON_ID,
    PURCHASED_AT,
    TIMESTAMP,
    Tables,
)
from orderloom.sources.snapshot import warehouse
from orderloom.sources.store import Store
from orderloom.sql_specs import sql_spec
from tests.support import assert_same_rows, make_df, rows, sql_rows


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def query_deliveries(folder: str, condition: str = "true") -> pd.DataFrame:
    sql = f"""
        SELECT order_id, is_late, actual_days, {PURCHASED_AT} > max({PURCHASED_AT}) OVER () - INTERVAL 90 DAY
        FROM ({sql_spec("delivery_facts")}) JOIN wh_orders USING (order_id)
        WHERE actual_days IS NOT NULL AND {condition}
    """
    columns = ["order_id", "is_late", "days", "held_out"]
    return pd.DataFrame(sql_rows(folder, sql), columns=columns).set_index("order_id")


def scored_lateness(spark, folder: str) -> pd.DataFrame:
    scored = (
        queries.late_delivery_model(spark, folder)
        .toPandas()
        .set_index("order_id", verify_integrity=True)
    )
    holdout = query_deliveries(folder, "is_late IS NOT NULL").query("held_out")
    assert scored["is_late"].to_dict() == holdout["is_late"].to_dict()
    assert scored["late_probability"].between(0, 1).all()
    return scored


def scored_promises(spark, folder: str) -> pd.DataFrame:
    scored = (
        queries.delivery_promise_model(spark, folder)
        .toPandas()
        .set_index("order_id", verify_integrity=True)
    )
    assert scored["actual_days"].to_dict() == pytest.approx(
        query_deliveries(folder).query("held_out")["days"].to_dict()
    )
    assert scored["predicted_days"].between(0, scored["promise_days"]).all()
    return scored


def scored_churn(spark, folder: str) -> pd.DataFrame:
    scored = queries.churn_model(spark, folder)
    labels_sql = f"""
        SELECT person, count(*) FILTER (earlier) AS prior_orders, bool_and(earlier)
        FROM (SELECT *, purchased < (SELECT cutoff FROM ({sql_spec("churn_rate")})) AS earlier
              FROM ({sql_spec("personal_orders")}))
        GROUP BY person HAVING prior_orders > 0
    """
    assert_same_rows(
        rows(scored.drop("churn_probability")), sql_rows(folder, labels_sql)
    )
    scored = scored.toPandas()
    assert scored["churn_probability"].between(0, 1).all()
    return scored


def segmented(spark, folder: str) -> pd.DataFrame:
    customers = queries.customer_segments(spark, folder)
    rfm_sql = f"""
        SELECT {PERSON_ID}, date_diff('microsecond', last_purchase, max(last_purchase) OVER ()) / 86400e6, orders, revenue
        FROM ({sql_spec("rfm_scores")})
    """
    assert_same_rows(rows(customers.drop("segment")), sql_rows(folder, rfm_sql))
    customers = customers.toPandas()
    assert set(customers["segment"]) == set(range(5))
    return customers


def recommendation_hits(spark, folder: str) -> tuple[int, int]:
    """Count customers who later bought a recommended product, for the model and for a popularity baseline."""
    purchases_sql = f"""
        SELECT person, product_id, purchased < max(purchased) OVER () - INTERVAL 90 DAY
        FROM ({sql_spec("personal_orders")}) JOIN wh_order_items USING (order_id)
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for person, product, is_history in sql_rows(folder, purchases_sql):
        (history if is_history else holdout)[person].add(product)
    for person, *rec in sorted(rows(queries.product_recommendations(spark, folder))):
        recommendations[person].append(rec)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() <= history.keys()
    hits = baseline_hits = 0
    for person, purchased in history.items():
        candidates = [product for product in popular if product not in purchased]
        ranks, products, scores = (
            [rec[field] for rec in recommendations[person]] for field in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert (
            len(set(products) & set(candidates)) == len(products)
            and np.isfinite(scores).all()
        )
        hits += not holdout[person].isdisjoint(products)
        baseline_hits += not holdout[person].isdisjoint(candidates[:10])
    return hits, baseline_hits


def forecast(spark, folder: str) -> pd.DataFrame:
    daily_sales_sql = f"""
        SELECT product_category_name, {PURCHASED_AT}::DATE AS day, sum(price)::DOUBLE
        FROM wh_order_items NATURAL JOIN wh_orders NATURAL JOIN wh_products WHERE day IS NOT NULL GROUP BY ALL
    """
    sales = {
        (category, day): amount
        for category, day, amount in sql_rows(folder, daily_sales_sql)
    }
    start = max(day for _, day in sales) - timedelta(27)
    grid = {
        (category, start + timedelta(n))
        for category, day in sales
        if day < start
        for n in range(28)
    }
    result = queries.category_demand_forecast(spark, folder)
    assert_same_rows(
        rows(result.drop("forecast_value")),
        [(*key, sales.get(key, 0.0)) for key in grid],
    )
    result = result.toPandas()
    assert result["forecast_value"].between(0, np.inf, inclusive="left").all()
    baseline_days = [
        start + timedelta((day - start).days % 7 - 7) for day in result["day"]
    ]
    return result.assign(
        baseline=[
            sales.get(key, 0.0)
            for key in zip(result["product_category_name"], baseline_days)
        ]
    )


def stock_levels(spark, folder: str) -> pd.DataFrame:
    units_sql = f"""
        SELECT product_id, count(*) FILTER (age BETWEEN 28 AND 55), count(*) FILTER (age < 28)
        FROM (SELECT product_id, max({PURCHASED_AT}::DATE) OVER () - {PURCHASED_AT}::DATE AS age
              FROM wh_order_items NATURAL JOIN wh_orders)
        GROUP BY product_id HAVING max(age) >= 28
    """
    levels = queries.product_reorder_points(spark, folder)
    assert_same_rows(rows(levels.drop("reorder_point")), sql_rows(folder, units_sql))
    levels = levels.toPandas()
    assert (levels["reorder_point"] >= 0).all()
    return levels


@pytest.mark.parametrize(
    "checked_run",
    [
        scored_lateness,
        scored_promises,
        scored_churn,
        segmented,
        recommendation_hits,
        forecast,
        stock_levels,
    ],
)
def test_models_cover_all_rows_of_edge_case_data(spark, odd, checked_run):
    checked_run(spark, odd)


def test_lateness_model_meets_auc_threshold(spark, sample):
    scored = scored_lateness(spark, sample)
    assert area_under_curve(scored["is_late"], scored["late_probability"]) >= 0.8


def test_promise_model_beats_median_baseline_with_90_percent_coverage(spark, sample):
    scored = scored_promises(spark, sample)
    median_days = query_deliveries(sample).query("not held_out")["days"].median()
    actual = scored["actual_days"]
    assert (actual - scored["predicted_days"]).abs().mean() <= 0.8 * (
        actual - median_days
    ).abs().mean()
    assert 0.85 <= (actual <= scored["promise_days"]).mean() <= 0.95


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, sample):
    scored = scored_churn(spark, sample)
    assert area_under_curve(scored["churned"], scored["churn_probability"]) >= 0.78
    assert scored["churn_probability"].mean() == pytest.approx(
        scored["churned"].mean(), abs=0.05
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers = segmented(spark, sample)
    points = np.log1p(customers[["recency_days", "orders", "revenue"]])
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(customers["segment"]).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        distances[customers.index, customers["segment"]].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == customers["segment"]).mean() >= 0.95


def test_recommendations_beat_popularity_baseline(spark, sample):
    hits, baseline_hits = recommendation_hits(spark, sample)
    assert hits > 1.3 * baseline_hits


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    result = forecast(spark, sample)
    mse = (
        result[["forecast_value", "baseline"]]
        .sub(result["actual_value"], axis=0)
        .pow(2)
        .mean()
    )
    assert mse["forecast_value"] < mse["baseline"]


def test_reorder_points_cover_demand_and_beat_previous_period_baseline(spark, sample):
    levels = stock_levels(spark, sample)
    surplus = levels[["reorder_point", "previous_units"]].sub(
        levels["actual_units"], axis=0
    )
    pinball_loss = np.maximum(0.05 * surplus, -0.95 * surplus).sum()
    assert (surplus["reorder_point"] >= 0).mean() >= 0.9
    assert pinball_loss["reorder_point"] <= 0.5 * pinball_loss["previous_units"]


def test_buyer_of_most_products_is_recommended_exactly_the_unpurchased_ones(spark):
    unpurchased = {f"p{n}" for n in (3, 40, 41, 77, 99)}
    purchases = [(f"u{n}", f"p{n}", n) for n in range(100)]
    purchases += [
        ("reseller", product, n)
        for _, product, n in purchases
        if product not in unpurchased
    ]
    recommendations = recommend(
        make_df(
            spark, purchases, f"{PERSON_ID} string, product_id string, first_bought int"
        )
    )
    assert {
        row.product_id
        for row in recommendations.where(col(PERSON_ID) == "reseller").collect()
    } == unpurchased


def test_recommendations_match_brute_force_regardless_of_task_size(spark, monkeypatch):
    rng = np.random.default_rng(8)
    purchased = rng.random((90, 60)) < np.outer(
        [0.15] * 80 + [3] * 10, 1 / np.arange(1, 61) ** 0.4
    )
    sizes = purchased.sum(axis=1)
    multi_item_rows = purchased[sizes > 1]
    confidence = (
        (multi_item_rows / (sizes[sizes > 1, None] - 1)).T
        @ multi_item_rows
        / (multi_item_rows.sum(axis=0)[:, None] + 2)
    )
    min_confidence = 0.06123
    assert (sizes > 2 / min_confidence + 1).sum() > 5
    scores = np.where(
        purchased,
        -1,
        purchased @ (confidence * (confidence >= min_confidence))
        + 0.5 * purchased.sum(axis=0) / purchased.sum(),
    )

    history = make_df(
        spark, np.argwhere(purchased).tolist(), f"{PERSON_ID} int, product_id int"
    )
    recommendations = sorted(rows(recommend(history, 3, min_confidence)))
    top_scores = -np.sort(-scores)[:, :3]
    assert [score for *_, score in recommendations] == pytest.approx(
        top_scores[(top_scores > 0) & (sizes[:, None] > 0)], abs=1e-5
    )
    assert all(
        scores[person, product] == pytest.approx(score, abs=1e-5)
        for person, _, product, score in recommendations
    )
    monkeypatch.setattr("orderloom.models.recommendations._HISTORY_PER_TASK", 2)
    assert sorted(rows(recommend(history, 3, min_confidence))) == recommendations


def test_two_distinct_customer_profiles_yield_two_segments(spark):
    purchased_at = datetime(2025, 1, 1)
    orders = [("a", purchased_at, 5), ("b", purchased_at, 5), ("c", purchased_at, 900)]
    fact = make_df(
        spark,
        orders,
        f"{PERSON_ID} string, {PURCHASED_AT} timestamp_ntz, order_value long",
    )
    assert dict(rows(customer_segments(fact).select(PERSON_ID, "segment"))) == {
        "a": 0,
        "b": 0,
        "c": 1,
    }


def test_single_class_training_data_yields_smoothed_probability(spark):
    training_df = make_df(spark, [(1.0,)] * 8, "x double")
    model = fit_logistic(training_df, lit(True), ["x"])
    assert training_df.select(model.probability()).first()[0] == pytest.approx(0.9)


def test_lateness_model_ignores_post_checkout_events(spark, small_sample, tmp_path):
    def predict_probabilities(tables: Tables) -> dict:
        return dict(
            rows(delivery.backtest_lateness(tables, str(tmp_path)).drop("is_late"))
        )

    tables = warehouse(spark, small_sample)
    original = predict_probabilities(tables)
    delay = make_dt_interval(col("order_id").isin(*original).cast("int") * 40)
    delayed = tables.orders.withColumns(
        {
            column: col(column) + delay
            for column in (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
        }
    )
    assert predict_probabilities(
        Tables.of(**{**tables, "orders": delayed})
    ) == pytest.approx(original, abs=1e-9)


def test_churn_model_ignores_purchases_after_cutoff(spark, small_sample, tmp_path):
    as_of = lit("2026-01-01").cast(TIMESTAMP)
    store = Store(spark, str(tmp_path))

    def fit_predict(purchases) -> dict:
        churn.train_churn(store, purchases, as_of)
        return dict(
            rows(churn.predict_churn(store, purchases, as_of).drop("prior_orders"))
        )

    purchases = filter_dated_orders(orders_fact(warehouse(spark, small_sample)))
    assert fit_predict(purchases) == pytest.approx(
        fit_predict(purchases.where(col(PURCHASED_AT) < as_of)), abs=1e-9
    )


@pytest.mark.parametrize(
    ("prepare", "model"),
    [
        (demand.category_days, demand.forecast_categories),
        (demand.product_days, demand.reorder_points),
    ],
)
def test_demand_models_ignore_sales_after_cutoff(spark, small_sample, prepare, model):
    daily = prepare(warehouse(spark, small_sample))
    as_of = lit("2026-01-01").cast("date")
    assert_same_rows(
        rows(model(daily, as_of)), rows(model(daily.where(col("day") <= as_of), as_of))
    )
