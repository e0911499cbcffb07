"""Tests for the standard reports and analyses, using six orders and hand-calculated expected values."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.feeds.queries import order_status_history
from orderloom.insights import queries as insights
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.quality.queries import unusual_order_days
from orderloom.reporting import business, queries
from orderloom.sources.snapshot import warehouse
from tests.support import assert_same_rows, rows, write_snapshot

JANUARY, FEBRUARY, APRIL, MAY, JUNE = (
    date(2024, month, 1) for month in (1, 2, 4, 5, 6)
)


@pytest.fixture(scope="module")
def six_orders(tmp_path_factory) -> str:
    def make_order(
        order_id, customer_id, status, purchased_at, estimated_at, delivered_at
    ):
        purchased_at, estimated_at, delivered_at = (
            parts and datetime(2024, *parts)
            for parts in (purchased_at, estimated_at, delivered_at)
        )
        return (
            order_id,
            customer_id,
            status,
            purchased_at,
            None,
            None,
            delivered_at,
            estimated_at,
        )

    accounts = [
        ("c1", "u1", "SP"),
        ("c2", "u1", "RJ"),
        ("c3", "u2", "SP"),
        ("c4", "u3", "RJ"),
        ("c5", "u4", "SP"),
    ]
    items = [
        ("o1", "p1", "s1", 100),
        ("o1", "p2", "s2", 50),
        ("o2", "p1", "s1", 30),
        ("o3", "p2", "s2", 90),
        ("o4", "p1", "s1", 45),
        ("o6", "p1", "s1", 999),
    ]
    tables = {
        "wh_customers": [
            (customer_id, person_id, None, state, None)
            for customer_id, person_id, state in accounts
        ],
        "wh_products": [("p1", "toys", None), ("p2", "books", None)],
        "wh_orders": [
            make_order("o1", "c1", "delivered", (1, 10), (1, 20), (1, 22)),
            make_order("o2", "c3", "delivered", (1, 20), (1, 30), (1, 30)),
            make_order("o3", "c4", "delivered", (4, 1), (4, 11), None),
            make_order("o4", "c2", "delivered", (6, 30), (7, 10), (7, 5, 12)),
            make_order("o5", "c5", "delivered", (2, 1), (2, 11), (2, 9)),
            make_order("o6", "c3", "canceled", (7, 15), (7, 25), None),
        ],
        "wh_order_items": [
            (n, order_id, 1, product, seller, Decimal(price), 7.0)
            for n, (order_id, product, seller, price) in enumerate(items)
        ],
    }
    return write_snapshot(tmp_path_factory.mktemp("six"), tables)


def test_growth_skips_months_without_sales(spark, six_orders):
    assert rows(queries.monthly_trend(spark, six_orders)) == [
        (date(2024, 1, 1), 180.0, 2, 2, 90.0, None),
        (date(2024, 4, 1), 90.0, 1, 1, 90.0, -50.0),
        (date(2024, 6, 1), 45.0, 1, 1, 45.0, -50.0),
    ]


def test_top_categories_counts_order_in_each_category(spark, six_orders):
    assert rows(queries.top_categories(spark, six_orders)) == [
        ("toys", 175.0, 3, 58.33),
        ("books", 140.0, 2, 70.0),
    ]


def test_orders_without_items_count_in_retention_but_not_repeat_rate(spark, six_orders):
    assert rows(queries.customer_retention(spark, six_orders)) == [(1, 4, 25.0)]
    by_identity = rows(queries.repeat_rate_by_identity(spark, six_orders))
    assert_same_rows(by_identity, [("person", 1, 3, 33.3), ("account", 0, 4, 0.0)])


def test_customer_with_single_purchase_at_cutoff_is_eligible_but_not_churned(
    spark, six_orders
):
    assert rows(queries.churn_rate(spark, six_orders)) == [
        (datetime(2024, 4, 1), 3, 1, 33.3)
    ]


def test_top_regions_groups_by_state_of_ordering_account(spark, six_orders):
    assert rows(queries.top_regions(spark, six_orders)) == [
        (1, "SP", 2, 180.0, 90.0),
        (2, "RJ", 2, 135.0, 67.5),
    ]


def test_late_order_is_attributed_to_all_its_sellers(spark, six_orders):
    def get_late_sellers(min_orders: int) -> list[tuple]:
        return rows(
            cast_decimals_to_double(
                business.late_sellers(warehouse(spark, six_orders), min_orders)
            )
        )

    assert get_late_sellers(1) == [("s2", 1, 1, 100.0), ("s1", 3, 1, 33.3)]
    assert get_late_sellers(3) == [("s1", 3, 1, 33.3)]


def test_delivery_days_are_fractional(spark, six_orders):
    assert rows(queries.delivery_by_state(spark, six_orders)) == [
        ("SP", 10.0, 10.0),
        ("RJ", 5.5, 10.0),
    ]


def test_kpi_card_values_and_directions(spark, six_orders):
    assert rows(queries.kpi_cards(spark, six_orders).select("value", "direction")) == [
        ("$315", None),
        ("33.3%", "up"),
        ("33.3%", "down"),
        ("$78.75", None),
        ("$45", "down"),
    ]


def test_revenue_momentum_and_category_ranking(spark, six_orders):
    expected_momentum = [
        (JANUARY, "Jan 24", 180.0, 1.0, None, "—", JANUARY, JUNE),
        (APRIL, "Apr 24", 90.0, 0.5, "down", "-50%", JANUARY, JUNE),
        (JUNE, "Jun 24", 45.0, 0.25, "down", "-50%", JANUARY, JUNE),
    ]
    assert_same_rows(
        rows(queries.revenue_momentum(spark, six_orders)), expected_momentum
    )
    expected_ranking = [
        (1, "toys", "toys", 175.0, 3, 58.33, 100),
        (2, "books", "books", 140.0, 2, 70.0, 80),
    ]
    assert_same_rows(
        rows(queries.category_ranking(spark, six_orders)), expected_ranking
    )


def test_order_from_second_account_counts_as_returning_customer(spark, six_orders):
    expected_bridge = [
        (JANUARY, "new", 2, 180.0),
        (FEBRUARY, "lapsed", 2, -180.0),
        (APRIL, "new", 1, 90.0),
        (MAY, "lapsed", 1, -90.0),
        (JUNE, "reactivated", 1, 45.0),
    ]
    assert_same_rows(rows(insights.revenue_bridge(spark, six_orders)), expected_bridge)
    expected_cohorts = [
        (JANUARY, 0, 2, 2, 180.0, 100.0),
        (JANUARY, 5, 2, 1, 45.0, 50.0),
        (APRIL, 0, 1, 1, 90.0, 100.0),
    ]
    assert_same_rows(
        rows(insights.cohort_retention(spark, six_orders)), expected_cohorts
    )
    expected_curve = [(90, 3, 0, 0.0), (162, 2, 0, 0.0), (172, 1, 1, 1.0)]
    assert_same_rows(
        rows(insights.second_order_curve(spark, six_orders)), expected_curve
    )


def test_later_purchase_does_not_change_historical_churn(spark, six_orders):
    expected = [
        (JANUARY, datetime(2023, 10, 22), 0, 0, None),
        (APRIL, datetime(2024, 1, 2), 0, 0, None),
        (JUNE, datetime(2024, 4, 1), 3, 1, 33.3),
    ]
    assert_same_rows(rows(insights.churn_history(spark, six_orders)), expected)


def test_equal_frequencies_get_equal_scores(spark, six_orders):
    expected = [
        ("u1", datetime(2024, 6, 30), 2, 195.0, 4, 4, 4),
        ("u2", datetime(2024, 1, 20), 1, 30.0, 1, 1, 1),
        ("u3", datetime(2024, 4, 1), 1, 90.0, 2, 1, 2),
    ]
    assert_same_rows(rows(insights.rfm_scores(spark, six_orders)), expected)


def test_drilldown_subtotals_count_distinct_orders_and_customers(spark, six_orders):
    cells = {
        row[3:6]: row[6:] for row in rows(insights.revenue_drilldown(spark, six_orders))
    }
    assert len(cells) == 1 + 3 + 2 + 2 + 3 + 4 + 4 + 4
    assert cells[None, None, None] == (315.0, 4, 3)
    assert cells[None, "RJ", None] == (135.0, 2, 2)
    assert cells[None, None, "toys"] == (175.0, 3, 2)
    assert cells[JANUARY, "SP", "books"] == (50.0, 1, 1)


def test_order_is_open_until_delivery_date_and_overdue_after_estimate(
    spark, six_orders
):
    def make_daily_rows(
        start_date: date, num_days: int, state: str, open_orders: int, overdue: int = 0
    ) -> list[tuple]:
        return [
            (start_date + timedelta(n), state, open_orders, overdue)
            for n in range(num_days)
        ]

    expected = [
        *make_daily_rows(date(2024, 1, 10), 10, "SP", 1),
        *make_daily_rows(date(2024, 1, 20), 1, "SP", 2),
        *make_daily_rows(date(2024, 1, 21), 1, "SP", 2, overdue=1),
        *make_daily_rows(date(2024, 1, 22), 8, "SP", 1),
        *make_daily_rows(FEBRUARY, 8, "SP", 1),
        *make_daily_rows(date(2024, 6, 30), 1, "RJ", 1),
    ]
    assert_same_rows(rows(insights.daily_delivery_backlog(spark, six_orders)), expected)


def test_recurring_status_starts_new_period(spark, tmp_path):
    jan1, jan2, jan3 = (datetime(2025, 1, day) for day in (1, 2, 3))
    changes = [
        (5, "shipped", jan3),
        (1, "shipped", jan1),
        (1, "shipped", jan1),
        (4, "shipped", jan2),
        (3, None, jan2),
    ]
    feed = [
        (sequence, "o", None, status, *[None] * 5, changed_at, jan3)
        for sequence, status, changed_at in changes
    ]
    expected = [
        ("o", 1, "shipped", jan1, jan2, 1),
        ("o", 2, None, jan2, jan2, 1),
        ("o", 3, "shipped", jan2, None, 2),
    ]
    assert_same_rows(
        rows(
            order_status_history(spark, write_snapshot(tmp_path, {"order_feed": feed}))
        ),
        expected,
    )


def test_unusual_order_days_flags_missing_day_and_volume_spike(spark, tmp_path):
    volumes = dict.fromkeys(range(60), 16) | {3: 0, 52: 0, 54: 36, 55: 49}
    timestamps = [
        datetime(2024, 1, 1) + timedelta(day)
        for day, count in volumes.items()
        for _ in range(count)
    ]
    orders = [
        (str(n), "c", "shipped", ts, *[None] * 4) for n, ts in enumerate(timestamps)
    ]
    anomalies_df = unusual_order_days(
        spark, write_snapshot(tmp_path, {"wh_orders": orders})
    )
    assert_same_rows(
        rows(anomalies_df),
        [(date(2024, 2, 22), 0, 16, -8.0), (date(2024, 2, 25), 49, 16, 6.0)],
    )


def test_analyses_match_kpis_on_edge_case_data(spark, odd):
    latest = max(insights.churn_history(spark, odd).collect())
    overall = queries.churn_rate(spark, odd).first()
    assert all(
        latest[name] == overall[name]
        for name in ("eligible_customers", "churned_customers", "churn_rate_pct")
    )

    revenue = Counter(
        dict(rows(queries.monthly_trend(spark, odd).select("month", "revenue")))
    )
    for month, change in rows(
        insights.revenue_bridge(spark, odd).groupBy("month").sum("revenue_change")
    ):
        assert change == pytest.approx(
            revenue[month] - revenue[(month - timedelta(1)).replace(day=1)], abs=1e-6
        )
