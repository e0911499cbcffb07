"""Test that subtotals roll up pre-aggregated groups instead of expanding every purchase per grouping set."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.insights.revenue import revenue_drilldown
from orderloom.schema import CATEGORY, PERSON_ID, PURCHASED_AT, Tables
from tests.support import rows
from tests.task_sizes import labelled, measure

NUM_PEOPLE = 2_000
NUM_ORDERS = 4 * (NUM_PEOPLE + 1)


def drill_down(spark: SparkSession, _: Path) -> list[tuple]:
    """Run the drilldown with every buyer ordering in two months and two states. One buyer, month and state is null."""
    ids_df = spark.range(NUM_ORDERS, numPartitions=1)
    purchased_at_expr = (
        f"if(id % 2 = 0, TIMESTAMP_NTZ'2025-01-05', NULL) AS {PURCHASED_AT}"
    )
    customer_exprs = (
        f"nullif(id DIV 4, 0) AS {PERSON_ID}",
        "if(id % 4 < 2, 'SP', NULL) AS customer_state",
    )
    tables = Tables.of(
        customers=ids_df.selectExpr("id AS customer_id", *customer_exprs),
        products=spark.range(1).selectExpr("id AS product_id", f"'toys' AS {CATEGORY}"),
        orders=ids_df.selectExpr(
            "id AS order_id",
            "id AS customer_id",
            "'delivered' AS order_status",
            purchased_at_expr,
        ),
        order_items=ids_df.selectExpr(
            "id AS order_id", "0L AS product_id", "2 AS price"
        ),
    )
    with labelled(spark, "drilldown"):
        return rows(revenue_drilldown(tables))


def test_subtotals_count_distinct_buyers_without_row_expansion(tmp_path):
    metrics = measure(drill_down, tmp_path, {"spark.sql.shuffle.partitions": "1"})
    assert len(metrics.result) == 18
    for by_month, by_state, *_, revenue, order_count, buyer_count in metrics.result:
        expected_orders = NUM_ORDERS // 2 ** (by_month + by_state)
        assert (revenue, order_count, buyer_count) == (
            2 * expected_orders,
            expected_orders,
            NUM_PEOPLE,
        )
    assert 0 < metrics.largest_task["drilldown"] < 3.5 * NUM_ORDERS
