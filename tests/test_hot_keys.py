"""Test skew handling: no task may read all rows of a hot key. Task metrics come from Spark's event log.

The queries run in a subprocess with broadcast joins disabled and size thresholds scaled down, so that a
hundred thousand rows get the same query plans as a hundred billion would.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.catalog import get_named_queries
from orderloom.models import recommendations
from orderloom.operators import joins
from orderloom.sources import snapshot
from tests.task_sizes import labelled, measure

NUM_ROWS = 120_000
QUERIES = (
    "sales_lines",
    "top_categories",
    "late_sellers",
    "monthly_trend",
    "price_outliers",
    "seller_scorecard",
    "repurchase_intervals",
    "rolling_active_customers",
    "second_order_curve",
    "product_revenue_concentration",
    "top_products_per_category",
    "products_bought_together",
    "order_status_history",
    "merge_order_feed",
    "incremental_monthly_trend",
    "stream_customer_churn",
    "product_recommendations",
    "late_delivery_model",
    "churn_model",
    "clean_order_items",
    "reject_audit",
)
CONTROL_QUERY = "plain_window"
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "16",
    "spark.shuffle.compress": "false",
    "spark.shuffle.minNumPartitionsToHighlyCompress": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    # Join plans must qualify for AQE skew splitting without forcing it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def write_skewed_tables(spark: SparkSession, folder: str) -> None:
    """Write tables in which the hot key 0 accounts for a third of every foreign key column."""
    for table, schema in snapshot.SCHEMAS.items():
        if table.endswith("_next"):
            continue
        exprs = ["if(id % 3 = 0, 0, id)" if table == "order_items_raw" else "id"]
        for field in schema.fields[1:]:
            hash_expr = f"abs(xxhash64(id, '{field.name}') % {3 * NUM_ROWS})"
            if field.name == "order_status":
                exprs.append(
                    f"if({hash_expr} % 9 = 0 AND id > 0, 'shipped', 'delivered')"
                )
            elif field.dataType.typeName() == "timestamp_ntz":
                exprs.append(
                    f"TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, 0, {hash_expr})"
                )
            elif field.name.endswith("_id"):
                exprs.append(f"if({hash_expr} % 3 = 0, 0, {hash_expr} DIV 3)")
            else:
                exprs.append(
                    f"{hash_expr} % 3"
                    if field.dataType.typeName() == "string"
                    else hash_expr
                )
        df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            *(
                f"CAST({expr} AS {field.dataType.simpleString()})"
                for expr, field in zip(exprs, schema)
            )
        )
        df.toDF(*schema.names).write.parquet(f"{folder}/{table}.parquet")


def run_queries(spark: SparkSession, folder: Path) -> None:
    joins.BROADCAST_ROWS = recommendations._HISTORY_PER_TASK = 100
    write_skewed_tables(spark, str(folder))

    def run_query(name: str) -> None:
        with labelled(spark, name):
            get_named_queries()[name](spark, str(folder)).write.save(
                format="noop", mode="append"
            )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(run_query, QUERIES))
    with labelled(spark, CONTROL_QUERY):
        orders_df = snapshot.warehouse(spark, str(folder)).orders
        orders_df.selectExpr("count(*) OVER (PARTITION BY customer_id)").write.save(
            format="noop", mode="append"
        )


@pytest.fixture(scope="module")
def largest_task(tmp_path_factory) -> Counter:
    """Return the maximum number of shuffle rows read by a single task for each query."""
    return measure(
        run_queries, tmp_path_factory.mktemp("skewed"), SCALED_DOWN_CONF
    ).largest_task


def test_control_window_reads_all_hot_key_rows_in_one_task(largest_task):
    assert largest_task[CONTROL_QUERY] > NUM_ROWS / 3


@pytest.mark.parametrize("name", QUERIES)
def test_largest_task_reads_less_than_half_of_hot_key_rows(largest_task, name):
    assert 0 < largest_task[name] < NUM_ROWS / 6
