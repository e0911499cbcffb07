"""Test that cost scales with input size: shuffles grow linearly with basket size, and small batches scan few rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from orderloom.feeds import monthly
from orderloom.operators import cooccurrence
from orderloom.operators.components import connected_components
from orderloom.schema import WAREHOUSE_SCHEMAS, Tables
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Store
from orderloom.sources.warehouse import read_warehouse_tables
from orderloom.streaming import sales
from tests.task_sizes import TaskMetrics, labelled, measure

BASKET_SIZES = (10_000, 20_000)
STORED_ROWS = 200_000


def make_overlapping_baskets(spark: SparkSession, size: int, missing: int) -> DataFrame:
    """Build ten baskets from the same ``size`` items, each omitting a different set of ``missing`` items.

    Each item also appears in one two-item basket, paired with an item that occurs nowhere else.
    """
    item = col("id") % size
    basket = floor(col("id") / size)
    large_baskets_df = spark.range(10 * size).filter(
        ~item.between(basket * missing, (basket + 1) * missing - 1)
    )
    pair_baskets_df = spark.range(2 * size).select(10 + item, "id")
    return (
        large_baskets_df.select(basket, item)
        .union(pair_baskets_df)
        .toDF("basket", "item")
    )


def analyse_baskets(spark: SparkSession) -> dict:
    results = {}
    for size, missing in [(BASKET_SIZES[-1], 0), *((size, 3) for size in BASKET_SIZES)]:
        basket_items_df = make_overlapping_baskets(spark, size, missing)
        with labelled(spark, f"neighbours {size} {missing}"):
            counts_df = cooccurrence.neighbour_counts(
                checkpoint(cooccurrence.with_basket_size(basket_items_df))
            )
            degree_histogram = dict(counts_df.groupBy("neighbours").count().collect())
        with labelled(spark, f"families {size} {missing}"):
            components_df = connected_components(
                cooccurrence.build_spanning_edges(basket_items_df, 3, 10)
            )
            results[size, missing] = degree_histogram, dict(
                components_df.groupBy("root").count().collect()
            )
    return results


def make_numbered_tables(
    spark: SparkSession, id_offset: int, num_rows: int, step: int = 1
) -> Tables:
    """Generate warehouse tables with every key derived from the row number, plus feed metadata columns."""
    overrides = {"order_status": "'delivered'", "price": "1", "id": f"id + {id_offset}"}

    def make_table(name: str) -> DataFrame:
        exprs = [
            "id AS change_id",
            *(
                f"TIMESTAMP_NTZ'2025-02-01' AS {event}_at"
                for event in ("changed", "received")
            ),
        ]
        for column, dtype in (
            (field.name, field.dataType.simpleString())
            for field in WAREHOUSE_SCHEMAS[name]
        ):
            value = (
                "'2025-01-01'"
                if dtype == "timestamp_ntz"
                else overrides.get(column, "id")
            )
            exprs.append(f"CAST({value} AS {dtype}) AS {column}")
        return spark.range(0, num_rows * step, step, numPartitions=2).selectExpr(exprs)

    return Tables(make_table)


def apply_large_then_small_batches(spark: SparkSession, folder: Path) -> dict:
    large = make_numbered_tables(spark, 0, STORED_ROWS)
    small = make_numbered_tables(spark, STORED_ROWS, 10, step=19_997)
    warehouse = Store(spark, str(folder / "warehouse"))
    with warehouse.release() as release:
        for table, key in {
            "orders": "order_id",
            "order_items": "order_id",
            "customers": "customer_id",
        }.items():
            release.replace(table, large[table], lookup_key=key)
    tables = read_warehouse_tables(warehouse)
    orders_df = tables.orders
    items_df = tables.order_items
    customers_df = tables.customers

    def make_delivery_events(batch: Tables) -> DataFrame:
        deliveries_df = batch.orders.select("order_id").limit(
            STORED_ROWS if batch is large else 0
        )
        return batch.order_items.select("id", "order_id").unionByName(
            deliveries_df, allowMissingColumns=True
        )

    jobs = {
        "trend": lambda release, batch: monthly.add_lines(
            release, batch.order_items, orders_df, customers_df
        ),
        "activity": lambda release, batch: sales.add_activity(
            release, batch.orders, items_df, customers_df
        ),
        "lines": lambda release, batch: sales.match_lines(
            release, make_delivery_events(batch)
        ),
    }
    stores = {name: Store(spark, str(folder / name)) for name in (*jobs, "increment")}
    for name, job in jobs.items():
        for label, batch in (("first", large), (name, small)):
            with labelled(spark, label), stores[name].release() as release:
                job(release, batch)
    monthly.initialize_metrics(stores["increment"], tables)
    with labelled(spark, "increment"):
        feeds = small.orders, small.order_items
        monthly.apply_increment(
            stores["increment"], *feeds, tables.customers, datetime(2025, 3, 1)
        )
    return {
        "trend": monthly.read_monthly_metrics(stores["trend"]).first().revenue,
        "increment": monthly.read_monthly_metrics(stores["increment"]).first().revenue,
        "activity": sales.customer_churn(stores["activity"])
        .agg(F.sum("orders"))
        .first()[0],
        "lines": sales.delivered_lines(stores["lines"]).count(),
    }


def all_work(spark: SparkSession, folder: Path) -> dict:
    return analyse_baskets(spark) | apply_large_then_small_batches(spark, folder)


@pytest.fixture(scope="module")
def measured(tmp_path_factory) -> TaskMetrics:
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return measure(all_work, tmp_path_factory.mktemp("growth"), conf)


@pytest.mark.parametrize("missing", [0, 3])
def test_large_baskets_produce_exact_results(measured, missing):
    size = BASKET_SIZES[-1]
    assert measured.result[size, missing] == ({size: size, 1: size}, {0: size - 1})


@pytest.mark.parametrize("analysis", ["neighbours", "families"])
def test_shuffled_rows_scale_linearly_with_basket_size(measured, analysis):
    small, large = (measured.shuffled[f"{analysis} {size} 3"] for size in BASKET_SIZES)
    assert (
        0 < large < 2.2 * small
        and measured.shuffled[f"{analysis} {BASKET_SIZES[-1]} 0"] < 1.1 * large
    )


@pytest.mark.parametrize("job", ["trend", "increment", "activity", "lines"])
def test_small_batch_scans_less_than_half_a_table_in_total(measured, job):
    assert measured.result[job] == STORED_ROWS + 10
    assert 0 < measured.scanned[job] < STORED_ROWS / 2
