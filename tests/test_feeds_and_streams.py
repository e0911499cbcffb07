"""Test that incremental jobs match batch results regardless of input order, batch boundaries or restarts."""

from __future__ import annotations

import random
import shutil
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderloom.feeds import monthly, orders
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.schema import ORDER_FEED_SCHEMA
from orderloom.sources import snapshot
from orderloom.sources.arrivals import stream_files
from orderloom.sources.store import Store
from orderloom.sql_specs import sql_spec
from orderloom.streaming import queries
from orderloom.streaming.orders import (
    read_cleaned_orders,
    overdue_orders,
    start_cleaning,
    start_overdue_watch,
)
from tests.support import make_arrow_table, assert_matches_sql, rows

STREAMS = [
    (queries.stream_clean_orders, ["orders_raw"], "clean_orders"),
    (queries.stream_order_upsert, ["order_feed"], "newest_changes"),
    (queries.stream_daily_status_counts, ["order_feed"], "daily_status_counts"),
    (queries.stream_overdue_orders, ["order_feed"], "overdue_orders"),
    (queries.stream_monthly_trend, ["wh_order_items"], "live_monthly_figures"),
    (queries.stream_customer_churn, ["wh_orders"], "churn_flags"),
    (
        queries.stream_delivered_lines,
        ["order_feed", "order_item_feed"],
        "delivered_feed_lines",
    ),
]


def test_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    feed_df = snapshot.table(spark, odd, "order_feed")
    for batch_id in (2, 0, 1, 0):
        store = Store(spark, str(tmp_path))
        orders.initialize_orders(store, snapshot.warehouse(spark, odd).orders)
        orders.merge_changes(store, feed_df.filter(col("change_id") % 3 == batch_id))
    assert_matches_sql(
        orders.read_current_orders(store).drop("changed_at"),
        odd,
        sql_spec("merged_orders"),
    )


def test_monthly_metrics_match_full_recompute_after_each_increment_and_restart(
    spark, odd, tmp_path
):
    def build_expected_sql(cutoff: datetime) -> str:
        feed_ctes = ", ".join(
            f"{feed} AS (FROM main.{feed} WHERE received_at <= '{cutoff}')"
            for feed in ("order_feed", "order_item_feed")
        )
        return f"WITH {feed_ctes} FROM ({sql_spec('restated_monthly_figures')})"

    tables = snapshot.warehouse(spark, odd)
    feeds = snapshot.table(spark, odd, "order_feed"), snapshot.table(
        spark, odd, "order_item_feed"
    )
    first, second, third = monthly.get_increment_end_times(*feeds, increments=3)
    for cutoff, watermark in [
        (first, first),
        (second, second),
        (first, second),
        (second, second),
        (third, third),
    ]:
        store = Store(spark, str(tmp_path))
        monthly.initialize_metrics(store, tables)
        monthly.apply_increment(store, *feeds, tables.customers, cutoff)
        assert_matches_sql(
            cast_decimals_to_double(monthly.read_monthly_metrics(store)),
            odd,
            build_expected_sql(watermark),
        )


def test_stream_rejects_populated_target_without_checkpoint(spark, odd, tmp_path):
    queries.stream_order_upsert(spark, odd, str(tmp_path / "target"))
    shutil.copytree(
        tmp_path / "target", tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(RuntimeError, match="cannot resume"):
        queries.stream_order_upsert(spark, odd, str(tmp_path / "copy"))


def test_line_item_is_emitted_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store.MAX_PARTS", 2)
    ts, sequence = datetime(2025, 1, 1), count()

    def process_batch(
        delivered_ids: list[str], order_by_line: dict[int, str]
    ) -> list[int]:
        rows_by_feed = {
            "order_feed": [
                (next(sequence), order, None, "delivered", *[None] * 5, ts, ts)
                for order in delivered_ids
            ],
            "order_item_feed": [
                (line, order, *[None] * 5, ts, ts)
                for line, order in order_by_line.items()
            ],
        }
        for feed, batch in rows_by_feed.items():
            (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(batch, snapshot.SCHEMAS[feed]),
                tmp_path / f"{feed}.parquet/{next(sequence)}",
            )
        emitted_df = queries.stream_delivered_lines(
            spark, str(tmp_path), str(tmp_path / "target")
        )
        return sorted(row.id for row in emitted_df.collect())

    assert process_batch(["early"], {1: "soon", 2: "last"}) == []
    assert process_batch(["soon"], {3: "early"}) == [1, 3]
    assert process_batch(["soon"], {1: "soon", 4: "last"}) == [1, 3]
    assert sorted(
        row.id
        for row in Store(spark, str(tmp_path / "target"))
        .read("waiting_lines")
        .collect()
    ) == [2, 4]
    assert process_batch(["last"], {}) == [1, 2, 3, 4]


def test_order_becomes_overdue_when_other_orders_advance_stream_time(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    target_dir = str(tmp_path / "target")
    input_dir.mkdir()
    query = start_overdue_watch(
        stream_files(spark, str(input_dir), ORDER_FEED_SCHEMA),
        target_dir,
        every="0 seconds",
    )

    def process_change(
        change_id: int, order_id: str, status: str, day: int, due_day: int
    ) -> list[tuple]:
        event_time = datetime(2025, 1, day)
        due_at = datetime(2025, 1, due_day)
        row = (
            change_id,
            order_id,
            "c",
            status,
            None,
            None,
            None,
            None,
            due_at,
            event_time,
            event_time,
        )
        pq.write_table(
            make_arrow_table([row], ORDER_FEED_SCHEMA),
            tmp_path / f"{change_id}.parquet",
        )
        (input_dir / f"{change_id}.parquet").hardlink_to(
            tmp_path / f"{change_id}.parquet"
        )
        while Store(spark, target_dir).version < change_id:
            query.processAllAvailable()
        return rows(
            overdue_orders(Store(spark, target_dir)).select("order_id", "days_overdue")
        )

    try:
        assert process_change(1, "slow", "shipped", day=1, due_day=5) == []
        assert process_change(2, "other", "processing", day=8, due_day=30) == [
            ("slow", 3.0)
        ]
        assert process_change(3, "slow", "delivered", day=7, due_day=5) == []
        assert process_change(4, "slow", "shipped", day=2, due_day=5) == []
    finally:
        query.stop()
