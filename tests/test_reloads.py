"""Reload tests using two successive exports of a small synthetic dataset, with hand-computed expected values."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from orderloom import cli
from orderloom.feeds.queries import merge_order_feed
from orderloom.plans.load import ledger
from orderloom.quality import reloads
from orderloom.quality.rejects import QUARANTINE_TABLE
from orderloom.reporting.queries import monthly_revenue
from orderloom.schema import EXPORT_COLUMNS, WAREHOUSE_SCHEMAS
from orderloom.sources import snapshot
from orderloom.sources.store import Store
from orderloom.streaming.queries import stream_order_upsert
from tests.support import assert_same_rows, rows, run, write_snapshot

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
OLD_EXPORT = {
    "customers": [
        "c1,u1,rio,rj,123",
        "c1,u1,rio,rj,123.0",
        "c2,u2,natal,RN,junk",
        "c2,u2,natal,RN,junk",
    ],
    "sellers": ["s1,rio,RJ"],
    "products": ["p1,toys,10", "p1,baby,heavy"],
    "orders": [
        *(
            f"{order},c1,delivered,2025-01-10,,,,"
            for order in ("same", "gone", "returned", "moved", "repriced")
        ),
        "draft,c1,draft,,,,,",
        "stray,c9,delivered,,,,,",
    ],
    "order_items": [
        *[
            "same,1,p1,s1,1,5",
            "gone,1,p1,s1,2,5",
            "returned,1,p1,s1,4,5",
            "moved,1,p1,s1,8,5",
            "repriced,1,p1,s1,16,5",
        ],
        *["same,2,p1,s1,US$ 18.00,on request", "stray,1,p9,s1,3,5"],
    ],
}
NEW_EXPORT = OLD_EXPORT | {
    "customers": ["c1,u1, RIO,RJ,0123", "c2,u2,recife,PE,"],
    "orders": [
        *(
            f"{order},c1,delivered,10/01/2025 00:00,,,,"
            for order in ("same", "repriced", "new")
        ),
        "returned,c1,canceled,2025-02-10,,,,",
        "moved,c1,delivered,2025-02-10,,,,",
    ],
    "order_items": [
        *OLD_EXPORT["order_items"][:4],
        "repriced,1,p1,s1,16,5",
        "repriced,1,p1,s1,16.0,5",
        "new,1,p1,s1,32,",
    ],
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("exports")
    for name, export in {
        "old": OLD_EXPORT,
        "new": NEW_EXPORT,
        "broken": NEW_EXPORT | {"sellers": ["s1,rio,RJ", "s1,natal,RN"]},
    }.items():
        (folder / name).mkdir()
        for table, lines in export.items():
            (folder / name / f"{table}_raw.csv").write_text(
                "\n".join([",".join(EXPORT_COLUMNS[table]), *lines])
            )
    return folder


def test_export_diff_ignores_formatting_and_keeps_old_and_new_rows(
    spark, exports, tmp_path
):
    assert run("changes", exports / "old", exports / "new", tmp_path) == 0
    store = Store(spark, str(tmp_path))
    expected = [
        ("customers", "c2", None, "altered", 1, 1, "customer_city,customer_state"),
        ("orders", "gone", None, "removed", 1, 0, None),
        ("orders", "new", None, "added", 0, 1, None),
        ("orders", "moved", None, "altered", 1, 1, "order_purchase_timestamp"),
        (
            "orders",
            "returned",
            None,
            "altered",
            1,
            1,
            "order_purchase_timestamp,order_status",
        ),
        ("order_items", "gone", 1, "removed", 1, 0, None),
        ("order_items", "new", 1, "added", 0, 1, None),
        ("order_items", "repriced", 1, "altered", 1, 2, ""),
    ]
    assert_same_rows(rows(store.read(reloads.CHANGED_KEYS)), expected)
    counts = {
        table: tuple(table_counts)
        for table, *table_counts in rows(store.read(reloads.CHANGE_COUNTS))
    }
    assert (counts["orders"], counts["sellers"]) == ((1, 1, 2), (0, 0, 0))
    cities = store.read("changed_customers").select(
        "customer_city", "old_rows", "new_rows"
    )
    assert_same_rows(rows(cities), [("Natal", 1, 0), ("Recife", 0, 1)])


def test_revenue_restatement_attributes_each_order_to_first_matching_cause(
    spark, exports, tmp_path
):
    assert (
        run("restatement", exports / "old", exports / "new", "--save", tmp_path / "out")
        == 0
    )
    delta_by_cause = {
        "added": 32,
        "removed": -2,
        "status": -4,
        "moved": -8,
        "lines": 16,
    }
    expected = [
        *((JANUARY, cause, 1, delta) for cause, delta in delta_by_cause.items()),
        (FEBRUARY, "moved", 1, 8),
    ]
    assert_same_rows(rows(spark.read.parquet(str(tmp_path / "out"))), expected)


def test_quarantine_preserves_unparseable_raw_values(spark, exports, tmp_path):
    assert run("audit", exports / "old", tmp_path) == 0
    raw_values = {
        value
        for row in Store(spark, str(tmp_path)).read(QUARANTINE_TABLE).collect()
        for value in json.loads(row.record).values()
    }
    assert {"US$ 18.00", "on request", "junk", "heavy"} <= raw_values


def test_each_load_logs_drop_reasons_and_is_recorded_in_ledger(
    spark, exports, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "orderloom"):
        exit_codes = [
            run("load", exports / name, tmp_path) for name in ("old", "broken", "new")
        ]
    assert exit_codes == [0, cli.EXIT_REJECTED, 0]
    assert (
        "orders: read 7 rows, dropped 0 for duplicate, 1 for status, 1 for customer"
        in caplog.text
    )
    assert (
        "order_items: read 7 rows, dropped 0 for duplicate, 1 for price, 1 for product, 1 for order"
        in caplog.text
    )
    entries = {tuple(key): count for *key, count in rows(ledger(spark, str(tmp_path)))}
    assert len(entries) == 90
    assert [
        entries[load_id, "order_items", "stored_rows"] for load_id in (1, 2, 3)
    ] == [5, 5, 6]
    assert [entries[load_id, "sellers", "key_violations"] for load_id in (1, 2, 3)] == [
        0,
        1,
        0,
    ]
    assert [
        entries[load_id, "customers", "dropped_duplicate"] for load_id in (1, 2, 3)
    ] == [2, 0, 0]


def test_warehouse_upserts_keep_one_row_per_order_for_all_readers(
    spark, exports, tmp_path, monkeypatch
):
    def make_change(sequence: int, order_id: str, status: str) -> tuple:
        changed_at = datetime(2025, 3, sequence)
        return (
            sequence,
            order_id,
            "c1",
            status,
            datetime(2025, 1, 10),
            None,
            None,
            None,
            None,
            changed_at,
            changed_at,
        )

    monkeypatch.setattr("orderloom.sources.store.MAX_PARTS", 4)
    changes = [
        make_change(2, "returned", "canceled"),
        make_change(1, "returned", "delivered"),
        make_change(3, "same", "delivered"),
    ]
    feed = write_snapshot(
        tmp_path / "feed",
        {"order_feed": [*changes, make_change(4, "fresh", "shipped")]},
    )
    warehouse = str(tmp_path / "warehouse")
    assert run("load", exports / "old", warehouse, "--database", "merged") == 0

    # The last merge compacts the table.
    for merge in (
        merge_order_feed,
        merge_order_feed,
        stream_order_upsert,
        merge_order_feed,
    ):
        assert (
            merge(spark, feed, warehouse).count()
            == Store(spark, warehouse).read("orders").count()
            == 6
        )
        orders = snapshot.warehouse(spark, warehouse).orders
        assert orders.columns == WAREHOUSE_SCHEMAS["orders"].names
        assert_same_rows(rows(spark.table("merged.orders")), rows(orders))
        assert rows(monthly_revenue(spark, warehouse)) == [(JANUARY, 1 + 2 + 8 + 16, 4)]

    assert (
        run("query", "stream_clean_orders", feed, "--target", warehouse)
        == cli.EXIT_FAILED
    )
    assert run("load", exports / "old", warehouse) == 0
    assert rows(monthly_revenue(spark, warehouse)) == [(JANUARY, 31, 5)]
