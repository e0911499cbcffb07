"""Scale tests for the load: orphan detection must not shuffle the whole child table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import joins
from orderloom.plans.load import load_warehouse
from orderloom.schema import EXPORT_SCHEMAS, FILE_ORDER, TABLE_NAMES, Tables
from orderloom.sources import snapshot
from orderloom.sources.csv_exports import read_export, write_export
from tests.support import assert_same_rows, make_df, rows
from tests.task_sizes import labelled, measure

ITEMS, ITEM_BYTES = 2_000, 4_000
UNCOMPRESSED_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.shuffle.compress": "false",
}


def make_wide_export(spark: SparkSession, items: int = ITEMS) -> Tables:
    """Build a synthetic export where a long seller ID makes order items dominate its size. The first item is an orphan."""
    default_exprs = {
        "seller_id": f"repeat('s', {ITEM_BYTES})",
        "order_status": "'delivered'",
        FILE_ORDER: "id",
    }
    item_exprs = default_exprs | {
        "order_id": "if(id = 0, 'lost', '1')",
        "order_item_id": "string(id)",
    }

    def build_table(name: str) -> DataFrame:
        row_count, exprs = (
            (items, item_exprs) if name == "order_items" else (1, default_exprs)
        )
        df = spark.range(row_count).selectExpr(
            *(exprs.get(column, "'1'") for column in EXPORT_SCHEMAS[name].names)
        )
        return make_df(spark, rows(df), EXPORT_SCHEMAS[name])

    return Tables(build_table)


def load(spark: SparkSession, folder: Path) -> list[tuple]:
    with labelled(spark, "load"):
        return rows(load_warehouse(make_wide_export(spark), str(folder / "warehouse")))


def test_load_shuffles_items_only_for_deduplication_and_row_numbering(tmp_path):
    measured = measure(load, tmp_path, UNCOMPRESSED_CONF)
    assert ("order_items", ITEMS, ITEMS - 1, 0, ITEMS - 1) in measured.result
    assert 0 < measured.shuffled_bytes["load"] < 3 * ITEMS * ITEM_BYTES


@pytest.mark.parametrize("words", [1, 1024])
def test_orphan_flags_are_exact_despite_prefilter_false_positives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    children = [
        (None, "0"),
        (0, None),
        (1, "1"),
        *((n, str(n % 7)) for n in range(100)),
    ]
    even_keys_df = make_df(
        spark, [(None,), (0,), *((n,) for n in range(0, 200, 2))], "a long"
    )
    parents = {
        "no_a": (even_keys_df, "a"),
        "no_b": (make_df(spark, [("0",), ("1",), (None,)], "b string"), "b"),
    }
    flagged = joins.flag_persisted_orphans(
        make_df(spark, children, "a int, b string"), parents
    )
    assert_same_rows(
        rows(flagged),
        [(a, b, a is None or a % 2 == 1, b not in ("0", "1")) for a, b in children],
    )


def test_compressed_export_round_trips(spark, odd, tmp_path):
    raw = snapshot.export(spark, odd)
    write_export(raw, str(tmp_path), compressed=True)
    assert {path.suffix for path in tmp_path.glob("*/part-*")} == {".gz"}
    restored = read_export(spark, str(tmp_path))
    for table in TABLE_NAMES:
        assert_same_rows(rows(restored[table]), rows(raw[table]))
