"""Test that comparing two exports minimizes shuffles of unchanged rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.quality.reloads import compare_exports
from tests.support import rows
from tests.task_sizes import labelled, measure
from tests.test_load_scale import ITEM_BYTES, ITEMS, UNCOMPRESSED_CONF, make_wide_export


def compare(spark: SparkSession, folder: Path) -> list[tuple]:
    with labelled(spark, "compare"):
        return rows(
            compare_exports(
                make_wide_export(spark),
                make_wide_export(spark, ITEMS + 1),
                str(folder / "changes"),
            )
        )


def test_each_export_shuffles_items_only_to_deduplicate_and_compare(tmp_path):
    metrics = measure(compare, tmp_path, UNCOMPRESSED_CONF)
    assert metrics.result == [("order_items", "1", ITEMS, "added", 0, 1, None)]
    assert 0 < metrics.shuffled_bytes["compare"] < 5 * ITEMS * ITEM_BYTES
