"""End-to-end tests for the load, refresh and audit jobs, from the CLI to their output files."""

from __future__ import annotations

import csv
import json
import logging
import re
from collections import Counter
from pathlib import Path

import pytest

from orderloom import cli
from orderloom.cleaning.queries import number_order_items
from orderloom.plans import load
from orderloom.quality.queries import sample_raw_values
from orderloom.sources import snapshot
from orderloom.sources.csv_exports import write_export
from orderloom.sources.store import Store
from orderloom.sources.warehouse import open_warehouse
from tests.support import rows, run


def read_published_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.glob("[!.]*")}


@pytest.fixture(scope="module")
def exports(spark, odd, broken_keys, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("exports")
    for name, source in {"sound": odd, "broken": broken_keys}.items():
        write_export(snapshot.export(spark, source), str(folder / name))
    return folder


@pytest.fixture(scope="module")
def site(exports, tmp_path_factory) -> Path:
    """Return a directory containing the warehouse and dashboard output of one daily run."""
    folder = tmp_path_factory.mktemp("live site")
    assert (
        run(
            "daily",
            exports / "sound",
            folder / "warehouse",
            folder / "dashboard",
            "--database",
            "shop",
        )
        == 0
    )
    return folder


def test_json_bundle_matches_csv_files(site):
    def read_csv(name: str) -> list[dict]:
        with open(
            site / "dashboard" / f"{name}.csv", newline="", encoding="utf-8"
        ) as file:
            return list(csv.DictReader(file))

    def normalize_record(record: dict) -> dict:
        return {
            name: (value or "").removesuffix(" 00:00:00")
            for name, value in record.items()
        }

    bundle = json.loads(
        (site / "dashboard" / "dashboard_data.json").read_bytes(),
        parse_float=str,
        parse_int=str,
    )
    assert list(bundle) == ["monthly", "kpi", "category", "region"]
    assert bundle["monthly"][0]["mom_growth_pct"] is None
    for name in ("monthly_trend", "category_breakdown", "region_breakdown"):
        assert (
            [normalize_record(record) for record in bundle[name.split("_")[0]]]
            == read_csv(name)
            != []
        )
    assert list(normalize_record(bundle["kpi"]).items()) == [
        (row["metric"], row["value"]) for row in read_csv("kpi_summary")
    ]


def test_rejected_load_leaves_warehouse_unchanged_and_publishes_nothing(
    spark, exports, site, tmp_path, caplog
):
    before = Store(spark, str(site / "warehouse")).tables, sorted(
        (site / "warehouse").iterdir()
    )
    assert (
        run("daily", exports / "broken", site / "warehouse", tmp_path)
        == cli.EXIT_REJECTED
    )
    assert "load refused" in caplog.text and read_published_files(tmp_path) == {}
    assert (
        Store(spark, str(site / "warehouse")).tables,
        sorted((site / "warehouse").iterdir()),
    ) == before


def test_rerun_after_interruption_is_idempotent(
    spark, exports, site, monkeypatch, caplog
):
    def raise_interrupt(tables):
        raise KeyboardInterrupt

    def read_state() -> tuple:
        return sorted(
            rows(open_warehouse(spark, str(site / "warehouse")).order_items)
        ), read_published_files(site / "dashboard")

    before = read_state()
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(load, "key_violations", raise_interrupt)
        run("load", exports / "sound", site / "warehouse")
    assert read_state() == before

    (site / "dashboard" / "monthly_trend.csv").write_text("cut short")
    with caplog.at_level(logging.INFO, "orderloom"):
        assert (
            run("daily", exports / "sound", site / "warehouse", site / "dashboard") == 0
        )
    assert read_state() == before
    assert all(
        phrase in caplog.text
        for phrase in ("dropped", "loaded", "refresh started", "latest month")
    )


def test_failed_refresh_reports_failure_and_preserves_files(site, tmp_path, caplog):
    before = read_published_files(site / "dashboard")
    assert run("refresh", tmp_path, site / "dashboard") == cli.EXIT_FAILED
    assert (
        "KPI refresh failed" in caplog.text
        and read_published_files(site / "dashboard") == before
    )


def test_layout_reports_match_warehouse_reports(spark, site, tmp_path):
    assert run("layout", site / "warehouse", tmp_path / "layout") == 0
    assert (
        run(
            "refresh",
            site / "warehouse",
            tmp_path / "dashboard",
            "--layout",
            tmp_path / "layout",
        )
        == 0
    )
    assert read_published_files(tmp_path / "dashboard") == read_published_files(
        site / "dashboard"
    )

    def run_review(name: str, *options: str) -> list[tuple]:
        assert (
            run(
                "review",
                tmp_path / "layout",
                site / "warehouse",
                "--save",
                tmp_path / name,
                *options,
            )
            == 0
        )
        return rows(spark.read.parquet(str(tmp_path / name)))

    quarter_rows = run_review("one", "--period", "2025-Q1")
    assert quarter_rows and Counter(quarter_rows) == Counter(
        row for row in run_review("all") if row[0] == "2025-Q1"
    )
    assert (
        run("review", tmp_path / "layout", site / "warehouse", "--period", "spring")
        == cli.EXIT_FAILED
    )


def test_refresh_replaces_files_atomically(site, tmp_path):
    (tmp_path / "kpi_summary.csv").write_text("yesterday")
    with open(tmp_path / "kpi_summary.csv") as reader:
        assert run("refresh", site / "warehouse", tmp_path) == 0
        assert reader.read() == "yesterday"
    assert read_published_files(tmp_path) == read_published_files(
        site / "dashboard"
    ) and not list(tmp_path.glob(".*draft*"))


def test_unknown_query_exits_with_usage_error(capsys):
    assert run("list") == 0 and "monthly_trend" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        run("query", "no_such_query", "anywhere")


def test_raw_samples_are_subsets_of_source_columns(spark, odd):
    sampled_rows = rows(sample_raw_values(spark, odd))
    raw = snapshot.export(spark, odd)
    sources = {
        "price": raw.order_items,
        "order_purchase_timestamp": raw.orders,
        "product_category_name": raw.products,
    }
    for column, table in sources.items():
        sample = {draw: value for name, draw, value in sampled_rows if name == column}
        assert sorted(sample) == list(range(1, 9))
        assert Counter(sample.values()) <= Counter(
            value for (value,) in rows(table.select(column))
        )
    assert None not in sample.values()
