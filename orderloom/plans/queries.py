"""End-to-end jobs that run on a snapshot folder.

Each job writes to a new scratch folder and returns the results read back from it, so it can be
run on real data without affecting a live warehouse or dashboard.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import empty_frame, cast_decimals_to_double
from orderloom.plans import analysis, layout
from orderloom.plans.load import LoadRejectedError, ledger, load_warehouse
from orderloom.quality.profile import column_profile
from orderloom.reporting.facts import orders_fact
from orderloom.schema import TABLE_NAMES, Tables
from orderloom.sources import database, snapshot
from orderloom.sources.csv_exports import read_export, write_export
from orderloom.sources.scratch import checkpoint, create_scratch_folder
from orderloom.sources.store import Store


def _round_trip_csv(raw: Tables) -> Tables:
    """Write the raw tables in their original CSV export format and read them back."""
    spark = raw.orders.sparkSession
    export_dir = create_scratch_folder(spark, "export")
    write_export(raw, export_dir, compressed=True)
    return read_export(spark, export_dir)


def _csv_export(spark: SparkSession, folder: str) -> Tables:
    return _round_trip_csv(
        Tables(lambda table: snapshot.table(spark, folder, f"{table}_raw"))
    )


def _build_bucketed_store(spark: SparkSession, folder: str) -> Store:
    layout_dir = create_scratch_folder(spark, "layout")
    layout.write_layout(snapshot.warehouse(spark, folder), layout_dir)
    return Store(spark, layout_dir)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV exports and return row, null and character counts for each column."""
    return column_profile(_csv_export(spark, folder))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load and return its report. A rejected load reports its key violations and no loaded rows."""
    try:
        return load_warehouse(
            _csv_export(spark, folder), create_scratch_folder(spark, "warehouse")
        )
    except LoadRejectedError as error:
        return error.report


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load two successive exports into one warehouse and return the ledger of rows read, dropped and stored."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    for export_reader in (snapshot.export, snapshot.next_export):
        with suppress(LoadRejectedError):
            load_warehouse(_round_trip_csv(export_reader(spark, folder)), warehouse_dir)
    return ledger(spark, warehouse_dir)


def export_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the eight business questions from the raw exports. The result is empty if the load is rejected."""
    try:
        tables = analysis.prepare_analysis(
            _csv_export(spark, folder), create_scratch_folder(spark, "warehouse")
        )
    except LoadRejectedError:
        return empty_frame(spark, analysis.ANSWERS_SCHEMA)
    return analysis.compute_answers(tables)


def warehouse_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly order counts, line counts and value from a partitioned, bucketed copy of the tables."""
    return cast_decimals_to_double(
        layout.monthly_volumes(_build_bucketed_store(spark, folder))
    )


def period_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the eight business questions overall and per quarter from a partitioned, bucketed copy of the tables."""
    return analysis.compute_period_answers(
        layout.open_layout(
            _build_bucketed_store(spark, folder), snapshot.warehouse(spark, folder)
        )
    )


def database_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the warehouse to a relational database and build the order fact table from that copy.

    The copy uses its own table names, in the session's configured database or a temporary one if none is set.
    """
    with database.trial_copy(snapshot.warehouse(spark, folder), TABLE_NAMES) as (
        target_db,
        table_names,
    ):
        return cast_decimals_to_double(
            checkpoint(
                orders_fact(database.read_tables(spark, target_db, table_names)).drop(
                    "month"
                )
            )
        )
