"""Readers for a snapshot: one folder with a Parquet table for each export, warehouse table and feed.

The tables are named ``<table>_raw.parquet``, ``wh_<table>.parquet``, ``order_feed.parquet`` and
``order_item_feed.parquet``; the next export is ``<table>_raw_next.parquet``. Each may be a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import (
    EXPORT_SCHEMAS,
    ITEM_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    WAREHOUSE_SCHEMAS,
    Tables,
)
from orderloom.sources import files
from orderloom.sources.arrivals import stream_files
from orderloom.sources.csv_exports import replace_null_markers
from orderloom.sources.store import Store
from orderloom.sources.warehouse import read_warehouse_tables

SCHEMAS = {
    **{f"{table}_raw": schema for table, schema in EXPORT_SCHEMAS.items()},
    **{
        f"{table}_raw_next": schema
        for table, schema in EXPORT_SCHEMAS.items()
        if table != "sellers"
    },
    **{f"wh_{table}": schema for table, schema in WAREHOUSE_SCHEMAS.items()},
    "order_feed": ORDER_FEED_SCHEMA,
    "order_item_feed": ITEM_FEED_SCHEMA,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table exactly as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(folder, f"{name}.parquet")
    )


def stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table as a file stream."""
    return stream_files(spark, files.join(folder, f"{name}.parquet"), SCHEMAS[name])


def export(spark: SparkSession, folder: str) -> Tables:
    """Read the five raw tables, replacing missing-value markers with null."""
    return Tables(
        lambda name: replace_null_markers(table(spark, folder, f"{name}_raw"))
    )


def next_export(spark: SparkSession, folder: str) -> Tables:
    """Read the next export in the same way as ``export``, reusing the first export's sellers table."""
    source_names = {name: f"{name}_raw_next" for name in EXPORT_SCHEMAS} | {
        "sellers": "sellers_raw"
    }
    return Tables(
        lambda name: replace_null_markers(table(spark, folder, source_names[name]))
    )


def warehouse(spark: SparkSession, folder: str) -> Tables:
    """Read the five typed tables from a snapshot, or from the latest load if ``folder`` is a load target."""
    store = Store(spark, folder)
    return (
        read_warehouse_tables(store)
        if store.version
        else Tables(lambda name: table(spark, folder, f"wh_{name}"))
    )
