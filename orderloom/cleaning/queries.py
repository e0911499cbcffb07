"""Cleaning queries over the raw tables in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import readings
from orderloom.cleaning.tables import clean_tables, deduplicate_products
from orderloom.operators.frames import cast_decimals_to_double
from orderloom.operators.ordered import add_row_numbers
from orderloom.sources import snapshot
from orderloom.sources.scratch import checkpoint


def clean_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return deduplicated customers with normalized cities and states and a numeric zip prefix."""
    return clean_tables(snapshot.export(spark, snapshot_dir)).customers


def clean_sellers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return deduplicated sellers with normalized cities and states."""
    return clean_tables(snapshot.export(spark, snapshot_dir)).sellers


def clean_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per product, with normalized categories and missing weights imputed with the median."""
    return clean_tables(snapshot.export(spark, snapshot_dir)).products


def clean_orders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return deduplicated orders that have a valid status and a known customer, with timestamps parsed."""
    return clean_tables(snapshot.export(spark, snapshot_dir)).orders


def clean_order_items(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return deduplicated items that have a valid price, product and order, with missing freight imputed."""
    return cast_decimals_to_double(
        clean_tables(snapshot.export(spark, snapshot_dir)).order_items
    )


def number_order_items(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the cleaned items with a deterministic surrogate primary key from 1 to N."""
    items = clean_tables(snapshot.export(spark, snapshot_dir)).order_items
    return cast_decimals_to_double(add_row_numbers(checkpoint(items)))


def parse_timestamps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report how each distinct order timestamp string is parsed."""
    return readings.timestamp_parsing_report(
        snapshot.table(spark, snapshot_dir, "orders_raw")
    )


def parse_prices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report how each distinct item price string is parsed."""
    return cast_decimals_to_double(
        readings.price_parsing_report(
            snapshot.table(spark, snapshot_dir, "order_items_raw")
        )
    )


def parse_numbers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report how each distinct zip prefix, weight, item number and freight string is parsed."""
    return readings.number_parsing_report(snapshot.export(spark, snapshot_dir))


def place_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the normalized value of each raw city and state spelling."""
    return readings.location_normalization_report(snapshot.export(spark, snapshot_dir))


def category_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which category each raw spelling maps to, and whether it is a standard category."""
    return readings.category_normalization_report(
        snapshot.export(spark, snapshot_dir).products
    )


def category_typo_matches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suggest the closest standard name for each misspelled category that remains after cleaning."""
    return readings.suggest_categories(
        deduplicate_products(snapshot.export(spark, snapshot_dir).products)
    )


def median_fill_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the medians used to impute missing weight and freight, and the number of rows imputed."""
    return readings.median_imputation_report(snapshot.export(spark, snapshot_dir))
