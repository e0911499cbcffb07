"""Profiling queries and data quality checks that run on the tables of a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning.tables import (
    clean_tables,
    deduplicate_products,
    clean_key_tables,
)
from orderloom.operators.frames import union_with_label, cast_decimals_to_double
from orderloom.quality import keys, profile, rejects, reloads, revenue
from orderloom.schema import CATEGORY, EXPORT_KEYS, Tables
from orderloom.sources import snapshot
from orderloom.sources.scratch import create_scratch_folder


def _tables_by_stage(spark: SparkSession, folder: str) -> dict[str, Tables]:
    raw = snapshot.export(spark, folder)
    return {"raw": raw, "clean": clean_tables(raw, fill_medians=False)}


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and column names of each table, before and after cleaning."""
    stages = _tables_by_stage(spark, folder)
    return union_with_label(
        "stage", {stage: profile.row_counts(tables) for stage, tables in stages.items()}
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate rows in each exported table."""
    return profile.duplicate_counts(snapshot.export(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct accounts, people, raw category spellings and cleaned categories."""
    return profile.distinct_counts(snapshot.export(spark, folder))


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight cleaned categories by product count."""
    products = deduplicate_products(snapshot.export(spark, folder).products)
    return profile.value_counts(products, CATEGORY).withColumnRenamed(
        "count", "products"
    )


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for the cleaned prices and freight charges."""
    return profile.numeric_summary(
        profile.clean_amounts(snapshot.export(spark, folder)),
        ["price", "freight_value"],
    )


def sample_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of eight raw values each for price, purchase time and category."""
    return profile.raw_samples(snapshot.export(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate primary keys, before and after cleaning."""
    stages = _tables_by_stage(spark, folder).items()
    return union_with_label(
        "stage",
        {
            stage: keys.check_primary_keys(tables, EXPORT_KEYS)
            for stage, tables in stages
        },
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows that reference a missing customer, order, product or seller, before and after cleaning."""
    raw = snapshot.export(spark, folder)
    clean = clean_key_tables(raw)
    # Cleaning never removes a customer, product or seller ID, so both stages can use the raw parent tables.
    stages = {
        "raw": raw,
        "clean": Tables.of(
            **{**raw, "orders": clean.orders, "order_items": clean.order_items}
        ),
    }
    return union_with_label(
        "stage",
        {stage: keys.check_foreign_keys(tables) for stage, tables in stages.items()},
    )


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that cleaning drops because their product or order is missing."""
    return cast_decimals_to_double(rejects.orphan_items(snapshot.export(spark, folder)))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that cleaning drops because their customer is missing."""
    return rejects.orphan_orders(snapshot.export(spark, folder))


def reject_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected rows and count the quarantined rows for each cleaning rule."""
    return rejects.quarantine_rejects(
        snapshot.export(spark, folder), create_scratch_folder(spark, "quarantine")
    )


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the two cleaned exports and return the added, removed and altered keys with the columns that changed."""
    exports = snapshot.export(spark, folder), snapshot.next_export(spark, folder)
    return reloads.compare_exports(*exports, create_scratch_folder(spark, "changes"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the revenue change from the earlier export to the later one by month and cause."""
    exports = snapshot.export(spark, folder), snapshot.next_export(spark, folder)
    return cast_decimals_to_double(reloads.revenue_restatement(*exports))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered revenue that each dashboard breakdown includes and excludes."""
    return cast_decimals_to_double(
        revenue.revenue_reconciliation(snapshot.warehouse(spark, folder))
    )


def double_counted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lines of delivered orders, which inflate revenue."""
    return cast_decimals_to_double(
        revenue.double_counted_lines(snapshot.warehouse(spark, folder))
    )


def unusual_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with an anomalous order count relative to the same weekday in the preceding weeks."""
    return revenue.unusual_order_days(snapshot.warehouse(spark, folder).orders)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely pricing errors: lines priced above five times, or below a fifth of, their product's median."""
    return cast_decimals_to_double(
        revenue.price_outliers(snapshot.warehouse(spark, folder).order_items)
    )
