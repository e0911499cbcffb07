"""Auditing and quarantine of the rows rejected during cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    lit,
    size,
    struct,
    to_json,
    when,
)

from orderloom.cleaning.tables import (
    filter_valid_orders,
    deduplicate_items,
    deduplicate_rows,
    has_valid_price,
    has_valid_status,
    parse_numeric_columns,
)
from orderloom.cleaning.verdicts import (
    REJECTION_REASONS,
    validate_items,
    validate_orders,
)
from orderloom.functions.numbers import total
from orderloom.operators.dedup import count_duplicates
from orderloom.operators.frames import explode_rows, union_with_label
from orderloom.operators.joins import join_lookup, flag_orphans, find_orphans
from orderloom.schema import EXPORT_COLUMNS, FILE_ORDER, Tables
from orderloom.sources.store import Store

QUARANTINE_TABLE = "rejected_rows"


def orphan_items(raw: Tables) -> DataFrame:
    """Return items with a valid price that are rejected because their product, order or both are missing."""
    items = (
        deduplicate_items(raw.order_items)
        .filter(has_valid_price())
        .drop("freight_value", "copies")
    )
    flagged = flag_orphans(items, raw.products, "product_id", "missing_product")
    flagged = flag_orphans(
        flagged,
        filter_valid_orders(raw.orders, raw.customers),
        "order_id",
        "missing_order",
    )
    return flagged.filter(col("missing_product") | col("missing_order"))


def orphan_orders(raw: Tables) -> DataFrame:
    """Return raw orders with a valid status that are rejected because their customer is missing."""
    return find_orphans(
        deduplicate_rows(raw.orders).filter(has_valid_status()),
        raw.customers,
        "customer_id",
    )


def rejected_rows(raw: Tables) -> DataFrame:
    """Return all rejected rows as ``(table_name, reasons, copies, record)``; ``record`` holds the raw strings as JSON.

    Identical rows rejected for the same reason share one entry, and ``copies`` counts them. If they format
    a number differently, the entry keeps the lexicographically first version. An item can be missing both
    its product and its order; every other row has exactly one reason.
    """
    exported = Tables(
        lambda table: raw[table].withColumn("texts", struct(*EXPORT_COLUMNS[table]))
    )

    def deduplicate_with_counts(table: str) -> DataFrame:
        return count_duplicates(parse_numeric_columns(exported[table]), ["texts"])

    items = deduplicate_items(exported.order_items, ["texts"])
    valid_orders = filter_valid_orders(raw.orders, raw.customers)
    validated_tables = {
        "customers": deduplicate_with_counts("customers").withColumn(
            "reasons", array()
        ),
        "sellers": deduplicate_with_counts("sellers").withColumn("reasons", array()),
        "products": _duplicate_product_rows(exported.products).withColumn(
            "reasons", lit(["duplicate"])
        ),
        "orders": validate_orders(deduplicate_with_counts("orders"), raw.customers),
        "order_items": validate_items(items, raw.products, valid_orders),
    }
    return union_with_label(
        "table_name",
        {table: _build_reject_entries(df) for table, df in validated_tables.items()},
    )


def _duplicate_product_rows(products: DataFrame) -> DataFrame:
    duplicate_keys = (
        products.groupBy("product_id")
        .agg(F.min(FILE_ORDER).alias("first_line"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    duplicates = join_lookup(products, duplicate_keys, "product_id").filter(
        col(FILE_ORDER) > col("first_line")
    )
    return duplicates.withColumn("copies", lit(1).cast("long"))


def _build_reject_entries(validated_df: DataFrame) -> DataFrame:
    """Emit one entry for each distinct row's duplicates, if any, and one for the row itself if it was rejected."""
    record = to_json("texts", {"ignoreNullFields": "false"})
    entries = explode_rows(
        ["reasons", "dropped"],
        [(["duplicate"], col("copies") - 1), (col("reasons"), 1)],
    )
    return (
        validated_df.select("texts", entries)
        .filter((col("dropped") > 0) & (size("reasons") > 0))
        .select("reasons", col("dropped").alias("copies"), record.alias("record"))
    )


def reject_counts(rejected_df: DataFrame) -> DataFrame:
    """Count the ``rejected_rows`` for every table and reason, including zero counts."""

    def count_rejected(table: str, reason: str) -> Column:
        is_match = (col("table_name") == table) & array_contains("reasons", reason)
        return total(when(is_match, col("copies")))

    rows = [
        (table, reason, count_rejected(table, reason))
        for table in REJECTION_REASONS
        for reason in REJECTION_REASONS[table]
    ]
    return rejected_df.select(
        explode_rows(["table_name", "reason", "rejected_rows"], rows)
    )


def quarantine_rejects(raw: Tables, output_dir: str) -> DataFrame:
    """Write the ``rejected_rows`` of an export to ``output_dir`` for review, and return their counts."""
    store = Store(raw.orders.sparkSession, output_dir)
    with store.release() as release:
        release.replace(QUARANTINE_TABLE, rejected_rows(raw))
    return reject_counts(store.read(QUARANTINE_TABLE))
