"""Cleaning transformations for the five exported tables.

Inputs are raw tables from ``read_export``: string columns, with null for missing values. Step order affects
the result. Deduplication runs before text normalization, so rows that differ only in case are both kept
and reported by the key check, instead of one being dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from orderloom.functions.numbers import currency, finite_number, whole_number
from orderloom.functions.text import slug, title_case, upper_code, match_vocabulary
from orderloom.functions.times import parse_timestamp
from orderloom.operators.dedup import count_duplicates, keep_first
from orderloom.operators.joins import flag_persisted_orphans, keep_referenced
from orderloom.operators.quantiles import fill_with_median
from orderloom.schema import (
    CATEGORY,
    EXPORT_COLUMNS,
    FILE_ORDER,
    ORDER_TIMESTAMP_COLUMNS,
    Tables,
)
from orderloom.sources.scratch import checkpoint

# The catalog's standard category names.
STANDARD_CATEGORIES = (
    "electronics",
    "home_appliances",
    "furniture",
    "sports_leisure",
    "toys",
    "beauty_health",
    "fashion_clothing",
    "books",
    "auto_parts",
    "garden_tools",
    "pet_supplies",
    "computers_accessories",
    "watches_gifts",
    "baby",
    "stationery",
)
UNKNOWN_CATEGORY = "unknown"

# Valid order statuses.
ORDER_STATUSES = ("delivered", "shipped", "processing", "canceled", "unavailable")

# These columns are compared numerically during deduplication, so '15.0' and '15.00' are equal.
NUMERIC_PARSERS = {
    "customer_zip_code_prefix": whole_number,
    "product_weight_g": finite_number,
    "order_item_id": whole_number,
    "freight_value": finite_number,
}


def parse_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the plain numeric columns of a raw table; unparseable values become null."""
    numeric_columns = NUMERIC_PARSERS.keys() & set(raw_df.columns)
    return raw_df.withColumns(
        {name: NUMERIC_PARSERS[name](col(name)) for name in numeric_columns}
    )


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric columns of a raw table, then drop duplicate rows."""
    return parse_numeric_columns(raw_df).distinct()


def normalize_locations(df: DataFrame) -> DataFrame:
    """Title-case the city and upper-case the state of customers or sellers."""
    normalizers = {"city": title_case, "state": upper_code}
    suffixes = {name: name.rpartition("_")[2] for name in df.columns}
    return df.withColumns(
        {
            name: normalizers[suffix](col(name))
            for name, suffix in suffixes.items()
            if suffix in normalizers
        }
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Parse the zip prefix, drop duplicate rows, title-case the city and upper-case the state."""
    return normalize_locations(deduplicate_rows(raw_df))


def clean_sellers(raw_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, title-case the city and upper-case the state."""
    return normalize_locations(deduplicate_rows(raw_df))


def category_slug(raw_category: Column) -> Column:
    """Return the slug of a raw category name, or ``unknown`` if it is missing."""
    return coalesce(slug(raw_category), lit(UNKNOWN_CATEGORY))


def deduplicate_products_with_counts(
    raw_df: DataFrame, vocabulary: Sequence[str] = STANDARD_CATEGORIES
) -> DataFrame:
    """Deduplicate as in ``deduplicate_products``, adding each product's original row count as ``copies``."""
    slug_col = category_slug(col(CATEGORY))
    first_rows = keep_first(
        raw_df, ["product_id"], [FILE_ORDER], copies=count("*")
    ).drop(FILE_ORDER)
    return parse_numeric_columns(first_rows).withColumn(
        CATEGORY, coalesce(match_vocabulary(slug_col, vocabulary), slug_col)
    )


def deduplicate_products(
    raw_df: DataFrame, vocabulary: Sequence[str] = STANDARD_CATEGORIES
) -> DataFrame:
    """Keep the first row for each product and map its category slug to a standard name where one matches."""
    return deduplicate_products_with_counts(raw_df, vocabulary).drop("copies")


def clean_products(
    raw_df: DataFrame, vocabulary: Sequence[str] = STANDARD_CATEGORIES
) -> DataFrame:
    """Apply ``deduplicate_products``, then impute missing or unparseable weights with the median."""
    return fill_with_median(
        checkpoint(deduplicate_products(raw_df, vocabulary)), "product_weight_g"
    )


def has_valid_status(statuses: Sequence[str] = ORDER_STATUSES) -> Column:
    """Return whether the order status exactly matches one of ``statuses``, or null if the status is null."""
    return col("order_status").isin(*statuses)


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the five timestamp columns of raw orders; unparseable values become null."""
    return orders.withColumns(
        {name: parse_timestamp(col(name)) for name in ORDER_TIMESTAMP_COLUMNS}
    )


def filter_valid_orders(
    orders: DataFrame, customers: DataFrame, statuses: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Keep raw orders with a valid status and a known customer, and parse their timestamps.

    Unparseable timestamps become null and do not cause the order to be dropped.
    """
    return parse_order_timestamps(
        keep_referenced(
            orders.filter(has_valid_status(statuses)), customers, "customer_id"
        )
    )


def clean_orders(
    raw_df: DataFrame, customers: DataFrame, statuses: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Drop duplicate rows, then apply ``filter_valid_orders``. ``customers`` may be raw or cleaned."""
    return filter_valid_orders(deduplicate_rows(raw_df), customers, statuses)


def deduplicate_items(
    raw_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse numeric columns and prices, then deduplicate items, recording each row's count in ``copies``.

    Rows are compared on the raw price string. The parsed amount is an output of the aggregation, which
    prevents predicate pushdown from making a later filter parse every price a second time.
    """
    items = count_duplicates(
        parse_numeric_columns(raw_df).withColumn("amount", currency(col("price"))),
        ["amount", *passthrough_columns],
    )
    return items.withColumn("price", col("amount")).drop("amount")


def impute_item_freight(raw_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_items``, then impute missing or unparseable freight with the median.

    The median includes rows that are rejected later, because their freight is still a real charge.
    """
    return fill_with_median(checkpoint(deduplicate_items(raw_df)), "freight_value")


def has_valid_price() -> Column:
    """Return whether the parsed item price is positive, or null if it was missing or unparseable."""
    return col("price") > 0


def filter_valid_items(
    items: DataFrame, products: DataFrame, orders: DataFrame, saved: bool = False
) -> DataFrame:
    """Keep parsed items that have a valid price and reference a known product and a cleaned order.

    Set ``saved`` if the items are persisted, to scan them several times instead of shuffling them.
    """
    priced_items = items.filter(has_valid_price()).select(EXPORT_COLUMNS["order_items"])
    if saved:
        foreign_keys = {
            "missing_product": (products, "product_id"),
            "missing_order": (orders, "order_id"),
        }
        return (
            flag_persisted_orphans(priced_items, foreign_keys)
            .filter("NOT (missing_product OR missing_order)")
            .drop(*foreign_keys)
        )
    return keep_referenced(
        keep_referenced(priced_items, products, "product_id"), orders, "order_id"
    )


def clean_order_items(
    raw_df: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Drop duplicate rows, parse prices and impute missing freight, then apply ``filter_valid_items``."""
    return filter_valid_items(impute_item_freight(raw_df), products, orders, saved=True)


def clean_tables(raw: Tables, fill_medians: bool = True) -> Tables:
    """Return all five tables, each cleaned lazily on first access.

    Median imputation does not drop rows or change keys, so row count and key checks can skip it.
    """

    def clean_table(table: str) -> DataFrame:
        if table == "customers":
            return clean_customers(raw.customers)
        if table == "sellers":
            return clean_sellers(raw.sellers)
        if table == "products":
            return (
                clean_products(raw.products)
                if fill_medians
                else deduplicate_products(raw.products)
            )
        if table == "orders":
            return clean_orders(raw.orders, raw.customers)
        # Items only need the parent tables' join keys, so the parents do not have to be deduplicated.
        parents = raw.products, filter_valid_orders(raw.orders, raw.customers)
        if fill_medians:
            return clean_order_items(raw[table], *parents)
        return filter_valid_items(deduplicate_items(raw[table]), *parents)

    return Tables(clean_table)


def clean_key_tables(
    raw: Tables, order_columns: Sequence[str] = (), item_columns: Sequence[str] = ()
) -> Tables:
    """Return the rows of ``clean_tables`` with only the key columns and any requested columns.

    Intended for jobs that validate or join all tables. Orders are cleaned once and checkpointed because they
    are both an output table and the parent table for items.
    """
    orders = checkpoint(
        clean_orders(raw.orders, raw.customers).select(
            "order_id", "customer_id", *order_columns
        )
    )
    items = filter_valid_items(deduplicate_items(raw.order_items), raw.products, orders)
    return Tables.of(
        customers=deduplicate_rows(raw.customers).select("customer_id"),
        sellers=deduplicate_rows(raw.sellers).select("seller_id"),
        products=raw.products.select("product_id").distinct(),
        orders=orders,
        order_items=items.select("order_id", "product_id", "seller_id", *item_columns),
    )
