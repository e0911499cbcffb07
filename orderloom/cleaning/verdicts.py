"""Row-level validation that records which export rows are rejected during cleaning, and why.

A validation table holds each distinct row with its count (``copies``) and rejection ``reasons``. Rows with no
reasons are kept once. The load, audit and profiling jobs all use these tables, so their counts are consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from orderloom.cleaning.tables import has_valid_price, has_valid_status
from orderloom.functions.numbers import total
from orderloom.operators.joins import flag_orphans, flag_persisted_orphans

# Rejection reasons for each table, in the order the rules are applied.
REJECTION_REASONS = {
    "customers": ("duplicate",),
    "sellers": ("duplicate",),
    "products": ("duplicate",),
    "orders": ("duplicate", "status", "customer"),
    "order_items": ("duplicate", "price", "product", "order"),
}


def _add_rejection_reasons(
    df: DataFrame,
    rule: str,
    is_valid: Column,
    saved: bool = False,
    **parents: DataFrame,
) -> DataFrame:
    """Add a ``reasons`` array: only ``rule`` if the row fails it, otherwise one entry per unmatched foreign key."""
    foreign_keys = {
        f"missing_{name}": (parent, f"{name}_id") for name, parent in parents.items()
    }
    if saved:
        df = flag_persisted_orphans(df, foreign_keys)
    else:
        for flag, (parent, join_key) in foreign_keys.items():
            df = flag_orphans(df, parent, join_key, flag)
    missing_parents = array_compact(
        array(*(when(col(f"missing_{name}"), name) for name in parents))
    )
    reasons = when(is_valid, missing_parents).otherwise(lit([rule]))
    return df.withColumn("reasons", reasons).drop(*foreign_keys)


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add rejection ``reasons`` to raw orders."""
    return _add_rejection_reasons(
        orders, "status", has_valid_status(), customer=customers
    )


def validate_items(
    items: DataFrame, products: DataFrame, orders: DataFrame, saved: bool = False
) -> DataFrame:
    """Add rejection ``reasons`` to parsed items, given the accepted orders.

    Set ``saved`` if the items are persisted, to scan them several times instead of shuffling them.
    """
    return _add_rejection_reasons(
        items, "price", has_valid_price(), saved, product=products, order=orders
    )


def is_accepted() -> Column:
    """Return whether a validated row has no rejection reasons."""
    return size("reasons") == 0


def validation_count_exprs(table: str) -> dict[str, Column]:
    """Return the ``raw_rows``, ``clean_rows`` and ``dropped_<reason>`` aggregate expressions for a validation table."""
    _, *rules = REJECTION_REASONS[table]
    return {
        "raw_rows": total("copies"),
        "clean_rows": count_if(is_accepted()) if rules else count("*"),
        "dropped_duplicate": total(col("copies") - 1),
        **{
            f"dropped_{rule}": count_if(array_contains("reasons", rule))
            for rule in rules
        },
    }
