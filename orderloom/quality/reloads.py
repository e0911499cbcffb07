"""Compare a new export with the previous one to find row-level changes and restatements of published monthly revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from orderloom.cleaning.tables import clean_tables, clean_key_tables
from orderloom.functions.times import month_of
from orderloom.operators.frames import (
    empty_frame,
    explode_rows,
    union_with_label,
    sum_by,
)
from orderloom.operators.joins import join_lookup, flag_possible_matches
from orderloom.quality.keys import key_violations
from orderloom.reporting.facts import is_delivered, order_totals
from orderloom.schema import (
    EXPORT_COLUMNS,
    EXPORT_KEYS,
    PURCHASED_AT,
    TABLE_NAMES,
    LONG,
    Tables,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Store

CHANGED_KEYS = "changed_keys"
CHANGE_COUNTS = "change_counts"

_ROW_KEYS = {table: [key] for table, key in EXPORT_KEYS.items()} | {
    "order_items": ["order_id", "order_item_id"]
}
_CHANGE_TYPES = ("added", "removed", "altered")
_RESTATEMENT_SCHEMA = (
    "month date, cause string, orders long, revenue_change decimal(38,2)"
)


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return every distinct row of each changed key, with occurrence counts in ``old_rows`` and ``new_rows``.

    Keys may be null or duplicated. A single aggregation groups identical rows from both sides, avoiding a pairwise join.
    It is the only full shuffle: its output is reused to find the rows that may belong to a changed key.
    """
    old = old.withColumns({"old_rows": lit(1), "new_rows": lit(0)})
    combined = old.unionByName(
        new.withColumns({"old_rows": lit(0), "new_rows": lit(1)})
    )
    row_counts = sum_by(combined, new.columns)
    diff_keys = row_counts.filter("old_rows != new_rows").select(keys).distinct()
    # Avoid a semi join, which the optimizer would push below the pre-filter.
    return join_lookup(
        flag_possible_matches(row_counts, diff_keys, "_suspect")
        .filter("_suspect")
        .drop("_suspect"),
        diff_keys,
        keys,
    )


def changed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Summarize ``changed_rows`` as one row per key, with its ``change`` type and, if altered, the changed columns."""
    value_columns = [
        name for name in rows.columns if name not in (*keys, "old_rows", "new_rows")
    ]
    unpivoted = explode_rows(
        ["column", "value"],
        [(name, col(name).cast("string")) for name in value_columns],
    )
    value_counts = sum_by(
        rows.select(*keys, unpivoted, "old_rows", "new_rows"),
        [*keys, "column", "value"],
    )
    changed_column = when(
        (col("old_rows") == 0) | (col("new_rows") == 0), col("column")
    )
    per_key = value_counts.groupBy(keys).agg(
        *(
            F.sum(when(col("column") == value_columns[0], col(side))).alias(side)
            for side in ("old_rows", "new_rows")
        ),
        array_join(sort_array(collect_set(changed_column)), ",").alias("columns"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("altered")
    )
    return per_key.select(
        col(keys[0]).alias("row_id"),
        (col(keys[1]) if keys[1:] else lit(None).cast(LONG)).alias("order_item_id"),
        change_type.alias("change"),
        "old_rows",
        "new_rows",
        when(change_type == "altered", col("columns")).alias("changed_columns"),
    )


def _change_counts(keys: DataFrame) -> DataFrame:
    def count_changes(table: str, change_type: str) -> Column:
        return count_if((col("table_name") == table) & (col("change") == change_type))

    rows = [
        (table, *(count_changes(table, change_type) for change_type in _CHANGE_TYPES))
        for table in TABLE_NAMES
    ]
    return keys.select(explode_rows(["table_name", *_CHANGE_TYPES], rows))


def compare_exports(old_raw: Tables, new_raw: Tables, target: str) -> DataFrame:
    """Clean two exports, each with its own medians, write their diff to ``target`` and return the changed keys.

    Writes each table's ``changed_rows`` as ``changed_<table>``, the ``changed_keys`` of all tables, and
    ``change_counts`` with the number of added, removed and altered keys per table. Key violations do not
    fail the comparison.
    """
    spark = new_raw.orders.sparkSession
    old = clean_tables(old_raw)
    new = clean_tables(new_raw)
    store = Store(spark, target)
    with store.release() as release:

        def compare_table(table: str) -> DataFrame:
            versions = run_concurrently(spark, lambda: old[table], lambda: new[table])
            diff_rows = changed_rows(
                *(df.select(EXPORT_COLUMNS[table]) for df in versions), _ROW_KEYS[table]
            )
            return changed_keys(
                release.replace(f"changed_{table}", diff_rows), _ROW_KEYS[table]
            )

        per_table = run_concurrently(
            spark, *(partial(compare_table, table) for table in TABLE_NAMES)
        )
        keys = release.replace(
            CHANGED_KEYS,
            union_with_label("table_name", dict(zip(TABLE_NAMES, per_table))),
        )
        release.replace(CHANGE_COUNTS, _change_counts(keys))
    return store.read(CHANGED_KEYS)


def _build_order_snapshot(raw: Tables, name: str) -> DataFrame | None:
    """Return each cleaned order's status, month and revenue as a struct, or None if the export has key violations."""
    cleaned = clean_key_tables(
        raw, order_columns=["order_status", PURCHASED_AT], item_columns=["price"]
    )
    cleaned = Tables.of(**{**cleaned, "order_items": checkpoint(cleaned.order_items)})
    if key_violations(cleaned, EXPORT_KEYS).filter("key_violations > 0").take(1):
        return None
    revenue = coalesce(when(is_delivered(), col("order_value")), lit(0))
    order_state = struct(
        "order_status", month_of(PURCHASED_AT).alias("month"), revenue.alias("revenue")
    )
    orders_with_totals = cleaned.orders.join(
        order_totals(cleaned.order_items), "order_id", "left"
    )
    return orders_with_totals.select("order_id", order_state.alias(name))


def revenue_restatement(old_raw: Tables, new_raw: Tables) -> DataFrame:
    """Return the revenue change between two exports by month and cause, or no rows if either has key violations.

    Each order is assigned the first matching cause: it was ``added`` or ``removed``, its ``status`` changed, it ``moved``
    to another month, or otherwise its ``lines`` changed. A month's changes sum to its new revenue minus its old revenue.
    """
    spark = new_raw.orders.sparkSession
    old_snapshot, new_snapshot = run_concurrently(
        spark,
        partial(_build_order_snapshot, old_raw, "old"),
        partial(_build_order_snapshot, new_raw, "new"),
    )
    if old_snapshot is None or new_snapshot is None:
        return empty_frame(spark, _RESTATEMENT_SCHEMA)

    old, new = col("old"), col("new")
    same_month = old["month"].eqNullSafe(new["month"])
    cause = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["order_status"] != new["order_status"], "status")
        .when(~same_month, "moved")
        .otherwise("lines")
    )
    deltas = [
        (old["month"], when(same_month, new["revenue"]).otherwise(0) - old["revenue"]),
        (new["month"], when(~same_month, new["revenue"])),
    ]
    return (
        old_snapshot.join(new_snapshot, "order_id", "full")
        .select(cause.alias("cause"), explode_rows(["month", "change"], deltas))
        .filter(col("month").isNotNull() & (col("change") != 0))
        .groupBy("month", "cause")
        .agg(count("*").alias("orders"), F.sum("change").alias("revenue_change"))
    )
