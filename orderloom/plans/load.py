"""Warehouse load job: cleans five raw CSV exports into five typed tables with validated keys."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.cleaning import tables as cleaning
from orderloom.cleaning.verdicts import (
    REJECTION_REASONS,
    is_accepted,
    validate_items,
    validate_orders,
    validation_count_exprs,
)
from orderloom.operators.dedup import count_duplicates
from orderloom.operators.frames import literal_frame
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.quantiles import fill_with_median
from orderloom.quality.keys import key_violations
from orderloom.schema import EXPORT_COLUMNS, LEDGER_SCHEMA, TABLE_NAMES, Tables
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.scratch import checkpoint
from orderloom.sources.store import Release, Store
from orderloom.sources.warehouse import VIEWS_NOTE, register_views

log = logging.getLogger(__name__)

_LEDGER_FOLDER = "_ledger"
_LEDGER_TABLE = "loads"
_REPORT_SCHEMA = "table_name string, raw_rows long, clean_rows long, key_violations long, loaded_rows long"

# Counts keyed by table name, then by metric name.
LoadMetrics = dict[str, dict[str, int]]


class LoadRejectedError(RuntimeError):
    """Raised when cleaned tables violate a key constraint. The warehouse is unchanged; see ``report`` for details."""

    def __init__(self, violations: dict[str, int], report: DataFrame):
        super().__init__(
            "key violations: "
            + ", ".join(f"{n} in {table}" for table, n in violations.items())
        )
        self.report = report


def load_warehouse(raw: Tables, target: str, database: str | None = None) -> DataFrame:
    """Clean an export, reading each table once, and overwrite the warehouse in ``target``.

    The five tables are replaced atomically, and only if all primary and foreign key checks pass. Otherwise
    ``LoadRejectedError`` is raised. Loaded tables are registered as SQL views in the session or in ``database``.
    Both accepted and rejected loads log why rows were dropped and append their metrics to the ``ledger``.
    Returns each table's raw, clean and loaded row counts and its key violation count.
    """
    spark = raw.orders.sparkSession
    store = Store(spark, target)
    try:
        with store.release() as release:
            metrics = _write_clean_tables(raw, release)
            violations = dict(key_violations(Tables(release.read)).collect())
            for table, counts in metrics.items():
                counts["key_violations"] = violations[table]
                reasons = ", ".join(
                    f"{counts[f'dropped_{reason}']} for {reason}"
                    for reason in REJECTION_REASONS[table]
                )
                log.info(
                    "%s: read %d rows, dropped %s", table, counts["raw_rows"], reasons
                )
            if any(violations.values()):
                raise LoadRejectedError(
                    {table: n for table, n in violations.items() if n},
                    _build_report(spark, metrics),
                )
            release.notes[VIEWS_NOTE] = database
    except LoadRejectedError as error:
        log.error("load refused and the previous tables kept; %s", error)
        _append_to_ledger(store, metrics)
        raise
    run_concurrently(
        spark,
        partial(register_views, store, database),
        partial(_append_to_ledger, store, metrics),
    )
    for table, counts in metrics.items():
        log.info("%s: loaded %d rows", table, counts["stored_rows"])
    return _build_report(spark, metrics)


def ledger(spark: SparkSession, target: str) -> DataFrame:
    """Return read, dropped, key violation and stored counts for every load into ``target``, including rejected ones."""
    return Store(spark, files.join(target, _LEDGER_FOLDER)).read_or_empty(
        _LEDGER_TABLE, LEDGER_SCHEMA
    )


def _append_to_ledger(store: Store, figures: LoadMetrics) -> None:
    """Add the current stored row counts to ``figures`` in place, then append the metrics to the ledger."""
    count_fns = [
        store.read(table).count if table in store.tables else int for table in figures
    ]
    for counts, stored_count in zip(
        figures.values(), run_concurrently(store.spark, *count_fns)
    ):
        counts["stored_rows"] = stored_count
    ledger_store = Store(store.spark, files.join(store.root, _LEDGER_FOLDER))
    entries = [
        (ledger_store.version + 1, table, *metric)
        for table, counts in figures.items()
        for metric in counts.items()
    ]
    with ledger_store.release() as release:
        release.append_batch(
            _LEDGER_TABLE, literal_frame(store.spark, entries, LEDGER_SCHEMA)
        )


def _build_report(spark: SparkSession, figures: LoadMetrics) -> DataFrame:
    metric_names = ("raw_rows", "clean_rows", "key_violations", "stored_rows")
    rows = [
        (table, *map(counts.get, metric_names)) for table, counts in figures.items()
    ]
    return literal_frame(spark, rows, _REPORT_SCHEMA)


def _write_clean_tables(raw: Tables, release: Release) -> LoadMetrics:
    """Write cleaned tables directly to the uncommitted release and collect validation metrics.

    Foreign key lookups and key checks can then read single Parquet columns instead of
    parsing the CSV files again.
    """
    observations = {
        table: Observation() for table in TABLE_NAMES if table != "order_items"
    }

    def build_count_exprs(table: str) -> list[Column]:
        return [
            expr.alias(name) for name, expr in validation_count_exprs(table).items()
        ]

    def observe_counts(table: str, validated_df: DataFrame) -> DataFrame:
        return validated_df.observe(observations[table], *build_count_exprs(table))

    def write_table(table: str, df: DataFrame) -> DataFrame:
        return release.replace(
            table, df.select(EXPORT_COLUMNS[table]), lookup_key=EXPORT_COLUMNS[table][0]
        )

    def write_location_table(table: str) -> DataFrame:
        return write_table(
            table,
            cleaning.normalize_locations(
                observe_counts(
                    table, count_duplicates(cleaning.parse_numeric_columns(raw[table]))
                )
            ),
        )

    def write_customers_and_orders() -> DataFrame:
        orders = observe_counts(
            "orders",
            validate_orders(
                count_duplicates(raw.orders), write_location_table("customers")
            ),
        )
        return write_table(
            "orders", cleaning.parse_order_timestamps(orders.filter(is_accepted()))
        )

    def write_products() -> DataFrame:
        products = checkpoint(
            observe_counts(
                "products", cleaning.deduplicate_products_with_counts(raw.products)
            )
        )
        return write_table("products", fill_with_median(products, "product_weight_g"))

    items, orders, products, _ = run_concurrently(
        release.spark,
        lambda: cleaning.impute_item_freight(raw.order_items),
        write_customers_and_orders,
        write_products,
        partial(write_location_table, "sellers"),
    )
    # Revalidating the materialized items is cheaper than materializing them a second time.
    validated_items = validate_items(items, products, orders, saved=True)
    numbered_items = add_row_numbers(
        validated_items.filter(is_accepted()).select(EXPORT_COLUMNS["order_items"])
    )
    item_counts, _ = run_concurrently(
        release.spark,
        validated_items.agg(*build_count_exprs("order_items")).first,
        partial(release.replace, "order_items", numbered_items, lookup_key="order_id"),
    )
    metrics = {table: observation.get for table, observation in observations.items()}
    return metrics | {"order_items": item_counts.asDict()}
