"""DataFrame and SQL access to a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.schema import TABLE_NAMES, WAREHOUSE_SCHEMAS, Tables
from orderloom.sources.store import Store

# Metadata key under which a load records the catalog database for its views, or null for temporary views.
VIEWS_NOTE = "views"


def quote_identifier(identifier: str) -> str:
    """Quote a name or path as a single Spark SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def open_warehouse(spark: SparkSession, target: str) -> Tables:
    """Return the five tables of the latest load. They stay consistent even if another load follows."""
    return read_warehouse_tables(Store(spark, target))


def read_warehouse_tables(store: Store) -> Tables:
    """Read a store's warehouse tables with their declared columns and any merged changes applied."""
    return Tables(
        lambda table: store.read(table).select(WAREHOUSE_SCHEMAS[table].names)
    )


def _register_temp_views(tables: Tables) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(tables: Tables, statement: str) -> DataFrame:
    """Run Spark SQL that refers to the five tables by name."""
    _register_temp_views(tables)
    return tables.orders.sparkSession.sql(statement)


def register_views(store: Store, database: str | None = None) -> None:
    """Register a loaded warehouse's tables as SQL views.

    The views are persisted in ``database`` if it is given, and are temporary otherwise.
    """
    if database is None:
        _register_temp_views(read_warehouse_tables(store))
        return
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for table in TABLE_NAMES:
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{table} AS {_build_view_query(store, table)}"
        )


def refresh_views(store: Store) -> None:
    """Point any views registered by the store's load at the current release."""
    if VIEWS_NOTE in store.notes:
        register_views(store, store.notes[VIEWS_NOTE])


def _build_view_query(store: Store, table: str) -> str:
    """Build the SQL equivalent of ``read_warehouse_tables`` for one table, querying its Parquet files directly."""
    columns = ", ".join(WAREHOUSE_SCHEMAS[table].names)
    version_spec = store.versions(table)
    if not version_spec:
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{quote_identifier(path)}"
            for path in store.parts(table)
        )

    def build_select(path: str, version_exprs: list[str]) -> str:
        return f"SELECT {columns}, {', '.join(version_exprs)} FROM parquet.{quote_identifier(path)}"

    (base_path, *update_paths), order_by = store.parts(table), version_spec["order_by"]
    base_columns = store.spark.read.parquet(base_path).columns
    selects = [
        build_select(
            base_path,
            [name if name in base_columns else f"NULL AS {name}" for name in order_by],
        )
    ]
    selects += [build_select(path, order_by) for path in update_paths]
    latest_expr = f"max_by(struct({columns}), struct({', '.join(order_by)}))"
    dedup_sql = f"SELECT {latest_expr} AS newest FROM ({' UNION ALL '.join(selects)}) GROUP BY {', '.join(version_spec['keys'])}"
    return f"SELECT newest.* FROM ({dedup_sql})"


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """List the warehouse tables registered in the session or in ``database``, sorted by name."""
    tables_df = spark.sql(
        f"SHOW TABLES IN {quote_identifier(database)}" if database else "SHOW TABLES"
    )
    name_col = col("tableName")
    is_warehouse_table = name_col.isin(*TABLE_NAMES) & (
        col("isTemporary") == (database is None)
    )
    return (
        tables_df.filter(is_warehouse_table)
        .select(name_col.alias("table_name"))
        .orderBy("table_name")
    )
