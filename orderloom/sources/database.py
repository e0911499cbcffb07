"""Publish the warehouse to a relational database over JDBC and query it with SQL."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, pmod, when

from orderloom.schema import PRIMARY_KEYS, PURCHASED_AT, TABLE_NAMES, Tables
from orderloom.session import run_concurrently, is_local_mode
from orderloom.sources import files
from orderloom.sources.scratch import temporary_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.orderloom.database.url"

# Every published table has this extra column, a hash of its primary key, used to partition reads evenly.
SHARD = "shard"
SHARDS = 1024

# String columns used in joins or filters. They are created as VARCHAR(n), which every database can compare
# and index. Other string columns use the database's unbounded text type.
_STRING_KEY_COLUMNS = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "orders": ("order_id", "customer_id", "order_status"),
    "order_items": ("order_id", "product_id", "seller_id"),
}
_INDEX_COLUMNS = {
    "orders": ("customer_id", PURCHASED_AT),
    "order_items": ("order_id", "product_id", "seller_id"),
}
_MAX_WRITE_ATTEMPTS = 10

# java.sql.Types codes for key types that support range partitioning.
_NUMBER_TYPES = {-6, -5, 2, 3, 4, 5}
_LONG_TEXT_TYPES = {-16, -1, 2005, 2011}
_TEXT_TYPES = {-15, -9, 1, 12}

# Default mapping from warehouse table names to database table names.
LIVE_TABLE_NAMES = {table: table for table in TABLE_NAMES}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, properties such as user and password, and number of connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def indexable(self, table: str, columns: Iterable[str]) -> list[str]:
        """Return the columns that this database can index.

        On Derby this excludes the nullable ``order_items.seller_id``: Spark can only write null strings
        to Derby as CLOBs, which cannot be indexed.
        """
        return [
            column
            for column in columns
            if not (self.is_derby and (table, column) == ("order_items", "seller_id"))
        ]


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's ``spark.orderloom.database.url``."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        raise RuntimeError(
            f"set {URL_SETTING} to the JDBC URL of a database that every executor can reach"
        )
    return Database(url)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded Derby database in local mode.

    Embedded Derby opens no port and is inaccessible to other processes, so a cluster needs an external database.
    """
    if spark.conf.get(URL_SETTING, None) or not is_local_mode(spark):
        yield configured_database(spark)
        return
    # Errors already propagate as exceptions, so stop Derby from also logging them to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    with temporary_folder(spark, "derby") as folder:
        location = urlparse(files.qualify_path(spark, files.join(folder, "database")))
        url = f"jdbc:derby:{'directory' if location.scheme == 'file' else 'memory'}:{location.path}"
        timezone_class.setDefault(timezone_class.getTimeZone("UTC"))
        try:
            yield Database(f"{url};create=true", connections=2)
        finally:
            timezone_class.setDefault(original_timezone)
            # Derby raises an exception even on a clean shutdown.
            with suppress(Py4JJavaError):
                _connect(spark, Database(f"{url};shutdown=true"))


def _require_utc(spark: SparkSession) -> None:
    """Raise unless the JVM time zone is UTC. JDBC converts timestamps through it and could silently shift them."""
    timezone = spark._jvm.java.util.TimeZone.getDefault()
    if timezone.getRawOffset() or timezone.observesDaylightTime():
        raise RuntimeError(
            f"the JVM's time zone is {timezone.getID()}; start all of them with -Duser.timezone=UTC"
        )


def _connect(spark: SparkSession, database: Database):
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    with closing(_connect(spark, database)) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection
        except Exception:
            connection.rollback()
            raise
        connection.commit()


def _execute(connection, statements: Iterable[str]) -> None:
    with closing(connection.createStatement()) as cursor:
        for statement in statements:
            cursor.execute(statement)


def _find_existing_tables(connection, tables: Iterable[str]) -> Iterator[str]:
    metadata = connection.getMetaData()
    for table in tables:
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        with closing(
            metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            )
        ) as result_set:
            if result_set.next():
                yield table


def _drop_existing(connection, tables: Iterable[str]) -> None:
    _execute(
        connection,
        [f"DROP TABLE {table}" for table in _find_existing_tables(connection, tables)],
    )


def publish(
    tables: Tables,
    database: Database,
    indexed: bool = True,
    names: Mapping[str, str] = LIVE_TABLE_NAMES,
) -> None:
    """Replace the database tables given in ``names``, indexing their keys unless ``indexed`` is false.

    Rows are written to staging tables, which are then swapped in within a single transaction.
    A failure before the swap leaves the existing tables unchanged. Standard SQL does not support NaN
    or infinity, so these values are written as null and their count is logged as a warning.
    """
    spark = tables.orders.sparkSession
    _require_utc(spark)
    staging_names = _generate_table_names(names)
    with _transaction(spark, database) as connection:
        uppercase_columns = connection.getMetaData().storesUpperCaseIdentifiers()

    def write_staging_table(table: str) -> None:
        _copy_exactly_once(
            tables[table], table, database, staging_names[table], uppercase_columns
        )
        if indexed:
            with _transaction(spark, database) as connection:
                _execute(
                    connection, _index_statements(database, table, staging_names[table])
                )

    rename_sql = (
        "RENAME TABLE {} TO {}" if database.is_derby else "ALTER TABLE {} RENAME TO {}"
    )
    try:
        run_concurrently(
            spark, *(partial(write_staging_table, table) for table in names)
        )
        with _transaction(spark, database) as connection:
            _drop_existing(connection, names.values())
            _execute(
                connection,
                [
                    rename_sql.format(name, names[table])
                    for table, name in staging_names.items()
                ],
            )
    except Exception:
        with _transaction(spark, database) as connection:
            _drop_existing(connection, staging_names.values())
        raise


def _generate_table_names(tables: Iterable[str]) -> dict[str, str]:
    return {table: f"{table}_{uuid.uuid4().hex[:8]}" for table in tables}


@contextmanager
def trial_copy(
    tables: Tables, wanted: Iterable[str]
) -> Iterator[tuple[Database, dict[str, str]]]:
    """Publish the ``wanted`` tables to ``trial_database`` under unique temporary names and drop them on exit."""
    spark = tables.orders.sparkSession
    names = _generate_table_names(wanted)
    with trial_database(spark) as database:
        publish(tables, database, indexed=False, names=names)
        try:
            yield database, names
        finally:
            with _transaction(spark, database) as connection:
                _drop_existing(connection, names.values())


def _copy_exactly_once(
    df: DataFrame,
    table: str,
    database: Database,
    db_table: str,
    uppercase_columns: bool,
) -> None:
    """Write a new table, then rewrite any shards whose row counts differ from the source.

    A task that is lost after committing writes duplicates when retried. Each shard is written by a
    single task, so only that task's shards need to be rewritten.
    """
    string_keys = database.indexable(table, _STRING_KEY_COLUMNS[table])
    finite_checks = {
        column: F.abs(column) < float("inf")
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    stats = df.agg(
        *(F.max(octet_length(column)).alias(column) for column in string_keys),
        *(
            count_if(~is_finite).alias(column)
            for column, is_finite in finite_checks.items()
        ),
    ).first()
    for column in filter(stats.asDict().get, finite_checks):
        log.warning(
            "%s.%s: %d values are not finite and are published as null",
            table,
            column,
            stats[column],
        )
    column_types = ", ".join(
        f"{column} VARCHAR({stats[column] or 1})" for column in string_keys
    )
    finite_df = df.withColumns(
        {
            column: when(is_finite, col(column))
            for column, is_finite in finite_checks.items()
        }
    )
    sharded_df = finite_df.withColumn(
        SHARD, pmod(F.hash(PRIMARY_KEYS[table]), lit(SHARDS))
    )
    if uppercase_columns:
        # Spark quotes column names, so match the case that the database uses for unquoted identifiers.
        sharded_df = sharded_df.toDF(*map(str.upper, sharded_df.columns))
        column_types = column_types.upper()
    spark, pending_df = df.sparkSession, sharded_df
    expected_counts = dict(sharded_df.groupBy(SHARD).count().collect())
    for _ in range(_MAX_WRITE_ATTEMPTS):
        writer = pending_df.repartition(database.connections, SHARD).write
        writer = writer.options(createTableColumnTypes=column_types, batchsize=10_000)
        writer.jdbc(database.url, db_table, "append", dict(database.properties))
        actual_counts = dict(
            read_sql(
                spark,
                database,
                f"SELECT {SHARD}, COUNT(*) n FROM {db_table} GROUP BY {SHARD}",
            ).collect()
        )
        mismatched_shards = ", ".join(
            str(shard)
            for shard, count in expected_counts.items()
            if actual_counts.get(shard) != count
        )
        if not mismatched_shards:
            return
        with _transaction(spark, database) as connection:
            _execute(
                connection,
                [f"DELETE FROM {db_table} WHERE {SHARD} IN ({mismatched_shards})"],
            )
        pending_df = sharded_df.filter(f"{SHARD} IN ({mismatched_shards})")
    raise RuntimeError(
        f"{table} was not copied exactly in {_MAX_WRITE_ATTEMPTS} attempts"
    )


def _index_statements(database: Database, table: str, db_table: str) -> Iterator[str]:
    yield f"CREATE UNIQUE INDEX {db_table}_key ON {db_table} ({PRIMARY_KEYS[table]})"
    for column in database.indexable(table, _INDEX_COLUMNS.get(table, ())):
        yield f"CREATE INDEX {db_table}_{column} ON {db_table} ({column})"


def read_sql(
    spark: SparkSession,
    database: Database,
    sql: str,
    sharded: bool = False,
    predicates: Sequence[str] = (),
) -> DataFrame:
    """Run a query in the database and return a typed DataFrame with lowercase column names.

    By default the result is read as one partition, which suits aggregates. For a large result, include a
    table's ``shard`` column and pass ``sharded=True`` to read a range of shards per connection. Or pass
    ``predicates`` to read one partition per predicate; each row must match exactly one of them.
    """
    _require_utc(spark)
    # Disable predicate pushdown: many databases ignore case or trailing spaces when comparing strings.
    reader = spark.read.options(
        preferTimestampNTZ=True, pushDownPredicate=False, fetchsize=10_000
    )
    if sharded:
        reader = reader.options(
            partitionColumn=SHARD,
            lowerBound=0,
            upperBound=SHARDS,
            numPartitions=database.connections,
        )
    df = reader.jdbc(
        database.url,
        f"({sql}) answer",
        predicates=list(predicates) or None,
        properties=dict(database.properties),
    )
    df = df.toDF(*map(str.lower, df.columns))
    return df.drop(SHARD) if sharded else df


def _fetch_scalar(connection, sql: str) -> str | None:
    with closing(connection.createStatement()) as cursor, closing(
        cursor.executeQuery(sql)
    ) as result_set:
        return result_set.getString(1) if result_set.next() else None


def _range_key(
    connection, database: Database, table: str, db_table: str
) -> tuple[str, bool] | None:
    """Return ``(key_expr, is_text)`` for the first key that supports range partitioning, or None."""
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    with closing(connection.createStatement()) as cursor:
        metadata = cursor.executeQuery(
            f"SELECT * FROM {db_table} WHERE 1 = 0"
        ).getMetaData()
        ordinals = {
            metadata.getColumnLabel(i).lower(): i
            for i in range(1, metadata.getColumnCount() + 1)
        }
        for ordinal in filter(
            None, map(ordinals.get, (PRIMARY_KEYS[table], *_STRING_KEY_COLUMNS[table]))
        ):
            key_expr, jdbc_type = (
                f"{quote}{metadata.getColumnLabel(ordinal)}{quote}",
                metadata.getColumnType(ordinal),
            )
            if (
                jdbc_type in _NUMBER_TYPES | _TEXT_TYPES
                or metadata.getColumnTypeName(ordinal).lower() == "uuid"
            ):
                return key_expr, jdbc_type not in _NUMBER_TYPES
            if jdbc_type in _LONG_TEXT_TYPES and database.is_derby:
                return f"CAST({key_expr} AS VARCHAR(255))", True
    return None


def _key_ranges(
    spark: SparkSession, database: Database, table: str, db_table: str
) -> list[str]:
    """Build predicates that partition a table into key ranges of similar row count, up to one per connection.

    The database selects each boundary strictly above the previous one, so ranges never overlap under any
    collation. The first and last ranges are open-ended, and the first includes null keys.
    """
    is_mysql = database.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
    uses_limit = is_mysql or database.url.startswith("jdbc:sqlite")
    offset_clause = (
        "LIMIT 1 OFFSET {}" if uses_limit else "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY"
    )
    with _transaction(spark, database) as connection:
        if not (range_key := _range_key(connection, database, table, db_table)):
            return []
        (key_expr, is_text), boundaries = range_key, []
        rows_per_partition = (
            int(_fetch_scalar(connection, f"SELECT COUNT({key_expr}) FROM {db_table}"))
            // database.connections
        )
        while len(boundaries) < database.connections - 1:
            remaining_filter = (
                f"{key_expr} > {boundaries[-1]}"
                if boundaries
                else f"{key_expr} IS NOT NULL"
            )
            sorted_keys_sql = (
                f"SELECT {key_expr} FROM {db_table} WHERE {remaining_filter} ORDER BY 1"
            )
            boundary = _fetch_scalar(
                connection,
                f"{sorted_keys_sql} {offset_clause.format(max(rows_per_partition - 1, 0))}",
            )
            if boundary is None:
                break
            escaped = (
                boundary.replace("\\", "\\\\") if is_mysql else boundary
            ).replace("'", "''")
            boundaries.append(f"'{escaped}'" if is_text else boundary)
    if not boundaries:
        return []
    inner_predicates = [
        f"{key_expr} > {low} AND {key_expr} <= {high}"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"{key_expr} <= {boundaries[0]} OR {key_expr} IS NULL",
        *inner_predicates,
        f"{key_expr} > {boundaries[-1]}",
    ]


def read_tables(
    spark: SparkSession, database: Database, names: Mapping[str, str] = LIVE_TABLE_NAMES
) -> Tables:
    """Read the database tables with column pruning but no predicate pushdown.

    Reads of published tables are partitioned by ``shard``. Tables created without that column are
    partitioned by key range, or read over a single connection if no key supports range partitioning.
    """

    def read_table(table: str) -> DataFrame:
        read_all = partial(read_sql, spark, database, f"SELECT * FROM {names[table]}")
        if SHARD in read_all().columns:
            return read_all(sharded=True)
        return read_all(predicates=_key_ranges(spark, database, table, names[table]))

    return Tables(read_table)
