"""Read and write the five CSV exports, ``<table>_raw.csv``, as string columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from orderloom.functions.text import MISSING_MARKERS, null_if_missing
from orderloom.schema import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMAS,
    FILE_ORDER,
    TABLE_NAMES,
    STRING,
    LONG,
    Tables,
)
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.arrivals import stream_files

# RFC 4180: embedded quotes are escaped by doubling. Backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}

# Matches a line that ends inside a quoted field: zero or more complete fields, then an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'^\uFEFF?(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+$'
)


class MultilineFieldError(ValueError):
    """Raised when an export read with ``multiline=False`` contains a multiline field."""


class MissingColumnsError(ValueError):
    """Raised when an export's header is missing columns required by its schema."""


def export_path(folder: str, table: str) -> str:
    """Return a table's export path, which may be a single file or a folder of files with the same header."""
    return files.join(folder, f"{table}_raw.csv")


def replace_null_markers(
    df: DataFrame, null_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    string_columns = [field.name for field in df.schema if field.dataType == STRING]
    literals = [lit(marker) for marker in null_markers]
    return df.withColumns(
        {name: null_if_missing(col(name), literals) for name in string_columns}
    )


def read_export(
    spark: SparkSession,
    folder: str,
    multiline: bool = True,
    null_markers: Sequence[str] = MISSING_MARKERS,
) -> Tables:
    """Read the five exports, converting missing values to null and leaving other strings unchanged.

    Columns are matched by name, and extra columns are ignored. Raises ``MissingColumnsError`` for an
    incomplete header. The source row order of products is preserved in ``line_no``.

    A splittable text scan first checks each table for multiline fields. If there are none, its files
    can be split across tasks. Otherwise each file is read by a single task, so such a table should be
    exported as many files. With ``multiline=False``, raises ``MultilineFieldError`` instead.
    """
    readers = [
        partial(_read_table, spark, folder, table, multiline) for table in TABLE_NAMES
    ]
    dataframes = dict(zip(TABLE_NAMES, run_concurrently(spark, *readers)))
    return Tables(lambda table: replace_null_markers(dataframes[table], null_markers))


def _has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    line = col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )


def _read_table(
    spark: SparkSession, folder: str, table: str, may_span_lines: bool
) -> DataFrame:
    path = export_path(folder, table)
    is_multiline, header = run_concurrently(
        spark,
        partial(_has_line_breaks_in_fields, spark, path),
        lambda: spark.read.csv(path, multiLine=True, **CSV_DIALECT).columns,
    )
    if is_multiline and not may_span_lines:
        raise MultilineFieldError(
            f"{path} has a quoted field that does not end on its line"
        )
    missing_columns = [name for name in EXPORT_COLUMNS[table] if name not in header]
    if missing_columns:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing_columns)}")
    # Only one file's header was checked above; enforceSchema=False makes Spark validate the rest on read.
    schema = StructType([StructField(name, STRING) for name in header])
    df = spark.read.csv(
        path, schema, multiLine=is_multiline, enforceSchema=False, **CSV_DIALECT
    )
    if table == "products":
        row_position = (
            col(FILE_ORDER).cast(LONG) if FILE_ORDER in header else _file_position()
        )
        df = df.withColumn(FILE_ORDER, row_position)
    return df.select(EXPORT_SCHEMAS[table].names)


def _file_position() -> Column:
    """Return a sort key that orders rows by file path, then by position within the file."""
    return struct(
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("row"),
    )


def stream_export(
    spark: SparkSession, path: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's CSV files as they arrive. Column names and order must match its export schema."""
    options = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}
    return replace_null_markers(
        stream_files(spark, path, EXPORT_SCHEMAS[table], "csv", batch_bytes, **options)
    )


def write_export(tables: Tables, folder: str, compressed: bool = False) -> None:
    """Write the five raw tables as a new export that round-trips through ``read_export``."""
    options = _COMPRESSION_OPTIONS if compressed else {}
    writers = [
        partial(
            df.write.options(**options).csv, export_path(folder, table), **CSV_DIALECT
        )
        for table, df in tables.items()
    ]
    run_concurrently(tables.orders.sparkSession, *writers)
