"""Shared test helpers for sample data paths, DuckDB access and row comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import cli
from orderloom.sources.snapshot import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run(*args) -> int:
    """Run a CLI command in the active Spark session and return its exit code."""
    return cli.main([str(arg) for arg in args])


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet snapshot and return its path. Tables not provided are written empty."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def connect(snapshot_dir: str):
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(snapshot_dir, f"{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def sql_rows(snapshot_dir: str, sql: str) -> list[tuple]:
    with connect(snapshot_dir) as conn:
        return conn.sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_cells = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_cells, [
        math.inf if math.isnan(cell) else cell
        for cell in row
        if isinstance(cell, float)
    ]


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    actual, expected = (
        list(side) if ordered else sorted(side, key=_sort_key)
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_cells_equal, row, exp_row)
        ), f"{row} instead of {exp_row}"


def assert_matches_sql(
    df: DataFrame, snapshot_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, column types and rows match the result of ``sql`` in DuckDB."""
    with connect(snapshot_dir) as conn:
        expected = conn.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} instead of {expected.columns} {types}"
        assert_same_rows(rows(df), expected.fetchall(), ordered)


def components(nodes: Iterable, edges: Iterable[Sequence]) -> set[frozenset]:
    """Compute connected components by naive set merging."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
