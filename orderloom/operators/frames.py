"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, DecimalType, StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so it can eliminate joins and unions with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
        )
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of numeric and string literals that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Return an expression that explodes each input row into ``rows``. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    ]
    return inline(array(*structs))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over ``df`` as a scalar subquery, usable in any DataFrame without a join."""
    return df.agg(aggregate).scalar()


def scalar_struct(df: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct-valued scalar subquery, usable in any DataFrame without a join."""
    return df.select(struct("*")).scalar()


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for tools without decimal support. Apply it last to keep sums exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
