"""Data profiling for raw exports and cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    stddev_samp,
)

from orderloom.cleaning.tables import (
    filter_valid_orders,
    deduplicate_items,
    deduplicate_products,
    parse_numeric_columns,
)
from orderloom.cleaning.verdicts import is_accepted, validate_items
from orderloom.functions.numbers import total
from orderloom.operators.dedup import count_duplicates
from orderloom.operators.frames import scalar_aggregate, explode_rows, union_with_label
from orderloom.operators.quantiles import quantiles
from orderloom.operators.sampling import sample_values
from orderloom.schema import (
    CATEGORY,
    EXPORT_COLUMNS,
    DOUBLE,
    PERSON_ID,
    PURCHASED_AT,
    Tables,
)
from orderloom.sources.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def row_counts(tables: Tables) -> DataFrame:
    """Return the row count and column names of each table."""
    summaries = {
        name: df.agg(
            count("*").alias("row_count"),
            lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", summaries)


def column_profile(raw: Tables) -> DataFrame:
    """Return row, null and character counts for each column of each exported table."""

    def profile_table(table: str) -> DataFrame:
        columns = EXPORT_COLUMNS[table]
        stats = raw[table].agg(
            count("*").alias("row_count"),
            array(*(count_if(col(name).isNull()) for name in columns)).alias("nulls"),
            array(*(total(length(name)) for name in columns)).alias("chars"),
        )
        rows = [
            (
                name,
                index + 1,
                stats["row_count"],
                stats["nulls"][index],
                stats["chars"][index],
            )
            for index, name in enumerate(columns)
        ]
        return stats.select(
            explode_rows(
                ["column_name", "position", "row_count", "null_count", "total_chars"],
                rows,
            )
        )

    return union_with_label(
        "table_name", {table: profile_table(table) for table in raw}
    )


def duplicate_counts(raw: Tables) -> DataFrame:
    """Count total and duplicate rows in each exported table. Three identical rows count as two duplicates."""

    def summarize_duplicates(df: DataFrame) -> DataFrame:
        return count_duplicates(parse_numeric_columns(df)).agg(
            total("copies").alias("row_count"),
            total(col("copies") - 1).alias("surplus_rows"),
        )

    return union_with_label(
        "table_name",
        {
            table: summarize_duplicates(df.select(EXPORT_COLUMNS[table]))
            for table, df in raw.items()
        },
    )


def distinct_counts(raw: Tables) -> DataFrame:
    """Return one row of distinct counts: accounts, people, raw category spellings and cleaned categories."""
    category_count = count_distinct(CATEGORY)
    return raw.customers.agg(
        count_distinct("customer_id").alias("accounts"),
        count_distinct(PERSON_ID).alias("people"),
    ).withColumns(
        {
            "raw_spellings": scalar_aggregate(raw.products, category_count),
            "categories": scalar_aggregate(
                deduplicate_products(raw.products), category_count
            ),
        }
    )


def value_counts(df: DataFrame, column: str, top: int = 8) -> DataFrame:
    """Return a column's most frequent non-null values with their counts, breaking ties by ascending value."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(desc("count"), column).limit(top)


def clean_amounts(raw: Tables) -> DataFrame:
    """Return the price and freight of the cleaned items, backed by a narrow checkpoint that is cheap to rescan."""
    items = validate_items(
        deduplicate_items(raw.order_items),
        raw.products,
        filter_valid_orders(raw.orders, raw.customers),
    )
    amounts = checkpoint(
        items.select("price", "freight_value", is_accepted().alias("accepted"))
    )
    median = quantiles(amounts, "freight_value", {"median": 0.5}).first()["median"]
    return amounts.filter("accepted").select(
        "price", coalesce("freight_value", lit(median)).alias("freight_value")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles. Scans ``df`` twice."""
    numeric_df = df.select(*(col(name).cast(DOUBLE) for name in columns))
    agg_funcs = {
        "value_count": count,
        "mean": avg,
        "stddev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    rows = [
        (name, *(agg_func(name) for agg_func in agg_funcs.values())) for name in columns
    ]
    stats = numeric_df.select(explode_rows(["column_name", *agg_funcs], rows))
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    quartiles = quantiles(unpivoted_df, "value", QUARTILES, by=["column_name"]).select(
        "column_name", *QUARTILES
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def raw_samples(raw: Tables, sample_size: int = 8) -> DataFrame:
    """Return reproducible samples of the three dirtiest columns: price, purchase time and category."""
    sources = {
        "price": raw.order_items,
        PURCHASED_AT: raw.orders,
        CATEGORY: raw.products.filter(col(CATEGORY).isNotNull()),
    }
    samples = {
        column: sample_values(df, column, sample_size, seed)
        for seed, (column, df) in enumerate(sources.items(), 1)
    }
    return union_with_label("column_name", samples)
