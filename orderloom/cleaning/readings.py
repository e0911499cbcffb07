"""Reports on how each distinct raw value is parsed or normalized, for validating cleaning rules against an export.

Values are aggregated before parsing, so each distinct value is parsed only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    levenshtein,
    lit,
    struct,
)

from orderloom.cleaning.tables import (
    NUMERIC_PARSERS,
    STANDARD_CATEGORIES,
    UNKNOWN_CATEGORY,
    category_slug,
    deduplicate_products,
    deduplicate_rows,
)
from orderloom.functions.numbers import currency
from orderloom.functions.text import (
    title_case,
    upper_code,
    match_vocabulary,
    remove_underscores,
)
from orderloom.functions.times import parse_timestamp, detect_timestamp_format
from orderloom.operators.frames import scalar_aggregate, union_with_label, union_all
from orderloom.operators.quantiles import VALUE_COUNT, quantiles
from orderloom.schema import (
    CATEGORY,
    EXPORT_COLUMNS,
    DOUBLE,
    ORDER_TIMESTAMP_COLUMNS,
    Tables,
)
from orderloom.sources.scratch import checkpoint


def _count_raw_values(df: DataFrame, value_col: Column) -> DataFrame:
    raw_values = df.select(value_col.alias("raw_text")).filter(
        col("raw_text").isNotNull()
    )
    return raw_values.groupBy("raw_text").agg(count("*").alias("occurrences"))


def timestamp_parsing_report(orders: DataFrame) -> DataFrame:
    """Return each distinct string in the five timestamp columns with its detected format and parsed value."""
    raw_text = col("raw_text")
    value_counts = _count_raw_values(orders, explode(array(*ORDER_TIMESTAMP_COLUMNS)))
    return value_counts.withColumns(
        {"form": detect_timestamp_format(raw_text), "parsed": parse_timestamp(raw_text)}
    )


def price_parsing_report(items: DataFrame) -> DataFrame:
    """Return each distinct price string with its parsed amount, which is null if parsing fails."""
    return _count_raw_values(items, col("price")).withColumn(
        "price", currency(col("raw_text"))
    )


def number_parsing_report(raw: Tables) -> DataFrame:
    """Return each distinct zip prefix, weight, item number and freight string with its parsed value."""
    reports = {
        name: _count_raw_values(raw[table], col(name)).withColumn(
            "number", parse(col("raw_text")).cast(DOUBLE)
        )
        for name, parse in NUMERIC_PARSERS.items()
        for table, columns in EXPORT_COLUMNS.items()
        if name in columns
    }
    return union_with_label("column_name", reports)


def location_normalization_report(raw: Tables) -> DataFrame:
    """Return each distinct city and state spelling across customers and sellers with its normalized value."""
    locations = union_all(
        raw[f"{entity}s"].select(
            col(f"{entity}_city").alias("city"), col(f"{entity}_state").alias("state")
        )
        for entity in ("customer", "seller")
    )
    reports = {
        field: _count_raw_values(locations, col(field)).withColumn(
            "tidied", normalize(col("raw_text"))
        )
        for field, normalize in {"city": title_case, "state": upper_code}.items()
    }
    return union_with_label("kind", reports)


def category_normalization_report(
    products: DataFrame, vocabulary: Sequence[str] = STANDARD_CATEGORIES
) -> DataFrame:
    """Return each raw category spelling with its slug, its normalized name and whether that name is standard."""
    match = match_vocabulary(col("slug"), vocabulary)
    return (
        products.groupBy(col(CATEGORY).alias("spelling"))
        .agg(count("*").alias("occurrences"))
        .withColumn("slug", category_slug(col("spelling")))
        .withColumns(
            {"category": coalesce(match, "slug"), "is_standard": match.isNotNull()}
        )
    )


def suggest_categories(
    products: DataFrame,
    vocabulary: Sequence[str] = STANDARD_CATEGORIES,
    max_distance: int = 2,
) -> DataFrame:
    """Match each non-standard category in the cleaned products to the closest standard name by Levenshtein distance.

    Categories with no match within ``max_distance`` are returned with a null suggestion.
    """
    name = remove_underscores(col(CATEGORY))
    distances = [
        struct(
            levenshtein(name, remove_underscores(lit(standard_name))).alias("distance"),
            lit(standard_name).alias("suggestion"),
        )
        for standard_name in vocabulary
    ]
    candidates = F.filter(
        array(*distances), lambda match: match["distance"] <= max_distance
    )
    return (
        products.groupBy(CATEGORY)
        .agg(count("*").alias("products"))
        .filter(~col(CATEGORY).isin(UNKNOWN_CATEGORY, *vocabulary))
        .withColumn("nearest", array_min(candidates))
        .select(CATEGORY, "products", "nearest.suggestion", "nearest.distance")
    )


def median_imputation_report(raw: Tables) -> DataFrame:
    """Return the medians used to impute weight and freight, and the number of rows imputed for each."""

    def summarize_column(df: DataFrame, column: str) -> DataFrame:
        values = checkpoint(df.select(column))
        return quantiles(values, column, {"median": 0.5}).select(
            col(VALUE_COUNT).alias("readable_rows"),
            scalar_aggregate(values, count_if(col(column).isNull())).alias(
                "filled_rows"
            ),
            "median",
        )

    sources = {
        "product_weight_g": deduplicate_products(raw.products),
        "freight_value": deduplicate_rows(raw.order_items),
    }
    return union_with_label(
        "column_name",
        {column: summarize_column(df, column) for column, df in sources.items()},
    )
