"""Corpus table schemas and document helpers shared across operators."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, some, xxhash64

from orderloom.operators.joins import join_lookup, broadcast_if_small
from orderloom.sources import files
from orderloom.sources.scratch import checkpoint_with_metrics

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder. It is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty())


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns not in ``names`` (case-insensitive), quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by a hash of their id, returning ``(doc_id, text, label)``.

    Null labels are ignored. Duplicate ids are collapsed to one row with the maximum label and maximum text.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    matched, metrics = checkpoint_with_metrics(
        matched.withColumn("draw", xxhash64("doc_id") / 2.0**64), n=count("*")
    )
    # The scaled hash is uniform on [-0.5, 0.5], so pre-filter to about twice the sample size before sorting.
    candidates = matched.filter(
        col("draw") + 0.5 <= (2 * max_rows + 100) / max(metrics["n"], 1)
    )
    sampled = candidates.orderBy("draw", "doc_id").limit(max_rows).drop("draw")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(sampled, max_rows), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter and deduplicate ``docs`` using ``keep_flags``, one ``(doc_id, text_key, kept)`` row per input row.

    Only dropped or duplicated keys are joined to the texts, which avoids shuffling the texts when those keys
    are known to be few enough to broadcast.
    """
    flags_by_key = keep_flags.groupBy("doc_id", "text_key").agg(
        some("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys, metrics = checkpoint_with_metrics(
        flags_by_key.filter(~col("kept") | (col("copies") > 1)),
        rows=count("*"),
        repeated=count_if("kept"),
    )
    key_col = unique_column_name(docs, "text_key")
    keyed_docs = docs.withColumn(key_col, text_key())

    def filter_by_keys(keys: DataFrame, row_count: int, how: str) -> DataFrame:
        lookup = broadcast_if_small(
            keys.select("doc_id", col("text_key").alias(key_col)), row_count
        )
        return join_lookup(keyed_docs, lookup, ["doc_id", key_col], how)

    filtered_docs = filter_by_keys(affected_keys, metrics["rows"], "left_anti")
    if metrics["repeated"]:
        duplicates = filter_by_keys(
            affected_keys.filter("kept"), metrics["repeated"], "left_semi"
        )
        filtered_docs = filtered_docs.union(
            duplicates.dropDuplicates(["doc_id", key_col])
        )
    return filtered_docs.drop(key_col)
