"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

The texts are read once and never shuffled: each is represented by an entry of about 70 bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from orderloom.llm.corpus import text_or_empty, filter_documents, text_key
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import checkpoint

NUM_RUNS = 64
FAN_IN = 4
_DEDUP_KEYS = ["digest", "n_bytes", "witness"]

TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove ASCII spaces, tabs and line breaks from the text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def merge_runs(
    entries: DataFrame, runs: int = NUM_RUNS, fan_in: int = FAN_IN
) -> DataFrame:
    """Merge runs 0 to ``runs - 1`` into one, with the minimum ``rank`` and total ``size`` for each text.

    The runs form a binomial tree: each level clears more low bits of the run number to get the target run,
    merging ``fan_in`` runs at a time. Spark uses sort-based aggregation for structs, so each level is
    a merge in digest order. To guard against hash collisions, entries with the same digest are merged only if
    their lengths and independent ``witness`` values also match.

    Each run is partitioned across all tasks by digest, so even the root is not a single-task bottleneck. A hot key
    with a third of all rows is reduced to one entry per task before the shuffle.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    stride = 1
    while True:
        stride *= fan_in
        target_run = col("run") - col("run") % stride
        grouped = entries.groupBy(target_run.alias("run"), *_DEDUP_KEYS)
        entries = grouped.agg(F.min("rank").alias("rank"), F.sum("size").alias("size"))
        if stride >= runs:
            return entries.drop("run")


def _resolve_duplicates(
    docs: DataFrame,
    normalise: TextFunction,
    witness: TextFunction,
    runs: int,
    fan_in: int,
) -> DataFrame:
    normalised_docs = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        length(text_or_empty()).alias("n_chars"),
        normalise(text_or_empty()).alias("normal"),
    )
    entries = checkpoint(
        normalised_docs.withColumns(
            {
                "digest": unhex(sha2("normal", 256)),
                "n_bytes": octet_length("normal"),
                "witness": witness(col("normal")),
                "run": spark_partition_id() % runs,
            }
        ).drop("normal")
    )
    rank = struct(
        (-col("n_chars")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "text_key",
    )
    merged = merge_runs(
        entries.select("run", *_DEDUP_KEYS, rank.alias("rank"), lit(1).alias("size")),
        runs,
        fan_in,
    )
    best_rank = coalesce("rank", rank)
    return join_lookup(
        entries, merged.filter(col("size") > 1), _DEDUP_KEYS, "left"
    ).select(
        "doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (best_rank == rank).alias("kept"),
        "digest",
        "text_key",
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_white_space,
    witness: TextFunction = xxhash64,
    runs: int = NUM_RUNS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` per row; ``digest`` is the normalised text's SHA-256.

    Among texts that are equal after normalisation, the longest original is kept, with ties broken by smallest
    ``doc_id``, nulls last. Null, empty and blank texts form one group, and long texts are compared in full.
    Identical rows each count towards ``group_size`` and share the same ``kept`` flag. Empty input gives empty
    output. Columns other than ``doc_id`` and ``text`` are ignored.

    With ``witness=lambda text: text``, every merge compares the texts themselves, at the cost of shuffling them.
    """
    return _resolve_duplicates(docs, normalise, witness, runs, fan_in).drop("text_key")


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_white_space
) -> DataFrame:
    """Keep one row, with all its columns, per ``find_exact_duplicates`` group, even if it has identical copies."""
    return filter_documents(
        docs, _resolve_duplicates(docs, normalise, xxhash64, NUM_RUNS, FAN_IN)
    )
