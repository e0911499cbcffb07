"""Many-to-one joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from orderloom.sources.scratch import checkpoint

# Maximum row count for broadcasting a narrow DataFrame (a few ID and numeric columns).
BROADCAST_ROWS = 500_000
# Maximum total bytes of batch keys to broadcast, since keys can be arbitrary strings.
BROADCAST_KEY_BYTES = 32 << 20
# Maximum batch row count for pushing its keys down as a filter on the table scan.
MAX_PUSHDOWN_KEYS = 500
# For longer IN lists, Parquet filters pages only by the list's min/max range.
_VALUES_PER_LIST = 10
# Maximum Bloom filter size in 64-bit words, regardless of key count. Must be a power of two.
_SIEVE_WORDS = 1 << 18


def broadcast_if_small(df: DataFrame, row_upper_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame known to have few rows; otherwise leave it for a shuffle join."""
    return broadcast(df) if row_upper_bound <= BROADCAST_ROWS else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both join inputs come
    directly from a shuffle and no later step relies on the join's partitioning. A plain join loses this skew
    handling whenever the lookup was just grouped by the key, or the result is grouped by it next. A
    null-safe join has its own partitioning expressions, so it qualifies unless it is chained to
    another one on the same keys. A small lookup is still broadcast based on its runtime size.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _null_safe_isin(key: str, values: list) -> Column:
    if len(values) > _VALUES_PER_LIST:
        return _null_safe_isin(key, values[::2]) | _null_safe_isin(key, values[1::2])
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | col(key).isNull() if None in values else in_values


def _look_up_small_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Semi-join ``table`` to the batch keys without a shuffle, or return None if they are too large to broadcast.

    AQE would detect a small batch only after starting to shuffle the table, so the batch is measured
    first. If it is tiny and the table is sorted by the first key, predicate pushdown skips most pages.
    """
    key_bytes = octet_length(concat_ws("", *(col(key).cast("string") for key in keys)))
    row_count, total_key_bytes = batch.agg(count("*"), F.sum(key_bytes)).first()
    if row_count > BROADCAST_ROWS or (total_key_bytes or 0) > BROADCAST_KEY_BYTES:
        return None
    if row_count <= MAX_PUSHDOWN_KEYS:
        table = table.filter(
            _null_safe_isin(
                keys[0], list({value for (value,) in batch.select(keys[0]).collect()})
            )
        )
    return join_lookup(table, broadcast(batch.select(*keys)), keys, "left_semi")


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the keys in ``batch``, which must be cheap to read several times."""
    matched = _look_up_small_batch(table, batch, keys)
    return (
        join_lookup(table, batch.select(*keys).distinct(), keys, "left_semi")
        if matched is None
        else matched
    )


def prune_lookup_for_batch(lookup: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune ``lookup`` to the keys of a small ``batch`` before a join. Return it unchanged for a large batch."""
    pruned = _look_up_small_batch(lookup, batch, [key])
    return lookup if pruned is None else pruned


def merge_updates(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    merge_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``updates`` into ``base``, which has one row per key. ``merge_func`` must return one row per key.

    If the updates are small enough to broadcast, unaffected base rows pass through without a shuffle. Otherwise
    all rows are merged in a single pass.
    """
    affected = _look_up_small_batch(base, updates, keys)
    if affected is None:
        return merge_func(base.unionByName(updates))
    unaffected = join_lookup(base, broadcast(updates.select(*keys)), keys, "left_anti")
    return unaffected.unionByName(merge_func(affected.unionByName(updates)))


def _distinct_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).filter(col(key).isNotNull()).distinct()


def keep_referenced(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose foreign key exists in ``parent``. Null keys never match."""
    return join_lookup(child, _distinct_keys(parent, key), key, "left_semi")


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose foreign key is null or missing from ``parent``."""
    return join_lookup(child, _distinct_keys(parent, key), key, "left_anti")


def flag_orphans(
    child: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to ``child`` that is true for orphan rows."""
    parent_keys = _distinct_keys(parent, key).withColumn(flag_col, lit(False))
    return join_lookup(child, parent_keys, key, "left").fillna({flag_col: True})


def flag_possible_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows that may match ``keys``, without shuffling ``rows``.

    The keys are broadcast as a single-hash Bloom filter, so an exact join only needs to shuffle the flagged rows.
    There are no false negatives, and the false positive rate is 6% for a million keys.
    """
    key_hash = xxhash64(*keys.columns)
    # Unlike modulo, a bitmask is non-nullable, so no filter is pushed into ``keys`` and its shuffles stay reusable.
    word_index = shiftright(key_hash, 6).bitwiseAND(_SIEVE_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(flag_col, is_set)
        .drop(*bloom_filter.columns)
    )


def _missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of the rows that ``find_orphans`` would return."""
    parent_keys = parent.select(key, col(key).isNotNull().alias("_known"))
    all_keys = child.select(key, lit(False).alias("_known")).unionByName(parent_keys)
    missing = (
        all_keys.groupBy(key).agg(F.max("_known").alias("_known")).filter("NOT _known")
    )
    return missing.select(col(key).cast(child.schema[key].dataType))


def flag_persisted_orphans(
    child: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Flag orphans as ``flag_orphans`` does, for each ``flag_col: (parent, key)`` entry in ``parents``.

    ``child`` must be cheap to read several times. Missing parents are found from the key columns alone, and only
    candidate orphans are shuffled as full rows.
    """
    missing_by_flag = {
        flag_col: checkpoint(_missing_keys(child, parent, key))
        for flag_col, (parent, key) in parents.items()
    }
    for flag_col, keys in missing_by_flag.items():
        child = flag_possible_matches(child, keys, flag_col)
    is_candidate = array_contains(array(*missing_by_flag), True)
    candidates = child.filter(is_candidate).drop(*missing_by_flag)
    for flag_col, keys in missing_by_flag.items():
        candidates = join_lookup(
            candidates, keys.withColumn(flag_col, lit(True)), keys.columns, "left"
        ).fillna({flag_col: False})
    return child.filter(~is_candidate).unionByName(candidates)
