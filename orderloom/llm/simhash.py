"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderloom.llm import bk_trees
from orderloom.llm.batches import (
    add_columns,
    to_list_array,
    block_ranges,
    segment_ids,
    to_values_and_offsets,
)
from orderloom.llm.corpus import text_or_empty, filter_documents, text_key
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
# Mean bucket size for unrelated fingerprints, and maximum fingerprints per tree (approximate, as sharding is by hash).
BUCKET_SIZE = 256
SHARD_SIZE = 512
# Maximum total number of tree nodes to broadcast, at 12 bytes each.
BROADCAST_NODES = 2_000_000
_HASH_BATCH_SIZE = 1 << 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list:
    return [
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
            ),
            np.int64,
        )
    ]


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    batch_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return add_columns(
        docs, text_or_empty().cast("binary"), "fingerprint long", batch_fn
    )


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one (Manku et al., 2007).

    Bits are assigned round-robin to blocks, of which at most ``radius`` can differ. More blocks give more masks
    with more bits each, which keeps buckets small as the corpus grows without changing the matches found.
    """
    num_blocks = radius + 1
    while num_blocks < radius + 4 and num_fingerprints > BUCKET_SIZE * 2 ** (
        64 * (num_blocks - radius) // num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(shards: pa.Array) -> list:
    fingerprints, offsets = to_values_and_offsets(shards)
    return [
        to_list_array(
            bk_trees.build_trees(fingerprints, offsets).astype(np.int32), offsets
        )
    ]


def _with_trees(shards: DataFrame) -> DataFrame:
    return add_columns(shards, col("prints"), "parents array<int>", _build_trees)


def _repartition_shards(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count so AQE does not coalesce the small but compute-heavy shards."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _build_shards(entries: DataFrame, keys: list[str], shard_size: int) -> DataFrame:
    """Hash-partition each group's fingerprints into as many shards as needed, as ``(*keys, shards, shard, prints)``."""
    shard_counts = (
        entries.groupBy(*keys)
        .agg(ceil(count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    with_counts = join_lookup(entries, shard_counts, keys, "left").fillna({"shards": 1})
    sharded = _repartition_shards(
        with_counts.withColumn("shard", pmod(xxhash64("fingerprint", *keys), "shards")),
        *keys,
        "shard",
    )
    return sharded.groupBy(*keys, "shards", "shard").agg(
        sort_array(collect_list("fingerprint")).alias("prints")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, in a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for searches in (
        batch[row_range]
        for batch in batches
        for row_range in block_ranges(batch["prints"], 1 << 18)
    ):
        fingerprints, offsets = to_values_and_offsets(searches["prints"])
        parents, _ = to_values_and_offsets(searches["parents"])
        probes, probe_offsets = to_values_and_offsets(searches["probes"])
        distinct, inverse_idx = np.unique(
            np.concatenate([fingerprints, probes]), return_inverse=True
        )
        roots = np.arange(len(distinct))
        for probe, node in bk_trees.search(
            fingerprints, parents, offsets, probes, segment_ids(probe_offsets), radius
        ):
            _union_sets(
                roots, inverse_idx[len(fingerprints) + probe], inverse_idx[node]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            [distinct[non_roots], distinct[roots[non_roots]]],
            ["fingerprint", "reached"],
        )


def _find_edges(searches: DataFrame, radius: int) -> DataFrame:
    search_inputs = searches.select("prints", "parents", "probes")
    return search_inputs.mapInArrow(
        partial(_probe_trees, radius=radius), "fingerprint long, reached long"
    ).distinct()


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _flag_unlinked(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(bucket, fingerprint, stray)``, where ``stray`` means not yet linked to the bucket's largest component."""
    members = _with_roots(
        crowded.select("bucket", explode("prints").alias("fingerprint")), components
    )
    component_sizes = members.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    is_unlinked = col("root") != col("largest")
    return join_lookup(members, largest_components, "bucket").select(
        "bucket", "fingerprint", is_unlinked.alias("stray")
    )


def _build_cross_shard_searches(members: DataFrame, shard_size: int) -> DataFrame:
    """Build BK-trees over only the unlinked fingerprints and join each to the shards in its bucket that must probe it.

    The trees are broadcast if their node count is within ``BROADCAST_NODES``; otherwise a sort-merge join is used.
    """
    shards = checkpoint(_build_shards(members, ["bucket", "stray"], shard_size))
    trees, metrics = checkpoint_with_metrics(
        _with_trees(shards.filter("stray")), nodes=F.sum(size("prints"))
    )
    tree_counts = trees.filter("shard = 0").select(
        "bucket", col("shards").alias("trees")
    )
    probe_shards = _repartition_shards(
        join_lookup(shards, tree_counts, "bucket"), "bucket", "stray", "shard"
    )
    last_tree = when(col("stray"), col("shard")).otherwise(col("trees") - 1)
    probes = probe_shards.select(
        "bucket",
        explode(sequence(lit(0), last_tree)).alias("shard"),
        col("prints").alias("probes"),
    )
    join_strategy = (
        "broadcast" if (metrics["nodes"] or 0) <= BROADCAST_NODES else "merge"
    )
    return probes.join(trees.hint(join_strategy), ["bucket", "shard"])


def build_spanning_edges(
    fingerprints: DataFrame, masks: list[int], radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``radius``.

    Each bucket, or each shard of an oversized bucket, first searches its own BK-tree. This links most of a
    large near-duplicate cluster, whose members need not be compared again, so only the remaining fingerprints
    are searched for across shards. A search emits one edge per fingerprint it connects, not every matching pair.
    """
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    is_oversized = col("shards") > 1
    shards = _build_shards(entries, ["bucket"], shard_size).filter(
        (size("prints") > 1) | is_oversized
    )
    trees, metrics = checkpoint_with_metrics(
        _with_trees(shards), crowded=count_if(is_oversized)
    )
    intra_shard_edges = _find_edges(trees.withColumn("probes", col("prints")), radius)
    if not metrics["crowded"]:
        return intra_shard_edges
    components = connected_components(intra_shard_edges)
    members = checkpoint(_flag_unlinked(trees.filter(is_oversized), components))
    return _find_edges(_build_cross_shard_searches(members, shard_size), radius).union(
        components
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must be from 0 to 63 bits"
        )
    fingerprinted = add_fingerprints(
        docs.select("doc_id", "text", text_key().alias("text_key")), shingle_words
    )
    doc_fingerprints, metrics = checkpoint_with_metrics(
        fingerprinted.drop("text"), rows=count("*")
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = build_spanning_edges(
        fingerprints, bucket_masks(radius, metrics["rows"]), radius, shard_size
    )
    members = _with_roots(fingerprints, connected_components(edges))
    canonical_docs = join_lookup(
        members.drop("first"),
        members.groupBy("root").agg(F.min("first").alias("first")),
        "root",
    )
    return join_lookup(doc_fingerprints, canonical_docs, "fingerprint").select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("kept"),
        "text_key",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for every row. No match within ``radius`` bits is missed.

    ``component_id`` is the smallest ``doc_id`` in the connected component (nulls last), and that row is kept.
    Each distinct fingerprint is searched once. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Long texts are not truncated, and tied bits resolve to 0. Duplicate rows get the same ``kept``
    value, empty input yields empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _assign_components(docs, shingle_words, radius, shard_size).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns, even if that row is duplicated."""
    return filter_documents(
        docs, _assign_components(docs, shingle_words, radius, SHARD_SIZE)
    )
