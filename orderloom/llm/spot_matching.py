"""Match spot signatures across a corpus using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    md5,
    size,
    sort_array,
    struct,
    unhex,
)

from orderloom.llm.spot_signatures import (
    EPSILON,
    SIMILARITY_THRESHOLD,
    SpotRule,
    add_signatures,
    length_partition,
    pruned_jaccard,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import checkpoint, staged

_POSTING_LIST_KEYS = ["partition", "signature"]


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build ``(partition, signature, set_id)`` postings so that any two sets meeting the threshold share a posting list.

    Each set is indexed in its own length partition and the next. Prefix filtering keeps just enough of its rarest
    signatures that a set sharing none of them cannot reach the threshold. Signatures unique to one set are skipped.
    """
    entries = signature_sets.select(
        "set_id",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = entries.groupBy("signature").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    ranked = (
        join_lookup(entries, shared_signatures, "signature")
        .groupBy("set_id", "size")
        .agg(rarest_first.alias("shared"))
    )
    prefix_length = greatest(
        size("shared") - ceil(col("size") * threshold - EPSILON) + 1, lit(0)
    )
    base_partition = length_partition(col("size"), threshold)
    partitioned = ranked.withColumn(
        "partition", explode(array(base_partition, base_partition + 1))
    )
    return partitioned.select(
        "partition",
        explode(F.slice("shared", 1, prefix_length.cast("int"))).alias("signature"),
        "set_id",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    other_sets = signature_sets.select(
        col("set_id").alias("other_id"), col("signatures").alias("theirs")
    )
    joined = join_lookup(
        join_lookup(
            pairs.select("set_id", "other_id").distinct(), signature_sets, "set_id"
        ),
        other_sets,
        "other_id",
    )
    is_similar = (
        pruned_jaccard(col("signatures"), col("theirs"), threshold) >= threshold
    )
    return joined.filter(is_similar).select("set_id", "other_id")


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined.withColumn("root", coalesce("root", "set_id"))


def _find_similarity_components(
    signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Find the similarity graph's connected components in two passes, so large near-duplicate clusters take linear work.

    The first pass compares each member of a posting list only with the list's smallest ``set_id``. The second pairs
    only members that are still in different components, so no edge that could change the result is missed.
    """
    postings = checkpoint(_build_inverted_index(signature_sets, threshold))
    pivots = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min("set_id").alias("other_id")
    )
    initial_components = connected_components(
        _verify_candidate_pairs(
            join_lookup(postings, pivots, _POSTING_LIST_KEYS).filter(
                "set_id != other_id"
            ),
            signature_sets,
            threshold,
        )
    )

    members = checkpoint(_with_roots(postings, initial_components))
    roots_per_list = members.select(
        *_POSTING_LIST_KEYS, col("root").alias("other_root")
    ).distinct()
    left_candidates = members.join(roots_per_list, _POSTING_LIST_KEYS).filter(
        "root < other_root"
    )
    right_candidates = members.select(
        *_POSTING_LIST_KEYS,
        col("root").alias("other_root"),
        col("set_id").alias("other_id"),
    )
    cross_component_edges = _verify_candidate_pairs(
        left_candidates.join(right_candidates, [*_POSTING_LIST_KEYS, "other_root"]),
        signature_sets,
        threshold,
    )
    return connected_components(initial_components.union(cross_component_edges))


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rule: SpotRule = SpotRule(),
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every row, where ``class_id`` is the smallest id in its connected component.

    Documents are linked when their similarity is at least ``threshold``. Each distinct signature set is matched
    once. Null and empty texts form one cluster, long texts are not truncated, and ``class_id`` is null only if
    every id in the cluster is null. Duplicate rows are preserved, empty input yields empty output, and other
    columns are ignored.
    """
    with_signatures = add_signatures(docs.select("doc_id", "text"), rule).drop("text")
    doc_signatures = staged(
        with_signatures.withColumn(
            "set_id", unhex(md5(col("signatures").cast("string")))
        )
    )
    signature_sets = staged(doc_signatures.drop("doc_id").dropDuplicates(["set_id"]))
    members = _with_roots(
        doc_signatures.select("doc_id", "set_id"),
        _find_similarity_components(signature_sets, threshold),
    )
    class_ids = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return join_lookup(members, class_ids, "root").select("doc_id", "class_id")
