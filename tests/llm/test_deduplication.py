"""Test exact and SimHash deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from orderloom.llm import bk_trees, exact_dedup, queries, simhash
from orderloom.sql_specs import sql_spec
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    replace_random_words,
    prose,
    read_table,
)
from tests.support import assert_same_rows, components, executed_plan, make_df, rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_near_duplicates(data) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in data]
    edges = [
        (a, b)
        for a, b in combinations(range(len(data)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return [
        (
            data[i][0],
            fingerprints[i],
            min(data[j][0] for j in component if data[j][0] is not None),
        )
        for component in components(range(len(data)), edges)
        for i in component
    ]


def make_clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int
) -> list[int]:
    centres = [rng.getrandbits(64) for _ in range(num_clusters)] * cluster_size
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_exact_dedup_handles_edge_case_documents(spark):
    data = [
        *make_edge_case_documents(),
        (50, "o n e"),
        (51, "on\ne "),
        (52, "One"),
        (53, "o ne"),
        (4, "another"),
    ]
    groups = defaultdict(list)
    for doc_id, text in data:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    expected, expected_deduped = [], []
    for normalized_text, members in groups.items():
        canonical = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(normalized_text.encode()).digest()
        expected += [
            (row[0], canonical[0], len(members), row == canonical, digest)
            for row in members
        ]
        expected_deduped.append((*canonical, None, "earlier", "earlier", "earlier"))

    docs_df = documents(spark, data, ["kept", "Text_Key", "digest"])
    assert_same_rows(rows(exact_dedup.find_exact_duplicates(docs_df)), expected)
    assert_same_rows(
        rows(
            exact_dedup.find_exact_duplicates(
                docs_df, witness=lambda text: text, runs=3, fan_in=2
            )
        ),
        expected,
    )
    assert_same_rows(rows(exact_dedup.drop_exact_duplicates(docs_df)), expected_deduped)
    assert rows(exact_dedup.drop_exact_duplicates(documents(spark, []))) == []


def test_colliding_digests_are_not_merged_at_any_level(spark):
    entries = [(run, b"same", 5, run % 2, (run,), 1) for run in range(8)]
    schema = "run int, digest binary, n_bytes int, witness long, rank struct<doc_id: long>, size long"
    merged_df = exact_dedup.merge_runs(
        make_df(spark, entries, schema).repartition(4), runs=8, fan_in=2
    )
    assert_same_rows(
        rows(merged_df.select("witness", "rank.doc_id", "size")), [(0, 0, 4), (1, 1, 4)]
    )
    plan = executed_plan(merged_df)
    assert (
        plan.count("Exchange hashpartitioning") == 3
        and "HashAggregate" not in plan
        and "Python" not in plan
    )


def test_exact_duplicates_match_sql_spec(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(sql_spec("exact_duplicates"))
        actual_df = queries.exact_duplicates(spark, sample)
        assert actual_df.columns == expected.columns
        assert_same_rows(rows(actual_df), expected.fetchall())


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bk_tree_search_returns_exactly_the_fingerprints_within_radius(
    radius, monkeypatch
):
    monkeypatch.setattr(bk_trees, "_VISITS_PER_STEP", 500)
    fingerprints = np.array(make_clustered_fingerprints(random.Random(1), 4, 60))
    offsets = np.array([0, 1, 90, len(fingerprints)])
    parents = bk_trees.build_trees(fingerprints, offsets)
    tree_ids = np.arange(len(fingerprints)) % 3
    actual = [
        pair
        for hits in bk_trees.search(
            fingerprints, parents, offsets, fingerprints, tree_ids, radius
        )
        for pair in zip(*hits)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    in_radius = zip(*np.nonzero(distances <= radius))
    assert sorted(actual) == [
        (probe, node)
        for probe, node in in_radius
        if node in range(*offsets[tree_ids[probe] :][:2])
    ]

    edges = [
        (parent, distances[node, 90 + parent])
        for node, parent in enumerate(parents[91:], 91)
    ]
    assert len(set(edges)) == len(edges)


@pytest.mark.parametrize(
    ("corpus_size", "tables"), [(1_000, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_bucket_masks_tolerate_any_four_bit_flips(corpus_size, tables):
    masks = simhash.bucket_masks(4, corpus_size)
    rng = random.Random(2)
    assert len(masks) == tables
    for flipped_bits in (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2_000)
    ):
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("corpus_size", "shard_size"), [(1, 2_048), (1, 5), (10**8, 9)]
)
def test_spanning_edges_preserve_connected_components(spark, corpus_size, shard_size):
    fingerprints = make_clustered_fingerprints(
        random.Random(3), 40, 4
    ) + make_clustered_fingerprints(random.Random(4), 1, 150)
    masks = simhash.bucket_masks(4, corpus_size)
    edges = rows(
        simhash.build_spanning_edges(
            make_df(spark, zip(fingerprints), "fingerprint long"), masks, 4, shard_size
        )
    )
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert components(fingerprints, edges) == components(fingerprints, pairs)


@pytest.mark.parametrize(
    ("most_nodes", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_trees_are_broadcast_only_within_node_limit(
    spark, monkeypatch, most_nodes, join
):
    monkeypatch.setattr(simhash, "BROADCAST_NODES", most_nodes)
    fingerprints = make_clustered_fingerprints(random.Random(5), 30, 4)
    edges_df = simhash.build_spanning_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), [0], 4, 20
    )
    assert re.search(rf"{join} \[bucket#\d+L, shard#", executed_plan(edges_df))
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert components(fingerprints, rows(edges_df)) == components(fingerprints, pairs)


def test_large_bucket_already_connected_by_its_shards_is_not_searched_again(spark):
    fingerprints = [
        (1 << first) | (1 << second) for first, second in combinations(range(2, 42), 2)
    ]
    edges_df = simhash.build_spanning_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), [1, 2], 4, 100
    )
    assert_same_rows(
        rows(edges_df), [(node, min(fingerprints)) for node in sorted(fingerprints)[1:]]
    )


def test_near_dedup_handles_edge_case_documents(spark):
    revisions = [prose(7, 900)]
    for step in range(25):
        revisions.append(replace_random_words(revisions[-1], step))
    data = [
        *make_edge_case_documents(),
        *enumerate(revisions, 100),
        (200, prose(2).upper()),
        (201, "a b c d e"),
    ]
    expected = reference_near_duplicates(data)
    assert (
        reference_fingerprint(revisions[0]) ^ reference_fingerprint(revisions[-1])
    ).bit_count() > 4

    docs_df = documents(spark, data, ["fingerprint", "first", "text_key"])
    actual = simhash.find_near_duplicates(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {component_id for *_, component_id in expected}
    )
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_near_duplicates_match_reference_on_sample_corpus(spark, sample):
    expected = reference_near_duplicates(
        [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    )
    actual_df = queries.near_duplicates(spark, sample).drop("kept")
    assert_same_rows(
        rows(actual_df),
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in expected
        ],
    )


def test_exact_dedup_removes_duplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_ROWS", 0)
    docs_df = spark.range(90).select(
        (col("id") % 30).alias("doc_id"), (col("id") % 3).cast("string").alias("text")
    )
    assert_same_rows(
        rows(exact_dedup.drop_exact_duplicates(docs_df)), [(0, "0"), (1, "1"), (2, "2")]
    )
