"""Test the generic operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from orderloom.operators import cooccurrence, linear_system
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import keep_first, keep_last
from orderloom.operators.frames import union_all
from orderloom.operators.joins import (
    flag_orphans,
    keep_referenced,
    find_orphans,
    filter_by_batch_keys,
)
from orderloom.operators.ordered import SlicedWindow, add_row_numbers
from orderloom.operators.quantiles import fill_with_median, quantiles
from orderloom.operators.sampling import sample_values
from orderloom.operators.spans import Span, daily_counts
from tests.support import (
    assert_same_rows,
    components,
    executed_plan,
    make_df,
    rows,
    settings,
)


@pytest.fixture
def many_tasks(spark):
    """Spread small inputs over many shuffle partitions to simulate large inputs."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 23,
        },
    ):
        yield


def test_keep_first_and_last_preserve_whole_rows(spark):
    data = [("a", 2, "late"), ("a", 1, None), (None, 5, "x"), (None, None, "y")]
    df = make_df(spark, data, "k string, n int, v string")
    assert_same_rows(
        rows(keep_first(df, ["k"], ["n"])), [("a", 1, None), (None, None, "y")]
    )
    assert_same_rows(
        rows(keep_last(df, ["k"], ["n"])), [("a", 2, "late"), (None, 5, "x")]
    )


def test_null_keys_are_orphans_and_duplicate_parents_do_not_fan_out(spark):
    child = make_df(spark, [("a",), ("a",), ("b",), (None,)], "k string")
    parent = make_df(spark, [("a",), ("a",), (None,)], "k string")
    assert rows(keep_referenced(child, parent, "k")) == [("a",), ("a",)]
    assert_same_rows(rows(find_orphans(child, parent, "k")), [("b",), (None,)])
    flagged = flag_orphans(child, parent, "k", "lost")
    assert_same_rows(
        rows(flagged), [("a", False), ("a", False), ("b", True), (None, True)]
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_batch_is_broadcast_only_within_row_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_ROWS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched = filter_by_batch_keys(
            spark.range(1000), make_df(spark, [(7,), (7,), (-1,)], "id long"), "id"
        )
        assert ("BroadcastHashJoin" in executed_plan(matched)) == broadcast and rows(
            matched
        ) == [(7,)]


def test_quantiles_are_exact(spark, many_tasks):
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.lognormvariate(0, 20) * rng.choice([-1, 1]) for _ in range(1001)
        ],
        "tight": [1 + rng.random() * 1e-9 for _ in range(500)],
        "crowded": [1 + rng.random() * 3e-10 for _ in range(25_000)]
        + [0.5, 1.001, 1.0000001] * 900,
        "ties": [float(rng.randrange(-2, 3)) for _ in range(400)],
        "extremes": [-1e300, -5e-324, 0.0, 5e-324, 1e300],
        None: [7.0],
    }
    ignored_rows = [("ties", None), ("ties", float("nan")), ("nothing", None)]
    df = make_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values] + ignored_rows,
        "k string, x double",
    )
    fractions = {
        "lowest": 0.0,
        "quarter": 0.25,
        "median": 0.5,
        "high": 0.9,
        "highest": 1.0,
    }
    expected = [
        (key, len(xs), *np.quantile(xs, list(fractions.values())).tolist())
        for key, xs in groups.items()
    ]
    assert_same_rows(rows(quantiles(df, "x", fractions, by=["k"])), expected)


@pytest.mark.parametrize(
    ("values", "fill"), [([1.0, 2.0, 3.0, 10.0], 2.5), ([4.0], 4.0), ([], None)]
)
def test_median_fill(spark, values, fill):
    filled = fill_with_median(
        make_df(spark, [(x,) for x in [*values, None]], "x double"), "x"
    )
    assert_same_rows(rows(filled), [(x,) for x in [*values, fill]])


@pytest.mark.parametrize("partition_by", [["k"], []])
def test_sliced_window_carries_group_state_across_slices(
    spark, many_tasks, partition_by
):
    rng = random.Random(2)
    keys = ["hot"] * 20 + [None] * 6 + list("abcdefghijklmnop")
    data = [
        (rng.choice(keys), n, rng.randrange(-5, 9), rng.choice(["x", "y", None]))
        for n in range(600)
    ]
    window = SlicedWindow(order_by=["n"], partition_by=partition_by)
    sliced = window.slice(
        make_df(spark, data, "k string, n int, amount int, tag string")
    )
    assert (
        max(size for _, size in rows(sliced.groupBy(spark_partition_id()).count())) < 60
    )

    # Filtering after slicing leaves some slices empty; running totals must carry across those too.
    filtered = sliced.filter(~col("n").between(200, 400))
    scanned = window.scan(
        filtered, totals={"total": col("amount")}, previous={"before": col("tag")}
    )
    groups = defaultdict(list)
    for key, n, amount, tag in data:
        if not 200 <= n <= 400:
            groups[key if partition_by else "all"].append((n, amount, tag))
    expected = []
    for group in groups.values():
        numbers, amounts, tags = zip(*group)
        expected += zip(numbers, accumulate(amounts), (None, *tags))
    assert_same_rows(rows(scanned.select("n", "total", "before")), expected)


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    data = [(n % 50, None if n % 7 == 0 else n % 3) for n in range(400)] + [
        (None, 1),
        (1, None),
    ]
    numbered = sorted(rows(add_row_numbers(make_df(spark, data, "a int, b int"))))
    assert [row[0] for row in numbered] == list(range(1, len(data) + 1))
    assert Counter(row[1:] for row in numbered) == Counter(data)
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert (
            sorted(
                rows(
                    add_row_numbers(
                        make_df(spark, data[::-1], "a int, b int").repartition(5)
                    )
                )
            )
            == numbered
        )


def test_sampling_is_deterministic_and_without_replacement(spark):
    data = [(f"v{n}",) for n in range(100)] + [(None,)] * 2
    sampled_rows = rows(
        sample_values(make_df(spark, data, "v string"), "v", size=8, seed=1)
    )
    assert [draw for draw, _ in sampled_rows] == list(range(1, 9))
    assert (
        rows(
            sample_values(
                make_df(spark, data[::-1], "v string").repartition(3),
                "v",
                size=8,
                seed=1,
            )
        )
        == sampled_rows
    )
    full_sample = sample_values(make_df(spark, data, "v string"), "v", size=200, seed=2)
    assert Counter(rows(full_sample.select("value"))) == Counter(data)


def test_sampling_is_uniform_over_rows(spark):
    data = (
        [("common",)] * 3000 + [(None,)] * 1000 + [(f"rare{n}",) for n in range(2000)]
    )
    df = make_df(spark, data, "v string")
    samples = union_all(
        sample_values(df, "v", size=300, seed=seed) for seed in range(4)
    )
    sample_counts = Counter(value and value[:4] for _, value in rows(samples))
    assert sample_counts == pytest.approx({"comm": 600, None: 200, "rare": 400}, abs=60)


def test_daily_counts_match_brute_force(spark):
    rng = random.Random(3)
    days = [date(2024, 2, 20) + timedelta(n) for n in range(30)]
    data = [
        (rng.choice(["a", None]), rng.choice(days[:25:3]), rng.choice([*days, None]))
        for _ in range(80)
    ]
    df = make_df(spark, data, "k string, start date, end date")
    counts = daily_counts(
        df, {"open": Span(col("start"), col("end"))}, col("start"), by=["k"]
    )
    last_day = max(start for _, start, _ in data)
    expected = Counter(
        (day, key)
        for key, start, end in data
        for day in days
        if start <= day <= last_day and day < (end or date.max)
    )
    assert_same_rows(
        rows(counts.filter("open > 0")), [(*key, n) for key, n in expected.items()]
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:500]
    star = nodes[500:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        rows(connected_components(make_df(spark, edges + edges[:9], "a int, b int"))),
        expected,
    )


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    """Return small and large baskets with varying degrees of overlap."""
    rng = random.Random(5)
    sizes = [1, 2, 2, 3, 4] * 25 + [5, 6, 9, 9, 14, 20, 30]
    return [sorted(rng.sample(range(40), size)) for size in sizes] + [list(range(60))]


def make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (2, 4), (3, 4), (5, 7), (3, 64)]
)
def test_frequent_pairs_are_exact_for_all_basket_sizes(
    spark, baskets, min_baskets, tile_size
):
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        rows(
            cooccurrence.frequent_pairs(
                make_basket_items_df(spark, baskets), min_baskets, tile_size
            )
        ),
        expected,
    )


@pytest.mark.parametrize("tile_size", [4, 64])
def test_frequent_itemsets_are_exact(spark, baskets, tile_size):
    def mine_itemsets(prefix: list[int], supporting_baskets: list[list[int]]):
        for item in range(prefix[-1] + 1 if prefix else 0, 60):
            remaining = [basket for basket in supporting_baskets if item in basket]
            if len(remaining) >= 4:
                yield [*prefix, item], len(remaining)
                yield from mine_itemsets([*prefix, item], remaining)

    expected = list(mine_itemsets([], baskets))
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(
        rows(
            cooccurrence.frequent_itemsets(
                make_basket_items_df(spark, baskets), 4, tile_size
            )
        ),
        expected,
    )


@pytest.mark.parametrize("tile_size", [4, 64])
def test_neighbour_counts_are_exact(spark, baskets, tile_size):
    cooccurring_items = defaultdict(set)
    for basket in baskets[:-1]:
        for item in basket:
            cooccurring_items[item].update(basket)
    basket_items = cooccurrence.with_basket_size(
        make_basket_items_df(spark, baskets[:-1])
    )
    expected = [(item, len(items) - 1) for item, items in cooccurring_items.items()]
    assert_same_rows(
        rows(cooccurrence.neighbour_counts(basket_items, tile_size)), expected
    )


@pytest.mark.parametrize(("min_baskets", "one_in"), [(3, 3), (2, 2), (1, 4)])
def test_duplicate_large_baskets_preserve_connectivity_and_neighbour_counts(
    spark, min_baskets, one_in
):
    rng = random.Random(min_baskets)
    base_baskets = [rng.sample(range(200), 16) for _ in range(7)]
    baskets = [
        rng.sample(items, rng.choice([16, 16, 13]))
        for items in rng.choices(base_baskets, k=24)
    ]
    baskets += rng.choices(
        [rng.sample(rng.choice([*base_baskets, range(200)]), 3) for _ in range(70)],
        k=170,
    )
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected_edges = [
        pair
        for pair, n in pair_counts.items()
        if n >= min_baskets and n * one_in >= max(map(support.get, pair))
    ]

    actual_edges = rows(
        cooccurrence.build_spanning_edges(
            make_basket_items_df(spark, baskets), min_baskets, one_in, tile_size=4
        )
    )
    assert components(support, actual_edges) == components(support, expected_edges)
    neighbours = cooccurrence.neighbour_counts(
        cooccurrence.with_basket_size(make_basket_items_df(spark, baskets)), 4
    )
    assert dict(rows(neighbours)) == Counter(
        item for pair in pair_counts for item in pair
    )


def test_very_large_baskets_avoid_pair_explosion(spark):
    """Two full-catalog baskets contain ten billion pairs, so the test would hang if they were enumerated."""
    large_baskets = spark.range(200_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    basket_items = large_baskets.union(
        make_df(spark, [(2, 10), (2, 11), (2, 12)], large_baskets.schema)
    )
    pairs = cooccurrence.frequent_pairs(basket_items, 3).select("a", "b", "both")
    assert_same_rows(rows(pairs), [(10, 11, 3), (10, 12, 3), (11, 12, 3)])
    neighbours = cooccurrence.neighbour_counts(
        cooccurrence.with_basket_size(basket_items)
    )
    assert rows(neighbours.groupBy("neighbours").count()) == [(99_999, 100_000)]


@pytest.mark.parametrize(
    ("broadcast_rows", "largest_local"), [(0, 0), (0, 3), (1000, 3), (1000, 100)]
)
def test_coupled_system_matches_dense_solver(
    spark, monkeypatch, broadcast_rows, largest_local
):
    monkeypatch.setattr(linear_system, "LARGEST_LOCAL_GROUP", largest_local)
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(6)
    weights = rng.random((4, 6)) * (rng.random((4, 6)) < 0.6)
    weights[0], weights[1, 2:], weights[:, 5] = 0.5, 0, 0
    diagonal = (weights.T @ weights).sum(axis=1) + 0.1
    target = rng.normal(size=6)
    nodes = make_df(
        spark,
        zip(range(6), diagonal, target),
        "node int, diagonal double, target double",
    )
    edges = [
        (group, node, weight)
        for (group, node), weight in np.ndenumerate(weights)
        if weight
    ]
    solution = linear_system.solve_coupled(
        nodes, make_df(spark, edges, "group int, node int, weight double")
    )
    expected = np.linalg.solve(np.diag(diagonal) - weights.T @ weights, target)
    assert dict(rows(solution)) == pytest.approx(dict(enumerate(expected)), abs=1e-7)
