"""Tests that the solver's result is independent of partitioning and that links are not reshuffled every iteration."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from orderloom.operators import joins, linear_system
from tests.support import make_df, rows
from tests.task_sizes import TaskMetrics, labelled, measure

NODES, GROUPS, GROUP_SIZE = 60, 5_000, 4


def make_linear_system() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a system with many small groups, one skewed group with nearly all nodes, and one isolated node."""
    rng = np.random.default_rng(3)
    weights = np.zeros((GROUPS, NODES))
    for group_weights in weights:
        group_weights[rng.choice(NODES - 1, GROUP_SIZE, replace=False)] = rng.random(
            GROUP_SIZE
        )
    weights[1, :-1] = 0.5
    return (
        weights,
        3 * (weights.T @ weights).sum(axis=1) + 1000,
        1000 * rng.normal(size=NODES),
    )


def solve(spark: SparkSession, _: Path) -> dict:
    joins.BROADCAST_ROWS = linear_system.LARGEST_LOCAL_GROUP = 10
    linear_system._MAX_LINKS_PER_TASK = 8_000
    weights, diagonal, target = make_linear_system()
    nodes = make_df(
        spark,
        zip([None, *range(1, NODES)], diagonal, target),
        "node int, diagonal double, target double",
    )
    links = [
        (group or None, node or None, weight)
        for (group, node), weight in np.ndenumerate(weights)
        if weight
    ]
    with labelled(spark, "solve"):
        return dict(
            rows(
                linear_system.solve_coupled(
                    nodes, make_df(spark, links, "group int, node int, weight double")
                )
            )
        )


@pytest.fixture(scope="module")
def measured(tmp_path_factory) -> TaskMetrics:
    return measure(
        solve, tmp_path_factory.mktemp("solver"), {"spark.sql.shuffle.partitions": "2"}
    )


def test_matches_dense_solver_with_multiple_blocks_null_keys_and_skewed_group(measured):
    weights, diagonal, target = make_linear_system()
    expected = np.linalg.solve(np.diag(diagonal) - weights.T @ weights, target)
    assert measured.result == pytest.approx(
        {node or None: value for node, value in enumerate(expected)}, abs=1e-7
    )


def test_links_are_not_shuffled_every_iteration(measured):
    assert 0 < measured.shuffled["solve"] < 4 * GROUPS * GROUP_SIZE
