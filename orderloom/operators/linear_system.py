"""Distributed solver for large sparse linear systems whose unknowns are coupled through shared groups.

Unknowns are hash-partitioned into blocks and groups into shards, each stored as one row of bounded-size arrays.
Both are cached with their partitioning, so an iteration shuffles only packed numeric arrays, never links or IDs:
each unknown's value is sent once to every shard that uses it, and each of those shards returns one partial sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from orderloom.operators.frames import empty_frame, sum_by, union_all
from orderloom.operators.joins import join_lookup, broadcast_if_small
from orderloom.sources.scratch import checkpoint, checkpoint_with_metrics

# Groups up to this size are summed locally in one task. Larger (skewed) groups stay distributed across tasks,
# at the cost of an aggregation and a join per iteration.
LARGEST_LOCAL_GROUP = 10_000
_MIN_LINKS_PER_TASK = 20_000
_MAX_LINKS_PER_TASK = 2_000_000

# A link's ``member`` is the index of its unknown in the values that the shard receives from blocks via ``routes``.
_SHARD_SCHEMA = (
    "shard int, group array<int>, member array<int>, weight array<double>, "
    "routes array<struct<block: int, start: int, slots: array<int>>>"
)

# ``correction`` is the Jacobi-preconditioned residual: an unknown's residual divided by its pivot, the diagonal
# entry of the full matrix. Matrix-vector products (``image``, ``direction_image``) are also divided by the pivot.
_STATE_COLUMNS = ("correction", "solution", "direction", "direction_image")


class _Matrix(NamedTuple):
    """Distributed representation of the system matrix.

    ``blocks`` and ``shards`` each have ``parts`` partitions. ``giants`` is the number of skewed groups,
    and ``spread`` holds their links.
    """

    parts: int
    blocks: DataFrame
    shards: DataFrame
    spread: DataFrame | None
    giants: int


def solve_coupled(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve ``(D - L'L) x = target`` with the conjugate gradient method and return ``(node, solution)``.

    ``nodes`` has the columns ``node``, ``diagonal`` (D) and ``target``. ``links`` has ``group``,
    ``node`` and ``weight`` (L). Both are read several times. The matrix must be positive definite. It is never
    materialized: a matrix-vector product sums each group and scatters the sum to its members, so an
    iteration is linear in the number of links, regardless of group size.

    Iteration stops when the largest preconditioned residual has shrunk by the factor ``tolerance``. Both inner
    products of an iteration are computed in the pass that checkpoints it, following Chronopoulos
    and Gear (1989).
    """
    row_count = max(links.count(), nodes.count())
    parallelism = min(
        links.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_LINKS_PER_TASK,
    )
    parts = max(parallelism, row_count // _MAX_LINKS_PER_TASK + 1)
    equations, initial_metrics = checkpoint_with_metrics(
        _build_equations(nodes, links, parts), worst=F.max(F.abs("correction"))
    )
    if not initial_metrics["worst"]:
        return equations.select("node", lit(0.0).alias("solution"))

    node_index = equations.select("node", "block", "slot")
    skewed_links = None
    skewed_groups = (
        links.groupBy("group").count().filter(col("count") > LARGEST_LOCAL_GROUP)
    )
    skewed_groups, skew_metrics = checkpoint_with_metrics(
        skewed_groups, giants=count("*")
    )
    if num_skewed_groups := skew_metrics["giants"]:
        skewed_groups = broadcast_if_small(skewed_groups, num_skewed_groups)
        skewed_links = checkpoint(
            join_lookup(
                join_lookup(links, skewed_groups, "group", "left_semi"),
                node_index,
                "node",
            ).drop("node")
        )
        links = join_lookup(links, skewed_groups, "group", "left_anti")

    zeros = array_repeat(lit(0.0), size("correction"))
    state = _pack_blocks(equations, "correction").withColumns(
        dict.fromkeys(_STATE_COLUMNS[1:], zeros)
    )
    with (
        _cached(_build_shards(join_lookup(links, node_index, "node"), parts)) as shards,
        _cached(_build_blocks(equations, shards, parts)) as blocks,
    ):
        state = _iterate(
            _Matrix(parts, blocks, shards, skewed_links, num_skewed_groups),
            state,
            tolerance * initial_metrics["worst"],
            max_iterations,
        )
    solutions = state.select("block", posexplode("solution").alias("slot", "solution"))
    return node_index.join(solutions, ["block", "slot"]).select("node", "solution")


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` so that joins can reuse its partitioning and avoid a shuffle. Unpersist on exit."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def _hash_partition_id(key: str, parts: int) -> Column:
    return pmod(xxhash64(key), lit(parts)).cast("int")


def _build_equations(nodes: DataFrame, links: DataFrame, parts: int) -> DataFrame:
    """Return each unknown's ``block``, ``slot``, ``diagonal``, ``pivot`` and initial ``correction`` (at x = 0)."""
    node_terms = nodes.selectExpr("node", "diagonal", "diagonal AS pivot", "target")
    return (
        sum_by(
            union_all(
                [node_terms, links.selectExpr("node", "-weight * weight AS pivot")]
            ),
            ["node"],
        )
        .dropna(subset=["diagonal", "target"])
        .withColumns(
            {
                "correction": col("target") / col("pivot"),
                "block": _hash_partition_id("node", parts),
            }
        )
        .withColumn(
            "slot", row_number().over(Window.partitionBy("block").orderBy("node")) - 1
        )
    )


def _pack_blocks(equations: DataFrame, *columns: str) -> DataFrame:
    """Return one row per block, with each column collected into an array ordered by slot."""
    rows = sort_array(
        collect_list(
            struct("slot", *(col(name).cast("double").alias(name) for name in columns))
        )
    )
    return (
        equations.groupBy("block")
        .agg(rows.alias("rows"))
        .select("block", *(f"rows.{name}" for name in columns))
    )


def _build_shards(links: DataFrame, parts: int) -> DataFrame:
    """Return one row per shard, containing all links of its groups."""

    def pack_shard(shard_links: pa.Table) -> pa.Table:
        addresses = (
            shard_links["block"].to_numpy().astype(np.int64) << 32
            | shard_links["slot"].to_numpy()
        )
        addresses, member_indices = np.unique(addresses, return_inverse=True)
        block_ids, offsets = (
            values.astype(np.int32)
            for values in np.unique(addresses >> 32, return_index=True)
        )
        slots = pa.array(np.split(addresses.astype(np.int32), offsets[1:]))
        arrays = {
            "group": shard_links["group"].combine_chunks(),
            "member": pa.array(member_indices, pa.int32()),
            "weight": shard_links["weight"].combine_chunks(),
            "routes": pa.StructArray.from_arrays(
                [block_ids, offsets, slots], ["block", "start", "slots"]
            ),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        return pa.table({"shard": shard_links["shard"][:1], **list_columns})

    group_index = dense_rank().over(Window.partitionBy("shard").orderBy("group"))
    return (
        links.dropna(subset="weight")
        .withColumn("shard", _hash_partition_id("group", parts))
        .repartition(parts, "shard")
        .select(
            "shard",
            group_index.alias("group"),
            "block",
            "slot",
            col("weight").cast("double"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, _SHARD_SCHEMA)
        .repartition(parts, "shard")
        .sortWithinPartitions("shard")
    )


def _build_blocks(equations: DataFrame, shards: DataFrame, parts: int) -> DataFrame:
    """Return one row per block, with its diagonal entries and the ``routes`` to the shards that use its unknowns."""
    routes = shards.select("shard", inline("routes")).groupBy("block")
    routes = routes.agg(
        sort_array(collect_list(struct("shard", "slots"))).alias("routes")
    )
    blocks = _pack_blocks(equations, "diagonal", "pivot").join(
        routes.hint("merge"), "block", "left"
    )
    blocks = blocks.withColumn("routes", coalesce("routes", F.array()))
    return blocks.repartition(parts, "block").sortWithinPartitions("block")


def _iterate(
    matrix: _Matrix, state: DataFrame, abs_tolerance: float, max_iterations: int
) -> DataFrame:
    block_metrics = {
        "worst": greatest(array_max("correction"), -array_min("correction")),
        "size": _dot("correction", "correction"),
        "curvature": _dot("image", "correction"),
    }
    metric_exprs = {
        "worst": F.max("worst"),
        "size": F.sum("size"),
        "curvature": F.sum("curvature"),
    }
    previous_norm_sq, alpha = float("inf"), 1.0
    for _ in range(max_iterations):
        state, metrics = checkpoint_with_metrics(
            _with_matrix_product(matrix, state)
            .withColumns(block_metrics)
            .drop("pivot"),
            **metric_exprs,
        )
        if metrics["worst"] <= abs_tolerance:
            return state
        beta = metrics["size"] / previous_norm_sq
        alpha = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / alpha
        )
        previous_norm_sq = metrics["size"]
        state = _advance(state, beta, alpha)
    raise ArithmeticError(f"the system did not converge in {max_iterations} steps")


def _dot(left: str, right: str) -> Column:
    """Return the pivot-weighted inner product of two array columns within a block."""
    products = (
        f"transform(pivot, (weight, slot) -> weight * {left}[slot] * {right}[slot])"
    )
    return expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def _apply_numpy(func: Callable[..., np.ndarray], *arrays: Column | str) -> Column:
    """Apply ``func`` to each row's arrays in an Arrow UDF, returning an ``array<double>`` column."""

    def apply_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)
        ]
        return pa.array(results, pa.list_(pa.float64()))

    return arrow_udf(apply_batch, "array<double>")(*arrays)


def _shard_contributions(matrix: _Matrix, state: DataFrame) -> DataFrame:
    """Return each shard's partial sums of ``L'L * correction``, as one ``reply`` per block it references."""

    def compute_partial_sums(
        values: np.ndarray, group: np.ndarray, member: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            member, weight * np.bincount(group, weight * values[member])[group]
        )

    message = "struct(route.shard, transform(route.slots, slot -> correction[slot]) AS values)"
    reply = "struct(route.block, struct(shard, slice(pulls, route.start + 1, size(route.slots)) AS pulls) AS reply)"
    return (
        state.select("block", "correction")
        .repartition(matrix.parts, "block")
        .join(matrix.blocks.hint("merge"), "block")
        .selectExpr("block", f"inline(transform(routes, route -> {message}))")
        .repartition(matrix.parts, "shard")
        .groupBy("shard")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(block, values))).values) AS values"
            )
        )
        .join(matrix.shards.hint("merge"), "shard")
        .select(
            "shard",
            "routes",
            _apply_numpy(
                compute_partial_sums, "values", "group", "member", "weight"
            ).alias("pulls"),
        )
        .selectExpr(f"inline(transform(routes, route -> {reply}))")
    )


def _skewed_group_contributions(matrix: _Matrix, state: DataFrame) -> DataFrame:
    """Return the total contribution of all skewed groups to ``L'L * correction`` for each of their members."""
    if not matrix.giants:
        return empty_frame(
            state.sparkSession, "block int, giant struct<slot: int, pull: double>"
        )
    values = state.select("block", posexplode("correction").alias("slot", "value"))
    group_sums = join_lookup(matrix.spread, values.hint("merge"), ["block", "slot"])
    group_sums = group_sums.groupBy("group").agg(expr("sum(weight * value) AS value"))
    members = join_lookup(
        matrix.spread, broadcast_if_small(group_sums, matrix.giants), "group"
    )
    contributions = (
        members.groupBy("block", "slot")
        .agg(expr("sum(weight * value) AS pull"))
        .dropna()
    )
    return contributions.selectExpr("block", "struct(slot, pull) AS giant")


def _with_matrix_product(matrix: _Matrix, state: DataFrame) -> DataFrame:
    """Add ``pivot`` and ``image``, the preconditioned product of the matrix and ``correction``.

    Each block's state row is unioned with its contributions so that they share one shuffle.
    """

    def compute_product(*arrays: np.ndarray) -> np.ndarray:
        correction, diagonal, pivot, slots, contributions = arrays
        return (
            diagonal * correction - np.bincount(slots, contributions, len(pivot))
        ) / pivot

    slots = expr("concat(flatten(routes.slots), giants.slot)")
    contributions = expr("concat(flatten(replies.pulls), giants.pull)")
    return (
        union_all(
            [
                state,
                _shard_contributions(matrix, state),
                _skewed_group_contributions(matrix, state),
            ]
        )
        .repartition(matrix.parts, "block")
        .groupBy("block")
        .agg(
            *(expr(f"any_value({name}, true) AS {name}") for name in _STATE_COLUMNS),
            expr("sort_array(collect_list(reply)) AS replies"),
            expr("collect_list(giant) AS giants"),
        )
        .join(matrix.blocks.hint("merge"), "block")
        .withColumn(
            "image",
            _apply_numpy(
                compute_product, "correction", "diagonal", "pivot", slots, contributions
            ),
        )
        .select("block", *_STATE_COLUMNS, "pivot", "image")
    )


def _advance(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    def add_scaled(vector: str, factor: float, other: str) -> Column:
        return zip_with(vector, other, lambda x, y: x + factor * y)

    direction_updates = {
        "direction": add_scaled("correction", beta, "direction"),
        "direction_image": add_scaled("image", beta, "direction_image"),
    }
    step_updates = {
        "correction": add_scaled("correction", -alpha, "direction_image"),
        "solution": add_scaled("solution", alpha, "direction"),
    }
    return (
        state.withColumns(direction_updates)
        .withColumns(step_updates)
        .select("block", *_STATE_COLUMNS)
    )
