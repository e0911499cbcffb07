"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, some, when

from orderloom.operators.frames import explode_rows
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes have no row of their own. Edges are redirected to smaller nodes until every component is a star,
    using the alternating algorithm of Kiveris et al. (2014). The edge count never grows, and even a chain of
    n nodes converges in about log(n) iterations.
    """
    endpoint_cols = edges.columns
    directed = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    graph = staged(directed.filter(col("node") != col("root")))
    while not _is_star_forest(graph):
        graph = staged(_small_star(_shortcut_edges(graph)))
    return graph


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("root").alias("lowest"))


def _shortcut_edges(graph: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller (pointer jumping)."""
    next_hops = _min_neighbours(graph).withColumnRenamed("node", "root")
    return join_lookup(graph, next_hops, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = join_lookup(graph, _min_neighbours(graph), "node")
    return edges_with_min.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.select(
        explode_rows(["end", "is_upper"], [(col("node"), True), (col("root"), False)])
    )
    is_unconverged = some("is_upper") & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
