"""Spanning forests and connected components of an edge table with node IDs in columns `a` and `b`.

Both use Boruvka-style graph contraction: every node selects its minimum edge, and the resulting trees become the
nodes of the next iteration. The number of iterations is logarithmic, and each uses only aggregations and joins, so
high-degree nodes are not a problem.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    checkpoint_to_parquet,
)


def spanning_forest(edges: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the edges of the minimum spanning forest. `order` must sort all edges, ascending, without ties."""
    # Put the `order` columns first so that the edge struct also serves as the sort key.
    edge = F.struct(*order, *(name for name in edges.columns if name not in order))
    live_edges, edge_count = checkpoint_with_count(
        edges.filter(F.col("a") != F.col("b")).select(edge.alias("edge"), "a", "b")
    )
    forest_parts = [live_edges.select("edge").limit(0)]
    while edge_count:
        min_edges, roots = _pick_best_edges(live_edges)
        forest_parts.append(min_edges.select("edge").distinct())
        # Use Parquet: a plain checkpoint keeps its size estimate, which repeated joins inflate until planning takes minutes.
        live_edges = checkpoint_to_parquet(_contract_edges(live_edges, roots), "edges")
        edge_count = live_edges.count()
    return reduce(DataFrame.union, forest_parts).select("edge.*").select(edges.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with the smallest node ID in its `component`."""
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.lit(0).alias("edge"),
    )
    live_edges, edge_count = checkpoint_with_count(
        normalized_edges.filter(F.col("a") != F.col("b"))
    )
    labels = (
        live_edges.select(F.explode(F.array("a", "b")).alias("node"))
        .distinct()
        .withColumn("component", F.col("node"))
    )
    while edge_count:
        # A node points to its smallest neighbour only if that neighbour has a lower ID, so no cycle can form.
        roots = resolve_roots(
            live_edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        labels = _replace_by_parent(labels, "component", roots)
        live_edges, edge_count = checkpoint_with_count(
            _contract_edges(live_edges, roots)
        )
    return labels.select("node", "component")


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Replace each node's `parent` with its root by pointer jumping, which doubles the distance per iteration."""
    pointers, pointer_count = checkpoint_with_count(pointers.select("node", "parent"))
    if not pointer_count:
        return pointers
    for _ in range(pointer_count.bit_length() + 1):
        updated = _replace_by_parent(
            pointers.withColumn("before", F.col("parent")), "parent", pointers
        )
        updated, metrics = checkpoint_with_metrics(
            updated, moves=F.count_if(F.col("parent") != F.col("before"))
        )
        if not metrics.moves:
            return pointers
        pointers = updated.drop("before")
    raise ValueError("the pointers form a cycle")


def local_spanning_forest(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spanning forest's edge indexes and each node's root, given edges in priority order.

    Nodes are numbered from 0. This NumPy version of the algorithm lets a task prune its edges before the shuffle.
    """
    node_ids = np.arange(num_nodes)
    roots = node_ids
    live_edges = np.arange(len(left))
    in_forest = np.zeros(len(left), bool)
    while len(
        live_edges := live_edges[roots[left[live_edges]] != roots[right[live_edges]]]
    ):
        min_edges = np.full(num_nodes, len(left))
        np.minimum.at(min_edges, roots[left[live_edges]], live_edges)
        np.minimum.at(min_edges, roots[right[live_edges]], live_edges)
        active_roots = np.flatnonzero(min_edges < len(left))
        selected = min_edges[active_roots]
        in_forest[selected] = True
        parents = node_ids.copy()
        parents[active_roots] = np.where(
            roots[left[selected]] == active_roots,
            roots[right[selected]],
            roots[left[selected]],
        )
        parents = np.where(
            parents[parents] == node_ids, np.minimum(node_ids, parents), parents
        )
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        roots = parents[roots]
    return np.flatnonzero(in_forest), roots


def _pick_best_edges(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's minimum edge and its root in the forest formed by those edges."""
    directed_edges = (
        live.select("edge", "a", "b")
        .union(live.select("edge", "b", "a"))
        .toDF("edge", "node", "parent")
    )
    min_edges = directed_edges.groupBy("node").agg(
        F.min("edge").alias("edge"), F.min_by("parent", "edge").alias("parent")
    )
    selected = checkpoint(min_edges)
    # Each tree has one pair of nodes that point to each other. Break the cycle by making the smaller one the root.
    pointers = _replace_by_parent(
        selected.withColumn("grandparent", F.col("parent")), "grandparent", selected
    )
    parent = F.when(
        F.col("grandparent") == F.col("node"), F.least("node", "parent")
    ).otherwise(F.col("parent"))
    return selected, resolve_roots(pointers.withColumn("parent", parent))


def _contract_edges(live: DataFrame, roots: DataFrame) -> DataFrame:
    """Contract each tree to its root, keeping the minimum edge between each pair of trees."""
    return (
        _replace_by_parent(_replace_by_parent(live, "a", roots), "b", roots)
        .filter(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min("edge").alias("edge"))
    )


def _replace_by_parent(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    parents = pointers.select("node", "parent").toDF(column, "_parent")
    return (
        rows.join(parents, column, "left")
        .withColumn(column, F.coalesce("_parent", column))
        .drop("_parent")
    )
