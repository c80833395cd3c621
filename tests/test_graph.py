"""Tests that graph contraction produces the same spanning forests and components as Kruskal's algorithm."""

import re
from random import Random

import pytest

from marketlake.operators import graph
from marketlake.operators.graph import (
    connected_components,
    resolve_roots,
    spanning_forest,
)
from tests import brute_force
from tests.support import assert_rows_equal, make_dataframe, to_tuples

SCHEMA = "a string, b string, weight int"


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    """Return weight-sorted edges: a long chain, a star, a clique with tied weights, an isolated pair and a self-loop."""
    rng = Random(2)
    pairs = [(f"chain{n}", f"chain{n + 1}") for n in range(30)] + [
        ("hub", f"spoke{n}") for n in range(30)
    ]
    pairs += [(f"dense{a}", f"dense{b}") for a in range(10) for b in range(a)] + [
        ("x", "y"),
        ("x", "x"),
    ]
    return sorted(
        ((a, b, rng.randrange(4)) for a, b in pairs),
        key=lambda edge: (edge[2], edge[0], edge[1]),
    )


def test_spanning_forest(spark, edges):
    forest = spanning_forest(
        make_dataframe(spark, SCHEMA, edges[::-1]), ["weight", "a", "b"]
    )

    assert_rows_equal(forest, brute_force.kruskal(edges)[0])


def test_connected_components(spark, edges):
    labels = dict(to_tuples(connected_components(make_dataframe(spark, SCHEMA, edges))))

    components = {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    }
    assert components == brute_force.kruskal(edges)[1]
    assert labels == {node: min(component) for node, component in components.items()}


def test_empty_or_self_loop_only_graph_returns_no_rows(spark):
    assert spanning_forest(
        make_dataframe(spark, SCHEMA, []), ["weight", "a", "b"]
    ).isEmpty()
    assert connected_components(
        make_dataframe(spark, SCHEMA, [("x", "x", 1)])
    ).isEmpty()


def test_resolve_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_roots(
            make_dataframe(
                spark,
                "node string, parent string",
                [("a", "b"), ("b", "c"), ("c", "a")],
            )
        )


def test_spanning_forest_size_estimates_do_not_compound_across_iterations(
    spark, monkeypatch, capsys
):
    original_pick_best_edges = graph._pick_best_edges
    monkeypatch.setattr(
        graph,
        "_pick_best_edges",
        lambda df: df.explain("cost") or original_pick_best_edges(df),
    )
    # Each iteration can only merge adjacent trees pairwise, so 16 nodes need four iterations.
    path_edges = spark.range(1, 16).selectExpr(
        "id - 1 AS a", "id AS b", "id & -id AS weight"
    )

    assert_rows_equal(spanning_forest(path_edges, ["weight", "a"]), path_edges)

    estimates = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert len(estimates) >= 4 and all(
        re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in estimates
    )
