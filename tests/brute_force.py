"""In-memory reference implementations of the numerical studies. Each takes a pandas DataFrame of symbol, date, ret."""

from itertools import combinations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view


def correlations(
    returns: pd.DataFrame, min_days: int = 40
) -> list[tuple[str, str, int, float]]:
    """Return the correlations of all non-constant pairs with at least `min_days` days in common, highest first."""
    series = dict(returns.pivot(index="date", columns="symbol", values="ret").items())
    pairs = []
    for a, b in combinations(sorted(series), 2):
        aligned = np.array([series[a], series[b]])
        aligned = aligned[:, ~np.isnan(aligned).any(axis=0)]
        if aligned.shape[1] >= min_days and np.ptp(aligned, axis=1).all():
            pairs.append((a, b, aligned.shape[1], float(np.corrcoef(aligned)[0, 1])))
    return sorted(pairs, key=lambda pair: (-round(pair[3], 9), pair[0], pair[1]))


def peers(returns: pd.DataFrame) -> list[tuple]:
    pairs = correlations(returns)
    directed_pairs = [*pairs, *((b, a, days, corr) for a, b, days, corr in pairs)]
    peers_by_symbol = {}
    for symbol, *peer in sorted(
        directed_pairs, key=lambda pair: (-round(pair[3], 9), pair[1])
    ):
        peers_by_symbol.setdefault(symbol, []).append(peer)
    return [
        (symbol, rank, *peer)
        for symbol, rows in peers_by_symbol.items()
        for rank, peer in enumerate(rows[:5], 1)
    ]


def kruskal(edges: list[tuple]) -> tuple[list[tuple], dict[str, set[str]]]:
    """Run Kruskal's algorithm on the edges in the order given. Return the spanning forest and each node's component."""
    forest_edges, components = [], {}
    for edge in edges:
        a, b = (components.setdefault(node, {node}) for node in edge[:2])
        if a is not b:
            forest_edges.append(edge)
            a |= b
            components.update(dict.fromkeys(b, a))
    return forest_edges, components


def spanning_tree(returns: pd.DataFrame) -> list[tuple]:
    return [(a, b, corr) for a, b, _, corr in kruskal(correlations(returns))[0]]


def clusters(returns: pd.DataFrame) -> list[tuple]:
    edges = [pair for pair in correlations(returns) if pair[3] >= 0.6]
    components = {symbol: {symbol} for symbol in returns.symbol} | kruskal(edges)[1]
    return [
        (symbol, min(nodes), len(nodes), sum(symbol in e for e in edges))
        for symbol, nodes in components.items()
    ]


def pattern_distances(returns: pd.DataFrame) -> dict[str, pd.Series]:
    """Return the distances from each symbol's latest pattern, if any, to all other symbols' patterns, nearest first."""
    patterns = pd.concat(
        {
            symbol: pd.DataFrame(sliding_window_view(rows.ret, 20), rows.date[19:])
            for symbol, rows in returns.sort_values("date").groupby("symbol")
            if len(rows) >= 20
        }
    )
    return {
        symbol: ((patterns.drop(symbol) - patterns.loc[symbol].iloc[-1]) ** 2)
        .sum(axis=1)
        .pow(0.5)
        .sort_values()
        for symbol in patterns.index.unique(0)
    }


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray | None:
    """Return the least-squares intercept and coefficients, or None if the solution is not unique."""
    design = np.column_stack([np.ones(len(features)), features])
    solution, _, rank, _ = np.linalg.lstsq(design, target)
    return solution if rank == design.shape[1] else None


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def assert_pattern_matches(actual: pd.DataFrame, returns: pd.DataFrame) -> float:
    """Assert that the matches are complete and distinct and that their distances are correct.

    Return the fraction of matches within 10% of the exact nearest-neighbour distance at the same rank.
    """
    distances = pattern_distances(returns)
    within_tolerance = []
    assert set(actual.symbol) == {
        symbol for symbol, candidates in distances.items() if len(candidates)
    }
    for symbol, rows in actual.sort_values("position").groupby("symbol"):
        matches = list(zip(rows.match_symbol, rows.match_end))
        expected = distances[symbol]
        assert list(rows.position) == list(range(1, min(5, len(expected)) + 1))
        assert (
            len(set(matches)) == len(matches) and rows.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            rows.distance, expected[matches], rtol=1e-9, atol=1e-12
        )
        within_tolerance += list(
            rows.distance.to_numpy() <= 1.1 * expected.to_numpy()[: len(rows)] + 1e-12
        )
    return np.mean(within_tolerance)


def assert_principal_components(actual: pd.DataFrame, returns: pd.DataFrame) -> None:
    """Assert that the loadings are the three leading eigenvectors of the returns' scatter matrix."""
    wide = returns.pivot(index="date", columns="symbol", values="ret").dropna(
        axis=1, thresh=40
    )
    centred = (wide - wide.mean()).fillna(0).to_numpy()
    scatter = centred.T @ centred
    eigvals = np.linalg.eigvalsh(scatter)[::-1][:3]
    loadings = actual.pivot(index="symbol", columns="component", values="loading")
    eigvecs = loadings.to_numpy()

    assert list(loadings.index) == list(wide.columns) and list(loadings.columns) == [
        1,
        2,
        3,
    ]
    np.testing.assert_allclose(
        actual.groupby("component").variance_share.first(),
        eigvals / scatter.trace(),
        rtol=1e-7,
    )
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(3), atol=1e-6)
    assert (
        np.linalg.norm(scatter @ eigvecs - eigvecs * eigvals, axis=0) <= 1e-4 * eigvals
    ).all()
    assert (eigvecs.sum(axis=0) >= 0).all()
