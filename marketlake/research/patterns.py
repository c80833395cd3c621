"""Approximate nearest-neighbour search over sliding windows (patterns) of all stocks' returns.

Each pattern is assigned to a cell by its nearest random direction (spherical locality-sensitive hashing). A stock's
latest pattern is the query, and is compared by exact distance with every pattern in its nearest cells. The number of
cells grows with the square root of the number of stocks, which balances indexing cost against search cost. Smaller
cells spread the true neighbours over more cells, so the probe count grows with the square root of the cell count.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import top_n_per_group
from marketlake.research.panels import collect_return_series
from marketlake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Oversized cells are split across tasks, never truncated.
_PATTERNS_PER_TASK = 100_000
_ASKERS_PER_TASK = 5_000
_MAX_DISTANCES_PER_BATCH = 4_000_000


def find_similar_patterns(
    returns: DataFrame,
    length: int = 20,
    num_matches: int = 5,
    probes: int = 16,
    seed: int = 0,
) -> DataFrame:
    """For each stock, find the patterns of other stocks nearest to its latest `length` returns, with their distances.

    `probes` is the minimum number of cells searched per stock; raising it improves recall. A stock whose cells hold
    too few patterns falls back to an exhaustive search, so it always gets `num_matches` results if that many exist.
    """
    series, num_stocks = checkpoint_with_count(
        collect_return_series(returns).filter(F.size("rets") >= length)
    )
    # The directions are shipped to every task. Even for 100 million stocks they take only 6 MB.
    num_cells = max(ceil(sqrt(probes * num_stocks)), 1)
    probes = max(probes, ceil(sqrt(num_cells)))
    directions = np.random.default_rng(seed).normal(size=(length, num_cells))
    directions /= np.linalg.norm(directions, axis=0)

    @F.arrow_udf("array<int>")
    def assign_cells(rets: pa.Array) -> pa.Array:
        cell_ids = [
            _find_nearest_direction(sliding_window_view(row.values, length), directions)
            for row in rets
        ]
        return pa.array(cell_ids, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def find_nearest_cells(patterns: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(patterns, length),
            ceil(len(patterns) * num_cells / _MAX_DISTANCES_PER_BATCH),
        )
        nearest = [
            np.argsort(-batch @ directions, axis=1, kind="stable")[:, :probes].copy()
            for batch in batches
        ]
        return pa.array(list(np.concatenate(nearest)), pa.list_(pa.int32()))

    latest = F.slice("rets", -length, length)
    indexed = checkpoint(
        series.withColumns(
            {
                "latest": latest,
                "cells": assign_cells("rets"),
                "probed": find_nearest_cells(latest),
            }
        )
    )
    is_last_match = F.col("position") == num_matches
    matches, metrics = checkpoint_with_metrics(
        _search_probed_cells(indexed, indexed, length, num_matches),
        stocks=F.count_if(is_last_match),
    )
    if metrics.stocks == num_stocks:
        return matches
    fully_matched = matches.filter(is_last_match).select("symbol")
    fallback_queries = indexed.join(fully_matched, "symbol", "left_anti").withColumn(
        "probed", _index_sequence(F.lit(num_cells))
    )
    return matches.join(fully_matched, "symbol", "left_semi").unionByName(
        _search_probed_cells(indexed, fallback_queries, length, num_matches)
    )


def _search_probed_cells(
    indexed: DataFrame, queries: DataFrame, length: int, num_matches: int
) -> DataFrame:
    """Find each query's nearest patterns in its `probed` cells. Oversized cells are salted into a grid of tasks."""

    def match_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distances = _find_nearest_patterns(
            query_table, candidate_table, length, num_matches
        )
        return pa.table(
            {
                "symbol": query_table["symbol"].take(query_idx),
                "match_symbol": candidate_table["match_symbol"].take(candidate_idx),
                "match_end": candidate_table["match_end"].take(candidate_idx),
                "distance": distances,
            }
        )

    def count_tasks_per_cell(
        df: DataFrame, cells_col: str, output_col: str, rows_per_task: int
    ) -> DataFrame:
        exploded = df.select(F.explode(cells_col).alias("cell"))
        return exploded.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_task).alias(output_col)
        )

    # Small enough to broadcast: at most one row per cell.
    grid = F.broadcast(
        count_tasks_per_cell(indexed, "cells", "grid_columns", _PATTERNS_PER_TASK).join(
            count_tasks_per_cell(queries, "probed", "grid_rows", _ASKERS_PER_TASK),
            "cell",
        )
    )
    task_keys = ["cell", "grid_row", "grid_column"]
    salted_queries = (
        queries.select(
            "symbol",
            F.col("latest").alias("pattern"),
            F.explode("probed").alias("cell"),
        )
        .join(grid, "cell")
        .withColumn("grid_row", F.pmod(F.xxhash64("symbol"), "grid_rows"))
        .withColumn("grid_column", F.explode(_index_sequence(F.col("grid_columns"))))
        .select(*task_keys, "symbol", "pattern")
    )
    salted_candidates = (
        indexed.select(
            "symbol", "days", "rets", F.posexplode("cells").alias("start", "cell")
        )
        .select(
            F.col("symbol").alias("match_symbol"),
            F.date_from_unix_date(F.get("days", F.col("start") + (length - 1))).alias(
                "match_end"
            ),
            F.slice("rets", F.col("start") + 1, length).alias("pattern"),
            "cell",
        )
        .join(grid, "cell")
        .withColumn("grid_row", F.explode(_index_sequence(F.col("grid_rows"))))
        .withColumn(
            "grid_column",
            F.pmod(F.xxhash64("match_symbol", "match_end"), "grid_columns"),
        )
        .select(*task_keys, "match_symbol", "match_end", "pattern")
    )
    schema = "symbol string, match_symbol string, match_end date, distance double"
    task_matches = (
        salted_queries.groupBy(task_keys)
        .cogroup(salted_candidates.groupBy(task_keys))
        .applyInArrow(match_group, schema)
    )
    top_matches = top_n_per_group(
        task_matches,
        ["symbol"],
        ["distance", "match_symbol", "match_end"],
        num_matches,
        "position",
    )
    return top_matches.select(
        "symbol", "position", "match_symbol", "match_end", "distance"
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _find_nearest_direction(patterns: np.ndarray, directions: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        patterns, ceil(len(patterns) * directions.shape[1] / _MAX_DISTANCES_PER_BATCH)
    )
    return np.concatenate(
        [(batch.copy() @ directions).argmax(axis=1) for batch in batches]
    )


def _find_nearest_patterns(
    query_table: pa.Table, candidate_table: pa.Table, length: int, num_matches: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, candidate indices, distances) for each query's nearest patterns from other symbols."""
    queries, candidates = (
        _to_matrix(table["pattern"].combine_chunks(), length)
        for table in (query_table, candidate_table)
    )
    if not (len(queries) and len(candidates)):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    symbols = pa.concat_arrays(
        [*query_table["symbol"].chunks, *candidate_table["match_symbol"].chunks]
    ).dictionary_encode()
    query_symbol_ids, candidate_symbol_ids = np.split(
        symbols.indices.to_numpy(), [len(queries)]
    )
    half_squared_norms = (candidates**2).sum(axis=1) / 2
    k = min(num_matches, len(candidates))
    batch_size = max(_MAX_DISTANCES_PER_BATCH // len(candidates), 1)
    top_k_indices = []
    for start in range(0, len(queries), batch_size):
        distance_scores = (
            half_squared_norms - queries[start : start + batch_size] @ candidates.T
        )
        distance_scores[
            query_symbol_ids[start : start + batch_size, None] == candidate_symbol_ids
        ] = np.inf
        top_k_indices.append(distance_scores.argpartition(k - 1, axis=1)[:, :k].ravel())
    query_idx = np.arange(len(queries)).repeat(k)
    candidate_idx = np.concatenate(top_k_indices)
    is_other_symbol = query_symbol_ids[query_idx] != candidate_symbol_ids[candidate_idx]
    query_idx = query_idx[is_other_symbol]
    candidate_idx = candidate_idx[is_other_symbol]
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(queries[query_idx] - candidates[candidate_idx], axis=1),
    )


def _to_matrix(patterns: pa.ListArray, length: int) -> np.ndarray:
    return patterns.flatten().to_numpy().reshape(-1, length)
