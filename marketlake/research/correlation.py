"""Exact correlation analysis across all stocks, without materializing every pair.

Symbols are hashed into blocks, and each pair of blocks is one tile of the correlation matrix. A task computes its
tile with matrix products and emits only the candidate results: each stock's top peers, or a spanning forest. Returns
are streamed in date chunks (the `stretch` column) and accumulated into running moments, and pairs are processed in
batches. Memory per task is therefore independent of history length, and the number of shuffled rows grows with
stocks times blocks rather than stocks squared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graph import (
    connected_components,
    local_spanning_forest,
    spanning_forest,
)
from marketlake.operators.ranking import top_n_per_group
from marketlake.research.panels import collect_return_series
from marketlake.runtime import checkpoint, checkpoint_with_count, spread

# Every series is shuffled once per block, so blocks are large. At 64 bytes per pair, a full tile's moments take 86 MB.
BLOCK_SYMBOLS = 1158

_MIN_BLOCKS = 4
_CHUNK_DAYS = 256
# Sentinel chunk ID that sorts before all date chunks. Its rows list the symbols and contain no returns.
_SYMBOL_LIST_SENTINEL = -(2**31)
_MAX_CELLS_PER_BATCH = 250_000
_MAX_PAIRS_PER_BATCH = 50_000
# Below this ratio of variance to mean square, one-pass sums lose precision to cancellation, so the pair is recomputed.
_CANCELLATION_THRESHOLD = 1e-3


@dataclass(frozen=True)
class _Tile:
    """The qualifying pairs of one tile. `a` < `b` are indices into the sorted `symbols`."""

    symbols: pa.Array
    a: np.ndarray
    b: np.ndarray
    days: np.ndarray
    correlation: np.ndarray

    @property
    def weakness(self) -> np.ndarray:
        """Sort key for descending correlation, rounded to nine decimals so summation order does not break ties."""
        return -np.rint(self.correlation * 1e9).astype(np.int64)

    def take(self, indices: np.ndarray) -> Self:
        return replace(
            self,
            **{
                name: getattr(self, name)[indices]
                for name in ("a", "b", "days", "correlation")
            },
        )

    def thinned(self, select_indices: Callable[[Self], np.ndarray]) -> Self:
        """Filter pairs incrementally, applying `select_indices` to each batch plus the pairs selected so far."""
        selected = np.empty(0, np.int64)
        for start in range(0, len(self.a), _MAX_PAIRS_PER_BATCH):
            candidates = np.append(
                selected,
                np.arange(start, min(start + _MAX_PAIRS_PER_BATCH, len(self.a))),
            )
            selected = candidates[select_indices(self.take(candidates))]
        return self.take(selected)


class _CenteredSeries(NamedTuple):
    """Raw `rets`, their `values` centered on the `medians` (0 where missing), and a `present` mask."""

    rets: np.ndarray
    values: np.ndarray
    present: np.ndarray
    medians: np.ndarray


@dataclass
class _Moments:
    """Means and centered sums of squares and cross products for each pair in a tile, over its overlapping `days`.

    All fields except `days` and `products` hold one matrix per side of the pair. Each mean is stored relative to an
    origin, one of the same stock's returns, to preserve precision and give a constant series exactly zero variance.
    """

    days: np.ndarray
    origins: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_no_days(cls, *shape: int) -> Self:
        return cls(np.zeros(shape), *np.zeros((3, 2, *shape)), np.zeros(shape))

    def add(self, later: Self) -> None:
        """Merge in the moments of a disjoint set of days, using the formulas of Chan, Golub and LeVeque (1979)."""
        np.copyto(self.origins, later.origins, where=self.days == 0)
        deltas = (later.origins - self.origins) + (later.means - self.means)
        later_weight = later.days / np.maximum(self.days + later.days, 1)
        weighted_deltas = deltas * (self.days * later_weight)
        self.squares += later.squares + deltas * weighted_deltas
        self.products += later.products + deltas[0] * weighted_deltas[1]
        self.means += deltas * later_weight
        self.days += later.days


def find_correlated_peers(
    returns: DataFrame,
    peers: int = 5,
    min_days: int = 40,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each stock's most correlated peers over their overlapping dates, breaking ties by ascending symbol."""

    def select_top_edges(tile: _Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbol_idx = np.append(tile.a, tile.b)
        peer_idx = np.append(tile.b, tile.a)
        order = np.lexsort((peer_idx, np.tile(tile.weakness, 2), symbol_idx))
        sorted_symbol_idx = symbol_idx[order]
        top_idx = order[
            np.arange(len(order))
            - np.searchsorted(sorted_symbol_idx, sorted_symbol_idx)
            < peers
        ]
        return top_idx % max(len(tile.a), 1), symbol_idx[top_idx], peer_idx[top_idx]

    def find_local_peers(tile: _Tile) -> pa.Table:
        tile = tile.thinned(lambda batch: np.unique(select_top_edges(batch)[0]))
        pair_idx, symbol_idx, peer_idx = select_top_edges(tile)
        return pa.table(
            {
                "symbol": tile.symbols.take(symbol_idx),
                "peer": tile.symbols.take(peer_idx),
                "days": tile.days[pair_idx],
                "correlation": tile.correlation[pair_idx],
                "weakness": tile.weakness[pair_idx],
            }
        )

    schema = (
        "symbol string, peer string, days bigint, correlation double, weakness bigint"
    )
    candidates = _map_tiles(
        _build_blocked_series(returns, block_symbols),
        find_local_peers,
        schema,
        min_days,
    )
    top_peers = top_n_per_group(
        candidates, ["symbol"], ["weakness", "peer"], peers, "position"
    )
    return top_peers.select("symbol", "position", "peer", "days", "correlation")


def find_correlation_clusters(
    returns: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = 40,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster stocks into connected components, linking pairs with a correlation of at least `min_correlation`.

    Returns each stock with its cluster's smallest symbol, the cluster size and its own degree (`links`).
    """

    def find_local_clusters(tile: _Tile) -> pa.Table:
        is_linked = tile.correlation >= min_correlation
        a, b = tile.a[is_linked], tile.b[is_linked]
        _, roots = local_spanning_forest(a, b, len(tile.symbols))
        nodes, degrees = np.unique(np.append(a, b), return_counts=True)
        return pa.table(
            {
                "a": tile.symbols.take(nodes),
                "b": tile.symbols.take(roots[nodes]),
                "links": degrees,
            }
        )

    series = _build_blocked_series(returns, block_symbols)
    root_edges = checkpoint(
        _map_tiles(
            series, find_local_clusters, "a string, b string, links bigint", min_days
        )
    )
    degrees = root_edges.groupBy(F.col("a").alias("symbol")).agg(
        F.sum("links").alias("links")
    )
    stocks = checkpoint(
        series.filter(F.col("stretch") == _SYMBOL_LIST_SENTINEL)
        .select("symbol")
        .join(degrees, "symbol", "left")
        .join(
            connected_components(root_edges).withColumnRenamed("node", "symbol"),
            "symbol",
            "left",
        )
        .withColumns(
            {
                "links": F.coalesce("links", F.lit(0)),
                "component": F.coalesce("component", "symbol"),
            }
        )
    )
    clusters = stocks.groupBy("component").agg(
        F.min("symbol").alias("cluster_symbol"), F.count("*").alias("cluster_size")
    )
    return stocks.join(clusters, "component").select(
        "symbol", "cluster_symbol", "cluster_size", "links"
    )


def build_correlation_spanning_tree(
    returns: DataFrame, min_days: int = 40, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Return the maximum spanning forest of the correlation graph.

    Tiles are pruned independently, since an edge that is redundant within its tile is also redundant globally.
    """

    def select_forest_edges(tile: _Tile) -> np.ndarray:
        order = np.lexsort((tile.b, tile.a, tile.weakness))
        return order[
            local_spanning_forest(tile.a[order], tile.b[order], len(tile.symbols))[0]
        ]

    def build_local_forest(tile: _Tile) -> pa.Table:
        forest = tile.thinned(select_forest_edges)
        return pa.table(
            {
                "a": tile.symbols.take(forest.a),
                "b": tile.symbols.take(forest.b),
                "correlation": forest.correlation,
                "weakness": forest.weakness,
            }
        )

    schema = "a string, b string, correlation double, weakness bigint"
    edges = _map_tiles(
        _build_blocked_series(returns, block_symbols),
        build_local_forest,
        schema,
        min_days,
    )
    tree = spanning_forest(edges, ["weakness", "a", "b"])
    return tree.select(
        F.col("a").alias("symbol_a"), F.col("b").alias("symbol_b"), "correlation"
    )


def _build_blocked_series(returns: DataFrame, block_symbols: int) -> DataFrame:
    """Checkpoint the return series as one row per symbol and chunk, then add the `block` ID and `blocks` count."""
    chunk_id = F.floor(F.unix_date("date") / _CHUNK_DAYS)
    series = checkpoint(
        collect_return_series(returns.withColumn("stretch", chunk_id), "stretch")
    )
    symbol_rows, num_symbols = checkpoint_with_count(
        series.select("symbol")
        .distinct()
        .withColumn("stretch", F.lit(_SYMBOL_LIST_SENTINEL))
    )
    num_blocks = F.lit(max(ceil(num_symbols / block_symbols), _MIN_BLOCKS))
    series = series.dropna(subset="stretch").unionByName(
        symbol_rows, allowMissingColumns=True
    )
    return series.withColumns(
        {"block": F.pmod(F.xxhash64("symbol"), num_blocks), "blocks": num_blocks}
    )


def _map_tiles(
    series: DataFrame,
    reduce_tile: Callable[[_Tile], pa.Table],
    schema: str,
    min_days: int,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _iter_tile_chunks(batches), lambda chunk: chunk["tile"][0].as_py()
        ):
            yield from reduce_tile(_correlate(chunks, min_days)).to_batches()

    return (
        series.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"),
        )
        .transform(spread, "tile")
        .sortWithinPartitions("tile", "stretch")
        .mapInArrow(process_partition, schema)
    )


def _iter_tile_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile and date chunk. The input must be sorted by `tile` and `stretch`."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch["tile"].to_numpy(), batch["stretch"].to_numpy()]
            )
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def _correlate(stretches: Iterator[pa.Table], min_days: int) -> _Tile:
    """Compute Pearson correlations between a tile's two blocks, using pairwise-complete observations."""
    symbol_rows = next(stretches).sort_by("symbol")
    symbols = symbol_rows["symbol"].combine_chunks()
    block = symbol_rows["block"].to_numpy()
    other_block = symbol_rows["other"].to_numpy()
    rows = np.flatnonzero(block <= other_block)
    columns = np.flatnonzero(block >= other_block)

    row_batches = np.array_split(
        rows, max(ceil(len(rows) * len(columns) / _MAX_PAIRS_PER_BATCH), 1)
    )
    batch_moments = [
        _Moments.of_no_days(len(row_batch), len(columns)) for row_batch in row_batches
    ]
    for chunk in stretches:
        rets = _to_return_matrix(chunk, symbols)
        right = _center_on_median(rets[columns])
        for row_batch, moments in zip(row_batches, batch_moments):
            moments.add(_compute_moments(_center_on_median(rets[row_batch]), right))

    def extract_pairs(
        row_batch: np.ndarray, moments: _Moments
    ) -> tuple[np.ndarray, ...]:
        is_valid = (moments.days >= min_days) & (
            (block[0] != other_block[0]) | (row_batch[:, None] < columns)
        )
        is_valid &= (moments.squares > 0).all(axis=0)
        row, column = is_valid.nonzero()
        a, b = row_batch[row], columns[column]
        correlation = moments.products[is_valid] / np.sqrt(
            moments.squares[:, is_valid].prod(axis=0)
        )
        return (
            np.minimum(a, b),
            np.maximum(a, b),
            moments.days[is_valid].astype(np.int64),
            correlation.clip(-1, 1),
        )

    # Pop each batch's moments to free the memory as soon as its pairs are extracted.
    pairs = [
        extract_pairs(row_batch, batch_moments.pop(0)) for row_batch in row_batches
    ]
    return _Tile(symbols, *map(np.concatenate, zip(*pairs)))


def _to_return_matrix(chunk: pa.Table, symbols: pa.Array) -> np.ndarray:
    """Pivot a chunk's returns into a matrix of `symbols` by days, with NaN for missing values."""
    days = chunk["days"].combine_chunks()
    rets = chunk["rets"].combine_chunks()
    symbol_idx = (
        pc.index_in(chunk["symbol"], symbols)
        .to_numpy()
        .repeat(days.value_lengths().to_numpy())
    )
    unique_days, day_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(symbols), len(unique_days)), np.nan)
    matrix[symbol_idx, day_idx] = rets.flatten().to_numpy()
    return matrix


def _compute_moments(left: _CenteredSeries, right: _CenteredSeries) -> _Moments:
    """Compute pairwise moments between every series in `left` and every series in `right`."""
    (_, x, has_x, origin_x), (_, y, has_y, origin_y) = left, right
    days = has_x @ has_y.T
    origins = np.stack(np.broadcast_arrays(origin_x, origin_y.T))
    sums = np.stack([x @ has_y.T, has_x @ y.T])
    raw_squares = np.stack([x**2 @ has_y.T, has_x @ y.T**2])
    means = sums / np.maximum(days, 1)
    squares = raw_squares - sums * means
    products = x @ y.T - sums[0] * means[1]

    unstable_pairs = np.argwhere(
        (squares < _CANCELLATION_THRESHOLD * raw_squares).any(axis=0)
    )
    batch_size = _MAX_CELLS_PER_BATCH // x.shape[1]
    for start in range(0, len(unstable_pairs), batch_size):
        row, column = unstable_pairs[start : start + batch_size].T
        pair_rets = np.stack([left.rets[row], right.rets[column]])
        pair_rets[:, np.isnan(pair_rets).any(axis=0)] = np.nan
        # Shifting by one of its own values makes a constant series exactly zero.
        origins[:, row, column] = np.nanmax(pair_rets, axis=2)
        pair_rets -= origins[:, row, column, None]
        means[:, row, column] = np.nanmean(pair_rets, axis=2)
        pair_rets -= means[:, row, column, None]
        squares[:, row, column] = np.nansum(pair_rets**2, axis=2)
        products[row, column] = np.nansum(pair_rets[0] * pair_rets[1], axis=1)
    return _Moments(days, origins, means, squares, products)


def _center_on_median(rets: np.ndarray) -> _CenteredSeries:
    """Center each series on its median, which keeps the sums small even with outliers."""
    present = ~np.isnan(rets)
    median_idx = present.sum(axis=1, keepdims=True) // 2
    medians = np.nan_to_num(
        np.take_along_axis(np.sort(rets, axis=1), median_idx, axis=1)
    )
    return _CenteredSeries(
        rets, np.where(present, rets - medians, 0), present.astype(np.float64), medians
    )
