"""Distributed principal component analysis (PCA) of stock returns that scales to any number of stocks.

Let X be the date-by-symbol matrix of centered returns. The eigenvectors of X'X are derived from those of the Gram
matrix XX', which have one entry per date. XX' is never materialized. Each pass multiplies it by a small block of
vectors, with each task computing a partial product for its symbols, and the block Krylov method (Musco and Musco,
2015) converges in a few passes. Only these vectors are collected to the driver, and their length is bounded by the
number of dates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.research.panels import collect_return_series
from marketlake.runtime import checkpoint
from marketlake.schemas import Table

COMPONENT_LOADINGS = Table(
    "component_loadings",
    "symbol string, component int, loading double, variance_share double",
    key=("symbol", "component"),
)

_VECTORS_PER_PASS = 24
_MAX_CELLS_PER_BATCH = 4_000_000
_EPSILON = 1e-12


def compute_principal_components(
    returns: DataFrame,
    n_components: int = 3,
    min_days: int = 40,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Compute each symbol's loadings on the leading components and each component's explained variance ratio.

    Loading vectors are orthonormal and signed to have a non-negative sum. If the rank of the returns is less than
    `n_components`, the remaining components have a `variance_share` of 0. The number of components never exceeds
    the number of symbols.
    """
    mean = F.aggregate("rets", F.lit(0.0), lambda acc, ret: acc + ret) / F.size("rets")
    series = checkpoint(
        collect_return_series(returns)
        .filter(F.size("days") >= min_days)
        .withColumn("mean", mean)
    )
    deviation = F.col("ret") - F.col("mean")
    daily_stats = (
        series.select(
            "mean", F.inline(F.arrays_zip("days", "rets")).alias("day", "ret")
        )
        .groupBy("day")
        .agg(
            F.sum(deviation).alias("total"),
            F.sum(deviation * deviation).alias("squares"),
        )
        .toArrow()
        .sort_by("day")
    )
    days = daily_stats["day"].to_numpy()
    sum_of_squares = daily_stats["squares"].to_numpy().sum()
    eigvals, weights = np.empty(0), np.empty((len(days), 0))
    if sum_of_squares:
        eigvals, eigvecs = _compute_leading_eigenpairs(
            series, days, n_components, tolerance
        )
        weights = (
            eigvecs
            * np.where(daily_stats["total"].to_numpy() @ eigvecs < 0, -1, 1)
            / np.sqrt(eigvals)
        )
    padding_symbols, padding_loadings = _zero_variance_components(
        series, days, weights, n_components
    )
    variance_shares = np.append(
        eigvals / (sum_of_squares or 1), np.zeros(padding_loadings.shape[1])
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, centered in _iter_centered_blocks(batches, days):
            symbol_idx, component_idx = np.indices(
                (len(symbols), len(variance_shares))
            ).reshape(2, -1)
            is_padding_symbol = (
                symbols.to_numpy(zero_copy_only=False)[:, None] == padding_symbols
            )
            yield pa.record_batch(
                {
                    "symbol": symbols.take(symbol_idx),
                    "component": pa.array(component_idx + 1, pa.int32()),
                    "loading": np.hstack(
                        [centered @ weights, is_padding_symbol @ padding_loadings]
                    ).ravel(),
                    "variance_share": variance_shares[component_idx],
                }
            )

    return series.mapInArrow(compute_loadings, COMPONENT_LOADINGS.schema)


def _zero_variance_components(
    series: DataFrame, days: np.ndarray, weights: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subset of symbols and their loadings on the zero-variance components that pad the result.

    All other symbols have zero loadings on these components. Padding is needed only when the computed components
    explain all the variance, so any directions orthogonal to them are valid.
    """
    if weights.shape[1] == n_components or not len(days):
        return np.empty(0, object), np.empty((0, 0))
    subset = series.orderBy("symbol").limit(n_components).toArrow()
    loadings = np.vstack(
        [
            centered @ weights
            for _, centered in _iter_centered_blocks(subset.to_batches(), days)
        ]
    )
    padding_loadings = np.linalg.qr(loadings, mode="complete").Q[:, weights.shape[1] :]
    return subset["symbol"].to_numpy(), padding_loadings * np.where(
        padding_loadings.sum(axis=0) < 0, -1, 1
    )


def _compute_leading_eigenpairs(
    series: DataFrame, days: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenpairs of XX' with positive eigenvalues, expanding the Krylov basis until convergence."""
    basis = products = np.empty((len(days), 0))
    block = _orthonormalize_against(
        np.random.default_rng(0).normal(
            size=(len(days), max(_VECTORS_PER_PASS, count))
        ),
        basis,
    )
    while True:
        product = _multiply_gram_matrix(series, days, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigvals, coeffs = np.linalg.eigh(basis.T @ products)
        leading_idx = np.flatnonzero(eigvals > _EPSILON * eigvals[-1])[::-1][:count]
        eigvals = eigvals[leading_idx]
        coeffs = coeffs[:, leading_idx]
        residuals = np.linalg.norm(products @ coeffs - basis @ coeffs * eigvals, axis=0)
        block = _orthonormalize_against(product, basis)
        # Mapping to symbol space amplifies a residual by at most the square root of the eigenvalue ratio.
        if (
            not block.size
            or (residuals * np.sqrt(eigvals[0] / eigvals) <= tolerance * eigvals).all()
        ):
            return eigvals, basis @ coeffs


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the span of `vectors` after projecting out `basis`."""
    directions, singular_values, _ = np.linalg.svd(
        vectors - basis @ (basis.T @ vectors), full_matrices=False
    )
    new_directions = directions[:, singular_values > _EPSILON * np.linalg.norm(vectors)]
    return np.linalg.qr(new_directions - basis @ (basis.T @ new_directions)).Q


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply XX' by `vectors` in a single pass over `series`."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(vectors.shape)
        for _, centered in _iter_centered_blocks(batches, days):
            product += centered.T @ (centered @ vectors)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = series.mapInArrow(
        compute_partial_product, "cell bigint, value double"
    )
    cells = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return cells.sort_by("cell")["value"].to_numpy().reshape(vectors.shape)


def _iter_centered_blocks(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of symbols with their symbol-by-day matrix of centered returns, filling missing values with 0."""
    symbols_per_block = max(_MAX_CELLS_PER_BATCH // max(len(days), 1), 1)
    for batch in batches:
        for start in range(0, len(batch), symbols_per_block):
            block = batch.slice(start, symbols_per_block)
            symbol_idx = np.arange(len(block)).repeat(block["days"].value_lengths())
            centered = np.zeros((len(block), len(days)))
            day_idx = days.searchsorted(block["days"].flatten())
            centered[symbol_idx, day_idx] = (
                block["rets"].flatten().to_numpy()
                - block["mean"].to_numpy()[symbol_idx]
            )
            yield block["symbol"], centered
