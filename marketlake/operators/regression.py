"""Ordinary least squares for any number of groups, using covariances computed with map-side partial aggregation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Regress `target` on `features`, returning the group columns, `rows`, `intercept`, `coefficients` and `r2`.

    The fit is null if there is no unique solution. If the target is constant, only `r2` is null.
    """
    variables = [*features, target]
    num_variables = len(variables)
    upper_indices = np.triu_indices(num_variables)

    def fit_group(means: list[float], covariances: list[float]) -> dict | None:
        covariance = np.zeros((num_variables, num_variables))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        stddevs = np.sqrt(covariance.diagonal()[:-1])
        if not (np.isfinite(covariance).all() and stddevs.all()):
            return None
        correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
            return None
        coefficients = (
            np.linalg.solve(correlation, covariance[-1, :-1] / stddevs) / stddevs
        )
        return {
            "intercept": means[-1] - coefficients @ means[:-1],
            "coefficients": coefficients,
            "r2": (
                coefficients @ covariance[-1, :-1] / covariance[-1, -1]
                if covariance[-1, -1]
                else None
            ),
        }

    @F.arrow_udf("struct<intercept double, coefficients array<double>, r2 double>")
    def fit_batch(means: pa.Array, covariances: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "intercept": pa.float64(),
                "coefficients": pa.list_(pa.float64()),
                "r2": pa.float64(),
            }
        )
        return pa.array(
            list(map(fit_group, means.to_pylist(), covariances.to_pylist())),
            result_type,
        )

    means = F.array(*map(F.avg, variables))
    covariances = F.array(
        *(F.covar_pop(variables[i], variables[j]) for i, j in zip(*upper_indices))
    )
    return (
        df.groupBy(*group_columns)
        .agg(
            F.count("*").alias("rows"),
            means.alias("means"),
            covariances.alias("covariances"),
        )
        .withColumn("fit", fit_batch("means", "covariances"))
        .select(*group_columns, "rows", "fit.*")
    )
