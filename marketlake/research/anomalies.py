"""Anomaly scoring for bars, to detect outliers that fixed validation rules miss."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import all_of, daily_symbol_window, unbounded_window
from marketlake.operators.ranking import with_row_number
from marketlake.runtime import checkpoint

FEATURES = ("move", "gap", "range", "volume", "mean_price")

# Floor applied before taking logs, so zero and negative values become outliers rather than nulls.
_MIN_VALUE = 1e-4
_MIN_SPREAD = 1e-3
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MAX_INLIER_DEVIATION = 5
_NEIGHBOURING_BARS = 10
_RIDGE = 0.05


def compute_anomaly_scores(history: DataFrame) -> DataFrame:
    """Return each bar's anomaly `score`, most extreme feature (`blame`) and rank by descending score (`position`).

    Features are standardized per symbol using the median and interquartile range. The score is the Mahalanobis
    distance, with the covariance estimated from inlier bars across all symbols. This also detects unusual
    combinations of individually plausible values, such as an opening gap without the usual price move.
    """
    bars = checkpoint(_standardize_features(_extract_features(history)))
    features = [F.col(name) for name in FEATURES]
    whitened = (
        sum(feature * weight for feature, weight in zip(features, row))
        for row in _compute_whitening_matrix(bars).tolist()
    )
    score = F.sqrt(sum(F.pow(component, 2) for component in whitened))
    top_feature = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in FEATURES
        )
    )
    scored = bars.select(
        "symbol", "date", score.alias("score"), top_feature["name"].alias("blame")
    )
    return with_row_number(scored, [F.desc("score"), "symbol", "date"], "position")


def _extract_features(history: DataFrame) -> DataFrame:
    """Compute log-ratio features for each bar, which are comparable across price levels and security sizes."""

    def safe_log(name: str) -> Column:
        return F.ln(F.greatest(name, F.lit(_MIN_VALUE)))

    volume = F.col("log_volume")
    high = safe_log("high")
    low = safe_log("low")
    preclose = safe_log("preclose")
    avg_volume = F.avg(volume).over(
        daily_symbol_window().rowsBetween(-_NEIGHBOURING_BARS, _NEIGHBOURING_BARS)
    )
    return history.withColumn("log_volume", safe_log("volume")).select(
        "symbol",
        "date",
        (safe_log("close") - preclose).alias("move"),
        (safe_log("open") - preclose).alias("gap"),
        (high - low).alias("range"),
        (volume - avg_volume).alias("volume"),
        (safe_log("amount") - volume - (high + low) / 2).alias("mean_price"),
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using its per-symbol median and interquartile range."""
    symbol_window = unbounded_window(daily_symbol_window())
    quartiles = {
        f"{name}_quartiles": F.percentile(name, [0.25, 0.5, 0.75]).over(symbol_window)
        for name in FEATURES
    }

    def z_score(name: str) -> Column:
        q1, median, q3 = (F.get(f"{name}_quartiles", i) for i in range(3))
        return (F.col(name) - median) / F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
        )

    return features.withColumns(quartiles).select(
        "symbol", "date", *(z_score(name).alias(name) for name in FEATURES)
    )


def _compute_whitening_matrix(bars: DataFrame) -> np.ndarray:
    """Compute the matrix that decorrelates the features of inlier bars and scales them to roughly unit variance."""
    features = [F.col(name) for name in FEATURES]
    inliers = bars.filter(
        all_of(F.abs(feature) < _MAX_INLIER_DEVIATION for feature in features)
    )
    moments = inliers.agg(
        *(F.coalesce(F.avg(a * b), F.lit(0.0)) for a in features for b in features)
    ).first()
    covariance = np.reshape(
        tuple(moments), (len(FEATURES), len(FEATURES))
    ) + _RIDGE * np.eye(len(FEATURES))
    return np.linalg.inv(np.linalg.cholesky(covariance))
