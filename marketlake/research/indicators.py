"""Indicators over each symbol's daily series. They reuse the input history's existing partitioning by symbol.

A series has one row per date, so every window and group is bounded by the number of dates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    daily_symbol_window,
    cumulative_window,
    unbounded_window,
)
from marketlake.operators.actions import is_distribution
from marketlake.operators.asof import asof_join
from marketlake.research.panels import compute_adjusted_closes


def rolling_indicators(history: DataFrame) -> DataFrame:
    """Compute 5/20/60-bar moving averages, 20-bar Bollinger Bands (two standard deviations) and the 250-bar high."""
    window = daily_symbol_window()

    def trailing_window(num_bars: int) -> WindowSpec:
        return window.rowsBetween(1 - num_bars, Window.currentRow)

    def aggregate_full_window(aggregate: Column, num_bars: int) -> Column:
        return F.when(
            F.row_number().over(window) >= num_bars,
            aggregate.over(trailing_window(num_bars)),
        )

    # Spark rescans a sliding frame for every row, so long frames are composed from lagged short ones.
    def build_lags(column: str, frame_size: int, total_bars: int) -> list[Column]:
        return [
            F.lag(column, offset).over(window)
            for offset in range(0, total_bars, frame_size)
        ]

    short_frames = {
        "ma5": aggregate_full_window(F.avg("adj_close"), 5),
        "ma20": aggregate_full_window(F.avg("adj_close"), 20),
        "band": aggregate_full_window(F.stddev_samp("adj_close"), 20) * 2,
        "high25": F.max("adj_close").over(trailing_window(25)),
    }
    return (
        compute_adjusted_closes(history)
        .withColumns(short_frames)
        .select(
            "symbol",
            "date",
            "adj_close",
            "ma5",
            "ma20",
            (sum(build_lags("ma20", 20, 60)) / 3).alias("ma60"),
            (F.col("ma20") + F.col("band")).alias("band_upper"),
            (F.col("ma20") - F.col("band")).alias("band_lower"),
            F.greatest(*build_lags("high25", 25, 250)).alias("high250"),
        )
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, its peak, trough and recovery dates, and the symbol's total growth."""
    price, day = F.col("adj_close"), F.col("date")
    drawdown = F.struct((price / F.col("peak") - 1).alias("change"), "date", "peak")
    peak_price = F.col("worst.peak")
    trough_date = F.col("worst.date")

    def find_first_date(condition: Column) -> Column:
        return F.min(F.when((F.col("worst.change") < 0) & condition, day))

    return (
        compute_adjusted_closes(history)
        .withColumn("peak", F.max(price).over(cumulative_window(daily_symbol_window())))
        .withColumn(
            "worst", F.min(drawdown).over(unbounded_window(daily_symbol_window()))
        )
        .groupBy("symbol")
        .agg(
            F.max(F.abs("worst.change")).alias("max_drawdown"),
            find_first_date(price == peak_price).alias("peak_date"),
            find_first_date(day == trough_date).alias("trough_date"),
            find_first_date((day > trough_date) & (price >= peak_price)).alias(
                "recovery_date"
            ),
            (F.max_by(price, day) / F.min_by(price, day)).alias("growth"),
        )
    )


def dividend_yield(
    bars: DataFrame, actions: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute each final bar's cash dividends over the trailing `lookback_days`, and their yield on its close.

    The trailing sum changes only when a payment enters or leaves the window, so it is computed only on those dates.
    """
    payment_event = F.struct("date", (F.col("c1") / 10).alias("cash"))
    expiry_event = F.struct(
        F.date_add("date", lookback_days).alias("date"), F.lit(None).alias("cash")
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - lookback_days, Window.currentRow)
    )
    trailing_dividends = (
        actions.filter(is_distribution() & (F.col("c1") > 0))
        .select("symbol", F.inline(F.array(payment_event, expiry_event)))
        .groupBy("symbol", "date")
        .agg(F.count("cash").alias("payments"), F.sum("cash").alias("cash_per_share"))
        .withColumns(
            {name: F.sum(name).over(window) for name in ("payments", "cash_per_share")}
        )
    )
    return (
        asof_join(bars.select("symbol", "date", "close"), trailing_dividends)
        .fillna({"payments": 0, "cash_per_share": 0.0})
        .withColumn(
            "dividend_yield",
            F.when(F.col("close") > 0, F.col("cash_per_share") / F.col("close")),
        )
        .drop("close")
    )


def limit_streaks(history: DataFrame, limit_pct: float = 9.9) -> DataFrame:
    """Find streaks of consecutive limit-up or limit-down bars, with the change on the bar after each streak."""
    change = F.col("change_pct")
    derived_cols = {
        "direction": F.when(change >= limit_pct, "up").when(
            change <= -limit_pct, "down"
        ),
        "number": F.row_number().over(daily_symbol_window()),
        "next_change": F.lead(change).over(daily_symbol_window()),
    }
    # Gaps and islands: the difference between the overall and per-direction row numbers is constant within a streak.
    streak_id = F.col("number") - F.row_number().over(
        Window.partitionBy("symbol", "direction").orderBy("date")
    )
    return (
        history.withColumns(derived_cols)
        .filter(F.isnotnull("direction"))
        .withColumn("streak", streak_id)
        .groupBy("symbol", "direction", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.max_by("next_change", "date").alias("next_change_pct"),
        )
        .select(
            "symbol", "start_date", "end_date", "direction", "bars", "next_change_pct"
        )
    )


def macd_rsi(history: DataFrame) -> DataFrame:
    """Compute MACD (12, 26, 9) and Wilder's 14-bar RSI, smoothed from each symbol's first bar without truncation."""

    @F.arrow_udf(
        "array<struct<ema12 double, ema26 double, dea double, gain double, loss double>>"
    )
    def compute_emas(closes: pa.Array) -> pa.Array:
        prices = closes.flatten().to_numpy()
        lengths = closes.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        fast, slow = (
            _smooth_exponentially(prices, weight, starts, lengths)
            for weight in (2 / 13, 2 / 27)
        )
        signal = _smooth_exponentially(fast - slow, 2 / 10, starts, lengths)
        deltas = np.diff(prices, prepend=0)
        deltas[starts] = 0
        gain, loss = (
            _smooth_exponentially(np.maximum(delta, 0), 1 / 14, starts + 1, lengths - 1)
            for delta in (deltas, -deltas)
        )
        values = pa.StructArray.from_arrays(
            [fast, slow, signal, gain, loss], ["ema12", "ema26", "dea", "gain", "loss"]
        )
        return pa.ListArray.from_arrays(
            np.append(starts, len(prices)).astype(np.int32), values
        )

    return (
        _collect_symbol_arrays(compute_adjusted_closes(history), "adj_close")
        .withColumn("averages", compute_emas("adj_close"))
        .select("symbol", F.inline(F.arrays_zip("date", "averages")))
        .select("symbol", "date", "averages.*")
        .withColumn("dif", F.col("ema12") - F.col("ema26"))
        .withColumn(
            "rsi14", F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss"))
        )
        .select("symbol", "date", "ema12", "ema26", "dif", "dea", "rsi14")
    )


def estimate_holder_cost(history: DataFrame) -> DataFrame:
    """Estimate holders' average cost basis, assuming each day's turnover replaces that fraction of prior holdings."""

    @F.arrow_udf("array<double>")
    def compute_cost_basis(closes: pa.Array, turnovers: pa.Array) -> pa.Array:
        lengths = closes.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        values = _smooth_exponentially(
            closes.flatten().to_numpy(),
            turnovers.flatten().to_numpy().clip(0, 1),
            starts,
            lengths,
        )
        return pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        )

    return (
        _collect_symbol_arrays(
            compute_adjusted_closes(history), "adj_close", "turnover"
        )
        .withColumn("cost", compute_cost_basis("adj_close", "turnover"))
        .select("symbol", F.inline(F.arrays_zip("date", "adj_close", "cost")))
        .select(
            "symbol",
            "date",
            "cost",
            (F.col("adj_close") / F.col("cost")).alias("price_to_cost"),
        )
    )


def _collect_symbol_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with `date` and `columns` collected into arrays sorted by date."""
    series = df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", *columns))).alias("series")
    )
    return series.select(
        "symbol", *(F.col("series")[name].alias(name) for name in ("date", *columns))
    )


def _smooth_exponentially(
    values: np.ndarray,
    weights: float | np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Exponentially smooth each series, seeded with its first value and using `weights` as the smoothing factors.

    Window functions cannot express this recurrence. The series are concatenated in `values`, and each iteration
    advances all of them by one bar.
    """
    smoothed = values.copy()
    weights = np.broadcast_to(weights, values.shape)
    for step in range(1, lengths.max(initial=0)):
        indices = starts[lengths > step] + step
        smoothed[indices] = (
            weights[indices] * values[indices]
            + (1 - weights[indices]) * smoothed[indices - 1]
        )
    return smoothed
