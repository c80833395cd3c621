"""Trade summaries: approximate distinct counts, approximate value quantiles and frequent price levels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import floor_time
from marketlake.operators.bars import filter_date_range
from marketlake.operators.trades import is_valid_tick, trade_value
from marketlake.schemas import Table

ACTIVITY_SKETCHES = Table(
    "activity_sketches",
    "date date, symbols binary, symbol_minutes binary",
    key=("date",),
    time="date",
)

_SKETCH_COLUMNS = ("symbols", "symbol_minutes")
# 2^14 registers give a standard error of 0.8 percent and use at most 16 kB per sketch.
_REGISTER_BITS = 14


def build_activity_sketches(ticks: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of traded symbols and symbol-minutes. Duplicate ticks have no effect."""
    return (
        ticks.filter(is_valid_tick())
        .withColumn("minute", floor_time("ts"))
        .groupBy(F.to_date("ts").alias("date"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "minute"), _REGISTER_BITS).alias(
                "symbol_minutes"
            ),
        )
    )


def estimate_daily_activity(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct symbol and symbol-minute counts for each date."""
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )


def estimate_activity_between(
    sketches: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row of estimated distinct symbol and symbol-minute counts over an inclusive date range."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return filter_date_range(sketches, start, end).agg(*estimates)


def estimate_trade_value_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate trade value percentiles per symbol, with a relative rank error of at most `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.approx_percentile(trade_value(), probabilities, round(1 / rank_error))
    return (
        trades.groupBy("symbol")
        .agg(F.count("*").alias("trades"), estimates.alias("estimates"))
        .select(
            "symbol", "trades", F.posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "symbol",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "trades",
            "estimate",
        )
    )


def find_frequent_price_levels(trades: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the price levels that account for at least `min_share` of a symbol's trades.

    Prices are multiples of the tick size, so an exact count with map-side partial aggregation shuffles no more data
    than a frequent-items sketch would.
    """
    price_counts = trades.groupBy("symbol", "price").agg(F.count("*").alias("estimate"))
    symbol_totals = price_counts.groupBy("symbol").agg(
        F.sum("estimate").alias("symbol_trades")
    )
    return price_counts.join(symbol_totals, "symbol").filter(
        F.col("estimate") / F.col("symbol_trades") >= min_share
    )
