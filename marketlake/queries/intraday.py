"""Queries for minute bars and ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import intraday, sketches, trade_sequences, trades
from marketlake.queries.inputs import Inputs
from marketlake.schemas import TICKS


def resample_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample minute bars to 5, 15, 30 and 60 minutes, respecting the midday break."""
    return intraday.resample(Inputs(spark, folder).minute_bars())


def adjusted_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-adjust stock and fund minute bars using the daily factors."""
    inputs = Inputs(spark, folder)
    return intraday.forward_adjust(inputs.minute_bars(), inputs.history())


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's typical share of daily volume for every session minute."""
    return intraday.volume_profile(Inputs(spark, folder).minute_bars())


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and largest move from its minute returns."""
    return intraday.realized_volatility(Inputs(spark, folder).minute_bars())


def ticks_to_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valid trades into one-minute bars."""
    return trades.ticks_to_minute_bars(Inputs(spark, folder).read(TICKS))


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trade with the day's running VWAP and the trailing five-minute volume."""
    return trade_sequences.running_vwap(Inputs(spark, folder).read(TICKS))


def tick_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Split each symbol's daily volume into buy and sell volume by the direction of price changes (tick rule)."""
    return trade_sequences.compute_order_flow(Inputs(spark, folder).read(TICKS))


def approx_trade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's median, 90th and 99th percentile trade value."""
    return sketches.estimate_trade_value_quantiles(_read_valid_trades(spark, folder))


def heavy_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Find the price levels that account for at least 2 percent of a symbol's trades."""
    return sketches.find_frequent_price_levels(_read_valid_trades(spark, folder))


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per date, and use the sketches to estimate active symbol and minute counts per day and overall."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    store.replace(
        sketches.ACTIVITY_SKETCHES, sketches.build_activity_sketches(inputs.read(TICKS))
    )
    sketches_df = store.read(sketches.ACTIVITY_SKETCHES)
    daily_df = (
        sketches.estimate_daily_activity(sketches_df)
        .select(F.col("date").cast("string").alias("period"), "*")
        .drop("date")
    )
    return daily_df.unionByName(
        sketches.estimate_activity_between(sketches_df).withColumn(
            "period", F.lit("all")
        )
    )


def _read_valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades.get_valid_trades(Inputs(spark, folder).read(TICKS))
