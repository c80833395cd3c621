"""Streaming jobs that each process all available data in a landed table and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.derived import read_derived_history, refresh_derived
from marketlake.queries.inputs import Inputs
from marketlake.schemas import ARCHIVES, CORPORATE_ACTIONS, DAILY_BARS, TICKS
from marketlake.streaming import daily, ticks


def stream_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archives into the daily table and return it with the streamed bars flagged."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS)
    daily.follow_archives(store, inputs.stream(ARCHIVES)).awaitTermination()
    bars = store.read(DAILY_BARS).join(
        store.read(daily.BAR_DELIVERIES), ["symbol", "date"], "left"
    )
    return bars.select(*DAILY_BARS.columns, F.isnotnull("path").alias("appended"))


def stream_factor_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Stream corporate actions into a store that has none and return the restated previous closes and factors."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS)
    refresh_derived(store)
    daily.follow_actions(store, inputs.stream(CORPORATE_ACTIONS)).awaitTermination()
    return read_derived_history(store).select(
        "symbol", "date", "preclose", "hfq_factor"
    )


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the tick stream into one-minute bars and return them."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    ticks.follow_minute_bars(store, inputs.stream(TICKS)).awaitTermination()
    return ticks.live_minute_bars(store)


def stream_quote_board(spark: SparkSession, folder: str) -> DataFrame:
    """Process the tick stream and return a quote board with each symbol's latest price and daily totals."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    ticks.follow_quote_board(store, inputs.stream(TICKS)).awaitTermination()
    return ticks.quote_board(store)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Process the tick stream and return alerts for trades that deviate at least 3% from the previous close."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    ticks.follow_price_alerts(
        store, inputs.stream(TICKS), inputs.daily_bars()
    ).awaitTermination()
    return ticks.price_alerts(store)


def stream_trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the tick stream by symbol and return trading bursts separated by gaps of over one minute."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    ticks.follow_trading_bursts(store, inputs.stream(TICKS)).awaitTermination()
    return ticks.trading_bursts(store)


def stream_sector_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the tick stream by sector over ten-minute sliding windows and return the totals."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    ticks.follow_sector_flows(
        store, inputs.stream(TICKS), inputs.sector_members()
    ).awaitTermination()
    return store.read(ticks.SECTOR_FLOWS)
