"""Tick cleaning and trade aggregation. Summaries are mergeable, so skewed symbols are pre-aggregated map-side."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_micros, floor_time
from marketlake.schemas import TICKS

_TRADE_STRUCT = "struct<ts:timestamp_ntz, seq:bigint, price:double>"
# Partial aggregate of a set of trades. Summaries of disjoint sets merge into the summary of their union.
SUMMARY_SCHEMA = f"first_trade {_TRADE_STRUCT}, last_trade {_TRADE_STRUCT}, high double, low double, volume bigint, amount double, trades bigint"


def is_valid_tick() -> Column:
    """Return whether a tick has a positive price and volume."""
    return (F.col("price") > 0) & (F.col("volume") > 0)


def trade_value() -> Column:
    """Return the notional value of a trade (price times volume)."""
    return F.col("price") * F.col("volume")


def get_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return the deduplicated ticks with a positive price and volume. Redelivered ticks are exact duplicates.

    Duplicates are rare, so repartition before deduplicating. Map-side aggregation would otherwise hold a whole input
    split in a hash table while removing almost no rows.
    """
    return (
        ticks.filter(is_valid_tick())
        .select(TICKS.columns)
        .repartition(*TICKS.columns)
        .distinct()
    )


def summarize_trades(
    trades: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate trades into one summary per key, including any `extra_aggs`."""
    trade = F.struct("ts", "seq", "price")
    price = F.col("price")
    initial_columns = {
        "first_trade": trade,
        "last_trade": trade,
        "high": price,
        "low": price,
    }
    summaries = trades.withColumns(
        initial_columns
        | {"amount": trade_value(), "trades": F.lit(1), "order": _trade_sort_key(trade)}
    )
    return summaries.groupBy(*keys).agg(
        *extra_aggs, *_build_merge_aggregates("order", "order")
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge summaries of disjoint sets of trades by key, including any `extra_aggs`."""
    sort_keys = {
        f"{trade_col}_order": _trade_sort_key(F.col(trade_col))
        for trade_col in ("first_trade", "last_trade")
    }
    return (
        summaries.withColumns(sort_keys)
        .groupBy(*keys)
        .agg(*extra_aggs, *_build_merge_aggregates(*sort_keys))
    )


def summarize_by_minute(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate trades into one summary per symbol and minute, labelled with the start of the minute."""
    return summarize_trades(
        trades.withColumn("datetime", floor_time("ts")),
        ["datetime", "symbol"],
        *extra_aggs,
    )


def summaries_to_bars(minute_summaries: DataFrame) -> DataFrame:
    """Convert minute summaries to minute bars, keeping the trade count in `trades`."""
    bars = minute_summaries.withColumns(
        {"open": F.col("first_trade.price"), "close": F.col("last_trade.price")}
    )
    return bars.select(
        "symbol",
        "open",
        "high",
        "low",
        "close",
        "amount",
        "volume",
        "datetime",
        "trades",
    )


def ticks_to_minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and minute that has a valid trade. Trades are ordered by ts, then seq."""
    return summaries_to_bars(summarize_by_minute(get_valid_trades(ticks)))


def _build_merge_aggregates(first_sort_col: str, last_sort_col: str) -> list[Column]:
    """Build the aggregate expressions that merge summaries, given the sort key columns for first and last trades.

    Taking min or max of a struct forces a sort-based aggregation. Selecting each field by a single numeric key keeps
    the aggregation buffers fixed-width, so Spark can use hash aggregation.
    """

    def select_trade(
        trade_col: str, sort_col: str, agg_fn: Callable, agg_by_fn: Callable
    ) -> Column:
        other_fields = (
            agg_by_fn(f"{trade_col}.{field}", sort_col).alias(field)
            for field in ("seq", "price")
        )
        return F.struct(agg_fn(f"{trade_col}.ts").alias("ts"), *other_fields).alias(
            trade_col
        )

    return [
        select_trade("first_trade", first_sort_col, F.min, F.min_by),
        select_trade("last_trade", last_sort_col, F.max, F.max_by),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.sum("trades").alias("trades"),
    ]


def _trade_sort_key(trade: Column) -> Column:
    """Return a 38-digit decimal sort key that orders trades by ts and then seq, for any 64-bit seq."""
    return (
        epoch_micros(trade["ts"]).cast("decimal(19)") * F.lit(Decimal(2**64))
        + trade["seq"]
    )
