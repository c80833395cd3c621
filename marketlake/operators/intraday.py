"""Transformations of deduplicated one-minute bars. Windows over bars are bounded to one symbol and day."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import cumulative_window, unbounded_window
from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes
from marketlake.functions.times import (
    AFTERNOON,
    MORNING,
    timestamp_at_minute,
    in_session,
    minute_of_day,
    session_minutes,
)
from marketlake.operators.bars import bar_rollup_aggs
from marketlake.schemas import MINUTE_BARS, PRICE_COLUMNS


def filter_session_bars(bars: DataFrame) -> DataFrame:
    """Keep bars that start within a trading session, adding `date` and `minute_of_day`."""
    bars_with_time = bars.withColumns(
        {"date": F.to_date("datetime"), "minute_of_day": minute_of_day("datetime")}
    )
    return bars_with_time.filter(in_session("minute_of_day"))


def resample(bars: DataFrame, widths: Sequence[int] = (5, 15, 30, 60)) -> DataFrame:
    """Resample session bars to each width in minutes. Buckets align to session starts, so none spans the midday break."""
    minute = F.col("minute_of_day")
    session_offset = minute - F.when(minute < AFTERNOON.start, MORNING.start).otherwise(
        AFTERNOON.start
    )

    def bucket_start(width: Column | int) -> Column:
        return minute - session_offset % width

    # Pre-aggregate to the greatest common divisor of the widths to reduce the row count before the explode.
    base_bars = (
        filter_session_bars(bars)
        .groupBy("symbol", "date", bucket_start(gcd(*widths)).alias("minute_of_day"))
        .agg(*bar_rollup_aggs("datetime"), F.count("*").alias("bars"))
    )
    return (
        base_bars.withColumn("width", F.explode(F.lit(list(widths))))
        .groupBy(
            "symbol",
            "width",
            timestamp_at_minute("date", bucket_start(F.col("width"))).alias("datetime"),
        )
        .agg(*bar_rollup_aggs("minute_of_day"), F.sum("bars").alias("bars"))
    )


def forward_adjust(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Multiply stock and fund minute prices by `qfq_factor`: the as-of daily factor divided by the symbol's latest.

    A missing factor defaults to 1, and a latest factor of 0 yields nulls. The as-of lookup runs at daily granularity.
    """
    dated_bars = bars.filter(in_classes(ADJUSTED_CLASSES)).withColumn(
        "date", F.to_date("datetime")
    )
    asof_window = Window.partitionBy("symbol").orderBy(
        "date", F.asc_nulls_last("hfq_factor")
    )
    asof_factor, latest_factor = (
        F.coalesce(F.last("hfq_factor", ignorenulls=True).over(frame), F.lit(1.0))
        for frame in (cumulative_window(asof_window), unbounded_window(asof_window))
    )
    daily_factors = (
        dated_bars.select("symbol", "date")
        .distinct()
        .unionByName(
            factors.select("symbol", "date", "hfq_factor"), allowMissingColumns=True
        )
        .withColumn("qfq_factor", F.try_divide(asof_factor, latest_factor))
        .filter(F.isnull("hfq_factor"))
    )
    return (
        dated_bars.join(daily_factors, ["symbol", "date"])
        .withColumns(
            {price: F.col(price) * F.col("qfq_factor") for price in PRICE_COLUMNS}
        )
        .select(*MINUTE_BARS.columns, "qfq_factor")
    )


def volume_profile(bars: DataFrame) -> DataFrame:
    """Compute the mean and cumulative share of daily volume per symbol and session minute."""
    day_window = Window.partitionBy("symbol", "date").orderBy("datetime")
    share = F.col("volume") / F.sum("volume").over(unbounded_window(day_window))
    is_first_bar = F.row_number().over(day_window) == 1
    minute_totals = (
        filter_session_bars(bars.filter(F.col("volume") > 0))
        .withColumns({"share": share, "opens_day": is_first_bar})
        .groupBy("symbol", "minute_of_day")
        .agg(F.sum("share").alias("share"), F.count_if("opens_day").alias("days"))
    )
    shares_by_minute = F.map_from_entries(
        F.collect_list(F.struct("minute_of_day", "share"))
    )
    mean_share = F.coalesce(
        F.try_element_at("shares", "minute_of_day"), F.lit(0.0)
    ) / F.col("days")
    running_window = cumulative_window(
        Window.partitionBy("symbol").orderBy("minute_of_day")
    )
    return (
        minute_totals.groupBy("symbol")
        .agg(F.sum("days").alias("days"), shares_by_minute.alias("shares"))
        .withColumn("minute_of_day", F.explode(session_minutes()))
        .select("symbol", "minute_of_day", "days", mean_share.alias("mean_share"))
        .withColumn("cumulative_share", F.sum("mean_share").over(running_window))
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility, downside volatility and the largest absolute log return per symbol and date."""
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol", "date").orderBy("datetime")
    )
    log_return = F.col("move")
    downside_return = F.least(log_return, F.lit(0.0))
    return (
        bars.filter(F.col("close") > 0)
        .withColumn("date", F.to_date("datetime"))
        .withColumn("move", F.ln(F.col("close") / previous_close))
        .filter(log_return.isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.sqrt(F.sum(downside_return * downside_return)).alias("downside"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )
