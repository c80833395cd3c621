"""Running metrics over each symbol's intraday trades, ordered by ts and then seq.

Trades are heavily skewed by symbol, so each symbol's day is split into time *slices* that spread across tasks. Metrics
are computed within each slice and then combined with the partial aggregates of the preceding slices.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import earlier, cumulative_window
from marketlake.functions.times import floor_time
from marketlake.operators.ranking import range_partition_and_sort
from marketlake.operators.trades import trade_value, get_valid_trades

_DAY_KEYS = ["symbol", "date"]
_SLICE_KEYS = [*_DAY_KEYS, "_range"]
# Longer slices replicate fewer trades; shorter ones spread a skewed symbol over more tasks.
_SPANS_PER_SLICE = 4


def running_vwap(ticks: DataFrame, recent_seconds: int = 300) -> DataFrame:
    """Return each valid trade with its cumulative daily volume, running VWAP and rolling volume over `recent_seconds`.

    The `recent_volume` window is inclusive at both ends, so it covers all trades with the same ts. Each slice is four
    lookback windows long and also receives a copy of the volumes from the window that precedes it.
    """
    trades = get_valid_trades(ticks)
    measures = {"volume": F.col("volume"), "amount": trade_value()}

    # Seed each minute with one row holding the cumulative totals of the day's preceding minutes.
    preceding_window = earlier(_cross_slice_window())
    opening_totals = (
        trades.withColumn("date", F.to_date("ts"))
        .withColumn("_range", floor_time("ts"))
        .groupBy(_SLICE_KEYS)
        .agg(
            *(
                F.sum(F.sum(value)).over(preceding_window).alias(f"opening_{name}")
                for name, value in measures.items()
            )
        )
        .withColumnRenamed("_range", "ts")
        .drop("date")
    )
    sliced_trades = _partition_with_overlap(
        trades.unionByName(opening_totals, allowMissingColumns=True), recent_seconds
    )

    # Spark recomputes a sliding frame for every row, so take the rolling sum as the difference of two cumulative sums.
    slice_window_sql = f"PARTITION BY {', '.join(_SLICE_KEYS)} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING"
    cumulative_volume = F.expr(f"sum(volume) OVER ({slice_window_sql} AND CURRENT ROW)")
    expired_volume = F.expr(
        f"sum(volume) OVER ({slice_window_sql} AND INTERVAL '{recent_seconds}.000001' SECOND PRECEDING)"
    )
    minute_window = cumulative_window(
        Window.partitionBy(*_SLICE_KEYS, "minute").orderBy("ts", "seq")
    )
    day_volume, day_amount = (F.sum(name).over(minute_window) for name in measures)
    return (
        sliced_trades.withColumn(
            "recent_volume", cumulative_volume - F.zeroifnull(expired_volume)
        )
        .filter(F.col("ts") >= F.col("_range"))
        .withColumn("minute", floor_time("ts"))
        .withColumns(
            {
                name: F.coalesce(value, f"opening_{name}")
                for name, value in measures.items()
            }
        )
        .withColumns(
            {"day_volume": day_volume, "vwap": F.try_divide(day_amount, day_volume)}
        )
        .filter(F.isnotnull("seq"))
        .select("seq", "symbol", "ts", "price", "day_volume", "vwap", "recent_volume")
    )


def compute_order_flow(ticks: DataFrame, large_volume: int = 5000) -> DataFrame:
    """Split each symbol's daily volume into buy, sell and unclassified using the tick rule (Lee and Ready, 1991).

    An uptick is a buy and a downtick is a sell; a trade at an unchanged price inherits the previous side.
    """
    sliced_trades = range_partition_and_sort(
        get_valid_trades(ticks).withColumn("date", F.to_date("ts")),
        [*_DAY_KEYS, "ts", "seq"],
    )
    return _aggregate_daily_flows(_aggregate_slice_flows(sliced_trades, large_volume))


def _partition_with_overlap(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Repartition rows into whole-minute slices starting at `_range`, and add a `date` column.

    Trades in the last `lookback_seconds` of a slice are replicated to the next slice with null seq and price.
    """
    slice_minutes = max(lookback_seconds * _SPANS_PER_SLICE // 60, 1)
    ts = F.col("ts")
    start = F.col("_range")
    end = F.col("_range") + timedelta(minutes=slice_minutes)
    in_overlap = F.isnotnull("volume") & (
        ts + timedelta(seconds=lookback_seconds) >= end
    )
    # Each task sorts its rows twice, by slice and by minute, so halve the usual partition size.
    num_partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_range", floor_time("ts", slice_minutes))
        .withColumn(
            "_range",
            F.explode(
                F.when(in_overlap, F.array(start, end)).otherwise(F.array(start))
            ),
        )
        .withColumns(
            {name: F.when(ts >= start, F.col(name)) for name in ("seq", "price")}
        )
        .repartition(num_partitions, "symbol", "_range")
        .withColumn("date", F.to_date("ts"))
    )


def _aggregate_slice_flows(sliced_trades: DataFrame, large_volume: int) -> DataFrame:
    """Aggregate each slice's volume by side. Volume before its first price change is left unclassified in `lead_volume`."""
    slice_window = Window.partitionBy(_SLICE_KEYS).orderBy("ts", "seq")
    volume, side = F.col("volume"), F.col("side")
    derived_columns = {
        "large": F.when(volume >= large_volume, volume).otherwise(0),
        "number": F.row_number().over(slice_window),
        "own_side": _trade_side(F.col("price"), F.lag("price").over(slice_window)),
    }
    return (
        sliced_trades.withColumns(derived_columns)
        .withColumn(
            "side",
            F.last("own_side", ignorenulls=True).over(cumulative_window(slice_window)),
        )
        .groupBy(_SLICE_KEYS)
        .agg(
            F.count("*").alias("trades"),
            F.min_by("price", "number").alias("first_price"),
            F.max_by("price", "number").alias("last_price"),
            F.max_by(side, "number").alias("last_side"),
            _sum_where(side == 1, "volume").alias("bought"),
            _sum_where(side == -1, "volume").alias("sold"),
            F.sum(F.coalesce(side, F.lit(0)) * F.col("large")).alias("large_net"),
            _sum_where(side.isNull(), "volume").alias("lead_volume"),
            _sum_where(side.isNull(), "large").alias("lead_large"),
        )
    )


def _aggregate_daily_flows(slice_flows: DataFrame) -> DataFrame:
    """Roll up slices by day, using the preceding slices to classify trades before each slice's first price change."""
    entry_side = _trade_side(
        F.col("first_price"), F.lag("last_price").over(_cross_slice_window())
    )
    previous_side = F.last(
        F.coalesce("last_side", "entry_side"), ignorenulls=True
    ).over(earlier(_cross_slice_window()))
    lead_side = F.col("lead_side")
    return (
        slice_flows.withColumn("entry_side", entry_side)
        .withColumn("lead_side", F.coalesce("entry_side", previous_side, F.lit(0)))
        .groupBy(_DAY_KEYS)
        .agg(
            F.sum("trades").alias("trades"),
            (F.sum("bought") + _sum_where(lead_side == 1, "lead_volume")).alias(
                "buy_volume"
            ),
            (F.sum("sold") + _sum_where(lead_side == -1, "lead_volume")).alias(
                "sell_volume"
            ),
            _sum_where(lead_side == 0, "lead_volume").alias("unsided_volume"),
            F.sum(F.col("large_net") + lead_side * F.col("lead_large")).alias(
                "large_net_volume"
            ),
        )
    )


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_DAY_KEYS).orderBy("_range")


def _trade_side(price: Column, previous_price: Column) -> Column:
    return F.when(price > previous_price, 1).when(price < previous_price, -1)


def _sum_where(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))
