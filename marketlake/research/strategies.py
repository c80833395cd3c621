"""Strategy backtesting without look-ahead bias: the daily tradable universe and walk-forward rule performance.

Every window is partitioned by symbol, so partition size is bounded by the number of trading days.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    daily_symbol_window,
    round_to_digits,
    cumulative_window,
)
from marketlake.functions.symbols import in_classes
from marketlake.functions.times import date_array, date_range
from marketlake.operators.asof import asof_join
from marketlake.operators.calendar import on_trading_days
from marketlake.operators.membership import get_snapshot_dates
from marketlake.sources.listings import get_listed_names


def tradable_universe(
    bars: DataFrame,
    symbol_listing: DataFrame,
    holidays: DataFrame,
    min_age: int = 60,
    lookback_bars: int = 20,
) -> DataFrame:
    """Return each trading day's listed stocks and their tradability, using only point-in-time data.

    Each day uses the latest listing snapshot on or before it, so stocks delisted later are included. `age` counts a
    stock's finalized `bars` before the day, and `mean_amount` averages the latest `lookback_bars` of them. `status` is
    "warned" for a name marked ST, "untraded" without a trade that day, "new" below `min_age`, and otherwise "tradable".
    """
    snapshot_dates = date_array(get_snapshot_dates(symbol_listing))
    days = bars.agg(
        date_range(F.array_min(snapshot_dates), F.max("date")).alias("days")
    ).select(F.explode("days").alias("date"))
    days = on_trading_days(days, holidays)
    days = days.withColumn(
        "pulled_on",
        F.array_max(
            F.filter(snapshot_dates, lambda snapshot: snapshot <= F.col("date"))
        ),
    )

    name = F.col("name")
    snapshots = (
        get_listed_names(symbol_listing)
        .filter(F.col("class") == "stock")
        .groupBy("symbol", "pulled_on")
        .agg(
            F.min(F.when(name != "", name)).alias("name"),
            F.bool_or(name.rlike(r"\A\*?ST")).alias("is_warned"),
        )
    )

    symbol_window = daily_symbol_window()
    bar_stats = bars.filter(in_classes(["stock"])).select(
        "symbol",
        "date",
        F.col("date").alias("bar_date"),
        ((F.col("close") > 0) & (F.col("volume") > 0)).alias("is_traded"),
        F.row_number().over(symbol_window).cast("bigint").alias("bars"),
        F.avg("amount")
        .over(symbol_window.rowsBetween(1 - lookback_bars, 0))
        .alias("mean_through"),
        F.avg("amount")
        .over(symbol_window.rowsBetween(-lookback_bars, -1))
        .alias("mean_before"),
    )

    has_bar = F.col("bar_date").eqNullSafe(F.col("date"))
    status = (
        F.when(F.col("is_warned"), "warned")
        .when(~(has_bar & F.col("is_traded")), "untraded")
        .when(F.col("age") < min_age, "new")
        .otherwise("tradable")
    )
    # Small enough to broadcast: one row per trading day.
    daily_listings = snapshots.join(F.broadcast(days), "pulled_on")
    return (
        asof_join(daily_listings, bar_stats)
        .withColumn("age", F.coalesce("bars", F.lit(0)) - has_bar.cast("int"))
        .withColumn(
            "mean_amount",
            F.when(has_bar, F.col("mean_before")).otherwise(F.col("mean_through")),
        )
        .select("date", "symbol", "name", "age", "mean_amount", status.alias("status"))
    )


def walk_forward_backtest(
    prices: DataFrame,
    fast_periods: Sequence[int] = (5, 10, 20),
    slow_periods: Sequence[int] = (30, 60, 120, 250),
    cost_rate: float = 0.001,
) -> DataFrame:
    """Compute each moving-average rule's trades, days held and growth per symbol and year of backward-adjusted `prices`.

    A rule signals while the fast average of the closes is above the slow one, and executes at the next bar's close.
    `cost_rate` is the proportional cost per trade. `chosen` marks the rule that grew most in the symbol's previous year
    with bars, so the chosen rows are out-of-sample results. All rules are evaluated in one pass over each symbol.
    """
    symbol_window = daily_symbol_window()

    def rolling_sum_cents(num_bars: int) -> Column:
        return F.col("total_cents") - F.lag("total_cents", num_bars, 0).over(
            symbol_window
        )

    # Sum whole cents so that equal averages compare as equal, without floating-point error.
    cents = F.rint(F.col("close") * 100).cast("decimal(24, 0)")
    rules = {
        f"signal_{fast}_{slow}": (fast, slow)
        for fast, slow in product(fast_periods, slow_periods)
    }
    signals = {
        signal: (F.col("number") >= max(fast, slow))
        & (F.col(f"sum_{fast}") * slow > F.col(f"sum_{slow}") * fast)
        for signal, (fast, slow) in rules.items()
    }
    holdings = (
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.lag(signal, 2, False).over(symbol_window).alias("held_before"),
            F.lag(signal, 1, False).over(symbol_window).alias("held_after"),
        )
        for signal, (fast, slow) in rules.items()
    )
    is_trade = F.col("held_before") != F.col("held_after")
    growth_factor = F.when(F.col("held_before"), F.col("move")).otherwise(1.0) * F.when(
        is_trade, 1 - cost_rate
    ).otherwise(1.0)
    yearly_results = (
        prices.filter((F.col("close") > 0) & (F.col("volume") > 0))
        .withColumns(
            {
                "number": F.row_number().over(symbol_window),
                "total_cents": F.sum(cents).over(cumulative_window(symbol_window)),
            }
        )
        .withColumns(
            {
                f"sum_{period}": rolling_sum_cents(period)
                for period in {*fast_periods, *slow_periods}
            }
        )
        .withColumns(signals)
        .withColumns(
            {
                "move": F.col("close") / F.lag("close").over(symbol_window),
                "holdings": F.array(*holdings),
            }
        )
        .select("symbol", F.year("date").alias("year"), "move", F.inline("holdings"))
        .groupBy("symbol", "fast", "slow", "year")
        .agg(
            F.count_if(is_trade).alias("trades"),
            F.count_if("held_before").alias("days_held"),
            F.product(growth_factor).alias("growth"),
        )
    )
    rank_window = Window.partitionBy("symbol", "year").orderBy(
        round_to_digits("growth", 9).desc(), "fast", "slow"
    )
    yearly_window = Window.partitionBy("symbol", "fast", "slow").orderBy("year")
    return (
        yearly_results.withColumn("is_best", F.row_number().over(rank_window) == 1)
        .withColumn("chosen", F.lag("is_best", 1, False).over(yearly_window))
        .drop("is_best")
    )
