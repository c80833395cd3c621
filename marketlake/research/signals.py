"""Stock selection signals, winsorized and neutralized for size and industry.

A daily cross-section grows with the market, so no step collects one into a single task. Medians use a distributed
sort, and the regression uses moments that are partially aggregated in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import daily_symbol_window
from marketlake.operators.ranking import compute_daily_median
from marketlake.runtime import checkpoint

SIGNALS = ("momentum", "volatility", "turnover")


def compute_neutralized_signals(
    returns: DataFrame,
    industry_history: DataFrame,
    lookback_days: int = 20,
    max_deviations: float = 5,
) -> DataFrame:
    """Compute the `raw`, `clipped` and `neutral` values of each stock's `SIGNALS` over its last `lookback_days` returns.

    Values are clipped to within `max_deviations` median absolute deviations (MAD) of the daily median. The neutral value
    is the residual of a least-squares regression of the clipped value on log size with `industry` fixed effects. A
    stock's industry is the lowest industry code valid on that date; stocks without one form a separate group.
    """
    signals = checkpoint(_compute_raw_signals(returns, industry_history, lookback_days))
    # Small enough to broadcast: one median per date and signal.
    medians = checkpoint(
        compute_daily_median(signals, "raw", per="cell").withColumnRenamed(
            "median", "centre"
        )
    )
    deviations = signals.join(F.broadcast(medians), "cell").withColumn(
        "deviation", F.abs(F.col("raw") - F.col("centre"))
    )
    daily_mad = checkpoint(compute_daily_median(deviations, "deviation", per="cell"))
    threshold = max_deviations * F.col("median")
    clipped_value = F.least(
        F.greatest("raw", F.col("centre") - threshold), F.col("centre") + threshold
    )
    clipped = deviations.join(F.broadcast(daily_mad), "cell").withColumn(
        "clipped", clipped_value
    )
    neutralized = with_residuals(
        clipped, "clipped", "size", cell="cell", group="industry"
    )
    return neutralized.select(
        "symbol",
        "date",
        "signal",
        "industry",
        "raw",
        "clipped",
        F.col("residual").alias("neutral"),
    )


def with_residuals(df: DataFrame, y: str, x: str, cell: str, group: str) -> DataFrame:
    """Add the `residual` of a least-squares regression of `y` on `x` per `cell`, with one intercept per `group`.

    Null counts as a group. The intercepts absorb the group means, and the slope is fitted on the demeaned values (the
    Frisch-Waugh-Lovell theorem). If `x` is constant within every group the slope is arbitrary, but the residuals are not.
    """
    row_count = F.count("*")
    group_keys = [cell, "_group"]
    df = df.withColumn("_group", F.struct(group))
    moments = checkpoint(
        df.groupBy(*group_keys).agg(
            F.avg(x).alias("_mean_x"),
            F.avg(y).alias("_mean_y"),
            (F.var_pop(x) * row_count).alias("xx"),
            (F.covar_pop(x, y) * row_count).alias("xy"),
        )
    )
    slopes = moments.groupBy(cell).agg(
        F.coalesce(F.try_divide(F.sum("xy"), F.sum("xx")), F.lit(0.0)).alias("_slope")
    )
    residual = (
        F.col(y) - F.col("_mean_y") - F.col("_slope") * (F.col(x) - F.col("_mean_x"))
    )
    fitted = df.join(
        checkpoint(moments.drop("xx", "xy").join(slopes, cell)), group_keys
    )
    return fitted.withColumn("residual", residual).drop(
        "_group", "_mean_x", "_mean_y", "_slope"
    )


def _compute_raw_signals(
    returns: DataFrame, industry_history: DataFrame, lookback_days: int
) -> DataFrame:
    """Return one row per stock, date and signal. `cell` is an integer key for the (date, signal) pair."""

    def contains_date(interval: Column) -> Column:
        return (interval["valid_from"] <= F.col("date")) & F.coalesce(
            interval["valid_to"] > F.col("date"), F.lit(True)
        )

    rolling_window = daily_symbol_window().rowsBetween(1 - lookback_days, 0)
    signal_exprs = (
        F.product(F.col("ret") + 1),
        F.stddev_samp("ret"),
        F.avg("turnover"),
    )
    # Sector and snapshot counts bound the intervals per stock. Returns are already partitioned and sorted by symbol.
    intervals = industry_history.groupBy(F.col("stock_symbol").alias("symbol"))
    intervals = intervals.agg(
        F.collect_list(F.struct("block_code", "valid_from", "valid_to")).alias("spells")
    )
    return (
        returns.withColumn(
            "values", F.array(*(expr.over(rolling_window) for expr in signal_exprs))
        )
        .withColumn("days", F.count("*").over(rolling_window))
        .filter((F.col("weight") > 0) & (F.col("days") == lookback_days))
        .join(intervals.hint("merge"), "symbol", "left")
        .withColumns(
            {
                "industry": F.array_min(
                    F.filter("spells", contains_date)["block_code"]
                ),
                "size": F.log("weight"),
            }
        )
        .select(
            "symbol",
            "date",
            "industry",
            "size",
            F.posexplode("values").alias("number", "raw"),
        )
        .withColumn("cell", F.unix_date("date") * len(SIGNALS) + F.col("number"))
        .withColumn("signal", F.lit(list(SIGNALS))[F.col("number")])
    )
