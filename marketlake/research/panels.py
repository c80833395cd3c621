"""Base panels for research: returns, weekly and monthly bars, and a calendar-aligned panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import daily_symbol_window
from marketlake.operators.bars import bar_rollup_aggs
from marketlake.operators.calendar import on_trading_days
from marketlake.schemas import PRICE_COLUMNS


def daily_returns(history: DataFrame) -> DataFrame:
    """Add `ret`, the return adjusted for corporate actions, and `weight`, the previous bar's float market value.

    Drops each symbol's first bar and any bar whose close, previous close or restated `preclose` is not positive.
    """
    return (
        history.withColumn(
            "weight", F.lag("floatmv", 1, 0.0).over(daily_symbol_window())
        )
        .filter(
            F.isnotnull("prev_date")
            & (F.col("close") > 0)
            & (F.col("prev_close") > 0)
            & (F.col("preclose") > 0)
        )
        .withColumn("ret", F.try_divide("close", "preclose") - 1)
    )


def weighted_return() -> Column:
    """Build the aggregate expression for the value-weighted mean return. Weights must be positive."""
    return F.sum(F.col("ret") * F.col("weight")) / F.sum("weight")


def compute_adjusted_closes(history: DataFrame) -> DataFrame:
    """Add the backward-adjusted close `adj_close` and keep the bars where it is positive."""
    return history.withColumn("adj_close", _adjusted_price("close")).filter(
        F.col("adj_close") > 0
    )


def collect_return_series(returns: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per symbol and `group_cols`, with epoch `days` and their `rets` as arrays sorted by date.

    Array length is bounded by the number of trading days: about 25,000 elements for a century of data.
    """
    series = F.sort_array(
        F.collect_list(
            F.struct(F.unix_date("date").alias("days"), F.col("ret").alias("rets"))
        )
    )
    grouped = returns.groupBy("symbol", *group_cols).agg(series.alias("series"))
    return grouped.select("symbol", *group_cols, "series.days", "series.rets")


def period_bars(
    history: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample backward-adjusted daily bars with a positive close to weekly, monthly, quarterly or yearly bars."""
    buckets = (
        F.struct(
            F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")
        )
        for name in periods
    )
    return (
        history.filter(F.col("close") > 0)
        .withColumns(
            {price_col: _adjusted_price(price_col) for price_col in PRICE_COLUMNS}
        )
        .select("*", F.inline(F.array(*buckets)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            *bar_rollup_aggs("date"),
            F.count("*").alias("bars"),
            F.max("date").alias("last_date")
        )
        .select(
            "symbol",
            "period",
            "period_start",
            *PRICE_COLUMNS,
            "volume",
            "amount",
            "bars",
            "last_date"
        )
    )


def calendar_panel(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per symbol and trading day from its first bar to its last, forward-filling the adjusted close."""
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(daily_symbol_window()), "date") - 1, F.lit(0)
    )
    is_filled = F.col("age") > 0
    return (
        history.filter(F.col("close") > 0)
        .withColumn("carried_days", gap_days)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "carried_days")))
        .select(
            "symbol",
            F.date_add("date", "age").alias("date"),
            F.col("date").alias("bar_date"),
            _adjusted_price("close").alias("adj_close"),
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
        .transform(on_trading_days, holidays)
    )


def _adjusted_price(price_col: str) -> Column:
    return F.col(price_col) * F.col("hfq_factor")
