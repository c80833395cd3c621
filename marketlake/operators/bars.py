"""Bar table operations: deduplication, rollups, symbol classification and filtering."""

import operator
from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import daily_symbol_window
from marketlake.functions.symbols import price_scale, symbol_class


def latest_version_agg() -> Column:
    """Return an aggregate that selects a bar's latest version as a struct. Higher volume implies a later version."""
    return F.max(F.struct("volume", "amount", "close", "high", "low", "open"))


def deduplicate_bars(bars: DataFrame, time_col: str = "date") -> DataFrame:
    """Keep the latest version per symbol and time, ranking nulls lowest. Duplicates are combined before the shuffle."""
    latest = bars.groupBy("symbol", time_col).agg(latest_version_agg().alias("bar"))
    return latest.select(
        "symbol",
        "bar.open",
        "bar.high",
        "bar.low",
        "bar.close",
        "bar.amount",
        "bar.volume",
        time_col,
    )


def bar_rollup_aggs(time_col: str) -> list[Column]:
    """Return the OHLCV aggregates that roll up bars ordered by `time_col`. Sums are null if all inputs are null."""
    return [
        F.min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_col).alias("close"),
        F.sum("amount").alias("amount"),
        F.sum("volume").alias("volume"),
    ]


def symbol_classes(df: DataFrame) -> DataFrame:
    """Return the distinct symbols in `df`, each with its class and price scale."""
    return (
        df.select("symbol")
        .distinct()
        .withColumns({"class": symbol_class(), "price_scale": price_scale()})
    )


def symbols_by_class(classes: DataFrame, class_names: Collection[str]) -> DataFrame:
    """Filter the class table to `class_names` and sort by symbol. An empty collection matches no rows."""
    return classes.filter(F.col("class").isin(*class_names)).orderBy("symbol")


def where_equal(
    df: DataFrame, conditions: Mapping[str, Any] | None = None
) -> DataFrame:
    """Filter to rows where each column in `conditions` equals its value. Return all rows if there are no conditions."""
    for name, value in (conditions or {}).items():
        df = df.filter(F.col(name) == value)
    return df


def filter_date_range(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to rows whose `date` is between `start` and `end`, inclusive. Both bounds are optional.

    If `df` also has a `year` column for that date, as a store's daily tables do, it is filtered too. This enables
    partition pruning, since Spark cannot infer the year predicate from a date range.
    """
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            df = df.filter(compare(F.col("date"), bound))
            df = (
                df.filter(compare(F.col("year"), bound.year))
                if "year" in df.columns
                else df
            )
    return df


def get_symbol_history(
    df: DataFrame, symbol: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one symbol's rows in the inclusive date range, sorted by date, with a 1-based `position`."""
    filtered = filter_date_range(where_equal(df, {"symbol": symbol}), start, end)
    numbered = filtered.withColumn(
        "position", F.row_number().over(daily_symbol_window()).cast("bigint")
    )
    # The symbol's rows are already in one partition. coalesce(1) lets the sort skip its sampling pass and shuffle.
    return numbered.coalesce(1).orderBy("date")
