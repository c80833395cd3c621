"""Trading calendar operations, including detection of stale tables, missing days and suspensions.

A trading day is a Monday to Friday that is not a holiday. Sets of distinct dates are always broadcast, because their
size is bounded by the date range regardless of the size of the source tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import daily_symbol_window
from marketlake.functions.times import date_range

LOOK_BACK_DAYS = 30

_SATURDAY = 5


def with_day_kinds(
    rows: DataFrame, holidays: DataFrame, day: str = "date"
) -> DataFrame:
    """Add is_holiday, is_weekend and is_trading_day for a date column."""
    holiday_dates = holidays.select(F.col("date").alias("_holiday")).distinct()
    is_holiday = F.isnotnull("_holiday")
    is_weekend = F.weekday(day) >= _SATURDAY
    flags = {
        "is_holiday": is_holiday,
        "is_weekend": is_weekend,
        "is_trading_day": ~(is_holiday | is_weekend),
    }
    return (
        rows.join(F.broadcast(holiday_dates), F.col(day) == F.col("_holiday"), "left")
        .withColumns(flags)
        .drop("_holiday")
    )


def on_trading_days(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filter to rows whose `date` is a trading day."""
    return (
        with_day_kinds(rows, holidays)
        .filter(F.col("is_trading_day"))
        .select(rows.columns)
    )


def with_last_trading_day(
    days: DataFrame, holidays: DataFrame, day: str = "date"
) -> DataFrame:
    """Deduplicate rows and add the latest trading day in the 30 days ending on `day`, defaulting to `day` minus 30."""
    lookback_days = days.withColumn(
        "_recent", F.explode(F.sequence(F.date_sub(day, LOOK_BACK_DAYS - 1), day))
    )
    last_trading_day = F.max(F.when(F.col("is_trading_day"), F.col("_recent")))
    return (
        with_day_kinds(lookback_days, holidays, "_recent")
        .groupBy(days.columns)
        .agg(
            F.coalesce(last_trading_day, F.date_sub(day, LOOK_BACK_DAYS)).alias(
                "last_trading_day"
            )
        )
    )


def trading_calendar(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return every date in the years spanned by `bars`, with its day flags, last trading day and symbol count."""
    symbol_counts = bars.groupBy("date").agg(
        F.count_distinct("symbol").alias("symbols")
    )
    first_day = F.trunc(F.min("date"), "year")
    last_day = F.make_date(F.year(F.max("date")), F.lit(12), F.lit(31))
    days = bars.agg(date_range(first_day, last_day).alias("days")).select(
        F.explode("days").alias("date")
    )
    return (
        with_last_trading_day(days, holidays)
        .transform(with_day_kinds, holidays)
        .join(F.broadcast(symbol_counts), "date", "left")
        .fillna({"symbols": 0})
        .select(
            "date",
            "is_holiday",
            "is_weekend",
            "is_trading_day",
            "last_trading_day",
            "symbols",
        )
    )


def flag_stale_tables(states: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag the tables that need a refresh, given rows of today, daily_latest, metrics_latest and factors_latest.

    If `holidays` is empty, freshness cannot be determined, so every table is flagged. If there are holidays but no
    bars, nothing is flagged, because the initial load must run first.
    """

    def is_stale(latest_col: str, upstream_col: str) -> Column:
        return F.isnotnull("daily_latest") & F.coalesce(
            F.col(latest_col) < F.col(upstream_col), F.isnotnull(upstream_col)
        )

    need_daily = F.lit(holidays.isEmpty()) | is_stale(
        "daily_latest", "last_trading_day"
    )
    need_metrics = need_daily | is_stale("metrics_latest", "daily_latest")
    return with_last_trading_day(states, holidays, "today").withColumns(
        {
            "need_daily": need_daily,
            "need_actions": need_daily,
            "need_holidays": need_daily,
            "need_metrics": need_metrics,
            "need_factors": need_metrics | is_stale("factors_latest", "metrics_latest"),
        }
    )


def pending_dates(
    deliveries: DataFrame, holidays: DataFrame, since: date, today: date
) -> DataFrame:
    """Assign a status to each date after `since` through `today`, from its counts of received and readable archives."""
    day_offsets = holidays.sparkSession.range(max((today - since).days, 0))
    days = day_offsets.select(
        F.date_sub(F.lit(today), F.col("id").cast("int")).alias("date")
    )
    status = (
        F.when(F.col("readable") > 0, "delivered")
        .when(F.col("is_holiday"), "holiday")
        .when(F.col("is_weekend"), "weekend")
        .when(F.col("date") == today, "not_published")
        .otherwise("missing")
    )
    return (
        with_day_kinds(days, holidays)
        .join(F.broadcast(deliveries), "date", "left")
        .fillna({"archives": 0, "readable": 0})
        .select("date", "archives", "readable", status.alias("status"))
    )


def suspension_spells(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find gaps of consecutive trading days without a bar between each symbol's first and last bars.

    `market_days` counts the days in the gap on which any symbol has a bar, so 0 indicates a missed load.
    """
    symbol_window = daily_symbol_window()
    previous_date = F.lag("date").over(symbol_window)
    next_date = F.lead("date").over(symbol_window)
    missing_days = (
        with_day_kinds(bars.select("symbol", "date").distinct(), holidays)
        # A bar on a non-trading day does not bound a gap unless it is the symbol's first or last bar.
        .withColumn(
            "bounds_run",
            F.col("is_trading_day") | previous_date.isNull() | next_date.isNull(),
        )
        .filter(F.col("bounds_run"))
        .select("symbol", F.col("date").alias("after"), next_date.alias("before"))
        .withColumn(
            "date",
            F.explode(date_range(F.date_add("after", 1), F.date_sub("before", 1))),
        )
    )
    loaded_days = bars.select("date").distinct().withColumn("is_loaded", F.lit(True))
    return (
        on_trading_days(missing_days, holidays)
        .join(F.broadcast(loaded_days), "date", "left")
        .groupBy("symbol", "after")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.count("is_loaded").alias("market_days"),
        )
        .drop("after")
    )
