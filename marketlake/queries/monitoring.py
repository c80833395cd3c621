"""Trading calendar queries and reports on data freshness, completeness and quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import calendar, coverage, quality
from marketlake.operators.adjust import derive_history
from marketlake.plans import daily_bars
from marketlake.plans.derived import refresh_derived
from marketlake.plans.update import get_latest_dates
from marketlake.queries.inputs import Inputs
from marketlake.schemas import (
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    HOLIDAYS,
    MINUTE_BARS,
    PRICED_BARS,
    TICKS,
)
from marketlake.sources.archives import filter_day_archives, count_daily_archives


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trading flag, last trading day and symbol count for every date in the years that have bars."""
    inputs = Inputs(spark, folder)
    return calendar.trading_calendar(inputs.read(DAILY_BARS), inputs.read(HOLIDAYS))


def freshness_report(
    spark: SparkSession, folder: str, days_ahead: int = 30
) -> DataFrame:
    """Report which tables would be stale on each date from the latest bar onward, for three store states.

    The `bars` state has no derived data, `metrics` lacks adjustment factors, and `complete` has metrics and factors.
    """
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS, CORPORATE_ACTIONS, HOLIDAYS)
    rows = [{"state": "bars"} | get_latest_dates(store)]
    history = derive_history(
        store.read(DAILY_BARS), store.read(CORPORATE_ACTIONS), partitions=store.buckets
    )
    store.replace(PRICED_BARS, history.withColumn("hfq_factor", F.lit(None)))
    rows.append({"state": "metrics"} | get_latest_dates(store))
    refresh_derived(store)
    rows.append({"state": "complete"} | get_latest_dates(store))

    states = spark.createDataFrame(
        rows,
        "state string, daily_latest date, metrics_latest date, factors_latest date",
    )
    states = states.withColumn(
        "today",
        F.explode(F.sequence("daily_latest", F.date_add("daily_latest", days_ahead))),
    )
    report = calendar.flag_stale_tables(states, store.read(HOLIDAYS))
    leading_cols = ["state", "today", "last_trading_day"]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each date since the latest stored bar as delivered, closed, not yet published or missing."""
    inputs = Inputs(spark, folder)
    run_date = inputs.run_date()
    latest_date = inputs.latest_date(DAILY_BARS) or run_date
    new_archives = filter_day_archives(inputs.read(ARCHIVES)).filter(
        F.col("archive_date") > latest_date
    )
    return calendar.pending_dates(
        count_daily_archives(new_archives), inputs.read(HOLIDAYS), latest_date, run_date
    )


def table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, distinct key count and date range of each main table."""
    inputs = Inputs(spark, folder)
    tables = (DAILY_BARS, MINUTE_BARS, TICKS, CORPORATE_ACTIONS, HOLIDAYS)
    return coverage.table_coverage({table: inputs.read(table) for table in tables})


def validate_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined daily bars to separate tables and return all rule violations."""
    inputs = Inputs(spark, folder)
    return daily_bars.validate_daily_bars(
        inputs.new_store(), inputs.read(DAILY_BARS), inputs.read(HOLIDAYS)
    )


def validate_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return corporate actions that are duplicated, implausible or have no bars, with the rules they violate."""
    inputs = Inputs(spark, folder)
    return quality.check_actions(
        inputs.read(CORPORATE_ACTIONS), inputs.read(DAILY_BARS), inputs.read(HOLIDAYS)
    )


def minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find in-session gaps in each symbol's minute bars, which must be backfilled before the vendor's ticks expire."""
    return quality.find_minute_gaps(Inputs(spark, folder).read(MINUTE_BARS))


def tick_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each day's ticks into duplicate deliveries, invalid ticks and trades."""
    return quality.audit_ticks(Inputs(spark, folder).read(TICKS))


def reconcile_minute_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate minute bars by day and reconcile them against the daily bars."""
    inputs = Inputs(spark, folder)
    (first_day,) = inputs.read(MINUTE_BARS).agg(F.to_date(F.min("datetime"))).first()
    return quality.reconcile_minutes(
        inputs.minute_bars(), inputs.daily_bars().filter(F.col("date") >= first_day)
    )


def unexplained_price_jumps(
    spark: SparkSession, folder: str, bound_pct: float = 11
) -> DataFrame:
    """Find price jumps that remain after adjustment, with indicators of a missing corporate action or a bad bar."""
    inputs = Inputs(spark, folder)
    return quality.find_unexplained_jumps(
        inputs.history(), inputs.read(CORPORATE_ACTIONS), bound_pct
    )


def suspension_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's consecutive trading days without a bar, distinguishing suspensions from missed loads."""
    inputs = Inputs(spark, folder)
    return calendar.suspension_spells(inputs.read(DAILY_BARS), inputs.read(HOLIDAYS))
