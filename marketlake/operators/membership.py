"""Sector membership history, listing change detection and the security master."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import cumulative_window
from marketlake.functions.symbols import symbol_class
from marketlake.functions.times import date_array
from marketlake.schemas import Table

MEMBERSHIP_HISTORY = Table(
    "membership_history",
    "stock_symbol string, block_code string, valid_from date, valid_to date, pulls bigint",
    key=("stock_symbol", "block_code", "valid_from"),
)


def get_snapshot_dates(listing: DataFrame) -> list[date]:
    """Return a listing's sorted snapshot dates. There is at most one per day, so they are safe to collect."""
    return sorted(listing.agg(F.collect_set("pulled_on")).first()[0])


def build_membership_intervals(
    member_snapshots: DataFrame,
    snapshot_dates: Collection[date],
    history: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 intervals: one row per stock, sector and run of consecutive snapshots containing the pair.

    `valid_to` is the date of the first snapshot without the pair. `snapshot_dates` must list every snapshot that the
    members come from. If the `history` of all earlier snapshots is given, its open intervals are extended or closed.
    """
    intervals = member_snapshots.select(
        "stock_symbol",
        "block_code",
        F.col("pulled_on").alias("valid_from"),
        _next_snapshot_date(snapshot_dates).alias("valid_to"),
        F.lit(1).alias("pulls"),
    )
    if history is not None:
        intervals = intervals.unionByName(
            history.withColumn(
                "valid_to", F.coalesce("valid_to", _first_snapshot_date(snapshot_dates))
            )
        )
    membership_window = Window.partitionBy("stock_symbol", "block_code").orderBy(
        "valid_from"
    )
    return (
        intervals.withColumn(
            "starts_spell",
            ~F.lag("valid_to").over(membership_window).eqNullSafe(F.col("valid_from")),
        )
        .withColumn(
            "spell",
            F.count_if("starts_spell").over(cumulative_window(membership_window)),
        )
        .groupBy("stock_symbol", "block_code", "spell")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("pulls").alias("pulls"),
        )
        .drop("spell")
    )


def listing_changes(
    listed_names: DataFrame, snapshot_dates: Collection[date]
) -> DataFrame:
    """Detect symbols listed, delisted or renamed between consecutive snapshots of the security list.

    Uses each symbol's minimum non-null name per snapshot. The first snapshot is the baseline and produces no rows.
    """
    key_columns = ["symbol", "class", "pulled_on"]
    current = listed_names.groupBy(key_columns).agg(
        F.struct(F.min("name").alias("name")).alias("new")
    )
    previous = current.withColumn(
        "pulled_on", _next_snapshot_date(snapshot_dates)
    ).withColumnRenamed("new", "old")
    change_type = (
        F.when(F.isnull("old"), "listed")
        .when(F.isnull("new"), "delisted")
        .otherwise("renamed")
    )
    return (
        current.join(previous, key_columns, "full")
        .filter(
            (F.col("pulled_on") > _first_snapshot_date(snapshot_dates))
            & ~F.equal_null("old", "new")
        )
        .select(
            *key_columns,
            change_type.alias("change"),
            F.col("old.name").alias("old_name"),
            F.col("new.name").alias("new_name")
        )
    )


def display_names(names: DataFrame) -> DataFrame:
    """Return one row per symbol with its minimum non-null name."""
    return names.groupBy("symbol").agg(F.min("name").alias("name"))


def security_master(
    bars: DataFrame, names: DataFrame, sectors: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the class, name, bar summary, sector count and industry of each symbol with deduplicated bars or a name."""
    bar_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
    )
    is_main_industry = (F.col("block_type") == "industry") & (F.col("block_level") == 1)
    memberships = (
        members.join(sectors, "block_code")
        .groupBy(F.col("stock_symbol").alias("symbol"))
        .agg(
            F.count("*").alias("sectors"),
            F.min(F.when(is_main_industry, F.col("block_code"))).alias("industry"),
        )
    )
    return (
        bar_stats.join(
            display_names(names).withColumn("listed", F.lit(True)), "symbol", "full"
        )
        .join(memberships, "symbol", "left")
        .withColumn("class", symbol_class())
        .fillna({"listed": False, "bars": 0, "sectors": 0})
        .select(
            "symbol",
            "class",
            "listed",
            "name",
            *bar_stats.columns[1:],
            "sectors",
            "industry"
        )
    )


def _first_snapshot_date(snapshot_dates: Collection[date]) -> Column:
    return F.lit(min(snapshot_dates, default=None))


def _next_snapshot_date(snapshot_dates: Collection[date]) -> Column:
    """Return the snapshot date that follows `pulled_on`, or null for the last snapshot."""
    dates = date_array(snapshot_dates)
    return F.get(dates, F.array_position(dates, F.col("pulled_on")).cast("int"))
