"""Sector analytics. Members are pre-aggregated in each task, so a sector that holds most stocks does not cause skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import round_to_digits, cumulative_window
from marketlake.research.panels import weighted_return


def sector_index(
    returns: DataFrame, members: DataFrame, base_level: float = 1000
) -> DataFrame:
    """Compute value-weighted and equal-weighted returns and the value-weighted index level per sector and date."""
    growth = F.product(F.col("weighted_ret") + 1).over(
        cumulative_window(Window.partitionBy("block_code").orderBy("date"))
    )
    return (
        _join_member_returns(returns.filter(F.col("weight") > 0), members)
        .groupBy("block_code", "date")
        .agg(
            F.count("*").alias("members"),
            weighted_return().alias("weighted_ret"),
            F.avg("ret").alias("equal_ret"),
        )
        .withColumn("level", growth * base_level)
    )


def compute_sector_rotation(
    returns: DataFrame, membership_history: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute each sector's weekly growth from point-in-time membership, and its rank among sectors of its type."""
    rank_window = Window.partitionBy("block_type", "week_start").orderBy(
        round_to_digits("growth", 9).desc(), "block_code"
    )
    weekly_window = Window.partitionBy("block_code").orderBy("week_start")
    was_ranked_last_week = F.lag("week_start").over(weekly_window) == F.date_sub(
        "week_start", 7
    )
    return (
        _join_member_returns(returns, membership_history)
        .filter(
            (F.col("valid_from") <= F.col("date"))
            & (F.isnull("valid_to") | (F.col("valid_to") > F.col("date")))
        )
        .groupBy("block_code", "date")
        .agg((F.avg("ret") + 1).alias("growth"))
        .groupBy("block_code", F.trunc("date", "week").alias("week_start"))
        .agg(F.product("growth").alias("growth"))
        .join(sectors, "block_code")
        .select(
            "block_code",
            "week_start",
            "block_type",
            "growth",
            F.row_number().over(rank_window).alias("position"),
        )
        .withColumn(
            "previous_position",
            F.when(was_ranked_last_week, F.lag("position").over(weekly_window)),
        )
    )


def sector_overlap(members: DataFrame) -> DataFrame:
    """Compute sizes, shared member count, Jaccard index and containment for each pair of overlapping sectors.

    The number of sectors bounds the self-join's fan-out per stock, and each task counts its pairs before the shuffle.
    """
    # A sector's largest overlap is with itself, so the maximum shared count equals its size.
    sizes = [
        F.max("shared").over(Window.partitionBy(f"block_{side}")).alias(f"size_{side}")
        for side in "ab"
    ]
    shared = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        members.withColumnRenamed("block_code", "block_a")
        .join(members.withColumnRenamed("block_code", "block_b"), "stock_symbol")
        .groupBy("block_a", "block_b")
        .agg(F.count("*").alias("shared"))
        .select("block_a", "block_b", *sizes, "shared")
        .filter(F.col("block_a") < F.col("block_b"))
        .withColumns(
            {
                "jaccard": shared / (size_a + size_b - shared),
                "containment": shared / F.least(size_a, size_b),
            }
        )
    )


def _join_member_returns(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Sort-merge join returns to sector members on symbol.

    Both sides grow with the market, so neither is broadcast. Returns are already partitioned and sorted by symbol.
    """
    return returns.join(
        members.withColumnRenamed("stock_symbol", "symbol").hint("merge"), "symbol"
    )
