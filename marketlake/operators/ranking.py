"""Distributed sorting and ranking that avoids shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import cumulative_window, unbounded_window
from marketlake.runtime import checkpoint

# Number of rank buckets per factor of e in magnitude, for values far from zero.
_BUCKETS_PER_STEP = 16


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, optionally numbered from 1 in `rank_column`.

    Spark pushes a small limit below the shuffle, so each task shuffles at most that many rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    top_rows = df.withColumn("_number", row_number).filter(F.col("_number") <= limit)
    return (
        top_rows.withColumnRenamed("_number", rank_column)
        if rank_column
        else top_rows.drop("_number")
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into balanced range partitions, adding the partition ID `_range` and a `_row` ID consecutive within each.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed to keep the IDs stable.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(id_columns))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_column: str,
    per_date: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, in the given order.

    With `per_date`, numbering restarts for each value of that date column, and `date_rows` holds the date's row count.
    Rows are sorted into range partitions, and each partition is then offset by the number of preceding rows.
    """
    group_columns = [per_date] if per_date else []
    sorted_df = range_partition_and_sort(df, [*group_columns, *order_by])
    offset_window = Window.partitionBy(*group_columns).orderBy("_range")
    offsets = (
        sorted_df.groupBy(*group_columns, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .withColumn(
            "_offset",
            F.sum("_rows").over(cumulative_window(offset_window)) - F.col("_last_row"),
        )
    )
    if per_date:
        offsets = offsets.withColumn(
            "date_rows", F.sum("_rows").over(unbounded_window(offset_window))
        )
    # Safe to broadcast: the number of offsets is at most the number of partitions plus the number of dates.
    return (
        sorted_df.join(F.broadcast(offsets), [*group_columns, "_range"])
        .withColumn(rank_column, F.col("_row") + F.col("_offset"))
        .drop("_range", "_row", "_rows", "_last_row", "_offset")
    )


def compute_daily_median(
    df: DataFrame, value_column: str, per: str = "date"
) -> DataFrame:
    """Compute the exact `median` of a column per date, averaging the two middle values for an even count.

    `per` may name another grouping column that has only a few distinct values per date.
    """
    ranked = with_row_number(
        df.select(per, value_column), [value_column], "rank", per_date=per
    )
    is_middle = F.abs(F.col("rank") - (F.col("date_rows") + 1) / 2) < 1
    return (
        ranked.filter(is_middle).groupBy(per).agg(F.avg(value_column).alias("median"))
    )


def compute_rank_correlation(
    df: DataFrame, group_column: str, x: str, y: str, resolution: float = 1e-3
) -> DataFrame:
    """Compute the Spearman `correlation` of two columns per group, with the group's row count in `rows`.

    Ties get their average rank, and a constant column yields null. Values are ranked within buckets that are
    `resolution` wide near zero and widen with magnitude; the local ranks are then offset using the bucket sizes.
    The resolution only controls how finely a group is partitioned across tasks and does not affect the result.
    """
    # The count of lower rows minus the count of higher rows is twice the centred average rank, and is additive across buckets.
    for axis, column in (("x", x), ("y", y)):
        bucket = F.floor(
            F.asinh(F.col(column) / (resolution * _BUCKETS_PER_STEP))
            * _BUCKETS_PER_STEP
        )
        local_rank = _centered_rank(
            F.lit(1.0), [group_column, f"{axis}_bucket"], column
        )
        df = df.withColumn(f"{axis}_bucket", bucket).withColumn(
            f"{axis}_local", local_rank
        )

    bucket_stats = df.groupBy(group_column, "x_bucket", "y_bucket").agg(
        F.count("*").alias("rows"),
        *(F.sum(f"{axis}_local").alias(f"{axis}_sum") for axis in "xy"),
        *(
            F.sum(F.col(f"{a}_local") * F.col(f"{b}_local")).alias(f"{a}{b}_sum")
            for a, b in ("xx", "yy", "xy")
        ),
    )
    row_count = F.col("rows").cast("double")
    stats_with_shifts = bucket_stats.withColumns(
        {
            f"{axis}_shift": _centered_rank(row_count, [group_column], f"{axis}_bucket")
            for axis in "xy"
        }
    )

    def sum_rank_products(a: str, b: str) -> Column:
        """Sum the products of the global ranks (local rank + shift) on axes `a` and `b` over a group."""
        shift_a = F.col(f"{a}_shift")
        shift_b = F.col(f"{b}_shift")
        cross_terms = shift_a * F.col(f"{b}_sum") + shift_b * F.col(f"{a}_sum")
        return F.sum(F.col(f"{a}{b}_sum") + cross_terms + row_count * shift_a * shift_b)

    correlation = F.try_divide(
        sum_rank_products("x", "y"),
        F.sqrt(sum_rank_products("x", "x") * sum_rank_products("y", "y")),
    )
    clamped_correlation = correlation / F.greatest(F.abs(correlation), F.lit(1.0))
    return stats_with_shifts.groupBy(group_column).agg(
        F.sum("rows").alias("rows"), clamped_correlation.alias("correlation")
    )


def _centered_rank(
    weight: Column, partition_by: Sequence[str], order_by: str
) -> Column:
    """Return the total weight of lower-valued rows minus that of higher-valued rows in the window partition."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    weight_sum = F.sum(weight)
    cumulative_weight = weight_sum.over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = cumulative_weight - weight_sum.over(
        Window.partitionBy(*partition_by, order_by)
    )
    return preceding_weight - (
        weight_sum.over(unbounded_window(window)) - cumulative_weight
    )
