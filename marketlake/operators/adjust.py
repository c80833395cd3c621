"""Corporate-action adjustment: previous closes, share capital, daily metrics and cumulative factors.

All columns are derived in one shuffle by symbol. Bars and actions each contribute at most one row per symbol and date,
so window partition size is bounded by the number of dates, however many duplicates or records a symbol has.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    daily_symbol_window,
    round_to_digits,
    cumulative_window,
)
from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes
from marketlake.operators.actions import aggregate_daily_actions

# Formula and decimal places per metric. A metric is unknown, and stored as 0, if its base value is not positive.
_METRICS = {
    "change_pct": ("IF(preclose > 0, (close - preclose) / preclose * 100, 0)", 2),
    "amplitude": ("IF(preclose > 0, (high - low) / preclose * 100, 0)", 2),
    "turnover": ("IF(float_shares > 0, volume / (float_shares * 10000), 0)", 6),
    "floatmv": ("IF(float_shares > 0, float_shares * 10000 * close, 0)", 2),
    "totalmv": ("IF(total_shares > 0, total_shares * 10000 * close, 0)", 2),
}

_WORKING_COLUMNS = ("opening_factor", "shares", "shares_before", "first_shares")


def derive_history(
    bars: DataFrame,
    actions: DataFrame,
    classes: Iterable[str] = ADJUSTED_CLASSES,
    partitions: int | None = None,
) -> DataFrame:
    """Return the bars of the given classes with all derived columns. Spark prunes any the caller does not select.

    `bars` must contain one row per symbol and date, and each symbol's full history. Filter by symbol before or
    after this step, but by date only after it. The added columns are:

    - prev_date, prev_close: the previous bar's date and close. The first bar has a null date and its own close.
    - actions, cash, bonus, rights, rights_price, split: the aggregated price actions since the previous bar.
    - preclose: the previous close adjusted for those actions.
    - float_shares, total_shares, source: share capital in 10,000s and its source.
    - change_pct, amplitude (percent), turnover (a fraction), floatmv, totalmv (yuan): 0 when unknown.
    - hfq_factor: the cumulative backward-adjustment factor, 1 on the first bar.

    When writing to a table bucketed by symbol, set `partitions` to its bucket count to avoid another shuffle.
    """
    return _derive(
        bars.withColumn("opening_factor", F.lit(1.0)), actions, classes, partitions
    )


def continue_history(
    history: DataFrame,
    new_bars: DataFrame,
    actions: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Incrementally derive the stock and fund bars that follow `history`, which must be based on the same actions.

    Only each symbol's last close and factor are needed, so `history` is scanned but not shuffled.
    The values are bit-for-bit identical to a full recompute with `derive_history`.
    """
    last_bars = history.groupBy("symbol").agg(
        F.max("date").alias("date"),
        F.max_by("close", "date").alias("close"),
        F.max_by("hfq_factor", "date").alias("opening_factor"),
    )
    bars = new_bars.withColumn("is_new", F.lit(True)).unionByName(
        last_bars, allowMissingColumns=True
    )
    return (
        _derive(bars, actions, ADJUSTED_CLASSES, partitions)
        .filter(F.col("is_new"))
        .drop("is_new")
    )


def _derive(
    bars: DataFrame, actions: DataFrame, classes: Iterable[str], partitions: int | None
) -> DataFrame:
    class_filter = in_classes(classes)
    events = bars.filter(class_filter).unionByName(
        aggregate_daily_actions(actions.filter(class_filter)), allowMissingColumns=True
    )
    return (
        _build_timeline(
            events.repartition(partitions, "symbol") if partitions else events
        )
        .transform(_merge_actions_into_bars)
        .withColumn("preclose", _preclose())
        .transform(_carry_forward)
        .withColumns(
            {
                name: round_to_digits(formula, digits)
                for name, (formula, digits) in _METRICS.items()
            }
        )
    )


def _build_timeline(events: DataFrame) -> DataFrame:
    """Scan bars and daily actions in reverse date order, assigning each action the `date` of the bar it applies to.

    The same pass adds the previous bar's date and close, and the share counts of the next events, to each bar.
    """
    desc_window = Window.partitionBy("symbol").orderBy(
        F.desc("event_date"), F.desc("is_bar")
    )
    backfill_window = cumulative_window(desc_window)
    bar_date = F.when(F.col("is_bar"), F.col("event_date"))
    window_cols = {
        "date": F.last(bar_date, ignorenulls=True).over(backfill_window),
        # Use SQL because PySpark's `lead` does not support IGNORE NULLS.
        "prev_date": F.expr("lead(IF(is_bar, event_date, NULL)) IGNORE NULLS").over(
            desc_window
        ),
        "prev_close": F.expr("lead(close) IGNORE NULLS").over(desc_window),
        "shares_before": F.last("day.shares_before", ignorenulls=True).over(
            backfill_window
        ),
        "first_shares": F.last("day.first_shares", ignorenulls=True).over(
            backfill_window
        ),
    }
    events = events.withColumnRenamed("date", "event_date")
    return events.withColumn("is_bar", F.isnull("day.actions")).withColumns(window_cols)


def _merge_actions_into_bars(timeline: DataFrame) -> DataFrame:
    """Aggregate daily actions into their bars and drop the action rows. Distributions are summed, not compounded."""
    bar_window = cumulative_window(
        Window.partitionBy("symbol", "date").orderBy("event_date", "is_bar")
    )

    def aggregate_per_bar(aggregate: Column, default: int = 0) -> Column:
        return F.coalesce(aggregate.over(bar_window), F.lit(default))

    merged_cols = {
        "prev_close": F.coalesce("prev_close", "close"),
        "actions": aggregate_per_bar(F.sum("day.actions")),
        "cash": aggregate_per_bar(F.sum("day.cash")),
        "bonus": aggregate_per_bar(F.sum("day.bonus")),
        "rights": aggregate_per_bar(F.sum("day.rights")),
        "rights_price": aggregate_per_bar(F.last("day.rights_price", ignorenulls=True)),
        "split": aggregate_per_bar(F.product("day.split"), default=1),
        "shares": F.last("day.shares", ignorenulls=True).over(bar_window),
    }
    return (
        timeline.withColumns(merged_cols)
        .filter(F.col("is_bar"))
        .drop("day", "event_date", "is_bar")
    )


def _preclose() -> Column:
    """Compute the adjusted previous close: (value of 10 shares - dividends + rights cost) / resulting share count."""
    value = (F.col("prev_close") * 10 - F.col("cash")) + F.col("rights") * F.col(
        "rights_price"
    )
    shares = 10 + F.col("rights") + F.col("bonus")
    is_unchanged = (F.col("actions") == 0) | (shares == 0)
    return F.when(is_unchanged, F.col("prev_close")).otherwise(
        F.try_divide(value / shares, "split")
    )


def _carry_forward(bars: DataFrame) -> DataFrame:
    """Add the cumulative adjustment factor and forward-filled share capital to each symbol's bars."""
    window = cumulative_window(daily_symbol_window())
    ratio = F.col("prev_close") / F.col("preclose")
    # Treat a ratio within 1e-9 of 1 as floating-point error.
    daily_factor = (
        F.when(F.isnull("prev_date"), F.coalesce("opening_factor", F.lit(1)))
        .when(F.col("preclose") == 0, 1)
        .when(F.abs(ratio - 1) < 1e-9, 1)
        .otherwise(ratio)
    )
    running_cols = {
        "hfq_factor": F.product(daily_factor).over(window),
        "shares": F.last("shares", ignorenulls=True).over(window),
    }

    # Share capital comes from the latest event. Before the first event, it is backfilled from later ones.
    has_shares_before = F.col("shares_before.float") > 0
    zero_shares = F.struct(F.lit(0.0).alias("float"), F.lit(0.0).alias("total"))
    capital = F.coalesce(
        "shares",
        F.when(has_shares_before, F.col("shares_before")),
        "first_shares",
        zero_shares,
    )
    source = (
        F.when(F.isnotnull("shares"), "event")
        .when(has_shares_before, "before")
        .when(F.isnotnull("first_shares"), "after")
        .otherwise("none")
    )
    share_cols = {
        "float_shares": capital["float"],
        "total_shares": capital["total"],
        "source": source,
    }
    return (
        bars.withColumns(running_cols).withColumns(share_cols).drop(*_WORKING_COLUMNS)
    )
