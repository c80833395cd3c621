"""Data-quality checks on bars, corporate actions and ticks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import any_of, daily_symbol_window
from marketlake.functions.symbols import CLASS_PREFIXES, in_classes
from marketlake.functions.times import (
    AFTERNOON,
    MORNING,
    timestamp_at_minute,
    in_session,
    minute_of_day,
    session_minutes,
)
from marketlake.operators.actions import (
    CATEGORIES,
    RECORD_COLUMNS,
    is_price_action,
    is_share_event,
)
from marketlake.operators.adjust import derive_history
from marketlake.operators.asof import asof_join
from marketlake.operators.bars import (
    deduplicate_bars,
    latest_version_agg,
    bar_rollup_aggs,
)
from marketlake.operators.calendar import with_day_kinds
from marketlake.operators.intraday import filter_session_bars
from marketlake.operators.trades import is_valid_tick
from marketlake.schemas import DAILY_BARS, PRICE_COLUMNS, TICKS


def check_daily_bars(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return deduplicated bars with `stored_rows` and the failed uniqueness (`row_rules`) and value (`bar_rules`) checks."""
    volume = F.col("volume")
    high = F.col("high")
    low = F.col("low")
    row_rules = {
        "copies": F.col("stored_rows") > F.col("versions"),
        "versions": F.col("versions") > 1,
    }
    bar_rules = {
        "price": F.least(*PRICE_COLUMNS) <= 0,
        "range": (high < F.greatest(*PRICE_COLUMNS)) | (low > F.least(*PRICE_COLUMNS)),
        "no_volume": volume <= 0,
        "amount": (volume > 0)
        & ~F.try_divide("amount", volume).between(low / 2, high * 2),
        "closed_day": ~F.col("is_trading_day"),
    }
    deduplicated_bars = (
        bars.groupBy(DAILY_BARS.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("symbol", "date")
        .agg(
            latest_version_agg().alias("bar"),
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("versions"),
        )
        .select("symbol", "date", "bar.*", "stored_rows", "versions")
    )
    return with_day_kinds(deduplicated_bars, holidays).select(
        *DAILY_BARS.columns,
        "stored_rows",
        _violated_rules(row_rules).alias("row_rules"),
        _violated_rules(bar_rules).alias("bar_rules"),
    )


def check_actions(
    actions: DataFrame, bars: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return one row per distinct record and violated `rule`, with its first `seq` and its count in `records`.

    A price action violates impossible_price if applying it to a stock or fund bar results in a non-positive share
    count, or adjusts a positive previous close to zero or less.
    """
    category = F.col("category")
    c3 = F.col("c3")
    price_action = is_price_action()
    ratio_categories = [
        category_id
        for category_id, (_, fields) in CATEGORIES.items()
        if "ratio" in fields.values()
    ]
    rules = {
        "repeated": F.col("records") > 1,
        "unknown_category": ~category.isin(list(CATEGORIES)),
        "no_bars": F.isnull("has_bars"),
        "closed_day": price_action & ~F.col("is_trading_day"),
        "no_ratio": category.isin(ratio_categories) & (c3 <= 0),
        "share_counts": is_share_event() & ((c3 <= 0) | (c3 > F.col("c4"))),
        "impossible_price": price_action & F.col("is_impossible"),
    }
    records = actions.groupBy(*RECORD_COLUMNS).agg(
        F.min("seq").alias("seq"), F.count("*").alias("records")
    )
    has_no_shares = 10 + F.col("rights") + F.col("bonus") <= 0
    is_impossible = has_no_shares | (F.col("prev_close") > 0) & (F.col("preclose") <= 0)
    bar_flags = derive_history(deduplicate_bars(bars), actions).select(
        "symbol", "date", is_impossible.alias("is_impossible")
    )
    return (
        with_day_kinds(records, holidays)
        .join(
            asof_join(
                records.select("symbol", "date").distinct(), bar_flags, "forward"
            ),
            ["symbol", "date"],
        )
        .join(
            bars.select("symbol").distinct().withColumn("has_bars", F.lit(True)),
            "symbol",
            "left",
        )
        .select(
            "seq",
            *RECORD_COLUMNS,
            "records",
            F.explode(_violated_rules(rules)).alias("rule"),
        )
    )


def find_minute_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing session minutes on dates where a symbol has at least one session bar.

    The midday break is not counted and does not split a gap. `place` is open or close for a gap at the start or end
    of the day, which suggests a late or truncated feed, and inside otherwise.
    """
    minutes = session_minutes()
    last_slot = len(MORNING) + len(AFTERNOON)
    slot = F.col("slot")
    gap_start = F.col("first")
    gap_end = F.col("last")
    day_window = Window.partitionBy("symbol", "date").orderBy("slot")
    gap_before = F.when(
        F.col("opens_day"), F.struct(F.lit(1).alias("first"), (slot - 1).alias("last"))
    )
    gap_after = F.struct(
        (slot + 1).alias("first"), (F.col("next_slot") - 1).alias("last")
    )
    return (
        filter_session_bars(bars)
        .select(
            "symbol",
            "date",
            F.array_position(minutes, F.col("minute_of_day")).cast("int").alias("slot"),
        )
        .distinct()
        .withColumns(
            {
                "opens_day": F.row_number().over(day_window) == 1,
                "next_slot": F.lead(slot, 1, last_slot + 1).over(day_window),
            }
        )
        .select("symbol", "date", F.inline(F.array(gap_before, gap_after)))
        .filter(gap_start <= gap_end)
        .select(
            "symbol",
            timestamp_at_minute("date", F.try_element_at(minutes, gap_start)).alias(
                "first_minute"
            ),
            timestamp_at_minute("date", F.try_element_at(minutes, gap_end)).alias(
                "last_minute"
            ),
            (gap_end - gap_start + 1).alias("minutes"),
            F.when(gap_start == 1, "open")
            .when(gap_end == last_slot, "close")
            .otherwise("inside")
            .alias("place"),
        )
    )


def audit_ticks(ticks: DataFrame) -> DataFrame:
    """Count `ticks` per date, broken down into duplicates (`redeliveries`), `invalid` ticks and valid `trades`.

    `off_session` counts trades outside the sessions, such as auctions, and `unclassified` those with an unknown symbol.
    """
    is_trade = is_valid_tick()
    total_count = F.sum("deliveries")
    distinct_count = F.count("*")
    trade_count = F.count_if(is_trade)
    return (
        ticks.groupBy(TICKS.columns)
        .agg(F.count("*").alias("deliveries"))
        .groupBy(F.to_date("ts").alias("date"))
        .agg(
            total_count.alias("ticks"),
            (total_count - distinct_count).alias("redeliveries"),
            (distinct_count - trade_count).alias("invalid"),
            trade_count.alias("trades"),
            F.count_if(is_trade & ~in_session(minute_of_day("ts"))).alias(
                "off_session"
            ),
            F.count_if(is_trade & ~in_classes(CLASS_PREFIXES)).alias("unclassified"),
        )
    )


def reconcile_minutes(
    minute_bars: DataFrame, daily_bars: DataFrame, tolerance: float = 0.0005
) -> DataFrame:
    """Roll up minute bars by day and reconcile them with daily bars, adding `status`. Both must be deduplicated."""
    minutes_by_day = minute_bars.groupBy("symbol", F.to_date("datetime").alias("date"))
    prefixed_daily_bars = daily_bars.withColumnsRenamed(
        {name: f"daily_{name}" for name in (*PRICE_COLUMNS, "amount", "volume")}
    )
    price_differs = any_of(
        F.abs(F.col(price) - F.col(f"daily_{price}")) > tolerance
        for price in PRICE_COLUMNS
    )
    status = (
        F.when(F.isnull("daily_close"), "no_daily")
        .when(price_differs, "price_differs")
        .when(F.col("volume") == F.col("daily_volume"), "match")
        .otherwise("volume_differs")
    )
    return (
        minutes_by_day.agg(F.count("*").alias("minutes"), *bar_rollup_aggs("datetime"))
        .join(prefixed_daily_bars, ["symbol", "date"], "left")
        .select(
            "symbol",
            "date",
            "minutes",
            *PRICE_COLUMNS,
            "volume",
            "daily_close",
            "daily_volume",
            status.alias("status"),
        )
    )


def find_unexplained_jumps(
    history: DataFrame, actions: DataFrame, threshold_pct: float = 11
) -> DataFrame:
    """Find bars in a derived history whose absolute price change exceeds `threshold_pct` after adjustment.

    A jump that `reverts` on the next bar suggests a bad bar; a `nearest_action` close to it suggests a wrong ex-date.
    """
    next_change = F.lead("change_pct", 1, 0.0).over(daily_symbol_window())
    reverts = next_change * F.sign("change_pct") < -threshold_pct
    jumps = (
        history.withColumns(
            {"gap_days": F.datediff("date", "prev_date"), "reverts": reverts}
        )
        .filter(F.abs("change_pct") > threshold_pct)
        .select(
            "symbol",
            "date",
            "close",
            "preclose",
            "change_pct",
            "actions",
            "gap_days",
            "reverts",
        )
    )
    ex_dates = actions.filter(is_price_action()).select("symbol", "date").distinct()
    later_is_nearer = F.isnull("earlier") | (
        F.datediff("later", "date") < F.datediff("date", "earlier")
    )
    nearest_ex_date = F.when(later_is_nearer, F.col("later")).otherwise(
        F.col("earlier")
    )
    return (
        asof_join(jumps, ex_dates.withColumn("earlier", F.col("date")))
        .transform(asof_join, ex_dates.withColumn("later", F.col("date")), "forward")
        .select(*jumps.columns, nearest_ex_date.alias("nearest_action"))
    )


def _violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the rule names whose violation condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
