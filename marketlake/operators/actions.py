"""Corporate actions: field labels by category, daily aggregation, and diffs between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import lookup
from marketlake.operators.asof import asof_join
from marketlake.operators.ranking import with_row_number

# Each category's label and the meaning of c1 to c4. Distributions are per 10 shares, share counts in 10,000s.
_SHARE_FIELDS = {
    "c1": "float_before",
    "c2": "total_before",
    "c3": "float_after",
    "c4": "total_after",
}
CATEGORIES = {
    1: (
        "distribution",
        {"c1": "cash", "c2": "rights_price", "c3": "bonus", "c4": "rights"},
    ),
    2: ("bonus_listing", _SHARE_FIELDS),
    3: ("locked_listing", _SHARE_FIELDS),
    4: ("unknown_change", {}),
    5: ("capital_change", _SHARE_FIELDS),
    6: ("new_issue", {"c2": "price", "c3": "quantity"}),
    7: ("buyback", _SHARE_FIELDS),
    8: ("issue_listing", _SHARE_FIELDS),
    9: ("transfer_listing", _SHARE_FIELDS),
    10: ("convertible_listing", _SHARE_FIELDS),
    11: ("split", {"c3": "ratio"}),
    12: ("locked_consolidation", {"c3": "ratio"}),
    13: ("call_warrant", {"c1": "strike", "c3": "units"}),
    14: ("put_warrant", {"c1": "strike", "c3": "units"}),
}

VALUE_COLUMNS = ("c1", "c2", "c3", "c4")
# Columns that define a record's content, independent of its position in the file.
RECORD_COLUMNS = ("symbol", "date", "category", *VALUE_COLUMNS)


def is_distribution() -> Column:
    """Return whether an action pays cash, or issues bonus shares or rights."""
    return F.col("category") == 1


def is_split() -> Column:
    """Return whether an action is a split or reverse split with a positive ratio."""
    return (F.col("category") == 11) & (F.col("c3") > 0)


def is_price_action() -> Column:
    """Return whether an action adjusts the previous close."""
    return is_distribution() | is_split()


def is_share_event() -> Column:
    """Return whether an action reports the share capital before and after it."""
    return F.col("category").isin(2, 3, 5, 7, 8, 9, 10)


def label_actions(actions: DataFrame) -> DataFrame:
    """Add each record's category label, field names for c1 to c4, and `position` ordered by symbol, date and seq."""
    columns = [
        lookup(
            "category", {category: label for category, (label, _) in CATEGORIES.items()}
        ).alias("label")
    ]
    for value_col in VALUE_COLUMNS:
        names = {
            category: fields[value_col]
            for category, (_, fields) in CATEGORIES.items()
            if value_col in fields
        }
        columns += [lookup("category", names).alias(f"{value_col}_name"), value_col]
    ordered = with_row_number(actions, ["symbol", "date", "seq"], "position")
    return ordered.select("seq", "position", "symbol", "date", "category", *columns)


def aggregate_daily_actions(actions: DataFrame) -> DataFrame:
    """Aggregate the actions that affect prices or share counts into one `day` struct per symbol and date.

    Price actions contribute their count, total cash, bonus and rights, last positive rights price and combined split.
    Share events contribute (float, total) pairs: `shares` after the day's last event, `shares_before` before its first,
    and `first_shares` after the first that leaves a positive float. Records within a day are ordered by seq.
    """
    is_payout, seq = is_distribution(), F.col("seq")
    share_seq = F.when(is_share_event(), seq)
    shares_before = F.struct(F.col("c1").alias("float"), F.col("c2").alias("total"))
    shares_after = F.struct(F.col("c3").alias("float"), F.col("c4").alias("total"))
    daily_summary = F.struct(
        F.count_if(is_price_action()).alias("actions"),
        F.sum(F.when(is_payout, F.col("c1"))).alias("cash"),
        F.sum(F.when(is_payout, F.col("c3"))).alias("bonus"),
        F.sum(F.when(is_payout, F.col("c4"))).alias("rights"),
        F.max_by("c2", F.when(is_payout & (F.col("c2") > 0), seq)).alias(
            "rights_price"
        ),
        F.product(F.when(is_split(), F.col("c3"))).alias("split"),
        F.max_by(shares_after, share_seq).alias("shares"),
        F.min_by(shares_before, share_seq).alias("shares_before"),
        F.min_by(shares_after, F.when(F.col("c3") > 0, share_seq)).alias(
            "first_shares"
        ),
    )
    relevant_actions = actions.filter(is_price_action() | is_share_event())
    return relevant_actions.groupBy("symbol", "date").agg(daily_summary.alias("day"))


def align_actions(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each price action with `bar_date`, the date of its symbol's first bar on or after it, or null if none."""
    price_actions = actions.filter(is_price_action())
    bar_dates = (
        bars.select("symbol", "date").distinct().withColumn("bar_date", F.col("date"))
    )
    aligned_dates = asof_join(
        price_actions.select("symbol", "date").distinct(), bar_dates, "forward"
    )
    return price_actions.join(aligned_dates, ["symbol", "date"]).select(
        *actions.columns, "bar_date"
    )


def action_revisions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct records whose counts differ between two snapshots, with the change type in `change`."""
    is_new = F.col("is_new")
    stored_count = F.col("stored_count")
    new_count = F.col("new_count")
    change_type = (
        F.when(stored_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        stored.select(*RECORD_COLUMNS, F.lit(False).alias("is_new"))
        .union(new.select(*RECORD_COLUMNS, F.lit(True).alias("is_new")))
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.count_if(~is_new).alias("stored_count"),
            F.count_if(is_new).alias("new_count"),
        )
        .filter(stored_count != new_count)
        .withColumn("change", change_type)
    )


def find_changed_symbols(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return symbols whose action values or order differ between two snapshots in a way that can affect a bar."""
    joined = (
        aggregate_daily_actions(stored)
        .withColumnRenamed("day", "old_day")
        .join(aggregate_daily_actions(new), ["symbol", "date"], "full")
    )
    return joined.filter(~F.equal_null("old_day", "day")).select("symbol").distinct()
