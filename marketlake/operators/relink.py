"""Detect security code changes and link price histories across them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes
from marketlake.operators.adjust import derive_history
from marketlake.operators.graph import resolve_roots
from marketlake.operators.prices import build_price_columns, with_latest_factor
from marketlake.runtime import checkpoint

# Exchanges add temporary name prefixes for special treatment, ex-dividend or ex-rights, and first trading days.
_NAME_NOISE_PATTERN = r"\A(?:\*?ST|XD|XR|DR|[NC](?=\P{ASCII}))|[\s　]"


def find_code_changes(
    bars: DataFrame, listed_names: DataFrame, max_gap_days: int = 90
) -> DataFrame:
    """Find code changes confirmed by both listings and bars, as (old_symbol, new_symbol, last_date, first_date).

    A code changed if one symbol was delisted, another with the same class and name was listed in a later snapshot,
    and the new symbol's bars start within `max_gap_days` after the old symbol's last bar. Symbols that share a name
    are compared only if they are chronologically adjacent and their histories do not overlap.
    """
    name_window = Window.partitionBy("class", "name").orderBy("date", "ends")
    return (
        _get_history_boundaries(bars, listed_names)
        .withColumn(
            "old",
            F.lag(F.struct("symbol", "pulled_on", "date", "ends")).over(name_window),
        )
        .filter(
            F.col("old.ends")
            & ~F.col("ends")
            & (F.col("old.symbol") != F.col("symbol"))
        )
        .filter(F.col("old.pulled_on") < F.col("pulled_on"))
        .filter(F.datediff("date", "old.date") <= max_gap_days)
        .select("old.symbol", "symbol", "old.date", "date")
        .toDF("old_symbol", "new_symbol", "last_date", "first_date")
    )


def find_unresolved_symbols(listed_names: DataFrame, changes: DataFrame) -> DataFrame:
    """Find symbols that match an earlier or later symbol by name but have no code change, for manual review.

    Two symbols match if one was last listed under a name and the other first listed under it in a later snapshot. No
    change is detected if there are multiple successors, the classes differ, or the histories overlap, are too far
    apart or are missing.
    """
    boundaries = checkpoint(_get_listing_boundaries(listed_names))
    is_end = F.col("ends")
    pulled_on = F.col("pulled_on")
    name_bounds = boundaries.groupBy("name").agg(
        F.min(F.when(is_end, pulled_on)).alias("first_exit"),
        F.max(F.when(~is_end, pulled_on)).alias("last_entry"),
    )
    has_match = F.when(is_end, pulled_on < F.col("last_entry")).otherwise(
        pulled_on > F.col("first_exit")
    )
    resolved = changes.select("old_symbol", F.lit(True)).union(
        changes.select("new_symbol", F.lit(False))
    )
    candidates = boundaries.join(name_bounds, "name").filter(has_match)
    return (
        candidates.join(
            resolved.toDF("symbol", "ends"), ["symbol", "ends"], "left_anti"
        )
        .select("symbol")
        .distinct()
    )


def compute_relinked_prices(
    bars: DataFrame, actions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute forward-adjusted price view rows as if each `security` had always had its current code.

    `symbol` is the code that the bar was stored under. Changes and actions are handled as in `compute_relinked_history`.
    """
    stock_row, fund_row = (
        F.struct(*map(F.expr, build_price_columns(security_class, "qfq")[1:]))
        for security_class in ("stock", "etf")
    )
    prices = _relink_and_derive(bars, actions, changes).withColumn(
        "row", F.when(in_classes(["stock"]), stock_row).otherwise(fund_row)
    )
    return prices.select(
        F.col("symbol").alias("security"), F.col("traded_as").alias("symbol"), "row.*"
    )


def compute_relinked_history(
    bars: DataFrame, actions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute adjusted closes under each security's current `symbol`, continuous across code changes.

    `changes` has the output schema of `find_code_changes`, and may come from that function or from exchange notices.
    Chained changes are resolved transitively. Vendors often duplicate old actions under the new code, so each date
    uses only the newest code that has records on it. `traded_as` is the symbol that the bar was stored under.
    """
    hfq_close = F.col("close") * F.col("hfq_factor")
    return (
        _relink_and_derive(bars, actions, changes)
        .withColumns(
            {
                "hfq_close": hfq_close,
                "qfq_close": F.try_divide(hfq_close, "latest_factor"),
            }
        )
        .select(
            "symbol",
            "date",
            "traded_as",
            "close",
            "preclose",
            "hfq_factor",
            "hfq_close",
            "qfq_close",
        )
    )


def _relink_and_derive(
    bars: DataFrame, actions: DataFrame, changes: DataFrame
) -> DataFrame:
    changes = checkpoint(
        changes.withColumnsRenamed({"old_symbol": "node", "new_symbol": "parent"})
    )
    aliases = resolve_roots(changes).join(changes.select("node", "last_date"), "node")

    def map_to_current_symbol(df: DataFrame) -> DataFrame:
        column_updates = {
            "traded_as": F.col("symbol"),
            "symbol": F.coalesce("parent", "symbol"),
            "last_date": F.coalesce("last_date", F.lit(date.max)),
        }
        return df.join(
            aliases.withColumnRenamed("node", "symbol"), "symbol", "left"
        ).withColumns(column_updates)

    relinked_actions = map_to_current_symbol(actions)
    latest_codes = relinked_actions.groupBy("symbol", "date").agg(
        F.max("last_date").alias("last_date")
    )
    deduplicated_actions = relinked_actions.join(
        latest_codes, ["symbol", "date", "last_date"], "left_semi"
    )
    valid_bars = map_to_current_symbol(bars).filter(F.col("date") <= F.col("last_date"))
    return with_latest_factor(derive_history(valid_bars, deduplicated_actions))


def _get_listing_boundaries(listed_names: DataFrame) -> DataFrame:
    """Return the name and date from each symbol's first and last snapshots with a name; `ends` flags the last.

    A prefix can cause a long name to be truncated, so the longest name is used when a snapshot has several.
    """
    entry = F.struct("pulled_on", "name")
    name_sort_keys = (F.length("name"), "name")
    snapshot_day = F.unix_date("pulled_on")
    first_entry, last_entry = (
        F.max_by(entry, F.struct(date_key, *name_sort_keys))
        for date_key in (-snapshot_day, snapshot_day)
    )
    return (
        listed_names.withColumn(
            "name", F.regexp_replace("name", _NAME_NOISE_PATTERN, "")
        )
        .filter(F.col("class").isin(*ADJUSTED_CLASSES) & (F.col("name") != ""))
        .groupBy("symbol", "class")
        .agg(F.array(first_entry, last_entry).alias("entries"))
        .select("symbol", "class", F.posexplode("entries").alias("side", "entry"))
        .select("symbol", "class", "entry.*", (F.col("side") == 1).alias("ends"))
    )


def _get_history_boundaries(bars: DataFrame, listed_names: DataFrame) -> DataFrame:
    """Return the dates on which a history starts or `ends` under a name, with its symbol and first or last snapshot.

    Symbols that start or end on the same day under the same name are ambiguous and collapse to one row with a null
    symbol. The row count per name is therefore bounded by the number of dates, however many symbols share it.
    """
    date_ranges = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return (
        _get_listing_boundaries(listed_names)
        .join(date_ranges, "symbol")
        .withColumn(
            "date",
            F.when(F.col("ends"), F.col("last_date")).otherwise(F.col("first_date")),
        )
        .groupBy("class", "name", "date", "ends")
        .agg(
            F.when(F.count("*") == 1, F.min("symbol")).alias("symbol"),
            F.min("pulled_on").alias("pulled_on"),
        )
    )
