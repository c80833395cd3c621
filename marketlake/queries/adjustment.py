"""Queries for daily metrics, adjustment factors and adjusted prices."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.symbols import class_predicate_sql, symbol_class
from marketlake.operators import actions, relink
from marketlake.operators.bars import deduplicate_bars, get_symbol_history, where_equal
from marketlake.operators.prices import (
    ADJUSTMENTS,
    PRICE_DIGITS,
    compute_adjusted_prices,
    latest_factors,
)
from marketlake.plans import views
from marketlake.plans.daily_bars import append_new_days
from marketlake.plans.derived import (
    apply_action_edition,
    read_derived_history,
    refresh_derived,
    store_derived,
)
from marketlake.plans.dimensions import read_landed_actions, refresh_actions
from marketlake.plans.views import publish_views, view_name
from marketlake.queries.inputs import Inputs
from marketlake.runtime import alongside, checkpoint
from marketlake.schemas import (
    ADJUST_FACTORS,
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    DAILY_METRICS,
    RECODED_ACTIONS,
    RECODED_BARS,
    RECODED_LISTING,
    SYMBOL_LISTING,
)
from marketlake.sources.listings import get_listed_names
from marketlake.store import Store
from marketlake.tables import define_view

DEFAULT_SYMBOL = "sz000001"
DEFAULT_CONDITIONS = MappingProxyType({"class": "stock", "date": date(2025, 9, 19)})

PRICE_VIEWS = [
    view_name(name, adjustment) for name in PRICE_DIGITS for adjustment in ADJUSTMENTS
]
VIEW_ROW_QUERIES = [
    f"SELECT '{view}' AS view_name, symbol, date, close, floatmv FROM {view}"
    for view in PRICE_VIEWS
]
VIEWS_BY_SYMBOL_SQL = f"""
    SELECT :stage AS stage, view_name, symbol, count(*) AS row_count, max(date) AS last_date,
           min_by(close, date) AS first_close, max_by(close, date) AS last_close, max_by(floatmv, date) AS last_floatmv
    FROM ({" UNION ALL ".join(VIEW_ROW_QUERIES)})
    GROUP BY view_name, symbol"""
VIEW_BY_YEAR_SQL = """
    SELECT :view AS view_name, year(date) AS year, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
           sum(volume) AS volume, min(close) AS min_close, max(close) AS max_close
    FROM IDENTIFIER(:database || '.' || :view)
    GROUP BY year(date)"""
VIEW_SHAPE_SQL = """
    SELECT :stage AS stage, :view AS view_name, symbol, int(:columns) AS column_count, count(*) AS row_count,
           min_by(close, date) AS first_close, max_by(close, date) AS last_close
    FROM IDENTIFIER(:view)
    GROUP BY symbol"""


def align_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Match every dividend, bonus issue, rights issue and split to the bar on which it takes effect."""
    inputs = Inputs(spark, folder)
    return actions.align_actions(
        inputs.read(CORPORATE_ACTIONS), inputs.read(DAILY_BARS)
    )


def ex_rights_preclose(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock and fund bar with the price-affecting actions effective on it and its ex-rights preclose."""
    action_columns = ("actions", "cash", "bonus", "rights", "rights_price", "split")
    return (
        Inputs(spark, folder)
        .history()
        .select("symbol", "date", "prev_close", *action_columns, "preclose")
    )


def shares_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock and fund bar with the share capital as of that date, and the source of that figure."""
    return (
        Inputs(spark, folder)
        .history()
        .select("symbol", "date", "float_shares", "total_shares", "source")
    )


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each stock's and fund's ex-rights preclose, change, amplitude, turnover and market values."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    store_derived(store, inputs.daily_bars(), inputs.read(CORPORATE_ACTIONS))
    return read_derived_history(store).select(DAILY_METRICS.columns)


def adjust_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cumulative backward-adjustment factor of every stock and fund bar."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    store_derived(store, inputs.daily_bars(), inputs.read(CORPORATE_ACTIONS))
    return read_derived_history(store).select(ADJUST_FACTORS.columns)


def latest_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's and fund's latest factor, which converts backward-adjusted prices to forward-adjusted."""
    return latest_factors(Inputs(spark, folder).history())


def restate_changed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the landed corporate actions to the stored metrics and factors, and return the restated bars."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS, CORPORATE_ACTIONS)
    with alongside(spark, lambda: refresh_derived(store)):
        landed_actions = read_landed_actions(
            store, inputs.read(ARCHIVES), inputs.cipher_table()
        )
    return apply_action_edition(store, landed_actions)


def relink_changed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-adjusted stock and fund prices across code changes, flagging ambiguous codes as `unresolved`."""
    bars, all_actions, names = _union_recoded_inputs(Inputs(spark, folder))
    code_changes = checkpoint(relink.find_code_changes(bars, names))
    unresolved = relink.find_unresolved_symbols(names, code_changes).withColumn(
        "unresolved", F.lit(True)
    )
    prices = relink.compute_relinked_prices(
        deduplicate_bars(bars), all_actions, code_changes
    )
    return (
        prices.join(unresolved, "symbol", "left")
        .fillna(False, "unresolved")
        .select(*prices.columns, "unresolved")
    )


def relink_recoded_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's and fund's unrounded adjusted closes and factors across code changes, by current code."""
    bars, all_actions, names = _union_recoded_inputs(Inputs(spark, folder))
    return relink.compute_relinked_history(
        deduplicate_bars(bars), all_actions, relink.find_code_changes(bars, names)
    )


def stock_bfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of unadjusted stock prices, with their metrics and both factors."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_stock_bfq")


def stock_hfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of backward-adjusted stock prices, anchored to the first bar's price."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_stock_hfq")


def stock_qfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of forward-adjusted stock prices, anchored to the latest bar's price."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_stock_qfq")


def etf_bfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of unadjusted fund prices, with their metrics and both factors."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_etf_bfq")


def etf_hfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of backward-adjusted fund prices, anchored to the first bar's price."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_etf_hfq")


def etf_qfq(spark: SparkSession, folder: str) -> DataFrame:
    """Read the view of forward-adjusted fund prices, anchored to the latest bar's price."""
    return spark.table(f"{_build_serving_store(spark, folder).database}.v_etf_qfq")


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each of the six price views by year, querying them by name in SQL."""
    database = _build_serving_store(spark, folder).database
    summaries = (
        spark.sql(VIEW_BY_YEAR_SQL, {"database": database, "view": view})
        for view in PRICE_VIEWS
    )
    return reduce(DataFrame.union, summaries)


def serve_other_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each price view from a second, SQL-only session before and after an update."""
    inputs = Inputs(spark, folder)
    store = _build_serving_store(spark, folder)
    reader = spark.newSession()
    reader.sql(f"USE {store.database}")

    def read_views(stage: str) -> DataFrame:
        return reader.sql(VIEWS_BY_SYMBOL_SQL, {"stage": stage})

    before = checkpoint(read_views("before"))
    with alongside(
        spark, lambda: append_new_days(store, inputs.read(ARCHIVES), inputs.run_date())
    ):
        refresh_actions(store, inputs.read(ARCHIVES), inputs.cipher_table())
    refresh_derived(store)
    return before.union(read_views("after"))


def replace_view_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an upgrade: summarize the price views from a second session before and after `publish_views`.

    The views are first set to a state that an older release might have left: one is current, one is missing, and the
    others expose only unadjusted closes.
    """
    store = _build_serving_store(spark, folder)
    reader = spark.newSession()
    reader.sql(f"USE {store.database}")
    current_view = view_name("etf", "bfq")
    missing_view = view_name("etf", "hfq")
    for name in PRICE_DIGITS:
        legacy_sql = f"SELECT symbol, date, close FROM {store.database}.daily_bars WHERE {class_predicate_sql([name])}"
        for view in {view_name(name, adjustment) for adjustment in ADJUSTMENTS} - {
            current_view,
            missing_view,
        }:
            define_view(spark, f"{store.database}.{view}", legacy_sql)
    spark.sql(f"DROP VIEW {store.database}.{missing_view}")

    def read_view(stage: str, view: str) -> DataFrame:
        return reader.sql(
            VIEW_SHAPE_SQL,
            {"stage": stage, "view": view, "columns": len(reader.table(view).columns)},
        )

    before = checkpoint(
        reduce(
            DataFrame.union,
            (read_view("before", view) for view in PRICE_VIEWS if view != missing_view),
        )
    )
    publish_views(store)
    return reduce(
        DataFrame.union, (read_view("after", view) for view in PRICE_VIEWS), before
    )


def bar_history(
    spark: SparkSession,
    folder: str,
    symbol: str = DEFAULT_SYMBOL,
    start: date | None = date(2025, 6, 1),
    end: date | None = date(2025, 8, 29),
) -> DataFrame:
    """Return one symbol's unadjusted bars in an inclusive date range, sorted by date. Either bound may be None."""
    return get_symbol_history(Inputs(spark, folder).daily_bars(), symbol, start, end)


def priced_history(
    spark: SparkSession,
    folder: str,
    symbol: str = DEFAULT_SYMBOL,
    start: date | None = date(2025, 6, 1),
    end: date | None = date(2025, 8, 29),
) -> DataFrame:
    """Return `bar_history` with metrics and factors, reading only the store's year partitions in the range."""
    return views.read_priced_history(
        _build_serving_store(spark, folder), symbol, start, end
    )


def metric_history(
    spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the full history of one stock's or fund's daily metrics, sorted by date."""
    return get_symbol_history(
        Inputs(spark, folder).history().select(DAILY_METRICS.columns), symbol
    )


def adjusted_history(
    spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return one stock's full forward-adjusted history with its metrics, sorted by date."""
    inputs = Inputs(spark, folder)
    return get_symbol_history(
        compute_adjusted_prices(
            inputs.daily_bars(), inputs.read(CORPORATE_ACTIONS), "stock", "qfq"
        ),
        symbol,
    )


def market_cross_section(
    spark: SparkSession,
    folder: str,
    conditions: Mapping[str, Any] | None = DEFAULT_CONDITIONS,
) -> DataFrame:
    """Return the daily metrics with each symbol's class, filtered by equality on every column in `conditions`."""
    metrics = Inputs(spark, folder).history().withColumn("class", symbol_class())
    return where_equal(
        metrics.select("date", "symbol", "class", *DAILY_METRICS.columns[2:]),
        conditions,
    )


def _union_recoded_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Union the bars, actions and listed names with the separate feed of securities whose code has changed."""
    # Break ties on seq by ordering actions from the recoded feed last.
    recoded_actions = inputs.read(RECODED_ACTIONS).withColumn(
        "seq", F.expr("seq + 0.5")
    )
    return (
        inputs.read(DAILY_BARS).unionByName(inputs.read(RECODED_BARS)),
        inputs.read(CORPORATE_ACTIONS).unionByName(recoded_actions),
        get_listed_names(
            inputs.read(SYMBOL_LISTING).unionByName(inputs.read(RECODED_LISTING))
        ),
    )


def _build_serving_store(spark: SparkSession, folder: str) -> Store:
    """Load all bars and actions, derive metrics and factors as the daily update does, and publish the views."""
    store = Inputs(spark, folder).new_store(DAILY_BARS, CORPORATE_ACTIONS)
    with alongside(spark, lambda: publish_views(store)):
        refresh_derived(store)
    return store
