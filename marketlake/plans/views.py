"""SQL access to a store: every table by name, and the price views `v_{stock,etf}_{bfq,hfq,qfq}`.

All are permanent objects in the store's database. Other sessions on the same catalog, and other applications that
share a metastore, can query them without this library and see each subsequent commit atomically.
"""

from datetime import date

from pyspark.sql import DataFrame

from marketlake.functions.symbols import ADJUSTED_CLASSES, class_predicate_sql
from marketlake.operators.bars import get_symbol_history
from marketlake.operators.prices import (
    ADJUSTMENTS,
    PRICE_DIGITS,
    Adjustment,
    build_price_columns,
)
from marketlake.plans.derived import DERIVED_THROUGH
from marketlake.schemas import (
    ADJUST_FACTORS,
    CORE_TABLES,
    DAILY_BARS,
    DAILY_METRICS,
    PRICED_BARS,
)
from marketlake.store import Store
from marketlake.tables import define_view

# `priced_bars` holds every stock and fund bar through the last derived date, with its metrics and factor. Later bars
# come from `daily_bars`. The cutoff date is published with the bars, so Spark treats it as a constant and no join is
# needed. A symbol's class is determined by its prefix, so Spark can apply the class filter in every scan.
_SERVED_BARS_SQL = """
    SELECT {bar}, {metrics}, coalesce(hfq_factor, 1) AS hfq_factor, year
    FROM {database}.priced_bars WHERE date <= {derived_through}
    UNION ALL
    SELECT {bar}, {no_metrics}, 1, year
    FROM {database}.daily_bars WHERE year >= year({derived_through}) AND date > {derived_through} AND ({is_priced})"""
_DERIVED_THROUGH_SQL = (
    "(SELECT date(coalesce(notes['{note}'], '0000-01-01')) FROM {database}.published)"
)
# Each symbol has one latest factor. The GROUP BY tells Spark that the join key is unique, so it can eliminate the join
# from queries that use no factor.
_WITH_LATEST_FACTOR_SQL = """(
    SELECT bars.*, coalesce(latest.latest_factor, 1) AS latest_factor
    FROM {database}.served_bars bars
    LEFT JOIN (SELECT symbol, max(latest_factor) AS latest_factor FROM {database}.latest_factors GROUP BY symbol) latest
    ON latest.symbol = bars.symbol)"""


def view_name(security_class: str, adjustment: Adjustment) -> str:
    """Return the name of a price view, such as `v_stock_qfq`."""
    return f"v_{security_class}_{adjustment}"


def publish_views(store: Store) -> None:
    """Create any missing core tables, and update every view to its current definition. No data is modified.

    Bars that have not been derived yet are served with factor 1 and null metrics.
    """
    for table in CORE_TABLES:
        store.register(table)
    for name, query in _build_view_definitions(store.database).items():
        define_view(store.spark, f"{store.database}.{name}", query)


def read_priced_history(
    store: Store, symbol: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one symbol's bars in an inclusive date range, sorted by date, with any available metrics and factors.

    Prunes to the year partitions in the range and, for derived bars, to the symbol's bucket. Requires `publish_views`.
    """
    served_df = store.spark.sql(f"SELECT * FROM {store.database}.served_bars")
    other_classes_df = store.spark.table(store.register(DAILY_BARS)).filter(
        f"NOT ({class_predicate_sql(ADJUSTED_CLASSES)})"
    )
    return get_symbol_history(
        served_df.unionByName(other_classes_df, allowMissingColumns=True),
        symbol,
        start,
        end,
    ).drop("year")


def _build_view_definitions(database: str) -> dict[str, str]:
    """Return the SQL query of each view, keyed by view name, in dependency order."""
    metric_columns = [
        name for name in DAILY_METRICS.columns if name not in DAILY_BARS.columns
    ]
    served_bars_sql = _SERVED_BARS_SQL.format(
        database=database,
        bar=", ".join(DAILY_BARS.columns),
        metrics=", ".join(metric_columns),
        no_metrics=", ".join(["NULL"] * len(metric_columns)),
        derived_through=_DERIVED_THROUGH_SQL.format(
            database=database, note=DERIVED_THROUGH
        ),
        is_priced=class_predicate_sql(ADJUSTED_CLASSES),
    )
    queries = {"served_bars": served_bars_sql}
    for view, required_column in (
        (DAILY_METRICS, "preclose"),
        (ADJUST_FACTORS, "hfq_factor"),
    ):
        columns = ", ".join(view.columns)
        queries[view.name] = (
            f"SELECT {columns} FROM {database}.{PRICED_BARS.name} WHERE {required_column} IS NOT NULL"
        )
    for adjustment in ADJUSTMENTS:
        source = (
            f"{database}.served_bars"
            if adjustment == "hfq"
            else _WITH_LATEST_FACTOR_SQL.format(database=database)
        )
        for name in PRICE_DIGITS:
            columns = ", ".join(build_price_columns(name, adjustment))
            queries[view_name(name, adjustment)] = (
                f"SELECT {columns} FROM {source} WHERE {class_predicate_sql([name])}"
            )
    return queries
