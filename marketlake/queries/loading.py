"""Queries that load and update a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.symbols import symbol_class
from marketlake.operators.coverage import table_summary
from marketlake.plans import daily_bars, minute_bars
from marketlake.plans.derived import read_derived_history, refresh_derived
from marketlake.plans.update import rebuild, run_daily_update
from marketlake.plans.views import view_name
from marketlake.queries.inputs import Inputs
from marketlake.schemas import (
    ADJUST_FACTORS,
    ARCHIVES,
    BAR_FILES,
    CORPORATE_ACTIONS,
    CSV_FILES,
    DAILY_BARS,
    DAILY_METRICS,
    HOLIDAYS,
    MINUTE_BARS,
    SECTOR_MEMBERS,
    SECTORS,
    SYMBOL_CLASSES,
    SYMBOL_NAMES,
    TICKS,
    Table,
)
from marketlake.store import TableVersion, Store


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily bar files into a new store and return its daily bars."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    daily_bars.initial_load(store, inputs.read(BAR_FILES))
    return store.read(DAILY_BARS)


def daily_update_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily update as of the latest archive date and return the stored metrics and factors."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS, CORPORATE_ACTIONS, HOLIDAYS)
    run_daily_update(store, inputs, inputs.run_date())
    return _read_derived_rows(store)


def incremental_update_run(spark: SparkSession, folder: str) -> DataFrame:
    """Like `daily_update_run`, but start with derived tables and recompute only new dates and changed symbols."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS, CORPORATE_ACTIONS, HOLIDAYS)
    refresh_derived(store)
    run_daily_update(store, inputs, inputs.run_date(), incremental=True)
    return _read_derived_rows(store)


def resume_update_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the daily update after the `daily_bars` step, resume it, and summarize the tables it maintains."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS, CORPORATE_ACTIONS, HOLIDAYS)
    run_date = inputs.run_date()
    run_daily_update(store, inputs, run_date, stop_after="daily_bars")
    reopened = Store.open(spark, store.root)
    run_daily_update(reopened, inputs, run_date)
    base_tables = (
        DAILY_BARS,
        SYMBOL_CLASSES,
        CORPORATE_ACTIONS,
        HOLIDAYS,
        SECTORS,
        SECTOR_MEMBERS,
        SYMBOL_NAMES,
    )
    derived_dfs = dict.fromkeys(
        (DAILY_METRICS, ADJUST_FACTORS), read_derived_history(reopened)
    )
    return table_summary(
        {table: reopened.read(table) for table in base_tables} | derived_dfs
    )


def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a store from raw history files and archives, and return stock and ETF prices from its views."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    rebuild(store, inputs.read(BAR_FILES), inputs, inputs.run_date())

    def read_prices(class_name: str) -> DataFrame:
        unadjusted, adjusted = (
            spark.table(f"{store.database}.{view_name(class_name, kind)}")
            for kind in ("bfq", "qfq")
        )
        adjusted = adjusted.select("symbol", "date", F.col("close").alias("qfq_close"))
        joined = unadjusted.join(adjusted, ["symbol", "date"]).withColumn(
            "class", F.lit(class_name)
        )
        return joined.select(
            "symbol",
            "date",
            "class",
            "close",
            "preclose",
            "turnover",
            "hfq_factor",
            "qfq_close",
        )

    return read_prices("stock").union(read_prices("etf"))


def incremental_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Append bars after the latest stored date and return the daily table with the new rows flagged."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS)
    base_version = store.edition(DAILY_BARS)
    daily_bars.append_new_days(store, inputs.read(ARCHIVES), inputs.run_date())
    return _read_with_appended_flag(store, DAILY_BARS, base_version)


def backfill_daily_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill bars missed by earlier runs and return them with the reason each was missing."""
    inputs = Inputs(spark, folder)
    return daily_bars.backfill_gaps(inputs.new_store(DAILY_BARS), inputs.read(ARCHIVES))


def upsert_revised_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert revised prices from the latest deliveries and return the daily table with each bar's outcome."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(DAILY_BARS)
    upserted = daily_bars.upsert_revisions(
        store, inputs.read(ARCHIVES), inputs.run_date()
    )
    outcomes = store.read(DAILY_BARS).join(
        upserted.select("symbol", "date", "outcome"), ["symbol", "date"], "left"
    )
    return outcomes.fillna({"outcome": "kept"}).select(*DAILY_BARS.columns, "outcome")


def incremental_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Append bars built from ticks after the latest stored date and return the minute table with new rows flagged."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(MINUTE_BARS)
    base_version = store.edition(MINUTE_BARS)
    minute_bars.append_new_minutes(store, inputs.read(TICKS), inputs.run_date(TICKS))
    return _read_with_appended_flag(store, MINUTE_BARS, base_version)


def load_minute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing bars from the minute files and return the minute table with the new rows flagged."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(MINUTE_BARS)
    base_version = store.edition(MINUTE_BARS)
    minute_bars.load_minute_files(store, inputs.read(BAR_FILES))
    return _read_with_appended_flag(store, MINUTE_BARS, base_version)


def import_minute_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Import only the fully valid CSV files into a new store and return its minute table."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    minute_bars.import_minute_csv(store, inputs.read(CSV_FILES))
    return store.read(MINUTE_BARS)


def _read_with_appended_flag(
    store: Store, table: Table, base_version: TableVersion
) -> DataFrame:
    """Read the table with an `appended` column that is true for rows added since `base_version`."""
    old, new = (
        store.read(table, edition=version)
        for version in (base_version, store.edition(table).appended_to(base_version))
    )
    return old.withColumn("appended", F.lit(False)).union(
        new.withColumn("appended", F.lit(True))
    )


def _read_derived_rows(store: Store) -> DataFrame:
    classified = read_derived_history(store).withColumn("class", symbol_class())
    return classified.select(
        "symbol",
        "date",
        "class",
        "close",
        "preclose",
        "change_pct",
        "turnover",
        "floatmv",
        "hfq_factor",
    )
