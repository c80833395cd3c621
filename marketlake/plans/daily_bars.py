"""Jobs that load, backfill and validate the daily bar table, or migrate it from another warehouse.

The symbol class table is committed atomically with the bars, so the two stay consistent.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes
from marketlake.operators.bars import deduplicate_bars, symbol_classes
from marketlake.operators.quality import check_daily_bars
from marketlake.plans.derived import DERIVED_THROUGH, derived_through
from marketlake.plans.faults import reporting_faults
from marketlake.plans.upkeep import in_turn
from marketlake.plans.views import publish_views
from marketlake.runtime import (
    alongside,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from marketlake.schemas import (
    DAILY_BARS,
    LATEST_FACTORS,
    MINUTE_BARS,
    PRICED_BARS,
    PRICE_COLUMNS,
    SYMBOL_CLASSES,
    Table,
)
from marketlake.sources.archives import filter_day_archives
from marketlake.sources.bar_files import (
    find_bar_file_faults,
    load_history_files,
    read_daily_bars,
)
from marketlake.sources.snapshots import (
    get_first_delivered_bars,
    get_last_delivered_bars,
    read_snapshots,
    find_snapshot_errors,
)
from marketlake.store import TableChange, Store

log = logging.getLogger(__name__)

_KEY_COLUMNS = list(DAILY_BARS.key)

CLEAN_BARS = replace(DAILY_BARS, name="clean_daily_bars")
QUARANTINED_BARS = replace(
    DAILY_BARS,
    name="quarantined_daily_bars",
    schema=f"{DAILY_BARS.schema}, rules array<string>",
)


@in_turn
def initial_load(store: Store, files: DataFrame | str, strict: bool = False) -> bool:
    """Load day files from a table, directory tree or zip if the store has no daily bars. Return whether the load ran."""
    store.check_version()
    with alongside(store.spark, lambda: publish_views(store)):
        if not store.is_empty(DAILY_BARS):
            log.info("%s already holds daily bars; nothing is loaded", store.root)
            return False
        files = load_history_files(store.spark, files, "*.day")
        with reporting_faults(
            store, "initial_load", find_bar_file_faults(files, "day"), strict
        ):
            _append_later_bars(store, deduplicate_bars(read_daily_bars(files)))
        return True


@in_turn
def append_new_days(
    store: Store, archives: DataFrame, today: date, strict: bool = False
) -> None:
    """Append the snapshot bars dated after the table's latest date, from archives up to `today`.

    Archives are pruned by file name, so those outside the range are never opened. Earlier gaps are handled by
    `backfill_gaps`.
    """
    latest_date = store.latest_date(DAILY_BARS)

    def is_new(date_col: str) -> Column:
        return F.col(date_col) > latest_date if latest_date else F.lit(True)

    pending_archives = filter_day_archives(archives).filter(
        is_new("archive_date") & (F.col("archive_date") <= today)
    )
    snapshots, snapshot_count = checkpoint_with_count(read_snapshots(pending_archives))
    if not snapshot_count:
        log.info("no snapshot has landed for the days after %s", latest_date)
        return
    with reporting_faults(
        store, "append_new_days", find_snapshot_errors(snapshots), strict
    ):
        _append_later_bars(
            store, get_first_delivered_bars(snapshots).filter(is_new("date"))
        )


@in_turn
def backfill_gaps(store: Store, archives: DataFrame, strict: bool = False) -> DataFrame:
    """Backfill missing bars from snapshots up to the table's latest date, and return them with a `reason`.

    The reason is new_symbol, missed_day (no symbol had a bar on that date) or missed_bar.
    """
    reason = (
        F.when(F.isnull("class"), "new_symbol")
        .when(F.isnull("is_loaded_day"), "missed_day")
        .otherwise("missed_bar")
    )
    snapshots = checkpoint(read_snapshots(archives))
    with reporting_faults(
        store, "backfill_gaps", find_snapshot_errors(snapshots), strict
    ):
        incoming_bars = get_first_delivered_bars(snapshots).filter(
            F.col("date") <= store.latest_date(DAILY_BARS)
        )
        incoming_bars, years = store.locate(DAILY_BARS, incoming_bars)
        stored_bars = store.read(DAILY_BARS, years)
        # Safe to broadcast: there is at most one row per calendar day.
        loaded_days = F.broadcast(
            stored_bars.select("date")
            .distinct()
            .withColumn("is_loaded_day", F.lit(True))
        )
        missing_bars, missing_count = checkpoint_with_count(
            incoming_bars.join(stored_bars, _KEY_COLUMNS, "left_anti")
            .join(store.read(SYMBOL_CLASSES), "symbol", "left")
            .join(loaded_days, "date", "left")
            .select(*DAILY_BARS.columns, reason.alias("reason"))
        )
        if missing_count:
            commit_past_bars(store, missing_bars, TableChange(DAILY_BARS, missing_bars))
    return missing_bars


@in_turn
def upsert_revisions(
    store: Store, archives: DataFrame, today: date, strict: bool = False
) -> DataFrame:
    """Upsert the latest delivered version of each bar up to `today`, and return the written bars with their `outcome`.

    A bar is inserted if it is missing and updated if any of its prices differ. Only year partitions containing an
    updated bar are rewritten.
    """
    prices = F.struct(*PRICE_COLUMNS)
    outcome = F.when(F.isnull("stored_prices"), "inserted").otherwise("updated")
    snapshots = checkpoint(read_snapshots(archives))
    with reporting_faults(
        store, "upsert_revisions", find_snapshot_errors(snapshots), strict
    ):
        incoming_bars, years = store.locate(
            DAILY_BARS,
            get_last_delivered_bars(snapshots).filter(F.col("date") <= today),
        )
        revisions, stats = checkpoint_with_metrics(
            incoming_bars.join(
                store.read(DAILY_BARS, years).select(
                    *_KEY_COLUMNS, prices.alias("stored_prices")
                ),
                _KEY_COLUMNS,
                "left",
            )
            .filter(~F.equal_null("stored_prices", prices))
            .select(*DAILY_BARS.columns, outcome.alias("outcome")),
            bars=F.count("*"),
            revised_years=F.collect_set(
                F.when(F.col("outcome") == "updated", F.year("date"))
            ),
        )
        if stats.bars:
            commit_past_bars(
                store,
                revisions,
                store.updating(DAILY_BARS, revisions, stats.revised_years),
            )
    return revisions


def commit_past_bars(store: Store, new_bars: DataFrame, *changes: TableChange) -> None:
    """Commit the changes that write `new_bars`, which may have any date, together with their symbol classes.

    The price views read already derived dates from the priced bar table, so bars on those dates are upserted there too.
    Until the next derivation, a revised bar keeps its existing metrics and a new bar has null metrics.
    """
    if last_derived_date := derived_through(store):
        late_bars = new_bars.filter(
            in_classes(ADJUSTED_CLASSES) & (F.col("date") <= last_derived_date)
        )
        late_bars, partitions = store.locate(
            PRICED_BARS, late_bars.select(DAILY_BARS.columns)
        )
        if partitions:
            metrics = store.read(PRICED_BARS, partitions).drop(
                *PRICE_COLUMNS, "amount", "volume"
            )
            changes += (
                store.updating(
                    PRICED_BARS,
                    late_bars.join(metrics, _KEY_COLUMNS, "left"),
                    partitions,
                ),
            )
    store.commit(*changes, _rebuild_symbol_classes(store, new_bars))


def _append_later_bars(store: Store, bars: DataFrame) -> None:
    staged = store.stage(TableChange(DAILY_BARS, bars))
    if staged.batch:
        store.commit(staged, _rebuild_symbol_classes(store, store.read_staged(staged)))


def _rebuild_symbol_classes(store: Store, new_bars: DataFrame) -> TableChange:
    """Return a change that rebuilds the class table from its symbols and `new_bars`, without scanning stored bars."""
    symbols = (
        store.read(SYMBOL_CLASSES).select("symbol").union(new_bars.select("symbol"))
    )
    return store.replacing(SYMBOL_CLASSES, symbol_classes(symbols))


@in_turn
def adopt_tables(store: Store, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite the store's tables with the given DataFrames in a single commit, deduplicating bars.

    Replacing the daily bars also rebuilds the symbol classes and clears the derived tables until they are recomputed.
    """
    replacements = {
        table: (
            deduplicate_bars(df, table.time)
            if table in (DAILY_BARS, MINUTE_BARS)
            else df
        )
        for table, df in tables.items()
    }
    if DAILY_BARS in tables:
        replacements[SYMBOL_CLASSES] = symbol_classes(tables[DAILY_BARS])
        if not store.is_empty(PRICED_BARS):
            replacements |= {
                table: store.read(table).limit(0)
                for table in (PRICED_BARS, LATEST_FACTORS)
            }
    changes = (store.replacing(table, df) for table, df in replacements.items())
    store.commit(
        *changes, notes={DERIVED_THROUGH: None} if DAILY_BARS in tables else None
    )


@in_turn
def validate_daily_bars(
    store: Store, bars: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Split deduplicated bars into clean and quarantine tables, and return one row per symbol, date and violated rule.

    Duplicate rows are reported but do not cause the retained bar to be quarantined.
    """
    checked_bars = checkpoint(check_daily_bars(bars, holidays))
    is_clean = F.size("bar_rules") == 0
    store.commit(
        store.replacing(CLEAN_BARS, checked_bars.filter(is_clean)),
        store.replacing(
            QUARANTINED_BARS,
            checked_bars.filter(~is_clean).withColumnRenamed("bar_rules", "rules"),
        ),
    )
    return checked_bars.select(
        "symbol",
        "date",
        F.explode(F.concat("row_rules", "bar_rules")).alias("rule"),
        "stored_rows",
    )
