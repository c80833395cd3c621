"""Jobs that keep derived metrics and adjustment factors in sync with daily bars and corporate actions.

Both are stored with their bars in `priced_bars`, which backs the `daily_metrics` and `adjust_factors` views. The table
is bucketed by symbol, and each derivation task writes its own bucket. The same commit publishes each symbol's latest
factor, the last derived date, and the source versions of the bar and action tables. Any later write, including one
concurrent with the derivation, is therefore detected as not yet derived.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.functions.columns import any_of
from marketlake.operators.actions import find_changed_symbols
from marketlake.operators.adjust import continue_history, derive_history
from marketlake.operators.prices import latest_factors
from marketlake.plans.upkeep import in_turn
from marketlake.runtime import alongside, checkpoint, checkpoint_with_metrics
from marketlake.schemas import (
    CORPORATE_ACTIONS,
    DAILY_BARS,
    LATEST_FACTORS,
    PRICED_BARS,
    Table,
)
from marketlake.store import TableChange, TableVersion, Slices, Store
from marketlake.tables import partition_expr

DERIVED_THROUGH = "derived_through"
# Every read filters rows against the list of individually replaced symbol-years, so cap the size of that list.
RESTATED_SYMBOL_YEARS = 64

_INPUT_TABLES = (DAILY_BARS, CORPORATE_ACTIONS)
_KEY_COLUMNS = list(PRICED_BARS.key)
_VALUE_COLUMNS = [name for name in PRICED_BARS.columns if name not in _KEY_COLUMNS]
# Metadata flag, set unless the last full derivation used external bars, or produced no rows and kept the old ones.
_PRICED_STORED_BARS = "priced_stored_bars"
_REPORTED_COLUMNS = ("preclose", "floatmv", "hfq_factor")


def read_derived_history(store: Store) -> DataFrame:
    """Read the stored bars whose metrics and adjustment factor have been computed."""
    return store.read(PRICED_BARS).filter(F.col("hfq_factor").isNotNull())


def derived_through(store: Store) -> date | None:
    """Return the last derived date, if any."""
    iso_date = store.note(DERIVED_THROUGH)
    return iso_date and date.fromisoformat(iso_date)


def derived_is_stale(store: Store) -> bool:
    """Return whether the bars or corporate actions have changed since metrics and factors were derived."""
    return any(
        store.edition(table) != _get_source_version(store, table)
        for table in _INPUT_TABLES
    )


@in_turn
def refresh_derived(store: Store) -> None:
    """Recompute metrics and factors over all stored history in one pass, unless their inputs are unchanged."""
    if derived_is_stale(store):
        versions = {table: store.edition(table) for table in _INPUT_TABLES}
        bars, actions = (
            store.read(table, edition=versions[table]) for table in _INPUT_TABLES
        )
        store_derived(store, bars, actions, _build_lineage_metadata(versions))


@in_turn
def store_derived(
    store: Store, bars: DataFrame, actions: DataFrame, notes: dict | None = None
) -> None:
    """Rebuild the priced bars and latest factors from deduplicated `bars`. Empty input leaves both tables unchanged."""
    with alongside(
        store.spark,
        lambda: [store.register(table) for table in (PRICED_BARS, LATEST_FACTORS)],
    ):
        staged_bars = store.stage(
            store.replacing(
                PRICED_BARS, derive_history(bars, actions, partitions=store.buckets)
            )
        )
    _commit_days(
        store,
        staged_bars,
        (notes or {})
        | {_PRICED_STORED_BARS: True if notes and staged_bars.batch else None},
    )


@in_turn
def catch_up_derived(store: Store) -> None:
    """Incrementally append metrics and factors for new dates, falling back to a full refresh if history has changed."""
    versions = {table: store.edition(table) for table in _INPUT_TABLES}
    last_derived_date = derived_through(store)
    increment = versions[DAILY_BARS].appended_to(_get_source_version(store, DAILY_BARS))
    actions_unchanged = versions[CORPORATE_ACTIONS] == _get_source_version(
        store, CORPORATE_ACTIONS
    )
    new_bars = store.read(DAILY_BARS, edition=increment)
    is_append_only = (
        last_derived_date
        and increment
        and actions_unchanged
        and derived_is_stale(store)
    )
    if (
        not is_append_only
        or not new_bars.filter(F.col("date") <= last_derived_date).isEmpty()
    ):
        refresh_derived(store)
        return
    actions = store.read(CORPORATE_ACTIONS, edition=versions[CORPORATE_ACTIONS])
    history = continue_history(
        read_derived_history(store), new_bars, actions, store.buckets
    )
    _commit_days(
        store,
        store.stage(TableChange(PRICED_BARS, history)),
        _build_lineage_metadata(versions),
    )


@in_turn
def apply_action_edition(
    store: Store, actions: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Replace the corporate actions and recompute only the affected symbols.

    Returns the old and new preclose, floatmv and hfq_factor for bars where any of them changed by more than
    `tolerance`, relative to the larger value.
    """
    staged_actions = store.stage(store.replacing(CORPORATE_ACTIONS, actions))
    restated = restate_symbols(
        store,
        find_changed_symbols(
            store.read(CORPORATE_ACTIONS), store.read_staged(staged_actions)
        ),
        staged_actions,
    )
    change_conditions, diff_columns = [], []
    for name in _REPORTED_COLUMNS:
        old, new = F.col(f"old.{name}"), F.col(name)
        change_conditions.append(
            F.abs(new - old) > F.greatest(F.abs(old), F.abs(new)) * tolerance
        )
        diff_columns += [old.alias(f"old_{name}"), new.alias(f"new_{name}")]
    return restated.filter(any_of(change_conditions)).select(
        *_KEY_COLUMNS, *diff_columns
    )


@in_turn
def restate_symbols(
    store: Store, symbols: DataFrame, action_change: TableChange
) -> DataFrame:
    """Commit a corporate action change together with the recomputed rows of the affected symbols.

    Only year partitions with changed rows are rewritten; if few symbols changed, only their rows in those years are.
    Underived bars are left underived. Returns the restated rows, with their previous values in the `old` struct.
    """
    symbols = checkpoint(symbols)
    action_change = store.stage(action_change)
    old_actions_version = store.edition(CORPORATE_ACTIONS)
    new_actions_version = old_actions_version.after(action_change)

    actions = store.read(CORPORATE_ACTIONS, edition=new_actions_version).join(
        symbols, "symbol", "left_semi"
    )
    restated, stats = checkpoint_with_metrics(
        _recompute_symbols(store, symbols, actions).filter(
            ~F.equal_null("old", F.struct(*_VALUE_COLUMNS))
        ),
        years=F.collect_set(partition_expr(PRICED_BARS)),
    )
    changes = [action_change]
    if stats.years:
        factors = checkpoint(
            latest_factors(
                restated.join(store.read(LATEST_FACTORS), _KEY_COLUMNS, "left_semi")
            )
        )
        slices = _get_symbol_year_slices(store, restated) or stats.years
        changes += [
            store.updating(PRICED_BARS, restated, slices),
            store.updating(LATEST_FACTORS, factors),
        ]
    # Advance the lineage only if it was current; otherwise the remaining symbols are still stale.
    was_current = old_actions_version == _get_source_version(store, CORPORATE_ACTIONS)
    store.commit(
        *changes,
        notes=(
            _build_lineage_metadata({CORPORATE_ACTIONS: new_actions_version})
            if was_current
            else None
        ),
    )
    return restated


def _recompute_symbols(
    store: Store, symbols: DataFrame, actions: DataFrame
) -> DataFrame:
    """Recompute the derived rows of `symbols` using `actions`, keeping the stored values in the `old` struct.

    Priced rows include the bar columns, so the daily table is read and joined only if it differs from their source.
    """
    stored_history = read_derived_history(store).join(symbols, "symbol", "left_semi")
    if not store.note(_PRICED_STORED_BARS) or store.edition(
        DAILY_BARS
    ) != _get_source_version(store, DAILY_BARS):
        bars = store.read(DAILY_BARS).join(symbols, "symbol", "left_semi")
        history = derive_history(bars, actions, partitions=store.buckets).select(
            PRICED_BARS.columns
        )
        return history.join(
            stored_history.select(
                *_KEY_COLUMNS, F.struct(*_VALUE_COLUMNS).alias("old")
            ),
            _KEY_COLUMNS,
        )
    rename_map = {
        name: f"old_{name}" for name in _VALUE_COLUMNS if name not in DAILY_BARS.columns
    }
    # Keeping the old values almost doubles the row width, so use twice as many partitions.
    history = derive_history(
        stored_history.withColumnsRenamed(rename_map),
        actions,
        partitions=2 * store.buckets,
    )
    old_values = F.struct(
        *(F.col(rename_map.get(name, name)).alias(name) for name in _VALUE_COLUMNS)
    )
    # observe() blocks predicate pushdown, which would otherwise inline every derived expression into later filters.
    return history.select(
        *_KEY_COLUMNS, *_VALUE_COLUMNS, old_values.alias("old")
    ).observe("recomputed", F.count("*").alias("rows"))


def _commit_days(store: Store, staged_bars: TableChange, notes: dict) -> None:
    """Commit staged bars that extend through the latest date, along with that date and their symbols' latest factors."""
    if not staged_bars.batch:
        store.commit(notes=notes)
        return
    observation = Observation()
    factors = latest_factors(store.read_staged(staged_bars))
    change = (store.replacing if staged_bars.slices else store.updating)(
        LATEST_FACTORS, factors
    )
    staged_factors = store.stage(
        store.replacing(
            LATEST_FACTORS, change.rows.observe(observation, F.max("date").alias("day"))
        )
    )
    store.commit(
        staged_bars,
        staged_factors,
        notes=notes | {DERIVED_THROUGH: observation.get["day"].isoformat()},
    )


def _get_symbol_year_slices(store: Store, rows: DataFrame) -> Slices:
    """Return the year/symbol slices containing `rows`, or an empty tuple if they would exceed the slice limit."""
    max_slices = max(RESTATED_SYMBOL_YEARS - len(store.edition(PRICED_BARS).since), 0)
    slice_rows = (
        rows.select(F.concat_ws("/", partition_expr(PRICED_BARS), "symbol"))
        .distinct()
        .head(max_slices + 1)
    )
    return [name for (name,) in slice_rows] if len(slice_rows) <= max_slices else ()


def _get_source_version(store: Store, table: Table) -> TableVersion:
    return TableVersion(**store.note(f"derived_from.{table.name}") or {})


def _build_lineage_metadata(editions: dict[Table, TableVersion]) -> dict:
    return {
        f"derived_from.{table.name}": asdict(version)
        for table, version in editions.items()
    }
