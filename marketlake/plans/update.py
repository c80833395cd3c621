"""Daily update pipeline: append new bars, replace actions, recompute metrics and factors, and refresh other tables.

Steps are marked as pending in the store before any of them starts, and each marker is cleared on success. The next
run therefore resumes an interrupted one, even if the tables' dates already look current.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.errors import BacklogError
from marketlake.operators.calendar import flag_stale_tables
from marketlake.plans import dimensions
from marketlake.plans.daily_bars import append_new_days, initial_load
from marketlake.plans.derived import (
    apply_action_edition,
    catch_up_derived,
    derived_is_stale,
    refresh_derived,
)
from marketlake.plans.minute_bars import append_new_minutes
from marketlake.plans.views import publish_views
from marketlake.runtime import run_concurrently
from marketlake.schemas import (
    ARCHIVES,
    DAILY_BARS,
    HOLIDAYS,
    LATEST_FACTORS,
    MEMBER_LISTING,
    PRICED_BARS,
    SECTOR_LISTING,
    SYMBOL_LISTING,
    TICKS,
)
from marketlake.sources.landing import Landing
from marketlake.store import Store

log = logging.getLogger(__name__)

# Served prices would be wrong without these steps, so their failure aborts the run. Other failures are reported.
PRICE_STEPS = ("daily_bars", "corporate_actions", "derived")
LISTING_STEPS = ("sectors", "sector_members", "symbol_names")
OTHER_STEPS = ("holidays", "minute_bars", *LISTING_STEPS)
STEPS = PRICE_STEPS + OTHER_STEPS

_PENDING_STEP_KEYS = {step: f"owed.{step}" for step in STEPS}


@dataclass
class RunReport:
    """The outcome of a run: its completed steps, and the errors of steps that failed without aborting it."""

    finished: set[str] = field(default_factory=set)
    failed: dict[str, Exception] = field(default_factory=dict)
    needs_first_load: bool = False


def get_latest_dates(store: Store) -> dict[str, date | None]:
    """Return the latest dates of the stored bars, metrics and factors."""
    factors = store.read(LATEST_FACTORS)
    return {
        "daily_latest": store.latest_date(DAILY_BARS),
        "metrics_latest": store.latest_date(PRICED_BARS),
        "factors_latest": (
            None
            if store.is_empty(LATEST_FACTORS)
            else factors.agg(F.max("date")).first()[0]
        ),
    }


def check_freshness(store: Store, today: date) -> Row:
    """Return the latest dates of the store's tables, with flags for the updates that are due on `today`."""
    dates = {"today": today} | get_latest_dates(store)
    columns = [F.lit(value).cast("date").alias(name) for name, value in dates.items()]
    dates_df = store.spark.range(1, numPartitions=1).select(columns)
    return flag_stale_tables(dates_df, store.read(HOLIDAYS)).first()


def get_due_steps(store: Store, today: date) -> set[str]:
    """Return the steps needed to refresh tables that are stale on `today`, plus those pending from earlier jobs."""
    freshness = check_freshness(store, today)
    needs_update = {
        "daily_bars": freshness.need_daily,
        "corporate_actions": freshness.need_actions,
        "holidays": freshness.need_holidays,
        "derived": freshness.need_metrics or freshness.need_factors,
    }
    any_stale = any(needs_update.values())
    due_steps = {
        step
        for step in STEPS
        if needs_update.get(step, any_stale) or store.note(_PENDING_STEP_KEYS[step])
    }
    return due_steps | {"derived"} if derived_is_stale(store) else due_steps


def run_daily_update(
    store: Store,
    landing: Landing,
    today: date,
    minutes: bool = False,
    listings: bool = True,
    incremental: bool = False,
    stop_after: str | None = None,
) -> RunReport:
    """Update the store through `today` from the landing zone, and publish the current view definitions.

    If no step is due, no table is modified. Metrics and factors depend on the bars and corporate actions. All other
    steps run concurrently.

    Args:
        minutes: Also append minute bars from the landed ticks.
        listings: Also refresh sectors, members and names from the landed listings.
        incremental: Produce the same tables without a full recompute. The new days are derived first, and the new
            version of the corporate actions then restates only the affected symbols and years.
        stop_after: Skip the `STEPS` after this one, leaving them pending for the next run.
    """
    store.check_version()
    disabled_steps = {
        *(() if minutes else ("minute_bars",)),
        *(() if listings else LISTING_STEPS),
    }
    due_steps = get_due_steps(store, today) - disabled_steps
    if not due_steps:
        publish_views(store)
        report = RunReport(needs_first_load=store.is_empty(DAILY_BARS))
        log.info(
            "the store needs its first load"
            if report.needs_first_load
            else "the store is up to date"
        )
        return report

    store.commit(notes={_PENDING_STEP_KEYS[step]: True for step in due_steps})
    if stop_after is not None:
        due_steps -= set(STEPS[STEPS.index(stop_after) + 1 :])
    jobs = _build_jobs(store, landing, today) | (
        _build_incremental_jobs(store, landing) if incremental else {}
    )
    report = RunReport()

    def run_if_due(step: str) -> None:
        if step in due_steps:
            _run_step(store, step, jobs[step], report)

    def update_prices() -> None:
        if incremental:
            run_if_due("daily_bars")
            run_if_due("derived")
            run_if_due("corporate_actions")
        else:
            run_concurrently(
                store.spark,
                partial(run_if_due, "daily_bars"),
                partial(run_if_due, "corporate_actions"),
            )
            run_if_due("derived")

    other_jobs = (partial(run_if_due, step) for step in OTHER_STEPS)
    run_concurrently(
        store.spark, update_prices, partial(publish_views, store), *other_jobs
    )
    return report


def rebuild(
    store: Store, files: DataFrame | str, landing: Landing, today: date
) -> RunReport:
    """Populate a new store from vendor files only: run the initial load, then a daily update without listings."""
    initial_load(store, files)
    return run_daily_update(store, landing, today, listings=False)


def _build_jobs(
    store: Store, landing: Landing, today: date
) -> dict[str, Callable[[], None]]:
    read = landing.read
    return {
        "daily_bars": lambda: append_new_days(store, read(ARCHIVES), today),
        "corporate_actions": lambda: dimensions.refresh_actions(
            store, read(ARCHIVES), landing.cipher_table()
        ),
        "derived": lambda: refresh_derived(store),
        "holidays": lambda: dimensions.refresh_holidays(store, read(ARCHIVES)),
        "minute_bars": lambda: append_new_minutes(store, read(TICKS), today),
        "sectors": lambda: dimensions.refresh_sectors(store, read(SECTOR_LISTING)),
        "sector_members": lambda: dimensions.refresh_sector_members(
            store, read(SECTOR_LISTING), read(MEMBER_LISTING)
        ),
        "symbol_names": lambda: dimensions.refresh_symbol_names(
            store, read(SYMBOL_LISTING)
        ),
    }


def _build_incremental_jobs(
    store: Store, landing: Landing
) -> dict[str, Callable[[], None]]:
    def apply_landed_actions() -> None:
        apply_action_edition(
            store,
            dimensions.read_landed_actions(
                store, landing.read(ARCHIVES), landing.cipher_table()
            ),
        )

    return {
        "derived": lambda: catch_up_derived(store),
        "corporate_actions": apply_landed_actions,
    }


def _run_step(
    store: Store, step: str, job: Callable[[], None], report: RunReport
) -> None:
    try:
        job()
    except Exception as error:
        if step in PRICE_STEPS or isinstance(error, BacklogError):
            raise
        log.exception("%s failed and is left to the next run", step)
        report.failed[step] = error
    else:
        store.commit(notes={_PENDING_STEP_KEYS[step]: None})
        report.finished.add(step)
