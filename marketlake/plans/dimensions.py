"""Jobs that refresh dimension tables from full snapshots: corporate actions, holidays, sectors, members and names."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import BadInputError
from marketlake.operators.membership import (
    MEMBERSHIP_HISTORY,
    build_membership_intervals,
    get_snapshot_dates,
)
from marketlake.plans.faults import reporting_faults
from marketlake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from marketlake.schemas import (
    CORPORATE_ACTIONS,
    HOLIDAYS,
    SECTOR_MEMBERS,
    SECTORS,
    SYMBOL_NAMES,
)
from marketlake.sources import listings
from marketlake.sources.action_files import (
    find_action_file_faults,
    extract_action_files,
    extract_holiday_lists,
    read_corporate_actions,
    read_holidays,
)
from marketlake.store import Store

log = logging.getLogger(__name__)

_LAST_MERGED_PULL = "last_merged_pull"


def read_landed_actions(
    store: Store, archives: DataFrame, cipher_table: bytes
) -> DataFrame:
    """Read corporate actions from the landed archives. Report unreadable files, and raise if none is readable."""
    files, stats = checkpoint_with_metrics(
        extract_action_files(archives), readable=F.count_if(F.isnull("fault"))
    )
    with reporting_faults(store, "refresh_actions", find_action_file_faults(files)):
        if not stats.readable:
            raise BadInputError(
                "no corporate-action file can be read; the stored actions are kept"
            )
        return read_corporate_actions(files, cipher_table)


def refresh_actions(store: Store, archives: DataFrame, cipher_table: bytes) -> None:
    """Overwrite the action table with the landed snapshot. Skip an unchanged one to avoid invalidating derived data."""
    incoming_actions = checkpoint(
        read_landed_actions(store, archives, cipher_table).select(
            CORPORATE_ACTIONS.columns
        )
    )
    stored_actions = store.read(CORPORATE_ACTIONS)
    if (
        incoming_actions.count() != stored_actions.count()
        or not incoming_actions.exceptAll(stored_actions).isEmpty()
    ):
        store.replace(CORPORATE_ACTIONS, incoming_actions)


def refresh_holidays(store: Store, archives: DataFrame) -> None:
    """Overwrite the holiday table with the landed lists. If none is readable, warn and keep the stored holidays."""
    holiday_lists, list_count = checkpoint_with_count(extract_holiday_lists(archives))
    if list_count:
        store.replace(HOLIDAYS, read_holidays(holiday_lists))
    else:
        log.warning("no holiday list can be read; the stored holidays are kept")


def refresh_sectors(store: Store, sector_listing: DataFrame) -> None:
    """Overwrite the sector table."""
    store.replace(SECTORS, listings.get_sectors(sector_listing))


def refresh_sector_members(
    store: Store, sector_listing: DataFrame, member_listing: DataFrame
) -> None:
    """Overwrite the sector member table with the memberships in the latest snapshot."""
    store.replace(
        SECTOR_MEMBERS, listings.sector_members(sector_listing, member_listing)
    )


def refresh_symbol_names(store: Store, symbol_listing: DataFrame) -> None:
    """Overwrite the symbol name table with the names in the latest snapshot."""
    store.replace(SYMBOL_NAMES, listings.symbol_names(symbol_listing))


def extend_membership_history(
    store: Store, sector_listing: DataFrame, member_listing: DataFrame
) -> None:
    """Merge snapshots newer than the last merged one into the membership history. Other snapshots are ignored."""
    watermark = store.note(_LAST_MERGED_PULL) or ""
    snapshot_dates = [
        day for day in get_snapshot_dates(member_listing) if day.isoformat() > watermark
    ]
    if snapshot_dates:
        snapshots = listings.get_sector_members_by_pull(
            sector_listing,
            member_listing.filter(F.col("pulled_on") >= snapshot_dates[0]),
        )
        intervals = build_membership_intervals(
            snapshots, snapshot_dates, store.read(MEMBERSHIP_HISTORY)
        )
        store.commit(
            store.replacing(MEMBERSHIP_HISTORY, intervals),
            notes={_LAST_MERGED_PULL: snapshot_dates[-1].isoformat()},
        )
