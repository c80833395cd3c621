"""Shared inputs for the predefined queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from marketlake.functions.symbols import ADJUSTED_CLASSES
from marketlake.operators.adjust import derive_history
from marketlake.operators.bars import deduplicate_bars
from marketlake.plans.daily_bars import adopt_tables
from marketlake.research.panels import daily_returns
from marketlake.runtime import create_scratch_folder
from marketlake.schemas import (
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    MEMBER_LISTING,
    MINUTE_BARS,
    SECTOR_LISTING,
    Table,
)
from marketlake.sources import listings
from marketlake.sources.landing import Landing
from marketlake.store import Store

MIN_DATE_SENTINEL = date(1899, 12, 31)


class Inputs(Landing):
    """A landing zone that also provides the derived DataFrames shared by many queries."""

    def new_store(self, *tables: Table) -> Store:
        """Create a scratch store seeded with the given landed tables."""
        store = Store.create(self.spark, create_scratch_folder(self.spark, "store"))
        adopt_tables(store, {table: self.read(table) for table in tables})
        return store

    def run_date(self, table: Table = ARCHIVES) -> date:
        """Return the table's latest landing date, or a sentinel date before all data if the table is empty."""
        return self.latest_date(table) or MIN_DATE_SENTINEL

    def daily_bars(self) -> DataFrame:
        """Return the deduplicated daily bars."""
        return deduplicate_bars(self.read(DAILY_BARS))

    def minute_bars(self) -> DataFrame:
        """Return the deduplicated minute bars."""
        return deduplicate_bars(self.read(MINUTE_BARS), "datetime")

    def history(self, classes: Iterable[str] = ADJUSTED_CLASSES) -> DataFrame:
        """Return the deduplicated daily bars of the given security classes, with their metrics and factors."""
        return derive_history(self.daily_bars(), self.read(CORPORATE_ACTIONS), classes)

    def stock_history(self) -> DataFrame:
        """Return `history` for stocks only."""
        return self.history(["stock"])

    def stock_returns(self) -> DataFrame:
        """Compute daily stock returns."""
        return daily_returns(self.stock_history())

    def sector_members(self) -> DataFrame:
        """Return the members of each sector in the latest snapshot."""
        return listings.sector_members(
            self.read(SECTOR_LISTING), self.read(MEMBER_LISTING)
        )
