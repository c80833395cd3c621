"""Partitioning of live tables into open (recent) and closed days, so that per-batch cost does not grow with history.

The store has to track every overwritten slice, and a stream overwrites some half-hour partitions in every batch. At the
start of each day, all open days are therefore rewritten as a single slice, and those past the cutoff are appended to
the closed partition. This also compacts their small files. A closed day can still change: a very late tick overwrites
its half hour within the closed partition.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import Table
from marketlake.store import TableChange, Slices, Store
from marketlake.tables import partition_expr

# Allows for ticks arriving up to a day late, plus an intervening weekend.
OPEN_DAYS = 4


@dataclass(frozen=True)
class LiveTables:
    """One stream's live tables, with days closed through a cutoff date. Slice names omit the `is_closed` level."""

    store: Store
    closed_through: date

    @classmethod
    def on(cls, today: date, store: Store, stream: str, tables: list[Table]) -> Self:
        """Close the days that are past the cutoff as of `today`, atomically across all of a stream's tables."""
        metadata_key = f"closed_through.{stream}"
        stored_cutoff = store.note(metadata_key)
        cutoff = today - min(timedelta(OPEN_DAYS), today - date.min)
        if stored_cutoff and date.fromisoformat(stored_cutoff) >= cutoff:
            return cls(store, date.fromisoformat(stored_cutoff))
        live_tables = cls(store, cutoff)
        written_tables = [
            table for table in tables if table.live and store.edition(table).last
        ]
        open_rows = {
            table: live_tables._marked(table, store.read(table, ["false"]))
            for table in written_tables
        }
        changes = (
            store.replacing(table, rows, ["false"]) for table, rows in open_rows.items()
        )
        store.commit(*changes, notes={metadata_key: cutoff.isoformat()})
        return live_tables

    def read(self, table: Table, slices: Slices) -> DataFrame:
        """Read the given day or half-hour partitions."""
        return self.store.read(table, self._placed(slices))

    def appending(self, table: Table, rows: DataFrame) -> TableChange:
        """Build a change that appends `rows`."""
        return TableChange(table, self._marked(table, rows))

    def replacing(self, table: Table, rows: DataFrame, slices: Slices) -> TableChange:
        """Build a change that overwrites the given day or half-hour partitions with `rows`."""
        return self.store.replacing(
            table, self._marked(table, rows), self._placed(slices)
        )

    def _marked(self, table: Table, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "is_closed", F.to_date(table.time) <= self.closed_through
        )

    def _placed(self, slices: Slices) -> list[str]:
        last_closed = self.closed_through.isoformat()
        return [
            f"{str(name[:10] <= last_closed).lower()}/{name}"
            for name in map(str, slices)
        ]


def time_partition_expr(table: Table) -> Column:
    """Return an expression for the name of each row's day or half-hour partition in a live table."""
    return partition_expr(replace(table, live=False))
