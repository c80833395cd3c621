"""Explicit schemas for the landing tables and a store's core tables. Schemas are never inferred.

Volume is in shares and amount in yuan. Timestamps are exchange wall-clock time (UTC+8) without a time zone.
"""

import re
from dataclasses import dataclass, replace
from typing import Literal

_TOP_LEVEL_COMMA = re.compile(r",\s*(?![^<]*>)")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        schema: The columns, as Spark DDL.
        key: The primary key columns. Files are sorted by them.
        time: The date or timestamp column, if there is one.
        period: The partition granularity: the year, day or half hour of `time`.
        bucketed: Whether Spark buckets the table by its first key column.
        live: Whether a stream rewrites its recent days, which are then partitioned separately from closed days.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time: str | None = None
    period: Literal["year", "day", "half_hour"] | None = None
    bucketed: bool = False
    live: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Each column's type, in column order."""
        return dict(
            field.split(" ", 1) for field in _TOP_LEVEL_COMMA.split(self.schema)
        )

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return list(self.types)

    @property
    def partitioning(self) -> dict[str, tuple[str, str]]:
        """Each partition column's type and expression. Expressions are SQL strings because views use them too."""
        date_partition = {"date": ("date", f"CAST({self.time} AS DATE)")}
        time_partitions = {
            None: {},
            "year": {"year": ("int", f"year({self.time})")},
            "day": date_partition,
            "half_hour": date_partition
            | {
                "half_hour": (
                    "int",
                    f"hour({self.time}) * 2 + int(minute({self.time}) / 30)",
                )
            },
        }[self.period]
        return (
            {"is_closed": ("boolean", "is_closed")} | time_partitions
            if self.live
            else time_partitions
        )

    @property
    def levels(self) -> list[str]:
        """The columns of the slice hierarchy, coarsest first: the partition columns, then the bucket column."""
        return [*self.partitioning, *self.key[: self.bucketed]]

    def slice_values(self, name: str) -> list[str]:
        """Split a slice name such as `2025/sh600000` into one value per level. An empty name means the whole table."""
        return name.split("/", len(self.levels) - 1) if name else []

    def slices_around(self, name: str) -> list[str]:
        """Return the names of a slice and all its ancestors."""
        values = self.slice_values(name)
        return ["/".join(values[:depth]) for depth in range(len(values) + 1)]


PRICE_COLUMNS = ("open", "high", "low", "close")
_BAR_DDL = "symbol string, open double, high double, low double, close double, amount double, volume bigint"

DAILY_BARS = Table(
    "daily_bars",
    f"{_BAR_DDL}, date date",
    key=("symbol", "date"),
    time="date",
    period="year",
)
MINUTE_BARS = Table(
    "minute_bars",
    f"{_BAR_DDL}, datetime timestamp_ntz",
    key=("symbol", "datetime"),
    time="datetime",
    period="day",
)
SYMBOL_CLASSES = Table(
    "symbol_classes", "symbol string, class string, price_scale int", key=("symbol",)
)
CORPORATE_ACTIONS = Table(
    "corporate_actions",
    "seq bigint, category bigint, symbol string, date date, c1 double, c2 double, c3 double, c4 double",
    key=("seq",),
    time="date",
)
_METRICS_DDL = "preclose double, change_pct double, amplitude double, turnover double, floatmv double, totalmv double"
PRICED_BARS = replace(
    DAILY_BARS,
    name="priced_bars",
    schema=f"{DAILY_BARS.schema}, {_METRICS_DDL}, hfq_factor double",
    bucketed=True,
)
LATEST_FACTORS = Table(
    "latest_factors",
    "symbol string, date date, latest_factor double",
    key=("symbol",),
    time="date",
)
# These two are views of the priced bars.
DAILY_METRICS = Table(
    "daily_metrics",
    f"date date, symbol string, close double, {_METRICS_DDL}",
    PRICED_BARS.key,
    "date",
)
ADJUST_FACTORS = Table(
    "adjust_factors",
    "symbol string, date date, hfq_factor double",
    PRICED_BARS.key,
    "date",
)
HOLIDAYS = Table("holidays", "date date", key=("date",), time="date")
SECTORS = Table(
    "sectors",
    "block_type string, block_name string, block_symbol string, block_code string, parent_code string, "
    "block_level bigint",
    key=("block_code",),
)
SECTOR_MEMBERS = Table(
    "sector_members",
    "stock_symbol string, block_code string",
    key=("block_code", "stock_symbol"),
)
SYMBOL_NAMES = Table(
    "symbol_names", "symbol string, name string, class string", key=("symbol",)
)
FAULTS = Table(
    "faults",
    "job string, path string, member string, reason string",
    key=("job", "path", "member"),
)

CORE_TABLES = (
    DAILY_BARS,
    MINUTE_BARS,
    SYMBOL_CLASSES,
    CORPORATE_ACTIONS,
    PRICED_BARS,
    LATEST_FACTORS,
    HOLIDAYS,
    SECTORS,
    SECTOR_MEMBERS,
    SYMBOL_NAMES,
    FAULTS,
)

TICKS = Table(
    "ticks",
    "symbol string, ts timestamp_ntz, seq bigint, price double, volume bigint",
    key=("seq",),
    time="ts",
)
BAR_FILES = Table("bar_files", "path string, content binary", key=("path",))
CSV_FILES = Table("csv_files", "path string, content string", key=("path",))
ARCHIVES = Table(
    "archives",
    "path string, landed_at timestamp_ntz, content binary",
    key=("path",),
    time="landed_at",
)
ACTION_CIPHER = Table("action_cipher", "name string, content binary", key=("name",))
SYMBOL_LISTING = Table(
    "symbol_listing",
    "market int, code string, name binary, pulled_on date",
    time="pulled_on",
)
SECTOR_LISTING = Table(
    "sector_listing",
    "ordinal bigint, market int, code string, name binary, type_id int",
    key=("ordinal",),
)
MEMBER_LISTING = Table(
    "member_listing",
    "sector_code string, market int, code string, name binary, pulled_on date",
    time="pulled_on",
)
TICK_ARCHIVES = replace(ARCHIVES, name="tick_archives")
RECODED_BARS = replace(DAILY_BARS, name="recoded_bars")
RECODED_ACTIONS = replace(CORPORATE_ACTIONS, name="recoded_actions")
RECODED_LISTING = replace(SYMBOL_LISTING, name="recoded_listing")
