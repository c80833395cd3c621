"""Jobs that load the append-only minute bar table from ticks, binary history files or CSV files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import BacklogError
from marketlake.functions.times import wall_clock_literal
from marketlake.operators.bars import deduplicate_bars
from marketlake.operators.trades import ticks_to_minute_bars
from marketlake.plans.faults import reporting_faults
from marketlake.runtime import checkpoint
from marketlake.schemas import MINUTE_BARS
from marketlake.sources.bar_files import (
    find_bar_file_faults,
    load_history_files,
    read_minute_bars,
)
from marketlake.sources.csv_files import (
    get_accepted_rows,
    split_file_lines,
    read_folder_lines,
    parse_lines,
    get_rejected_files,
)
from marketlake.store import TableChange, Store

BACKLOG_LIMIT = 30


def append_new_minutes(
    store: Store, ticks: DataFrame, today: date, backlog_limit: int = BACKLOG_LIMIT
) -> None:
    """Append bars aggregated from the ticks dated after the table's latest date, through `today`.

    If the table is empty, only `today` is loaded. The source has limited tick retention, so a backlog of
    `backlog_limit` or more delivered dates likely indicates a gap and raises `BacklogError`.
    """
    latest_date = store.latest_date(MINUTE_BARS)
    start_date = latest_date + timedelta(days=1) if latest_date else today
    new_ticks = ticks.filter(
        (F.col("ts") >= wall_clock_literal(start_date))
        & (F.col("ts") < wall_clock_literal(today + timedelta(days=1)))
    )
    (backlog_days,) = new_ticks.agg(F.count_distinct(F.to_date("ts"))).first()
    if backlog_days >= backlog_limit:
        raise BacklogError(
            f"{backlog_days} days of ticks follow {latest_date}; load the gap from history files first"
        )
    if backlog_days:
        store.commit(TableChange(MINUTE_BARS, ticks_to_minute_bars(new_ticks)))


def load_minute_files(
    store: Store, files: DataFrame | str, strict: bool = False
) -> None:
    """Append bars from minute files in a table, directory tree or zip, skipping bars already stored."""
    files = load_history_files(store.spark, files, "*.01")
    with reporting_faults(
        store, "load_minute_files", find_bar_file_faults(files, "minute"), strict
    ):
        store.append(MINUTE_BARS, deduplicate_bars(read_minute_bars(files), "datetime"))


def import_minute_csv(
    store: Store, files: DataFrame | str, strict: bool = False
) -> None:
    """Append bars from CSV files, skipping bars already stored. Any malformed line rejects the entire file."""
    lines = (
        read_folder_lines(store.spark, files)
        if isinstance(files, str)
        else split_file_lines(files)
    )
    lines = checkpoint(parse_lines(lines, MINUTE_BARS, optional=("amount", "volume")))
    with reporting_faults(
        store, "import_minute_csv", get_rejected_files(lines), strict
    ):
        store.append(
            MINUTE_BARS, deduplicate_bars(get_accepted_rows(lines), "datetime")
        )
