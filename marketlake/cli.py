"""Command-line interface: `python -m marketlake <command>`. Paths may be on any file system accessible to Spark."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake import __version__
from marketlake.errors import MarketLakeError
from marketlake.operators.coverage import table_summary
from marketlake.plans import daily_bars, minute_bars, upkeep
from marketlake.plans.daily_bars import (
    CLEAN_BARS,
    QUARANTINED_BARS,
    adopt_tables,
    validate_daily_bars,
)
from marketlake.plans.derived import refresh_derived
from marketlake.plans.update import STEPS, get_due_steps, run_daily_update
from marketlake.plans.views import read_priced_history, publish_views
from marketlake.queries.catalog import all_queries
from marketlake.runtime import build_session
from marketlake.schemas import ARCHIVES, CORE_TABLES, DAILY_BARS, HOLIDAYS
from marketlake.sources.csv_files import read_csv, write_csv
from marketlake.sources.landing import Landing
from marketlake.store import Store
from marketlake.streaming.feeds import (
    LIVE_TABLES,
    STREAM_STATE_TABLES,
    STREAMS,
    start_stream,
)

log = logging.getLogger(__name__)

_TABLES = {
    table.name: table
    for table in (*CORE_TABLES, CLEAN_BARS, QUARANTINED_BARS, *LIVE_TABLES)
}
_OPTIONS = {
    "store": {"help": "the root folder of the store"},
    "landing": {"help": "the folder of landed tables and files"},
    "files": {"help": "the root of a folder tree of files"},
    "folder": {"help": "a folder of CSV files"},
    "table": {"choices": _TABLES, "metavar": "table", "help": "one of: %(choices)s"},
    "partitions": {
        "nargs": "*",
        "help": "years such as 2025, or days for minute bars; by default all",
    },
    "symbol": {"help": "a symbol such as sz000001"},
    "text": {"help": "a Spark SQL query"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAMS, "metavar": "stream", "help": "one of: %(choices)s"},
    "--database": {
        "help": "the name under which other sessions will find the tables and views"
    },
    "--buckets": {
        "type": int,
        "help": "how many tasks will derive prices; by default the shuffle partitions",
    },
    "--today": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the exchange's date, as YYYY-MM-DD",
    },
    "--start": {"type": date.fromisoformat, "help": "the first date to include"},
    "--end": {"type": date.fromisoformat, "help": "the last date to include"},
    "--minutes": {
        "action": "store_true",
        "help": "also append minute bars from the landed ticks",
    },
    "--incremental": {
        "action": "store_true",
        "help": "recompute only new days and symbols whose actions changed",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on damaged input instead of reporting and skipping it",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder, instead of showing its first rows"
    },
}


def init(
    spark: SparkSession,
    store: str,
    files: str,
    database: str | None,
    buckets: int | None,
    strict: bool,
) -> None:
    """Create a store and load a directory tree of daily bar files into it."""
    daily_bars.initial_load(
        Store.create(spark, store, database, buckets), files, strict
    )


def update(
    spark: SparkSession,
    store: str,
    landing: str,
    today: date,
    minutes: bool,
    incremental: bool,
) -> None:
    """Run the daily update, or resume an interrupted one."""
    data_store = Store.open(spark, store)
    report = run_daily_update(
        data_store, Landing(spark, landing), today, minutes, incremental=incremental
    )
    log.info(
        "finished steps: %s; failed steps: %s",
        sorted(report.finished),
        sorted(report.failed),
    )


def status(spark: SparkSession, store: str, today: date) -> None:
    """Show a summary of each table and the daily update steps that are due."""
    data_store = Store.open(spark, store)
    tables = [
        table
        for table in _TABLES.values()
        if table in CORE_TABLES or not data_store.is_empty(table)
    ]
    print("database:", data_store.database)
    table_summary({table: data_store.read(table) for table in tables}).show(
        len(tables), truncate=False
    )
    due_steps = get_due_steps(data_store, today)
    print("due:", ", ".join(step for step in STEPS if step in due_steps) or "nothing")


def repair(
    spark: SparkSession, store: str, landing: str, today: date, strict: bool
) -> None:
    """Upsert late-arriving and revised snapshots into the daily bars, and refresh the derived tables."""
    data_store = Store.open(spark, store)
    daily_bars.upsert_revisions(
        data_store, Landing(spark, landing).read(ARCHIVES), today, strict
    )
    refresh_derived(data_store)


def validate(spark: SparkSession, store: str, output: str | None) -> None:
    """Split the daily bars into clean and quarantine tables, and report rule violations."""
    data_store = Store.open(spark, store)
    _write_or_show(
        validate_daily_bars(
            data_store, data_store.read(DAILY_BARS), data_store.read(HOLIDAYS)
        ),
        output,
    )


def load_minutes(spark: SparkSession, store: str, files: str, strict: bool) -> None:
    """Append a directory tree of binary minute files to the minute bars."""
    minute_bars.load_minute_files(Store.open(spark, store), files, strict)


def import_minutes(spark: SparkSession, store: str, files: str, strict: bool) -> None:
    """Append a directory tree of CSV files to the minute bars. Each file's import is all-or-nothing."""
    minute_bars.import_minute_csv(Store.open(spark, store), files, strict)


def follow(
    spark: SparkSession, stream: str, store: str, landing: str, every: str | None
) -> None:
    """Stream data from the landing zone into a table, resuming from the stream's last checkpoint."""
    start_stream(
        stream, Store.open(spark, store), Landing(spark, landing), every
    ).awaitTermination()


def backup(spark: SparkSession, store: str, table: str, folder: str) -> None:
    """Export a full table as CSV files to a new folder."""
    data_store = Store.open(spark, store)
    write_csv(data_store.read(_TABLES[table]), folder)


def restore(spark: SparkSession, store: str, table: str, folder: str) -> None:
    """Overwrite a table from a CSV backup."""
    data_store = Store.create(spark, store)
    adopt_tables(data_store, {_TABLES[table]: read_csv(spark, folder, _TABLES[table])})


def rewrite(spark: SparkSession, store: str, table: str, partitions: list[str]) -> None:
    """Compact a table, or selected year or day partitions, into a few large files."""
    upkeep.rewrite(Store.open(spark, store), _TABLES[table], *partitions)


def unused(spark: SparkSession, store: str) -> None:
    """List orphaned folders that are no longer referenced by any table."""
    data_store = Store.open(spark, store)
    for table in (*_TABLES.values(), *STREAM_STATE_TABLES):
        for folder in upkeep.find_unused_folders(data_store, table):
            print(folder)


def history(
    spark: SparkSession,
    store: str,
    symbol: str,
    start: date | None,
    end: date | None,
    output: str | None,
) -> None:
    """Look up one symbol's daily bars with their metrics and adjustment factors, in date order."""
    data_store = Store.open(spark, store)
    publish_views(data_store)
    _write_or_show(read_priced_history(data_store, symbol, start, end), output)


def sql(spark: SparkSession, store: str, text: str, output: str | None) -> None:
    """Query the store's tables and price views."""
    data_store = Store.open(spark, store)
    publish_views(data_store)
    for table in _TABLES.values():
        if not data_store.is_empty(table):
            data_store.register(table)
    spark.catalog.setCurrentDatabase(data_store.database)
    _write_or_show(spark.sql(text), output)


def run(spark: SparkSession, query: str, landing: str, output: str | None) -> None:
    """Run a built-in query against a landing folder."""
    _write_or_show(all_queries()[query](spark, landing), output)


_COMMANDS = {
    init: ("store", "files", "--database", "--buckets", "--strict"),
    update: ("store", "landing", "--today", "--minutes", "--incremental"),
    status: ("store", "--today"),
    repair: ("store", "landing", "--today", "--strict"),
    validate: ("store", "--output"),
    load_minutes: ("store", "files", "--strict"),
    import_minutes: ("store", "files", "--strict"),
    follow: ("stream", "store", "landing", "--every"),
    backup: ("store", "table", "folder"),
    restore: ("store", "table", "folder"),
    rewrite: ("store", "table", "partitions"),
    unused: ("store",),
    history: ("store", "symbol", "--start", "--end", "--output"),
    sql: ("store", "text", "--output"),
    run: ("query", "landing", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Chinese A-share market data on Apache Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        args.pop("command")(build_session(), **args)
    except MarketLakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
