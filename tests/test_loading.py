"""Tests for the load jobs: input filtering, error reporting, failure conditions and idempotency."""

import pytest
from pyspark.sql import functions as F

from marketlake.errors import BacklogError, BadInputError
from marketlake.operators.membership import MEMBERSHIP_HISTORY
from marketlake.plans import daily_bars, dimensions, minute_bars
from marketlake.plans.daily_bars import adopt_tables
from marketlake.plans.upkeep import find_unused_folders
from marketlake.runtime import checkpoint
from marketlake.schemas import (
    ARCHIVES,
    BAR_FILES,
    CORPORATE_ACTIONS,
    CSV_FILES,
    DAILY_BARS,
    FAULTS,
    HOLIDAYS,
    MEMBER_LISTING,
    MINUTE_BARS,
    SECTOR_LISTING,
    SYMBOL_CLASSES,
    TICKS,
)
from marketlake.sources.csv_files import read_folder_lines
from marketlake.sources.files import load_files
from marketlake.store import Store
from tests import vendor
from tests.odd_market import CSV_HEADER
from tests.support import (
    make_action,
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    make_tick,
    time,
    to_tuples,
    write_tree,
)

STOCK = "sh600000"


def read_errors(store) -> list[tuple]:
    return sorted(to_tuples(store.read(FAULTS).drop("job")))


def test_initial_load_reads_nested_folders_and_runs_only_once(spark, store, tmp_path):
    lot_record = vendor.day_record(20250103, volume=478_000_000, flag=0x2A)
    files = {
        "sh/lday/sh600000.day": vendor.day_record(20250102) + lot_record,
        "a/b/c/sh510300.day": lot_record,
        "sz1.day": b"cut",
    }
    root = write_tree(tmp_path / "files", files)

    assert daily_bars.initial_load(store, root)
    assert not daily_bars.initial_load(
        store, make_dataframe(spark, BAR_FILES, [("sz000001.day", lot_record)])
    )

    expected = [
        (STOCK, 10.0, 100),
        (STOCK, 10.0, 47_800_000_042),
        ("sh510300", 1.0, 47_800_000_042),
    ]
    assert_rows_equal(
        spark.sql(f"SELECT symbol, close, volume FROM {store.database}.daily_bars"),
        expected,
    )
    assert_rows_equal(
        store.read(SYMBOL_CLASSES), [(STOCK, "stock", 100), ("sh510300", "etf", 1000)]
    )
    assert read_errors(store) == [(f"file:{root}/sz1.day", "", "bad_length")]


@pytest.mark.parametrize(
    ("load", "table", "rows"),
    [
        (
            daily_bars.initial_load,
            BAR_FILES,
            [("sh1.day", vendor.day_record(20250102)), ("bad/sh2.day", None)],
        ),
        (
            minute_bars.load_minute_files,
            BAR_FILES,
            [("sh1.01", vendor.minute_record(2025, 102, 0)), ("sh2.01", b"x")],
        ),
        (
            minute_bars.import_minute_csv,
            CSV_FILES,
            [("a", f"{CSV_HEADER}\ns,1,1,1,1,,,2025-01-02 09:30"), ("b", "")],
        ),
        (
            lambda store, archives, strict: daily_bars.append_new_days(
                store, archives, day("2025-01-03"), strict
            ),
            ARCHIVES,
            [
                vendor.make_day_archive("2025-01-02", {STOCK: 1.0}),
                ("20250103day.zip", time("2025-01-03"), b"no zip"),
            ],
        ),
    ],
    ids=["day files", "minute files", "csv files", "archives"],
)
def test_strict_load_fails_before_writing_bars(spark, store, load, table, rows):
    with pytest.raises(BadInputError, match=rows[1][0]):
        load(store, make_dataframe(spark, table, rows), strict=True)

    assert all(
        store.is_empty(bar_table) and not find_unused_folders(store, bar_table)
        for bar_table in (DAILY_BARS, MINUTE_BARS)
    )
    assert [error[0] for error in read_errors(store)] == [rows[1][0]]


def test_append_new_days_reads_only_archives_in_range_and_is_idempotent(spark, store):
    existing_bar = make_bar(STOCK, "2025-01-03", 1.0)
    adopt_tables(store, {DAILY_BARS: make_dataframe(spark, DAILY_BARS, [existing_bar])})
    bad_index_zip = vendor.make_zip(
        {"sz250107.cod": b"cut", "sz250107.md1": vendor.quote_block(1.0)}
    )
    rows = [
        vendor.make_day_archive(f"2025-01-0{n}", {STOCK: n, "sh510300": 1.2345})
        for n in (2, 3, 7, 9)
    ]
    rows += [
        ("20250106day.zip", time("2025-01-06"), b"no zip"),
        ("20250107day.zip", time("2025-01-07"), bad_index_zip),
    ]
    guarded_content = F.expr(
        "IF(path RLIKE '0[239]day', raise_error('opened ' || path), content)"
    )
    archives = checkpoint(make_dataframe(spark, ARCHIVES, rows)).withColumn(
        "content", guarded_content
    )

    daily_bars.append_new_days(store, archives, day("2025-01-08"))
    published_after_first_run = store.published()
    daily_bars.append_new_days(store, archives, day("2025-01-08"))

    new_bars = [
        make_bar(STOCK, "2025-01-07", 7.0),
        make_bar("sh510300", "2025-01-07", 1.235, amount=123.45),
    ]
    assert_rows_equal(store.read(DAILY_BARS), [existing_bar, *new_bars])
    assert_rows_equal(
        store.read(SYMBOL_CLASSES).select("class"), [("stock",), ("etf",)]
    )
    assert [error[1:] for error in read_errors(store)] == [
        ("", "corrupt_archive"),
        ("sz250107.cod", "bad_length"),
    ]
    assert store.published() == published_after_first_run


def test_backfill_and_revision_upsert_are_idempotent(spark, store):
    existing_bars = [
        make_bar(STOCK, "2024-12-31", 1.0),
        make_bar(STOCK, "2025-01-03", 1.0),
    ]
    adopt_tables(store, {DAILY_BARS: make_dataframe(spark, DAILY_BARS, existing_bars)})
    archives = make_dataframe(
        spark,
        ARCHIVES,
        [vendor.make_day_archive(f"2025-01-0{n}", {STOCK: 2.0}) for n in (2, 3, 6, 7)],
    )

    def backfill() -> list[tuple]:
        return to_tuples(
            daily_bars.backfill_gaps(store, archives).selectExpr("day(date)", "reason")
        )

    def upsert() -> list[tuple]:
        upserted = daily_bars.upsert_revisions(store, archives, day("2025-01-06"))
        return sorted(to_tuples(upserted.selectExpr("day(date)", "outcome")))

    assert (backfill(), backfill()) == ([(2, "missed_day")], [])
    assert (upsert(), upsert()) == ([(3, "updated"), (6, "inserted")], [])
    assert_rows_equal(
        store.read(DAILY_BARS),
        [existing_bars[0], *(make_bar(STOCK, f"2025-01-0{n}", 2.0) for n in (2, 3, 6))],
    )


def test_append_new_minutes_starts_from_today_and_rejects_30_day_backlog(spark, store):
    ticks = make_dataframe(
        spark,
        TICKS,
        [make_tick(STOCK, f"2025-01-{n:02d} 09:30:15", n, 1.0) for n in range(1, 32)],
    )
    late_ticks = make_dataframe(
        spark,
        TICKS,
        [
            make_tick(STOCK, "2025-01-30 10:00", 99, 1.0),
            make_tick(STOCK, "2024-12-31 10:00", 98, 1.0),
        ],
    )

    minute_bars.append_new_minutes(store, ticks.union(late_ticks), day("2025-01-01"))
    with pytest.raises(BacklogError, match="30 days"):
        minute_bars.append_new_minutes(store, ticks, day("2025-01-31"))
    assert to_tuples(store.read(MINUTE_BARS)) == [
        make_bar(STOCK, "2025-01-01 09:30", 1.0)
    ]

    minute_bars.append_new_minutes(store, ticks, day("2025-01-30"))
    minute_bars.append_new_minutes(store, ticks.union(late_ticks), day("2025-01-30"))
    assert store.read(MINUTE_BARS).count() == 30


def test_rejected_csv_files_are_reported_with_first_error(spark, store):
    valid_line = "s,1,1,1,1,,,2025-01-02 09:30"
    # The malformed lines are synthetic test data.
    files = {
        "count": f"{CSV_HEADER}\n{valid_line}\ns,1\ns,x",
        "header": "symbol,close",
        "null": None,
        "number": f"{CSV_HEADER}\ns,1,x,1,1,,,2025-01-02 09:30",
        "quote": f'{CSV_HEADER}\ns,1,1,1,1,,,"2025-01-02 09:31',
        "sound": f"{CSV_HEADER}\n{valid_line}",
        "void": "\n\n",
    }
    for _ in range(2):
        minute_bars.import_minute_csv(
            store, make_dataframe(spark, CSV_FILES, files.items())
        )

    assert store.read(MINUTE_BARS).count() == 1
    assert [(path, reason) for path, _, reason in read_errors(store)] == [
        ("count", "bad_field_count: s,1"),
        ("header", "bad_header: symbol,close"),
        ("null", "unreadable"),
        ("number", "bad_high: s,1,x,1,1,,,2025-01-02 09:30"),
        ("quote", 'bad_quotes: s,1,1,1,1,,,"2025-01-02 09:31'),
        ("void", "no_header"),
    ]


def test_files_in_hidden_folders_are_loaded_once(spark, store, tmp_path):
    folders = ["sh/lday", "_old", ".x", "sh/_a/b/.c", "_[odd]"]
    files = {
        f"{folder}/sh60000{n}.day": vendor.day_record(20250102)
        for n, folder in enumerate(folders)
    }
    root = write_tree(tmp_path / "files", files)

    daily_bars.initial_load(store, root)

    assert (
        load_files(spark, root).count()
        == store.read(DAILY_BARS).count()
        == len(folders)
    )


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    lines = [f"s{n},1,1,1,1,,,2025-01-02 09:30" for n in range(400)]
    # The malformed last line is synthetic test data.
    lines_by_file = {
        "_in/long.csv": ["", CSV_HEADER, *lines, ""],
        "late.csv": [CSV_HEADER, *lines, "x"],
        "void.csv": [" ", ""],
    }
    root = write_tree(
        tmp_path / "files",
        {
            name: "\r\n".join(file_lines).encode()
            for name, file_lines in lines_by_file.items()
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    store = Store.create(session, str(tmp_path / "store"))

    minute_bars.import_minute_csv(store, root)

    max_line_number = (
        read_folder_lines(session, root)
        .filter(F.col("path").endswith("long.csv"))
        .agg(F.max("line_number"))
    )
    assert (
        max_line_number.first()[0] > 5 * 2000
    ), "the last line should lie in a later split"
    assert store.read(MINUTE_BARS).count() == len(lines)
    assert [reason for _, _, reason in read_errors(store)] == [
        "bad_field_count: x",
        "no_header",
    ]


def test_corrupt_archives_preserve_existing_actions_and_holidays(spark, store, caplog):
    existing_rows = {
        CORPORATE_ACTIONS: [make_action(7, 1, STOCK, "2020-01-01")],
        HOLIDAYS: [(day("2020-01-01"),)],
    }
    adopt_tables(
        store,
        {
            table: make_dataframe(spark, table, rows)
            for table, rows in existing_rows.items()
        },
    )
    corrupt_archives = make_dataframe(
        spark, ARCHIVES, [("x/gbbq.zip", time("2025-01-01"), b"no zip")]
    )

    with pytest.raises(BadInputError, match="stored actions are kept"):
        dimensions.refresh_actions(store, corrupt_archives, vendor.CIPHER_TABLE)
    dimensions.refresh_holidays(store, corrupt_archives)

    assert {
        table: to_tuples(store.read(table)) for table in existing_rows
    } == existing_rows
    assert read_errors(store) == [("x/gbbq.zip", "", "corrupt_archive")]
    assert "stored holidays are kept" in caplog.text

    valid_archives = make_dataframe(
        spark,
        ARCHIVES,
        [
            vendor.make_action_archive(
                [("000001", 20250102, 1, 0.1, 0, 0, 0)], [b"Y1=2025,0101"]
            )
        ],
    )
    dimensions.refresh_actions(
        store, corrupt_archives.union(valid_archives), vendor.CIPHER_TABLE
    )
    dimensions.refresh_holidays(store, corrupt_archives.union(valid_archives))

    assert to_tuples(store.read(CORPORATE_ACTIONS)) == [
        make_action(0, 1, "sz000001", "2025-01-02", 0.10000000149011612)
    ]
    assert to_tuples(store.read(HOLIDAYS)) == [(day("2025-01-01"),)]


def test_membership_history_updates_incrementally_and_ignores_duplicate_snapshot(
    spark, store
):
    sectors = make_dataframe(spark, SECTOR_LISTING, [(0, 1, "880001", None, 3)])
    first_date, second_date, third_date = (
        day(f"2025-0{month}-01") for month in (1, 2, 3)
    )
    for snapshot_date, codes in (
        (first_date, "12"),
        (second_date, "1"),
        (third_date, "12"),
        (third_date, "12"),
    ):
        members = make_dataframe(
            spark,
            MEMBER_LISTING,
            [("880001", 0, code, None, snapshot_date) for code in codes],
        )
        dimensions.extend_membership_history(store, sectors, members)

    expected = [
        ("sz1", first_date, None, 3),
        ("sz2", first_date, second_date, 1),
        ("sz2", third_date, None, 1),
    ]
    assert_rows_equal(store.read(MEMBERSHIP_HISTORY).drop("block_code"), expected)
