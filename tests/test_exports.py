"""Round-trip tests for the files that the library exports."""

import struct
from hashlib import sha256

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException

from marketlake.errors import MarketLakeError
from marketlake.plans import exports
from marketlake.plans.daily_bars import (
    CLEAN_BARS,
    QUARANTINED_BARS,
    validate_daily_bars,
)
from marketlake.schemas import (
    ARCHIVES,
    BAR_FILES,
    DAILY_BARS,
    FAULTS,
    HOLIDAYS,
    MINUTE_BARS,
    TICKS,
    Table,
)
from marketlake.sources.csv_files import read_csv, write_csv
from marketlake.sources.files import write_file_tree
from tests import plain, vendor
from tests.odd_market import CSV_HEADER
from tests.support import (
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    make_tick,
    time,
    to_tuples,
    write_tree,
)


def test_merge_appends_newer_days_idempotently(spark, store, tmp_path):
    existing = vendor.day_record(20260318)
    folder = tmp_path / "days"
    root = write_tree(folder, {"sh/lday/sh600000.day": existing})
    day_archives = [
        vendor.make_day_archive(f"2026-03-{n}", {"sh600000": 10.0, "sz159915": 10.0})
        for n in (19, 17, 18)
    ]

    archives_df = make_dataframe(spark, ARCHIVES, day_archives)
    first_run_df, second_run_df = (
        exports.merge_snapshots_to_day_files(store, root, archives_df, root)
        for _ in range(2)
    )

    expected = {
        "sh/lday/sh600000.day": existing + vendor.day_record(20260319),
        "sz/lday/sz159915.day": b"".join(
            vendor.day_record(20260300 + n, 10_000) for n in (17, 18, 19)
        ),
    }
    assert {
        str(path.relative_to(folder)): path.read_bytes() for path in folder.rglob("*.*")
    } == expected
    assert_rows_equal(first_run_df.select("records", "appended"), [(2, 1), (3, 3)])
    checksums = [
        (path, 0, sha256(content).hexdigest()) for path, content in expected.items()
    ]
    assert_rows_equal(second_run_df.select("path", "appended", "sha256"), checksums)


def test_merge_records_faults_and_continues(spark, store, tmp_path):
    # The out-of-range price and the corrupt archive are synthetic.
    day_archive = vendor.make_day_archive(
        "2026-03-18", {"sh600000": 10.0, "sh600001": 2**32 / 100}
    )
    archives_df = make_dataframe(
        spark,
        ARCHIVES,
        [day_archive, ("20260319day.zip", time("2026-03-19"), b"no zip")],
    )

    manifest_df = exports.merge_snapshots_to_day_files(
        store, make_dataframe(spark, BAR_FILES), archives_df, str(tmp_path / "days")
    )

    assert_rows_equal(manifest_df.select("symbol", "appended"), [("sh600000", 1)])
    expected = [
        (day_archive[0], "sh600001 2026-03-18", "unfit_quote"),
        ("20260319day.zip", "", "corrupt_archive"),
    ]
    assert_rows_equal(store.read(FAULTS).drop("job"), expected)


def test_existing_bytes_are_never_overwritten(spark, store, tmp_path):
    # The truncated file is synthetic.
    truncated = vendor.day_record(20260317) + b"cut"
    root = write_tree(tmp_path, {"sh/lday/sh600000.day": truncated})
    archives_df = make_dataframe(
        spark, ARCHIVES, [vendor.make_day_archive("2026-03-18", {"sh600000": 10.0})]
    )

    with pytest.raises(PythonException, match="holds bytes that its new content lacks"):
        exports.merge_snapshots_to_day_files(store, root, archives_df, root)
    with pytest.raises(MarketLakeError, match="not empty"):
        write_file_tree(
            make_dataframe(spark, BAR_FILES, [("sh/lday/sh600000.day", b"")]), root
        )

    assert (tmp_path / "sh/lday/sh600000.day").read_bytes() == truncated


@pytest.mark.parametrize("path", ["../outside", "/outside"])
def test_write_file_tree_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="not a path inside"):
        write_file_tree(
            make_dataframe(spark, BAR_FILES, [(path, b"")]), str(tmp_path / "target")
        )


def test_convert_ticks_writes_trades_and_minute_bars(spark, tmp_path):
    trades = [
        make_tick("sh510300", "2025-01-02 09:30:01", 5, 4.001),
        make_tick("sh510300", "2025-01-02 09:30:01", 6, 3.999),
        make_tick("sh510300", "2025-01-03 09:25:59", 1, 4.5),
        make_tick("sh510300", "2025-01-03 15:00:00", 2, 4.5, 2**32),
        make_tick("../odd", "2025-01-02 09:30:00", 3, 1.0),
    ]
    dropped_ticks = [trades[0], make_tick("sh510300", "2025-01-02 09:30:02", 7, None)]

    manifest_df = exports.convert_ticks(
        make_dataframe(spark, TICKS, [*dropped_ticks, *trades[::-1]]), str(tmp_path)
    )

    expected_manifest = [
        ("202501/sh510300.01", 2, 300, time("2025-01-03 09:25"), 1, 2**32),
        ("202501/..%2Fodd.01", 1, 100, time("2025-01-02 09:30"), 0, 0),
    ]
    assert_rows_equal(
        manifest_df.select(
            "path", "records", "volume", "last_minute", "unfit", "unfit_volume"
        ),
        expected_manifest,
    )
    overflow_df = spark.read.parquet(str(tmp_path / "overflow")).select(
        MINUTE_BARS.columns
    )
    assert_rows_equal(
        overflow_df, [make_bar("sh510300", "2025-01-03 15:00", 4.5, 2**32)]
    )
    assert_rows_equal(
        spark.read.schema(TICKS.schema)
        .parquet(str(tmp_path / "ticks"))
        .select(TICKS.columns),
        trades,
    )
    assert list(
        plain.parse_bar_records(
            "sh510300", "minute", (tmp_path / "minutes/202501/sh510300.01").read_bytes()
        )
    ) == [
        make_bar(
            "sh510300",
            "2025-01-02 09:30",
            3.999,
            200,
            open=4.001,
            high=4.001,
            amount=800.0,
        ),
        make_bar("sh510300", "2025-01-03 09:25", 4.5),
    ]


def test_tick_history_appends_new_days_without_duplicates(spark, store, tmp_path):
    def make_tick_archive(trade_date: str, *records: tuple) -> tuple:
        block = struct.pack("<6s2xI", b"600000", len(records)) + b"".join(
            struct.pack("<q3I", *row) for row in records
        )
        return (
            f"{trade_date}tic.zip",
            time("2025-02-01"),
            vendor.make_zip({"sh.tic": block}),
        )

    first_archive = make_tick_archive(
        "20250102", (1, 60_000, 1000, 100), (2, 61_000, 0, 5), (3, 86_400_000, 1000, 1)
    )
    new_archives = [
        make_tick_archive("20250103", (1, 60_000, 1000, 100)),
        make_tick_archive("20030102", (1, 60_000, 1000, 7)),
    ]
    folder = tmp_path / "history"

    for rows in ([first_archive], [first_archive, *new_archives]):
        manifest_df = exports.extend_tick_history(
            store, make_dataframe(spark, ARCHIVES, rows), str(folder)
        )

    assert to_tuples(
        manifest_df.select("ticks", "tick_volume", "bars", "rejected_bars")
    ) == [(4, 212, 2, 1)]
    expected_bytes = b"".join(
        vendor.minute_record(2025, month_day, 1) for month_day in (102, 103)
    )
    assert (folder / "minutes/sh600000.01").read_bytes() == expected_bytes
    assert_rows_equal(
        store.read(FAULTS).select("reason"), [("bad_time",), ("unfit_bar",)]
    )


def test_unpacked_members_are_stored_with_their_content(spark, store):
    exports.unpack_archives(
        store,
        make_dataframe(spark, ARCHIVES, [vendor.make_action_archive([], [b"text"])]),
    )

    members_df = store.read(exports.ARCHIVE_MEMBERS).select("member", "content")
    assert_rows_equal(
        members_df, [("gbbq", bytes(4)), ("zhb.zip/needini.dat", b"text")]
    )


def test_csv_backup_round_trip_is_lossless(spark, tmp_path):
    table = Table(
        "mixed",
        "text string, x double, n bigint, d date, at timestamp_ntz, raw binary, tags array<string>",
    )
    texts = [
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "back\\slash\\",
        "#名",
        "null",
        '""',
    ]
    values = (
        0.1 + 0.2,
        -(2**63),
        day("1500-03-01"),
        time("2025-03-09 02:30:00.000001"),
        b"\0,\n",
        ["a", None],
    )
    rows = [
        *((text, *values) for text in texts),
        ("edge", 5e-324, 0, None, None, b"", []),
        (None,) * 7,
    ]

    write_csv(make_dataframe(spark, table, rows), str(tmp_path / "backup"))

    restored = to_tuples(read_csv(spark, str(tmp_path / "backup"), table))
    assert sorted(restored, key=repr) == sorted(rows, key=repr)


def test_csv_has_header_and_uses_exchange_time_zone(spark, tmp_path):
    write_csv(
        make_dataframe(
            spark, MINUTE_BARS, [make_bar('a,"b"', "2025-01-02 09:30", 1.5, None)]
        ),
        str(tmp_path / "backup"),
    )

    lines = {
        line
        for path in tmp_path.rglob("*.csv")
        for line in path.read_text().splitlines()
    }
    assert lines == {
        CSV_HEADER,
        '"a,""b""",1.5,1.5,1.5,1.5,0.0,,2025-01-02T09:30:00+08:00',
    }


@pytest.mark.parametrize(
    "line", ["s,x,1,1,1,1,1,2025-01-02 09:30", "s,1,1,1,1,1,1,soon"]
)
def test_restore_fails_on_malformed_backup(spark, tmp_path, line):
    # The malformed lines are synthetic.
    root = write_tree(tmp_path, {"part.csv": f"{CSV_HEADER}\n{line}\n".encode()})

    with pytest.raises(
        (PySparkException, Py4JJavaError), match="bad datetime|FAILED_READ_FILE"
    ):
        read_csv(spark, root, MINUTE_BARS).collect()


def test_validation_deduplicates_and_quarantines_invalid_bars(spark, store):
    valid_bar = make_bar("sh600000", "2025-01-02", 1.0)
    invalid_bar = make_bar("sh600000", "2025-01-04", 0.0, 0)

    validate_daily_bars(
        store,
        make_dataframe(spark, DAILY_BARS, [valid_bar, valid_bar, invalid_bar]),
        make_dataframe(spark, HOLIDAYS),
    )

    assert to_tuples(store.read(CLEAN_BARS)) == [valid_bar]
    assert to_tuples(store.read(QUARANTINED_BARS)) == [
        (*invalid_bar, ["price", "no_volume", "closed_day"])
    ]
