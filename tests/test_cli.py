"""End-to-end tests of the store lifecycle through the CLI."""

import re
from pathlib import Path

import pytest

from marketlake import schemas
from marketlake.cli import main
from marketlake.queries.catalog import all_queries
from marketlake.store import Store
from tests import vendor
from tests.odd_market import CSV_HEADER
from tests.support import assert_rows_equal, append_landing_file, make_tick, write_tree


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


def test_load_update_repair_and_query(spark, command, tmp_path):
    root = tmp_path / "store"
    landing = tmp_path / "landing"
    today = "--today=2025-01-03"
    action_archive = vendor.make_action_archive(
        [("600000", 20250103, 11, 0, 0, 2, 0)], [b"Y1=2025,0102"]
    )
    append_landing_file(
        landing,
        schemas.ARCHIVES,
        [vendor.make_day_archive("2025-01-03", {"sh600000": 5.5}), action_archive],
    )
    append_landing_file(
        landing, schemas.ACTION_CIPHER, [("actions", vendor.CIPHER_TABLE)]
    )
    for listing in (
        schemas.SYMBOL_LISTING,
        schemas.SECTOR_LISTING,
        schemas.MEMBER_LISTING,
    ):
        append_landing_file(landing, listing, [])

    command(
        "init",
        root,
        write_tree(tmp_path / "files", {"sh600000.day": vendor.day_record(20250102)}),
    )
    command("update", root, landing, today)
    append_landing_file(
        landing,
        schemas.ARCHIVES,
        [
            vendor.make_day_archive(
                "2025-01-03", {"sh600000": 5.25}, "retry", "2025-01-04"
            )
        ],
    )
    command("repair", root, landing, today)
    command(
        "sql",
        root,
        "SELECT day(date) AS day, close FROM v_stock_qfq",
        "--output",
        tmp_path / "prices",
    )

    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "prices")), [(2, 5.0), (3, 5.25)]
    )
    assert (
        command("history", root, "sh600000", "--start=2025-01-03").count("sh600000")
        == 1
    )
    assert "due: nothing" in command("status", root, today)
    assert "closed_day" in command("validate", root)
    command("rewrite", root, "holidays")
    assert {"daily_bars", "holidays"} <= set(
        re.findall(r"/(\w+)/batch=", command("unused", root))
    )


def test_load_backup_and_restore_minute_bars(spark, command, store, tmp_path):
    csv_text = f"{CSV_HEADER}\n名,1,1,1,1,,,2025-01-02 09:31\n"
    source_dir = write_tree(
        tmp_path / "files",
        {"sh1.01": vendor.minute_record(2025, 102, 570), "a.csv": csv_text.encode()},
    )

    command("load-minutes", store.root, source_dir, "--strict")
    command("import-minutes", store.root, source_dir, "--strict")
    command("backup", store.root, "minute_bars", tmp_path / "backup")
    command("restore", tmp_path / "copy", "minute_bars", tmp_path / "backup")

    restored_df = Store.open(spark, str(tmp_path / "copy")).read(schemas.MINUTE_BARS)
    assert_rows_equal(
        restored_df.select("symbol", "volume"), [("sh1", 100), ("名", None)]
    )


def test_streaming_and_catalog_queries(command, store, tmp_path):
    append_landing_file(
        tmp_path,
        schemas.TICKS,
        [make_tick("sh600000", "2025-01-02 09:30:05", 1, 12.34)],
    )

    command("follow", "quote_board", store.root, tmp_path)

    assert "12.34" in command(
        "sql", store.root, "SELECT last_trade.price FROM quote_board"
    )
    assert "2025-01-02 09:30:00" in command("run", "ticks_to_minute_bars", tmp_path)


def test_every_catalog_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()

    assert re.findall(r"^\| `(\w+)` ", query_docs, re.MULTILINE) == list(all_queries())


def test_failed_command_logs_message_and_returns_exit_code_1(spark, tmp_path, caplog):
    assert main(["status", str(tmp_path), "--today=2025-01-03"]) == 1
    assert "run the first load" in caplog.text
