"""Tests for landing zones that contain raw vendor files rather than tables of file contents."""

import os
from datetime import UTC

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.plans.daily_bars import append_new_days
from marketlake.schemas import ARCHIVES, CSV_FILES, DAILY_BARS, FAULTS
from marketlake.sources.landing import Landing
from marketlake.sources.trees import in_portions, stream_files
from marketlake.store import Store
from marketlake.streaming import daily
from marketlake.streaming.daily import follow_archives
from marketlake.streaming.feeds import start_stream
from tests import vendor
from tests.support import assert_rows_equal, make_bar, day, time, to_tuples, write_tree

STOCK = "sh600000"


@pytest.fixture
def deliver(tmp_path):
    def write_archive(
        trade_date: str, closes: dict[str, float], folder: str = "feed"
    ) -> None:
        path, landed_at, content = vendor.make_day_archive(trade_date, closes, folder)
        write_tree(tmp_path / "archives", {path: content})
        mtime = landed_at.replace(tzinfo=UTC).timestamp() - 8 * 3600
        os.utime(tmp_path / "archives" / path, (mtime, mtime))

    return write_archive


def test_landing_zone_reads_raw_file_folders_as_tables(spark, tmp_path, deliver):
    deliver("2025-01-02", {STOCK: 1.0})
    landing = Landing(
        spark,
        write_tree(
            tmp_path,
            {"action_cipher/actions": vendor.CIPHER_TABLE, "csv_files/a.csv": b"text"},
        ),
    )

    assert landing.cipher_table() == vendor.CIPHER_TABLE
    assert to_tuples(landing.read(CSV_FILES).select("content")) == [("text",)]
    assert to_tuples(landing.read(ARCHIVES).select("landed_at")) == [
        (time("2025-01-02 18:00"),)
    ]


def test_archives_outside_date_range_are_not_read(spark, store, tmp_path, deliver):
    deliver("2025-01-02", {STOCK: 1.0})
    deliver("2025-01-03", {STOCK: 2.0})
    archives = Landing(spark, str(tmp_path)).read(ARCHIVES)
    (tmp_path / "archives/feed/20250103day.zip").unlink()

    append_new_days(store, archives, day("2025-01-02"))

    assert archives.count() == 2
    assert to_tuples(store.read(DAILY_BARS)) == [make_bar(STOCK, "2025-01-02", 1.0)]


def test_stream_ingests_files_regardless_of_age(spark, store, tmp_path, deliver):
    dates = ("2025-06-02", "2025-01-02")
    for trade_date in dates:
        deliver(trade_date, {STOCK: 1.0})
        start_stream(
            "daily_bars", store, Landing(spark, str(tmp_path))
        ).awaitTermination()

    assert_rows_equal(
        store.read(DAILY_BARS),
        [make_bar(STOCK, trade_date, 1.0) for trade_date in dates],
    )


@pytest.mark.parametrize("open_to_arrow", [True, False])
def test_restarted_stream_matches_batch_load_with_hidden_folders(
    spark, store, tmp_path, mounted, deliver, open_to_arrow
):
    landing = Landing(spark, str(tmp_path) if open_to_arrow else mounted)
    for folders_by_day in (
        {2: "feed", 3: "_late"},
        {6: ".retry", 7: "feed/a/b/_c/d/.e", 8: "_late"},
    ):
        for day_of_month, folder in folders_by_day.items():
            deliver(f"2025-01-0{day_of_month}", {STOCK: day_of_month}, folder)
        start_stream("daily_bars", store, landing).awaitTermination()

    batch_store = Store.create(spark, str(tmp_path / "batch"))
    append_new_days(batch_store, landing.read(ARCHIVES), day("2025-01-08"))

    assert store.read(DAILY_BARS).count() == 5
    assert_rows_equal(store.read(DAILY_BARS), batch_store.read(DAILY_BARS))


def test_multi_root_stream_emits_only_new_or_modified_files(spark, tmp_path):
    def run_stream(*roots: str) -> list[bytes]:
        emitted_rows = []
        files = stream_files(spark, *(str(tmp_path / root) for root in roots)).select(
            "content"
        )
        writer = files.writeStream.foreachBatch(
            lambda batch, _: emitted_rows.extend(to_tuples(batch))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
        return sorted(content for (content,) in emitted_rows)

    write_tree(tmp_path, {"a/one": b"1", "b/_x/two": b"half", "c/three": b"3"})
    assert run_stream("a", "b") == [b"1", b"half"]
    write_tree(tmp_path, {"b/_x/two": b"whole"})
    assert run_stream("a", "b", "c") == [b"3", b"whole"]


def test_files_are_batched_in_arrival_order_without_being_opened(
    spark, tmp_path, deliver
):
    for day_of_month, folder in enumerate("dcba", 6):
        deliver(f"2025-01-0{day_of_month}", {STOCK: 1.0}, folder)
    archives = Landing(spark, str(tmp_path)).read(ARCHIVES)
    total_bytes = sum(size for (size,) in to_tuples(archives.select("listed_size")))
    (tmp_path / "archives/d/20250106day.zip").unlink()

    def get_days_per_batch(files, batch_bytes: int) -> list[list[int]]:
        batches = in_portions(files, batch_bytes)
        return [
            sorted(
                landed_at.day for (landed_at,) in to_tuples(batch.select("landed_at"))
            )
            for batch in batches
        ]

    assert get_days_per_batch(archives, total_bytes) == [[6, 7, 8, 9]]
    assert get_days_per_batch(archives, total_bytes - 1) == [[6, 7], [8, 9]]
    assert get_days_per_batch(archives, 1) == [[6], [7], [8], [9]]
    assert get_days_per_batch(archives.filter("listed_size = 0"), 1) == []


def test_backlog_commits_incrementally_and_resumes_after_failure(
    spark, store, tmp_path, deliver, monkeypatch
):
    expected = [make_bar(STOCK, "2025-01-02", 1.0), make_bar(STOCK, "2025-01-03", 2.0)]
    deliver("2025-01-02", {STOCK: 1.0})
    deliver("2025-01-03", {STOCK: 2.0}, "_late")

    def run_stream() -> None:
        follow_archives(
            store, Landing(spark, str(tmp_path)).stream(ARCHIVES), commit_bytes=1
        ).awaitTermination()

    def fail_after_first_batch(files, batch_bytes: int):
        yield next(in_portions(files, batch_bytes))
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(daily, "in_portions", fail_after_first_batch)
        run_stream()
    assert_rows_equal(store.read(DAILY_BARS), expected[:1])

    run_stream()
    assert_rows_equal(store.read(DAILY_BARS), expected)


def test_partially_written_archive_is_loaded_once_complete(spark, store, tmp_path):
    path, _, content = vendor.make_day_archive("2025-01-02", {STOCK: 1.0})
    for written_content in (content[:50], content):
        root = write_tree(tmp_path / "archives", {path: written_content})
        follow_archives(store, stream_files(spark, root)).awaitTermination()

    assert to_tuples(store.read(FAULTS).select("reason")) == [("corrupt_archive",)]
    assert to_tuples(store.read(DAILY_BARS)) == [make_bar(STOCK, "2025-01-02", 1.0)]
