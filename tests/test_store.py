"""Tests that store commits are atomic."""

import re
import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from marketlake.errors import MarketLakeError, SchemaVersionError
from marketlake.plans.upkeep import ExpiredFolderCleaner, rewrite, find_unused_folders
from marketlake.runtime import run_concurrently
from marketlake.schemas import CORE_TABLES, DAILY_BARS, HOLIDAYS, MINUTE_BARS
from marketlake.store import TableChange, Store
from tests.support import (
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    get_physical_plan,
    to_tuples,
    read_rows_written_since,
)

OLD = make_bar("sh600000", "2024-12-31", 1.0)
NEW = make_bar("sh600000", "2025-01-02", 2.0)


def test_new_store_has_empty_core_tables(spark, store):
    for table in CORE_TABLES:
        assert store.read(table).dtypes == list(table.types.items())
    assert store.is_empty(DAILY_BARS) and store.latest_date(DAILY_BARS) is None
    with pytest.raises(MarketLakeError, match="not a free name"):
        Store.create(spark, f"{store.root}-other", store.database)


def test_validates_schema_version(spark, store, tmp_path):
    with pytest.raises(SchemaVersionError, match="no schema version"):
        Store.open(spark, str(tmp_path / "nothing"))

    store.commit(notes={"schema_version": "5.3"})
    assert Store.create(spark, store.root).note("schema_version") == "5.3"

    store.commit(notes={"schema_version": "50.0"})
    for store_factory in (Store.open, Store.create):
        with pytest.raises(SchemaVersionError, match="50.0"):
            store_factory(spark, store.root)


def test_append_inserts_only_new_keys(spark, tmp_path):
    store = Store.create(spark, str(tmp_path / "a folder's" / "batch=odd"))
    assert store.append(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD]))
    version_before = store.edition(DAILY_BARS)

    batch_df = make_dataframe(
        spark, DAILY_BARS, [make_bar("sh600000", "2024-12-31", 9.0), NEW]
    )
    assert store.append(DAILY_BARS, batch_df)
    state_after = store.published()
    assert not store.append(DAILY_BARS, batch_df)

    assert (
        store.published() == state_after == Store.create(spark, store.root).published()
    )
    assert_rows_equal(store.read(DAILY_BARS), [OLD, NEW])
    assert_rows_equal(read_rows_written_since(store, DAILY_BARS, version_before), [NEW])
    assert store.latest_date(DAILY_BARS) == day("2025-01-02")


def test_upsert_rewrites_only_affected_partitions_and_keeps_earlier_reads_valid(
    spark, store
):
    unchanged_bar = make_bar("sh600001", "2025-01-02", 3.0)
    revised_bar = make_bar("sh600000", "2025-01-02", 4.0)
    store.replace(
        DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD, NEW, unchanged_bar])
    )
    snapshot_df = store.read(DAILY_BARS)
    version_before = store.edition(DAILY_BARS)

    store.commit(
        store.updating(
            DAILY_BARS, make_dataframe(spark, DAILY_BARS, [revised_bar]), [2025]
        )
    )

    assert_rows_equal(store.read(DAILY_BARS), [OLD, unchanged_bar, revised_bar])
    assert_rows_equal(
        read_rows_written_since(store, DAILY_BARS, version_before),
        [unchanged_bar, revised_bar],
    )
    assert_rows_equal(snapshot_df, [OLD, NEW, unchanged_bar])


def test_sql_date_filter_prunes_partitions(spark, store):
    minute_bars = [make_bar("sh600000", f"2025-01-0{n} 23:59", 1.0) for n in (1, 2, 3)]
    daily_bars = [OLD, NEW, make_bar("sh600000", "2025-01-03", 3.0)]
    rows_by_table = {MINUTE_BARS: minute_bars, DAILY_BARS: daily_bars}
    store.commit(
        *(
            TableChange(table, make_dataframe(spark, table, rows))
            for table, rows in rows_by_table.items()
        )
    )

    for table, rows in rows_by_table.items():
        table_name = store.register(table)
        day_df = (
            spark.newSession()
            .sql(f"SELECT * FROM {table_name} WHERE date = '2025-01-02'")
            .select(table.columns)
        )
        assert to_tuples(day_df) == rows[1:2] and len(day_df.inputFiles()) == 1
        assert re.search(
            r"PartitionFilters: .*(year#\d+ = 2025|date#\d+ = 2025-01-02)",
            get_physical_plan(day_df),
        )
        assert_rows_equal(spark.table(table_name).select(table.columns), rows)


def test_open_recovers_tables_when_catalog_is_empty(spark, store):
    store.replace(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD]))
    store.replace(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [NEW]))
    spark.sql(f"DROP DATABASE {store.database} CASCADE")

    assert to_tuples(Store.open(spark, store.root).read(DAILY_BARS)) == [NEW]


def test_copied_store_cannot_reuse_original_database(spark, store, tmp_path):
    store.register(DAILY_BARS)
    shutil.copytree(tmp_path / "store", tmp_path / "copy")

    with pytest.raises(MarketLakeError, match="another folder"):
        Store.open(spark, str(tmp_path / "copy"))


def test_failed_commit_publishes_nothing(spark, store):
    store.replace(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD]))
    state_before = store.published()
    failing_df = spark.range(1).selectExpr("CAST(raise_error('lost') AS DATE) AS date")

    with pytest.raises(PySparkException, match="lost"):
        valid_change = store.replacing(
            DAILY_BARS, make_dataframe(spark, DAILY_BARS, [NEW])
        )
        store.commit(
            valid_change, TableChange(HOLIDAYS, failing_df), notes={"done": True}
        )

    assert Store.open(spark, store.root).published() == state_before
    assert to_tuples(store.read(DAILY_BARS)) == [OLD]
    assert [
        folder.rpartition("/")[2] for folder in find_unused_folders(store, DAILY_BARS)
    ] == ["year=2025"]


def test_uncommitted_batch_stays_invisible_after_later_commits(spark, store):
    uncommitted = store.stage(
        TableChange(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [NEW]))
    )
    spark.sql(f"DROP DATABASE {store.database} CASCADE")
    reopened = Store.open(spark, store.root)

    reopened.append(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD]))

    assert to_tuples(spark.table(f"{store.database}.daily_bars").drop("year")) == [OLD]
    assert reopened.latest_date(DAILY_BARS) == day("2024-12-31")
    assert find_unused_folders(reopened, DAILY_BARS) == [
        f"{store.root}/daily_bars/batch={uncommitted.batch}/year=2025"
    ]


def test_overwrite_preserves_concurrently_appended_rows(spark, store):
    store.replace(
        DAILY_BARS,
        make_dataframe(spark, DAILY_BARS, [make_bar("sh600000", "2025-01-03", 9.0)]),
    )
    overwrite = store.replacing(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD]))
    Store.open(spark, store.root).append(
        DAILY_BARS, make_dataframe(spark, DAILY_BARS, [NEW])
    )

    store.commit(overwrite)

    assert_rows_equal(store.read(DAILY_BARS), [OLD, NEW])


def test_concurrent_identical_writes_create_no_duplicates(spark, store):
    bars_df = make_dataframe(spark, DAILY_BARS, [OLD, NEW])
    holidays_df = make_dataframe(spark, HOLIDAYS, [(day("2025-01-01"),)])

    run_concurrently(
        spark,
        *[
            lambda: store.append(DAILY_BARS, bars_df),
            lambda: store.replace(HOLIDAYS, holidays_df),
        ]
        * 3,
    )

    assert_rows_equal(store.read(DAILY_BARS), bars_df)
    assert_rows_equal(store.read(HOLIDAYS), holidays_df)


def test_cleaner_removes_only_folders_created_and_superseded_by_same_writer(
    spark, store
):
    Store.open(spark, store.root).replace(
        DAILY_BARS, make_dataframe(spark, DAILY_BARS, [OLD])
    )
    for _ in range(2):
        store.replace(DAILY_BARS, make_dataframe(spark, DAILY_BARS, [NEW]))
    default_cleaner = ExpiredFolderCleaner(store)
    no_grace_cleaner = ExpiredFolderCleaner(store, grace_seconds=0)

    for cleaner in (default_cleaner, default_cleaner, no_grace_cleaner):
        cleaner.sweep()
    assert len(find_unused_folders(store, DAILY_BARS)) == 2
    no_grace_cleaner.sweep()

    assert [
        folder.rpartition("/")[2] for folder in find_unused_folders(store, DAILY_BARS)
    ] == ["year=2024"]
    assert to_tuples(store.read(DAILY_BARS)) == [NEW]


def test_rewrite_compacts_appends_into_one_sorted_file_per_partition(spark, store):
    later_bars = [make_bar(f"sh60000{n}", "2025-01-03", 3.0) for n in (5, 2, 7, 0, 3)]
    for rows in (later_bars, [OLD, NEW]):
        store.commit(TableChange(DAILY_BARS, make_dataframe(spark, DAILY_BARS, rows)))

    rewrite(store, DAILY_BARS, "2025")

    (file_uri,) = store.read(DAILY_BARS, [2025]).inputFiles()
    assert to_tuples(pq.ParquetFile(urlparse(file_uri).path).read()) == [
        NEW,
        *sorted(later_bars),
    ]
    assert len(find_unused_folders(store, DAILY_BARS)) == 2
    assert_rows_equal(store.read(DAILY_BARS), [OLD, NEW, *later_bars])


def test_store_supports_non_local_file_system(spark, mounted):
    store = Store.create(spark, f"{mounted}/store")

    for rows in ([OLD], [NEW]):
        store.append(DAILY_BARS, make_dataframe(spark, DAILY_BARS, rows))

    assert_rows_equal(Store.open(spark, store.root).read(DAILY_BARS), [OLD, NEW])
