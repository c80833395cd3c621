"""Tests that peak memory per task does not grow with table size. All archives, prices and returns are synthetic."""

import re
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import tables
from marketlake.functions import binary
from marketlake.operators.trades import get_valid_trades
from marketlake.plans import daily_bars
from marketlake.queries import monitoring
from marketlake.research import correlation
from marketlake.schemas import ARCHIVES, DAILY_BARS, MINUTE_BARS, PRICED_BARS, TICKS
from marketlake.sources import action_files, bar_files, snapshots
from tests import vendor
from tests.support import (
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    get_physical_plan,
    make_tick,
)


@pytest.fixture
def long_history(spark, monkeypatch) -> DataFrame:
    """Return 25,000 days of returns for 20 identical pairs, using small Arrow batches and an 8 MB limit per tile."""
    original_correlate = correlation._correlate

    def correlate_with_memory_limit(*args):
        tracemalloc.start()
        try:
            tile = original_correlate(*args)
            assert tracemalloc.get_traced_memory()[1] < 8 << 20
        finally:
            tracemalloc.stop()
        return tile

    monkeypatch.setattr(correlation, "_correlate", correlate_with_memory_limit)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session.range(40 * 25_000).selectExpr(
        "format_string('s%02d', id % 40) AS symbol",
        "date_from_unix_date(int(id DIV 40) - 5000) AS date",
        "xxhash64(id DIV 2) / 1e20 AS ret",
    )


def test_clustering_memory_is_bounded_for_long_history(long_history):
    clusters = correlation.find_correlation_clusters(long_history)

    assert_rows_equal(
        clusters, [(f"s{n:02d}", f"s{n - n % 2:02d}", 2, 1) for n in range(40)]
    )


def count_python_workers(df: DataFrame) -> int:
    """Return the number of concurrent Python workers used by a task in the DataFrame's physical plan."""
    return len(
        re.findall(r"\(\d+\) (?:ArrowEvalPython|MapInArrow)", get_physical_plan(df))
    )


def test_snapshot_and_holiday_readers_use_one_python_worker_per_task(spark):
    holiday_archive = vendor.make_action_archive([], [b"Y1=2025,0101,"])
    archives = make_dataframe(
        spark,
        ARCHIVES,
        [vendor.make_day_archive("2025-01-02", {"sh600000": 10.0}), holiday_archive],
    )

    decoded_snapshots = snapshots.read_snapshots(archives)
    holiday_lists = action_files.extract_holiday_lists(archives)

    assert (
        count_python_workers(decoded_snapshots)
        == count_python_workers(holiday_lists)
        == 1
    )
    assert_rows_equal(
        snapshots.get_first_delivered_bars(decoded_snapshots).select("symbol", "close"),
        [("sh600000", 10.0)],
    )
    assert_rows_equal(action_files.read_holidays(holiday_lists), [(day("2025-01-01"),)])


def test_peer_search_memory_is_bounded_for_long_history(long_history):
    peers = correlation.find_correlated_peers(long_history, peers=1)

    assert_rows_equal(
        peers, [(f"s{n:02d}", 1, f"s{n ^ 1:02d}", 25_000, 1.0) for n in range(40)]
    )


@pytest.fixture
def in_portions(monkeypatch) -> Callable[..., pa.ChunkedArray]:
    """Return a helper that runs a codec on one batch of 200 identical values and asserts it yields chunks under 4 MB."""
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda _: func)

    def run_codec(codec: Callable, value, *args, **kwargs) -> pa.ChunkedArray:
        chunks = list(
            codec("content", *args, **kwargs)(iter([pa.array([value] * 200)]))
        )
        assert len(chunks) > 1 and max(chunk.nbytes for chunk in chunks) < 4 << 20
        return pa.chunked_array(chunks)

    return run_codec


def test_archive_batch_is_decompressed_in_chunks(in_portions):
    content = bytes(100_000)

    members = in_portions(binary.zip_members, vendor.make_zip({"gbbq": content}))

    assert members.to_pylist() == [[{"member": "gbbq", "content": content}]] * 200


def test_corporate_action_batch_is_decrypted_in_chunks(in_portions):
    record = vendor.make_action_file([("600000", 20250102, 1, 1.0, 0.0, 0.0, 0.0)])[4:]

    decrypted = in_portions(
        binary.decipher_records, record * 2000, vendor.CIPHER_TABLE, len(record), 3
    ).to_pylist()

    assert (
        decrypted[0][1:7] == b"600000"
        and decrypted == [decrypted[0][: len(record)] * 2000] * 200
    )


def test_spanning_tree_memory_is_bounded_for_long_history(long_history):
    edges = correlation.build_correlation_spanning_tree(long_history).collect()

    assert len(edges) == 39
    assert_rows_equal(
        [edge for edge in edges if edge[2] > 0.1],
        [(f"s{n:02d}", f"s{n + 1:02d}", 1) for n in range(0, 40, 2)],
    )


def test_record_batch_is_unpacked_in_chunks(in_portions):
    content = b"".join(vendor.index_entry("600000", slot) for slot in range(400))

    entries = in_portions(
        binary.unpack_records, content + b"cut off", snapshots.INDEX_ENTRY
    )

    assert (
        entries.to_pylist()
        == [[{"code": "600000", "slot": slot} for slot in range(400)]] * 200
    )


def test_snapshot_batch_is_decoded_in_chunks_without_returning_raw_bytes(in_portions):
    archive = vendor.make_zip(
        {"a.cod": vendor.index_entry("600000", 7), "a.md1": bytes(100_000)}
    )

    files = in_portions(
        binary.zip_records,
        archive,
        binary.MATCH_ALL_PATTERN,
        entries=(".cod", snapshots.INDEX_ENTRY),
    )

    expected_index = {
        "member": "a.cod",
        "content": {"size": 150, "entries": [{"code": "600000", "slot": 7}]},
    }
    assert (
        files.to_pylist()
        == [
            [
                expected_index,
                {"member": "a.md1", "content": {"size": 100_000, "entries": []}},
            ]
        ]
        * 200
    )


def test_freshness_report_uses_one_task_per_bucket(spark, built_landing, monkeypatch):
    original_laid_out = tables.laid_out
    shuffle_origins = []

    def record_shuffle_origins(df, table, *layout_args):
        if table == PRICED_BARS:
            shuffle_origins.extend(
                re.findall(
                    r"hashpartitioning\(symbol#\d+, \d+\), (\w+)", get_physical_plan(df)
                )
            )
        return original_laid_out(df, table, *layout_args)

    monkeypatch.setattr(tables, "laid_out", record_shuffle_origins)

    monitoring.freshness_report(spark, built_landing)

    # Adaptive query execution would coalesce the partitions of any other kind of shuffle.
    assert shuffle_origins == ["REPARTITION_BY_NUM"] * 2


def test_backfill_reads_archives_with_one_python_worker_per_task(
    spark, store, monkeypatch
):
    checkpoint = daily_bars.checkpoint
    worker_counts = []
    monkeypatch.setattr(
        daily_bars,
        "checkpoint",
        lambda df: worker_counts.append(count_python_workers(df)) or checkpoint(df),
    )
    daily_bars.adopt_tables(
        store,
        {
            DAILY_BARS: make_dataframe(
                spark, DAILY_BARS, [make_bar("sh600000", "2025-01-03", 11.0)]
            )
        },
    )

    gaps = daily_bars.backfill_gaps(
        store,
        make_dataframe(
            spark, ARCHIVES, [vendor.make_day_archive("2025-01-02", {"sh600000": 10})]
        ),
    )

    assert worker_counts == [1]
    assert_rows_equal(
        gaps.select("date", "close", "reason"),
        [(day("2025-01-02"), 10.0, "missed_day")],
    )


def test_record_batch_is_packed_in_chunks(in_portions):
    record_dtype = binary.build_record_dtype(64, number=(0, "u1"))

    packed = in_portions(binary.pack_records, [{"number": 7}] * 1000, record_dtype)

    assert packed.to_pylist() == [(b"\7" + bytes(63)) * 1000] * 200


@pytest.mark.parametrize("by_month", [True, False])
def test_minute_files_are_repartitioned_across_all_tasks_in_one_shuffle(
    spark, by_month
):
    files = bar_files.encode_minute_files(
        make_dataframe(
            spark, MINUTE_BARS, [make_bar("sh600000", "2025-01-02 09:30", 1)]
        ),
        by_month,
    )

    assert re.findall(r"hashpartitioning\(.*\), (\w+)", get_physical_plan(files)) == [
        "REPARTITION_BY_NUM"
    ]


def test_ticks_are_deduplicated_after_shuffle_to_avoid_buffering_input_splits(spark):
    first, second = (
        make_tick("sh600000", "2025-01-02 09:30", seq, 10.0) for seq in (1, 2)
    )

    trades = get_valid_trades(
        make_dataframe(
            spark,
            TICKS,
            [first, second, first, make_tick("sh600000", "2025-01-02 09:30", 3, 0.0)],
        )
    )

    operators = re.findall(
        r"\(\d+\) (Exchange|HashAggregate)", get_physical_plan(trades)
    )
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
    assert_rows_equal(trades, [first, second])


@pytest.fixture
def wide_market(spark, monkeypatch) -> tuple[DataFrame, np.ndarray]:
    """Return 45 days of returns for 2,400 stocks and their correlation matrix.

    Peak memory must stay below 45 MB when computing a tile and below 14 MB when reducing it.
    """

    def with_memory_limit(limit_mb: int, func: Callable) -> Callable:
        def wrapper(*args):
            tracemalloc.start()
            try:
                result = func(*args)
                assert tracemalloc.get_traced_memory()[1] < limit_mb << 20
            finally:
                tracemalloc.stop()
            return result

        return wrapper

    map_tiles = correlation._map_tiles
    monkeypatch.setattr(
        correlation, "_correlate", with_memory_limit(45, correlation._correlate)
    )
    monkeypatch.setattr(
        correlation,
        "_map_tiles",
        lambda df, func, *args: map_tiles(df, with_memory_limit(14, func), *args),
    )
    return_matrix = np.random.default_rng(7).normal(0, 0.02, (2400, 45))
    # Forty identical series create correlation ties, both among themselves and as peers of every other stock.
    return_matrix[::60] = return_matrix[0]
    stock_ids, day_offsets = np.indices(return_matrix.shape).reshape(2, -1)
    # Day 19,712 starts a new date chunk, so this also exercises merging moments across chunks.
    returns = spark.createDataFrame(
        pa.table(
            {
                "stock": stock_ids,
                "day": 19_690 + day_offsets,
                "ret": return_matrix.ravel(),
            }
        )
    ).selectExpr(
        "format_string('s%04d', stock) AS symbol",
        "date_from_unix_date(int(day)) AS date",
        "ret",
    )
    return returns, np.corrcoef(return_matrix)


def test_peer_search_memory_is_bounded_for_many_symbols(wide_market):
    returns, expected = wide_market
    np.fill_diagonal(expected, -2)
    top_peers = np.argsort(-expected.round(9), axis=1, kind="stable")[:, :5]

    peers = correlation.find_correlated_peers(returns)

    rankings = np.ndenumerate(top_peers)
    assert_rows_equal(
        peers,
        [
            (f"s{a:04d}", rank + 1, f"s{b:04d}", 45, expected[a, b])
            for (a, rank), b in rankings
        ],
        relative=0,
    )


def test_spanning_tree_memory_is_bounded_for_many_symbols(wide_market):
    returns, expected = wide_market
    left, right = np.triu_indices(len(expected), 1)
    order = np.argsort(-expected[left, right].round(9), kind="stable")
    component_ids = np.arange(len(expected))
    edges = []
    for a, b in zip(left[order], right[order]):
        if component_ids[a] != component_ids[b]:
            component_ids[component_ids == component_ids[a]] = component_ids[b]
            edges.append((f"s{a:04d}", f"s{b:04d}", expected[a, b]))

    assert_rows_equal(
        correlation.build_correlation_spanning_tree(returns), edges, relative=0
    )
