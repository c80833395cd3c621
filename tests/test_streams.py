"""Tests that streams match the batch result regardless of input batching, ordering, restarts and replays."""

import re
import shutil
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from marketlake import schemas
from marketlake.plans.daily_bars import adopt_tables
from marketlake.plans.derived import refresh_derived
from marketlake.schemas import (
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    PRICED_BARS,
    SECTOR_MEMBERS,
    TICKS,
)
from marketlake.sources.landing import Landing
from marketlake.store import Store
from marketlake.streaming import ticks
from marketlake.streaming.feeds import start_stream
from tests import vendor
from tests.support import (
    make_action,
    assert_rows_equal,
    make_bar,
    by_sql,
    day,
    make_dataframe,
    append_landing_file,
    make_tick,
    time,
    read_rows_written_since,
)

STOCK = "sh600000"
TICK_RESULTS = {
    "live_minutes": (ticks.live_minute_bars, "stream_minute_bars"),
    "quote_board": (ticks.quote_board, "stream_quote_board"),
    "price_alerts": (ticks.price_alerts, "stream_price_alerts"),
    "trading_bursts": (ticks.trading_bursts, "stream_trading_bursts"),
    "sector_flows": (
        lambda store: store.read(ticks.SECTOR_FLOWS),
        "stream_sector_flow",
    ),
}


def deliver_and_replay(
    store: Store,
    landing_dir: Path,
    table: schemas.Table,
    batches: list[list[tuple]],
    *stream_names: str,
) -> None:
    """Land and process each batch in order, then delete the checkpoints and replay all input."""

    def run_streams() -> None:
        for query in [
            start_stream(name, store, Landing(store.spark, str(landing_dir)))
            for name in stream_names
        ]:
            query.awaitTermination()

    for rows in batches:
        append_landing_file(landing_dir, table, rows)
        run_streams()
    shutil.rmtree(Path(urlparse(store.root).path) / "_streams")
    run_streams()


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory) -> tuple[Store, str]:
    """Run all tick streams concurrently and return the populated store and the landing directory."""
    landing_dir = tmp_path_factory.mktemp("ticks")
    rng = Random(3)
    store = Store.create(spark, str(landing_dir / "store"))
    bars = [
        make_bar(STOCK, "2025-01-01", 10.0),
        make_bar(STOCK, "2025-01-02", 0.0),
        make_bar(STOCK, "2025-01-03", 9.0),
    ]
    members_df = make_dataframe(
        spark, SECTOR_MEMBERS, [(STOCK, "sh880001"), ("sh600001", "sh880001")]
    )
    adopt_tables(
        store,
        {
            DAILY_BARS: make_dataframe(spark, DAILY_BARS, bars),
            SECTOR_MEMBERS: members_df,
        },
    )
    append_landing_file(landing_dir, DAILY_BARS, bars)
    append_landing_file(
        landing_dir, schemas.SECTOR_LISTING, [(0, 1, "880001", None, 3)]
    )
    append_landing_file(
        landing_dir,
        schemas.MEMBER_LISTING,
        [("880001", 1, f"60000{n}", None, day("2025-01-01")) for n in (0, 1)],
    )

    def make_random_tick(seq: int) -> tuple:
        event_time = f"2025-01-0{rng.choice('234')} 09:{rng.randrange(30, 50)}:{rng.choice(['00', '30'])}"
        symbol = rng.choice([STOCK, STOCK, "sh600001", "X"])
        price = rng.choice([9.7, 10.0, 10.3, 11.0, None])
        return make_tick(symbol, event_time, seq, price)

    random_ticks = [make_random_tick(seq) for seq in rng.sample(range(10, 1000), 150)]
    ticks_around_midnight = [
        make_tick(STOCK, "2025-01-02 23:59:00", 1, 10.0),
        make_tick(STOCK, "2025-01-03 00:01:00", 2, 10.0),
    ]
    midnight_tick = make_tick(STOCK, "2025-01-03 00:00:00", 3, 12.0)
    batches = [
        random_ticks[:90] + ticks_around_midnight,
        random_ticks[60:],
        [midnight_tick, midnight_tick],
    ]
    deliver_and_replay(store, landing_dir, TICKS, batches, *TICK_RESULTS)
    return store, str(landing_dir)


@pytest.mark.parametrize("name", TICK_RESULTS)
def test_tick_streams_match_batch_sql(streamed, name):
    (store, landing_dir), (read_result, query_name) = streamed, TICK_RESULTS[name]

    assert_rows_equal(read_result(store), by_sql(landing_dir, query_name))


def test_keeps_earliest_delivery_even_when_processed_last(spark, store, tmp_path):
    existing_bar = make_bar(STOCK, "2025-01-03", 1.0)
    adopt_tables(store, {DAILY_BARS: make_dataframe(spark, DAILY_BARS, [existing_bar])})
    retry_archive = vendor.make_day_archive(
        "2025-01-02", {STOCK: 3.0, "sz159915": 3.0}, "retry", "2025-01-05 08:00"
    )
    corrupt_archive = ("20250106day.zip", time("2025-01-06"), None)
    original_archives = [
        vendor.make_day_archive(trade_date, {STOCK: 2.0})
        for trade_date in ("2025-01-02", "2025-01-03")
    ]

    deliver_and_replay(
        store,
        tmp_path,
        ARCHIVES,
        [[retry_archive, corrupt_archive], original_archives],
        "daily_bars",
    )

    assert_rows_equal(
        store.read(DAILY_BARS),
        [
            existing_bar,
            make_bar(STOCK, "2025-01-02", 2.0),
            make_bar("sz159915", "2025-01-02", 3.0),
        ],
    )
    assert_rows_equal(
        store.read(schemas.SYMBOL_CLASSES).select("class"), [("stock",), ("etf",)]
    )
    assert_rows_equal(
        store.read(schemas.FAULTS).select("path", "reason"),
        [("20250106day.zip", "corrupt_archive")],
    )


def test_late_actions_restate_history_and_merge_across_batches(spark, store, tmp_path):
    dates = ("2024-12-30", "2024-12-31", "2025-01-06")
    bars = [
        make_bar(symbol, trade_date, 10.0)
        for symbol in (STOCK, "sh510300", "sz000001")
        for trade_date in dates
    ]
    adopt_tables(store, {DAILY_BARS: make_dataframe(spark, DAILY_BARS, bars)})
    refresh_derived(store)
    append_landing_file(tmp_path, DAILY_BARS, bars)
    initial_actions = [
        make_action(9, 1, STOCK, "2025-01-04", 1, 6, 0, 2),
        make_action(8, 11, "sh510300", "2025-01-06", c3=2),
    ]
    late_actions = [
        make_action(1, 1, STOCK, "2025-01-04", 1, 9, 3, 0),
        make_action(2, 1, STOCK, "2024-12-31", 5),
    ]

    deliver_and_replay(
        store,
        tmp_path,
        CORPORATE_ACTIONS,
        [initial_actions, late_actions],
        "corporate_actions",
    )

    factors_df = store.read(PRICED_BARS).select(
        "symbol", "date", "preclose", "hfq_factor"
    )
    assert_rows_equal(
        factors_df, by_sql(str(tmp_path), "stream_factor_restatement"), 0, 0
    )
    assert_rows_equal(store.read(CORPORATE_ACTIONS), initial_actions + late_actions)


def test_action_stream_fails_on_conflict_with_stored_seq(spark, store, tmp_path):
    existing_actions = [make_action(0, 1, STOCK, "2025-01-02", 1)]
    adopt_tables(
        store,
        {CORPORATE_ACTIONS: make_dataframe(spark, CORPORATE_ACTIONS, existing_actions)},
    )

    with pytest.raises(StreamingQueryException, match="action 0 differs"):
        deliver_and_replay(
            store,
            tmp_path,
            CORPORATE_ACTIONS,
            [[make_action(0, 11, STOCK, "2025-01-03", c3=2)]],
            "corporate_actions",
        )

    assert_rows_equal(store.read(CORPORATE_ACTIONS), existing_actions)


def test_rows_written_per_batch_stay_constant_throughout_day(spark, store, tmp_path):
    adopt_tables(
        store,
        {SECTOR_MEMBERS: make_dataframe(spark, SECTOR_MEMBERS, [(STOCK, "sh880001")])},
    )
    tables = (ticks.LIVE_MINUTES, ticks.TRADING_BURSTS, ticks.SECTOR_FLOWS)
    written_counts = []
    for hour in range(9, 14):
        append_landing_file(
            tmp_path,
            TICKS,
            [
                make_tick(
                    STOCK, f"2025-01-02 {hour:02d}:{minute}", hour * 60 + minute, 1.0
                )
                for minute in (10, 15, 20)
            ],
        )
        versions_before = {table: store.edition(table) for table in tables}
        for query in [
            start_stream(table.name, store, Landing(spark, str(tmp_path)))
            for table in tables
        ]:
            query.awaitTermination()
        written_counts.append(
            [
                read_rows_written_since(store, table, versions_before[table]).count()
                for table in tables
            ]
        )

    assert written_counts == [[3, 3, 4]] * 5


def test_commit_metadata_stays_bounded_and_closed_days_accept_late_ticks(
    spark, store, tmp_path
):
    def ingest_and_measure_metadata(*rows: tuple) -> int:
        append_landing_file(tmp_path, TICKS, rows)
        start_stream(
            "live_minutes", Store.open(spark, store.root), Landing(spark, str(tmp_path))
        ).awaitTermination()
        (ddl,) = spark.sql(f"SHOW CREATE TABLE {store.database}.published").first()
        return len(re.sub("[0-9]+", "0", ddl))

    daily_batches = [
        [
            make_tick(STOCK, f"2025-01-{n} {hour}:00", 100 * n + hour, 1.0)
            for hour in (10, 14)
        ]
        for n in range(10, 28, 3)
    ]
    metadata_sizes = [ingest_and_measure_metadata(*batch) for batch in daily_batches]
    ingest_and_measure_metadata(
        *daily_batches[0], make_tick(STOCK, "2025-01-10 10:00:30", 1, 2.0)
    )

    assert len(set(metadata_sizes[1:])) == 1
    assert (
        spark.table(store.register(ticks.LIVE_MINUTES)).filter("is_closed").count() == 8
    )
    assert_rows_equal(
        ticks.live_minute_bars(store), by_sql(str(tmp_path), "stream_minute_bars")
    )
