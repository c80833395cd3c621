"""Live tables over the tick stream: minute bars, a quote board, price alerts, trading bursts and sector flows.

Each stream aggregates a micro-batch's new trades into mergeable summaries and merges them into its table. Tables that
grow through the day are partitioned by half hour, and a batch rewrites only the affected partitions. The quote board
and a day's alerts have at most two rows per symbol.

Every trade is counted exactly once, even if it arrives late or is redelivered. Deduplicating in operator state would
retain every seq indefinitely, since no watermark may drop a late tick. Instead, each stream records its processed seqs
in a ledger table, and a batch is checked only against its own half-hour partitions and seq range.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import daily_symbol_window, earlier, cumulative_window
from marketlake.functions.times import date_array, floor_time, wall_clock_literal
from marketlake.operators.ranking import top_n_per_group
from marketlake.operators.trades import (
    SUMMARY_SCHEMA,
    is_valid_tick,
    merge_summaries,
    summarize_by_minute,
    summaries_to_bars,
    summarize_trades,
    trade_value,
)
from marketlake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from marketlake.schemas import TICKS, Table
from marketlake.store import TableChange, Store
from marketlake.streaming.batches import start_foreach_batch
from marketlake.streaming.days import LiveTables, time_partition_expr

LIVE_MINUTES = Table(
    "live_minutes",
    f"symbol string, datetime timestamp_ntz, {SUMMARY_SCHEMA}",
    key=("symbol", "datetime"),
    time="datetime",
    period="half_hour",
    live=True,
)
QUOTE_BOARD = Table(
    "quote_board",
    f"symbol string, date date, {SUMMARY_SCHEMA}",
    key=("symbol",),
    time="date",
)
PRICE_ALERTS = Table(
    "price_alerts",
    f"symbol string, date date, direction string, reference_close double, {SUMMARY_SCHEMA}",
    key=("symbol", "date", "direction"),
    time="date",
    period="day",
    live=True,
)
TRADING_BURSTS = Table(
    "trading_bursts",
    f"symbol string, end_ts timestamp_ntz, {SUMMARY_SCHEMA}",
    key=("symbol", "end_ts"),
    time="end_ts",
    period="half_hour",
    live=True,
)
SECTOR_FLOWS = Table(
    "sector_flows",
    "block_code string, window_start timestamp_ntz, trades bigint, volume bigint, amount double",
    key=("block_code", "window_start"),
    time="window_start",
    period="half_hour",
    live=True,
)


def follow_minute_bars(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one-minute bars. A late tick updates the bar for its event time."""

    def merge_batch(
        live_tables: LiveTables, trades: DataFrame, partition_stats: list[Row]
    ) -> TableChange:
        partitions = [stats.partition for stats in partition_stats]
        summaries = summarize_by_minute(trades).unionByName(
            live_tables.read(LIVE_MINUTES, partitions)
        )
        return live_tables.replacing(
            LIVE_MINUTES, merge_summaries(summaries, LIVE_MINUTES.key), partitions
        )

    return start_trade_stream(store, ticks, LIVE_MINUTES, merge_batch, every)


def live_minute_bars(store: Store) -> DataFrame:
    """Return the minute bars streamed so far."""
    return summaries_to_bars(store.read(LIVE_MINUTES))


def follow_quote_board(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each symbol's totals for its latest trading date, ignoring earlier dates."""

    def merge_batch(
        live_tables: LiveTables, trades: DataFrame, _: list[Row]
    ) -> TableChange:
        totals = summarize_trades(trades, ["symbol", "date"]).unionByName(
            store.read(QUOTE_BOARD)
        )
        latest = top_n_per_group(
            merge_summaries(totals, ["symbol", "date"]), ["symbol"], [F.desc("date")]
        )
        return store.replacing(QUOTE_BOARD, latest)

    return start_trade_stream(store, ticks, QUOTE_BOARD, merge_batch, every)


def quote_board(store: Store) -> DataFrame:
    """Return each symbol's latest price and its running totals for that day."""
    return store.read(QUOTE_BOARD).select(
        "symbol",
        F.col("last_trade.ts").alias("last_ts"),
        F.col("last_trade.price").alias("last_price"),
        F.col("first_trade.price").alias("open"),
        "high",
        "low",
        "volume",
        "amount",
        "trades",
    )


def follow_price_alerts(
    store: Store,
    ticks: DataFrame,
    daily_bars: DataFrame,
    up: float = 1.03,
    down: float = 0.97,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one price alert per symbol, date and direction.

    A trade triggers an alert if its price is at least `up` or at most `down` times the reference close, which is the
    latest positive close before the trade date in the finalized `daily_bars`.
    """
    closes = checkpoint(
        daily_bars.filter(F.col("close") > 0).select(
            "symbol",
            F.col("close").alias("reference_close"),
            F.date_add("date", 1).alias("valid_from"),
            F.coalesce(
                F.lead("date").over(daily_symbol_window()), F.lit(date.max)
            ).alias("valid_through"),
        )
    )
    price = F.col("price")
    reference_close = F.col("reference_close")
    direction = F.when(price >= reference_close * up, "up").when(
        price <= reference_close * down, "down"
    )
    first_reference = F.min_by(reference_close, "first_trade").alias("reference_close")

    # Most batches cover the same dates as a recent batch, so caching avoids most rescans of the close history.
    @lru_cache(maxsize=8)
    def get_reference_closes(dates: tuple[date, ...]) -> DataFrame:
        valid_from = F.col("valid_from")
        valid_through = F.col("valid_through")
        valid_dates = F.filter(
            date_array(dates), lambda day: day.between(valid_from, valid_through)
        )
        valid_closes = closes.filter(
            (valid_through >= dates[0]) & (valid_from <= dates[-1])
        )
        return checkpoint(
            valid_closes.select(
                "symbol", "reference_close", F.explode(valid_dates).alias("date")
            )
        )

    def merge_batch(
        live_tables: LiveTables, trades: DataFrame, partition_stats: list[Row]
    ) -> TableChange:
        dates = tuple(sorted({stats.first.date() for stats in partition_stats}))
        breaches = (
            # Trades at the same price breach the same threshold, so pre-aggregate by price to shrink the join input.
            summarize_trades(trades, ["price", "symbol", "date"])
            .join(get_reference_closes(dates), ["symbol", "date"])
            .withColumn("direction", direction)
            .filter(F.isnotnull("direction"))
            .drop("price")
            .unionByName(live_tables.read(PRICE_ALERTS, dates))
        )
        return live_tables.replacing(
            PRICE_ALERTS,
            merge_summaries(breaches, PRICE_ALERTS.key, first_reference),
            dates,
        )

    return start_trade_stream(store, ticks, PRICE_ALERTS, merge_batch, every)


def price_alerts(store: Store) -> DataFrame:
    """Return the alerts raised so far, each with its first breach and breach count."""
    return store.read(PRICE_ALERTS).select(
        *PRICE_ALERTS.key,
        "reference_close",
        F.col("first_trade.ts").alias("first_ts"),
        F.col("first_trade.price").alias("first_price"),
        F.col("trades").alias("breaches"),
    )


def follow_trading_bursts(
    store: Store, ticks: DataFrame, silence_seconds: int = 60, every: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes each symbol's trades into bursts with gaps of at most `silence_seconds`.

    A late trade can merge two bursts.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("start_ts")
    session_end = F.timestamp_add(
        "SECOND",
        F.lit(silence_seconds),
        F.max("last_trade.ts").over(earlier(symbol_window)),
    )
    # Trades in a tumbling window as long as the session gap always share a burst, so they can be pre-aggregated.
    slot = F.window("ts", f"{silence_seconds} seconds")["start"]

    def merge_batch(
        live_tables: LiveTables, trades: DataFrame, partition_stats: list[Row]
    ) -> TableChange:
        partitions = _get_affected_burst_partitions(
            store, partition_stats, timedelta(seconds=silence_seconds)
        )
        partial_bursts = (
            summarize_trades(trades.withColumn("slot", slot), ["slot", "symbol"])
            .drop("slot")
            .unionByName(live_tables.read(TRADING_BURSTS, partitions).drop("end_ts"))
            .withColumn("start_ts", F.col("first_trade.ts"))
            .withColumn("follows_silence", F.col("start_ts") > session_end)
            .withColumn(
                "burst",
                F.count_if("follows_silence").over(cumulative_window(symbol_window)),
            )
        )
        bursts = merge_summaries(
            partial_bursts, ["symbol", "burst"], F.max("last_trade.ts").alias("end_ts")
        )
        return live_tables.replacing(TRADING_BURSTS, bursts, partitions)

    return start_trade_stream(store, ticks, TRADING_BURSTS, merge_batch, every)


def trading_bursts(store: Store) -> DataFrame:
    """Return the trading bursts detected so far."""
    return store.read(TRADING_BURSTS).select(
        "symbol",
        F.col("first_trade.ts").alias("start_ts"),
        "end_ts",
        "trades",
        "volume",
        "high",
        "low",
    )


def follow_sector_flows(
    store: Store,
    ticks: DataFrame,
    members: DataFrame,
    window_minutes: int = 10,
    slide_minutes: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each sector's trade count, volume and amount over sliding windows.

    `window_minutes` must be a multiple of `slide_minutes`.
    """
    if window_minutes % slide_minutes:
        raise ValueError("the window must be a multiple of the slide")
    sectors = checkpoint(members.withColumnRenamed("stock_symbol", "symbol"))
    flow_columns = {
        "slot": floor_time("ts", slide_minutes),
        "trades": F.lit(1),
        "amount": trade_value(),
    }
    window_start = F.window(
        "slot", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )["start"]

    def merge_batch(
        live_tables: LiveTables, trades: DataFrame, _: list[Row]
    ) -> TableChange:
        # Pre-aggregate by symbol and slide interval before fanning out to sectors, and again before fanning out to
        # windows. A window can start on the day before its trades.
        by_symbol = _sum_flows(trades.withColumns(flow_columns), "symbol", "slot")
        by_sector = _sum_flows(by_symbol.join(sectors, "symbol"), "block_code", "slot")
        flows = by_sector.withColumn("window_start", window_start).drop("slot")
        flows, (partitions,) = checkpoint_with_metrics(
            flows, partitions=F.collect_set(time_partition_expr(SECTOR_FLOWS))
        )
        merged = _sum_flows(
            flows.unionByName(live_tables.read(SECTOR_FLOWS, partitions)),
            *SECTOR_FLOWS.key,
        )
        return live_tables.replacing(SECTOR_FLOWS, merged, partitions)

    return start_trade_stream(store, ticks, SECTOR_FLOWS, merge_batch, every)


def _get_affected_burst_partitions(
    store: Store, partition_stats: list[Row], max_gap: timedelta
) -> list[str]:
    """Return the batch's partitions, plus those holding the end of a burst that its trades could extend."""
    time_ranges = [
        (stats.first - max_gap, stats.last + max_gap) for stats in partition_stats
    ]
    earliest = min(start for start, _ in time_ranges)
    overlaps_batch = F.exists(
        F.array(
            *(
                F.array(wall_clock_literal(start), wall_clock_literal(end))
                for start, end in time_ranges
            )
        ),
        lambda time_range: (F.col("end_ts") >= time_range[0])
        & (F.col("first_trade.ts") <= time_range[1]),
    )
    time_filter = (F.col("date") > earliest.date()) | (
        F.col("half_hour") >= 2 * earliest.hour
    )
    bursts = store.spark.table(store.register(TRADING_BURSTS)).filter(
        (F.col("date") >= earliest.date()) & time_filter
    )
    (burst_partitions,) = (
        bursts.filter(overlaps_batch)
        .agg(F.collect_set(time_partition_expr(TRADING_BURSTS)))
        .first()
    )
    return [*burst_partitions, *(stats.partition for stats in partition_stats)]


def _sum_flows(flows: DataFrame, *keys: str) -> DataFrame:
    return flows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in ("trades", "volume", "amount"))
    )


def ledger_of(table: Table) -> Table:
    """Return the ledger table that records the seqs already processed by a live table's stream."""
    return Table(
        f"{table.name}_ledger",
        "seq bigint, ts timestamp_ntz",
        ("seq",),
        "ts",
        "half_hour",
        live=True,
    )


def start_trade_stream(
    store: Store,
    ticks: DataFrame,
    table: Table,
    merge_batch: Callable[[LiveTables, DataFrame, list[Row]], TableChange],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits each micro-batch's change to `table` together with its ledger entries.

    `merge_batch` builds the change from the live tables, the new valid trades with a `date` column added, and one
    statistics row per half-hour partition in the batch. Each row holds the `partition` name and the timestamps of its
    `first` and `last` tick. The number of these rows is bounded by the batch's time span.
    """
    ledger = ledger_of(table)

    def process_batch(batch: DataFrame) -> None:
        valid_ticks = batch.filter(is_valid_tick()).select(TICKS.columns)
        agg_exprs = (
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.min("seq"),
            F.max("seq"),
            F.count("*"),
        )
        partition_stats = (
            valid_ticks.groupBy(time_partition_expr(ledger).alias("partition"))
            .agg(*agg_exprs)
            .collect()
        )
        if not partition_stats:
            return
        partitions, min_timestamps, _, min_seqs, max_seqs, counts = zip(
            *partition_stats
        )
        # Take the current date from the largest partition, so that a future-dated outlier cannot close a day early.
        _, batch_time = max(zip(counts, min_timestamps))
        live_tables = LiveTables.on(
            batch_time.date(), store, table.name, [table, ledger]
        )
        processed_seqs = live_tables.read(ledger, partitions).filter(
            F.col("seq").between(min(min_seqs), max(max_seqs))
        )
        # Redelivered ticks are exact duplicates, so each task can deduplicate locally before the shuffle.
        new_trades, new_count = checkpoint_with_count(
            valid_ticks.distinct().join(processed_seqs, "seq", "left_anti")
        )
        if new_count:
            trades = new_trades.withColumn("date", F.to_date("ts"))
            store.commit(
                live_tables.appending(ledger, new_trades),
                merge_batch(live_tables, trades, partition_stats),
            )

    return start_foreach_batch(store, ticks, table.name, process_batch, every)
