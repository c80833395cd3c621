"""Registry of streaming jobs by name, each with its landing zone source table and stored lookup tables."""

from pyspark.sql.streaming import StreamingQuery

from marketlake.schemas import (
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    SECTOR_MEMBERS,
    TICKS,
)
from marketlake.sources.landing import Landing
from marketlake.store import Store
from marketlake.streaming import daily, ticks

STREAMS = {
    "daily_bars": (daily.follow_archives, ARCHIVES, ()),
    "corporate_actions": (daily.follow_actions, CORPORATE_ACTIONS, ()),
    "live_minutes": (ticks.follow_minute_bars, TICKS, ()),
    "quote_board": (ticks.follow_quote_board, TICKS, ()),
    "price_alerts": (ticks.follow_price_alerts, TICKS, (DAILY_BARS,)),
    "trading_bursts": (ticks.follow_trading_bursts, TICKS, ()),
    "sector_flows": (ticks.follow_sector_flows, TICKS, (SECTOR_MEMBERS,)),
}
LIVE_TABLES = (
    ticks.LIVE_MINUTES,
    ticks.QUOTE_BOARD,
    ticks.PRICE_ALERTS,
    ticks.TRADING_BURSTS,
    ticks.SECTOR_FLOWS,
)
STREAM_STATE_TABLES = (daily.BAR_DELIVERIES, *map(ticks.ledger_of, LIVE_TABLES))


def start_stream(
    name: str, store: Store, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Start the stream that keeps the table `name` up to date. Lookup tables are pinned to their version at startup."""
    start_query, source, lookups = STREAMS[name]
    return start_query(
        store, landing.stream(source), *map(store.read, lookups), every=every
    )
