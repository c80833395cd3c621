"""Tests for physical plan properties that affect performance at scale but go unnoticed on small inputs."""

import re

import pytest

from marketlake.operators.adjust import derive_history
from marketlake.operators.trades import ticks_to_minute_bars
from marketlake.queries.catalog import all_queries
from marketlake.schemas import CORPORATE_ACTIONS, DAILY_BARS, TICKS
from marketlake.sources.landing import Landing
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    get_physical_plan,
    make_tick,
)


@pytest.fixture
def query(spark, built_landing):
    return lambda name: all_queries()[name](spark, built_landing)


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    )


def test_stored_bars_are_adjusted_in_one_shuffle_without_join(spark, built_landing):
    landing = Landing(spark, built_landing)

    plan = get_physical_plan(
        derive_history(landing.read(DAILY_BARS), landing.read(CORPORATE_ACTIONS))
    )

    assert get_shuffle_keys(plan) == ["symbol", "symbol, date"]
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["rolling_indicators", "max_drawdown", "limit_streaks", "period_bars", "macd_rsi"],
)
def test_time_series_queries_reuse_symbol_partitioning(query, name):
    plan = get_physical_plan(query(name))

    assert get_shuffle_keys(plan) == ["symbol", "symbol, date", "symbol, date"]


@pytest.mark.parametrize(
    "name", ["bar_history", "metric_history", "adjusted_history", "stock_qfq"]
)
def test_symbol_filter_is_pushed_down_to_every_scan(query, name):
    df = query(name)
    plan = get_physical_plan(
        df.filter("symbol = 'sz000001'") if name == "stock_qfq" else df
    )

    assert (
        plan.count("EqualTo(symbol,sz000001)")
        == len(re.findall("ReadSchema.*symbol", plan))
        > 0
    )


@pytest.mark.parametrize("name", ["bar_history", "metric_history", "adjusted_history"])
def test_symbol_lookup_is_sorted_without_range_partitioning(query, name):
    assert "rangepartitioning" not in get_physical_plan(query(name))


@pytest.mark.parametrize("name", ["running_vwap", "tick_order_flow"])
def test_trade_windows_are_partitioned_by_range_to_limit_skew(query, name):
    plan = get_physical_plan(query(name))

    windows = re.findall(r"windowspecdefinition\(([^(]*)", plan)
    trade_windows = [window for window in windows if re.search("ts#", window)]
    assert trade_windows and all("_range#" in window for window in trade_windows)


def test_minute_bars_use_hash_aggregation_and_break_ties_across_full_seq_range(
    spark, query
):
    seqs = (-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1)
    times = (
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2025-03-09 02:30:00",
        "9999-12-31 23:58:59",
    )
    sorted_keys = [
        (f"{second}.{micros}", seq)
        for second in times
        for micros in ("999998", "999999")
        for seq in seqs
    ]
    ticks = [
        make_tick("s", timestamp, seq, float(price))
        for price, (timestamp, seq) in enumerate(sorted_keys, 1)
    ]

    bars = ticks_to_minute_bars(
        make_dataframe(spark, TICKS, ticks[1::2] + ticks[::-2] + ticks[::2])
    )

    assert_rows_equal(
        bars.select("open", "close", "trades"),
        [(start + 1, start + 12, 12) for start in range(0, 48, 12)],
    )
    assert "Sort" not in get_physical_plan(query("ticks_to_minute_bars"))


def test_all_price_views_are_summarized_in_one_shuffle(query):
    plan = get_physical_plan(query("serve_other_sessions"))

    # Only the two forward-adjusted views need the latest factors; each shuffles one factor row per symbol.
    assert get_shuffle_keys(plan) == ["symbol", "symbol", "view_name, symbol"]
    assert len(re.findall(r"\(\d+\) Scan parquet \S*latest_factors", plan)) == 2


def test_snapshots_are_paired_without_shuffle(query):
    assert "Exchange" not in get_physical_plan(query("pair_snapshots"))


def test_top_movers_applies_partial_rank_limit_before_shuffle(query):
    assert re.search(
        r"row_number\(\), 10, Partial", get_physical_plan(query("top_movers"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_minute_bars",
        "calendar_panel",
        "daily_returns",
        "dividend_yield",
        "sector_index",
        "sector_overlap",
        "suspension_spells",
        "ticks_to_minute_bars",
        "turnover_rank_ic",
        "unexplained_price_jumps",
        "validate_corporate_actions",
        "walk_forward_backtest",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition_stages(query, name):
    plan = get_physical_plan(query(name))

    assert not re.search(
        "EvalPython|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
