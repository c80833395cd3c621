"""Tests for detecting security code changes and adjusting prices across them."""

import os
from random import Random

import pandas as pd

from marketlake import schemas
from marketlake.functions.symbols import ADJUSTED_CLASSES, in_classes
from marketlake.operators.relink import (
    find_code_changes,
    compute_relinked_history,
    find_unresolved_symbols,
)
from marketlake.queries.adjustment import relink_changed_symbols, relink_recoded_symbols
from marketlake.schemas import CORPORATE_ACTIONS, DAILY_BARS, SYMBOL_LISTING
from marketlake.sources.landing import Landing
from marketlake.sources.listings import get_listed_names
from tests.support import (
    make_action,
    assert_rows_equal,
    make_bar,
    day,
    make_dataframe,
    append_landing_file,
    to_tuples,
)

SYMBOL_CHANGES = [
    ("bj430001", "bj830001", day("2025-01-20"), day("2025-02-10")),
    ("bj830001", "bj920001", day("2025-02-20"), day("2025-03-10")),
]


def test_code_change_requires_unique_name_match_and_adjacent_histories(spark):
    # Synthetic securities: symbol -> (name, months in which it is listed and traded).
    securities = {
        "bj430001": ("甲 公司", [1]),
        "bj830001": ("*ST甲公司", [2]),
        "bj920001": ("N甲公司", [3, 4]),
        "sh600001": ("overlapping", [1, 2, 3]),
        "sh600002": ("overlapping", [2, 3, 4]),
        "sh600003": ("reused much later", [1]),
        "sh600004": ("reused much later", [9]),
        "sh600005": ("two heirs", [1]),
        "sh600006": ("two heirs", [2]),
        "sh600007": ("two heirs", [2]),
        "sh600008": (None, [1]),
        "sh600009": (None, [2]),
    }
    symbol_months = [
        (symbol, name, f"2025-{month:02d}")
        for symbol, (name, active_months) in securities.items()
        for month in active_months
    ]
    bars_df = make_dataframe(
        spark,
        DAILY_BARS,
        [
            make_bar(symbol, f"{month}-{n}", 1.0)
            for symbol, _, month in symbol_months
            for n in (10, 20)
        ],
    )
    listing_rows = [
        (symbol, name, "stock", day(f"{month}-15"))
        for symbol, name, month in symbol_months
    ]

    names_df = make_dataframe(
        spark, "symbol string, name string, class string, pulled_on date", listing_rows
    )
    changes_df = find_code_changes(bars_df, names_df)
    assert_rows_equal(changes_df, SYMBOL_CHANGES)
    assert_rows_equal(
        find_unresolved_symbols(names_df, changes_df),
        [(f"sh60000{n}",) for n in range(3, 8)],
    )


def test_injected_code_changes_are_detected_or_flagged_unresolved(spark):
    sample = Landing(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rng = Random(1)
    names_df = (
        get_listed_names(sample.read(SYMBOL_LISTING))
        .where(in_classes(ADJUSTED_CLASSES))
        .toArrow()
        .to_pandas()
    )
    bars_df = sample.read(DAILY_BARS).select("symbol", "date").toArrow().to_pandas()
    # Change each security's code on a random snapshot date; about 20% change after a 180-day trading suspension.
    snapshot_dates = sorted(set(names_df.pulled_on))[1:]
    change_dates = {
        symbol: rng.choice(snapshot_dates)
        for symbol in sorted(set(bars_df.symbol) | set(names_df.symbol))
    }
    suspended = {symbol for symbol in change_dates if rng.random() < 0.2}
    days_until_change = (
        pd.to_datetime(bars_df.symbol.map(change_dates)) - pd.to_datetime(bars_df.date)
    ).dt.days
    bars_df = bars_df[
        ~(bars_df.symbol.isin(suspended) & days_until_change.between(1, 180))
    ]
    bars_df, names_df = (
        df.assign(
            symbol=df.symbol.where(
                df[date_col] < df.symbol.map(change_dates), df.symbol + "9"
            )
        )
        for df, date_col in ((bars_df, "date"), (names_df, "pulled_on"))
    )
    known_symbols = set(bars_df.symbol) & set(names_df.symbol)
    injected = {symbol for symbol in known_symbols if f"{symbol}9" in known_symbols}
    names_df = make_dataframe(
        spark,
        "symbol string, name string, class string, pulled_on date",
        names_df.dropna().values,
    )

    changes_df = find_code_changes(
        make_dataframe(spark, "symbol string, date date", bars_df.values), names_df
    )

    detected = dict(to_tuples(changes_df.select("old_symbol", "new_symbol")))
    unresolved = injected & {
        symbol for (symbol,) in to_tuples(find_unresolved_symbols(names_df, changes_df))
    }
    assert all(new == f"{old}9" for old, new in detected.items())
    assert len(detected) >= 0.9 * len(injected - suspended) > 50
    assert len(unresolved & suspended) >= 0.9 * len(injected & suspended) > 10


def test_relinking_adjusts_prices_across_chained_changes_and_deduplicates_actions(
    spark,
):
    changes_df = make_dataframe(
        spark,
        "old_symbol string, new_symbol string, last_date date, first_date date",
        SYMBOL_CHANGES,
    )
    bars = [
        make_bar("bj430001", "2025-01-10", 40.0),
        make_bar("bj430001", "2025-01-20", 20.0),
        make_bar("bj830001", "2025-02-10", 20.0),
        make_bar("bj920001", "2025-03-10", 10.0),
    ]
    splits = [
        ("bj430001", "2025-01-15"),
        ("bj920001", "2025-01-15"),
        ("bj830001", "2025-03-01"),
    ]
    actions = [
        make_action(seq, 11, symbol, ex_date, c3=2)
        for seq, (symbol, ex_date) in enumerate(splits)
    ]

    history_df = compute_relinked_history(
        make_dataframe(spark, DAILY_BARS, bars),
        make_dataframe(spark, CORPORATE_ACTIONS, actions),
        changes_df,
    )

    expected = [("bj920001", row[0], 40.0, 10.0) for row in bars]
    assert_rows_equal(
        history_df.select("symbol", "traded_as", "hfq_close", "qfq_close"), expected
    )


def test_code_change_in_landing_zone_is_detected_and_relinked(spark, tmp_path):
    # The XD (ex-dividend) prefix causes the name to be truncated in its fixed-width field.
    old_names = [
        (2, "430001", name.encode("gbk"), day("2025-01-06"))
        for name in ("甲乙丙丁戊己庚辛", "XD甲乙丙丁戊己龟")
    ]
    successors = [
        (2, "920001", "甲乙丙丁戊己庚辛".encode("gbk")),
        (1, "510002", b"fund"),
        (1, "510003", b"fund"),
    ]
    append_landing_file(
        tmp_path,
        SYMBOL_LISTING,
        [*old_names, (1, "510001", b"fund", day("2025-01-06"))],
    )
    append_landing_file(
        tmp_path,
        schemas.RECODED_LISTING,
        [(*successor, day("2025-02-03")) for successor in successors],
    )
    append_landing_file(
        tmp_path,
        DAILY_BARS,
        [
            make_bar("bj430001", "2025-01-17", 20.0),
            make_bar("sh510001", "2025-01-17", 1.234),
        ],
    )
    append_landing_file(
        tmp_path, schemas.RECODED_BARS, [make_bar("bj920001", "2025-01-20", 11.0)]
    )
    share_actions = [
        make_action(1, 5, "bj430001", "2025-01-02", c3=float_shares, c4=3)
        for float_shares in (1, 2)
    ]
    append_landing_file(
        tmp_path,
        CORPORATE_ACTIONS,
        [make_action(0, 11, "bj430001", "2025-01-20", c3=2), share_actions[0]],
    )
    append_landing_file(tmp_path, schemas.RECODED_ACTIONS, share_actions[1:])

    assert_rows_equal(
        relink_recoded_symbols(spark, str(tmp_path)).where("symbol LIKE 'bj%'"),
        [
            ("bj920001", day("2025-01-17"), "bj430001", 20, 20, 1, 20, 10),
            ("bj920001", day("2025-01-20"), "bj920001", 11, 10, 2, 22, 11),
        ],
    )
    relinked_df = relink_changed_symbols(spark, str(tmp_path))
    assert_rows_equal(
        relinked_df.select(
            "security",
            "symbol",
            "close",
            "preclose",
            "floatmv",
            "change_pct",
            "qfq_factor",
            "unresolved",
        ),
        [
            ("bj920001", "bj430001", 10, 10, 400_000, 0, 0.5, False),
            ("bj920001", "bj920001", 11, 10, 220_000, 10, 1, False),
            ("sh510001", "sh510001", 1.234, 1.234, 0, 0, 1, True),
        ],
    )
