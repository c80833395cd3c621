"""Check queries over binary files, which cannot be expressed in SQL, against plain Python reference readers."""

import re
import struct
from collections import Counter, defaultdict
from datetime import date, timedelta
from hashlib import sha256
from itertools import groupby, pairwise
from operator import mul

import pytest

from marketlake.operators.relink import find_code_changes, compute_relinked_history
from marketlake.queries.inputs import Inputs
from marketlake.schemas import (
    ACTION_CIPHER,
    ARCHIVES,
    BAR_FILES,
    CORPORATE_ACTIONS,
    CSV_FILES,
    DAILY_BARS,
    HOLIDAYS,
    MINUTE_BARS,
    RECODED_ACTIONS,
    RECODED_BARS,
    SECTOR_LISTING,
    SYMBOL_LISTING,
    TICK_ARCHIVES,
)
from marketlake.sources.listings import get_listed_names
from tests import plain
from tests.support import (
    assert_rows_equal,
    by_sql,
    append_landing_file,
    landed,
    time,
    to_tuples,
)


@pytest.fixture(scope="module")
def archives(landing) -> list[tuple]:
    return landed(landing, ARCHIVES)


@pytest.fixture(scope="module")
def stored(landing) -> dict[tuple, tuple]:
    return plain.deduplicate_bars(landed(landing, DAILY_BARS))


@pytest.fixture(scope="module")
def edition(landing, archives) -> list[tuple]:
    return plain.actions(archives, landed(landing, ACTION_CIPHER)[0][1])


def compute_derived_history(landing_dir, bars, actions, *columns: str) -> list[tuple]:
    """Derive history from bars and actions with the reference SQL; return symbol, date and the given columns."""
    append_landing_file(landing_dir, DAILY_BARS, bars)
    append_landing_file(landing_dir, CORPORATE_ACTIONS, actions)
    return to_tuples(
        by_sql(str(landing_dir), "derived_bars").select(["symbol", "date", *columns])
    )


def tag_bars(bars, tag) -> list[tuple]:
    return [(*bar[:8], tag) for bar in bars]


def test_initial_load(result, landing):
    assert_rows_equal(
        result("initial_load"),
        plain.read_bar_files(landed(landing, BAR_FILES), "day").values(),
        0,
        0,
    )


def test_bar_file_audit(result, landing):
    expected = []
    for path, content in landed(landing, BAR_FILES):
        symbol, kind = plain.parse_bar_file_name(path)
        error_checks = {
            "ignored": not kind,
            "unreadable": content is None,
            "empty": not content,
        }
        status = next((name for name, applies in error_checks.items() if applies), None)
        status = status or ("bad_length" if len(content) % 32 else "ok")
        timestamps = (
            [bar[7] for bar in plain.parse_bar_records(symbol, kind, content)]
            if status == "ok"
            else []
        )
        dates = [date(ts.year, ts.month, ts.day) for ts in timestamps if ts]
        date_range = min(dates, default=None), max(dates, default=None)
        expected.append(
            (
                path,
                symbol,
                kind,
                status,
                len(timestamps),
                timestamps.count(None),
                *date_range,
            )
        )

    assert_rows_equal(result("bar_file_audit"), expected)


def test_load_minute_files(result, landing):
    existing_bars = plain.deduplicate_bars(landed(landing, MINUTE_BARS))
    new_bars = [
        bar
        for key, bar in plain.read_bar_files(
            landed(landing, BAR_FILES), "minute"
        ).items()
        if key not in existing_bars
    ]

    assert_rows_equal(
        result("load_minute_files"),
        tag_bars(existing_bars.values(), False) + tag_bars(new_bars, True),
        0,
        0,
    )


def test_import_minute_csv(result, landing):
    bars = [
        bar
        for _, content in landed(landing, CSV_FILES)
        for bar in plain.parse_csv_bars(content)
    ]

    assert_rows_equal(
        result("import_minute_csv"), plain.deduplicate_bars(bars).values(), 0, 0
    )


def test_snapshot_bars(result, archives):
    assert_rows_equal(
        result("snapshot_bars"), plain.snapshot_bars(archives).values(), 0, 0
    )


def test_pair_snapshots(result, archives):
    expected = []
    for path, _, content in archives:
        members = plain.parse_archive_date(path) and plain.unzip(content) or {}
        for name in {
            member[:8]
            for member in members
            if re.fullmatch(r"(sh|sz|bj)[0-9]{6}\.(cod|md1)", member)
        }:
            index, quotes, year = (
                members.get(f"{name}.cod"),
                members.get(f"{name}.md1"),
                int(name[2:4]),
            )
            error_checks = {
                "no_index": index is None,
                "bad_length": len(index or b"") % 150,
                "no_quotes": quotes is None,
            }
            status = next(
                (error for error, applies in error_checks.items() if applies), "paired"
            )
            record_counts = (
                len(data or b"") // size for data, size in ((index, 150), (quotes, 512))
            )
            if snapshot_date := plain.normalize_date(
                year + (2000 if year <= 80 else 1900), int(name[4:])
            ):
                expected.append((path, name, snapshot_date, *record_counts, status))

    assert_rows_equal(result("pair_snapshots"), expected)
    assert len({row[-1] for row in expected}) > 1


def test_unpack_archives(result, archives):
    expected = []
    for path, _, content in archives:
        members = plain.unzip(content)
        if members is None:
            expected.append((path, "", "corrupt", None, None))
            continue
        nested_zips = [name for name in members if name.lower().endswith(".zip")]
        for zip_name in nested_zips if plain.get_file_name(path) == "gbbq.zip" else ():
            members |= {
                f"{zip_name}/{name}": data
                for name, data in (plain.unzip(members[zip_name]) or {}).items()
            }
        expected += [
            (path, name, "ok", len(data), sha256(data).hexdigest())
            for name, data in members.items()
            if not name.lower().endswith(".zip")
        ]

    assert_rows_equal(result("unpack_archives"), expected)


def test_merge_snapshots_to_day_files(result, landing, archives):
    contents, appended_counts = {}, Counter()
    for path, content in sorted(landed(landing, BAR_FILES)):
        symbol, kind = plain.parse_bar_file_name(path)
        if (
            kind == "day"
            and path.split("/")[-2:-1] == ["lday"]
            and content is not None
            and len(content) % 32 == 0
        ):
            contents.setdefault(symbol, content)
    for (symbol, trade_date), bar in sorted(plain.snapshot_bars(archives).items()):
        content, encoded_date = contents.setdefault(symbol, b""), int(
            f"{trade_date:%Y%m%d}"
        )
        if encoded_date > int.from_bytes(content[-32:-28], "little"):
            prices = (plain.to_price_units(price, symbol) for price in bar[1:5])
            contents[symbol] += struct.pack(
                "<5If2I", encoded_date, *prices, bar[5], bar[6], 0x10000
            )
            appended_counts[symbol] += 1
    expected = [
        (
            symbol,
            f"{symbol[:2]}/lday/{symbol}.day",
            len(content) // 32,
            appended_counts[symbol],
            sha256(content).hexdigest(),
        )
        for symbol, content in contents.items()
    ]

    assert_rows_equal(result("merge_snapshots_to_day_files"), expected)


def test_incremental_daily(result, archives, stored):
    expected = tag_bars(stored.values(), False) + tag_bars(
        plain.get_incremental_bars(stored, archives), True
    )

    assert_rows_equal(result("incremental_daily"), expected, 0, 0)


def test_stream_daily_bars(result, archives, stored):
    new_bars = [
        bar for key, bar in plain.snapshot_bars(archives).items() if key not in stored
    ]

    assert_rows_equal(
        result("stream_daily_bars"),
        tag_bars(stored.values(), False) + tag_bars(new_bars, True),
        0,
        0,
    )


def test_backfill_daily_gaps(result, archives, stored):
    symbols, dates = map(set, zip(*stored))
    expected = [
        (
            *bar[:8],
            (
                "new_symbol"
                if symbol not in symbols
                else "missed_bar" if trade_date in dates else "missed_day"
            ),
        )
        for (symbol, trade_date), bar in plain.snapshot_bars(archives).items()
        if trade_date <= max(dates) and (symbol, trade_date) not in stored
    ]

    assert_rows_equal(result("backfill_daily_gaps"), expected, 0, 0)


def test_upsert_revised_bars(result, archives, stored):
    today = max(archive[1] for archive in archives).date()
    expected = {key: (*bar, "kept") for key, bar in stored.items()}
    for key, incoming_bar in plain.snapshot_bars(archives, last_wins=True).items():
        if key[1] <= today and (
            key not in stored or incoming_bar[1:5] != stored[key][1:5]
        ):
            expected[key] = (
                *incoming_bar[:8],
                "updated" if key in stored else "inserted",
            )

    assert_rows_equal(result("upsert_revised_bars"), expected.values(), 0, 0)


def test_pending_dates(result, landing, archives, stored):
    latest_date = max(trade_date for _, trade_date in stored)
    today = max(archive[1] for archive in archives).date()
    expected = []
    for pending_date in (
        latest_date + timedelta(days=offset + 1)
        for offset in range((today - latest_date).days)
    ):
        intact_flags = [
            plain.unzip(content) is not None
            for path, _, content in archives
            if plain.parse_archive_date(path) == pending_date
        ]
        statuses = {
            "delivered": any(intact_flags),
            "holiday": (pending_date,) in landed(landing, HOLIDAYS),
            "weekend": pending_date.weekday() >= 5,
            "not_published": pending_date == today,
            "missing": True,
        }
        expected.append(
            (
                pending_date,
                len(intact_flags),
                sum(intact_flags),
                next(name for name, applies in statuses.items() if applies),
            )
        )

    assert_rows_equal(result("pending_dates"), expected)


def test_refresh_corporate_actions(result, edition):
    assert_rows_equal(result("refresh_corporate_actions"), edition, 0, 0)


def test_action_revisions(result, landing, edition):
    editions = landed(landing, CORPORATE_ACTIONS), edition
    old_counts, new_counts = (
        Counter((row[2], row[3], row[1], *row[4:]) for row in rows) for rows in editions
    )
    expected = [
        (
            *record,
            old_counts[record],
            new_counts[record],
            (
                "added"
                if not old_counts[record]
                else "recounted" if new_counts[record] else "removed"
            ),
        )
        for record in old_counts | new_counts
        if old_counts[record] != new_counts[record]
    ]

    assert_rows_equal(result("action_revisions"), expected, 0, 0)


def test_refresh_holidays(result, archives):
    assert_rows_equal(result("refresh_holidays"), plain.read_holidays(archives))


def test_refresh_symbol_names(result, landing):
    assert_rows_equal(
        result("refresh_symbol_names"),
        plain.symbol_names(landed(landing, SYMBOL_LISTING)),
    )


def test_listing_changes(result, landing):
    listing = landed(landing, SYMBOL_LISTING)
    snapshot_dates = sorted({row[3] for row in listing})
    snapshots = [
        plain.get_min_name_by_symbol(
            [row for row in listing if row[3] == snapshot_date]
        )
        for snapshot_date in snapshot_dates
    ]
    expected = []
    for snapshot_date, (old_names, new_names) in zip(
        snapshot_dates[1:], pairwise(snapshots)
    ):
        for symbol in {symbol for symbol, _ in old_names.items() ^ new_names.items()}:
            change = (
                "listed"
                if symbol not in old_names
                else "renamed" if symbol in new_names else "delisted"
            )
            expected.append(
                (
                    symbol,
                    plain.get_asset_class(symbol),
                    snapshot_date,
                    change,
                    old_names.get(symbol),
                    new_names.get(symbol),
                )
            )

    assert_rows_equal(result("listing_changes"), expected)


def test_label_actions_assigns_sequential_row_numbers(result, landing):
    records = sorted(
        landed(landing, CORPORATE_ACTIONS), key=lambda row: (row[2], row[3], row[0])
    )
    expected = [(position, *record) for position, record in enumerate(records, 1)]

    assert_rows_equal(
        result("label_actions").select(["position", *CORPORATE_ACTIONS.columns]),
        expected,
        0,
        0,
    )


def test_convert_landed_ticks_covers_all_minute_bars(result, landing):
    volumes_by_month = defaultdict(list)
    for bar in by_sql(landing, "ticks_to_minute_bars").to_pylist():
        volumes_by_month[bar["symbol"], bar["datetime"].date().replace(day=1)].append(
            bar["volume"]
        )

    assert_monthly_coverage(result("convert_landed_ticks"), volumes_by_month)


@pytest.fixture
def zipped_ticks(landing) -> dict[tuple, list[int]]:
    """Return the most recently delivered [milliseconds, price, volume] for each (symbol, date, seq)."""
    ticks = {}
    for path, _, content in sorted(
        landed(landing, TICK_ARCHIVES), key=lambda archive: (archive[1], archive[0])
    ):
        trade_date = path.endswith("tic.zip") and plain.parse_archive_date(
            path.removesuffix("tic.zip") + "day.zip"
        )
        for market in ("sh", "sz", "bj") if trade_date else ():
            buffer = (plain.unzip(content) or {}).get(f"{market}.tic", b"")
            while len(buffer) >= 12:
                code = buffer[:6]
                size = 20 * min(
                    int.from_bytes(buffer[8:12], "little"), (len(buffer) - 12) // 20
                )
                for seq, *values in (
                    struct.iter_unpack("<q3I", buffer[12 : 12 + size])
                    if code.isdigit()
                    else ()
                ):
                    ticks[market + code.decode(), trade_date, seq] = values
                buffer = buffer[12 + 20 * int.from_bytes(buffer[8:12], "little") :]
    return ticks


def test_convert_tick_archives(result, zipped_ticks):
    ticks_by_symbol, expected = defaultdict(list), []
    for (symbol, trade_date, seq), (millis, price, volume) in zipped_ticks.items():
        if millis < 86_400_000:
            ticks_by_symbol[symbol].append(
                (
                    time(str(trade_date)) + timedelta(milliseconds=millis),
                    seq,
                    price,
                    volume,
                )
            )
    for symbol, ticks in ticks_by_symbol.items():
        trades = sorted(tick for tick in ticks if all(tick[2:]))
        records = []
        rejected_count = 0
        for minute, group in groupby(
            trades, lambda trade: trade[0].replace(second=0, microsecond=0)
        ):
            _, _, prices, volumes = zip(*group)
            if not 2004 <= minute.year <= 2035 or sum(volumes) >= 2**32:
                rejected_count += 1
                continue
            encoded_datetime = (
                (minute.year - 2004) * 2048 + minute.month * 100 + minute.day,
                minute.hour * 60 + minute.minute,
            )
            amount = float(sum(map(mul, prices, volumes))) / plain.to_price_units(
                1, symbol
            )
            bar = prices[0], max(prices), min(prices), prices[-1], amount, sum(volumes)
            records.append(struct.pack("<2H4If2I", *encoded_datetime, *bar, 0))
        checksum = sha256(b"".join(records)).hexdigest() if records else None
        tick_stats = (
            len(ticks),
            sum(tick[3] for tick in ticks),
            min(ticks)[0],
            max(ticks)[0],
        )
        expected.append((symbol, *tick_stats, len(records), rejected_count, checksum))

    assert_rows_equal(result("convert_tick_archives"), expected)


def test_convert_zipped_ticks_covers_all_minute_bars(result, zipped_ticks):
    volume_by_minute = Counter()
    volumes_by_month = defaultdict(list)
    for (symbol, trade_date, _), (millis, price, volume) in zipped_ticks.items():
        if price and volume and millis < 86_400_000:
            volume_by_minute[symbol, trade_date, millis // 60_000] += volume
    for (symbol, trade_date, _), volume in volume_by_minute.items():
        volumes_by_month[symbol, trade_date.replace(day=1)].append(volume)

    assert_monthly_coverage(result("convert_zipped_ticks"), volumes_by_month)


def assert_monthly_coverage(
    file_stats, volumes_by_month: dict[tuple, list[int]]
) -> None:
    actual = [
        (
            row["symbol"],
            row["month"],
            row["records"] + row["unfit"],
            row["volume"] + row["unfit_volume"],
        )
        for row in file_stats.to_pylist()
    ]
    assert_rows_equal(
        actual,
        [
            (*key, len(volumes), sum(volumes))
            for key, volumes in volumes_by_month.items()
        ],
    )


def test_relink_recoded_symbols_preserves_bars_and_merges_histories(
    result, landing, stored
):
    rows = result("relink_recoded_symbols").to_pylist()

    bars = plain.deduplicate_bars([*stored.values(), *landed(landing, RECODED_BARS)])
    expected = [
        (*key, bar[4])
        for key, bar in bars.items()
        if plain.get_asset_class(key[0]) in ("stock", "etf")
    ]
    assert_rows_equal(
        [(row["traded_as"], row["date"], row["close"]) for row in rows], expected
    )
    assert len({(row["symbol"], row["date"]) for row in rows}) == len(rows)
    assert any(row["symbol"] != row["traded_as"] for row in rows)


def test_relinked_prices_match_factors_and_unchanged_symbols_match_views(
    result, landing
):
    prices = result("relink_changed_symbols")
    factors = result("relink_recoded_symbols")
    changed_securities = {
        security for security, symbol, *_ in to_tuples(prices) if security != symbol
    }

    closes = prices.select(["security", "symbol", "date", "close"])
    assert_rows_equal(
        closes,
        factors.select(["symbol", "traded_as", "date", "qfq_close"]),
        absolute=0.00501,
    )
    unchanged_rows = {
        row[1:3]: row[1:-1]
        for row in to_tuples(prices)
        if row[0] not in changed_securities
    }
    recoded_symbols = {row[0] for row in landed(landing, RECODED_BARS)} | {
        row[2] for row in landed(landing, RECODED_ACTIONS)
    }
    view_rows = [
        row
        for name in ("stock_qfq", "etf_qfq")
        for row in to_tuples(by_sql(landing, name))
    ]
    view_rows = [
        row
        for row in view_rows
        if row[:2] in unchanged_rows and row[0] not in recoded_symbols
    ]
    assert view_rows and [unchanged_rows[row[:2]] for row in view_rows] == view_rows


def test_tradable_universe(result, landing, stored):
    snapshots = defaultdict(lambda: defaultdict(set))
    histories = defaultdict(list)
    holidays = set(landed(landing, HOLIDAYS))
    for market, code, name, snapshot_date in landed(landing, SYMBOL_LISTING):
        snapshots[snapshot_date][
            {0: "sz", 1: "sh", 2: "bj"}.get(market, "??") + code
        ].add(plain.clean_name(name) or "")
    for (symbol, _), bar in sorted(stored.items()):
        histories[symbol].append(bar)
    dates = (
        min(snapshots) + timedelta(n)
        for n in range(
            (max(trade_date for _, trade_date in stored) - min(snapshots)).days + 1
        )
    )
    expected = []
    for trade_date in (
        day for day in dates if day.weekday() < 5 and (day,) not in holidays
    ):
        for symbol, names in snapshots[
            max(
                snapshot_date
                for snapshot_date in snapshots
                if snapshot_date <= trade_date
            )
        ].items():
            amounts = [bar[5] for bar in histories[symbol] if bar[7] < trade_date]
            current_bar = stored.get((symbol, trade_date))
            statuses = {
                "warned": any(name.startswith(("ST", "*ST")) for name in names),
                "untraded": not (
                    current_bar and current_bar[4] > 0 and current_bar[6] > 0
                ),
                "new": len(amounts) < 60,
                "tradable": True,
            }
            mean_amount = sum(amounts[-20:]) / len(amounts[-20:]) if amounts else None
            status = next(status for status, applies in statuses.items() if applies)
            if plain.get_asset_class(symbol) == "stock":
                expected.append(
                    (
                        trade_date,
                        symbol,
                        min(names - {""}, default=None),
                        len(amounts),
                        mean_amount,
                        status,
                    )
                )

    assert_rows_equal(result("tradable_universe"), expected)


def test_relinking_is_noop_without_code_changes(spark, landing):
    inputs = Inputs(spark, landing)
    changes_df = find_code_changes(
        inputs.read(DAILY_BARS), get_listed_names(inputs.read(SYMBOL_LISTING))
    )
    relinked_df = compute_relinked_history(
        inputs.daily_bars(), inputs.read(CORPORATE_ACTIONS), changes_df
    )
    columns = ["symbol", "date", "close", "preclose", "hfq_factor"]

    assert_rows_equal(
        relinked_df.select(columns),
        by_sql(landing, "derived_bars").select(columns),
        0,
        0,
    )


def test_refresh_sectors(result, landing):
    assert_rows_equal(
        result("refresh_sectors"), plain.get_sectors(landed(landing, SECTOR_LISTING))
    )


def test_security_master(result, landing, stored):
    names = plain.get_min_name_by_symbol(landed(landing, SYMBOL_LISTING))
    sector_rows = plain.get_sectors(landed(landing, SECTOR_LISTING))
    industries = {row[3] for row in sector_rows if row[0] == "industry" and row[5] == 1}
    histories = defaultdict(list)
    memberships = defaultdict(set)
    for (symbol, _), bar in sorted(stored.items()):
        histories[symbol].append(bar)
    for symbol, sector in to_tuples(by_sql(landing, "refresh_sector_members")):
        memberships[symbol].add(sector)
    expected = []
    for symbol in {*names, *histories}:
        bars = histories[symbol]
        sectors = memberships[symbol]
        history_summary = (
            (bars[0][7], bars[-1][7], bars[-1][4]) if bars else (None, None, None)
        )
        attributes = (
            symbol,
            plain.get_asset_class(symbol),
            symbol in names,
            names.get(symbol),
        )
        expected.append(
            (
                *attributes,
                len(bars),
                *history_summary,
                len(sectors),
                min(sectors & industries, default=None),
            )
        )

    assert_rows_equal(result("security_master"), expected)


def test_top_movers(result, landing):
    names = plain.get_min_name_by_symbol(landed(landing, SYMBOL_LISTING))
    rankings = defaultdict(list)
    for row in by_sql(landing, "derived_bars").to_pylist():
        change_pct = row["change_pct"]
        turnover = row["turnover"]
        for category, score in {
            "gainers": change_pct,
            "losers": -change_pct,
            "turnover": turnover,
        }.items():
            if score > 0 and row["class"] == "stock":
                rankings[row["date"], category].append(
                    (-score, row["symbol"], row["close"], change_pct, turnover)
                )
    expected = [
        (*key, rank, symbol, names.get(symbol), *values)
        for key, entries in rankings.items()
        for rank, (_, symbol, *values) in enumerate(sorted(entries)[:10], 1)
    ]

    assert_rows_equal(result("top_movers"), expected)


@pytest.mark.parametrize("name", ["daily_update_run", "incremental_update_run"])
def test_daily_runs(result, archives, stored, edition, tmp_path, name):
    bars = [*stored.values(), *plain.get_incremental_bars(stored, archives)]
    columns = (
        "class",
        "close",
        "preclose",
        "change_pct",
        "turnover",
        "floatmv",
        "hfq_factor",
    )
    expected = compute_derived_history(tmp_path, bars, edition, *columns)

    assert_rows_equal(result(name), expected, 0, 0)


def test_resume_update_run(result, landing, archives, stored, edition):
    def summarize_table(table_name, symbols, dates=()):
        row_count = max(len(symbols or ()), len(dates))
        return (
            table_name,
            row_count,
            symbols and len(set(symbols)),
            min(dates, default=None),
            max(dates, default=None),
        )

    keys = [
        *stored,
        *((bar[0], bar[7]) for bar in plain.get_incremental_bars(stored, archives)),
    ]
    adjusted_keys = [
        key for key in keys if plain.get_asset_class(key[0]) in ("stock", "etf")
    ]
    expected = [
        summarize_table("daily_bars", *zip(*keys)),
        summarize_table("symbol_classes", {symbol for symbol, _ in keys}),
        summarize_table("corporate_actions", *zip(*(row[2:4] for row in edition))),
        summarize_table(
            "holidays", None, [holiday for (holiday,) in plain.read_holidays(archives)]
        ),
        summarize_table("daily_metrics", *zip(*adjusted_keys)),
        summarize_table("adjust_factors", *zip(*adjusted_keys)),
        summarize_table(
            "sectors",
            [row[2] for row in plain.get_sectors(landed(landing, SECTOR_LISTING))],
        ),
        summarize_table(
            "sector_members",
            by_sql(landing, "refresh_sector_members")["stock_symbol"].to_pylist(),
        ),
        summarize_table(
            "symbol_names",
            [row[0] for row in plain.symbol_names(landed(landing, SYMBOL_LISTING))],
        ),
    ]

    assert_rows_equal(result("resume_update_run"), expected)


def test_rebuild_from_raw(result, landing, archives, edition, tmp_path):
    initial_bars = plain.read_bar_files(landed(landing, BAR_FILES), "day")
    bars = [*initial_bars.values(), *plain.get_incremental_bars(initial_bars, archives)]
    rows = compute_derived_history(
        tmp_path, bars, edition, "class", "close", "preclose", "turnover", "hfq_factor"
    )
    qfq_closes = {
        row[:2]: row[5]
        for view in ("stock_qfq", "etf_qfq")
        for row in to_tuples(by_sql(str(tmp_path), view))
    }

    assert_rows_equal(
        result("rebuild_from_raw"), [(*row, qfq_closes[row[:2]]) for row in rows], 0, 0
    )


def test_restate_changed_symbols(result, landing, stored, edition, tmp_path):
    columns = ("preclose", "floatmv", "hfq_factor")
    old_values = {
        row[:2]: row[2:]
        for row in to_tuples(
            by_sql(landing, "derived_bars").select(["symbol", "date", *columns])
        )
    }
    expected = []
    for row in compute_derived_history(tmp_path, stored.values(), edition, *columns):
        pairs = list(zip(old_values[row[:2]], row[2:]))
        if any(abs(old - new) > 1e-9 * max(abs(old), abs(new)) for old, new in pairs):
            expected.append((*row[:2], *(value for pair in pairs for value in pair)))

    assert_rows_equal(result("restate_changed_symbols"), expected, 0, 0)
