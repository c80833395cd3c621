"""A small landing folder that is as dirty as the tables may be. All of it is made up for the tests.

Stored bars end on Friday 2025-08-08, and the last archive lands on Friday 2025-08-15.
"""

import struct
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path
from random import Random

from marketlake import schemas
from tests import vendor
from tests.support import make_bar, day, append_landing_file, make_tick, time

STOCKS = [
    *(f"sh60000{n}" for n in range(6)),
    *(f"sz00000{n}" for n in range(1, 6)),
    "sz300750",
    "bj430047",
    "bj880001",
]
FUNDS = ["sh510300", "sz159915"]
OTHER_SYMBOLS = ["sh900901", "sh000001", "sh880001", "SH600000", "hk1", ""]
HOLIDAYS = [
    day(text)
    for text in ("2025-04-04", "2025-05-01", "2025-05-01", "2025-05-03", "2025-08-10")
]
TRADING_DAYS = [
    when
    for n in range(166)
    if (when := date(2025, 2, 24) + timedelta(n)).weekday() < 5 and when not in HOLIDAYS
]
PULL_DATES = [
    day(text) for text in ("2025-04-16", "2025-05-14", "2025-06-11", "2025-07-09")
]
CSV_HEADER = "symbol,open,high,low,close,amount,volume,datetime"


def write_landing_tables(folder: Path) -> None:
    """Write every landing table under `folder`."""
    rng = Random(11)
    actions = [(seq * 3 - 20, *record) for seq, record in enumerate(_actions(rng))]
    tables = {
        schemas.DAILY_BARS: _daily_bars(rng),
        schemas.CORPORATE_ACTIONS: actions,
        schemas.HOLIDAYS: [(holiday,) for holiday in HOLIDAYS],
        schemas.MINUTE_BARS: _minute_bars(rng),
        schemas.TICKS: _ticks(rng),
        schemas.BAR_FILES: _bar_files().items(),
        schemas.CSV_FILES: _csv_files().items(),
        schemas.ARCHIVES: [*_day_archives(), *_action_archives(actions)],
        schemas.TICK_ARCHIVES: _tick_archives(),
        schemas.RECODED_BARS: [
            make_bar("sh510001", "2025-05-08", 2.0),
            make_bar("sz159001", "2025-05-09", 1.0),
        ],
        schemas.RECODED_ACTIONS: [
            (1, 11, "sh510001", day("2025-05-09"), 0.0, 0.0, 2.0, 0.0)
        ],
        schemas.RECODED_LISTING: [
            (1, "510001", b"moved", PULL_DATES[0]),
            (0, "159001", b"moved", PULL_DATES[1]),
        ],
        schemas.ACTION_CIPHER: [("actions", vendor.CIPHER_TABLE)],
        schemas.SYMBOL_LISTING: _symbol_listing(rng),
        schemas.SECTOR_LISTING: _sector_listing(),
        schemas.MEMBER_LISTING: _member_listing(rng),
    }
    for table, rows in tables.items():
        rows = sorted(rows, key=lambda _: rng.random())
        for part in (rows[0::2], rows[1::2]):
            append_landing_file(folder, table, part)


def _daily_bars(rng: Random) -> Iterator[tuple]:
    market_returns = {trade_date: rng.gauss(0, 0.02) for trade_date in TRADING_DAYS}
    for symbol in STOCKS + FUNDS + OTHER_SYMBOLS:
        close = rng.uniform(8, 60)
        beta = rng.uniform(-0.5, 2)
        for trade_date in TRADING_DAYS:
            daily_return = (
                rng.choice([0.1, -0.1])
                if rng.random() < 0.03
                else beta * market_returns[trade_date] + rng.gauss(0, 0.01)
            )
            prev_close = close
            close = round(close * (1 + daily_return), 2)
            if (
                rng.random() < 0.06
                or trade_date == day("2025-08-06")
                or (symbol == "sh600003" and trade_date.month == 5)
            ):
                continue
            prices = {
                "open": round(prev_close, 2),
                "high": round(max(prev_close, close) * 1.01, 2),
                "low": min(prev_close, close),
            }
            row = make_bar(
                symbol, str(trade_date), close, rng.randrange(10**5, 10**7), **prices
            )
            yield from [row] * rng.choice([1] * 20 + [2])
            if rng.random() < 0.03:
                yield make_bar(
                    symbol,
                    str(trade_date),
                    close + 0.01,
                    rng.choice([row[6], 5]),
                    amount=row[5],
                )
            if symbol == "sh600001":
                yield from (("sh601001", *row[1:]), ("sh601002", *row[1:]))
    yield from (
        make_bar("sh603000", str(trade_date), 5.0) for trade_date in TRADING_DAYS
    )
    yield from (
        make_bar("sh603001", str(trade_date), 7.0 + (n % 3 if n > 70 else 0))
        for n, trade_date in enumerate(TRADING_DAYS)
    )
    yield from (
        make_bar("sz002001", str(trade_date), round(rng.uniform(9, 10), 2))
        for trade_date in TRADING_DAYS[:50]
    )
    yield from (
        make_bar("sz002002", str(trade_date), round(rng.uniform(9, 10), 2))
        for trade_date in TRADING_DAYS[-45:]
    )
    yield from [make_bar("sh688001", "2025-08-08", 30.0, 2**33)] * 1500
    yield make_bar("sh600002", "2025-06-07", 0.0, 10**8)
    yield make_bar("sh600002", "2025-05-03", 20.0, 0, high=19.0)
    yield make_bar("sz000003", "2025-02-22", 12.0, amount=1.0)
    yield make_bar("sz000004", "2024-12-31", 15.0)


def _actions(rng: Random) -> Iterator[tuple]:
    def make_record(
        category: int, symbol: str, action_date: date | str, *values: float
    ) -> tuple:
        float32_values = struct.unpack(
            "<4f", struct.pack("<4f", *values, *[0] * (4 - len(values)))
        )
        return category, symbol, day(str(action_date)), *float32_values

    for symbol in [*STOCKS, *FUNDS, "sh900901", "sz001999"]:
        for _ in range(6):
            action_date = date(2025, 2, 1) + timedelta(rng.randrange(0, 210, 4))
            float_shares = rng.choice([0, *range(2000, 90000, 8000)])
            yield make_record(
                rng.choice([2, 5, 7, 10]),
                symbol,
                action_date,
                rng.choice([0, 1500]),
                3000,
                float_shares,
                80000,
            )
            category = rng.choice([1, 1, 1, 4, 6, 11, 12, 13, 15])
            values = (
                rng.choice([0, 1.1]),
                rng.choice([0, 6.5]),
                rng.choice([0, 1.1]),
                rng.choice([0, 1]),
            )
            yield from [
                make_record(category, symbol, action_date, *values)
            ] * rng.choice([1, 1, 1, 2])
    yield make_record(1, "sh600004", "2025-07-02", 0, 0, -10)
    yield make_record(1, "sh600005", "2025-07-22", 5000)
    yield make_record(1, "sh600003", "2025-05-09", 1, 4, 0, 1)
    yield make_record(1, "sh600003", "2025-05-20", 2, 0, 3)
    yield make_record(11, "sh510300", "2025-06-07", 0, 0, 2)


def _minute_bars(rng: Random) -> Iterator[tuple]:
    minutes = [565, *range(570, 691), *range(780, 901)]
    for symbol in (
        "sz000001",
        "sh600002",
        "sh510300",
        "sh000001",
        "sz003999",
        'a,"b" ',
        "",
    ):
        for trade_date in ("2025-08-05", "2025-08-06", "2025-08-08"):
            for minute in rng.sample(minutes, rng.choice([1, 30, 220])):
                start = str(time(trade_date) + timedelta(minutes=minute))
                close = rng.choice([0.0, *[round(rng.uniform(9, 11), 2)] * 30])
                volumes = rng.choice(
                    [[100], [300], [0], [None], [None, 0], [200, 200], [100, 700]]
                )
                yield from (
                    make_bar(
                        symbol,
                        start,
                        close,
                        volume,
                        amount=rng.choice([None, 1e-7, 5e21]),
                    )
                    for volume in volumes
                )
    # This timestamp does not exist in the test session's time zone (DST gap).
    yield make_bar("sz000001", "2025-03-09 02:30", 10.0)
    yield make_bar("sz000001", "2025-01-02 09:30", 10.0, None)
    yield make_bar("sh603000", "2025-08-07 09:30", 5.0)
    yield make_bar("sh603000", "2025-08-08 14:59", 5.0, 99)


def _ticks(rng: Random) -> Iterator[tuple]:
    seqs = iter(rng.sample(range(-(10**4), 10**12), 5000))
    start_times = (
        "2025-03-09 01:55",
        "2025-08-08 14:55",
        "2025-08-11 09:25",
        "2025-08-11 23:54",
        "2025-08-12 13:00",
    )
    for symbol in (
        "sz000001",
        "sz000001",
        "sz000001",
        "sh603000",
        "sh600002",
        "SZ000001",
        "../x",
        "",
    ):
        for start in start_times:
            event_time, price = time(start), 5.0
            for _ in range(rng.choice([1, 40, 90])):
                event_time += timedelta(
                    seconds=rng.choice([0, 0, 0, 0.000001, 15, 15, 30, 60, 60, 61, 300])
                )
                price = round(price + rng.choice([0, 0, 0, 0, 0, 0.05, -0.05]), 2)
                reported_price = rng.choice(
                    [price] * 20 + [None, 0.0, -price, price * 10]
                )
                volume = rng.choice([100, 300, 4999, 5000] * 5 + [None, 0, -100])
                yield from [
                    make_tick(
                        symbol, str(event_time), next(seqs), reported_price, volume
                    )
                ] * rng.choice([1] * 9 + [2])
    yield from [
        make_tick("sh510300", "2025-08-12 15:00", next(seqs), 4.001, 2**33)
    ] * 1000


def _bar_files() -> dict[str, bytes | None]:
    day_record = vendor.day_record
    minute_record = vendor.minute_record
    history = b"".join(
        day_record(int(f"{trade_date:%Y%m%d}"), 1000 + n)
        for n, trade_date in enumerate(TRADING_DAYS[60:-1])
    )
    date_edge_cases = b"".join(
        map(
            day_record,
            (20250631, 20250230, 20251301, 20250100, 18991231, 0, 2**32 - 1, 20250102),
        )
    )
    return {
        "vipdoc/sh/lday/sh600000.day": history,
        "z/lday/sh600000.day": day_record(20250807, 999, 7, flag=0x2A)
        + day_record(20250101),
        "vipdoc/sh/lday/sh510300.day": history + day_record(20250807, 0),
        "lday/sz000001.day": date_edge_cases,
        "vipdoc/sz/lday/sz000002.day": b"",
        "vipdoc/sz/lday/sz000003.day": None,
        "vipdoc/sz/lday/sz000004.day": history + b"\0",
        "vipdoc/sz/lday/sz000005.day": day_record(99999999),
        "vipdoc/xlday/bj430047.day": history,
        "sh1.day": day_record(20250102),
        "vipdoc/sh/lday/SH600001.day": history,
        "vipdoc/sh/lday/sh600001.day.bak": history,
        "vipdoc/sh/lday/sh600001.day\n": history,
        "vipdoc/sh/lday/sh６００００１.day": history,
        "sh\\lday\\sh600001.day": history,
        "vipdoc/sz/minline/sz000001.01": b"".join(
            minute_record(2025, 805, n, 1000 + n) for n in range(570, 620)
        ),
        "old/sz000001.01": minute_record(2025, 805, 570, 5, 900)
        + minute_record(2025, 631, 1500)
        + minute_record(2025, 1301, 0),
        "vipdoc/sh/minline/sh510300.01": minute_record(2025, 309, 150, 4001, 2**32 - 1),
        "vipdoc/sh/minline/sh600000.01": b"cut",
    }


def _csv_files() -> dict[str, str | None]:
    valid_line = "sh600000,1,2,0.5,1.5,150,100,2025-08-01 09:30"
    malformed_lines = (
        "sh600001,1,2,0.5,1.5,150,2025-08-01 09:31",
        "sh600001,1,2,0.5,1.5,150,100,2025-08-01 09:31,9",
        ",1,2,0.5,1.5,150,100,2025-08-01 09:31",
        "sh600001,,2,0.5,1.5,150,100,2025-08-01 09:31",
        "sh600001,NaN,2,0.5,1.5,150,100,2025-08-01 09:31",
        "sh600001,1d,2,0.5,1.5,150,100,2025-08-01 09:31",
        "sh600001,1,2,0.5,1.5,1e999,100,2025-08-01 09:31",
        "sh600001,1,2,0.5,1.5,150,1.5,2025-08-01 09:31",
        "sh600001,1,2,0.5,1.5,150,100,2025-02-30 09:31",
        "sh600001,1,2,0.5,1.5,150,100,2025-08-01 25:00",
        "sh600001,1,2,0.5,1.5,150,100,",
    )
    return {
        "plain.csv": f"{CSV_HEADER}\n{valid_line}\n\n{valid_line}\nSH600000,1,1,1,1,,,2025-03-09 02:30",
        "zones.csv": f"{CSV_HEADER}\r\n\r\nsh600000,1,2,.5,1.6,1.5E2,101,2025-08-01T01:30:00Z\r\n"
        '"a,""b""","1","1","1","-1e-2","","","2025-07-31T23:59:30-05:30"\r\n',
        "header.csv": CSV_HEADER,
        "other-header.csv": f"{CSV_HEADER.upper()}\nsh600002{valid_line[8:]}",
        "no-header.csv": f"sh600003{valid_line[8:]}",
        "empty.csv": "",
        "unreadable.csv": None,
    } | {
        f"faulty/{n}.csv": f"{CSV_HEADER}\nsz00000{n}{valid_line[8:]}\n{line}\n"
        for n, line in enumerate(malformed_lines)
    }


def _day_archives() -> Iterator[tuple]:
    closes = {
        symbol: 10.125 for symbol in (*STOCKS, "sh510300", "sh605999", "sh000001")
    } | {"sh603000": 5.0}
    for trade_date in ("2025-08-07", "2025-08-08", "2025-08-11"):
        yield vendor.make_day_archive(trade_date, closes)
    yield vendor.make_day_archive("2025-08-06", closes, landed_at="2025-08-15 07:00")
    yield vendor.make_day_archive("2025-08-18", closes, landed_at="2025-08-15 06:00")
    yield vendor.make_day_archive(
        "2025-08-11", {"sh600000": 11.0}, "retry", "2025-08-12 08:00"
    )
    yield vendor.make_day_archive("2025-08-11", {"sh600001": 12.0}, "a")

    entry = vendor.index_entry
    block = vendor.quote_block
    slots = [
        ("600000", 1),
        ("600000", 0),
        ("600000", 3),
        ("", 0),
        ("60A000", 0),
        ("6001 ", 3),
        ("600002", 2),
    ]
    members = {
        "sh250813.cod": b"".join(
            entry(*slot)
            for slot in [*slots, ("600003", 5), ("600004", 4), ("600005", 65535)]
        ),
        "sh250813.md1": block(9.5)
        + block(9.0, 0)
        + block(9.0, open=0)
        + block(8.0)
        + block(7.0, 0, amount=1)
        + b"cut",
        "sz250813.cod": entry("000001", 0) + b"\0",
        "sz250813.md1": block(9.0),
        "bj250813.md1": block(9.0),
        "bj250812.cod": entry("430047", 0),
        "inner.ZIP": vendor.make_zip(vendor.make_snapshot("sz250814", {"000002": 9.0})),
        "folder/": b"",
        "empty.txt": b"",
    }
    for name in ("sz250631", "sz991231", "sz251301", "hk250813", "folder/sz250811"):
        members |= vendor.make_snapshot(name, {"003001": 6.0})
    uncompressed_zip = vendor.make_zip(
        vendor.make_snapshot("sh250812", {"600000": 9.0}) | {"note": b"intact"},
        zipfile.ZIP_STORED,
    )
    contents = {
        "20250813day.zip": vendor.make_zip(members),
        "feed/20250812day.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "other/20250812day.zip": uncompressed_zip[:-30],
        "other/20250811day.zip": None,
        "other/20250231day.zip": uncompressed_zip,
        "other/20250812DAY.zip": uncompressed_zip,
    }
    yield from (
        (path, time("2025-08-13 18:00"), content) for path, content in contents.items()
    )


def _action_archives(actions: list[tuple]) -> Iterator[tuple]:
    records = [
        (symbol[2:], int(f"{action_date:%Y%m%d}"), category, *values)
        for _, category, symbol, action_date, *values in actions
    ]
    edge_case_records = [
        (code, 20250631, 1, 0.1, 0, 0, 0)
        for code in ("600000", "399001", "", "15\0junk", "6000001")
    ]
    edge_case_records += [
        ("600001", raw_date, 5, 1, 2, 3, 4)
        for raw_date in (20251301, 20250100, 101, 10101, 99991231)
    ]
    holiday_lines = [
        b"[\xbc\xd9\xc6\xda]",
        b" Y1=2025, 0101,,0501 ,0501,0230,501,05011",
        b"y2=2026,0101",
        b"Y3=26,0101",
        b"Y4",
    ]
    yield vendor.make_action_archive(
        records[90:] + records[100:103] + edge_case_records, holiday_lines, "b"
    )
    yield vendor.make_action_archive(records[:85], [b"Y=2025,1001=2,1002"], "a")
    contents = {
        "c/gbbq.zip": vendor.make_zip(
            {
                "gbbq": vendor.make_action_file(records[:3], count=1),
                "zhb.zip": b"no zip",
            }
        ),
        "d/gbbq.zip": vendor.make_zip(
            {"gbbq": vendor.make_action_file(records[5:7], count=2**32 - 1)[:-1]}
        ),
        "e/gbbq.zip": vendor.make_zip(
            {
                "gbbq": b"\1\0",
                "zhb.zip": vendor.make_zip({"deeper.zip": b"", "other": b"x"}),
            }
        ),
        "f/gbbq.zip": vendor.make_zip({}),
        "g/gbbq.zip": b"",
    }
    yield from (
        (path, time("2025-08-14 18:00"), content) for path, content in contents.items()
    )


def _tick_archives() -> list[tuple]:
    def pack_block(code: str, *records: tuple) -> bytes:
        return struct.pack("<6s2xI", code.encode(), len(records)) + b"".join(
            struct.pack("<q3I", *r) for r in records
        )

    market_open_ms = 570 * 60_000
    ticks = [
        (1, market_open_ms, 1000, 100),
        (-2, market_open_ms + 1, 1001, 2**32 - 1),
        (3, 86_400_000, 1000, 5),
        (4, 0, 0, 7),
    ]
    members = {
        "sh.tic": pack_block("600000", *ticks)
        + pack_block("")
        + pack_block("60000x", ticks[0])
        + pack_block("510300", ticks[0]),
        "sz.tic": pack_block(
            "000001", (5, market_open_ms, 900, 1), (6, market_open_ms, 900, 2)
        )[:-1],
        "inner/bj.tic": pack_block("430047", ticks[0]),
    }
    revised_zip = vendor.make_zip(
        {"sh.tic": pack_block("510300", (1, market_open_ms + 60_000, 1002, 300))}
    )
    contents = {
        "20250811tic.zip": vendor.make_zip(members),
        "retry/20250811tic.zip": revised_zip,
        "20030811tic.zip": revised_zip,
        "20250231tic.zip": revised_zip,
        "20250812tic.zip": b"no zip",
    }
    return [
        (path, time(f"2025-08-12 1{n}:00"), content)
        for n, (path, content) in enumerate(contents.items())
    ]


def _split_symbol(symbol: str) -> tuple[int, str]:
    return {"sz": 0, "sh": 1, "bj": 2}.get(symbol[:2], 7), symbol[2:]


def _symbol_listing(rng: Random) -> Iterator[tuple]:
    names = [
        "甲 乙".encode("gbk"),
        "　丙丁 ".encode("gbk") + b"\0junk",
        "戊己".encode("gbk")[:3],
        b"\0",
        b"Z",
        None,
    ]
    for symbol in [*STOCKS, *FUNDS, *OTHER_SYMBOLS, "sz003816", "sh"]:
        name = rng.choice(names)
        for pull_date in rng.sample(PULL_DATES, rng.choice([2, 4, 4])):
            for listed_name in rng.choice(
                [[name]] * 4 + [[name, name], [name, rng.choice(names)]]
            ):
                yield *_split_symbol(symbol), listed_name, pull_date


def _sector_listing() -> list[tuple]:
    rows = [
        (1, "880501", 4),
        (1, "880501", 3),
        (9, "880501", 3),
        (0, "880501", 5),
        (1, "880502", 3),
        (1, "881001", 7),
    ]
    rows += [
        (1, "881002", 7),
        (1, "881101", 8),
        (2, "881201", 9),
        (1, "880900", 6),
        (1, "880999", 4),
    ]
    names = ["板块".encode("gbk"), "板块".encode("gbk")[:3], None]
    return [
        (100 - n, market, code, names[n % 3], type_id)
        for n, (market, code, type_id) in enumerate(rows)
    ]


def _member_listing(rng: Random) -> Iterator[tuple]:
    membership_probabilities = {
        "880501": 0.95,
        "880502": 0.4,
        "881001": 0.4,
        "881002": 0.4,
        "881201": 0.1,
        "880900": 0.3,
        "none": 0.3,
    }
    for sector, probability in membership_probabilities.items():
        for symbol in STOCKS + FUNDS + OTHER_SYMBOLS:
            for pull_date in PULL_DATES:
                if rng.random() < probability:
                    yield from [
                        (sector, *_split_symbol(symbol), None, pull_date)
                    ] * rng.choice([1, 1, 2])
