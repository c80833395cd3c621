"""Record-by-record reference parsers for the vendor formats, without Spark or NumPy, used to verify the distributed readers."""

import csv
import io
import math
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta, timezone

ASSET_CLASS_PATTERNS = {
    "stock": "sh(600|601|603|605|688|689)|sz(000|001|002|003|300|301|302)|bj(43|83|87|88|920)",
    "etf": "sh(50|51|52|53|56|58)|sz(15|16|18)",
    "bstock": "sh900|sz20",
    "index": "sh000|sz399|bj899",
    "block": "sh88[01]",
}


def get_asset_class(symbol: str) -> str:
    return next(
        (
            name
            for name, pattern in ASSET_CLASS_PATTERNS.items()
            if re.match(pattern, symbol)
        ),
        "unknown",
    )


def get_price_scale(symbol: str) -> int:
    return 1000 if get_asset_class(symbol) in ("etf", "bstock") else 100


def get_file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def normalize_date(year: int, month_day: int, first_year: int = 1) -> date | None:
    month, day = divmod(month_day, 100)
    if first_year <= year <= 9999 and 1 <= month <= 12 and 1 <= day <= 31:
        return date(year, month, 1) + timedelta(days=day - 1)
    return None


def to_price_units(price: float, symbol: str) -> int:
    fraction, integer_part = math.modf(price * get_price_scale(symbol))
    return int(integer_part) + int(2 * fraction)


def deduplicate_bars(bars: Iterable[tuple]) -> dict[tuple, tuple]:
    """Deduplicate bars by symbol and time, keeping the highest (volume, amount, close, high, low, open)."""

    def sort_key(bar: tuple) -> list:
        return [(bar[i] is not None, bar[i] or 0) for i in (6, 5, 4, 2, 3, 1)]

    return {(bar[0], bar[7]): bar for bar in sorted(bars, key=sort_key)}


def parse_bar_file_name(path: str) -> tuple[str, str] | tuple[None, None]:
    match = re.fullmatch(r"((?:sh|sz|bj)[0-9]+)\.(day|01)", get_file_name(path))
    return (
        (match[1], {"day": "day", "01": "minute"}[match[2]]) if match else (None, None)
    )


def parse_bar_records(symbol: str, frequency: str, content: bytes) -> Iterator[tuple]:
    """Yield every record of a well-formed bar file. The date or timestamp is None if it cannot be parsed."""
    for raw_time, *prices, amount, volume, flag in struct.iter_unpack(
        "<5If2I", content
    ):
        if frequency == "day":
            bar_time = normalize_date(*divmod(raw_time, 10000), first_year=1900)
            volume = volume if flag == 0x10000 else volume * 100 + flag % 256
        else:
            minutes, packed_date = divmod(raw_time, 65536)
            bar_time = normalize_date(packed_date // 2048 + 2004, packed_date % 2048)
            bar_time = bar_time and datetime(
                bar_time.year, bar_time.month, bar_time.day
            ) + timedelta(minutes=minutes)
        yield symbol, *(
            price / get_price_scale(symbol) for price in prices
        ), amount, volume, bar_time


def read_bar_files(files: Iterable[tuple], target_frequency: str) -> dict[tuple, tuple]:
    bars = []
    for path, content in files:
        symbol, frequency = parse_bar_file_name(path)
        if (
            frequency == target_frequency
            and content is not None
            and len(content) % 32 == 0
        ):
            bars += [
                bar for bar in parse_bar_records(symbol, frequency, content) if bar[7]
            ]
    return deduplicate_bars(bars)


def unzip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_archive_date(path: str) -> date | None:
    match = re.fullmatch(r"([0-9]{8})day\.zip", get_file_name(path))
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def extract_traded_quotes(content: bytes | None) -> Iterator[tuple]:
    """Yield an archive's traded quotes as bars, ordered by member name and then index entry."""
    members = unzip(content) or {}
    for name, index in sorted(members.items()):
        match = re.fullmatch(r"(sh|sz|bj)([0-9]{2})([0-9]{4})\.cod", name)
        blocks = members.get(name[:-3] + "md1")
        trade_date = match and normalize_date(
            int(match[2]) + (2000 if int(match[2]) <= 80 else 1900), int(match[3])
        )
        if not trade_date or blocks is None or len(index) % 150:
            continue
        for code, slot in struct.iter_unpack("<6s26xH116x", index):
            code = code.rstrip(b"\0 ")
            if code.isdigit() and (slot + 1) * 512 <= len(blocks):
                *prices, volume, amount = struct.unpack_from(
                    "<12x4d12xI12xd", blocks, slot * 512
                )
                if (volume or amount) and prices[0] > 0 and prices[3] > 0:
                    symbol = match[1] + code.decode()
                    yield symbol, *(
                        to_price_units(price, symbol) / get_price_scale(symbol)
                        for price in prices
                    ), amount, volume, trade_date


def snapshot_bars(
    archives: Iterable[tuple], last_wins: bool = False
) -> dict[tuple, tuple]:
    """Return one bar per symbol and date, with its source archive path appended."""
    bars = {}
    for path, _, content in sorted(
        archives, key=lambda archive: (archive[1], archive[0]), reverse=last_wins
    ):
        for bar in extract_traded_quotes(content) if parse_archive_date(path) else ():
            bars.setdefault((bar[0], bar[7]), (*bar, path))
    return bars


def get_incremental_bars(
    stored_bars: dict[tuple, tuple], archives: list[tuple]
) -> list[tuple]:
    """Return the new bars that a daily incremental run appends to the stored bars."""
    watermark = max(trade_date for _, trade_date in stored_bars)
    today = max(archive[1] for archive in archives).date()
    pending_archives = [
        archive
        for archive in archives
        if watermark < (parse_archive_date(archive[0]) or watermark) <= today
    ]
    return [
        bar[:8]
        for bar in snapshot_bars(pending_archives).values()
        if bar[7] > watermark
    ]


def feistel(block: bytes, cipher_table: bytes, decrypt: bool) -> bytes:
    """Encrypt or decrypt an 8-byte block with the corporate action cipher."""
    words = struct.unpack("<1042I", cipher_table)
    keys = words[17::-1] if decrypt else words[:18]
    left, right = struct.unpack("<2I", block)
    left ^= keys[0]
    for key in keys[1:17]:
        s0, s1, s2, s3 = (
            words[18 + 256 * sbox + byte]
            for sbox, byte in enumerate(left.to_bytes(4, "big"))
        )
        left, right = right ^ (((s0 + s1) ^ s2) + s3) % 2**32 ^ key, left
    return struct.pack("<2I", right ^ keys[17], left)


def unzip_action_archives(archives: Iterable[tuple]) -> list[dict[str, bytes]]:
    return [
        unzip(content) or {}
        for path, _, content in sorted(archives)
        if get_file_name(path) == "gbbq.zip"
    ]


def actions(archives: Iterable[tuple], cipher_table: bytes) -> list[tuple]:
    valid_actions = []
    for members in unzip_action_archives(archives):
        content = members.get("gbbq", b"")
        for record_index in range(
            min(int.from_bytes(content[:4], "little"), (len(content) - 4) // 29)
        ):
            record = content[4 + 29 * record_index :][:29]
            plaintext = (
                b"".join(
                    feistel(record[start : start + 8], cipher_table, True)
                    for start in (0, 8, 16)
                )
                + record[24:]
            )
            code, raw_date, category, *values = struct.unpack("<x7sIB4f", plaintext)
            candidates = [
                market + code.split(b"\0")[0].decode("latin-1")
                for market in ("sh", "sz", "bj")
            ]
            symbols = [
                symbol
                for symbol in candidates
                if get_asset_class(symbol) in ("stock", "etf", "bstock")
            ]
            if symbols and (action_date := normalize_date(*divmod(raw_date, 10000))):
                valid_actions.append(
                    (len(valid_actions), category, symbols[0], action_date, *values)
                )
    return valid_actions


def read_holidays(archives: Iterable[tuple]) -> Iterator[tuple]:
    for members in unzip_action_archives(archives):
        for line in (
            (unzip(members.get("zhb.zip")) or {}).get("needini.dat", b"").split(b"\n")
        ):
            entries = [
                entry.strip()
                for entry in line.partition(b"=")[2].split(b",")
                if entry.strip()
            ]
            for entry in entries[1:] if line.strip().startswith(b"Y") else ():
                if re.fullmatch(rb"[0-9]{4} [0-9]{4}", entries[0] + b" " + entry):
                    holiday = normalize_date(int(entries[0]), int(entry))
                    if holiday and holiday.day == int(entry) % 100:
                        yield (holiday,)


def parse_csv_bars(content: str | None) -> list[tuple]:
    """Parse a CSV file into bars. Return an empty list if the header or any row is invalid."""

    def parse_finite_float(text: str) -> float:
        if not math.isfinite(float(text)):
            raise ValueError(text)
        return float(text)

    header, *lines = csv.reader(
        line for line in (content or "x").splitlines() if line.strip()
    )
    bars = []
    try:
        for symbol, *prices, amount, volume, raw_time in lines:
            bar_time = datetime.fromisoformat(raw_time)
            if bar_time.tzinfo:
                bar_time = bar_time.astimezone(timezone(timedelta(hours=8))).replace(
                    tzinfo=None
                )
            if not symbol or len(prices) != 4:
                return []
            totals = parse_finite_float(amount) if amount else None, (
                int(volume) if volume else None
            )
            bars.append((symbol, *map(parse_finite_float, prices), *totals, bar_time))
    except ValueError:
        return []
    return (
        bars
        if ",".join(header) == "symbol,open,high,low,close,amount,volume,datetime"
        else []
    )


def clean_name(raw_name: bytes | None) -> str | None:
    return (
        None
        if raw_name is None
        else raw_name.split(b"\0")[0].decode("gbk", errors="replace").strip()
    )


def get_market_prefix(market_id: int) -> str:
    return {0: "sz", 1: "sh", 2: "bj"}.get(market_id, "")


def symbol_names(listing: list[tuple]) -> list[tuple]:
    latest_pull_date = max(row[3] for row in listing)
    latest_rows = [
        row
        for row in listing
        if row[3] == latest_pull_date and get_market_prefix(row[0])
    ]
    rows = [
        (get_market_prefix(market_id) + code, clean_name(name))
        for market_id, code, name, _ in latest_rows
    ]
    return [
        (symbol, name, get_asset_class(symbol))
        for symbol, name in rows
        if get_asset_class(symbol) not in ("block", "unknown")
    ]


def get_min_name_by_symbol(listing: list[tuple]) -> dict[str, str | None]:
    rows = sorted(
        symbol_names(listing),
        key=lambda row: (row[1] is None, row[1] or ""),
        reverse=True,
    )
    return {symbol: name for symbol, name, _ in rows}


def get_sectors(listing: list[tuple]) -> list[tuple]:
    sectors_by_symbol = {}
    for _, market_id, code, name, type_id in sorted(
        listing, key=lambda row: (row[4], row[0])
    ):
        if type_id in (3, 4, 5, 7, 8, 9):
            symbol = (get_market_prefix(market_id) or "sh") + code
            sector_type = {3: "concept", 4: "style", 5: "region"}.get(
                type_id, "industry"
            )
            level = max(type_id - 6, 1)
            sectors_by_symbol.setdefault(
                symbol, (sector_type, clean_name(name), symbol, symbol, "", level)
            )
    return list(sectors_by_symbol.values())
