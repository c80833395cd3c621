"""Helpers for building test files in the vendor's formats."""

import io
import random
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence

from tests import plain
from tests.support import day, time

# Synthetic test data: random 32-bit words in the cipher table layout, not a real vendor key.
CIPHER_TABLE = random.Random(7).randbytes(4 * 1042)


def day_record(
    stamp: int,
    close: int = 1000,
    volume: int = 100,
    flag: int = 0x10000,
    amount: float = 1000,
) -> bytes:
    return struct.pack(
        "<5If2I", stamp, close, close, close, close, amount, volume, flag
    )


def minute_record(
    year: int, month_day: int, minutes: int, close: int = 1000, volume: int = 100
) -> bytes:
    return struct.pack(
        "<2H4If2I",
        (year - 2004) * 2048 + month_day,
        minutes,
        *[close] * 4,
        1000,
        volume,
        0,
    )


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def index_entry(code: str, slot: int) -> bytes:
    return struct.pack("<6s26xH116x", code.encode(), slot)


def quote_block(close: float, volume: int = 100, **others: float) -> bytes:
    defaults = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": volume,
        "amount": close * volume,
    }
    return struct.pack("<12x4d12xI12xd432x", *(defaults | others).values())


def make_snapshot(
    file_stem: str, close_by_code: Mapping[str, float]
) -> dict[str, bytes]:
    """Build a snapshot's index (.cod) and quote (.md1) files, using each code's close for all OHLC prices."""
    return {
        f"{file_stem}.cod": b"".join(
            index_entry(code, slot) for slot, code in enumerate(close_by_code)
        ),
        f"{file_stem}.md1": b"".join(map(quote_block, close_by_code.values())),
    }


def make_day_archive(
    trade_date: str,
    close_by_symbol: Mapping[str, float],
    folder: str = "feed",
    landed_at: str | None = None,
) -> tuple:
    """Build an archives table row containing one day's snapshots for the given symbols."""
    members = {}
    for market in sorted({symbol[:2] for symbol in close_by_symbol}):
        close_by_code = {
            symbol[2:]: close
            for symbol, close in close_by_symbol.items()
            if symbol.startswith(market)
        }
        members |= make_snapshot(f"{market}{day(trade_date):%y%m%d}", close_by_code)
    return (
        f"{folder}/{day(trade_date):%Y%m%d}day.zip",
        time(landed_at or f"{trade_date} 18:00"),
        make_zip(members),
    )


def make_action_file(records: Sequence[tuple], count: int | None = None) -> bytes:
    """Build an encrypted corporate action file from (code, YYYYMMDD, category, c1, c2, c3, c4) records."""
    content = struct.pack("<I", len(records) if count is None else count)
    for code, *fields in records:
        plaintext = struct.pack("<x7sIB4f", code.encode(), *fields)
        content += (
            b"".join(
                plain.feistel(plaintext[offset : offset + 8], CIPHER_TABLE, False)
                for offset in (0, 8, 16)
            )
            + plaintext[24:]
        )
    return content


def make_action_archive(
    records: Sequence[tuple],
    holiday_lines: Iterable[bytes] = (),
    folder: str = "feed",
    landed_at: str = "2025-01-01",
) -> tuple:
    """Build an archives table row containing a corporate action file and an optional holiday list."""
    holiday_content = b"\r\n".join(holiday_lines)
    holiday_members = (
        {"zhb.zip": make_zip({"needini.dat": holiday_content})}
        if holiday_content
        else {}
    )
    return (
        f"{folder}/gbbq.zip",
        time(landed_at),
        make_zip({"gbbq": make_action_file(records)} | holiday_members),
    )
