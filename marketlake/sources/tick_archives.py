"""Daily tick archives: `YYYYMMDDtic.zip` holds one member of trade reports per market, such as `sh.tic`.

A member is a sequence of blocks, each with a header (code and record count) followed by its records. Members are
decompressed in parallel and streamed into chunks of records, so there is no limit on a day's data size. The chunks
are then decoded in parallel, even when the data is skewed toward one symbol.
"""

import struct
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.binary import build_record_dtype, unpack_records
from marketlake.functions.symbols import price_scale
from marketlake.functions.times import parse_strict_date
from marketlake.operators.ranking import top_n_per_group
from marketlake.schemas import TICKS
from marketlake.sources.files import CHUNK_RECORDS, file_name
from marketlake.sources.zips import extract_archives

# A block header holds a code and a record count. Record times are in milliseconds since midnight.
BLOCK_HEADER_FORMAT = "<6s2xI"
TICK_RECORD = build_record_dtype(
    20, seq=(0, "i8"), millis=(8, "u4"), price=(12, "u4"), volume=(16, "u4")
)

_ARCHIVE_NAME_PATTERN = r"\A([0-9]{8})tic\.zip\z"
_MEMBER_NAME_PATTERN = r"(sh|sz|bj)\.tic"
_MILLIS_PER_DAY = 86_400_000


def read_tick_chunks(archives: DataFrame) -> DataFrame:
    """Read tick archives into record chunks, each with its `date`, `member`, `code` and `number` within the member.

    A corrupt archive yields one row with null content.
    """
    dated_archives = archives.withColumn(
        "date",
        parse_strict_date(F.regexp_extract(file_name(), _ARCHIVE_NAME_PATTERN, 1)),
    )
    return extract_archives(
        dated_archives.dropna(subset="date"),
        _iter_chunks,
        "number bigint, code string, content binary",
        _MEMBER_NAME_PATTERN,
    )


def read_ticks(chunks: DataFrame) -> DataFrame:
    """Return the latest delivered tick for each symbol, date and seq, since redeliveries can correct prices.

    Blocks whose code is not six digits are skipped, and a truncated member is read up to its last complete record.
    Each tick includes its archive's `path`. `ts` is null if the time of day is out of range.
    """
    timestamp = F.timestamp_add(
        "MILLISECOND", "millis", F.col("date").cast("timestamp_ntz")
    )
    ticks = (
        chunks.filter(F.col("code").rlike(r"\A[0-9]{6}\z"))
        .withColumn("symbol", F.concat(F.substring("member", 1, 2), "code"))
        .withColumn("scale", price_scale())
        .select(
            "*",
            F.posexplode(unpack_records("content", TICK_RECORD)).alias(
                "position", "record"
            ),
        )
        .select("*", "record.*")
        .withColumns(
            {
                "ts": F.when(F.col("millis") < _MILLIS_PER_DAY, timestamp),
                "price": F.try_divide("price", "scale"),
            }
        )
    )
    latest_first = [
        F.desc(name) for name in ("landed_at", "path", "number", "position")
    ]
    return top_n_per_group(ticks, ["seq", "symbol", "date"], latest_first).select(
        *TICKS.columns, "path"
    )


def find_tick_errors(chunks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return (path, member, reason) for corrupt archives and ticks with an out-of-range time of day."""
    archive_errors = chunks.filter(F.isnull("content")).select(
        "path", "member", F.lit("corrupt_archive").alias("reason")
    )
    timestamp_errors = ticks.filter(F.isnull("ts")).select(
        "path", F.concat_ws(" ", "symbol", "seq"), F.lit("bad_time")
    )
    return archive_errors.union(timestamp_errors)


def _iter_chunks(_: str, stream: BinaryIO) -> Iterator[dict]:
    chunk_numbers = count()
    header_size = struct.calcsize(BLOCK_HEADER_FORMAT)
    while len(header := stream.read(header_size)) == header_size:
        code, remaining = struct.unpack(BLOCK_HEADER_FORMAT, header)
        while remaining > 0 and (
            content := stream.read(min(remaining, CHUNK_RECORDS) * TICK_RECORD.itemsize)
        ):
            yield {
                "number": next(chunk_numbers),
                "code": code.decode("latin-1"),
                "content": content,
            }
            remaining -= CHUNK_RECORDS
