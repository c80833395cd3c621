"""Parsers for the corporate actions and holiday lists in action archives.

An action file is a 4-byte record count followed by encrypted 29-byte records. A holiday list is a text file in a nested
zip, with one line per year such as `Y7=2010,0101,0501,`.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.binary import (
    decipher_records,
    read_uint32,
    build_record_dtype,
    zip_members,
)
from marketlake.functions.symbols import resolve_code
from marketlake.functions.times import parse_integer_date, parse_strict_date
from marketlake.operators.ranking import with_row_number
from marketlake.schemas import CORPORATE_ACTIONS
from marketlake.sources.archives import is_action_archive, unzip
from marketlake.sources.files import split_records

ACTION_MEMBER = "gbbq"
ENCRYPTED_BLOCKS = 3
ACTION_RECORD = build_record_dtype(
    29,
    code=(1, "S7"),
    day=(8, "u4"),
    category=(12, "u1"),
    c1=(13, "f4"),
    c2=(17, "f4"),
    c3=(21, "f4"),
    c4=(25, "f4"),
)

_COUNT_BYTES = 4

INNER_ARCHIVE = "zhb.zip"
HOLIDAY_LIST_MEMBER = "needini.dat"

_YEAR_LINE_PATTERN = r"(?s)\A\s*Y[^=]*=(.*)"


def extract_action_files(archives: DataFrame) -> DataFrame:
    """Return one row per action archive: its path, the action file's `content`, and a `fault` code if it is invalid."""
    error_reason = (
        F.when(F.isnull("member"), "missing_member")
        .when(F.isnull("content"), "corrupt_archive")
        .when(F.length("content") < _COUNT_BYTES, "bad_length")
    )
    return (
        archives.filter(is_action_archive())
        .select("path", F.inline_outer(zip_members("content", ACTION_MEMBER)))
        .withColumn("fault", error_reason)
    )


def find_action_file_faults(files: DataFrame) -> DataFrame:
    """Return the invalid action archives as (path, member, reason)."""
    member = F.coalesce("member", F.lit(ACTION_MEMBER))
    return files.filter(F.isnotnull("fault")).select(
        "path", member.alias("member"), F.col("fault").alias("reason")
    )


def decode_action_records(files: DataFrame, cipher_table: bytes) -> DataFrame:
    """Decrypt the records and return those with a known market and a valid date, with their path and position.

    Each file is read up to its declared record count or its last complete record, whichever comes first.
    """
    body_length = F.least(
        read_uint32("content", 0) * ACTION_RECORD.itemsize, F.length("content")
    ).cast("int")
    body = F.when(
        F.isnull("fault"), F.substring("content", _COUNT_BYTES + 1, body_length)
    )
    decrypted = decipher_records(
        "content", cipher_table, ACTION_RECORD.itemsize, ENCRYPTED_BLOCKS
    )
    return (
        split_records(
            files.select("path", body.alias("content")), ACTION_RECORD, decrypted
        )
        .withColumns(
            {
                "symbol": resolve_code(F.substring_index("code", "\0", 1)),
                "date": parse_integer_date("day"),
            }
        )
        .dropna(subset=["symbol", "date"])
        .drop("code", "day")
    )


def read_corporate_actions(files: DataFrame, cipher_table: bytes) -> DataFrame:
    """Combine the action files into one snapshot, with a zero-based `seq` ordered by path, then position."""
    records = with_row_number(
        decode_action_records(files, cipher_table), ["path", "position"], "number"
    )
    return records.withColumn("seq", F.col("number") - 1).select(
        CORPORATE_ACTIONS.columns
    )


def extract_holiday_lists(archives: DataFrame) -> DataFrame:
    """Return the readable holiday lists as (path, content)."""
    holiday_files = unzip(
        archives.filter(is_action_archive()),
        re.escape(HOLIDAY_LIST_MEMBER),
        inside=INNER_ARCHIVE,
    )
    return holiday_files.filter(F.isnotnull("content")).drop("member")


def read_holidays(holiday_files: DataFrame) -> DataFrame:
    """Parse the holiday lists into one row per valid date entry. Dates are not deduplicated."""
    # Latin-1 can decode any byte, so unrelated text in the file cannot fail the job.
    lines = F.split(F.decode("content", "ISO-8859-1"), "\n")
    raw_entries = F.split(F.regexp_extract("line", _YEAR_LINE_PATTERN, 1), ",")
    entries = F.array_remove(
        F.transform(
            raw_entries, lambda entry: F.regexp_replace(entry, r"\A\s+|\s+\z", "")
        ),
        "",
    )
    return (
        holiday_files.select(F.explode(lines).alias("line"))
        .select(entries.alias("entries"))
        .select(
            F.get("entries", 0).alias("year"),
            F.posexplode("entries").alias("position", "month_day"),
        )
        .filter((F.col("position") > 0) & (F.length("year") == 4))
        .select(parse_strict_date(F.concat("year", "month_day")).alias("date"))
        .dropna()
    )
