"""Per-symbol history files with 32-byte records: `<symbol>.day` for daily bars and `<symbol>.01` for one-minute bars."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.binary import pack_records, read_uint32, build_record_dtype
from marketlake.functions.columns import lookup, round_to_integer
from marketlake.functions.symbols import price_scale
from marketlake.functions.times import (
    date_to_integer,
    parse_integer_date,
    minute_of_day,
    encode_packed_date,
    decode_packed_timestamp,
)
from marketlake.operators.ranking import top_n_per_group
from marketlake.runtime import spread
from marketlake.schemas import DAILY_BARS, MINUTE_BARS, PRICE_COLUMNS
from marketlake.sources.archives import read_zip_files
from marketlake.sources.files import load_files, file_name, split_records, with_location
from marketlake.sources.trees import file_size, is_file_listing, read_range

BarKind = Literal["day", "minute"]

# Day and minute files share this layout. In day files, `time` is YYYYMMDD. In minute files, its low 16 bits are a
# packed date, its high 16 bits are the minutes since midnight, and `flag` is unused.
BAR_RECORD = build_record_dtype(
    32,
    time=(0, "u4"),
    open=(4, "u4"),
    high=(8, "u4"),
    low=(12, "u4"),
    close=(16, "u4"),
    amount=(20, "f4"),
    volume=(24, "u4"),
    flag=(28, "u4"),
)
# Day records with this flag store volume in shares. Others store lots, with the odd-lot shares in the flag's low byte.
PLAIN_VOLUME = 0x10000
LOT_SIZE = 100
FIRST_YEAR = 1900

_BAR_FILE_PATTERN = r"\A(?:sh|sz|bj)[0-9]+\.(day|01)\z"
_KIND_BY_EXTENSION = {"day": "day", "01": "minute"}
_UINT16_MODULUS = 2**16
_UINT32_MODULUS = 2**32


def load_history_files(
    spark: SparkSession, source: DataFrame | str, name_pattern: str
) -> DataFrame:
    """Load history files from a DataFrame, a directory tree, or the vendor's zip archive of that tree."""
    is_zip = isinstance(source, str) and source.lower().endswith(".zip")
    return (
        read_zip_files(spark, source, name_pattern)
        if is_zip
        else load_files(spark, source, name_pattern)
    )


def scan_bar_files(files: DataFrame) -> DataFrame:
    """Add each file's `symbol`, `kind` and `status` (ignored, unreadable, empty, bad_length or ok).

    Content is set to null unless the status is ok or empty. Files from a listing are not opened.
    """
    length = file_size(files)
    status = (
        F.when(F.isnull("kind"), "ignored")
        .when(length.isNull(), "unreadable")
        .when(length == 0, "empty")
        .when(length % BAR_RECORD.itemsize != 0, "bad_length")
        .otherwise("ok")
    )
    symbol = F.when(F.isnotnull("kind"), F.substring_index(file_name(), ".", 1))
    classified = files.withColumn(
        "kind",
        lookup(F.regexp_extract(file_name(), _BAR_FILE_PATTERN, 1), _KIND_BY_EXTENSION),
    )
    payload_column = "listed_size" if is_file_listing(files) else "content"
    scanned = classified.select(
        "path", symbol.alias("symbol"), "kind", status.alias("status"), payload_column
    )
    return scanned.withColumn(
        payload_column,
        F.when(F.col("status").isin("ok", "empty"), F.col(payload_column)),
    )


def find_bar_file_faults(files: DataFrame, kind: BarKind) -> DataFrame:
    """Return (path, member, reason) for bar files of the given kind that cannot be loaded."""
    invalid_files = scan_bar_files(files).filter(
        (F.col("kind") == kind) & F.col("status").isin("unreadable", "bad_length")
    )
    return invalid_files.select(
        "path", F.lit("").alias("member"), F.col("status").alias("reason")
    )


def read_daily_bars(files: DataFrame) -> DataFrame:
    """Read bars from valid day files, dropping records with invalid dates. Duplicates are kept."""
    volume, flag = F.col("volume"), F.col("flag")
    shares = F.when(flag == PLAIN_VOLUME, volume).otherwise(
        volume * LOT_SIZE + flag.bitwiseAND(0xFF)
    )
    bars = _decode_scaled_records(files, "day").withColumns(
        {"date": _record_date(), "volume": shares}
    )
    return bars.filter(F.isnotnull("date")).select(DAILY_BARS.columns)


def read_minute_bars(files: DataFrame) -> DataFrame:
    """Read bars from valid minute files, dropping records with invalid dates. Duplicates are kept."""
    bars = _decode_scaled_records(files, "minute").withColumn(
        "datetime", _record_time()
    )
    return bars.filter(F.isnotnull("datetime")).select(MINUTE_BARS.columns)


def audit_bar_files(files: DataFrame) -> DataFrame:
    """Report each file's status and, for valid files, the record count, invalid date count and date range."""
    return (
        split_records(scan_bar_files(files), BAR_RECORD)
        .withColumn(
            "date",
            F.when(F.col("kind") == "day", _record_date()).otherwise(
                F.to_date(_record_time())
            ),
        )
        .groupBy("path", "symbol", "kind", "status")
        .agg(
            F.count("position").alias("records"),
            (F.count("position") - F.count("date")).alias("bad_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def extend_day_files(files: DataFrame, bars: DataFrame) -> DataFrame:
    """Append bars dated after each day file's last record, returning (symbol, path, records, appended, content).

    Each symbol's base is its valid day file directly under an `lday` directory, or an empty file if it has none. Existing
    bytes are never modified. `bars` must be unique by symbol and date, so the date range bounds each file's size.

    Only bars and file names are shuffled. Each existing file is read by the task that receives its symbol's bars.
    """
    valid_files = scan_bar_files(files).filter(
        (F.col("kind") == "day") & F.col("status").isin("ok", "empty")
    )
    base_files = top_n_per_group(
        with_location(valid_files.filter(F.col("path").rlike(r"(\A|/)lday/[^/]*\z"))),
        ["symbol"],
        ["path"],
    )
    last_time = F.when(
        F.col("status") == "ok", read_uint32("content", -BAR_RECORD.itemsize)
    ).otherwise(-1)
    new_records = F.filter(
        "offered", lambda record: record["time"] > F.col("last_time")
    )

    def count_records(column: str) -> Column:
        return (F.length(column) / BAR_RECORD.itemsize).cast("bigint")

    return (
        spread(base_files.join(_encode_day_records(bars), "symbol", "full"), "symbol")
        .withColumn("content", read_range("location", F.lit(0), "listed_size"))
        .withColumn("last_time", last_time)
        .withColumn("added", pack_records(new_records, BAR_RECORD))
        .withColumn("content", F.coalesce(F.concat("content", "added"), "added"))
        .select(
            "symbol",
            F.format_string("%.2s/lday/%s.day", "symbol", "symbol").alias("path"),
            count_records("content").alias("records"),
            count_records("added").alias("appended"),
            "content",
        )
    )


def with_fits_flag(bars: DataFrame, kind: BarKind) -> DataFrame:
    """Add `fits`, true if the bar is within the format's limits: uint32 values and, for minute files, dates up to 2035."""
    volume = (
        F.col("volume") if kind == "minute" else F.floor(F.col("volume") / LOT_SIZE)
    )
    encoded_values = [
        volume,
        *(round_to_integer(f"{price} * scale") for price in PRICE_COLUMNS),
    ]
    in_range = (F.least(*encoded_values) >= 0) & (
        F.greatest(*encoded_values) < _UINT32_MODULUS
    )
    if kind == "minute":
        in_range &= encode_packed_date(F.to_date("datetime")).between(
            0, _UINT16_MODULUS - 1
        )
    return (
        bars.withColumn("scale", price_scale())
        .withColumn("fits", in_range)
        .drop("scale")
    )


def encode_minute_files(bars: DataFrame, by_month: bool = True) -> DataFrame:
    """Encode finalized, in-range minute bars as files, returning each file's path, content and summary statistics.

    Produces one file per symbol and month, or one per symbol if `by_month` is false. Nulls are written as 0.
    Each file's size is bounded by the number of minutes it covers.
    """
    packed_time = (
        encode_packed_date(F.to_date("datetime"))
        + minute_of_day("datetime") * _UINT16_MODULUS
    )
    group_keys = ["symbol", "month"] if by_month else ["symbol"]
    folder = (
        F.format_string("%04d%02d/", F.year("month"), F.month("month"))
        if by_month
        else F.lit("")
    )
    path = F.concat(folder, F.url_encode("symbol"), F.lit(".01"))
    return (
        _to_price_units(bars.fillna({"amount": 0.0, "volume": 0}))
        .withColumns(
            {
                "time": packed_time,
                "flag": F.lit(0),
                "month": F.trunc(F.to_date("datetime"), "month"),
            }
        )
        # Each task sends all its files to Python at once, so these partitions must not be coalesced.
        .transform(spread, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.min("datetime").alias("first_minute"),
            F.max("datetime").alias("last_minute"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("records"),
            F.sort_array(F.collect_list(F.struct("datetime", *BAR_RECORD.names))).alias(
                "content"
            ),
        )
        .withColumns({"content": pack_records("content", BAR_RECORD), "path": path})
    )


def _decode_scaled_records(files: DataFrame, kind: BarKind) -> DataFrame:
    valid_files = scan_bar_files(files).filter(
        (F.col("kind") == kind) & (F.col("status") == "ok")
    )
    records = split_records(
        valid_files.withColumn("scale", price_scale()).drop("kind", "status"),
        BAR_RECORD,
    )
    return records.withColumns(
        {price: F.try_divide(price, "scale") for price in PRICE_COLUMNS}
    )


def _encode_day_records(bars: DataFrame) -> DataFrame:
    """Collect each symbol's bars into `offered`, an array of day records sorted by date."""
    volume = F.col("volume")
    fields = {
        "time": date_to_integer("date"),
        "volume": F.when(volume < _UINT32_MODULUS, volume).otherwise(
            F.floor(volume / LOT_SIZE)
        ),
        "flag": F.when(volume < _UINT32_MODULUS, PLAIN_VOLUME).otherwise(
            volume % LOT_SIZE
        ),
    }
    records = _to_price_units(bars).withColumns(fields)
    return records.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*BAR_RECORD.names))).alias("offered")
    )


def _to_price_units(bars: DataFrame) -> DataFrame:
    scaled_prices = {
        price: round_to_integer(f"{price} * scale") for price in PRICE_COLUMNS
    }
    return bars.withColumn("scale", price_scale()).withColumns(scaled_prices)


def _record_date() -> Column:
    return parse_integer_date("time", FIRST_YEAR)


def _record_time() -> Column:
    return decode_packed_timestamp(
        F.col("time") % _UINT16_MODULUS, F.shiftright("time", 16)
    )
