"""Helpers for vendor date and wall-clock time formats. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import any_of, as_column

EXCHANGE_OFFSET = "+08:00"
EXCHANGE_OFFSET_MINUTES = 8 * 60

# The two daily trading sessions, 09:30-11:30 and 13:00-15:00, in minutes since midnight.
MORNING = range(570, 690)
AFTERNOON = range(780, 900)

# A packed date is (year - 2004) * 2048 + MMDD.
PACKED_FIRST_YEAR = 2004
PACKED_YEAR_STEP = 2048

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_PLAIN_TIME = rf"\A{_DATE} {_HOUR_MINUTE}\z"
_OFFSET_TIME = rf"\A({_DATE}[Tt ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?)(?:[Zz]|[+-]{_HOUR_MINUTE})\z"


def parse_integer_date(col: Column | str, first_year: int = 1) -> Column:
    """Parse a YYYYMMDD integer as a date, or null if invalid. Excess days roll over, so 31 June becomes 1 July."""
    year, month_day = _truncated_divmod(as_column(col), 10_000)
    return _make_lenient_date(year, month_day, first_year)


def parse_short_date(col: Column | str) -> Column:
    """Parse YYMMDD as a date, or null if invalid. YY up to 80 is 20YY, otherwise 19YY; excess days roll over."""
    year, month_day = _truncated_divmod(as_column(col).try_cast("int"), 10_000)
    return _make_lenient_date(
        year + F.when(year <= 80, 2000).otherwise(1900), month_day
    )


def parse_strict_date(col: Column | str) -> Column:
    """Parse an eight-digit YYYYMMDD string, returning null if it is not a valid calendar date."""
    iso_date = F.regexp_replace(col, r"\A(....)(..)", "$1-$2-")
    return F.when(
        as_column(col).rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date")
    )


def decode_packed_timestamp(packed_date: Column | str, minutes: Column | str) -> Column:
    """Decode a packed date and minutes since midnight to a timestamp, or null. Excess days and minutes roll over."""
    year_offset, month_day = _truncated_divmod(as_column(packed_date), PACKED_YEAR_STEP)
    return timestamp_at_minute(
        _make_lenient_date(year_offset + PACKED_FIRST_YEAR, month_day), minutes
    )


def date_to_integer(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def encode_packed_date(date_col: Column | str) -> Column:
    """Encode a date in the packed format used by minute files."""
    return (
        (F.year(date_col) - PACKED_FIRST_YEAR) * PACKED_YEAR_STEP
        + F.month(date_col) * 100
        + F.day(date_col)
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build a sorted array literal of dates."""
    return F.lit([day.isoformat() for day in sorted(dates)]).cast("array<date>")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive. Unlike `sequence`, return null if `start` is after `end`."""
    return F.when(start <= end, F.sequence(start, end))


def wall_clock_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_exchange_time(instant: Column | str) -> Column:
    """Convert an instant to exchange local time."""
    epoch = datetime(1970, 1, 1) + timedelta(minutes=EXCHANGE_OFFSET_MINUTES)
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), wall_clock_literal(epoch)
    )


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def timestamp_at_minute(date_col: Column | str, minutes: Column | str) -> Column:
    """Build a timestamp from a date and minutes since midnight."""
    return F.timestamp_add("MINUTE", minutes, as_column(date_col).cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return microseconds between timestamps up to 100 days apart, avoiding `timestamp_diff`'s time zone conversion."""
    return ((as_column(end) - as_column(start)) * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00."""
    date_col = as_column(timestamp).cast("date")
    return F.unix_date(date_col) * 86_400_000_000 + micros_between(
        date_col.cast("timestamp_ntz"), timestamp
    )


def in_session(minute: Column | str) -> Column:
    """Check whether a minute of the day starts within a trading session."""
    minute = as_column(minute)
    return any_of(
        minute.between(session[0], session[-1]) for session in (MORNING, AFTERNOON)
    )


def session_minutes() -> Column:
    """Return a sorted constant array of the minutes of the day that start within a trading session."""
    return F.concat(
        *(
            F.sequence(F.lit(session[0]), F.lit(session[-1]))
            for session in (MORNING, AFTERNOON)
        )
    )


def floor_time(timestamp: Column | str, minutes: int = 1) -> Column:
    """Floor a timestamp to a multiple of `minutes`. Unlike `date_trunc`, this involves no time zone conversion."""
    return F.window(timestamp, f"{minutes} minutes")["start"]


def parse_wall_clock(text: Column | str) -> Column:
    """Parse `YYYY-MM-DD HH:MM` or RFC 3339 with any offset into exchange local time. Other formats yield null."""
    text = as_column(text)
    local_time = F.upper(F.regexp_extract(text, _OFFSET_TIME, 1)).try_cast(
        "timestamp_ntz"
    )
    # An offset such as -05:30 parses as -530. A string ending in Z parses as null and defaults to 0.
    offset = F.coalesce(
        F.translate(F.substring(text, -6, 6), ":", "").try_cast("int"), F.lit(0)
    )
    hours, minutes = _truncated_divmod(offset, 100)
    exchange_time = F.timestamp_add(
        "MINUTE", EXCHANGE_OFFSET_MINUTES - (hours * 60 + minutes), local_time
    )
    return F.when(text.rlike(_PLAIN_TIME), text.try_cast("timestamp_ntz")).otherwise(
        exchange_time
    )


def format_wall_clock(timestamp: Column | str) -> Column:
    """Format exchange local time as an RFC 3339 string, including fractional seconds only if nonzero."""
    return F.concat(
        F.translate(as_column(timestamp).cast("string"), " ", "T"),
        F.lit(EXCHANGE_OFFSET),
    )


def _truncated_divmod(dividend: Column, divisor: int) -> tuple[Column, Column]:
    """Return the quotient and remainder, both with the sign of `dividend`."""
    return (dividend / divisor).cast("int"), (dividend % divisor).cast("int")


def _make_lenient_date(year: Column, month_day: Column, first_year: int = 1) -> Column:
    month, day = _truncated_divmod(month_day, 100)
    is_in_range = (
        year.between(first_year, 9999) & month.between(1, 12) & day.between(1, 31)
    )
    return F.when(is_in_range, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))
