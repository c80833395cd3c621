"""End-of-day snapshots, each stored as two members of a day archive and named by exchange and date.

The index `sh250919.cod` maps codes to slots, and `sh250919.md1` holds one quote per slot. Both members are in the
same archive, so the task that reads the archive can pair and join them without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.binary import build_record_dtype, zip_records
from marketlake.functions.columns import round_to_integer
from marketlake.functions.symbols import price_scale
from marketlake.functions.times import parse_short_date
from marketlake.operators.ranking import top_n_per_group
from marketlake.schemas import DAILY_BARS, PRICE_COLUMNS
from marketlake.sources.archives import filter_day_archives

INDEX_ENTRY = build_record_dtype(150, code=(0, "S6"), slot=(32, "u2"))
QUOTE_BLOCK = build_record_dtype(
    512,
    open=(12, "f8"),
    high=(20, "f8"),
    low=(28, "f8"),
    close=(36, "f8"),
    volume=(56, "u4"),
    amount=(72, "f8"),
)

_MEMBER_NAME_PATTERN = r"(sh|sz|bj)[0-9]{6}\.(cod|md1)"
_PADDED_DIGITS_PATTERN = r"\A([0-9]+)[\x00 ]*\z"
_SNAPSHOT_KEY_COLUMNS = ("path", "landed_at", "snapshot", "date")


def read_snapshots(archives: DataFrame) -> DataFrame:
    """Read day archives into one row per archive and `snapshot` name, with its index `entries` and quote `blocks`.

    `status` is paired for a usable snapshot, and otherwise no_index, bad_length or no_quotes. A corrupt archive
    yields one row with an empty name and the status corrupt_archive. The other functions in this module take this
    result as input, so checkpoint it to avoid rereading the archives.
    """

    def pair_members(name: Column) -> Column:
        index, quotes = (
            F.try_element_at("members", F.concat(name, F.lit(suffix)))
            for suffix in (".cod", ".md1")
        )
        return F.struct(
            name.alias("snapshot"), index.alias("index"), quotes.alias("quotes")
        )

    members = zip_records(
        "content",
        _MEMBER_NAME_PATTERN,
        entries=(".cod", INDEX_ENTRY),
        blocks=(".md1", QUOTE_BLOCK),
    )
    snapshot_names = F.array_distinct(
        F.transform(
            F.map_keys("members"), lambda member: F.substring_index(member, ".", 1)
        )
    )
    is_corrupt = F.col("snapshot") == ""
    decoded_columns = {
        "date": parse_short_date(F.substring("snapshot", 3, 6)),
        "status": F.when(is_corrupt, "corrupt_archive")
        .when(F.isnull("index"), "no_index")
        .when(F.col("index.size") % INDEX_ENTRY.itemsize != 0, "bad_length")
        .when(F.isnull("quotes"), "no_quotes")
        .otherwise("paired"),
        "entries": F.coalesce("index.entries", F.array()),
        "blocks": F.coalesce("quotes.blocks", F.array()),
    }
    return (
        filter_day_archives(archives)
        .withColumn("members", F.map_from_entries(members))
        .select(
            "path", "landed_at", F.inline(F.transform(snapshot_names, pair_members))
        )
        .withColumns(decoded_columns)
        .filter(F.isnotnull("date") | is_corrupt)
        .drop("index", "quotes")
    )


def find_snapshot_errors(snapshots: DataFrame) -> DataFrame:
    """Return (path, member, reason) for corrupt archives and index members with an invalid length."""
    status = F.col("status")
    member = F.when(
        status == "bad_length", F.concat("snapshot", F.lit(".cod"))
    ).otherwise("")
    invalid_snapshots = snapshots.filter(status.isin("corrupt_archive", "bad_length"))
    return invalid_snapshots.select(
        "path", member.alias("member"), status.alias("reason")
    )


def build_snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """List snapshots in readable archives with their status and entry and block counts (0 for a missing member)."""
    counts = (F.size(name).cast("bigint").alias(name) for name in ("entries", "blocks"))
    readable_snapshots = snapshots.filter(F.col("status") != "corrupt_archive")
    return readable_snapshots.select("path", "snapshot", "date", *counts, "status")


def extract_traded_quotes(snapshots: DataFrame) -> DataFrame:
    """Return the quote for each index entry with a numeric code and a valid slot, excluding quotes with no trades.

    `position` is the entry's ordinal in its index. Prices are rounded to the symbol's price unit.
    """

    def lookup_quote(entry: Column) -> Column:
        return F.struct(
            entry["code"].alias("code"),
            F.get("blocks", entry["slot"].cast("int")).alias("block"),
        )

    numeric_code = F.regexp_extract("quote.code", _PADDED_DIGITS_PATTERN, 1)
    scale = F.col("scale")
    return (
        snapshots.filter(F.col("status") == "paired")
        .select(
            *_SNAPSHOT_KEY_COLUMNS,
            F.posexplode(F.transform("entries", lookup_quote)).alias(
                "position", "quote"
            ),
        )
        .select(
            *_SNAPSHOT_KEY_COLUMNS,
            "position",
            numeric_code.alias("code"),
            "quote.block.*",
        )
        .filter((F.col("code") != "") & (F.col("open") > 0) & (F.col("close") > 0))
        .filter((F.col("volume") != 0) | (F.col("amount") != 0))
        .withColumn("symbol", F.concat(F.substring("snapshot", 1, 2), "code"))
        .withColumn("scale", price_scale())
        .withColumns(
            {
                price: round_to_integer(f"{price} * scale") / scale
                for price in PRICE_COLUMNS
            }
        )
    )


def get_first_delivered_bars(snapshots: DataFrame) -> DataFrame:
    """Return the earliest delivered bar for each symbol and date, with its archive's `path` and `landed_at`."""
    return _deduplicate_bars(snapshots, F.asc("landed_at"), F.asc("path"))


def get_last_delivered_bars(snapshots: DataFrame) -> DataFrame:
    """Return the latest delivered bar for each symbol and date, with its archive's `path` and `landed_at`."""
    return _deduplicate_bars(snapshots, F.desc("landed_at"), F.desc("path"))


def _deduplicate_bars(snapshots: DataFrame, *archive_order: Column) -> DataFrame:
    deduplicated = top_n_per_group(
        extract_traded_quotes(snapshots),
        ["symbol", "date"],
        [*archive_order, "snapshot", "position"],
    )
    return deduplicated.select(*DAILY_BARS.columns, "path", "landed_at")
