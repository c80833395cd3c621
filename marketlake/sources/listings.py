"""Parse landing zone listings of securities, sectors and sector members. Each pull is a full extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.binary import decode_gbk_name
from marketlake.functions.columns import lookup
from marketlake.functions.symbols import in_classes, market_symbol, symbol_class
from marketlake.operators.ranking import top_n_per_group

# Sector type and level by `type_id`. Other IDs are not sectors.
SECTOR_TYPES = {
    3: "concept",
    4: "style",
    5: "region",
    7: "industry",
    8: "industry",
    9: "industry",
}
SECTOR_LEVELS = {3: 1, 4: 1, 5: 1, 7: 1, 8: 2, 9: 3}
NAMED_ASSET_CLASSES = ("stock", "bstock", "etf", "index")


def get_latest_pull(listing: DataFrame) -> DataFrame:
    """Filter a listing to its latest pull. The date is collected first so the filter can be pushed down to the scan."""
    (latest_date,) = listing.agg(F.max("pulled_on")).first()
    return listing.filter(F.col("pulled_on") == latest_date)


def get_listed_names(symbol_listing: DataFrame) -> DataFrame:
    """Return (symbol, name, class, pulled_on) for each stock, B share, fund or index row in the listing."""
    return (
        symbol_listing.withColumn("symbol", market_symbol())
        .filter(in_classes(NAMED_ASSET_CLASSES))
        .select(
            "symbol",
            decode_gbk_name("name").alias("name"),
            symbol_class().alias("class"),
            "pulled_on",
        )
    )


def symbol_names(symbol_listing: DataFrame) -> DataFrame:
    """Return the symbol names in the latest pull. Rows are not deduplicated, so a symbol can appear more than once."""
    return get_listed_names(get_latest_pull(symbol_listing)).drop("pulled_on")


def get_sectors(sector_listing: DataFrame) -> DataFrame:
    """Return one row per sector, keeping the row with the lowest `type_id` and breaking ties by arrival order."""
    return top_n_per_group(
        _parse_sector_listing(sector_listing), ["block_code"], ["type_id", "ordinal"]
    ).select(
        lookup("type_id", SECTOR_TYPES).alias("block_type"),
        decode_gbk_name("name").alias("block_name"),
        F.col("block_code").alias("block_symbol"),
        "block_code",
        F.lit("").alias("parent_code"),
        lookup("type_id", SECTOR_LEVELS).cast("bigint").alias("block_level"),
    )


def get_sector_members_by_pull(
    sector_listing: DataFrame, member_listing: DataFrame
) -> DataFrame:
    """Return distinct (stock_symbol, block_code, pulled_on) rows across all pulls, for members in a known market."""
    sector_codes = (
        _parse_sector_listing(sector_listing)
        .select(F.col("code").alias("sector_code"), "block_code")
        .distinct()
    )
    members = member_listing.withColumn("stock_symbol", market_symbol()).filter(
        F.isnotnull("stock_symbol")
    )
    return (
        members.join(sector_codes, "sector_code")
        .select("stock_symbol", "block_code", "pulled_on")
        .distinct()
    )


def sector_members(sector_listing: DataFrame, member_listing: DataFrame) -> DataFrame:
    """Return distinct (stock_symbol, block_code) pairs from the latest pull."""
    return get_sector_members_by_pull(
        sector_listing, get_latest_pull(member_listing)
    ).drop("pulled_on")


def _parse_sector_listing(sector_listing: DataFrame) -> DataFrame:
    sectors = sector_listing.filter(F.col("type_id").isin(list(SECTOR_TYPES)))
    return sectors.withColumn("block_code", market_symbol(default_market="sh"))
