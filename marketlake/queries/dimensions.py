"""Queries for the dimension tables: classes, names, sectors, members, holidays and corporate actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import actions, bars, membership
from marketlake.plans import dimensions
from marketlake.queries.inputs import Inputs
from marketlake.schemas import (
    ARCHIVES,
    CORPORATE_ACTIONS,
    DAILY_BARS,
    HOLIDAYS,
    MEMBER_LISTING,
    SECTOR_LISTING,
    SECTOR_MEMBERS,
    SECTORS,
    SYMBOL_CLASSES,
    SYMBOL_LISTING,
    SYMBOL_NAMES,
)
from marketlake.sources import listings
from marketlake.sources.action_files import extract_action_files, decode_action_records


def symbol_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the class and price scale of every symbol that has daily bars."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    store.replace(SYMBOL_CLASSES, bars.symbol_classes(inputs.read(DAILY_BARS)))
    return store.read(SYMBOL_CLASSES)


def symbols_by_class(
    spark: SparkSession, folder: str, classes: tuple[str, ...] = ("stock", "etf")
) -> DataFrame:
    """Return the sorted symbols that have daily bars and belong to one of `classes`."""
    return bars.symbols_by_class(
        bars.symbol_classes(Inputs(spark, folder).read(DAILY_BARS)), classes
    )


def refresh_symbol_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the names of stocks, B shares, funds and indexes in the latest security list."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    dimensions.refresh_symbol_names(store, inputs.read(SYMBOL_LISTING))
    return store.read(SYMBOL_NAMES)


def refresh_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the sectors, with their types, levels and decoded names."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    dimensions.refresh_sectors(store, inputs.read(SECTOR_LISTING))
    return store.read(SECTORS)


def refresh_sector_members(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the distinct (symbol, sector) pairs in the latest member lists."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    dimensions.refresh_sector_members(
        store, inputs.read(SECTOR_LISTING), inputs.read(MEMBER_LISTING)
    )
    return store.read(SECTOR_MEMBERS)


def membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sector membership history from earlier snapshots, merge in the latest one, and return the result."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    sector_listing = inputs.read(SECTOR_LISTING)
    member_listing = inputs.read(MEMBER_LISTING)
    is_latest = F.col("pulled_on") == inputs.latest_date(MEMBER_LISTING)
    dimensions.extend_membership_history(
        store, sector_listing, member_listing.filter(~is_latest)
    )
    dimensions.extend_membership_history(
        store, sector_listing, member_listing.filter(is_latest)
    )
    return store.read(membership.MEMBERSHIP_HISTORY)


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the securities listed, delisted or renamed between consecutive snapshots of the security list."""
    listing = Inputs(spark, folder).read(SYMBOL_LISTING)
    return membership.listing_changes(
        listings.get_listed_names(listing), membership.get_snapshot_dates(listing)
    )


def security_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per known symbol, with its class, name, history coverage, sectors and industry."""
    inputs = Inputs(spark, folder)
    names = listings.symbol_names(inputs.read(SYMBOL_LISTING))
    sectors = listings.get_sectors(inputs.read(SECTOR_LISTING))
    return membership.security_master(
        inputs.daily_bars(), names, sectors, inputs.sector_members()
    )


def refresh_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored holidays with the lists in the landed archives, and return the table."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(HOLIDAYS)
    dimensions.refresh_holidays(store, inputs.read(ARCHIVES))
    return store.read(HOLIDAYS)


def refresh_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Decrypt the landed action files, load them into the corporate actions table, and return it."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    dimensions.refresh_actions(store, inputs.read(ARCHIVES), inputs.cipher_table())
    return store.read(CORPORATE_ACTIONS)


def action_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that differ between the stored and landed versions of the corporate actions."""
    inputs = Inputs(spark, folder)
    landed_actions = decode_action_records(
        extract_action_files(inputs.read(ARCHIVES)), inputs.cipher_table()
    )
    return actions.action_revisions(inputs.read(CORPORATE_ACTIONS), landed_actions)


def label_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all corporate actions, numbered in order, with their labels and the names of their four value fields."""
    return actions.label_actions(Inputs(spark, folder).read(CORPORATE_ACTIONS))
