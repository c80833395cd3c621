"""Queries that read, audit and write files."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import exports
from marketlake.plans.faults import reporting_faults
from marketlake.queries.inputs import Inputs
from marketlake.runtime import checkpoint, create_scratch_folder
from marketlake.schemas import ARCHIVES, BAR_FILES, MINUTE_BARS, TICK_ARCHIVES, TICKS
from marketlake.sources import snapshots
from marketlake.sources.bar_files import audit_bar_files
from marketlake.sources.csv_files import read_csv, write_csv


def bar_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the history files before a load: which are eligible, which are corrupt, and what dates they cover."""
    return audit_bar_files(Inputs(spark, folder).read(BAR_FILES))


def pair_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshots in the daily archives, with their sizes and whether both archive members are present."""
    return snapshots.build_snapshot_inventory(
        snapshots.read_snapshots(Inputs(spark, folder).read(ARCHIVES))
    )


def snapshot_bars(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return the first traded quote per symbol and date across all archives.

    Corrupt input is reported, or raises an error if `strict` is set.
    """
    inputs = Inputs(spark, folder)
    snapshots_df = checkpoint(snapshots.read_snapshots(inputs.read(ARCHIVES)))
    with reporting_faults(
        inputs.new_store(),
        "snapshot_bars",
        snapshots.find_snapshot_errors(snapshots_df),
        strict,
    ):
        return snapshots.get_first_delivered_bars(snapshots_df).drop("landed_at")


def unpack_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every archive into a table, and list its members with their sizes and checksums."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    exports.unpack_archives(store, inputs.read(ARCHIVES))
    members = store.read(exports.ARCHIVE_MEMBERS)
    return members.filter("sha256 IS NOT NULL OR status = 'corrupt'").drop(
        "piece", "content"
    )


def merge_snapshots_to_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each symbol's day file with its newer snapshot bars appended, and list the files."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    output_folder = create_scratch_folder(spark, "day-files")
    return exports.merge_snapshots_to_day_files(
        store, inputs.read(BAR_FILES), inputs.read(ARCHIVES), output_folder
    )


def convert_tick_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the daily tick archives to one tick history and one minute file per symbol, and summarize each."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    output_folder = create_scratch_folder(spark, "tick-files")
    return exports.extend_tick_history(store, inputs.read(TICK_ARCHIVES), output_folder)


def convert_landed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed ticks as tick files and one-minute files per symbol, and list the minute files."""
    return exports.convert_ticks(
        Inputs(spark, folder).read(TICKS), create_scratch_folder(spark, "tick-files")
    )


def convert_zipped_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the zipped daily tick archives, write them as `convert_landed_ticks` does, and list the minute files."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    output_folder = create_scratch_folder(spark, "tick-files")
    return exports.convert_zipped_ticks(
        store, inputs.read(TICK_ARCHIVES), output_folder
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the deduplicated minute bars as CSV and read them back, keeping timestamps as the exported strings."""
    backup_path = f"{create_scratch_folder(spark, 'backup')}/{MINUTE_BARS.name}"
    write_csv(Inputs(spark, folder).minute_bars(), backup_path)
    return read_csv(spark, backup_path, MINUTE_BARS, keep_text=["datetime"])
