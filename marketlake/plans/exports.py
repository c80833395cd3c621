"""File export jobs: vendor-format history for charting tools, tick files and unpacked archives."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from marketlake.folders import Folder
from marketlake.functions.columns import round_to_integer
from marketlake.functions.symbols import price_scale
from marketlake.operators.trades import (
    is_valid_tick,
    summarize_by_minute,
    summaries_to_bars,
    get_valid_trades,
)
from marketlake.plans.faults import reporting_faults
from marketlake.runtime import alongside, checkpoint
from marketlake.schemas import TICKS, Table
from marketlake.sources.archives import unpack_members
from marketlake.sources.bar_files import (
    encode_minute_files,
    extend_day_files,
    with_fits_flag,
)
from marketlake.sources.files import load_files, write_file_tree
from marketlake.sources.snapshots import (
    get_first_delivered_bars,
    read_snapshots,
    find_snapshot_errors,
)
from marketlake.sources.tick_archives import (
    read_ticks,
    read_tick_chunks,
    find_tick_errors,
)
from marketlake.store import Store

ARCHIVE_MEMBERS = Table(
    "archive_members",
    "path string, member string, piece int, status string, size bigint, sha256 string, content binary",
    key=("path", "member", "piece"),
)


def merge_snapshots_to_day_files(
    store: Store, files: DataFrame | str, archives: DataFrame, output_dir: str
) -> DataFrame:
    """Write `<market>/lday/<symbol>.day` under `output_dir`: each symbol's file in `files` plus its newer snapshot bars.

    To update a directory in place, pass it as both `files` and `output_dir`; the merge is then idempotent. A corrupt
    target file fails the job instead of being overwritten. Corrupt archives and quotes that the format cannot represent
    are recorded in the faults table. Returns one row per file, with its record counts and checksum.
    """
    snapshots = checkpoint(read_snapshots(archives))
    bars = checkpoint(with_fits_flag(get_first_delivered_bars(snapshots), "day"))
    overflow_faults = bars.filter(~F.col("fits")).select(
        "path", F.concat_ws(" ", "symbol", "date"), F.lit("unfit_quote")
    )
    with reporting_faults(
        store,
        "merge_snapshots_to_day_files",
        find_snapshot_errors(snapshots).union(overflow_faults),
    ):
        merged_files = extend_day_files(
            load_files(store.spark, files, "*.day"), bars.filter(F.col("fits"))
        )
        return write_file_tree(merged_files, output_dir, extend=True)


def convert_ticks(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Convert raw ticks for all symbols into per-symbol files under a new directory.

    `ticks/symbol=<symbol>/` holds every valid trade as time-ordered Parquet; high-volume symbols span several files.
    `minutes/<YYYYMM>/<symbol>.01` holds the one-minute bars in the vendor format. Bars that the format cannot represent
    go to `overflow/` as Parquet. Returns one row per symbol and month with the minute file's coverage and checksum,
    and the count (`unfit`) and volume (`unfit_volume`) of the overflow bars.
    """
    trades = checkpoint(get_valid_trades(ticks))
    with alongside(
        ticks.sparkSession,
        lambda: _build_tick_writer(trades).parquet(f"{output_dir}/ticks"),
    ):
        bars = checkpoint(
            with_fits_flag(summaries_to_bars(summarize_by_minute(trades)), "minute")
        )
        overflow_bars = bars.filter(~F.col("fits")).drop("fits")
        overflow_bars.write.parquet(f"{output_dir}/overflow")
        files = write_file_tree(
            encode_minute_files(bars.filter(F.col("fits"))), f"{output_dir}/minutes"
        )
    overflow_stats = overflow_bars.groupBy(
        "symbol", F.trunc(F.to_date("datetime"), "month").alias("month")
    )
    overflow_stats = overflow_stats.agg(
        F.count("*").alias("unfit"), F.sum("volume").alias("unfit_volume")
    )
    return files.join(overflow_stats, ["symbol", "month"], "full").fillna(
        0, ["volume", "records", "unfit", "unfit_volume"]
    )


def convert_zipped_ticks(
    store: Store, archives: DataFrame, output_dir: str
) -> DataFrame:
    """Run `convert_ticks` on daily tick archives, recording corrupt archives and out-of-range times as faults."""
    chunks = read_tick_chunks(archives)
    ticks = checkpoint(read_ticks(chunks))
    with reporting_faults(
        store, "convert_zipped_ticks", find_tick_errors(chunks, ticks)
    ):
        return convert_ticks(ticks.filter(F.col("ts").isNotNull()), output_dir)


def extend_tick_history(
    store: Store, archives: DataFrame, output_dir: str
) -> DataFrame:
    """Append daily tick archives to each symbol's full history in `output_dir`, and return per-symbol statistics.

    `ticks/symbol=<symbol>/` stores every tick losslessly, including zero values; ticks already stored are skipped.
    `minutes/<symbol>.01` holds the one-minute bars of the symbol's trades. It is append-only, so a day that arrives
    out of order fails the job. Corrupt archives, out-of-range times and bars that the format cannot represent are
    recorded in the faults table.
    """
    chunks = read_tick_chunks(archives)
    target = Folder(store.spark, output_dir)
    incoming_ticks = checkpoint(read_ticks(chunks))
    reader = store.spark.read.schema(TICKS.schema)
    job = "extend_tick_history"
    with reporting_faults(store, job, find_tick_errors(chunks, incoming_ticks)):
        new_ticks = incoming_ticks.filter(F.isnotnull("ts")).withColumn(
            "date", F.to_date("ts")
        )
        if target.exists("ticks"):
            stored_ticks = reader.parquet(f"{output_dir}/ticks").withColumn(
                "date", F.to_date("ts")
            )
            new_ticks = new_ticks.join(
                stored_ticks, ["seq", "symbol", "date"], "left_anti"
            )
        _build_tick_writer(new_ticks.select(TICKS.columns)).parquet(
            f"{output_dir}/ticks", mode="append"
        )

    ticks = reader.parquet(f"{output_dir}/ticks").withColumn("scale", price_scale())
    # Sum in integer price units so the amount is exact and the output bytes do not depend on summation order.
    scaled_amount = F.sum(
        round_to_integer("price * scale").cast("bigint").cast("decimal(10)")
        * F.col("volume")
    ).alias("units")
    minute_summaries = summarize_by_minute(ticks.filter(is_valid_tick()), scaled_amount)
    minute_summaries = minute_summaries.withColumn(
        "amount", F.col("units").cast("double") / price_scale()
    )
    bars = checkpoint(with_fits_flag(summaries_to_bars(minute_summaries), "minute"))
    overflow_bars = bars.filter(~F.col("fits"))
    faults = overflow_bars.select(
        F.concat("symbol", F.lit(".01")),
        F.col("datetime").cast("string"),
        F.lit("unfit_bar"),
    )
    with reporting_faults(store, job, faults.toDF("path", "member", "reason")):
        files = encode_minute_files(bars.filter(F.col("fits")), by_month=False)
        files = write_file_tree(files, f"{output_dir}/minutes", extend=True)

    time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return (
        ticks.groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.sum("volume").alias("tick_volume"),
            *time_bounds,
        )
        .join(
            files.select("symbol", F.col("records").alias("bars"), "sha256"),
            "symbol",
            "left",
        )
        .join(
            overflow_bars.groupBy("symbol").agg(F.count("*").alias("rejected_bars")),
            "symbol",
            "left",
        )
        .fillna(0, ["bars", "rejected_bars"])
        .select(
            "symbol",
            "ticks",
            "tick_volume",
            "first_ts",
            "last_ts",
            "bars",
            "rejected_bars",
            "sha256",
        )
    )


def unpack_archives(store: Store, archives: DataFrame) -> None:
    """Overwrite the `archive_members` table with every file in the archives. Corrupt archives do not fail the job."""
    store.replace(ARCHIVE_MEMBERS, unpack_members(archives))


def _build_tick_writer(ticks: DataFrame) -> DataFrameWriter:
    sorted_ticks = ticks.repartitionByRange("symbol", "ts", "seq").sortWithinPartitions(
        "symbol", "ts", "seq"
    )
    return sorted_ticks.write.partitionBy("symbol")
