"""Spark session utilities shared by all jobs: scratch space, checkpointing and concurrent job submission."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import MarketLakeError
from marketlake.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint every batch, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operator costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for this library. Any other session works as well; no job changes a Spark setting."""
    builder = SparkSession.builder.appName("marketlake").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access for the lifetime of the application."""
    return Folder(spark, _get_shared_root(spark)).temporary_subfolder(
        f"marketlake-{label}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint `rows` and also return small aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, Row(**observation.get)


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and also return the row count."""
    checkpointed, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    return checkpointed, metrics.rows


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint `rows` as Parquet to allow column pruning. Use it for large columns that most readers do not need."""
    folder = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows for full parallelism. Spark would otherwise coalesce them into few tasks."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, *calls: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results. All finish before any error is raised."""
    if len(calls) < 2:
        return [call() for call in calls]
    with ThreadPoolExecutor(len(calls)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, call: Callable[[], Any]) -> Iterator[None]:
    """Run `call` in a background thread during the `with` block, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(call))
        yield
    future.result()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise MarketLakeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}").temporary_subfolder(
        "marketlake"
    )
