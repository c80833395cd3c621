"""Helper for starting a `foreachBatch` query that writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.upkeep import ExpiredFolderCleaner
from marketlake.store import Store


def start_foreach_batch(
    store: Store,
    stream: DataFrame,
    name: str,
    apply_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch of `stream`, resuming from the checkpoint for `name`.

    The query stops after processing all available data, unless `every` sets a trigger interval such as "30 seconds".
    """
    cleaner = ExpiredFolderCleaner(store)

    def apply_and_clean_up(batch: DataFrame, _: int) -> None:
        apply_batch(batch)
        cleaner.sweep()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_and_clean_up)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
