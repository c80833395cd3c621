"""Streaming ingestion of landed archives and corporate actions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.errors import BadInputError
from marketlake.plans.daily_bars import commit_past_bars
from marketlake.plans.derived import restate_symbols
from marketlake.plans.faults import reporting_faults
from marketlake.plans.upkeep import in_turn
from marketlake.runtime import checkpoint, checkpoint_with_metrics
from marketlake.schemas import CORPORATE_ACTIONS, DAILY_BARS
from marketlake.sources.snapshots import (
    get_first_delivered_bars,
    read_snapshots,
    find_snapshot_errors,
)
from marketlake.sources.trees import MAX_BATCH_BYTES, in_portions
from marketlake.store import TableChange, Store
from marketlake.streaming.batches import start_foreach_batch

# Tracks the source archive of each streamed bar.
BAR_DELIVERIES = replace(
    DAILY_BARS,
    name="bar_deliveries",
    schema="symbol string, date date, landed_at timestamp_ntz, path string",
)


def follow_archives(
    store: Store,
    archives: DataFrame,
    every: str | None = None,
    commit_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest snapshot bars from archives as they land, regardless of the bars' dates.

    Bars written by other jobs are never modified. A streamed bar is overwritten if it also appears in an archive that
    landed earlier, so the earliest delivery is kept regardless of processing order. A directory backlog is committed
    oldest first, in chunks of about `commit_bytes`, and committed chunks are preserved if the stream stops.
    """

    def ingest_bars(batch: DataFrame) -> None:
        for chunk in in_portions(batch, commit_bytes):
            snapshots = checkpoint(read_snapshots(chunk))
            with reporting_faults(
                store, "follow_archives", find_snapshot_errors(snapshots)
            ):
                _keep_first_deliveries(store, get_first_delivered_bars(snapshots))

    return start_foreach_batch(store, archives, "archives", ingest_bars, every)


def follow_actions(
    store: Store, actions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and append incoming actions, and restate the metrics and factors of each batch's affected symbols.

    A full snapshot renumbers its records, so a feed with different numbering can reuse a stored `seq` for a different
    record. In that case the stream fails rather than lose either record, and nothing from that batch is committed.
    """
    return start_foreach_batch(
        store, actions, "actions", partial(_append_actions, store), every
    )


@in_turn
def _append_actions(store: Store, batch: DataFrame) -> None:
    record = F.struct(*CORPORATE_ACTIONS.columns)
    stored = store.read(CORPORATE_ACTIONS).select("seq", record.alias("stored"))
    new_actions, metrics = checkpoint_with_metrics(
        batch.dropDuplicates(["seq"])
        .join(stored, "seq", "left")
        .filter(~F.equal_null("stored", record)),
        actions=F.count("*"),
        clash=F.min("stored.seq"),
    )
    if metrics.clash is not None:
        raise BadInputError(
            f"action {metrics.clash} differs from the stored action with that seq"
        )
    if metrics.actions:
        restate_symbols(
            store,
            new_actions.select("symbol").distinct(),
            TableChange(CORPORATE_ACTIONS, new_actions),
        )


@in_turn
def _keep_first_deliveries(store: Store, offers: DataFrame) -> None:
    join_keys = list(DAILY_BARS.key)
    delivery = F.struct("landed_at", "path")
    offers, years = store.locate(DAILY_BARS, offers)
    upserts, metrics = checkpoint_with_metrics(
        offers.join(
            store.read(DAILY_BARS, years).select(
                *join_keys, F.lit(True).alias("is_stored")
            ),
            join_keys,
            "left",
        )
        .join(
            store.read(BAR_DELIVERIES, years).select(
                *join_keys, delivery.alias("stored_delivery")
            ),
            join_keys,
            "left",
        )
        .filter(F.isnull("is_stored") | (delivery < F.col("stored_delivery"))),
        bars=F.count("*"),
        displaced_years=F.collect_set(F.when(F.col("is_stored"), F.year("date"))),
    )
    if metrics.bars:
        changes = [
            store.updating(table, upserts, metrics.displaced_years)
            for table in (DAILY_BARS, BAR_DELIVERIES)
        ]
        commit_past_bars(store, upserts, *changes)
