"""Store maintenance: job locking, small-file compaction and cleanup of unused folders."""

import time
from collections.abc import Callable
from functools import wraps

from marketlake import tables
from marketlake.schemas import Table
from marketlake.store import TableChange, TableVersion, Store


def in_turn(job: Callable) -> Callable:
    """Decorate a job to hold the store's lock for price table rewrites. The store must be its first argument."""

    @wraps(job)
    def wrapper(store: Store, *args, **kwargs):
        with store.turn:
            return job(store, *args, **kwargs)

    return wrapper


@in_turn
def rewrite(store: Store, table: Table, *partitions: str) -> None:
    """Compact a table or the given partitions, merging the small files left by appends into a few large ones."""
    version = store.edition(table)
    store.commit(
        TableChange(
            table,
            store.read(table, partitions or None, version),
            partitions or ("",),
            version.last,
        )
    )


def find_unused_folders(store: Store, table: Table) -> list[str]:
    """Return the table's superseded or uncommitted folders. They are safe to delete once no job is running."""
    version = store.edition(table)
    prefix = f"{store.root}/{table.name}/"

    def is_unused(folder: str) -> bool:
        batch_id = _parse_batch_id(folder)
        return (
            batch_id > version.last
            or batch_id in version.skipped
            or _is_superseded(table, version, folder)
        )

    partition_paths = store.folder.glob(
        table.name + "/*=*" * (1 + len(table.partitioning))
    )
    return sorted(
        path for path in partition_paths if is_unused(path.removeprefix(prefix))
    )


class ExpiredFolderCleaner:
    """Deletes superseded folders written by one `Store` instance, after a grace period for in-flight readers."""

    def __init__(self, store: Store, grace_seconds: float = 3600):
        self._store = store
        self._grace_seconds = grace_seconds
        self._found_at, self._found = time.monotonic(), []

    def sweep(self) -> None:
        """Delete the folders marked by the previous sweep, then mark new ones. No-op during the grace period."""
        if time.monotonic() - self._found_at < self._grace_seconds:
            return
        store = self._store
        for table, folder in self._found:
            partition_spec = ", ".join(
                "{} = '{}'".format(*segment.split("=")) for segment in folder.split("/")
            )
            store.spark.sql(
                f"ALTER TABLE {store.register(table)}_batches DROP IF EXISTS PARTITION ({partition_spec})"
            )
            store.folder.remove(f"{table.name}/{folder}")
        self._found = []
        for table, own_batch_ids in list(store.own_batches.items()):
            version, folders = store.edition(table), tables.partitions(
                store.spark, store.register(table)
            )
            superseded = (
                folder for folder in folders if _is_superseded(table, version, folder)
            )
            self._found += [
                (table, folder)
                for folder in superseded
                if _parse_batch_id(folder) in own_batch_ids
            ]
        self._found_at = time.monotonic()


def _parse_batch_id(folder: str) -> int:
    return int(folder.partition("/")[0].removeprefix("batch="))


def _is_superseded(table: Table, version: TableVersion, folder: str) -> bool:
    partition = "/".join(segment.partition("=")[2] for segment in folder.split("/")[1:])
    return any(
        _parse_batch_id(folder) < version.since.get(name, 0)
        for name in table.slices_around(partition)
    )
