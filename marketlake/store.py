"""A database of Parquet tables in Spark's catalog, with atomic multi-table commits.

Overwriting Parquet in place loses data if the job fails midway. Instead, every write is inserted as a new `batch`
partition of the table `<name>_batches`, and the view `<name>` selects the active batches. All views look those up in
the single-row view `published`, whose constants Spark folds into partition filters. A commit redefines that view in one
step, so any session on the same catalog sees changes atomically, even without this library.

Spark's default catalog does not outlive the application, so the published row is also persisted to `published.json`.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import tables
from marketlake.errors import MarketLakeError, SchemaVersionError
from marketlake.folders import Folder
from marketlake.runtime import run_concurrently, checkpoint_with_metrics
from marketlake.schemas import Table

SCHEMA_VERSION = "5.0"

# A slice is a prefix of a table's partition values, such as 2025 or "2025-01-02/19". None selects the whole table.
Slices = Collection[int | date | str] | None

_MANIFEST_FILE = "published.json"
_LOCKS = defaultdict(threading.RLock)


@dataclass(frozen=True)
class TableChange:
    """Rows that are appended to a table, or that overwrite the given `slices` in all batches up to `seen`.

    After staging, `batch` is the ID of the written batch, or 0 if there were no rows.
    """

    table: Table
    rows: DataFrame
    slices: tuple[str, ...] = ()
    seen: int = 0
    batch: int | None = None


@dataclass(frozen=True)
class TableVersion:
    """A table's active batches: all up to `last` except `skipped`, starting at `since` for each overwritten slice."""

    last: int = 0
    skipped: list[int] = field(default_factory=list)
    since: dict[str, int] = field(default_factory=dict)

    def after(self, staged: TableChange) -> Self:
        """Return the version after a staged change. Any batches it skips are uncommitted and may remain so."""
        overwritten = dict.fromkeys(
            staged.slices if staged.seen else (), staged.seen + 1
        )
        retained = {
            name: first_batch
            for name, first_batch in self.since.items()
            if first_batch > staged.seen + 1
            or overwritten.keys().isdisjoint(staged.table.slices_around(name))
        }
        since = overwritten | retained
        skipped = {*self.skipped, *range(self.last + 1, staged.batch)} - {staged.batch}
        return TableVersion(
            max(self.last, staged.batch),
            sorted(n for n in skipped if n >= since.get("", 0)),
            since,
        )

    def appended_to(self, earlier: Self) -> Self | None:
        """Return the batches appended since an earlier version, or None if anything else has changed."""
        if self.since != earlier.since or not set(earlier.skipped) <= set(self.skipped):
            return None
        return replace(self, since={"": earlier.last + 1})


class Store:
    """Thread-safe access to the tables under one root directory. Use `create` or `open` to get an instance.

    Attributes:
        turn: The lock that serializes read-modify-write jobs on shared tables.
        own_batches: The batch IDs written by this instance, per table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.turn, self._lock = _LOCKS[self.root, "turn"], _LOCKS[self.root]
        self.own_batches: dict[Table, set[int]] = defaultdict(set)
        self.database, self.buckets = self.note("database"), self.note("buckets")
        self._registered_through: dict[Table, int] = {}
        self._shown = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        buckets: int | None = None,
    ) -> Self:
        """Open a store, initializing it first if it does not exist.

        `database` defaults to a generated name. `buckets` sets both the number of tasks that derive prices and the
        number of files they write per year; it defaults to the session's number of shuffle partitions.
        """
        store = cls(spark, root)
        if store.note("schema_version") is not None:
            return cls.open(spark, root)
        store.database = database or f"marketlake_{uuid.uuid4().hex[:12]}"
        store.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not store.database.isidentifier() or spark.catalog.databaseExists(
            store.database
        ):
            raise MarketLakeError(f"{store.database} is not a free name for a database")
        store.commit(
            notes={
                "schema_version": SCHEMA_VERSION,
                "database": store.database,
                "buckets": store.buckets,
            }
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store."""
        store = cls(spark, root)
        store.check_version()
        # A copy of a store has the same database name, and must not redirect the views of the original.
        if spark.catalog.databaseExists(store.database):
            if (
                unquote(spark.catalog.getDatabase(store.database).locationUri)
                != f"{store.root}/_database"
            ):
                raise MarketLakeError(
                    f"the database {store.database} belongs to another folder than {store.root}"
                )
        return store

    def check_version(self) -> None:
        """Raise `SchemaVersionError` if the store's schema version is missing or has a different major version."""
        stored_version = self.note("schema_version")
        if stored_version is None:
            raise SchemaVersionError(
                f"{self.root} has no schema version; run the first load"
            )
        if stored_version.split(".")[0] != SCHEMA_VERSION.split(".")[0]:
            raise SchemaVersionError(
                f"{self.root} has schema version {stored_version}, this library needs {SCHEMA_VERSION}"
            )

    def published(self) -> dict[str, dict]:
        """Return the last committed manifest: table versions (`editions`) and job metadata for later runs (`notes`)."""
        with self._lock:
            return json.loads(
                self.folder.read(_MANIFEST_FILE) or '{"editions": {}, "notes": {}}'
            )

    def note(self, name: str) -> Any:
        """Return a small metadata value committed by a job, or None if it is not set."""
        return self.published()["notes"].get(name)

    def edition(self, table: Table) -> TableVersion:
        """Return the table's current version, which changes whenever its rows do."""
        return TableVersion(**self.published()["editions"].get(table.name, {}))

    def register(self, table: Table) -> str:
        """Register the table in the catalog, sync it with the last commit and return its qualified name."""
        with self._lock:
            self._show(self.published())
        with _LOCKS[self.root, table, "catalog"]:
            if table not in self._registered_through:
                tables.define_table(
                    self.spark, self.database, self.root, table, self.buckets
                )
                self._registered_through[table] = 0
            if (last_batch := self.edition(table).last) > self._registered_through[
                table
            ]:
                self.spark.catalog.recoverPartitions(
                    f"{self.database}.{table.name}_batches"
                )
                self._registered_through[table] = last_batch
        return f"{self.database}.{table.name}"

    def read(
        self, table: Table, slices: Slices = None, edition: TableVersion | None = None
    ) -> DataFrame:
        """Read the table or the given slices at version `edition` (default: current), isolated from later commits."""
        edition = edition or self.edition(table)
        rows = tables.read_table_version(
            self.spark, self.register(table), table, json.dumps(asdict(edition))
        )
        return (
            rows
            if slices is None
            else rows.filter(tables.slice_predicate(table, slices))
        ).select(table.columns)

    def read_staged(self, staged: TableChange) -> DataFrame:
        """Read the rows written by a staged change."""
        return self.read(
            staged.table, edition=TableVersion(staged.batch, since={"": staged.batch})
        )

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no rows."""
        return not self.edition(table).last or self.read(table).isEmpty()

    def latest_date(self, table: Table) -> date | None:
        """Return the latest date in a time-partitioned table, scanning only its latest year or day partition."""
        return (
            tables.latest_date(self.spark, self.register(table), table)
            if self.edition(table).last
            else None
        )

    def locate(self, table: Table, rows: DataFrame) -> tuple[DataFrame, Slices]:
        """Return `rows` and the partitions they belong to. Use the returned DataFrame to avoid recomputing them."""
        if not table.partitioning or not self.edition(table).last:
            return rows, None
        rows, metrics = checkpoint_with_metrics(
            rows, partitions=F.collect_set(tables.partition_expr(table))
        )
        return rows, metrics.partitions

    def replacing(
        self, table: Table, rows: DataFrame, slices: Slices = None
    ) -> TableChange:
        """Build a change that overwrites the current contents of the table, or of the given slices, with `rows`."""
        return TableChange(
            table,
            rows,
            ("",) if slices is None else tuple(map(str, slices)),
            self.edition(table).last,
        )

    def updating(
        self, table: Table, rows: DataFrame, slices: Slices = None
    ) -> TableChange:
        """Build a change that upserts `rows` by key. It rewrites `slices`, which must cover every replaced row."""
        unchanged_rows = self.read(table, slices).join(
            rows, list(table.key), "left_anti"
        )
        return self.replacing(
            table, unchanged_rows.unionByName(rows.select(table.columns)), slices
        )

    def append(self, table: Table, rows: DataFrame) -> bool:
        """Insert the rows whose key is not in the table yet. Returns whether any were inserted."""
        with _LOCKS[self.root, table]:
            if self.edition(table).last:
                rows, partitions = self.locate(table, rows)
                rows = rows.join(
                    self.read(table, partitions), list(table.key), "left_anti"
                )
            return self.commit(TableChange(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        with _LOCKS[self.root, table]:
            self.commit(self.replacing(table, rows))

    def stage(self, change: TableChange) -> TableChange:
        """Insert a change's rows as a new batch, which is invisible to readers until it is committed."""
        if change.batch is not None:
            return change
        table = change.table
        name = self.register(change.table)
        with _LOCKS[self.root, table]:
            batch_id = self.edition(table).last + 1
            # Reserve the batch ID by creating its directory first, so that the ID of a killed write is never reused.
            while not self.folder.make(batch_dir := f"{table.name}/batch={batch_id}"):
                batch_id += 1
            tables.laid_out(
                change.rows, table, batch_id, self.buckets
            ).write.insertInto(f"{name}_batches")
            if not self.folder.names(batch_dir):
                self.folder.remove(batch_dir)
                return replace(change, batch=0)
            self.own_batches[table].add(batch_id)
            self._registered_through[table] = batch_id
        return replace(change, batch=batch_id)

    def commit(
        self, *changes: TableChange, notes: dict[str, Any] | None = None
    ) -> bool:
        """Stage the changes, then atomically publish them with the `notes` metadata. Returns whether rows were written.

        A value of None in `notes` deletes that key.
        """
        staged = run_concurrently(
            self.spark, *(partial(self.stage, change) for change in changes)
        )
        with self._lock:
            previous = self.published()
            versions, notes = dict(previous["editions"]), previous["notes"] | (
                notes or {}
            )
            for change in staged:
                if (
                    version := TableVersion(
                        **versions.get(change.table.name, {})
                    ).after(change)
                ).last:
                    versions[change.table.name] = asdict(version)
            manifest = {
                "editions": versions,
                "notes": {
                    name: value for name, value in notes.items() if value is not None
                },
            }
            if manifest != previous:
                self.folder.write(_MANIFEST_FILE, json.dumps(manifest).encode())
            self._show(manifest)
        return any(change.batch for change in staged)

    def _show(self, manifest: dict) -> None:
        if manifest != self._shown:
            tables.publish(self.spark, self.database, self.root, json.dumps(manifest))
            self._shown = manifest
