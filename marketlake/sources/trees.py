"""Batch and streaming file sources that list and read directory trees on the executors.

A tree is exposed as rows of (path, landed_at, listed_size, content). `content` is lazy: it is only fetched by plans
that reference it, and format-aware readers fetch byte ranges instead. This lets many tasks split one file of any size
while shuffling only paths and offsets.

Executors access the files through Arrow. File systems that Arrow cannot open fall back to Spark's `binaryFile` source,
which returns the same rows without `listed_size` and reads each file in full.
"""

import math
import posixpath
import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.folders import Folder, escape_glob
from marketlake.functions.binary import batch_by_size
from marketlake.functions.times import to_exchange_time
from marketlake.operators.ranking import with_row_number
from marketlake.runtime import checkpoint, checkpoint_with_metrics, spread

# By default, Spark's file streams skip files over a week older than the newest one. Late files must never be dropped.
UNLIMITED_FILE_AGE = "36500d"
# Limits how much of a backlog a stream processes per commit.
MAX_BATCH_BYTES = 256 << 30

# Maps each supported URI scheme to its Arrow equivalent.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}

# An entry with a null size is a directory that has not been listed yet.
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "listed_size": pa.int64(), "modified": pa.int64()}
)
_ENTRY_SPARK_SCHEMA = "path string, listed_size bigint, modified bigint"
# Number of directory levels to repartition across the cluster before each task lists its subtrees recursively.
_FANOUT_LEVELS = 2

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(spark: SparkSession, *roots: str, names: str = "*") -> DataFrame:
    """Recursively list the files under `roots` that match the `names` glob. A root may also be a single file.

    Hidden directories are included, but files starting with `_` or `.`, such as temporary and checksum files, are not.
    `landed_at` is the modification time in the exchange's time zone. The listing runs once, eagerly.
    """
    paths = [Folder(spark, root).path for root in roots]
    if all(map(_is_arrow_accessible, paths)):
        return _to_file_rows(
            checkpoint(
                spread(
                    _list_files_per_trigger(
                        spark.range(1, numPartitions=1), paths, names
                    ),
                    "path",
                )
            )
        )
    patterns = [pattern for path in paths for pattern in get_scan_roots(spark, path)]
    return _read_binary_files(spark.read, patterns, names)


def stream_files(spark: SparkSession, *roots: str, names: str = "*") -> DataFrame:
    """Stream the rows of `list_files`. Each file is emitted once regardless of age, and again if it is rewritten.

    Every trigger relists the trees and deduplicates against Spark's state store, so directories may appear at any time
    and depth, and roots may be added between restarts. The `binaryFile` fallback only discovers new hidden directories
    on restart and does not detect rewritten files.
    """
    paths = [Folder(spark, root).path for root in roots]
    if all(map(_is_arrow_accessible, paths)):
        triggers = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return _to_file_rows(
            _list_files_per_trigger(triggers, paths, names).dropDuplicates()
        )

    def build_glob(path: str) -> str:
        parent = escape_glob(posixpath.dirname(path)) + "/"
        return (
            parent
            + "{"
            + ",".join(
                root.removeprefix(parent) for root in get_scan_roots(spark, path)
            )
            + "}"
        )

    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reduce(
        DataFrame.union,
        (_read_binary_files(reader, build_glob(path), names) for path in paths),
    )


def in_portions(
    files: DataFrame, chunk_bytes: int = MAX_BATCH_BYTES
) -> Iterator[DataFrame]:
    """Split a file listing, in arrival order, into chunks of equal file count that average at most `chunk_bytes`.

    `stream_files` emits a whole backlog in one trigger, and chunking lets a job commit it incrementally. No files are
    opened to plan the chunks. Rows with inline content are not split, since their source already limits the batch size.
    """
    if not is_file_listing(files):
        yield files
        return
    entries, metrics = checkpoint_with_metrics(
        files.drop("content"), files=F.count("*"), size=F.sum("listed_size")
    )
    num_chunks = min(math.ceil((metrics.size or 1) / chunk_bytes), metrics.files)
    chunks = [entries] * num_chunks
    if num_chunks > 1:
        ordered = checkpoint(
            with_row_number(entries, ["landed_at", "path"], "position")
        )
        chunk_id = F.floor((F.col("position") - 1) * num_chunks / metrics.files)
        chunks = (
            spread(ordered.filter(chunk_id == i), "path") for i in range(num_chunks)
        )
    content = _read_whole_file().cast(files.schema["content"].dataType)
    yield from (
        chunk.withColumn("content", content).select(files.columns) for chunk in chunks
    )


def is_file_listing(files: DataFrame) -> bool:
    """Return whether the rows reference files that `read_range` can open, rather than holding their content inline."""
    return "listed_size" in files.columns


def file_size(files: DataFrame) -> Column:
    """Return each file's size in bytes, using the listed size where available to avoid reading the file."""
    return (
        F.col("listed_size")
        if is_file_listing(files)
        else F.length("content").cast("bigint")
    )


def read_range(path: Column | str, start: Column | str, length: Column | str) -> Column:
    """Read a byte range of a listed file in the task that consumes it. Returns null for a null path."""

    def fetch_range(path: str | None, start: int, length: int) -> bytes | None:
        if path is None:
            return None
        with open_file(path) as file:
            content = file.read_at(length, start)
        if len(content) < length:
            raise OSError(f"{path} has become shorter since it was listed")
        return content

    @F.arrow_udf("binary")
    def read(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            contents = map(fetch_range, *(column.to_pylist() for column in batch))
            for group in batch_by_size(contents, lambda content: len(content or b"")):
                yield pa.array(group, pa.binary())

    return read(path, start, length)


def open_file(path: str) -> pa.NativeFile:
    """Open a listed file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", path
    ).groups("")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[uri] = fs.FileSystem.from_uri(uri)
    filesystem, base_path = _FILESYSTEM_CACHE[uri]
    return filesystem, base_path.rstrip("/") + uri_path


def get_scan_roots(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths that a recursive Spark reader needs to find every file under `folder` exactly once.

    Spark skips subdirectories starting with `_` or `.` unless they are passed explicitly.
    """
    return [
        escape_glob(root)
        for root in (folder, *Folder(spark, folder).hidden_subfolders())
    ]


def _is_arrow_accessible(path: str) -> bool:
    try:
        return path.partition(":")[0] in _ARROW_SCHEMES and bool(
            resolve_filesystem(path)
        )
    except (OSError, pa.ArrowException):
        return False


def _list_files_per_trigger(
    triggers: DataFrame, roots: list[str], names: str
) -> DataFrame:
    """List all matching files under `roots`, once per row of `triggers`."""

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], to_any_depth: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null().cast(_ENTRY_ARROW_SCHEMA)
            for folder in (
                batch["path"].filter(batch["listed_size"].is_null()).to_pylist()
            ):
                for group in batch_by_size(
                    _list_entries(folder, names, to_any_depth),
                    lambda entry: len(entry["path"]),
                ):
                    yield pa.RecordBatch.from_pylist(group, _ENTRY_ARROW_SCHEMA)

    null_columns = (
        F.lit(None).cast("bigint").alias(name) for name in ("listed_size", "modified")
    )
    entries = triggers.select(F.explode(F.lit(roots)).alias("path"), *null_columns)
    for _ in range(_FANOUT_LEVELS):
        entries = spread(
            entries.mapInArrow(
                partial(expand_dirs, to_any_depth=False), _ENTRY_SPARK_SCHEMA
            ),
            "path",
        )
    return entries.mapInArrow(
        partial(expand_dirs, to_any_depth=True), _ENTRY_SPARK_SCHEMA
    )


def _list_entries(path: str, names: str, to_any_depth: bool) -> Iterable[dict]:
    filesystem, fs_path = resolve_filesystem(path)
    root_info = filesystem.get_file_info(fs_path)
    for info in (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(fs_path, recursive=to_any_depth))
    ):
        entry = {"path": path + info.path.removeprefix(fs_path)}
        if info.type == fs.FileType.Directory and not to_any_depth:
            yield entry
        elif (
            info.is_file
            and fnmatchcase(info.base_name, names)
            and info.base_name[0] not in "_."
        ):
            yield entry | {"listed_size": info.size, "modified": info.mtime_ns // 1000}


def _to_file_rows(entries: DataFrame) -> DataFrame:
    landed_at = to_exchange_time(F.timestamp_micros("modified"))
    return entries.select(
        "path",
        landed_at.alias("landed_at"),
        "listed_size",
        _read_whole_file().alias("content"),
    )


def _read_whole_file() -> Column:
    return read_range("path", F.lit(0), "listed_size")


def _read_binary_files(reader, patterns: str | list[str], names: str) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE)
        .options(recursiveFileLookup=True, pathGlobFilter=names)
    )
    return reader.load(patterns).select(
        F.col("_metadata.file_path").alias("path"),
        to_exchange_time("modificationTime").alias("landed_at"),
        "content",
    )
