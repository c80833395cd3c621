"""Load files from a DataFrame or directory tree, split them into fixed-size records, and write them out."""

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import MarketLakeError
from marketlake.folders import Folder
from marketlake.functions.binary import unpack_records
from marketlake.runtime import checkpoint, create_scratch_folder, spread
from marketlake.sources.trees import (
    file_size,
    resolve_filesystem,
    is_file_listing,
    list_files,
    read_range,
)

CHUNK_RECORDS = 16_384


def file_name() -> Column:
    """Return the basename of the `path` column."""
    return F.substring_index("path", "/", -1)


def load_files(
    spark: SparkSession, source: DataFrame | str, name_pattern: str = "*"
) -> DataFrame:
    """List the files under `source` if it is a directory path, or return it unchanged if it is a DataFrame."""
    return (
        list_files(spark, source, names=name_pattern)
        if isinstance(source, str)
        else source
    )


def with_location(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `listed_size` and a `location` that any task can read.

    Inline content is staged in the shared scratch directory by the tasks that scan it, to avoid shuffling the bytes.
    """
    if is_file_listing(files):
        return files.withColumn("location", F.col("path")).drop("content")
    staging_folder = create_scratch_folder(files.sparkSession, "files")
    files_to_stage = files.withColumns(
        {
            "origin": F.col("path"),
            "path": F.sha2("path", 256),
            "listed_size": file_size(files),
        }
    )
    path_columns = {
        "location": F.concat_ws("/", F.lit(staging_folder), "path"),
        "path": F.col("origin"),
    }
    return (
        write_file_tree(files_to_stage, staging_folder)
        .withColumns(path_columns)
        .drop("origin", "sha256")
    )


def split_records(
    files: DataFrame, record_dtype: np.dtype, content_expr: Column | str = "content"
) -> DataFrame:
    """Return one row per complete record, with the file's other columns, a zero-based `position` and the record's fields.

    Files are split into record-aligned chunks and repartitioned, so large files are decoded in parallel. `content_expr`
    is evaluated on each chunk before unpacking. A file with no records yields one row with a null position.
    """
    passthrough_columns = files.drop("content", "listed_size").columns
    position = F.col("chunk").cast("bigint") * CHUNK_RECORDS + F.col("place")
    return (
        read_file_chunks(files, CHUNK_RECORDS * record_dtype.itemsize)
        .select(
            *passthrough_columns,
            "chunk",
            F.posexplode_outer(unpack_records(content_expr, record_dtype)).alias(
                "place", "record"
            ),
        )
        .select(*passthrough_columns, position.alias("position"), "record.*")
    )


def read_file_chunks(files: DataFrame, chunk_size: int) -> DataFrame:
    """Split files into chunks of `chunk_size` bytes, returning each `chunk` index and its `content`.

    Every file yields at least one row. For file listings, each task reads its own byte ranges.
    """
    passthrough_columns = files.drop("content").columns
    if not is_file_listing(files):
        offsets = F.sequence(
            F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(chunk_size)
        )
        chunks = F.transform(
            offsets, lambda offset: F.substring("content", offset, chunk_size)
        )
        return files.select(
            *passthrough_columns, F.posexplode(chunks).alias("chunk", "content")
        ).repartition("path", "chunk")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("listed_size") - 1, F.lit(0)), F.lit(chunk_size)
    )
    ranges = spread(
        files.select(
            *passthrough_columns, F.posexplode(offsets).alias("chunk", "start")
        ),
        "path",
        "chunk",
    )
    remaining = F.col("listed_size") - F.col("start")
    content = read_range(
        F.when(remaining > 0, F.col("path")),
        "start",
        F.least(remaining, F.lit(chunk_size)),
    )
    return ranges.withColumn("content", content).drop("start")


def write_file_tree(files: DataFrame, folder: str, extend: bool = False) -> DataFrame:
    """Write each row's `content` to its relative `path` under a shared directory, from the executors.

    The directory must be new or empty unless `extend` is set. In that case, an existing file must be a prefix of its
    new content, which prevents data loss. Each file is written atomically, so task retries are safe.
    The write runs eagerly and returns the written files, with `sha256` in place of `content`.
    """
    target = Folder(files.sparkSession, folder)
    if not extend and target.names():
        raise MarketLakeError(f"{target.path} is not empty")
    target_path = target.path

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(target_path)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if {"", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path inside the target folder")
                _write_file(
                    filesystem, posixpath.join(root, path), content.as_py(), extend
                )
            yield batch.drop_columns("content")

    hashed = files.withColumn("sha256", F.sha2("content", 256))
    return checkpoint(hashed.mapInArrow(write_batches, hashed.drop("content").schema))


def _write_file(
    filesystem: fs.FileSystem, path: str, content: bytes, extend: bool
) -> None:
    if extend and filesystem.get_file_info(path).is_file:
        with filesystem.open_input_file(path) as stream:
            existing = stream.read()
        if not content.startswith(existing):
            raise ValueError(
                f"{path} holds bytes that its new content lacks; repair it or move it aside"
            )
        if content == existing:
            return
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
