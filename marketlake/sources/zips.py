"""Distributed extraction of zip archives of any size.

A zip ends with a central directory of member offsets. One task reads only that directory and groups the members into
splits of similar size, which are repartitioned across the cluster. Each split is decompressed as a stream, so no member
has to fit in memory. An archive is valid only if all its members pass their checksums, so the output is checkpointed to
shared storage first, and rows from corrupt archives are filtered out afterwards.
"""

import io
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from hashlib import sha256
from itertools import count
from operator import attrgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.errors import MarketLakeError
from marketlake.functions.binary import MATCH_ALL_PATTERN, ZIP_ERRORS, batch_by_size
from marketlake.runtime import spread, checkpoint_to_parquet
from marketlake.sources.trees import is_file_listing, open_file

RUN_BYTES = 32 << 20
PIECE_BYTES = 32 << 20

# Takes a member's name and stream and yields rows, each with a `content` of bounded size.
MemberParser = Callable[[str, BinaryIO], Iterator[dict]]

CHUNK_SCHEMA = "piece int, content binary, size bigint, sha256 string"

# Member metadata from the central directory, named as in `zipfile.ZipInfo`.
_ZIP_INFO_FIELDS = (
    "header_offset",
    "compress_size",
    "file_size",
    "compress_type",
    "flag_bits",
    "CRC",
)
_ENTRY_SCHEMA = f"struct<member string, is_wanted boolean, {', '.join(f'{field} bigint' for field in _ZIP_INFO_FIELDS)}>"
_SPLIT_SCHEMA = f"start bigint, entries array<{_ENTRY_SCHEMA}>, packed binary"
# The local file header starts with a signature and ends with the lengths of the name and extra field that follow it.
_LOCAL_HEADER_FORMAT = "<4s22x2H"
_ENCRYPTED_FLAG = 0x1
_ENTRY_BYTES = 256
_MAX_BROADCAST_PATHS = 100_000


def extract_archives(
    archives: DataFrame,
    parse_member: MemberParser,
    schema: str,
    wanted: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Apply `parse_member` to each member whose name matches `wanted`, producing rows with the given `schema`.

    Each row also has the `member` name and the archive's other columns. Checksums are verified for all members, even
    those that do not match. A null or corrupt archive yields a single row with an empty member name and null content.
    """

    def extract_split(split: dict) -> Iterator[dict]:
        try:
            if split["entries"] is None:
                raise zipfile.BadZipFile
            with closing(
                _ArchiveReader(split["path"])
                if split["packed"] is None
                else io.BytesIO(split["packed"])
            ) as source:
                for entry in split["entries"]:
                    stream = _open_member(
                        source, entry, 0 if split["packed"] is None else split["start"]
                    )
                    if entry["is_wanted"]:
                        yield from (
                            row | {"member": entry["member"]}
                            for row in parse_member(entry["member"], stream)
                        )
                    while stream.read(PIECE_BYTES):
                        pass
        except (*ZIP_ERRORS, struct.error):
            yield {"member": "", "content": None}

    splits = spread(plan_splits(archives, wanted), "path", "start")
    rows = checkpoint_to_parquet(
        _flat_map_rows(
            splits,
            ("start", "entries", "packed"),
            extract_split,
            f"member string, {schema}",
        ),
        "members",
    )
    corrupt_rows = rows.where(F.isnull("content"))
    corrupt_paths = corrupt_rows.select("path")
    valid_rows = rows.join(
        (
            F.broadcast(corrupt_paths)
            if corrupt_paths.count() <= _MAX_BROADCAST_PATHS
            else corrupt_paths
        ),
        "path",
        "left_anti",
    )
    return valid_rows.unionByName(corrupt_rows.dropDuplicates(["path"]))


def plan_splits(archives: DataFrame, wanted: str = MATCH_ALL_PATTERN) -> DataFrame:
    """Return one row per split of consecutive members, with its `start` offset and central directory `entries`.

    `entries` is null if the directory is unreadable. For a file listing, only the directory is read here; for inline
    content, each split carries its compressed bytes in `packed`. If members share a name, only the last is selected.
    """
    is_listing = is_file_listing(archives)

    def split_archive(archive: dict) -> Iterator[dict]:
        try:
            with closing(
                _ArchiveReader(archive["path"])
                if is_listing
                else io.BytesIO(archive["content"] or b"")
            ) as source:
                directory = zipfile.ZipFile(source)
        except ZIP_ERRORS:
            yield {"start": 0}
            return
        files = sorted(
            (info for info in directory.infolist() if not info.is_dir()),
            key=attrgetter("header_offset"),
        )
        splits = list(
            batch_by_size(files, lambda info: info.file_size + _ENTRY_BYTES, RUN_BYTES)
        )
        offsets = [split[0].header_offset for split in splits]
        for split, start, end in zip(splits, offsets, [*offsets[1:], None]):
            entries = [
                _build_entry(info, info is directory.getinfo(info.filename), wanted)
                for info in split
            ]
            yield {
                "start": start,
                "entries": entries,
                "packed": None if is_listing else archive["content"][start:end],
            }

    return _flat_map_rows(
        archives.drop("content") if is_listing else archives,
        ("listed_size", "content"),
        split_archive,
        _SPLIT_SCHEMA,
    )


def in_pieces(member: str, stream: BinaryIO) -> Iterator[dict]:
    """Chunk a member into `CHUNK_SCHEMA` rows; the last has its total size and checksum. Nested zips are not split."""
    chunk_size = -1 if member.lower().endswith(".zip") else PIECE_BYTES
    digest = sha256()
    size = 0
    content = stream.read(chunk_size)
    for chunk_index in count():
        digest.update(content)
        size += len(content)
        if not (next_content := stream.read(chunk_size)):
            yield {
                "piece": chunk_index,
                "content": content,
                "size": size,
                "sha256": digest.hexdigest(),
            }
            return
        yield {"piece": chunk_index, "content": content}
        content = next_content


class _ArchiveReader:
    """File-like reader for a listed archive. Storage errors must fail the task, not be mistaken for corruption."""

    def __init__(self, path: str):
        self._path = path
        self._file = file = self._attempt(open_file, path)
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell
        self.close = file.close

    def read(self, size: int = -1) -> bytes:
        return self._attempt(self._file.read, None if size < 0 else size)

    def _attempt(self, operation: Callable, argument):
        try:
            return operation(argument)
        except OSError as error:
            raise MarketLakeError(f"cannot read {self._path}") from error


def _build_entry(info: zipfile.ZipInfo, is_last: bool, wanted: str) -> dict:
    is_wanted = is_last and bool(re.fullmatch(wanted, info.filename))
    return {"member": info.filename, "is_wanted": is_wanted} | {
        field: getattr(info, field) for field in _ZIP_INFO_FIELDS
    }


def _open_member(source: BinaryIO, entry: dict, origin: int) -> BinaryIO:
    """Open a member as a decompressed stream that verifies its checksum at EOF."""
    source.seek(entry["header_offset"] - origin)
    signature, *field_lengths = struct.unpack(
        _LOCAL_HEADER_FORMAT, source.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    )
    if signature != b"PK\x03\x04" or entry["flag_bits"] & _ENCRYPTED_FLAG:
        raise zipfile.BadZipFile(entry["member"])
    source.seek(sum(field_lengths), io.SEEK_CUR)
    info = zipfile.ZipInfo(entry["member"])
    for field in _ZIP_INFO_FIELDS:
        setattr(info, field, entry[field])
    return zipfile.ZipExtFile(source, "r", info)


def _flat_map_rows(
    rows: DataFrame,
    drop_columns: tuple,
    expand: Callable[[dict], Iterator[dict]],
    added_schema: str,
) -> DataFrame:
    """Flat-map `expand` over the rows in size-bounded batches, keeping all input columns except `drop_columns`."""
    schema = StructType(
        [*rows.drop(*drop_columns).schema, *StructType.fromDDL(added_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def estimate_size(row: dict) -> int:
        values = (row.get(name) for name in arrow_schema.names)
        return _ENTRY_BYTES + sum(
            len(value) for value in values if isinstance(value, bytes)
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for group in batch_by_size(
            (row | output for row in input_rows for output in expand(row)),
            estimate_size,
        ):
            yield pa.RecordBatch.from_pylist(group, arrow_schema)

    return rows.mapInArrow(expand_batches, schema)
