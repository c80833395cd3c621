"""Arrow-vectorised codecs that Spark lacks: fixed-size records, zip, GBK and the corporate action cipher.

These only encode and decode. Business rules are implemented elsewhere as Spark expressions.
"""

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from lzma import LZMAError

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CIPHER_TABLE_WORDS = 18 + 4 * 256
# Regex patterns for filtering zip members by name.
MATCH_ALL_PATTERN = "(?s).*"
MATCH_NONE_PATTERN = "(?!)"

_SPARK_TYPES = {"u": "bigint", "i": "bigint", "f": "double", "S": "string"}
# Spark sends batches of up to 64 MB and decoding makes several copies, so process smaller chunks to limit memory use.
_BATCH_BYTES = 2 << 20
# A corrupt archive can fail in the zip reader or a decompressor, or yield an invalid offset, name or method.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Files = list[tuple[str, bytes | None]]


def batch_by_size(
    items: Iterable, size_fn: Callable, max_size: int = _BATCH_BYTES
) -> Iterator[list]:
    """Yield batches of consecutive items totalling at most `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        size = size_fn(item)
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size
    if batch:
        yield batch


def build_record_dtype(size: int, **fields: tuple[int, str]) -> np.dtype:
    """Build the dtype of a little-endian record of `size` bytes from each field's offset and NumPy type."""
    return np.dtype(
        {
            "names": list(fields),
            "offsets": [offset for offset, _ in fields.values()],
            "formats": [f"<{type_code}" for _, type_code in fields.values()],
            "itemsize": size,
        }
    )


def read_uint32(content: Column | str, offset: int) -> Column:
    """Read a little-endian uint32 without leaving the JVM. A negative offset counts from the end."""
    start_pos = offset if offset < 0 else offset + 1
    big_endian = F.concat(
        *(F.substring(content, start_pos + i, 1) for i in reversed(range(4)))
    )
    return F.conv(F.hex(big_endian), 16, 10).cast("bigint")


def unpack_records(content: Column | str, layout: np.dtype) -> Column:
    """Decode the complete records in a binary value into an array of structs. Numbers are upcast losslessly."""

    @F.arrow_udf(_record_array_ddl(layout))
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _unpack_record_array(payloads, layout)
            for payloads in _iter_binary_chunks(batches)
        )

    return unpack(content)


def pack_records(records: Column | str, layout: np.dtype) -> Column:
    """Encode an array of structs as binary records. An integer that overflows its field fails the job."""

    def pack_chunk(chunk: pa.Array) -> pa.Array:
        structs = chunk.flatten()
        packed = np.zeros(len(structs), layout)
        for name in layout.names:
            values = structs.field(name).to_numpy(zero_copy_only=False)
            packed[name] = values
            if layout[name].kind == "u" and not np.array_equal(packed[name], values):
                raise ValueError(
                    f"{name} {values[packed[name] != values][0]} does not fit the file format"
                )
        offsets = np.cumsum([0, *chunk.value_lengths().fill_null(0).to_pylist()])
        return _split_bytes(packed.view(np.uint8), offsets * layout.itemsize)

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = [
                length * layout.itemsize
                for length in batch.value_lengths().fill_null(0).to_pylist()
            ]
            for indices in batch_by_size(range(len(batch)), sizes.__getitem__):
                yield pack_chunk(batch.slice(indices[0], len(indices)))

    return pack(records)


def decipher_records(
    content: Column | str, cipher_table: bytes, record_size: int, blocks: int
) -> Column:
    """Return the complete records in a binary value, with the first `blocks` 8-byte blocks of each decrypted.

    The cipher is a 16-round Blowfish-style Feistel network (Schneier, 1993) with a precomputed key schedule:
    `cipher_table` contains 18 subkeys and four S-boxes of 256 little-endian words.
    """
    if len(cipher_table) < 4 * CIPHER_TABLE_WORDS:
        raise ValueError(
            f"the cipher table needs {4 * CIPHER_TABLE_WORDS} bytes, not {len(cipher_table)}"
        )
    words = np.frombuffer(cipher_table, "<u4", CIPHER_TABLE_WORDS)
    subkeys = words[:18]
    sboxes = words[18:].reshape(4, 256)

    def round_function(x: np.ndarray) -> np.ndarray:
        return (
            (sboxes[0][x >> 24] + sboxes[1][x >> 16 & 255]) ^ sboxes[2][x >> 8 & 255]
        ) + sboxes[3][x & 255]

    def decipher_chunk(payloads: list[bytes]) -> pa.Array:
        buffer, offsets = _concat_complete_records(payloads, record_size)
        records = np.frombuffer(buffer, np.uint8).reshape(-1, record_size).copy()
        halves = records[:, : 8 * blocks].copy().view("<u4")
        left = halves[:, 0::2] ^ subkeys[17]
        right = halves[:, 1::2]
        for subkey in subkeys[16:0:-1]:
            left, right = right ^ round_function(left) ^ subkey, left
        halves[:, 0::2], halves[:, 1::2] = right ^ subkeys[0], left
        records[:, : 8 * blocks] = halves.view(np.uint8)
        return _split_bytes(records.ravel(), offsets * record_size)

    @F.arrow_udf("binary")
    def decipher(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decipher_chunk, _iter_binary_chunks(batches))

    return decipher(content)


def zip_members(
    content: Column | str, wanted: str = MATCH_ALL_PATTERN, inside: str | None = None
) -> Column:
    """Extract members matching `wanted` from a zip, or its nested zip named `inside`, as a (member, content) array.

    Checksums are verified for all members, matching or not. A null or corrupt zip yields one element with null content.
    Use this for archives whose format bounds their size; `sources.zips` splits other archives across tasks.
    """

    @F.arrow_udf("array<struct<member string, content binary>>")
    def unzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.list_(
            pa.struct([("member", pa.string()), ("content", pa.binary())])
        )
        return (
            pa.array(chunk, arrow_type)
            for chunk in _iter_unzipped_chunks(batches, wanted, inside)
        )

    return unzip(content)


def zip_records(
    content: Column | str, wanted: str, **kinds: tuple[str, np.dtype]
) -> Column:
    """Like `zip_members`, but decode the files in the same UDF to avoid sending their raw bytes back to the JVM.

    Each entry in `kinds` is a (suffix, layout) pair. A file's content becomes a struct of its `size` and one array per
    entry. The array contains the file's complete records if its name has that suffix, and is empty otherwise.
    """
    fields = ", ".join(
        f"{kind} {_record_array_ddl(layout)}" for kind, (_, layout) in kinds.items()
    )

    def decode_chunk(chunk: list[_Files]) -> pa.Array:
        files = [file for members in chunk for file in members]
        sizes = pa.array(
            [None if data is None else len(data) for _, data in files], pa.int64()
        )
        records = (
            _unpack_record_array(
                [
                    data if data and name.endswith(suffix) else b""
                    for name, data in files
                ],
                layout,
            )
            for suffix, layout in kinds.values()
        )
        contents = pa.StructArray.from_arrays(
            [sizes, *records], ["size", *kinds], mask=sizes.is_null()
        )
        names = pa.array([name for name, _ in files], pa.string())
        offsets = pa.array(np.cumsum([0, *map(len, chunk)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([names, contents], ["member", "content"]),
        )

    @F.arrow_udf(f"array<struct<member string, content struct<size bigint, {fields}>>>")
    def unzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decode_chunk, _iter_unzipped_chunks(batches, wanted))

    return unzip(content)


def is_valid_zip(content: Column | str) -> Column:
    """Check whether a binary value is a zip whose members all have valid checksums."""
    return F.size(zip_members(content, wanted=MATCH_NONE_PATTERN)) == 0


def decode_gbk_name(col: Column | str) -> Column:
    """Decode a padded GBK field up to the first NUL and trim it. Invalid byte sequences become U+FFFD."""

    @F.arrow_udf("string")
    def decode_gbk(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        names = [
            raw.partition(b"\0")[0].decode("gbk", "replace").strip()
            for raw in encoded.dictionary.to_pylist()
        ]
        return pa.array(names, pa.string()).take(encoded.indices)

    return decode_gbk(col)


def _iter_binary_chunks(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """Yield each batch's binary values in size-bounded chunks, treating nulls as empty bytes."""
    for batch in batches:
        yield from batch_by_size((content.as_py() or b"" for content in batch), len)


def _iter_unzipped_chunks(
    batches: Iterator[pa.Array], wanted: str, inside: str | None = None
) -> Iterator[list[_Files]]:
    """Yield the matching members of each zip, grouping archives into chunks bounded by uncompressed size."""

    def extract_members(archive: bytes | None) -> _Files:
        zips = (
            [archive]
            if inside is None
            else [inner for _, inner in _extract_zip_files(archive, re.escape(inside))]
        )
        return [
            file for zip_bytes in zips for file in _extract_zip_files(zip_bytes, wanted)
        ]

    for archives in batches:
        extracted = (extract_members(archive.as_py()) for archive in archives)
        yield from batch_by_size(
            extracted, lambda files: sum(len(data or b"") for _, data in files)
        )


def _extract_zip_files(archive: bytes | None, wanted: str) -> _Files:
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            files = (
                (entry.filename, zip_file.read(entry))
                for entry in zip_file.infolist()
                if not entry.is_dir()
            )
            return list(
                {
                    name: data for name, data in files if re.fullmatch(wanted, name)
                }.items()
            )
    except ZIP_ERRORS:
        return [("", None)]


def _record_array_ddl(layout: np.dtype) -> str:
    fields = ", ".join(
        f"{name} {_SPARK_TYPES[layout[name].kind]}" for name in layout.names
    )
    return f"array<struct<{fields}>>"


def _unpack_record_array(payloads: list[bytes], layout: np.dtype) -> pa.Array:
    buffer, offsets = _concat_complete_records(payloads, layout.itemsize)
    records = np.frombuffer(buffer, layout)
    structs = pa.StructArray.from_arrays(
        [_upcast_to_64_bit(records[name]) for name in layout.names], layout.names
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _concat_complete_records(
    payloads: list[bytes], record_size: int
) -> tuple[bytes, np.ndarray]:
    """Concatenate all complete records, returning the buffer and each payload's starting record offset."""
    truncated = [
        payload[: len(payload) // record_size * record_size] for payload in payloads
    ]
    return b"".join(truncated), np.cumsum(
        [0, *(len(payload) // record_size for payload in truncated)]
    )


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def _upcast_to_64_bit(values: np.ndarray) -> pa.Array:
    if values.dtype.kind == "S":
        return pa.array(
            [text.decode("latin-1") for text in values.tolist()], pa.string()
        )
    return pa.array(
        values.astype(np.int64 if values.dtype.kind in "ui" else np.float64)
    )
