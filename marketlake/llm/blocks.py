"""Corpus-wide lookups for many keys per document, without shuffling one row per key.

A text has hundreds of words, anchors or segments. Exploding them into rows and joining the results back would
shuffle many times the size of the corpus. Instead, documents are hash-partitioned into *blocks* of about
`BLOCK_BYTES`, and keys into the same number of *shards*:

1. Each block sends its distinct keys to their shards, as one row of arrays per shard.
2. Each shard returns its lookup results, as one row of arrays per block.
3. The lookup results are cogrouped with the blocks.

Keys are deduplicated within each block, which limits skew: a hot key found in a third of all documents adds only one
entry per block to its shard. The texts are shuffled only once, because Spark reuses that exchange for every pass.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.arrays import release_memory, run_starts

BLOCK_BYTES = 8 << 20

# Minimum block size when a small corpus is spread across the shuffle partitions for parallelism.
_MIN_BLOCK_BYTES = 64 << 10
# Per-row overhead, so that rows with empty text also count toward the block size.
_ROW_BYTES = 64
_MAX_DOC_ID = 2**63 - 1


def assign_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return the documents with a `block` column, and the number of blocks, which scales with corpus size.

    A null `text` becomes empty, a null `doc_id` becomes `_MAX_DOC_ID`, and the `row` struct holds the original
    columns except `text`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    total_bytes = docs.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0] or 1
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(num_partitions, total_bytes // _MIN_BLOCK_BYTES),
    )
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", text), num_blocks).cast("int").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        text.alias("text"),
        F.struct("*").dropFields("text").alias("row"),
    )
    return blocks, num_blocks


def in_block_order(block: pa.Table) -> pa.Table:
    """Sort a block by `doc_id` and `text` so that row order is deterministic across passes and retries."""
    release_memory()
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def annotate_blocks(
    blocks: DataFrame,
    lookup_results: DataFrame,
    compute: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Run the final pass: return the original columns except `text`, plus those from `compute(block, block_results)`.

    `schema` declares the new columns, which replace any existing columns of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([blocks.schema["row"], *added_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def annotate(block: pa.Table, block_results: pa.Table) -> pa.Table:
        block = in_block_order(block)
        columns = {"row": block["row"], **compute(block, block_results)}
        return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

    annotated = (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(annotate, output_schema)
    )
    passthrough_cols = [
        name
        for name in blocks.schema["row"].dataType.names
        if name.lower() not in added_schema.names
    ]
    return annotated.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *added_schema.names
    )


def pack_by_destination(
    destination_col: str,
    destinations: np.ndarray,
    **columns: int | np.ndarray | pa.Array
) -> pa.Table:
    """Group values into one row per destination, collecting each column into an array in input order.

    A column passed as an integer, such as the sender ID, is repeated on every row.
    """
    order = np.argsort(destinations, kind="stable")
    starts = run_starts(destinations[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    packed = {destination_col: destinations[order[starts]].astype(np.int32)}
    for column, values in columns.items():
        if isinstance(values, int):
            packed[column] = np.full(len(starts), values, np.int32)
        else:
            packed[column] = pa.ListArray.from_arrays(offsets, values.take(order))
    return pa.table(packed)


def flatten_array_column(table: pa.Table, array_col: str) -> np.ndarray:
    """Flatten a column of numeric arrays into a single NumPy array."""
    return pc.list_flatten(table[array_col]).to_numpy()


def repeat_sender_ids(table: pa.Table, sender_col: str, array_col: str) -> np.ndarray:
    """Repeat each row's sender ID to align with the values of `flatten_array_column(table, array_col)`."""
    lengths = pc.list_value_length(table[array_col]).fill_null(0).to_numpy()
    return np.repeat(
        table[sender_col].fill_null(0).to_numpy().astype(np.int64), lengths
    )


# The functions below find keys that occur more than once in the corpus. This is only a prefilter: hash collisions
# can cause false positives, so matches are candidates for an exact comparison.

KEY_COUNTS_SCHEMA = "shard int, block int, keys array<int>, counts array<int>"


def to_sharded_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Reduce hashes to a shard ID plus 32 bits, so the key space grows with the corpus at no extra bytes per key."""
    return (hashes % np.uint64(num_shards << 32)).astype(np.int64)


def count_keys(block: int, keys: np.ndarray) -> pa.Table:
    """Count each key's occurrences in a block and return one `KEY_COUNTS_SCHEMA` row per destination shard."""
    keys, counts = np.unique(keys, return_counts=True)
    return pack_by_destination(
        "shard",
        keys >> 32,
        block=block,
        keys=keys.astype(np.int32),
        counts=counts.astype(np.int32),
    )


def find_duplicate_keys(key_counts: DataFrame) -> DataFrame:
    """Return each block's keys that occur more than once in the corpus, with their total counts."""

    def find_shard_duplicates(shard_key: tuple, table: pa.Table) -> pa.Table:
        keys = flatten_array_column(table, "keys")
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_indices, flatten_array_column(table, "counts")).astype(
            np.int64
        )[key_indices]
        is_duplicate = totals > 1
        block_ids = repeat_sender_ids(table, "block", "keys")[is_duplicate]
        return pack_by_destination(
            "block",
            block_ids,
            shard=shard_key[0].as_py(),
            keys=keys[is_duplicate],
            totals=totals[is_duplicate],
        )

    schema = "block int, shard int, keys array<int>, totals array<bigint>"
    return key_counts.groupBy("shard").applyInArrow(find_shard_duplicates, schema)


def lookup_key_counts(duplicates: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each key's corpus-wide count in a block's `find_duplicate_keys` rows, defaulting to 1."""
    duplicate_keys = repeat_sender_ids(
        duplicates, "shard", "keys"
    ) << 32 | flatten_array_column(duplicates, "keys").astype(np.uint32)
    indices = (
        pc.index_in(pa.array(keys), pa.array(duplicate_keys)).fill_null(-1).to_numpy()
    )
    return np.append(flatten_array_column(duplicates, "totals"), 1)[indices]
