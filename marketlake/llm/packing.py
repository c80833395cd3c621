"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

Concatenating documents and splitting at a fixed token count fragments most of them. Here, only documents longer than
a sequence are split. The pieces are packed longest first, each into the open sequence with the tightest fit
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). A segment tree over the remaining capacities finds
that sequence in O(log capacity) time, regardless of how many sequences are open.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard is a random sample
of the piece lengths, so packing efficiency is close to that of packing the whole corpus at once.
"""

import json
import math
import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlake.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    ragged_range,
    get_text_buffers,
)
from marketlake.llm.tokenization import ID_BYTES, encode_by_word

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
SHARD_PIECES = 30_000


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = (
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, estimate_shard_count(docs))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and the packed `ids`.
    Only a document's first piece can be shorter than `capacity`.

    `tokenizer_file` must define a byte-level BPE tokenizer. Special token strings are encoded as ordinary text. A null
    or empty text yields one piece containing only the EOS token. Every row is treated as a separate document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    tokenizer_json = Path(path).read_text("utf-8")
    _require_plain_byte_level(Tokenizer.from_str(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark provides the parallelism.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _load_tokenizer(tokenizer_json)
        # Byte-level token strings use one character per byte.
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

        def encode_words(words: Sequence[str]) -> pa.Array:
            # Encoding one word per call is slow. A word starting with a space and a non-whitespace character encodes
            # the same after any prefix, so concatenate such words and recover their token boundaries by byte offset.
            splits = [
                i
                for i, word in enumerate(words)
                if i % 64 == 0 or word[0] != " " or not word[1:2].strip()
            ]
            chunks = [
                "".join(words[start:end])
                for start, end in pairwise([*splits, len(words)])
            ]
            encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
            offsets = np.searchsorted(
                lengths_to_offsets(token_sizes[ids]),
                get_text_buffers(pa.array(words, pa.string()))[1],
            )
            return build_binary_array(ids.view(np.uint8), ID_BYTES * offsets).cast(
                pa.binary()
            )

        for batch in batches:
            doc_ids = batch["doc_id"]
            for encoded in encode_by_word(batch["text"], encode_words):
                yield _build_piece_batch(doc_ids, encoded, capacity, eos_id)
                doc_ids = doc_ids[len(encoded) :]

    text = F.make_valid_utf8(F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def estimate_shard_count(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = SHARD_PIECES,
) -> int:
    """Estimate the number of shards needed to keep each within roughly `pieces_per_shard` pieces.

    Uses the byte count as an upper bound on the token count.
    """
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(F.col("text").cast("string")))
    ).first()
    return max(
        math.ceil((num_rows + (total_bytes or 0) / capacity) / pieces_per_shard), 1
    )


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece (`doc_id`, `piece`, `length` from 1 to `capacity`).

    Sequences are filled contiguously from offset 0. Ties on length are broken by `doc_id` and `piece`. Other columns
    are passed through, except any existing `shard`, `sequence_id` or `offset`. Empty input yields empty output.
    """
    pieces = pieces.drop("shard", "sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(group_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_best_fit(table["length"].to_pylist(), capacity)
        table = table.append_column(
            "sequence_id", [np.array(bin_ids) * num_shards + group_key[0].as_py()]
        )
        return (
            table.append_column("offset", [offsets])
            .drop_columns("shard")
            .cast(arrow_schema)
        )

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", "length"), num_shards)
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed `ids`, plus `doc_ids` and `offsets` for building attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can fit it. Return the items' bin ids and offsets.

    Leaf `i` of the segment tree stores `i` if some bin has exactly that much remaining capacity, otherwise 0. Internal
    nodes store the subtree maximum, so the best fit is found by descending left whenever that child is large enough.
    """
    num_leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * num_leaves)
    bins_by_remaining = [[] for _ in range(capacity)]

    def update_tree(remaining: int) -> None:
        node = num_leaves + remaining
        tree[node] = remaining if bins_by_remaining[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths:
        if not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        if tree[1] < length:
            bin_id, remaining, num_bins = num_bins, capacity, num_bins + 1
        else:
            node = 1
            while node < num_leaves:
                node = 2 * node + (tree[2 * node] < length)
            remaining = node - num_leaves
            bin_id = bins_by_remaining[remaining].pop()
            update_tree(remaining)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            bins_by_remaining[remaining - length].append(bin_id)
            update_tree(remaining - length)
    return bin_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    data, offsets = get_text_buffers(encoded)
    ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, eos_id)
    token_counts = np.diff(offsets) // ID_BYTES + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = ragged_range(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": build_binary_array(
            ids.view(np.uint8), ID_BYTES * lengths_to_offsets(lengths)
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model_config = json.loads(tokenizer_json)["model"]
    # Disable the BPE word cache: it is useless on deduplicated words and outlives its tokenizer, leaking worker memory.
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model_config["merges"]
    ]
    ignore_merges = model_config.get("ignore_merges", False)
    tokenizer.model = models.BPE(
        model_config["vocab"], merges, cache_capacity=0, ignore_merges=ignore_merges
    )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    """Raise ValueError if the tokenizer could encode a word differently depending on the surrounding words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "the tokenizer must be a byte-level one that neither normalizes nor adds a leading space"
        )
