"""Deduplicate exact substrings across documents using a suffix array and its Burrows-Wheeler transform (BWT).

A *window* is a substring of `min_length` bytes. Two suffixes start with the same window if and only if no longest
common prefix (LCP) between them in the suffix array is shorter than that. LCP values are computed in increasing order
by breadth-first backward extension of suffix-array intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The
search stops at `min_length`, so the long prefixes that make repetitive text expensive are never computed.

A single task cannot index the whole corpus, so it is partitioned by content. Each window has an *anchor* (minimizer):
the minimum hash of its n-grams, which are about half the window length. Consecutive windows with the same anchor form
a *segment*. Equal windows have equal anchors, so partitioning by anchor co-locates all occurrences of a window:

1. Count the anchors in each block of documents. Anchors that occur in only one document need no index.
2. Shuffle the remaining segments to shards by anchor. Windows of a hot anchor are routed individually to limit skew.
3. Index each shard's segments and find the windows that also occur in an earlier document.
4. Merge those windows into spans within each block and remove them.

Hashes are used only for partitioning. The index compares the actual bytes, so the result is exact.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    ODD_MULTIPLIER,
    build_binary_array,
    slice_by_size,
    sliding_uint64,
    hash_spans,
    splitmix64_mix,
    lengths_to_offsets,
    ragged_range,
    take_spans,
    get_text_buffers,
)
from marketlake.llm.blocks import (
    BLOCK_BYTES,
    KEY_COUNTS_SCHEMA,
    annotate_blocks,
    count_keys,
    assign_blocks,
    in_block_order,
    lookup_key_counts,
    pack_by_destination,
    find_duplicate_keys,
    repeat_sender_ids,
    to_sharded_keys,
    flatten_array_column,
)

MIN_LENGTH = 50
HOT_ANCHOR_DOCUMENTS = 4096

# These two sizes keep the working arrays in the CPU cache.
_SCAN_BYTES = 1 << 15
_INDEX_BYTES = 1 << 16

_SEGMENTS_SCHEMA = (
    "shard int, block int, starts array<int>, lengths array<int>, lanes array<tinyint>, doc_ids array<bigint>, "
    "first_ids array<bigint>, content binary"
)


def repeated_span_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a checksum of the remaining bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_documents: int = HOT_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row. Other columns are passed through, and `text` is replaced by `n_bytes`, the maximal
    removed `spans` as byte offsets (`start` inclusive, `end` exclusive), and the `kept` bytes. With
    `whole_characters`, spans are expanded to character boundaries so that `kept` remains valid UTF-8.

    Matches are computed on the original input and never cross document boundaries. Null text is treated as empty.
    Duplicates within one text or between rows with the same id are not removed, and null ids sort last. A text plus
    the rest of its block must stay under 2 GiB; a larger offset fails the job. Empty input yields empty output.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    blocks, num_shards = assign_blocks(docs, block_bytes)

    def count_anchors(block_id: tuple, block: pa.Table) -> pa.Table:
        _, _, anchors, doc_indices = _split_into_segments(
            *get_text_buffers(block["text"]), min_length
        )
        is_duplicate_in_doc = pd.Index(
            anchors ^ splitmix64_mix(doc_indices)
        ).duplicated()
        return count_keys(
            block_id[0].as_py(),
            to_sharded_keys(anchors[~is_duplicate_in_doc], num_shards),
        )

    def route_segments(
        block_id: tuple, block: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        block_id = block_id[0].as_py()
        block = in_block_order(block)
        data, offsets = get_text_buffers(block["text"])
        starts, lengths, anchors, doc_indices = _split_into_segments(
            data, offsets, min_length
        )
        keys = to_sharded_keys(anchors, num_shards)
        doc_freqs = lookup_key_counts(anchor_counts, keys)
        starts, lengths, keys, doc_indices, doc_freqs = (
            arr[doc_freqs > 1]
            for arr in (starts, lengths, keys, doc_indices, doc_freqs)
        )
        doc_ids = block["doc_id"].to_numpy()[doc_indices]

        # A segment's earliest copy in the block represents its duplicates, which are sharded by block, not by anchor.
        _, segment_codes, min_doc_ids = _deduplicate_segments(
            take_spans(data, starts, lengths), lengths, doc_ids
        )
        min_doc_ids = min_doc_ids[segment_codes]
        keys = np.where(min_doc_ids < doc_ids, block_id << 32 | keys & 0xFFFFFFFF, keys)

        is_hot = (doc_freqs > hot_anchor_documents) & (min_doc_ids == doc_ids)
        split_counts = np.where(is_hot, lengths - min_length + 1, 1)
        starts = ragged_range(starts, split_counts)
        lengths, keys, doc_ids, min_doc_ids, is_hot = (
            np.repeat(arr, split_counts)
            for arr in (lengths, keys, doc_ids, min_doc_ids, is_hot)
        )
        lengths[is_hot] = min_length
        keys[is_hot] = to_sharded_keys(
            hash_spans(data, starts[is_hot], lengths[is_hot]), num_shards
        )

        table = pack_by_destination(
            "shard",
            keys >> 32,
            block=block_id,
            starts=pa.array(starts, pa.int32()),
            lengths=lengths.astype(np.int32),
            lanes=keys.astype(np.int8),
            doc_ids=doc_ids,
            first_ids=min_doc_ids,
        )
        content = [
            pa.compress(
                take_spans(
                    data, row_starts.values.to_numpy(), row_lengths.values.to_numpy()
                ),
                "zstd",
                asbytes=True,
            )
            for row_starts, row_lengths in zip(table["starts"], table["lengths"])
        ]
        return table.append_column("content", pa.array(content, pa.binary()))

    def find_repeats(table: pa.Table) -> pa.Table:
        return _find_repeated_windows(table, min_length)

    def remove_block_spans(block: pa.Table, repeats: pa.Table) -> dict:
        starts = flatten_array_column(repeats, "starts").astype(np.int64)
        return _remove_spans(
            *get_text_buffers(block["text"]),
            starts,
            starts + flatten_array_column(repeats, "lengths"),
            whole_characters,
        )

    shared_anchors = find_duplicate_keys(
        blocks.groupBy("block").applyInArrow(count_anchors, KEY_COUNTS_SCHEMA)
    )
    segments = (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(route_segments, _SEGMENTS_SCHEMA)
    )
    repeats = segments.groupBy("shard").applyInArrow(
        find_repeats, "block int, starts array<int>, lengths array<int>"
    )
    schema = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return annotate_blocks(blocks, repeats, remove_block_spans, schema)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a collection of zero-terminated strings by prefix doubling.

    Comparison stops at a terminator, and earlier terminators sort first. Each pass sorts only the suffixes still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    ends = np.flatnonzero(text == 0)
    # The initial sort key packs as many symbols as fit beside the string index, the tiebreaker for terminated suffixes.
    tie_bits = len(ends).bit_length()
    prefix_length = (63 - tie_bits) // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, text.dtype))
    keys = np.zeros(size, np.int64)
    is_active = np.ones(size, bool)
    for shift in range(prefix_length):
        is_active &= padded[shift : shift + size] != 0
        keys <<= symbol_bits
        keys |= padded[shift : shift + size] * is_active
    keys = (
        keys << tie_bits
        | np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1)) * ~is_active
    )

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        positions = suffix_array[tied[order]]
        suffix_array[tied] = positions
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * size + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from a BWT: each sorted suffix's LCP with its predecessor, capped at `max_lcp`.

    The queue holds suffix-array intervals for substrings of the current length. Prepending a symbol gives an interval
    at the next level. If no shorter substring's interval has the same right boundary, the LCP there is the current
    length and the new interval is enqueued. Suffixes that are equal up to their terminators also get `max_lcp`.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size) << 32

    lcp = np.full(size + 1, max_lcp, np.int32)
    bounds = np.unique(lengths_to_offsets(np.bincount(bwt)))
    lcp[bounds] = 0
    starts = bounds[:-1]
    ends = bounds[1:]
    num_strings = bounds[1]
    for length in range(1, max_lcp):
        widths = ends - starts
        extensions = lf_mapping[ragged_range(starts, widths)] | np.repeat(
            np.arange(len(starts)), widths
        )
        extensions.sort()
        # Do not extend backwards past the start of a string.
        extensions = extensions[np.searchsorted(extensions, num_strings << 32) :]
        if not len(extensions):
            break
        rows = extensions >> 32
        parents = extensions.astype(np.uint32)
        symbols = first_column[rows]
        is_boundary = (parents[1:] != parents[:-1]) | (symbols[1:] != symbols[:-1])
        group_offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        ends = rows[group_offsets[1:] - 1] + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts = rows[group_offsets[unvisited]]
        ends = ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length, anchor and document index. Every window is in exactly one segment."""
    ngram_size = max(min_length * 12 // 25, 1)
    ngrams_per_window = min_length - ngram_size + 1
    num_windows = max(len(data) - min_length + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    ] = True
    is_boundary[::_SCAN_BYTES] = True

    sliding_chunks = sliding_uint64(data)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for scan_start in range(0, num_windows, _SCAN_BYTES):
        scan_size = min(_SCAN_BYTES, num_windows - scan_start)
        chunks = sliding_chunks[
            scan_start : scan_start + scan_size + min_length
        ] >> 8 * max(8 - ngram_size, 0)
        min_hashes = np.zeros(scan_size + ngrams_per_window - 1, np.uint64)
        for shift in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
            min_hashes ^= (min_hashes >> 32) + chunks[shift : shift + len(min_hashes)]
            min_hashes *= ODD_MULTIPLIER
        # Sliding-window minimum: each pass doubles the number of hashes that a value covers.
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_boundary[scan_start + 1 : scan_start + scan_size] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        boundaries = np.flatnonzero(is_boundary[scan_start : scan_start + scan_size])
        starts.append(scan_start + boundaries)
        anchors.append(splitmix64_mix(min_hashes[boundaries]))

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    lengths = np.diff(starts, append=num_windows) + min_length - 1
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    is_within_doc = starts + lengths <= offsets[doc_indices + 1]
    return (
        starts[is_within_doc],
        lengths[is_within_doc],
        anchors[is_within_doc],
        doc_indices[is_within_doc],
    )


def _deduplicate_segments(
    content: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray
) -> tuple:
    """Return the distinct segments, each input's dictionary code, and the minimum document id per distinct segment."""
    encoded = build_binary_array(
        content, lengths_to_offsets(lengths)
    ).dictionary_encode()
    segment_codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, segment_codes, doc_ids)
    return encoded.dictionary, segment_codes, min_doc_ids


def _find_repeated_windows(table: pa.Table, min_length: int) -> pa.Table:
    """Index a shard's segments and return, per block, the runs of windows that also occur in an earlier document."""
    content = np.concatenate(
        [
            np.frombuffer(
                pa.decompress(
                    compressed.as_buffer(), row_lengths.values.to_numpy().sum(), "zstd"
                ),
                np.uint8,
            )
            for compressed, row_lengths in zip(table["content"], table["lengths"])
        ]
    )
    lengths = flatten_array_column(table, "lengths")
    doc_ids = flatten_array_column(table, "doc_ids")
    distinct, segment_codes, min_doc_ids = _deduplicate_segments(
        content, lengths, flatten_array_column(table, "first_ids")
    )

    # Equal windows also share a lane (the key's low byte), so a large shard can be split into small buckets that are
    # indexed independently.
    lanes = np.empty(len(distinct), np.int64)
    lanes[segment_codes] = flatten_array_column(table, "lanes").view(np.uint8)
    bucket_ids = lanes * min(math.ceil(distinct.nbytes / _INDEX_BYTES), 256) // 256
    window_counts = np.diff(get_text_buffers(distinct)[1]) - min_length + 1
    window_offsets = lengths_to_offsets(window_counts)
    window_min_ids = np.empty(window_offsets[-1], np.int64)
    for bucket_id in np.unique(bucket_ids):
        members = np.flatnonzero(bucket_ids == bucket_id)
        bucket_min_ids = _min_doc_id_per_window(
            distinct.take(members), min_doc_ids[members], min_length
        )
        window_min_ids[
            ragged_range(window_offsets[members], window_counts[members])
        ] = bucket_min_ids

    # Each position packs the block id (high 32 bits) and the byte offset within that block (low 32 bits).
    positions = repeat_sender_ids(
        table, "block", "starts"
    ) << 32 | flatten_array_column(table, "starts")
    run_starts = []
    run_lengths = []
    for batch in slice_by_size(window_counts[segment_codes], _INDEX_BYTES):
        sizes = window_counts[segment_codes[batch]]
        is_repeat = window_min_ids[
            ragged_range(window_offsets[segment_codes[batch]], sizes)
        ] < np.repeat(doc_ids[batch], sizes)
        repeat_positions = ragged_range(positions[batch], sizes)[is_repeat]
        run_offsets = np.flatnonzero(np.diff(repeat_positions, prepend=-2) != 1)
        run_starts.append(repeat_positions[run_offsets])
        run_lengths.append(np.diff(run_offsets, append=len(repeat_positions)))
    run_starts = np.concatenate(run_starts)
    lengths = np.concatenate(run_lengths) + min_length - 1
    return pack_by_destination(
        "block",
        run_starts >> 32,
        starts=run_starts.astype(np.int32),
        lengths=lengths.astype(np.int32),
    )


def _min_doc_id_per_window(
    segments: pa.Array, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """For each window, in segment order, return the minimum document id among the segments that contain it."""
    data, offsets = get_text_buffers(segments)
    lengths = np.diff(offsets)
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    text = np.insert(byte_to_symbol[data], offsets[1:], 0)
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        build_bounded_lcp_array(text[suffix_array - 1], min_length) < min_length
    )
    group_min_ids = np.minimum.reduceat(
        np.repeat(doc_ids, lengths + 1)[suffix_array], group_starts
    )
    min_doc_ids = np.empty(len(text), np.int64)
    min_doc_ids[suffix_array] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(text))
    )
    return min_doc_ids[
        ragged_range(offsets[:-1] + np.arange(len(lengths)), lengths - min_length + 1)
    ]


def _remove_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    whole_characters: bool,
) -> dict:
    """Merge overlapping or adjacent byte ranges within each text into spans, and remove them."""
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    group_starts = np.flatnonzero(
        (starts > np.append(-1, max_ends)[:-1])
        | (np.diff(doc_indices, prepend=-1) != 0)
    )
    starts = starts[group_starts]
    ends = np.maximum.reduceat(max_ends, group_starts)
    doc_indices = doc_indices[group_starts]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        "kept": build_binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
