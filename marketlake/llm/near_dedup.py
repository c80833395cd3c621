"""Cluster near-duplicate documents with Order MinHash, and verify every link by banded alignment.

Plain MinHash treats a text as a set of shingles, ignoring their order and frequency. Order MinHash (Marçais,
DeBlasio, Pandey and Kingsford, 2019) labels each shingle with its occurrence number, samples the few with the
smallest hashes, and keeps them in text order. Two texts then share a signature only if they contain those shingles
in the same order, which correlates with their edit similarity.

Texts that share a signature are in the same *bucket*. Two texts are linked if their word-level edit distance is at
most 20% of the longer text's length, and classes are the connected components of the resulting graph. A bucket may
hold a third of the corpus, so its pairs are never materialized:

1. Deduplicate exact copies, and merge buckets with the same minimum node id into one *group*.
2. Align each text with one earlier text, the most frequent minimum across its buckets. This links most near
   duplicates at the cost of one alignment each. The earlier text is shuffled to each task only once, regardless of
   how many of its duplicates the task holds.
3. Exhaustively search groups that still contain multiple classes, in tiles of bounded size. Pairs within a group's
   largest class are skipped, as are texts that are already connected.

Any two similar texts that share a bucket therefore end up in the same class.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.alignment import edit_distance
from marketlake.llm.arrays import (
    ODD_MULTIPLIER,
    hash_texts,
    splitmix64_mix,
    lengths_to_offsets,
    ragged_range,
    run_starts,
    split_words,
    iter_text_slices,
)
from marketlake.operators.graph import connected_components, resolve_roots
from marketlake.runtime import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts with shingle Jaccard index j and the same shingle order share a bucket with probability 1 - (1 - j^4)^32.
# Recall is over 99.5% if a contiguous 20% of a text is rewritten, or if 5% of its words are changed at random.
# It drops to 64% if 10% of the words are changed at random.
SAMPLED_SHINGLES = 4
NUM_SIGNATURES = 32
TILE_TEXTS = 1024

_SLICE_BYTES = 1 << 18


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's class and whether its id is the one to keep. Rows with the same id share the outcome."""
    classes = near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return classes.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    sampled: int = SAMPLED_SHINGLES,
    signatures: int = NUM_SIGNATURES,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return `doc_id` and `class_id`, the minimum id in its class, for each row of `docs` (`doc_id`, `text`).

    Words are split on whitespace and lowercased. The similarity of two texts is one minus the ratio of their
    word-level edit distance to the longer text's length. A text shorter than a shingle counts as one shingle, and all
    null, empty and blank texts form one class. Rows with a null id are excluded from matching and get a null class.
    Duplicate rows get the same class, as do different texts with the same minimum id. Texts may have any length.
    Other columns are ignored. Empty input gives an empty result.
    """

    @F.arrow_udf("array<bigint>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        parts = [
            order_minhash(chunk, shingle_words, sampled, signatures)
            for chunk in iter_text_slices(texts, _SLICE_BYTES)
        ]
        flat = np.concatenate(parts).view(np.int64).ravel()
        return pa.FixedSizeListArray.from_arrays(flat, signatures).cast(
            pa.list_(pa.int64())
        )

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    sketches = checkpoint(
        docs.select(
            "doc_id", digest.alias("digest"), minhash_udf("text").alias("buckets")
        )
    )

    # Each node is a distinct text, identified by its minimum document id.
    valid_sketches = sketches.filter(F.col("doc_id").isNotNull())
    nodes = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    # Checkpoint because Spark only splits a skewed join key if the other side is not the direct output of an aggregate.
    shared_buckets = checkpoint(
        shared_buckets.filter(F.col("first") < F.col("last")).drop("last")
    )
    members = checkpoint(
        members.join(shared_buckets, "bucket")
        .groupBy("first", "node")
        .agg(F.count("*").alias("buckets"))
    )
    texts = docs.withColumnRenamed("doc_id", "node").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    texts = checkpoint(texts)

    pairs = members.filter(F.col("first") < F.col("node"))
    best_pairs = pairs.groupBy("node").agg(
        F.min_by("first", F.struct(-F.col("buckets"), "first")).alias("first")
    )
    roots = resolve_roots(
        _link_to_star_centers(build_salted_stars(best_pairs), texts, similarity)
    )

    labelled = members.join(roots, "node", "left").select(
        "first", "node", F.coalesce("parent", "node").alias("label")
    )
    tiles = _tile_mixed_groups(labelled, tile_texts)
    components = checkpoint(
        connected_components(_link_within_tiles(tiles, texts, similarity))
    )

    classes = (
        nodes.join(roots, "node", "left")
        .select("digest", F.coalesce("parent", "node").alias("node"))
        .join(components, "node", "left")
        .select("digest", F.coalesce("component", "node").alias("class_id"))
    )
    class_id = F.when(F.col("doc_id").isNotNull(), F.col("class_id"))
    return sketches.join(classes, "digest", "left").select(
        "doc_id", class_id.alias("class_id")
    )


def order_minhash(
    texts: pa.Array, shingle_words: int, sampled: int, signatures: int
) -> np.ndarray:
    """Return one row of Order MinHash signatures per text.

    Each signature uses its own hash function and combines the `sampled` lowest-hashing shingles, in text order.
    """
    shingles, counts = _hash_shingles(texts, shingle_words)
    text_shingle_keys = shingles ^ np.repeat(
        splitmix64_mix(np.arange(len(texts))), counts
    )
    order = np.argsort(text_shingle_keys, kind="stable")
    run_offsets = run_starts(text_shingle_keys[order])
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = ragged_range(
        np.zeros_like(run_offsets), np.diff(run_offsets, append=len(order))
    )
    labelled_shingles = splitmix64_mix(shingles + occurrences * ODD_MULTIPLIER)

    # Pack the hash into the high bits and the position into the low bits, so the minimum key also locates its shingle.
    positions = np.arange(len(labelled_shingles), dtype=np.uint64)
    text_offsets = lengths_to_offsets(counts)[:-1]
    hash_mask = np.uint64(0xFFFFFFFF << 32)
    result = np.empty((len(texts), signatures), np.uint64)
    for column, multiplier in enumerate(splitmix64_mix(np.arange(signatures)) | 1):
        keys = labelled_shingles * multiplier & hash_mask | positions
        sampled_positions = np.empty((sampled, len(texts)), np.int64)
        for sample in sampled_positions:
            sample[:] = np.minimum.reduceat(keys, text_offsets) & ~hash_mask
            keys[sample] |= hash_mask
        signature = np.full(len(texts), multiplier)
        for shingle in labelled_shingles[np.sort(sampled_positions, axis=0)]:
            signature = signature * ODD_MULTIPLIER + shingle
        result[:, column] = signature
    return result


def build_salted_stars(pairs: DataFrame) -> DataFrame:
    """Salt the `node`s paired with each star center (`first`), and replicate the center once per salt in use."""
    num_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
    return (
        salted.withColumn("node", F.explode(F.array("first", "node")))
        .select("first", "salt", "node")
        .distinct()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and the shingle count of each text."""
    words, word_offsets = split_words(pc.utf8_lower(texts))
    # Pad each text so that one shorter than a shingle still produces its own shingle.
    padded = np.insert(hash_texts(words), np.repeat(word_offsets[1:], shingle_words), 0)
    counts = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    starts = ragged_range(
        word_offsets[:-1] + shingle_words * np.arange(len(texts)), counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_words):
        shingles = shingles * ODD_MULTIPLIER + padded[starts + shift]
    return shingles, counts


def _tile_mixed_groups(labelled: DataFrame, tile_texts: int) -> DataFrame:
    """Assign each group's members to tiles so that every pair with different labels shares a tile.

    The group's largest class and its remaining members are split separately into parts of half a tile. Each tile
    pairs a part of the remaining members with any other part.
    """
    class_sizes = labelled.groupBy("first", "label").count()
    group_stats = class_sizes.groupBy("first").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"),
        F.ceil(2 * F.max("count") / tile_texts).alias("largest_parts"),
        F.ceil(2 * (F.sum("count") - F.max("count")) / tile_texts).alias("other_parts"),
    )
    in_largest = F.col("label") == F.col("largest")
    other_parts = F.col("other_parts")
    salt = F.xxhash64("node")
    part = F.when(
        in_largest, other_parts + F.pmod(salt, F.col("largest_parts"))
    ).otherwise(F.pmod(salt, other_parts))
    parts_to_compare = F.when(in_largest, other_parts).otherwise(
        other_parts + F.col("largest_parts")
    )
    tile = F.xxhash64("first", F.least("part", "met"), F.greatest("part", "met"))
    return (
        labelled.join(checkpoint(group_stats.filter(other_parts > 0)), "first")
        .withColumn("part", part)
        .withColumn("met", F.explode(F.sequence(F.lit(0), parts_to_compare - 1)))
        .filter(F.col("met") != F.col("part"))
        .select(tile.alias("tile"), "node", "label")
    )


def _link_to_star_centers(
    stars: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return each `node` that is similar to its star center, with the center as its `parent`."""

    def link_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = set()
        for center, node, words in _iter_rows_with_word_hashes(
            batches, "first", "node"
        ):
            # The center has the minimum node id in its star, so it sorts before the other nodes.
            if node == center:
                center_words = words
            else:
                links.update(
                    _find_spanning_links(
                        [center, node], [center_words, words], similarity
                    )
                )
        yield _build_link_batch(links, "parent", "node")

    members = (
        stars.join(texts, "node")
        .repartition("first", "salt")
        .sortWithinPartitions("first", "node")
    )
    return members.mapInArrow(link_stars, "parent bigint, node bigint")


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return enough links (`a` < `b`) between labels to connect all similar texts that share a tile."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = set()
        for _, tile in groupby(
            _iter_rows_with_word_hashes(batches, "tile", "label"), itemgetter(0)
        ):
            distinct = {(label, words.tobytes()): words for _, label, words in tile}
            links.update(
                _find_spanning_links(
                    [label for label, _ in distinct],
                    list(distinct.values()),
                    similarity,
                )
            )
        yield _build_link_batch(links, "a", "b")

    members = (
        tiles.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return members.mapInArrow(link_tiles, "a bigint, b bigint")


def _iter_rows_with_word_hashes(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield each row's values for `columns`, followed by the word hashes of its `text`."""
    for batch in batches:
        slices = (
            _hash_shingles(chunk, 1)
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES)
        )
        texts = (
            text
            for words, lengths in slices
            for text in np.split(words, lengths_to_offsets(lengths)[1:-1])
        )
        yield from zip(*(batch[name].to_pylist() for name in columns), texts)


def _build_link_batch(
    links: set[tuple[int, int]], min_col: str, max_col: str
) -> pa.RecordBatch:
    endpoints = np.array(sorted(links), np.int64).reshape(-1, 2)
    return pa.record_batch({min_col: endpoints[:, 0], max_col: endpoints[:, 1]})


def _find_spanning_links(
    classes: list[int], texts: list[np.ndarray], similarity: float
) -> Iterator[tuple[int, int]]:
    """Align each text with the earlier texts it is not yet connected to, merging labels and yielding each new link."""
    labels = np.array(classes)
    lengths = np.array([len(words) for words in texts])
    encoded = pa.array(np.concatenate(texts)).dictionary_encode()
    sequences = np.split(encoded.indices.to_numpy(), lengths_to_offsets(lengths)[1:-1])
    bags = [np.unique(sequence, return_counts=True) for sequence in sequences]
    bag_words, bag_counts = map(np.concatenate, zip(*bags))
    bag_offsets = lengths_to_offsets([len(distinct) for distinct, _ in bags])

    word_counts = np.zeros(len(encoded.dictionary), np.int64)
    for i in range(1, len(labels)):
        max_lengths = np.maximum(lengths[:i], lengths[i])
        edit_limits = np.floor((1 - similarity) * max_lengths + 1e-9).astype(np.int64)
        is_candidate = (labels[:i] != labels[i]) & (
            np.abs(lengths[:i] - lengths[i]) <= edit_limits
        )
        if not is_candidate.any():
            continue
        # Each word missing from the other text costs an edit. This lower bound prunes most pairs before alignment.
        word_counts[bags[i][0]] = bags[i][1]
        overlaps = np.minimum(
            word_counts[bag_words[: bag_offsets[i]]], bag_counts[: bag_offsets[i]]
        )
        word_counts[bags[i][0]] = 0
        min_edits = max_lengths - np.add.reduceat(overlaps, bag_offsets[:i])
        for j in np.flatnonzero(is_candidate & (min_edits <= edit_limits)):
            low, high = sorted((int(labels[j]), int(labels[i])))
            max_edits = int(edit_limits[j])
            if (
                low != high
                and edit_distance(
                    sequences[j].tolist(), sequences[i].tolist(), max_edits
                )
                <= max_edits
            ):
                labels[labels == high] = low
                yield low, high
