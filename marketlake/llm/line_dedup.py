"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Boilerplate often varies by a digit or a typo, so exact hashing is not enough. Near duplicates are found with a
partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line is split into `max_edits + 1`
segments, and any line within `max_edits` of it must contain one of them unchanged, near the same position. Each line
therefore indexes its segments by its own length, and probes with a few substrings for each possible length of a
shorter match. Lines that share a key are verified by banded bit-parallel edit distance. There are no false negatives.

1. Deduplicate exact copies to their first occurrence, so a line on every page costs no more than any other.
2. Count the join keys of the first occurrences. Only lines that share a key with another line are shuffled.
3. Compare those candidates by key in tiles of bounded size, stopping at each line's first match. Lines with a hot key
   are first rekeyed by their rarest n-grams, and known duplicates are not compared with each other.
4. Rewrite each document, keeping the first occurrences that have no earlier match.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.alignment import edit_distance
from marketlake.llm.blocks import (
    BLOCK_BYTES,
    KEY_COUNTS_SCHEMA,
    annotate_blocks,
    count_keys,
    assign_blocks,
    in_block_order,
    lookup_key_counts,
    find_duplicate_keys,
    to_sharded_keys,
    flatten_array_column,
)
from marketlake.operators.ranking import top_n_per_group

MAX_EDITS = 2
MIN_LENGTH = 30
TILE_LINES = 1024

_CHARACTER_BINS = 61
_NGRAM_LENGTH = 4
_NEIGHBOURS = 256
_CORPUS_ORDER = ("doc_id", "block", "line")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its duplicate lines removed, along with the removal counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Drop each line that equals an earlier line or is within `max_edits` character edits of one.

    Lines are split on line feeds and trimmed before comparison. Earlier means in a document with a smaller `doc_id`,
    or earlier in the same document, whether or not that line is itself kept. Lines shorter than `min_length`
    characters only match exactly, because a few edits change their meaning. Blank lines are always kept.

    Returns one row per row of `docs`: its other columns, the deduplicated `text`, `n_lines` (non-blank input lines)
    and the removal counts `n_copies` and `n_near_copies`. Null text becomes empty, and null ids sort last. Rows with
    the same id get an arbitrary but deterministic order, so one of two duplicate rows keeps its lines. Texts and
    lines may have any length. Empty input gives an empty result.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError(
            "the number of edits must be from 0 to less than the minimum length"
        )
    blocks, shards = assign_blocks(docs, block_bytes)

    def hash_lines(group_key: tuple, block: pa.Table) -> pa.Table:
        lines, doc_ids = _trimmed_lines(block)
        first_index_by_line = {
            line: i for i, line in reversed(list(enumerate(lines))) if line
        }
        indices = np.fromiter(first_index_by_line.values(), np.int32)
        columns = {
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, first_index_by_line), pa.binary()
            ),
            "doc_id": doc_ids[indices],
            "block": np.full(len(indices), group_key[0].as_py(), np.int32),
            "line": indices,
        }
        return pa.table(columns)

    def build_join_keys(
        lines: list[str], lookup: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = [
            i
            for i in flatten_array_column(lookup, "firsts").tolist()
            if len(lines[i]) >= min_length
        ]
        get_probes = cache(
            lambda length: generate_probes(length, max_edits, min_length)
        )
        hash_fn = xxhash.xxh3_64_intdigest
        hashes = (
            hash_fn(lines[i][span], seed)
            for i in indices
            for span, seed in get_probes(len(lines[i]))
        )
        line_indices = np.repeat(
            np.array(indices, np.int32),
            [len(get_probes(len(lines[i]))) for i in indices],
        )
        return to_sharded_keys(np.fromiter(hashes, np.uint64), shards), line_indices

    def count_line_keys(
        group_key: tuple, block: pa.Table, lookup: pa.Table
    ) -> pa.Table:
        return count_keys(
            group_key[0].as_py(), build_join_keys(_trimmed_lines(block)[0], lookup)[0]
        )

    def select_candidates(
        group_key: tuple, block: pa.Table, lookup: pa.Table
    ) -> pa.Table:
        lines, doc_ids = _trimmed_lines(block)
        keys, line_indices = build_join_keys(lines, lookup)
        totals = lookup_key_counts(lookup, keys)
        shared_keys = pa.table(
            {"line": line_indices, "key": keys, "total": totals}
        ).filter(totals > 1)
        shared_keys = shared_keys.group_by("line", use_threads=False).aggregate(
            [("key", "list"), ("total", "list")]
        )
        indices = shared_keys["line"].to_numpy()
        columns = {
            "doc_id": doc_ids[indices],
            "block": np.full(len(indices), group_key[0].as_py(), np.int32),
            "line": indices,
            "content": pa.array([lines[i] for i in indices], pa.string()),
            "key": shared_keys["key_list"],
            "total": shared_keys["total_list"],
        }
        return pa.table(columns)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        duplicate_ids = set()
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for _, tile in groupby(rows, itemgetter(0)):
            _, line_ids, lines, duplicate_flags = zip(*tile)
            duplicate_ids.update(
                compress(
                    line_ids, _flag_near_duplicates(lines, duplicate_flags, max_edits)
                )
            )
        packed_ids = np.fromiter(duplicate_ids, np.int64)
        yield pa.record_batch(
            {
                "block": (packed_ids >> 32).astype(np.int32),
                "line": packed_ids.astype(np.int32),
            }
        )

    digests = blocks.groupBy("block").applyInArrow(
        hash_lines, "digest binary, doc_id bigint, block int, line int"
    )
    first_seen = (
        digests.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "block", "line")).alias("first"))
        .select("first.*")
    )
    first_seen = first_seen.groupBy("block").agg(F.collect_list("line").alias("firsts"))

    key_counts = (
        blocks.groupBy("block")
        .cogroup(first_seen.groupBy("block"))
        .applyInArrow(count_line_keys, KEY_COUNTS_SCHEMA)
    )
    lookup = first_seen.unionByName(
        find_duplicate_keys(key_counts), allowMissingColumns=True
    )
    schema = "doc_id bigint, block int, line int, content string, key array<bigint>, total array<bigint>"
    candidates = (
        blocks.groupBy("block")
        .cogroup(lookup.groupBy("block"))
        .applyInArrow(select_candidates, schema)
    )

    near_duplicates = (
        assign_lines_to_tiles(
            _add_reusable_shuffle(candidates), max_edits, min_length, tile_lines
        )
        .repartition("tile")
        .sortWithinPartitions("tile", *_CORPUS_ORDER)
        .selectExpr(
            "tile",
            "shiftleft(bigint(block), 32) | line AS place",
            "content",
            "is_repeat",
        )
        .mapInArrow(verify_tiles, "block int, line int")
        .groupBy("block")
        .agg(F.collect_set("line").alias("near_copies"))
    )
    findings = first_seen.unionByName(near_duplicates, allowMissingColumns=True)
    schema = "text string, n_lines bigint, n_copies bigint, n_near_copies bigint"
    return annotate_blocks(blocks, findings, _rewrite_texts, schema)


def assign_lines_to_tiles(
    candidates: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    """Replicate lines into bounded tiles, so each is compared with the lines within `max_edits` that share its `key`.

    Lines generated from one template share its segments without being near duplicates. Lines with a hot key are
    therefore rekeyed by their rarest n-grams, which come from the parts that vary. One edit changes at most n of the
    n-grams, so two lines within `max_edits` still share one of them (Xiao, Wang and Lin, "Ed-Join", 2008).

    Lines that differ only by a counter have too few rare n-grams for that, but nearly all have an earlier match among
    their neighbours in sort order. These are flagged `is_repeat` and only need comparing with unflagged lines.
    """
    id_cols = ["block", "line"]
    hot_threshold = 2 * tile_lines
    ngram_size = min(_NGRAM_LENGTH, min_length // (max_edits + 1))

    def with_counts(df: DataFrame, **counts: Column) -> DataFrame:
        totals = (
            F.sum(count).over(Window.partitionBy("key")).alias(name)
            for name, count in counts.items()
        )
        return df.join(df.groupBy("key", "block").agg(*totals), ["key", "block"])

    def count_parts(count: Column) -> Column:
        return F.greatest(F.ceil(2 * count / tile_lines), F.lit(1))

    by_segment = candidates.select(
        *_CORPUS_ORDER, "content", F.inline(F.arrays_zip("key", "total"))
    )
    by_segment = by_segment.filter(F.col("total") <= hot_threshold).withColumns(
        {"is_repeat": F.lit(False), "repeats": F.lit(0)}
    )
    hot_lines = _add_reusable_shuffle(
        _flag_neighbour_duplicates(
            candidates.filter(F.array_max("total") > hot_threshold), max_edits
        )
    )
    ngrams = F.array_distinct(
        F.regexp_extract_all("content", F.lit(f"(?s)(?=(.{{{ngram_size}}}))."), 1)
    )
    keyed = hot_lines.select(
        *id_cols, "is_repeat", F.explode(ngrams).alias("key")
    ).withColumn("key", F.xxhash64("key"))
    rarest = top_n_per_group(
        with_counts(keyed, total=F.count("*")),
        id_cols,
        ["total", "key"],
        max_edits * ngram_size + 1,
    )
    rarest = with_counts(
        rarest.drop("total"), total=F.count("*"), repeats=F.count_if("is_repeat")
    )
    by_ngram = rarest.filter(F.col("total") > 1).join(
        hot_lines.drop("is_repeat"), id_cols
    )

    # Salt each key's unflagged and flagged lines into separate parts. A tile pairs an unflagged part with any other.
    # Nearly all keys have one part of each kind, and therefore a single tile.
    is_repeat = F.col("is_repeat")
    salt = F.xxhash64(*id_cols)
    unflagged_parts = count_parts(F.col("total") - F.col("repeats"))
    flagged_parts = count_parts(F.col("repeats"))
    parts_to_compare = F.when(is_repeat, unflagged_parts).otherwise(
        unflagged_parts + flagged_parts
    )
    tile = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return (
        by_segment.unionByName(by_ngram)
        .withColumn(
            "part",
            F.when(is_repeat, unflagged_parts + F.pmod(salt, flagged_parts)).otherwise(
                F.pmod(salt, unflagged_parts)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts_to_compare - 1)))
        .filter(F.col("other") != F.col("part"))
        .select(tile.alias("tile"), *_CORPUS_ORDER, "content", "is_repeat")
    )


def generate_probes(
    length: int, max_edits: int, min_length: int
) -> list[tuple[slice, int]]:
    """Return the probe slices for a line of this length, each with a hash seed encoding (match length, segment).

    At least one unedited segment has no more edits before it than segments before it, and likewise after it. This
    bounds how far the segment can have shifted. The probes include the line's own segments.
    """
    num_segments, probes = max_edits + 1, []
    for match_length in range(max(length - max_edits, min_length), length + 1):
        for segment in range(num_segments):
            start = match_length * segment // num_segments
            end = match_length * (segment + 1) // num_segments
            length_diff = length - match_length
            num_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - num_after),
                min(segment, length_diff + num_after) + 1,
            ):
                probes.append(
                    (
                        slice(start + shift, end + shift),
                        match_length * num_segments + segment,
                    )
                )
    return probes


def _add_reusable_shuffle(lines: DataFrame) -> DataFrame:
    """Shuffle lines as whole rows so that multiple branches of the query plan can reuse the same exchange.

    A checkpoint would truncate the lineage and prevent the final pass from reusing the shuffle of the texts.
    """
    return (
        lines.select("block", F.array(F.struct("*")).alias("row"))
        .repartition("block")
        .select(F.inline("row"))
    )


def _flag_neighbour_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add `is_repeat` to distinct lines: whether an earlier line nearby in sort order is within `max_edits`."""

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NEIGHBOURS):
                chunk = batch.slice(start, _NEIGHBOURS).sort_by(
                    [(name, "ascending") for name in _CORPUS_ORDER]
                )
                duplicate_flags = _flag_near_duplicates(
                    chunk["content"].to_pylist(), [False] * len(chunk), max_edits
                )
                yield chunk.append_column(
                    "is_repeat", pa.array(duplicate_flags, pa.bool_())
                )

    ordered = (
        lines.select(*_CORPUS_ORDER, "content")
        .repartitionByRange("content")
        .sortWithinPartitions("content")
    )
    return ordered.mapInArrow(
        flag_partition,
        "doc_id bigint, block int, line int, content string, is_repeat boolean",
    )


def _split_lines(block: pa.Table) -> Iterator[list[str]]:
    return (
        text.as_py().decode(errors="replace").split("\n")
        for text in block["text"].cast(pa.binary())
    )


def _trimmed_lines(block: pa.Table) -> tuple[list[str], np.ndarray]:
    """Return a block's trimmed lines and the document id of each. Line indices are stable across passes."""
    block = in_block_order(block)
    lines = []
    counts = []
    for doc_lines in _split_lines(block):
        lines.extend(map(str.strip, doc_lines))
        counts.append(len(doc_lines))
    return lines, np.repeat(block["doc_id"].to_numpy(), counts)


def _flag_near_duplicates(
    lines: Sequence[str], duplicate_flags: Sequence[bool], max_edits: int
) -> list[bool]:
    """Return whether each line is already flagged or is 1 to `max_edits` edits away from an earlier line."""
    code_points = (np.frombuffer(line.encode("utf-32-le"), "<u4") for line in lines)
    histograms = np.array(
        [
            np.bincount(codes % _CHARACTER_BINS, minlength=_CHARACTER_BINS)
            for codes in code_points
        ]
    )

    def has_earlier_match(i: int) -> bool:
        # An edit changes at most two character counts by one, which prunes most pairs before alignment.
        candidates = np.flatnonzero(
            np.abs(histograms[:i] - histograms[i]).sum(axis=1) <= 2 * max_edits
        )
        return any(
            0 < edit_distance(lines[j], lines[i], max_edits) <= max_edits
            for j in candidates
        )

    return [
        is_flagged or (i > 0 and has_earlier_match(i))
        for i, is_flagged in enumerate(duplicate_flags)
    ]


def _rewrite_texts(block: pa.Table, findings: pa.Table) -> dict:
    first_seen, block_near_dups = (
        set(flatten_array_column(findings, name).tolist())
        for name in ("firsts", "near_copies")
    )
    columns, start = {"text": [], "n_lines": [], "n_copies": [], "n_near_copies": []}, 0
    for lines in _split_lines(block):
        non_blank = {i for i, line in enumerate(lines, start) if line.strip()}
        exact_dups, near_dups = non_blank - first_seen, non_blank & block_near_dups
        deduped = (
            line
            for i, line in enumerate(lines, start)
            if i not in exact_dups and i not in near_dups
        )
        for values, value in zip(
            columns.values(),
            ("\n".join(deduped), len(non_blank), len(exact_dups), len(near_dups)),
        ):
            values.append(value)
        start += len(lines)
    return columns
