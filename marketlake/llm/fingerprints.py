"""Homomorphic multiset fingerprints of documents, implemented using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of those vectors modulo 2^32 in
every lane (Bellare and Micciancio, 1997). The sum is order-independent, so documents with the same paragraphs have the
same fingerprint. It can also be updated incrementally by adding inserted paragraphs and subtracting deleted ones.

A vector has four parts:

- lane 0 is always 1, so its sum is the paragraph count;
- the next `DENSE_LANES` hold the paragraph's SHA-256, which makes the probability of a collision negligible;
- of the next `SPARSE_LANES`, a paragraph sets exactly one. An edit therefore changes few of them, and the number of
  lanes that differ between two fingerprints estimates the number of differing paragraphs;
- the remaining `RARE_LANES` are set with geometrically decreasing probability. They extend the estimate's range to
  documents that differ in so many paragraphs that no sparse lane matches.

The width protects against accidental collisions, not against an adversary who crafts many paragraphs to hit a given sum.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DENSE_LANES = 8
SPARSE_LANES = 119
RARE_LANES = 128
LANES = 1 + DENSE_LANES + SPARSE_LANES + RARE_LANES

# The probability of setting a rare lane halves every six lanes, enough to cover a text's maximum paragraph count.
_RARE_LANE_DECAY = 0.5 ** (1 / 6)
_RARE_SHARE = _RARE_LANE_DECAY / (1 - _RARE_LANE_DECAY) / SPARSE_LANES
_LANE_MASK = 2**32 - 1
_LANE_DIGITS = 8


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from each document's full `text`.

    Rows are processed independently: there is no shuffle, duplicates get equal values, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the `LANES` sums over a text's paragraphs, defined as its trimmed, non-blank lines.

    Every occurrence of a paragraph is counted. Text can be any length; null or blank text gives all zeros.
    """

    def assign_lanes(digest: Column) -> Column:
        sparse_lane = 1 + DENSE_LANES + F.pmod(F.hash(digest), SPARSE_LANES)
        sparse_value = F.xxhash64(digest).bitwiseAND(_LANE_MASK).bitwiseOR(1)
        draw = (F.shiftrightunsigned(F.xxhash64(digest), 32) + 1) / 2**32
        rare_lane = (
            LANES
            - RARE_LANES
            + F.floor(F.log(draw / _RARE_SHARE) / math.log(_RARE_LANE_DECAY))
        )
        lanes = sparse_lane.alias("lane"), F.when(
            draw <= _RARE_SHARE, rare_lane.cast("int")
        ).alias("rare_lane")
        return F.struct(digest.alias("digest"), *lanes, sparse_value.alias("value"))

    def add_paragraph(sums: Column, paragraph: Column) -> Column:
        def update_lane(total: Column, lane: Column) -> Column:
            hex_digits = paragraph["digest"].substr(
                (lane - 1) * _LANE_DIGITS + 1, F.lit(_LANE_DIGITS)
            )
            is_set = (lane == paragraph["lane"]) | (lane == paragraph["rare_lane"])
            sparse_sum = F.when(is_set, total + paragraph["value"]).otherwise(total)
            dense_sum = total + F.conv(hex_digits, 16, 10).cast("long")
            return (
                F.when(lane > DENSE_LANES, sparse_sum)
                .when(lane > 0, dense_sum)
                .otherwise(total + 1)
            )

        return F.transform(sums, update_lane)

    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )
    hashes = F.transform(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256)), assign_lanes
    )
    sums = F.aggregate(
        hashes, F.array_repeat(F.lit(0).cast("long"), LANES), add_paragraph
    )
    return F.transform(sums, lambda total: total.bitwiseAND(_LANE_MASK))


def insert(doc_fingerprint: Column, inserted: Column) -> Column:
    """Return a document's fingerprint after adding the paragraphs whose fingerprint is `inserted`."""
    return F.zip_with(
        doc_fingerprint, inserted, lambda a, b: (a + b).bitwiseAND(_LANE_MASK)
    )


def delete(doc_fingerprint: Column, deleted: Column) -> Column:
    """Return a document's fingerprint after removing the paragraphs whose fingerprint is `deleted`."""
    return F.zip_with(
        doc_fingerprint, deleted, lambda a, b: (a - b).bitwiseAND(_LANE_MASK)
    )


def estimate_similarity(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two documents' paragraphs from their fingerprints.

    Return 1 for equal fingerprints, including those of two empty texts, and 0 if no nonzero sparse or rare lane matches.
    """
    sparse_a, sparse_b = (
        F.slice(lanes, 2 + DENSE_LANES, SPARSE_LANES + RARE_LANES) for lanes in (a, b)
    )
    matching_lanes = F.array_compact(
        F.zip_with(sparse_a, sparse_b, lambda x, y: F.when(x == y, x))
    )
    num_differing = F.lit(_build_difference_lookup())[F.size(matching_lanes)]
    num_paragraphs = a[0] + b[0]
    similarity = F.greatest(
        F.try_divide(num_paragraphs - num_differing, num_paragraphs + num_differing),
        F.lit(0.0),
    )
    return (
        F.when(a == b, 1.0)
        .when(F.array_max(matching_lanes) > 0, similarity)
        .otherwise(0.0)
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint from a hex string. Inverse of `to_hex`."""
    lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


@cache
def _build_difference_lookup() -> list[float]:
    """Build a lookup from the number of matching sparse and rare lanes to the estimated differing paragraph count."""
    probabilities = [
        _RARE_LANE_DECAY ** max(lane + 1 - SPARSE_LANES, 0) / SPARSE_LANES
        for lane in range(SPARSE_LANES + RARE_LANES)
    ]
    num_differing, lookup = 1.0, []
    for num_matching_lanes in reversed(range(len(probabilities) + 1)):
        while sum((1 - p) ** num_differing for p in probabilities) > max(
            num_matching_lanes, 0.5
        ):
            num_differing *= 1.01
        lookup.append(num_differing)
    return lookup[::-1]
