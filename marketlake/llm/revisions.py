"""Compare documents with adjacent documents and with their own edited versions, using only fingerprints.

Like the fingerprints module, this uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    to_hex,
)

RANGES_PER_PARTITION = 4


def with_next_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `text` and `fingerprint`, plus `next_text` and `next_fingerprint`.

    Documents are ordered by descending id, wrapping around from the last to the first. Ties are broken by text, and
    null ids sort last. Null text is treated as empty, and there is no limit on text length.
    Other columns are ignored. Empty input yields empty output.
    """
    docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    # Range-partition by id, using actual ids as boundaries. Replicate each boundary row into the next higher range
    # (the maximum id wraps to the lowest range), so a window over each range finds every document's successor.
    num_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    quantiles, max_id = docs.agg(
        F.percentile_approx("place", fractions, 2 * num_ranges), F.max("place")
    ).first()
    boundaries = sorted({*(quantiles or []), max_id or 0})
    bucketed = docs.withColumn("home", _count_below(F.col("place"), boundaries))
    is_boundary = F.get(F.lit(boundaries), F.col("home")) == F.col("place")
    replicated = bucketed.withColumn(
        "visitor",
        F.explode(F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))),
    )
    replicated = replicated.withColumn(
        "range", (F.col("home") + F.col("visitor").cast("int")) % len(boundaries)
    )

    range_window = Window.partitionBy("range").orderBy(
        "visitor", F.desc("place"), "text"
    )
    return (
        fingerprint_documents(replicated.repartition("range"))
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(range_window)
                for name in ("text", "fingerprint")
            }
        )
        .filter(~F.col("visitor"))
        .select("doc_id", "text", "fingerprint", "next_text", "next_fingerprint")
    )


def compare_with_edits(paired_docs: DataFrame) -> DataFrame:
    """Estimate each document's similarity to its edited version and to the next document.

    Expects the output of `with_next_documents` plus an `edited` text column. Returns `doc_id`, the text length, the
    edited text's checksum, the original and edited fingerprints in hex, `near_edited` and `near_next`.
    """
    return paired_docs.withColumn(
        "edited_fingerprint", fingerprint(F.col("edited"))
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        to_hex(F.col("fingerprint")).alias("fingerprint"),
        to_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        estimate_similarity(F.col("fingerprint"), F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        estimate_similarity(F.col("fingerprint"), F.col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def _count_below(value: Column, boundaries: list[int]) -> Column:
    """Count the sorted `boundaries` that are less than `value`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(F.lit(boundaries), count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
