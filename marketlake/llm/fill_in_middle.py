"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two token boundaries into a prefix, a middle and a suffix, and the middle is moved to the end.
The split points and format are derived from a hash of the document ID, so reruns and task retries are deterministic.

Boundaries are stored in a Roaring-style bitmap (Lemire, Ssi-Yan-Kai and Kaser, 2016). Each chunk of 65,536 positions
uses whichever container is smallest: an array where tokens are long, runs where every character is a token, and a
bitmap for ordinary prose. The k-th boundary is found by a binary search over the containers' cumulative
cardinalities and a select within one container, so the tokens themselves are never materialized.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import get_text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIM_RATE_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

CONTAINER_POSITIONS = 1 << 16

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(tokens[1:low], ''), '') AS head,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def fill_in_middle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's FIM format and split lengths, with checksums of the transformed and restored text."""
    transformed = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return transformed.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    fim_rate_percent: int = FIM_RATE_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Apply FIM to `docs` (`doc_id`, `text`) and add `form`, `n_tokens`, `prefix_chars` and `middle_chars`.

    A token is a run of ASCII letters or any other single character. Format `psm` is `<P>`prefix`<S>`suffix`<M>`middle
    and `spm` puts the suffix first. Format `plain` leaves the text unchanged and has null lengths; it is also used for
    empty texts and for texts containing a sentinel, which could not be restored. Use a different `seed` per epoch.

    Null text becomes empty, and invalid UTF-8 bytes become U+FFFD. Text length is limited only by Spark's string size,
    and equal split points give an empty middle. Rows with the same ID, or a null ID, get the same random draws. Other
    columns pass through unless a new column has the same name. No shuffle is needed; empty input gives empty output.
    """

    @F.arrow_udf("struct<n_tokens bigint, first bigint, second bigint>")
    def find_split_points(texts: pa.Array, draws: pa.Array) -> pa.Array:
        (data, offsets), splits = get_text_buffers(texts), np.empty(
            (3, len(texts)), np.int64
        )
        for i, draw_pair in enumerate(draws.to_pylist()):
            boundaries = token_boundaries(data[offsets[i] : offsets[i + 1]])
            splits[:, i] = len(boundaries) - 1, *sorted(
                boundaries.select(draw % len(boundaries)) for draw in draw_pair
            )
        return pa.StructArray.from_arrays(list(splits), ["n_tokens", "first", "second"])

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    has_sentinel = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    use_fim = (text != "") & ~has_sentinel & (draws[2] % 100 < fim_rate_percent)
    is_suffix_first = draws[3] % 100 < suffix_first_percent

    splits = find_split_points(text, F.array(*draws[:2]))
    middle_start = splits["first"]
    middle_end = splits["second"]
    prefix = F.concat(F.lit(PREFIX), F.left(text, middle_start))
    middle = F.concat(
        F.lit(MIDDLE), F.substr(text, middle_start + 1, middle_end - middle_start)
    )
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, middle_end + 1))
    context = F.when(is_suffix_first, F.concat(suffix, prefix)).otherwise(
        F.concat(prefix, suffix)
    )
    return docs.withColumns(
        {
            "text": F.when(use_fim, F.concat(context, middle)).otherwise(text),
            "form": F.when(~use_fim, "plain")
            .when(is_suffix_first, "spm")
            .otherwise("psm"),
            "n_tokens": splits["n_tokens"],
            "prefix_chars": F.when(use_fim, middle_start),
            "middle_chars": F.when(use_fim, middle_end - middle_start),
        }
    )


def restore_original_text(fim_text: Column, form: Column) -> Column:
    """Reconstruct the original text using only the `text` and `form` columns returned by `fill_in_middle`."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(fim_text, end_sentinel, 1), start_sentinel, -1
        )

    middle = F.substring_index(fim_text, MIDDLE, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(PREFIX, SUFFIX), middle, extract_between(SUFFIX, MIDDLE)
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(PREFIX, MIDDLE), middle, extract_between(SUFFIX, PREFIX)
            ),
        )
        .otherwise(fim_text)
    )


class ArrayContainer:
    """Container that stores its members as a sorted uint16 array."""

    def __init__(self, mask: np.ndarray):
        self.members = np.flatnonzero(mask).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        return int(self.members[rank])


class BitmapContainer:
    """Container that stores one bit per position, packed into 64-bit words."""

    def __init__(self, mask: np.ndarray):
        packed = np.packbits(mask, bitorder="little").tobytes()
        self.words = np.frombuffer(packed + bytes(-len(packed) % 8), "<u8")

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        word_index, rank = _locate_rank(np.bitwise_count(self.words), rank)
        word = int(self.words[word_index])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class RunContainer:
    """Container that stores each run of consecutive members as its first and last value, both uint16."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self.firsts = edges[::2].astype(np.uint16)
        self.lasts = (edges[1::2] - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based rank."""
        run_index, rank = _locate_rank(
            self.lasts.astype(np.int64) - self.firsts + 1, rank
        )
        return int(self.firsts[run_index]) + rank


class BoundarySet:
    """Roaring-style set of the positions where a mask is true. Empty chunks have no container."""

    def __init__(self, mask: np.ndarray):
        self.starts = []
        self.containers = []
        self.cumulative = [0]
        for start in range(0, len(mask), CONTAINER_POSITIONS):
            chunk = mask[start : start + CONTAINER_POSITIONS]
            if cardinality := int(np.count_nonzero(chunk)):
                num_runs = cardinality - np.count_nonzero(chunk[1:] & chunk[:-1])
                sizes = {
                    ArrayContainer: 2 * cardinality,
                    RunContainer: 4 * num_runs,
                    BitmapContainer: len(chunk) / 8,
                }
                self.starts.append(start)
                self.containers.append(min(sizes, key=sizes.get)(chunk))
                self.cumulative.append(self.cumulative[-1] + cardinality)

    def __len__(self) -> int:
        return self.cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the position with the given zero-based rank."""
        index = bisect_right(self.cumulative, rank) - 1
        return self.starts[index] + self.containers[index].select(
            rank - self.cumulative[index]
        )


def token_boundaries(utf8: np.ndarray) -> BoundarySet:
    """Return the code point offsets of each token's start and of the end of the text."""
    is_letter = _IS_LETTER[utf8[utf8 & 0xC0 != 0x80]]
    is_boundary = np.ones(len(is_letter) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    return BoundarySet(is_boundary)


def _locate_rank(group_sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Map a rank across consecutive groups to a group index and the rank within that group."""
    group_ends = np.cumsum(group_sizes, dtype=np.int64)
    group_index = int(np.searchsorted(group_ends, rank, "right"))
    return group_index, rank - int(group_ends[group_index] - group_sizes[group_index])
