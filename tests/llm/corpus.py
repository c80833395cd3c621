"""Small synthetic test corpora generated from random syllables."""

from datetime import datetime
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sa vé ßo ni dor pe qua zi ñu bel 字".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0\x0b\x0c",
    "Ünï😀 ÇODE and　more\u0085",
    "a" * 300,
    "\n\nend.\n",
]
# Column names that the operators use internally.
CLASHING_COLUMNS = "block row shard key line tile node label digest bucket score n_lines kept offset salt host".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate a text of about `n_words` words, with one sentence per line."""
    return "\n".join(
        " ".join(words(rng, min(12, n_words - i))).capitalize() + "."
        for i in range(0, n_words, 12)
    )


def mutate(rng: Random, items: list, n_edits: int, alphabet: list) -> list:
    """Return a copy of `items` with `n_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        index = rng.randint(0, len(items))
        n_removed, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[index : index + n_removed] = rng.choices(alphabet, k=n_inserted)
    return items


def levenshtein(a, b) -> int:
    """Compute the edit distance by evaluating the full dynamic programming table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) with extra columns whose names and types could conflict with an operator."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")) | {
        "seen.at": F.lit(datetime(2025, 1, 2, 3))
    }
    return (
        spark.createDataFrame(rows, "doc_id bigint, text string")
        .coalesce(3)
        .withColumns(extra_columns)
    )
