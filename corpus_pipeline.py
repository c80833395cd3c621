"""Corpus pipeline: quality filtering, line/document/span deduplication, tokenization and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last return
the `documents` schema, dropping extra columns and recomputing `n_chars` if the text changed. Null text is treated as
empty, null ids and attributes pass through, text length is unbounded, and empty input produces empty output.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.folders import Folder
from marketlake.llm.line_dedup import remove_repeated_lines
from marketlake.llm.near_dedup import SIMILARITY, near_duplicate_classes
from marketlake.llm.packing import (
    estimate_shard_count,
    tokenize_into_pieces,
    pack_pieces,
)
from marketlake.llm.quality import THRESHOLD, fit_quality_model, quality_score
from marketlake.llm.repeated_spans import remove_repeated_spans
from marketlake.runtime import create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop documents that score below the threshold.

    If there are no labels, all documents are kept. Documents with identical text are kept or dropped together.
    """
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select(DOCUMENT_COLUMNS).filter(
        quality_score(F.col("text"), model) >= THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents whose lines were all removed.

    Of two duplicate rows, only one keeps its lines.
    """
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    n_removed = F.col("n_copies") + F.col("n_near_copies")
    filtered_df = deduped_df.filter((n_removed == 0) | (n_removed < F.col("n_lines")))
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows."""
    duplicates_df = near_duplicate_classes(docs).filter(
        F.col("doc_id") != F.col("class_id")
    )
    # The join output is already partitioned by id, so `distinct` needs no extra shuffle.
    return (
        docs.select(DOCUMENT_COLUMNS)
        .join(duplicates_df.hint("merge"), "doc_id", "left_anti")
        .distinct()
    )


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that occur in earlier documents, and drop documents that consist mostly of such spans.

    These are usually near duplicates that document-level deduplication missed because line deduplication had already
    reduced them to their changed lines. Rows with the same id are not deduplicated against each other.
    """
    deduped_df = remove_repeated_spans(
        docs.select(DOCUMENT_COLUMNS), whole_characters=True
    )
    deduped_df = deduped_df.withColumn("text", F.col("kept").cast("string"))
    has_unique_text = (F.length("kept") > (1 - SIMILARITY) * F.col("n_bytes")) & F.col(
        "text"
    ).rlike(r"\S")
    filtered_df = deduped_df.filter((F.size("spans") == 0) | has_unique_text)
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document chunk, with its token ids and its position in a training sequence.

    Duplicate rows are packed separately.
    """
    return pack_pieces(tokenize_into_pieces(docs), estimate_shard_count(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_spans),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage is checkpointed to Parquet, so losing an executor costs at most part of one stage. Checkpoints go under
    `output_dir` if given, otherwise to the shared scratch folder for the lifetime of the application. An interrupted
    run resumes after its last completed stage. Raises ValueError if `output_dir` was built from different input.
    """
    folder = Folder(spark, output_dir or create_scratch_folder(spark, "corpus"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    if output_dir:
        _validate_input_checksum(
            folder, docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
        )
    for name, stage in STAGES:
        # Leave incomplete output in place and retry the stage in a sibling folder.
        attempt_dirs = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
        stage_dir = next(
            path
            for path in attempt_dirs
            if not folder.exists(path) or folder.exists(f"{path}/_SUCCESS")
        )
        if not folder.exists(stage_dir):
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{stage_dir}")
        docs = spark.read.parquet(f"{folder.path}/{stage_dir}")
    return docs


def _validate_input_checksum(folder: Folder, *input_dfs: DataFrame) -> None:
    """Store a checksum of the inputs in the folder, raising ValueError if it differs from an existing one."""
    hash_sums = [
        df.select(F.sum(F.xxhash64("*").cast("decimal(38)"))).first()[0]
        for df in input_dfs
    ]
    checksum = repr(hash_sums).encode()
    if folder.read("_inputs") not in (None, checksum):
        raise ValueError(f"{folder.path} holds the stages of other input")
    folder.write("_inputs", checksum)
