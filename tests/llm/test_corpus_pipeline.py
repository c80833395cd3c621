"""Tests that every pipeline stage takes effect and that clean documents reach the token sequences unchanged."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (40, generate_text(Random(2), 50_000)),
    (50, "twice"),
    (50, "twice"),
    (None, "no id"),
]


def write_corpus(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    attributes = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    documents(spark, rows).withColumns(attributes).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_stages_remove_low_quality_and_duplicate_content(spark, tmp_path):
    rng = Random(1)
    clean = {doc_id: generate_text(rng, 100) for doc_id in range(20)}
    clean |= {
        doc_id: generate_text(rng, 700).replace("\n", " ") for doc_id in range(20, 30)
    }
    clean[19] = "\n".join(generate_text(rng, 48).replace("\n", " ") for _ in range(10))
    low_quality = {
        doc_id: "### ".join(words(rng, 80)).upper() for doc_id in range(30, 40)
    }
    unique_text = generate_text(rng, 90)
    duplicates = {
        40: clean[0],
        41: f"{unique_text}\n{clean[1].splitlines()[0]}!",
        42: clean[20].replace(". ", ". Changed ", 3),
        43: f"{generate_text(rng, 90)}<{clean[21][200:700]}>",
        44: "\n".join(
            line + " Changed." * (i % 2)
            for i, line in enumerate(clean[19].splitlines())
        ),
    }
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | low_quality if doc_id % 4
    ]
    folder = write_corpus(
        spark, tmp_path, list((clean | low_quality | duplicates).items()), labels
    )

    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()

    stage_outputs = [
        spark.read.parquet(f"{folder}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [{row.doc_id for row in rows} - set(clean) for rows in stage_outputs] == [
        {40, 41, 42, 43, 44},
        {41, 42, 43, 44},
        {41, 43, 44},
        {41, 43},
    ]
    assert all(
        row[2:] == (None, "web", len(row.text))
        for rows in stage_outputs
        for row in rows
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    token_ids = defaultdict(list)
    for piece in sorted(pieces):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == clean | {
        41: unique_text,
        43: duplicates[43].replace(clean[21][200:700], ""),
    }


def test_failed_run_resumes_after_last_completed_stage_and_rejects_different_input(
    spark, tmp_path, monkeypatch
):
    def flaky_stage(spark, docs, _):
        counts.append(docs.count())
        return docs.filter(
            F.raise_error("stopped").isNull()
            if len(counts) == 2
            else F.col("doc_id") > len(counts)
        )

    counts, output = [], str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    folder, other_folder = (
        write_corpus(spark, tmp_path / text, [(n, text) for n in range(6)], [])
        for text in "ab"
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, folder, output)

    assert [corpus_pipeline.run(spark, folder, output).count() for _ in range(2)] == [
        2,
        2,
    ]
    assert counts == [6, 4, 4]
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, other_folder, output)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]

    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[:-1]
    )
    # Both deduplication stages drop one duplicate row. Near-duplicate removal also drops two of the three blank texts.
    assert [len(result.collect()) for result in results[:-1]] == (
        [12, 11, 9, 12] if rows else [0] * 4
    )
    assert results[-1].filter("piece = 0").count() == len(rows)
