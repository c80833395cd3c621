"""Tests that fingerprints are sums over paragraphs: order-independent, updatable and similarity-preserving."""

import hashlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import fingerprints
from marketlake.llm.fingerprints import (
    delete,
    fingerprint,
    fingerprint_documents,
    from_hex,
    insert,
    estimate_similarity,
    to_hex,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_dense_lanes_are_sums_of_sha256(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb\na", "a\nb\na", generate_text(Random(1), 30_000)]
    result = fingerprint_documents(
        documents(spark, list(enumerate(texts))).withColumn(
            "fingerprint", F.lit("stale")
        )
    )

    for row in result.collect():
        paragraphs = [
            line.strip(" \t\r")
            for line in (row.text or "").split("\n")
            if line.strip(" \t\r")
        ]
        digests = np.frombuffer(
            b"".join(hashlib.sha256(line.encode()).digest() for line in paragraphs),
            ">u4",
        )
        assert row.fingerprint[:9] == [
            len(paragraphs),
            *digests.reshape(-1, 8).sum(axis=0, dtype=np.uint32),
        ]
        assert len(row.fingerprint) == fingerprints.LANES


def test_fingerprints_ignore_order_and_update_incrementally(spark):
    def fingerprint_text(text: str):
        return fingerprint(F.lit(text))

    checks = spark.range(1).select(
        fingerprint_text("a\nb\nc") == fingerprint_text("c\r\n\n a\nb\n"),
        fingerprint_text("a\nb") != fingerprint_text("a\nb\nb"),
        insert(fingerprint_text("a\nb"), fingerprint_text("c\na"))
        == fingerprint_text("a\na\nb\nc"),
        delete(fingerprint_text("a\nb\nc"), fingerprint_text("b"))
        == fingerprint_text("a\nc"),
        insert(
            delete(fingerprint_text("a"), fingerprint_text("z")), fingerprint_text("z")
        )
        == fingerprint_text("a"),
        from_hex(to_hex(fingerprint_text("a\nb"))) == fingerprint_text("a\nb"),
    )

    assert all(checks.first())


@pytest.mark.parametrize("size", [4, 40, 120])
def test_similarity_approximates_paragraph_jaccard_index(spark, size):
    def make_text(start: int) -> str:
        return "\n".join(f"Paragraph {number}" for number in range(start, start + size))

    offsets = [0, size // 4, size // 2, size]
    pairs = [(make_text(0), make_text(offset)) for offset in offsets] + [
        ("", None),
        ("", "a"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns({name: fingerprint(F.col(name)) for name in "ab"})

    actual = [
        row[0]
        for row in df.select(estimate_similarity(F.col("a"), F.col("b"))).collect()
    ]

    assert actual == [
        1,
        pytest.approx(0.6, abs=0.1),
        pytest.approx(1 / 3, abs=0.12),
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("size", [3000, 30_000])
def test_similarity_stays_accurate_when_thousands_of_paragraphs_differ(spark, size):
    texts = [
        "\n".join(map(str, range(start, start + size)))
        for start in (0, size // 10, size)
    ]
    df = spark.createDataFrame([texts], "a string, b string, c string")
    df = df.withColumns({name: fingerprint(F.col(name)) for name in "abc"})

    actual = df.select(
        estimate_similarity(F.col("a"), F.col("b")),
        estimate_similarity(F.col("a"), F.col("c")),
    ).first()

    assert actual == (pytest.approx(9 / 11, abs=0.1), 0)


def test_plan_has_no_python_udf_or_shuffle(spark, tmp_path, capsys):
    documents(spark, []).write.parquet(f"{tmp_path}/documents")
    result = fingerprint_documents(spark.read.parquet(f"{tmp_path}/documents"))

    result.explain()

    plan = capsys.readouterr().out
    assert result.collect() == [] and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
