"""Tests for repeated span removal against a brute-force search of all byte windows in earlier documents."""

import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.repeated_spans import (
    build_bounded_lcp_array,
    remove_repeated_spans,
    repeated_span_report,
    build_suffix_array,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate, generate_text


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in encoded_docs:
        for i in range(len(data) - length + 1):
            min_rank_by_window[data[i : i + length]] = min(
                rank, min_rank_by_window.get(data[i : i + length], rank)
            )
    result = []
    for doc_id, rank, data in encoded_docs:
        mask = bytearray(b"-" * len(data))
        for i in range(len(data) - length + 1):
            if min_rank_by_window[data[i : i + length]] < rank:
                mask[i : i + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, flag in zip(data, mask) if flag == ord("-")
        )
        result.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", mask)],
                retained_bytes,
            )
        )
    return sorted(result, key=repr)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 1, 2, 256]), max_size=40),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(strings, limit):
    text = np.array(
        [symbol for string in strings for symbol in [*string, 0]], np.uint16
    )
    suffixes = [(*string[i:], 0) for string in strings for i in range(len(string) + 1)]

    suffix_array = build_suffix_array(text)

    assert suffix_array.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
    ordered = sorted(suffixes)
    expected = [
        limit if a == b else min(len(commonprefix([a, b])), limit)
        for a, b in zip(ordered, ordered[1:])
    ]
    assert build_bounded_lcp_array(text[suffix_array - 1], limit).tolist() == [
        0,
        *expected,
    ]


@pytest.mark.parametrize(("length", "hot"), [(50, 4096), (50, 3), (7, 10)])
def test_span_removal_matches_brute_force(spark, length, hot):
    rng = Random(length + hot)
    passage = generate_text(rng, 30)
    originals = [generate_text(rng, 50) for _ in range(15)]
    texts = [
        *originals,
        *originals[:2] * 4,
        *("".join(mutate(rng, text, 4, list("aé "))) for text in originals),
        *(
            generate_text(rng, 5) + passage[rng.randrange(20) :] + generate_text(rng, 5)
            for _ in range(25)
        ),
        *[
            "ab" * 200,
            "ba" * 30,
            "q" * 49,
            "q" * 49,
            "z" * 50,
            "z" * 50,
            generate_text(rng, 20_000) + passage,
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 20)
    rows = [
        *enumerate(texts, -5),
        (None, originals[3]),
        (500, duplicate_text),
        (500, duplicate_text),
    ]

    result_df = remove_repeated_spans(
        documents(spark, rows), length, block_bytes=20_000, hot_anchor_documents=hot
    )

    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == brute_force(rows, length)


def test_removes_whole_characters_and_preserves_extra_columns(spark):
    # The repeated span starts and ends inside multi-byte UTF-8 characters.
    docs_df = documents(spark, [(1, "é" + "x" * 8 + "é"), (2, "<©" + "x" * 8 + "è>")])

    rows = sorted(remove_repeated_spans(docs_df, 10, whole_characters=True).collect())

    assert [row.kept.decode() for row in rows] == ["éxxxxxxxxé", "<>"]
    assert (rows[0].block, rows[0].row, rows[0]["seen.at"]) == (
        "extra",
        "extra",
        docs_df.first()["seen.at"],
    )


def test_span_report_returns_counts_and_digests(spark, tmp_path):
    shared_span = "0123456789" * 5
    rows = [(2, f"a{shared_span}b{shared_span}"), (1, shared_span), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    assert sorted(map(tuple, repeated_span_report(spark, str(tmp_path)).collect())) == [
        (1, 50, 0, 0, hashlib.sha256(shared_span.encode()).hexdigest()),
        (2, 102, 100, 2, hashlib.sha256(b"ab").hexdigest()),
        (3, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    assert [
        row.kept for row in remove_repeated_spans(documents(spark, rows)).collect()
    ] == [b""] * len(rows)
