"""Tests for the invariants of block-wise operators: exact key counts, a single text shuffle, and idempotent retries."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from marketlake.llm import blocks
from marketlake.llm.arrays import hash_texts
from marketlake.llm.line_dedup import remove_repeated_lines
from marketlake.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import documents, generate_text
from tests.support import get_physical_plan


def test_hashes_are_deterministic_and_depend_on_every_byte():
    texts = [
        prefix + "a" * size + suffix
        for size in range(20)
        for prefix in ("", "\0", "b")
        for suffix in ("", "\0")
    ]

    hashes = hash_texts(pa.array(texts + texts[::-1])).tolist()

    assert hashes == hashes[::-1] and len(set(hashes)) == len(set(texts))


def test_skewed_keys_have_exact_counts_and_balanced_blocks(spark):
    texts = ["hot"] * 300 + [str(i // 2) for i in range(600)] + ["alone"]
    docs, n_blocks = blocks.assign_blocks(
        documents(spark, list(enumerate(texts))), block_bytes=6000
    )

    def get_keys(block: pa.Table):
        return blocks.to_sharded_keys(hash_texts(block["text"]), n_blocks)

    def count_texts(group_key: tuple, block: pa.Table) -> pa.Table:
        return blocks.count_keys(group_key[0].as_py(), get_keys(block))

    def lookup_totals(block: pa.Table, key_counts: pa.Table) -> dict:
        return {"total": blocks.lookup_key_counts(key_counts, get_keys(block))}

    key_counts = blocks.find_duplicate_keys(
        docs.groupBy("block").applyInArrow(count_texts, blocks.KEY_COUNTS_SCHEMA)
    )
    rows = sorted(
        blocks.annotate_blocks(
            docs, key_counts, lookup_totals, "total bigint"
        ).collect()
    )

    assert [row.total for row in rows] == list(map(Counter(texts).get, texts))
    assert (
        max(Counter(docs.select("block").collect()).values())
        < 1.5 * len(texts) / n_blocks
    )


@pytest.mark.parametrize("operator", [remove_repeated_spans, remove_repeated_lines])
def test_texts_are_read_and_shuffled_once_for_all_passes(spark, tmp_path, operator):
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    plan = get_physical_plan(operator(session.read.parquet(f"{tmp_path}/documents")))

    assert plan.count("ReadSchema") == 1 and not re.search(
        "Broadcast|Cartesian|SinglePartition", plan
    )


def test_task_retry_with_reordered_rows_gives_same_result(spark, monkeypatch):
    rng = Random(1)
    in_block_order = blocks.in_block_order
    shared_text = generate_text(rng, 24)
    docs = documents(
        spark,
        [(doc_id, f"{generate_text(rng, 24)}\n{shared_text}") for doc_id in range(30)],
    )
    expected = sorted(remove_repeated_spans(docs, block_bytes=3000).collect())

    def fail_once_then_reverse(block: pa.Table) -> pa.Table:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this failure is made up for the test")
        return in_block_order(block[::-1])

    monkeypatch.setattr(
        "marketlake.llm.repeated_spans.in_block_order", fail_once_then_reverse
    )

    assert sorted(remove_repeated_spans(docs, block_bytes=3000).collect()) == expected
