"""Tests that token IDs match tiktoken and tokenizers, and that packing matches a linear best-fit search."""

import hashlib
import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import packing, tokenization
from marketlake.llm.tokenization import Transducer, Utf8Stream, decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0 　'.!1٣é字😀́",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts() -> list:
    rng = Random(3)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a  ",
        "b",
        " " * 3000,
        "=" * 5001,
        generate_text(rng, 30_000),
        "same",
        "same",
    ]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return tokenization.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=tokenization.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("max_transitions", [7, 10_000])
def test_transducer_matches_bpe_merges_on_random_vocabularies(max_transitions):
    rng = Random(max_transitions)
    for _ in range(60):
        tokens = list(
            {bytes(rng.choices(b"abc", k=rng.randint(2, 4))): None for _ in range(25)}
        )
        ranks = {token: rank for rank, token in enumerate([b"a", b"b", b"c", *tokens])}
        transducer = Transducer(ranks, max_transitions)
        for piece in (
            bytes(rng.choices(b"aabc", k=rng.randrange(30))) for _ in range(30)
        ):
            assert transducer.run(piece) == packed(
                [ranks[token] for token in tokenization.merge_bytes(piece, ranks)]
            )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe5\xed\xf0\xf4\xff")
        ).map(bytes)
    )
)
def test_utf8_stream_matches_one_shot_decoding(chunks):
    stream = Utf8Stream()

    assert (
        b"".join(map(stream.feed, chunks)) + stream.finish()
        == b"".join(chunks).decode(errors="replace").encode()
    )


def test_round_trip_job_matches_tiktoken(spark, tmp_path, texts, library):
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = sorted(
        map(tuple, tokenization.token_round_trip(spark, str(tmp_path)).collect())
    )

    def compute_expected(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert rows == [(i, *compute_expected(text or "")) for i, text in enumerate(texts)]


def test_encode_decode_round_trip_preserves_text(spark, ranks, library):
    encoded_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", encode(F.col("text"), ranks).alias("ids")
    )

    rows = sorted(encoded_df.withColumn("text", decode(F.col("ids"), ranks)).collect())

    assert rows == [
        (i, packed(library.encode_ordinary(text or "")), text or "")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_decodes_arbitrary_token_ids(spark, ranks, library):
    rng = Random(5)
    id_lists = [rng.choices(range(300), k=rng.randrange(8)) for _ in range(300)]
    ids_df = spark.createDataFrame(
        [(packed(ids),) for ids in [*id_lists, [2**32 - 1]]] + [(None,)], "ids binary"
    )

    actual = [
        row[0]
        for row in ids_df.coalesce(1).select(decode(F.col("ids"), ranks)).collect()
    ]

    assert actual == [*map(library.decode, id_lists), "�", ""]


def test_best_fit_selects_tightest_bin():
    rng = Random(7)
    for capacity in (1, 7, 16, 100):
        lengths, free_space = (
            sorted((rng.randint(1, capacity) for _ in range(200)), reverse=True),
            [],
        )
        for length, bin_id, offset in zip(
            lengths, *packing.pack_best_fit(lengths, capacity)
        ):
            best_fit_space = min(
                (space for space in free_space if space >= length), default=capacity
            )
            free_space += [capacity] * (bin_id == len(free_space))
            assert free_space[bin_id] == best_fit_space == capacity - offset
            free_space[bin_id] -= length


def test_packed_sequences_preserve_every_document_without_gaps(spark, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    texts = [*texts, " the" * 63, " the" * 64, " the" * 127]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, list(enumerate(texts))), capacity=64
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("offset", F.lit("stale")), 3, capacity=64
    )
    packed_df = spark.createDataFrame(packed_df.toArrow())

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(bytes)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) // 4 and (
            row.length == 64 or row.piece == 0
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    expected = [
        packed([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(map(len, expected)) / (4 * 64) + 4


def test_sharded_packing_adds_at_most_one_sequence_per_shard(spark):
    rng, n_shards = Random(11), 4
    lengths = [int(rng.lognormvariate(5.5, 1)) % 1024 + 1 for _ in range(20_000)]
    rows = [(i, 0, length) for i, length in enumerate(lengths)]

    packed_df = packing.pack_pieces(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint"), n_shards
    )

    unsharded_count = (
        max(packing.pack_best_fit(sorted(lengths, reverse=True), 1024)[0]) + 1
    )
    assert (
        packed_df.select("sequence_id").distinct().count() <= unsharded_count + n_shards
    )


def test_packing_job_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    documents(spark, [(1, None), (1, None), (None, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = sorted(
        packing.packed_sequences(spark, str(tmp_path)).collect(),
        key=lambda row: row.offset,
    )

    checksum = zlib.crc32(packed([2]))
    assert rows == [
        (doc_id, 0, 0, 1, checksum, 0, offset)
        for offset, doc_id in enumerate([1, 1, None])
    ]


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_pieces(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_empty_input_returns_no_rows(spark, ranks):
    docs_df = documents(spark, [])

    assert docs_df.select(decode(encode(F.col("text"), ranks), ranks)).collect() == []
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(docs_df), packing.estimate_shard_count(docs_df)
        ).collect()
        == []
    )
