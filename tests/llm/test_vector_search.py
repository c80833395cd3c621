"""Tests that pruned vector search exactly matches brute-force scoring of all pairs."""

import math
import os
from operator import mul

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import vector_search
from marketlake.llm.vector_search import quantize, segment_summaries, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_lower_bounds_tighten_from_coarse_to_fine_and_never_exceed_distance():
    vectors = np.random.default_rng(1).integers(-50, 50, (40, 64))

    bounds = [
        np.linalg.norm(level[:, None] - level, axis=2)
        for level in [*segment_summaries(vectors), vectors]
    ]

    assert len(bounds) == 4
    assert all(
        (coarse <= fine + 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize(("k", "block_components"), [(3, 1_000_000), (10, 500)])
def test_top_k_matches_brute_force(spark, k, block_components):
    rng = np.random.default_rng(k)
    random_walks = rng.normal(size=(500, 21)).cumsum(axis=1).tolist()
    vectors = [
        *random_walks,
        *rng.normal(size=(100, 21)).tolist(),
        *random_walks[:1] * 300,
        [],
        [0.5],
        [-1e5],
    ]
    valid_rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (1000, []),
        (1001, [9.0]),
        (1001, [9.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [*valid_rows, *zip(range(2000, 2200, 20), invalid_vectors), (None, [1.0])]
    vectors_df = quantize(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        .coalesce(2)
        .withColumn("vector", F.lit("extra"))
    )

    actual = top_inner_products(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k, block_components
    ).collect()

    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in (row for row in quantized if row[0] % 20 == 0):
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_includes_large_magnitude_vectors_and_clamps_scores_only_on_int64_overflow(
    spark,
):
    rows = [(1, [1.0, 0.0]), (2, [3e6, 0.0]), (3, [0.5, 1.0]), (4, [0.0, -1e300])]
    vectors_df = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))

    actual = sorted(
        top_inner_products(vectors_df.filter("vec_id IN (1, 3)"), vectors_df).collect()
    )

    assert [row[2:] for row in actual[:3]] == [
        (2, 3 * 10**6 << 20),
        (3, 1 << 19),
        (4, 0),
    ]
    assert [row[2:] for row in actual[3:]] == [
        (2, 3 * 10**6 << 19),
        (1, 1 << 19),
        (4, 1 - 2**63),
    ]


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = quantize(
        spark.createDataFrame([(1, [1.0]), (2, [-0.5])], EMBEDDINGS_SCHEMA)
    )

    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, -524288),
        (2, 1, 1, -524288),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df.limit(0)).collect() == []


def test_nearest_vectors_job_matches_duckdb_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")

    actual = vector_search.nearest_vectors(spark, data_dir).collect()

    assert sorted(map(tuple, actual)) == sorted(
        conn.sql(vector_search.NEAREST_VECTORS_SQL).fetchall()
    )
