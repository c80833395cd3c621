"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Each vector is split into segments, and each segment is summarized by its mean and standard deviation. The distance
between two summaries is a lower bound on the distance between the vectors, and it tightens as segments get shorter
(Hwang, Han and Ahn, 2012). Summaries preserve the L2 norm, so this also gives an upper bound on the inner product. A
candidate is pruned at the first resolution at which it cannot beat the query's k-th best score, and only the
remaining candidates are scored exactly, using integer arithmetic.

Queries and candidates are each hash-partitioned into blocks of bounded size, and every pair of blocks forms a tile. A
tile returns k rows per query, so neither side is broadcast and the cross join is never materialized.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP_K = 10
SCALE = 1024
BLOCK_COMPONENTS = 2_000_000

_QUERIES_PER_BATCH = 64
_MAX_STRIPE_LENGTH = 8192
_MAX_SCORE = 2**63 - 1

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbors by inner product for each embedding whose id is a multiple of 100."""
    vectors = quantize(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * `embedding`), so that scores and ties are exact.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components are clamped to
    the 64-bit integer range. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded, and ties go to the smaller id.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated by id,
    keeping the minimum vector. Scores are clamped to the 64-bit range. The result is empty if either input is empty.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.select("vec_id", "vector")
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        candidates.withColumn("is_query", F.lit(False))
    )
    query_count, total, dim = combined.agg(
        F.count_if("is_query"), F.count("*"), F.max(F.size("vector"))
    ).first()
    dim, candidate_count = dim or 1, total - query_count
    query_blocks = max(math.ceil(query_count * dim / block_components), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(candidate_count * dim / block_components),
        math.ceil(parallelism / query_blocks),
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows.sort_by("vec_id"), dim, k)

    queries = queries.withColumn("query_block", F.pmod(F.hash("vec_id"), query_blocks))
    queries = queries.withColumn(
        "candidate_block", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))
    )
    candidates = candidates.withColumn(
        "candidate_block", F.pmod(F.hash("vec_id"), candidate_blocks)
    )
    candidates = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    tile_keys = ("query_block", "candidate_block")
    tiles = queries.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    tile_results = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute means and standard deviations for segment lengths ..., 32, 8 and 2, scaled to preserve the L2 norm."""
    summaries, length = [], 2
    while length <= max(vectors.shape[1], 2):
        padded = np.pad(
            vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
        )
        segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
        summaries.insert(
            0,
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * math.sqrt(length),
        )
        length *= 4
    return summaries


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return the top k candidates for each query in a tile. Candidates must be sorted by id."""
    query_ids = query_rows["vec_id"].to_numpy()
    ids = candidate_rows["vec_id"].to_numpy()
    queries = _to_matrix(query_rows["vector"], dim)
    vectors = _to_matrix(candidate_rows["vector"], dim)
    levels = list(zip(segment_summaries(queries), segment_summaries(vectors)))
    # Bounds are computed in floating point, so use a tolerance well above their rounding error.
    upper_bounds = np.linalg.norm(queries, axis=1) * np.linalg.norm(
        vectors, axis=1
    ).max(initial=0)
    tolerances = 1e-9 * upper_bounds

    def compute_exact_scores(query: int, candidates: np.ndarray) -> np.ndarray:
        if upper_bounds[query] + tolerances[query] < _MAX_SCORE:
            return vectors[candidates] @ queries[query]
        unclipped = vectors[candidates].astype(object) @ queries[query].astype(object)
        return unclipped.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)

    empty = np.zeros(0, np.int64)
    best_ids = [empty] * len(queries)
    best_scores = [empty] * len(queries)
    thresholds = np.full(len(queries), -np.inf)
    for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
        start = 0
        # Start with small stripes to establish a high pruning threshold before most candidates are checked.
        while start < len(ids):
            stripe = np.arange(
                start, min(start + min(max(start, 8 * k), _MAX_STRIPE_LENGTH), len(ids))
            )
            start = stripe[-1] + 1
            pair_mask = query_ids[batch, None] != ids[stripe]
            for query_summaries, candidate_summaries in levels:
                pair_mask &= (
                    query_summaries[batch] @ candidate_summaries[stripe].T
                    >= thresholds[batch, None]
                )
                candidate_mask = pair_mask.any(axis=0)
                stripe = stripe[candidate_mask]
                pair_mask = pair_mask[:, candidate_mask]
            for query in batch_start + np.flatnonzero(pair_mask.any(axis=1)):
                unpruned = stripe[pair_mask[query - batch_start]]
                scores = np.append(
                    best_scores[query], compute_exact_scores(query, unpruned)
                )
                top_k = np.argsort(-scores, kind="stable")[:k]
                best_ids[query], best_scores[query] = (
                    np.append(best_ids[query], ids[unpruned])[top_k],
                    scores[top_k],
                )
                if len(top_k) == k:
                    # Later candidates lose ties, so they must exceed the k-th best score by at least 1.
                    thresholds[query] = float(scores[top_k[-1]]) + 1 - tolerances[query]

    columns = {
        "query_id": np.repeat(query_ids, [len(matches) for matches in best_ids]),
        "vec_id": np.concatenate([empty, *best_ids]),
        "score": np.concatenate([empty, *best_scores]),
    }
    return pa.table(columns)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
