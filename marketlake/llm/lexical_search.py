"""Exact BM25 top-k search that prunes most documents using score upper bounds from hashed max-sketches.

A term's *impact* on a document is the query-independent part of BM25. Each document's impacts are compressed into a
fixed-width sketch: a term is hashed to two cells, and each cell stores the maximum impact hashed to it (Bruch,
Nardini, Ingber and Liberty, 2023). The minimum of a term's two cells is therefore never below its true impact, so
looking up the terms of a batch of queries gives an upper bound on every document's score. Documents are then scored
exactly in descending order of upper bound, until the bound falls below the current k-th best score.

Documents are never shuffled. Queries are broadcast in blocks of bounded size, and each block takes two scans: one to
compute corpus statistics for its terms, and one to search. Each task carries its top-k thresholds across document
slices and returns up to k rows per query. All scores are integers, so results do not depend on summation order.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    build_binary_array,
    slice_by_size,
    hash_texts,
    run_starts,
    split_words,
    get_text_buffers,
)
from marketlake.operators.ranking import top_n_per_group
from marketlake.runtime import checkpoint

TOP_K = 20
SKETCH_CELLS = 2048
QUERY_BLOCK_BYTES = 1 << 20
# BM25 parameters scaled to integers: k1 = 1.2 and b = 0.25.
SATURATION_TENTHS = 12
LENGTH_PERCENT = 25

# Quantization step. Impacts are below one million, so they fit in 16-bit cells when rounded up to this step.
_IMPACT_STEP = 16
_SLICE_BYTES = 4 << 20
# Per-document overhead added to the text size, to bound sketch memory even when documents are very short.
_DOCUMENT_BYTES = 1024
_QUERY_BYTES = 64
_LOOKUP_BATCH_SIZE = 256
_MERGE_SALTS = 64
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT false AS is_query, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT is_query, id, term, count(*) AS tf
    FROM (
        SELECT is_query, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT id) AS documents, sum(tf) AS terms FROM counts WHERE NOT is_query
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals WHERE NOT is_query GROUP BY term, documents
), norms AS (
    SELECT id, 75 + 25 * sum(tf) * documents // terms AS m
    FROM counts, totals WHERE NOT is_query GROUP BY id, documents, terms
), scores AS (
    SELECT q.id AS item_id, d.id AS doc_id,
           sum(q.tf * w * (1000000000 * d.tf // (1000 * d.tf + 12 * m)))::BIGINT AS score
    FROM counts q JOIN weights USING (term) JOIN counts d USING (term) JOIN norms ON norms.id = d.id
    WHERE q.is_query AND NOT d.is_query
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item, as candidates for contamination checks."""
    items, docs = (
        spark.read.parquet(f"{sf_dir}/{name}.parquet")
        for name in ("benchmark", "documents")
    )
    return search(items, docs)


def search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = TOP_K,
    cells: int = SKETCH_CELLS,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` `docs` (`doc_id`, `text`) for each row of `queries` (`item_id`, `text`) by full-text BM25.

    The output has `item_id`, a 1-based `rank`, `doc_id` and `score`, for positive scores only. Text is tokenized on
    non-alphanumeric ASCII characters, and only A-Z are lowercased. Terms are weighted by their frequency in the
    query. `cells` and `block_bytes` affect performance only, never the result.

    Ties are broken by ascending id, nulls last. Null or empty texts have no terms and never match. Queries and
    documents may have any length. Duplicate documents are counted and ranked separately, and duplicate queries each
    get their own results. Other columns are ignored. If either input is empty, the result is empty.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    queries = queries.select(
        F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    results = [
        checkpoint(_search_query_block(*block, docs, k, cells))
        for block in _iter_query_blocks(queries, block_bytes)
    ]
    if not results:
        return docs.sparkSession.createDataFrame(
            [], "item_id bigint, rank int, doc_id bigint, score bigint"
        )
    return reduce(DataFrame.union, results)


class TermCounts:
    """Sparse term frequencies for an array of texts, with one entry per (text, term) pair, ordered by text.

    Attributes:
        vocabulary: The distinct terms.
        lengths: The number of terms in each text, including repeats.
        keys: The sorted entry keys, with the text index in the high 32 bits and the term id in the low 32 bits.
        owners, terms, counts: The text index, term id and term frequency of each entry.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_text_buffers(texts)
        words, word_offsets = split_words(
            build_binary_array(_NORMALIZATION_TABLE[data], offsets).view(
                pa.large_string()
            )
        )
        encoded = words.view(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.lengths = np.diff(word_offsets)
        packed_keys = (
            np.repeat(np.arange(len(texts)) << 32, self.lengths)
            | encoded.indices.to_numpy()
        )
        self.keys, self.counts = np.unique(packed_keys, return_counts=True)
        self.owners, self.terms = self.keys >> 32, self.keys & 0xFFFFFFFF

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each term, or -1 if it is missing."""
        return pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class CorpusStatistics:
    """The corpus-wide count of `documents` with terms, total count of `terms`, and IDF `weights` of selected terms."""

    documents: int
    terms: int
    weights: np.ndarray


class SketchIndex:
    """Exact term impacts and max-sketches for a slice of documents. `sketches` has one column per document."""

    def __init__(self, texts: pa.Array, corpus: CorpusStatistics, cells: int):
        self.docs = docs = TermCounts(texts)
        # Use Python integers because the product can overflow 64 bits in a large corpus.
        relative_lengths = (
            LENGTH_PERCENT
            * docs.lengths.astype(object)
            * corpus.documents
            // max(corpus.terms, 1)
        )
        norms = SATURATION_TENTHS * (
            100 - LENGTH_PERCENT + relative_lengths.astype(np.int64)
        )
        self.impacts = 10**9 * docs.counts // (1000 * docs.counts + norms[docs.owners])

        self.cells_of = (
            hash_texts(docs.vocabulary).view(np.uint32).reshape(-1, 2).T % cells
        ).astype(np.int64)
        self.sketches = np.zeros((cells, len(texts)), np.uint16)
        quantized_impacts = ((self.impacts + _IMPACT_STEP - 1) // _IMPACT_STEP).astype(
            np.uint16
        )
        for term_cells in self.cells_of:
            np.maximum.at(
                self.sketches.ravel(),
                term_cells[docs.terms] * len(texts) + docs.owners,
                quantized_impacts,
            )

    def upper_bounds(
        self, query_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return a score upper bound per query and document, given weighted terms and their 0-based query indices."""
        bounds = np.zeros((query_indices[-1] + 1, self.sketches.shape[1]), np.int64)
        for start in range(0, len(term_ids), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            term_bounds = (
                self.sketches[self.cells_of[:, term_ids[batch]]].min(axis=0)
                * weights[batch, None]
            )
            offsets = run_starts(query_indices[batch])
            bounds[query_indices[batch][offsets]] += [
                group.sum(axis=0) for group in np.split(term_bounds, offsets[1:])
            ]
        return bounds * _IMPACT_STEP

    def scores(
        self, doc_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of the given documents for one query's weighted terms."""
        lookup_keys = doc_indices[:, None] << 32 | term_ids
        positions = np.minimum(
            np.searchsorted(self.docs.keys, lookup_keys), len(self.impacts) - 1
        )
        return (
            np.where(
                self.docs.keys[positions] == lookup_keys, self.impacts[positions], 0
            )
            @ weights
        )


class Searcher:
    """Tracks the running top-k for each query in a block. `rescored` counts the query-document pairs scored exactly."""

    def __init__(
        self, queries: TermCounts, corpus: CorpusStatistics, k: int, cells: int
    ):
        self.queries = queries
        self.corpus = corpus
        self.k = k
        self.cells = cells
        self.weights = corpus.weights[queries.terms] * queries.counts
        # One (negated score, id is null, id) row per document, so that ascending order is rank order.
        self.best = [np.zeros((0, 3), np.int64)] * len(queries.lengths)
        self.rescored = 0

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        """Search a slice of documents and update each query's top-k."""
        index = SketchIndex(texts, self.corpus, self.cells)
        tiebreakers = np.column_stack(
            [ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
        )
        terms = index.docs.numbers_of(self.queries.vocabulary)[self.queries.terms]
        query_indices, weights, terms = (
            values[terms >= 0] for values in (self.queries.owners, self.weights, terms)
        )
        if not len(terms):
            return
        offsets = np.append(run_starts(query_indices), len(query_indices))
        for batch in slice_by_size(np.diff(offsets), _LOOKUP_BATCH_SIZE):
            starts = offsets[:-1][batch]
            ends = offsets[1:][batch]
            local_ids = np.repeat(np.arange(len(starts)), ends - starts)
            entries = slice(starts[0], ends[-1])
            for start, end, bounds in zip(
                starts,
                ends,
                index.upper_bounds(local_ids, terms[entries], weights[entries]),
            ):
                for candidates in self._promising(query_indices[start], bounds):
                    scores = index.scores(
                        candidates, terms[start:end], weights[start:end]
                    )
                    self._offer(
                        query_indices[start],
                        np.column_stack([-scores, tiebreakers[candidates]])[scores > 0],
                    )

    def results(self) -> pa.RecordBatch:
        """Return the top-k documents of every query as `query`, `doc_id` and `score`."""
        neg_scores, is_null, ids = np.concatenate(self.best).T
        query_indices = np.repeat(
            np.arange(len(self.best), dtype=np.int32), [len(rows) for rows in self.best]
        )
        return pa.record_batch(
            {
                "query": query_indices,
                "doc_id": pa.array(ids, mask=is_null > 0),
                "score": -neg_scores,
            }
        )

    def _promising(self, query_index: int, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidates by descending upper bound, while they can still reach the k-th best score."""
        pending = np.flatnonzero(bounds >= self._threshold(query_index))
        pending = pending[np.argsort(-bounds[pending])]
        while len(pending := pending[bounds[pending] >= self._threshold(query_index)]):
            candidates = pending[: self.k]
            pending = pending[self.k :]
            self.rescored += len(candidates)
            yield candidates

    def _threshold(self, query_index: int) -> int:
        return (
            -self.best[query_index][-1, 0]
            if len(self.best[query_index]) == self.k
            else 1
        )

    def _offer(self, query_index: int, rows: np.ndarray) -> None:
        rows = np.concatenate([self.best[query_index], rows])
        self.best[query_index] = rows[np.lexsort(rows.T[::-1])[: self.k]]


def compute_corpus_statistics(
    docs: DataFrame, vocabulary: pa.Array
) -> CorpusStatistics:
    """Compute totals over `docs` and the inverse document frequency of each `vocabulary` term, scaled by 1000."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Layout: the document frequency of each term, followed by the total document and term counts.
        totals = np.zeros(len(vocab_bc.value) + 2, np.int64)
        for chunk in _iter_batch_slices(batches):
            counts = TermCounts(chunk["text"])
            doc_freqs = np.bincount(counts.terms, minlength=len(counts.vocabulary) + 1)[
                counts.numbers_of(vocab_bc.value)
            ]
            totals += np.append(
                doc_freqs, [np.count_nonzero(counts.lengths), counts.lengths.sum()]
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    sums = (
        docs.select("text")
        .mapInArrow(count_terms, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    vocab_bc.destroy()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    doc_freqs, (num_docs, num_terms) = totals[:-2], totals[-2:].tolist()
    weights = np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1)))
    return CorpusStatistics(num_docs, num_terms, weights.astype(np.int64))


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield query ids and texts in blocks that exceed `block_bytes` by at most one query."""
    item_ids, texts, size = [], [], 0
    for item_id, text in queries.filter(F.length("text") > 0).toLocalIterator():
        item_ids.append(item_id)
        texts.append(text)
        size += len(text) + _QUERY_BYTES
        if size >= block_bytes:
            yield item_ids, texts
            item_ids, texts, size = [], [], 0
    if texts:
        yield item_ids, texts


def _search_query_block(
    item_ids: list, texts: list, docs: DataFrame, k: int, cells: int
) -> DataFrame:
    spark = docs.sparkSession
    queries = TermCounts(pa.array(texts, pa.large_binary()))
    block_bc = spark.sparkContext.broadcast(
        (queries, compute_corpus_statistics(docs, queries.vocabulary))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*block_bc.value, k, cells)
        for chunk in _iter_batch_slices(batches):
            searcher.add(chunk["doc_id"], chunk["text"])
        yield searcher.results()

    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    hits = docs.mapInArrow(search_partition, "query int, doc_id bigint, score bigint")
    # Pre-merge by salt: each task emits up to k rows per query, too many to merge in one step at high task counts.
    hits = top_n_per_group(
        hits.withColumn("salt", F.spark_partition_id() % _MERGE_SALTS),
        ["query", "salt"],
        order,
        k,
    )
    items = spark.createDataFrame(
        pa.table(
            {"query": range(len(item_ids)), "item_id": pa.array(item_ids, pa.int64())}
        )
    )
    ranked = top_n_per_group(hits, ["query"], order, k, "rank").join(
        F.broadcast(items), "query"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _iter_batch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _DOCUMENT_BYTES
        )
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, _SLICE_BYTES)
        )
