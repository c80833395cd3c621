"""Score documents with prediction by partial matching (PPM) and a word-frequency baseline.

PPM predicts each byte from the longest context seen in training. If the byte never followed that context, the model
encodes an *escape* and backs off to the context that is one byte shorter, excluding the bytes that the longer
context has already ruled out (*exclusion*). Escapes are estimated by method C: a context's escape count is its
number of distinct successors. A document's score is the sum of its bytes' log probabilities (its negative code length).

The model is two Parquet tables that grow with the corpus, and neither is collected or broadcast. Only the leaves of the
context trie are stored. It branches on the most recent byte first, so all contexts ending in the same two bytes form a
subtree that one task can traverse. Only the two levels above those subtrees, at most 65,536 counts, go to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    sliding_uint64,
    hash_texts,
    splitmix64_mix,
    lengths_to_offsets,
    run_starts,
    split_words,
    get_text_buffers,
    iter_text_slices,
)
from marketlake.llm.blocks import (
    BLOCK_BYTES,
    annotate_blocks,
    assign_blocks,
    in_block_order,
    pack_by_destination,
    flatten_array_column,
)
from marketlake.runtime import create_scratch_folder

ORDER = 4

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY = 0xFF
# Words are never empty, so the empty string serves as the end-of-text token.
END_WORD = ""

# An n-gram packs a context and its next byte into a big-endian integer. Its sort key has the text index in the low bits.
_TEXT_BITS = 24
_SORT_CHUNK_SIZE = 1 << 20
_COUNT_CHUNK_SIZE = 16 << 20
_SHARD_ROWS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model and its word-frequency baseline.

    Attributes:
        leaves: The `count` of each `gram`, which is a context of `order` bytes plus the following byte.
        words: The `count` of each lowercased `word`.
    """

    leaves: DataFrame
    words: DataFrame
    order: int


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on an 80% split and score all documents. `held_out` flags the remaining 20%."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = train_model(
        docs.filter(~F.col("held_out")), create_scratch_folder(spark, "language-model")
    )
    return score_documents(docs, model)


def train_model(docs: DataFrame, model_dir: str, order: int = ORDER) -> LanguageModel:
    """Count the byte n-grams and words in each full `text`, and write the model to a new directory.

    Null text is treated as empty, and rows are not deduplicated. `order` is the context length, from 2 to 4 bytes.
    """
    if not 2 <= order <= 4:
        raise ValueError("the order must be 2, 3 or 4")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _COUNT_CHUNK_SIZE):
                ngrams, counts = zip(
                    *(
                        (ngrams, counts)
                        for ngrams, counts, _ in _iter_sorted_ngrams(texts, order)
                    )
                )
                yield pa.record_batch(
                    list(_sum_by_key(np.concatenate(ngrams), np.concatenate(counts))),
                    ["gram", "count"],
                )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _COUNT_CHUNK_SIZE):
                words, token_ids, _ = _tokens(texts)
                yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})

    texts = docs.select(F.col("text").cast("string"))
    leaves = texts.mapInArrow(count_ngrams, "gram bigint, count bigint").groupBy("gram")
    leaves.agg(F.sum("count").alias("count")).withColumn(
        "order", F.lit(order)
    ).write.parquet(f"{model_dir}/leaves")
    words = texts.mapInArrow(count_words, "word string, count bigint").groupBy("word")
    words.agg(F.sum("count").alias("count")).write.parquet(f"{model_dir}/words")
    return load_model(docs.sparkSession, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model written by `train_model`."""
    leaves = spark.read.parquet(f"{model_dir}/leaves")
    leaf = leaves.first()
    return LanguageModel(
        leaves.drop("order"),
        spark.read.parquet(f"{model_dir}/words"),
        leaf.order if leaf else ORDER,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row of `docs` (`doc_id`, `text`), replacing `text` with the columns below and keeping the rest.

    - `score`: the PPM log10 probability of the text's bytes and end symbol; `bits_per_byte`: the code length per byte.
    - `n_tokens`: the number of ASCII-lowercased words plus one end token; `n_known`: how many were seen in training.
    - `base_score`: the sum over tokens of log10((count + 0.5) / (train_tokens + 0.5 * (distinct tokens + 1))).

    Null text is treated as empty, so only its end symbol is scored. Duplicate rows and null ids are scored like any
    other row. A model trained on no data gives every byte probability 1/256. Empty input produces empty output.
    """
    order = model.order
    bigram_stats = model.leaves.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair"))
    bigram_stats = bigram_stats.agg(
        F.sum("count").alias("count"), F.count("*").alias("leaves")
    ).toArrow()
    bigrams = _sum_by_key(
        bigram_stats["pair"].to_numpy(), bigram_stats["count"].to_numpy()
    )
    train_tokens, vocab_size = model.words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    blocks, num_blocks = assign_blocks(docs, block_bytes)
    num_shards = max(
        num_blocks,
        math.ceil(
            max(vocab_size, sum(bigram_stats["leaves"].to_pylist())) / _SHARD_ROWS
        ),
    )

    def assign_shards(keys: np.ndarray | pa.Array) -> np.ndarray:
        return (
            (splitmix64_mix(keys) if isinstance(keys, np.ndarray) else hash_texts(keys))
            % num_shards
        ).astype(np.int32)

    def build_word_requests(group_key: tuple, block: pa.Table) -> pa.Table:
        words, _, _ = _tokens(in_block_order(block)["text"].chunk(0))
        return pack_by_destination(
            "shard", assign_shards(words), block=group_key[0].as_py(), keys=words
        )

    def shard_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "shard": assign_shards(batch["word"]),
                    "key": batch["word"],
                    "value": batch["count"],
                }
            )

    def build_ngram_requests(group_key: tuple, block: pa.Table) -> pa.Table:
        ngrams = _distinct_ngrams(block["text"], order)
        return pack_by_destination(
            "shard", assign_shards(ngrams), block=group_key[0].as_py(), keys=ngrams
        )

    def deduplicate_requests(asks: pa.Table) -> pa.Table:
        return pa.table({"gram": pc.unique(pc.list_flatten(asks["keys"]))})

    def score_ngrams(requested_ngrams: pa.Table, leaves: pa.Table) -> pa.Table:
        ngrams = requested_ngrams["gram"].to_numpy()
        values = _log_probabilities(
            ngrams,
            (leaves["gram"].to_numpy(), leaves["count"].to_numpy()),
            bigrams,
            order,
        )
        return pa.table(
            {"shard": assign_shards(ngrams), "key": ngrams, "value": values}
        )

    def score_block(block: pa.Table, responses: pa.Table) -> dict:
        texts = block["text"].chunk(0)
        responses = responses.sort_by("shard")
        words, token_ids, offsets = _tokens(texts)
        counts = _restore_request_order(
            flatten_array_column(responses, "counts"), assign_shards(words)
        )
        word_log_probs = np.log10(
            (counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        )
        ngrams = _distinct_ngrams(texts, order)
        ngram_log_probs = _restore_request_order(
            flatten_array_column(responses, "log_probabilities"), assign_shards(ngrams)
        )
        scores = np.zeros(len(texts))
        for chunk_ngrams, chunk_counts, text_indices in _iter_sorted_ngrams(
            texts, order
        ):
            weights = np.repeat(
                ngram_log_probs[np.searchsorted(ngrams, chunk_ngrams)], chunk_counts
            )
            scores += np.bincount(text_indices, weights, len(texts))
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[token_ids], offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(texts), train_tokens),
            "base_score": np.add.reduceat(word_log_probs[token_ids], offsets[:-1]),
            "score": scores,
            "bits_per_byte": -scores
            * math.log2(10)
            / (pc.binary_length(texts).to_numpy() + 1),
        }

    word_requests = blocks.groupBy("block").applyInArrow(
        build_word_requests, "shard int, block int, keys array<string>"
    )
    word_counts = model.words.mapInArrow(
        shard_word_counts, "shard int, key string, value bigint"
    )
    word_responses = word_requests.groupBy("shard").cogroup(
        word_counts.groupBy("shard")
    )
    word_responses = word_responses.applyInArrow(
        _resolve_lookups, "block int, shard int, values array<bigint>"
    )

    # Deduplicate requests before the trie lookup, so each n-gram is scored once even for a frequent context.
    ngram_requests = blocks.groupBy("block").applyInArrow(
        build_ngram_requests, "shard int, block int, keys array<bigint>"
    )
    subtree_shard = F.pmod(
        F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), num_shards
    )
    requested_ngrams = (
        ngram_requests.groupBy("shard")
        .applyInArrow(deduplicate_requests, "gram bigint")
        .withColumn("subtrees", subtree_shard)
    )
    ngram_scores = requested_ngrams.groupBy("subtrees").cogroup(
        model.leaves.withColumn("subtrees", subtree_shard).groupBy("subtrees")
    )
    ngram_scores = ngram_scores.applyInArrow(
        score_ngrams, "shard int, key bigint, value double"
    )
    ngram_responses = ngram_requests.groupBy("shard").cogroup(
        ngram_scores.groupBy("shard")
    )
    ngram_responses = ngram_responses.applyInArrow(
        _resolve_lookups, "block int, shard int, values array<double>"
    )

    responses = word_responses.withColumnRenamed("values", "counts").unionByName(
        ngram_responses.withColumnRenamed("values", "log_probabilities"),
        allowMissingColumns=True,
    )
    schema = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    return annotate_blocks(blocks, responses, score_block, schema)


def _log_probabilities(
    requested_ngrams: np.ndarray, leaves: tuple, bigrams: tuple, order: int
) -> np.ndarray:
    """Return the log10 probability of each requested n-gram's last byte, given the preceding bytes.

    `leaves` holds the n-grams and counts of the subtrees containing the requested contexts; `bigrams`, those of order 1.
    """

    def aggregate_counts(context_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = leaves if context_bytes >= 2 else bigrams
        return _sum_by_key(ngrams % 256 ** (context_bytes + 1), counts)

    log_probs = np.zeros(len(requested_ngrams))
    excluded = np.zeros(len(requested_ngrams))
    pending = np.ones(len(requested_ngrams), bool)
    ngrams, counts = aggregate_counts(order)
    for context_bytes in range(order, -1, -1):
        suffixes = requested_ngrams % 256 ** (context_bytes + 1)
        contexts, totals = _sum_by_key(ngrams >> 8, counts)
        total = _lookup_sorted(contexts, totals, suffixes >> 8)
        escapes = _lookup_sorted(
            *_sum_by_key(ngrams >> 8, np.ones_like(counts)), suffixes >> 8
        )
        count = _lookup_sorted(ngrams, counts, suffixes)
        # Contexts not seen in training are skipped without an escape penalty.
        is_coded = pending & (total > 0)
        log_probs[is_coded] += np.log10(
            np.where(count > 0, count, escapes)[is_coded]
            / (total - excluded + escapes)[is_coded]
        )
        pending &= count == 0
        if context_bytes:
            # Exclusion: a context's successors also follow the shorter context, so subtract their counts there.
            lower_order = aggregate_counts(context_bytes - 1)
            lower_order_counts = _lookup_sorted(
                *lower_order, ngrams % 256**context_bytes
            )
            excluded = _lookup_sorted(
                *_sum_by_key(ngrams >> 8, lower_order_counts), suffixes >> 8
            )
            ngrams, counts = lower_order
    log_probs[pending] -= math.log10(max(256 - len(ngrams), 1))
    return log_probs


def _iter_sorted_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's sorted distinct n-grams, their counts, and the text index of every occurrence."""
    data, offsets = get_text_buffers(texts)
    windows = sliding_uint64(np.insert(data, np.repeat(offsets, order), BOUNDARY))
    padded_offsets = offsets + order * np.arange(len(offsets))
    # Only the first boundary byte after each text is predicted.
    is_predicted = np.ones(padded_offsets[-1], bool)
    is_predicted[padded_offsets[1:, None] - np.arange(1, order)] = False
    for start in range(0, padded_offsets[-1], _SORT_CHUNK_SIZE):
        end = min(start + _SORT_CHUNK_SIZE, padded_offsets[-1])
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint64),
            np.diff(padded_offsets.clip(start, end)),
        )
        keys = (
            windows[start:end] >> (56 - 8 * order) << _TEXT_BITS
            | text_indices - text_indices[0]
        )[is_predicted[start:end]]
        keys.sort()
        ngrams = (keys >> _TEXT_BITS).view(np.int64)
        run_offsets = run_starts(ngrams)
        yield ngrams[run_offsets], np.diff(run_offsets, append=len(ngrams)), (
            (keys & 2**_TEXT_BITS - 1) + text_indices[0]
        ).view(np.int64)


def _distinct_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    ngrams = np.sort(
        np.concatenate([ngrams for ngrams, _, _ in _iter_sorted_ngrams(texts, order)])
    )
    return ngrams[run_starts(ngrams)]


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the vocabulary, the token ids indexing it, and each text's token offset."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END_WORD])]
    )
    token_ids = np.insert(encoded.indices.to_numpy(), offsets[1:], len(vocabulary) - 1)
    return vocabulary, token_ids, offsets + np.arange(len(offsets))


def _resolve_lookups(asks: pa.Table, known: pa.Table) -> pa.Table:
    """Look up each request's keys in `known`, defaulting to 0. Keys are dropped as they need not be shuffled back."""
    indices = pc.index_in(pc.list_flatten(asks["keys"]), known["key"].combine_chunks())
    values = np.append(known["value"].to_numpy(), 0)[indices.fill_null(-1).to_numpy()]
    offsets = pa.array(
        lengths_to_offsets(pc.list_value_length(asks["keys"]).to_numpy()), pa.int32()
    )
    return asks.select(["block", "shard"]).append_column(
        "values", pa.ListArray.from_arrays(offsets, values)
    )


def _restore_request_order(values: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Reorder lookup results from shard order to the original order of the requested keys."""
    ordered = np.empty_like(values)
    ordered[np.argsort(shard_ids, kind="stable")] = values
    return ordered


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    sort_indices = np.argsort(keys, kind="stable")
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(values[sort_indices], starts)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the value of each query key in the sorted `keys`, defaulting to 0."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )
