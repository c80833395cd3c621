"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Each text is reduced to a few character, word and line statistics. Random Fourier features (Rahimi and Recht, 2007)
map these to vectors whose inner products approximate a Gaussian kernel, so a linear model on the features is
non-linear in the statistics. Ridge regression then needs only X^T X and X^T y over the labelled rows, which are
aggregated per partition. Their size depends only on the number of features, so all labels are used and the driver
solves one small linear system. Finally, isotonic regression calibrates the ridge scores to probabilities.

Texts are never shuffled: labels are joined to the statistics, and scoring is a narrow transformation.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    hash_spans,
    splitmix64_mix,
    split_words,
    get_text_buffers,
    iter_text_slices,
)
from marketlake.runtime import checkpoint

NUM_FEATURES = 256
BANDWIDTH = 8.0
RIDGE = 0.1
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
THRESHOLD = 0.3

# Byte classes whose fractions are used as statistics. Unlisted bytes, such as `#`, `|` and `!`, count as symbols.
_BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "symbol": b"",
}
STATISTICS = (
    "log_bytes",
    "log_word_length",
    "log_words_per_line",
    *(f"{kind}_bytes" for kind in _BYTE_KINDS),
    "short_words",
    "long_words",
    "words_not_starting_with_a_letter",
    "words_ending_in_a_symbol",
    "repeated_words",
    "words_equal_to_the_one_before",
    "repeated_word_triples",
    "repeated_lines",
    "lines_ending_in_a_stop",
)

_SLICE_BYTES = 1 << 20
_PARTITION_ROWS = 20_000
# Ridge scores are clipped to this range and grouped into bins of width 0.001 to bound the rows collected to the driver.
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of features.

    Attributes:
        frequencies, phases: The random features are cos(statistics @ frequencies + phases), scaled to unit length.
        weights: One weight per feature, followed by the intercept.
        knots, levels: The x and y values of the piecewise linear calibration curve.
    """

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the random Fourier features for each row of statistics, plus an intercept column."""
        fourier_features = np.cos(
            statistics @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([fourier_features, np.ones(len(statistics))])

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.levels
        ).clip(0, 1)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on an 80% split of the documents and score all of them. `held_out` flags the remaining 20%."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    )
    scores = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    )
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that each text, scored in full, is of good quality. Null text is treated as empty."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return score_texts(text.cast("string"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = NUM_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge_penalty: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier to every row of `docs` (`doc_id`, `text`) that has a label (`doc_id`, `quality` 0 or 1).

    `bandwidth` is the kernel width in standard deviations of the statistics. Null ids and null labels are dropped,
    multiple labels for one id are averaged, and duplicate documents each count as a sample. With no labelled rows,
    every text scores 0.5; with only one class, every text gets that label. Other columns are ignored.
    """
    num_stats = len(STATISTICS)

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), num_stats
        ).cast(pa.list_(pa.float64()))

    def get_features_and_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        statistics = batch["statistics"].flatten().to_numpy().reshape(-1, num_stats)
        return model.features(statistics), batch["label"].to_numpy()

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features + 1, features + 2))
        for design_matrix, targets in map(get_features_and_labels, batches):
            sums += design_matrix.T @ np.column_stack([design_matrix, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use leave-one-out predictions so that calibration is based on out-of-sample errors.
        for design_matrix, targets in map(get_features_and_labels, batches):
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            scores = (design_matrix @ model.weights - leverage * targets) / (
                1 - leverage
            )
            yield pa.record_batch(
                {"score": scores.clip(*_SCORE_RANGE).round(3), "label": targets}
            )

    mean_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_stats = docs.select(
        "doc_id", compute_statistics(F.col("text").cast("string")).alias("statistics")
    )
    train_df = checkpoint(
        doc_stats.join(mean_labels, "doc_id").select("statistics", "label")
    )
    num_rows, *stddevs = train_df.agg(
        F.count("*"), *(F.stddev_pop(F.col("statistics")[i]) for i in range(num_stats))
    ).first()

    # The kernel is shift-invariant, so statistics need scaling but not centring. The floor on the standard deviation
    # prevents a statistic that is nearly constant in training from dominating scores at inference time.
    rng = np.random.default_rng(seed)
    scales = bandwidth * np.maximum([stddev or 0 for stddev in stddevs], 0.05)
    frequencies = rng.standard_normal((num_stats, features)) / scales[:, None]
    phases = rng.uniform(0, 2 * math.pi, features)
    model = QualityModel(
        frequencies, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
    )
    if not num_rows:
        return model

    train_df = train_df.coalesce(math.ceil(num_rows / _PARTITION_ROWS))
    cells = train_df.mapInArrow(sum_normal_equations, "cell bigint, value double")
    cells = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["value"].to_numpy().reshape(features + 1, features + 2)
    # Avoid LU decomposition: it deadlocks in some OpenBLAS builds after a fork, and starting Spark forks the process.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge_penalty) @ eigenvectors.T
    model = replace(model, weights=inverse @ sums[:, -1])

    loo_scores = train_df.mapInArrow(score_leave_one_out, "score double, label double")
    knots, levels = fit_isotonic_curve(
        sorted(loo_scores.groupBy("score").agg(F.sum("label"), F.count("*")).collect())
    )
    return replace(model, knots=knots, levels=levels)


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ascending (score, label sum, row count) bins by pooling adjacent violators."""
    pools = []
    for score, label_sum, count in bins:
        low = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            low, _, prev_label_sum, prev_count = pools.pop()
            label_sum, count = label_sum + prev_label_sum, count + prev_count
        pools.append((low, score, label_sum, count))
    curve = {
        knot: label_sum / count
        for low, high, label_sum, count in pools
        for knot in (low, high)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Fractions are square-root transformed to spread out small values."""
    return np.concatenate(
        [
            _slice_statistics(text_slice)
            for text_slice in iter_text_slices(texts, _SLICE_BYTES)
        ]
    )


def _slice_statistics(texts: pa.Array) -> np.ndarray:
    kind_ids = {name: i for i, name in enumerate(_BYTE_KINDS)}
    byte_to_kind = np.full(256, kind_ids["symbol"], np.uint8)
    for name, byte_values in _BYTE_KINDS.items():
        byte_to_kind[list(byte_values)] = kind_ids[name]
    row_ids = np.arange(len(texts))

    def compute_fractions(doc_indices: np.ndarray, *masks: np.ndarray) -> np.ndarray:
        counts = np.column_stack(
            [np.bincount(doc_indices[mask], minlength=len(row_ids)) for mask in masks]
        )
        return (
            counts
            / np.maximum(np.bincount(doc_indices, minlength=len(row_ids)), 1)[:, None]
        )

    data, offsets = get_text_buffers(texts)
    sizes = np.diff(offsets)
    kind_counts = np.bincount(
        np.repeat(row_ids * len(kind_ids), sizes) + byte_to_kind[data],
        minlength=len(row_ids) * len(kind_ids),
    )
    kind_counts = kind_counts.reshape(-1, len(kind_ids))

    words, doc_word_offsets = split_words(texts)
    data, offsets = get_text_buffers(words)
    lengths = np.diff(offsets)
    word_counts = np.diff(doc_word_offsets)
    doc_indices = np.repeat(row_ids, word_counts)
    positions = np.arange(len(doc_indices)) - doc_word_offsets[doc_indices]
    hashes = (
        hash_spans(data, offsets[:-1], lengths) ^ splitmix64_mix(row_ids)[doc_indices]
    )
    word_fractions = compute_fractions(
        doc_indices,
        lengths <= 3,
        lengths >= 20,
        byte_to_kind[data[offsets[:-1]]] > kind_ids["non_ascii"],
        byte_to_kind[data[offsets[1:] - 1]] == kind_ids["symbol"],
        pd.Index(hashes).duplicated(),
        (positions >= 1) & (hashes == np.roll(hashes, 1)),
        (positions >= 2)
        & pd.Index(
            hashes + 3 * np.roll(hashes, 1) + 9 * np.roll(hashes, 2) + (positions < 2)
        ).duplicated(),
    )

    lines = pc.split_pattern(texts, "\n")
    data, offsets = get_text_buffers(pc.ascii_trim_whitespace(lines.values))
    nonblank = np.flatnonzero(np.diff(offsets))
    doc_indices = np.repeat(row_ids, np.diff(lines.offsets.to_numpy()))[nonblank]
    hashes = (
        hash_spans(data, offsets[nonblank], np.diff(offsets)[nonblank])
        ^ splitmix64_mix(row_ids)[doc_indices]
    )
    line_fractions = compute_fractions(
        doc_indices,
        pd.Index(hashes).duplicated(),
        byte_to_kind[data[offsets[nonblank + 1] - 1]] == kind_ids["stop"],
    )

    mean_word_length = (sizes - kind_counts[:, kind_ids["space"]]) / np.maximum(
        word_counts, 1
    )
    words_per_line = word_counts / np.maximum(
        np.bincount(doc_indices, minlength=len(row_ids)), 1
    )
    fractions = np.column_stack(
        [kind_counts / np.maximum(sizes, 1)[:, None], word_fractions, line_fractions]
    )
    return np.column_stack(
        [
            np.log1p(np.column_stack([sizes, mean_word_length, words_per_line])),
            np.sqrt(fractions),
        ]
    )
