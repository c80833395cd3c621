"""Tests that the quality classifier matches exact ridge regression and is accurate on held-out documents."""

import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    text = "Go go go!\n\nGo go go!\n7 up."

    actual = dict(
        zip(
            quality.STATISTICS,
            quality.text_statistics(pa.array(["Go go", text, None]))[1],
            strict=True,
        )
    )

    assert actual["log_words_per_line"] == pytest.approx(np.log1p(8 / 3))
    assert actual["upper_bytes"] ** 2 == pytest.approx(2 / len(text))
    assert actual["repeated_words"] ** 2 == pytest.approx(3 / 8)
    assert actual["repeated_word_triples"] ** 2 == pytest.approx(1 / 8)
    assert actual["words_ending_in_a_symbol"] ** 2 == pytest.approx(2 / 8)
    assert (
        actual["repeated_lines"] ** 2
        == actual["lines_ending_in_a_stop"] ** 2
        == pytest.approx(1 / 3)
    )


def test_isotonic_curve_pools_adjacent_violators():
    knots, levels = quality.fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 3, 3), (0.3, 0, 1), (0.4, 5, 5)]
    )

    assert (knots.tolist(), levels.tolist()) == (
        [0.1, 0.2, 0.3, 0.4],
        [0, 0.75, 0.75, 1],
    )


def test_distributed_fit_matches_local_ridge_regression(spark):
    rng = Random(1)
    texts = [generate_text(rng, 80) for _ in range(40)] + [
        generate_text(rng, 80).replace(" ", "## ") for _ in range(20)
    ]
    labels = [(i, int(i < 40)) for i in range(60)]
    docs_df = documents(
        spark,
        [
            *enumerate(texts + EDGE_CASE_TEXTS),
            (None, "no id"),
            (99, generate_text(rng, 100) * 3000),
        ],
    )

    model = quality.fit_quality_model(
        docs_df,
        spark.createDataFrame([*labels * 2, (60, None), (None, 0)], LABELS_SCHEMA),
    )

    statistics = quality.text_statistics(pa.array(texts))
    features = model.features(statistics)
    gram = features.T @ features + quality.RIDGE * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features[:40].sum(axis=0)), abs=1e-9
    )
    scaled = statistics / (quality.BANDWIDTH * np.maximum(statistics.std(axis=0), 0.05))
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.08
    scores = [
        row[0]
        for row in docs_df.select(quality.quality_score(F.col("text"), model)).collect()
    ]
    assert [round(score) for score in scores[:60]] == [label for _, label in labels]
    assert all(0 <= score <= 1 for score in scores) and scores[60] == pytest.approx(
        scores[61]
    )


def generate_noisy_corpus(count: int) -> tuple[list[str], np.ndarray]:
    """Generate texts with varying corruption rates and noisy labels that loosely correlate with those rates."""
    rng = Random(count)
    corruption_rates = [rng.random() for _ in range(count)]
    texts = [
        generate_text(rng, 60).replace(" ", "## ", int(50 * rate))
        for rate in corruption_rates
    ]
    return texts, np.array([int(rng.random() > rate) for rate in corruption_rates])


def brute_force_isotonic_regression(labels: np.ndarray) -> list[float]:
    """Apply the max-min formula: for each index i, the max over starts <= i of the min segment mean over ends >= i."""
    prefix_sums = np.append(0, np.cumsum(labels))
    n = len(labels)
    means = [
        (prefix_sums[start + 1 :] - prefix_sums[start]) / np.arange(1, n - start + 1)
        for start in range(n)
    ]
    return [
        max(means[start][i - start :].min() for start in range(i + 1)) for i in range(n)
    ]


def test_calibration_matches_exact_isotonic_regression_on_leave_one_out_scores(spark):
    texts, labels = generate_noisy_corpus(150)
    labels_df = spark.createDataFrame(list(enumerate(labels.tolist())), LABELS_SCHEMA)

    model = quality.fit_quality_model(
        documents(spark, list(enumerate(texts))), labels_df, features=32
    )

    features = model.features(quality.text_statistics(pa.array(texts)))

    def predict_leave_one_out(i: int) -> float:
        train_features = np.delete(features, i, axis=0)
        gram = train_features.T @ train_features + quality.RIDGE * np.eye(
            features.shape[1]
        )
        return features[i] @ np.linalg.solve(
            gram, train_features.T @ np.delete(labels, i)
        )

    scores = np.array([predict_leave_one_out(i) for i in range(len(texts))])
    expected = brute_force_isotonic_regression(labels[np.argsort(scores)])
    errors = np.abs(
        np.interp(np.sort(scores).round(3), model.knots, model.levels) - expected
    )
    assert len(set(expected)) > 4 and np.median(errors) < 1e-9 and errors.mean() < 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, labels = generate_noisy_corpus(60)
    held_out_mask = np.array(
        [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))]
    )

    def compute_scores(run_name: str, input_labels: np.ndarray) -> list[float]:
        documents(spark, list(enumerate(texts))).write.parquet(
            f"{tmp_path}/{run_name}/documents.parquet"
        )
        labels_df = spark.createDataFrame(
            list(enumerate(input_labels.tolist())), LABELS_SCHEMA
        )
        labels_df.write.parquet(f"{tmp_path}/{run_name}/labels.parquet")
        return [
            row.score
            for row in sorted(
                quality.quality_scores(spark, f"{tmp_path}/{run_name}").collect()
            )
        ]

    baseline_scores = compute_scores("as_given", labels)

    assert compute_scores("held_out_flipped", labels ^ held_out_mask) == pytest.approx(
        baseline_scores, abs=1e-6
    )
    assert compute_scores("others_flipped", labels ^ ~held_out_mask) != pytest.approx(
        baseline_scores, abs=0.1
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "one"), (2, "two"), (3, None)])

    model = quality.fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    score_col = quality.quality_score(F.col("text"), model)
    assert docs_df.select(score_col).collect() == [(score,)] * 3
    assert documents(spark, []).select(score_col).collect() == []


def test_held_out_per_class_accuracy_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")

    rows = (
        quality.quality_scores(spark, data_dir)
        .filter(F.col("held_out"))
        .join(labels_df, "doc_id")
        .collect()
    )

    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
