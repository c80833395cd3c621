"""Tests for edit distance, line deduplication and near-duplicate clustering against brute-force references."""

import os
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.llm.alignment import edit_distance
from marketlake.llm.line_dedup import (
    assign_lines_to_tiles,
    deduplicated_lines,
    generate_probes,
    remove_repeated_lines,
)
from marketlake.llm.near_dedup import (
    near_duplicate_classes,
    near_duplicate_report,
    order_minhash,
    build_salted_stars,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    levenshtein,
    mutate,
    generate_text,
    words,
)
from tests.support import get_physical_plan


def test_edit_distance_matches_full_matrix_levenshtein():
    rng = Random(1)
    for _ in range(1500):
        a = rng.choices("abc", k=rng.randrange(25))
        b = mutate(rng, a, rng.randrange(12), list("abc"))
        limit = rng.randrange(10)
        assert edit_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)


def test_edit_distance_widens_band_for_large_distances():
    rng = Random(2)
    a = words(rng, 900)
    b = mutate(rng, a, 500, ["new"])
    exact = levenshtein(a, b)

    assert exact > 300
    assert [edit_distance(a, b, limit) for limit in (exact - 2, exact, 2000)] == [
        exact - 1,
        exact,
        exact,
    ]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_lines_within_edit_limit_share_a_blocking_key(edits):
    rng = Random(edits)
    for _ in range(1000):
        a = "".join(rng.choices("abcdefgh", k=rng.randint(14, 30)))
        b = "".join(mutate(rng, a, edits, list("xyz")))
        keys_a, keys_b = (
            {(line[span], seed) for span, seed in generate_probes(len(line), edits, 10)}
            for line in (a, b)
        )
        assert keys_a & keys_b


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_length: int
) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        return (
            min(len(line), len(other)) >= min_length
            and edit_distance(line, other, max_edits) <= max_edits
        )

    seen, result = set(), []
    for doc_id, text in rows:
        retained_lines, counts = [], [0, 0, 0]
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip()
            counts[0] += bool(line)
            if line and line in seen:
                counts[1] += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                counts[2] += 1
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        result.append((doc_id, "\n".join(retained_lines), *counts))
    return result


@pytest.mark.parametrize(("edits", "tile_lines"), [(2, 1024), (3, 8), (2, 2)])
def test_line_dedup_matches_brute_force(spark, edits, tile_lines):
    rng = Random(edits)
    base_lines = [generate_text(rng, rng.randint(3, 12)) for _ in range(12)]

    def generate_line() -> str:
        mutated = mutate(
            rng,
            rng.choice([base_lines[0], rng.choice(base_lines)]),
            rng.randrange(6),
            list("é字x"),
        )
        return rng.choice(
            ["", generate_text(rng, 8), "".join(mutated), f" {''.join(mutated)}\r"]
        )

    long_line = " ".join(words(rng, 20_000))
    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(120)] + [
        long_line,
        f"<{long_line}>",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (99, "twice\ntwice"),
        (99, "twice\ntwice"),
        (None, "x\nlast"),
    ]

    result_df = remove_repeated_lines(
        documents(spark, rows[::-1]),
        edits,
        20,
        block_bytes=40_000,
        tile_lines=tile_lines,
    )

    actual = map(
        tuple,
        result_df.select(
            "doc_id", "text", "n_lines", "n_copies", "n_near_copies"
        ).collect(),
    )
    expected = brute_force_line_dedup(rows, edits, 20)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(row[-1] for row in expected) > 20


def test_tile_replication_scales_linearly_for_templated_lines(spark):
    def assign_and_check_tiles(count: int) -> list:
        rng = Random(count)
        suffixes = [
            "😀" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14))
            for _ in range(count // 2)
        ]
        suffixes += ["".join(mutate(rng, suffix, 2, ["?"])) for suffix in suffixes]
        rows = [
            (i, 0, i, f"All of these lines start in just the same way: {suffix}")
            for i, suffix in enumerate(suffixes)
        ]
        lines_df = spark.createDataFrame(
            rows, "doc_id bigint, block int, line int, content string"
        )
        hot_key_columns = {"key": F.lit(list(range(9))), "total": F.lit([count] * 9)}
        tiles = (
            assign_lines_to_tiles(lines_df.withColumns(hot_key_columns), 2, 30, 64)
            .select("line", "tile")
            .collect()
        )
        pair_tile_counts = Counter((line % (count // 2), tile) for line, tile in tiles)
        assert {
            pair for (pair, _), n_members in pair_tile_counts.items() if n_members == 2
        } == set(range(count // 2))
        return tiles

    small_count = len(assign_and_check_tiles(2000))
    large_count = len(assign_and_check_tiles(4000))

    assert large_count <= 2.2 * small_count and large_count <= 9 * 4000


def make_numbered_lines(count: int) -> list[str]:
    numbers = Random(count).sample(range(count), count)
    return [f"You are reading page {number:05d} of our catalogue" for number in numbers]


def test_tile_replication_scales_linearly_for_numbered_lines(spark):
    def count_tile_assignments(count: int) -> int:
        rows = [(i, 0, i, line) for i, line in enumerate(make_numbered_lines(count))]
        lines_df = spark.createDataFrame(
            rows, "doc_id bigint, block int, line int, content string"
        )
        hot_key_columns = {"key": F.lit(list(range(9))), "total": F.lit([count] * 9)}
        return assign_lines_to_tiles(
            lines_df.withColumns(hot_key_columns), 2, 30, 512
        ).count()

    small_count = count_tile_assignments(8000)
    large_count = count_tile_assignments(16_000)

    assert large_count <= 2.3 * small_count and large_count <= 12 * 16_000


def test_numbered_line_dedup_matches_brute_force(spark):
    lines = make_numbered_lines(600)
    # The appended lines are near-duplicates only of numbered lines that are themselves removed.
    rows = list(
        enumerate(
            lines
            + [
                f"{symbol}{symbol}{line}"
                for symbol, line in zip("!#$%&*+<=>?@^~", lines[::-1])
            ]
        )
    )

    result_df = remove_repeated_lines(documents(spark, rows), tile_lines=16)

    actual = map(
        tuple,
        result_df.select(
            "doc_id", "text", "n_lines", "n_copies", "n_near_copies"
        ).collect(),
    )
    assert sorted(actual) == brute_force_line_dedup(rows, 2, 30)


def test_line_dedup_job_matches_brute_force_and_generates_candidates_once(
    spark, tmp_path
):
    rng = Random(9)
    base_lines = [generate_text(rng, 12) for _ in range(5)]
    lines = [
        "".join(mutate(rng, rng.choice(base_lines), rng.randrange(5), ["x"]))
        for _ in range(60)
    ]
    rows = [(i, "\n".join(lines[i::20])) for i in range(20)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = deduplicated_lines(spark, str(tmp_path))

    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        rows, 2, 30
    )
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        get_physical_plan(deduplicated_lines(no_aqe_session, str(tmp_path))).count(
            "send_candidates("
        )
        == 1
    )


def brute_force_duplicate_clusters(texts: list, is_candidate_pair) -> list[int]:
    sequences, labels = [(text or "").lower().encode().split() for text in texts], list(
        range(len(texts))
    )
    for i, a in enumerate(sequences):
        for j, b in enumerate(sequences[:i]):
            limit = max(len(a), len(b)) // 5
            if is_candidate_pair(i, j) and edit_distance(a, b, limit) <= limit:
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def test_signatures_depend_on_word_order_and_repetition_but_not_other_rows():
    texts = pa.array(["a b c", "A  b\nc", "c b a", "a b c c", None])

    original, equivalent, reversed_, repeated, _ = order_minhash(texts, 1, 4, 16)

    assert (
        (original == equivalent).all()
        and (original != reversed_).all()
        and (original != repeated).all()
    )
    assert (order_minhash(texts[3:4], 1, 4, 16)[0] == repeated).all()


def test_clusters_near_duplicates_and_keeps_distinct_documents_separate(spark):
    rng = Random(4)
    originals = [words(rng, count) for count in [150] * 12 + [20_000]]
    near_dups = [
        mutate(rng, original, 3, ["other"])
        for original in originals[6:] + originals[:1] * 20
    ]
    half_overlaps = [original[:75] + words(rng, 75) for original in originals[:3]]
    swapped = [original[75:] + original[:75] for original in originals[3:6]]
    reworded = [mutate(rng, original, 15, ["other"]) for original in originals[:3]]
    texts = [
        " ".join(text)
        for text in originals
        + originals[:2]
        + near_dups
        + half_overlaps
        + swapped
        + reworded
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[0])]

    actual = near_duplicate_classes(documents(spark, rows)).collect()

    expected = brute_force_duplicate_clusters(texts, lambda i, j: True)
    assert Counter(map(tuple, actual)) == Counter(
        [*enumerate(expected), (5, expected[5]), (None, None)]
    )


def test_salted_stars_replicate_hot_node_once_per_salt(spark):
    pairs_df = spark.range(1, 5001).select(
        F.col("id").alias("node"), F.lit(0).cast("long").alias("first")
    )
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    rows = build_salted_stars(pairs_df).collect()

    assert sorted(row.salt for row in rows if row.node == 0) == list(range(n_salts))
    assert sorted(row.node for row in rows if row.node) == list(range(1, 5001))
    assert max(Counter(row.salt for row in rows).values()) < 1.2 * 5000 / n_salts


def test_clustering_misses_no_matches_in_large_buckets(spark):
    # All texts share a long prefix and are close to the similarity threshold, so most buckets contain many clusters.
    rng = Random(6)
    prefix = words(rng, 40)
    suffixes = [words(rng, 16) for _ in range(12)]
    texts = [
        " ".join(prefix + mutate(rng, rng.choice(suffixes), 2, words(rng, 9)))
        for _ in range(90)
    ]
    signatures = order_minhash(pa.array(texts), 5, 2, 4)

    actual = near_duplicate_classes(
        documents(spark, list(enumerate(texts))), sampled=2, signatures=4, tile_texts=16
    )

    bucket_representatives = [
        set(np.argmax(signatures == signature, axis=0)) for signature in signatures
    ]
    expected = brute_force_duplicate_clusters(
        texts, lambda i, j: bucket_representatives[i] & bucket_representatives[j]
    )
    assert sorted(map(tuple, actual.collect())) == list(enumerate(expected))
    assert 10 < len(set(expected)) < 80


def test_near_dedup_job_has_90_percent_recall_and_no_false_positives_on_sample_data(
    spark,
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ids, texts = (
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    word_counts = [Counter(text.lower().encode().split()) for text in texts]
    lengths = [counts.total() for counts in word_counts]

    rows_by_id = {
        row.doc_id: row for row in near_duplicate_report(spark, data_dir).collect()
    }

    def has_min_word_overlap(i: int, j: int) -> bool:
        min_overlap = 0.8 * max(lengths[i], lengths[j])
        return (
            min(lengths[i], lengths[j]) >= min_overlap
            and (word_counts[i] & word_counts[j]).total() >= min_overlap
        )

    def get_near_duplicate_pairs(labels: list[int]) -> set[tuple]:
        return {
            (i, j)
            for i, j in combinations(range(len(ids)), 2)
            if labels[i] == labels[j] and texts[i] != texts[j]
        }

    actual_pairs = get_near_duplicate_pairs(
        [rows_by_id[doc_id].class_id for doc_id in ids]
    )
    expected_pairs = get_near_duplicate_pairs(
        brute_force_duplicate_clusters(texts, has_min_word_overlap)
    )
    assert (
        actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.9 * len(expected_pairs) > 0
    )
    assert {row.doc_id for row in rows_by_id.values() if row.keep} == {
        row.class_id for row in rows_by_id.values()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    assert near_duplicate_classes(documents(spark, [])).collect() == []
