import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curbwatch.llm import linking
from curbwatch.llm.arrays import mix64
from curbwatch.llm.bag_minhash import WeightedBags, compute_signatures
from curbwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    to_multiset,
    documents_table,
    replace_random_words,
    generate_text,
)


def count_shingles(text: str | None) -> Counter:
    words = tuple(WORD_PATTERN.findall(text or ""))
    return Counter(words[i : i + 5] for i in range(max(len(words) - 4, bool(words))))


def build_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold variants, an edit chain, a shared passage, weight-only variants and edge cases."""
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 70)
    long_text = generate_text(3, 20_000)
    texts = [replace_random_words(base_text, n, n % 6) for n in range(90)] + [
        f"{shared_passage} {generate_text(100 + n, 5 + n % 25)}" for n in range(70)
    ]
    texts += [generate_text(4, 200)]
    for n in range(12):
        texts.append(replace_random_words(texts[-1], n, 3))
    texts += [(generate_text(5, 10) + " ") * repeats for repeats in (2, 10, 11, 40)] + [
        long_text,
        replace_random_words(long_text, 1, 50),
        "one\nid",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


def expected_cluster_ids(rows: list[tuple]) -> list[int | None]:
    shingle_counts = [count_shingles(text) for _, text in rows]
    sizes = [counts.total() for counts in shingle_counts]

    def is_near_duplicate(a: int, b: int) -> bool:
        if not 0 < 0.8 * max(sizes[a], sizes[b]) <= min(sizes[a], sizes[b]):
            return False
        overlap = (shingle_counts[a] & shingle_counts[b]).total()
        return overlap / (sizes[a] + sizes[b] - overlap) >= 0.8

    clusters = find_connected_components(
        len(rows),
        [
            pair
            for pair in combinations(range(len(rows)), 2)
            if is_near_duplicate(*pair)
        ],
    )
    return [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]


def test_clusters_match_brute_force(spark, small_groups_are_hot):
    rows = build_near_duplicate_rows()
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for (doc_id, _), cluster_id in zip(rows, expected_cluster_ids(rows))
    ]
    assert to_multiset(
        cluster_near_duplicates(documents_table(spark, rows), block_items=1500)
    ) == to_multiset(expected)


def test_keeps_one_row_per_cluster(spark):
    rows = build_near_duplicate_rows()
    expected = {
        row
        for row, cluster_id in zip(rows, expected_cluster_ids(rows))
        if row[0] == cluster_id
    }
    assert to_multiset(
        drop_near_duplicates(documents_table(spark, rows))
    ) == to_multiset(documents_table(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents_table(spark, [])).collect() == []


def test_large_cluster_is_connected_with_linear_edge_count(spark):
    # No other member is similar to the leader, so they all go through the tiled pairwise comparison.
    members = [
        (7, node, 0, 601, [node, *range(1000, 1020)] if node else [-1])
        for node in range(601)
    ]
    members = spark.createDataFrame(
        members, "group long, node long, leader long, n_members long, items array<long>"
    )
    edges = linking.link_similar_sets(members, 0.8, block_items=4000).collect()
    assert find_connected_components(601, edges)[:2] == [{0}, set(range(1, 601))]
    assert len(edges) < 5 * 600


def test_variants_are_compared_only_with_original(spark, monkeypatch):
    # Each variant is a near-duplicate of the original, but of almost no other variant.
    original = generate_text(1, 300)
    rows = [
        *((n, replace_random_words(original, n, 5)) for n in range(400)),
        (400, original),
    ]
    monkeypatch.setattr(
        linking,
        "_tiles",
        lambda *_: pytest.fail("The edits were compared with each other"),
    )
    assert {
        row.class_id
        for row in cluster_near_duplicates(documents_table(spark, rows)).collect()
    } == {0}


@pytest.mark.parametrize(
    "weights",
    [([1, 1, 1, 0], [0, 1, 1, 1]), ([3, 100, 7, 1], [5, 70, 0, 2]), ([1], [1000])],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(weights):
    trials, signatures = 300, []
    for bag_weights in map(np.array, weights):
        bag_ids = np.repeat(np.arange(trials), len(bag_weights))
        counts = np.tile(bag_weights, trials)
        elements = mix64(np.arange(1, len(counts) + 1, dtype=np.uint64))
        signatures.append(
            compute_signatures(
                WeightedBags(
                    trials,
                    bag_ids[counts > 0],
                    elements[counts > 0],
                    counts[counts > 0],
                ),
                128,
            )
        )
    similarity = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    standard_error = np.sqrt(similarity * (1 - similarity) / (trials * 128))
    assert np.equal(*signatures).mean() == pytest.approx(
        similarity, abs=4 * standard_error
    )
