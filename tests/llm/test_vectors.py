"""Test near-duplicate embedding detection and nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from curbwatch.llm.collision_index import CollisionIndex
from curbwatch.llm.embedding_dedup import find_embedding_duplicates
from curbwatch.llm.hnsw import HnswGraph
from curbwatch.llm.neighbours import measure_recall, find_nearest_neighbours
from curbwatch.llm.vectors import normalize_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import to_multiset, embeddings_table

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def generate_clustered_vectors() -> np.ndarray:
    """Generate random vectors, near-threshold pairs, a cluster larger than any beam width, duplicates and a chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24))
    near_duplicates = base_vectors[:200] + rng.uniform(0.1, 0.3, (200, 1)) * rng.normal(
        size=(200, 24)
    )
    dense_cluster = 3 * base_vectors[200] + 0.15 * rng.normal(size=(400, 24))
    chain = [
        np.cos(angle) * base_vectors[300] + np.sin(angle) * base_vectors[301]
        for angle in np.arange(0, 1.5, 0.07)
    ]
    return (
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                dense_cluster,
                [base_vectors[5]] * 50,
                chain,
            ]
        )
        .astype(np.float32)
        .astype(np.float64)
    )


def test_edges_and_connected_components_match_brute_force(spark, small_groups_are_hot):
    vectors = generate_clustered_vectors()
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    component_ids = [
        min(members)
        for members in find_connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]
    embeddings_df = embeddings_table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert to_multiset(
        find_embedding_duplicates(embeddings_df, shard_vectors=500)
    ) == to_multiset(expected)


def test_deduplication_handles_edge_case_vectors(spark):
    rows = [(10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 0),
        (4, [1.0, 2.0], 1),
        (5, [3.0], 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (7, [1.0, 2.0], 0),
        (7, [1.0, 2.0], 0),
        (6, [1e30, 2e30], 0),
        (None, [1.0, 2.01], 0),
    ]
    expected += [
        (7, 3, 6, False),
        (7, 3, 6, False),
        (6, 3, 6, True),
        (None, 3, 6, False),
    ]
    assert to_multiset(
        find_embedding_duplicates(embeddings_table(spark, rows))
    ) == to_multiset(expected)


def test_wider_beam_improves_hnsw_recall():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    queries = normalize_rows(vectors + 0.02 * rng.normal(size=vectors.shape))
    graph = HnswGraph.build(vectors)
    narrow_hits, wide_hits = (
        sum((a == b).sum() for a, b in graph.within(queries, 0.05, beam_width))
        for beam_width in (2, 64)
    )
    assert len(graph.layers) == 3
    assert narrow_hits < 0.995 * len(vectors) <= wide_hits


def test_neighbour_search_meets_recall_target_and_ranks_by_exact_distance(spark):
    vectors = generate_clustered_vectors()
    embeddings_df = embeddings_table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        queries_df, embeddings_df, shard_vectors=700
    )
    neighbours = sorted(neighbours_df.collect())
    hits = []
    for query_id in range(0, len(vectors), 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        rows = [row for row in neighbours if row.query_id == query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in rows] == sorted(
            (distances[row.vec_id], row.vec_id) for row in rows
        )
        expected_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        hits += [row.vec_id in expected_ids for row in rows]
    assert np.mean(hits) >= 0.98
    assert measure_recall(neighbours_df, queries_df, embeddings_df) == pytest.approx(
        np.mean(hits)
    )


def test_neighbour_search_handles_edge_case_vectors(spark):
    rows = [(10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)] + [
        (None, [1.0, 1.0], 0),
        (9, [1.0], 0),
    ]
    rows += [(1, [1.0, 1.0], 0)] * 2 + [
        (4, [1.0, 3.0], None),
        (3, [3.0, 1.0], 1),
        (2, [1.0, 1.0], 0),
    ] * 2
    embeddings_df = embeddings_table(spark, rows)
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), embeddings_df
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
    ]


@pytest.mark.parametrize("length", [1, 3, 64, 300])
def test_collision_index_prunes_candidates_with_high_recall(length):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, length))
    queries = rng.normal(size=(40, length))
    results = list(
        CollisionIndex(vectors, recall=0.98).search(queries, np.full(len(queries), 10))
    )
    exact_neighbours = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(expected_ids, candidate_ids)
                for expected_ids, (candidate_ids, _) in zip(exact_neighbours, results)
            ]
        )
        >= 0.95
    )
    assert np.mean([len(candidate_ids) for candidate_ids, _ in results]) < len(
        vectors
    ) * (0.1 if length < 100 else 0.75)


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings_table(spark, [])
    assert (
        find_embedding_duplicates(empty_df).collect()
        == find_nearest_neighbours(empty_df, empty_df).collect()
        == []
    )
