"""Tests for similarity search, connected components and clustering against brute-force references."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, to_sorted_rows
from wardlens.operators import clustering, kernels
from wardlens.operators.components import connected_components
from wardlens.operators.similarity import (
    find_approx_similar_pairs,
    prepare_unit_vectors,
    nearest_points,
    find_similar_pairs,
)

VECTORS_SCHEMA = "key bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors(count: int, width: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, width))


def reference_clusters(vectors: np.ndarray, threshold: float) -> list[tuple]:
    """Return (index, cluster id) pairs from brute-force average-linkage clustering on cosine distance."""
    distances = 1 - l2_normalize(vectors) @ l2_normalize(vectors).T
    clusters = {index: [index] for index in range(len(vectors))}
    while len(clusters) > 1:
        pairs = combinations(clusters, 2)
        min_distance, target_id, source_id = min(
            (round(distances[np.ix_(clusters[a], clusters[b])].mean(), 12), a, b)
            for a, b in pairs
        )
        if min_distance >= threshold:
            break
        clusters[target_id] += clusters.pop(source_id)
    return [
        (member, cluster_id)
        for cluster_id, members in clusters.items()
        for member in members
    ]


def reference_similar_pairs(vectors: np.ndarray, threshold: float) -> list[tuple]:
    similarity = (l2_normalize(vectors) @ l2_normalize(vectors).T).tolist()
    pairs = combinations(range(len(vectors)), 2)
    return [
        (a, b, similarity[a][b]) for a, b in pairs if 1 - similarity[a][b] < threshold
    ]


@pytest.fixture(scope="module")
def with_copies() -> np.ndarray:
    vectors = random_vectors(240, 8)
    vectors[::3] = vectors[0]
    return vectors


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3).filter(any), min_size=1, max_size=14)
)
def test_average_linkage_kernel_matches_reference_with_ties(points):
    vectors = np.array(points, dtype=float)
    thresholds = [0.1, 0.5, 1.0]
    component = pa.table(
        {
            "id": range(len(points)),
            "weight": [1] * len(points),
            "vector": l2_normalize(vectors).tolist(),
        }
    )
    expected = [
        (threshold, *pair)
        for threshold in thresholds
        for pair in reference_clusters(vectors, threshold)
    ]
    assert_rows_equal(kernels.average_linkage(component, thresholds), expected)


def test_single_similar_pair_does_not_merge_clusters(table):
    vectors_df = table(
        VECTORS_SCHEMA,
        (1, [1.0, 0]),
        (2, [24.0, 7]),
        (3, [3.0, 4]),
        (4, [-1.0, 0]),
        (5, None),
        (6, None),
    )
    clusters_df = clustering.cluster_by_threshold(vectors_df, "key", "embedding")
    assert_rows_equal(clusters_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6)])


def test_clustering_oversized_components_matches_reference(table):
    vectors = random_vectors(75, 5)
    thresholds = [0.1, 0.35]
    vectors[::3] = vectors[0]
    clusters_df = clustering.cluster_at_thresholds(
        table(VECTORS_SCHEMA, *enumerate(vectors.tolist())),
        "key",
        "embedding",
        thresholds,
        component_rows=20,
        block_rows=25,
    )
    expected = [
        (key, threshold, cluster_id)
        for threshold in thresholds
        for key, cluster_id in reference_clusters(vectors, threshold)
    ]
    assert_rows_equal(clusters_df, expected)


def test_later_iterations_on_diffuse_component_query_only_changed_clusters(
    table, monkeypatch
):
    vectors = np.eye(24)[0] + 0.1 * random_vectors(60, 24)
    full_pass_sizes = []
    search_sizes = []
    original_neighbourhoods = clustering.neighbourhoods

    def spy_neighbourhoods(points, n_points, *args):
        full_pass_sizes.append(n_points)
        return original_neighbourhoods(points, n_points, *args)

    def spy_nearest_points(points, targets, *args, **kwargs):
        search_sizes.append((points.count(), targets.count()))
        return nearest_points(points, targets, *args, **kwargs)

    monkeypatch.setattr(clustering, "neighbourhoods", spy_neighbourhoods)
    monkeypatch.setattr(clustering, "nearest_points", spy_nearest_points)
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    clusters_df = clustering.cluster_by_threshold(
        vectors_df, "key", "embedding", 0.17, component_rows=25, block_rows=40
    )
    assert_rows_equal(clusters_df, reference_clusters(vectors, 0.17))
    assert all(
        current <= previous / 2
        for previous, current in zip(full_pass_sizes, full_pass_sizes[1:])
    )
    assert len(search_sizes) >= len(full_pass_sizes) and all(
        n_queries < n_targets for n_queries, n_targets in search_sizes
    )


def test_near_duplicates_merge_in_one_iteration(table, monkeypatch):
    """Each near-duplicate is closest to the original, so merging only mutual nearest neighbours would take one iteration each."""
    basis = np.eye(48)
    near_duplicates = basis[0] + basis[1:41] * np.linspace(0.010, 0.012, 40)[:, None]
    vectors = np.vstack(
        [
            basis[0],
            near_duplicates,
            basis[0] + 0.8 * basis[45],
            basis[0] + 1.8 * basis[45],
        ]
    )
    calls = []
    original_mean_vectors = clustering.mean_vectors
    monkeypatch.setattr(
        clustering,
        "mean_vectors",
        lambda df: calls.append(df) or original_mean_vectors(df),
    )
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    clusters_df = clustering.cluster_by_threshold(
        vectors_df, "key", "embedding", component_rows=8, block_rows=16
    )
    assert_rows_equal(clusters_df, reference_clusters(vectors, 0.25))
    assert len(calls) == 1


def test_finds_connected_components_across_tasks(as_if_large, table):
    chain = [(n, n + 1) for n in range(40)]
    star = [(-1, n) for n in range(100, 160)]
    edges_df = table("a bigint, b bigint", *chain, *star, *star, (2**62, -(2**62)))
    members = {}
    for node, component in connected_components(edges_df, edges_at_once=12).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-(2**62), 2**62],
        [-1, *range(100, 160)],
        list(range(41)),
    ]


def test_tiled_search_returns_each_similar_pair_once(table, with_copies):
    vectors_df = table(VECTORS_SCHEMA, *enumerate(with_copies.tolist()), (999, None))
    assert_rows_equal(
        find_similar_pairs(vectors_df, "key", "embedding", 0.25, block_rows=50),
        reference_similar_pairs(with_copies, 0.25),
    )


def test_close_pairs_kernel_matches_reference_on_dense_tile():
    vectors = l2_normalize(random_vectors(300, 64) + 3)
    flags = [True] * len(vectors)
    tile = pa.table(
        {
            "id": range(300),
            "vector": vectors.tolist(),
            "in_left": flags,
            "in_right": flags,
        }
    )
    assert_rows_equal(
        pa.Table.from_batches(kernels.close_pairs(tile, 0.13)),
        reference_similar_pairs(vectors, 0.13),
    )


def test_distance_threshold_is_exclusive(table):
    vectors_df = table(
        VECTORS_SCHEMA,
        (1, [1.0, 1, 1, 1, 0]),
        (2, [0.0, 1, 1, 1, 1]),
        (3, [1.0, 1, 1, 1, 1e-9]),
    )
    assert_rows_equal(
        find_similar_pairs(vectors_df, "key", "embedding", 0.25).drop("similarity"),
        [(1, 3), (2, 3)],
    )


def test_lsh_splits_oversized_buckets_without_duplicating_pairs(table, with_copies):
    vectors_df = table(VECTORS_SCHEMA, *enumerate(with_copies.tolist()))
    approx_pairs = to_sorted_rows(
        find_approx_similar_pairs(vectors_df, "key", "embedding", 0.25, block_rows=30)
    )
    exact_pairs = reference_similar_pairs(with_copies, 0.25)
    approx_keys = {pair[:2] for pair in approx_pairs}
    assert_rows_equal(
        approx_pairs,
        [
            pair
            for pair in exact_pairs
            if pair[:2] in approx_keys or pair[2] > 1 - 1e-12
        ],
    )
    assert len(approx_pairs) >= 0.99 * len(exact_pairs)


def test_nearest_points_searches_across_tiles_and_breaks_ties_by_lowest_id(
    table, with_copies
):
    queries = random_vectors(50, 8, seed=1)
    points_df, targets_df = (
        prepare_unit_vectors(
            table(VECTORS_SCHEMA, *enumerate(vectors.tolist())), "key", "embedding"
        )
        for vectors in (queries, with_copies)
    )
    expected_ids = (
        (l2_normalize(queries) @ l2_normalize(with_copies).T)
        .round(12)
        .argmax(axis=1)
        .tolist()
    )
    assert_rows_equal(
        nearest_points(points_df, targets_df, block_rows=30).select("id", "nearest"),
        list(enumerate(expected_ids)),
    )
