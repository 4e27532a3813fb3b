"""Tests for the peak memory usage of clustering tasks, using synthetic vectors and edges."""

import tracemalloc

import numpy as np
import pyarrow as pa

from wardlens.operators import clustering, components, kernels


def test_connected_components_memory_is_bounded_for_millions_of_edges(
    table, monkeypatch
):
    monkeypatch.setattr(
        components, "_contract", lambda edges, edges_at_once, **_: edges_at_once
    )
    edge_batch_size = clustering._find_components(table("id bigint, root bigint"))
    endpoints = np.random.default_rng(0).integers(10**6, size=(200, 2, 10_000))
    tracemalloc.start()
    try:
        roots = kernels.local_roots(
            (pa.record_batch({"a": a, "b": b}) for a, b in endpoints),
            edge_batch_size,
            seed=0,
        )
        assert sum(map(len, roots)) >= 900_000
        assert tracemalloc.get_traced_memory()[1] < 100 * 2**20
    finally:
        tracemalloc.stop()


def test_diagonal_tile_sides_share_memory_and_are_sorted():
    def make_batch(*ids: int) -> pa.RecordBatch:
        rows = [
            {"id": n, "vector": [n, n / 2], "in_left": True, "in_right": True}
            for n in ids
        ]
        return pa.RecordBatch.from_pylist(rows)

    sides = kernels._split_tile(
        pa.Table.from_batches([make_batch(3, 0, 4), make_batch(2, 1)])
    )
    left, right = (kernels._to_matrix(side["vector"]) for side in sides)
    assert np.shares_memory(left, right) and left.tolist() == [
        [n, n / 2] for n in range(5)
    ]
