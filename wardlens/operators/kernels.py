"""NumPy kernels that run inside Spark tasks on inputs of bounded size."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STRIP_CELLS = 2**22
_DISTANCE_DECIMALS = 12


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    list_array = chunks[0] if len(chunks) == 1 else vectors.combine_chunks()
    if len(list_array.value_lengths().unique()) > 1:
        raise ValueError("All vectors must have the same length")
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_cosine_distance(similarity: np.ndarray) -> np.ndarray:
    """Return cosine distance, rounded so that floating-point error does not affect ties or threshold checks."""
    distance = 1 - similarity
    return distance.round(_DISTANCE_DECIMALS, out=distance)


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    left = _extract_tile_side(tile, "in_left")
    return left, (
        left
        if tile["in_left"].equals(tile["in_right"])
        else _extract_tile_side(tile, "in_right")
    )


def _extract_tile_side(tile: pa.Table, flag_col: str) -> pa.Table:
    """Return the flagged rows sorted by ``id``. Vectors are copied once, batch by batch, to their final positions."""
    rows = np.flatnonzero(tile[flag_col].to_numpy())
    if not len(rows):
        return tile.slice(0, 0)
    rows = rows[tile["id"].to_numpy()[rows].argsort(kind="stable")]
    matrix = np.empty((len(rows), len(tile["vector"][rows[0]])))
    positions = rows.argsort()
    for batch in tile.to_batches():
        if len(vectors := batch["vector"].filter(batch[flag_col])):
            if len(vectors[0]) != matrix.shape[1]:
                raise ValueError("All vectors must have the same length")
            matrix[positions[: len(vectors)]], positions = (
                _to_matrix(vectors),
                positions[len(vectors) :],
            )
    vectors = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * matrix.shape[1], matrix.ravel()
    )
    return tile.drop_columns("vector").take(rows).append_column("vector", vectors)


def _iter_strips(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a tile into row strips of bounded size, yielding (start row, left vector slice, all right vectors)."""
    if len(left) and len(right):
        left_vectors = _to_matrix(left["vector"])
        right_vectors = _to_matrix(right["vector"])
        strip_rows = max(1, _MAX_STRIP_CELLS // len(right))
        for start in range(0, len(left), strip_rows):
            yield start, left_vectors[start : start + strip_rows], right_vectors


def _close(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left index, right index and similarity of close pairs, once per pair in a block self-join.

    A float32 prefilter, twice as fast, discards pairs that miss the threshold by more than its error bound.
    The remaining candidates are checked in float64.
    """
    is_self_join = pc.all(left["in_right"]).as_py()
    right_float32 = (
        _to_matrix(right["vector"]).astype(np.float32) if len(right) else None
    )
    for start, strip, right_vectors in _iter_strips(left, right):
        right_start = start if is_self_join else 0
        min_similarity = 1 - threshold - (strip.shape[1] + 2) * 2.0**-23
        candidates = np.flatnonzero(
            strip.astype(np.float32) @ right_float32[right_start:].T > min_similarity
        )
        rows, columns = np.divmod(candidates, len(right_vectors) - right_start)
        if len(candidates) * strip.shape[1] < _MAX_STRIP_CELLS:
            similarity = np.einsum(
                "pd,pd->p", strip[rows], right_vectors[right_start + columns]
            )
        else:
            similarity = (strip @ right_vectors[right_start:].T).ravel()[candidates]
        mask = (_to_cosine_distance(similarity) < threshold) & (
            (rows < columns) | (not is_self_join)
        )
        yield start + rows[mask], right_start + columns[mask], np.minimum(
            similarity[mask], 1.0
        )


def close_pairs(tile: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in a tile whose cosine distance is below ``threshold``.

    If the tile belongs to an LSH band, pairs that collided in an earlier band are skipped to avoid duplicates.
    """
    left, right = _split_tile(tile)
    band = tile["band"][0].as_py() if "band" in tile.column_names else 0
    for rows, columns, similarity in _close(left, right, threshold):
        for prior_band in range(band):
            is_new = (
                _to_matrix(left["buckets"])[rows, prior_band]
                != _to_matrix(right["buckets"])[columns, prior_band]
            )
            rows = rows[is_new]
            columns = columns[is_new]
            similarity = similarity[is_new]
        pair_ids = left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]
        yield pa.record_batch(
            {
                "a": np.minimum(*pair_ids),
                "b": np.maximum(*pair_ids),
                "similarity": similarity,
            }
        )


def neighbourhoods(tile: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's close pairs into one row per vector with neighbours; see ``similarity.neighbourhoods``."""
    left, right = _split_tile(tile)
    ids = np.sort(tile["id"].to_numpy())
    left_nodes, right_nodes = (
        np.searchsorted(ids, side["id"].to_numpy()) for side in (left, right)
    )
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), dtype=np.int64)
    # Pack distance and neighbour index into one integer, so a single minimum finds the nearest and breaks ties.
    packed_nearest = np.full(len(ids), np.iinfo(np.int64).max)
    for rows, columns, similarity in _close(left, right, threshold):
        a, b = left_nodes[rows], right_nodes[columns]
        roots = _union_edges(roots, a, b)
        scaled_distance = np.rint((1 - similarity) * 10**_DISTANCE_DECIMALS).astype(
            np.int64
        ) * len(ids)
        for node, neighbour in ((a, b), (b, a)):
            np.minimum.at(packed_nearest, node, scaled_distance + neighbour)
            np.add.at(degrees, node, 1)
    has_edges = degrees > 0
    scaled_distance, neighbour = np.divmod(packed_nearest[has_edges], len(ids))
    columns = [
        ids[has_edges],
        ids[roots[has_edges]],
        degrees[has_edges],
        ids[neighbour],
        scaled_distance / 10**_DISTANCE_DECIMALS,
    ]
    yield pa.record_batch(
        columns, names=["id", "root", "degree", "nearest", "distance"]
    )


def nearest_in_tile(tile: pa.Table, other_id: bool) -> Iterator[pa.RecordBatch]:
    """For each left vector, yield the right vector with the largest dot product, breaking ties by smallest id."""
    left, right = _split_tile(tile)
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    for start, strip, right_vectors in _iter_strips(left, right):
        similarity = strip @ right_vectors.T
        if other_id:
            similarity[left_ids[start : start + len(strip), None] == right_ids] = (
                -np.inf
            )
        nearest = np.concatenate(
            [
                _to_cosine_distance(chunk).argmin(axis=1)
                for chunk in np.array_split(similarity, 16)
            ]
        )
        max_similarity = np.minimum(similarity[np.arange(len(strip)), nearest], 1.0)
        columns = [
            left_ids[start : start + len(strip)],
            right_ids[nearest],
            _to_cosine_distance(max_similarity),
            max_similarity,
        ]
        yield pa.record_batch(
            columns, names=["id", "nearest", "distance", "similarity"]
        )


def hyperplane_buckets(vectors: pa.Array, bands: int, bits: int, seed: int) -> pa.Array:
    """Return an LSH bucket per vector and band, encoding which side of ``bits`` random hyperplanes it lies on."""
    matrix = _to_matrix(vectors)
    planes = np.random.default_rng(seed).standard_normal((bands, matrix.shape[1], bits))
    buckets = np.stack(
        [(matrix @ band > 0) @ (1 << np.arange(bits)) for band in planes], axis=1
    )
    return pa.ListArray.from_arrays(
        np.arange(0, buckets.size + 1, bands), buckets.ravel().astype(np.int32)
    )


def _union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over edge arrays, mapping each node to the lowest node in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def local_roots(
    edges: Iterable[pa.RecordBatch], edges_at_once: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield every node with the root of its component within that chunk.

    The root is the first node in seeded hash order, since a path with ascending ids would contract slowly.
    """
    hash_multiplier = np.random.default_rng(seed).integers(2**62, 2**63) | 1
    for chunk in _iter_chunks(edges, edges_at_once):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        _, first_indices, nodes = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        roots = _union_edges(np.arange(len(first_indices)), *np.split(nodes, 2))
        yield pa.record_batch(
            {"id": endpoints[first_indices], "root": endpoints[first_indices][roots]}
        )


def average_linkage(component: pa.Table, thresholds: Sequence[float]) -> pa.Table:
    """Merge the clusters of one component, closest pair first, and return the assignments at each threshold.

    Each input row is a cluster: its smallest ``id``, its member count as ``weight`` and its mean ``vector``.
    """
    component = component.sort_by("id")
    ids = component["id"].to_numpy()
    weights = component["weight"].to_numpy().astype(float)
    means = _to_matrix(component["vector"])
    similarity = means @ means.T
    np.fill_diagonal(similarity, -np.inf)
    indices = np.arange(len(ids))
    labels = indices.copy()
    nearest = _to_cosine_distance(similarity).argmin(axis=1)

    assignments = []
    for threshold in sorted(thresholds):
        while (
            distances := _to_cosine_distance(similarity[indices, nearest])
        ).min() < threshold:
            target, source = sorted((distances.argmin(), nearest[distances.argmin()]))
            pair = [target, source]
            similarity[target] = similarity[:, target] = np.average(
                similarity[pair], axis=0, weights=weights[pair]
            )
            similarity[source] = similarity[:, source] = -np.inf
            weights[target] += weights[source]
            labels[labels == source] = target
            is_stale = ((nearest == target) | (nearest == source)) & (labels == indices)
            nearest[is_stale] = _to_cosine_distance(similarity[is_stale]).argmin(axis=1)
        assignments.append(
            pa.table(
                {
                    "threshold": np.full(len(ids), threshold),
                    "id": ids,
                    "target": ids[labels],
                }
            )
        )
    return pa.concat_tables(assignments)


def joint_counts(
    bit_sets: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the rows with both bits set for each ``a <= b``. The diagonal is always emitted, with ``n_rows``."""
    counts = np.zeros((width, width), dtype=np.int64)
    n_rows = 0
    for chunk in _iter_chunks(bit_sets, _MAX_STRIP_CELLS // max(1, width)):
        words = np.stack(
            [column.to_numpy() for column in chunk.columns], axis=1
        ).astype("<i8")
        flags = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")[
            :, :width
        ].astype(np.float32)
        counts += (flags.T @ flags).astype(np.int64)
        n_rows += len(chunk)
    a, b = np.nonzero(np.triu(counts) + np.eye(width, dtype=np.int8))
    yield pa.record_batch(
        {"a": a, "b": b, "n_both": counts[a, b], "n_rows": (a == b) * n_rows}
    )


def path_credits(features: pa.Array, nodes: pa.Table) -> pa.Array:
    """Return each row's feature contributions: node value changes along its decision paths, summed by split feature.

    ``nodes`` must be sorted by tree and node id. A negative ``left`` marks a leaf.
    """
    matrix = _to_matrix(features)
    node_id, left, right, split_feature, threshold, value = (
        nodes[name].to_numpy()
        for name in ("node", "left", "right", "feature", "threshold", "value")
    )
    contributions = np.zeros(matrix.shape)
    for root in np.flatnonzero(node_id == 0):
        rows = np.arange(len(matrix))
        node = np.full(len(matrix), root)
        while (is_internal := left[node] >= 0).any():
            rows, node = rows[is_internal], node[is_internal]
            child = root + np.where(
                matrix[rows, split_feature[node]] <= threshold[node],
                left[node],
                right[node],
            )
            contributions[rows, split_feature[node]] += value[child] - value[node]
            node = child
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], contributions.ravel()
    )
