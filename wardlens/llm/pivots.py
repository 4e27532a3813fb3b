"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using pivot-based filtering.

By the triangle inequality, if two fingerprints differ in at most k bits, their distances to any third
differ by at most k. Each fingerprint is mapped to a vector of Hamming distances to 66 fixed fingerprints,
the pivots. A pair is pruned if any coordinate differs by more than k, and only the remaining candidates
are compared bit by bit.

The distances also provide blocking keys. The pivots form two chains in which each pivot differs from the
previous one in two new bits, so flipping a bit changes only one of a chain's 32 steps (differences between
adjacent coordinates). With the steps split into k + 2 bands, a matching pair agrees on at least two whole
bands, so each combination of two bands defines a bucket, or cell. Oversized cells are split again on their
unused steps, and then on the second chain. The two chains uniquely determine a fingerprint, so for k = 2
a fully split cell has at most 256 rows. There are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardlens.operators.joins import skew_join
from wardlens.runtime.scratch import materialize

MAX_CELL_ROWS = 1024

_NUM_STEPS = 32
_ROWS_PER_CHUNK = 2**16
_ORIGINS = np.array(
    [0x9E3779B97F4A7C15, 0x9E3779B97F4A7C15 ^ 0x5555555555555555], np.uint64
)
_FLIP_MASKS = np.array([4**step - 1 for step in range(_NUM_STEPS + 1)], np.uint64)
_PIVOTS = (_ORIGINS[:, None] ^ _FLIP_MASKS).ravel().view(np.int64).tolist()


def compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct non-null ``fingerprint`` with its Hamming ``distances`` to the pivots."""
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in _PIVOTS
    )
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    return distinct_fingerprints.selectExpr(
        "fingerprint", f"array({distances_sql}) AS distances"
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return the pairs ``a < b`` of ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Args:
        cell_rows: cells with more rows are split while unused steps remain. Does not affect the result.
    """
    cells = (
        reduce(
            DataFrame.unionByName,
            _partition_into_cells(
                materialize(compute_pivot_distances(fingerprints)),
                max_distance,
                cell_rows,
            ),
        )
        .groupBy("cell")
        .agg(collect_list(struct("fingerprint", "distances")).alias("members"))
        .filter("size(members) > 1")
    )
    search = partial(_search_cells, max_distance=max_distance)
    return cells.select("members").mapInArrow(search, "a bigint, b bigint").distinct()


def _partition_into_cells(
    pivot_distances: DataFrame, max_distance: int, cell_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames that pair each row with every ``cell`` it belongs to, in order of increasing split depth."""
    rows = pivot_distances.withColumn("cell", expr("0L"))
    bands = max_distance + 2
    for chain in range(len(_ORIGINS)):
        rows = rows.withColumn("open_steps", _pack_steps(chain))
        n_open_steps = _NUM_STEPS
        while max_distance * (width := math.ceil(n_open_steps / bands)) < n_open_steps:
            rows = rows.select(
                "fingerprint", "distances", inline(_split_into_subcells(bands, width))
            )
            n_open_steps = max_distance * width
            oversized_cells = materialize(
                rows.groupBy("cell")
                .count()
                .filter(col("count") > cell_rows)
                .select("cell")
            )
            if oversized_cells.isEmpty():
                yield rows
                return
            yield skew_join(rows, oversized_cells, "cell", "left_anti")
            rows = materialize(skew_join(rows, oversized_cells, "cell", "left_semi"))
    yield rows


def _pack_steps(chain: int) -> Column:
    """Bit-pack a chain's steps into one integer. Each step is -2, 0 or 2, so it fits in two bits."""
    index_sql = f"{chain * (_NUM_STEPS + 1)} + step"
    step_sql = f"shiftleft((distances[{index_sql} + 1] - distances[{index_sql}] + 2) div 2, 2 * step)"
    return expr(
        f"aggregate(sequence(0, {_NUM_STEPS - 1}), 0L, (packed, step) -> packed | {step_sql})"
    )


def _split_into_subcells(bands: int, width: int) -> Column:
    """Return the subcell key and the packed unused steps for each combination of two bands."""
    band_values = [
        (
            shiftrightunsigned("open_steps", 2 * start).bitwiseAND(4**width - 1)
            if start < _NUM_STEPS
            else expr("0L")
        )
        for start in range(0, bands * width, width)
    ]
    subcells = []
    for pair_index, key_bands in enumerate(combinations(range(bands), 2)):
        cell = xxhash64(
            "cell", lit(pair_index), *[band_values[band] for band in key_bands]
        )
        unused_bands = [
            band_values[band] for band in range(bands) if band not in key_bands
        ]
        packed = sum(
            (shiftleft(band, 2 * width * i) for i, band in enumerate(unused_bands)),
            expr("0L"),
        )
        subcells.append(struct(cell.alias("cell"), packed.alias("open_steps")))
    return array(subcells)


def _search_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        cells_per_chunk = max(1, _ROWS_PER_CHUNK // int(cell_sizes.max(initial=1)))
        for start in range(0, len(cell_sizes), cells_per_chunk):
            members = batch["members"].slice(start, cells_per_chunk)
            fingerprints, distances = members.flatten().flatten()
            cell_ids = np.repeat(np.arange(len(members)), members.value_lengths())
            distance_matrix = distances.flatten().to_numpy().reshape(len(cell_ids), -1)
            for a, b in _sweep(
                cell_ids, fingerprints.to_numpy(), distance_matrix, max_distance
            ):
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _sweep(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    distances: np.ndarray,
    max_distance: int,
) -> Iterator[tuple]:
    """Yield matching pairs by sorting each cell on one coordinate and comparing rows within ``max_distance`` on it."""
    sort_keys = cell_ids * 256 + distances[:, -1]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    rows = np.arange(len(order))
    for offset in range(1, len(order)):
        rows = rows[rows + offset < len(order)]
        rows = rows[sort_keys[rows + offset] - sort_keys[rows] <= max_distance]
        if not len(rows):
            return
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + offset]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        if is_match.any():
            yield a[is_match], b[is_match]
