import numpy as np
import pytest

from tests.llm import plain
from tests.support import assert_rows_equal
from wardlens.llm import pivots
from wardlens.llm.pivots import find_close_pairs
from wardlens.llm.simhash import drop_near_duplicates, group_fingerprints


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"),
    [(0, 256), (1, 10), (2, 256), (2, 12), (3, 100), (7, 1000)],
)
def test_find_close_pairs_matches_brute_force(
    table, as_if_large, max_distance, cell_rows
):
    rng = np.random.default_rng(0)
    centres = np.append(rng.integers(-(2**63), 2**63, 30), [0] * 15 + [-1] * 5)
    bit_flips = (np.int64(1) << rng.integers(0, 64, (3, 600))) * rng.integers(
        0, 2, (3, 600)
    )
    values = rng.choice(centres, 600) ^ np.bitwise_xor.reduce(bit_flips)
    unique_values = np.unique(values)
    distances = np.bitwise_count(
        (unique_values[:, None] ^ unique_values).view(np.uint64)
    )
    expected = unique_values[
        np.argwhere(np.triu(distances <= max_distance, 1))
    ].tolist()
    fingerprints_df = table("fingerprint bigint", (None,), *zip(values.tolist()))
    assert_rows_equal(
        find_close_pairs(fingerprints_df, max_distance, cell_rows), expected
    )


def test_cell_size_is_bounded_when_first_pivot_chain_cannot_split_fingerprints(table):
    masks = [
        sum((1 + (i >> bit & 1)) << 6 * bit for bit in range(10)) for i in range(1024)
    ]
    fingerprints_df = table(
        "fingerprint bigint", *[(pivots._PIVOTS[0] ^ mask,) for mask in masks]
    )
    cell_dfs = pivots._partition_into_cells(
        pivots.compute_pivot_distances(fingerprints_df), max_distance=1, cell_rows=20
    )
    cell_sizes = [
        size for df in cell_dfs for _, size in df.groupBy("cell").count().collect()
    ]
    assert max(cell_sizes) <= 20 and sum(cell_sizes) >= 1024


def test_fingerprints_are_grouped_transitively(table, as_if_large):
    chain = [(100 - i, 4**i - 1) for i in range(31)]
    rows = [*chain, (5, 7 << 60), (6, 7 << 60), (None, 0), (None, -(2**62) + 12345)]
    expected = [(*row, 70) for row in chain] + [
        (*row, group_id) for row, group_id in zip(rows[31:], (5, 5, 70, None))
    ]
    assert_rows_equal(
        group_fingerprints(table("doc_id bigint, fingerprint bigint", *rows)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(documents, as_if_large):
    text, other_text, unique_text = (plain.prose(seed, 3000) for seed in range(3))
    expected = [(3, text + " tail"), (3, other_text), (None, unique_text), (8, None)]
    rows = [*expected, *expected, (4, text), (5, text.upper()), (None, text), (9, " ")]
    assert_rows_equal(drop_near_duplicates(documents(rows)), expected)
