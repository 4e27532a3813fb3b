"""Similarity search over dense vectors using cosine distance.

In high dimensions no index can safely prune pairs, so exact search must compute every dot product.
This is done as a block matrix multiplication: vectors are hash-partitioned by id into evenly sized
blocks, and each task multiplies a pair of blocks (a tile) and emits only the results. Candidate pairs
are never materialized as rows, and duplicate vectors are distributed across all blocks.
``find_approx_similar_pairs`` is much cheaper, at the cost of a bounded miss rate.

DataFrames named ``points`` have a bigint ``id`` and a ``vector`` of doubles, and are scanned more than once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
)

from wardlens.functions.names import named
from wardlens.functions.vectors import unit_vector
from wardlens.operators import kernels
from wardlens.operators.joins import skew_join, materialize_for_size_estimate
from wardlens.runtime.scratch import materialize

MAX_BLOCK_ROWS = 32_768
_MIN_BLOCK_ROWS = 512
_ROWS_PER_BUCKET = 2048
_PAIR_SCHEMA = "a bigint, b bigint, similarity double"


def prepare_unit_vectors(df: DataFrame, key: str, embedding_col: str) -> DataFrame:
    """Materialize each row's ``id`` and unit ``vector``, which is null if the embedding cannot be normalized."""
    return materialize(
        df.select(
            named(key).cast("bigint").alias("id"),
            unit_vector(named(embedding_col)).alias("vector"),
        )
    )


def find_similar_pairs(
    df: DataFrame,
    key: str,
    embedding_col: str,
    threshold: float,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return all key pairs ``a < b`` with cosine distance below ``threshold``, and their ``similarity``."""
    points = prepare_unit_vectors(df, key, embedding_col).dropna(subset="vector")
    tiles = _build_self_join_tiles(points, points.count(), block_rows)
    return _apply_per_tile(
        tiles, partial(kernels.close_pairs, threshold=threshold), _PAIR_SCHEMA
    )


def find_approx_similar_pairs(
    df: DataFrame,
    key: str,
    embedding_col: str,
    threshold: float,
    miss_rate: float = 0.005,
    seed: int = 42,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Approximate ``find_similar_pairs``, missing each pair with probability at most ``miss_rate``.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) to compare only vectors that
    share a bucket. The number of hyperplanes grows with the input to keep bucket sizes stable, and any
    bucket that is still oversized is split into blocks.
    """
    points = prepare_unit_vectors(df, key, embedding_col).dropna(subset="vector")
    n_bits = max(4, math.ceil(math.log2(1 + points.count() / _ROWS_PER_BUCKET)))
    collision_probability = (1 - math.acos(1 - threshold) / math.pi) ** n_bits
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    hash_vectors = partial(
        kernels.hyperplane_buckets, bands=n_bands, bits=n_bits, seed=seed
    )

    @arrow_udf("array<int>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        return hash_vectors(vectors)

    hashed_df = materialize(points.withColumn("buckets", assign_buckets("vector")))
    bucket_entries = hashed_df.select(
        "*", posexplode("buckets").alias("band", "bucket")
    )
    block_counts = bucket_entries.groupBy("band", "bucket").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    bucket_entries = skew_join(
        bucket_entries,
        materialize_for_size_estimate(block_counts.filter("blocks > 1")),
        ["band", "bucket"],
    )
    tiles = _assign_triangular_tiles(bucket_entries, coalesce("blocks", lit(1)))
    return _apply_per_tile(
        tiles,
        partial(kernels.close_pairs, threshold=threshold),
        _PAIR_SCHEMA,
        ["band", "bucket"],
    )


def neighbourhoods(
    points: DataFrame, n_points: int, threshold: float, block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Summarize the neighbour graph for clustering. The output size does not scale with the number of edges.

    Each tile emits one row per ``id`` with neighbours in that tile: its ``degree``, its ``nearest``
    neighbour and the ``distance`` to it, and the ``root`` of its connected component within the tile.
    """
    tiles = _build_self_join_tiles(points.select("id", "vector"), n_points, block_rows)
    schema = "id bigint, root bigint, degree bigint, nearest bigint, distance double"
    return _apply_per_tile(
        tiles, partial(kernels.neighbourhoods, threshold=threshold), schema
    )


def nearest_points(
    points: DataFrame,
    targets: DataFrame,
    block_rows: int = MAX_BLOCK_ROWS,
    other_id: bool = False,
) -> DataFrame:
    """Find the ``nearest`` target by dot product for each ``id``, with its ``distance`` and ``similarity``.

    Ties are broken by the smallest target id. For a target that is the mean of unit vectors, the dot
    product is the average cosine similarity to them. Set ``other_id`` to exclude self-matches by id.
    """
    n_point_blocks = lit(_choose_block_count(points, points.count(), block_rows))
    n_target_blocks = lit(_choose_block_count(targets, targets.count(), block_rows))

    def assign_tiles(
        df: DataFrame,
        n_other_blocks: Column,
        row_block: Column,
        column_block: Column,
        is_left: bool,
    ) -> DataFrame:
        tile_columns = {
            "tile": row_block * n_target_blocks + column_block,
            "in_left": lit(is_left),
            "in_right": lit(not is_left),
        }
        return df.select(
            "id", "vector", _explode_block_ids(n_other_blocks)
        ).withColumns(tile_columns)

    other_block = col("other_block")
    tiles = assign_tiles(
        points, n_target_blocks, _block_id(n_point_blocks), other_block, True
    ).union(
        assign_tiles(
            targets, n_point_blocks, other_block, _block_id(n_target_blocks), False
        )
    )
    schema = "id bigint, nearest bigint, distance double, similarity double"
    candidates = _apply_per_tile(
        tiles, partial(kernels.nearest_in_tile, other_id=other_id), schema
    )
    best_match = F.min(struct("distance", "nearest", "similarity")).alias("best")
    return candidates.groupBy("id").agg(best_match).select("id", "best.*")


def _choose_block_count(points: DataFrame, n_points: int, block_rows: int) -> int:
    """Choose the fewest blocks that fit in a task and use all cores, as each vector is shuffled once per block."""
    blocks_for_parallelism = math.ceil(
        math.sqrt(4 * points.sparkSession.sparkContext.defaultParallelism)
    )
    return max(
        1,
        math.ceil(n_points / block_rows),
        min(blocks_for_parallelism, n_points // _MIN_BLOCK_ROWS),
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(F.hash("id"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1)).alias("other_block")


def _assign_triangular_tiles(points: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each point to every tile involving its block, including the diagonal tile."""
    own_block = _block_id(n_blocks)
    other_block = col("other_block")
    low = least(own_block, other_block)
    high = greatest(own_block, other_block)
    tile_columns = {
        "tile": shiftright(high * (high + 1), 1) + low,
        "in_left": own_block <= other_block,
        "in_right": own_block >= other_block,
    }
    return points.select("*", _explode_block_ids(n_blocks)).withColumns(tile_columns)


def _build_self_join_tiles(
    points: DataFrame, n_points: int, block_rows: int
) -> DataFrame:
    """Build self-join tiles, one per partition. Hash partitioning would assign several tiles to some tasks."""
    n_blocks = _choose_block_count(points, n_points, block_rows)
    return _assign_triangular_tiles(points, lit(n_blocks)).repartitionById(
        n_blocks * (n_blocks + 1) // 2, "tile"
    )


def _apply_per_tile(
    tiles: DataFrame,
    kernel: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(pa.Table.from_batches(batches))

    return tiles.groupBy(*group_cols, "tile").applyInArrow(run_kernel, schema)
