"""Exact average-linkage clustering by cosine distance, with no preset number of clusters.

Four properties allow the greedy algorithm to run in parallel:

* The average cosine similarity between two clusters is the dot product of their mean unit vectors.
  A cluster of any size is therefore one row, and duplicate vectors are collapsed up front.
* Clusters merge only if some pair of their members is close, so the connected components of the
  close pairs are independent. Each component that fits in a task is clustered locally.
* Mutual nearest neighbours merge regardless of other merges. A component too large for one task merges
  all such pairs in each iteration until it splits (Sumengen et al., 2021). Between iterations, nearest
  neighbours are recomputed only for the clusters affected by a merge.
* A component in which all pairs are close (a clique) becomes one cluster. This resolves a large group
  of near-duplicates, which has few mutual nearest neighbours, in a single iteration.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from wardlens.functions.vectors import vector_sum
from wardlens.operators import kernels
from wardlens.operators.components import connected_components
from wardlens.operators.joins import skew_join
from wardlens.operators.similarity import (
    MAX_BLOCK_ROWS,
    prepare_unit_vectors,
    nearest_points,
    neighbourhoods,
)
from wardlens.runtime.scratch import materialize

# A task holds a square similarity matrix with up to this many rows.
MAX_COMPONENT_ROWS = 2048

# Every tile emits edges, so edges outnumber vectors. A task processes them in chunks of this size.
_MAX_EDGES_PER_TASK = 2**19

# If mutual nearest pairs remove less than this fraction of the clusters, look for near-duplicate cliques.
_SLOW_PROGRESS_RATIO = 0.1


def cluster_by_threshold(
    df: DataFrame, key: str, embedding: str, threshold: float = 0.25, **limits: int
) -> DataFrame:
    """Return each ``key`` with its ``cluster``, identified by the smallest key in that cluster.

    Equivalent to repeatedly merging the two clusters with the smallest average distance while it is
    below ``threshold``, breaking ties by smallest key. Keys must be unique integers. A row whose embedding
    cannot be normalized forms a singleton cluster. ``limits`` are passed to ``cluster_at_thresholds``.
    """
    return cluster_at_thresholds(df, key, embedding, [threshold], **limits).drop(
        "threshold"
    )


def cluster_at_thresholds(
    df: DataFrame,
    key: str,
    embedding: str,
    thresholds: Sequence[float],
    component_rows: int = MAX_COMPONENT_ROWS,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return ``key``, ``threshold`` and ``cluster`` for several thresholds, at the cost of the largest alone."""
    thresholds = sorted(set(map(float, thresholds)))
    if not thresholds or thresholds[0] <= 0:
        raise ValueError("Distance thresholds must be positive")
    points = prepare_unit_vectors(df, key, embedding)
    fingerprint = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    fingerprinted = points.withColumn("fingerprint", fingerprint)
    clusters = (
        fingerprinted.dropna(subset="vector")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("weight"),
            first("vector").alias("vector"),
        )
    )

    assignments = clusters.select(
        "fingerprint", explode(lit(thresholds)).alias("threshold"), "id"
    )
    merge_steps = _iter_merges(
        clusters.drop("fingerprint"),
        points.count(),
        thresholds,
        component_rows,
        block_rows,
    )
    assignments = _reassign_ids(
        assignments.join(next(merge_steps), ["threshold", "id"], "left")
    )
    for merges in merge_steps:
        assignments = _reassign_ids(
            skew_join(materialize(assignments), merges, ["threshold", "id"])
        )

    members = fingerprinted.select(
        "fingerprint",
        col("id").alias("member"),
        explode(lit(thresholds)).alias("threshold"),
    )
    members = skew_join(members, assignments, ["fingerprint", "threshold"])
    return materialize(
        members.select(
            col("member").alias(key),
            "threshold",
            coalesce("id", "member").alias("cluster"),
        )
    )


def mean_vectors(parts: DataFrame) -> DataFrame:
    """Return the total ``weight`` and the weighted mean ``vector`` for each ``id``."""
    (width,) = parts.select(size("vector")).first() or (1,)
    return (
        parts.groupBy("id")
        .agg(
            vector_sum("vector", width, times="weight").alias("vector"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "vector", transform("vector", lambda element: element / col("weight"))
        )
    )


def _reassign_ids(clusters_with_target: DataFrame) -> DataFrame:
    return clusters_with_target.withColumn("id", coalesce("target", "id")).drop(
        "target"
    )


def _iter_merges(
    clusters: DataFrame,
    n_clusters: int,
    thresholds: list[float],
    component_rows: int,
    block_rows: int,
) -> Iterator[DataFrame]:
    """Yield each iteration's merges as rows of ``threshold``, source cluster ``id`` and ``target``."""
    while True:
        may_be_oversized = n_clusters > component_rows
        neighbours = neighbourhoods(clusters, n_clusters, thresholds[-1], block_rows)
        neighbours = materialize(neighbours) if may_be_oversized else neighbours
        components = _find_components(neighbours)
        connected = clusters.join(components, "id")
        oversized = (
            components.groupBy("component")
            .count()
            .filter(col("count") > component_rows)
        )
        n_pending = (
            oversized.agg(F.sum("count")).first()[0] if may_be_oversized else None
        )
        if n_pending is None:
            yield _cluster_components(connected, thresholds)
            return

        pending = materialize(
            skew_join(connected, oversized, "component", "left_semi").drop("component")
        )
        neighbours = neighbours.join(pending, "id", "left_semi")
        nearest = materialize(_find_nearest(neighbours))
        merges, are_mutual_pairs = _find_safe_merges(
            pending, n_pending, neighbours, nearest, thresholds, block_rows
        )
        local_merges = _cluster_components(
            skew_join(connected, oversized, "component", "left_anti"), thresholds
        )
        yield local_merges.union(_expand_merges_by_threshold(merges, thresholds))
        clusters = _apply_merges(pending, merges)
        # Defer recomputing connected components until the cluster count has halved.
        while (n_clusters := clusters.count()) > max(
            component_rows, n_pending // 2
        ) and are_mutual_pairs:
            nearest = _update_nearest(
                clusters, nearest, merges, thresholds[-1], block_rows
            )
            if nearest.isEmpty():
                return
            merges = materialize(_find_mutual_nearest_pairs(nearest))
            if merges.isEmpty():
                break
            yield _expand_merges_by_threshold(merges, thresholds)
            clusters = _apply_merges(clusters.join(nearest, "id", "left_semi"), merges)
        if n_clusters <= component_rows:
            yield _cluster_components(
                clusters.withColumn("component", lit("all")), thresholds
            )
            return


def _expand_merges_by_threshold(
    merges: DataFrame, thresholds: list[float]
) -> DataFrame:
    expanded = merges.withColumn("threshold", explode(lit(thresholds))).filter(
        "distance < threshold"
    )
    return expanded.select("threshold", "id", "target")


def _apply_merges(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    return materialize(mean_vectors(_reassign_ids(clusters.join(merges, "id", "left"))))


def _find_nearest(neighbours: DataFrame) -> DataFrame:
    best = F.min(struct("distance", "nearest")).alias("best")
    return neighbours.groupBy("id").agg(best).select("id", "best.*")


def _update_nearest(
    clusters: DataFrame,
    nearest: DataFrame,
    pairs: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return each cluster's nearest neighbour after merging ``pairs``, if still closer than ``threshold``.

    A merged cluster is never closer to another cluster than the closer of its two parts was. Only clusters
    whose nearest neighbour was merged, including the merged clusters themselves, need a new search.
    """
    merged_ids = pairs.select(explode(array("id", "target")).alias("nearest"))
    still_valid = materialize(skew_join(nearest, merged_ids, "nearest", "left_anti"))
    stale = materialize(clusters.join(still_valid, "id", "left_anti"))
    recomputed = nearest_points(stale, clusters, block_rows, other_id=True).filter(
        col("distance") < threshold
    )
    return materialize(still_valid.unionByName(recomputed.drop("similarity")))


def _find_components(neighbours: DataFrame) -> DataFrame:
    return connected_components(
        neighbours.filter("id != root").selectExpr("root as a", "id as b"),
        _MAX_EDGES_PER_TASK,
    )


def _cluster_components(clusters: DataFrame, thresholds: list[float]) -> DataFrame:
    linkage = partial(kernels.average_linkage, thresholds=thresholds)

    def cluster_component(component: pa.Table) -> pa.Table:
        return linkage(component)

    assignments = clusters.groupBy("component").applyInArrow(
        cluster_component, "threshold double, id bigint, target bigint"
    )
    return assignments.filter("id != target")


def _find_safe_merges(
    clusters: DataFrame,
    n_clusters: int,
    neighbours: DataFrame,
    nearest: DataFrame,
    thresholds: list[float],
    block_rows: int,
) -> tuple[DataFrame, bool]:
    """Find merges (``id``, ``target``, ``distance``) that the greedy algorithm is guaranteed to make.

    Return the merges and whether they are mutual nearest-neighbour pairs.
    """
    pairs = materialize(_find_mutual_nearest_pairs(nearest))
    n_pairs = pairs.count()
    if n_pairs >= _SLOW_PROGRESS_RATIO * n_clusters:
        return pairs, True

    # Any radius up to the lowest threshold gives correct merges; it only affects how many are found.
    (median_distance,) = nearest.approxQuantile("distance", [0.5], 0.01)
    radius = min(thresholds[0], 8 * median_distance + 1e-9)
    if radius < thresholds[-1]:
        neighbours = materialize(
            neighbourhoods(clusters, n_clusters, radius, block_rows)
        )
    clique_merges = materialize(_find_clique_merges(neighbours))
    return (clique_merges, False) if clique_merges.count() > n_pairs else (pairs, True)


def _find_mutual_nearest_pairs(nearest: DataFrame) -> DataFrame:
    """Return mutual nearest-neighbour pairs, with the larger id as ``id`` and the smaller as ``target``."""
    return (
        nearest.groupBy(
            greatest("id", "nearest").alias("id"),
            least("id", "nearest").alias("target"),
        )
        .agg(F.min("distance").alias("distance"), count("*").alias("directions"))
        .filter("directions = 2")
    )


def _find_clique_merges(neighbours: DataFrame) -> DataFrame:
    """Return merges that collapse each component that is a clique into its smallest id."""
    degrees = neighbours.groupBy("id").agg(F.sum("degree").alias("degree"))
    components = _find_components(neighbours)
    cliques = (
        components.join(degrees, "id")
        .groupBy("component")
        .agg(
            F.min("id").alias("target"),
            (F.min("degree") == count("*") - 1).alias("is_complete"),
        )
        .filter("is_complete")
    )
    members = skew_join(components, cliques, "component", "inner").filter(
        "id != target"
    )
    return members.select("id", "target", lit(0.0).alias("distance"))
