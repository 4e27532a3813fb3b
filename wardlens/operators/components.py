"""Connected components of a graph given as a table of edges."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardlens.operators import kernels
from wardlens.operators.joins import skew_join
from wardlens.runtime.scratch import materialize

MAX_EDGES_PER_TASK = 4_000_000

_LAST_STEP_SHARE = 8
_ROOTS_SCHEMA = "id bigint, root bigint"


def connected_components(
    edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_TASK, is_stored: bool = False
) -> DataFrame:
    """Return each node ``id`` in the edges ``a, b``, with its component's representative node as ``component``.

    Args:
        is_stored: whether the edges are cheap to count, which lets a small graph skip all shuffles.
    """
    return _contract(edges, edges_at_once, level=0, is_stored=is_stored)


def _contract(
    edges: DataFrame, edges_at_once: int, level: int, is_stored: bool = True
) -> DataFrame:
    """Run union-find within each task, then recurse on the contracted graph.

    Different roots assigned to the same node form the edges of a much smaller graph. A node has
    at most one row per task here, so neither a high-degree node nor a giant component causes skew.
    Once the graph shrinks to a small fraction of the per-task limit, it is processed without a shuffle.
    """
    find_roots = partial(kernels.local_roots, edges_at_once=edges_at_once, seed=level)
    if is_stored and edges.count() <= edges_at_once // _LAST_STEP_SHARE:
        return materialize(
            edges.select("a", "b")
            .coalesce(1)
            .mapInArrow(find_roots, _ROOTS_SCHEMA)
            .toDF("id", "component")
        )
    # Sort so that chunk boundaries, and therefore roots, are deterministic across task retries.
    sorted_edges = edges.select("a", "b").distinct().sortWithinPartitions("a", "b")
    roots = sorted_edges.mapInArrow(find_roots, _ROOTS_SCHEMA)
    roots = materialize(
        roots.withColumn("component", F.min("root").over(Window.partitionBy("id")))
    )

    components = roots.select("id", "component").distinct()
    contracted_edges = roots.filter("root != component").selectExpr(
        "component as a", "root as b"
    )
    if contracted_edges.isEmpty():
        return components
    merged = _contract(contracted_edges, edges_at_once, level + 1).toDF(
        "component", "merged"
    )
    joined = skew_join(components, merged, "component")
    return materialize(
        joined.select("id", coalesce("merged", "component").alias("component"))
    )
