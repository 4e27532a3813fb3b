"""Co-occurrence counts for pairs of categories that belong to the same entity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wardlens.operators import kernels
from wardlens.operators.reshape import (
    encode_bitsets,
    collect_distinct_values,
    string_array_literal,
)


def compute_cooccurrence(
    df: DataFrame, entity: str, category: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Return the joint and marginal entity counts and the ``lift`` for each pair of co-occurring categories.

    The counts are the product of the indicator matrix with its transpose, summed over tasks, so an entity
    with many categories is never exploded into pairs. Passing all possible ``values`` saves a scan.
    """
    values = collect_distinct_values(df, category) if values is None else sorted(values)
    count_pairs = partial(kernels.joint_counts, width=len(values))
    counts = (
        encode_bitsets(df, entity, category, values)
        .drop("entity")
        .mapInArrow(count_pairs, "a bigint, b bigint, n_both bigint, n_rows bigint")
        .groupBy("a", "b")
        .agg(F.sum("n_both").alias("n_both"), F.sum("n_rows").alias("n_rows"))
    )

    def get_diagonal(count_col: str, side: str) -> Column:
        return F.max(when(col("a") == col("b"), col(count_col))).over(
            Window.partitionBy(side)
        )

    totals = {
        "n": get_diagonal("n_rows", "a"),
        "n_a": get_diagonal("n_both", "a"),
        "n_b": get_diagonal("n_both", "b"),
    }
    category_cols = [
        string_array_literal(values)[col(side)].alias(f"{category}_{side}")
        for side in "ab"
    ]
    lift = expr("double(n_both) * n / (double(n_a) * n_b) as lift")
    return (
        counts.withColumns(totals)
        .filter("a < b")
        .select(*category_cols, "n_both", "n_a", "n_b", lift)
    )
