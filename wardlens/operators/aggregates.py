"""Grouped statistics. All use map-side partial aggregation, so no group is ever collected in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count_if,
    length,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wardlens.functions.names import named, require_columns
from wardlens.functions.scalars import (
    finite_or_null,
    holds,
    is_finite,
    percent_of,
    prefix_code,
)
from wardlens.operators.joins import skew_join
from wardlens.operators.rows import drop_nulls


def filter_valid_readings(
    events: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows with non-null ``keys`` and a finite value in ``value_col``."""
    return drop_nulls(events, keys).filter(is_finite(value_col))


def group_mean_std(
    events: DataFrame, entity_col: str, name_col: str, value_col: str
) -> DataFrame:
    """Compute ``n_readings``, ``mean_value`` and ``std_value`` of the valid readings per entity and name.

    Uses the sample standard deviation: null for one reading, and exactly 0 for multiple identical readings.
    """
    reading = named(value_col)
    is_constant = F.min(reading) == F.max(reading)
    count = F.count("*")
    return (
        filter_valid_readings(events, [entity_col, name_col], value_col)
        .groupBy(named(entity_col), named(name_col))
        .agg(
            count.alias("n_readings"),
            when(is_constant, F.min(reading))
            .otherwise(avg(reading))
            .alias("mean_value"),
            when(~is_constant, stddev_samp(reading))
            .when(count > 1, 0.0)
            .alias("std_value"),
        )
    )


def merge_mean_std(
    stats_a: DataFrame, stats_b: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two ``group_mean_std`` results into statistics for their combined readings.

    Uses the pairwise update of Chan, Golub and LeVeque, which avoids cancellation from subtracting large squares.
    """

    def select_moments(stats: DataFrame, suffix: str) -> DataFrame:
        m2 = col("std_value") ** 2 * (col("n_readings") - 1)
        return stats.select(*keys, "n_readings", "mean_value", m2).toDF(
            *keys, f"n_{suffix}", f"mean_{suffix}", f"squares_{suffix}"
        )

    joined = select_moments(stats_a, "a").join(
        select_moments(stats_b, "b"), list(keys), "full"
    )
    n_a, mean_a, m2_a, n_b, mean_b, m2_b = [
        coalesce(column, lit(0)) for column in joined.columns[len(keys) :]
    ]
    count = n_a + n_b
    delta = mean_b - mean_a
    m2 = m2_a + m2_b + delta * (n_b / count) * delta * n_a
    return joined.select(
        *keys,
        count.alias("n_readings"),
        (mean_a + delta * (n_b / count)).alias("mean_value"),
        sqrt(try_divide(m2, count - 1)).alias("std_value"),
    )


def total_aggregates(value_col: str) -> list[Column]:
    """Return aggregate expressions for the count, sum, minimum and maximum of the finite values."""
    finite_value = finite_or_null(value_col)
    return [
        F.count(finite_value).alias("n_readings"),
        F.sum(finite_value).alias("sum_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up ``total_aggregates`` results to a coarser grain."""
    return [
        F.sum("n_readings").alias("n_readings"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def sums_to_means(totals: DataFrame) -> DataFrame:
    """Replace ``sum_value`` with ``mean_value``."""
    means = totals.withColumn("sum_value", try_divide("sum_value", "n_readings"))
    return means.withColumnRenamed("sum_value", "mean_value")


def group_mean_min_max(
    events: DataFrame, entity_col: str, name_col: str, value_col: str
) -> DataFrame:
    """Compute ``n_readings``, ``mean_value``, ``min_value`` and ``max_value`` per entity and name."""
    readings = filter_valid_readings(events, [entity_col, name_col], value_col)
    return sums_to_means(
        readings.groupBy(named(entity_col), named(name_col)).agg(
            *total_aggregates(value_col)
        )
    )


def count_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``n_distinct``, the exact number of distinct non-null values."""
    return df.agg(F.count_distinct(named(column)).alias("n_distinct"))


def count_entities_per_item(
    events: DataFrame, item_col: str, entity_col: str, rsd: float | None = None
) -> DataFrame:
    """Count the distinct entities for each non-null item as ``n_entities``.

    Exact by default. With ``rsd``, a relative standard deviation, each task shuffles one HyperLogLog
    sketch per item instead of its distinct pairs.
    """
    count = (
        F.count_distinct(named(entity_col))
        if rsd is None
        else approx_count_distinct(named(entity_col), rsd)
    )
    return (
        drop_nulls(events, [item_col])
        .groupBy(named(item_col))
        .agg(count.alias("n_entities"))
    )


def with_coverage(counts: DataFrame, total: Column, min_pct: float) -> DataFrame:
    """Add ``total``, ``pct`` (``n_entities`` as a percentage of it) and ``selected`` (``pct >= min_pct``)."""
    return (
        counts.withColumn("total", total)
        .withColumn("pct", percent_of(col("n_entities"), col("total")))
        .withColumn("selected", holds(col("pct") >= min_pct))
    )


def find_frequent_items(
    events: DataFrame,
    entities: DataFrame,
    item_col: str,
    entity_col: str,
    min_pct: float,
) -> DataFrame:
    """Find items whose entity count is at least ``min_pct`` percent of the distinct count in ``entities``."""
    total = count_distinct(entities, entity_col).scalar()
    coverage = with_coverage(
        count_entities_per_item(events, item_col, entity_col), total, min_pct
    )
    return coverage.filter("selected").select(named(item_col), "n_entities", "pct")


def average_by_parent(
    df: DataFrame, parent_keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Average the remaining columns per non-null parent, ignoring nulls and weighting by ``weight_col`` if given."""

    def average(value: Column) -> Column:
        if weight_col is None:
            return avg(value)
        return F.sum(value * named(weight_col)) / F.sum(
            when(value.isNotNull(), named(weight_col))
        )

    averages = [
        average(named(name)).alias(name)
        for name in df.columns
        if name not in (*parent_keys, weight_col)
    ]
    valid_rows = drop_nulls(df, parent_keys)
    if not averages:
        return valid_rows.select(*map(named, parent_keys)).distinct()
    return valid_rows.groupBy(*map(named, parent_keys)).agg(*averages)


def summarize_dataset(
    matrix: DataFrame, key: str, label: str, n_features: int | None = None
) -> DataFrame:
    """Return one row with the size and positive rate of a feature matrix.

    Rows with labels other than 0 and 1 are excluded and counted in ``n_set_aside``. The feature columns can be
    omitted if ``n_features`` is given.
    """
    require_columns(matrix, [key, label], "The feature matrix")
    n_labelled = count_if(named(label).isin(0, 1))
    n_positive = count_if(named(label) == 1)
    return matrix.agg(
        n_labelled.alias("n_rows"),
        (F.count("*") - n_labelled).alias("n_set_aside"),
        lit(len(matrix.columns) - 2 if n_features is None else n_features).alias(
            "n_features"
        ),
        n_positive.alias("n_positive"),
        try_divide(n_positive, n_labelled).alias("positive_rate"),
    )


def shortest_label_agg(group_col: str, label: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the shortest label, breaking ties by ``order_by`` and falling back to ``item_<group>``."""
    text = named(label)
    candidate = when(
        text.isNotNull(),
        struct(length(text), *map(named, order_by), text.alias("_text")),
    )
    return coalesce(F.min(candidate)["_text"], prefix_code(group_col, "item_"))


def with_shortest_label(
    items: DataFrame, group_col: str, label: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``feature_name``, the shortest label in the item's group."""
    group_labels = items.groupBy(named(group_col)).agg(
        F.count("*").alias("group_size"),
        shortest_label_agg(group_col, label, order_by).alias("feature_name"),
    )
    return skew_join(items, group_labels, group_col).select(
        *map(named, items.columns), "group_size", "feature_name"
    )
