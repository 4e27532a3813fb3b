"""Running totals and row numbers for groups of any size.

A window partitioned by group would put all of a group's rows into one task. Instead, rows are
range-partitioned and the window runs over only one subtotal per group and partition.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from wardlens.functions.names import named
from wardlens.operators.joins import materialize_for_size_estimate
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import get_shuffle_partitions

COPIES_PER_RUN = 100_000

# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_BITS = 33


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_running`` (including the current row) and ``<amount>_total`` for each amount column.

    Both are computed per group. Amounts must be counts, and ``order_cols`` must uniquely order each group's rows.
    """

    @arrow_udf("bigint")
    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield (sums := pc.cumulative_sum(batch.cast(pa.int64()), start=offset))
            offset = sums[-1] if len(sums) else offset

    return _range_partitioned_totals(
        df,
        group_cols,
        order_cols,
        {amount: accumulate.asNondeterministic()(amount) for amount in amounts},
    )


def _range_partitioned_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Implement ``with_running_totals`` given ``sums``, each amount's partition-local cumulative sum expression.

    The rows are shuffled once. Each group then needs only a constant offset added per partition.
    """
    keys = [*map(named, group_cols), *map(named, order_cols)]
    helper_cols = {
        "_group": struct(lit(0), *map(named, group_cols)),
        "_range": spark_partition_id(),
    }
    local_sums = {f"{amount}_running": expr for amount, expr in sums.items()}
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(helper_cols | local_sums)
    )
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_range")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(
            *[F.sum(amount).alias(amount) for amount in sums],
            *[F.max(name).alias(name) for name in local_sums],
        )
        .select(
            "_group",
            "_range",
            *[
                (F.sum(amount).over(running_window) - col(f"{amount}_running")).alias(
                    f"{amount}_offset"
                )
                for amount in sums
            ],
            *[
                F.sum(amount).over(group_window).alias(f"{amount}_total")
                for amount in sums
            ],
        )
    )
    running_sums = {
        f"{amount}_running": col(f"{amount}_running") + col(f"{amount}_offset")
        for amount in sums
    }
    adjusted = partitioned.join(
        materialize_for_size_estimate(offsets), ["_group", "_range"]
    ).withColumns(running_sums)
    return adjusted.drop("_group", "_range", *[f"{amount}_offset" for amount in sums])


def with_duplicate_index(
    df: DataFrame, copies_per_run: int = COPIES_PER_RUN
) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows that makes every row unique.

    Duplicates are collapsed to a count for the shuffle, then exploded in chunks distributed across all tasks.
    """
    start = col("_start")
    n_copies = col("_copies")
    return (
        df.groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_start", explode(sequence(lit(0), n_copies - 1, lit(copies_per_run)))
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), *map(named, df.columns), start
        )
        .withColumn(
            "copy",
            explode(sequence(start, least(start + copies_per_run, n_copies) - 1)),
        )
        .drop("_start", "_copies")
    )


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``row_index`` within its group, and the ``group_size``.

    ``order_cols`` may reference ``copy`` from ``with_duplicate_index``. Ties are broken by all columns and then
    by ``copy``, so the result is deterministic and even duplicate rows can be split across range partitions.
    """
    indexed = with_duplicate_index(df)
    local_counts = {"_rows": monotonically_increasing_id() % 2**_ROW_BITS + 1}
    totals = _range_partitioned_totals(
        indexed.withColumn("_rows", lit(1)),
        group_cols,
        [*order_cols, *indexed.columns],
        local_counts,
    )
    row_index = F.expr("_rows_running - 1 as row_index")
    group_size = F.expr("_rows_total as group_size")
    return totals.select(*map(named, df.columns), row_index, group_size)
