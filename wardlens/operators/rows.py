"""Column projection, row filtering, deduplication and null handling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnan, lit, min_by, row_number, struct

from wardlens.functions.names import rename_by_position, named, quote_identifier


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` (default: all), excluding ``drop``. Names are treated literally."""
    return df.select(
        [
            quote_identifier(name)
            for name in (df.columns if keep is None else keep)
            if name not in drop
        ]
    )


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of ``subset`` (default: all columns).

    Unlike ``DataFrame.dropna``, this builds a predicate that can be pushed down to a Parquet scan.
    """
    dtypes = dict(df.dtypes)
    is_complete = lit(True)
    for name in df.columns if subset is None else subset:
        is_complete &= named(name).isNotNull()
        if dtypes.get(name) in ("float", "double"):
            is_complete &= ~isnan(named(name))
    return df.filter(is_complete)


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Filter to rows whose ``column`` is in a short list of literal values."""
    return df.filter(named(column).isin(list(values)))


def fill_missing(df: DataFrame, value: float, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace null and NaN with ``value`` in all numeric columns except those in ``exclude``."""
    aliased_df, aliases = rename_by_position(df)
    return aliased_df.fillna(
        value, [aliases[name] for name in aliases if name not in exclude]
    ).toDF(*aliases)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_by``, which must be non-null.

    Null keys are grouped like any other value. Map-side partial aggregation keeps skewed keys cheap.
    ``extra_aggs`` are computed over all rows for each key and appended as columns.
    """
    first_row = min_by(struct(*map(named, df.columns)), named(order_by)).alias("_first")
    aggregated_df = df.groupBy(*map(named, keys)).agg(first_row, *extra_aggs)
    return aggregated_df.select(
        "_first.*", *map(named, aggregated_df.columns[len(keys) + 1 :])
    )


def top_k(df: DataFrame, score_col: str, k: int, tie_break_col: str) -> DataFrame:
    """Return the ``k`` highest-scoring rows with their ``rank``, breaking ties by ascending ``tie_break_col``."""
    sort_order = [named(score_col).desc(), named(tie_break_col)]
    # Apply the limit first: each task keeps only its local top k, and the window sees at most k rows.
    top_df = df.orderBy(sort_order).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(sort_order)).alias("rank"), "*"
    )
