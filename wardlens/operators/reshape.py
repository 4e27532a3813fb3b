"""Reshape between long DataFrames and wide DataFrames with data-dependent columns.

Rows are shuffled in narrow form and widened afterwards. Pivot values are encoded as a ``slot``,
their index in the list of pivot values, whose length is capped by ``spark.sql.pivotMaxValues``.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    from_json,
    lit,
    posexplode,
    transform,
)

from wardlens.functions.names import (
    rename_by_position,
    column_names,
    exact_name,
    named,
    quote_identifier,
)
from wardlens.operators.rows import drop_nulls
from wardlens.runtime.session import create_small_dataframe


def collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct non-null values as strings, in code point order, for use as column names.

    Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_df = (
        drop_nulls(df, [column])
        .select(named(column).cast("string").alias("value"))
        .distinct()
    )
    rows = distinct_df.orderBy("value").take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values; raise spark.sql.pivotMaxValues to spread them"
        )
    return [row.value for row in rows]


def string_array_literal(values: Sequence[str]) -> Column:
    """Return a constant ``array<string>`` column."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def _with_slot_index(
    df: DataFrame,
    entity_col: str,
    pivot_col: str,
    values: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Select the entity, ``extra_cols`` and ``slot``, the pivot value's index in ``values`` (null if absent)."""
    slot_lookup = create_small_dataframe(
        df.sparkSession, list(enumerate(values)), "slot int, name string"
    )
    projected_df = df.select(
        named(entity_col).alias("entity"),
        named(pivot_col).cast("string").alias("name"),
        *extra_cols,
    )
    return (
        projected_df.filter("entity is not null")
        .join(broadcast(slot_lookup), "name", "left")
        .drop("name")
    )


def pivot_stats(
    stats_df: DataFrame,
    entity_col: str,
    pivot_col: str,
    statistics: Sequence[str],
    values: Sequence[str] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot from one row per entity and pivot value to one row per entity, replacing nulls with ``fill``.

    Each statistic is read from ``<statistic>_value`` and written to ``<pivot value>_<statistic>``.
    Columns are ordered by statistic, then by ``values``, which defaults to the observed pivot values.
    """
    values = collect_distinct_values(stats_df, pivot_col) if values is None else values
    stat_cols = [f"{statistic}_value" for statistic in statistics]
    # Repartition first, or the pivot would shuffle a full-width aggregation buffer per entity per task.
    indexed_df = _with_slot_index(
        stats_df, entity_col, pivot_col, values, *stat_cols
    ).repartition("entity")
    if not values:
        return indexed_df.select("entity").distinct().toDF(entity_col)
    wide_df = (
        indexed_df.groupBy("entity")
        .pivot("slot", list(range(len(values))))
        .agg(*map(first, stat_cols))
    )
    slot_cols = wide_df.columns[1:]
    source_by_output = {
        f"{value}_{statistic}": slot_cols[slot * len(statistics) + offset]
        for offset, statistic in enumerate(statistics)
        for slot, value in enumerate(values)
    }
    select_exprs = [
        _coalesce_sql(quote_identifier(source_col), fill)
        for source_col in source_by_output.values()
    ]
    return wide_df.selectExpr("entity", *select_exprs).toDF(
        *column_names([entity_col, *source_by_output])
    )


def get_pivot_columns(
    wide_df: DataFrame, entity_col: str
) -> dict[tuple[str, str], str]:
    """Map each (pivot value, statistic) pair to its column in a ``pivot_stats`` result, in column order."""
    return {
        tuple(exact_name(column).rsplit("_", 1)): column
        for column in wide_df.columns
        if column != entity_col
    }


def unpivot_stats(
    wide_df: DataFrame, entity_col: str, pivot_col: str, statistics: Sequence[str]
) -> DataFrame:
    """Reverse ``pivot_stats``, returning one row per entity and pivot value whose first statistic is non-null."""
    aliased_df, aliases = rename_by_position(wide_df)
    stat_columns = get_pivot_columns(wide_df, entity_col)
    values = [value for value, statistic in stat_columns if statistic == statistics[0]]
    array_exprs = [
        f"{_array_sql([aliases[stat_columns[value, statistic]] for value in values], 'double')} as {statistic}"
        for statistic in statistics
    ]
    slot = col("slot")
    return (
        aliased_df.selectExpr(aliases[entity_col], *array_exprs)
        .select("*", posexplode(statistics[0]).alias("slot", "first_statistic"))
        .filter("first_statistic is not null")
        .select(
            col(aliases[entity_col]).alias(entity_col),
            string_array_literal(values)[slot].alias(pivot_col),
            *[
                col(statistic)[slot].alias(f"{statistic}_value")
                for statistic in statistics
            ],
        )
    )


def encode_bitsets(
    df: DataFrame, entity_col: str, category_col: str, values: Sequence[str]
) -> DataFrame:
    """Encode which ``values`` each entity has as a bitset in 64-bit columns ``bits0``, ``bits1``, etc.

    Entities with no non-null category are omitted.
    """
    word_exprs = [
        F.expr(
            f"bit_or(if(slot div 64 = {word_index}, shiftleft(1L, slot % 64), 0L)) as bits{word_index}"
        )
        for word_index in range(len(values) // 64 + 1)
    ]
    return (
        _with_slot_index(
            drop_nulls(df, [category_col]), entity_col, category_col, values
        )
        .groupBy("entity")
        .agg(*word_exprs)
    )


def multi_hot(
    df: DataFrame,
    entity_col: str,
    category_col: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Multi-hot encode categories as one 8-bit flag column for each of ``values``.

    Returns one row per entity that has a category. ``values`` defaults to the observed categories.
    """
    values = (
        collect_distinct_values(drop_nulls(df, [entity_col]), category_col)
        if values is None
        else values
    )
    flag_exprs = [
        f"getbit(bits{slot // 64}, {slot % 64})" for slot in range(len(values))
    ]
    wide_df = encode_bitsets(df, entity_col, category_col, values).selectExpr(
        "entity", *flag_exprs
    )
    return wide_df.toDF(*column_names([entity_col, *values]))


def list_flags(wide_df: DataFrame, entity_col: str) -> DataFrame:
    """Convert each ``multi_hot`` row to an ordered ``flags`` array and an array of the ``categories`` set to 1."""
    aliased_df, aliases = rename_by_position(wide_df)
    entity_alias = aliases.pop(entity_col)
    category_names = string_array_literal([exact_name(column) for column in aliases])
    active_slots_sql = _array_sql(
        [f"if({alias} = 1, {slot}, -1)" for slot, alias in enumerate(aliases.values())],
        "int",
    )
    slots_df = aliased_df.selectExpr(
        entity_alias,
        _array_sql(aliases.values(), "tinyint"),
        f"array_remove({active_slots_sql}, -1)",
    )
    active_categories = transform("categories", lambda slot: category_names[slot])
    return slots_df.toDF(entity_col, "flags", "categories").withColumn(
        "categories", active_categories
    )


def pack_columns(
    df: DataFrame, keep_cols: Sequence[str], output_col: str, fill: float | None = None
) -> DataFrame:
    """Select ``keep_cols`` and pack the remaining columns, in order, into the array ``output_col``.

    Null elements are replaced with ``fill``. The array uses the narrowest type that holds the columns.
    """
    aliased_df, aliases = rename_by_position(df)
    element_exprs = [
        _coalesce_sql(alias, fill)
        for name, alias in aliases.items()
        if name not in keep_cols
    ]
    element_types = {
        data_type for name, data_type in df.dtypes if name not in keep_cols
    }
    array_expr = _array_sql(
        element_exprs, element_types.pop() if len(element_types) == 1 else "double"
    )
    return aliased_df.selectExpr(
        *[aliases[name] for name in keep_cols], array_expr
    ).toDF(*keep_cols, output_col)


def align_columns(df: DataFrame, names: Sequence[str], default: str) -> DataFrame:
    """Select the columns exactly matching ``names``, filling missing ones with the SQL literal ``default``."""
    aliased_df, aliases = rename_by_position(df)
    alias_by_name = {exact_name(column): alias for column, alias in aliases.items()}
    return aliased_df.selectExpr(
        *[alias_by_name.get(name, default) for name in names]
    ).toDF(*column_names(names))


def _coalesce_sql(expr: str, fill: float | None) -> str:
    return expr if fill is None else f"coalesce({expr}, {fill})"


def _array_sql(elements: Iterable[str], element_type: str) -> str:
    return f"cast(array({', '.join(elements)}) as array<{element_type}>)"
