"""Scalar column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from wardlens.functions.names import named

_INFINITY = float("inf")


def is_finite(column: str | Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down to the scan.
    """
    return (named(column) > -_INFINITY) & (named(column) < _INFINITY)


def finite_or_null(column: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), named(column))


def recode(column: str | Column, mapping: Mapping) -> Column:
    """Look up values in a small literal map. Unmapped values become null."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), named(column)
    )


def join_text(columns: Sequence[str | Column], sep: str = " ") -> Column:
    """Concatenate string columns with ``sep``, treating nulls as empty strings so separators are preserved."""
    return concat_ws(sep, *[coalesce(named(column), lit("")) for column in columns])


def prefix_code(column: str | Column, prefix: str) -> Column:
    """Cast a code to string and prepend ``prefix``, preserving nulls."""
    return concat(lit(prefix), named(column).cast("string"))


def to_binary_flag(column: str | Column) -> Column:
    """Return a tinyint flag: 1 for positive values, otherwise 0."""
    return when(named(column) > 0, 1).otherwise(0).cast("tinyint")


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part / total * 100``, or null if ``total`` is 0. Dividing first affects rounding at thresholds."""
    return try_divide(part, total) * 100


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))
