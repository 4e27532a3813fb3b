"""Column expressions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, transform, when

from wardlens.functions.scalars import is_finite


def unit_vector(vector: Column) -> Column:
    """L2-normalize a vector, returning an array of doubles.

    Return null if the vector is null, empty or all zeros, or contains a null, NaN or infinite element.
    """
    doubles = vector.cast("array<double>")

    def normalize(squared_norm: Column) -> Column:
        has_valid_norm = is_finite(squared_norm) & (squared_norm > 0)
        return when(
            has_valid_norm, transform(doubles, lambda x: x / sqrt(squared_norm))
        )

    return aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x, normalize)


def vector_sum(column: str, width: int, times: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum of doubles, optionally weighted by the ``times`` column.

    Using one built-in sum per element allows partial aggregation before the shuffle.
    """
    factor = f" * {times}" if times else ""
    return expr(
        "array("
        + ", ".join(f"sum({column}[{index}]{factor})" for index in range(width))
        + ")"
    )
