import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from wardlens.functions.names import column_names, exact_name, named, require_columns
from wardlens.functions.scalars import (
    to_binary_flag,
    finite_or_null,
    join_text,
    percent_of,
    prefix_code,
    recode,
)
from wardlens.functions.vectors import unit_vector


def collect_values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@settings(database=None)
@given(st.lists(st.text("aA#12İiı", max_size=4)))
def test_column_names_are_case_insensitively_unique_and_reversible(names):
    columns = column_names(names)
    assert (
        len({column.lower() for column in columns})
        == len({column.upper() for column in columns})
        == len(names)
    )
    assert [exact_name(column) for column in columns] == names


def test_column_names_suffixes_only_colliding_names():
    assert column_names(["PH_mean", "HR_mean", "pH_mean"]) == [
        "PH_mean",
        "HR_mean",
        "pH_mean#2",
    ]


def test_named_escapes_special_characters(table):
    assert collect_values(
        table("a int", (1,)).toDF("Resp. `Rate`"), named("Resp. `Rate`")
    ) == [1]


def test_require_columns_reports_missing_columns(table):
    with pytest.raises(ValueError, match="The input has no column b, c"):
        require_columns(table("a int"), ["a", "b", "c"], "The input")


def test_finite_or_null_replaces_nan_and_infinity_with_null(table):
    df = table("x double", (1e308,), (math.nan,), (math.inf,), (-math.inf,), (None,))
    assert collect_values(df, finite_or_null("x")) == [1e308, None, None, None, None]


def test_recode_returns_null_for_unknown_keys(table):
    df = table("id bigint", (1,), (2**40,), (None,))
    assert collect_values(df, recode("id", {1: "one"})) == ["one", None, None]
    assert collect_values(df, recode("id", {})) == [None, None, None]


def test_join_text_keeps_separator_for_null_values(table):
    df = table("a string, b string", ("WBC", None), (None, None), ("a", "b"))
    assert collect_values(df, join_text(["a", "b"])) == ["WBC ", " ", "a b"]


def test_prefix_code_and_to_binary_flag(table):
    df = table("n int", (300,), (0,), (None,))
    assert collect_values(df, prefix_code("n", "CCS_")) == ["CCS_300", "CCS_0", None]
    assert collect_values(df, to_binary_flag("n")) == [1, 0, 0]


def test_percent_of_divides_before_multiplying(table):
    df = table("part int, whole int", (29, 100), (1, 0))
    assert collect_values(df, percent_of(col("part"), col("whole"))) == [
        29 / 100 * 100,
        None,
    ]


def test_unit_vector_returns_null_for_zero_or_invalid_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    df = table(
        "v array<float>", ([3.0, 4.0],), *[(vector,) for vector in invalid_vectors]
    )
    assert_rows_equal(
        [collect_values(df, unit_vector(col("v")))],
        [([0.6, 0.8], *[None] * len(invalid_vectors))],
    )
