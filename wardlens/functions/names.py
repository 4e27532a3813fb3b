"""Utilities for escaping and disambiguating column names derived from data.

Labels can contain dots and backticks, which are special in Spark identifiers. They can also differ only by case
(``pH``, ``PH``), which Spark and its Parquet writer treat as duplicate columns.
"""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_NUMERIC_SUFFIX = re.compile(r"#[0-9]+\Z")


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(column: str | Column) -> Column:
    """Return the column with this literal name. ``Column`` expressions are returned unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def column_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case, by suffixing duplicates with ``#2``, ``#3`` and so on.

    A name that already has such a suffix always gets another, so ``exact_name`` can recover the original.
    """
    counts = Counter()
    columns = []
    for name in names:
        normalized = name.replace("İ", "I").upper().casefold()
        counts[normalized] += 1
        needs_suffix = counts[normalized] > 1 or _NUMERIC_SUFFIX.search(name)
        columns.append(f"{name}#{counts[normalized]}" if needs_suffix else name)
    return columns


def exact_name(column: str) -> str:
    """Recover the original name by stripping any suffix added by ``column_names``."""
    return _NUMERIC_SUFFIX.sub("", column)


def rename_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with positional column names, plus a mapping from original names to these aliases.

    The aliases are safe to embed in SQL strings, which build a thousand-column projection much faster than
    a thousand ``Column`` objects do.
    """
    aliases = {name: f"_{position}" for position, name in enumerate(df.columns)}
    return df.toDF(*aliases.values()), aliases


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise ValueError(f"{table_name} has no column {', '.join(missing)}")
