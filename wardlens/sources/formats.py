"""Readers and writers for CSV and Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wardlens.functions.csv_text import NULL_TOKENS, infer_narrowest_type, parse_as
from wardlens.functions.names import named, require_columns
from wardlens.sources.csv_files import read_text_columns

# These options let strings and microsecond-precision timestamps round-trip losslessly.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": "1000000",
}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def scan_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read CSV files, inferring each column's type from all its values at the cost of a second pass."""
    raw_df = scan_csv_typed(spark, path, {}, null_tokens)
    inferred_types = raw_df.agg(
        *[infer_narrowest_type(named(column)) for column in raw_df.columns]
    ).first()
    return _cast_columns(raw_df, dict(zip(raw_df.columns, inferred_types)), ())


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    null_tokens: Sequence[str] = NULL_TOKENS,
    order_column: str | None = None,
) -> DataFrame:
    """Read CSV files and cast columns by name to ``column_types``. Other columns remain raw strings.

    If ``order_column`` is given and missing from the files, it is added as a sort key for the original row order.
    """
    return _cast_columns(
        read_text_columns(spark, path, order_column), column_types, null_tokens
    )


def scan_csv_columns(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read and cast only the columns in ``column_types``, a mapping of column name to type."""
    df = scan_csv_typed(spark, path, column_types, null_tokens)
    require_columns(df, column_types, str(path))
    return df.select(*map(named, column_types))


def _cast_columns(
    raw_df: DataFrame, column_types: Mapping[str, str], null_tokens: Sequence[str]
) -> DataFrame:
    def cast_column(column: str) -> Column:
        return parse_as(
            named(column), column_types.get(column, "string"), column, null_tokens
        ).alias(column)

    return raw_df.select(
        *[
            cast_column(name) if dtype == "string" else named(name)
            for name, dtype in raw_df.dtypes
        ]
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.parquet(str(path))


def sink_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files, each with a header. ``mode`` is ``overwrite`` or ``append``."""
    table.write.options(**_CSV_WRITE_OPTIONS, **_SUCCESS_MARKER_OPTIONS).csv(
        str(path), mode=mode
    )


def sink_parquet(table: DataFrame, path: str, folders_by: str | None = None) -> None:
    """Write Parquet files, optionally partitioned by ``folders_by``, overwriting any existing table at ``path``."""
    writer = table.write.options(
        **_SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.parquet(str(path), mode="overwrite", partitionBy=folders_by)
