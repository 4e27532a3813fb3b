"""Parsing and validation of untrusted CSV deliveries: schemas vary by file, and any line may be malformed.

A delivery is a DataFrame of raw lines with ``file_name``, ``line`` and a ``line_id`` that orders the lines in
a file. The line with the smallest id is the header. Only headers are shuffled; data lines are parsed map-side.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)

from wardlens.functions.csv_text import (
    infer_narrowest_type,
    null_if_missing,
    parse_id,
    parse_number,
    split_fields,
    unquote,
)
from wardlens.operators.joins import skew_join, materialize_for_size_estimate
from wardlens.runtime.files import escape_glob
from wardlens.runtime.scratch import materialize

LAB_FIELD_PARSERS = {"hadm_id": parse_id, "itemid": parse_id, "valuenum": parse_number}


def read_delivery_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the text files under ``paths`` as a delivery, materialized to keep line ids stable."""
    line_id = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("in_block")
    )
    file_name = expr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"
    )
    raw_df = spark.read.text(list(map(str, paths)))
    return materialize(
        raw_df.select(line_id.alias("line_id"), file_name, col("value").alias("line"))
    )


def stream_file_paths(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file in ``folder`` without reading its content."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(
        str(folder), "binaryFile", schema, maxFilesPerTrigger=max_files_per_trigger
    ).select("path")


def load_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Read the lines of the files in one micro-batch of ``stream_file_paths``.

    The list of paths is small enough to collect. A DataFrame that already holds lines is returned unchanged.
    """
    if "path" not in batch_df.columns:
        return batch_df
    return read_delivery_lines(
        batch_df.sparkSession, *[escape_glob(row.path) for row in batch_df.collect()]
    )


def parse_lines(
    lines_df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]] = LAB_FIELD_PARSERS,
) -> DataFrame:
    """Parse each data line, returning ``file_name``, ``line``, the parsed values and a rejection ``reason``.

    ``parsers`` maps each required column name to a function that returns null for unparseable text.
    ``reason`` is null for a valid line. Otherwise it names the first failed check: ``header``, ``quoting``,
    ``field_count`` or the column that could not be parsed.
    """
    column_positions = array(
        *[array_position("header", name).cast("int") for name in parsers]
    )
    headers_df = _extract_headers(lines_df).withColumn("places", column_positions)
    records_df = _parse_records(lines_df, headers_df)
    raw_values = {
        name: null_if_missing(unquote(get("fields", col("places")[index] - 1)))
        for index, name in enumerate(parsers)
    }
    parsed_values = struct(
        *[parse(col(f"{name}_text")).alias(name) for name, parse in parsers.items()]
    )
    records_df = records_df.withColumns(
        {f"{name}_text": raw_value for name, raw_value in raw_values.items()}
    )
    records_df = records_df.withColumn("parsed", _optimizer_barrier(parsed_values))

    reason = (
        when(col("width").isNull() | array_contains("places", 0), "header")
        .when(col("fields").isNull(), "quoting")
        .when(array_size("fields") != col("width"), "field_count")
    )
    for name in parsers:
        reason = reason.when(
            col(f"{name}_text").isNotNull() & col("parsed")[name].isNull(), name
        )
    return records_df.select("file_name", "line", "parsed.*", reason.alias("reason"))


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the parsed values for the valid rows from ``parse_lines``."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line`` and ``reason`` for the invalid rows from ``parse_lines``."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def summarize_delivery(readings_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Summarize each lab file: accepted and rejected line counts, and the count and sum of complete readings."""
    is_complete = (
        col("hadm_id").isNotNull()
        & col("itemid").isNotNull()
        & col("valuenum").isNotNull()
    )
    return (
        readings_df.unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(col("reason").isNull()).alias("n_accepted"),
            count("reason").alias("n_rejected"),
            count_if(is_complete).alias("n_complete"),
            F.sum(when(is_complete, col("valuenum"))).alias("sum_valuenum"),
        )
    )


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the inferred type, line count and null count per file and column, using only well-formed lines."""
    headers_df = _extract_headers(lines_df)
    well_formed_df = _parse_records(lines_df, headers_df).filter(
        array_size("fields") == col("width")
    )
    profiles_df = (
        well_formed_df.select("file_name", posexplode("fields").alias("index", "field"))
        .withColumn("text", null_if_missing(unquote(col("field"))))
        .groupBy("file_name", "index")
        .agg(
            infer_narrowest_type(col("text")).alias("inferred_type"),
            count("*").alias("n_lines"),
            count_if(col("text").isNull()).alias("n_null"),
        )
    )
    return (
        headers_df.select(
            "file_name", posexplode("header").alias("index", "column_name")
        )
        .join(profiles_df, ["file_name", "index"], "left")
        .fillna({"inferred_type": "string", "n_lines": 0, "n_null": 0})
        .withColumn("index", col("index") + 1)
        .withColumnRenamed("index", "position")
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_id``, column names (``header``) and column count (``width``).

    ``header`` and ``width`` are null if the header line is malformed.
    """
    header_ids_df = materialize_for_size_estimate(
        lines_df.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    )
    header_lines_df = materialize_for_size_estimate(
        lines_df.join(header_ids_df, ["file_name", "line_id"], "left_semi")
    )
    column_names = transform(split_fields(col("line")), unquote)
    headers_df = header_lines_df.select(
        "file_name", col("line_id").alias("header_id"), column_names.alias("header")
    )
    return headers_df.withColumn("width", array_size("header"))


def _parse_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    data_lines_df = skew_join(
        lines_df, headers_df.drop("header"), "file_name", "inner"
    ).filter("line_id != header_id")
    return data_lines_df.withColumn(
        "fields", _optimizer_barrier(split_fields(col("line")))
    )


def _optimizer_barrier(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter on it."""
    return explode(array(expression))
