"""Inexpensive data quality checks on the raw inputs, to catch problems before a full run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from wardlens.functions.names import require_columns
from wardlens.functions.scalars import sum_or_zero
from wardlens.sources.schemas import LABEL_COLUMN
from wardlens.sources.tables import Tables

_ADMISSION_KEY = ("admissions", "hadm_id")

# Maps each checked column to the parent column it references, or None if it is not a foreign key.
CHECKED_COLUMNS = {
    ("patients", "subject_id"): None,
    _ADMISSION_KEY: None,
    ("admissions", "subject_id"): ("patients", "subject_id"),
    ("admissions", LABEL_COLUMN): None,
    ("labevents", "hadm_id"): _ADMISSION_KEY,
    ("labevents", "itemid"): None,
    ("diagnoses_icd", "hadm_id"): _ADMISSION_KEY,
    ("icustays", "stay_id"): None,
    ("icustays", "hadm_id"): _ADMISSION_KEY,
    ("chartevents", "stay_id"): ("icustays", "stay_id"),
    ("chartevents", "itemid"): ("d_items", "itemid"),
    ("d_items", "itemid"): None,
}


def validate_inputs(tables: Tables) -> DataFrame:
    """Return row, null, distinct and unmatched (orphan key or invalid label) counts per checked column.

    Data quality issues never fail the job. Only a missing table or column raises an error.
    """
    for table_name, column_name in CHECKED_COLUMNS:
        require_columns(tables[table_name], [column_name], f"Table {table_name}")
    return reduce(
        DataFrame.union,
        [
            _validate_column(tables, table_name, column_name)
            for table_name, column_name in CHECKED_COLUMNS
        ],
    )


def _value_counts(tables: Tables, table_name: str, column_name: str) -> DataFrame:
    return (
        tables[table_name]
        .groupBy(col(column_name).alias("value"))
        .agg(count("*").alias("rows"))
    )


def _validate_column(tables: Tables, table_name: str, column_name: str) -> DataFrame:
    counts_df = _value_counts(tables, table_name, column_name)
    value, row_count = col("value"), col("rows")
    unmatched_count = lit(None).cast("bigint")
    if column_name == LABEL_COLUMN:
        unmatched_count = sum_or_zero(when(~value.isin(0, 1), row_count))
    elif parent_key := CHECKED_COLUMNS[table_name, column_name]:
        counts_df = counts_df.join(
            _value_counts(tables, *parent_key).toDF("value", "parent_rows"),
            "value",
            "left",
        )
        unmatched_count = sum_or_zero(
            when(value.isNotNull() & col("parent_rows").isNull(), row_count)
        )
    return counts_df.agg(
        lit(table_name).alias("table_name"),
        lit(column_name).alias("column_name"),
        sum_or_zero(row_count).alias("n_rows"),
        sum_or_zero(when(value.isNull(), row_count)).alias("n_null"),
        count(value).alias("n_distinct"),
        unmatched_count.alias("n_unmatched"),
    )
