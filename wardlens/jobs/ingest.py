"""Jobs that ingest and validate input data."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import validation
from wardlens.runtime.scratch import output_path
from wardlens.sources import deliveries
from wardlens.sources.formats import scan_parquet, sink_parquet
from wardlens.sources.tables import ParquetTables


def read_lab_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission ID, item ID and value of each valid lab CSV row, regardless of column layout."""
    return deliveries.get_accepted_rows(
        deliveries.parse_lines(ParquetTables(spark, data_dir)["lab_csv_lines"])
    )


def lab_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed lab CSV rows and their rejection reasons to Parquet, and return them."""
    quarantine_path = output_path(spark, out_dir, "rejected_lab_lines.parquet")
    parsed = deliveries.parse_lines(ParquetTables(spark, data_dir)["lab_csv_lines"])
    sink_parquet(deliveries.get_rejected_rows(parsed), quarantine_path)
    return scan_parquet(spark, quarantine_path)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each lab CSV file's columns and types, to detect schema drift before loading."""
    return deliveries.infer_file_schemas(
        ParquetTables(spark, data_dir)["lab_csv_lines"]
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the seven input tables for null or duplicate keys, orphaned foreign keys and invalid labels."""
    return validation.validate_inputs(ParquetTables(spark, data_dir))
